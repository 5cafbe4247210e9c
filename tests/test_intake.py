"""Tests for the file readers, using Python's JSON and CSV parsers as the reference."""

import json
import random
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests.support import plain
from tests.support.checks import assert_rows_equal, session_options
from tests.support.tables import make_input_df, read_rows, write_landing_files
from tillroll.errors import MissingInputError
from tillroll.plans.intake import csv_deliveries, drift, feeds, order_files
from tillroll.plans.intake.folder_check import check_folders
from tillroll.schemas import CUSTOMER, ORDER_FIELDS, REFUND
from tillroll.settings import CsvFormat
from tillroll.sinks.store import Store
from tillroll.sources.csv_files import (
    describe_csv_columns,
    scan_csv,
    scan_csv_inferred,
    scan_customers,
    scan_refunds,
)
from tillroll.sources.landing import LandingArchive, LandingFolder, open_landing
from tillroll.sources.order_json import QUARANTINE_TABLE, faults, scan_json


@pytest.fixture
def files(data_dir) -> list[dict]:
    return read_rows(data_dir, "landing_files")


def make_archive(spark, contents: dict[str, str]) -> LandingArchive:
    return LandingArchive(
        make_input_df(
            spark,
            "landing_files",
            [{"path": p, "content": c} for p, c in contents.items()],
        )
    )


def test_read_order_files_explodes_items_of_valid_records(spark, data_dir, files):
    expected = [
        (
            row["source_file"],
            row["record_pos"],
            *(row[name] for name in ORDER_FIELDS),
            *line,
        )
        for row in plain.good_records(files)
        for line in plain.explode_items(row)
    ]
    assert_rows_equal(order_files.read_order_files(spark, data_dir), expected)


def test_quarantine_lists_all_validation_errors(spark, data_dir, files):
    expected = [
        (path, position, reason)
        for path, position, reason, _ in plain.validate_elements(files)
        if reason
    ]
    assert_rows_equal(order_files.order_file_quarantine(spark, data_dir), expected)


def test_quarantine_preserves_raw_text_and_is_overwritten_by_next_run(spark, tmp_path):
    # The truncated file and the record with a type mismatch are synthetic.
    malformed_archive = make_archive(
        spark,
        {
            "orders_a.json": '[{"order_id"',
            "orders_b.json": '[{}, {"order_id": 1}, null]',
        },
    )
    assert_rows_equal(
        order_files.quarantine_order_files(Store(spark, tmp_path), malformed_archive),
        [
            ("orders_a.json", None, "broken_file", '[{"order_id"'),
            ("orders_b.json", 1, "wrong_type", '{"order_id": 1}'),
            ("orders_b.json", 2, "not_object", "null"),
        ],
    )
    order_files.quarantine_order_files(
        Store(spark, tmp_path), make_archive(spark, {"orders_a.json": "[]"})
    )
    assert Store(spark, tmp_path).read(QUARANTINE_TABLE).isEmpty()


def test_read_customer_files_matches_reference(spark, data_dir, files):
    rows = plain.csv_rows(files, "customers.csv", CUSTOMER.names)
    expected = [(*row.values(), plain.is_active(row["is_active"])) for row in rows]
    assert_rows_equal(csv_deliveries.read_customer_files(spark, data_dir), expected)


def test_read_refund_files_matches_reference(spark, data_dir, files):
    def parse_amount(text):
        number = plain.parse_number(text)
        if number is None or abs(number) >= 1e12:
            return 0.0
        return float(Decimal(text).quantize(Decimal("1e-6"), ROUND_HALF_UP))

    rows = plain.csv_rows(files, "refunds.csv", REFUND.names)
    expected = [
        (
            r["source_file"],
            r["order_id"],
            r["amount"],
            parse_amount(r["amount"]),
            r["created_at"],
        )
        for r in rows
    ]
    assert_rows_equal(csv_deliveries.read_refund_files(spark, data_dir), expected)


def test_inferred_csv_types(spark, data_dir, files):
    type_checks = {
        "bigint": lambda cell: re.fullmatch("[+-]?[0-9]+", cell)
        and -(2**63) <= int(cell) < 2**63,
        "double": lambda cell: cell == "NaN" or plain.parse_number(cell) is not None,
        "boolean": lambda cell: cell.lower() in ("true", "false"),
    }
    expected = []
    for file in plain.filter_files_by_name(files, "*.csv"):
        header, records = plain.parse_csv(file["content"])
        for position, name in enumerate(header):
            cells = [
                record[position].strip(" ")
                for record in records
                if record[position] is not None
            ]
            inferred_type = next(
                (
                    dtype
                    for dtype, check in type_checks.items()
                    if cells and all(map(check, cells))
                ),
                "string",
            )
            expected.append(
                (file["path"], position, name, inferred_type, len(records), len(cells))
            )
    assert_rows_equal(csv_deliveries.infer_csv_types(spark, data_dir), expected)


def test_inferred_scan_casts_each_column(spark):
    landing = make_archive(
        spark,
        {
            "a/x.csv": "n,x.y,b,t,\n1,2, TRUE,1\n",
            "b/x.csv": "t,b,x.y,n,N\nno,false,2.5, 3\n",
        },
    )
    typed_df = scan_csv_inferred(landing, "x.csv")
    assert typed_df.dtypes[1:] == [
        ("N", "string"),
        ("b", "boolean"),
        ("n_", "bigint"),
        ("t", "string"),
        ("x.y", "double"),
    ]
    assert_rows_equal(
        typed_df,
        [("a/x.csv", None, True, 1, "1", 2.0), ("b/x.csv", None, False, 3, "no", 2.5)],
    )


def test_inferred_customer_files_preserve_all_columns(spark, data_dir, files):
    headers = [
        plain.parse_csv(file["content"])[0]
        for file in plain.filter_files_by_name(files, "customers.csv")
    ]
    rows = plain.csv_rows(files, "customers.csv", sorted(set().union(*headers)))
    expected = [
        [int(cell) if name == "points" and cell else cell for name, cell in row.items()]
        for row in rows
    ]
    assert_rows_equal(
        csv_deliveries.read_customer_files_inferred(spark, data_dir), expected
    )


def test_fuzzed_csv_parsing_matches_python_parser(spark):
    rng = random.Random(0)
    tokens = ["a", "é", " ", ",", ",", '"', '"', '""', "\n", "\r\n", "\\", "$1"]
    contents = {
        f"{n}/x.csv": "p,q,r\n" + "".join(rng.choices(tokens, k=rng.randint(0, 25)))
        for n in range(3000)
    }
    expected = plain.csv_rows(
        [{"path": path, "content": text} for path, text in contents.items()],
        "x.csv",
        "pqr",
    )
    assert_rows_equal(
        scan_csv(make_archive(spark, contents), "x.csv", list("pqr")),
        [row.values() for row in expected],
    )


def test_fuzzed_json_validation_matches_python_parser(spark):
    # A synthetic order file with up to two characters deleted, inserted or replaced.
    rng, files = random.Random(0), []
    valid_json = '[{"order_id": "O\\n1", "items": [{"qty": 10, "unit_price": -1.5e1}, null], "x": [true]}, {}]'
    for i in range(5000):
        text = valid_json
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(text) + 1)
            text = (
                text[:offset]
                + rng.choice(["", *'[]{}",: \t\x0c\\/0.-+e'])
                + text[offset + rng.randint(0, 1) :]
            )
        files.append({"path": f"orders_{i}.json", "content": text})
    expected = [
        (path, position, reason)
        for path, position, reason, _ in plain.validate_elements(files)
        if reason
    ]
    assert_rows_equal(
        faults(
            scan_json(LandingArchive(make_input_df(spark, "landing_files", files)))
        ).drop("text"),
        expected,
    )


def test_long_quoted_cell_is_not_truncated(spark):
    city = 'a "b",\n' * 100_000
    landing = make_archive(
        spark,
        {"customers.csv": 'city,customer_id\n"' + city.replace('"', '""') + '",C1'},
    )
    assert_rows_equal(scan_customers(landing), [("customers.csv", "C1", city, None)])


def test_parse_order_payloads_matches_reference(spark, data_dir):
    expected = []
    for row in read_rows(data_dir, "order_payloads"):
        document = plain.parse_json(row["payload"])
        is_valid = plain.has_types(document, plain.PAYLOAD_TYPES)
        order = document if is_valid else {}
        fields = [order.get(name) for name in list(plain.PAYLOAD_TYPES)[:-1]]
        expected += [
            (row["payload_id"], is_valid, *fields, *line)
            for line in plain.explode_items(order)
        ]
    assert_rows_equal(feeds.parse_order_payloads(spark, data_dir), expected)


def test_union_order_feeds_matches_reference(spark, data_dir):
    def make_row(feed, order):
        values = [
            None if order.get(name) is None else str(order[name])
            for name in ORDER_FIELDS
        ]
        return (
            feed,
            *values,
            None if order.get("items") is None else len(order["items"]),
        )

    payloads = [
        plain.parse_json(payload["payload"])
        for payload in read_rows(data_dir, "order_payloads")
    ]
    expected = [
        make_row("files", order) for order in read_rows(data_dir, "order_records")
    ]
    expected += [
        make_row("payloads", {**p, "channel": None})
        for p in payloads
        if plain.has_types(p, plain.PAYLOAD_TYPES)
    ]
    assert_rows_equal(feeds.union_order_feeds(spark, data_dir), expected)


def test_schema_drift(spark, data_dir, files):
    paths_by_field_type = defaultdict(list)

    def visit(path, field, value):
        type_by_first_char = {
            '"': "string",
            "{": "object",
            "[": "array",
            "n": "null",
            "t": "boolean",
            "f": "boolean",
        }
        paths_by_field_type[
            field, type_by_first_char.get(json.dumps(value)[0], "number")
        ].append(path)
        for key, child in value.items() if isinstance(value, dict) else []:
            visit(path, f"{field}.{key}", child)
        for child in value if isinstance(value, list) else []:
            visit(path, f"{field}[]", child)

    for path, _, _, element in plain.validate_elements(files):
        for key, value in element.items() if isinstance(element, dict) else []:
            visit(path, key, value)
    expected = []
    for key, paths in paths_by_field_type.items():
        file_names = [path.rpartition("/")[2] for path in paths]
        expected.append(
            (*key, len(paths), len(set(paths)), min(file_names), max(file_names))
        )
    assert_rows_equal(drift.order_schema_drift(spark, data_dir), expected)


def test_inferred_lines_include_all_items_of_object_records(spark, data_dir, files):
    expected = []
    for path, position, _, element in plain.validate_elements(files):
        if isinstance(element, dict):
            items = element["items"] if isinstance(element.get("items"), list) else []
            expected += [
                (path, position, item_pos) for item_pos in range(len(items)) or [None]
            ]
    assert_rows_equal(
        drift.flatten_inferred_orders(spark, data_dir).select(
            "source_file", "record_pos", "item_pos"
        ),
        expected,
    )


def test_inferred_lines_union_files_by_field_name(spark):
    landing = make_archive(
        spark,
        {
            "orders_1.json": '[{"id": 1, "items": [{"qty": 1, "price": 2}, {"qty": "two", "gift": true, "pos": 9}]}]',
            "orders_2.json": '[{"items": [{"price": 2.5}], "coupon": {"off": 5}}, {"items": "none", "id": 3}, 4]',
        },
    )
    lines_df = drift.inferred_order_lines(landing)
    assert lines_df.dtypes[3:] == [
        ("coupon", "string"),
        ("id", "bigint"),
        ("items", "string"),
        ("item_gift", "boolean"),
        ("item_pos_", "bigint"),
        ("item_price", "double"),
        ("item_qty", "string"),
    ]
    assert_rows_equal(
        lines_df,
        [
            ("orders_1.json", 0, 0, None, 1, None, None, None, 2.0, "1"),
            ("orders_1.json", 0, 1, None, 1, None, True, 9, None, "two"),
            ("orders_2.json", 0, 0, '{"off":5}', None, None, None, None, 2.5, None),
            ("orders_2.json", 1, None, None, 3, "none", None, None, None, None),
        ],
    )


@pytest.mark.parametrize(
    "read",
    [
        scan_customers,
        scan_refunds,
        describe_csv_columns,
        check_folders,
        lambda landing: faults(scan_json(landing)),
    ],
    ids=["customers", "refunds", "types", "folders", "faults"],
)
def test_landing_folder_and_archive_return_same_rows(
    spark, awkward_dir, tmp_path, read
):
    folder = LandingFolder(
        spark,
        write_landing_files(
            read_rows(awkward_dir, "landing_files"), tmp_path / "in put"
        ),
    )
    assert_rows_equal(read(folder), read(open_landing(spark, awkward_dir)).collect())


@pytest.mark.parametrize("split_size", ["1m", "1k"])
def test_separator_and_encoding_are_configurable(spark, tmp_path, split_size):
    lines = [
        "city|customer_id",
        *(f"Évry, {number}|C{number}" for number in range(500)),
    ]
    (tmp_path / "clients.csv").write_bytes("\n".join(lines).encode("latin-1"))
    with session_options(spark, {"spark.sql.files.maxPartitionBytes": split_size}):
        customers_df = scan_customers(
            LandingFolder(spark, tmp_path), "clients.csv", CsvFormat("|", "latin-1")
        )
        assert_rows_equal(
            customers_df,
            [
                ("clients.csv", f"C{number}", f"Évry, {number}", None)
                for number in range(500)
            ],
        )


def test_non_utf8_order_file_is_reported_as_broken(spark, tmp_path):
    # Synthetic input encoded as Latin-1 instead of UTF-8.
    (tmp_path / "orders_1.json").write_bytes('[{"channel": "é"}]'.encode("latin-1"))
    assert [
        row.reason for row in scan_json(LandingFolder(spark, tmp_path)).collect()
    ] == ["broken_file"]


def test_refunds_are_optional_and_customers_are_required(spark, tmp_path):
    landing = LandingFolder(spark, tmp_path)
    refunds_df = scan_refunds(landing)
    assert (refunds_df.columns, refunds_df.collect()) == (
        ["source_file", *REFUND.names],
        [],
    )
    with pytest.raises(MissingInputError, match="customers.csv"):
        scan_customers(landing)
    with pytest.raises(MissingInputError, match="does not exist"):
        LandingFolder(spark, tmp_path / "nowhere")
