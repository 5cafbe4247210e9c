"""End-to-end tests for the monthly runs and the full refresh, from input files and settings to published outputs."""

import json
import logging
import re
from pathlib import Path

import pytest

from tests.support import plain
from tests.support.tables import write_landing_files, write_tables
from tillroll.plans.sales import refresh
from tillroll.plans.sales.monthly import monthly_orders_run, monthly_sales_run
from tillroll.plans.sales.per_shop import franchise_daily_sales, shop_daily_sales
from tillroll.schemas import CUSTOMER, REFUND
from tillroll.settings import Settings

CUSTOMERS_CSV = "customer_id,city,is_active\nC1,Avonlea,yes\n"


def write_march_input_tables(files: list[dict], folder) -> str:
    """Write the records a March run should read from the landing files as input tables for the reference SQL."""
    march_files = [
        file
        for file in files
        if re.search(r"(^|/)orders_2025-03-(0[1-9]|[12]\d|3[01])\.json$", file["path"])
    ]
    return write_tables(
        folder,
        order_records=plain.good_records(march_files),
        customer_records=plain.csv_rows(files, "customers.csv", CUSTOMER.names),
        refund_records=plain.csv_rows(files, "refunds.csv", REFUND.names),
    )


def write_input_files(folder, **contents: str) -> str:
    return write_landing_files(
        [{"path": path, "content": content} for path, content in contents.items()],
        folder,
    )


def test_loads_yaml_settings(tmp_path):
    pytest.importorskip("yaml")
    path = tmp_path / "settings.yaml"
    path.write_text(
        "input_dir: in\noutput_dir: out\nmonth: 2025-04\nbusiness_rules:\n  dedup: first_order\n"
    )
    settings = Settings.from_file(str(path))
    assert (settings.month, settings.rules.dedup, settings.summary_csv.separator) == (
        "2025-04",
        "first_order",
        ";",
    )


def test_example_settings_match_defaults():
    pytest.importorskip("yaml")
    example = Settings.from_file(
        str(Path(__file__).parents[1] / "settings.example.yaml")
    )
    assert example == Settings(example.input_dir, example.output_dir)


@pytest.mark.parametrize(
    "mistake",
    [
        {"csv_separator": ";"},
        {"csv_sep": ";;"},
        {"csv_encoding": "base64"},
        {"csv_float_format": "%g"},
        {"month": "2025-13"},
        {"output_columns": ["town"]},
        {"input_files": {"orders_pattern": "orders.json"}},
        {"business_rules": {"dedup": "last"}},
        {"business_rules": {"strict_dates": "false"}},
    ],
    ids=json.dumps,
)
def test_rejects_invalid_settings(mistake):
    with pytest.raises(ValueError):
        Settings.from_mapping({"input_dir": "in", "output_dir": "out", **mistake})
