"""Tests that sketch estimates match exact results within their documented error bounds."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tests.support.checks import fetch_sql_rows
from tests.support.tables import read_rows
from tillroll.plans.estimates import sketches


def test_unique_customers(spark, data_dir):
    customers_by_group = defaultdict(list)
    for sale in fetch_sql_rows(data_dir, "sales"):
        day = sale["date"]
        for period in (
            ("day", day),
            ("week", day - timedelta(day.weekday())),
            ("month", day.replace(day=1)),
        ):
            for city in (sale["city"], None):
                customers_by_group[(*period, city)].append(sale["customer_id"])
    rows = sketches.approx_unique_customers(spark, data_dir).collect()
    assert Counter(row[:4] for row in rows) == Counter(
        (*key, len(ids)) for key, ids in customers_by_group.items()
    )
    for row in rows:
        assert row.approx_customers == pytest.approx(
            len(set(customers_by_group[row[:3]])), rel=0.03, abs=1
        )


def test_order_value_percentiles(spark, data_dir):
    groups = defaultdict(list)
    for order in fetch_sql_rows(data_dir, "whole_orders"):
        if order["order_date"]:
            groups[order["order_date"].replace(day=1), order["channel"]].append(
                float(round(order["gross"], 2))
            )
    rows = sketches.approx_order_value_quantiles(spark, data_dir).collect()
    assert Counter(row[:3] for row in rows) == Counter(
        (*key, len(values)) for key, values in groups.items()
    )
    for row in rows:
        values = groups[row[:2]]
        for probability, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            assert estimate in values
            assert sum(value < estimate for value in values) <= (
                probability + 0.002
            ) * len(values)
            assert sum(value <= estimate for value in values) >= (
                probability - 0.002
            ) * len(values)


def assert_hot_keys(rows, counts_by_kind: dict[str, Counter]) -> None:
    for kind, counts in counts_by_kind.items():
        del counts[None]
        total = counts.total()
        rows_by_key = {row.key_value: row for row in rows if row.key_kind == kind}
        assert {
            key for key, count in counts.items() if count >= 0.005 * total
        } <= rows_by_key.keys()
        for key, row in rows_by_key.items():
            assert row.total == total and counts[key] >= 0.004 * total
            assert abs(row.approx_count - counts[key]) <= 0.001 * total


def test_hot_keys(spark, data_dir):
    counts = {
        "customer": Counter(
            row["customer_id"] for row in read_rows(data_dir, "order_records")
        ),
        "sku": Counter(
            line["sku"] for line in fetch_sql_rows(data_dir, "record_lines")
        ),
    }
    assert_hot_keys(sketches.approx_hot_keys(spark, data_dir).collect(), counts)


def test_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 1000 < 5 THEN 'just in' WHEN id % 10000 >= 9961 THEN 'just out' ELSE string(id) END"
    records = spark.range(0, 400_000, numPartitions=4).selectExpr(
        f"{key_expr} AS customer_id",
        "array(named_struct('sku', if(id % 3 = 0, 'a third', string(id)))) AS items",
    )
    rows = sketches.find_heavy_hitters(records).collect()
    keys = (
        records.selectExpr("customer_id AS customer", "items[0].sku AS sku")
        .toArrow()
        .to_pydict()
    )
    assert_hot_keys(rows, {kind: Counter(values) for kind, values in keys.items()})
    assert {row.key_value for row in rows} == {"just in", "a third"}
