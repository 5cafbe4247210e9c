"""Incremental loads are idempotent, recover from failure, rewrite only affected data and match the batch result."""

import pytest
from pyspark.sql import functions as F

from tests.support.checks import assert_matches_sql, assert_rows_equal
from tests.support.tables import (
    customer,
    make_input_df,
    item,
    read_rows,
    record,
    refund,
    write_tables,
)
from tillroll.functions.money import cast_decimals_to_double
from tillroll.plans.incremental import restatement
from tillroll.plans.incremental.customer_table import customer_refresh_upsert
from tillroll.plans.incremental.order_deliveries import apply_order_delivery
from tillroll.plans.incremental.restatement import RestatableSummary
from tillroll.sinks.store import Store
from tillroll.sources.exports import read_numbered_records
from tillroll.sources.tables import read_table, read_tables


def test_order_deliveries_upsert_delete_and_skip_blocked_orders(spark, tmp_path):
    customers_df = make_input_df(spark, "customer_records", [customer()])

    def apply_delivery(delivery_id, *records):
        store = Store(spark, str(tmp_path))
        rows = [{**row, "source_file": f"delivery {delivery_id}"} for row in records]
        apply_order_delivery(
            store,
            delivery_id,
            make_input_df(spark, "order_records", rows),
            customers_df,
        )
        return store

    backdated = {"created_at": "2025-02-01"}
    first_store = apply_delivery(
        1,
        record("replaced"),
        record("deleted"),
        record("untouched"),
        record("blocked", customer_id="C9"),
    )
    late_records = (
        record("replaced", item(2), **backdated),
        record("deleted", channel=None, **backdated),
        record("blocked"),
        record("new"),
    )
    second_store = apply_delivery(2, *late_records)
    assert_rows_equal(
        second_store.read("orders_clean").select("order_id", "items_sold", "delivery"),
        [("replaced", 2, 2), ("untouched", 1, 1), ("new", 1, 2)],
    )
    assert set(first_store.paths("orders_clean")) & set(
        second_store.paths("orders_clean")
    )
    assert apply_delivery(2, *late_records).paths("orders_clean") == second_store.paths(
        "orders_clean"
    )


def test_customer_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    first_run_df = customer_refresh_upsert(spark, awkward_dir, str(tmp_path))
    second_run_df = customer_refresh_upsert(spark, awkward_dir, str(tmp_path))
    assert_rows_equal(
        second_run_df.drop("change"), first_run_df.drop("change").collect()
    )
    assert {row.change for row in second_run_df.collect()} == {"unchanged", "absent"}


@pytest.fixture
def published(spark, tmp_path) -> Store:
    store = Store(spark, str(tmp_path))
    RestatableSummary(store).publish(
        make_input_df(
            spark,
            "order_records",
            [record("O1"), record("O2", created_at="2025-03-02")],
        ),
        make_input_df(spark, "customer_records", [customer()]),
        make_input_df(spark, "refund_records", [refund("O1", "-0.004")]),
    )
    return store


def test_refund_delivery_is_idempotent_and_rewrites_only_affected_dates(
    spark, published, monkeypatch
):
    def apply_delivery():
        store = Store(spark, published.location)
        late_refunds_df = make_input_df(
            spark,
            "refund_records",
            [refund("O1", "-0.004"), refund("O2", "junk"), refund("unknown")],
        )
        return store, RestatableSummary(store).apply_refunds("week 10", late_refunds_df)

    def interrupt_write(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(restatement, "write_daily_csv", interrupt_write)
        apply_delivery()
    for _ in range(2):
        store, changes_df = apply_delivery()
        assert_rows_equal(
            cast_decimals_to_double(
                changes_df.select(F.day("date"), "new.refunds_eur")
            ),
            [(1, -0.01)],
        )
    for output in ("daily_city_sales", "daily_summary"):
        assert [
            old == new for old, new in zip(published.paths(output), store.paths(output))
        ] == [False, True]


def test_customer_export_restates_only_when_normalized_values_change(spark, published):
    def apply_delivery(delivery_id, row):
        return RestatableSummary(published).apply_customers(
            delivery_id, make_input_df(spark, "customer_records", [row])
        )

    assert apply_delivery("respelled", customer(is_active=" Y")).isEmpty()
    assert apply_delivery("deactivated", customer(is_active="no")).count() == 2
    assert (
        published.read("daily_city_sales").isEmpty()
        and published.paths("daily_summary") == []
    )


def test_mixed_deliveries_match_batch_summary_and_export(spark, awkward_dir, tmp_path):
    refunds = read_rows(awkward_dir, "refund_records")
    refund_batches = [
        make_input_df(spark, "refund_records", refunds[start::3]) for start in range(3)
    ]
    store = Store(spark, str(tmp_path / "out"))
    summary = RestatableSummary(store)
    summary.publish(
        *read_tables(spark, awkward_dir, "order_records", "customer_records"),
        refund_batches[0],
    )
    summary.apply_refunds("second", refund_batches[1])
    summary.apply_customers(
        "refresh", read_table(spark, awkward_dir, "customer_refresh")
    )
    summary.apply_refunds("third", refund_batches[2])

    batch_input_dir = write_tables(
        tmp_path / "final",
        order_records=read_rows(awkward_dir, "order_records"),
        customer_records=read_rows(awkward_dir, "customer_refresh"),
        refund_records=refunds,
    )
    assert_matches_sql(
        cast_decimals_to_double(store.read("daily_city_sales")),
        batch_input_dir,
        "daily_city_sales",
    )
    assert_matches_sql(
        read_numbered_records(spark, store.paths("daily_summary")),
        batch_input_dir,
        "daily_summary_export",
    )
