"""Backfill of the monthly job over all historical months, with one output folder per month."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.errors import MissingInputError
from tillroll.filesystem import Folder
from tillroll.functions.dates import parse_order_file_date
from tillroll.functions.money import cast_decimals_to_double
from tillroll.operators.unions import union_by_name
from tillroll.plans.sales.order_table import ORDER_TABLE
from tillroll.plans.sales.refresh import (
    SALES_OUTPUTS,
    build_validated_orders,
    publish_sales,
)
from tillroll.plans.sales.summary import SUMMARY_TABLE
from tillroll.session import run_concurrently
from tillroll.sinks.addresses import REJECTS_FOLDER, export_current_outputs
from tillroll.sinks.store import Store
from tillroll.sources.exports import read_rejects, read_summary_csv
from tillroll.sources.tables import read_sales_inputs
from tillroll.workspace import new_output_dir

UNDATED = "undated"

_MONTH_BATCH_SIZE = 6


def backfill(
    records: DataFrame,
    customers: DataFrame,
    refunds: DataFrame,
    output_dir: str,
    months: Sequence[str] = (),
) -> None:
    """Publish all five outputs for each month, or only for the given ``months``, to ``<output_dir>/<month>/``.

    A record is assigned to the month of its daily file, falling back to ``undated``. Each month is deduplicated
    independently, so an order resent in another month counts in both.
    """
    spark = records.sparkSession
    source = F.col("source_file")
    file_month = F.coalesce(
        F.left(parse_order_file_date(source).cast("string"), F.lit(7)), F.lit(UNDATED)
    )

    def publish_month(month: str, first_file: str, last_file: str) -> None:
        # The file name range is pushed down to the scan; the derived month predicate cannot be.
        month_records = records.filter(
            source.between(first_file, last_file) & (file_month == month)
        )
        store = Store(spark, f"{output_dir}/_months/{month}")
        publish_sales(
            store,
            month_records,
            build_validated_orders(month_records, customers),
            customers,
            refunds,
        )
        export_current_outputs(store, SALES_OUTPUTS, f"{output_dir}/{month}")

    file_ranges = (
        records.select(source)
        .distinct()
        .groupBy(file_month)
        .agg(F.min(source), F.max(source))
        .collect()
    )
    if missing := set(months).difference(month for month, _, _ in file_ranges):
        raise MissingInputError(f"there are no records of {', '.join(sorted(missing))}")
    steps = [
        partial(publish_month, *row)
        for row in sorted(file_ranges)
        if not months or row[0] in months
    ]
    for start in range(0, len(steps), _MONTH_BATCH_SIZE):
        run_concurrently(spark, *steps[start : start + _MONTH_BATCH_SIZE])


def backfill_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read back the exported outputs and return the row count, gross and net per ``month`` and output ``name``."""
    folder = Folder(spark, output_dir)
    month_glob = f"{{[0-9][0-9][0-9][0-9]-[0-9][0-9],{UNDATED}}}"
    gross = F.col("gross_revenue_eur").alias("gross_eur")
    net = F.col("net_revenue_eur").alias("net_eur")

    def read_parquet(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
        return spark.read.schema(
            "gross_revenue_eur decimal(38,2), net_revenue_eur decimal(38,2)"
        ).parquet(*paths)

    def read_outputs(
        pattern: str, reader: Callable, *amounts: Column, is_file: bool = False
    ) -> DataFrame:
        paths = folder.find(f"{month_glob}/{pattern}")
        parts = F.slice(F.split("_metadata.file_path", "/"), -2 if is_file else -3, 2)
        rows = reader(spark, list(map(folder.path, paths))).select(
            parts.alias("at"), F.lit(1).alias("rows"), *amounts
        )
        # Add a row of zeros per path so that empty outputs still appear in the totals.
        listed_paths = F.explode(
            F.lit([path.split("/") for path in paths]).cast("array<array<string>>")
        )
        return rows.union(
            spark.range(1).select(listed_paths, *(F.lit(0) for _ in rows.columns[1:]))
        )

    rows = union_by_name(
        [
            read_outputs(SUMMARY_TABLE, read_parquet, gross, net),
            read_outputs(
                "daily_summary_{all,[0-9]*[0-9]}.csv",
                read_summary_csv,
                gross,
                net,
                is_file=True,
            ),
            read_outputs(ORDER_TABLE, read_parquet, gross),
            read_outputs(REJECTS_FOLDER, read_rejects),
        ]
    )
    return rows.groupBy(
        F.col("at")[0].alias("month"), F.col("at")[1].alias("name")
    ).agg(
        F.sum("rows").alias("row_count"),
        F.sum("gross_eur").alias("gross_eur"),
        F.sum("net_eur").alias("net_eur"),
    )


def monthly_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    months: tuple[str, ...] = (),
) -> DataFrame:
    """Backfill all or selected months to fixed paths, and return totals for every month in the output folder."""
    output_dir = output_dir or new_output_dir(spark, "monthly_backfill")
    backfill(*read_sales_inputs(spark, data_dir), output_dir, months)
    return cast_decimals_to_double(backfill_totals(spark, output_dir))
