"""Union, compare and clean full exports of the customer table."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.flags import TRUE_VALUES
from tillroll.operators.compare import compare_tables, require_same_schema
from tillroll.operators.custom import apply_scalar_udf
from tillroll.operators.unions import union_by_position
from tillroll.plans.steps.customers import clean_customers
from tillroll.schemas import CUSTOMER
from tillroll.sources.tables import read_table


def export_history(exports: Sequence[DataFrame]) -> DataFrame:
    """Union the raw exports by column position, adding a 1-based ``export_no``."""
    numbered = [
        export.select(F.lit(export_no), "*")
        for export_no, export in enumerate(exports, start=1)
    ]
    return union_by_position(numbered).toDF("export_no", *CUSTOMER.names)


def export_differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return customer ids whose row count, city or active status differs. Flags are normalized before comparison."""
    require_same_schema(old, new)
    old, new = (
        clean_customers(df).withColumn("active_rows", F.col("is_active").cast("int"))
        for df in (old, new)
    )
    differences = compare_tables(old, new, ["customer_id"], {"active_rows": 0})
    return differences.replace("attributes", "values", subset="difference").fillna(0)


def is_active_word(text: str | None) -> bool:
    """Parse a single active flag value with the default rule, for use as a scalar UDF."""
    return text is not None and text.strip().lower() in TRUE_VALUES


def _read_customer_exports(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name, as_stored=True)
        for name in ("customer_records", "customer_refresh")
    ]


def append_customer_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the two customer exports into one history. Fails if their column types or counts differ."""
    return export_history(_read_customer_exports(spark, data_dir))


def compare_customer_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the customers that differ between the two exports. Fails if their schemas differ."""
    return export_differences(*_read_customer_exports(spark, data_dir))


def customers_custom_flag_rule(
    spark: SparkSession,
    data_dir: str,
    rule: Callable[[str | None], object] = is_active_word,
    result_type: str = "boolean",
) -> DataFrame:
    """Parse the active flag by applying ``rule`` as a scalar UDF, keeping the raw value in ``is_active_raw``."""
    customers = read_table(spark, data_dir, "customer_records").withColumnRenamed(
        "is_active", "is_active_raw"
    )
    return apply_scalar_udf(
        customers, "is_active_raw", rule, result_type, into="is_active"
    )
