"""Table previews and column profiling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType


def preview(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """Return the first ``n`` rows in ascending order, nulls last, numbered from 1 in ``row_no``."""
    top_rows = df.orderBy(*[F.asc_nulls_last(name) for name in order_by]).limit(n)
    sort_key = F.struct(
        *[expr for name in order_by for expr in (F.isnull(name), F.col(name))]
    )
    sorted_rows = F.sort_array(
        F.collect_list(
            F.struct(sort_key.alias("sort_key"), F.struct(*df.columns).alias("row"))
        )
    )
    numbered = top_rows.agg(sorted_rows.alias("rows")).select(F.posexplode("rows.row"))
    return numbered.select((F.col("pos") + 1).alias("row_no"), "col.*")


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with the table's shape and exact null and distinct counts, even for an empty table.

    ``distinct_count`` excludes nulls, and is null for arrays, structs and maps. The table is scanned once.
    """

    def profile_field(field):
        column = F.col(f"`{field.name}`")
        distinct_count = (
            F.count_distinct(column)
            if isinstance(field.dataType, AtomicType)
            else F.lit(None)
        )
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
            F.count_if(column.isNull()).alias("null_count"),
            distinct_count.cast("bigint").alias("distinct_count"),
        )

    return df.agg(F.array(*map(profile_field, df.schema)).alias("columns")).select(
        F.inline("columns")
    )
