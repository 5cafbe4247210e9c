"""Compare two versions of a table by key."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.errors import SchemaMismatchError
from tillroll.operators.balance import repartition_by_size

_SIDES = ("old", "new")


def require_same_schema(old: DataFrame, new: DataFrame) -> None:
    """Raise ``SchemaMismatchError`` unless both tables have the same column names and types, in any order."""
    if sorted(old.dtypes) != sorted(new.dtypes):
        mismatched_columns = sorted(set(old.dtypes) ^ set(new.dtypes))
        raise SchemaMismatchError(
            f"the tables differ in column names or types: {mismatched_columns}"
        )


def compare_tables(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    tolerances: Mapping[str, Decimal | float],
    has_hot_keys: bool = True,
) -> DataFrame:
    """Return one row per key on which the tables differ. Keys need not be unique, and comparisons are null-safe.

    The columns named in ``tolerances`` are measures: their sums per key may differ by up to the tolerance. All
    other columns are attributes. The result has the keys, ``old_rows``, ``new_rows``, each measure's sum
    as ``old_*`` and ``new_*``, and ``difference``, which is the first match among ``only_old``, ``only_new``,
    ``row_count``, ``values`` (a measure) and ``attributes`` (some combination occurs more often on one side).

    The tables are unioned and aggregated rather than joined, so duplicate keys cause no fan-out. Partial
    aggregation before each of the two shuffles reduces skew from hot keys. It saves nothing when every key has
    few rows, and ``has_hot_keys=False`` gives the same result with a single shuffle of the unaggregated rows.
    """
    require_same_schema(old, new)
    attributes = [
        name for name in old.columns if name not in keys and name not in tolerances
    ]
    combined = old.withColumn("_side", F.lit("old")).unionByName(
        new.withColumn("_side", F.lit("new"))
    )
    if not has_hot_keys:
        combined = repartition_by_size(combined, *keys)
    aggs = {f"{side}_rows": F.count_if(F.col("_side") == side) for side in _SIDES}
    aggs |= {
        f"{side}_{m}": F.sum(F.when(F.col("_side") == side, F.col(m)))
        for m in tolerances
        for side in _SIDES
    }
    per_key = (
        combined.groupBy(*keys, *attributes)
        .agg(*[expr.alias(name) for name, expr in aggs.items()])
        .groupBy(*keys)
        .agg(
            *[F.sum(name).alias(name) for name in aggs],
            F.expr("bool_or(old_rows != new_rows) AS _reshuffled"),
        )
    )
    out_of_tolerance = F.lit(False)
    for measure, tolerance in tolerances.items():
        old_sum = F.col(f"old_{measure}")
        new_sum = F.col(f"new_{measure}")
        out_of_tolerance |= ~old_sum.eqNullSafe(new_sum) & F.coalesce(
            F.abs(old_sum - new_sum) > tolerance, F.lit(True)
        )
    difference = (
        F.when(F.col("new_rows") == 0, "only_old")
        .when(F.col("old_rows") == 0, "only_new")
        .when(F.col("old_rows") != F.col("new_rows"), "row_count")
        .when(out_of_tolerance, "values")
        .when(F.col("_reshuffled"), "attributes")
    )
    return per_key.select(*keys, difference.alias("difference"), *aggs).dropna(
        subset="difference"
    )
