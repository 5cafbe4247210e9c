"""Union helpers with the schema checks that Spark's built-in unions omit."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from tillroll.errors import SchemaMismatchError


def deduplicate_column_names(names: Iterable[str], taken: Iterable[str]) -> list[str]:
    """Append underscores to column names that collide, case-insensitively, with each other or with ``taken``."""
    seen = {name.lower() for name in taken}
    unique_names = []
    for name in names:
        while name.lower() in seen:
            name += "_"
        seen.add(name.lower())
        unique_names.append(name)
    return unique_names


def union_by_name(tables: Sequence[DataFrame]) -> DataFrame:
    """Union tables by column name, keeping duplicate rows.

    Missing columns are filled with nulls. A column that is a string in any table is cast to string in all,
    because Spark would otherwise try to coerce the strings to numbers.
    """
    is_string = defaultdict(bool)
    for table in tables:
        for field in table.schema:
            is_string[field.name] |= isinstance(field.dataType, StringType)
    aligned = [
        t.withColumns(
            {name: t[name].cast("string") for name in t.columns if is_string[name]}
        )
        for t in tables
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), aligned
    )


def union_by_position(tables: Sequence[DataFrame]) -> DataFrame:
    """Union tables by column position, using the first table's column names. Column types must match exactly."""
    column_types = {
        tuple(data_type for _, data_type in table.dtypes) for table in tables
    }
    if len(column_types) > 1:
        raise SchemaMismatchError(
            f"the tables differ in the number or types of their columns: {sorted(column_types)}"
        )
    return reduce(lambda left, right: left.union(right), tables)
