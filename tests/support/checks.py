"""Helpers for comparing results and temporarily overriding Spark session configuration."""

import io
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tests.support.tables import connect_duckdb
from tillroll.statements import load_sql

# Force large-data execution plans on small inputs: disable automatic broadcast joins and use multiple partitions.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.files.maxPartitionBytes": "16k",
    "spark.sql.files.openCostInBytes": "0",
}


def _normalize_row(row: Iterable) -> tuple:
    return tuple(
        f"{value + 0.0:.13g}" if isinstance(value, float) else value for value in row
    )


def assert_rows_equal(actual: DataFrame, expected: Iterable[Iterable]) -> None:
    """Assert that both inputs contain the same rows, including duplicates, ignoring order."""
    actual_rows = Counter(map(_normalize_row, actual.collect()))
    expected_rows = Counter(map(_normalize_row, expected))
    assert (
        actual_rows == expected_rows
    ), f"missing {list(expected_rows - actual_rows)[:3]}, unexpected {list(actual_rows - expected_rows)[:3]}"


def assert_matches_sql(actual: DataFrame, data_dir: str, query_name: str) -> None:
    expected = connect_duckdb(data_dir).sql(load_sql(query_name))
    assert actual.columns == expected.columns
    assert_rows_equal(actual, expected.fetchall())


def fetch_sql_rows(data_dir: str, query_name: str) -> list[dict]:
    relation = connect_duckdb(data_dir).sql(load_sql(query_name))
    return [dict(zip(relation.columns, row)) for row in relation.fetchall()]


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return re.sub(r"#\d+L?", "", stdout.getvalue())


def local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


@contextmanager
def session_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in options}
    for key, value in options.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
