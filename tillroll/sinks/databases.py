"""Publish tables to the Spark catalog or a JDBC database."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillroll.sinks.store import Store

_MAX_JDBC_CONNECTIONS = 16


def publish_to_catalog(store: Store, name: str, database: str) -> None:
    """Point the external table ``database.name`` at an unpartitioned table's current files. No data is copied."""
    spark, table = store.spark, f"{database}.{name}"
    (location,) = store.paths(name)
    if spark.catalog.tableExists(table):
        spark.sql(
            "ALTER TABLE IDENTIFIER(:table) SET LOCATION :location",
            {"table": table, "location": location},
        )
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(
            table, path=location, source="parquet", schema=store.read(name).schema
        )


def publish_to_jdbc(
    df: DataFrame, url: str, table: str, options: Mapping[str, str] | None = None
) -> None:
    """Overwrite a database table, writing from the executors over a limited number of connections."""
    properties = {"numPartitions": str(_MAX_JDBC_CONNECTIONS), **(options or {})}
    df.write.jdbc(url, table, mode="overwrite", properties=properties)
