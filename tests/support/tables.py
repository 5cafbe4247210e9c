"""Helpers for building input tables from Python rows. All IDs, cities and amounts are synthetic."""

import os
import time
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.schemas import INPUT_TABLES


def item(qty=1, price=1.0, sku="A") -> dict:
    return {"qty": qty, "sku": sku, "unit_price": price}


def record(order_id="O1", *lines, **fields) -> dict:
    """Build a paid web order for customer C1, with ``fields`` overriding the defaults."""
    return {
        "order_id": order_id,
        "customer_id": "C1",
        "channel": "web",
        "created_at": "2025-03-01 10:00:00",
        "payment_status": "paid",
        "items": list(lines) or [item()],
        "source_file": "orders_2025-03-01.json",
        **fields,
    }


def customer(customer_id="C1", city="Avonlea", is_active="true") -> dict:
    return {"customer_id": customer_id, "city": city, "is_active": is_active}


def refund(order_id="O1", amount="-1.00", created_at="2025-03-05") -> dict:
    return {"order_id": order_id, "amount": amount, "created_at": created_at}


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    if name == "order_records":
        rows = [{"record_pos": position, **row} for position, row in enumerate(rows)]
    return pa.Table.from_pylist(rows, to_arrow_schema(INPUT_TABLES[name]))


def make_input_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def make_df(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    """Create a JVM-backed DataFrame via Arrow, so evaluating it does not start a Python worker."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``data_dir`` as Parquet and return its path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            data_dir / f"{name}.parquet",
            row_group_size=200,
        )
    return str(data_dir)


def add_file(data_dir: Path, name: str, rows: list[dict], days_old: int = 0) -> None:
    """Add a Parquet part file to a table directory, backdating its modification time by ``days_old`` days."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(make_arrow_table(name, rows), path)
    os.utime(path, (0, time.time() - days_old * 86_400))


def write_landing_files(files: list[dict], landing_dir: Path) -> str:
    """Write each row of a ``landing_files`` table as a file under ``landing_dir``."""
    for file in files:
        path = landing_dir / file["path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["content"].encode())
    return str(landing_dir)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        else:
            connection.register(name, make_arrow_table(name, []))
    return connection
