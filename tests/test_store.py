"""Tests for publishing: releases, partitions, CSV output, the catalog and the checkpoint directory."""

from datetime import date
from decimal import Decimal
from unittest.mock import MagicMock

import pytest

from tests.support.checks import local_path
from tests.support.tables import make_df
from tillroll.sinks.databases import publish_to_jdbc
from tillroll.sinks.store import Store
from tillroll.workspace import get_checkpoint_folder

HEADER = "date;city;channel;orders_count;unique_customers;items_sold;gross_revenue_eur;refunds_eur;net_revenue_eur\n"


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "out put"))


def reopen_store(store: Store) -> Store:
    return Store(store.spark, store.location)


def files(store: Store, name: str) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in map(local_path, store.paths(name))}


def make_summary_df(spark, *groups):
    schema = (
        "date date, city string, channel string, orders_count bigint, unique_customers bigint, items_sold bigint, "
        "gross_revenue_eur decimal(38,2), refunds_eur decimal(38,2), net_revenue_eur decimal(38,2)"
    )
    amounts = (Decimal("12345678.5"), Decimal(0), Decimal("12345678.5"))
    return make_df(
        spark,
        [(date(2025, 3, day), city, "web", 2, 1, 3, *amounts) for day, city in groups],
        schema,
    )


def test_publish_to_jdbc_overwrites_table_and_limits_connections():
    mock_df = MagicMock()
    publish_to_jdbc(mock_df, "jdbc:made-up:sales", "orders_clean", {"batchsize": "500"})
    mock_df.write.jdbc.assert_called_once_with(
        "jdbc:made-up:sales",
        "orders_clean",
        mode="overwrite",
        properties={"numPartitions": "16", "batchsize": "500"},
    )


def test_cluster_requires_checkpoint_dir():
    mock_spark = MagicMock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(mock_spark)
