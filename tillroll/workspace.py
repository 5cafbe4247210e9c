"""Working space in the folder that the cluster shares, named by ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillroll.filesystem import Folder

_scratch_folders: dict[str, str] = {}
_block_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temporary folder in local mode only."""
    sc = spark.sparkContext
    if (
        location := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return location
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return Path(_get_temp_folder().name).as_uri()


@cache
def _get_temp_folder() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary folder that is deleted on exit."""
    return tempfile.TemporaryDirectory(prefix="tillroll-", ignore_cleanup_errors=True)


def new_output_dir(spark: SparkSession, job_name: str) -> str:
    """Return a unique output path for a job run without an explicit output directory."""
    return f"{get_checkpoint_folder(spark)}/tillroll/{job_name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet on shared storage and read it back. The files are deleted when the application ends.

    This truncates the lineage, makes the result resilient to executor loss, and gives the planner size statistics.
    """
    spark = df.sparkSession
    path = f"{_block_folder.get() or _get_scratch_folder(spark)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived_results(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in this context on exit, so streaming queries do not accumulate temporary files."""
    folder = Folder(spark, _get_scratch_folder(spark))
    with folder.staging() as staging_name:
        token = _block_folder.set(folder.path(staging_name))
        try:
            yield
        finally:
            _block_folder.reset(token)


def _get_scratch_folder(spark: SparkSession) -> str:
    checkpoint_folder = get_checkpoint_folder(spark)
    if checkpoint_folder not in _scratch_folders:
        _scratch_folders[checkpoint_folder] = Folder(
            spark, f"{checkpoint_folder}/tillroll"
        ).scratch()
    return _scratch_folders[checkpoint_folder]
