"""An output directory with atomic, manifest-based commits.

Overwriting a directory in place leaves it empty or partially written if the job fails, and cannot update two
outputs atomically. Instead, every write goes to a new subdirectory, and a release commits by adding a manifest,
``_releases/<number>.json``, that lists the current paths of every output. Readers use the highest-numbered
manifest. Uncommitted writes are therefore never visible, and published files are never modified or deleted.

A store supports only one writer at a time.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from posixpath import basename, dirname
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.errors import SchemaMismatchError, MissingInputError
from tillroll.filesystem import Folder
from tillroll.operators.balance import source_bytes
from tillroll.sinks.segments import (
    TOMBSTONE_COLUMN,
    VERSION_COLUMN,
    get_latest_versions,
    count_segments_to_compact,
    drop_tombstones,
)
from tillroll.workspace import new_output_dir

DEFAULT_PARTITION = "all"

# Segments with less input than this are rebalanced to avoid small files. Larger ones skip the shuffle.
_LARGE_SEGMENT_BYTES = 64 << 20


class Partitioning(NamedTuple):
    """A partition spec: a column name not already in the table, and a non-null date or integer expression."""

    name: str
    value: Column


class Store:
    """A collection of named outputs under one root directory."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._folder = Folder(spark, location)
        self.location = self._folder.location
        self._releasing = False
        self._state: dict[str, Any] = {
            "release": 0,
            "outputs": {},
            "schemas": {},
            "keys": {},
            "marks": {},
        }
        if manifests := self._folder.find("_releases/*.json"):
            self._state |= json.loads(self._folder.read_text(manifests[-1]))

    @classmethod
    def for_job(
        cls, spark: SparkSession, output_dir: str | None, job_name: str
    ) -> Store:
        """Open the store at ``output_dir``, or create one in the shared working directory if it is ``None``."""
        return cls(spark, output_dir or new_output_dir(spark, job_name))

    def __contains__(self, name: str) -> bool:
        return name in self._state["outputs"]

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self._state["outputs"]))

    @property
    def marks(self) -> dict[str, Any]:
        """Metadata committed with a release, such as the last applied batch."""
        return self._state["marks"]

    def paths(self, name: str, partitions: Collection[str] | None = None) -> list[str]:
        """Return an output's current directories or files, optionally limited to the given partitions."""
        if name not in self:
            raise MissingInputError(
                f"nothing has been published as {name} in {self.location}"
            )
        parts = sorted(self._state["outputs"][name].items())
        return [
            self._folder.path(path)
            for key, path in parts
            if partitions is None or key in partitions
        ]

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot of a table. Later releases do not affect the returned DataFrame."""
        if name in self._state["keys"]:
            return drop_tombstones(self._latest(name, self._parts(name)))
        return self._stored(name, partitions)

    def segments(self, name: str, keys: Sequence[str]) -> DataFrame:
        """Read all stored row versions of a keyed table."""
        self._require_keys(name, keys)
        return self._stored(name)

    @contextmanager
    def release(self) -> Iterator[None]:
        """Commit all writes in the block atomically. Nested blocks join the outer release."""
        if self._releasing:
            yield
            return
        previous_state = copy.deepcopy(self._state)
        self._releasing = True
        self._state["release"] += 1
        try:
            yield
            manifest_path = f"_releases/{self._state['release']:010d}.json"
            self._folder.publish_text(manifest_path, json.dumps(self._state, indent=1))
        except BaseException:
            self._state = previous_state
            raise
        finally:
            self._releasing = False

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return a DataFrame that reads the written data."""
        with self.release():
            self.register(name, {DEFAULT_PARTITION: self._write(name, df)})
            self._state["keys"].pop(name, None)
        return self.read(name)

    def append(self, name: str, df: DataFrame, label: str | None = None) -> None:
        """Append rows to a table. A ``label`` makes them readable separately; otherwise small parts are compacted."""
        self._require_keys(name, ())
        with self.release():
            self.register(
                name,
                {
                    label
                    or self.next_part(name): self._write(name, df.hint("rebalance"))
                },
                instead_of=(),
            )
            if not label and (parts := self.parts_to_merge(name)):
                compacted_dir = self._write(
                    name, self._stored(name, parts).hint("rebalance")
                )
                self.register(name, {parts[-1]: compacted_dir}, instead_of=parts)

    def add_segment(
        self, name: str, changes_df: DataFrame, keys: Sequence[str]
    ) -> None:
        """Append a segment of new row versions to a keyed table (see ``sinks.keyed``), compacting if needed."""

        def write_segment(df: DataFrame) -> str:
            is_large = (source_bytes(df) or 0) >= _LARGE_SEGMENT_BYTES
            return self._write(
                name,
                (df if is_large else df.hint("rebalance")).sortWithinPartitions(*keys),
            )

        self._require_keys(name, keys)
        with self.release():
            part, self._state["keys"][name] = self.next_part(name), list(keys)
            self.register(
                name,
                {
                    part: write_segment(
                        changes_df.withColumn(VERSION_COLUMN, F.lit(int(part)))
                    )
                },
                instead_of=(),
            )
            if parts := self.parts_to_merge(name):
                # Tombstones must be retained while an older segment may still contain the key.
                should_retain = ~F.col(TOMBSTONE_COLUMN) | F.lit(
                    parts != self._parts(name)
                )
                self.register(
                    name,
                    {
                        part: write_segment(
                            self._latest(name, parts).filter(should_retain)
                        )
                    },
                    instead_of=parts,
                )

    def next_part(self, name: str) -> str:
        """Return the next sequential part label for an output."""
        return f"{int(max(self._parts(name), default=0)) + 1:010d}"

    def parts_to_merge(self, name: str) -> list[str]:
        """Return the newest numbered parts of an output that are due for compaction, if any."""
        parts = self._parts(name)
        count = count_segments_to_compact(
            [self._folder.size(self._state["outputs"][name][part]) for part in parts]
        )
        return parts[len(parts) - count :]

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partitioning: Partitioning,
        partitions: Collection[str] | None = None,
    ) -> None:
        """Overwrite a partitioned table, or only the given ``partitions``. Partitions left empty are dropped."""
        prefix = f"{partitioning.name}="
        if partitions is not None and not all(
            basename(path).startswith(prefix) for path in self.paths(name)
        ):
            raise SchemaMismatchError(
                f"{name} in {self.location} is not partitioned by {partitioning.name}"
            )
        with self.release():
            folder = Folder(self.spark, self._write(name, df, partitioning))
            parts = {
                part.removeprefix(prefix): folder.path(part)
                for part in folder.find(f"{prefix}*")
            }
            self.register(name, parts, instead_of=partitions)
            self._state["keys"].pop(name, None)

    def new_folder(self, name: str) -> str:
        """Return a unique directory path for an output. Files written there are not visible until registered."""
        return self._folder.path(
            f"{name}/{self._state['release']:010d}-{uuid.uuid4().hex[:8]}"
        )

    def register(
        self,
        name: str,
        parts: Mapping[str, str],
        instead_of: Collection[str] | None = None,
    ) -> None:
        """Register written paths as current parts of an output, replacing those in ``instead_of`` (default: all)."""
        with self.release():
            current_parts = self._state["outputs"].get(name, {})
            retained_parts = (
                {}
                if instead_of is None
                else {
                    key: path
                    for key, path in current_parts.items()
                    if key not in instead_of
                }
            )
            new_parts = {
                key: path.removeprefix(f"{self.location}/")
                for key, path in parts.items()
            }
            self._state["outputs"][name] = retained_parts | new_parts

    def superseded(self) -> list[str]:
        """Return the paths not referenced by the current release, so a retention policy can expire them.

        Paths that a later release may still be writing are excluded.
        """
        current_paths = {
            path for parts in self._state["outputs"].values() for path in parts.values()
        }
        current_parent_dirs = set(map(dirname, current_paths))
        candidates = []
        for folder in self._folder.find(f"*/{'[0-9]' * 10}-{'[0-9a-f]' * 8}"):
            if int(basename(folder).partition("-")[0]) <= self._state["release"]:
                candidates += (
                    self._folder.find(f"{folder}/[a-z]*")
                    if folder in current_parent_dirs
                    else [folder]
                )
        return [
            self._folder.path(path) for path in candidates if path not in current_paths
        ]

    def _parts(self, name: str) -> list[str]:
        return sorted(
            part for part in self._state["outputs"].get(name, ()) if part.isdigit()
        )

    def _stored(
        self, name: str, partitions: Collection[str] | None = None
    ) -> DataFrame:
        paths = self.paths(name, partitions)
        return self.spark.read.schema(
            StructType.fromJson(self._state["schemas"][name])
        ).parquet(*paths)

    def _latest(self, name: str, parts: Sequence[str]) -> DataFrame:
        df = self._stored(name, parts)
        return (
            get_latest_versions(
                df, self._stored(name, parts[1:]), self._state["keys"][name]
            )
            if parts[1:]
            else df
        )

    def _require_keys(self, name: str, keys: Sequence[str]) -> None:
        if name in self and self._state["keys"].get(name, []) != list(keys):
            raise SchemaMismatchError(
                f"{name} in {self.location} was written by a job that lays it out differently"
            )

    def _write(
        self, name: str, df: DataFrame, partitioning: Partitioning | None = None
    ) -> str:
        path = self.new_folder(name)
        if partitioning:
            df.withColumn(partitioning.name, partitioning.value).write.partitionBy(
                partitioning.name
            ).parquet(path)
        else:
            df.write.parquet(path)
        self._state["schemas"][name] = df.schema.jsonValue()
        return path
