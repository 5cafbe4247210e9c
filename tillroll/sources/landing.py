"""The landing zone for input files: either a directory tree or an archive table with one row per file.

Both backends share the same interface and parsers, so the readers and monthly runs work with either.
Files are matched by name in any subdirectory, using patterns with ``*`` as a wildcard.
"""

import re
from functools import cached_property
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.errors import MissingInputError
from tillroll.filesystem import Folder
from tillroll.functions.csv_text import split_cells, split_records
from tillroll.functions.encodings import decode_content
from tillroll.functions.text import file_name
from tillroll.operators.balance import (
    estimated_bytes,
    join_lookup,
    split_bytes,
    repartition_for_parallelism,
)
from tillroll.settings import CsvFormat
from tillroll.sources.records import read_records
from tillroll.sources.tables import read_table
from tillroll.workspace import materialize

ARCHIVE_TABLE = "landing_files"

_SCHEME_AND_HOST_PATTERN = r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?"


class Landing(Protocol):
    """Interface for reading files from a landing zone."""

    def paths(self, *patterns: str) -> DataFrame:
        """Return the relative ``path`` of each matching file without reading its content."""

    def texts(self, *patterns: str) -> DataFrame:
        """Return the ``path`` and full UTF-8 ``content`` of each matching file."""

    def csv_rows(self, pattern: str, csv: CsvFormat) -> DataFrame:
        """Return one row per CSV record: ``path``, the file's ``header`` array and the record's ``cells`` array.

        Header rows are included so that files without data still appear. They have null ``cells``, and
        ``is_data`` is false.
        """


def open_landing(spark: SparkSession, location: str) -> Landing:
    """Open the ``landing_files`` archive table at ``location``, falling back to the directory's own files."""
    if has_archive(spark, location):
        return LandingArchive(read_table(spark, location, ARCHIVE_TABLE))
    return LandingFolder(spark, location)


def has_archive(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` contains a landing archive table."""
    return bool(Folder(spark, location).find(f"{ARCHIVE_TABLE}.parquet"))


def name_matches(path: Column, *patterns: str) -> Column:
    """Check whether the file name in ``path`` matches any of the patterns (case-sensitive)."""
    alternatives = "|".join(
        ".*".join(map(re.escape, pattern.split("*"))) for pattern in patterns
    )
    return file_name(path).rlike(rf"(?s)\A(?:{alternatives})\z")


def require_file(landing: Landing, source_name: str, *patterns: str) -> None:
    """Raise ``MissingInputError`` if no file matches the patterns."""
    if landing.paths(*patterns).isEmpty():
        expected_names = (
            patterns[0] if len(patterns) == 1 else f"{patterns[0]} to {patterns[-1]}"
        )
        raise MissingInputError(
            f"the input holds no {source_name} file ({expected_names})"
        )


class LandingArchive:
    """A landing zone backed by a table with one row per file and the columns ``path`` and ``content``."""

    def __init__(self, files_df: DataFrame):
        self._files = files_df

    def paths(self, *patterns: str) -> DataFrame:
        return self._matching(patterns).select("path")

    def texts(self, *patterns: str) -> DataFrame:
        return repartition_for_parallelism(
            self._matching(patterns).select("path", "content"), "path"
        )

    def csv_rows(self, pattern: str, csv: CsvFormat) -> DataFrame:
        return _parse_csv_texts(self.texts(pattern), csv)

    def _matching(self, patterns: tuple[str, ...]) -> DataFrame:
        return self._files.filter(name_matches(F.col("path"), *patterns))


class LandingFolder:
    """A landing zone backed by a directory on any Hadoop file system, listed once on first access.

    All methods share that listing, which stays in the JVM. A JSON file is read as one value and must fit in a
    task's memory. CSV files can be any size: those larger than one input split are read by multiple tasks, with
    the same result. Spark cannot read files whose names start with ``_`` or ``.``, but directories with those
    prefixes are supported.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._folder = Folder(spark, location)
        if not self._folder.exists():
            raise MissingInputError(
                f"the input folder does not exist: {self._folder.location}"
            )

    def paths(self, *patterns: str) -> DataFrame:
        return self._listing.filter(name_matches(F.col("path"), *patterns))

    def texts(self, *patterns: str) -> DataFrame:
        return self.texts_where(name_matches(F.col("path"), *patterns))

    def texts_where(self, condition: Column) -> DataFrame:
        """Read files like ``texts``, filtered by a condition on ``path``. Only matching files are opened."""
        scanned_df = self._files.filter(condition).select(
            "path", F.col("content").cast("string")
        )
        # Spark scans skip zero-byte files, so add them back to make empty deliveries detectable.
        empty_files_df = self._listing.filter(condition).join(
            scanned_df.select("path"), "path", "left_anti"
        )
        return scanned_df.unionByName(empty_files_df.withColumn("content", F.lit("")))

    def csv_rows(self, pattern: str, csv: CsvFormat) -> DataFrame:
        files_df = self._files.filter(name_matches(F.col("path"), pattern))
        may_split = "\n".encode(csv.codec) == b"\n" and estimated_bytes(
            self._scan
        ) > split_bytes(self._spark)
        is_large = F.lit(may_split) & (F.col("size") > split_bytes(self._spark))
        content = decode_content(self._spark, F.col("content"), csv).alias("content")
        rows_df = _parse_csv_texts(
            files_df.filter(~is_large).select("path", content), csv
        )
        # Safe to collect: there are fewer large files than scan tasks.
        if large_paths := [
            self._literal(path)
            for (path,) in files_df.filter(is_large).select("path").collect()
        ]:
            records_df = read_records(self._spark, large_paths, csv).withColumn(
                "path", self._relative_path("uri")
            )
            return rows_df.unionByName(_parse_csv_records(records_df, csv))
        return rows_df

    @cached_property
    def _scan(self) -> DataFrame:
        reader = self._spark.read.format("binaryFile").option(
            "recursiveFileLookup", "true"
        )
        scan_df = reader.load(self._literal(""))
        if len(scan_df._jdf.inputFiles()) == self._folder.count_files():
            return scan_df
        # Spark's file listing skips hidden directories unless they are passed as additional root paths.
        return reader.load(
            [self._literal(name) for name in ("", *self._folder.hidden_folders())]
        )

    @cached_property
    def _files(self) -> DataFrame:
        size = F.col("_metadata.file_size").alias("size")
        return self._scan.select(
            self._relative_path("_metadata.file_path"), size, "content"
        )

    @cached_property
    def _listing(self) -> DataFrame:
        jvm = self._spark._jvm
        uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
            self._scan._jdf.inputFiles()
        )
        jvm_dataset = self._spark._jsparkSession.createDataset(
            uris, jvm.org.apache.spark.sql.Encoders.STRING()
        )
        return DataFrame(jvm_dataset.toDF(), self._spark).select(
            self._relative_path("value")
        )

    def _literal(self, name: str) -> str:
        """Return an entry's path with glob characters escaped so that Spark reads it literally."""
        return re.sub(r"([*?\[\]{}\\])", r"\\\1", self._folder.path(name))

    def _relative_path(self, uri_column: str) -> Column:
        encoded_path = F.replace(
            F.regexp_replace(uri_column, _SCHEME_AND_HOST_PATTERN, ""),
            F.lit("+"),
            F.lit("%2B"),
        )
        root = re.sub(_SCHEME_AND_HOST_PATTERN, "", self._folder.location) + "/"
        return F.substr(F.url_decode(encoded_path), F.lit(len(root) + 1)).alias("path")


def _parse_csv_texts(files_df: DataFrame, csv: CsvFormat) -> DataFrame:
    split_df = files_df.select(
        "path", split_records(F.col("content"), csv.separator).alias("records")
    )
    with_header_df = split_df.withColumn(
        "header", split_cells(F.get("records", 0), csv.separator)
    )
    # Use posexplode_outer so Spark does not split each file a second time just to check that it has records.
    records_df = with_header_df.select(
        "path", "header", F.posexplode_outer("records").alias("position", "record")
    )
    return _with_cells(records_df.dropna(subset="position"), F.col("position") > 0, csv)


def _parse_csv_records(records_df: DataFrame, csv: CsvFormat) -> DataFrame:
    trimmed_df = records_df.select(
        "path", "number", F.regexp_replace("record", r"\r\z", "").alias("record")
    )
    non_empty_df = materialize(trimmed_df.filter("record != ''"))
    header = split_cells(F.min_by("record", "number"), csv.separator).alias("header")
    headers_df = materialize(
        non_empty_df.groupBy("path").agg(header, F.min("number").alias("first"))
    )
    return _with_cells(
        join_lookup(non_empty_df, headers_df, "path"),
        F.col("number") > F.col("first"),
        csv,
    )


def _with_cells(records_df: DataFrame, is_data: Column, csv: CsvFormat) -> DataFrame:
    cells = F.when(is_data, split_cells(F.col("record"), csv.separator))
    return records_df.select(
        "path", "header", is_data.alias("is_data"), cells.alias("cells")
    )
