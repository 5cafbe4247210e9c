"""CSV writers for rejected line items, daily summaries and the consolidated summary."""

from collections.abc import Collection, Sequence
from posixpath import basename

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation
from pyspark.sql import functions as F

from tillroll.errors import DataQualityError
from tillroll.filesystem import Folder
from tillroll.functions.encodings import charset, row_is_encodable
from tillroll.functions.money import format_money
from tillroll.operators.balance import shuffle_partitions
from tillroll.schemas import REJECT, SUMMARY_COLUMNS, SUMMARY_KEYS, SUMMARY_MONEY
from tillroll.settings import COMMA_CSV, SUMMARY_CSV, CsvFormat
from tillroll.sinks.store import DEFAULT_PARTITION, Store
from tillroll.sources.exports import read_rejects

REJECTS_OUTPUT = "rejects_items"
DAILY_SUMMARY_OUTPUT = "daily_summary"
CONSOLIDATED_SUMMARY_OUTPUT = "daily_summary_all"

_REJECTS_ENCODING_KEY = "encoding of the rejects"


def write_rejects(
    store: Store,
    rejects_df: DataFrame,
    append: bool = False,
    encoding: str = COMMA_CSV.encoding,
) -> int:
    """Overwrite the rejects, even with an empty DataFrame, or ``append`` to them. Return the number of rows written."""
    observation = Observation()
    csv = CsvFormat(encoding=encoding)
    require_encodable(rejects_df, csv)
    with store.release():
        part = store.next_part(REJECTS_OUTPUT)
        output_dir = store.new_folder(REJECTS_OUTPUT)
        _build_csv_writer_with_header(
            rejects_df.select(*REJECT.names).observe(
                observation, F.count("*").alias("lines")
            ),
            csv,
        ).csv(output_dir)
        store.register(
            REJECTS_OUTPUT, {part: output_dir}, instead_of=() if append else None
        )
        store.marks[_REJECTS_ENCODING_KEY] = encoding
        if append and (parts := store.parts_to_merge(REJECTS_OUTPUT)):
            copy_rejects(
                store, compacted_dir := store.new_folder(REJECTS_OUTPUT), parts
            )
            store.register(REJECTS_OUTPUT, {part: compacted_dir}, instead_of=parts)
    return observation.get["lines"]


def copy_rejects(
    store: Store, output_dir: str, parts: Collection[str] | None = None
) -> None:
    """Copy the stored rejects to a new directory, optionally limited to the given parts."""
    csv = CsvFormat(encoding=store.marks[_REJECTS_ENCODING_KEY])
    _build_csv_writer_with_header(
        read_rejects(store.spark, store.paths(REJECTS_OUTPUT, parts), csv).hint(
            "rebalance"
        ),
        csv,
    ).csv(output_dir)


def require_encodable(df: DataFrame, csv: CsvFormat) -> None:
    """Raise ``DataQualityError`` if any row contains a character that the encoding cannot represent."""
    if not csv.is_unicode and (
        invalid_row := df.filter(~row_is_encodable(df, csv)).first()
    ):
        raise DataQualityError(f"{csv.encoding} cannot hold the text of {invalid_row}")


def write_daily_csv(
    store: Store,
    summary_df: DataFrame,
    csv: CsvFormat = SUMMARY_CSV,
    columns: Sequence[str] = SUMMARY_COLUMNS,
    only: Collection[str] | None = None,
) -> None:
    """Overwrite all ``daily_summary_YYYYMMDD.csv`` files, or just those for the ISO dates in ``only``.

    Dates are written in parallel, each sorted by city and channel. Dates with no rows produce no file.
    """
    require_encodable(summary_df.select(*columns), csv)
    daily_df = (
        summary_df.withColumn(
            "day", F.coalesce(F.col("date").cast("string"), F.lit("undated"))
        )
        .repartition(shuffle_partitions(store.spark), "day")
        .sortWithinPartitions("day", *_summary_sort_order())
        .select(*_format_columns(columns, csv), "day")
    )
    with store.release():
        folder = Folder(store.spark, store.new_folder(DAILY_SUMMARY_OUTPUT))
        paths_by_day = {}
        with folder.staging() as staging_dir:
            _build_csv_writer_with_header(daily_df, csv).mode("append").partitionBy(
                "day"
            ).csv(folder.path(staging_dir))
            for part_file in folder.find(f"{staging_dir}/day=*/part-*"):
                day = part_file.split("/")[1].removeprefix("day=")
                name = f"daily_summary_{day.replace('-', '')}.csv"
                folder.rename(part_file, name)
                paths_by_day[day] = folder.path(name)
        store.register(DAILY_SUMMARY_OUTPUT, paths_by_day, instead_of=only)


def write_summary_csv(
    store: Store,
    summary_df: DataFrame,
    csv: CsvFormat = SUMMARY_CSV,
    columns: Sequence[str] = SUMMARY_COLUMNS,
) -> None:
    """Overwrite ``daily_summary_all.csv`` by writing sorted part files in parallel and concatenating them."""
    require_encodable(summary_df.select(*columns), csv)
    sorted_df = summary_df.orderBy(*_summary_sort_order()).select(
        *_format_columns(columns, csv)
    )
    header = (csv.byte_order_mark + csv.separator.join(columns) + "\n").encode(
        csv.codec
    )
    name = f"{CONSOLIDATED_SUMMARY_OUTPUT}.csv"
    with store.release():
        folder = Folder(store.spark, store.new_folder(CONSOLIDATED_SUMMARY_OUTPUT))
        with folder.staging() as staging_dir:
            _build_csv_writer(sorted_df, csv).mode("append").csv(
                folder.path(staging_dir)
            )
            part_files = sorted(
                folder.find(f"{staging_dir}/part-*"), key=_parse_part_number
            )
            folder.write(name, header, followed_by=map(folder.path, part_files))
        store.register(
            CONSOLIDATED_SUMMARY_OUTPUT, {DEFAULT_PARTITION: folder.path(name)}
        )


def _build_csv_writer(df: DataFrame, csv: CsvFormat) -> DataFrameWriter:
    """Return a writer with RFC 4180 quoting, LF line endings, no whitespace trimming and one file per task."""
    return df.write.options(
        sep=csv.separator,
        encoding=charset(df.sparkSession, csv),
        escape='"',
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=0,
    )


def _build_csv_writer_with_header(df: DataFrame, csv: CsvFormat) -> DataFrameWriter:
    """Return a writer that emits a header. Any BOM is prepended to the first column name so it starts each file."""
    first_column = df.columns[0]
    return _build_csv_writer(
        df.withColumnRenamed(first_column, csv.byte_order_mark + first_column), csv
    ).option("header", True)


def _summary_sort_order() -> list[Column]:
    return [F.asc_nulls_last(key) for key in SUMMARY_KEYS]


def _format_columns(columns: Sequence[str], csv: CsvFormat) -> list[Column]:
    def format_column(name: str) -> Column:
        if name in SUMMARY_MONEY:
            return format_money(F.col(name), csv.decimals)
        # Convert empty strings to null, since Spark quotes empty strings but leaves nulls unquoted.
        return F.nullif(F.col(name).cast("string"), F.lit(""))

    return [format_column(name).alias(name) for name in columns]


def _parse_part_number(path: str) -> int:
    return int(basename(path).split("-")[1])
