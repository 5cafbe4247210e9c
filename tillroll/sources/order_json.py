"""Parse JSON orders from daily files (one array per file) and from feeds of individual records.

Files are parsed in two steps: the array is split into elements, then each element is parsed separately. This gives
every record a position, used as the tiebreaker in deduplication, and isolates invalid records from valid ones.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.functions.json_values import (
    allow_duplicate_keys,
    conforms_to_type,
    extract_raw_elements,
    is_object,
    parse_strict_json,
)
from tillroll.functions.text import is_blank
from tillroll.schemas import ORDER, RECORD_KEY
from tillroll.settings import ORDERS_PATTERN
from tillroll.sources.landing import Landing, require_file

QUARANTINE_TABLE = "order_quarantine"


def with_elements(files_df: DataFrame) -> DataFrame:
    """Parse ``content`` into an ``elements`` column, which is null unless the content is a single valid JSON array."""
    allow_duplicate_keys(files_df.sparkSession)
    return files_df.withColumn(
        "elements", parse_strict_json("content", "array<variant>")
    )


def explode_array_elements(files_df: DataFrame) -> DataFrame:
    """Explode files (``path``, ``content``) into one row per ``element``, with ``source_file`` and ``record_pos``.

    A file with no elements, whether valid or not, produces one row with a null position.
    """
    elements = F.posexplode_outer("elements").alias("record_pos", "element")
    exploded_df = with_elements(files_df).select(
        F.col("path").alias("source_file"), elements
    )
    return exploded_df.withColumn("record_pos", F.col("record_pos").cast("bigint"))


def validate_order_files(files_df: DataFrame) -> DataFrame:
    """Parse and validate order files in batch or streaming mode. Every file produces at least one row.

    Valid records have a typed ``order``. Invalid ones have a ``reason`` and the raw ``text``. The reason is
    ``empty_file`` or ``broken_file`` for a whole file, and ``not_object`` or ``wrong_type`` for an element.
    A file containing an empty array produces a row with neither an order nor a reason.
    """
    content = F.col("content")
    element = F.col("member.elements")
    reason = F.col("member.reasons")
    reasons = F.transform(
        "elements",
        lambda value: F.when(~is_object(value), "not_object").when(
            ~conforms_to_type(value, ORDER), "wrong_type"
        ),
    )
    raw_elements = F.when(
        F.array_size(F.array_compact("reasons")) > 0, extract_raw_elements(content)
    ).otherwise(F.array())
    file_error = F.struct(
        F.when(is_blank(content), "empty_file")
        .otherwise("broken_file")
        .alias("reason"),
        F.make_valid_utf8(content).alias("text"),
    )
    raw_text = F.when(
        reason.isNotNull(), F.coalesce("member.texts", F.to_json(element))
    )
    validated_df = with_elements(files_df).withColumn("reasons", reasons)
    exploded_df = validated_df.select(
        "path",
        F.when(F.isnull("elements"), file_error).alias("file"),
        F.arrays_zip("elements", "reasons", raw_elements.alias("texts")).alias(
            "members"
        ),
    ).select(
        "path", "file", F.posexplode_outer("members").alias("record_pos", "member")
    )
    return exploded_df.select(
        F.col("path").alias("source_file"),
        F.col("record_pos").cast("bigint"),
        F.coalesce("file.reason", reason).alias("reason"),
        F.coalesce("file.text", raw_text).alias("text"),
        F.when(reason.isNull(), element.try_cast(ORDER)).alias("order"),
    )


def good_records(validated_df: DataFrame) -> DataFrame:
    """Return the valid records, still nested, in the ``order_records`` schema."""
    return validated_df.filter("reason IS NULL AND record_pos IS NOT NULL").select(
        "order.*", *RECORD_KEY
    )


def faults(validated_df: DataFrame) -> DataFrame:
    """Return the invalid files and elements as ``path``, ``record_pos``, ``reason`` and ``text``."""
    return validated_df.dropna(subset="reason").select(
        F.col("source_file").alias("path"), "record_pos", "reason", "text"
    )


def scan_json(landing: Landing, pattern: str = ORDERS_PATTERN) -> DataFrame:
    """Read and validate the order files matching a file name or pattern."""
    return validate_order_files(landing.texts(pattern))


def get_daily_file_names(
    start_date: date, end_date: date, pattern: str = ORDERS_PATTERN
) -> dict[date, str]:
    """Map each date from ``start_date`` to ``end_date`` (inclusive) to its order file name."""
    days = (
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    )
    return {day: pattern.replace("*", day.isoformat()) for day in days}


def scan_daily_range(
    landing: Landing, start_date: date, end_date: date, pattern: str = ORDERS_PATTERN
) -> DataFrame:
    """Validate the daily files for a date range in one scan. Missing days are skipped, but at least one must exist."""
    file_names = get_daily_file_names(start_date, end_date, pattern).values()
    require_file(landing, "order", *file_names)
    return validate_order_files(landing.texts(*file_names))


def parse_records(df: DataFrame, column: str, schema: StructType) -> DataFrame:
    """Replace a JSON string column with an ``is_good`` flag and the fields of ``schema``.

    A record is valid if it is exactly one JSON object whose schema fields are null, absent or of their declared
    types. All fields are null for invalid records.
    """
    allow_duplicate_keys(df.sparkSession)
    value = F.col(column)
    other_columns = [name for name in df.columns if name != column]
    return (
        df.withColumn(column, parse_strict_json(column, "variant"))
        .withColumn(
            "is_good",
            _evaluate_once(is_object(value) & conforms_to_type(value, schema)),
        )
        .withColumn(column, F.when(F.col("is_good"), value.try_cast(schema)))
        .select(*other_columns, "is_good", f"{column}.*")
    )


def _evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a single-row generator so Spark does not repeat parsing and validation in downstream filters."""
    return F.explode(F.array(expr))
