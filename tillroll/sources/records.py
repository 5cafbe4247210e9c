"""Parallel reading of CSV records, with support for multiline quoted fields."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tillroll.functions.csv_text import has_unclosed_quote
from tillroll.functions.encodings import decode_content
from tillroll.functions.money import null_to_zero
from tillroll.settings import CsvFormat


def read_records(
    spark: SparkSession, paths: Sequence[str], csv_format: CsvFormat
) -> DataFrame:
    """Return each ``record`` without its terminating LF, with its file ``uri`` and 1-based ``number`` in that file.

    A UTF-8 byte-order mark is skipped. Whether a line starts inside quotes depends on all preceding lines, so each
    file split is evaluated for both initial states (outside and inside quotes). Its actual initial state is then
    resolved from the last row of each preceding split.
    """
    text = F.col("text")
    end_states = F.array(
        *(
            has_unclosed_quote(F.concat(F.lit(quote), text), csv_format.separator)
            for quote in ("", '"')
        )
    )
    lines = spark.read.text(list(paths), lineSep="\n").select(
        F.col("_metadata.file_path").alias("uri"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("order"),
        decode_content(spark, F.col("value").cast("binary"), csv_format).alias("text"),
    )
    transitions = lines.withColumn(
        "ends", F.when(text.contains('"'), end_states).otherwise(F.lit([False, True]))
    )
    split_window = Window.partitionBy("uri", "split").orderBy("order")
    file_window = Window.partitionBy("uri").orderBy("split")
    running_window = split_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    record_counts = F.array(
        *(
            F.count_if(F.col("starts")[initial_state] == 0).over(running_window)
            for initial_state in (0, 1)
        )
    )
    line_states = _with_quote_state(transitions, split_window).withColumns(
        {"records": record_counts, "next": F.lead("order").over(split_window)}
    )

    last_rows = line_states.filter("next IS NULL").withColumn(
        "ends", F.expr("array(ends[starts[0]], ends[starts[1]])")
    )
    records_started = F.expr("records[beginning]")
    splits = (
        _with_quote_state(last_rows, file_window)
        .withColumn("beginning", F.col("starts")[0])
        .select(
            "uri",
            "split",
            "beginning",
            null_to_zero(
                F.sum(records_started).over(_preceding_rows_window(file_window))
            ).alias("before"),
        )
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("split", "order", "text")))
    return (
        line_states.join(splits, ["uri", "split"])
        .withColumn("number", F.col("before") + records_started)
        .repartition("uri", "number")
        .groupBy("uri", "number")
        .agg(F.array_join(sorted_lines["text"], "\n").alias("record"))
    )


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _with_quote_state(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Add ``starts``, an array indexed by initial state (0 outside, 1 inside) that is 1 if the row starts in quotes.

    The input ``ends`` is indexed the same way and says whether the row ends in quotes. Each row preserves, toggles
    or resets the state, so the state follows from the last reset and the parity of the toggles since.
    """
    from_outside = F.col("ends")[0]
    from_inside = F.col("ends")[1]
    with_flip_count = df.withColumn(
        "flips",
        F.count_if(from_outside & ~from_inside).over(_preceding_rows_window(window)),
    )
    reset = F.when(
        from_outside == from_inside, from_outside.cast("int") - F.col("flips")
    )
    last_reset = F.last(reset, ignorenulls=True).over(_preceding_rows_window(window))
    start_states = [
        ((F.coalesce(last_reset, F.lit(initial_state)) + F.col("flips")) % 2).cast(
            "int"
        )
        for initial_state in (0, 1)
    ]
    return with_flip_count.withColumn("starts", F.array(*start_states))
