"""Remove duplicate runs of lines by winnowing over line hashes.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the minimum hash of each window as a fingerprint. Here a
window is a minimal run long enough to remove, so duplicates of any such run are guaranteed to share a fingerprint.
Positions of shared fingerprints are joined back to their documents and extended by up to one window in each
direction. Each extended match is compared with its own first occurrence, rather than with every position of the
fingerprint, and overlapping matches together cover the full duplicate run.

Duplicate detection shuffles only hashes. Texts are shuffled once, for the join with the lines to delete.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.documents import (
    WORD_PATTERN,
    document_key,
    join_decisions,
    text_or_empty,
)
from tillroll.llm.expressions import indices, let
from tillroll.operators.balance import join_lookup
from tillroll.workspace import materialize


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 3, min_chars: int = 100
) -> DataFrame:
    """Remove every sufficiently long run of lines that also occurs earlier in the corpus.

    A run qualifies if it has at least ``min_lines`` lines or ``min_chars`` characters, including newlines; the
    default covers any 50-word passage. "Earlier" means in a document with a smaller id, or earlier in the same
    document, so the first occurrence of a line is always kept. Lines are split on ``\\n`` and compared by 64-bit hash.
    Lines with no words neither break a run nor count towards it, and are only removed inside a matched window.

    Returns one row per input row: ``doc_id``, the remaining ``text``, ``n_lines`` before removal, ``n_removed``
    and ``removed_lines`` (zero-based line numbers). Null text stays null, and a full duplicate becomes empty. Rows
    with the same id and text count as one document and get the same result. Null ids sort last. Other columns
    are ignored.
    """
    return _with_deduplicated_text(
        docs.select("doc_id", "text"), min_lines, min_chars
    ).select(
        "row.doc_id",
        "text",
        F.coalesce(F.array_size(F.split("row.text", "\n")), F.lit(0))
        .cast("long")
        .alias("n_lines"),
        F.size("removed_lines").cast("long").alias("n_removed"),
        "removed_lines",
    )


def apply_line_dedup(
    docs: DataFrame, min_lines: int = 3, min_chars: int = 100
) -> DataFrame:
    """Return all rows and columns of ``docs``, with ``text`` deduplicated as in ``remove_repeated_lines``."""
    updated_row = F.col("row").withField("text", F.col("text"))
    return (
        _with_deduplicated_text(docs, min_lines, min_chars)
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def hash_lines(docs: DataFrame) -> DataFrame:
    """Return each document's ``key`` and the ``lines`` that contain a word, as ``hash``, ``number`` and ``chars``."""
    lines = F.transform(
        F.split(text_or_empty(), "\n"),
        lambda line, line_number: F.when(
            line.rlike(WORD_PATTERN),
            F.struct(
                F.xxhash64(line).alias("hash"),
                line_number.alias("number"),
                (F.length(line) + 1).alias("chars"),
            ),
        ),
    )
    return docs.select(
        document_key().alias("key"), F.array_compact(lines).alias("lines")
    )


def winnow(hashed_docs: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Return the distinct window minima of ``hash_lines`` output as ``key``, ``position`` and ``fingerprint``."""
    lines = F.col("lines")

    def find_min_position(window: Column) -> Column:
        hashes = F.slice(lines, window["start"] + 1, window["size"])["hash"]
        return (
            window["start"]
            + let(hashes, lambda arr: F.array_position(arr, F.array_min(arr))).cast(
                "int"
            )
            - 1
        )

    min_positions = F.transform(
        _minimal_windows(indices(lines), indices(lines), min_lines, min_chars),
        find_min_position,
    )
    fingerprints = F.transform(
        F.array_distinct(min_positions),
        lambda i: F.struct(i.alias("position"), lines[i]["hash"].alias("fingerprint")),
    )
    return hashed_docs.select("key", F.inline(fingerprints))


def _minimal_windows(
    starts: Column, ends: Column, min_lines: int, min_chars: int
) -> Column:
    """Return ``start`` and ``size`` of the shortest qualifying runs that begin at ``starts`` or end at ``ends``.

    Together, the forward and backward windows cover every line of every qualifying run.
    """
    lines = F.col("lines")

    def find_shortest(
        max_size: Column, get_start: Callable[[Column], Column]
    ) -> Column:
        def is_long_enough(size: Column) -> Column:
            line_lengths = F.slice(lines, get_start(size) + 1, size)["chars"]
            return (size == min_lines) | (
                F.aggregate(line_lengths, F.lit(0), lambda acc, x: acc + x) >= min_chars
            )

        sizes = F.filter(
            F.sequence(F.lit(1), F.least(max_size, F.lit(min_lines))), is_long_enough
        )
        # Pack start and size into one long so that windows found in both directions are cheap to deduplicate.
        return let(
            F.get(sizes, 0),
            lambda size: get_start(size).cast("long") * min_lines + size - 1,
        )

    def unpack(code: Column) -> Column:
        return F.struct(
            (code / min_lines).cast("int").alias("start"),
            (code % min_lines + 1).cast("int").alias("size"),
        )

    forward_windows = F.transform(
        starts, lambda start: find_shortest(F.size(lines) - start, lambda _: start)
    )
    backward_windows = F.transform(
        ends, lambda end: find_shortest(end + 1, lambda size: end + 1 - size)
    )
    return F.transform(
        F.array_compact(F.array_union(forward_windows, backward_windows)), unpack
    )


def _extend_matches(
    matched_docs: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """Return the windows around each document's ``positions`` as ``key``, ``first``, ``last`` and ``run_hash``."""
    lines = F.col("lines")

    def expand_positions(get_bound: Callable[[Column], Column]) -> Column:
        return F.array_distinct(
            F.flatten(F.transform("positions", lambda i: F.sequence(i, get_bound(i))))
        )

    def summarize_run(run: Column) -> Column:
        first = run[0]["number"].alias("first")
        last = F.element_at(run, -1)["number"].alias("last")
        return F.struct(first, last, F.xxhash64(run["hash"]).alias("run_hash"))

    starts = expand_positions(lambda i: F.greatest(i - (min_lines - 1), F.lit(0)))
    ends = expand_positions(lambda i: F.least(i + (min_lines - 1), F.size(lines) - 1))
    windows = _minimal_windows(starts, ends, min_lines, min_chars)
    runs = F.transform(
        windows, lambda window: F.slice(lines, window["start"] + 1, window["size"])
    )
    return matched_docs.select("key", F.inline(F.transform(runs, summarize_run)))


def _find_duplicate_runs(docs: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Return the extended matches that have an earlier occurrence, as ``key``, ``first`` and ``last``."""
    if min_lines < 1:
        raise ValueError("a run needs at least one line")
    hashed_docs = materialize(hash_lines(docs))
    fingerprints = materialize(winnow(hashed_docs, min_lines, min_chars))
    shared = materialize(
        fingerprints.groupBy("fingerprint")
        .count()
        .filter("count > 1")
        .select("fingerprint")
    )
    matches = join_lookup(fingerprints, shared, "fingerprint", "left_semi")
    positions = matches.groupBy("key").agg(F.collect_set("position").alias("positions"))
    candidate_runs = materialize(
        _extend_matches(hashed_docs.join(positions, "key"), min_lines, min_chars)
    )

    location = F.struct("key", "first")
    run_stats = candidate_runs.groupBy("run_hash").agg(
        F.min(location).alias("origin"), F.count("*").alias("count")
    )
    repeated_runs = materialize(run_stats.filter("count > 1").drop("count"))
    return join_lookup(candidate_runs, repeated_runs, "run_hash").filter(
        location > F.col("origin")
    )


def _with_deduplicated_text(
    docs: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    duplicate_runs = _find_duplicate_runs(docs, min_lines, min_chars)
    line_numbers = duplicate_runs.select(
        "key", F.explode(F.sequence("first", "last")).alias("number")
    )
    deletions = line_numbers.groupBy("key").agg(
        F.sort_array(F.collect_set("number")).alias("removed_lines")
    )
    removed_lines = F.col("removed_lines")
    remaining_text = let(
        F.split("row.text", "\n"),
        lambda lines: F.array_join(
            F.transform(
                F.array_except(indices(lines), removed_lines), lambda i: lines[i]
            ),
            "\n",
        ),
    )
    return join_decisions(docs, document_key(), deletions, "left").select(
        "row",
        F.when(removed_lines.isNull(), F.col("row.text"))
        .otherwise(remaining_text)
        .alias("text"),
        F.coalesce(removed_lines, F.array().cast("array<int>")).alias("removed_lines"),
    )
