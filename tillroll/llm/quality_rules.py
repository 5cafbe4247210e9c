"""Quality rules with adaptive thresholds per language and source.

Two base rules reject texts that are too short or too repetitive. The remaining documents' metrics are summarized in
quantile sketches per language and source, and a document is rejected if it falls outside its group's interquartile
range (IQR) fences. Unlike a fixed percentile cutoff, this removes nothing from a uniformly clean source.

Only built-in DataFrame functions are used. The texts are scanned once, and only their counts are shuffled.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm import quantile_sketch
from tillroll.llm.documents import WORD_PATTERN, text_or_empty
from tillroll.llm.expressions import let
from tillroll.operators.balance import join_lookup
from tillroll.workspace import materialize

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_MIN_WORDS = 50
_MAX_REPEAT_PERCENT = 50
_WINDOW_WORDS = 3
_POSITION_MASK = (1 << 31) - 1
# Ordered from most to least specific. A document's thresholds come from the first group that is large enough.
_GROUPING_LEVELS = (("lang", "source"), ("lang",), ())


@dataclass(frozen=True)
class Rule:
    """A per-group outlier check on a ratio of two counts. Flags high outliers, and also low ones if ``two_sided``.

    ``slack`` is the minimum margin between a threshold and its quartile, for groups with very low variance.
    """

    name: str
    numerator: str
    denominator: str
    slack: float
    two_sided: bool = False

    def ratio(self) -> Column:
        """Return the ratio, or null if the denominator is zero."""
        return F.try_divide(self.numerator, self.denominator)


RULES = (
    Rule("word_length", "word_chars", "n_words", slack=1.0, two_sided=True),
    Rule("symbols_per_word", "n_symbols", "n_words", slack=0.1),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", slack=0.4),
    Rule("repeated_words", "n_repeat_words", "n_words", slack=0.3),
)


def apply_quality_rules(
    docs_df: DataFrame,
    rules: Sequence[Rule] = RULES,
    iqr_factor: float = 3.0,
    min_docs: int = 30,
) -> DataFrame:
    """Evaluate the rules on each row of ``docs_df``, which must have ``doc_id``, ``text``, ``lang`` and ``source``.

    Each threshold is ``iqr_factor`` interquartile ranges beyond its quartile, computed over the documents that pass
    the base rules. A (language, source) group with fewer than ``min_docs`` such documents falls back to the merged
    sketches of its language, and then to those of the whole corpus.

    Returns ``doc_id``, the ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and the rule names in ``failed_rules``. Null
    text has no words and fails. A null language or source forms its own group. Duplicate rows are each counted and
    get the same result. A value equal to a threshold passes. Other columns are ignored.
    """
    metrics_df = materialize(compute_text_metrics(docs_df))
    limits_df = materialize(
        _compute_thresholds(metrics_df, rules, iqr_factor, min_docs)
    )
    joined_df = join_lookup(
        metrics_df.withColumn("group", _group_key(_GROUPING_LEVELS[0])),
        limits_df,
        "group",
        "left",
    )

    def flag_violation(rule: Rule) -> Column:
        bounds = F.col("limits")[rule.name]
        return F.when(
            (rule.ratio() < bounds["low"]) | (rule.ratio() > bounds["high"]), rule.name
        )

    failed = F.array_compact(F.array(*map(flag_violation, rules)))
    passed = ~F.col("base_failed") & (F.size(failed) == 0)
    return joined_df.select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        passed.alias("kept"),
        failed.alias("failed_rules")
    )


def compute_text_metrics(docs_df: DataFrame) -> DataFrame:
    """Compute counts over each document's full text and flag the documents that fail the base rules.

    ``word_chars`` counts the code points in words. ``n_dup_lines`` counts the lines that contain a word and duplicate
    an earlier line. ``n_repeat_words`` counts the words covered by any trigram that occurs more than once.
    """
    tokenized_df = docs_df.select(
        "doc_id",
        "lang",
        "source",
        F.regexp_extract_all(text_or_empty(), F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(
            F.split(text_or_empty(), "\n"), lambda line: line.rlike(WORD_PATTERN)
        ).alias("lines"),
        F.regexp_count(text_or_empty(), F.lit(_SYMBOL_PATTERN)).alias("symbols"),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.col("symbols"),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
    }
    counts_df = tokenized_df.select(
        "doc_id",
        "lang",
        "source",
        *(n.cast("long").alias(name) for name, n in counts.items())
    )
    n_words = F.col("n_words")
    return counts_df.withColumn(
        "base_failed",
        (n_words < _MIN_WORDS)
        | (100 * F.col("n_repeat_words") > _MAX_REPEAT_PERCENT * n_words),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams, using a sort to avoid quadratic time on very long texts.

    Each n-gram is first sorted as an integer, with its hash in the high bits and its position in the low bits. The few
    with matching hashes are then sorted as text to rule out collisions.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [
            words[start],
            *(words[start + offset] for offset in range(1, _WINDOW_WORDS)),
        ]

    def decode_key(key: Column) -> Column:
        start = key.bitwiseAND(_POSITION_MASK).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("text"), start.alias("start")
        )

    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - (_WINDOW_WORDS - 1), F.lit(0))
    )
    keys = F.transform(
        start_words,
        lambda _, start: F.xxhash64(*get_ngram(start)).bitwiseAND(~_POSITION_MASK)
        + start,
    )
    candidates = _find_duplicates(keys, lambda key: key.bitwiseAND(~_POSITION_MASK))
    duplicates = _find_duplicates(
        F.transform(candidates, decode_key), lambda ngram: ngram["text"]
    )
    covered_positions = F.transform(
        duplicates["start"],
        lambda start: F.sequence(start, start + (_WINDOW_WORDS - 1)),
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))


def _find_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the values whose ``key`` occurs more than once. The key must be a prefix of the values' sort order."""

    def find_adjacent_duplicates(sorted_values: Column) -> Column:
        repeat_indices = F.array_compact(
            F.transform(
                sorted_values,
                lambda value, i: F.when(
                    key(value) == key(F.get(sorted_values, i - 1)), i
                ),
            )
        )
        all_indices = let(
            repeat_indices,
            lambda indices: F.array_union(
                indices, F.transform(indices, lambda i: i - 1)
            ),
        )
        return F.transform(all_indices, lambda i: sorted_values[i])

    return let(F.sort_array(values), find_adjacent_duplicates)


def _group_key(group_cols: Sequence[str]) -> Column:
    """Build a null-safe join key, in which null matches null but never a string."""
    return F.to_json(
        F.array(F.lit(""), *(F.col(column).cast("string") for column in group_cols))
    )


def _compute_thresholds(
    metrics_df: DataFrame, rules: Sequence[Rule], iqr_factor: float, min_docs: int
) -> DataFrame:
    """Return one row per (language, source) ``group``, with each rule's ``low`` and ``high`` bounds in ``limits``."""
    ratios = F.array(
        *(
            F.struct(F.lit(rule.name).alias("rule"), rule.ratio().alias("ratio"))
            for rule in rules
        )
    )
    ratios_df = metrics_df.filter(~F.col("base_failed")).select(
        *_GROUPING_LEVELS[0], F.inline(ratios)
    )
    sketches_df = materialize(
        quantile_sketch.sketch(
            ratios_df, [*_GROUPING_LEVELS[0], "rule"], F.col("ratio")
        )
    )

    def compute_bounds(rule: Rule) -> Column:
        q1, q3 = (
            F.max(F.when(F.col("rule") == rule.name, F.col(quartile)))
            for quartile in ("lower", "upper")
        )
        margin = F.greatest(iqr_factor * (q3 - q1), F.lit(rule.slack))
        lower_bound = F.when(F.lit(rule.two_sided), q1 - margin)
        return F.struct(lower_bound.alias("low"), (q3 + margin).alias("high")).alias(
            rule.name
        )

    def fill_missing_limits(groups_df: DataFrame, level: Sequence[str]) -> DataFrame:
        merged_df = quantile_sketch.merge(
            sketches_df.withColumn("group", _group_key(level)), ["group", "rule"]
        )
        quartiles_df = quantile_sketch.estimate_quantiles(
            merged_df, ["group", "rule"], {"lower": 0.25, "upper": 0.75}
        )
        eligible_df = quartiles_df.filter(F.col("count") >= (min_docs if level else 0))
        bounds_df = materialize(
            eligible_df.groupBy("group").agg(
                F.struct(*map(compute_bounds, rules)).alias("offer")
            )
        )
        joined_df = join_lookup(
            groups_df.withColumn("group", _group_key(level)), bounds_df, "group", "left"
        )
        return joined_df.withColumn("limits", F.coalesce("limits", "offer")).drop(
            "offer"
        )

    groups_df = (
        sketches_df.select(*_GROUPING_LEVELS[0])
        .distinct()
        .withColumn("limits", F.lit(None))
    )
    return reduce(fill_missing_limits, _GROUPING_LEVELS, groups_df).select(
        _group_key(_GROUPING_LEVELS[0]).alias("group"), "limits"
    )
