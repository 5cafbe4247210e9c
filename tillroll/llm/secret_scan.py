"""Detect credentials in text using known patterns and randomness tests.

Every long run of encoding characters is scored by the tests in ``randomness``. The Benjamini-Hochberg procedure,
applied over the whole corpus, then filters out tokens that show structure, and the rest are reported. It runs
separately per encoding and length band, because both the power of the tests and the fraction of benign tokens depend
on them. As a result, real keys are rarely missed, while mostly benign token types are filtered more aggressively.

Only DataFrame functions are used. Texts and secrets are never shuffled or stored, only offsets and p-values.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.documents import document_key, text_or_empty
from tillroll.llm.expressions import let
from tillroll.llm.randomness import with_randomness_p_value
from tillroll.operators.balance import join_lookup
from tillroll.workspace import materialize

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_VALUE_LENGTH = 12
# Known secret patterns: a value assigned to a credential-like name, a cloud access key id, and a long hex string.
PATTERNS = {
    "assign": _ASSIGNMENT_PATTERN,
    "access": "AKIA[A-Z0-9]{14,}",
    "hex": "[0-9a-f]{16,}",
}
RANDOM = "random"
KINDS = (*PATTERNS, RANDOM)

_TOKEN_SYMBOL = "[A-Za-z0-9+/_-]"
_ONLY_BASE64, _ONLY_BASE64URL = "[+/]", "[_-]"
_BANDS_PER_DOUBLING = 2
# P-values are counted in log-scale bins to avoid sorting all tokens of a band in a single task.
_STEPS_PER_DECADE = 50
_MIN_P_VALUE = 1e-20


def find_secrets(
    docs: DataFrame, min_length: int = 20, false_discovery_rate: float = 0.01
) -> DataFrame:
    """Return one row per input row with ``doc_id`` and ``spans`` (``kind``, ``start`` and exclusive ``end``).

    Offsets are in code points, and spans are sorted by start and then in ``KINDS`` order. Matches of the same kind do
    not overlap; matches of different kinds may. A ``random`` span is a token of at least ``min_length`` that passes the
    randomness tests and is not contained in another span. A run that mixes ``+/`` with ``-_`` is split once on each
    pair of symbols and tested in parts, and overlapping random parts are merged into one span. Of the tokens rejected
    as non-random, at most a fraction of about ``false_discovery_rate`` is actually random.

    A null or empty text has no spans. Rows with the same id and text get the same spans, null ids are allowed, and
    other columns are ignored.
    """
    extracted = materialize(_extract_matches(docs, min_length))
    matches = extracted.filter("kind IS NOT NULL").distinct()
    cutoffs = materialize(
        benjamini_hochberg_cutoffs(
            matches.filter("step IS NOT NULL"), false_discovery_rate
        )
    )
    with_cutoffs = join_lookup(
        matches, cutoffs, "band", "left", keys_like=extracted
    ).repartition("key")

    # Recover offsets from the running total of match lengths and gaps within each kind.
    end = F.sum(F.col("gap") + F.col("length")).over(
        Window.partitionBy("key", "kind").orderBy("number", "part")
    )
    with_offsets = (
        with_cutoffs.withColumn("end", end)
        .withColumn("start", F.col("end") - F.col("length"))
        .filter("valid")
    )
    is_known = F.col("kind") != RANDOM
    kind_order = F.array_position(F.lit(list(KINDS)), F.col("kind")).alias("order")
    max_known_end = F.max(F.when(is_known, F.col("end"))).over(
        Window.partitionBy("key").orderBy("start", kind_order)
    )
    is_random = F.col("step").isNotNull() & F.coalesce(
        F.col("step") > F.col("cutoff"), F.lit(True)
    )
    kind_window = Window.partitionBy("key", "kind").orderBy("start", "end")
    max_previous_end = F.max("end").over(
        kind_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = (
        with_offsets.withColumn("covered_to", F.coalesce(max_known_end, F.lit(0)))
        .filter(is_known | is_random & (F.col("end") > F.col("covered_to")))
        .withColumn("is_apart", F.col("start") >= max_previous_end)
        .withColumn("span", F.count_if("is_apart").over(kind_window))
        .groupBy("key", "kind", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("key")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("start", kind_order, "kind", "end"))
            ).alias("spans")
        )
    )
    output_spans = F.transform(
        "spans",
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    input_keys = extracted.filter("kind IS NULL").select("key")
    return input_keys.join(spans, "key", "left").select(
        "key.doc_id", F.coalesce(output_spans, F.array()).alias("spans")
    )


def quantize_p_value(p_value: Column) -> Column:
    """Return the log-scale bin of a p-value, rounded up."""
    return F.ceil(F.log10(p_value + _MIN_P_VALUE) * _STEPS_PER_DECADE)


def benjamini_hochberg_cutoffs(
    tokens: DataFrame, false_discovery_rate: float
) -> DataFrame:
    """Return the ``cutoff`` per ``band``: the highest ``step`` the Benjamini-Hochberg procedure rejects, if any."""
    band_window = Window.partitionBy("band")
    cumulative_share = F.sum("count").over(band_window.orderBy("step")) / F.sum(
        "count"
    ).over(band_window)
    histogram = (
        tokens.groupBy("band", "step").count().withColumn("share", cumulative_share)
    )
    rejected = histogram.filter(
        F.pow(10.0, F.col("step") / _STEPS_PER_DECADE)
        <= false_discovery_rate * F.col("share")
    )
    return rejected.groupBy("band").agg(F.max("step").alias("cutoff"))


def _extract_matches(docs: DataFrame, min_length: int) -> DataFrame:
    """Return one row per match ``part`` with its preceding ``gap``, plus one null-``kind`` row per input row."""
    patterns = {
        **PATTERNS,
        RANDOM: f"(?<!{_TOKEN_SYMBOL}){_TOKEN_SYMBOL}{{{min_length},}}",
    }
    matches = F.concat(
        F.array(F.lit(None)),
        *(_find_pattern_matches(kind, pattern) for kind, pattern in patterns.items()),
    )
    extracted = docs.select(
        document_key().alias("key"), matches.alias("matches")
    ).select("key", F.inline("matches"))
    parts = extracted.select(
        "key", "kind", "number", F.posexplode(_parts()).alias("part", "found")
    )
    extracted = parts.select("key", "kind", "number", "part", "found.*")

    kind, match = F.col("kind"), F.col("match")
    is_token = (kind == RANDOM) & (F.length(match) >= min_length)
    scored = with_randomness_p_value(
        extracted.withColumn("token", F.when(is_token, match))
    )
    band = F.concat_ws(
        ":", "encoding", F.floor(F.log2(F.length("token")) * _BANDS_PER_DOUBLING)
    )
    return scored.select(
        "key",
        "kind",
        "number",
        "part",
        "gap",
        F.length(match).alias("length"),
        (
            (kind != "assign")
            | (
                F.length(F.regexp_extract(match, _ASSIGNMENT_PATTERN, 2))
                >= _MIN_VALUE_LENGTH
            )
        ).alias("valid"),
        band.alias("band"),
        quantize_p_value(F.col("p_value")).alias("step"),
    )


def _parts() -> Column:
    """Return the whole match or, if it mixes alphabets, its base64url segments followed by its base64 segments."""
    gap, match = F.col("gap"), F.col("match")

    def split_match(delimiters: str, first_gap: Column) -> Column:
        return F.transform(
            F.split(match, delimiters),
            lambda part, i: F.struct(
                F.when(i == 0, first_gap).otherwise(1).alias("gap"), part.alias("match")
            ),
        )

    is_mixed = (
        (F.col("kind") == RANDOM)
        & match.rlike(_ONLY_BASE64)
        & match.rlike(_ONLY_BASE64URL)
    )
    # The negative gap rewinds the offset to the start of the run.
    both_splits = F.concat(
        split_match(_ONLY_BASE64, gap), split_match(_ONLY_BASE64URL, -F.length(match))
    )
    return F.when(is_mixed, both_splits).otherwise(F.array(F.struct(gap, match)))


def _find_pattern_matches(kind: str, pattern: str) -> Column:
    def with_gaps(matches: Column) -> Column:
        def build_match_structs(gaps: Column) -> Column:
            return F.transform(
                matches,
                lambda match, i: F.struct(
                    F.lit(kind).alias("kind"),
                    i.alias("number"),
                    F.length(gaps[i]).alias("gap"),
                    match.alias("match"),
                ),
            )

        return let(
            F.when(F.size(matches) > 0, F.split(text_or_empty(), pattern)),
            build_match_structs,
        )

    return let(F.regexp_extract_all(text_or_empty(), F.lit(pattern), 0), with_gaps)
