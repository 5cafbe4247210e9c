"""Mix sources to target weights using systematic sampling.

Within a source, the documents' expected copy counts form consecutive intervals starting at a random offset, and a
document is emitted once for each integer in its interval (Madow, 1949). Documents are ordered by size, which keeps
each source's sampled word count within one document of its target.

Both documents and sources use a distributed sort, so a single source can hold most of the corpus
and there can be millions of sources.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.documents import (
    WORD_PATTERN,
    document_key,
    join_decisions,
    deduplicate_by_key,
    text_or_empty,
)
from tillroll.operators.balance import join_lookup
from tillroll.operators.ordered import running_totals
from tillroll.workspace import materialize

# Maps a source's name and its zero-based index in name order to its weight.
WeightFunction = Callable[[Column, Column], Column]

# Exact decimals make the prefix sums, and therefore the sample, independent of the partitioning.
_COPIES_TYPE = "decimal(18,12)"
_OFFSET_STEPS = 10**9


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Assign weights by source name. Unlisted sources get ``default``."""
    return lambda source, _: F.coalesce(
        *(
            F.when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ),
        F.lit(default)
    )


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to the sources, ordered by code point with null last."""
    return lambda _, index: F.lit([float(weight) for weight in weights])[
        (index % len(weights)).cast("int")
    ]


@dataclass(frozen=True)
class Mixture:
    """Configuration for how much to sample from each source.

    Attributes:
        weights: Relative weight of each source. Sources without a positive weight are excluded.
        scale: Target word count of the mix, as a multiple of the corpus word count.
        max_epochs: Per-source cap, as a multiple of its word count. Any excess goes to the other sources by weight.
        seed: Seed for the sampling offsets and for breaking ties between documents of equal size.
    """

    weights: WeightFunction
    scale: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self) -> None:
        if self.scale < 0 or self.max_epochs < 0:
            raise ValueError("scale and max_epochs cannot be negative")


def sample_copy_counts(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Sample the number of times each document appears in the mix.

    Returns one row per input row: ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's ``target``
    in words and ``copies``, which is ``target / source_size`` rounded up or down. Null text has size 0, null is
    treated as a regular source, and a source with no words contributes nothing. Duplicate rows and rows with a null
    id are each sampled separately. Results are deterministic. Other columns are ignored.
    """
    return _compute_copy_counts(docs, mixture).select(
        "key.doc_id", "source", "size", "source_size", "target", "copies"
    )


def mix_sources(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return the rows of ``docs`` with all columns, each repeated according to ``sample_copy_counts``.

    If several rows have the same id, text and source, one of them is used for all of their copies.
    """
    sampled = _compute_copy_counts(docs, mixture).filter("copies > 0")
    copy_counts = sampled.groupBy(F.struct("key", "source").alias("key")).agg(
        F.sum("copies").alias("copies")
    )
    join_key = F.struct(document_key().alias("key"), _source_column().alias("source"))
    selected_docs = deduplicate_by_key(join_decisions(docs, join_key, copy_counts))
    return selected_docs.select(
        "row", F.explode(F.sequence(F.lit(1), "copies"))
    ).select("row.*")


def _source_column() -> Column:
    return F.col("source").cast("string")


def _compute_copy_counts(docs: DataFrame, mixture: Mixture) -> DataFrame:
    # A non-null key that preserves the sort order of the sources, with null last.
    group_key = F.coalesce(F.concat(F.lit("0"), _source_column()), F.lit("1"))
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    doc_sizes = materialize(
        docs.select(
            document_key().alias("key"),
            _source_column().alias("source"),
            group_key.alias("group"),
            word_count.alias("size"),
        )
    )
    seed = F.lit(mixture.seed)
    ranked, _ = running_totals(
        doc_sizes, ["group", "size", F.xxhash64(seed, "key"), "key"], {"rank": F.lit(1)}
    )
    with_targets = join_lookup(
        ranked, _compute_source_targets(doc_sizes, mixture), "group"
    )

    expected_copies = F.coalesce(F.try_divide("target", "source_size"), F.lit(0)).cast(
        _COPIES_TYPE
    )
    offset = (
        F.pmod(F.xxhash64(seed, "group"), F.lit(_OFFSET_STEPS)) / _OFFSET_STEPS
    ).cast(_COPIES_TYPE)
    # All documents in a source have the same expected copy count, so the prefix sum reduces to a product.
    prefix_sum = (F.col("rank") - F.col("rows_before")).cast(
        "decimal(15,0)"
    ) * expected_copies + offset
    return with_targets.withColumn(
        "copies",
        (F.floor(prefix_sum) - F.floor(prefix_sum - expected_copies)).cast("long"),
    )


def _compute_source_targets(doc_sizes: DataFrame, mixture: Mixture) -> DataFrame:
    """Return ``source_size``, ``target`` and ``rows_before`` (the row count of all earlier sources) per ``group``."""
    source_stats = doc_sizes.groupBy("group", "source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("rows")
    )
    numbered, _ = running_totals(
        source_stats, ["group"], {"number": F.lit(1), "rows_so_far": F.col("rows")}
    )
    raw_weight = mixture.weights(F.col("source"), F.col("number") - 1)
    sources = numbered.withColumn(
        "weight", F.greatest(raw_weight, F.lit(0)).cast("decimal(24,12)")
    )

    # Sources reach max_epochs in order of size / weight. Capping any prefix of them and distributing the remaining
    # words among the rest never gives more words per weight than the true solution, so take the maximum.
    weight = F.col("weight")
    size = F.col("source_size")
    cap_order = [F.try_divide(size, weight.cast("double")).asc_nulls_last(), "group"]
    sources, totals = running_totals(
        sources, cap_order, {"size_so_far": size, "weight_so_far": weight}
    )
    remaining_words = mixture.scale * totals["size_so_far"] - mixture.max_epochs * (
        F.col("size_so_far") - size
    )
    remaining_weight = (
        F.lit(totals["weight_so_far"]) - F.col("weight_so_far") + weight
    ).cast("double")
    words_per_weight = (
        sources.agg(F.max(F.try_divide(remaining_words, remaining_weight))).first()[0]
        or 0.0
    )
    return materialize(
        sources.select(
            "group",
            "source_size",
            F.least(
                weight.cast("double") * words_per_weight,
                size * float(mixture.max_epochs),
            ).alias("target"),
            (F.col("rows_so_far") - F.col("rows")).alias("rows_before"),
        )
    )
