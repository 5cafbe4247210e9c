"""Score documents by their likelihood under language models trained on the corpus itself.

Texts are read in two passes and never shuffled. The first pass counts tokens and byte contexts; the second scores.
Frequent tokens and contexts use broadcast lookups, and the rest use joins. Both paths give the same result.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import (
    broadcast_with_cloudpickle,
    split_batches,
    segment_offsets,
)
from tillroll.llm.context_counts import (
    MAX_CONTEXT_BYTES,
    TEXT_END,
    WORD_END,
    extract_events,
)
from tillroll.llm.context_mixing import (
    UNITS_PER_BIT,
    MISSING_COST,
    ContextMixingModel,
    CostLookup,
    fit_context_mixing,
)
from tillroll.llm.documents import document_key, text_or_empty
from tillroll.operators.balance import join_lookup
from tillroll.workspace import materialize

SMOOTHING = 0.1

_MAX_BROADCAST_TOKEN_LENGTH = 32
_COUNT_BATCH_BYTES = 32 << 20
_LOOKUP_BATCH_BYTES = 2 << 20
_ROWS_PER_BATCH = 1 << 16


@dataclass
class LanguageModel:
    """A fitted model: the ``count`` per ``token``, the total and distinct token counts, and a byte-level model."""

    tokens: DataFrame
    total_tokens: int
    distinct_tokens: int
    byte_model: ContextMixingModel


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit a language model on the full ``text`` of every row, including duplicate rows.

    ASCII letters are lowercased. Each text is tokenized into words plus an end token; null or blank text yields
    only the end token. All counts are exact and are kept in materialized tables, which grow with the corpus.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_counts, pending_bytes = [], 0
        for batch in split_batches(batches):
            tokens = _tokenize(batch["text"])
            events = _events(tokens)[0]
            pending_counts.append(
                (
                    pc.value_counts(tokens.flatten()),
                    *np.unique(events, return_counts=True),
                )
            )
            if (pending_bytes := pending_bytes + len(events)) >= _COUNT_BATCH_BYTES:
                yield from _merge_counts(*zip(*pending_counts))
                pending_counts, pending_bytes = [], 0
        if pending_counts:
            yield from _merge_counts(*zip(*pending_counts))

    partial_counts = docs.select(text_or_empty().alias("text")).mapInArrow(
        count_partition, "token string, event long, count long"
    )
    totals = (
        partial_counts.repartition("token", "event")
        .groupBy("token", "event")
        .agg(F.sum("count").alias("count"))
    )
    counts = materialize(totals)
    token_counts = counts.filter("token IS NOT NULL").select("token", "count")
    total_tokens, distinct_tokens = token_counts.agg(
        F.sum("count"), F.count("*")
    ).first()
    byte_model = fit_context_mixing(counts.filter("event IS NOT NULL"))
    return LanguageModel(token_counts, total_tokens or 0, distinct_tokens, byte_model)


def score_documents(
    docs: DataFrame, model: LanguageModel, broadcast_rows: int = 1 << 22
) -> DataFrame:
    """Score each document's full text. Returns one row per input row, regardless of id; other columns are ignored.

    - ``n_tokens`` and ``n_known``: the number of tokens, and how many are in the model's vocabulary;
    - ``base_score``: the unigram log10 probability of the tokens, with ``SMOOTHING`` added to each count;
    - ``score``: their log10 probability under context mixing, also expressed as ``bits_per_byte``.

    At most ``broadcast_rows`` frequent tokens of up to 32 bytes are broadcast, and the same limit applies to the
    costs of frequent (context, byte) events. This setting does not affect the result.
    """
    frequent = model.tokens.filter(
        (F.col("count") >= model.total_tokens / broadcast_rows)
        & (F.octet_length("token") <= _MAX_BROADCAST_TOKEN_LENGTH)
    ).toArrow()
    log_counts = np.log10(frequent["count"].to_numpy() + SMOOTHING)
    costs = model.byte_model.frequent_costs(broadcast_rows)
    lookups = broadcast_with_cloudpickle(
        docs.sparkSession, (frequent["token"].combine_chunks(), log_counts, costs)
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, limit=_LOOKUP_BATCH_BYTES):
            yield pa.record_batch(
                {"key": batch["key"], **_score_texts(batch["text"], *lookups.value)}
            )

    partial_scores = materialize(
        docs.select(
            document_key().alias("key"), text_or_empty().alias("text")
        ).mapInArrow(
            score_partition,
            "key struct<no_id: boolean, doc_id: long, text_hash: long>, n_tokens long, frequent_sum double, "
            "rare array<string>, n_bytes long, frequent_cost long, rare_events array<long>",
        )
    )
    joined = partial_scores.withColumn("rare", F.size("rare")).join(
        _aggregate_rare_scores(partial_scores, model), "key", "left"
    )
    n_unknown = F.col("rare") - F.coalesce("rare_known", F.lit(0))
    base_score = (
        F.col("frequent_sum")
        + F.coalesce("rare_sum", F.lit(0.0))
        + n_unknown * math.log10(SMOOTHING)
        - F.col("n_tokens")
        * math.log10(model.total_tokens + SMOOTHING * (model.distinct_tokens + 1))
    )
    bits = (F.col("frequent_cost") + F.coalesce("rare_cost", F.lit(0))) / UNITS_PER_BIT
    return joined.select(
        "key.doc_id",
        "n_tokens",
        (F.col("n_tokens") - n_unknown).alias("n_known"),
        base_score.alias("base_score"),
        (bits * -math.log10(2)).alias("score"),
        (bits / F.col("n_bytes")).alias("bits_per_byte"),
    )


def _aggregate_rare_scores(
    partial_scores: DataFrame, model: LanguageModel
) -> DataFrame:
    """For each ``key``, count the known ``rare`` tokens, sum their log counts and sum the ``rare_events`` costs."""
    rare_tokens = partial_scores.select("key", F.explode("rare").alias("token"))
    # Decimal sums are order-independent, so identical texts get identical scores.
    log_count = F.log10(F.col("count") + SMOOTHING).cast("decimal(16,14)")
    known_tokens = join_lookup(
        rare_tokens, model.tokens.select("token", log_count.alias("log_count")), "token"
    )
    token_sums = known_tokens.groupBy("key").agg(
        F.count("*").alias("known"), F.sum("log_count").alias("total")
    )

    rare_events = partial_scores.select("key", F.explode("rare_events").alias("event"))
    costs = materialize(
        model.byte_model.costs(materialize(rare_events.select("event").distinct()))
    )
    event_sums = (
        join_lookup(rare_events, costs, "event")
        .groupBy("key")
        .agg(F.sum("cost").alias("cost"))
    )

    sums = (
        partial_scores.groupBy("key")
        .count()
        .join(token_sums, "key", "left")
        .join(event_sums, "key", "left")
    )
    return sums.selectExpr(
        "key",
        "known DIV count AS rare_known",
        "double(total) / count AS rare_sum",
        "cost DIV count AS rare_cost",
    )


def _tokenize(texts: pa.Array) -> pa.ListArray:
    """Split each text into words and append the end token, an empty string that cannot collide with a word."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    terminated = pc.binary_join_element_wise(
        trimmed, "", pc.if_else(pc.equal(trimmed, ""), "", WORD_END)
    )
    return pc.ascii_split_whitespace(terminated)


def _events(tokens: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated events of all texts and the count per text. Contexts never cross text boundaries."""
    padded = pc.binary_join_element_wise(
        TEXT_END * MAX_CONTEXT_BYTES, pc.binary_join(tokens, WORD_END), TEXT_END, ""
    )
    sizes = pc.binary_length(padded).to_numpy().astype(np.int64)
    is_text = np.ones(sizes.sum(), bool)
    is_text[segment_offsets(sizes)[:, None] + np.arange(MAX_CONTEXT_BYTES)] = False
    stream = np.frombuffer(padded.buffers()[2], np.uint8, len(is_text))
    return (
        extract_events(stream)[is_text[MAX_CONTEXT_BYTES:]],
        sizes - MAX_CONTEXT_BYTES,
    )


def _merge_counts(
    token_counts: tuple, events: tuple, event_counts: tuple
) -> Iterator[pa.RecordBatch]:
    """Combine the counts of several batches map-side, so that each of their tokens and events is shuffled once."""
    tokens = pa.Table.from_struct_array(pa.chunked_array(token_counts))
    tokens = tokens.group_by("values", use_threads=False).aggregate([("counts", "sum")])
    columns = {
        "token": tokens["values"],
        "event": pa.nulls(len(tokens), pa.int64()),
        "count": tokens["counts_sum"],
    }
    yield from pa.table(columns).to_batches(_ROWS_PER_BATCH)

    distinct_events, _ = np.unique(np.concatenate(events), return_counts=True)
    totals = np.zeros(len(distinct_events), np.int64)
    for batch_events, batch_counts in zip(events, event_counts):
        totals[np.searchsorted(distinct_events, batch_events)] += batch_counts
    columns = {
        "token": pa.nulls(len(distinct_events), pa.string()),
        "event": distinct_events,
        "count": totals,
    }
    yield from pa.table(columns).to_batches(_ROWS_PER_BATCH)


def _score_texts(
    texts: pa.Array,
    frequent_tokens: pa.Array,
    log_counts: np.ndarray,
    cost_lookup: CostLookup,
) -> dict:
    tokens = _tokenize(texts)
    n_tokens = tokens.value_lengths().to_numpy().astype(np.int64)
    token_ids = pc.index_in(tokens.flatten(), frequent_tokens)
    is_rare = token_ids.is_null()
    rare_offsets = np.concatenate(
        [[0], np.cumsum(is_rare.to_numpy(zero_copy_only=False))]
    )
    events, n_bytes = _events(tokens)
    costs = cost_lookup.look_up(events)
    miss_indices = np.flatnonzero(costs == MISSING_COST)
    costs[miss_indices] = 0
    return {
        "n_tokens": n_tokens,
        "frequent_sum": np.add.reduceat(
            pc.take(log_counts, token_ids).fill_null(0).to_numpy(),
            segment_offsets(n_tokens),
        ),
        "rare": pa.ListArray.from_arrays(
            rare_offsets[tokens.offsets.to_numpy()], tokens.flatten().filter(is_rare)
        ),
        "n_bytes": n_bytes,
        "frequent_cost": np.add.reduceat(
            costs, segment_offsets(n_bytes), dtype=np.int64
        ),
        "rare_events": pa.ListArray.from_arrays(
            np.searchsorted(miss_indices, [0, *np.cumsum(n_bytes)]),
            events[miss_indices],
        ),
    }
