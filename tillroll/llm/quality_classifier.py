"""Train a byte-level convolutional document quality classifier and use it to score a corpus."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import slice_by_text_bytes
from tillroll.llm.byte_network import (
    CHUNK_BYTES,
    ByteNetwork,
    split_into_chunks,
    train_network,
)
from tillroll.llm.documents import text_bytes

QUALITY_THRESHOLD = 0.5


def fit_quality_classifier(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_examples: int = 4096,
    chunks_per_example: int = 32,
    steps: int = 600,
    seed: int = 0,
) -> ByteNetwork:
    """Train on the documents that have a ``label`` of 0 or 1 in ``labels_df``, joined on ``doc_id``.

    The training set is capped at ``max_examples`` documents, half per class, sampled by id hash. Each document
    contributes up to ``chunks_per_example`` evenly spaced chunks, for a total of at most 32 MB by default.

    Null ids, other label values and ids with conflicting labels are ignored. An id with multiple texts yields one
    example. If either class has no examples, every text scores the smoothed prior of label 1, or 0.5 if both are empty.
    """
    label = F.col("label").cast("int")
    valid_df = labels_df.filter(label.isin(0, 1)).join(
        docs_df.select("doc_id"), "doc_id", "left_semi"
    )
    deduped_df = valid_df.groupBy("doc_id").agg(F.avg(label).alias("label"))
    negative_df, positive_df = (
        deduped_df.filter(F.col("label") == value)
        .orderBy(F.xxhash64(F.lit(seed), "doc_id"))
        .limit(max_examples // 2)
        for value in (0, 1)
    )
    sampled_df = docs_df.select("doc_id", "text").join(
        F.broadcast(negative_df.union(positive_df)), "doc_id"
    )
    chunks_df = sampled_df.select(
        "doc_id",
        "label",
        _sample_evenly_spaced_chunks(text_bytes(), chunks_per_example).alias("chunks"),
    )
    examples_by_class: tuple[list, list] = ([], [])
    for _, value, chunks in sorted(
        chunks_df.groupBy("doc_id", "label").agg(F.min("chunks")).collect()
    ):
        examples_by_class[int(value)].append(
            np.frombuffer(chunks, np.uint8).reshape(-1, CHUNK_BYTES)
        )

    # Training is class-balanced, so add the prior log-odds to the output bias to restore the true class ratio.
    class_counts = dict(
        deduped_df.filter("label IN (0, 1)").groupBy("label").count().collect()
    )
    prior_log_odds = math.log(
        (class_counts.get(1, 0) + 1) / (class_counts.get(0, 0) + 1)
    )
    network = train_network(examples_by_class, steps, seed)
    return network._replace(output_bias=network.output_bias + prior_log_odds)


def quality_score(network: ByteNetwork) -> Column:
    """Return the probability of label 1, using the full ``text`` as the only input. Null is scored as empty text."""

    @F.arrow_udf("double")
    def probability(texts: pa.Array) -> pa.Array:
        scores = np.empty(len(texts))
        for batch_slice in slice_by_text_bytes(texts):
            scores[batch_slice] = network.probabilities(texts[batch_slice].to_pylist())
        return pa.array(scores)

    return probability(text_bytes())


def filter_by_quality_score(
    docs_df: DataFrame, network: ByteNetwork, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, preserving all columns. Scores depend only on ``text``."""
    return docs_df.filter(quality_score(network) >= threshold)


def _sample_evenly_spaced_chunks(text: Column, max_chunks: int) -> Column:
    def sample_chunks(text: bytes) -> bytes:
        chunks = split_into_chunks(text)
        return chunks[
            np.linspace(0, len(chunks) - 1, min(max_chunks, len(chunks)))
            .round()
            .astype(int)
        ].tobytes()

    @F.arrow_udf("binary")
    def sample_chunks_udf(texts: pa.Array) -> pa.Array:
        return pa.array([sample_chunks(text.as_py()) for text in texts], pa.binary())

    return sample_chunks_udf(text)
