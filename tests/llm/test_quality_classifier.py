import random
import zlib

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tillroll.llm.byte_network import (
    CHUNK_BYTES,
    CHUNK_OVERLAP,
    ByteNetwork,
    split_into_chunks,
)
from tillroll.llm.quality_classifier import (
    fit_quality_classifier,
    filter_by_quality_score,
    quality_score,
)
from tillroll.llm.queries import quality_scores

LABELS_SCHEMA = "doc_id long, label int"


def junk(rng, words):
    """Generate synthetic, deliberately corrupted text."""
    return rng.choice(
        [prose(rng, words).replace(" ", "$$ "), " ".join([prose(rng, 1)] * words)]
    )


@pytest.fixture(scope="module")
def network(spark):
    rng = random.Random(6)
    rows = [
        (i, (prose if i % 4 else junk)(rng, rng.randint(30, 300))) for i in range(200)
    ]
    edge_case_labels = [
        (None, 1),
        (1, 1),
        (2, None),
        (3, 0),
        (5, 7),
        (9000, 1),
        (9007, 1),
        (12345, 0),
    ]
    labels = spark.createDataFrame(
        [(i, int(i % 4 > 0)) for i in range(200)] + edge_case_labels, LABELS_SCHEMA
    )
    return fit_quality_classifier(
        with_conflicting_columns(documents(spark, rows + make_edge_case_rows())),
        labels,
        steps=300,
    )


@pytest.mark.parametrize(
    "length",
    [0, 1, CHUNK_BYTES, CHUNK_BYTES + 1, 2 * CHUNK_BYTES - CHUNK_OVERLAP, 3000],
)
def test_chunks_cover_every_overlap_sized_window(length):
    text = random.Random(length).randbytes(length)
    chunks = [chunk.tobytes() for chunk in split_into_chunks(text)]
    assert chunks and all(
        any(text[i : i + CHUNK_OVERLAP] in chunk for chunk in chunks)
        for i in range(length)
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        *(rng.normal(0, 0.1, weights.shape) for weights in ByteNetwork.untrained(rng))
    )
    texts, labels = [b"some words here", b"#### ####"], np.array([1.0, 0.0])
    gradient = network.gradient(
        np.concatenate([split_into_chunks(text) for text in texts]), labels
    )
    for name, weights in network._asdict().items():
        step = rng.normal(0, 1e-7, weights.shape)
        p_plus, p_minus = (
            network._replace(**{name: weights + delta}).probabilities(texts)
            for delta in (step, -step)
        )
        loss_diff = (
            np.log(abs(1 - labels - p_minus)).mean()
            - np.log(abs(1 - labels - p_plus)).mean()
        )
        assert loss_diff / 2 == pytest.approx(
            (getattr(gradient, name) * step).sum(), rel=1e-3
        )


def test_classifies_unseen_texts(network):
    rng = random.Random(7)
    assert (
        network.probabilities([prose(rng, 150).encode() for _ in range(100)]).min()
        > 0.5
    )
    assert (
        network.probabilities([junk(rng, 150).encode() for _ in range(100)]).max() < 0.5
    )


def test_score_uses_full_text(network):
    rng = random.Random(8)
    texts = [prose(rng, 500) + junk(rng, 20_000), junk(rng, 500) + prose(rng, 20_000)]
    clean_prefix_score, corrupt_prefix_score = network.probabilities(
        [text.encode() for text in texts]
    )
    assert clean_prefix_score < 0.5 < corrupt_prefix_score


def test_edge_case_scores_depend_only_on_text(spark, network):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    scored = docs.select("text", quality_score(network)).collect()
    assert [score for _, score in scored] == [
        network.probabilities([(text or "").encode()])[0] for text, _ in scored
    ]
    filtered_df = filter_by_quality_score(docs, network)
    assert filtered_df.columns == docs.columns and filtered_df.count() == sum(
        score >= 0.5 for _, score in scored
    )


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_score_falls_back_to_prior_when_a_class_is_missing(spark, labels, score):
    docs = documents(spark, [(1, "a"), (2, "b"), (3, None)])
    network = fit_quality_classifier(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert [
        row[0] for row in docs.select(quality_score(network)).collect()
    ] == pytest.approx([score] * 3)


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert filter_by_quality_score(
        docs,
        fit_quality_classifier(docs, spark.createDataFrame([(1, 1)], LABELS_SCHEMA)),
    ).isEmpty()


def test_recall_on_held_out_labels(spark, medium_dir):
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    rows = quality_scores(spark, medium_dir).join(labels, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    for quality, min_recall in ((0, 0.9), (1, 0.98)):
        assert (
            np.mean(
                [
                    row.predicted == quality
                    for row in rows
                    if row.held_out and row.quality == quality
                ]
            )
            >= min_recall
        )
