import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    ascii_lower,
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    split_words,
)
from tillroll.llm.context_counts import (
    ORDERS,
    MAX_CONTEXT_BYTES,
    ContextCounts,
    extract_events,
)
from tillroll.llm.context_mixing import UNITS_PER_BIT, ContextMixingModel, Mixer
from tillroll.llm.lm_scoring import fit_language_model, score_documents
from tillroll.llm.queries import language_model_scores

PHRASES = [prose(random.Random(seed), 4) for seed in range(40)]


def make_sentences(rng, n_phrases):
    return " ".join(rng.choices(PHRASES, k=n_phrases))


def tokenize(text):
    return [*split_words(ascii_lower(text or "")), None]


def events(text):
    return extract_events(np.frombuffer(b"\n" * MAX_CONTEXT_BYTES + text, np.uint8))


def to_normalized_bytes(text):
    return ("".join(f"{word} " for word in tokenize(text)[:-1]) + "\n").encode()


def costs(spark, byte_model, *streams):
    """Return an array of per-event costs, in bits, for each event stream."""
    events_df = spark.createDataFrame(
        pa.table({"event": np.unique(np.concatenate(streams))})
    )
    cost_by_event = dict(byte_model.costs(events_df).collect())
    return [
        np.array([cost_by_event[event] for event in stream.tolist()]) / UNITS_PER_BIT
        for stream in streams
    ]


def reference_uniform_mix_costs(train_counts, query_events):
    """Compute each query event's cost in bits under uniform weights by counting every bit in every context."""

    def iter_bit_contexts(event):
        for pos in range(8):
            yield event >> pos & 1, [
                (order, pos, event % 256 ** (order + 1) >> pos + 1) for order in ORDERS
            ]

    counts = Counter()
    for event, count in train_counts.items():
        for bit, contexts in iter_bit_contexts(event):
            counts.update({(context, bit): count for context in contexts})

    def compute_bit_cost(bit, contexts):
        neg_log_odds = np.mean(
            [
                math.log((counts[ctx, 1 - bit] + 0.2) / (counts[ctx, bit] + 0.2))
                for ctx in contexts
            ]
        )
        return math.log2(1 + math.exp(neg_log_odds))

    return [
        sum(compute_bit_cost(*node) for node in iter_bit_contexts(event))
        for event in query_events.tolist()
    ]


@pytest.fixture(scope="module")
def training():
    rng = random.Random(9)
    return [
        *((doc_id, make_sentences(rng, 60)) for doc_id in range(300)),
        *(row[:2] for row in make_edge_case_rows()),
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    return fit_language_model(with_conflicting_columns(documents(spark, training)))


@pytest.mark.parametrize("broadcast_rows", [1, 2000, 1 << 22])
def test_scores_match_reference_for_any_broadcast_limit(
    spark, training, model, broadcast_rows
):
    rows = [
        *training[-30:],
        (500, "never Seen before " + "x" * 30_000),
        (500, "never never"),
    ]
    counts = Counter(token for _, text in training for token in tokenize(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = Counter()
    doc_costs = costs(
        spark,
        model.byte_model,
        *(events(to_normalized_bytes(text)) for _, text in rows),
    )
    for (doc_id, text), bits in zip(rows, doc_costs):
        tokens = tokenize(text)
        base_score = sum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
        )
        scores = base_score, -bits.sum() * math.log10(2), bits.mean()
        expected[
            (
                doc_id,
                len(tokens),
                sum(token in counts for token in tokens),
                *(round(x, 4) for x in scores),
            )
        ] += 1
    actual = score_documents(
        with_conflicting_columns(documents(spark, rows)), model, broadcast_rows
    ).collect()
    assert (
        Counter((*row[:3], *(round(x, 4) for x in row[3:])) for row in actual)
        == expected
    )
    assert (model.total_tokens, model.distinct_tokens) == (counts.total(), len(counts))


@pytest.mark.parametrize("shard_events", [100, 200_000])
def test_costs_match_reference_for_any_shard_size(spark, shard_events):
    rng = random.Random(13)

    def make_skewed_text(n_words):
        return " ".join(
            "{}{}{}ing{}".format(*rng.choices("abcdefghijklmnopé", k=4))
            for _ in range(n_words)
        ).encode()

    train_counts = Counter(events(make_skewed_text(800)).tolist())
    query_events = events(make_skewed_text(60) + b"\0\xff new")
    counts = ContextCounts(
        spark.createDataFrame(list(train_counts.items()), "event long, count long"),
        shard_events,
    )
    (actual,) = costs(spark, ContextMixingModel(counts, Mixer()), query_events)
    assert actual == pytest.approx(
        reference_uniform_mix_costs(train_counts, query_events), abs=1e-4
    )
    sizes = [
        row.n
        for row in counts.per_shard(
            lambda shard: pa.table({"n": [len(shard.events)]}), "n long"
        ).collect()
    ]
    assert sum(sizes) == len(train_counts) and max(sizes) < 4 * shard_events


@pytest.mark.parametrize("before", [b"", PHRASES[0].encode()[:9], b"\xf0unheard-of"])
def test_next_byte_probabilities_sum_to_one(spark, model, before):
    candidate_events = np.array(
        [events(before + bytes([byte]))[-1] for byte in range(256)]
    )
    assert (
        0.5 ** costs(spark, model.byte_model, candidate_events)[0]
    ).sum() == pytest.approx(1, abs=1e-5)


def test_learned_weights_outperform_uniform_weights_on_unseen_text(spark, model):
    unseen = events(make_sentences(random.Random(10), 500).encode())
    uniform_model = ContextMixingModel(model.byte_model.counts, Mixer())
    assert np.mean(costs(spark, model.byte_model, unseen)) < 0.8 * np.mean(
        costs(spark, uniform_model, unseen)
    )


def test_shuffling_words_or_characters_increases_cost(spark, model):
    rng = random.Random(11)
    text = make_sentences(rng, 200)
    # Deliberately corrupt the text at the word level and at the character level.
    shuffled_words = " ".join(rng.sample(text.split(), len(text.split())))
    shuffled_chars = "".join(rng.sample(text, len(text)))
    streams = (
        events(variant.encode()) for variant in (text, shuffled_words, shuffled_chars)
    )
    original_cost, word_shuffle_cost, char_shuffle_cost = map(
        np.mean, costs(spark, model.byte_model, *streams)
    )
    assert 1.1 * original_cost < word_shuffle_cost < char_shuffle_cost / 2


def test_events_are_independent_of_chunk_boundaries():
    text = prose(random.Random(12), 30_000).encode()
    assert np.array_equal(
        events(text)[1000 + MAX_CONTEXT_BYTES :],
        events(text[1000:])[MAX_CONTEXT_BYTES:],
    )


def test_empty_training_set_yields_uniform_model(spark):
    model = fit_language_model(documents(spark, []))
    (row,) = score_documents(documents(spark, [(1, "two words")]), model).collect()
    assert (
        row.n_tokens,
        row.n_known,
        row.base_score,
        row.bits_per_byte,
    ) == pytest.approx((3, 0, 0, 8))
    assert score_documents(documents(spark, []), model).collect() == []


def test_held_out_documents_are_excluded_from_training(spark, tmp_path):
    documents(spark, [(i, f"word{i}") for i in range(60)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    held_out = {i for i in range(60) if zlib.crc32(str(i).encode()) % 10 == 0}
    actual = {row[:5] for row in language_model_scores(spark, str(tmp_path)).collect()}
    assert actual == {
        (i, i in held_out, 2, 2 - (i in held_out), 2 * (60 - len(held_out)))
        for i in range(60)
    }
