import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support.checks import session_options
from tillroll.llm.packing import assemble_sequences, pack_pieces, plan_packs
from tillroll.llm.queries import TOKENIZER_FILE, packing_layout
from tillroll.llm.tokenizing import ID_TYPE, TextEncoder, tokenize_and_chunk


def tokenizer_path(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def validate_and_get_sequence_lengths(chunks):
    """Assert that sequence IDs and chunk offsets are contiguous, and return the token count of each sequence."""
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    assert sorted(lengths) == list(range(len(lengths)))
    return list(lengths.values())


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 40)))
def test_plan_matches_sequential_worst_fit_decreasing(histogram):
    expected = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        if expected and min(expected) + length <= 32:
            expected[expected.index(min(expected))] += length
        else:
            expected.append(length)
    planned = Counter()
    for placement in plan_packs(histogram, 32):
        for sequence_id in range(
            placement.first_sequence, placement.first_sequence + placement.packs
        ):
            assert planned[sequence_id] == placement.offset
            planned[sequence_id] += placement.length * placement.per_pack
    assert sorted(planned.values()) == sorted(expected)


def test_placement_count_is_bounded_with_many_short_chunks():
    long_chunk_counts = dict.fromkeys(range(129, 256), 1)
    placements = plan_packs({**long_chunk_counts, 1: 1_000_000}, 256)
    assert len(placements) <= 2 * len(long_chunk_counts) + 2


def test_packs_chunks_with_skewed_length_distribution(spark):
    lengths = (
        [1] * 9000
        + [3] * 701
        + [length for length in range(33, 64) for _ in range(length % 7 * 30 + 1)]
    )
    chunks = pack_pieces(
        spark.createDataFrame(list(enumerate(lengths)), "doc_id long, length long"), 64
    ).collect()
    assert sorted(chunk.doc_id for chunk in chunks) == list(range(len(lengths)))
    assert max(validate_and_get_sequence_lengths(chunks)) <= 64


def test_rejects_chunk_exceeding_capacity():
    with pytest.raises(ValueError):
        plan_packs({33: 1}, 32)


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(name):
    rng = random.Random(4)
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    parts = [
        *"aZ1'.,!ßŸĲΣİé😀 \t\n\x0b\x1c\x85\u00a0\u0301\u2003",
        "'s",
        "word",
        "<|endoftext|>",
        "<|end",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(3000)]
    encoder = TextEncoder(tokenizer.to_str())
    for batch in (texts[:1500], texts, ["\u00a0\u00a0\u00a0\u00a0\u00a0"]):
        actual = [
            np.frombuffer(ids, ID_TYPE).tolist()
            for ids in encoder.encode(pa.array(batch))
        ]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]


def test_packs_each_token_exactly_once_with_low_padding(spark):
    rng = random.Random(5)
    tokenizer = Tokenizer.from_file(tokenizer_path())
    rows = [
        (i, prose(rng, int(rng.lognormvariate(4.5, 1.2))) if i % 3 else "same length")
        for i in range(600)
    ]
    rows += [(700, "a " * 4095), (701, "a " * 4096), *make_edge_case_rows()]
    docs = with_conflicting_columns(documents(spark, rows))
    chunks = packing_layout(docs).collect()
    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for start in range(0, len(ids), 4096):
            chunk = ids[start : start + 4096]
            expected[
                doc_id, start, len(chunk), zlib.crc32(chunk.tobytes()), len(ids)
            ] += 1
    assert Counter(chunk[:5] for chunk in chunks) == expected
    lengths = validate_and_get_sequence_lengths(chunks)
    assert max(lengths) == 4096 and sum(lengths) > 0.98 * 4096 * len(lengths)
    with session_options(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert Counter(packing_layout(docs.repartition(2)).collect()) == Counter(chunks)


def test_assembled_sequences_contain_chunks_and_padding(spark):
    docs = documents(spark, [(1, "a b c d e f g h i j k l m n"), (2, "x y z")])
    packed_df = pack_pieces(
        tokenize_and_chunk(docs, tokenizer_path(), end_id=2, max_length=8), 8
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, 8, pad_id=70_000).collect()
    }
    ids = {
        sequence_id: np.frombuffer(row.ids, ID_TYPE)
        for sequence_id, row in sequences.items()
    }
    for chunk in packed_df.collect():
        assert (
            ids[chunk.sequence_id][chunk.offset : chunk.offset + chunk.length].tobytes()
            == chunk.ids
        )
    padding = {
        row.n_tokens: ids[sequence_id][row.n_tokens :].tolist()
        for sequence_id, row in sequences.items()
    }
    assert padding == {8: [], 7: [70_000], 4: []}


def test_empty_input_returns_no_rows(spark):
    assert packing_layout(documents(spark, [])).collect() == []
