import random
from collections import Counter
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    ascii_lower,
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support.checks import get_physical_plan
from tillroll.llm.simhash import (
    block_masks,
    choose_block_count,
    drop_near_duplicates,
    near_duplicate_groups,
    spanning_edges,
)

UINT64_MASK = (1 << 64) - 1


def reference_fingerprint(text):
    words = split_words(ascii_lower(text or ""))
    shingles = (
        [words[i : i + 4] for i in range(max(1, len(words) - 3))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_near_duplicate_pairs(fingerprints):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) & UINT64_MASK).bit_count() <= 4
    ]


@pytest.fixture(scope="module")
def rows():
    rng, rows = random.Random(1), []
    for _ in range(8):
        words = prose(rng, 400).split()
        for _ in range(rng.randint(1, 9)):
            rows.append((rng.randrange(-9000, 9000), " ".join(words)))
            words[rng.randrange(400)] = "edited"
    return [
        *rows,
        (-9999, rows[0][1].upper().replace(" ", "\t \n")),
        *(row[:2] for row in make_edge_case_rows()),
    ]


@pytest.fixture(scope="module")
def expected(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    distinct = {value for _, value in fingerprints}
    components = reference_connected_components(
        distinct, find_near_duplicate_pairs(distinct)
    )
    assert any(len(members) > 2 for members in components.values())
    return [
        (
            doc_id,
            value,
            min(
                (
                    i
                    for i, other in fingerprints
                    if other in components[value] and i is not None
                ),
                default=None,
            ),
        )
        for doc_id, value in fingerprints
    ]


def test_groups_match_brute_force_reference(spark, rows, expected):
    actual = near_duplicate_groups(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert Counter(
        (doc_id, value & UINT64_MASK, group_id) for doc_id, value, group_id in actual
    ) == Counter(expected)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(
    spark, as_if_large, rows, expected
):
    docs = with_conflicting_columns(documents(spark, rows))
    deduped_df = drop_near_duplicates(docs)
    assert (
        deduped_df.columns == docs.columns
        and "Exchange" not in get_physical_plan(deduped_df).partition("Join")[0]
    )
    canonical_ids = [
        doc_id for doc_id, _, group_id in set(expected) if doc_id == group_id
    ]
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(canonical_ids)


@pytest.mark.parametrize("blocks, tile_rows", [(5, 1024), (5, 8), (6, 40), (8, 1024)])
def test_blocking_and_tiling_preserve_connectivity_in_dense_clusters(
    spark, blocks, tile_rows
):
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(3)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        for _ in range(600)
    ]
    values = {(rng.choice(centres) ^ mask) - (1 << 63) for mask in flip_masks}
    df = spark.createDataFrame([(value,) for value in values], "fingerprint long")
    edges = spanning_edges(df, 4, blocks, tile_rows).collect()
    assert reference_connected_components(
        values, edges
    ) == reference_connected_components(values, find_near_duplicate_pairs(values))


def test_large_group_has_linear_edge_count_and_includes_leaf_node(spark):
    # The leaf node is a near-duplicate of only one member and is far from it in sort order.
    group = range(4096)
    leaf_node = 0b1111 << 20
    isolated_node = 0b11111 << 40
    df = spark.createDataFrame(
        [(value,) for value in (*group, leaf_node, isolated_node)], "fingerprint long"
    )
    edges = spanning_edges(df, 4, blocks=5, tile_rows=32).collect()
    assert len(edges) < 3 * 5 * len(group)
    assert set(
        reference_connected_components(
            [*group, leaf_node, isolated_node], edges
        ).values()
    ) == {
        frozenset([*group, leaf_node]),
        frozenset([isolated_node]),
    }


def test_large_groups_with_block_collision_have_linear_edge_count(spark):
    group_a = range(2048)
    group_b = range(-1 << 25, (-1 << 25) + 2048)
    df = spark.createDataFrame(
        [(value,) for value in (*group_a, *group_b)], "fingerprint long"
    )
    edges = spanning_edges(df, 4, blocks=5, tile_rows=32).collect()
    assert len(edges) < 3 * 5 * (len(group_a) + len(group_b))
    assert set(
        reference_connected_components([*group_a, *group_b], edges).values()
    ) == {frozenset(group_a), frozenset(group_b)}


def test_matches_at_hamming_distance_four_but_not_five(spark):
    four_bit_mask, five_bit_mask = (
        sum(1 << 13 * block for block in range(bits)) for bits in (4, 5)
    )
    df = spark.createDataFrame(
        [(0,), (four_bit_mask,), (-1,), (~five_bit_mask,)], "fingerprint long"
    )
    assert {frozenset(edge) for edge in spanning_edges(df, 4, 5).collect()} == {
        frozenset([0, four_bit_mask])
    }


def test_block_count_grows_with_corpus_size():
    assert [choose_block_count(10**exponent, 4) for exponent in (3, 8, 10, 12)] == [
        5,
        6,
        7,
        8,
    ]
    with pytest.raises(ValueError):
        block_masks(4, 4)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
