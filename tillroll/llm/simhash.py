"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

When split into blocks, two fingerprints that differ in at most ``d`` bits differ in at most ``d`` blocks
(Manku, Jain and Das Sarma, "Detecting near-duplicates for web crawling", 2007). Only fingerprints that match on all
but ``d`` blocks are therefore bucketed together and have their Hamming distance verified. No match is missed.

Identical fingerprints are deduplicated first, and each task emits a spanning forest rather than all matching pairs.
Oversized buckets are tiled across tasks in two passes. The first assigns each member to two tiles, which connects most
of a large near-duplicate group. The second splits the bucket again on different blocks, separating groups that collided
by chance, and compares the members outside each sub-bucket's largest component with all others.
"""

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillroll.llm.batches import slice_by_size, enumerate_segments
from tillroll.llm.documents import (
    document_key,
    join_decisions,
    deduplicate_by_key,
    text_bytes,
)
from tillroll.operators.balance import join_lookup
from tillroll.operators.components import connected_components
from tillroll.operators.ordered import running_totals
from tillroll.workspace import materialize

_BITS = 64
_HASH_SEED = 42
# Comparing a fingerprint with this many unrelated ones costs about as much as shuffling it once more.
_TARGET_COLLISIONS_PER_BUCKET = 256
_MEMBER_BATCH_SIZE = 1 << 16


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Compute the 64-bit fingerprint of binary text: the bits set in over half the XXH64 hashes of its word shingles.

    ASCII letters are lowercased. A text with fewer than ``shingle_words`` words is a single shingle, and a text with
    no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return compute_fingerprints(text)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Group documents into connected components, linking fingerprints that differ in at most ``max_distance`` bits.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (long) and ``component_id``, the smallest id in the
    group. Null texts and texts with no words have fingerprint 0 and are matched normally. Duplicate rows get the same
    result. Rows with a null id are matched too; a group of only such rows has a null id. Other columns are ignored.
    """
    members = _with_group_representatives(docs, shingle_words, max_distance)
    return members.select(
        "key.doc_id", "fingerprint", F.col("head.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest id in each ``near_duplicate_groups`` group, preserving all columns."""
    representatives = (
        _with_group_representatives(docs, shingle_words, max_distance)
        .filter("key = head")
        .select("key")
    )
    return deduplicate_by_key(
        join_decisions(docs, document_key(), representatives, "left_semi")
    ).select("row.*")


def spanning_edges(
    fingerprints: DataFrame, max_distance: int, blocks: int, tile_rows: int = 1024
) -> DataFrame:
    """Return edges ``a``, ``b`` between distinct ``fingerprint`` values.

    The edges yield the same connected components as all pairs within ``max_distance`` would. ``blocks`` and
    ``tile_rows`` only affect how the work is partitioned. A task compares about twice ``tile_rows`` values at a time.
    """
    bucketed = fingerprints.select(
        "fingerprint",
        _explode_buckets(block_masks(blocks, max_distance)).alias("bucket"),
    )
    bucket_sizes = bucketed.groupBy("bucket").agg(
        F.ceil(F.count("*") / tile_rows).alias("slices")
    )
    oversized_buckets = materialize(bucket_sizes.filter("slices > 1"))
    small_bucket_tiles = join_lookup(
        bucketed, oversized_buckets, "bucket", "left_anti"
    ).withColumnRenamed("bucket", "tile")
    edges = _verify_candidates(small_bucket_tiles, max_distance)
    if oversized_buckets.isEmpty():
        return edges

    # Adjacent fingerprints in sort order often match, so tile by range, and also by hash to connect the ranges.
    ranked, _ = running_totals(
        join_lookup(bucketed, oversized_buckets, "bucket"),
        ["bucket", "fingerprint"],
        {"rank": F.lit(1)},
    )
    range_tile = F.floor(F.col("rank") / tile_rows)
    hash_tile = F.xxhash64(
        "bucket", F.pmod(F.xxhash64("bucket", "fingerprint"), "slices")
    )
    first_pass_edges = materialize(
        _verify_candidates(
            ranked.withColumn("tile", F.explode(F.array(range_tile, hash_tile))),
            max_distance,
        )
    )
    remaining_tiles = _unlinked_candidate_tiles(
        ranked, first_pass_edges, max_distance, tile_rows
    )
    return edges.union(first_pass_edges).union(
        _verify_candidates(remaining_tiles, max_distance)
    )


def block_masks(blocks: int, max_distance: int) -> list[int]:
    """Return a signed 64-bit mask for each combination that omits ``max_distance`` blocks."""
    if not 0 <= max_distance < blocks <= _BITS:
        raise ValueError(
            "there must be more blocks than differing bits, and at most 64"
        )
    boundaries = [_BITS * block // blocks for block in range(blocks + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(boundaries, boundaries[1:])]
    return _to_signed_int64(
        [sum(selected) for selected in combinations(masks, blocks - max_distance)]
    )


def choose_block_count(num_fingerprints: int, max_distance: int) -> int:
    """Return the smallest block count whose keys are wide enough to keep buckets small for the corpus size."""
    for blocks in range(max_distance + 1, _BITS):
        key_bits = _BITS * (blocks - max_distance) // blocks
        if num_fingerprints <= _TARGET_COLLISIONS_PER_BUCKET << key_bits:
            return blocks
    return _BITS


def _interleaved_masks(blocks: int) -> list[int]:
    """Assign bits to block masks round-robin, so each gets some of the bits that the bucket key does not fix."""
    return _to_signed_int64(
        [
            sum(1 << bit for bit in range(block, _BITS, blocks))
            for block in range(blocks)
        ]
    )


def _to_signed_int64(masks: list[int]) -> list[int]:
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _explode_buckets(masks: list[int], *parent_cols: str) -> Column:
    """Explode to one bucket key per mask, hashed from the masked fingerprint and ``parent_cols``."""
    masked_bits = [F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in masks]
    return F.explode(
        F.array(
            *(
                F.xxhash64(*parent_cols, F.lit(i), bits)
                for i, bits in enumerate(masked_bits)
            )
        )
    )


def _unlinked_candidate_tiles(
    members: DataFrame, edges: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Build tiles covering every near-duplicate pair in a ``bucket`` that ``edges`` do not already connect."""
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    component = F.coalesce("component", "fingerprint").alias("component")
    labelled = materialize(
        members.join(components, "fingerprint", "left").select(
            "bucket", "fingerprint", component
        )
    )
    sub_buckets = labelled.withColumn(
        "bucket", _explode_buckets(_interleaved_masks(max_distance + 1), "bucket")
    )
    bucket_stats = (
        sub_buckets.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max_by("component", "count").alias("core"),
            F.ceil(F.max("count") / tile_rows).alias("inner"),
            F.ceil((F.sum("count") - F.max("count")) / tile_rows).alias("outer"),
        )
    )
    unresolved = join_lookup(
        sub_buckets, materialize(bucket_stats.filter(F.col("outer") > 0)), "bucket"
    )

    # Outer slices are numbered first and paired with all other slices. Inner slices hold the largest component
    # (the core) and are paired only with outer slices.
    in_core = F.col("component") == F.col("core")
    slice_hash = F.xxhash64("fingerprint")
    num_inner = F.col("inner")
    num_outer = F.col("outer")
    slice_id = F.when(in_core, num_outer + F.pmod(slice_hash, num_inner)).otherwise(
        F.pmod(slice_hash, num_outer)
    )
    paired_slices = F.array_remove(
        F.sequence(
            F.lit(0), F.when(in_core, num_outer).otherwise(num_outer + num_inner) - 1
        ),
        slice_id,
    )
    return unresolved.select(
        "bucket",
        "fingerprint",
        slice_id.alias("own"),
        F.explode(paired_slices).alias("other"),
    ).select(
        "fingerprint",
        F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias(
            "tile"
        ),
    )


def _verify_candidates(candidates: DataFrame, max_distance: int) -> DataFrame:
    """Return a spanning forest of the ``fingerprint`` pairs within ``max_distance`` in each ``tile``."""
    tiles = (
        candidates.repartition("tile")
        .groupBy("tile")
        .agg(F.collect_list("fingerprint").alias("members"))
    )

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tile_sizes = batch["members"].value_lengths().to_numpy()
            for row_slice in slice_by_size(tile_sizes, _MEMBER_BATCH_SIZE):
                members = batch["members"][row_slice].flatten().to_numpy()
                roots = members[
                    _link_within_tiles(members, tile_sizes[row_slice], max_distance)
                ]
                yield pa.record_batch(
                    {"a": members[members != roots], "b": roots[members != roots]}
                )

    multi_member_tiles = tiles.filter(F.size("members") > 1).select(
        F.sort_array("members").alias("members")
    )
    return multi_member_tiles.mapInArrow(verify_batches, "a long, b long")


def _with_group_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, with the smallest key in its group as ``head``."""
    members = materialize(
        docs.select(
            document_key().alias("key"),
            simhash(text_bytes(), shingle_words).alias("fingerprint"),
        )
    )
    fingerprints = materialize(
        members.groupBy("fingerprint").agg(
            F.min("key").alias("head"), F.count("*").alias("rows")
        )
    )
    edges = spanning_edges(
        fingerprints,
        max_distance,
        choose_block_count(fingerprints.count(), max_distance),
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")

    # Most documents are singletons, so only fingerprints with exact or near duplicates are labelled and joined back.
    duplicates = materialize(
        fingerprints.join(components, "fingerprint", "left")
        .filter("rows > 1 OR component IS NOT NULL")
        .select(
            "fingerprint",
            "head",
            F.coalesce("component", "fingerprint").alias("component"),
        )
    )
    representatives = materialize(
        duplicates.groupBy("component").agg(F.min("head").alias("head"))
    )
    labels = materialize(
        join_lookup(duplicates.drop("head"), representatives, "component").drop(
            "component"
        )
    )
    return join_lookup(members, labels, "fingerprint", "left").withColumn(
        "head", F.coalesce("head", "key")
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def _link_within_tiles(
    members: np.ndarray, tile_sizes: np.ndarray, max_distance: int
) -> np.ndarray:
    """For each member of the concatenated tiles, return the lowest index in its connected component within its tile."""
    bits = members.view(np.uint64)
    tile_ids, positions = enumerate_segments(tile_sizes)
    num_following = tile_sizes[tile_ids] - positions - 1
    roots = np.arange(len(members))
    left = roots.copy()
    for offset in range(1, tile_sizes.max()):
        left = left[num_following[left] >= offset]
        matched = left[
            np.bitwise_count(bits[left] ^ bits[left + offset]) <= max_distance
        ]
        roots = _union_sets(roots, matched, matched + offset)
    return roots


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each pair in a fully path-compressed union-find forest."""
    while (is_disjoint := roots[left] != roots[right]).any():
        root_pairs = roots[left[is_disjoint]], roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(*root_pairs), np.minimum(*root_pairs))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
