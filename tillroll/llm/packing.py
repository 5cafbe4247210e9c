"""Pack document pieces into sequences using shortest-pack-first histogram packing.

The planner (Krell et al., "Efficient sequence packing without cross-contamination", 2021) operates on counts of
lengths and packing patterns, so the plan size scales with the sequence length rather than the corpus size. Pieces
are then assigned to sequences by their rank among pieces of the same length.
"""

import heapq
from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.tokenizing import ID_TYPE
from tillroll.operators.balance import shuffle_partitions
from tillroll.workspace import materialize

_MAX_BROADCAST_ROWS = 500_000


class Placement(NamedTuple):
    """Maps ``packs * per_pack`` consecutively ranked pieces of one length to consecutive sequences at ``offset``."""

    length: int
    first_rank: int
    first_sequence: int
    packs: int
    per_pack: int
    offset: int


def plan_packs(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Assign lengths in descending order to the shortest packs, creating new packs when none has enough space."""
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"pieces must have between 1 and {capacity} tokens")
    # A pattern is a range of sequences that contain the same lengths: (tokens used, first sequence, pack count).
    patterns: list[tuple[int, int, int]] = []
    placements, num_sequences = [], 0
    for length, count in sorted(histogram.items(), reverse=True):
        # A pattern can be popped repeatedly, so merge all its pieces of the same length into one placement.
        remaining = count
        offsets = {}
        assigned_counts = Counter()
        while remaining:
            if patterns and patterns[0][0] + length <= capacity:
                used_tokens, first_seq, available_packs = heapq.heappop(patterns)
                num_packs = min(remaining, available_packs)
                per_pack = 1
                if num_packs < available_packs:
                    heapq.heappush(
                        patterns,
                        (
                            used_tokens,
                            first_seq + num_packs,
                            available_packs - num_packs,
                        ),
                    )
            else:
                # No existing pack has space, so fill each new pack with as many pieces of this length as fit.
                per_pack = min(remaining, capacity // length)
                used_tokens = 0
                first_seq = num_sequences
                num_packs = remaining // per_pack
                num_sequences += num_packs
            offsets.setdefault((first_seq, num_packs), used_tokens)
            assigned_counts[first_seq, num_packs] += per_pack
            heapq.heappush(
                patterns, (used_tokens + length * per_pack, first_seq, num_packs)
            )
            remaining -= num_packs * per_pack
        rank = 0
        for (first_seq, num_packs), per_pack in assigned_counts.items():
            placements.append(
                Placement(
                    length,
                    rank,
                    first_seq,
                    num_packs,
                    per_pack,
                    offsets[first_seq, num_packs],
                )
            )
            rank += num_packs * per_pack
    return placements


def pack_pieces(pieces_df: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within that sequence, leaving no gaps.

    ``pieces_df`` must have a ``length`` between 1 and ``capacity``. Other columns are passed through and break ties
    between equal lengths, so the result is deterministic. An existing ``sequence_id`` or ``offset`` is overwritten.
    Duplicate rows are packed separately. Empty input returns an empty DataFrame.
    """
    materialized_df = materialize(pieces_df.drop("sequence_id", "offset"))
    histogram = dict(materialized_df.groupBy("length").count().collect())
    return _join_placements(
        _rank_within_length(materialized_df), plan_packs(histogram, capacity), histogram
    ).select(
        "piece.*",
        F.expr("first_sequence + place % packs").alias("sequence_id"),
        F.expr("offset + (place DIV packs) * length").alias("offset"),
    )


def assemble_sequences(
    packed_df: DataFrame, capacity: int, pad_id: int = 0
) -> DataFrame:
    """Concatenate the token ``ids`` of packed pieces into one row per sequence.

    Returns ``sequence_id``, ``n_tokens``, the pieces' ``doc_ids`` and ``offsets`` for attention masks, and ``ids``,
    which are padded to ``capacity`` unless the token count is a power of two.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences_df = packed_df.groupBy("sequence_id").agg(
        parts.alias("parts"), F.sum("length").alias("n_tokens")
    )
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded_bytes = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(capacity)
        * ID_TYPE.itemsize
    )
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
        F.rpad(
            ids, padded_bytes.cast("int"), F.lit(np.array([pad_id], ID_TYPE).tobytes())
        ).alias("ids"),
    )


def _join_placements(
    ranked_df: DataFrame, placements: Sequence[Placement], histogram: Mapping[int, int]
) -> DataFrame:
    """Join each piece to the placement covering its rank, and add its zero-based index within it as ``place``.

    This is a binned range join: each length's ranks are split into as many equal-width blocks as it has placements,
    and the block is part of the join key. A piece therefore matches about two candidate placements on average, even
    if its length is spread over thousands of patterns.
    """
    spark = ranked_df.sparkSession
    placement_counts = Counter(placement.length for placement in placements)
    widths = {
        length: histogram[length] // count for length, count in placement_counts.items()
    }

    def get_block_range(placement: Placement) -> range:
        width = widths[placement.length]
        last_rank = placement.first_rank + placement.packs * placement.per_pack - 1
        return range(placement.first_rank // width, last_rank // width + 1)

    placement_rows = [
        (*placement, block)
        for placement in placements
        for block in get_block_range(placement)
    ]
    return (
        ranked_df.join(
            _build_lookup_table(spark, list(widths.items()), ("length", "width")),
            "length",
        )
        .withColumn("block", F.expr("rank DIV width"))
        .join(
            _build_lookup_table(spark, placement_rows, (*Placement._fields, "block")),
            ["length", "block"],
        )
        .withColumn("place", F.col("rank") - F.col("first_rank"))
        .filter("place >= 0 AND place < packs * per_pack")
    )


def _build_lookup_table(
    spark: SparkSession, rows: Sequence[tuple[int, ...]], column_names: Sequence[str]
) -> DataFrame:
    columns = np.array(rows, np.int64).reshape(-1, len(column_names)).T
    lookup_df = spark.createDataFrame(pa.table(dict(zip(column_names, columns))))
    return F.broadcast(lookup_df) if len(rows) <= _MAX_BROADCAST_ROWS else lookup_df


def _rank_within_length(pieces_df: DataFrame) -> DataFrame:
    """Return each row as a ``piece`` struct with its ``length`` and zero-based ``rank``, ordered by row hash.

    Lengths can be heavily skewed, so each one is sharded by the leading hash bits and the shards are ranked separately.
    """
    shard_bits = shuffle_partitions(pieces_df.sparkSession).bit_length() + 1
    hashed_df = pieces_df.select(F.struct("*").alias("piece"), "length").withColumn(
        "hash", F.xxhash64("piece")
    )
    sharded_df = hashed_df.withColumn("shard", F.shiftright("hash", 64 - shard_bits))
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    ) - F.col("count")
    offsets_df = (
        sharded_df.groupBy("length", "shard")
        .count()
        .select("length", "shard", rank_offset.alias("before"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "shard").orderBy("hash")
    )
    return sharded_df.join(offsets_df, ["length", "shard"]).select(
        "piece", "length", (F.col("before") + row_number - 1).alias("rank")
    )
