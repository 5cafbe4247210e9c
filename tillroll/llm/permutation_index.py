"""Approximate nearest neighbour search with a permutation index (Amato and Savino, "MI-File", 2008).

Nearby vectors rank a set of pivots by distance in a similar order. Each vector is therefore represented by its ordered
nearest pivots and added, with the pivot's rank, to their posting lists. A query reads the posting lists of its own
nearest pivots, ranks the vectors by Spearman footrule distance, and reranks the top candidates by exact distance.

The index is partitioned into balanced shards by each vector's nearest pivot. Each shard has its own inverted index, so
footrule sums need no shuffle. A query probes only the shards of its nearest pivots. The number of probes is calibrated
against brute-force search: a few pivots for clustered data, and about half of them for unstructured data.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import enumerate_segments, segment_offsets
from tillroll.operators.dedup import top_n_per_key
from tillroll.workspace import materialize

_VECTORS_PER_BATCH = 1024
_CALIBRATION_QUERIES = 256


@dataclass
class PermutationIndex:
    """Holds the ``pivots`` and the materialized ``entries`` (``vec_id``, ``embedding`` and ``nearest_pivots``).

    ``cell_sizes`` is, for each pivot, the number of vectors that have it as their nearest pivot.
    """

    pivots: np.ndarray
    depth: int
    entries: DataFrame
    cell_sizes: np.ndarray


@dataclass(frozen=True)
class Search:
    """Search parameters that control the trade-off between recall and cost.

    Attributes:
        count: Number of neighbours to return per query.
        coverage: Fraction of the true neighbours that the probed shards must contain, on a sample of 256 queries.
        rerank_share: Initial fraction of a shard to rerank by exact distance, selected by footrule distance and
            including ties. The candidate set doubles while its bottom half contains one of the nearest neighbours.
        min_reranked: Minimum number of candidates to rerank.
        shard_rows: Approximate maximum number of vectors per shard.
    """

    count: int = 10
    coverage: float = 0.99
    rerank_share: float = 0.125
    min_reranked: int = 200
    shard_rows: int = 4096

    def exact(self) -> "Search":
        """Return a copy configured for exact brute-force search."""
        return replace(self, coverage=1.0, rerank_share=1.0)


def build_index(
    table: DataFrame, pivots: int = 1024, depth: int = 64
) -> PermutationIndex:
    """Sample up to ``pivots`` vectors as pivots and index each ``embedding`` by its ``depth`` nearest ones.

    Rows are dropped if ``vec_id`` is null, or if the vector is null, all zeros, or has a null or non-finite
    component. Vectors of different lengths are zero-padded for comparison. Other columns are ignored.
    """
    vectors_df = _filter_valid_vectors(table)
    points = np.unique(
        _to_padded_matrix(
            _sample_vectors(vectors_df, pivots, seed=0)
            .toArrow()["embedding"]
            .combine_chunks()
        ),
        axis=0,
    )
    depth = min(depth, max(1, len(points) // 4))
    entries_df = materialize(_with_nearest_pivots(vectors_df, points, depth))
    sizes = dict(entries_df.groupBy(F.col("nearest_pivots")[0]).count().collect())
    return PermutationIndex(
        points,
        depth,
        entries_df,
        np.array([sizes.get(i, 0) for i in range(len(points))], int),
    )


def find_nearest_neighbours(
    index: PermutationIndex, queries: DataFrame, search: Search = Search()
) -> DataFrame:
    """Find the nearest neighbours of each valid row in ``queries``, excluding vectors with the query's own id.

    Returns ``query_id``, a one-based ``rank``, ``vec_id`` and ``score``, the Euclidean distance in double precision.
    Ties are broken by the smaller id. Duplicate query ids use the smallest vector, and duplicate neighbour ids use
    the nearest one. Queries with no candidates return no rows.
    """
    deduped_df = materialize(
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    num_probes = (
        _calibrate_num_probes(index, deduped_df, search)
        if search.coverage < 1
        else len(index.pivots)
    )
    return _search_index(index, deduped_df, search, num_probes).select(
        "query_id", "rank", "vec_id", "score"
    )


def measure_recall(
    index: PermutationIndex, queries: DataFrame, search: Search = Search()
) -> float:
    """Return the recall against brute-force search, or 1 if there are no true neighbours."""
    exact_df = find_nearest_neighbours(index, queries, search.exact())
    approx_df = find_nearest_neighbours(index, queries, search).select(
        "query_id", "vec_id", F.lit(1).alias("hit")
    )
    hits, total = (
        exact_df.join(approx_df, ["query_id", "vec_id"], "left")
        .agg(F.count("hit"), F.count("*"))
        .first()
    )
    return hits / total if total else 1.0


class InvertedIndex:
    """Maps each pivot to a posting list of (vector, rank) for the vectors that have it among their nearest pivots."""

    def __init__(self, nearest_pivots: np.ndarray):
        self._size, self._depth = nearest_pivots.shape
        order = np.argsort(nearest_pivots, axis=None, kind="stable")
        pivots, starts = np.unique(nearest_pivots.ravel()[order], return_index=True)
        postings = np.stack(np.divmod(order, self._depth)).astype(np.int32)
        self._files = dict(zip(pivots.tolist(), np.split(postings, starts[1:], axis=1)))

    def footrule(self, query_pivots: np.ndarray) -> np.ndarray:
        """Compute each vector's Spearman footrule distance (sum of rank differences) to the query.

        A missing pivot is ranked just after the query's last pivot. Only the query's posting lists are read: the
        distance between disjoint lists is a known constant, and each shared pivot reduces it.
        """
        missing_rank = len(query_pivots)
        max_distance = (missing_rank - np.arange(missing_rank)).sum() + (
            missing_rank - np.arange(self._depth)
        ).sum()
        postings = [
            self._files.get(pivot, np.empty((2, 0), np.int32))
            for pivot in query_pivots.tolist()
        ]
        vector_indices, ranks = np.concatenate(postings, axis=1)
        query_ranks = np.repeat(
            np.arange(missing_rank, dtype=np.int32),
            [entries.shape[1] for entries in postings],
        )
        return max_distance - 2 * np.bincount(
            vector_indices, missing_rank - np.maximum(ranks, query_ranks), self._size
        )


def _filter_valid_vectors(table: DataFrame) -> DataFrame:
    vectors_df = table.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    return vectors_df.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )


def _sample_vectors(vectors_df: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample up to ``size`` rows by id hash. Rows are prefiltered so that few reach the final task."""
    id_hash = F.xxhash64(F.lit(seed), "vec_id")
    prefiltered_df = vectors_df.filter(
        id_hash % max(1, vectors_df.count() // (4 * size)) == 0
    )
    return (
        (vectors_df if prefiltered_df.isEmpty() else prefiltered_df)
        .orderBy(id_hash, "embedding")
        .limit(size)
    )


def _calibrate_num_probes(
    index: PermutationIndex, queries: DataFrame, search: Search
) -> int:
    """Estimate how many pivot cells a query must probe to cover ``search.coverage`` of the true neighbours."""
    sample_df = materialize(_sample_vectors(queries, _CALIBRATION_QUERIES, seed=1))
    ranks_df = _with_nearest_pivots(
        sample_df, index.pivots, len(index.pivots)
    ).withColumnRenamed("vec_id", "query_id")
    neighbours_df = _search_index(
        index, sample_df, search.exact(), len(index.pivots)
    ).join(ranks_df, "query_id")
    required_probes = F.percentile(
        F.array_position("nearest_pivots", F.col("cell")), search.coverage
    )
    return math.ceil(neighbours_df.agg(required_probes).first()[0] or len(index.pivots))


def _search_index(
    index: PermutationIndex, queries: DataFrame, search: Search, num_probes: int
) -> DataFrame:
    """Route each query to the shards of its ``num_probes`` nearest pivots and merge the per-shard results."""
    total_rows = max(1, int(index.cell_sizes.sum()))
    rows_per_shard = total_rows / math.ceil(total_rows / search.shard_rows)
    layout = segment_offsets(index.cell_sizes), index.cell_sizes
    starts, sizes = (
        F.expr(f"CAST(array({','.join(map(str, values))}) AS array<long>)")
        for values in layout
    )

    def get_shard(cell: Column, position: Column) -> Column:
        return F.floor((starts[cell] + position) / rows_per_shard)

    # Cells are laid out contiguously. Small cells share a shard, and large ones are hash-partitioned by id.
    cell = F.col("nearest_pivots")[0]
    pivot_order = F.col("nearest_pivots")
    entries_df = index.entries.withColumn(
        "shard", get_shard(cell, F.pmod(F.xxhash64("vec_id"), sizes[cell]))
    )
    cells = F.slice(
        F.filter(pivot_order, lambda pivot: sizes[pivot] > 0),
        1,
        max(num_probes, search.count + 1),
    )
    shards = F.transform(
        cells, lambda c: F.sequence(get_shard(c, F.lit(0)), get_shard(c, sizes[c] - 1))
    )
    probes_df = _with_nearest_pivots(queries, index.pivots, len(index.pivots)).select(
        "vec_id",
        "embedding",
        F.slice(pivot_order, 1, 2 * index.depth).alias("nearest_pivots"),
        F.explode_outer(F.array_distinct(F.flatten(shards))).alias("shard"),
    )
    union_df = entries_df.selectExpr("*", "0 AS is_query").union(
        probes_df.dropna(subset="shard").selectExpr("*", "1")
    )
    candidates_df = (
        union_df.repartition("shard")
        .sortWithinPartitions("shard", "is_query", "vec_id")
        .mapInArrow(
            partial(_search_shards, search),
            "query_id long, vec_id long, score double, cell int",
        )
    )
    deduped_df = (
        candidates_df.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"), F.min("cell").alias("cell"))
    )
    return top_n_per_key(
        deduped_df, ["query_id"], ["score", "vec_id"], search.count, "rank"
    )


def _with_nearest_pivots(
    vectors_df: DataFrame, pivots: np.ndarray, depth: int
) -> DataFrame:
    @F.arrow_udf("array<int>")
    def find_nearest_pivots(embeddings: pa.Array) -> pa.Array:
        pivot_orders = []
        for start in range(0, len(embeddings), _VECTORS_PER_BATCH):
            # Omit the vector's norm and any dimensions the pivots lack, since they add a constant to every distance.
            points = _to_padded_matrix(
                embeddings[start : start + _VECTORS_PER_BATCH], pivots.shape[1]
            )[:, : pivots.shape[1]]
            distances = (pivots**2).sum(axis=1) - 2 * points @ pivots.T
            pivot_orders.extend(
                np.argsort(distances, axis=1, kind="stable")[:, :depth].astype(np.int32)
            )
        return pa.array(pivot_orders, pa.list_(pa.int32()))

    return vectors_df.withColumn("nearest_pivots", find_nearest_pivots("embedding"))


def _to_padded_matrix(list_array: pa.Array, min_width: int = 1) -> np.ndarray:
    """Convert an Arrow list array to a zero-padded matrix with one row per list."""
    lengths = list_array.value_lengths().to_numpy()
    values = list_array.flatten().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)), values.dtype)
    matrix[enumerate_segments(lengths)] = values
    return matrix


def _split_shard_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split sorted batches by ``shard`` and ``is_query`` into (run key, rows) pairs. The key is odd for queries."""
    for batch in batches:
        run_keys = 2 * batch["shard"].to_numpy() + batch["is_query"].to_numpy()
        for run_key, start, length in zip(
            *np.unique(run_keys, return_index=True, return_counts=True)
        ):
            yield run_key, batch.slice(start, length)


def _search_shards(
    search: Search, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Load one shard into memory at a time and stream its query batches against it."""
    shard, loaded_key = None, None
    for run_key, runs in groupby(_split_shard_runs(batches), lambda run: run[0]):
        if run_key % 2 == 0:
            shard, loaded_key = pa.concat_batches([rows for _, rows in runs]), run_key
        elif loaded_key == run_key - 1:
            inverted_index = InvertedIndex(_to_padded_matrix(shard["nearest_pivots"]))
            yield from (
                _search_shard(shard, inverted_index, queries, search)
                for _, queries in runs
            )


def _search_shard(
    shard: pa.RecordBatch, files: InvertedIndex, queries: pa.RecordBatch, search: Search
) -> pa.RecordBatch:
    width = max(
        batch["embedding"].value_lengths().to_numpy().max()
        for batch in (shard, queries)
    )
    ids = shard["vec_id"].to_numpy()
    vectors = _to_padded_matrix(shard["embedding"], width)
    initial_cutoff = max(
        math.ceil(search.rerank_share * len(ids)), search.min_reranked, search.count
    )
    results = []
    query_arrays = (
        queries["vec_id"].to_numpy(),
        _to_padded_matrix(queries["embedding"], width),
        _to_padded_matrix(queries["nearest_pivots"]),
    )
    for query_id, query, query_pivots in zip(*query_arrays):
        ranking = np.flatnonzero(ids != query_id)
        cutoff = initial_cutoff
        if cutoff < len(ranking):
            footrule = files.footrule(query_pivots)
            ranking = ranking[np.argsort(footrule[ranking])]
        # Pivot order is a weak signal within a tight cluster, so expand the candidates while near vectors rank low.
        while True:
            if cutoff < len(ranking):
                cutoff = np.searchsorted(
                    footrule[ranking], footrule[ranking[cutoff - 1]], side="right"
                )
            top_indices, distances = _rerank(
                ids[ranking[:cutoff]], vectors[ranking[:cutoff]], query, search.count
            )
            if (
                cutoff >= len(ranking)
                or len(top_indices) == search.count
                and top_indices.max() < cutoff / 2
            ):
                break
            cutoff *= 2
        results.append(
            (np.full(len(top_indices), query_id), ranking[top_indices], distances)
        )
    query_ids, row_indices, scores = map(np.concatenate, zip(*results))
    cells = pc.list_element(shard["nearest_pivots"], 0).take(row_indices)
    return pa.record_batch(
        {
            "query_id": query_ids,
            "vec_id": ids[row_indices],
            "score": scores,
            "cell": cells,
        }
    )


def _rerank(
    ids: np.ndarray, vectors: np.ndarray, query: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and exact distances of the ``count`` nearest vectors, deduplicated by id."""
    differences = vectors - query
    distances = np.sqrt(np.einsum("vd,vd->v", differences, differences))
    # Over-fetch by the number of duplicate ids so that enough candidates remain after deduplication.
    num_candidates = min(
        count + len(ids) - np.count_nonzero(np.diff(np.sort(ids))), len(ids)
    )
    candidates = np.flatnonzero(
        distances <= np.sort(distances)[:num_candidates].max(initial=0)
    )
    candidates = candidates[np.lexsort((ids[candidates], distances[candidates]))]
    _, first_indices = np.unique(ids[candidates], return_index=True)
    top_indices = candidates[np.sort(first_indices)[:count]]
    return top_indices, distances[top_indices]
