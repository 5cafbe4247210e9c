"""Exact support counts for frequent product pairs and itemsets.

A basket is a row with a sorted array of distinct ``skus``. Both algorithms prune candidates that cannot
reach the minimum support before exploding long baskets, and neither truncates or samples a basket.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.balance import join_lookup, shuffle_partitions
from tillroll.operators.unions import union_by_name
from tillroll.workspace import materialize

# Up to this size, a basket's pair count is a small multiple of its line count, so pairs are enumerated directly.
MAX_SHORT_BASKET_SIZE = 24


def _slice_after(array_col: str, position_col: str) -> Column:
    """Return the array elements after a zero-based position."""
    return F.slice(array_col, F.col(position_col) + 2, F.array_size(array_col))


def _is_long_basket() -> Column:
    return F.array_size("skus") > MAX_SHORT_BASKET_SIZE


def product_counts(baskets: DataFrame) -> DataFrame:
    """Count the ``baskets`` containing each ``sku``, and how many of them are ``long_baskets``."""
    lines = baskets.select(_is_long_basket().alias("is_long"), "skus").select(
        "is_long", F.explode("skus").alias("sku")
    )
    return lines.groupBy("sku").agg(
        F.count("*").alias("baskets"), F.count_if("is_long").alias("long_baskets")
    )


def frequent_pairs(
    baskets: DataFrame, sku_counts: DataFrame, min_support: int
) -> DataFrame:
    """Return the pairs ``sku_a`` < ``sku_b`` that occur in at least ``min_support`` baskets.

    The result includes the support counts ``baskets_both``, ``baskets_a`` and ``baskets_b``.
    ``sku_counts`` is the ``product_counts`` of ``baskets``. Both are read several times, so materialize them.

    A product is flagged ``regular`` if it occurs in at least ``min_support`` long baskets. A pair with a non-regular
    product can only be frequent if it also occurs in a short basket, so these candidates are generated from short
    baskets and only looked up in long ones. Pairs of regular products are counted in the deduplicated long baskets,
    in tiles distributed across tasks. That cost is quadratic in a basket's regular products, and more products
    become regular as history grows, so scale ``min_support`` with the data.
    """
    long_lines = materialize(_long_basket_lines(baskets, sku_counts, min_support))
    occurrences = _pairs_in_short_baskets(baskets).unionByName(
        _pairs_by_tile(long_lines.filter("regular"))
    )
    candidates = materialize(
        occurrences.groupBy("sku_a", "sku_b").agg(F.sum("copies").alias("baskets_both"))
    )
    frequent = candidates.unionByName(
        _add_long_basket_counts(candidates, long_lines)
    ).filter(F.col("baskets_both") >= min_support)
    pairs = frequent.groupBy("sku_a", "sku_b").agg(
        F.max("baskets_both").alias("baskets_both")
    )
    for side in ("a", "b"):
        counts = sku_counts.select(
            F.col("sku").alias(f"sku_{side}"), F.col("baskets").alias(f"baskets_{side}")
        )
        pairs = join_lookup(pairs, counts, f"sku_{side}", keys_like=candidates)
    return pairs.select("sku_a", "sku_b", "baskets_both", "baskets_a", "baskets_b")


def _long_basket_lines(
    baskets: DataFrame, sku_counts: DataFrame, min_support: int
) -> DataFrame:
    """Return one row per distinct long ``basket`` and product, with the basket's frequency in ``copies``."""
    distinct_baskets = (
        baskets.filter(_is_long_basket())
        .groupBy("skus")
        .agg(F.count("*").alias("copies"))
    )
    hashed_baskets = distinct_baskets.withColumn("basket", F.md5(F.to_json("skus")))
    lines = hashed_baskets.select(
        "basket", "copies", F.posexplode("skus").alias("position", "sku")
    )
    sku_flags = sku_counts.filter("long_baskets > 0").select(
        "sku", (F.col("long_baskets") >= min_support).alias("regular")
    )
    return join_lookup(lines, sku_flags, "sku")


def _pairs_in_short_baskets(baskets: DataFrame) -> DataFrame:
    exploded = baskets.filter(~_is_long_basket()).select(
        "skus", F.posexplode("skus").alias("position", "sku_a")
    )
    return exploded.select(
        "sku_a",
        F.explode(_slice_after("skus", "position")).alias("sku_b"),
        F.lit(1).alias("copies"),
    )


def _pairs_by_tile(lines: DataFrame) -> DataFrame:
    """Split baskets into chunks and generate product pairs per chunk pair (tile), bounding each unit of work."""
    chunk_id = F.floor(F.col("position") / MAX_SHORT_BASKET_SIZE).alias("run")
    chunks = lines.groupBy("basket", "copies", chunk_id).agg(
        F.collect_list("sku").alias("skus")
    )
    # Each chunk generates its own join keys, so no single task has to enumerate all of a basket's tiles.
    paired_chunk_ids = F.explode(F.sequence(F.lit(0), "run")).alias("run")
    later_chunks = chunks.select(
        "basket", F.col("skus").alias("later_skus"), paired_chunk_ids
    )
    return (
        later_chunks.repartition(
            shuffle_partitions(lines.sparkSession), "basket", "run"
        )
        .join(chunks, ["basket", "run"])
        .select(F.explode("skus").alias("sku_a"), "later_skus", "copies")
        .select("sku_a", F.explode("later_skus").alias("sku_b"), "copies")
        .filter("sku_a < sku_b")
    )


def _add_long_basket_counts(candidates: DataFrame, long_lines: DataFrame) -> DataFrame:
    """Return the total support of candidate pairs that have a non-regular product and also occur in long baskets.

    The join starts from the non-regular product, whose long-basket count is below the minimum support.
    """
    exploded = candidates.withColumn("start", F.explode(F.array("sku_a", "sku_b")))
    non_regular_lines = long_lines.filter("NOT regular").select(
        F.col("sku").alias("start"), "basket"
    )
    other_sku = F.when(F.col("start") == F.col("sku_a"), F.col("sku_b")).otherwise(
        F.col("sku_a")
    )
    matches = (
        join_lookup(exploded, non_regular_lines, "start")
        .withColumn("sku", other_sku)
        .join(long_lines, ["basket", "sku"])
    )
    # A pair of two non-regular products matches in both directions, so count only one.
    long_counts = (
        matches.filter("regular OR start = sku_a")
        .groupBy(*candidates.columns)
        .agg(F.sum("copies").alias("extra"))
    )
    return long_counts.withColumn(
        "baskets_both", F.col("baskets_both") + F.col("extra")
    ).drop("extra")


def frequent_itemsets(baskets: DataFrame, min_support: int) -> DataFrame:
    """Return all itemsets of two or more products that occur in at least ``min_support`` baskets.

    The result has each itemset's sorted ``members`` and its support count in ``baskets``.

    Itemsets grow by one product per iteration. Each intermediate row represents the baskets that share
    a frequent ``prefix`` and the same suffix ``skus``. Before a row is exploded, its suffix is pruned to
    the products that are frequent together with the prefix, so the cost scales with the number of
    frequent itemsets rather than the number of subsets of a basket.

    ``baskets`` is read twice. ``min_support`` should be proportional to the basket count: at most
    (lines / min_support) products are frequent, or extend any one prefix, so these lists then stay bounded.
    """
    frequent_skus = [
        row.sku
        for row in product_counts(baskets)
        .filter(F.col("baskets") >= min_support)
        .collect()
    ]
    candidates = baskets.select(
        F.array().cast("array<string>").alias("prefix"),
        F.filter("skus", lambda sku: sku.isin(frequent_skus)).alias("skus"),
        F.lit(1).alias("weight"),
    )
    levels = []
    while True:
        extended = _extend_prefixes(materialize(_merge_duplicate_rows(candidates)))
        lines = extended.select("prefix", F.explode("skus").alias("sku"), "weight")
        counts = lines.groupBy("prefix", "sku").agg(F.sum("weight").alias("baskets"))
        itemsets = counts.filter(F.col("baskets") >= min_support).groupBy("prefix")
        levels.append(
            materialize(
                itemsets.agg(
                    F.collect_list(F.struct("sku", "baskets")).alias("extensions")
                )
            )
        )
        # A larger itemset requires two frequent extensions of the same prefix.
        extensions = (
            levels[-1]
            .filter(F.array_size("extensions") > 1)
            .selectExpr("prefix", "extensions.sku AS allowed")
        )
        if extensions.isEmpty():
            break
        candidates = _prune_candidates(extended, extensions)
    itemsets = union_by_name(levels).select("prefix", F.inline("extensions"))
    return itemsets.select(
        F.array_append("prefix", F.col("sku")).alias("members"), "baskets"
    )


def _merge_duplicate_rows(df: DataFrame) -> DataFrame:
    return (
        df.filter(F.array_size("skus") > 1)
        .groupBy("prefix", "skus")
        .agg(F.sum("weight").alias("weight"))
    )


def _extend_prefixes(df: DataFrame) -> DataFrame:
    """Extend the prefix with each product except the last, keeping the products after it as the suffix."""
    exploded = df.select(
        "*",
        F.posexplode(F.slice("skus", 1, F.array_size("skus") - 1)).alias(
            "position", "sku"
        ),
    )
    return exploded.select(
        F.array_append("prefix", F.col("sku")).alias("prefix"),
        _slice_after("skus", "position").alias("skus"),
        "weight",
    )


def _prune_candidates(candidates: DataFrame, extensions: DataFrame) -> DataFrame:
    join_key = F.to_json("prefix").alias("key")
    joined = join_lookup(
        candidates.select(join_key, "*"), extensions.select(join_key, "allowed"), "key"
    )
    return joined.withColumn(
        "skus", F.filter("skus", lambda sku: F.array_contains("allowed", sku))
    )
