"""Market basket analysis: frequent pairs, product families and frequent itemsets.

An order's basket is the set of products among its valid items. Large baskets are not truncated.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.items import filter_valid_items
from tillroll.operators.baskets import frequent_pairs, frequent_itemsets, product_counts
from tillroll.operators.components import label_clusters
from tillroll.plans.steps.orders import whole_orders
from tillroll.sources.tables import read_table
from tillroll.workspace import materialize

MIN_PAIR_BASKETS = 5
MIN_FAMILY_OVERLAP_PERCENT = 5
MIN_SET_BASKETS = 10
MIN_SET_SUPPORT = Fraction(1, 1000)


def order_baskets(records: DataFrame, *columns: str) -> DataFrame:
    """Return one row per non-empty basket, with its sorted, distinct ``skus`` and the requested order ``columns``."""
    skus = F.sort_array(
        F.array_distinct(F.array_compact(filter_valid_items(F.col("items"))["sku"]))
    )
    orders = whole_orders(records.withColumn("skus", skus))
    return orders.select("skus", *columns).filter(F.array_size("skus") > 0)


def pair_affinity(records: DataFrame, min_baskets: int = MIN_PAIR_BASKETS) -> DataFrame:
    """Return the pairs found in at least ``min_baskets`` baskets, with confidence in both directions and lift."""
    baskets = materialize(order_baskets(records))
    count_both, count_a, count_b = (
        F.col(name).cast("double")
        for name in ("baskets_both", "baskets_a", "baskets_b")
    )
    return frequent_pairs(
        baskets, materialize(product_counts(baskets)), min_baskets
    ).withColumns(
        {
            "confidence_a_to_b": count_both / count_a,
            "confidence_b_to_a": count_both / count_b,
            "lift": count_both * baskets.count() / (count_a * count_b),
        }
    )


def product_families(records: DataFrame) -> DataFrame:
    """Assign each product a ``family``: its connected component, labelled with the component's smallest SKU.

    Edges are the frequent pairs that meet the Jaccard similarity threshold.
    """
    baskets = materialize(order_baskets(records))
    products = materialize(product_counts(baskets))
    count_both = F.col("baskets_both")
    is_similar = (
        count_both * 100
        >= (F.col("baskets_a") + F.col("baskets_b") - count_both)
        * MIN_FAMILY_OVERLAP_PERCENT
    )
    edges = (
        frequent_pairs(baskets, products, MIN_PAIR_BASKETS)
        .filter(is_similar)
        .selectExpr("sku_a AS a", "sku_b AS b")
    )
    families = label_clusters(
        products,
        "sku",
        edges,
        [F.min("sku").alias("family"), F.count("*").alias("family_size")],
    )
    return families.select("sku", "baskets", "family", "family_size")


def bundle_candidates(
    records: DataFrame,
    min_baskets: int = MIN_SET_BASKETS,
    min_support: Fraction = MIN_SET_SUPPORT,
) -> DataFrame:
    """Return all itemsets of two or more products that meet both ``min_baskets`` and ``min_support``."""
    baskets = materialize(order_baskets(records))
    basket_count = baskets.count()
    return frequent_itemsets(
        baskets, max(min_baskets, math.ceil(basket_count * min_support))
    ).select(
        F.array_join("members", ",").alias("skus"),
        F.array_size("members").alias("set_size"),
        "baskets",
        F.try_divide("baskets", F.lit(basket_count)).alias("support"),
    )


def basket_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the co-purchase affinity of product pairs, for cross-selling."""
    return pair_affinity(read_table(spark, data_dir, "order_records"))


def sku_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into families by co-purchase similarity, as a substitute for a product catalog."""
    return product_families(read_table(spark, data_dir, "order_records"))


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the frequent itemsets that are candidates for product bundles."""
    return bundle_candidates(read_table(spark, data_dir, "order_records"))
