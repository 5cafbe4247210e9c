"""Recommend products that a customer has not purchased yet."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators.balance import fits_broadcast, repartition_by_size, join_lookup
from tillroll.operators.baskets import frequent_pairs, product_counts
from tillroll.operators.dedup import top_n_per_key
from tillroll.operators.ordered import running_totals
from tillroll.operators.unions import union_by_name
from tillroll.plans.products.affinity import order_baskets
from tillroll.session import run_concurrently
from tillroll.sources.tables import read_table
from tillroll.workspace import materialize

MIN_RULE_BASKETS = 3
MIN_RULE_CONFIDENCE = 0.05
MIN_RULE_LIFT = 2

# Estimated number of rule consequents per purchase. Used only to size partitions; does not affect the result.
_USUAL_LEADS = 3


def recommend(records: DataFrame, learn_before: date, top_n: int = 10) -> DataFrame:
    """Return the top unpurchased products for each existing customer, with ``hit`` marking those bought later.

    A product's score is its share of all distinct customer-product purchases, plus the weighted confidence of the
    association rules that link the customer's purchases to it. The top products must therefore be among the top
    rule-based or the most popular candidates, so only these two candidate lists are merged.
    """
    is_training = F.col("order_date") < learn_before
    orders = materialize(order_baskets(records, "customer_id", "order_date").dropna())
    purchase_counts = (
        orders.select("customer_id", "order_date", F.explode("skus").alias("sku"))
        .groupBy("customer_id", "sku")
        .agg(
            F.count_if(is_training).alias("times"), F.bool_or(~is_training).alias("hit")
        )
    )
    purchases, rules = run_concurrently(
        records.sparkSession,
        lambda: materialize(purchase_counts),
        lambda: materialize(association_rules(orders.filter(is_training))),
    )
    products = _rank_by_popularity(purchases.filter("times > 0"))
    by_rule = _recommend_by_rules(purchases, products, rules, top_n)
    by_popularity = _recommend_by_popularity(purchases, products, top_n)
    candidates = repartition_by_size(
        union_by_name([by_rule, by_popularity]), "customer_id"
    )
    unique_candidates = candidates.groupBy("customer_id", "sku", "hit").agg(
        F.max("score").alias("score")
    )
    return _top_candidates(unique_candidates, top_n).select(
        "customer_id", "place", "sku", "hit"
    )


def association_rules(baskets: DataFrame) -> DataFrame:
    """Return the ``sku`` -> ``partner`` rules that meet the minimum support, confidence and lift."""

    def make_rule(antecedent: str, consequent: str) -> Column:
        return F.struct(
            F.col(f"sku_{antecedent}").alias("sku"),
            F.col(f"sku_{consequent}").alias("partner"),
            (F.col("baskets_both") / F.col(f"baskets_{antecedent}")).alias(
                "confidence"
            ),
            F.col(f"baskets_{consequent}").alias("partner_baskets"),
        )

    pairs = frequent_pairs(
        baskets, materialize(product_counts(baskets)), MIN_RULE_BASKETS
    )
    rules = pairs.select(F.inline(F.array(make_rule("a", "b"), make_rule("b", "a"))))
    lift = F.col("confidence") * baskets.count() / F.col("partner_baskets")
    return rules.filter(
        (F.col("confidence") >= MIN_RULE_CONFIDENCE) & (lift >= MIN_RULE_LIFT)
    ).drop("partner_baskets")


def _rank_by_popularity(purchases: DataFrame) -> DataFrame:
    """Return each product's ``popularity`` and ``rank``, counting distinct buyers so heavy users cannot skew them."""
    increments = {"rank": F.lit(1), "buyers": F.col("count")}
    ranked, totals = running_totals(
        purchases.groupBy("sku").count(), [F.desc("count"), "sku"], increments
    )
    return ranked.select(
        "sku", "rank", (F.col("count") / max(totals["buyers"], 1)).alias("popularity")
    )


def _top_candidates(candidates: DataFrame, top_n: int) -> DataFrame:
    return top_n_per_key(
        candidates, ["customer_id"], [F.desc("score"), "sku"], top_n, "place"
    )


def _recommend_by_rules(
    purchases: DataFrame, products: DataFrame, rules: DataFrame, top_n: int
) -> DataFrame:
    """Return each customer's top unpurchased products among the rule consequents, with ``score`` and ``hit``.

    A customer has one row per product, so even a guest account is bounded by the catalog size. Rules are exploded
    only after partitioning by customer, so the large candidate set is aggregated and pruned without a shuffle.
    """
    enriched_rules = join_lookup(
        rules, products.selectExpr("sku AS partner", "popularity"), "partner"
    )
    consequent = F.struct(F.col("partner").alias("sku"), "popularity", "confidence")
    consequents = materialize(
        enriched_rules.groupBy("sku").agg(F.collect_list(consequent).alias("leads"))
    )

    def repartition_with_totals(df: DataFrame) -> DataFrame:
        total_purchases = F.sum("times").over(Window.partitionBy("customer_id"))
        return repartition_by_size(
            df, "customer_id", expansion=_USUAL_LEADS
        ).withColumn("purchases", total_purchases)

    if fits_broadcast(consequents):
        joined = join_lookup(
            repartition_with_totals(purchases), consequents, "sku", "left"
        )
    else:
        joined = repartition_with_totals(
            join_lookup(purchases, consequents, "sku", "left")
        )
    # A null ``lead`` is a sentinel for the original purchase row.
    joined = joined.withColumn(
        "lead",
        F.explode_outer(F.when(F.col("times") > 0, F.array_append("leads", None))),
    )
    is_purchase = F.isnull("lead")
    weighted_confidence = F.when(
        ~is_purchase, F.col("times") / F.col("purchases") * F.col("lead.confidence")
    )
    scored = joined.groupBy(
        "customer_id", F.coalesce("lead.sku", "sku").alias("sku")
    ).agg(
        # Cast to float to mask rounding differences from summation order, so ties break deterministically.
        (F.max("lead.popularity") + F.sum(weighted_confidence))
        .cast("float")
        .alias("score"),
        F.bool_or(is_purchase & F.col("hit")).alias("hit"),
        F.bool_or(is_purchase & (F.col("times") > 0)).alias("is_owned"),
    )
    return _top_candidates(
        scored.filter("score IS NOT NULL AND NOT is_owned"), top_n
    ).drop("is_owned", "place")


def _recommend_by_popularity(
    purchases: DataFrame, products: DataFrame, top_n: int
) -> DataFrame:
    """Return the most popular unpurchased products for each customer, with ``hit`` and a popularity-only ``score``."""
    ranked = repartition_by_size(
        join_lookup(purchases, products.select("sku", "rank"), "sku"), "customer_id"
    )
    buyers = ranked.groupBy("customer_id").agg(
        F.collect_list(F.when(F.col("times") > 0, F.col("rank"))).alias("owned"),
        F.collect_list(F.when(F.col("hit"), F.col("rank"))).alias("hits"),
    )
    # If a customer has purchased n products, the n + top_n most popular include enough unpurchased ones.
    candidate_ranks = F.sequence(F.lit(1), F.array_size("owned").cast("bigint") + top_n)
    top_ranks = F.explode(F.slice(F.array_except(candidate_ranks, "owned"), 1, top_n))
    candidates = buyers.filter(F.array_size("owned") > 0).withColumn("rank", top_ranks)
    candidates = candidates.select(
        "customer_id", "rank", F.array_contains("hits", F.col("rank")).alias("hit")
    )
    score = F.col("popularity").cast("float").alias("score")
    return join_lookup(candidates, products, "rank").select(
        "customer_id", "sku", score, "hit"
    )


def sku_recommendations(
    spark: SparkSession, data_dir: str, learn_before: date = date(2025, 6, 1)
) -> DataFrame:
    """Recommend ten unpurchased products to each customer, based on purchases before ``learn_before``."""
    return recommend(read_table(spark, data_dir, "order_records"), learn_before)
