"""Cluster customers by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import cast_decimals_to_double, round_money
from tillroll.plans.steps.orders import customer_orders
from tillroll.sources.tables import read_table
from tillroll.workspace import materialize

_MEASURES = ("recency_days", "orders_count", "gross_eur")
# K-means converges when no centroid moves by more than this many standard deviations.
_TOLERANCE = 0.02


def segment_customers(records: DataFrame, num_segments: int = 5) -> DataFrame:
    """Run k-means on the log-transformed, standardized RFM features. Segments are numbered by ascending spend."""
    totals = materialize(
        customer_orders(records)
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_date"),
            F.count("*").alias("orders_count"),
            round_money(F.sum("gross")).alias("gross_eur"),
        )
    )
    latest_day = totals.agg(F.max(F.unix_date("last_date"))).first()[0]
    profiles = totals.withColumn(
        "recency_days", latest_day - F.unix_date("last_date")
    ).select("customer_id", *_MEASURES)
    if latest_day is None:
        return profiles.withColumn("segment", F.lit(0))

    log_features = [F.log1p(F.greatest(name, F.lit(0))) for name in _MEASURES]
    stats = profiles.agg(
        *[F.array(F.avg(col), F.stddev_pop(col)) for col in log_features]
    ).first()
    scaled_features = [
        (col - mean) / std if std > 1e-12 else F.lit(0.0)
        for col, (mean, std) in zip(log_features, stats)
    ]
    features_df = profiles.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(k=num_segments, seed=0, tol=_TOLERANCE, maxIter=100).fit(features_df)
    centers = model.clusterCenters()
    clusters_by_spend = sorted(
        range(len(centers)), key=lambda cluster: centers[cluster][-1]
    )
    segment = (
        F.array_position(F.lit(clusters_by_spend), F.col("prediction")).cast("int") - 1
    )
    return model.transform(features_df).select(
        *profiles.columns, segment.alias("segment")
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments with similar purchasing behavior."""
    return cast_decimals_to_double(
        segment_customers(read_table(spark, data_dir, "order_records"))
    )
