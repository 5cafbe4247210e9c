"""Customer RFM (recency, frequency, monetary) scoring and cohort retention."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_start
from tillroll.functions.money import (
    TOTAL_TYPE,
    cast_decimals_to_double,
    net_revenue,
    round_money,
)
from tillroll.operators.ordered import running_totals
from tillroll.plans.steps.customers import eligible_customers
from tillroll.plans.steps.orders import customer_orders
from tillroll.plans.steps.refunds import join_refunds
from tillroll.plans.steps.sales import sum_columns
from tillroll.sources.tables import read_sales_inputs, read_table
from tillroll.workspace import materialize

NUM_SCORE_BUCKETS = 5


def rfm_scores(
    records: DataFrame, customers: DataFrame, refunds: DataFrame
) -> DataFrame:
    """Compute recency, order count and net revenue per active customer, and score each by percentile rank."""
    totals = (
        join_refunds(customer_orders(records), refunds)
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_date"),
            F.count("*").alias("orders_count"),
            net_revenue(F.sum("gross"), F.sum("refunds")).alias("net_revenue_eur"),
        )
    )
    active_ids = eligible_customers(customers).select("customer_id").distinct()
    buyers = materialize(totals.join(active_ids, "customer_id", "left_semi"))
    metrics = {
        "r_score": F.unix_date("last_date"),
        "f_score": F.col("orders_count"),
        "m_score": F.col("net_revenue_eur"),
    }
    recency = F.datediff(buyers.agg(F.max("last_date")).scalar(), "last_date").alias(
        "recency_days"
    )
    return buyers.select(
        "customer_id",
        recency,
        "orders_count",
        "net_revenue_eur",
        *_quantile_scores(buyers, metrics)
    )


def _quantile_scores(df: DataFrame, metrics: dict[str, Column]) -> list[Column]:
    """Score each metric as 1 + floor(5 * fraction of rows with a strictly lower value), so ties share a score.

    The distinct values of all metrics are ranked in one distributed pass to find the exact lower bound of
    each score. Rows are then scored by comparison with those few thresholds.
    """
    values = F.array(*[metric.cast(TOTAL_TYPE) for metric in metrics.values()])
    histogram = (
        df.select(F.posexplode(values).alias("merit", "value"))
        .groupBy("merit", "value")
        .count()
    )
    ranked, totals = running_totals(
        histogram, ["merit", "value"], {"through": F.col("count")}
    )
    row_count = F.lit(max(totals["through"] // len(metrics), 1)).cast("bigint")
    lower_count = F.col("through") - F.col("count") - F.col("merit") * row_count
    score = 1 + F.call_function("div", lower_count * NUM_SCORE_BUCKETS, row_count)
    lower_bounds = (
        ranked.groupBy("merit", score.alias("score"))
        .agg(F.min("value").alias("value"))
        .collect()
    )
    columns = [F.lit(1)] * len(metrics)
    for bound in sorted(lower_bounds):
        columns[bound.merit] = F.when(
            values[bound.merit] >= bound.value, bound.score
        ).otherwise(columns[bound.merit])
    return [column.alias(name) for column, name in zip(columns, metrics)]


def monthly_cohorts(records: DataFrame) -> DataFrame:
    """Compute customers, retention, orders and gross revenue by first-order month and months since."""
    customer_months = customer_orders(records).groupBy(
        "customer_id", month_start(F.col("order_date")).alias("month")
    )
    cohort_totals = (
        customer_months.agg(F.count("*").alias("orders_count"), *sum_columns("gross"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(F.count("*").alias("customers"), *sum_columns("orders_count", "gross"))
    )
    cohort_size = F.max("customers").over(Window.partitionBy("cohort_month"))
    return cohort_totals.select(
        "cohort_month",
        "months_since",
        "customers",
        cohort_size.alias("cohort_size"),
        (F.col("customers") / cohort_size).alias("retention"),
        "orders_count",
        round_money("gross").alias("gross_revenue_eur"),
    )


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each active customer to recency, frequency and net revenue quintiles for campaign targeting."""
    return cast_decimals_to_double(rfm_scores(*read_sales_inputs(spark, data_dir)))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention over subsequent months for each monthly cohort of first-time buyers."""
    return cast_decimals_to_double(
        monthly_cohorts(read_table(spark, data_dir, "order_records"))
    )
