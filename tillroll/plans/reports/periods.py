"""Sales summaries over longer periods, where distinct counts cannot be summed from daily rows."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_start, week_start
from tillroll.functions.money import cast_decimals_to_double, net_revenue, null_to_zero
from tillroll.operators.balance import repartition_by_size
from tillroll.plans.sales.summary import daily_summary
from tillroll.plans.steps.customers import customer_cities
from tillroll.plans.steps.orders import deduplicate_orders
from tillroll.plans.steps.refunds import join_refunds
from tillroll.plans.steps.sales import (
    AMOUNTS,
    city_sales,
    customer_days,
    join_customer_cities,
    summary_measures,
    sum_columns,
)
from tillroll.sources.tables import read_sales_inputs

TRAILING_DAYS = 7


def monthly_cube(
    records: DataFrame, customers: DataFrame, refunds: DataFrame
) -> DataFrame:
    """Aggregate the summary measures over every subset of month, city and channel; rolled-up dimensions are null.

    Orders are pre-aggregated per customer and month before being expanded to the eight grouping sets.
    """
    orders = join_refunds(deduplicate_orders(records), refunds).withColumn(
        "order_date", month_start(F.col("order_date"))
    )
    is_main_city = F.col("city") == F.min("city").over(
        Window.partitionBy("customer_id")
    )
    cities = customer_cities(customers).withColumn("is_main_city", is_main_city)
    sales = join_customer_cities(customer_days(orders), cities).withColumnRenamed(
        "date", "month"
    )

    dimensions = ("month", "city", "channel")
    grouping_sets = [
        [*subset, "customer_id"]
        for size in range(4)
        for subset in combinations(dimensions, size)
    ]
    # A customer listed in two cities has each order in both; count it only once when rolling up cities.
    orders_across_cities = F.sum(F.when(F.col("is_main_city"), F.col("orders_count")))
    orders_count = F.when(F.isnull("city"), orders_across_cities).otherwise(
        F.sum("orders_count")
    )
    per_customer = sales.groupingSets(grouping_sets, *dimensions, "customer_id").agg(
        orders_count.alias("orders_count"), *sum_columns(*AMOUNTS)
    )
    return per_customer.groupBy(*dimensions).agg(*summary_measures())


def channel_mix(summary: DataFrame) -> DataFrame:
    """Aggregate a daily summary by week and city: net by channel, app order share and week-over-week net change."""
    is_web = F.col("channel") == "web"
    is_app = F.col("channel") == "app"

    def sum_if(column: str, condition: Column) -> Column:
        return null_to_zero(F.sum(F.when(condition, F.col(column))))

    weekly = summary.groupBy(week_start(F.col("date")).alias("week_start"), "city").agg(
        sum_if("net_revenue_eur", is_web).alias("web_net_eur"),
        sum_if("net_revenue_eur", is_app).alias("app_net_eur"),
        sum_if("net_revenue_eur", ~is_web & ~is_app).alias("other_net_eur"),
        F.sum("net_revenue_eur").alias("total_net_eur"),
        (sum_if("orders_count", is_app) / F.sum("orders_count")).alias(
            "app_order_share"
        ),
    )
    previous_week_window = (
        Window.partitionBy("city")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return weekly.withColumn(
        "change_eur",
        F.col("total_net_eur") - F.max("total_net_eur").over(previous_week_window),
    )


def trailing_totals(sales: DataFrame) -> DataFrame:
    """Compute rolling seven-day orders, customers and net, plus month-to-date net, per ``city_sales`` date and city.

    Each purchase emits +1 on its date and -1 when it leaves the window or the customer buys again, whichever is first.
    The running sum of these deltas is an exact distinct customer count. A customer's rows on the same date cancel out
    except for the last, so they need no pre-aggregation. No window holds more than one row per date and channel.
    """
    purchases = repartition_by_size(sales, "customer_id", "city")
    next_purchase_date = F.lead("date").over(
        Window.partitionBy("customer_id", "city").orderBy("date")
    )
    events = purchases.withColumn(
        "until", F.least(F.date_add("date", TRAILING_DAYS), next_purchase_date)
    ).select(
        "city",
        "orders_count",
        "gross",
        "refunds",
        F.posexplode(F.array("date", "until")).alias("is_exit", "date"),
    )
    is_entry = F.col("is_exit") == 0
    daily = events.groupBy("city", "date").agg(
        F.sum(F.when(is_entry, 1).otherwise(-1)).alias("customer_change"),
        *[
            F.sum(F.when(is_entry, F.col(name))).alias(name)
            for name in ("orders_count", "gross", "refunds")
        ],
    )
    cumulative_window = Window.partitionBy("city").orderBy(F.unix_date("date"))
    trailing_window = cumulative_window.rangeBetween(1 - TRAILING_DAYS, 0)
    mtd_window = Window.partitionBy("city", month_start(F.col("date"))).orderBy("date")
    rolling = daily.withColumns(
        {
            "orders_7d": F.sum("orders_count").over(trailing_window),
            "customers_7d": F.sum("customer_change").over(cumulative_window),
            "net_7d_eur": net_revenue(
                F.sum("gross").over(trailing_window),
                F.sum("refunds").over(trailing_window),
            ),
        }
    ).withColumn(
        "net_month_to_date_eur",
        net_revenue(F.sum("gross").over(mtd_window), F.sum("refunds").over(mtd_window)),
    )
    return rolling.filter("orders_count > 0").select(
        "date",
        "city",
        "orders_7d",
        "customers_7d",
        "net_7d_eur",
        "net_month_to_date_eur",
    )


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales for every combination of month, city and channel, with distinct customer counts."""
    return cast_decimals_to_double(monthly_cube(*read_sales_inputs(spark, data_dir)))


def weekly_channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return web, app and other revenue for each city and week, with the week-over-week change."""
    return cast_decimals_to_double(
        channel_mix(daily_summary(*read_sales_inputs(spark, data_dir)))
    )


def rolling_city_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's rolling seven-day sales and month-to-date net revenue."""
    records, customers, refunds = read_sales_inputs(spark, data_dir)
    return cast_decimals_to_double(
        trailing_totals(city_sales(deduplicate_orders(records), customers, refunds))
    )
