"""Customer and order analytics built from order items.

The data may be heavily skewed toward one account, such as the shop's guest account, so these
reports avoid sorting or collecting a customer's orders in a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    datediff,
    expr,
    isnotnull,
    lit,
    months_between,
    posexplode,
    struct,
    when,
)

from orderlake.functions.money import round_money, sum_or_zero
from orderlake.operators.running import (
    max_value,
    row_count,
    with_running_aggregates,
    value_ranks,
)
from orderlake.operators.series import rolling_distinct_counts
from orderlake.orders.sales import line_gross, net_total, sale_period
from orderlake.sources.scratch import save, saved


def filter_attributed_lines(items: DataFrame) -> DataFrame:
    """Keep order items with a non-null ``customer_id`` and ``processed_at``."""
    return items.dropna(subset=["customer_id", "processed_at"])


def order_facts(items: DataFrame) -> DataFrame:
    """Return each order's totals, per-customer sequence number and days since the prior order."""
    by_order = items.dropna(subset="transaction_id").groupBy("transaction_id")
    orders = by_order.agg(
        F.min("processed_at").alias("processed_at"),
        F.min("customer_id").alias("customer_id"),
        count("*").alias("line_count"),
        count_distinct("sku").alias("distinct_skus"),
        round_money(sum_or_zero(line_gross())).alias("gross_value"),
        round_money(net_total()).alias("net_value"),
    )
    with saved(orders) as orders:
        sequenced = with_running_aggregates(
            orders,
            ["customer_id"],
            [asc_nulls_last("processed_at"), "transaction_id"],
            before={
                "earlier_orders": row_count(),
                "previous_day": max_value(sale_period("day")),
            },
        )
    is_attributed = isnotnull("customer_id") & isnotnull("processed_at")
    days_since_previous = datediff(sale_period("day"), "previous_day")
    return sequenced.select(
        *orders.columns,
        when(is_attributed, col("earlier_orders") + 1).alias("order_no"),
        when(is_attributed, days_since_previous).alias("days_since_previous"),
    )


def customer_dimension(items: DataFrame) -> DataFrame:
    """Return one row per customer with the latest non-null attributes and lifetime totals."""

    def latest_non_null(attribute: str) -> Column:
        timestamped_value = when(
            isnotnull(attribute), struct("processed_at", attribute)
        )
        return F.max(timestamped_value)[attribute].alias(attribute)

    by_customer = items.dropna(subset="customer_id").groupBy("customer_id")
    return by_customer.agg(
        *map(latest_non_null, ["customer_age", "is_premium", "shipping_city"]),
        F.min("processed_at").alias("first_order_at"),
        F.max("processed_at").alias("last_order_at"),
        count_distinct("transaction_id").alias("total_orders"),
        round_money(net_total()).alias("lifetime_revenue"),
    )


def active_customers(items: DataFrame) -> DataFrame:
    """Return exact rolling 1-, 7- and 28-day customer counts for each city and day with sales."""
    window_days = {"customers_1_day": 1, "customers_7_days": 7, "customers_28_days": 28}
    dated_items = filter_attributed_lines(items).withColumn(
        "sale_day", sale_period("day")
    )
    return rolling_distinct_counts(
        dated_items, ["shipping_city"], "sale_day", "customer_id", window_days
    )


def cohort_retention(items: DataFrame) -> DataFrame:
    """Compute monthly retention and net revenue for cohorts defined by first purchase month."""
    by_customer_month = filter_attributed_lines(items).groupBy(
        "customer_id", sale_period("month").alias("month")
    )
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    cohorts = (
        by_customer_month.agg(net_total().alias("net"))
        .withColumn("cohort_month", first_month)
        .groupBy("cohort_month", months_since)
        .agg(
            count("*").alias("active_customers"),
            round_money(F.sum("net")).alias("net_revenue"),
        )
    )
    # Every customer is active in their first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohorts.select(
        "cohort_month",
        "months_since",
        "active_customers",
        cohort_size.alias("cohort_size"),
        (col("active_customers") / cohort_size).alias("retention"),
        "net_revenue",
    )


def rfm_metrics(items: DataFrame) -> DataFrame:
    """Return each customer's recency (as of the shop's last sale), order count and net revenue."""
    by_customer = filter_attributed_lines(items).groupBy("customer_id")
    customers = save(
        by_customer.agg(
            F.max(sale_period("day")).alias("last_day"),
            count_distinct("transaction_id").alias("total_orders"),
            round_money(net_total()).alias("net_revenue"),
        )
    )
    as_of_date = customers.agg(F.max("last_day")).scalar()
    recency = datediff(as_of_date, "last_day").alias("recency_days")
    return customers.select("customer_id", recency, "total_orders", "net_revenue")


def rfm_scores(items: DataFrame, num_buckets: int = 5) -> DataFrame:
    """Return `rfm_metrics` with quantile scores from 1 (worst) to ``num_buckets`` (best)."""
    customers = rfm_metrics(items)
    metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("total_orders"),
        "monetary_score": col("net_revenue"),
    }
    metric_values = customers.select(
        posexplode(array(*metrics.values())).alias("figure", "merit")
    )
    score = expr(f"int(1 + {num_buckets} * rows_below DIV rows_total)").alias("score")
    by_score = value_ranks(metric_values, ["figure"], "merit").groupBy("figure", score)
    # Collect the minimum value per score: 3 * ``num_buckets`` rows, fewer if ties skip a score.
    thresholds = by_score.agg(F.min("merit")).collect()

    def score_metric(metric_index: int, value: Column) -> Column:
        candidate_scores = (
            when(value >= threshold, score)
            for index, score, threshold in thresholds
            if index == metric_index
        )
        return array_max(array(lit(1), *candidate_scores))

    return customers.withColumns(
        {name: score_metric(i, metrics[name]) for i, name in enumerate(metrics)}
    )
