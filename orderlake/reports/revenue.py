"""Revenue reports by period and location, using line items where the daily mart is too coarse."""

from collections.abc import Sequence
from decimal import Decimal
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    floor,
    lag,
    lit,
    try_divide,
    unix_date,
    when,
)

from orderlake.functions.money import divide_money, round_money, sum_or_zero
from orderlake.operators.running import value_ranks
from orderlake.operators.series import fill_missing_days
from orderlake.operators.subtotals import Levels, distinct_subtotals
from orderlake.orders.sales import line_net, net_total, sale_period


def _sales_by_level(items: DataFrame, levels: Levels, level_column: str) -> DataFrame:
    distinct_counts = {
        "total_orders": "transaction_id",
        "unique_customers": "customer_id",
    }
    lines = items.withColumn("net", coalesce(line_net(), lit(0)))
    revenue_metrics = {
        "net_revenue": round_money(col("net")),
        "average_ticket": divide_money(col("net"), col("total_orders")),
    }
    totals = distinct_subtotals(lines, levels, level_column, distinct_counts, "net")
    return totals.withColumns(revenue_metrics).drop("net")


def sales_rollup(items: DataFrame) -> DataFrame:
    """Roll up sales by month, state and city, with distinct orders and customers at each level."""
    levels = {
        "city": ["month_start", "shipping_state", "shipping_city"],
        "state": ["month_start", "shipping_state"],
        "month": ["month_start"],
        "total": [],
    }
    with_month = items.withColumn("month_start", sale_period("month"))
    return _sales_by_level(with_month, levels, "rollup_level")


def sales_by_profile(items: DataFrame) -> DataFrame:
    """Build a sales cube over premium status, ten-year age band and payment method."""
    dimensions = ["is_premium", "age_band", "payment_method"]
    subsets = (
        subset
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    )
    levels = {",".join(subset) or "none": subset for subset in subsets}
    age_band = (floor(col("customer_age") / 10) * 10).try_cast("int")
    return _sales_by_level(items.withColumn("age_band", age_band), levels, "grouped_by")


def net_by_period(
    items: DataFrame, location_column: str, grain: str, period_column: str
) -> DataFrame:
    """Sum unrounded revenue as ``net`` by location and period, excluding null timestamps."""
    dated_items = items.dropna(subset="processed_at")
    return dated_items.groupBy(
        location_column, sale_period(grain).alias(period_column)
    ).agg(net_total().alias("net"))


def daily_trend(items: DataFrame) -> DataFrame:
    """Compute daily revenue and running metrics by state, gap-filled from first to last sale."""
    daily = net_by_period(items, "shipping_state", "day", "sale_day")
    state_window = Window.partitionBy("shipping_state").orderBy("sale_day")
    trailing_window = state_window.rowsBetween(-6, 0)
    moving_average = divide_money(
        F.sum("net").over(trailing_window), count("*").over(trailing_window)
    )
    return fill_missing_days(daily, ["shipping_state"], "sale_day", "net").select(
        "shipping_state",
        "sale_day",
        round_money(col("net")).alias("net_revenue"),
        round_money(F.sum("net").over(state_window)).alias("accumulated_revenue"),
        moving_average.alias("average_7_days"),
        round_money(lag("net", 7).over(state_window)).alias("week_ago_revenue"),
    )


def peak_weeks(
    items: DataFrame, lookback_weeks: int = 8, factor: Decimal = Decimal("1.5")
) -> DataFrame:
    """Find weeks when a city's revenue was at least ``factor`` times its trailing average.

    The baseline is only defined if each of the previous ``lookback_weeks`` had positive revenue.
    """
    items_with_city = items.dropna(subset="shipping_city")
    weekly = net_by_period(items_with_city, "shipping_city", "week", "week_start")
    city_window = Window.partitionBy("shipping_city").orderBy(unix_date("week_start"))
    lookback_window = city_window.rangeBetween(-7 * lookback_weeks, -7)
    net = col("net")
    lookback_net = col("earlier_net")
    with_baseline = weekly.withColumns(
        {
            "earlier_net": F.sum(net).over(lookback_window),
            "sold_in": count_if(net > 0).over(lookback_window),
        }
    )
    is_peak = net * lookback_weeks >= lookback_net.cast("decimal(28,6)") * factor
    return with_baseline.filter((col("sold_in") == lookback_weeks) & is_peak).select(
        "shipping_city",
        "week_start",
        round_money(net).alias("net_revenue"),
        divide_money(lookback_net, lit(lookback_weeks)).alias("baseline_revenue"),
        (net.cast("double") * lookback_weeks / lookback_net.cast("double")).alias(
            "peak_ratio"
        ),
    )


def refund_shares(items: DataFrame) -> DataFrame:
    """Compute reported, refunded and retained revenue and the refund rate by month and city."""
    is_refunded, is_completed = (
        col("payment_status") == s for s in ("REFUNDED", "COMPLETED")
    )
    amounts = {
        "reported_revenue": line_net(),
        "refunded_revenue": when(is_refunded, line_net()),
        "kept_revenue": when(is_completed, line_net()),
    }
    month = sale_period("month").alias("month_start")
    orders = items.groupBy(month, "shipping_city", "transaction_id").agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items()),
        bool_or(is_refunded).alias("refunded"),
    )
    order_count = count("transaction_id")
    refund_count = count(when(col("refunded"), col("transaction_id")))
    return orders.groupBy("month_start", "shipping_city").agg(
        *(round_money(sum_or_zero(col(name))).alias(name) for name in amounts),
        order_count.alias("total_orders"),
        refund_count.alias("refunded_orders"),
        try_divide(refund_count, order_count).alias("refund_rate"),
    )


def order_tickets(items: DataFrame, group_key: Column | str) -> DataFrame:
    """Compute each order's net value per ``group_key`` as ``ticket``, rounded to cents."""
    orders = items.dropna(subset="transaction_id").groupBy(group_key, "transaction_id")
    return orders.agg(round_money(net_total()).alias("ticket"))


def ticket_percentiles(
    items: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact nearest-rank percentiles and the maximum of order value by city."""
    tickets = value_ranks(
        order_tickets(items, "shipping_city"), ["shipping_city"], "ticket"
    )

    def build_percentile_column(percentile: int) -> Column:
        meets_rank = (col("rows_below") + col("rows_equal")) * 100 >= col(
            "rows_total"
        ) * percentile
        return F.min(when(meets_rank, col("ticket"))).alias(f"ticket_p{percentile}")

    return tickets.groupBy("shipping_city").agg(
        F.sum("rows_equal").alias("total_orders"),
        *map(build_percentile_column, percentiles),
        F.max("ticket").alias("ticket_max"),
    )
