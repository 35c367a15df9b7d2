"""Silver-to-gold aggregation of order items into sales measures and the sales mart."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from orderlake.functions.money import divide_money, round_money, sum_or_zero
from orderlake.functions.periods import period_start, truncate_time

LOCATION_COLUMNS = ("shipping_city", "shipping_state")
MART_KEYS = ("sale_date", *LOCATION_COLUMNS)


def line_gross(get_field: Callable[[str], Column] = col) -> Column:
    """Return the line amount before discount, or null if price or quantity is null."""
    return get_field("unit_price") * get_field("quantity")


def line_net(get_field: Callable[[str], Column] = col) -> Column:
    """Return the unrounded net line amount, or null if price, quantity or discount is null."""
    return line_gross(get_field) * (1 - get_field("discount_applied"))


def net_total() -> Column:
    """Sum the unrounded net line amounts, treating null amounts as 0."""
    return sum_or_zero(line_net())


def sale_period(grain: str) -> Column:
    """Return the start date of the sale's day, week, month, quarter or year."""
    return period_start(col("processed_at"), grain)


def sales_measures() -> list[Column]:
    """Return the six aggregate expressions of the sales mart. Refunded orders count as sales."""
    order_count = count_distinct("transaction_id")
    net_revenue = F.sum(line_net())
    return [
        order_count.alias("total_orders"),
        count_distinct("customer_id").alias("unique_customers"),
        F.sum("quantity").alias("total_items_sold"),
        round_money(F.sum(line_gross())).alias("gross_revenue"),
        round_money(net_revenue).alias("net_revenue"),
        divide_money(net_revenue, order_count).alias("average_ticket"),
    ]


def with_sale_date(items: DataFrame, grain: str = "day") -> DataFrame:
    """Add ``sale_date``, the ``processed_at`` timestamp truncated to ``grain``."""
    return items.withColumn("sale_date", truncate_time(col("processed_at"), grain))


def group_by_period(
    items: DataFrame, grain: str, dimensions: Sequence[str], measures: Sequence[Column]
) -> DataFrame:
    """Aggregate by period and dimensions, keeping null keys and omitting periods without sales."""
    return with_sale_date(items, grain).groupBy("sale_date", *dimensions).agg(*measures)


def sales_performance(items: DataFrame, grain: str = "day") -> DataFrame:
    """Build the sales mart, with one row per period, city and state."""
    return group_by_period(items, grain, LOCATION_COLUMNS, sales_measures())
