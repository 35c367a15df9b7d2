"""Fast approximate metrics with known error, computed from sketches or a sample of orders."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    make_ym_interval,
    percentile_approx,
    pmod,
    posexplode,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    xxhash64,
)

from orderlake.functions.money import round_money
from orderlake.functions.periods import period_start
from orderlake.operators.sketches import merge_salt
from orderlake.operators.subtotals import subtotals
from orderlake.orders.sales import net_total, sale_period
from orderlake.reports.customers import filter_attributed_lines
from orderlake.reports.revenue import order_tickets

# Log2 of the sketch size, giving a standard error of about 0.8%.
_SKETCH_BITS = 14


def _customer_hash() -> Column:
    """Hash ``customer_id`` so that empty strings, which sketches ignore, are still counted."""
    return xxhash64("customer_id")


def daily_customer_sketches(items: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of customers per day and city, at most 16 KB each."""
    by_day = filter_attributed_lines(items).groupBy(
        sale_period("day").alias("sale_day"), "shipping_city"
    )
    return by_day.agg(
        count("*").alias("line_count"),
        hll_sketch_agg(_customer_hash(), _SKETCH_BITS).alias("customers"),
    )


def unique_customers(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers by month and city, by month and overall, using only sketches."""
    return subtotals(
        daily_sketches.withColumn(
            "month_start", period_start(col("sale_day"), "month")
        ),
        {
            "city": ["month_start", "shipping_city"],
            "month": ["month_start"],
            "total": [],
        },
        "rollup_level",
        F.sum("line_count").alias("line_count"),
        hll_sketch_estimate(hll_union_agg("customers")).alias("unique_customers"),
    )


def monthly_customer_sketches(items: DataFrame) -> DataFrame:
    """Build a theta sketch of customers per month. Unlike HyperLogLog, these can be intersected."""
    by_month_and_salt = filter_attributed_lines(items).groupBy(
        sale_period("month").alias("month_start"), merge_salt()
    )
    partial_sketches = by_month_and_salt.agg(
        theta_sketch_agg(_customer_hash(), _SKETCH_BITS).alias("customers")
    )
    merged_sketch = theta_union_agg("customers", _SKETCH_BITS)
    return partial_sketches.groupBy("month_start").agg(merged_sketch.alias("customers"))


def returning_customers(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate the size of the customer union and intersection for each pair of months."""
    last_month = monthly_sketches.agg(F.max("month_start")).scalar()
    month_range = sequence(
        "earlier_month", "last_month", make_ym_interval(months=lit(1))
    )
    month_pairs = (
        monthly_sketches.toDF("earlier_month", "earlier")
        .withColumn("last_month", last_month)
        .withColumn("later_month", explode(month_range))
        .filter("later_month > earlier_month")
        .join(monthly_sketches.toDF("later_month", "later"), "later_month")
    )
    union_size = theta_sketch_estimate(theta_union("earlier", "later", _SKETCH_BITS))
    intersection_size = theta_sketch_estimate(theta_intersection("earlier", "later"))
    return month_pairs.select(
        "earlier_month",
        "later_month",
        union_size.alias("customers_either"),
        least(intersection_size, union_size).alias("customers_both"),
    )


def ticket_percentiles(
    items: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate monthly order value percentiles, with a relative rank error of ``1 / accuracy``."""
    tickets = order_tickets(
        _dated_orders(items), sale_period("month").alias("month_start")
    )
    monthly = tickets.groupBy("month_start").agg(
        count("*").alias("total_orders"),
        percentile_approx("ticket", [p / 100 for p in percentiles], accuracy).alias(
            "tickets"
        ),
    )
    return monthly.select(
        "*", posexplode("tickets").alias("position", "ticket")
    ).select(
        "month_start",
        get(lit(list(percentiles)), "position").alias("percent_point"),
        "total_orders",
        "ticket",
    )


def _dated_orders(items: DataFrame) -> DataFrame:
    return items.dropna(subset=["transaction_id", "processed_at"])


def sample_orders(items: DataFrame, one_in: int = 10) -> DataFrame:
    """Deterministically sample about ``1 / one_in`` of orders, keeping all of their items."""
    return _dated_orders(items).filter(
        pmod(xxhash64("transaction_id"), lit(one_in)) == 0
    )


def estimate_revenue_from_sample(
    sample: DataFrame, items: DataFrame, one_in: int = 10
) -> DataFrame:
    """Extrapolate monthly revenue from `sample_orders`. ``items`` only supplies the months."""
    month = sale_period("month").alias("month_start")
    estimates = sample.groupBy(month).agg(
        count_distinct("transaction_id").alias("sampled_orders"),
        round_money(net_total() * one_in).alias("estimated_revenue"),
    )
    months = _dated_orders(items).select(month).distinct()
    return months.join(estimates, "month_start", "left").fillna(0)
