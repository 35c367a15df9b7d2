"""Daily revenue forecasts by city."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    datediff,
    dayofweek,
    explode,
    floor,
    greatest,
    lit,
    median,
    sequence,
    try_divide,
)

from orderlake.functions.money import round_money
from orderlake.reports.revenue import net_by_period
from orderlake.sources.scratch import save


def forecast_revenue(
    items: DataFrame,
    cutoff: date,
    horizon_days: int = 28,
    min_days: int = 10,
    lookback_weeks: int = 12,
) -> DataFrame:
    """Return forecast and actual revenue per city for ``horizon_days`` days from ``cutoff``.

    A single city's daily revenue is too noisy to estimate trend or weekly seasonality, so both are
    estimated across all cities and allocated top-down: the forecast is the recent median weekly
    revenue, times the weekday's share of revenue, times the city's share. Cities with fewer than
    ``min_days`` days of sales history are excluded.
    """
    items_with_city = items.dropna(subset="shipping_city")
    daily = save(net_by_period(items_with_city, "shipping_city", "day", "sale_day"))
    history = daily.filter(col("sale_day") < cutoff).withColumn(
        "net", col("net").cast("double")
    )
    share = try_divide(F.sum("net"), lit(history.agg(F.sum("net")).first()[0] or 0.0))
    weekday = dayofweek("sale_day").alias("weekday")
    weekday_shares = history.groupBy(weekday).agg(share.alias("weekday_share"))
    by_city = history.groupBy("shipping_city")
    city_shares = by_city.agg(share.alias("city_share"), count("*").alias("days"))

    horizon = sequence(lit(cutoff), lit(cutoff + timedelta(horizon_days - 1)))
    weekly_baseline = _median_weekly_sales(history, cutoff, lookback_weeks)
    forecast = weekly_baseline * col("weekday_share") * col("city_share")
    return (
        city_shares.filter(col("days") >= min_days)
        .withColumn("sale_day", explode(horizon))
        .select("*", weekday)
        .join(broadcast(weekday_shares), "weekday", "left")
        .join(
            daily.filter(col("sale_day") >= cutoff),
            ["shipping_city", "sale_day"],
            "left",
        )
        .select(
            "shipping_city",
            "sale_day",
            round_money(coalesce("net", lit(0))).alias("actual_revenue"),
            greatest(forecast, lit(0.0)).alias("forecast_revenue"),
        )
    )


def _median_weekly_sales(
    history: DataFrame, cutoff: date, lookback_weeks: int
) -> Column:
    """Return the median revenue of the latest weeks with sales, robust to a promotional spike."""
    weeks_ago = floor((datediff(lit(cutoff), "sale_day") - 1) / 7).alias("weeks_ago")
    weekly = history.groupBy(weeks_ago).agg(F.sum("net").alias("net"))
    return weekly.orderBy("weeks_ago").limit(lookback_weeks).agg(median("net")).scalar()
