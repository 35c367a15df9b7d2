"""Dashboard views over the sales mart. Totals are sums of the mart's already rounded measures."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    desc_nulls_first,
    explode,
    isnotnull,
    lit,
    when,
)

from orderlake.functions.money import divide_money, round_money, sum_or_zero
from orderlake.functions.periods import timestamp_ntz_literal, truncate_time
from orderlake.operators.running import (
    row_count,
    strictly_preceding_count,
    with_running_aggregates,
)
from orderlake.orders.sales import LOCATION_COLUMNS
from orderlake.sources.scratch import saved


def _kpi_measures() -> list[Column]:
    """Return KPIs, with average ticket as a ratio of sums. Omits non-additive unique customers."""
    net_revenue = F.sum("net_revenue")
    order_count = sum_or_zero(col("total_orders"))
    return [
        round_money(net_revenue).alias("net_revenue"),
        order_count.alias("total_orders"),
        divide_money(net_revenue, order_count).alias("average_ticket"),
    ]


def _week_start() -> Column:
    return truncate_time(col("sale_date"), "week").alias("week_start")


def filter_mart(
    mart: DataFrame,
    start: date | None = None,
    end: date | None = None,
    cities: Sequence[str] | None = None,
    states: Sequence[str] | None = None,
) -> DataFrame:
    """Filter the mart by date range ``[start, end)``, city and state. None disables a filter."""
    if start is not None:
        mart = mart.filter(col("sale_date") >= timestamp_ntz_literal(start))
    if end is not None:
        mart = mart.filter(col("sale_date") < timestamp_ntz_literal(end))
    if cities is not None:
        mart = mart.filter(col("shipping_city").isin(list(cities)))
    if states is not None:
        mart = mart.filter(col("shipping_state").isin(list(states)))
    return mart


def executive_kpis(mart: DataFrame) -> DataFrame:
    """Return a single row with total net revenue, order count and average ticket."""
    return mart.agg(*_kpi_measures())


def weekly_revenue(mart: DataFrame) -> DataFrame:
    """Return gross revenue, net revenue and order count per week (Monday to Sunday)."""
    gross_revenue = round_money(F.sum("gross_revenue")).alias("gross_revenue")
    return (
        mart.groupBy(_week_start())
        .agg(gross_revenue, *_kpi_measures())
        .drop("average_ticket")
    )


def revenue_by_city(mart: DataFrame) -> DataFrame:
    """Return KPIs and revenue rank per city, ignoring the unreliable state. Ties share a rank."""
    with saved(mart.groupBy("shipping_city").agg(*_kpi_measures())) as cities:
        ranked = with_running_aggregates(
            cities, [], [desc("net_revenue")], {"ahead": strictly_preceding_count()}
        )
    rank = when(isnotnull("net_revenue"), col("ahead") + 1)
    return ranked.select(*cities.columns, rank.alias("revenue_rank"))


def dashboard_panels(mart: DataFrame) -> DataFrame:
    """Compute overall, weekly and per-city KPIs in a single pass, labeled by ``panel``."""
    panel = col("panel")
    panel_rows = mart.withColumn("panel", explode(lit(["kpi", "week", "city"])))
    # A placeholder row with null measures keeps the KPI panel present when the input is empty.
    kpi_placeholder = mart.sparkSession.range(1, numPartitions=1).select(
        lit("kpi").alias("panel")
    )
    week = when(panel == "week", _week_start()).alias("week_start")
    city = when(panel == "city", col("shipping_city")).alias("shipping_city")
    panel_rows = panel_rows.unionByName(kpi_placeholder, allowMissingColumns=True)
    return panel_rows.groupBy(panel, week, city).agg(*_kpi_measures())


def sort_performance(mart: DataFrame) -> DataFrame:
    """Add ``row_position``, the row number by sale date and then net revenue, both descending."""
    sort_order = [
        desc_nulls_first("sale_date"),
        desc_nulls_first("net_revenue"),
        *(asc_nulls_last(column) for column in LOCATION_COLUMNS),
    ]
    numbered = with_running_aggregates(
        mart, [], sort_order, before={"rows_ahead": row_count()}
    )
    return numbered.select((col("rows_ahead") + 1).alias("row_position"), *mart.columns)
