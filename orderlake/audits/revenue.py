"""Audits of the revenue that the mart reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    grouping,
    isnull,
    lit,
    when,
)

from orderlake.functions.money import round_money, sum_or_zero
from orderlake.functions.periods import period_start
from orderlake.operators.joins import null_safe_join
from orderlake.orders.sales import (
    group_by_period,
    line_gross,
    net_total,
    sale_period,
    sales_measures,
)
from orderlake.orders.staging import cart_lines, kept_orders


def reconcile_mart_totals(mart: DataFrame, items: DataFrame) -> DataFrame:
    """Compare mart totals, aggregated as in the dashboard, with totals from the order lines.

    Returns one row per month plus a grand total (``is_total``); only the grand total reveals orders
    that span months. An up-to-date mart differs only by rounding and by orders counted in multiple
    rows. ``gross_without_net`` is the gross value of lines excluded from net by a null discount.
    """

    def rollup_by_month(df: DataFrame, month: Column, *measures: Column) -> DataFrame:
        is_total = (grouping("month_start") == 1).alias("is_total")
        return (
            df.withColumn("month_start", month)
            .rollup("month_start")
            .agg(is_total, *measures)
        )

    mart_totals = rollup_by_month(
        mart,
        period_start(col("sale_date"), "month"),
        F.sum("total_orders").alias("mart_orders"),
        round_money(F.sum("net_revenue")).alias("mart_net_revenue"),
    )
    null_discount_gross = when(isnull("discount_applied"), line_gross())
    line_totals = rollup_by_month(
        items,
        sale_period("month"),
        count_distinct("transaction_id").alias("line_orders"),
        round_money(net_total()).alias("line_net_revenue"),
        round_money(sum_or_zero(null_discount_gross)).alias("gross_without_net"),
    )
    diff_cols = {
        "order_gap": col("mart_orders") - col("line_orders"),
        "revenue_gap": round_money(col("mart_net_revenue") - col("line_net_revenue")),
    }
    joined = null_safe_join(
        mart_totals, line_totals, ["month_start", "is_total"], "full"
    )
    return joined.fillna(0).withColumns(diff_cols)


def summarize_deleted_order_sales(bronze: DataFrame, documents: DataFrame) -> DataFrame:
    """Summarize daily sales still reported for orders that no longer exist in the source.

    An order counts as deleted if the source collection ``documents`` contains neither the document
    that silver uses nor any other with its transaction id. Ids increase over time, so an order flagged
    ``older_than_source`` (id below the source minimum) may have expired rather than been deleted.
    """
    deleted = kept_orders(bronze).join(documents.select("_id"), "_id", "anti")
    deleted = null_safe_join(
        deleted,
        documents.select("transaction_id").distinct(),
        ["transaction_id"],
        "anti",
    )
    is_older = coalesce(col("_id") < documents.agg(F.min("_id")).scalar(), lit(False))
    flagged = deleted.withColumn("older_than_source", is_older)
    lines = cart_lines(flagged, carried=["older_than_source"])
    return group_by_period(lines, "day", ["older_than_source"], sales_measures())
