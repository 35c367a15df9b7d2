"""Payment reports built on typed order documents, which include the failures that silver drops."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    desc,
    explode_outer,
    isnotnull,
    struct,
    when,
)

from orderlake.functions.money import round_money, sum_or_zero
from orderlake.functions.periods import minutes_interval
from orderlake.operators.running import (
    max_value,
    min_value,
    row_count,
    with_running_aggregates,
    total,
)
from orderlake.operators.sessions import sessionize
from orderlake.orders.documents import cart_value, latest_orders, is_paid
from orderlake.orders.sales import sale_period
from orderlake.sources.scratch import saved


def payment_conversion(documents: DataFrame) -> DataFrame:
    """Aggregate status counts, conversion rate and failed cart value by week and payment method."""
    orders = latest_orders(
        documents,
        sale_period("week").alias("week_start"),
        col("payment.method").alias("payment_method"),
        "payment.status",
        when(col("payment.status") == "FAILED", cart_value()).alias("lost_value"),
    )
    attempts = count("*")
    completed, refunded, failed = (
        count_if(col("status") == status)
        for status in ("COMPLETED", "REFUNDED", "FAILED")
    )
    return orders.groupBy("week_start", "payment_method").agg(
        attempts.alias("attempts"),
        completed.alias("completed"),
        refunded.alias("refunded"),
        failed.alias("failed"),
        (attempts - completed - refunded - failed).alias("other_status"),
        ((completed + refunded) / attempts).alias("conversion_rate"),
        round_money(sum_or_zero(col("lost_value"))).alias("failed_gross_value"),
    )


def _payment_attempts(documents: DataFrame, *columns: str) -> DataFrame:
    columns = ("customer.customer_id", "processed_at", "payment.status", *columns)
    return latest_orders(documents, *columns).dropna(
        subset=["customer_id", "processed_at"]
    )


def payment_recoveries(documents: DataFrame, within_hours: int = 24) -> DataFrame:
    """Match each failed order to the customer's next paid order that shares a SKU.

    The recovery columns are null if no such order follows within ``within_hours``. To avoid a
    self-join, the match uses a running minimum per customer and SKU in descending time order.
    """
    failed = col("status") == "FAILED"
    paid = is_paid(col("status"))
    sku_attempts = (
        _payment_attempts(documents, "cart.sku")
        .withColumn("sku", explode_outer(array_distinct("sku")))
        .filter(failed | (paid & isnotnull("sku")))
    )
    with saved(sku_attempts) as sku_attempts:
        with_next_paid = with_running_aggregates(
            sku_attempts,
            ["customer_id", "sku"],
            # Sort failures first on timestamp ties so they only match strictly later orders.
            [desc("processed_at"), failed.desc()],
            before={
                "next_paid": min_value(
                    when(paid, struct("processed_at", "transaction_id"))
                )
            },
        )
    in_window = col("next_paid.processed_at") <= col("processed_at") + minutes_interval(
        60 * within_hours
    )
    recovery = F.min(when(in_window, col("next_paid")))
    return (
        with_next_paid.filter(failed)
        .groupBy(
            "transaction_id", "customer_id", col("processed_at").alias("failed_at")
        )
        .agg(
            recovery["transaction_id"].alias("recovered_by"),
            recovery["processed_at"].alias("recovered_at"),
        )
    )


def checkout_sessions(documents: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessionize payment attempts by customer, splitting on gaps longer than ``gap_minutes``."""
    aggregates = {
        "attempts": row_count(),
        "failed_attempts": total(col("status").eqNullSafe("FAILED").cast("int")),
        "last_order": max_value(struct("processed_at", "transaction_id", "status")),
    }
    sessions = sessionize(
        _payment_attempts(documents),
        "customer_id",
        "processed_at",
        gap_minutes,
        aggregates,
    )
    return sessions.withColumn("final_status", col("last_order.status")).drop(
        "last_order"
    )
