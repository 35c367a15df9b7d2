"""Product sales reports built on line items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    regr_intercept,
    regr_slope,
    try_divide,
    when,
)

from orderlake.functions.money import round_money, sum_or_zero
from orderlake.operators.running import row_count, with_running_aggregates, total
from orderlake.operators.topk import top_k
from orderlake.orders.sales import line_gross, net_total


def top_products(items: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` products with the highest net revenue in each city."""
    by_product = items.dropna(subset="sku").groupBy("shipping_city", "sku")
    sales = by_product.agg(
        round_money(net_total()).alias("net_revenue"),
        sum_or_zero(col("quantity")).alias("items_sold"),
        count_distinct("transaction_id").alias("total_orders"),
    )
    ranked = top_k(
        sales, ["shipping_city"], [desc("net_revenue"), "sku"], top_n, "product_rank"
    )
    return ranked.select("shipping_city", "product_rank", *sales.columns[1:])


def product_performance(items: DataFrame) -> DataFrame:
    """Compute each product's sales totals, revenue rank and cumulative share of revenue."""
    quantity = col("quantity")
    revenue = col("net_revenue")
    is_refunded = col("payment_status") == "REFUNDED"
    by_product = items.dropna(subset="sku").groupBy("sku")
    products = by_product.agg(
        sum_or_zero(quantity).alias("items_sold"),
        sum_or_zero(when(is_refunded, quantity)).alias("items_refunded"),
        round_money(net_total()).alias("net_revenue"),
        round_money(sum_or_zero(line_gross() * col("discount_applied"))).alias(
            "discount_given"
        ),
    )
    ranked = with_running_aggregates(
        products,
        [],
        [revenue.desc(), "sku"],
        before={"better_products": row_count(), "better_revenue": total(revenue)},
        overall={"all_revenue": total(revenue)},
    )
    cumulative_revenue = (col("better_revenue") + revenue).cast("double")
    return ranked.select(
        *products.columns,
        (col("better_products") + 1).alias("revenue_rank"),
        try_divide(cumulative_revenue, col("all_revenue").cast("double")).alias(
            "cumulative_share"
        ),
    )


def discount_response(items: DataFrame, min_lines: int = 10) -> DataFrame:
    """Fit a least squares regression of quantity on discount for each product."""
    valid_items = items.dropna(subset=["sku", "discount_applied"]).filter(
        "quantity > 0"
    )
    regressions = valid_items.groupBy("sku").agg(
        count("*").alias("line_count"),
        F.round(regr_intercept("quantity", "discount_applied"), 8).alias(
            "base_quantity"
        ),
        F.round(regr_slope("quantity", "discount_applied"), 8).alias("discount_slope"),
        (F.min("discount_applied") < F.max("discount_applied")).alias("varies"),
    )
    return regressions.filter(col("varies") & (col("line_count") >= min_lines)).drop(
        "varies"
    )
