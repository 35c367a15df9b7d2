"""Audits of staged cart lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_distinct,
    explode,
    struct,
    when,
)

from orderlake.functions.conditions import any_of, names_where
from orderlake.functions.money import round_money, sum_or_zero
from orderlake.operators.checks import check_unique
from orderlake.orders.sales import LOCATION_COLUMNS, sale_period
from orderlake.sources.scratch import save

# Columns that should have the same value on every line of an order.
ORDER_LEVEL_COLUMNS = (
    "processed_at",
    "customer_id",
    "customer_age",
    "is_premium",
    "shipping_city",
    "shipping_state",
    "payment_method",
    "payment_status",
)


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return duplicate keys with their distinct row count, ``n_variants`` (1 for exact duplicates).

    Duplicates are detected on the key column alone; full rows are compared only for those keys.
    """
    duplicate_keys = save(check_unique(df, key))
    # Deduplicating on a single struct redistributes a hot key's rows instead of reusing the join partitioning.
    variants = df.join(duplicate_keys, key).select(struct("*").alias("row")).distinct()
    by_key = variants.groupBy(col("row")[key].alias(key), "row.n_records")
    return by_key.agg(count("*").alias("n_variants"))


def find_rows_with_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per null value in ``columns``, with the column name in ``failed_column``."""
    null_checks = {column: col(column).isNull() for column in columns}
    failed_rows = df.filter(any_of(null_checks.values()))
    return failed_rows.select(
        explode(names_where(null_checks)).alias("failed_column"), "*"
    )


def find_inconsistent_orders(items: DataFrame) -> DataFrame:
    """Find orders with conflicting order-level values and count the mart rows each contributes to."""
    variants = items.dropna(subset="transaction_id").groupBy(
        "transaction_id", *ORDER_LEVEL_COLUMNS
    )
    # Wrap each column in a struct so that min and max do not ignore nulls.
    conflict_checks = {
        c: F.min(struct(c)) != F.max(struct(c)) for c in ORDER_LEVEL_COLUMNS
    }
    by_order = variants.count().groupBy("transaction_id")
    orders = by_order.agg(
        array_join(names_where(conflict_checks), ",").alias("conflicting_columns"),
        F.sum("count").alias("line_count"),
        count_distinct(struct(sale_period("day"), *LOCATION_COLUMNS)).alias(
            "mart_rows"
        ),
    )
    return orders.filter(col("conflicting_columns") != "")


def count_catalog_mismatches(items: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count lines whose price or name differs from the catalog, for each sold or listed product."""
    by_variant = items.dropna(subset="sku").groupBy("sku", "unit_price", "product_name")
    variant_totals = by_variant.agg(
        count("*").alias("lines"), F.sum("quantity").alias("quantity")
    )
    catalog_entries = catalog.selectExpr(
        "sku", "product_name AS list_name", "base_price", "true AS listed"
    )
    price_diff = col("unit_price") - col("base_price")

    def count_lines_where(condition: Column) -> Column:
        return sum_or_zero(when(condition, col("lines")))

    status = when(count("listed") == 0, "unknown").when(count("lines") == 0, "unsold")
    by_product = variant_totals.join(catalog_entries, "sku", "full").groupBy("sku")
    return by_product.agg(
        status.otherwise("listed").alias("catalog_status"),
        sum_or_zero(col("lines")).alias("line_count"),
        count_lines_where(price_diff < 0).alias("below_list"),
        count_lines_where(price_diff > 0).alias("above_list"),
        count_lines_where(col("product_name") != col("list_name")).alias(
            "name_mismatches"
        ),
        round_money(F.sum(price_diff * col("quantity"))).alias("price_gap"),
    )
