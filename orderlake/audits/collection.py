"""Audits of the typed order collection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from orderlake.functions.conditions import names_where
from orderlake.functions.extended_json import to_document
from orderlake.functions.hashing import fingerprint
from orderlake.functions.money import correct_sign, round_money, sum_or_zero
from orderlake.operators.versions import compare_by_key, dedupe_latest, rank_versions
from orderlake.orders.documents import (
    ORDER,
    ORDER_FIELDS,
    cart_value,
    latest_orders,
    decode_orders,
    is_paid,
)
from orderlake.sources.scratch import saved


def diff_against_bronze(documents: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return ids that are only in the source, only in bronze, or changed, with the changed fields."""
    compare_cols = [
        "_id",
        *(_expand_null_structs(col(f.name), f.dataType).alias(f.name) for f in ORDER),
    ]
    decoded = decode_orders(bronze, strict=False)
    differences = compare_by_key(
        decoded.select(compare_cols), documents.select(compare_cols), ["_id"]
    )
    bronze_row = col("old")
    source_row = col("new")
    changed_fields = names_where(
        {name: ~bronze_row[name].eqNullSafe(source_row[name]) for name in ORDER_FIELDS}
    )
    unmatched_label = when(bronze_row.isNull(), "only_source").when(
        source_row.isNull(), "only_bronze"
    )
    return differences.select(
        "_id",
        unmatched_label.otherwise("changed").alias("difference"),
        when(unmatched_label.isNull(), array_join(changed_fields, ",")).alias(
            "changed_fields"
        ),
    )


def _expand_null_structs(value: Column, data_type: DataType) -> Column:
    """Recursively replace null structs with structs whose fields are all null."""
    if isinstance(data_type, StructType):
        return struct(
            *(
                _expand_null_structs(value[f.name], f.dataType).alias(f.name)
                for f in data_type
            )
        )
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda element: _expand_null_structs(element, data_type.elementType)
        )
    return value


def find_duplicate_transactions(documents: DataFrame) -> DataFrame:
    """Find duplicate transaction ids and classify each as a copy, revision or collision."""
    content = to_document({name: col(name) for name in ("customer", "cart", "payment")})
    variants = (
        documents.dropna(subset="transaction_id")
        .groupBy(
            "transaction_id",
            "customer.customer_id",
            "processed_at",
            fingerprint(content),
        )
        .agg(count("*").alias("documents"), F.max("_id").alias("_id"))
    )
    customer_count = count_distinct("customer_id")
    duplicate_kind = (
        when(customer_count > 1, "collision")
        .when(count("*") == 1, "copy")
        .otherwise("revision")
    )
    transactions = variants.groupBy("transaction_id").agg(
        F.sum("documents").alias("document_count"),
        count("*").alias("variant_count"),
        customer_count.alias("customer_count"),
        duplicate_kind.alias("duplicate_kind"),
        F.max("_id").alias("surviving_id"),
    )
    return transactions.filter("document_count > 1")


def find_orders_lost_to_collisions(documents: DataFrame) -> DataFrame:
    """Find paid orders superseded by another customer's later order with the same transaction id.

    Documents with the same transaction id and customer id are treated as versions of one order.
    """
    order_versions = documents.select(
        "_id",
        "transaction_id",
        "customer.customer_id",
        is_paid(col("payment.status")).alias("paid"),
        round_money(cart_value()).alias("gross_value"),
    ).dropna(subset=["transaction_id", "customer_id"])
    with saved(
        dedupe_latest(order_versions, ["transaction_id", "customer_id"], ["_id"])
    ) as orders:
        ranked = rank_versions(orders, ["transaction_id"], ["_id"])
    lost_orders = ranked.filter("paid AND version_rank > 1")
    return lost_orders.selectExpr(
        "_id", "transaction_id", "customer_id", "gross_value", "latest._id AS hidden_by"
    )


def summarize_sign_corrections(documents: DataFrame) -> DataFrame:
    """Count paid lines with sign errors per product and sum the revenue gained by correcting them."""
    paid_cart = when(is_paid(col("payment.status")), col("cart"))
    lines = latest_orders(documents, paid_cart.alias("cart")).select(inline("cart"))
    price = col("financials.unit_price")
    quantity = col("financials.quantity")
    raw_gross = sum_or_zero(price * quantity)
    corrected_gross = sum_or_zero(correct_sign(price * quantity))
    return lines.groupBy("sku").agg(
        count("*").alias("line_count"),
        count_if(price < 0).alias("negative_prices"),
        count_if(quantity < 0).alias("negative_quantities"),
        count_if(quantity == 0).alias("zero_quantities"),
        round_money(raw_gross).alias("raw_gross"),
        round_money(corrected_gross).alias("repaired_gross"),
        round_money(corrected_gross - raw_gross).alias("repair_gain"),
    )
