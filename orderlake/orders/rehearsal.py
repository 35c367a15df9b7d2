"""Test data generation: build orders from flat tables and inject anomalies and duplicates.

Rows are sampled by a hash of their ids, so the output is deterministic.
"""

from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    lower,
    sha2,
    struct,
    substring,
    transform,
    upper,
    when,
)

from orderlake.functions.hashing import hash_bucket
from orderlake.operators.nesting import nest_children

_CITY = "shipping_address.city"


def assemble_orders(orders: DataFrame, lines: DataFrame, parts: DataFrame) -> DataFrame:
    """Nest TPC-H style ``orders``, ``lineitem`` and ``part`` into orders with sorted carts."""
    cart_sort_cols = ["l_linenumber", "l_partkey", "l_quantity", "l_discount"]
    headers = orders.selectExpr(
        "o_orderkey AS order_key",
        "o_custkey AS customer_key",
        "o_orderdate AS processed_at",
    )
    priced_lines = lines.join(
        parts, col("l_partkey") == col("p_partkey"), "left"
    ).select(
        col("l_orderkey").alias("order_key"), *cart_sort_cols, "p_name", "p_retailprice"
    )

    def build_cart_line(line: Column) -> Column:
        financials = struct(
            line["p_retailprice"].alias("unit_price"),
            line["l_quantity"].alias("quantity"),
            line["l_discount"].alias("discount_applied"),
        )
        return struct(
            concat(lit("SKU-"), line["l_partkey"].cast("string")).alias("sku"),
            line["p_name"].alias("product_name"),
            financials.alias("financials"),
        )

    # Count the source tables; counting `priced_lines` would run its join twice.
    input_row_count = orders.count() + lines.count()
    nested = nest_children(
        headers, priced_lines, "order_key", cart_sort_cols, "cart", input_row_count
    )
    return nested.withColumn("cart", transform("cart", build_cart_line))


@dataclass(frozen=True)
class CorruptionRates:
    """The rate of each anomaly type, as a percentage of cart lines or documents."""

    negated_price: int = 2
    nonpositive_quantity: int = 2
    missing_method: int = 5
    upper_case_city: int = 14
    lower_case_city: int = 14


def corrupt_orders(
    documents: DataFrame, rates: CorruptionRates = CorruptionRates()
) -> DataFrame:
    """Inject the data quality issues that staging must handle. Null structs stay null."""
    document_id = col("_id")

    def corrupt_line(line: Column, index: Column) -> Column:
        position = index + 1
        key = concat(document_id, lit("_"), position.cast("string"))
        price = line["financials"]["unit_price"]
        quantity = line["financials"]["quantity"]
        bad_price = when(hash_bucket("price", key) < rates.negated_price, -price)
        bad_quantity = when(
            hash_bucket("qty", key) < rates.nonpositive_quantity, -(position % 3)
        )
        financials = (
            line["financials"]
            .withField("unit_price", bad_price.otherwise(price))
            .withField("quantity", bad_quantity.otherwise(quantity))
        )
        return line.withField("financials", financials)

    city = col(f"customer.{_CITY}")
    city_bucket = hash_bucket("city", document_id)
    corrupted_city = (
        when(city_bucket < rates.upper_case_city, upper(city))
        .when(city_bucket < rates.upper_case_city + rates.lower_case_city, lower(city))
        .otherwise(city)
    )
    keep_method = hash_bucket("method", document_id) >= rates.missing_method
    method = when(keep_method, col("payment.method"))
    return documents.withColumns(
        {
            "customer": col("customer").withField(_CITY, corrupted_city),
            "cart": transform("cart", corrupt_line),
            "payment": col("payment").withField("method", method),
        }
    )


def duplicate_orders(documents: DataFrame, percent: int = 5) -> DataFrame:
    """Return all documents plus duplicates of ``percent`` percent of them, with new unique ids."""

    def with_lineage(is_copy: bool) -> DataFrame:
        return documents.selectExpr("_id AS source_id", f"{is_copy} AS is_copy", "*")

    sampled = with_lineage(True).filter(hash_bucket("dup", col("_id")) < percent)
    # Retry on id collisions, which occur if the input has already been through this function.
    for attempt in count():
        new_id = substring(
            sha2(concat(lit(f"copy {attempt} of "), "source_id"), 256), 1, 24
        )
        result = with_lineage(False).union(sampled.withColumn("_id", new_id))
        id_counts = result.groupBy("_id").agg(
            F.count("*").alias("n"), F.max("is_copy").alias("drawn")
        )
        if id_counts.filter("drawn AND n > 1").isEmpty():
            return result
