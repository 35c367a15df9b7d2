"""Queries that run the order transformations on a dataset's tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderlake.orders.cities import clean_cities
from orderlake.orders.documents import decode_orders, order_json, read_fields
from orderlake.orders.rehearsal import assemble_orders, corrupt_orders, duplicate_orders
from orderlake.sources.datasets import read_table, read_tables
from orderlake.sources.scratch import scratch_folder


def decode_order_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every bronze document into a typed nested order, failing on cast errors."""
    return decode_orders(read_table(spark, data_dir, "bronze_orders"))


def canonicalize_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's raw city and its canonical name from the alias table."""
    city = col("customer.shipping_address.city")
    raw_cities = read_table(spark, data_dir, "order_documents").select(
        "_id", city.alias("raw_city"), city.alias("shipping_city")
    )
    return clean_cities(raw_cities, read_table(spark, data_dir, "city_aliases"))


def nest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build nested orders with sorted carts from the flat order, line item and product tables."""
    return assemble_orders(*read_tables(spark, data_dir, "orders", "lineitem", "part"))


def inject_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrupt a deterministic sample of prices, quantities, payment methods and cities."""
    return corrupt_orders(read_table(spark, data_dir, "order_documents"))


def inject_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the collection with a deterministic 5% of its documents duplicated under new ids."""
    return duplicate_orders(read_table(spark, data_dir, "order_documents"))
