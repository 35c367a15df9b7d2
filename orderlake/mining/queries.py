"""Entry points that run the mining jobs on a dataset's tables."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.mining import accounts, baskets
from orderlake.sources.datasets import read_table


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-purchased product pairs and their lift."""
    return baskets.compute_product_affinities(
        read_table(spark, data_dir, "staged_items")
    )


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's PageRank in the co-purchase graph."""
    return baskets.compute_product_pagerank(read_table(spark, data_dir, "staged_items"))


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of two or more products with at least 0.1% support."""
    return baskets.find_frequent_itemsets(read_table(spark, data_dir, "staged_items"))


def linked_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group likely duplicate accounts, which inflate unique customer counts."""
    return accounts.find_linked_accounts(read_table(spark, data_dir, "order_documents"))
