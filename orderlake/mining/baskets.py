"""Market basket analysis. A basket is the set of products in one transaction.

A placeholder transaction id can put the whole catalog in one basket. All baskets are counted in
full, but pair generation skips each product's largest basket to handle this skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col

from orderlake.operators.itemsets import (
    frequent_itemsets,
    cooccurrences_and_largest_baskets,
)
from orderlake.operators.pagerank import pagerank
from orderlake.sources.scratch import Scratch, save, saved


def compute_product_affinities(items: DataFrame) -> DataFrame:
    """Compute order counts and lift for product pairs that co-occur in at least two baskets."""
    with Scratch() as scratch:
        basket_items = scratch.save(_basket_items(items))
        product_counts = scratch.save(basket_items.groupBy("item").count())
        pairs, _ = cooccurrences_and_largest_baskets(basket_items, scratch)
        pair_count = (col("baskets") + col("share_home").cast("long")).alias(
            "orders_together"
        )
        expected_count = (
            col("orders_a").cast("double")
            * col("orders_b")
            / _count_baskets(basket_items)
        )
        return save(
            pairs.withColumnsRenamed({"item_a": "sku_a", "item_b": "sku_b"})
            .join(product_counts.toDF("sku_a", "orders_a"), "sku_a")
            .join(product_counts.toDF("sku_b", "orders_b"), "sku_b")
            .select("sku_a", "sku_b", pair_count, "orders_a", "orders_b")
            .filter("orders_together > 1")
            .withColumn("lift", col("orders_together") / expected_count)
        )


def compute_product_pagerank(items: DataFrame) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph, weighted by shared basket count."""
    with Scratch() as scratch:
        pairs, largest_baskets = cooccurrences_and_largest_baskets(
            scratch.save(_basket_items(items)), scratch
        )
        edges = pairs.toDF("node", "other", "weight", "in_group")
        ranks = pagerank(edges, groups=largest_baskets.toDF("group", "node", "is_host"))
    return ranks.withColumnRenamed("node", "sku")


def find_frequent_itemsets(
    items: DataFrame, support_divisor: int = 1000, min_orders: int = 3
) -> DataFrame:
    """Find itemsets with support >= ``1 / support_divisor`` and at least ``min_orders`` orders."""
    with saved(_basket_items(items)) as basket_items:
        num_baskets = _count_baskets(basket_items)
        itemsets = frequent_itemsets(
            basket_items, max(min_orders, -(-num_baskets // support_divisor))
        )
    return itemsets.select(
        col("items").alias("skus"),
        array_size("items").alias("set_size"),
        col("baskets").alias("order_count"),
        (col("baskets") / num_baskets).alias("support"),
    )


def _basket_items(items: DataFrame) -> DataFrame:
    return (
        items.selectExpr("transaction_id AS basket", "sku AS item").dropna().distinct()
    )


def _count_baskets(basket_items: DataFrame) -> int:
    return basket_items.select("basket").distinct().count()
