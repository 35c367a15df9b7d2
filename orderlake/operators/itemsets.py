"""Item co-occurrence and frequent itemsets. The input has one row per ``basket`` and ``item``."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from orderlake.sources.scratch import Scratch, save


def cooccurrences_and_largest_baskets(
    basket_items: DataFrame, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Count co-occurrences without pairing an item within its largest basket (``home``).

    The first DataFrame holds the `cooccurrence_counts` after excluding each item from its largest
    basket. A pair can share at most one more basket, the largest of either item, which
    ``share_home`` flags. The result therefore includes every pair that shares at least two
    baskets, and the cost of large baskets depends only on their overlap.

    The second DataFrame lists every ``item`` of each ``basket`` that is some item's largest.
    ``is_home`` flags whether it is the largest basket of that row's item.
    """
    basket_sizes = scratch.save(
        basket_items.groupBy("basket").count().filter("count > 1")
    )
    basket_items = basket_items.join(basket_sizes, "basket")
    largest = F.max(struct("count", "basket")).alias("home")
    largest_baskets = scratch.save(basket_items.groupBy("item").agg(largest))
    is_largest = (col("basket") == col("home.basket")).alias("is_home")
    basket_items = scratch.save(
        basket_items.join(largest_baskets, "item").select("basket", "item", is_largest)
    )
    largest_basket_items = scratch.save(
        basket_items.join(largest_baskets.select("home.basket"), "basket", "semi")
    )

    # Only the smaller of the two items' largest baskets can contain both items.
    lookup_item = when(col("home_a") < col("home_b"), col("item_b")).otherwise(
        col("item_a")
    )
    pairs = (
        cooccurrence_counts(basket_items.filter("NOT is_home"), keep=scratch.save)
        .join(largest_baskets.toDF("item_a", "home_a"), "item_a")
        .join(largest_baskets.toDF("item_b", "home_b"), "item_b")
        .withColumns(
            {"basket": least("home_a", "home_b")["basket"], "item": lookup_item}
        )
        .join(largest_basket_items, ["basket", "item"], "left")
        .select("item_a", "item_b", "baskets", isnotnull("is_home").alias("share_home"))
    )
    return pairs, largest_basket_items


def cooccurrence_counts(
    basket_items: DataFrame,
    block_size: int = 64,
    keep: Callable[[DataFrame], DataFrame] = save,
) -> DataFrame:
    """Count the ``baskets`` shared by each co-occurring pair, with ``item_a`` < ``item_b``.

    Baskets of all sizes are included. Large ones are split into blocks of about ``block_size``
    items, and the block pairs are distributed across the cluster. Identical block pairs are
    expanded once, and map-side aggregation means only counts are shuffled.
    """
    block_count = ceil(count("*") / block_size).alias("blocks")
    large_baskets = keep(
        basket_items.groupBy("basket").agg(block_count).filter("blocks > 1")
    )
    block_pairs = (
        _block_pairs(basket_items, large_baskets)
        .groupBy("left", "right")
        .agg(count("*").alias("baskets"))
    )
    paired_items = coalesce("right", _slice_after(col("left"), col("position")))
    min_item = least("one", "another")
    max_item = greatest("one", "another")
    return (
        block_pairs.select("*", posexplode("left").alias("position", "one"))
        .select("baskets", "one", explode(paired_items).alias("another"))
        .groupBy(min_item.alias("item_a"), max_item.alias("item_b"))
        .agg(F.sum("baskets").alias("baskets"))
    )


def _block_pairs(basket_items: DataFrame, large_baskets: DataFrame) -> DataFrame:
    """Return each basket's (``left``, ``right``) block pairs; ``right`` is null for self-pairs."""
    block_count = coalesce("blocks", lit(1))
    replicated_items = basket_items.join(large_baskets, "basket", "left").select(
        "basket",
        "item",
        pmod(xxhash64("item"), block_count).alias("block"),
        explode(sequence(lit(0), block_count - 1)).alias("partner"),
    )

    def collect_items(condition: Column) -> Column:
        return sort_array(collect_list(when(condition, col("item"))))

    is_left = col("block") <= col("partner")
    low = least("block", "partner")
    high = greatest("block", "partner")
    return replicated_items.groupBy("basket", low.alias("low"), high.alias("high")).agg(
        collect_items(is_left).alias("left"),
        when(col("low") < col("high"), collect_items(~is_left)).alias("right"),
    )


def frequent_itemsets(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Find all sorted sets of two or more ``items`` in at least ``min_baskets`` ``baskets``.

    Each iteration prunes infrequent itemsets and extends the rest by one item. Baskets are first
    filtered to frequent items, bounding their size by the input row count / ``min_baskets``.
    """
    with Scratch() as scratch:
        frequent_items = scratch.save(
            basket_items.groupBy("item").count().filter(f"count >= {min_baskets}")
        )
        by_basket = basket_items.join(frequent_items, "item", "semi").groupBy("basket")
        frontier = scratch.save(
            by_basket.agg(sort_array(collect_list("item")).alias("rest"))
            .filter(array_size("rest") > 1)
            .groupBy("rest")
            .agg(count("*").alias("baskets"))
        )
        candidates, levels = (
            _extend_itemsets(_extend_itemsets(frontier.withColumn("items", array()))),
            [],
        )
        while not levels or not levels[-1].isEmpty():
            if levels:
                extendable = candidates.filter("size(rest) > 0").join(
                    levels[-1], "items", "semi"
                )
                previous_frontier, frontier = frontier, scratch.save(extendable)
                scratch.free(previous_frontier)
                candidates = _extend_itemsets(frontier)
            counts = candidates.groupBy("items").agg(F.sum("baskets").alias("baskets"))
            levels.append(scratch.save(counts.filter(col("baskets") >= min_baskets)))
        return save(reduce(DataFrame.union, levels))


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Generate candidates by extending ``items`` with each remaining basket item in ``rest``."""
    return itemsets.select("*", posexplode("rest").alias("position", "item")).select(
        concat("items", array("item")).alias("items"),
        _slice_after(col("rest"), col("position")).alias("rest"),
        "baskets",
    )


def _slice_after(items: Column, position: Column) -> Column:
    return F.slice(items, position + 2, array_size(items))
