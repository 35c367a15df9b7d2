"""Payment method predictions and product recommendations from customer order history."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    sequence,
    struct,
    substring_index,
    when,
)

from orderlake.functions.periods import timestamp_ntz_literal
from orderlake.functions.text import spelling_key
from orderlake.operators.running import row_count, with_running_aggregates, total
from orderlake.operators.topk import top_k
from orderlake.orders.documents import latest_orders
from orderlake.sources.scratch import save

_PURCHASE_KEYS = ["customer_id", "sku"]


def predict_payment_methods(documents: DataFrame, cutoff: date) -> DataFrame:
    """Predict each order's payment method as the one its customer used most before ``cutoff``.

    Falls back to the most common method overall. Returns only orders outside the training set:
    those without a method, and the later or undated ones, whose ``actual_method`` can be used to
    evaluate the prediction.
    """
    orders = latest_orders(
        documents, "customer.customer_id", "processed_at", "payment.method"
    )
    orders = save(orders)
    is_train = isnotnull("method") & (
        col("processed_at") < timestamp_ntz_literal(cutoff)
    ).eqNullSafe(True)
    counts = (
        orders.filter(is_train)
        .groupBy("customer_id", "method")
        .agg(count("*").alias("uses"))
    )
    global_counts = save(
        orders.filter(is_train).groupBy("method").agg(count("*").alias("shop_uses"))
    )
    mode = F.max(struct("uses", "shop_uses", "method"))["method"].alias("habit")
    customer_modes = save(
        counts.join(global_counts, "method").groupBy("customer_id").agg(mode)
    )
    global_mode = global_counts.agg(
        F.max(struct("shop_uses", "method"))["method"]
    ).scalar()
    orders_to_predict = orders.filter(~is_train).join(
        customer_modes, "customer_id", "left"
    )
    return orders_to_predict.select(
        "transaction_id",
        col("method").alias("actual_method"),
        coalesce("habit", global_mode).alias("predicted_method"),
    )


def recommend_products(
    items: DataFrame, cutoff: date, k: int = 5, global_weight: float = 5.0
) -> DataFrame:
    """Recommend the top ``k`` products that each customer had not bought before ``cutoff``.

    Customers tend to repurchase brands, so scores are a mixture of popularity distributions: one
    per brand, weighted by how many of its products the customer bought, and a global one, weighted
    by ``global_weight``. The best products are always among the first ``k`` unpurchased ones in
    those rankings, so scoring only these candidates gives the exact top-k of the whole catalog.
    """
    history = items.dropna(subset=_PURCHASE_KEYS).filter(
        col("processed_at") < timestamp_ntz_literal(cutoff)
    )
    purchases = save(history.select(_PURCHASE_KEYS).distinct())
    rankings = save(_rank_products_by_brand_and_overall(history, purchases))

    by_ranking = purchases.join(rankings, "sku").groupBy("customer_id", "shelf")
    purchase_counts = by_ranking.agg(count("*").alias("bought"))
    candidate_ranks = sequence(lit(0), col("bought") + k - 1)
    brand_affinity = when(
        col("shelf") != "", col("bought") / col("shelf_buyers")
    ).otherwise(0)
    likelihood = col("buyers") * (
        brand_affinity + global_weight / max(purchases.count(), 1)
    )
    candidates = (
        purchase_counts.withColumn("ahead", explode(candidate_ranks))
        .join(rankings, ["shelf", "ahead"])
        .groupBy(_PURCHASE_KEYS)
        .agg(F.max(likelihood).alias("likelihood"))
        .join(purchases, _PURCHASE_KEYS, "anti")
    )
    order_by = [desc("likelihood"), "sku"]
    recommendations = top_k(
        candidates, ["customer_id"], order_by, k, "recommendation_rank"
    )
    return recommendations.select("customer_id", "recommendation_rank", "sku")


def _rank_products_by_brand_and_overall(
    history: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Rank products by number of buyers, both within their brand and globally.

    ``shelf`` is the brand, or an empty string for the global ranking. ``ahead`` is the product's
    zero-based rank within that group.
    """
    name_counts = history.groupBy("sku", "product_name").agg(
        count("product_name").alias("lines")
    )
    most_common_name = F.max(struct("lines", "product_name"))["product_name"]
    # The first word of a product name is its brand.
    brand = substring_index(spelling_key(most_common_name), " ", 1)
    group_keys = array_distinct(array_compact(array(lit(""), brand)))
    sku_groups = name_counts.groupBy("sku").agg(group_keys.alias("shelves"))
    products = (
        purchases.groupBy("sku").agg(count("*").alias("buyers")).join(sku_groups, "sku")
    )
    return with_running_aggregates(
        products.select(explode("shelves").alias("shelf"), "sku", "buyers"),
        ["shelf"],
        [desc("buyers"), "sku"],
        before={"ahead": row_count()},
        overall={"shelf_buyers": total(col("buyers"))},
    )
