"""Unsupervised anomaly detection for orders."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_size,
    arrays_zip,
    ceil,
    coalesce,
    col,
    count_if,
    expr,
    get,
    inline,
    inline_outer,
    isnull,
    lit,
    log2,
    max_by,
    posexplode,
    signum,
    try_divide,
    try_element_at,
    when,
)

from orderlake.operators.versions import dedupe_latest
from orderlake.orders.documents import FULL_ZIP_CODE
from orderlake.orders.sales import line_gross, line_net
from orderlake.sources.scratch import save

_ORDER_KEYS = ["_id", "transaction_id"]
_CUSTOMER_COLUMNS = ["customer_id", "age", "city", "state", "zip_code"]


def score_order_anomalies(documents: DataFrame) -> DataFrame:
    """Return each order's ``unusual_score``, its top contributing feature and that feature's value.

    Each numeric feature gets a histogram with bins that double in width. A bin's surprisal is the
    log ratio of the largest bin count to its own, and an order's score is the sum of its
    surprisals (histogram-based outlier scoring, Goldstein and Dengel, 2012).
    Missing values count once, in dedicated features, not in every feature derived from them.
    Only the latest document per transaction is scored; documents without a transaction ID are
    scored individually.
    """
    orders = save(_build_features(save(_get_latest_orders(documents))))
    feature_cols = [column for column in orders.columns if column not in _ORDER_KEYS]
    score = aggregate("surprises", lit(0.0), lambda acc, x: acc + x)
    max_score = array_max("surprises")
    top_index = when(
        max_score > 0, array_position("surprises", max_score).cast("int") - 1
    )
    return orders.withColumn(
        "surprises", array(*_surprisal_scores(orders, feature_cols))
    ).select(
        *_ORDER_KEYS,
        F.round(score, 6).alias("unusual_score"),
        get(lit(feature_cols), top_index).alias("main_aspect"),
        get(array(*feature_cols), top_index).alias("main_value"),
    )


def _get_latest_orders(documents: DataFrame) -> DataFrame:
    orders = documents.select(
        *_ORDER_KEYS,
        when(isnull("transaction_id"), col("_id")).alias("lone_id"),
        "customer.customer_id",
        "customer.profile.age",
        "customer.shipping_address.*",
        arrays_zip("cart.sku", "cart.financials").alias("cart"),
    )
    return dedupe_latest(orders, ["transaction_id", "lone_id"], ["_id"])


def _build_features(orders: DataFrame) -> DataFrame:
    """Build features, comparing price, age and state to the mode per product, customer and city."""
    customer_features = {
        "age": col("age"),
        "years_from_usual_age": F.abs(
            col("age").cast("long") - coalesce("usual_age", "age")
        ),
        "state_not_the_citys": col("state") != coalesce("usual_state", "state"),
        "zip_code_malformed": ~col("zip_code").rlike(FULL_ZIP_CODE),
        "missing_buyer_details": sum(
            isnull(name).cast("int") for name in _CUSTOMER_COLUMNS
        ),
        "cart_lines": coalesce(array_size("cart"), lit(0)),
    }
    reference_price = F.abs(coalesce("usual_unit_price", "unit_price")).cast("double")
    price_percent = try_divide("unit_price", reference_price) * 100
    cart_features = {
        "lowest_percent_of_usual_price": F.min(price_percent),
        "highest_percent_of_usual_price": F.max(price_percent),
        "lowest_quantity": F.min("quantity"),
        "highest_quantity": F.max("quantity"),
        "lowest_discount_percent": F.min("discount_applied") * 100,
        "highest_discount_percent": F.max("discount_applied") * 100,
        "incomplete_lines": count_if(line_net().isNull() & (col("cart_lines") > 0)),
        "cart_value": F.sum(F.abs(line_gross())),
    }

    def cast_to_double(features: dict[str, Column]) -> list[Column]:
        return [value.cast("double").alias(name) for name, value in features.items()]

    sku_prices = orders.select(inline("cart")).select("sku", "financials.unit_price")
    return (
        orders.join(_mode_by_key(orders, "customer_id", "age"), "customer_id", "left")
        .join(_mode_by_key(orders, "city", "state"), "city", "left")
        .select(*_ORDER_KEYS, *cast_to_double(customer_features), "cart")
        .select(*_ORDER_KEYS, *customer_features, inline_outer("cart"))
        .join(_mode_by_key(sku_prices, "sku", "unit_price"), "sku", "left")
        .select("*", "financials.*")
        .groupBy(*_ORDER_KEYS, *customer_features)
        .agg(*cast_to_double(cart_features))
    )


def _mode_by_key(df: DataFrame, key: str, column: str) -> DataFrame:
    """Return each key's mode as ``usual_<column>``, or null if it lacks a strict majority."""
    counts = df.dropna(subset=[key, column]).groupBy(key, column).count()
    majority_value = when(F.max("count") * 2 > F.sum("count"), max_by(column, "count"))
    return save(counts.groupBy(key).agg(majority_value.alias(f"usual_{column}")))


def _surprisal_scores(orders: DataFrame, feature_cols: Sequence[str]) -> list[Column]:
    """Return the surprisal of an order's bin per feature. A feature has at most about 150 bins."""
    bins = [_log_bin(col(name)) for name in feature_cols]
    binned = orders.select(posexplode(array(*bins)).alias("aspect", "bin"))
    histograms: list[dict[int, int]] = [{} for _ in feature_cols]
    for feature_index, bin_id, count in (
        binned.dropna().groupBy("aspect", "bin").count().collect()
    ):
        histograms[feature_index][bin_id] = count

    def score_bin(bin_col: Column, histogram: dict[int, int]) -> Column:
        max_count = max(histogram.values(), default=1)
        pairs = ", ".join(
            f"{key}, {math.log(max_count / n)}D" for key, n in histogram.items()
        )
        surprisal_by_bin = expr(f"map({pairs})").cast("map<bigint,double>")
        return coalesce(try_element_at(surprisal_by_bin, bin_col), lit(0.0))

    return list(map(score_bin, bins, histograms))


def _log_bin(value: Column) -> Column:
    return signum(value).cast("long") * ceil(log2(F.abs(value) + 1))
