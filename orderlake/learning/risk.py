"""Risk models for order refunds and payment failures.

To prevent data leakage, both models use only features available at checkout, so a score never
depends on the scored order's outcome or on later orders.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    exp,
    floor,
    greatest,
    hour,
    isnull,
    least,
    lit,
    log,
    log2,
    when,
)

from orderlake.functions.periods import timestamp_ntz_literal
from orderlake.operators.joins import null_safe_join
from orderlake.orders.documents import cart_value, latest_orders, is_paid
from orderlake.orders.sales import line_gross
from orderlake.sources.scratch import save

# Smoothing pseudo-count that shrinks the rates of rare payment methods toward the overall rate.
_PRIOR_ORDER_COUNT = 20


def predict_refund_risk(items: DataFrame, cutoff: date) -> DataFrame:
    """Return the refund label and predicted probability for each order from ``cutoff`` on."""
    by_order = items.dropna(subset="transaction_id").groupBy("transaction_id")
    orders = by_order.agg(
        bool_or(col("payment_status").eqNullSafe("REFUNDED")).alias("refunded"),
        F.min("processed_at").alias("processed_at"),
        F.min("payment_method").alias("method"),
        F.min("customer_age").alias("age"),
        F.max("is_premium").alias("is_premium"),
        count("*").alias("lines"),
        F.sum(line_gross()).alias("value"),
        F.max("discount_applied").alias("top_discount"),
    )
    return _score_orders(orders, "refunded", "refund_probability", cutoff)


def predict_payment_failure_risk(documents: DataFrame, cutoff: date) -> DataFrame:
    """Return the failure label and probability for each paid or failed order from ``cutoff`` on."""
    status = col("payment.status")
    orders = latest_orders(
        documents,
        when(status == "FAILED", True).when(is_paid(status), False).alias("failed"),
        "processed_at",
        "payment.method",
        "customer.profile.age",
        "customer.profile.is_premium",
        array_size("cart").alias("lines"),
        cart_value().alias("value"),
        array_max("cart.financials.discount_applied").alias("top_discount"),
    )
    return _score_orders(
        orders.dropna(subset="failed"), "failed", "failure_probability", cutoff
    )


def _score_orders(
    orders: DataFrame, label_col: str, score_col: str, cutoff: date
) -> DataFrame:
    orders = save(orders)
    is_train = col("processed_at") < timestamp_ntz_literal(cutoff)
    method_risks = save(_payment_method_log_odds(orders.filter(is_train), label_col))
    orders = null_safe_join(orders, method_risks, ["method"], "left")
    probability = _fit_logistic(
        orders.filter(is_train), _checkout_features(), col(label_col)
    )
    return orders.filter(~is_train).select(
        "transaction_id", label_col, probability.alias(score_col)
    )


def _payment_method_log_odds(history: DataFrame, label_col: str) -> DataFrame:
    """Target-encode each method, including null, as smoothed log odds relative to the base rate."""
    base_rate = history.agg((count_if(label_col) + 1) / (count("*") + 2)).first()[0]
    positives = count_if(label_col) + _PRIOR_ORDER_COUNT * base_rate
    odds = positives / (count("*") + _PRIOR_ORDER_COUNT - positives)
    return history.groupBy("method").agg(
        log(odds * (1 - base_rate) / base_rate).alias("method_risk")
    )


def _checkout_features() -> list[Column]:
    """Build the features, binning and clipping numeric values so outliers do not skew the fit."""

    def bucketize(value: Column, max_bin: int) -> Column:
        return least(greatest(floor(value), lit(0)), lit(max_bin))

    features = [
        bucketize(col("age") / 5, 20),
        bucketize(col("top_discount") * 20, 20),
        bucketize(log2("lines"), 10),
        bucketize(log2("value") * 2, 40),
        *(isnull(name) for name in ("age", "top_discount", "value")),
        col("is_premium").eqNullSafe(True),
        F.round(coalesce("method_risk", lit(0)) * 20),
        *(floor(hour("processed_at") / 6).eqNullSafe(daypart) for daypart in range(4)),
    ]
    return [feature.cast("double") for feature in features]


def _fit_logistic(
    history: DataFrame, features: Sequence[Column], target: Column
) -> Column:
    """Fit a logistic regression of ``target`` on ``features``; return its probability expression.

    Orders with identical features and label are aggregated into one weighted row, so the history
    is scanned once and the cost per iteration is bounded by the number of distinct combinations.
    """
    label = target.cast("double").alias("label")
    weighted_df = save(history.groupBy(array(*features).alias("cell"), label).count())
    labels = [row.label for row in weighted_df.select("label").distinct().collect()]
    if len(labels) < 2:
        return lit(max(labels, default=0.0))
    regression = LogisticRegression(regParam=0.001, tol=1e-5, weightCol="count")
    model = regression.fit(weighted_df.withColumn("features", array_to_vector("cell")))
    terms = (
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
