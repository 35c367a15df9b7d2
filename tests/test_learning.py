"""Test model quality against simple baselines on held-out orders, and check for data leakage."""

from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, desc, expr, when

from orderlake.learning import forecast, habits, outliers, queries, risk, segments
from orderlake.learning.queries import COLLECTION_CUTOFF, ITEMS_CUTOFF
from orderlake.orders.documents import decode_orders
from orderlake.sources.datasets import read_table
from tests.compare import assert_same_rows, collect_sorted
from tests.shop import make_bronze_df, make_order_json, item, items, line


@pytest.fixture(scope="module")
def shop(dataset) -> str:
    return dataset("sf0.1")


@pytest.fixture
def odd_items(spark, odd_shop) -> DataFrame:
    return read_table(spark, odd_shop, "staged_items")


@pytest.fixture
def odd_orders(spark, odd_shop) -> DataFrame:
    return read_table(spark, odd_shop, "order_documents")


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def replace_values_from_cutoff(
    df: DataFrame, cutoff: date, column: str, sql_expr: str
) -> DataFrame:
    """Set ``column`` to ``sql_expr`` for rows processed on or after the cutoff date."""
    is_holdout = col("processed_at").cast("date") >= cutoff
    return df.withColumn(
        column, when(is_holdout, expr(sql_expr)).otherwise(col(column))
    )


@pytest.mark.parametrize(
    "query", [queries.refund_risk_scores, queries.payment_failure_scores]
)
def test_risk_scores_meet_auc_threshold_and_match_base_rate(spark, shop, query):
    scored = to_pandas(query(spark, shop).toDF("order", "happened", "probability"))
    positives = scored.happened.sum()
    negatives = (~scored.happened).sum()
    mean_rank = scored.probability.rank()[scored.happened].mean()
    assert (mean_rank - (positives + 1) / 2) / negatives >= 0.63
    assert scored.probability.mean() == pytest.approx(scored.happened.mean(), abs=0.04)
    assert scored.probability.between(0, 1).all() and scored.order.is_unique


def test_refund_risk_is_learned_per_payment_method(spark):
    def make_order(index: int, day: int) -> dict:
        status = "REFUNDED" if index % 2 else "COMPLETED"
        fields = {"processed_at": datetime(2026, 7, day), "payment_status": status}
        return item(f"{day} {index}", payment_method=f"method {index % 30}", **fields)

    orders_df = items(
        *(make_order(n, 1) for n in range(600)), *(make_order(n, 2) for n in range(30))
    )
    scored = to_pandas(risk.predict_refund_risk(orders_df, date(2026, 7, 2)))
    assert (
        len(scored) == 30
        and ((scored.refund_probability > 0.5) == scored.refunded).all()
    )


def test_refund_risk_has_no_label_leakage(odd_items):
    # Split orders by day: an order that starts before the cutoff has all its lines used in training.
    daily_order_id = concat(
        "transaction_id", col("processed_at").cast("date").cast("string")
    )
    items_df = odd_items.withColumn("transaction_id", daily_order_id)
    original_df, perturbed_df = (
        risk.predict_refund_risk(df, ITEMS_CUTOFF).drop("refunded")
        for df in (
            items_df,
            replace_values_from_cutoff(
                items_df, ITEMS_CUTOFF, "payment_status", "'REFUNDED'"
            ),
        )
    )
    assert (
        to_pandas(original_df).refund_probability.between(0, 1).all()
        and not original_df.isEmpty()
    )
    assert_same_rows(original_df, perturbed_df)


def test_payment_failure_risk_has_no_label_leakage(odd_orders):
    status_map_expr = (
        "map('FAILED', 'COMPLETED', 'COMPLETED', 'FAILED', 'REFUNDED', 'FAILED')"
    )
    payment_expr = f"struct(payment.method, try_element_at({status_map_expr}, payment.status) AS status)"
    original_df, perturbed_df = (
        risk.predict_payment_failure_risk(df, COLLECTION_CUTOFF).drop("failed")
        for df in (
            odd_orders,
            replace_values_from_cutoff(
                odd_orders, COLLECTION_CUTOFF, "payment", payment_expr
            ),
        )
    )
    assert (
        to_pandas(original_df).failure_probability.between(0, 1).all()
        and not original_df.isEmpty()
    )
    assert_same_rows(original_df, perturbed_df)


def test_refund_risk_is_zero_when_training_data_has_no_refunds(spark):
    items_df = items(item("earlier", processed_at=datetime(2025, 1, 1)), item("later"))
    assert collect_sorted(risk.predict_refund_risk(items_df, ITEMS_CUTOFF)) == [
        ("later", False, 0.0)
    ]


def test_payment_method_imputation_beats_majority_class_baseline(spark, shop):
    predictions = to_pandas(queries.impute_payment_method(spark, shop))
    holdout = predictions.dropna(subset="actual_method")
    baseline_accuracy = holdout.actual_method.value_counts(normalize=True).max()
    assert (
        holdout.actual_method == holdout.predicted_method
    ).mean() >= baseline_accuracy + 0.1
    assert predictions.predicted_method.notna().all()


def test_payment_method_prediction_has_no_label_leakage(odd_orders):
    payment_expr = "struct('Barter' AS method, payment.status)"
    original_df, perturbed_df = (
        habits.predict_payment_methods(df, COLLECTION_CUTOFF).drop("actual_method")
        for df in (
            odd_orders,
            replace_values_from_cutoff(
                odd_orders, COLLECTION_CUTOFF, "payment", payment_expr
            ),
        )
    )
    assert_same_rows(original_df, perturbed_df)


def split_purchases_at_cutoff(data_dir: str) -> tuple[pd.DataFrame, set[tuple]]:
    """Return distinct (customer_id, sku) pairs for training (before the cutoff) and holdout."""
    line_items = pd.read_parquet(f"{data_dir}/staged_items.parquet")
    line_items = line_items.dropna(subset=["customer_id", "sku", "processed_at"])
    is_train = line_items.processed_at.dt.date < ITEMS_CUTOFF
    purchases = line_items[["customer_id", "sku"]]
    return purchases[is_train].drop_duplicates(), set(
        purchases[~is_train].itertuples(index=False)
    )


def test_recommendations_beat_popularity_baseline(spark, shop):
    train, holdout = split_purchases_at_cutoff(shop)
    best_sellers = (
        train.sku.value_counts()
        .sort_index()
        .sort_values(ascending=False, kind="stable")
    )
    baseline = {
        (customer, sku)
        for customer, skus in train.groupby("customer_id").sku.agg(set).items()
        for sku in [
            sku for sku in best_sellers.index[: len(skus) + 5] if sku not in skus
        ][:5]
    }
    recommended = set(
        collect_sorted(
            queries.product_recommendations(spark, shop), "customer_id", "sku"
        )
    )
    assert len(recommended) == len(baseline)
    assert len(recommended & holdout) > len(baseline & holdout)


def test_recommends_up_to_five_unpurchased_products_per_customer(odd_shop, odd_items):
    train, _ = split_purchases_at_cutoff(odd_shop)
    perturbed_df = replace_values_from_cutoff(
        odd_items, ITEMS_CUTOFF, "sku", "'NOVELTY'"
    )
    result = to_pandas(habits.recommend_products(perturbed_df, ITEMS_CUTOFF))
    assert set(result.customer_id) <= set(train.customer_id)
    for customer, skus in train.groupby("customer_id").sku.agg(set).items():
        candidates = set(train.sku) - skus
        recommended = result[result.customer_id == customer]
        assert sorted(recommended.recommendation_rank) == list(
            range(1, min(5, len(candidates)) + 1)
        )
        assert recommended.sku.is_unique and set(recommended.sku) <= candidates


def test_forecast_has_low_bias_and_is_competitive_with_city_mean_baseline(spark, shop):
    result = to_pandas(queries.city_revenue_forecast(spark, shop)).astype(
        {"actual_revenue": float}
    )
    line_items = pd.read_parquet(f"{shop}/staged_items.parquet").dropna(
        subset="shipping_city"
    )
    line_items = line_items[line_items.processed_at < pd.Timestamp(ITEMS_CUTOFF)]
    line_items = line_items.astype({"unit_price": float, "discount_applied": float})
    net_revenue = (
        line_items.unit_price * line_items.quantity * (1 - line_items.discount_applied)
    )
    sale_dates = line_items.processed_at.dt.date
    city_means = (
        net_revenue.groupby(line_items.shipping_city).sum()
        / (ITEMS_CUTOFF - sale_dates.min()).days
    )

    def squared_error(predicted: pd.Series) -> float:
        return ((predicted - result.actual_revenue) ** 2).sum()

    assert (
        len(result)
        == 28 * (sale_dates.groupby(line_items.shipping_city).nunique() >= 10).sum()
    )
    assert result.forecast_revenue.sum() == pytest.approx(
        result.actual_revenue.sum(), rel=0.25
    )
    baseline_error = squared_error(result.shipping_city.map(city_means))
    assert squared_error(result.forecast_revenue) <= 1.15 * baseline_error


def test_forecast_has_no_leakage_from_holdout_period(odd_items):
    original_df, perturbed_df = (
        forecast.forecast_revenue(df, ITEMS_CUTOFF).drop("actual_revenue")
        for df in (
            odd_items,
            replace_values_from_cutoff(odd_items, ITEMS_CUTOFF, "quantity", "77"),
        )
    )
    assert (
        to_pandas(original_df).forecast_revenue >= 0
    ).all() and not original_df.isEmpty()
    assert_same_rows(original_df, perturbed_df)


def test_segments_are_compact(spark, shop):
    customers = to_pandas(queries.customer_segments(spark, shop))
    features = customers[["recency_days", "total_orders", "net_revenue"]].astype(float)
    log_features = np.log1p(features.clip(lower=0))
    scaled = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled.groupby(customers.segment).mean()
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == customers.segment).mean() >= 0.95
    assert (
        distances[customers.index, customers.segment].sum()
        <= (scaled**2).sum().sum() / 2
    )


def test_fewer_customers_than_segments(spark):
    items_df = items(item("A", customer_id="a"), item("B", "500", customer_id="b"))
    assert (
        len(set(collect_sorted(segments.segment_customers(items_df), "segment"))) == 2
    )
    assert collect_sorted(segments.segment_customers(items_df.limit(1)), "segment") == [
        (0,)
    ]


def test_injected_anomalies_get_the_highest_scores(spark):
    anomalies = {
        "highest_percent_of_usual_price": [line(), line(price=1000, quantity=0)],
        "highest_quantity": [line(), line(price=0, quantity=900, sku="GIFT")],
        "highest_discount_percent": [line(), line(discount=0.95)],
    }
    normal_orders = [
        make_order_json(n, f"T{n}", line(), line(quantity=n % 3)) for n in range(200)
    ]
    anomalous_orders = [
        make_order_json(n, name, *anomalies[name])
        for n, name in enumerate(anomalies, 200)
    ]
    scores_df = outliers.score_order_anomalies(
        decode_orders(make_bronze_df(*normal_orders, *anomalous_orders))
    )
    ranked = scores_df.orderBy(desc("unusual_score")).collect()
    assert len(ranked) == 203
    assert {row.transaction_id: row.main_aspect for row in ranked[:3]} == dict(
        zip(anomalies, anomalies)
    )


def test_empty_cart_is_scored_once_not_per_missing_feature(spark):
    orders_df = make_bronze_df(
        *(make_order_json(n, f"T{n}") for n in range(50)),
        make_order_json(50, "empty", cart=[]),
    )
    anomalies_df = outliers.score_order_anomalies(decode_orders(orders_df)).where(
        "unusual_score > 0"
    )
    assert collect_sorted(anomalies_df.drop("_id")) == [
        ("empty", round(np.log(50), 6), "cart_lines", 0)
    ]


def test_every_edge_case_order_gets_an_anomaly_score(spark, odd_shop, odd_orders):
    scores = to_pandas(queries.unusual_order_scores(spark, odd_shop))
    assert (
        len(scores)
        == odd_orders.select(coalesce("transaction_id", "_id")).distinct().count()
    )
    assert np.isfinite(scores.unusual_score).all() and (scores.unusual_score >= 0).all()
