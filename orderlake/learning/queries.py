"""Named queries that train and apply the models on a dataset's tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderlake.learning import forecast, habits, outliers, risk, segments
from orderlake.sources.datasets import read_table

# Start dates of the holdout periods for the dataset's cart lines and its order collection.
ITEMS_CUTOFF = date(2025, 10, 1)
COLLECTION_CUTOFF = date(2026, 8, 1)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value."""
    return segments.segment_customers(read_table(spark, data_dir, "staged_items"))


def refund_risk_scores(
    spark: SparkSession, data_dir: str, cutoff: date = ITEMS_CUTOFF
) -> DataFrame:
    """Predict each holdout order's refund probability to identify reported revenue at risk."""
    return risk.predict_refund_risk(read_table(spark, data_dir, "staged_items"), cutoff)


def payment_failure_scores(
    spark: SparkSession, data_dir: str, cutoff: date = COLLECTION_CUTOFF
) -> DataFrame:
    """Predict each holdout payment's failure probability, training on earlier checkouts."""
    return risk.predict_payment_failure_risk(
        read_table(spark, data_dir, "order_documents"), cutoff
    )


def impute_payment_method(
    spark: SparkSession, data_dir: str, cutoff: date = COLLECTION_CUTOFF
) -> DataFrame:
    """Impute missing payment methods, and predict those of holdout orders for evaluation."""
    return habits.predict_payment_methods(
        read_table(spark, data_dir, "order_documents"), cutoff
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = ITEMS_CUTOFF
) -> DataFrame:
    """Recommend five products that each customer has not bought yet."""
    return habits.recommend_products(
        read_table(spark, data_dir, "staged_items"), cutoff
    )


def city_revenue_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = ITEMS_CUTOFF
) -> DataFrame:
    """Forecast four weeks of daily net revenue per city with enough history, alongside actuals."""
    return forecast.forecast_revenue(
        read_table(spark, data_dir, "staged_items"), cutoff
    )


def unusual_order_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score orders for price, quantity, discount and customer anomalies; report the top feature."""
    return outliers.score_order_anomalies(
        read_table(spark, data_dir, "order_documents")
    )
