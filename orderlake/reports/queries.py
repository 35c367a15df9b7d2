"""Entry points that run each report against a dataset's tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators.sketches import heavy_hitters
from orderlake.orders.sales import sales_performance
from orderlake.plans.dataset_runs import mart_warehouse, silver_warehouse
from orderlake.plans.marts import rebuild_gold
from orderlake.plans.tables import SALES_MART
from orderlake.reports import (
    customers,
    dashboard,
    estimates,
    payments,
    products,
    revenue,
)
from orderlake.sources.datasets import read_table


def _read_staged_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staged_items")


def _build_gold_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    warehouse = silver_warehouse(spark, data_dir)
    rebuild_gold(warehouse, [name])
    return warehouse.read_layer("gold", name)


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard KPIs: total net revenue, order count and overall average ticket."""
    return dashboard.executive_kpis(
        sales_performance(_read_staged_items(spark, data_dir))
    )


def weekly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly gross revenue, net revenue and order count for the dashboard trend."""
    return dashboard.weekly_revenue(
        sales_performance(_read_staged_items(spark, data_dir))
    )


def revenue_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by net revenue for the dashboard map, with order count and average ticket."""
    return dashboard.revenue_by_city(
        sales_performance(_read_staged_items(spark, data_dir))
    )


def filtered_dashboard(
    spark: SparkSession,
    data_dir: str,
    start: date | None = date(2025, 10, 1),
    end: date | None = date(2025, 12, 1),
    cities: Sequence[str] | None = ("São Luís", "São Paulo"),
    states: Sequence[str] | None = ("KV", "ZN"),
) -> DataFrame:
    """Build all three dashboard panels from the stored mart, filtered by date, city and state."""
    mart = mart_warehouse(spark, data_dir)[SALES_MART].read_days(start, end)
    return dashboard.dashboard_panels(
        dashboard.filter_mart(mart, start, end, cities, states)
    )


def mart_display_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full mart with row numbers, by sale date and then net revenue, both descending."""
    return dashboard.sort_performance(
        sales_performance(_read_staged_items(spark, data_dir))
    )


def weekly_sales_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold weekly sales table. Distinct customer counts are not additive across days."""
    return _build_gold_table(spark, data_dir, "weekly_sales")


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by month, state and city, with exact distinct order and customer counts."""
    return revenue.sales_rollup(_read_staged_items(spark, data_dir))


def customer_profile_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cube revenue and average ticket by premium status, age band and payment method."""
    return revenue.sales_by_profile(_read_staged_items(spark, data_dir))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily revenue by state with running total, moving average and 7-day lag."""
    return revenue.daily_trend(_read_staged_items(spark, data_dir))


def seasonal_peak_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weeks when a city's revenue was at least 1.5 times its prior eight-week average."""
    return revenue.peak_weeks(_read_staged_items(spark, data_dir))


def refund_adjusted_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the mart's reported revenue into refunded and retained amounts by month and city."""
    return revenue.refund_shares(_read_staged_items(spark, data_dir))


def ticket_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median, upper percentiles and maximum of order value by city."""
    return revenue.ticket_percentiles(_read_staged_items(spark, data_dir))


def order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold order fact table, with order totals and per-customer sequence numbers."""
    return _build_gold_table(spark, data_dir, "order_facts")


def customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold customer dimension, with the latest known attributes and lifetime totals."""
    return _build_gold_table(spark, data_dir, "customers")


def rolling_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct customer counts by city over the trailing 1, 7 and 28 days."""
    return customers.active_customers(_read_staged_items(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts by month of first purchase."""
    return customers.cohort_retention(_read_staged_items(spark, data_dir))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.rfm_scores(_read_staged_items(spark, data_dir))


def top_products_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by net revenue in each city."""
    return products.top_products(_read_staged_items(spark, data_dir))


def product_performance_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold product table, with revenue rank, discounts, refunds and cumulative share."""
    return _build_gold_table(spark, data_dir, "products")


def discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of quantity on discount for each product."""
    return products.discount_response(_read_staged_items(spark, data_dir))


def payment_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the payment conversion rate and failed cart value by week and payment method."""
    return payments.payment_conversion(read_table(spark, data_dir, "order_documents"))


def failed_payment_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each failed payment to the paid order that recovered it within 24 hours, if any."""
    return payments.payment_recoveries(read_table(spark, data_dir, "order_documents"))


def checkout_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize payment attempts so that retries are not counted as separate purchases."""
    return payments.checkout_sessions(read_table(spark, data_dir, "order_documents"))


def approx_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and overall distinct customer counts from stored daily sketches."""
    return estimates.unique_customers(
        _build_gold_table(spark, data_dir, "daily_customer_sketches")
    )


def approx_returning_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the customer overlap between each pair of months from stored monthly sketches."""
    return estimates.returning_customers(
        _build_gold_table(spark, data_dir, "monthly_customer_sketches")
    )


def approx_ticket_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly quartiles and upper percentiles of order value without sorting orders."""
    return estimates.ticket_percentiles(_read_staged_items(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which customers, products and cities account for at least 1% of line items."""
    columns = ["customer_id", "sku", "shipping_city"]
    return heavy_hitters(
        _read_staged_items(spark, data_dir), columns, share=0.01, error=0.0005
    )


def sampled_revenue_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly revenue from a stored, deterministic 10% order-level sample."""
    sample = _build_gold_table(spark, data_dir, "sampled_items")
    return estimates.estimate_revenue_from_sample(
        sample, _read_staged_items(spark, data_dir)
    )
