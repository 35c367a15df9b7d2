"""Check that every exact (non-approximate) query returns the same rows as its reference SQL."""

import re

import pytest

from orderlake.audits import queries as audits
from orderlake.audits import sql as audits_sql
from orderlake.mining import queries as mining
from orderlake.mining import sql as mining_sql
from orderlake.orders import queries as orders
from orderlake.orders import sql as orders_sql
from orderlake.plans import queries as plans
from orderlake.plans import sql as plans_sql
from orderlake.reports import queries as reports
from orderlake.reports import sql as reports_sql
from tests.compare import assert_matches_sql, physical_plan

REFERENCE_SQL = {
    orders.decode_order_documents: orders_sql.DECODED_ORDERS,
    orders.canonicalize_cities: orders_sql.CANONICAL_CITIES,
    orders.nest_documents: orders_sql.NESTED_ORDERS,
    orders.inject_anomalies: orders_sql.CORRUPTED_ORDERS,
    plans.sales_performance_mart: plans_sql.SALES_MART,
    plans.quarantine_bad_documents: plans_sql.QUARANTINE_REASONS,
    plans.order_status_history: plans_sql.STATUS_PERIODS,
    reports.executive_kpis: reports_sql.EXECUTIVE_KPIS,
    reports.weekly_revenue: reports_sql.WEEKLY_REVENUE,
    reports.revenue_by_city: reports_sql.CITY_RANKING,
    reports.filtered_dashboard: reports_sql.FILTERED_PANELS,
    reports.mart_display_order: reports_sql.NUMBERED_MART,
    reports.weekly_sales_mart: reports_sql.WEEKLY_MART,
    reports.sales_rollup: reports_sql.SALES_ROLLUP,
    reports.customer_profile_performance: reports_sql.SALES_BY_PROFILE,
    reports.daily_revenue_trend: reports_sql.DAILY_TREND,
    reports.seasonal_peak_weeks: reports_sql.PEAK_WEEKS,
    reports.refund_adjusted_revenue: reports_sql.REFUND_SHARES,
    reports.ticket_percentiles: reports_sql.TICKET_PERCENTILES,
    reports.order_facts: reports_sql.ORDER_FACTS,
    reports.customer_dimension: reports_sql.CUSTOMER_DIMENSION,
    reports.rolling_unique_customers: reports_sql.ACTIVE_CUSTOMERS,
    reports.cohort_retention: reports_sql.COHORT_RETENTION,
    reports.customer_rfm_scores: reports_sql.RFM_SCORES,
    reports.top_products_by_city: reports_sql.TOP_PRODUCTS,
    reports.product_performance_mart: reports_sql.PRODUCT_PERFORMANCE,
    reports.discount_response: reports_sql.DISCOUNT_RESPONSE,
    reports.payment_conversion: reports_sql.PAYMENT_CONVERSION,
    reports.failed_payment_recovery: reports_sql.PAYMENT_RECOVERIES,
    reports.checkout_sessions: reports_sql.CHECKOUT_SESSIONS,
    audits.check_unique: audits_sql.DUPLICATE_KEYS,
    audits.check_order_consistency: audits_sql.INCONSISTENT_ORDERS,
    audits.staged_column_profile: audits_sql.COLUMN_PROFILES,
    audits.catalog_price_audit: audits_sql.CATALOG_MISMATCHES,
    audits.load_counts: audits_sql.LOAD_COUNTS,
    audits.document_schema_drift: audits_sql.SCHEMA_DRIFT,
    audits.rank_document_versions: audits_sql.DOCUMENT_VERSIONS,
    audits.layer_reconciliation: audits_sql.STAGING_OUTCOMES,
    audits.run_blocking_documents: audits_sql.BLOCKING_DOCUMENTS,
    audits.mart_reconciliation: audits_sql.MART_RECONCILIATION,
    audits.deleted_order_revenue: audits_sql.DELETED_ORDER_SALES,
    audits.late_arrival_profile: audits_sql.ARRIVAL_LAGS,
    audits.source_bronze_reconciliation: audits_sql.BRONZE_DIFF,
    audits.duplicate_transaction_audit: audits_sql.DUPLICATE_TRANSACTIONS,
    audits.order_collision_losses: audits_sql.ORDERS_LOST_TO_COLLISIONS,
    audits.sign_repair_impact: audits_sql.SIGN_CORRECTIONS,
    audits.city_cleaning_coverage: audits_sql.ALIAS_COVERAGE,
    audits.unmapped_city_suggestions: audits_sql.CITY_SUGGESTIONS,
    audits.city_spelling_clusters: audits_sql.SPELLING_CLUSTERS,
    audits.postal_geography_check: audits_sql.ZIP_STATE_VALIDATION,
    mining.products_bought_together: mining_sql.PRODUCT_AFFINITIES,
    mining.frequent_baskets: mining_sql.PRODUCT_BUNDLES,
    mining.linked_customer_accounts: mining_sql.LINKED_ACCOUNTS,
}


def parametrize_queries(queries):
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


@parametrize_queries(REFERENCE_SQL)
def test_matches_sql_without_slow_operators_on_sample_data(
    spark, dataset, written, query
):
    data_dir = dataset("sf0.01")
    result_df = query(spark, data_dir)
    assert_matches_sql(result_df, REFERENCE_SQL[query], data_dir)
    for plan in (*written, physical_plan(result_df)):
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython|MapInArrow", plan
        )


@parametrize_queries(REFERENCE_SQL)
def test_matches_sql_on_edge_cases(spark, odd_shop, query):
    assert_matches_sql(query(spark, odd_shop), REFERENCE_SQL[query], odd_shop)
