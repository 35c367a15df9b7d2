"""Entry points that run the audits on a dataset's tables."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.audits import collection, lines, loads, places, revenue
from orderlake.operators.profiles import profile_columns
from orderlake.operators.versions import upsert_by_key
from orderlake.orders.documents import (
    PAID_STATUSES,
    dedupe_export_lines,
    read_export_fields,
)
from orderlake.plans.dataset_runs import mart_warehouse
from orderlake.plans.tables import ORDER_ITEMS, SALES_MART
from orderlake.sources.datasets import read_table, read_tables
from orderlake.sources.scratch import save


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate order item ids and report whether their rows conflict."""
    return lines.find_duplicate_keys(
        read_table(spark, data_dir, "staged_items"), "order_item_id"
    )


def check_order_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose lines have conflicting timestamp, customer, location or payment values."""
    return lines.find_inconsistent_orders(read_table(spark, data_dir, "staged_items"))


def staged_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null counts, distinct counts and skew for every column of the staged lines."""
    return profile_columns(read_table(spark, data_dir, "staged_items"))


def catalog_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag unknown and unsold products, and count price and name mismatches against the catalog."""
    tables = read_tables(spark, data_dir, "staged_items", "product_catalog")
    return lines.count_catalog_mismatches(*tables)


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected, superseded and upserted (inserted, changed or unchanged) lines per load."""
    return loads.count_load_outcomes(
        *read_tables(spark, data_dir, "order_exports", "bronze_orders")
    )


def document_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every JSON path and type in the exports, and when it first and last appeared."""
    return loads.detect_schema_drift(read_table(spark, data_dir, "order_exports"))


def rank_document_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each order's bronze versions by recency. Rank 1 is the version that silver uses."""
    return loads.document_versions(read_table(spark, data_dir, "bronze_orders"))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents per load day by outcome: superseded, unpaid, without lines or staged."""
    return loads.summarize_staging_outcomes(
        read_table(spark, data_dir, "bronze_orders")
    )


def run_blocking_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that would block the daily job from publishing once the exports are loaded."""
    bronze, exports = read_tables(spark, data_dir, "bronze_orders", "order_exports")
    incoming = save(
        dedupe_export_lines(read_export_fields(exports, "_id")).select(bronze.columns)
    )
    return loads.find_blocking_documents(upsert_by_key(bronze, incoming, ["_id"]))


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly and overall mart totals with the order lines to detect double counting."""
    warehouse = mart_warehouse(spark, data_dir)
    return revenue.reconcile_mart_totals(
        warehouse[SALES_MART].read(), warehouse[ORDER_ITEMS].read()
    )


def deleted_order_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily sales still reported for orders that no longer exist in the source."""
    tables = read_tables(spark, data_dir, "bronze_orders", "order_documents")
    return revenue.summarize_deleted_order_sales(*tables)


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bronze ingestion lag and the number of past mart days that each load restates."""
    return loads.compute_arrival_lags(read_table(spark, data_dir, "bronze_orders"))


def source_bronze_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that are not yet loaded, stale in bronze, or deleted from the source."""
    tables = read_tables(spark, data_dir, "order_documents", "bronze_orders")
    return collection.diff_against_bronze(*tables)


def duplicate_transaction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify duplicate transaction ids as exact copies, revisions, or collisions that lose orders."""
    return collection.find_duplicate_transactions(
        read_table(spark, data_dir, "order_documents")
    )


def order_collision_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find paid orders that deduplication drops as versions of another customer's order."""
    return collection.find_orders_lost_to_collisions(
        read_table(spark, data_dir, "order_documents")
    )


def sign_repair_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report negative prices and quantities per product and the revenue impact of correcting them."""
    return collection.summarize_sign_corrections(
        read_table(spark, data_dir, "order_documents")
    )


def city_cleaning_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much monthly revenue the city alias table would remap or leave unmapped."""
    return places.compute_alias_coverage(
        *read_tables(spark, data_dir, "staged_items", "city_aliases")
    )


def unmapped_city_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest known city for spellings missing from the alias table."""
    return places.suggest_city_aliases(
        *read_tables(spark, data_dir, "staged_items", "city_aliases")
    )


def city_spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster similar city spellings without using an alias table."""
    return places.cluster_city_spellings(read_table(spark, data_dir, "staged_items"))


def postal_geography_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each order's city and state by zip code and check that the entered state matches."""
    return places.validate_states_by_zip(
        *read_tables(spark, data_dir, "order_documents", "postal_ranges")
    )
