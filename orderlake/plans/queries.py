"""Entry points that run each warehouse job on a dataset in an isolated warehouse."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from orderlake.orders.documents import read_collection, read_fields
from orderlake.orders.sales import sales_performance
from orderlake.plans.dataset_runs import (
    bronze_warehouse,
    create_landing_folder,
    mart_warehouse,
)
from orderlake.plans.quarantine import read_quarantine, quarantine_invalid_lines
from orderlake.plans.status_history import update_status_history
from orderlake.plans.tables import ORDER_ITEMS, RAW_ORDERS, SALES_MART, STATUS_HISTORY
from orderlake.sources.database import Database
from orderlake.sources.datasets import read_table, table_path
from orderlake.sources.scratch import scratch_folder
from orderlake.sources.warehouse import Warehouse

# When the dataset's snapshot of the order collection was taken.
SNAPSHOT_TIME = datetime(2026, 8, 15)


def _read_order_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_collection(spark, table_path(data_dir, "order_documents"))


def _read_mart_or_empty(warehouse: Warehouse) -> DataFrame:
    mart = warehouse[SALES_MART]
    return (
        mart.read()
        if mart.exists
        else sales_performance(warehouse[ORDER_ITEMS].read().limit(0))
    )


def sales_performance_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, customers, items sold, revenue and average ticket by day, city and state."""
    return mart_warehouse(spark, data_dir)[SALES_MART].read()


def quarantine_bad_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid export lines and return one row per line and rejection reason."""
    output_dir = f"{scratch_folder(spark, 'screened')}/lines"
    quarantine_invalid_lines(read_table(spark, data_dir, "order_exports"), output_dir)
    quarantined = read_quarantine(spark, output_dir)
    return quarantined.select(
        "line_id", explode("reasons").alias("reason"), "exported_at"
    )


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each document's payment status history from bronze and all later exports."""
    warehouse = bronze_warehouse(spark, data_dir)
    update_status_history(warehouse, read_table(spark, data_dir, "order_exports"))
    return warehouse[STATUS_HISTORY].read().drop("sightings")
