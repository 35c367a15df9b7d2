"""Helpers that set up scratch warehouses and landing folders for running jobs on a dataset.

Dataset tables are attached as-is and never modified.
"""

from pyspark.sql import SparkSession

from orderlake.plans.tables import ORDER_ITEMS, RAW_ORDERS
from orderlake.plans.transform import rebuild_mart
from orderlake.sources.datasets import read_table, table_path
from orderlake.sources.exports import land_lines
from orderlake.sources.scratch import scratch_folder
from orderlake.sources.warehouse import Warehouse


def bronze_warehouse(
    spark: SparkSession, data_dir: str, use_catalog: bool = False
) -> Warehouse:
    """Create a scratch warehouse with the dataset's ``bronze_orders`` as its bronze table."""
    warehouse = Warehouse.scratch(spark, use_catalog)
    warehouse[RAW_ORDERS].attach(table_path(data_dir, "bronze_orders"))
    return warehouse


def silver_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse with the dataset's ``staged_items`` as its silver table."""
    warehouse = Warehouse.scratch(spark)
    warehouse[ORDER_ITEMS].attach(table_path(data_dir, "staged_items"))
    return warehouse


def mart_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a `silver_warehouse` and build its sales mart."""
    warehouse = silver_warehouse(spark, data_dir)
    rebuild_mart(warehouse)
    return warehouse


def create_landing_folder(spark: SparkSession, data_dir: str) -> str:
    """Write the dataset's ``order_exports`` to a new landing folder and return its path."""
    landing_dir = scratch_folder(spark, "landing")
    land_lines(read_table(spark, data_dir, "order_exports"), landing_dir)
    return landing_dir
