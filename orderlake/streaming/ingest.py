"""Streaming ingestion of exports into the warehouse layers.

Any order may be updated at any time, so these streams are stateless. They merge each micro-batch
into the tables, which is idempotent and independent of batch order.
"""

from pyspark.sql import DataFrame

from orderlake.plans.incremental import refresh_mart, refresh_silver
from orderlake.plans.load import load_lines
from orderlake.plans.tables import RAW_ORDERS, SALES_MART
from orderlake.sources.warehouse import Warehouse
from orderlake.streaming.runner import run_available_now


def ingest_available(warehouse: Warehouse, lines: DataFrame) -> None:
    """Upsert the export lines that arrived since the last run into bronze."""
    run_available_now(
        lines,
        warehouse[RAW_ORDERS],
        lambda batch_df, _: load_lines(warehouse, batch_df),
    )


def keep_mart_current(warehouse: Warehouse, lines: DataFrame) -> None:
    """Load each micro-batch into bronze, then incrementally refresh silver and the mart."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        load_lines(warehouse, batch_df)
        refresh_silver(warehouse)
        refresh_mart(warehouse)

    run_available_now(lines, warehouse[SALES_MART], process_batch)
