"""Warehouse table definitions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from orderlake.functions.extended_json import json_path
from orderlake.sources.warehouse import TableSpec, by_day, by_month, by_prefix

# A document id starts with its insertion timestamp, so a four-digit hex prefix spans 18 hours.
# Loads contain mostly recent documents, so older partitions are rarely rewritten.
_BY_DOCUMENT_ID = by_prefix("_id", length=4, partitions=4096)


def as_bronze(rows: DataFrame) -> DataFrame:
    """Conform rows to the bronze schema, adding ``transaction_id`` and ``line_id`` if missing.

    ``transaction_id`` lets downstream jobs find all versions of an order without parsing the JSON.
    ``line_id`` identifies the document's source export line, if any.
    """
    if "transaction_id" not in rows.columns:
        rows = rows.withColumn(
            "transaction_id", json_path(col("document"), "transaction_id")
        )
    if "line_id" not in rows.columns:
        rows = rows.withColumn("line_id", lit(None).cast("long"))
    return rows.select("_id", "document", "ingested_at", "transaction_id", "line_id")


RAW_ORDERS = TableSpec(
    "orders", "bronze", _BY_DOCUMENT_ID, as_bronze, untracked=("document",)
)
REJECTED_LINES = TableSpec("rejected_lines", "bronze", by_month("exported_at"))

ORDER_ITEMS = TableSpec("order_items", partitioning=by_day("processed_at"))
MALFORMED_ORDERS = TableSpec("untyped_orders", partitioning=by_month("ingested_at"))
STATUS_HISTORY = TableSpec("status_history", partitioning=_BY_DOCUMENT_ID)

SALES_MART = TableSpec("sales_performance", "gold", by_month("sale_date"))

NEW_ORDERS = TableSpec("new_orders", "events", by_month("first_seen_at"))
REFUNDS = TableSpec("refunds", "events", by_month("refunded_seen_at"))

RUN_LOG = TableSpec("run_log", "ops")
LOAD_QUALITY = TableSpec("load_quality", "ops")
PAYMENT_WINDOWS = TableSpec("payment_windows", "ops", by_month("window_start"))
