"""Order events, deduplicated across exports.

An event is appended when it is first seen. If a late-arriving older line changes it, its row is
updated, so the tables do not depend on file arrival order. State is held in a streaming
aggregation, which partially aggregates an order's duplicates in each task before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, collect_set, isnotnull, isnull, struct

from orderlake.functions.periods import days_between
from orderlake.orders.cities import clean_cities
from orderlake.orders.documents import is_paid, read_export_fields
from orderlake.plans.tables import NEW_ORDERS, REFUNDS
from orderlake.sources.scratch import cached
from orderlake.sources.warehouse import CommitMetadata, Table, Warehouse
from orderlake.streaming.runner import (
    batch_time,
    run_available_now,
    idempotent_writer,
    only_in_current_batch,
)


def announce_new_orders(
    warehouse: Warehouse, lines: DataFrame, city_aliases: DataFrame | None = None
) -> None:
    """Append the earliest record of each order to `NEW_ORDERS`, with the city normalized."""
    fields = {
        "customer_id": "customer.customer_id",
        "payment_status": "payment.status",
        "shipping_city": "customer.shipping_address.city",
    }
    line_struct = struct(
        col("exported_at").alias("first_seen_at"),
        "line_id",
        "seen_in",
        *(col(path).alias(name) for name, path in fields.items()),
    )
    orders = (
        _order_lines(lines, *fields.values())
        .groupBy("transaction_id")
        .agg(
            F.min(line_struct).alias("first_line"),
            only_in_current_batch(col("seen_in")).alias("is_new"),
        )
        .filter(col("first_line.seen_in") == batch_time())
        .select("transaction_id", "first_line.*", "is_new")
    )
    if city_aliases is not None:
        orders = clean_cities(orders, city_aliases)
    _publish_events(
        orders.drop("line_id", "seen_in", "is_mapped"), warehouse[NEW_ORDERS]
    )


def match_refunds(warehouse: Warehouse, lines: DataFrame) -> None:
    """Append to `REFUNDS` each order that is completed in one load and refunded in a later one."""
    status_record = struct(
        col("payment.status").alias("status"), "exported_at", "seen_in"
    )
    paid_lines = _order_lines(lines, "payment.status").filter(
        is_paid(col("payment.status"))
    )
    # Each order has at most two status records per load in a batch, regardless of its line count.
    orders = paid_lines.groupBy("transaction_id").agg(
        collect_set(status_record).alias("sightings")
    )
    previous_records = F.filter(
        "sightings", lambda record: record["seen_in"] != batch_time()
    )
    days_to_refund = days_between(
        col("now.completed_seen_at"), col("now.refunded_seen_at")
    )
    is_new = isnull("before.refunded_seen_at")
    refunds = (
        orders.withColumns(
            {
                "now": _refund_timestamps(col("sightings")),
                "before": _refund_timestamps(previous_records),
            }
        )
        .filter(isnotnull("now.refunded_seen_at") & (col("now") != col("before")))
        .select(
            "transaction_id",
            "now.*",
            days_to_refund.alias("days_to_refund"),
            is_new.alias("is_new"),
        )
    )
    _publish_events(refunds, warehouse[REFUNDS])


def _order_lines(lines: DataFrame, *fields: str) -> DataFrame:
    lines = read_export_fields(lines, "transaction_id", *fields)
    return lines.dropna(subset="transaction_id").withColumn("seen_in", batch_time())


def _refund_timestamps(status_records: Column) -> Column:
    def get_export_times(status: str) -> Column:
        return F.filter(status_records, lambda record: record["status"] == status)[
            "exported_at"
        ]

    completed_at = array_min(get_export_times("COMPLETED"))
    refunded_at = array_min(
        F.filter(get_export_times("REFUNDED"), lambda ts: ts > completed_at)
    )
    return struct(
        completed_at.alias("completed_seen_at"), refunded_at.alias("refunded_seen_at")
    )


def _publish_events(events: DataFrame, table: Table) -> None:
    def write_batch(batch_df: DataFrame, notes: CommitMetadata) -> None:
        with cached(batch_df):
            output_df = batch_df.drop("is_new")
            updates_df = batch_df.filter("NOT is_new")
            if table.exists and updates_df.count():
                table.merge(
                    output_df, ["transaction_id"], replacing=updates_df, notes=notes
                )
            else:
                table.append(output_df, notes)

    run_available_now(events, table, idempotent_writer(table, write_batch))
