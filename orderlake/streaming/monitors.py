"""Streaming metrics for monitoring data quality and payment provider failures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    isnull,
    try_divide,
    when,
)

from orderlake.functions.casts import decode_date
from orderlake.functions.conditions import any_of
from orderlake.functions.periods import minutes_interval, time_bucket_start
from orderlake.operators.joins import null_safe_join
from orderlake.operators.nesting import with_column_evaluated_once
from orderlake.orders.documents import read_export_fields
from orderlake.orders.faults import any_line, gate_faults
from orderlake.plans.tables import LOAD_QUALITY, PAYMENT_WINDOWS
from orderlake.sources.scratch import saved
from orderlake.sources.warehouse import CommitMetadata, Warehouse
from orderlake.streaming.runner import (
    batch_time,
    run_available_now,
    idempotent_writer,
    only_in_current_batch,
)

_WINDOW_KEYS = ["window_start", "payment_method"]


def monitor_quality(warehouse: Warehouse, lines: DataFrame) -> None:
    """Maintain per-load counts of known data quality issues in `LOAD_QUALITY`."""
    numeric_fields = "cart.financials.unit_price", "cart.financials.quantity"
    lines = read_export_fields(
        lines, "transaction_id", "customer.customer_id", "payment", *numeric_fields
    )
    negative_price = any_line("unit_price", lambda text: _parse_number(text) < 0)
    nonpositive_quantity = any_line("quantity", lambda text: _parse_number(text) <= 0)
    violation_count = count_if(any_of(gate_faults().values()))
    counts_df = lines.groupBy("exported_at").agg(
        count("*").alias("lines_read"),
        count_if(~col("readable")).alias("unreadable"),
        count_if(col("readable") & isnull("payment.method")).alias("missing_method"),
        count_if(negative_price).alias("negative_price"),
        count_if(nonpositive_quantity).alias("nonpositive_quantity"),
        violation_count.alias("gate_risks"),
        (violation_count > 0).alias("needs_attention"),
    )
    table = warehouse[LOAD_QUALITY]
    run_available_now(
        counts_df, table, lambda batch_df, _: table.merge(batch_df, ["exported_at"])
    )


def _parse_number(text: Column) -> Column:
    """Parse a double, rejecting literals such as ``-Infinity`` that a plain cast would accept."""
    return when(text.rlike(r"[0-9.]\s*$"), text.try_cast("double"))


def track_payment_failures(
    warehouse: Warehouse, lines: DataFrame, slide_minutes: int = 30, slides: int = 2
) -> None:
    """Maintain sliding-window attempt and failure counts per payment method in `PAYMENT_WINDOWS`.

    Windows use the order's event time, start every ``slide_minutes`` and span ``slides`` slide
    intervals. State is kept per order and window, so a micro-batch adds only the attempts and
    failures that have not been counted yet.
    """
    lines = read_export_fields(lines, "transaction_id", "processed_at", "payment")
    timestamped_df = with_column_evaluated_once(
        lines, "at", decode_date(col("processed_at.$date"))
    )
    bucket_start = time_bucket_start(col("at"), slide_minutes)
    window_starts = array(
        *(bucket_start - minutes_interval(slide_minutes * i) for i in range(slides))
    )
    attempts_df = timestamped_df.dropna(subset=["transaction_id", "at"]).select(
        explode(window_starts).alias("window_start"),
        col("payment.method").alias("payment_method"),
        "transaction_id",
        batch_time().alias("seen_in"),
        when(col("payment.status") == "FAILED", batch_time()).alias("failed_in"),
    )
    increments_df = attempts_df.groupBy(*_WINDOW_KEYS, "transaction_id").agg(
        only_in_current_batch(col("seen_in")).cast("long").alias("attempts"),
        only_in_current_batch(col("failed_in")).cast("long").alias("failed"),
    )
    table = warehouse[PAYMENT_WINDOWS]

    def upsert_window_totals(batch_df: DataFrame, notes: CommitMetadata) -> None:
        with saved(
            _window_totals(batch_df.filter("attempts + failed > 0"))
        ) as updates_df:
            if table.exists:
                keys_df = updates_df.select(_WINDOW_KEYS)
                existing_df = null_safe_join(
                    table.read(near=keys_df), keys_df, _WINDOW_KEYS, "semi"
                )
                updates_df = _window_totals(updates_df.unionByName(existing_df))
            table.merge(updates_df, _WINDOW_KEYS, notes=notes)

    run_available_now(
        increments_df, table, idempotent_writer(table, upsert_window_totals)
    )


def _window_totals(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy(_WINDOW_KEYS).agg(
        F.sum("attempts").alias("attempts"),
        F.sum("failed").alias("failed"),
        try_divide(F.sum("failed"), F.sum("attempts")).alias("failure_rate"),
    )
