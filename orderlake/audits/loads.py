"""Audits of ingested data and its load and staging outcomes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    when,
)

from orderlake.functions.casts import decode_date
from orderlake.functions.conditions import names_where
from orderlake.functions.extended_json import is_json_object
from orderlake.functions.hashing import fingerprint
from orderlake.functions.money import sum_or_zero
from orderlake.functions.periods import period_start
from orderlake.operators.profiles import count_json_paths
from orderlake.operators.versions import dedupe_latest, rank_versions
from orderlake.orders.documents import (
    ORDER_FIELDS,
    is_paid,
    read_export_fields,
    read_fields,
)
from orderlake.orders.faults import gate_faults, staging_faults
from orderlake.orders.staging import DOCUMENT_RECENCY
from orderlake.sources.scratch import save


def _load_day() -> Column:
    return period_start(col("ingested_at"), "day").alias("load_day")


def count_load_outcomes(export_lines: DataFrame, bronze: DataFrame) -> DataFrame:
    """Count each load's lines by outcome, as if the loads were upserted into ``bronze`` in order."""
    content_hash = fingerprint(col("document")).alias("text")
    incoming = (
        read_export_fields(export_lines, "_id")
        .groupBy("_id", "exported_at")
        .agg(count("*").alias("lines"), max_by(content_hash, "line_id").alias("text"))
    )
    # Bronze rows have a null exported_at, so they sort first. Each id has at most one row per load.
    history = incoming.unionByName(
        bronze.select("_id", content_hash), allowMissingColumns=True
    )
    previous_hash = lag("text").over(Window.partitionBy("_id").orderBy("exported_at"))
    is_accepted = isnotnull("_id")
    return (
        history.withColumn("previous", previous_hash)
        .dropna(subset="exported_at")
        .groupBy("exported_at")
        .agg(
            F.sum("lines").alias("lines_read"),
            sum_or_zero(when(~is_accepted, col("lines"))).alias("rejected_lines"),
            sum_or_zero(when(is_accepted, col("lines") - 1)).alias("superseded_lines"),
            count_if(is_accepted).alias("upserted"),
            count_if(is_accepted & isnull("previous")).alias("inserted"),
            count_if(is_accepted & (col("text") != col("previous"))).alias("changed"),
            count_if(is_accepted & (col("text") == col("previous"))).alias("unchanged"),
        )
    )


def detect_schema_drift(export_lines: DataFrame) -> DataFrame:
    """List every JSON path and type in the export lines, with the first and last load containing it."""
    json_objects = export_lines.filter(is_json_object(col("document")))
    path_counts = count_json_paths(json_objects, "document", by="exported_at")
    return path_counts.groupBy("json_path", "json_type").agg(
        F.sum("documents").alias("line_count"),
        F.min("exported_at").alias("first_seen"),
        F.max("exported_at").alias("last_seen"),
    )


def document_versions(bronze: DataFrame) -> DataFrame:
    """Rank the versions of each order and add the id of the version that staging uses."""
    documents = read_fields(bronze, "transaction_id", "payment.status").selectExpr(
        "_id", "transaction_id", "ingested_at", "payment.status AS payment_status"
    )
    # Ranking scans its input twice, so materialize it to parse the JSON only once.
    ranked = rank_versions(save(documents), ["transaction_id"], DOCUMENT_RECENCY)
    return ranked.withColumn("current_id", col("latest._id")).drop("latest")


def summarize_staging_outcomes(bronze: DataFrame) -> DataFrame:
    """Count documents per load day by outcome: superseded, unpaid, without lines or staged."""
    documents = read_fields(
        bronze, "transaction_id", "cart.sku", "payment.status"
    ).select(
        "transaction_id",
        *DOCUMENT_RECENCY,
        coalesce(is_paid(col("payment.status")), lit(False)).alias("paid"),
        coalesce(array_size("cart"), lit(0)).alias("lines"),
    )
    paid, line_count = col("paid"), col("lines")
    orders = dedupe_latest(documents, ["transaction_id"], DOCUMENT_RECENCY)
    latest_counts = orders.groupBy(_load_day()).agg(
        count("*").alias("latest"),
        count_if(~paid).alias("unpaid"),
        count_if(paid & (line_count == 0)).alias("without_lines"),
        count_if(paid & (line_count > 0)).alias("staged_orders"),
        F.sum(when(paid, line_count)).alias("staged_lines"),
    )
    bronze_counts = bronze.groupBy(_load_day()).agg(
        count("*").alias("bronze_documents")
    )
    daily_counts = bronze_counts.join(latest_counts, "load_day", "left").fillna(0)
    superseded = col("bronze_documents") - col("latest")
    return daily_counts.withColumn("latest", superseded).withColumnRenamed(
        "latest", "superseded"
    )


def find_blocking_documents(bronze: DataFrame) -> DataFrame:
    """Find documents that block the daily job from publishing, with one row per ``reason``.

    A failed run reports only the first invalid value, and a blocked run only line counts. ``stops``
    is the step that the document would fail: ``staging`` or ``tests``.
    """
    staging_errors = staging_faults()
    reasons = when(
        is_paid(col("payment.status")), names_where(staging_errors | gate_faults())
    )
    checked = read_fields(bronze, *ORDER_FIELDS).select(
        "_id", "transaction_id", "ingested_at", reasons.alias("reasons")
    )
    latest = dedupe_latest(checked, ["transaction_id"], DOCUMENT_RECENCY)
    failures = latest.withColumn("reason", explode("reasons")).drop("reasons")
    failed_step = when(col("reason").isin(*staging_errors), "staging").otherwise(
        "tests"
    )
    return failures.withColumn("stops", failed_step)


def compute_arrival_lags(bronze: DataFrame, on_time_days: int = 1) -> DataFrame:
    """Summarize sale-to-ingestion lag per load day and count the sale days restated by late data."""
    sale_day = period_start(decode_date(col("processed_at.$date")), "day").alias(
        "sale_day"
    )
    arrivals = (
        read_fields(bronze, "processed_at").groupBy(_load_day(), sale_day).count()
    )
    lag_days = datediff("load_day", "sale_day")

    def count_documents_where(condition: Column) -> Column:
        return sum_or_zero(when(condition, col("count")))

    return arrivals.groupBy("load_day").agg(
        F.sum("count").alias("document_count"),
        count_documents_where(lag_days.isNull()).alias("undated"),
        count_documents_where(lag_days < 0).alias("future_dated"),
        count_documents_where(lag_days.between(0, on_time_days)).alias("on_time"),
        count_documents_where(lag_days > on_time_days).alias("late"),
        F.max(lag_days).alias("max_lag_days"),
        count_if(lag_days > on_time_days).alias("days_restated"),
    )
