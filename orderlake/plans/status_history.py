"""SCD Type 2 history of each document's payment status, which the bronze upsert overwrites.

The table has one row per contiguous period with the same status. Each row keeps its observations
in ``sightings`` (at most one per load), so merges are idempotent and handle late-arriving loads.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count_if,
    inline,
    isnull,
    lag,
    lead,
    sort_array,
    struct,
)

from orderlake.operators.versions import dedupe_latest
from orderlake.orders.documents import read_export_fields, read_fields
from orderlake.plans.progress import loads_waiting, noting_loads
from orderlake.plans.tables import RAW_ORDERS, STATUS_HISTORY
from orderlake.sources.exports import in_loads
from orderlake.sources.scratch import saved
from orderlake.sources.warehouse import CommitMetadata, Table, Warehouse


def update_status_history(warehouse: Warehouse, lines: DataFrame) -> None:
    """Merge the loads in ``lines`` that are unprocessed or have new rows into the history.

    If the history table does not exist, it is first seeded with the statuses in bronze.
    """
    history = warehouse[STATUS_HISTORY]
    bronze = warehouse[RAW_ORDERS]
    if bronze.exists and not history.exists:
        history.replace(_initial_periods(bronze.read()))
    if pending_loads := loads_waiting(history, lines):
        observations = extract_status_observations(
            lines.filter(in_loads(pending_loads))
        )
        merge_status_observations(
            history, observations, noting_loads(history, pending_loads)
        )


def _initial_periods(bronze: DataFrame) -> DataFrame:
    """Seed one period per document. ``line_id`` is null, so exports win timestamp ties."""
    return read_fields(bronze, "payment.status").selectExpr(
        "_id",
        "1 AS version_no",
        "payment.status AS payment_status",
        "ingested_at AS valid_from",
        "array(struct(ingested_at AS seen_at, bigint(NULL) AS line_id)) AS sightings",
        "CAST(NULL AS timestamp_ntz) AS valid_to",
        "true AS is_current",
    )


def extract_status_observations(lines: DataFrame) -> DataFrame:
    """Extract the payment status from each export line with a non-null ``_id``."""
    valid_lines = read_export_fields(lines, "_id", "payment.status").dropna(
        subset="_id"
    )
    return valid_lines.selectExpr(
        "_id", "payment.status AS payment_status", "exported_at AS seen_at", "line_id"
    )


def status_periods(observations: DataFrame) -> DataFrame:
    """Collapse consecutive equal statuses into versioned periods, each valid until the next."""
    document_window = Window.partitionBy("_id").orderBy("seen_at")
    status = struct("payment_status")
    status_changed = ~status.eqNullSafe(lag(status).over(document_window))
    periods = (
        dedupe_latest(observations, ["_id", "seen_at"], ["line_id"])
        .withColumn("changed", status_changed)
        .withColumn("version_no", count_if("changed").over(document_window).cast("int"))
        .groupBy("_id", "version_no", "payment_status")
        .agg(
            F.min("seen_at").alias("valid_from"),
            sort_array(collect_list(struct("seen_at", "line_id"))).alias("sightings"),
        )
    )
    valid_to = lead("valid_from").over(Window.partitionBy("_id").orderBy("version_no"))
    return periods.withColumn("valid_to", valid_to).withColumn(
        "is_current", isnull("valid_to")
    )


def merge_status_observations(
    history: Table, observations: DataFrame, metadata: CommitMetadata | None = None
) -> None:
    """Recompute the status periods of the observed documents and merge them into the history."""
    with saved(observations) as updates:
        if history.exists:
            existing = history.read(near=updates).join(
                updates.select("_id").distinct(), "_id", "semi"
            )
            updates = updates.unionByName(
                existing.select("_id", "payment_status", inline("sightings"))
            )
        history.merge(status_periods(updates), ["_id"], notes=metadata)
