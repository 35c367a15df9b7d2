"""Fixed-size sketches, merged with a salted two-stage aggregation."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline, spark_partition_id

_NUM_SALT_BUCKETS = 1000


def merge_salt() -> Column:
    """Return a salt column to group by before the final sketch merge.

    Each scan task builds its own sketch per group, and a million of them would overload the single
    task that merges the group. With salting, no task merges more than about a thousand.
    """
    return (spark_partition_id() % _NUM_SALT_BUCKETS).alias("lane")


def heavy_hitters(
    df: DataFrame, columns: Sequence[str], share: float, error: float
) -> DataFrame:
    """Find the values that make up at least ``share`` of each string column's non-null rows.

    A single scan builds a frequent-items sketch per column. Counts are off by at most ``error``
    times the row count, so there are no false negatives, and no reported value has a true
    frequency below ``share - 2 * error``.
    """
    threshold = share - error
    max_results = math.ceil(1 / (threshold - error))
    # The sketch's error is below 3.5 * row count / number of counters.
    num_counters = math.ceil(3.5 / error)
    values = df.unpivot([], list(columns), "column_name", "value").dropna()
    partial_sketches = values.groupBy("column_name", merge_salt()).agg(
        count("*").alias("filled_rows"),
        expr(f"approx_top_k_accumulate(value, {num_counters}) AS sketch"),
    )
    merged = partial_sketches.groupBy("column_name").agg(
        F.sum("filled_rows").alias("filled_rows"),
        expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
    )
    top_items = expr(f"approx_top_k_estimate(sketch, {max_results})")
    return (
        merged.select("*", inline(top_items).alias("heavy_value", "estimated_lines"))
        .filter(col("estimated_lines") >= threshold * col("filled_rows"))
        .select("column_name", "heavy_value", "filled_rows", "estimated_lines")
    )
