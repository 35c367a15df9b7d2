"""Sessionization of events by inactivity gap."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count_if, lag

from orderlake.functions.periods import minutes_interval, time_bucket_start
from orderlake.operators.running import MergeableAggregate, max_value, min_value


def sessionize(
    events: DataFrame,
    key: str,
    time_col: str,
    gap_minutes: int,
    aggs: Mapping[str, MergeableAggregate],
) -> DataFrame:
    """Return one row per key and session, with ``started_at``, ``ended_at`` and the ``aggs``.

    A gap of more than ``gap_minutes`` ends a session. Events in a time bucket of that length always
    share a session, so they are pre-aggregated. The task that merges a key's buckets then gets at
    most one row per bucket, however many events the key has.
    """
    aggs = {
        "started_at": min_value(col(time_col)),
        "ended_at": max_value(col(time_col)),
        **aggs,
    }
    buckets = events.groupBy(key, time_bucket_start(col(time_col), gap_minutes)).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggs.items())
    )
    window = Window.partitionBy(key).orderBy("started_at")
    is_new_session = col("started_at") > lag("ended_at").over(
        window
    ) + minutes_interval(gap_minutes)
    return (
        buckets.withColumn("after_pause", is_new_session)
        .withColumn("session", count_if("after_pause").over(window))
        .groupBy(key, "session")
        .agg(*(agg.aggregate(col(name)).alias(name) for name, agg in aggs.items()))
        .drop("session")
    )
