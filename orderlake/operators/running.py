"""Skew-resistant ranks and running aggregates.

A window sorts each group in a single task, so a skewed group creates a straggler. This module
range-partitions the rows by sort order instead. Each window covers only the part of a group in one
partition, and is merged with partial aggregates from the other partitions to give an exact result.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    least,
    lit,
    rank,
    spark_partition_id,
    struct,
)

from orderlake.operators.joins import null_safe_join
from orderlake.sources.scratch import save


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate of ``value`` whose partial results can be merged with ``combine``."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    # Computes the result over a partition's preceding rows when ``aggregate`` cannot express it.
    within: Callable[[WindowSpec], Column] | None = None


def total(value: Column) -> MergeableAggregate:
    """Build a sum aggregate that returns 0 for empty input."""
    return MergeableAggregate(
        value, F.sum, lambda a, b: coalesce(a, lit(0)) + coalesce(b, lit(0))
    )


def row_count() -> MergeableAggregate:
    """Build a row count aggregate."""
    return total(lit(1))


def strictly_preceding_count() -> MergeableAggregate:
    """Build a count of preceding rows, excluding ties. Ties always share a range partition."""
    return replace(row_count(), within=lambda window: rank().over(window) - 1)


def max_value(value: Column) -> MergeableAggregate:
    """Build a maximum aggregate that ignores nulls."""
    return MergeableAggregate(value, F.max, greatest)


def min_value(value: Column) -> MergeableAggregate:
    """Build a minimum aggregate that ignores nulls."""
    return MergeableAggregate(value, F.min, least)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    before: Mapping[str, MergeableAggregate],
    overall: Mapping[str, MergeableAggregate] | None = None,
) -> DataFrame:
    """Add aggregates over each row's group, which is the whole table if ``keys`` is empty.

    Aggregates in ``before`` cover the preceding rows in ``order_by``, excluding the current row.
    Those in ``overall`` cover the whole group. ``order_by`` should break any ties that affect the
    result. ``df`` is read twice during this call and never after; materialize it if it is expensive.
    """
    aggs = {**before, **(overall or {})}
    partial_keys = ["_range", *keys]
    # Range bounds are sampled. Materialize so that both consumers below see the same partitioning.
    partitioned = df.repartitionByRange(*keys, *order_by)
    partitioned = save(partitioned.withColumn("_range", spark_partition_id()))

    partials = (
        _range_boundary_groups(partitioned, keys)
        .groupBy(*partial_keys)
        .agg(*(agg.aggregate(agg.value).alias(name) for name, agg in aggs.items()))
    )

    def window_agg(
        name: str, value: Column, partition_by: Sequence[str], sort_by: Sequence
    ) -> Column:
        end = -1 if name in before else Window.unboundedFollowing
        window = Window.partitionBy(*partition_by).orderBy(*sort_by)
        return (
            aggs[name]
            .aggregate(value)
            .over(window.rowsBetween(Window.unboundedPreceding, end))
        )

    # At most two partials per partition, regardless of table size: safe to sort and broadcast.
    carryover = partials.select(
        *partial_keys,
        *(
            window_agg(name, col(name), keys, ["_range"]).alias(f"_{name}")
            for name in aggs
        ),
    )
    result_cols = []
    for name, agg in aggs.items():
        combine = agg.combine if name in before else coalesce
        if agg.within:
            local_result = agg.within(
                Window.partitionBy(*partial_keys).orderBy(*order_by)
            )
        else:
            local_result = window_agg(name, agg.value, partial_keys, order_by)
        result_cols.append(combine(col(f"_{name}"), local_result).alias(name))
    # Use one task per range. Hash partitioning could send several ranges of a hot key to one task.
    by_range = partitioned.repartitionById(len(partitioned.inputFiles()) + 1, "_range")
    return null_safe_join(by_range, broadcast(carryover), partial_keys, "left").select(
        *df.columns, *result_cols
    )


def _range_boundary_groups(partitioned: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the groups that come first in a range partition; only these can span partitions."""
    if not keys:
        return partitioned
    first_keys = (
        partitioned.groupBy("_range")
        .agg(F.min(struct(*keys)).alias("first"))
        .select("first.*")
    )
    return null_safe_join(partitioned, broadcast(first_keys), keys, "semi")


def value_ranks(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute ``rows_below``, ``rows_equal`` and ``rows_total`` per group and non-null value."""
    counts = (
        df.dropna(subset=value_col)
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("rows_equal"))
    )
    count = total(col("rows_equal"))
    return with_running_aggregates(
        counts, keys, [value_col], {"rows_below": count}, {"rows_total": count}
    )
