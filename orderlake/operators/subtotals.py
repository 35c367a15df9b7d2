"""Multi-level aggregation with grouping sets.

A level is a named set of dimensions. Dimensions outside a row's level are null in the result, and
a column with the level's name distinguishes those from nulls in the data.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    grouping_id,
    lit,
    posexplode,
    when,
)

Levels = Mapping[str, Sequence[str]]


def subtotals(
    df: DataFrame, levels: Levels, level_col: str, *measures: Column
) -> DataFrame:
    """Aggregate ``measures`` for each group at each level."""
    dimensions = _dimensions(levels)
    level_name = lit(None)
    for label, level in levels.items():
        grouping_bits = "".join(
            "0" if column in level else "1" for column in dimensions
        )
        level_name = when(grouping_id() == int(grouping_bits, 2), label).otherwise(
            level_name
        )
    grouped = df.groupingSets([list(level) for level in levels.values()], *dimensions)
    result = grouped.agg(*measures, level_name.alias(level_col))
    return result.select(level_col, *result.columns[:-1])


def distinct_subtotals(
    df: DataFrame,
    levels: Levels,
    level_col: str,
    distinct_cols: Mapping[str, str],
    amount_col: str,
) -> DataFrame:
    """Compute `subtotals` with exact distinct counts and the sum of ``amount_col``.

    ``distinct_cols`` maps each output name to the column to count.

    By default, Spark expands every row once per level and again per distinct count. But a value
    that occurs in only one group at the finest grain, as nearly every order does, can be counted
    there and summed. Only values that span several groups are expanded to each level.
    """
    dimensions = _dimensions(levels)
    values = posexplode(array(*distinct_cols.values())).alias("_counted", "_value")
    amount_sum = F.sum(amount_col).alias(amount_col)
    by_value = (
        df.select("*", values)
        .groupBy(*dimensions, "_counted", "_value")
        .agg(amount_sum)
    )
    # Each value now has one row per finest-grain group, however often it occurs.
    spans_groups = count("*").over(Window.partitionBy("_counted", "_value")) > 1
    pre_aggregated = (
        by_value.withColumn("_spread", when(spans_groups, col("_value")))
        .groupBy(*dimensions, "_counted", "_spread")
        .agg(amount_sum, (count("_value") - count("_spread")).alias("_confined"))
    )
    count_levels = {label: [*level, "_counted"] for label, level in levels.items()}
    distinct_count = (F.sum("_confined") + count_distinct("_spread")).alias("_distinct")
    totals = subtotals(
        pre_aggregated, count_levels, level_col, amount_sum, distinct_count
    )

    def pivot_value(index: int, column: str) -> Column:
        return F.max(when(col("_counted") == index, col(column)))

    return totals.groupBy(level_col, *dimensions).agg(
        *(
            pivot_value(index, "_distinct").alias(name)
            for index, name in enumerate(distinct_cols)
        ),
        pivot_value(0, amount_col).alias(amount_col),
    )


def _dimensions(levels: Levels) -> list[str]:
    return list(dict.fromkeys(column for level in levels.values() for column in level))
