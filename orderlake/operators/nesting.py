"""Conversions between flat rows and rows with an ordered array column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    isnull,
    posexplode,
    sort_array,
    struct,
    transform,
)

# Target number of parent and child rows for one task to sort and nest.
_ROWS_PER_TASK = 400_000


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of downstream operations.

    Spark inlines a plain projection into every filter on its result, but not a generator.
    """
    return df.withColumn(name, explode(F.array(expr)))


def explode_with_ordinal(df: DataFrame, array: Column) -> DataFrame:
    """Explode ``array`` into ``item`` and a 1-based ``item_index``; drop rows with no elements."""
    exploded = df.select("*", posexplode(array).alias("item_index", "item"))
    return exploded.withColumn("item_index", col("item_index").cast("long") + 1)


def nest_children(
    parents: DataFrame,
    children: DataFrame,
    key: str,
    order_by: Sequence[str],
    output_col: str,
    input_row_count: int | None = None,
) -> DataFrame:
    """Collect each parent's children into the array column ``output_col``.

    Arrays are sorted ascending by ``order_by``, nulls last. A parent without children gets an empty
    array, and orphaned children are dropped.

    The partition count scales with ``input_row_count``, the total for both inputs, to keep memory
    per task bounded. It does not affect the result. If it is omitted, both inputs are counted.
    """
    if input_row_count is None:
        input_row_count = parents.count() + children.count()
    parallelism = parents.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, -(-input_row_count // _ROWS_PER_TASK))
    parents = parents.repartition(num_partitions, key)
    fields = [column for column in children.columns if column != key]
    # Structs sort field by field with nulls first, so an is-null flag precedes each sort column.
    sort_fields = [
        expr for c in order_by for expr in (isnull(c).alias(f"_no_{c}"), col(c))
    ]
    sortable = struct(
        *sort_fields, *(column for column in fields if column not in order_by)
    )
    # Drop orphans before building the arrays: a placeholder key may be heavily skewed.
    matched = children.join(parents.select(key), key, "semi").repartition(
        num_partitions, key
    )
    nested = matched.groupBy(key).agg(
        sort_array(collect_list(sortable)).alias(output_col)
    )
    child_array = transform(
        output_col, lambda child: struct(*(child[c].alias(c) for c in fields))
    )
    return parents.join(nested, key, "left").withColumn(
        output_col, coalesce(child_array, F.array())
    )
