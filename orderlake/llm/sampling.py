"""Bottom-k sampling for bounded training sets: select the distinct values with the smallest hashes.

The sample is independent of row order and value frequency.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import approx_count_distinct, xxhash64


def sample_prefilter(hash_col: Column, size: int, n_distinct: Column | int) -> Column:
    """Build a predicate that drops hashes well above the smallest ``size`` to avoid shuffling them.

    ``n_distinct`` is the approximate number of distinct hashes.
    """
    return (hash_col / 2.0**64 + 0.5) * n_distinct <= 2 * size + 64


def sample_distinct(df: DataFrame, column: str, size: int) -> DataFrame:
    """Sample ``size`` distinct non-null values from a column, or all of them if there are fewer."""
    values = df.select(column).dropna()
    hash_col = xxhash64(column)
    n_distinct = values.agg(approx_count_distinct(hash_col)).first()[0]
    return (
        values.filter(sample_prefilter(hash_col, size, n_distinct))
        .distinct()
        .orderBy(hash_col)
        .limit(size)
    )
