"""Null-safe joins and Bloom filter pre-filtering."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Bloom filter size in 64-bit words. The false positive rate stays low up to a few million keys.
_FILTER_WORDS = 1 << 19


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join like ``left.join(right, keys, how)``, but treat null keys as equal, as groupBy does."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in right_keys.items()]
    joined = left.join(right.withColumnsRenamed(right_keys), conditions, how)
    if how in ("right", "full"):
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in right_keys.items()}
        )
    return joined.drop(*right_keys.values())


def bloom_filter_join(
    rows: DataFrame, few: DataFrame, keys: Sequence[str], how: str = "semi"
) -> DataFrame:
    """Filter ``rows`` with a Bloom filter built from the keys in ``few``.

    A "semi" join returns every match plus some false positives; "anti" returns the remaining rows.
    Rows with the same key are kept or dropped together, and ``rows`` is not shuffled. The filter's
    size is bounded, so its false positive rate grows with the number of keys in ``few``.
    """
    # Equal values of different types have different hashes.
    same_type_keys = [
        key for key in keys if rows.schema[key].dataType == few.schema[key].dataType
    ]
    key_hash = xxhash64(lit(0), *same_type_keys)
    one = lit(1).cast("long")
    word_index = pmod(key_hash, lit(_FILTER_WORDS))
    first_bit, second_bit, third_bit = (
        call_function(
            "shiftleft", one, shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        )
        for shift in (40, 46, 52)
    )
    mask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_filter = few.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        mask.bitwiseAND(bitwise_not("_bits")) == 0
    )
    return rows.join(broadcast(bloom_filter), might_contain, how)


def with_keys(rows: DataFrame, few: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Null-safe semi join, Bloom-filtered to reduce the shuffle. ``few`` is read twice."""
    return null_safe_join(bloom_filter_join(rows, few, keys), few, keys, "semi")


def without_keys(rows: DataFrame, few: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Null-safe anti join, Bloom-filtered to reduce the shuffle. Both sides are read twice."""
    false_positives = null_safe_join(
        bloom_filter_join(rows, few, keys), few, keys, "anti"
    )
    return bloom_filter_join(rows, few, keys, "anti").union(false_positives)
