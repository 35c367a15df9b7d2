"""Fuzzy string matching by edit distance, using equi-joins with no false negatives."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    concat_ws,
    explode,
    floor,
    greatest,
    levenshtein,
    lit,
    sequence,
    substr,
    transform,
)

from orderlake.functions.hashing import fingerprint


def one_edit_patterns(text: Column) -> Column:
    """Return the patterns formed by inserting or substituting one wildcard at each position.

    Two different strings share a pattern if and only if they are one edit apart. Patterns are
    hashed so that the output size is not quadratic in the string length.
    """
    length = F.length(text)

    def patterns(skip_chars: int) -> Column:
        def pattern_at(pos: Column) -> Column:
            prefix = substr(text, lit(1), pos)
            suffix = substr(text, pos + 1 + skip_chars)
            return fingerprint(concat_ws(" ", pos, prefix, suffix))

        positions = F.filter(
            sequence(lit(0), length), lambda pos: pos + skip_chars <= length
        )
        return transform(positions, pattern_at)

    return concat(patterns(0), patterns(1))


def edit_distance_join(
    df: DataFrame, text_col: str, lookup: DataFrame, lookup_col: str, max_edits: int
) -> DataFrame:
    """Join rows whose ``text_col`` and ``lookup_col`` are at most ``max_edits`` edits apart.

    Each lookup string is split into ``max_edits + 1`` segments, so any match contains one of them
    unchanged, shifted by at most ``max_edits`` positions. Only these candidate pairs are compared.
    The result adds ``edit_distance`` and contains each pair once per shared segment.
    """
    blocking_keys = ["_length", "_segment", "_piece"]
    segments = explode(sequence(lit(0), lit(max_edits))).alias("_segment")
    start = floor(col("_length") * col("_segment") / (max_edits + 1)).cast("int")
    end = floor(col("_length") * (col("_segment") + 1) / (max_edits + 1)).cast("int")

    def extract_segment(column: str, shift: int = 0) -> Column:
        return substr(column, greatest(start + shift, lit(0)) + 1, end - start)

    index = lookup.select("*", F.length(lookup_col).alias("_length"), segments)
    lengths = sequence(F.length(text_col) - max_edits, F.length(text_col) + max_edits)
    shifted = array_distinct(
        array(
            *(
                extract_segment(text_col, shift)
                for shift in range(-max_edits, max_edits + 1)
            )
        )
    )
    probes = (
        df.withColumn("_length", explode(lengths))
        .select("*", segments)
        .withColumn("_piece", explode(shifted))
    )
    return (
        probes.join(
            index.withColumn("_piece", extract_segment(lookup_col)), blocking_keys
        )
        .withColumn("edit_distance", levenshtein(text_col, lookup_col, max_edits))
        .filter("edit_distance >= 0")
        .drop(*blocking_keys)
    )
