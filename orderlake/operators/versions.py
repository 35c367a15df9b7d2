"""Ranking, deduplication, upserts and change detection for versioned records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, struct

from orderlake.operators.joins import null_safe_join
from orderlake.operators.running import max_value, row_count, with_running_aggregates
from orderlake.operators.topk import top_k


def _newest_first(version_cols: Sequence[str]) -> list[Column]:
    return [desc(column) for column in version_cols]


def dedupe_latest(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Keep the latest row per key, ordered by ``version_cols``. Null keys form one group."""
    return top_k(df, keys, _newest_first(version_cols), 1, "_rank").drop("_rank")


def rank_versions(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Add ``version_rank`` (1 is the latest), ``version_count`` and ``latest``.

    ``latest`` is a struct of the ``version_cols`` from the key's latest row.
    """
    ranked = with_running_aggregates(
        df,
        keys,
        _newest_first(version_cols),
        before={"version_rank": row_count()},
        overall={
            "version_count": row_count(),
            "latest": max_value(struct(*version_cols)),
        },
    )
    return ranked.withColumn("version_rank", col("version_rank") + 1)


def upsert_by_key(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``target`` with ``batch`` upserted, replacing any rows with matching keys."""
    return null_safe_join(target, batch.select(*keys), keys, "anti").unionByName(batch)


def compare_by_key(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys whose rows differ between two tables. Keys must be unique in each table.

    Non-key columns are returned as the structs ``old`` and ``new``, null where a side has no row.
    """
    values = struct(*(column for column in new.columns if column not in keys))
    old, new = old.select(*keys, values.alias("old")), new.select(
        *keys, values.alias("new")
    )
    return null_safe_join(old, new, keys, "full").filter(
        ~col("old").eqNullSafe(col("new"))
    )
