"""Merge-on-read deletes: replaced rows stay in their Parquet files and a skip list hides them.

The skip list acts as a deletion vector. It has one row per block of rows in a file, holding the
offsets of the deleted rows. It is broadcast so that reading a table needs no shuffle, and
`select_files_to_retain` keeps it small enough to broadcast.
"""

from collections import defaultdict
from collections.abc import Callable, Hashable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, collect_list, expr, flatten

_BLOCK_ROWS = 1024
_LIST_BYTES = 64 << 20
# Compact once a partition has _SMALL_FILES files over _SMALLER_BY times smaller than its largest.
_SMALL_FILES, _SMALLER_BY = 5, 16

_BLOCK = f"_position DIV {_BLOCK_ROWS}"
_OFFSET = f"smallint(_position % {_BLOCK_ROWS})"
SKIP_LIST_SCHEMA = "_listed_file string, _block bigint, _offsets array<smallint>"
LOCATION = ("_metadata.file_path AS _file", "_metadata.row_index AS _position")
IN_SKIP_LIST = f"_file = _listed_file AND {_BLOCK} = _block AND array_contains(_offsets, {_OFFSET})"


class FileRowStats(NamedTuple):
    """Total and replaced row counts for a data file."""

    rows: int
    replaced: int


def apply_skip_list(df: DataFrame, skip_list: DataFrame) -> DataFrame:
    """Filter out the rows in the skip list. ``df`` must include the `LOCATION` columns."""
    return df.join(broadcast(skip_list), expr(IN_SKIP_LIST), "anti")


def update_skip_list(
    skip_list: DataFrame, deleted_df: DataFrame, dropped_files: list[str]
) -> DataFrame:
    """Add newly deleted rows to the skip list and remove the entries for dropped files."""
    entries = skip_list.union(
        deleted_df.selectExpr("_file", _BLOCK, f"array({_OFFSET})")
    )
    retained_entries = entries.filter(~col("_listed_file").isin(dropped_files))
    offsets = flatten(collect_list("_offsets")).alias("_offsets")
    return retained_entries.groupBy("_listed_file", "_block").agg(offsets)


def select_files_to_retain(
    file_stats: Mapping[str, FileRowStats], get_partition: Callable[[str], Hashable]
) -> dict[str, FileRowStats]:
    """Return the files to keep and read through the skip list. The others must be rewritten.

    A file is rewritten if at least half its rows are replaced, or if it is one of several small
    files in a partition. If the skip list would still exceed its size limit, the files with the
    highest fraction of replaced rows are rewritten too.
    """
    candidates = {
        path: stats
        for path, stats in file_stats.items()
        if 2 * stats.replaced < stats.rows
    }
    paths_by_partition = defaultdict(list)
    for path in candidates:
        paths_by_partition[get_partition(path)].append(path)
    for paths in paths_by_partition.values():
        max_rows = max(file_stats[path].rows for path in paths)
        small_files = [
            path for path in paths if file_stats[path].rows * _SMALLER_BY < max_rows
        ]
        if len(small_files) >= _SMALL_FILES:
            for path in small_files:
                del candidates[path]

    retained, remaining_bytes = {}, _LIST_BYTES
    for path, stats in sorted(
        candidates.items(), key=lambda item: item[1].replaced / item[1].rows
    ):
        num_blocks = min(stats.replaced, stats.rows // _BLOCK_ROWS + 1)
        remaining_bytes -= num_blocks * (len(path) + 64) + 2 * stats.replaced
        if remaining_bytes < 0:
            break
        retained[path] = stats
    return retained
