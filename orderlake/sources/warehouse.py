"""Versioned Parquet tables with atomic commits, organized in layers.

Spark cannot overwrite a Parquet table that it is reading, and a failed overwrite leaves the
table empty. Data is therefore always written to a new folder, and a change is committed by
publishing a small version file (a manifest) that lists the table's current folders and files::

    <root>/<layer>/<table>/data/<write>/.../part=<partition>/*.parquet
    <root>/<layer>/<table>/versions/0000000007.json

A run that stops before that file exists leaves the table unchanged. Even a few updates can touch
nearly every file of a large table, so a merge records replaced rows in a skip list (merge-on-read)
and rewrites a file only when that is worth the cost. Each table supports one writer at a time,
and this module never deletes files.
"""

import json
import re
from collections.abc import Callable, Container, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date, timedelta
from functools import lru_cache, partial, reduce
from os.path import commonprefix
from pathlib import PurePosixPath
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    month,
    pmod,
    substring,
    xxhash64,
    year,
)
from pyspark.sql.types import StructType

from orderlake.operators.joins import with_keys, without_keys
from orderlake.session import setting
from orderlake.sources import files, skipping
from orderlake.sources.scratch import saved, scratch_folder

DEFAULT_LAYER = "silver"

# Small JSON metadata, such as a job's progress. It is committed atomically with the table's data,
# so the two are never out of sync.
CommitMetadata = Mapping[str, Any]


@dataclass(frozen=True)
class Partitioning:
    """Partitioning scheme that derives a numeric partition ID from one column."""

    column: str
    number: Callable[[Column], Column]
    # Partition folder name. Folders with another name use a different scheme and cannot be pruned.
    name: str
    # Maps a date to its partition ID, for schemes whose IDs increase with time.
    of_date: Callable[[date], int] | None = None
    # Number of write tasks per partition, before Spark splits them further by size.
    writers: int = 1

    def of_path(self, path: str) -> int | None:
        """Parse the partition ID from a folder or file path, or return None if it has none."""
        match = re.search(rf"/{self.name}=(-?\d+)(/[^/]+)?$", path)
        return int(match[1]) if match else None


def by_month(column: str) -> Partitioning:
    """Partition by month, such as 202511. Null timestamps go to partition 0."""

    def partition_id(ts: Column) -> Column:
        return coalesce(year(ts) * 100 + month(ts), lit(0))

    return Partitioning(
        column, partition_id, "part", lambda day: int(f"{day:%Y%m}"), writers=32
    )


def by_day(column: str) -> Partitioning:
    """Partition by day, such as 20251103. Null timestamps go to partition 0."""

    def partition_id(ts: Column) -> Column:
        return coalesce(
            (year(ts).cast("long") * 100 + month(ts)) * 100 + F.day(ts), lit(0)
        )

    return Partitioning(
        column, partition_id, "part_day", lambda day: int(f"{day:%Y%m%d}")
    )


def by_prefix(column: str, length: int, partitions: int) -> Partitioning:
    """Hash-partition by key prefix. Suited to keys that increase over time."""

    def partition_id(key: Column) -> Column:
        return crc32(substring(key, 1, length)) % partitions

    return Partitioning(column, partition_id, f"part_{length}_of_{partitions}")


@dataclass(frozen=True)
class TableSpec:
    """A table's name and storage layout."""

    name: str
    layer: str = DEFAULT_LAYER
    partitioning: Partitioning | None = None
    # Adds table columns that may be missing from incoming rows or attached files.
    complete: Callable[[DataFrame], DataFrame] | None = None
    # Large columns to omit when recording deleted rows in the change feed.
    untracked: Sequence[str] = ()


@dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: dict[str, Any] | None = None
    # Data paths: whole folders, or a folder's remaining files if a merge dropped some of them.
    folders: list[str] = field(default_factory=list)
    # Folders with the rows that this version added or deleted; None for a full overwrite.
    changes: list[str] | None = None
    notes: dict[str, Any] = field(default_factory=dict)
    # The ``root`` and ``schema`` of attached external files.
    attached: dict[str, Any] | None = None
    # The skip list's folders, and the (total, replaced) row counts of each file that it covers.
    skip_list: list[str] = field(default_factory=list)
    worn: dict[str, Sequence[int]] = field(default_factory=dict)


class Warehouse:
    """A root folder with one subfolder per layer.

    Each layer is also a schema in the session's catalog, named ``schema_prefix`` plus the layer,
    with a view of each table for SQL users. A prefix of None disables catalog registration.
    """

    def __init__(self, spark: SparkSession, root: str, schema_prefix: str | None = ""):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.schema_prefix = schema_prefix
        # Cache version files: they are immutable, and a run reads the latest ones repeatedly.
        self.read_version_file = lru_cache(maxsize=32)(partial(files.read_text, spark))

    @classmethod
    def scratch(cls, spark: SparkSession, in_catalog: bool = False) -> "Warehouse":
        """Create an empty temporary warehouse that is kept until the application exits."""
        prefix = f"scratch_{uuid4().hex[:12]}_" if in_catalog else None
        return cls(spark, scratch_folder(spark, "warehouse"), prefix)

    def __getitem__(self, spec: TableSpec) -> "Table":
        return Table(self, spec)

    def read_layer(self, layer: str, name: str) -> DataFrame:
        """Read a table by layer and name."""
        return self[TableSpec(name, layer)].read()

    def materialize(
        self, df: DataFrame, name: str, layer: str = DEFAULT_LAYER
    ) -> DataFrame:
        """Overwrite a table with ``df`` and read it back."""
        table = self[TableSpec(name, layer.strip())]
        table.replace(df)
        return table.read()


class Table:
    """A versioned warehouse table stored under the ``home`` folder."""

    def __init__(self, warehouse: Warehouse, spec: TableSpec):
        self._warehouse = warehouse
        self._spark = warehouse.spark
        self._spec = spec
        self.home = f"{warehouse.root}/{spec.layer}/{spec.name}"

    @property
    def version(self) -> int:
        """The latest committed version number, or 0 if the table does not exist."""
        latest_file = files.last_matching_name(
            self._spark, f"{self.home}/versions/*.json"
        )
        return int(latest_file.removesuffix(".json")) if latest_file else 0

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def notes(self) -> CommitMetadata:
        return self._load(self.version).notes

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self._current().schema)

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot; later commits do not affect the result.

        ``near`` supplies values of the partitioning column for partition pruning. Partitions that
        cannot contain any of them are skipped; the others are returned unfiltered.
        """
        current = self._current()
        return self._scan(
            current.folders if near is None else self._near(current, near), current
        )

    def read_days(self, start: date | None, end: date | None) -> DataFrame:
        """Read the partitions that overlap the date range from ``start`` to ``end`` (exclusive)."""
        if start is None and end is None:
            return self.read()
        current = self._current()
        date_to_partition = self._spec.partitioning.of_date
        last_day = end - timedelta(days=1) if end else date.max
        partition_ids = range(
            date_to_partition(start or date.min), date_to_partition(last_day) + 1
        )
        return self._scan(self._in_partitions(current, partition_ids), current)

    def changes_since(self, version: int) -> DataFrame | None:
        """Return the rows added or deleted after ``version``, or None if a full read is needed."""
        if not version:
            return None
        versions = [self._load(number) for number in range(version, self.version + 1)]
        if any(v.changes is None for v in versions[1:]):
            return None
        folders = [folder for v in versions[1:] for folder in v.changes]
        return self._scan(folders, replace(versions[-1], skip_list=[])).drop(
            *self._spec.untracked
        )

    def unused_folders(self, versions_kept: int) -> list[str]:
        """List the data paths that no retained version references and that can be expired.

        A downstream table needs all versions since its last refresh to be retained.
        """
        if versions_kept < 1:
            raise ValueError("The current version must be kept")
        latest = self.version
        retained = [
            self._load(n) for n in range(max(latest - versions_kept, 0) + 1, latest + 1)
        ]
        paths_per_version = (
            v.folders + v.skip_list + (v.changes or []) for v in retained
        )
        referenced = {
            _strip_scheme_and_host(path)
            for paths in paths_per_version
            for path in paths
        }
        referenced_parents = {folder for path in referenced for folder in path.parents}
        unreferenced = []
        pending = files.glob_paths(self._spark, f"{self.home}/data/*")
        while pending:
            path = pending.pop()
            if _strip_scheme_and_host(path) in referenced:
                continue
            if _strip_scheme_and_host(path) in referenced_parents:
                pending += files.glob_paths(self._spark, f"{path}/[^_.]*")
            else:
                unreferenced.append(path)
        return sorted(unreferenced)

    def attach(self, path: str) -> None:
        """Register existing Parquet files as the table's data without copying or modifying them."""
        root = files.qualify_path(self._spark, path)
        attached = {
            "root": root,
            "schema": self._spark.read.parquet(root).schema.jsonValue(),
        }
        self._commit(
            _Version(self.version + 1, attached["schema"], [root], attached=attached)
        )

    def replace(self, df: DataFrame, notes: CommitMetadata | None = None) -> None:
        """Overwrite the table's data and commit metadata."""
        df = self._completed(df)
        number = self.version + 1
        folders = self._write(df)
        self._commit(
            _Version(number, df.schema.jsonValue(), folders, None, dict(notes or {}))
        )

    def append(self, df: DataFrame, notes: CommitMetadata | None = None) -> None:
        """Append ``df`` to the table."""
        df = self._completed(df)
        current = self._load(self.version)
        added_paths = self._write(df)
        self._advance(current, df, current.folders + added_paths, added_paths, notes)

    def merge(
        self,
        df: DataFrame,
        keys: Sequence[str],
        replacing: DataFrame | None = None,
        notes: CommitMetadata | None = None,
    ) -> DataFrame:
        """Delete the existing rows whose keys appear in ``replacing``, and insert ``df``.

        By default the keys of ``df`` are replaced, which makes this an upsert. Key matching is
        null-safe. ``df`` is evaluated once; the returned DataFrame reads the inserted rows.
        """
        df = self._completed(df)
        current = self._load(self.version)
        added_paths = self._write(df)
        added_df = self._scan(added_paths, _Version(schema=df.schema.jsonValue()))
        deleted_row_paths = []
        if current.folders and (added_paths or replacing is not None):
            keys_df = (
                (added_df if replacing is None else replacing).select(*keys).distinct()
            )
            # Materialize the keys so Spark knows their size; a small set avoids a table shuffle.
            with saved(keys_df) as keys_df:
                if touched_files := self._files_holding(current, keys_df):
                    current, deleted_row_paths = self._sift(
                        touched_files, current, keys_df
                    )
        self._advance(
            current,
            df,
            current.folders + added_paths,
            added_paths + deleted_row_paths,
            notes,
        )
        return added_df

    def _current(self) -> _Version:
        current = self._load(self.version)
        if not current.number:
            raise FileNotFoundError(f"There is no table at {self.home}")
        return current

    def _is_own(self, path: str) -> bool:
        return _strip_scheme_and_host(path).is_relative_to(
            _strip_scheme_and_host(self.home)
        )

    def _partition_of(self, path: str) -> int | None:
        partitioning = self._spec.partitioning
        return (
            partitioning.of_path(path) if partitioning and self._is_own(path) else None
        )

    def _in_partitions(
        self, version: _Version, partition_ids: Container[int]
    ) -> list[str]:
        path_partitions = ((path, self._partition_of(path)) for path in version.folders)
        return [
            path
            for path, part in path_partitions
            if part is None or part in partition_ids
        ]

    def _near(self, version: _Version, df: DataFrame) -> list[str]:
        partitioning = self._spec.partitioning
        if self._in_partitions(version, ()) == version.folders:
            return version.folders
        if partitioning.column not in df.columns:
            return version.folders
        partitions_df = df.select(
            partitioning.number(col(partitioning.column))
        ).distinct()
        return self._in_partitions(
            version, {part for (part,) in partitions_df.collect()}
        )

    def _files_holding(
        self, version: _Version, keys_df: DataFrame
    ) -> dict[str, skipping.FileRowStats]:
        """Return post-merge row stats for files with matching keys, reading only key columns."""
        target_df = self._located(self._near(version, keys_df), version).select(
            *keys_df.columns, "_file"
        )
        matched_df = with_keys(target_df, keys_df, keys_df.columns).selectExpr(
            "_file", "0", "1"
        )
        flags_df = target_df.selectExpr("_file", "1 AS live", "0 AS hit").union(
            matched_df
        )
        counts_df = flags_df.groupBy("_file").agg(
            F.sum("live"), F.sum("hit").alias("hits")
        )
        touched_files = {}
        for file, live_rows, matched_rows in counts_df.filter("hits > 0").collect():
            _, skipped_rows = version.worn.get(file, (live_rows, 0))
            touched_files[file] = skipping.FileRowStats(
                live_rows + skipped_rows, matched_rows + skipped_rows
            )
        return touched_files

    def _without(self, paths: list[str], dropped_files: list[str]) -> list[str]:
        """Exclude files from ``paths``, expanding affected folders into their remaining files."""
        excluded = set(map(_strip_scheme_and_host, dropped_files))
        affected = excluded.union(*(path.parents for path in excluded))
        retained = []
        for path in paths:
            candidates = (
                files.list_data_files(self._spark, path)
                if _strip_scheme_and_host(path) in affected
                else [path]
            )
            retained += [
                p for p in candidates if _strip_scheme_and_host(p) not in excluded
            ]
        return retained

    def _sift(
        self,
        touched_files: dict[str, skipping.FileRowStats],
        version: _Version,
        keys_df: DataFrame,
    ) -> tuple[_Version, list[str]]:
        """Delete rows by key; return the updated version and the paths of the deleted rows."""
        touched_df = self._located(list(map(unquote, touched_files)), version).drop(
            *self._spec.untracked
        )
        deleted_row_paths = self._store(with_keys(touched_df, keys_df, keys_df.columns))

        file_stats = {
            file: skipping.FileRowStats(*stats) for file, stats in version.worn.items()
        } | touched_files
        # Attached files are always rewritten, which converts them to the table's layout.
        managed = {
            file: stats
            for file, stats in file_stats.items()
            if self._is_own(unquote(file))
        }
        retained = skipping.select_files_to_retain(
            managed, lambda file: self._partition_of(unquote(file))
        )
        dropped = [file for file in file_stats if file not in retained]
        folders = self._without(version.folders, list(map(unquote, dropped)))
        skip_list = []
        if to_rewrite := [
            unquote(file)
            for file in dropped
            if file_stats[file].replaced < file_stats[file].rows
        ]:
            folders += self._write(
                without_keys(self._scan(to_rewrite, version), keys_df, keys_df.columns)
            )
        if retained:
            deleted_df = self._parquet(deleted_row_paths, touched_df.schema.jsonValue())
            skip_list = self._store(
                skipping.update_skip_list(self._skip_list(version), deleted_df, dropped)
            )
        return (
            replace(version, folders=folders, skip_list=skip_list, worn=retained),
            deleted_row_paths,
        )

    def _write(self, df: DataFrame) -> list[str]:
        """Write ``df`` using the table's partitioning and return the output folders."""
        if partitioning := self._spec.partitioning:
            return self._store(
                _repartition_for_write(df, partitioning), partitioning.name
            )
        return self._store(df)

    def _store(self, df: DataFrame, *partition_cols: str) -> list[str]:
        """Write ``df`` under a new folder and return the folders that contain its data files."""
        target = f"{self.home}/data/{uuid4().hex}"
        df.write.parquet(target, partitionBy=list(partition_cols), compression="zstd")
        return files.glob_paths(
            self._spark, "/".join([target, *(f"{name}=*" for name in partition_cols)])
        )

    def _scan(self, paths: list[str], version: _Version) -> DataFrame:
        if version.skip_list:
            return self._located(paths, version).drop("_file", "_position")
        return reduce(DataFrame.unionByName, self._scans(paths, version))

    def _located(self, paths: list[str], version: _Version) -> DataFrame:
        """Like `_scan`, but include the ``_file`` and ``_position`` metadata columns."""
        scans = (
            scan.selectExpr("*", *skipping.LOCATION)
            for scan in self._scans(paths, version)
        )
        df = reduce(DataFrame.unionByName, scans)
        if version.skip_list:
            return skipping.apply_skip_list(df, self._skip_list(version))
        return df

    def _skip_list(self, version: _Version) -> DataFrame:
        return self._spark.read.load(
            version.skip_list, "parquet", skipping.SKIP_LIST_SCHEMA
        )

    def _scans(self, paths: list[str], version: _Version) -> list[DataFrame]:
        """Scan managed and attached files separately, since attached files may lack columns."""
        managed, attached = self._by_origin(paths, version)
        scans = (
            [self._parquet(managed, version.schema)] if managed or not attached else []
        )
        if attached:
            root = version.attached["root"]
            options = {} if attached == [root] else {"basePath": root}
            scans.append(self._parquet(attached, version.attached["schema"], **options))
        return list(map(self._completed, scans))

    def _parquet(
        self, paths: list[str], schema: dict[str, Any], **options: str
    ) -> DataFrame:
        # Listing a few months of daily partitions is faster on the driver than in a Spark job.
        with setting(
            self._spark, "spark.sql.sources.parallelPartitionDiscovery.threshold", "512"
        ):
            return self._spark.read.load(
                paths, "parquet", StructType.fromJson(schema), **options
            )

    def _completed(self, df: DataFrame) -> DataFrame:
        return self._spec.complete(df) if self._spec.complete else df

    def _by_origin(
        self, paths: list[str], version: _Version
    ) -> tuple[list[str], list[str]]:
        managed, attached = [], []
        for path in paths:
            (
                attached if version.attached and not self._is_own(path) else managed
            ).append(path)
        return managed, attached

    def _version_file(self, number: int) -> str:
        return f"{self.home}/versions/{number:010d}.json"

    def _load(self, number: int) -> _Version:
        if not number:
            return _Version()
        return _Version(
            **json.loads(self._warehouse.read_version_file(self._version_file(number)))
        )

    def _advance(
        self,
        current: _Version,
        df: DataFrame,
        folders: list[str],
        changes: list[str],
        notes: CommitMetadata | None,
    ) -> None:
        schema = (
            df.schema.jsonValue() if changes or not current.number else current.schema
        )
        notes = {**current.notes, **(notes or {})}
        next_version = replace(
            current, number=current.number + 1, schema=schema, notes=notes
        )
        self._commit(replace(next_version, folders=folders, changes=changes))

    def _commit(self, version: _Version) -> None:
        version_json = json.dumps(asdict(version))
        files.publish_text(
            self._spark, self._version_file(version.number), version_json
        )
        if self._warehouse.schema_prefix is not None:
            self._show_in_catalog(version)

    def _show_in_catalog(self, version: _Version) -> None:
        managed, attached = self._by_origin(version.folders, version)
        row_type = StructType.fromJson(
            version.attached["schema"] if attached else version.schema
        )
        columns = ", ".join(f"`{name}`" for name in row_type.names)
        sources = ((managed, version.skip_list), (attached, []))
        scans = (
            _build_scan_sql(columns, paths, skip_list)
            for paths, skip_list in sources
            if paths
        )
        empty_query = (
            f"SELECT inline(CAST(array() AS array<{row_type.simpleString()}>))"
        )
        query = " UNION ALL ".join(scans) or empty_query
        layer = self._spec.layer
        schema = f"`{self._warehouse.schema_prefix}{layer}`"
        self._spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION '{self._warehouse.root}/{layer}'"
        )
        self._spark.sql(
            f"CREATE OR REPLACE VIEW {schema}.`{self._spec.name}` AS {query}"
        )


def _repartition_for_write(df: DataFrame, partitioning: Partitioning) -> DataFrame:
    """Add the partition column and rebalance to avoid both small files and skewed write tasks."""
    column = col(partitioning.column)
    salt = pmod(xxhash64(column), lit(partitioning.writers))
    df = df.withColumns(
        {partitioning.name: partitioning.number(column), "_writer": salt}
    )
    return df.hint("rebalance", partitioning.name, "_writer").drop("_writer")


def _build_scan_sql(columns: str, paths: list[str], skip_list: list[str]) -> str:
    """Build a query that reads ``paths``, excluding the rows in the skip list."""
    source = f"parquet.`{_build_glob_pattern(paths)}`"
    if not skip_list:
        return f"SELECT {columns} FROM {source}"
    return (
        f"SELECT /*+ BROADCAST(skipped) */ {columns} "
        f"FROM (SELECT *, {', '.join(skipping.LOCATION)} FROM {source}) "
        f"LEFT ANTI JOIN parquet.`{_build_glob_pattern(skip_list)}` skipped ON {skipping.IN_SKIP_LIST}"
    )


def _strip_scheme_and_host(path: str) -> PurePosixPath:
    """Strip the URI scheme and host, which Spark and Hadoop format differently."""
    return PurePosixPath(re.sub(r"^[\w+.-]+:(//[^/]*)?", "", path))


def _build_glob_pattern(paths: list[str]) -> str:
    """Build a glob pattern that matches exactly the given paths."""
    if len(paths) == 1:
        return paths[0]
    folder = commonprefix(paths).rpartition("/")[0] + "/"
    return f"{folder}{{{','.join(path.removeprefix(folder) for path in paths)}}}"
