"""Intermediate results, materialized to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from orderlake.session import setting
from orderlake.sources.files import TemporaryFolder

_DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    return _new_folder(spark, purpose).path


def save(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a scratch table and return a DataFrame that reads from it.

    This truncates the lineage. It also gives Spark accurate size statistics, so a later join
    broadcasts the table only if it is small and otherwise shuffles it and splits skewed keys.
    The table is kept until the application exits; use `Scratch` for shorter-lived results.
    """
    return _materialize(rows, scratch_folder(rows.sparkSession, "saved"))


class Scratch:
    """Context manager for scratch tables that are deleted on exit, or earlier with `free`."""

    def __init__(self):
        self._folders: dict[DataFrame, TemporaryFolder] = {}

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self.free(*self._folders)

    def save(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` to a scratch table that is kept until it is freed."""
        folder = _new_folder(rows.sparkSession, "saved")
        try:
            table = _materialize(rows, folder.path)
        except BaseException:
            folder.remove()
            raise
        self._folders[table] = folder
        return table

    def free(self, *tables: DataFrame) -> None:
        """Delete tables saved by this instance that are no longer needed."""
        for table in tables:
            self._folders.pop(table).remove()


@contextmanager
def saved(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of a ``with`` block, then delete the files."""
    with Scratch() as scratch:
        yield scratch.save(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _materialize(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, eagerly deleting the unneeded shuffle files."""
    spark = rows.sparkSession
    with setting(spark, _DROP_SHUFFLE_FILES, "true"):
        rows.write.parquet(f"{folder}/rows")
    return spark.read.schema(rows.schema).parquet(f"{folder}/rows")


def _new_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    return TemporaryFolder(spark, _shared_folder(spark), f"orderlake-{purpose}")


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderlake-"))
    return sc.getCheckpointDir()
