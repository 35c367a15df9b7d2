"""Dataset readers. A dataset is a directory with one Parquet file or directory per table."""

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name`` in a dataset."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table from a dataset."""
    return spark.read.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables from a dataset."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, schema: str
) -> DataFrame:
    """Read one table from a dataset as a file stream."""
    # The streaming file source requires a directory or glob, and the table may be a single file.
    return spark.readStream.schema(schema).parquet(table_path(data_dir, f"{{{name}}}"))
