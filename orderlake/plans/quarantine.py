"""Validate export lines before loading so that one bad order cannot fail the daily job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, isnull, lit, when

from orderlake.functions.conditions import names_where
from orderlake.orders.documents import ORDER_FIELDS, read_export_fields
from orderlake.orders.faults import gate_faults, typing_faults
from orderlake.sources import files
from orderlake.sources.exports import LINE_SCHEMA


def with_rejection_reasons(lines: DataFrame) -> DataFrame:
    """Add a ``reasons`` array of failed checks to each export line, empty for valid lines."""
    error_conditions = typing_faults() | gate_faults()
    # Stricter than staging, which also casts "yes" or 1 to boolean: those indicate a faulty source.
    error_conditions["bad_premium"] = ~col("customer.profile.is_premium").isin(
        "true", "false"
    )
    reasons = (
        when(~col("readable"), lit(["not_json"]))
        .when(isnull("_id"), lit(["no_id"]))
        .otherwise(names_where(error_conditions))
    )
    parsed = read_export_fields(lines, "_id", *ORDER_FIELDS)
    return parsed.select(*lines.columns, reasons.alias("reasons"))


def quarantine_invalid_lines(lines: DataFrame, output_dir: str) -> str:
    """Split lines into valid and quarantined partitions under ``output_dir``, which must not exist.

    A single job writes both, including rejection reasons. Returns the valid lines' landing folder.
    """
    is_valid = array_size("reasons") == 0
    validated = with_rejection_reasons(lines).withColumns(
        {
            "verdict": when(is_valid, "sound").otherwise("quarantined"),
            "reasons": when(~is_valid, col("reasons")),
        }
    )
    validated.write.partitionBy("verdict", "exported_at").json(output_dir)
    for status in ("sound", "quarantined"):
        files.make_folder(lines.sparkSession, f"{output_dir}/verdict={status}")
    return f"{output_dir}/verdict=sound"


def read_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the raw lines rejected by `quarantine_invalid_lines`, with their ``reasons``."""
    schema = f"reasons array<string>, {LINE_SCHEMA}"
    return spark.read.json(
        f"{base_dir}/verdict=quarantined", schema=schema, mode="FAILFAST"
    )
