"""City name normalization using a curated alias table that maps ``spelling`` to ``city``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull

from orderlake.functions.text import spelling_key
from orderlake.sources.scratch import save


def build_alias_lookup(aliases: DataFrame) -> DataFrame:
    """Map each ``city_key`` to one ``known_city``, taking the first by code point on conflict."""
    valid_aliases = aliases.dropna(subset=["spelling", "city"])
    by_key = valid_aliases.groupBy(spelling_key(col("spelling")).alias("city_key"))
    return save(by_key.agg(F.min("city").alias("known_city")))


def clean_cities(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Replace ``shipping_city`` with its canonical name, if any; flag matches in ``is_mapped``.

    Spark broadcasts the materialized lookup if it is small, and otherwise splits skewed partitions.
    """
    join_condition = spelling_key(col("shipping_city")) == col("city_key")
    cleaned_cols = {
        "shipping_city": coalesce("known_city", "shipping_city"),
        "is_mapped": isnotnull("known_city"),
    }
    joined = df.join(build_alias_lookup(aliases), join_condition, "left")
    return joined.withColumns(cleaned_cols).drop("city_key", "known_city")


def count_city_spellings(items: DataFrame) -> DataFrame:
    """Return the ``line_count`` for each distinct, non-empty ``city_key``."""
    raw_counts = items.groupBy("shipping_city").count()
    by_key = raw_counts.groupBy(spelling_key(col("shipping_city")).alias("city_key"))
    return by_key.agg(F.sum("count").alias("line_count")).filter(col("city_key") != "")
