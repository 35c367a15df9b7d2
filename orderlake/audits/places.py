"""Audits of the cities, states and zip codes that customers enter."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    length,
    lit,
    min_by,
    regexp_extract,
    sequence,
    struct,
    trim,
    when,
)

from orderlake.functions.money import round_money
from orderlake.functions.text import spelling_key
from orderlake.operators.components import components_by_shared_key
from orderlake.operators.spelling import edit_distance_join, one_edit_patterns
from orderlake.orders.cities import (
    build_alias_lookup,
    count_city_spellings,
    clean_cities,
)
from orderlake.orders.sales import net_total, sale_period
from orderlake.sources.scratch import save

_ZIP_CODE_PATTERN = r"\A([0-9]{5})-?[0-9]{3}\z"
_MAX_ZIP_PREFIX = 99_999


def compute_alias_coverage(items: DataFrame, aliases: DataFrame) -> DataFrame:
    """Aggregate spelling counts, line counts and revenue by month and city alias lookup status.

    The status is ``proper`` (already canonical), ``respelled`` (corrected by an alias), ``unlisted``
    (not in the alias table) or ``missing`` (null or blank).
    """
    by_spelling = items.groupBy(
        sale_period("month").alias("month_start"), "shipping_city"
    )
    spellings = by_spelling.agg(count("*").alias("lines"), net_total().alias("net"))
    raw_city = col("entered")
    status = (
        when(raw_city.isNull() | (spelling_key(raw_city) == ""), "missing")
        .when(~col("is_mapped"), "unlisted")
        .when(raw_city == col("shipping_city"), "proper")
        .otherwise("respelled")
    )
    cleaned = clean_cities(
        spellings.withColumn("entered", col("shipping_city")), aliases
    )
    return cleaned.groupBy("month_start", status.alias("city_is")).agg(
        count(raw_city).alias("spellings"),
        F.sum("lines").alias("line_count"),
        round_money(F.sum("net")).alias("net_revenue"),
    )


def suggest_city_aliases(
    items: DataFrame, aliases: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return unmapped city spellings with the closest known city within ``max_edits``, if any."""
    alias_lookup = build_alias_lookup(aliases)
    unmapped = save(count_city_spellings(items).join(alias_lookup, "city_key", "anti"))
    alias_lookup = alias_lookup.withColumnRenamed("city_key", "alias_key")
    best_match = F.min(struct("edit_distance", "known_city"))
    matches = edit_distance_join(
        unmapped, "city_key", alias_lookup, "alias_key", max_edits
    )
    suggestions = matches.groupBy("city_key").agg(
        best_match["known_city"].alias("suggested_city"),
        best_match["edit_distance"].alias("edit_distance"),
    )
    return unmapped.join(suggestions, "city_key", "left")


def cluster_city_spellings(items: DataFrame, min_length: int = 6) -> DataFrame:
    """Cluster city spellings into connected components, linking pairs at edit distance 1.

    Each cluster is named after its most frequent spelling. Spellings shorter than ``min_length``
    remain singletons, because one edit can turn a short name into a different city.
    """
    spellings = save(count_city_spellings(items))
    spelling = col("city_key")
    node_keys = spellings.filter(length(spelling) >= min_length).select(
        spelling.alias("node"), explode(one_edit_patterns(spelling)).alias("key")
    )
    components = components_by_shared_key(node_keys).withColumnRenamed(
        "node", "city_key"
    )
    clustered = spellings.join(components, "city_key", "left")
    clustered = save(
        clustered.withColumn("component", coalesce("component", "city_key"))
    )
    clusters = clustered.groupBy("component").agg(
        min_by("city_key", struct(-col("line_count"), "city_key")).alias(
            "cluster_name"
        ),
        count("*").alias("cluster_size"),
    )
    return clustered.join(save(clusters), "component").drop("component")


def build_zip_prefix_lookup(postal_ranges: DataFrame) -> DataFrame:
    """Map each covered zip ``prefix`` to its narrowest range's city and state (at most 100,000 rows)."""
    low = greatest("prefix_from", lit(0))
    high = least("prefix_to", lit(_MAX_ZIP_PREFIX))
    sort_key = struct(
        col("prefix_to").cast("long") - col("prefix_from"),
        "prefix_from",
        isnull("city"),
        "city",
        isnull("state_code"),
        "state_code",
    )
    prefixes = postal_ranges.filter(low <= high).withColumn(
        "prefix", explode(sequence(low, high))
    )
    return prefixes.groupBy("prefix").agg(
        F.min(sort_key)["city"].alias("postal_city"),
        F.min(sort_key)["state_code"].alias("postal_state"),
    )


def validate_states_by_zip(documents: DataFrame, postal_ranges: DataFrame) -> DataFrame:
    """Look up each document's city and state by zip code and check that the entered state matches."""
    address = col("customer.shipping_address")
    prefix = regexp_extract(trim(address["zip_code"]), _ZIP_CODE_PATTERN, 1)
    addresses = documents.select(
        "_id",
        address["state"].alias("state"),
        prefix.try_cast("int").alias("zip_prefix"),
    )
    status = (
        when(isnull("zip_prefix"), "invalid_zip")
        .when(isnull("prefix"), "no_range")
        .when(col("state") == col("postal_state"), "state_agrees")
        .when(col("state") != col("postal_state"), "state_differs")
        .otherwise("state_unknown")
    )
    zip_lookup = broadcast(build_zip_prefix_lookup(postal_ranges))
    joined = addresses.join(zip_lookup, col("zip_prefix") == col("prefix"), "left")
    return joined.select("_id", "postal_city", "postal_state", status.alias("verdict"))
