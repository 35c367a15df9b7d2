"""Data profiling for tables and JSON documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    flatten,
    get,
    isnotnull,
    lit,
    map_entries,
    octet_length,
    parse_json,
    posexplode,
    replace,
    schema_of_variant,
    size,
    split,
    struct,
    transform,
    try_divide,
    try_element_at,
    try_variant_get,
    when,
)

from orderlake.session import setting
from orderlake.sources.scratch import save


def profile_columns(df: DataFrame) -> DataFrame:
    """Return exact counts of nulls, distinct values and the most frequent value per column."""
    string_values = array(*(col(column).cast("string") for column in df.columns))
    values = df.select(posexplode(string_values).alias("position", "value"))
    counts = values.groupBy("position", "value").count()
    # Add a zero null count per column so that every column appears even if the table is empty.
    zero_counts = df.sparkSession.range(len(df.columns), numPartitions=1).selectExpr(
        "int(id) AS position", "string(NULL) AS value", "0L AS count"
    )
    non_null_count = when(isnotnull("value"), col("count")).otherwise(0)
    by_column = counts.union(zero_counts).groupBy("position")
    profiles = by_column.agg(
        F.sum("count").alias("row_count"),
        F.sum(col("count") - non_null_count).alias("null_count"),
        count("value").alias("distinct_count"),
        F.max(non_null_count).alias("top_count"),
        try_divide(F.max(non_null_count), F.sum("count")).alias("top_share"),
    )
    column_name = get(lit(df.columns), "position").alias("column_name")
    return profiles.select(column_name, "*").drop("position")


def count_json_paths(df: DataFrame, json_col: str, by: str) -> DataFrame:
    """Count the documents containing each ``json_path`` and ``json_type``, grouped by ``by``.

    The documents must be JSON objects. For duplicate keys, the last value is used. Each document is
    traversed within its own row, so only counts are shuffled.
    """
    with setting(df.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true"):
        paths = df.select(by, explode(_typed_paths(col(json_col))).alias("typed"))
        counts = save(paths.groupBy(by, "typed").agg(count("*").alias("documents")))
    parts = split("typed", " ", 2)
    return counts.select(
        by, parts[1].alias("json_path"), parts[0].alias("json_type"), "documents"
    )


def _typed_paths(text: Column) -> Column:
    """Collect the distinct ``type path`` strings of a JSON object by breadth-first traversal."""

    def visit_level(acc: Column, _: Column) -> Column:
        paths = concat(acc["found"], transform(acc["level"], _typed_path))
        next_level = flatten(
            transform(F.filter(acc["level"], _is_nested), _child_nodes)
        )
        next_acc = struct(paths.alias("found"), next_level.alias("level"))
        return when(size(acc["level"]) > 0, next_acc).otherwise(acc)

    empty = array().cast("array<string>")
    roots = _object_member_nodes(lit(""), parse_json(text).cast("map<string, variant>"))
    # The number of opening brackets is an upper bound on the nesting depth.
    bracket_counts = (
        octet_length(text) - octet_length(replace(text, lit(b))) for b in "[{"
    )
    levels = array_repeat(lit(0), sum(bracket_counts))
    result = aggregate(
        levels, struct(empty.alias("found"), roots.alias("level")), visit_level
    )
    return array_distinct(result["found"])


def _json_node(path: Column, value: Column) -> Column:
    members = try_variant_get(value, "$", "map<string, variant>").alias("members")
    elements = try_variant_get(value, "$", "array<variant>").alias("elements")
    return struct(path.alias("path"), value.alias("value"), members, elements)


def _is_nested(node: Column) -> Column:
    return node["members"].isNotNull() | node["elements"].isNotNull()


def _object_member_nodes(prefix: Column, members: Column) -> Column:
    entries = map_entries(members)
    return transform(
        entries, lambda entry: _json_node(concat(prefix, entry["key"]), entry["value"])
    )


def _child_nodes(node: Column) -> Column:
    element_path = concat(node["path"], lit("[]"))
    elements = transform(
        node["elements"], lambda element: _json_node(element_path, element)
    )
    return coalesce(
        _object_member_nodes(concat(node["path"], lit(".")), node["members"]), elements
    )


def _typed_path(node: Column) -> Column:
    type_names = expr("map('STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null')")
    leaf_type = coalesce(
        try_element_at(type_names, schema_of_variant(node["value"])), lit("number")
    )
    nested_type = when(node["members"].isNotNull(), "object").when(
        node["elements"].isNotNull(), "array"
    )
    return concat_ws(" ", nested_type.otherwise(leaf_type), node["path"])
