"""Extended JSON: plain JSON with IDs as ``{"$oid": ...}`` and timestamps as ``{"$date": ...}``.

Reading takes two steps. `parse_json` with a schema from `to_string_schema` reads every leaf field
as a string, and `cast_leaf_fields` then casts them. Parsing directly into the target types would
silently turn both a quoted ``"3"`` and an invalid ``2.5`` into null.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    extract,
    floor,
    from_json,
    get,
    left,
    lit,
    lpad,
    replace,
    schema_of_variant,
    struct,
    substring_index,
    to_json,
    transform,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from orderlake.functions.casts import conversion_error

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_CORRUPT_RECORD_OPTIONS = {
    **_STRICT_JSON_OPTIONS,
    "columnNameOfCorruptRecord": "trouble",
}


def parse_json(text: Column, schema: DataType | str) -> Column:
    """Parse standard JSON. A schema mismatch nulls only the affected field."""
    return from_json(text, schema, _STRICT_JSON_OPTIONS)


def json_path(text: Column, *keys: str) -> Column:
    """Extract the value at the nested ``keys`` as a string; null if missing or JSON null."""
    schema: DataType = StringType()
    for key in reversed(keys):
        schema = StructType([StructField(key, schema)])
    value = parse_json(text, schema)
    for key in keys:
        value = value[key]
    return value


def is_json_object(text: Column) -> Column:
    """Check that ``text`` is exactly one complete JSON object with no trailing content."""
    return _ends_with_sentinel(
        parse_json(_wrap_with_sentinel(text), "array<struct<`$end`:string>>"), text
    )


def parse_json_object(text: Column, schema: StructType) -> Column:
    """Parse ``text`` like `parse_json` if it passes `is_json_object`; otherwise return null.

    A single pass parses and validates, unless the record is flagged as corrupt. Spark continues
    after both a schema mismatch and a syntax error within a field, so corrupt records need extra
    passes to distinguish the two.
    """
    element_schema = StructType([*schema, StructField("$end", StringType())])
    envelope = (
        StructType()
        .add("values", ArrayType(element_schema))
        .add("trouble", StringType())
    )
    envelope_json = concat(lit('{"values":'), _wrap_with_sentinel(text), lit("}"))

    def extract_object(parsed: Column) -> Column:
        fast_path = when(
            _ends_with_sentinel(parsed["values"], text), get(parsed["values"], 0)
        )
        fallback = when(is_json_object(text), parse_json(text, element_schema))
        return when(parsed["trouble"].isNull(), fast_path).otherwise(fallback)

    return _evaluate_once(
        from_json(envelope_json, envelope, _CORRUPT_RECORD_OPTIONS), extract_object
    )


def parse_json_strictly(text: Column, schema: StructType) -> Column:
    """Parse like `parse_json`, but fail the query on a syntax error or schema mismatch."""

    def fail_if_corrupt(parsed: Column) -> Column:
        error = conversion_error(
            left(text, lit(200)), "the expected objects and arrays"
        )
        return when(parsed["trouble"].isNull(), parsed).otherwise(error)

    parse_schema = StructType([*schema, StructField("trouble", StringType())])
    return _evaluate_once(
        from_json(text, parse_schema, _CORRUPT_RECORD_OPTIONS), fail_if_corrupt
    )


def _evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``expr``, binding it to a lambda variable so it is evaluated only once."""
    return get(transform(array(expr), func), 0)


def _wrap_with_sentinel(text: Column) -> Column:
    """Build a JSON array of ``text`` followed by a sentinel object.

    Spark stops parsing after the first value and would ignore trailing content. It reaches the
    sentinel only if the input is well formed. The sentinel contains the input's hash, so the
    input cannot forge it.
    """
    return concat(lit("["), text, lit(',{"$end":"'), _hash_text(text), lit('"}]'))


def _ends_with_sentinel(values: Column, text: Column) -> Column:
    def is_expected(value: Column, index: Column) -> Column:
        return when(index == 0, value.isNotNull()).otherwise(
            value["$end"] == _hash_text(text)
        )

    return transform(values, is_expected).eqNullSafe(lit([True, True]))


def _hash_text(text: Column) -> Column:
    return xxhash64(text).cast("string")


def extract_object_id(value: Column) -> Column:
    """Extract the ID from a variant holding ``{"$oid": "..."}`` or a plain string; else null."""
    unwrapped = coalesce(try_variant_get(value, "$['$oid']", "variant"), value)
    return when(schema_of_variant(unwrapped) == "STRING", unwrapped.cast("string"))


def to_string_schema(data_type: DataType) -> DataType:
    """Return the Extended JSON schema for ``data_type``, with every leaf field as a string."""
    if isinstance(data_type, StructType):
        return StructType(
            [StructField(f.name, to_string_schema(f.dataType)) for f in data_type]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(to_string_schema(data_type.elementType))
    if isinstance(data_type, TimestampNTZType):
        return StructType([StructField("$date", StringType())])
    return StringType()


def prune_schema(data_type: DataType, paths: Sequence[str]) -> DataType:
    """Prune ``data_type`` to the dotted ``paths``, so that parsing skips all other fields."""
    if "" in paths:
        return data_type
    if isinstance(data_type, ArrayType):
        return ArrayType(prune_schema(data_type.elementType, paths))
    subpaths_by_field = defaultdict(list)
    for name, _, subpath in (path.partition(".") for path in paths):
        subpaths_by_field[name].append(subpath)
    pruned = StructType()
    for name, subpaths in subpaths_by_field.items():
        pruned.add(name, prune_schema(data_type[name].dataType, subpaths))
    return pruned


def cast_leaf_fields(
    value: Column, data_type: DataType, cast: Callable[[Column, DataType], Column]
) -> Column:
    """Cast from ``to_string_schema(data_type)`` to ``data_type``, preserving nulls at any depth."""
    if to_string_schema(data_type) == data_type:
        return value
    if isinstance(data_type, StructType):
        fields = [
            cast_leaf_fields(value[f.name], f.dataType, cast).alias(f.name)
            for f in data_type
        ]
        return when(value.isNotNull(), struct(*fields))
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda item: cast_leaf_fields(item, data_type.elementType, cast)
        )
    if isinstance(data_type, TimestampNTZType):
        return cast(value["$date"], data_type)
    return cast(value, data_type)


def date_text(time: Column) -> Column:
    """A clock time as ``2026-07-03T08:15:00.250Z``, without the fraction when it is zero.

    ``date_format`` would pass through the session's zone and move times that do not exist there.
    """
    text = replace(time.cast("string"), lit(" "), lit("T"))
    millis = floor(extract(lit("SECOND"), time) * 1000) % 1000
    fraction = when(millis > 0, concat(lit("."), lpad(millis.cast("string"), 3, "0")))
    return concat(substring_index(text, ".", 1), fraction.otherwise(""), lit("Z"))


def wrapped(tag: str, text: Column) -> Column:
    """Wrap ``text`` in the struct ``{tag: text}``; null if ``text`` is null."""
    return when(text.isNotNull(), struct(text.alias(tag)))


def to_document(fields: Mapping[str, Column]) -> Column:
    """Serialize ``fields`` as one line of JSON, including null fields."""
    columns = [value.alias(name) for name, value in fields.items()]
    return to_json(struct(*columns), {"ignoreNullFields": "false"})
