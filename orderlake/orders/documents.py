"""Order document schemas and conversions between typed nested rows and JSON."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    lit,
    transform,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

from orderlake.functions.casts import conversion_error, lenient_cast, strict_cast
from orderlake.functions.extended_json import (
    cast_leaf_fields,
    date_text,
    extract_object_id,
    parse_json,
    parse_json_object,
    parse_json_strictly,
    prune_schema,
    to_string_schema,
    to_document,
    wrapped,
)
from orderlake.functions.money import correct_sign
from orderlake.functions.periods import timestamp_ntz_literal
from orderlake.operators.nesting import with_column_evaluated_once
from orderlake.operators.versions import dedupe_latest

# The payment statuses of orders that count as sales.
PAID_STATUSES = ("COMPLETED", "REFUNDED")

# Matches a full zip code, such as 12345-678.
FULL_ZIP_CODE = r"\A[0-9]{5}-[0-9]{3}\z"

TEXT = StringType()
TIME = TimestampNTZType()
INTEGER = IntegerType()
BOOLEAN = BooleanType()
PRICE = DecimalType(12, 2)
DISCOUNT = DecimalType(5, 4)


@dataclass(frozen=True)
class Precision:
    """Decimal types of staged prices and discounts. Extra scale is rounded; overflow is invalid."""

    price: DecimalType = PRICE
    discount: DecimalType = DISCOUNT


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


CART_LINE = _struct(
    sku=TEXT,
    product_name=TEXT,
    financials=_struct(unit_price=PRICE, quantity=INTEGER, discount_applied=DISCOUNT),
)
ORDER = _struct(
    transaction_id=TEXT,
    processed_at=TIME,
    customer=_struct(
        customer_id=TEXT,
        profile=_struct(age=INTEGER, is_premium=BOOLEAN),
        shipping_address=_struct(city=TEXT, state=TEXT, zip_code=TEXT),
    ),
    cart=ArrayType(CART_LINE),
    payment=_struct(method=TEXT, status=TEXT),
)
ORDER_FIELDS = tuple(ORDER.names)
COLLECTION = StructType([StructField("_id", TEXT), *ORDER])

_TEXT_SCHEMA = StructType([StructField("_id", VariantType()), *to_string_schema(ORDER)])


def is_paid(status: Column) -> Column:
    """Check for an exact match in `PAID_STATUSES`; other casing, padding and null do not match."""
    return status.isin(*PAID_STATUSES)


def read_collection(
    spark: SparkSession,
    path: str | None,
    source_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the full typed collection from files or through any connector Spark has loaded."""
    return spark.read.options(**(options or {})).load(path, source_format, COLLECTION)


def read_fields(df: DataFrame, *fields: str) -> DataFrame:
    """Parse fields of the JSON in ``document`` into columns, with every leaf as a string.

    A nested field such as ``payment.status`` adds a ``payment`` struct pruned to that field.
    ``_id`` is unwrapped to the plain id. Requesting ``cart`` also adds ``bad_cart``, the raw text
    of a cart that is neither null nor an array.
    """
    return _parse_fields(df, fields, parse_json).drop("readable")


def read_export_fields(lines: DataFrame, *fields: str) -> DataFrame:
    """Parse fields like `read_fields` from export lines that may be malformed.

    Adds ``readable``, true if the line is one complete JSON object. Other lines get null fields.
    """
    return _parse_fields(lines, fields, parse_json_object)


def _parse_fields(
    df: DataFrame, fields: Sequence[str], parse: Callable[[Column, StructType], Column]
) -> DataFrame:
    document = col("document")
    parsed = col("_parsed")
    schema = prune_schema(_TEXT_SCHEMA, fields)
    columns = {
        "readable": parsed.isNotNull(),
        **{name: parsed[name] for name in schema.names},
    }
    if "_id" in columns:
        columns["_id"] = extract_object_id(parsed["_id"])
    if "cart" in columns:
        valid_json = when(parsed.isNotNull(), document)
        columns |= _cart_columns(parsed["cart"], schema["cart"].dataType, valid_json)
    df = with_column_evaluated_once(df, "_parsed", parse(document, schema))
    return df.withColumns(columns).drop("_parsed")


def _cart_columns(
    cart: Column, cart_type: ArrayType, document: Column
) -> dict[str, Column]:
    """Build the ``cart`` and ``bad_cart`` columns.

    A cart that parsed as null is re-parsed: it may not be an array, or may contain non-objects.
    """

    def parse_cart_as(data_type: str) -> Column:
        return parse_json(document, f"cart {data_type}")["cart"]

    cart = coalesce(
        cart,
        try_variant_get(parse_cart_as("variant"), "$", cart_type.simpleString()),
        # A variant cannot represent an object with duplicate keys.
        transform(
            parse_cart_as("array<string>"),
            lambda text: parse_json(text, cart_type.elementType),
        ),
    )
    return {"cart": cart, "bad_cart": when(cart.isNull(), parse_cart_as("string"))}


def validated_cart() -> Column:
    """Return the cart parsed by `read_fields`, failing the query on a non-array value."""
    bad_cart = col("bad_cart")
    return when(bad_cart.isNull(), col("cart")).otherwise(
        conversion_error(bad_cart, "array")
    )


def decode_orders(bronze: DataFrame, strict: bool = True) -> DataFrame:
    """Decode ``_id`` and ``document`` into typed nested orders, without cleaning or filtering.

    A value that cannot be cast, or is not the object or array the schema expects, fails the query.
    If ``strict`` is false, it becomes null instead.
    """
    orders = _parse_fields(
        bronze, ORDER_FIELDS, parse_json_strictly if strict else parse_json
    )
    cast = strict_cast if strict else lenient_cast
    return orders.select(
        "_id",
        *(cast_leaf_fields(col(f.name), f.dataType, cast).alias(f.name) for f in ORDER),
    )


def order_json() -> Column:
    """Serialize a typed order row to a JSON document."""
    fields = {name: col(name) for name in COLLECTION.names}
    fields["_id"] = wrapped("$oid", fields["_id"])
    fields["processed_at"] = wrapped("$date", date_text(fields["processed_at"]))
    return to_document(fields)


def to_bronze_rows(documents: DataFrame, ingested_at: datetime) -> DataFrame:
    """Return each raw ``document`` with its ids (null if missing) and the ingestion timestamp."""
    with_ids = read_export_fields(documents, "_id", "transaction_id")
    return with_ids.select(
        "_id",
        "document",
        timestamp_ntz_literal(ingested_at).alias("ingested_at"),
        "transaction_id",
    )


def dedupe_export_lines(lines: DataFrame) -> DataFrame:
    """Keep the latest line per parsed ``_id``, renaming ``exported_at`` to ``ingested_at``."""
    valid_lines = lines.dropna(subset="_id").withColumnRenamed(
        "exported_at", "ingested_at"
    )
    return dedupe_latest(valid_lines, ["_id"], ["ingested_at", "line_id"])


def cart_value() -> Column:
    """Sum a typed ``cart`` before discounts, with signs corrected. Incomplete lines count as 0."""
    decimal_type = "decimal(32,2)"

    def add_line(acc: Column, line: Column) -> Column:
        gross = correct_sign(line["unit_price"] * line["quantity"])
        return (acc + coalesce(gross, lit(0))).cast(decimal_type)

    return aggregate("cart.financials", lit(0).cast(decimal_type), add_line)


def latest_orders(documents: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``transaction_id`` and ``columns`` from each order's last inserted typed document.

    The columns are projected before deduplication to minimize the data shuffled.
    """
    projected = documents.dropna(subset="transaction_id").select(
        "_id", "transaction_id", *columns
    )
    return dedupe_latest(projected, ["transaction_id"], ["_id"]).drop("_id")
