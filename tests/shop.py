"""Builders for small test tables. All orders, customers and faults in the tests are synthetic."""

import json
from collections.abc import Iterable
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderlake.orders.documents import COLLECTION

SCHEMAS = {
    "order_documents": COLLECTION.simpleString(),
    "order_exports": "line_id bigint, exported_at timestamp_ntz, document string",
    "bronze_orders": "_id string, document string, ingested_at timestamp_ntz",
    "staged_items": (
        "order_item_id string, transaction_id string, processed_at timestamp_ntz, "
        "customer_id string, customer_age int, is_premium boolean, shipping_city string, "
        "shipping_state string, payment_method string, payment_status string, sku string, "
        "product_name string, unit_price decimal(12,2), quantity int, discount_applied decimal(5,4)"
    ),
    "product_catalog": "sku string, product_name string, base_price decimal(12,2)",
    "city_aliases": "spelling string, city string",
    "postal_ranges": "prefix_from int, prefix_to int, city string, state_code string",
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp_ntz",
    "lineitem": (
        "l_orderkey bigint, l_partkey bigint, l_linenumber int, l_quantity double, "
        "l_discount double"
    ),
    "part": "p_partkey bigint, p_name string, p_retailprice double",
}


class SimulatedCrash(BaseException):
    """Simulates the job being killed. It is never caught, so it triggers no retries."""


def _to_arrow_table(schema: StructType, rows: Iterable[tuple | dict]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def table(schema: str, rows: Iterable[tuple | dict]) -> DataFrame:
    """Create a DataFrame. ``schema`` is either a table name in ``SCHEMAS`` or a DDL string."""
    struct_type = StructType.fromDDL(SCHEMAS.get(schema, schema))
    return SparkSession.active().createDataFrame(
        _to_arrow_table(struct_type, rows), struct_type
    )


def write_dataset(data_dir: Path, **tables: Iterable[tuple | dict]) -> str:
    """Write every shop table as Parquet. Tables that are not provided are written empty."""
    for name, schema in SCHEMAS.items():
        arrow_table = _to_arrow_table(StructType.fromDDL(schema), tables.get(name, []))
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


def july(day: int) -> datetime:
    return datetime(2026, 7, day)


def object_id(number: int) -> str:
    return f"{number:024x}"


def line(price=10.0, quantity=1, discount=0.0, sku="LAMP") -> dict:
    """Build a cart line item."""
    financials = {
        "unit_price": price,
        "quantity": quantity,
        "discount_applied": discount,
    }
    return {"sku": sku, "product_name": "Desk Lamp", "financials": financials}


def make_order_json(
    number: int,
    transaction: str | None,
    *lines: dict | None,
    at: str = "2026-07-01T10:00:00Z",
    buyer: str | None = "C1",
    city: str = "Curitiba",
    state: str = "KV",
    status: str | None = "COMPLETED",
    method: str | None = "Wallet",
    **overrides: object,
) -> str:
    """Build an order as JSON, with one default line unless ``lines`` or ``cart`` is provided."""
    order = {
        "_id": {"$oid": object_id(number)},
        "transaction_id": transaction,
        "processed_at": {"$date": at},
        "customer": {
            "customer_id": buyer,
            "profile": {"age": 30, "is_premium": False},
            "shipping_address": {"city": city, "state": state, "zip_code": "12345-678"},
        },
        "cart": list(lines) or [line()],
        "payment": {"method": method, "status": status},
    }
    return json.dumps(order | overrides, ensure_ascii=False)


def make_bronze_df(*documents: str, day: int = 1) -> DataFrame:
    """Create a bronze DataFrame with every document ingested on the given day in July."""
    rows = [
        (json.loads(document)["_id"]["$oid"], document, july(day))
        for document in documents
    ]
    return table("bronze_orders", rows)


def load(day: int, *documents: str, first_line: int = 0) -> DataFrame:
    """Create a DataFrame of export lines for a load on the given day in July."""
    numbered_lines = enumerate(documents, first_line)
    return table(
        "order_exports",
        [(line_id, july(day), document) for line_id, document in numbered_lines],
    )


def item(
    transaction: str | None, price: str | None = "10", **overrides: object
) -> dict:
    """Build a staged line item."""
    return {
        "order_item_id": transaction,
        "transaction_id": transaction,
        "processed_at": july(1),
        "customer_id": "C1",
        "shipping_city": "Curitiba",
        "shipping_state": "KV",
        "payment_status": "COMPLETED",
        "sku": "LAMP",
        "unit_price": price and Decimal(price),
        "quantity": 1,
        "discount_applied": Decimal(0),
    } | overrides


def items(*rows: dict) -> DataFrame:
    return table("staged_items", rows)
