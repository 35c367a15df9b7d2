"""Tests for JSON round-tripping and duplication of typed orders."""

import json
import re
from hashlib import md5

import pytest

from orderlake.orders import queries
from orderlake.orders.rehearsal import duplicate_orders
from orderlake.sources.datasets import read_table
from tests.compare import assert_same_rows, collect_sorted


@pytest.fixture
def orders(spark, odd_shop):
    return read_table(spark, odd_shop, "order_documents")


def to_extended_json(order) -> dict:
    timestamp = order.processed_at
    iso_timestamp = (
        timestamp
        and timestamp.isoformat(timespec="milliseconds").removesuffix(".000") + "Z"
    )
    extended_fields = {
        "_id": {"$oid": order._id},
        "processed_at": timestamp and {"$date": iso_timestamp},
    }
    return order.asDict(recursive=True) | extended_fields


def test_sampled_documents_get_one_exact_duplicate(spark, odd_shop, orders):
    def is_sampled(order) -> bool:
        return int(md5(f"dup:{order._id}".encode()).hexdigest()[:8], 16) % 100 < 5

    result_df = queries.inject_duplicates(spark, odd_shop)
    sampled_orders = list(filter(is_sampled, orders.collect()))
    assert sampled_orders
    assert_same_rows(result_df.filter("is_copy").drop("is_copy", "_id"), sampled_orders)
    assert_same_rows(
        result_df.filter("NOT is_copy").drop("is_copy", "source_id"), orders
    )
    assert_same_rows(result_df, duplicate_orders(orders.repartition(3)))


def test_repeated_duplication_generates_unique_ids(orders):
    duplicated_df = duplicate_orders(
        duplicate_orders(orders, 50).drop("source_id", "is_copy"), 50
    )
    ids = [document_id for (document_id,) in collect_sorted(duplicated_df, "_id")]
    assert len(set(ids)) == len(ids)
    assert all(re.fullmatch("[0-9a-f]{24}", document_id) for document_id in ids)
