"""Tests for ingesting exports into the bronze layer: landing, validation and upserts."""

import pytest
from orderlake.plans.status_history import (
    extract_status_observations,
    merge_status_observations,
    update_status_history,
)
from orderlake.plans.tables import RAW_ORDERS, STATUS_HISTORY
from orderlake.sources.datasets import read_table
from tests.compare import collect_sorted
from tests.shop import make_bronze_df, make_order_json, july, load, object_id, table

LINE_COLUMNS = ["line_id", "exported_at", "document"]
FIRST, SECOND, THIRD = (
    make_order_json(1, name) for name in ("first", "second", "third")
)
OTHER_DOCUMENT = make_order_json(2, "other")


def read_raw_orders(warehouse) -> list[tuple]:
    return collect_sorted(warehouse[RAW_ORDERS].read(), "document", "ingested_at")


def make_plain_export(*documents: str):
    return table("document string", zip(documents))


def test_status_history_is_independent_of_load_order(warehouse):
    status_by_day = {2: "PENDING", 3: "COMPLETED", 4: None, 5: "COMPLETED"}
    loads = {
        day: load(day, make_order_json(1, "T", status=status))
        for day, status in status_by_day.items()
    }
    warehouse[RAW_ORDERS].replace(
        make_bronze_df(make_order_json(1, "T", status="PENDING"))
    )
    history_table = warehouse[STATUS_HISTORY]
    for day in (5, 3, 2, 4, 3):
        update_status_history(warehouse, loads[day])
    merge_status_observations(history_table, extract_status_observations(loads[4]))
    assert collect_sorted(history_table.read().drop("sightings")) == [
        (object_id(1), 1, "PENDING", july(1), july(3), False),
        (object_id(1), 2, "COMPLETED", july(3), july(4), False),
        (object_id(1), 3, None, july(4), july(5), False),
        (object_id(1), 4, "COMPLETED", july(5), None, True),
    ]
