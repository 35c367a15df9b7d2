"""Unit tests for the JSON, time period and money column expressions."""

from datetime import date, datetime
from decimal import Decimal
from hashlib import md5

import pytest
from pyspark.sql.functions import col, lit, parse_json
from pyspark.sql.types import StructType

from orderlake.functions import extended_json, money, periods
from tests.shop import table

pytestmark = pytest.mark.usefixtures("spark")

# This time does not exist in the session time zone: DST skips from 00:00 to 01:00.
DST_GAP_TIME = datetime(2025, 9, 7, 0, 30)


def assert_maps(column_fn, expected: dict, value_type: str = "string") -> None:
    df = table(f"value {value_type}", [(value,) for value in expected])
    assert dict(df.select("value", column_fn(col("value"))).collect()) == expected


@pytest.fixture(params=[True, False], ids=["ansi", "legacy"])
def either_mode(request, configure):
    configure("spark.sql.ansi.enabled", request.param)


# Synthetic valid and malformed inputs, mapped to whether each is a single complete JSON object.
IS_JSON_OBJECT_CASES = {
    '{"a": {"b": 1}}': True,
    ' {"a": 5}\t': True,
    '{"$end": "here"}': True,
    "{}": True,
    "": False,
    "null": False,
    '[{"a": {}}]': False,
    '{"a": {"b": 1}': False,
    '{"a": {"b": 1,}}': False,
    '{"a": {"b": tru}}': False,
    '{"a": {}} x': False,
    '{"a": {}}{"a": {}}': False,
    '{"a": {}},{"a": {}}': False,
    '{"a": {}}]': False,
    '{},{"$end": "here"}]}': False,
    "{'a': {}}": False,
    '{"c": NaN}': False,
}


def test_only_a_single_well_formed_json_object_is_accepted():
    schema = StructType.fromDDL("a struct<b: string>")
    assert_maps(extended_json.is_json_object, IS_JSON_OBJECT_CASES)
    assert_maps(
        lambda text: extended_json.parse_json_object(text, schema).isNotNull(),
        IS_JSON_OBJECT_CASES,
    )


def test_extract_json_path_returns_string_or_null():
    assert_maps(
        lambda text: extended_json.json_path(text, "a", "b"),
        {
            '{"a": {"b": "S\\u00e3o"}}': "São",
            '{"a": {"b": 7}}': "7",
            '{"a": {"b": "null"}}': "null",
            '{"a": {"b": null}}': None,
            '{"a": {"B": 1}}': None,
            '{"a": 7}': None,
        },
    )


def test_prune_schema_handles_nested_structs_and_arrays():
    schema = StructType.fromDDL(
        "a struct<x: int, y: int>, b array<struct<x: int, y: int>>, c int"
    )
    pruned = extended_json.prune_schema(schema, ["b.y", "a.x", "a"])
    assert (
        pruned.simpleString() == "struct<b:array<struct<y:int>>,a:struct<x:int,y:int>>"
    )


def test_extract_object_id_accepts_oid_wrapper_or_plain_string():
    valid_ids = {'{"$oid": "ab"}': "ab", '"ab"': "ab", '""': ""}
    invalid_ids = dict.fromkeys(
        ["7", '{"$oid": 7}', '{"$oid": null}', "{}", '["ab"]', "null"]
    )
    assert_maps(
        lambda text: extended_json.extract_object_id(parse_json(text)),
        valid_ids | invalid_ids,
    )


def test_timestamps_are_formatted_with_millisecond_precision():
    assert_maps(
        extended_json.date_text,
        {
            datetime(2026, 7, 3, 8, 15, 0, 250_000): "2026-07-03T08:15:00.250Z",
            datetime(2026, 7, 3, 8, 15, 59, 7_999): "2026-07-03T08:15:59.007Z",
            datetime(2026, 7, 3, 8, 15, 0, 999): "2026-07-03T08:15:00Z",
            DST_GAP_TIME: "2025-09-07T00:30:00Z",
            None: None,
        },
        "timestamp_ntz",
    )


def test_period_starts_are_unaffected_by_session_dst_gap():
    day_starts = {DST_GAP_TIME: datetime(2025, 9, 7), None: None}
    assert_maps(
        lambda time: periods.truncate_time(time, "day"), day_starts, "timestamp_ntz"
    )
    week_starts = {
        DST_GAP_TIME: date(2025, 9, 1),
        datetime(2026, 1, 1): date(2025, 12, 29),
    }
    assert_maps(
        lambda time: periods.period_start(time, "week"), week_starts, "timestamp_ntz"
    )
    bucket_starts = {
        DST_GAP_TIME: DST_GAP_TIME,
        datetime(2025, 9, 7, 0, 29, 59): datetime(2025, 9, 7),
    }
    assert_maps(
        lambda time: periods.time_bucket_start(time, 30), bucket_starts, "timestamp_ntz"
    )


def test_period_start_rejects_unknown_grain():
    with pytest.raises(ValueError, match="fortnight"):
        periods.period_start(col("time"), "fortnight")


def test_half_a_cent_rounds_away_from_zero():
    expected = {
        Decimal("28.405"): Decimal("28.41"),
        Decimal("-0.025"): Decimal("-0.03"),
    }
    assert_maps(money.round_money, expected, "decimal(38,6)")


def test_divide_money_avoids_double_rounding(either_mode):
    amount = lit(Decimal("150.0049")).cast("decimal(38,6)")
    quotients = {30_001: Decimal("0.00"), 30_000: Decimal("0.01"), 0: None}
    assert_maps(lambda count: money.divide_money(amount, count), quotients, "bigint")
