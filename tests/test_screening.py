"""Fuzz tests comparing export line validation with a pure-Python reference implementation.

All input lines are synthetic and deliberately corrupted.
"""

import json
import re
from datetime import datetime
from decimal import Decimal
from random import Random

from orderlake.audits.loads import detect_schema_drift
from orderlake.plans.quarantine import with_rejection_reasons
from tests.compare import collect_sorted
from tests.shop import make_order_json, line, load

VALID_DOCUMENT = make_order_json(1, "T", line(), line(price="7.50", quantity="2"))
EDGE_CASE_JSON_VALUES = [
    "null",
    "7",
    "-0.5",
    "1e3",
    "true",
    '"7"',
    '"x"',
    '""',
    '"null"',
    "[]",
    "{}",
    "[[1]]",
]
EDGE_CASE_JSON_VALUES += [
    '[{"a": 1, "a": 2}, 3]',
    '{"a": 1, "a": 2}',
    '"\\ud83d"',
    '"[]"',
    "9" * 50,
]


class RawJsonNumber(str):
    """A JSON number preserved as its source text."""


def reject(constant: str):
    raise ValueError(constant)


def parse_json_object(text: str) -> dict | None:
    try:
        value = json.loads(
            text,
            parse_int=RawJsonNumber,
            parse_float=RawJsonNumber,
            parse_constant=reject,
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def get_at_path(value, path: str):
    for key in path.split("."):
        value = value.get(key) if isinstance(value, dict) else None
    return value


def is_integer(value) -> bool:
    integer_match = isinstance(value, str) and re.fullmatch(r" *[+-]?\d+ *", value)
    return bool(integer_match) and -(2**31) <= int(value) < 2**31


def is_decimal(value, limit: int) -> bool:
    pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    decimal_match = isinstance(value, str) and re.fullmatch(pattern, value)
    return bool(decimal_match) and abs(Decimal(value)) < limit


def is_time(value) -> bool:
    try:
        datetime.fromisoformat(value)
    except (TypeError, ValueError):
        return False
    return bool(
        re.fullmatch(r"[\d-]{10}[T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-][\d:]+)?", value)
    )


def get_expected_rejection_reasons(text: str) -> set[str]:
    if (order := parse_json_object(text)) is None:
        return {"not_json"}
    if str not in (
        type(get_at_path(order, "_id")),
        type(get_at_path(order, "_id.$oid")),
    ):
        return {"no_id"}
    cart = order["cart"] if isinstance(order.get("cart"), list) else []
    prices, quantities, discounts = (
        [get_at_path(item, f"financials.{field}") for item in cart]
        for field in ("unit_price", "quantity", "discount_applied")
    )
    booleans = (True, False, "true", "false")
    validation_rules = {
        "bad_date": ([get_at_path(order, "processed_at.$date")], is_time),
        "bad_age": ([get_at_path(order, "customer.profile.age")], is_integer),
        "bad_premium": (
            [get_at_path(order, "customer.profile.is_premium")],
            booleans.__contains__,
        ),
        "bad_cart": ([order.get("cart")], lambda value: isinstance(value, list)),
        "bad_quantity": (quantities, is_integer),
        "bad_price": (prices, lambda value: is_decimal(value, 10**10)),
        "bad_discount": (discounts, lambda value: is_decimal(value, 10)),
    }
    reasons = {
        reason
        for reason, (values, is_valid) in validation_rules.items()
        if not all(value is None or is_valid(value) for value in values)
    }
    required_values = {
        "no_transaction": [order.get("transaction_id")],
        "no_customer": [get_at_path(order, "customer.customer_id")],
        "no_price": prices,
    }
    if cart and get_at_path(order, "payment.status") in ("COMPLETED", "REFUNDED"):
        reasons |= {
            reason for reason, values in required_values.items() if None in values
        }
    return reasons


def make_malformed_lines() -> list[str]:
    rng, decoder = Random(5), json.JSONDecoder()
    lines = [VALID_DOCUMENT[:end] for end in range(len(VALID_DOCUMENT) + 1)]
    for delimiter in re.finditer(r'": |\[|\}, (?=\{)', VALID_DOCUMENT):
        _, end = decoder.raw_decode(VALID_DOCUMENT, delimiter.end())
        lines += [
            VALID_DOCUMENT[: delimiter.end()] + value + VALID_DOCUMENT[end:]
            for value in EDGE_CASE_JSON_VALUES
        ]
    for _ in range(4000):
        offset = rng.randrange(len(VALID_DOCUMENT))
        num_deleted = rng.randrange(3)
        replacement = rng.choice(["", *'{}[]",:\\0e-. \t\x00ã'])
        lines.append(
            VALID_DOCUMENT[:offset]
            + replacement
            + VALID_DOCUMENT[offset + num_deleted :]
        )
    return [*lines, "[" * 2000, '{"a": ' * 2000, "\ufeff" + VALID_DOCUMENT]


def test_malformed_lines_get_expected_rejection_reasons_without_failing_the_job(spark):
    validated_rows = collect_sorted(
        with_rejection_reasons(load(1, *make_malformed_lines())), "document", "reasons"
    )
    assert [
        row
        for row in validated_rows
        if set(row[1]) != get_expected_rejection_reasons(row[0])
    ] == []
    assert len({reason for _, reasons in validated_rows for reason in reasons}) == 12


def test_schema_drift_counts_paths_in_every_valid_json_object(spark):
    lines = make_malformed_lines()
    expected_count = sum("cart" in (parse_json_object(text) or {}) for text in lines)
    counts_df = detect_schema_drift(load(1, *lines)).filter("json_path = 'cart'")
    assert (
        sum(count for (count,) in collect_sorted(counts_df, "line_count"))
        == expected_count
    )
