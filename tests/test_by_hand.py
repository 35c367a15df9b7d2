"""Boundary tests for reports and audits, using small inputs and hand-calculated results."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from hashlib import md5

import pytest

from orderlake.audits import queries as audits
from orderlake.audits.revenue import (
    summarize_deleted_order_sales,
    reconcile_mart_totals,
)
from orderlake.orders.documents import decode_orders
from orderlake.orders.queries import inject_anomalies
from orderlake.plans.tables import SALES_MART
from orderlake.reports import queries as reports
from tests.compare import collect_sorted
from tests.shop import (
    make_bronze_df,
    make_order_json,
    item,
    items,
    july,
    line,
    load,
    object_id,
    write_dataset,
)

JUNE_30 = datetime(2026, 6, 30, 23, 59)


def make_collection_rows(*documents: str) -> list[dict]:
    return decode_orders(make_bronze_df(*documents)).toArrow().to_pylist()


def format_rows(df, *columns: str) -> list[str]:
    return [
        " ".join(map(str, row)).replace(" 00:00:00", "")
        for row in collect_sorted(df, *columns)
    ]


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(spark, write_dataset(tmp_path, **tables))


@pytest.mark.usefixtures("spark")
def test_reports_deleted_orders_regardless_of_remaining_source_rows():
    first = make_order_json(1, "A", line(1))
    second = make_order_json(2, "B", line(2))
    latest = make_order_json(3, "N")

    def get_deleted_sales(*source_documents: str) -> list[str]:
        sales_df = summarize_deleted_order_sales(
            make_bronze_df(first, second, latest),
            decode_orders(make_bronze_df(*source_documents)),
        )
        return format_rows(sales_df, "older_than_source", "total_orders", "net_revenue")

    assert get_deleted_sales(latest) == ["True 2 3.00"]
    assert get_deleted_sales() == ["False 3 13.00"]
    assert get_deleted_sales(second) == ["False 1 10.00", "True 1 1.00"]
    assert (
        get_deleted_sales(
            make_order_json(9, "A"), make_order_json(2, "renamed"), latest
        )
        == []
    )


@pytest.mark.usefixtures("spark")
def test_deleted_order_has_no_sales_when_latest_version_is_unpaid():
    versions_df = make_bronze_df(make_order_json(1, "A", status="FAILED"), day=5).union(
        make_bronze_df(make_order_json(3, "A"))
    )
    assert summarize_deleted_order_sales(
        versions_df, decode_orders(make_bronze_df(make_order_json(2, "B")))
    ).isEmpty()


def test_order_spanning_two_months_causes_gap_in_reconciliation_total(run):
    lines = [item("A", processed_at=JUNE_30), item("A"), item("B", processed_at=None)]
    gaps_df = run(
        audits.mart_reconciliation,
        staged_items=[*lines, item("C", discount_applied=None)],
    )
    assert format_rows(
        gaps_df, "is_total", "month_start", "order_gap", "gross_without_net"
    ) == [
        "False None 0 0.00",
        "False 2026-06-01 0 0.00",
        "False 2026-07-01 0 10.00",
        "True None 1 10.00",
    ]


def test_collision_losses_only_include_paid_orders_superseded_by_another_customer(run):
    documents = make_collection_rows(
        *(
            make_order_json(1, "T", line(5)),
            make_order_json(2, "T", line(-3, 2)),
            make_order_json(3, "T", buyer="C2"),
        ),
        *(
            make_order_json(4, "U", status="FAILED"),
            make_order_json(5, "U", buyer="C2"),
        ),
        *(
            make_order_json(6, "V"),
            make_order_json(7, "V"),
            make_order_json(8, "V", buyer=None),
        ),
    )
    losses_df = run(audits.order_collision_losses, order_documents=documents)
    assert collect_sorted(losses_df) == [
        (object_id(2), "T", "C1", Decimal("6.00"), object_id(3))
    ]


def test_classifies_cities_by_alias_coverage(run):
    cities = ["Natal", " natal", "NATAL", "NATAL", "Recife", " ", None]
    lines = [item("T", shipping_city=city) for city in cities]
    aliases = [("NATAL", "Natal")]
    coverage_df = run(
        audits.city_cleaning_coverage, staged_items=lines, city_aliases=aliases
    )
    assert format_rows(coverage_df.drop("month_start")) == [
        "missing 1 2 20.00",
        "proper 1 1 10.00",
        "respelled 2 3 30.00",
        "unlisted 1 1 10.00",
    ]


def test_weekly_mart_ends_weeks_on_sunday_and_counts_distinct_customers(run):
    timestamps = {"A": july(1), "B": datetime(2026, 7, 5, 23, 59, 59), "C": july(6)}
    lines = [
        item(transaction_id, processed_at=timestamp)
        for transaction_id, timestamp in timestamps.items()
    ]
    mart_df = run(reports.weekly_sales_mart, staged_items=lines)
    weeks = format_rows(mart_df, "sale_date", "total_orders", "unique_customers")
    assert weeks == ["2026-06-29 2 1", "2026-07-06 1 1"]


def test_injected_anomalies_are_determined_by_id_hash(run):
    def get_hash_bucket(salt: str, key: str) -> int:
        return int(md5(f"{salt}:{key}".encode()).hexdigest()[:8], 16) % 100

    cart = [line(5, 7), line(None, None), line(5, 7), None]
    orders = make_collection_rows(
        *(make_order_json(n, "T", *cart, city="São Luís") for n in range(400))
    )
    corrupted_orders = (
        run(inject_anomalies, order_documents=orders)
        .orderBy("_id")
        .toArrow()
        .to_pylist()
    )
    for order in orders:
        for position, cart_line in enumerate(order["cart"][:3], 1):
            key, financials = f"{order['_id']}_{position}", cart_line["financials"]
            if get_hash_bucket("price", key) < 2 and financials["unit_price"]:
                financials["unit_price"] *= -1
            if get_hash_bucket("qty", key) < 2:
                financials["quantity"] = -(position % 3)
        if get_hash_bucket("method", order["_id"]) < 5:
            order["payment"]["method"] = None
        if (bucket := get_hash_bucket("city", order["_id"])) < 28:
            order["customer"]["shipping_address"]["city"] = (
                "SÃO LUÍS" if bucket < 14 else "são luís"
            )
    assert corrupted_orders == orders


def test_payment_recovery_is_strictly_after_failure_and_within_24_hours(run):
    paid_at = {"same": "01T10:00:00", "day": "02T10:00:00", "late": "02T10:00:00.001"}
    documents = [
        make_order_json(n, name, buyer=name, status="FAILED")
        for n, name in enumerate(paid_at)
    ]
    for number, (buyer, suffix) in enumerate(
        (b, suffix) for b in paid_at for suffix in "ba"
    ):
        timestamp = f"2026-07-{paid_at[buyer]}Z"
        documents.append(
            make_order_json(10 + number, f"{buyer} {suffix}", buyer=buyer, at=timestamp)
        )
    documents.append(
        make_order_json(
            20, "rug", line(sku="RUG"), buyer="late", at="2026-07-01T11:00:00Z"
        )
    )
    recoveries_df = run(
        reports.failed_payment_recovery,
        order_documents=make_collection_rows(*documents),
    )
    expected = [("day", "day a"), ("late", None), ("same", None)]
    assert collect_sorted(recoveries_df, "customer_id", "recovered_by") == expected


def test_orders_are_numbered_by_time_then_id(run):
    half_cent_item = item("B", "0.01", discount_applied=Decimal("0.5"), sku="RUG")
    lines = [
        item("C", processed_at=JUNE_30),
        item("B"),
        half_cent_item,
        item("A", None),
    ]
    lines += [item("D", processed_at=None), item(None)]
    facts_df = run(reports.order_facts, staged_items=lines)
    assert format_rows(facts_df.drop("processed_at", "customer_id")) == [
        "A 1 1 0.00 0.00 2 1",
        "B 2 2 10.01 10.01 3 0",
        "C 1 1 10.00 10.00 1 None",
        "D 1 1 10.00 10.00 None None",
    ]


def test_customer_dimension_uses_latest_non_null_attributes(run):
    lines = [
        item("A", processed_at=None, customer_age=50, is_premium=True),
        item("B", customer_age=30, shipping_city="Natal"),
        *(
            item("C", processed_at=july(2), shipping_city=city)
            for city in ("Belém", "Acre", None)
        ),
        item("D", customer_id=None),
    ]
    customers_df = run(reports.customer_dimension, staged_items=lines)
    assert format_rows(customers_df) == [
        "C1 30 True Belém 2026-07-01 2026-07-02 3 50.00"
    ]


def test_tied_customers_get_same_rfm_score(run):
    purchases = {
        "a": (1, "1"),
        "b": (2, "1"),
        "c": (2, "3"),
        "d": (4, "3"),
        "e": (5, "3"),
    }
    lines = [
        item(customer_id, price, customer_id=customer_id, processed_at=july(day))
        for customer_id, (day, price) in purchases.items()
    ]
    assert format_rows(run(reports.customer_rfm_scores, staged_items=lines)) == [
        "a 4 1 1.00 1 1 1",
        "b 3 1 1.00 2 1 1",
        "c 3 1 3.00 2 1 3",
        "d 1 1 3.00 4 1 3",
        "e 0 1 3.00 5 1 3",
    ]


def test_cohort_retention_uses_calendar_months(run):
    lines = [item(c, customer_id=c, processed_at=JUNE_30) for c in "ab"]
    lines += [item(c, customer_id=c) for c in "aac"]
    assert format_rows(run(reports.cohort_retention, staged_items=lines)) == [
        "2026-06-01 0 2 2 1.0 20.00",
        "2026-06-01 1 1 2 0.5 20.00",
        "2026-07-01 0 1 1 1.0 10.00",
    ]


def test_peak_week_requires_150_percent_of_full_eight_week_baseline(run):
    weekly_prices = {
        "at": ["10"] * 8 + ["15"],
        "below": ["10"] * 8 + ["14.99"],
        "broken": ["10"] * 7 + ["0", "99"],
        "young": ["10"] * 7 + ["99"],
    }
    lines = [
        item(
            "T", price, shipping_city=city, processed_at=july(6) + timedelta(weeks=week)
        )
        for city, prices in weekly_prices.items()
        for week, price in enumerate(prices)
    ]
    peaks_df = run(reports.seasonal_peak_weeks, staged_items=lines)
    assert collect_sorted(peaks_df) == [("at", date(2026, 8, 31), 15, 10, 1.5)]


def test_percentiles_use_nearest_rank_method(run):
    lines = [
        item(f"T{n}", str(n), shipping_city=str(k)) for k in (10, 11) for n in range(k)
    ]
    percentiles = format_rows(run(reports.ticket_percentiles, staged_items=lines))
    assert percentiles == ["10 10 4.00 8.00 9.00 9.00", "11 11 5.00 9.00 10.00 10.00"]


def test_each_export_line_is_counted_once(run):
    existing = make_order_json(1, "A")
    updated = make_order_json(1, "A", line(2))
    new = make_order_json(2, "B")
    exports_df = load(2, updated, existing, new, "").union(
        load(3, updated, new, first_line=9)
    )
    tables = {
        "order_exports": collect_sorted(exports_df),
        "bronze_orders": collect_sorted(make_bronze_df(existing)),
    }
    counts_df = run(audits.load_counts, **tables)
    assert format_rows(counts_df) == [
        "2026-07-02 4 1 1 2 1 0 1",
        "2026-07-03 2 0 0 2 0 1 1",
    ]


def test_layer_reconciliation_assigns_first_matching_outcome(run):
    first_df = make_bronze_df(
        make_order_json(9, "A", status="FAILED"),
        make_order_json(2, "B", status=None, cart=[]),
    )
    second_df = make_bronze_df(
        make_order_json(1, "A", line(), line()), make_order_json(3, "C", cart=[]), day=2
    )
    outcomes_df = run(
        audits.layer_reconciliation,
        bronze_orders=collect_sorted(first_df.union(second_df)),
    )
    assert format_rows(outcomes_df) == [
        "2026-07-01 2 1 1 0 0 0",
        "2026-07-02 2 0 0 1 1 2",
    ]


def test_source_and_bronze_are_compared_by_value(run):
    source_rows = make_collection_rows(
        make_order_json(1, "A", line(7.5, 2)),
        make_order_json(2, "B", cart=[]),
        make_order_json(3, "C"),
    )
    equivalent_order = make_order_json(
        1, "A", line("7.50", "2"), at="2026-07-01T10:00:00.000-03:00", note="extra"
    )
    bronze_rows = collect_sorted(
        make_bronze_df(
            equivalent_order,
            make_order_json(2, "B", cart=None, method="Cash"),
            make_order_json(4, "D"),
        )
    )
    diff_df = run(
        audits.source_bronze_reconciliation,
        order_documents=source_rows,
        bronze_orders=bronze_rows,
    )
    expected = ["changed cart,payment", "only_bronze None", "only_source None"]
    assert format_rows(diff_df.drop("_id")) == expected


def test_zip_code_matches_narrowest_containing_range(run):
    ranges = [
        (100, 199, "Wide", "KV"),
        (150, 160, "Nested", "ZN"),
        (160, 170, "Later", None),
    ] * 2
    zip_codes = [
        " 00100-000 ",
        "00160000",
        "00161-000",
        "00199-999",
        "00200-000",
        "0010-0000",
    ]
    customers = (
        {"shipping_address": {"zip_code": zip_code, "state": "KV"}}
        for zip_code in zip_codes
    )
    documents = make_collection_rows(
        *(
            make_order_json(n, "T", customer=customer)
            for n, customer in enumerate(customers)
        )
    )
    result_df = run(
        audits.postal_geography_check, order_documents=documents, postal_ranges=ranges
    )
    assert [
        row[1:] for row in collect_sorted(result_df, "_id", "postal_city", "verdict")
    ] == [
        ("Wide", "state_agrees"),
        ("Nested", "state_differs"),
        ("Later", "state_unknown"),
        ("Wide", "state_agrees"),
        (None, "no_range"),
        (None, "invalid_zip"),
    ]
