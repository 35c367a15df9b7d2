"""Check that every estimate is within its stated error bound of the exact value."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit

from orderlake.reports import estimates, queries
from orderlake.sources.datasets import read_table
from tests.compare import assert_same_rows


@pytest.fixture(scope="module", params=["sample shop", "odd shop"])
def data_dir(request, dataset, odd_shop) -> str:
    return odd_shop if request.param == "odd shop" else dataset("sf0.1")


@pytest.fixture(scope="module")
def lines(data_dir) -> list[dict]:
    rows = pq.read_table(f"{data_dir}/staged_items.parquet").to_pylist()
    for row in rows:
        row["month"] = row["processed_at"] and row["processed_at"].date().replace(day=1)
    return rows


def drop_nulls(lines: list[dict], *columns: str) -> list[dict]:
    return [
        line for line in lines if all(line[column] is not None for column in columns)
    ]


def order_values(lines: list[dict]) -> dict:
    """Return the exact net order values for each month, sorted in ascending order."""
    totals_by_month = defaultdict(Counter)
    for line in drop_nulls(lines, "transaction_id", "month"):
        price = line["unit_price"]
        quantity = line["quantity"]
        discount = line["discount_applied"]
        net = (
            Decimal(0)
            if None in (price, quantity, discount)
            else price * quantity * (1 - discount)
        )
        totals_by_month[line["month"]][line["transaction_id"]] += net
    return {month: sorted(totals.values()) for month, totals in totals_by_month.items()}


def test_unique_customers(spark, data_dir, lines):
    groups = defaultdict(list)
    for line in drop_nulls(lines, "customer_id", "month"):
        month, city = line["month"], line["shipping_city"]
        for group_key in [
            ("city", month, city),
            ("month", month, None),
            ("total", None, None),
        ]:
            groups[group_key].append(line["customer_id"])
    result = queries.approx_unique_customers(spark, data_dir).collect()
    assert len(result) == len(groups)
    for row in result:
        assert row.line_count == len(groups[row[:3]])
        assert row.unique_customers == pytest.approx(
            len(set(groups[row[:3]])), rel=0.05
        )


def test_returning_customers(spark, data_dir, lines):
    customers_by_month = defaultdict(set)
    for line in drop_nulls(lines, "customer_id", "month"):
        customers_by_month[line["month"]].add(line["customer_id"])
    result = sorted(queries.approx_returning_customers(spark, data_dir).collect())
    assert [row[:2] for row in result] == list(
        combinations(sorted(customers_by_month), 2)
    )
    for row in result:
        earlier = customers_by_month[row.earlier_month]
        later = customers_by_month[row.later_month]
        exact_counts = len(earlier | later), len(earlier & later)
        assert row[2:] == pytest.approx(exact_counts, abs=0.08 * exact_counts[0])


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    def make_month_df(month_start: str, start_id: int, end_id: int):
        return spark.range(start_id, end_id).select(
            col("id").cast("string").alias("customer_id"),
            lit(month_start).cast("timestamp_ntz").alias("processed_at"),
            lit("Recife").alias("shipping_city"),
        )

    items_df = make_month_df("2025-01-01", 0, 300_000).union(
        make_month_df("2025-02-01", 200_000, 500_000)
    )
    daily_df = estimates.daily_customer_sketches(items_df)
    monthly_df = estimates.monthly_customer_sketches(items_df)
    assert daily_df.agg(F.max(length("customers"))).first()[0] < 20_000
    assert monthly_df.agg(F.max(length("customers"))).first()[0] < 300_000
    total_row = (
        estimates.unique_customers(daily_df).filter("rollup_level = 'total'").first()
    )
    assert total_row.unique_customers == pytest.approx(500_000, rel=0.05)
    (month_pair,) = estimates.returning_customers(monthly_df).collect()
    assert month_pair[2:] == pytest.approx((500_000, 100_000), abs=20_000)


def test_ticket_percentiles(spark, data_dir, lines):
    values_by_month = order_values(lines)
    result = queries.approx_ticket_percentiles(spark, data_dir).collect()
    assert len(result) == 5 * len(values_by_month)
    for month, percentile, order_count, estimate in result:
        exact_values = [
            net.quantize(Decimal("0.01"), ROUND_HALF_UP)
            for net in values_by_month[month]
        ]
        min_rank = bisect_left(exact_values, estimate) + 1
        max_rank = bisect_right(exact_values, estimate)
        tolerance = 0.01 * order_count + 1
        assert order_count == len(exact_values) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= order_count * percentile / 100
            <= max_rank + tolerance
        )


def test_heavy_hitters(spark, data_dir, lines):
    result = queries.approx_heavy_hitters(spark, data_dir).collect()
    for column in ("customer_id", "sku", "shipping_city"):
        counts = Counter(line[column] for line in drop_nulls(lines, column))
        non_null_count = counts.total()
        heavy_hitters = {
            row.heavy_value: row for row in result if row.column_name == column
        }
        assert {
            value for value, count in counts.items() if count >= 0.01 * non_null_count
        } <= set(heavy_hitters)
        for value, row in heavy_hitters.items():
            assert (
                row.filled_rows == non_null_count
                and counts[value] >= 0.008 * non_null_count
            )
            assert row.estimated_lines == pytest.approx(
                counts[value], abs=0.002 * non_null_count
            )


def test_sampled_revenue(spark, data_dir, lines):
    values_by_month = order_values(lines)
    result = queries.sampled_revenue_estimate(spark, data_dir).collect()
    assert sorted(row.month_start for row in result) == sorted(values_by_month)
    for month, sample_size, revenue in result:
        net_values = list(map(float, values_by_month[month]))
        assert sample_size == pytest.approx(
            len(net_values) / 10, abs=1.5 * math.sqrt(len(net_values)) + 1
        )
        assert float(revenue) == pytest.approx(
            sum(net_values), abs=18 * math.hypot(*net_values) + 0.01
        )


def test_sampling_keeps_complete_orders_regardless_of_row_order(spark, odd_shop):
    items_df = read_table(spark, odd_shop, "staged_items").dropna(subset="processed_at")
    sampled_ids_df = estimates.sample_orders(items_df.repartition(5)).select(
        "transaction_id"
    )
    assert not sampled_ids_df.isEmpty()
    assert_same_rows(
        estimates.sample_orders(items_df),
        items_df.join(sampled_ids_df, "transaction_id", "semi").select(
            items_df.columns
        ),
    )
