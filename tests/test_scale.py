"""Query plan scalability tests: column and partition pruning, predicate pushdown and data skew."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import input_file_name, spark_partition_id
from orderlake.learning import habits, outliers
from orderlake.operators.running import row_count, with_running_aggregates
from orderlake.orders.sales import sales_performance
from orderlake.plans.dataset_runs import mart_warehouse
from orderlake.plans.tables import SALES_MART
from orderlake.reports.dashboard import filter_mart
from orderlake.reports.queries import filtered_dashboard
from orderlake.sources.datasets import read_table
from orderlake.sources.scratch import save
from orderlake.sources.warehouse import TableSpec, by_month
from tests.compare import physical_plan


def get_scanned_columns(df: DataFrame) -> list[set[str]]:
    read_schemas = re.findall(r"ReadSchema: struct<(.*)>", physical_plan(df))
    return [set(re.findall(r"(\w+):", schema)) for schema in read_schemas]


def get_max_group_fraction(df: DataFrame, group_col) -> float:
    sizes = [
        row["count"]
        for row in df.select(group_col.alias("g")).groupBy("g").count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_sales_mart_prunes_unused_columns(spark, odd_shop):
    (columns,) = get_scanned_columns(
        sales_performance(read_table(spark, odd_shop, "staged_items"))
    )
    assert len(columns) == 8 and "product_name" not in columns


def test_dashboard_filters_are_pushed_down(spark, odd_shop):
    mart_df = mart_warehouse(spark, odd_shop)[SALES_MART].read()
    plan = physical_plan(
        filter_mart(mart_df, start=date(2025, 10, 1), states=["KV", "ZN"])
    )
    pushed_filters = re.search(r"PushedFilters: (.*)", plan)[1]
    assert (
        "GreaterThanOrEqual(sale_date" in pushed_filters
        and "In(shipping_state" in pushed_filters
    )


def test_dashboard_prunes_month_partitions_and_scans_once(spark, dataset):
    dashboard_df = filtered_dashboard(spark, dataset("sf0.001"))
    months = {re.search(r"part=(\d+)", file)[1] for file in dashboard_df.inputFiles()}
    assert months == {"202510", "202511"}
    assert len(get_scanned_columns(dashboard_df)) == 1


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("model", ["habits", "outliers"])
def test_customer_joins_split_skewed_guest_account_partition(
    spark, dataset, configure, model
):
    configure("spark.sql.shuffle.partitions", 32)
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "1.5")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    documents_df = read_table(spark, dataset("sf0.01"), "order_documents")
    if model == "habits":
        joined_df = habits.predict_payment_methods(documents_df, date(2026, 7, 1))
    else:
        joined_df = outliers._build_features(
            save(outliers._get_latest_orders(documents_df))
        )
    joined_df.collect()
    assert re.search(
        r"Join\(skew=true\).*\nLeft keys \[1\]: \[customer_id", physical_plan(joined_df)
    )


def test_running_aggregates_spread_hot_key_across_partitions(
    spark, configure, as_if_large
):
    configure("spark.sql.shuffle.partitions", 40)
    skewed_df = spark.range(60_000).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    numbered_df = with_running_aggregates(
        skewed_df, ["key"], ["id"], before={"place": row_count()}
    ).filter("place >= 0")
    assert get_max_group_fraction(numbered_df, spark_partition_id()) < 1.5 / 40
    assert numbered_df.filter("place != if(key = 0, id / 2, 0)").isEmpty()


@pytest.mark.usefixtures("as_if_large")
def test_large_table_partition_is_written_by_multiple_tasks(spark, warehouse):
    single_month_df = spark.range(20_000).selectExpr(
        "TIMESTAMP_NTZ '2026-07-01' + make_dt_interval(0, 0, 0, id) AS time"
    )
    target_table = warehouse[TableSpec("times", partitioning=by_month("time"))]
    target_table.replace(single_month_df)
    assert get_max_group_fraction(target_table.read(), input_file_name()) < 0.3
