"""Tests for publishing to a relational database, using an embedded in-process instance."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import raise_error

from orderlake.sources.database import Database
from tests.compare import collect_sorted
from tests.shop import july, table

ROWS = [
    (None, None, None),
    (datetime(2025, 9, 7), "", Decimal("9999999999999999.99")),
    (july(1), " São Luís ", Decimal("-0.01")),
    (july(2), "😀 " + "long " * 10_000, Decimal("0.00")),
]


def make_sales_df(rows: list[tuple]):
    return table("day timestamp_ntz, city string, net decimal(18,2)", rows)


@pytest.fixture
def database(spark) -> Database:
    database = Database.of_session(spark)
    database.publish(make_sales_df(ROWS), "reports", "sales")
    return database


def read_published_sales(database: Database) -> list[tuple]:
    return collect_sorted(database.read("reports", "sales", split_by="day"))


def test_publish_preserves_values_and_overwrites_existing_rows(database):
    assert read_published_sales(database) == ROWS
    database.publish(make_sales_df(ROWS[:2]), "reports", "sales")
    assert read_published_sales(database) == ROWS[:2]


def test_failed_publish_keeps_existing_rows_and_leaves_no_staging_table(
    spark, database
):
    failing_df = spark.range(4).select(
        raise_error("no luck").cast("string").alias("city")
    )
    with pytest.raises(Exception, match="no luck"):
        database.publish(
            make_sales_df(ROWS).unionByName(failing_df, True), "reports", "sales"
        )
    assert read_published_sales(database) == ROWS
    tables_df = spark.read.jdbc(database.url, "SYS.SYSTABLES").filter(
        "TABLENAME LIKE 'sales%'"
    )
    assert set(collect_sorted(tables_df, "TABLENAME")) <= {
        ("sales",),
        ("sales_performance",),
    }


def test_publish_rejects_duplicate_rows_from_task_retries(database, monkeypatch):
    original_append = Database._append
    monkeypatch.setattr(
        Database,
        "_append",
        lambda db, df, target: original_append(db, df.union(df), target),
    )
    with pytest.raises(RuntimeError, match="has 2 rows, not 1"):
        database.publish(make_sales_df(ROWS[:1]), "reports", "sales")
    assert read_published_sales(database) == ROWS


def test_configured_jdbc_driver_is_loaded_before_connecting(spark, database):
    configured_db = Database(
        spark, database.url, {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    )
    configured_db.publish(make_sales_df(ROWS[:1]), "reports", "sales")
    assert collect_sorted(configured_db.read("reports", "sales", "day")) == ROWS[:1]
    with pytest.raises(Exception, match="no.such.Driver"):
        Database(spark, "jdbc:other:", {"driver": "no.such.Driver"}).publish(
            make_sales_df([]), "a", "b"
        )
