"""End-to-end CLI tests that run the commands in typical workflow order."""

import json
from pathlib import Path

import pytest

from orderlake.cli import QUERIES, main
from orderlake.orders.documents import decode_orders
from orderlake.sources.database import Database
from tests.compare import collect_sorted
from tests.shop import make_bronze_df, make_order_json, line, object_id


@pytest.fixture
def command(spark, capsys):
    def run_command(command_line: str, status: int = 0) -> str:
        assert main(command_line.split()) == status
        return capsys.readouterr().out.strip()

    return run_command


def test_pipeline_from_source_collection_to_dashboard(spark, tmp_path, command):
    orders_df = make_bronze_df(
        make_order_json(1, "A", line(25)), make_order_json(2, "B", city="Recife")
    )
    decode_orders(orders_df).write.json(f"{tmp_path}/source")
    warehouse_args = f"--warehouse {tmp_path}/shop --schema-prefix daily_"

    report = command(
        f"daily {warehouse_args} --format json --option path={tmp_path}/source"
    )
    assert json.loads(report) == {
        "outcome": "published",
        "failed_tests": {},
        "documents_loaded": 2,
    }
    assert "false" not in command(f"test {warehouse_args}")
    (tmp_path / "checks.json").write_text(
        '[{"kind": "unique", "column": "customer_id"}]'
    )
    strict_transform = (
        f"transform {warehouse_args} --incremental --checks {tmp_path}/checks.json"
    )
    assert json.loads(command(strict_transform, status=1))["failed_tests"] == {
        "unique(customer_id)": 1
    }

    command(f"backfill {warehouse_args} 2026-07-01 2026-07-02")
    command(f"gold {warehouse_args} --table customers")
    assert collect_sorted(spark.table("daily_gold.customers"), "total_orders") == [(2,)]

    command(
        f"dashboard {warehouse_args} --city Curitiba --start 2026-07-01 --output {tmp_path}/panels"
    )
    panels = collect_sorted(
        spark.read.parquet(f"{tmp_path}/panels"), "panel", "net_revenue"
    )
    assert panels == [("city", 25), ("kpi", 25), ("week", 25)]

    database = Database.of_session(spark)
    command(f"publish {warehouse_args} --url {database.url}")
    assert database.read("gold", "sales_performance", "sale_date").count() == 2
    assert (
        len(
            command(
                f"unused {warehouse_args} gold sales_performance --keep 1"
            ).splitlines()
        )
        == 1
    )


def test_builds_mart_from_valid_lines_of_malformed_export(
    spark, tmp_path, landing, command
):
    export_path = tmp_path / "export.jsonl"
    export_path.write_text(
        make_order_json(1, "A")
        + "\n"
        + make_order_json(2, "B", line(quantity=2.5))
        + "\n"
    )
    command(f"land {export_path} --landing {landing} --time 2026-07-02T03:00")

    unscreened_args = f"--warehouse {tmp_path}/unscreened --schema-prefix unscreened_"
    assert (
        command(f"load-export {unscreened_args} {export_path} --time 2026-07-01") == "2"
    )
    assert command(f"load-landing {unscreened_args} --landing {landing}") == "2"
    assert "failed" in command(f"transform {unscreened_args}", status=1)
    blockers = command(f"blockers {unscreened_args}")
    assert object_id(2) in blockers and "bad_quantity" in blockers

    screened_dir = command(f"screen --landing {landing} --into {tmp_path}/screened")
    screened_args = f"--warehouse {tmp_path}/shop --schema-prefix screened_ --landing {screened_dir}"
    command(f"history {screened_args}")
    command(f"stream new-orders {screened_args}")
    assert "published" in command(f"catch-up {screened_args}")
    for table_name in (
        "silver.status_history",
        "events.new_orders",
        "gold.sales_performance",
    ):
        assert spark.table(f"screened_{table_name}").count() == 1


def test_every_named_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [name for name in QUERIES if f"| `{name}` |" not in query_docs] == []


def test_named_queries_are_listed_and_run(odd_shop, command):
    assert [entry.split(":")[0] for entry in command("queries").splitlines()] == list(
        QUERIES
    )
    assert "FAILED" in command(f"query check_accepted_values {odd_shop}")
