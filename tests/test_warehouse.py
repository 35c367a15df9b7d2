"""Tests for atomic table commits and merges that rewrite only the necessary files."""

import os
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, raise_error

from orderlake.sources import files, skipping
from orderlake.sources.scratch import saved
from orderlake.sources.warehouse import TableSpec, Warehouse, by_month
from tests.compare import collect_sorted
from tests.shop import SimulatedCrash, table

SALES = TableSpec("sales", "gold", by_month("day"))
MAY, JUNE = date(2026, 5, 1), date(2026, 6, 1)
ROWS = [(None, None, 0), ("a", MAY, 1), ("b", JUNE, 2), ("c", JUNE, 3)]


def make_sales(*rows: tuple):
    return table("key string, day date, amount int", rows)


@pytest.fixture
def stored(warehouse):
    warehouse[SALES].replace(make_sales(*ROWS), {"step": 1})
    return warehouse[SALES]


def test_reading_missing_table_raises(warehouse):
    assert not warehouse[SALES].exists
    with pytest.raises(FileNotFoundError):
        warehouse[SALES].read()


def test_replace_supports_self_referencing_query(stored):
    original_df = stored.read()
    stored.replace(original_df.filter("amount > 2"))
    assert collect_sorted(stored.read()) == ROWS[3:]
    assert collect_sorted(original_df) == ROWS


def test_resolves_latest_version_when_older_version_is_missing(stored):
    for step in range(2, 13):
        stored.append(make_sales(), {"step": step})
    Path(stored.home.removeprefix("file:"), "versions", "0000000001.json").unlink()
    assert (stored.version, stored.notes) == (12, {"step": 12})


def test_failed_write_leaves_table_unchanged(stored):
    failing_df = stored.read().withColumn("amount", raise_error("no luck").cast("int"))
    with pytest.raises(Exception, match="no luck"):
        stored.replace(failing_df, {"step": 2})
    assert (collect_sorted(stored.read()), stored.notes) == (ROWS, {"step": 1})


def test_merge_crash_before_commit_leaves_table_unchanged(stored, fail_commit):
    fail_commit("sales")
    with pytest.raises(SimulatedCrash):
        stored.merge(make_sales(("a", MAY, 9)), ["key"], notes={"step": 2})
    assert (collect_sorted(stored.read()), stored.notes) == (ROWS, {"step": 1})


def test_concurrent_write_conflict_fails_second_commit(stored, monkeypatch):
    commit = files.publish_text

    def commit_after_another_writer(*args):
        monkeypatch.undo()
        stored.append(make_sales(("fast", MAY, 4)))
        commit(*args)

    monkeypatch.setattr(files, "publish_text", commit_after_another_writer)
    with pytest.raises(FileExistsError):
        stored.append(make_sales(("slow", MAY, 5)))
    assert collect_sorted(stored.read()) == [*ROWS, ("fast", MAY, 4)]


def test_merge_moves_rows_without_rewriting_unaffected_partitions(stored):
    may_files = set(stored.read(near=make_sales((None, MAY, None))).inputFiles())
    stored.merge(make_sales(("b", None, 7), (None, JUNE, 8)), ["key"])
    assert collect_sorted(stored.read()) == [
        (None, JUNE, 8),
        ROWS[1],
        ("b", None, 7),
        ROWS[3],
    ]
    assert len(may_files) == 1 and may_files < set(stored.read().inputFiles())


def test_merge_rewrites_only_files_with_matched_keys(stored):
    original_files = set(stored.read().inputFiles())
    stored.merge(make_sales(("d", JUNE, 4), ("e", JUNE, 5)), ["key"])
    stored.merge(make_sales(("d", JUNE, 6)), ["key"])
    assert collect_sorted(stored.read()) == [*ROWS, ("d", JUNE, 6), ("e", JUNE, 5)]
    assert original_files < set(stored.read().inputFiles())


def test_merge_retains_unaffected_files_in_same_partition(spark, tmp_path, configure):
    configure("spark.sql.files.maxRecordsPerFile", 1)
    stored = Warehouse(spark, f"{tmp_path}/odd name 100%", schema_prefix=None)[SALES]
    stored.replace(make_sales(*ROWS))
    original_files = set(stored.read().inputFiles())
    stored.merge(make_sales(("c", JUNE, 9)), ["key"])
    assert collect_sorted(stored.read_days(JUNE, None)) == [ROWS[2], ("c", JUNE, 9)]
    (rewritten_file,) = original_files - set(stored.read().inputFiles())
    assert [Path(path).name for path in stored.unused_folders(1)] == [
        Path(rewritten_file).name
    ]


def test_merge_retains_attached_files_without_matched_keys(spark, tmp_path):
    external_dir = str(tmp_path / "theirs")
    make_sales(*ROWS).write.option("maxRecordsPerFile", 1).parquet(external_dir)
    spec = TableSpec(
        "sales", "gold", by_month("day"), lambda df: df.withColumn("n", lit(1))
    )
    stored = Warehouse(spark, str(tmp_path / "ours"), schema_prefix="mixed_")[spec]
    stored.attach(external_dir)
    stored.merge(make_sales(("c", JUNE, 9)).withColumn("n", lit(1)), ["key"])
    assert sum("/theirs/" in file for file in stored.read().inputFiles()) == 3
    assert collect_sorted(stored.read(), "n") == [(1,)] * 4
    assert collect_sorted(spark.table("mixed_gold.sales")) == [
        *ROWS[:3],
        ("c", JUNE, 9),
    ]


def test_merge_can_delete_all_rows(stored):
    stored.merge(make_sales(), ["key"], replacing=make_sales(*ROWS))
    assert stored.read().collect() == []
    assert stored.read().dtypes == make_sales().dtypes


def test_changes_since_returns_inserted_and_deleted_rows(stored):
    assert stored.changes_since(1).collect() == []
    stored.merge(make_sales(("b", JUNE, 7)), ["key"])
    stored.append(make_sales(("d", MAY, 8)))
    assert collect_sorted(stored.changes_since(1), "amount") == [(2,), (7,), (8,)]
    assert collect_sorted(stored.changes_since(2), "amount") == [(8,)]
    stored.replace(make_sales())
    assert stored.changes_since(2) is None


def test_attached_files_are_never_modified(warehouse, tmp_path):
    external_dir = str(tmp_path / "theirs")
    make_sales(*ROWS).coalesce(1).write.parquet(external_dir)
    original_entries = os.listdir(external_dir)
    warehouse[SALES].attach(external_dir)
    warehouse[SALES].merge(make_sales(("c", JUNE, 9)), ["key"])
    assert collect_sorted(warehouse[SALES].read()) == [*ROWS[:3], ("c", JUNE, 9)]
    assert collect_sorted(
        warehouse[SALES].read(near=make_sales((None, MAY, None)))
    ) == [ROWS[1]]
    assert os.listdir(external_dir) == original_entries


def test_unused_folders_lists_paths_unreferenced_by_retained_versions(stored):
    original_files = stored.read().inputFiles()
    stored.replace(make_sales(*ROWS))
    stored.merge(make_sales(("a", MAY, 9)), ["key"])
    assert stored.unused_folders(versions_kept=3) == []
    first_write_dir, replaced_partition_dir = sorted(
        stored.unused_folders(versions_kept=1), key=len
    )
    assert all(Path(first_write_dir).name in file for file in original_files)
    assert replaced_partition_dir.endswith("part=202605")
    active_paths = "\n".join(stored.read().inputFiles())
    assert replaced_partition_dir.partition("/data/")[2] not in active_paths
    with pytest.raises(ValueError, match="current version"):
        stored.unused_folders(versions_kept=0)


def test_layers_are_registered_as_sql_schemas(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), schema_prefix="shop_")
    warehouse.materialize(make_sales(ROWS[1]), "lines")
    assert collect_sorted(spark.table("shop_silver.lines")) == [ROWS[1]]
    warehouse[SALES].replace(make_sales())
    assert spark.table("shop_gold.sales").dtypes == make_sales().dtypes
    warehouse[SALES].append(make_sales(*ROWS))
    warehouse[SALES].merge(make_sales(("c", JUNE, 9)), ["key"])
    assert collect_sorted(spark.table("shop_gold.sales")) == [*ROWS[:3], ("c", JUNE, 9)]
    assert collect_sorted(warehouse.read_layer("gold", "sales")) == [
        *ROWS[:3],
        ("c", JUNE, 9),
    ]


def test_intermediate_results_are_written_to_checkpoint_dir_and_cleaned_up(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    original_entries = set(os.listdir(checkpoint_dir))
    with saved(make_sales(*ROWS)) as df:
        assert collect_sorted(df) == ROWS
        assert all(checkpoint_dir in file for file in df.inputFiles())
    assert set(os.listdir(checkpoint_dir)) == original_entries


def test_reader_sees_later_commits_from_another_writer(spark, warehouse):
    reader = Warehouse(spark, warehouse.root, schema_prefix=None)
    for row_count in (1, 2):
        warehouse.materialize(spark.range(row_count), "numbers")
        assert reader.read_layer("silver", "numbers").count() == row_count


def generate_sales(spark, row_count: int = 3000):
    return spark.range(row_count, numPartitions=1).selectExpr(
        "string(id) AS key",
        "if(id % 2 = 0, DATE '2026-05-01', NULL) AS day",
        "0 AS amount",
    )


@pytest.mark.parametrize("folder", ["plain", "odd name 100%"])
def test_sparse_updates_do_not_rewrite_files(spark, tmp_path, folder):
    warehouse = Warehouse(spark, f"{tmp_path}/{folder}", schema_prefix=None)
    stored = warehouse[SALES]
    stored.replace(generate_sales(spark))
    original_df = stored.read()
    stored.merge(make_sales(("2", MAY, 1), ("2999", JUNE, 1), ("7", None, 1)), ["key"])
    stored.merge(make_sales(("2", MAY, 2), ("4", MAY, 2)), ["key"])

    assert set(original_df.inputFiles()) < set(stored.read().inputFiles())
    updated_rows = [("2", MAY, 2), ("2999", JUNE, 1), ("4", MAY, 2), ("7", None, 1)]
    expected_df = original_df.filter("key NOT IN ('2', '4', '7', '2999')").union(
        make_sales(*updated_rows)
    )
    assert collect_sorted(warehouse.read_layer("gold", "sales")) == collect_sorted(
        expected_df
    )
    changes = collect_sorted(stored.changes_since(2), "key", "amount")
    assert changes == [("2", 1), ("2", 2), ("4", 0), ("4", 2)]
    assert original_df.count() == 3000
    assert stored.unused_folders(versions_kept=2) == []


def test_sql_reads_exclude_skipped_rows(spark, tmp_path):
    stored = Warehouse(spark, str(tmp_path), schema_prefix="revised_")[SALES]
    stored.replace(generate_sales(spark))
    stored.merge(make_sales(("2", JUNE, 1)), ["key"])
    stored.append(make_sales(("new", MAY, 1)))
    expected_df = (
        generate_sales(spark)
        .filter("key != '2'")
        .union(make_sales(("2", JUNE, 1), ("new", MAY, 1)))
    )
    assert collect_sorted(spark.table("revised_gold.sales")) == collect_sorted(
        expected_df
    )


def test_file_is_rewritten_once_half_its_rows_are_deleted(spark, warehouse):
    stored = warehouse[SALES]
    stored.replace(generate_sales(spark, 20))
    original_files = set(stored.read().inputFiles())
    for deleted_count, retained_files in [(8, original_files), (10, set())]:
        stored.merge(
            make_sales(), ["key"], replacing=generate_sales(spark, deleted_count)
        )
        assert original_files & set(stored.read().inputFiles()) == retained_files
        assert collect_sorted(stored.read()) == collect_sorted(
            generate_sales(spark, 20).filter(f"int(key) >= {deleted_count}")
        )


def test_files_are_rewritten_when_skip_list_exceeds_size_limit(
    spark, warehouse, monkeypatch
):
    stored = warehouse[SALES]
    stored.replace(generate_sales(spark, 20))
    original_files = set(stored.read().inputFiles())
    stored.merge(make_sales(), ["key"], replacing=generate_sales(spark, 1))
    monkeypatch.setattr(skipping, "_LIST_BYTES", 0)
    stored.merge(make_sales(), ["key"], replacing=generate_sales(spark, 2))
    assert not original_files & set(stored.read().inputFiles())
    assert collect_sorted(stored.read()) == collect_sorted(
        generate_sales(spark, 20).filter("int(key) >= 2")
    )


def test_multiple_small_files_in_partition_are_compacted():
    small_files = {
        name: skipping.FileRowStats(10, 1)
        for name in ("a1", "a2", "a3", "a4", "a5", "b1")
    }
    large_files = {name: skipping.FileRowStats(1000, 1) for name in ("a0", "b0")}
    assert set(
        skipping.select_files_to_retain(small_files | large_files, lambda name: name[0])
    ) == {"a0", "b0", "b1"}
