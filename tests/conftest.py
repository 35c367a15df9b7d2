import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from orderlake.session import build_session
from orderlake.sources import files
from orderlake.sources.warehouse import Warehouse
from tests.odd_shop import edge_case_tables
from tests.shop import SimulatedCrash, write_dataset

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # DST skips midnight once a year in this zone, which exposes time zone dependencies.
            "spark.sql.session.timeZone": "America/Santiago",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def dataset() -> Callable[[str], str]:
    """Return a function that resolves a dataset name to its directory."""
    return lambda name: os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def odd_shop(spark, tmp_path_factory) -> str:
    """Write a dataset with nulls, duplicates, skewed keys and invalid line items."""
    return write_dataset(tmp_path_factory.mktemp("odd"), **edge_case_tables())


@pytest.fixture(scope="session")
def empty_shop(spark, tmp_path_factory) -> str:
    """Write a dataset of empty tables."""
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"), schema_prefix=None)


@pytest.fixture
def landing(tmp_path) -> str:
    return str(tmp_path / "landing")


@pytest.fixture
def fail_commit(monkeypatch) -> Callable[..., None]:
    """Fail a table's commit once ``after`` commits succeed, simulating a job crash by default."""
    original_publish = files.publish_text

    def inject_failure(
        table: str,
        error: type = SimulatedCrash,
        after: int = 0,
        committed: bool = False,
    ) -> None:
        allowed_commits = iter(range(after))

        def commit_or_fail(spark: SparkSession, path: str, text: str) -> None:
            if f"/{table}/versions/" in path and next(allowed_commits, None) is None:
                monkeypatch.setattr(files, "publish_text", original_publish)
                if committed:
                    original_publish(spark, path, text)
                raise error
            original_publish(spark, path, text)

        monkeypatch.setattr(files, "publish_text", commit_or_fail)

    return inject_failure


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure) -> None:
    """Disable partition coalescing and auto-broadcast so small inputs are planned like large ones."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def written(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written to Parquet during a test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(writer._df._jdf.queryExecution().sparkPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.fixture
def left_in_scratch(spark) -> Callable[[], int]:
    """Return a function that counts scratch directories the test created and has not removed."""
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_dirs = set(os.listdir(checkpoint_dir))
    return lambda: len(set(os.listdir(checkpoint_dir)) - existing_dirs)
