"""Read and publish relational database tables over JDBC."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import pairwise
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

# Session config key for the JDBC URL of the target database.
URL_SETTING = "spark.orderlake.database.url"
_DRIVER_REGISTRY = "org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry"


@dataclass(frozen=True)
class Database:
    """A JDBC URL with its connection properties, such as ``user`` and ``password``."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    @classmethod
    def of_session(cls, spark: SparkSession) -> "Database":
        """Return the database set by `URL_SETTING`, defaulting to in-memory Derby in local mode."""
        if url := spark.conf.get(URL_SETTING, None):
            return cls(spark, url)
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {URL_SETTING} to a database that all executors can reach"
            )
        # Prevent Derby from writing a log file to the working directory.
        spark._jvm.System.getProperties().putIfAbsent(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(spark, "jdbc:derby:memory:orderlake;create=true")

    def read(self, schema: str, table: str, split_by: str) -> DataFrame:
        """Read a table partitioned on the time column ``split_by``, one connection per range."""
        qualified_name = _quote_identifier(schema, table)
        column = _quote_identifier(split_by)
        options = {
            **self.properties,
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
        }
        bounds_query = f"(SELECT MIN({column}) AS earliest, MAX({column}) AS latest FROM {qualified_name}) span"
        lower_bound, upper_bound = self.spark.read.jdbc(
            self.url, bounds_query, properties=options
        ).first()
        if lower_bound == upper_bound or self.max_connections == 1:
            return self.spark.read.jdbc(self.url, qualified_name, properties=options)
        stride = (upper_bound - lower_bound) / self.max_connections
        bounds = [
            f"'{lower_bound + stride * i}'" for i in range(1, self.max_connections)
        ]
        predicates = [
            f"{column} IS NULL OR {column} < {bounds[0]}",
            *(
                f"{column} >= {low} AND {column} < {high}"
                for low, high in pairwise(bounds)
            ),
            f"{column} >= {bounds[-1]}",
        ]
        return self.spark.read.jdbc(
            self.url, qualified_name, predicates=predicates, properties=options
        )

    def publish(self, df: DataFrame, schema: str, table: str) -> None:
        """Atomically replace a table's rows with ``df``.

        Executors load a staging table in parallel, then a single database transaction copies its
        rows to the target. The target is never dropped, so its grants and views are preserved.
        The schema and table are created if missing. ``df`` is evaluated twice and should come
        from a materialized table.
        """
        target = _quote_identifier(schema, table)
        staging_name = f"{table}_{uuid4().hex[:12]}"
        staging = _quote_identifier(schema, staging_name)
        with self._transaction() as connection:
            if not _has_rows(connection.getMetaData().getSchemas(None, schema)):
                _execute(connection, f"CREATE SCHEMA {_quote_identifier(schema)}")
        self._append(df.limit(0), target)
        try:
            self._append(df, staging)
            expected_count = df.count()
            columns = ", ".join(map(_quote_identifier, df.columns))
            with self._transaction() as connection:
                _execute(connection, f"DELETE FROM {target}")
                insert_sql = (
                    f"INSERT INTO {target} ({columns}) SELECT {columns} FROM {staging}"
                )
                inserted_count = _execute(connection, insert_sql)
                # A task lost just after committing is retried and writes duplicate rows.
                if inserted_count != expected_count:
                    raise RuntimeError(
                        f"The draft of {target} has {inserted_count} rows, not {expected_count}"
                    )
        finally:
            with self._transaction() as connection:
                if _has_rows(
                    connection.getMetaData().getTables(None, schema, staging_name, None)
                ):
                    _execute(connection, f"DROP TABLE {staging}")

    def _append(self, df: DataFrame, table: str) -> None:
        options = {"numPartitions": str(self.max_connections), "batchsize": "10000"}
        df.write.jdbc(
            self.url, table, mode="append", properties={**self.properties, **options}
        )

    @contextmanager
    def _transaction(self) -> Iterator:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        if driver := self.properties.get("driver"):
            # Spark's DriverRegistry can also load JDBC drivers supplied with --jars.
            getattr(self.spark._jvm, _DRIVER_REGISTRY).register(driver)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


def _quote_identifier(*names: str) -> str:
    return ".".join('"' + name.replace('"', '""') + '"' for name in names)


def _execute(connection, sql: str) -> int:
    statement = connection.createStatement()
    try:
        return statement.executeLargeUpdate(sql)
    finally:
        statement.close()


def _has_rows(result_set) -> bool:
    try:
        return result_set.next()
    finally:
        result_set.close()
