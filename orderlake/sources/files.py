"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with scheme, so it resolves the same in every process."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


class TemporaryFolder:
    """A uniquely named temporary directory, deleted by `remove` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent}/{prefix}-{uuid4().hex}"
        self._file_system, self._created = _resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._created)
        self._file_system.deleteOnExit(self._created)

    def remove(self) -> None:
        self._file_system.delete(self._created, True)
        self._file_system.cancelDeleteOnExit(self._created)


def _glob_status(spark: SparkSession, pattern: str):
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return file_system.globStatus(hadoop_path) or []


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the fully qualified paths that match a glob pattern, in sorted order."""
    return [match.getPath().toString() for match in _glob_status(spark, pattern)]


def last_matching_name(spark: SparkSession, pattern: str) -> str | None:
    """Return the basename of the last `glob_paths` match, if any, without fetching the others."""
    matches = _glob_status(spark, pattern)
    return matches[-1].getPath().getName() if matches else None


def list_data_files(spark: SparkSession, folder: str) -> list[str]:
    """Recursively list the data files Spark would scan in ``folder``; empty if it is a file."""
    data_files = []
    for match in _glob_status(spark, f"{folder}/[^_.]*"):
        path = match.getPath().toString()
        data_files += list_data_files(spark, path) if match.isDirectory() else [path]
    return data_files


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically. The path must not already exist."""
    file_system, target = _resolve_hadoop_path(spark, path)
    temp_path = target.suffix(f".draft-{uuid4().hex}")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if file_system.exists(target) or not file_system.rename(temp_path, target):
        raise FileExistsError(f"{path} was written by someone else")
