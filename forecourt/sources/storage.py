"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def join_path(folder: str, *names: str) -> str:
    """Append path segments to a folder path."""
    return "/".join([str(folder).rstrip("/"), *names])


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the location as a fully qualified URI."""
    file_system, path = _open(spark, location)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether the location exists or matches any path as a glob."""
    file_system, path = _open(spark, location)
    return file_system.exists(path) or bool(file_system.globStatus(path))


def expand_glob(spark: SparkSession, location: str) -> list[str]:
    """Return the absolute URIs of the files and folders matching a path or glob."""
    file_system, path = _open(spark, location)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    ]


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the location is a file."""
    file_system, path = _open(spark, location)
    return file_system.isFile(path)


def is_missing_or_empty(spark: SparkSession, location: str) -> bool:
    """Return whether the location is missing or an empty folder. Hidden files count as content."""
    file_system, path = _open(spark, location)
    return not (file_system.exists(path) and len(file_system.listStatus(path)))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in a folder, or an empty list if it is missing."""
    file_system, path = _open(spark, folder)
    if not file_system.exists(path):
        return []
    names = (status.getPath().getName() for status in file_system.listStatus(path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def read_text_file(spark: SparkSession, location: str) -> str:
    """Read a small text file into a string."""
    file_system, path = _open(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_note(spark: SparkSession, location: str, text: str = "") -> None:
    """Atomically create a small text file, failing if it already exists."""
    file_system, target = _open(spark, location)
    _, temp_path = _open(
        spark, join_path(location.rpartition("/")[0], f"_draft-{uuid4().hex}")
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if file_system.exists(target) or not file_system.rename(temp_path, target):
        raise FileExistsError(f"could not create {location}")


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder to ``target``, which must not already exist."""
    file_system, source_path = _open(spark, source)
    _, target_path = _open(spark, target)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"could not move {source} to {target}")


@dataclass(frozen=True)
class ManagedFolder:
    """A uniquely named folder created by this run. The library deletes only these folders."""

    _spark: SparkSession
    location: str

    @classmethod
    def inside(
        cls, spark: SparkSession, parent: str, prefix: str = ""
    ) -> ManagedFolder:
        """Return a managed folder with a unique path under ``parent``."""
        return cls(spark, join_path(parent, prefix + uuid4().hex))

    @classmethod
    def of_checkpoint(cls, checkpointed_df: DataFrame) -> ManagedFolder:
        """Return the folder backing a DataFrame just returned by ``DataFrame.checkpoint``."""
        location = checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
        return cls(checkpointed_df.sparkSession, location)

    def remove(self) -> None:
        """Delete the folder recursively."""
        file_system, path = _open(self._spark, self.location)
        file_system.delete(path, True)


def _open(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
