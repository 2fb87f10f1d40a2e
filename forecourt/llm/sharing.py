"""Share data across tasks: broadcast bounded-size models with their code, and open shared files."""

import pickle

from pyarrow import fs
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def share[T](spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast a value so that executors can read it without having this package installed."""
    return spark.sparkContext.broadcast(_CodeShippingWrapper(value))


def open_shared(uri: str) -> tuple[fs.FileSystem, str]:
    """Return a URI's filesystem and path, using mmap for local files and range reads for remote."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(use_mmap=True), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


class _CodeShippingWrapper:
    """Unpickles to the wrapped value. Needed as plain broadcasts pickle classes by reference."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)
