"""A Parquet table that applies batches of keyed changes exactly once.

Each batch is one partition, ``data/batch_number=<n>``, containing its rows and a tombstone for each
key it replaces. The current rows are those written in or after each key's latest replacement.
Storage is append-only, so a merge writes only its own batch. A partition is committed once its
metadata file exists, so an interrupted job leaves the table unchanged. Only one writer may run at
a time.

Periodically, a batch is written as a *snapshot* of all current rows. Readers start at the latest
snapshot, so read cost does not grow with the number of batches.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Collection, Sequence
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from forecourt.sources import storage
from forecourt.sources.storage import join_path

BUCKETS_SETTING = "spark.forecourt.table.buckets"
SNAPSHOT_SETTING = "spark.forecourt.table.snapshotEvery"
DEFAULT_SNAPSHOT_INTERVAL = 16

BATCH_NUMBER_COLUMN = "batch_number"
BATCH_METADATA_FILE = "_batch.json"

BatchId = str | int


class _BatchMetadata(NamedTuple):
    """Commit metadata for a batch. Includes the schema, as an empty batch has no data files."""

    batch: str
    buckets: int
    schema: dict
    is_snapshot: bool = False


class KeyedTable:
    """A persistent table updated incrementally in batches.

    Args:
        keys: key columns used to replace rows. They must be non-null but need not be unique.
        buckets: number of hash buckets for a new table, used to prune lookups. Defaults to the
            session's ``spark.forecourt.table.buckets``, or one per core.
        snapshot_every: maximum number of partitions a reader merges. Each snapshot writes a full
            copy of the table. Defaults to ``spark.forecourt.table.snapshotEvery``, or 16.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        keys: Sequence[str],
        buckets: int | None = None,
        snapshot_every: int | None = None,
    ):
        if storage.exists(spark, join_path(location, "commits")):
            raise ValueError(
                f"{location} is not partitioned by batch; rebuild it in a new folder"
            )
        buckets = buckets or spark.conf.get(BUCKETS_SETTING, None)
        snapshot_every = snapshot_every or spark.conf.get(SNAPSHOT_SETTING, None)
        self._spark = spark
        self._applied = join_path(location, "applied")
        self._data = join_path(location, "data")
        self._keys = list(keys)
        self._buckets = int(buckets or spark.sparkContext.defaultParallelism)
        self._snapshot_every = int(snapshot_every or DEFAULT_SNAPSHOT_INTERVAL)
        self._known: dict[int, _BatchMetadata] = {}

    def exists(self) -> bool:
        """Return whether any batch has been applied."""
        return bool(self._finished())

    def last_batch(self) -> str | None:
        """Return the ID of the most recently applied batch, if any."""
        return self._last().batch if self.exists() else None

    def has_applied(self, batch_id: BatchId) -> bool:
        """Return whether the given batch has already been applied."""
        is_recent = any(
            metadata.batch == str(batch_id) for metadata in self._finished().values()
        )
        return is_recent or storage.is_file(self._spark, self._receipt(str(batch_id)))

    def read(self) -> DataFrame:
        """Return all rows as of the latest batch."""
        return self._current(
            self._scan([self._partition(number) for number in self._finished()])
        )

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the rows matching the given keys, scanning only their buckets."""
        buckets = {
            f"bucket={n}" for (n,) in keys.select(self._bucket()).distinct().collect()
        }
        bucket_paths = [
            join_path(partition_path, name)
            for partition_path in map(self._partition, self._finished())
            for name in storage.list_names(self._spark, partition_path)
            if name in buckets
        ]
        stored_df = self._scan(bucket_paths).join(
            keys.select(self._keys), self._keys, "left_semi"
        )
        return self._current(stored_df)

    def append(self, batch_id: BatchId, rows: DataFrame) -> None:
        """Append rows, keeping any existing rows with the same keys."""
        self._write(batch_id, rows, replaced=None)

    def replace(self, batch_id: BatchId, keys: DataFrame, rows: DataFrame) -> None:
        """Delete all rows matching ``keys`` and insert ``rows``, whose keys must be in ``keys``."""
        self._write(batch_id, rows, keys if self.exists() else None)

    def accumulate(
        self,
        batch_id: BatchId,
        rows: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Upsert rows, using ``combine`` to aggregate existing and new rows by key."""
        if not self.has_applied(batch_id):
            union_df = rows.unionByName(self.lookup(rows)) if self.exists() else rows
            self.replace(batch_id, rows, combine(union_df))

    def _write(
        self, batch_id: BatchId, rows: DataFrame, replaced: DataFrame | None
    ) -> None:
        if self.has_applied(batch_id):
            return
        is_snapshot = len(self._finished()) >= self._snapshot_every
        metadata = _BatchMetadata(
            str(batch_id), self._bucket_count(), rows.schema.jsonValue(), is_snapshot
        )
        partition_path = self._partition(self._later_numbers().stop)
        if is_snapshot:
            self._write_receipts()
            existing_df = self.read()
            if replaced is not None:
                existing_df = existing_df.join(
                    replaced.select(self._keys), self._keys, "left_anti"
                )
            rows = rows.unionByName(existing_df)
            replaced = None
        rows = rows.withColumn("_is_marker", lit(False))
        if replaced is not None:
            tombstones = replaced.select(
                *self._keys, lit(True).alias("_is_marker")
            ).distinct()
            rows = rows.unionByName(tombstones, allowMissingColumns=True)
        bucketed_df = rows.withColumn("bucket", self._bucket())
        # Rebalancing limits the files per bucket while splitting skewed buckets across tasks.
        bucketed_df.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(
            partition_path
        )
        storage.write_note(
            self._spark,
            join_path(partition_path, BATCH_METADATA_FILE),
            json.dumps(metadata._asdict()),
        )

    def _write_receipts(self) -> None:
        """Write a marker file per applied batch, since metadata before a snapshot is not read."""
        for metadata in self._finished().values():
            if not storage.is_file(self._spark, self._receipt(metadata.batch)):
                storage.write_note(
                    self._spark, self._receipt(metadata.batch), metadata.batch
                )

    def _receipt(self, batch_id: str) -> str:
        return join_path(self._applied, sha256(batch_id.encode()).hexdigest())

    def _current(self, stored_df: DataFrame) -> DataFrame:
        """Return the data rows that are not superseded by a later tombstone for their key."""
        rows = stored_df.where("NOT _is_marker")
        if len(self._known) > 1:
            # A struct join key reshuffles the aggregate, which lets Spark split skewed keys.
            join_key = struct(self._keys)
            latest_tombstones = (
                stored_df.where("_is_marker")
                .groupBy(self._keys)
                .agg(F.max(BATCH_NUMBER_COLUMN).alias("_to"))
            )
            is_replaced = (join_key == col("_key")) & (
                col(BATCH_NUMBER_COLUMN) < col("_to")
            )
            rows = rows.join(
                latest_tombstones.select(join_key.alias("_key"), "_to"),
                is_replaced,
                "left_anti",
            )
        return rows.select(StructType.fromJson(self._last().schema).names)

    def _scan(self, paths: Collection[str]) -> DataFrame:
        schema = StructType.fromJson(self._last().schema).add("_is_marker", "boolean")
        reader = self._spark.read.schema(schema.add(BATCH_NUMBER_COLUMN, "long"))
        return reader.option("basePath", self._data).parquet(*paths)

    def _finished(self) -> dict[int, _BatchMetadata]:
        """Return metadata of committed batches by partition number, from the latest snapshot on."""
        new_commits = {}
        for number in reversed(self._later_numbers()):
            if storage.is_file(
                self._spark,
                metadata_path := join_path(
                    self._partition(number), BATCH_METADATA_FILE
                ),
            ):
                new_commits[number] = _BatchMetadata(
                    **json.loads(storage.read_text_file(self._spark, metadata_path))
                )
                if new_commits[number].is_snapshot:
                    self._known = {}
                    break
        self._known = self._known | new_commits
        return self._known

    def _later_numbers(self) -> range:
        """Return the partition numbers after the last cached commit, including uncommitted ones.

        Partition numbers are contiguous, so the last is found by exponential search.
        """

        def is_unused(number: int) -> bool:
            return not storage.exists(self._spark, self._partition(number))

        start, step = max(self._known, default=-1) + 1, 0
        while not is_unused(start + step):
            step = 2 * step + 1
        return range(
            start, start + bisect_left(range(start, start + step), True, key=is_unused)
        )

    def _last(self) -> _BatchMetadata:
        if not (commits := self._finished()):
            raise FileNotFoundError(f"no batch has reached {self._data} yet")
        return commits[max(commits)]

    def _partition(self, number: int) -> str:
        return join_path(self._data, f"{BATCH_NUMBER_COLUMN}={number}")

    def _bucket_count(self) -> int:
        return self._last().buckets if self.exists() else self._buckets

    def _bucket(self) -> Column:
        return pmod(xxhash64(*self._keys), lit(self._bucket_count()))
