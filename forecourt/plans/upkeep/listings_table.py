"""A listings table maintained from the change feed, and the price history derived from that feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import dayofmonth

from forecourt.operators.changes import (
    LISTING_KEY,
    apply_changes,
    latest_changes,
    price_periods,
)
from forecourt.sources.keyed_table import BatchId, KeyedTable
from forecourt.sources.sinks import write_table
from forecourt.sources.storage import join_path
from forecourt.sources.tables import MODEL_KEYS, read_table
from forecourt.sources.workspace import new_scratch_folder

MID_MONTH = 15


class ListingsTable:
    """A merge-on-read table of a base snapshot plus the latest change for each changed listing.

    The cost of merging a batch scales with the number of changed listings, and the snapshot is
    never rewritten. Batches may arrive out of order and may overlap.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._dump = join_path(location, "dump")
        self._latest = KeyedTable(spark, join_path(location, "changes"), LISTING_KEY)

    def store(self, listings: DataFrame) -> None:
        """Write the base snapshot, overwriting any existing one."""
        write_table(listings, self._dump)

    def merge(self, batch_id: BatchId, changes: DataFrame) -> None:
        """Upsert a batch of changes, skipping batch IDs that were already applied."""
        self._latest.accumulate(batch_id, changes, latest_changes)

    def read(self) -> DataFrame:
        """Return the current listings, with ``change_id`` and ``changed_at`` for changed rows."""
        snapshot = self._spark.read.parquet(self._dump)
        return (
            apply_changes(snapshot, self._latest.read())
            if self._latest.exists()
            else snapshot
        )


def listings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the change feed in two batches, by half of the month received, and return the listings."""
    table = ListingsTable(spark, new_scratch_folder(spark))
    table.store(read_table(spark, data_dir, "listings"))
    changes = read_table(spark, data_dir, "listing_changes")
    is_first_half = dayofmonth("received_at") <= MID_MONTH
    table.merge("first-half", changes.where(is_first_half))
    table.merge("second-half", changes.where(~is_first_half))
    columns = [
        "listing_id",
        *MODEL_KEYS,
        "price",
        "year",
        "city",
        "daysonmarket",
        "change_id",
    ]
    return table.read().select(columns)


def write_price_history(changes: DataFrame, output: str) -> DataFrame:
    """Write one row per listing and period of constant price."""
    return write_table(price_periods(changes), output)


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's prices with their validity intervals."""
    changes = read_table(spark, data_dir, "listing_changes")
    return write_price_history(changes, new_scratch_folder(spark))
