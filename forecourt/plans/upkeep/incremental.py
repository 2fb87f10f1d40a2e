"""Incrementally update stored statistics without reprocessing historical listings."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, struct, try_divide, year

from forecourt.operators.band_words import BAND_KEYS, band_totals
from forecourt.operators.changes import (
    CHANGE_ORDER,
    LISTING_KEY,
    is_removal,
    latest_changes,
)
from forecourt.operators.cleaning import clean
from forecourt.operators.cleaning_profiles import VALID_BANDS
from forecourt.operators.price_stats import (
    STATS_COLUMNS,
    merge_price_totals,
    price_totals,
    stats_from_totals,
)
from forecourt.operators.totals import add_up
from forecourt.sources.keyed_table import BatchId, KeyedTable
from forecourt.sources.storage import join_path
from forecourt.sources.tables import MODEL_KEYS, read_table
from forecourt.sources.workspace import checkpoint, new_scratch_folder, stage


class ModelStatsTable:
    """Model statistics stored as running totals and updated from batches of new listings."""

    def __init__(self, spark: SparkSession, location: str):
        self._totals = KeyedTable(spark, location, MODEL_KEYS)

    def merge(self, raw: DataFrame, batch_expr: Column) -> None:
        """Merge raw listings with one commit per batch, skipping already applied batches.

        ``batch_expr`` gives each row's batch ID, either as a literal or as an expression over
        ``listed_date`` parsed as a date. The listings are read once regardless of the batch count.
        """
        date_columns = [name for name in raw.columns if name == "listed_date"]
        listings = clean(raw, [*STATS_COLUMNS, *date_columns]).withColumn(
            "batch", batch_expr
        )
        totals = checkpoint(price_totals(listings, ["batch", *MODEL_KEYS]))
        batch_ids = sorted(
            batch_id for (batch_id,) in totals.select("batch").distinct().collect()
        )
        for batch_id in batch_ids or ["no-valid-listings"]:
            batch_totals = totals.where(col("batch") == batch_id).drop("batch")
            self._totals.accumulate(
                batch_id, batch_totals.withColumn("batch_count", lit(1)), self._combine
            )

    def read(self) -> DataFrame:
        """Return the statistics and ``batch_count``, the number of batches containing each model."""
        return stats_from_totals(self._totals.read())

    @staticmethod
    def _combine(totals: DataFrame) -> DataFrame:
        return merge_price_totals(
            totals, MODEL_KEYS, F.sum("batch_count").alias("batch_count")
        )


class BandStatsTable:
    """Listing counts and total days on market per city, year and price band.

    A ledger table records the latest change to each changed listing as additions to and
    retractions from the totals. This makes changes idempotent, even across different batch IDs.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._totals = KeyedTable(spark, join_path(location, "totals"), BAND_KEYS)
        self._ledger = KeyedTable(spark, join_path(location, "ledger"), LISTING_KEY)

    def add(self, batch_id: BatchId, raw: DataFrame) -> None:
        """Add raw listings to the totals unless the batch has already been applied."""
        self._totals.accumulate(
            batch_id, self._measure(raw, BAND_KEYS), partial(add_up, keys=BAND_KEYS)
        )

    def refresh(
        self, batch_id: BatchId, listings: DataFrame, changes: DataFrame
    ) -> DataFrame:
        """Apply changes to the statistics of the ``listings`` snapshot and return changed groups.

        Only changed listings are parsed. Changes that are already recorded, or older than a
        recorded change, are ignored. Retrying the last refresh with the same batch ID returns
        the same groups.
        """
        last_batch_id = self._ledger.last_batch()
        if last_batch_id is not None and not self._totals.has_applied(last_batch_id):
            self._post(last_batch_id)
        if not self._ledger.has_applied(batch_id):
            self._enter(batch_id, listings, changes)
        deltas = self._post(batch_id)

        count = col("listing_count")
        days = col("days_sum")
        changed_groups = deltas.toDF(*BAND_KEYS, "count_change", "days_change")
        old_count = count - col("count_change")
        return (
            changed_groups.join(self.read(), list(BAND_KEYS), "left")
            .fillna(0)
            .select(
                *BAND_KEYS,
                old_count.alias("old_count"),
                count.alias("new_count"),
                try_divide(days - col("days_change"), old_count).alias("old_avg_days"),
                try_divide(days, count).alias("new_avg_days"),
            )
        )

    def read(self) -> DataFrame:
        """Return ``listing_count`` and ``days_sum`` for each non-empty group."""
        return self._totals.read()

    def _enter(
        self, batch_id: BatchId, listings: DataFrame, changes: DataFrame
    ) -> None:
        """Upsert ledger entries for listings whose latest change is newer than any recorded one."""
        keys = [*LISTING_KEY, *BAND_KEYS]
        latest = latest_changes(changes.drop("description"))
        latest = stage(latest.withColumn("order", struct(CHANGE_ORDER)))
        first_changes, retractions = latest, []
        if self._ledger.exists():
            existing = stage(self._ledger.lookup(latest))
            last_applied = existing.groupBy(LISTING_KEY).agg(
                F.max("order").alias("known")
            )
            joined = latest.join(last_applied, LISTING_KEY, "left")
            latest = stage(joined.where("known IS NULL OR known < order"))
            first_changes = latest.where("known IS NULL")
            superseded = existing.where(col("listing_count") > 0).join(
                latest, LISTING_KEY, "left_semi"
            )
            retractions.append(superseded.select(*keys, "listing_count", "days_sum"))
        retractions.append(
            self._measure(listings.join(first_changes, LISTING_KEY, "left_semi"), keys)
        )

        entries = self._measure(latest.where(~is_removal()), keys)
        for retraction in retractions:
            entries = entries.union(
                retraction.select(*keys, -col("listing_count"), -col("days_sum"))
            )
        entries = entries.unionByName(
            latest.select(*LISTING_KEY, "order"), allowMissingColumns=True
        )
        self._ledger.replace(
            batch_id, latest, entries.withColumn("batch", lit(str(batch_id)))
        )

    def _post(self, batch_id: BatchId) -> DataFrame:
        """Idempotently apply a batch's ledger entries to the totals and return per-group deltas."""
        count = col("listing_count")
        days = col("days_sum")
        entries = (
            self._ledger.read()
            .where(col("batch") == str(batch_id))
            .select(*BAND_KEYS, count, days)
        )
        deltas = checkpoint(
            add_up(entries, BAND_KEYS).where((count != 0) | (days != 0))
        )
        self._totals.accumulate(
            batch_id, deltas, lambda df: add_up(df, BAND_KEYS).where(count > 0)
        )
        return deltas

    @staticmethod
    def _measure(raw: DataFrame, keys: Sequence[str]) -> DataFrame:
        return band_totals(clean(raw, [*keys, "daysonmarket"], VALID_BANDS), keys)


def listing_quarter() -> Column:
    """Return the calendar quarter of ``listed_date``, e.g. ``2025-Q1``, or ``undated`` if null."""
    quarter = concat(year("listed_date"), lit("-Q"), F.quarter("listed_date"))
    return coalesce(quarter, lit("undated"))


def model_stats_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the listings in quarterly batches and return the stored model statistics."""
    table = ModelStatsTable(spark, new_scratch_folder(spark))
    table.merge(read_table(spark, data_dir, "listings"), listing_quarter())
    return table.read()


def band_stats_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return old and new statistics for the price band groups affected by the change feed."""
    listings = read_table(spark, data_dir, "listings")
    table = BandStatsTable(spark, new_scratch_folder(spark))
    table.add("dump", listings)
    return table.refresh(
        "feed", listings, read_table(spark, data_dir, "listing_changes")
    )
