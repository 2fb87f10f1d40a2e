"""Maintain tables from the change feed, handling changes that arrive out of order."""

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct, when

from forecourt.functions.numbers import to_number
from forecourt.operators import changes as feed
from forecourt.operators.changes import (
    CHANGE_ORDER,
    LISTING_KEY,
    MICROSECOND,
    is_removal,
)
from forecourt.operators.cleaning import clean
from forecourt.operators.totals import add_up
from forecourt.plans.prices.market import benchmark_prices
from forecourt.sources.keyed_table import KeyedTable
from forecourt.sources.listings import Source, read_listings
from forecourt.sources.storage import join_path
from forecourt.sources.tables import CAR_FIELDS, MODEL_KEYS, MODEL_YEAR_KEYS, read_table
from forecourt.sources.workspace import new_scratch_folder, stage
from forecourt.streaming.batches import (
    append_batch,
    deduplicate_change_stream,
    read_appended_batches,
    run_batches,
    stream_table,
)

LATE_AFTER = timedelta(hours=24)

# An offer is a deal if its price is below this fraction of its benchmark price.
DEAL_SHARE = 0.9


def keep_current_listings(
    changes: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Maintain the latest state of every active listing in ``output/listings``.

    Removals stay in the state store as tombstones, so an older change that arrives late cannot
    restore a removed listing.
    """
    listings_table = KeyedTable(
        changes.sparkSession, join_path(output, "listings"), LISTING_KEY
    )
    price = to_number("price", "money").alias("price")
    change = struct(*CHANGE_ORDER, "change_type", *MODEL_KEYS, "city", price)
    latest = changes.groupBy(LISTING_KEY).agg(F.max(change).alias("latest"))

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        columns = [
            *LISTING_KEY,
            "change_id",
            "changed_at",
            *MODEL_KEYS,
            "city",
            "price",
        ]
        listings_table.replace(
            batch, batch_df, batch_df.where(~is_removal()).select(columns)
        )

    run_batches(
        latest.select(*LISTING_KEY, "latest.*"), output, process_batch, "update", every
    )
    return listings_table.read()


def keep_daily_activity(
    changes: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Maintain counts per UTC day and change type in ``output/activity``.

    Changes that arrive more than a day after their event time are counted separately and copied to
    ``output/late``.
    """
    keys = ["change_date", "change_type"]
    activity_table = KeyedTable(
        changes.sparkSession, join_path(output, "activity"), keys
    )
    arrived_late = (
        feed.microseconds_between("changed_at", "received_at")
        > LATE_AFTER // MICROSECOND
    )
    # Shuffle the full payload only for late changes.
    flagged_changes = changes.select(
        "change_id",
        feed.utc_day("changed_at").alias("change_date"),
        "change_type",
        when(arrived_late, struct(*changes.columns)).alias("late"),
    )
    is_late = col("late").isNotNull()

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        append_batch(
            batch_df.where(is_late).select("late.*"), join_path(output, "late"), batch
        )
        counts = batch_df.groupBy(keys).agg(
            count_if(~is_late).alias("on_time_count"),
            count_if(is_late).alias("late_count"),
        )
        activity_table.accumulate(batch, counts, partial(add_up, keys=keys))

    run_batches(
        deduplicate_change_stream(flagged_changes), output, process_batch, every=every
    )
    return activity_table.read()


def keep_price_drops(
    changes: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Maintain price drops in ``output/results``. Late data can insert, update or delete rows."""
    prices = feed.asking_prices(changes)
    return _maintain_event_results(
        prices, feed.price_drops, "change_id", timedelta(), output, every
    )


def keep_time_to_removal(
    changes: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Maintain ``output/results``, pairing each add with its next removal within 14 days."""
    events = feed.adds_and_removals(changes)
    lookahead = feed.REMOVAL_WINDOW
    return _maintain_event_results(
        events, feed.pair_with_removals, "add_change_id", lookahead, output, every
    )


def keep_deal_alerts(
    changes: DataFrame, listings: Source, output: str, every: str | None = None
) -> DataFrame:
    """Append offers well below the mean price for their make, model and year to ``output/alerts``.

    The means are computed from ``listings`` on the first run and persisted, so that changes are
    evaluated against the same benchmarks after a restart.
    """
    spark = changes.sparkSession
    benchmarks_table = KeyedTable(
        spark, join_path(output, "benchmarks"), MODEL_YEAR_KEYS
    )
    mean_prices = benchmark_prices(read_listings(spark, listings, CAR_FIELDS))
    benchmarks_table.replace("listings", mean_prices, mean_prices)
    alerts_path = join_path(output, "alerts")
    columns = ["change_id", *LISTING_KEY, *MODEL_YEAR_KEYS, "price"]

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        with_benchmarks = batch_df.join(benchmarks_table.read(), list(MODEL_YEAR_KEYS))
        deals = with_benchmarks.where(
            col("price") / col("benchmark_price") < DEAL_SHARE
        )
        append_batch(deals.select(*columns, "benchmark_price"), alerts_path, batch)

    offers = deduplicate_change_stream(clean(changes.where(~is_removal()), columns))
    run_batches(offers, output, process_batch, every=every)
    return read_appended_batches(spark, alerts_path)


def stream_current_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings that are active at the end of the change feed."""
    return keep_current_listings(
        _read_change_feed(spark, data_dir), new_scratch_folder(spark)
    )


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of on-time and late adds, updates and removals."""
    return keep_daily_activity(
        _read_change_feed(spark, data_dir), new_scratch_folder(spark)
    )


def stream_price_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes that lowered a listing's price."""
    return keep_price_drops(
        _read_change_feed(spark, data_dir), new_scratch_folder(spark)
    )


def stream_time_to_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual time on market of listings that the feed both adds and removes."""
    return keep_time_to_removal(
        _read_change_feed(spark, data_dir), new_scratch_folder(spark)
    )


def stream_deal_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offers in the feed that are more than 10% below their stored benchmark price."""
    listings = read_table(spark, data_dir, "listings")
    return keep_deal_alerts(
        _read_change_feed(spark, data_dir), listings, new_scratch_folder(spark)
    )


def _read_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "listing_changes")


def _maintain_event_results(
    events: DataFrame,
    compute_results: Callable[[DataFrame], DataFrame],
    key: str,
    lookahead: timedelta,
    output: str,
    every: str | None,
) -> DataFrame:
    """Append events to a history table and recompute only the results they can affect.

    Each result is keyed by the event id in its ``key`` column. It may depend on the listing's
    previous event and on events up to ``lookahead`` later. The history is kept in a table because
    the state store would require all events of a listing to fit in a single value.
    """
    history_table = KeyedTable(
        events.sparkSession, join_path(output, "history"), LISTING_KEY
    )
    results_table = KeyedTable(events.sparkSession, join_path(output, "results"), [key])
    is_affected = (
        feed.microseconds_between("changed_at", "since") <= lookahead // MICROSECOND
    )

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        history_table.append(batch, batch_df.distinct())
        min_event_times = stage(
            batch_df.groupBy(LISTING_KEY).agg(F.min("changed_at").alias("since"))
        )
        history = history_table.lookup(min_event_times).join(
            min_event_times, LISTING_KEY
        )
        affected_events = stage(history.where(is_affected).distinct())
        results = compute_results(
            affected_events.union(feed.latest_changes(history.where(~is_affected)))
        )
        affected_keys = affected_events.select(col("change_id").alias(key))
        results_table.replace(
            batch, affected_keys, results.join(affected_keys, key, "left_semi")
        )

    run_batches(events, output, process_batch, every=every)
    return results_table.read()
