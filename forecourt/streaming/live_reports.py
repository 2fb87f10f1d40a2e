"""Streaming versions of the three main reports.

After every batch, ``output/report`` is rewritten as plain Parquet, which any reader can open.
The previous report stays in place until the new one is complete.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from forecourt.functions.words import alpha_words
from forecourt.operators.band_words import (
    BAND_KEYS,
    BAND_COLUMNS,
    summarise_counts,
    count_words_and_listings,
)
from forecourt.operators.cleaning import clean
from forecourt.operators.cleaning_profiles import ENGINES_PRICED, VALID_BANDS
from forecourt.operators.model_groups import PROFILE_COLUMNS, profile_models
from forecourt.operators.price_stats import STATS_COLUMNS, price_stats
from forecourt.operators.totals import add_up
from forecourt.plans.upkeep.engine_groups import EngineGroupsTable
from forecourt.sources.keyed_table import KeyedTable
from forecourt.sources.replacement import RefreshableOutput
from forecourt.sources.sinks import write_table
from forecourt.sources.storage import join_path
from forecourt.sources.workspace import new_scratch_folder, stage
from forecourt.streaming.batches import (
    deduplicate_change_stream,
    run_batches,
    stream_table,
)


def keep_model_stats(
    listings: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Maintain model statistics for all listings received so far in ``output/report``.

    The state store holds one row of aggregates per model, which covers the entire report.
    """
    publish = _make_publisher(listings, output)
    stats = price_stats(clean(listings, STATS_COLUMNS))
    run_batches(
        stats, output, lambda batch_df, _batch: publish(batch_df), "complete", every
    )
    return _read_current_report(listings, output)


def keep_price_band_words(
    changes: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Maintain the price band report for all listings added so far in ``output/report``.

    All word counts are stored, since any word could later become a top word. Counts only increase,
    so only a group's previous top words and the words in the current batch need to be ranked.
    """
    word_keys = [*BAND_KEYS, "word"]
    counts_table = KeyedTable(
        changes.sparkSession, join_path(output, "tallies"), word_keys
    )
    report_table = KeyedTable(
        changes.sparkSession, join_path(output, "rows"), BAND_KEYS
    )
    publish = _make_publisher(changes, output)

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        batch_counts = stage(count_words_and_listings(batch_df, BAND_KEYS, alpha_words))
        counts_table.accumulate(batch, batch_counts, partial(add_up, keys=word_keys))
        candidates = batch_counts.select(word_keys)
        if report_table.exists():
            candidates = candidates.union(
                report_table.lookup(batch_counts).select(
                    *BAND_KEYS, explode("top_words")
                )
            )
        report_rows = summarise_counts(
            counts_table.lookup(candidates), BAND_KEYS, rounded=False
        )
        report_table.replace(batch, batch_counts, report_rows)
        publish(report_table.read())

    columns = ["change_id", *BAND_COLUMNS]
    adds = clean(changes.where(col("change_type") == "add"), columns, VALID_BANDS)
    run_batches(deduplicate_change_stream(adds), output, process_batch, every=every)
    return _read_current_report(changes, output)


def keep_similar_components(
    listings: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Maintain ``output/profiles`` and each model's connected component in ``output/report``.

    A changed mean can remove an edge and split a component, or add an edge and merge two. Each
    batch recomputes only the components that its models leave or join.
    """
    groups_table = EngineGroupsTable(
        listings.sparkSession, join_path(output, "profiles")
    )
    publish = _make_publisher(listings, output)

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        groups_table.update(batch, batch_df)
        publish(groups_table.read())

    model_profiles = profile_models(clean(listings, PROFILE_COLUMNS, ENGINES_PRICED))
    run_batches(model_profiles, output, process_batch, "update", every)
    return _read_current_report(listings, output)


def stream_model_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all listings and return the final model statistics."""
    return keep_model_stats(
        stream_table(spark, data_dir, "listings"), new_scratch_folder(spark)
    )


def stream_price_band_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price band report for the listings added by the change feed."""
    changes = stream_table(spark, data_dir, "listing_changes")
    return keep_price_band_words(changes, new_scratch_folder(spark))


def stream_similar_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all listings and return each model's final engine group."""
    return keep_similar_components(
        stream_table(spark, data_dir, "listings"), new_scratch_folder(spark)
    )


def _make_publisher(stream: DataFrame, output: str) -> Callable[[DataFrame], None]:
    report = RefreshableOutput(stream.sparkSession, join_path(output, "report"))
    return lambda df: report.refresh(partial(write_table, df))


def _read_current_report(stream: DataFrame, output: str) -> DataFrame:
    return stream.sparkSession.read.parquet(join_path(output, "report"))
