"""Survival analysis of how long new listings stay on the market."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    floor,
    lit,
    product,
    struct,
    unix_micros,
    when,
)

from forecourt.operators.changes import (
    CHANGE_ORDER,
    LISTING_KEY,
    MICROSECOND,
    is_removal,
)
from forecourt.operators.cleaning import clean
from forecourt.operators.ranking import top_row
from forecourt.sources.tables import CAR_FIELDS, read_table
from forecourt.sources.workspace import stage


def compute_listing_durations(changes: DataFrame) -> DataFrame:
    """Return ``price_band``, ``days`` and ``removed`` for each listing whose first add is valid.

    ``days`` counts full 24-hour periods from that add event to the next removal. Listings with no
    later removal are right-censored at the latest change in the entire feed.
    """
    feed_end_micros = changes.agg(F.max(unix_micros("changed_at"))).first()[0]
    adds = changes.where(col("change_type") == "add").select(
        *LISTING_KEY, *CHANGE_ORDER, *CAR_FIELDS
    )
    first_adds = clean(
        top_row(adds, LISTING_KEY, CHANGE_ORDER),
        [*LISTING_KEY, *CHANGE_ORDER, "price_band"],
    )
    first_adds = stage(
        first_adds.select(
            *LISTING_KEY, "price_band", struct(CHANGE_ORDER).alias("start")
        )
    )
    removals = changes.where(is_removal()).select(
        *LISTING_KEY, struct(CHANGE_ORDER).alias("removal")
    )

    removed_at = F.min(when(col("removal") > col("start"), col("removal.changed_at")))
    end_micros = coalesce(unix_micros(removed_at), lit(feed_end_micros))
    days = (end_micros - unix_micros("start.changed_at")) / (
        timedelta(days=1) // MICROSECOND
    )
    return (
        first_adds.join(removals, LISTING_KEY, "left")
        .groupBy(first_adds.columns)
        .agg(
            floor(days).cast("int").alias("days"),
            removed_at.isNotNull().alias("removed"),
        )
        .drop("start")
    )


def estimate_survival_curve(durations: DataFrame, group_col: str) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of listings still active, by group and ``days``."""
    daily_counts = durations.groupBy(group_col, "days").agg(
        count_if("removed").alias("removed_count"),
        count_if(~col("removed")).alias("open_count"),
    )
    # Each window partition has at most one row per day.
    day_window = Window.partitionBy(group_col).orderBy("days")
    at_risk_window = day_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    at_risk = F.sum(col("removed_count") + col("open_count")).over(at_risk_window)
    daily_survival_rate = 1 - col("removed_count") / col("at_risk_count")
    return daily_counts.select(
        group_col, "days", at_risk.alias("at_risk_count"), "removed_count", "open_count"
    ).withColumn("share_on_offer", product(daily_survival_rate).over(day_window))


def sell_through_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of new listings still active after each day, per price band."""
    changes = read_table(spark, data_dir, "listing_changes")
    return estimate_survival_curve(compute_listing_durations(changes), "price_band")
