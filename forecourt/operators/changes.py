"""Process the change feed, which contains late, duplicate and out-of-order events.

A listing's changes are ordered by ``changed_at``, then ``change_id``. Rows with the same
``change_id`` are duplicates and are counted once.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    desc,
    greatest,
    lit,
    pmod,
    struct,
    unix_micros,
    when,
)

from forecourt.functions.numbers import to_number
from forecourt.functions.reuse import evaluate_once
from forecourt.operators.cleaning_profiles import VALID
from forecourt.operators.ordered import (
    TASK_ROWS,
    OrderedGroups,
    first_after,
    last_before,
    total_after,
    total_before,
)
from forecourt.operators.ranking import top_row

LISTING_KEY = ["listing_id"]
CHANGE_ORDER = ["changed_at", "change_id"]
MICROSECOND = timedelta(microseconds=1)

# Maximum time between an add event and the removal it is paired with.
REMOVAL_WINDOW = timedelta(days=14)


def is_removal() -> Column:
    """Return whether a change deletes its listing. All other change types are upserts."""
    return col("change_type") == "remove"


def microseconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds between two timestamps, independent of the session time zone."""
    return unix_micros(end) - unix_micros(start)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, independent of the session time zone."""
    micros = unix_micros(timestamp)
    micros_per_day = lit(timedelta(days=1) // MICROSECOND)
    return date_from_unix_date(
        ((micros - pmod(micros, micros_per_day)) / micros_per_day).cast("int")
    )


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each listing.

    Removals are kept as tombstones so that an older update cannot undo them.
    """
    return top_row(changes, LISTING_KEY, [desc(name) for name in CHANGE_ORDER])


def apply_changes(listings: DataFrame, latest: DataFrame) -> DataFrame:
    """Merge the latest changes into the listings. ``change_id`` is null for unchanged rows."""
    unchanged = listings.join(latest.select(LISTING_KEY), LISTING_KEY, "left_anti")
    upserts = latest.where(~is_removal()).drop("change_type", "received_at")
    return unchanged.unionByName(upserts, allowMissingColumns=True)


def price_periods(changes: DataFrame, task_rows: int = TASK_ROWS) -> DataFrame:
    """Collapse each listing's consecutive same-price changes into validity periods (SCD Type 2).

    A removal or a change without a positive price closes the current period without opening another.
    """
    # Unpriced changes default to 0, so they form their own runs, which are filtered out at the end.
    asking_price = greatest(when(~is_removal(), to_number("price", "money")), lit(0.0))
    priced = changes.select(
        *LISTING_KEY, *CHANGE_ORDER, asking_price.alias("price")
    ).distinct()
    price = col("price")
    later_count = col("later")
    next_run = col("following")
    runs = (
        OrderedGroups.of(priced, LISTING_KEY, CHANGE_ORDER, task_rows)
        .scan(previous=last_before(price), later=total_after(lit(1)))
        .where(~price.eqNullSafe(col("previous")))
        .scan(
            following=first_after(struct("changed_at", "later")),
            earlier_runs=total_before((price > 0).cast("int")),
        )
    )
    return runs.rows.where(price > 0).select(
        "listing_id",
        (col("earlier_runs") + 1).cast("int").alias("period_no"),
        "price",
        col("changed_at").alias("valid_from"),
        next_run["changed_at"].alias("valid_to"),
        (later_count - coalesce(next_run["later"], lit(-1))).alias("change_count"),
    )


def asking_prices(changes: DataFrame) -> DataFrame:
    """Return the listing key, ordering columns and price of each upsert with a valid price."""
    prices = changes.where(~is_removal()).select(
        *LISTING_KEY,
        *CHANGE_ORDER,
        evaluate_once(to_number("price", "money")).alias("price")
    )
    return prices.where(
        (col("price") > VALID.price_floor) & (col("price") < VALID.price_cap)
    )


def price_drops(prices: DataFrame, task_rows: int = TASK_ROWS) -> DataFrame:
    """Find prices below the listing's previous price. Expects deduplicated ``asking_prices``."""
    groups = OrderedGroups.of(prices, LISTING_KEY, CHANGE_ORDER, task_rows)
    with_old_price = groups.scan(old_price=last_before(col("price"))).rows
    return with_old_price.where(col("price") < col("old_price")).select(
        "change_id",
        "listing_id",
        "changed_at",
        "old_price",
        col("price").alias("new_price"),
    )


def adds_and_removals(changes: DataFrame) -> DataFrame:
    """Return the add and remove events without their listing attributes."""
    events = changes.where(col("change_type").isin("add", "remove"))
    return events.select(*LISTING_KEY, *CHANGE_ORDER, "change_type")


def pair_with_removals(
    events: DataFrame, within: timedelta = REMOVAL_WINDOW, task_rows: int = TASK_ROWS
) -> DataFrame:
    """Pair each add in deduplicated ``adds_and_removals`` with its listing's next removal.

    This as-of join uses a single ordered scan, so an add is never compared with other removals.
    """
    # "add" sorts before "remove", so a removal with the same timestamp still follows the add.
    sort_columns = ["changed_at", "change_type", "change_id"]
    groups = OrderedGroups.of(events, LISTING_KEY, sort_columns, task_rows)
    paired = groups.scan(
        removal=first_after(when(is_removal(), struct(*CHANGE_ORDER)))
    ).rows
    elapsed = microseconds_between("changed_at", "removal.changed_at")
    return paired.where(~is_removal() & (elapsed <= within // MICROSECOND)).select(
        col("change_id").alias("add_change_id"),
        col("removal.change_id").alias("remove_change_id"),
        "listing_id",
        col("changed_at").alias("added_at"),
        col("removal.changed_at").alias("removed_at"),
        (elapsed / (timedelta(hours=1) // MICROSECOND)).alias("hours_on_market"),
    )
