"""Per-model engine profiles and strategies for grouping models with similar engines.

Listings are aggregated to one profile per model before any join, and each profile holds everything
needed to summarise a group. The grouping functions expect staged or checkpointed profiles.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    get,
    min_by,
    size,
    sort_array,
    struct,
)

from forecourt.functions.means import exact_sum, mean, mean_of, rounded_mean_of, total
from forecourt.operators.chains import with_component
from forecourt.operators.tolerance import ToleranceSpec, forward_pairs, mirrored_pairs
from forecourt.sources.tables import ENGINE_FIELDS

# Cleaned columns required to build a profile.
PROFILE_COLUMNS = ("model_name", *ENGINE_FIELDS, "price")


def profile_models(
    listings: DataFrame, rounded: bool = True, scope: Sequence[str] = ()
) -> DataFrame:
    """Aggregate by ``model_name`` across makes, optionally rounding means to two decimal places."""
    return listings.groupBy(*scope, "model_name").agg(
        count("*").alias("listing_count"),
        mean("horsepower", rounded).alias("avg_hp"),
        mean("engine_displacement", rounded).alias("avg_ed"),
        mean("price", rounded).alias("avg_price"),
        exact_sum("price").alias("price_sum"),
        F.max("horsepower").alias("max_hp"),
    )


def member_names() -> Column:
    """Aggregate profiles into an array of model names in ascending order."""
    return sort_array(collect_list("model_name"))


def price_by_model(rounded: bool = True) -> Column:
    """Aggregate profiles into the unweighted mean of their mean prices."""
    return mean("avg_price", rounded)


def price_by_listing(rounded: bool = True) -> Column:
    """Aggregate profiles into the mean price of all their listings."""
    return (rounded_mean_of if rounded else mean_of)(
        total("price_sum"), F.sum("listing_count")
    )


def most_powerful_model(horsepower_col: str = "avg_hp") -> Column:
    """Aggregate profiles into the name of the model with the highest ``avg_hp`` or ``max_hp``.

    Ties are broken by ascending model name.
    """
    return min_by("model_name", struct(-col(horsepower_col), "model_name"))


def forward_groups(profiles: DataFrame, nearness: ToleranceSpec) -> DataFrame:
    """Group each model with the models within tolerance whose names sort after its own."""
    return _aggregate_by_base(
        forward_pairs(profiles, "model_name", nearness), nearness, _summary_aggregates()
    )


def closed_groups(profiles: DataFrame, nearness: ToleranceSpec) -> DataFrame:
    """Return each distinct set of a model and its direct neighbours, labelled by first member."""
    pairs = mirrored_pairs(profiles, "model_name", nearness, with_self=True)
    groups = _aggregate_by_base(pairs, nearness, _summary_aggregates()).withColumn(
        "group_model", get("members", 0)
    )
    return groups.dropDuplicates([*nearness.scope, "members"])


def neighbour_groups(
    profiles: DataFrame, nearness: ToleranceSpec, by_listing: bool = False
) -> DataFrame:
    """Group the direct neighbours of each model that has any, excluding the model itself.

    ``by_listing`` weights the price by listing count and ranks models by maximum horsepower.
    """
    aggregates = _summary_aggregates(by_listing=by_listing)
    return _aggregate_by_base(
        mirrored_pairs(profiles, "model_name", nearness), nearness, aggregates
    )


def component_groups(
    profiles: DataFrame,
    nearness: ToleranceSpec,
    rounded: bool = True,
    links: DataFrame | None = None,
) -> DataFrame:
    """Group linked models into connected components, each labelled by its first member."""
    members = with_component(profiles, nearness, links).where(
        col("component").isNotNull()
    )
    groups = members.groupBy(*nearness.scope, "component").agg(
        *_summary_aggregates(rounded=rounded)
    )
    labelled = groups.withColumn("component", get("members", 0))
    return labelled.where(size("members") > 1).withColumnRenamed(
        "component", "group_model"
    )


def _summary_aggregates(by_listing: bool = False, rounded: bool = True) -> list[Column]:
    return [
        member_names().alias("members"),
        (price_by_listing if by_listing else price_by_model)(rounded).alias(
            "avg_price"
        ),
        most_powerful_model("max_hp" if by_listing else "avg_hp").alias(
            "top_power_model"
        ),
    ]


def _aggregate_by_base(
    pairs: DataFrame, nearness: ToleranceSpec, aggregates: list[Column]
) -> DataFrame:
    group_model = col("base.model_name").alias("group_model")
    members = pairs.select(*nearness.scope, group_model, "other.*")
    return members.groupBy(*nearness.scope, "group_model").agg(*aggregates)
