"""Incrementally update stored groups of similar engines as model profiles change."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, unix_date

from forecourt.operators.chains import update_components, with_component
from forecourt.operators.cleaning import clean
from forecourt.operators.cleaning_profiles import ENGINES_PRICED
from forecourt.operators.graph import with_group_and_size
from forecourt.operators.model_groups import PROFILE_COLUMNS, profile_models
from forecourt.operators.tolerance import ToleranceSpec
from forecourt.sources.keyed_table import BatchId, KeyedTable
from forecourt.sources.tables import read_table
from forecourt.sources.workspace import new_scratch_folder, short_lived_scratch, stage


class EngineGroupsTable:
    """Table of model profiles and the connected component each model belongs to.

    An update recomputes edges only for components that a changed model has left, and relabels
    only those and the components it has joined. Rows for all other models are left unchanged.
    """

    def __init__(
        self, spark: SparkSession, location: str, spec: ToleranceSpec = ToleranceSpec()
    ):
        self._members = KeyedTable(spark, location, ["model_name"])
        self._nearness = spec

    @short_lived_scratch()
    def update(self, batch_id: BatchId, profiles: DataFrame) -> None:
        """Upsert materialized profiles of new and changed models, skipping already applied batches."""
        if self._members.has_applied(batch_id):
            return
        if self._members.exists():
            existing = stage(self._members.read())
            updates = stage(
                update_components(existing, profiles, "model_name", self._nearness)
            )
        else:
            updates = with_component(profiles, self._nearness)
        self._members.replace(batch_id, updates, updates)

    def read(self) -> DataFrame:
        """Return each model's ``listing_count``, its group's first model name and ``group_size``."""
        members = self._members.read().select(
            "model_name", "listing_count", "component"
        )
        return with_group_and_size(members, "model_name", "group_model")


def engine_group_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's engine group before and after merging the last day's listings."""
    raw = read_table(spark, data_dir, "listings")
    listings = stage(clean(raw, [*PROFILE_COLUMNS, "listed_date"], ENGINES_PRICED))
    last_day = listings.agg(F.max(unix_date("listed_date"))).first()[0]
    is_new = coalesce(unix_date("listed_date") == last_day, lit(False))

    table = EngineGroupsTable(spark, new_scratch_folder(spark))
    table.update("earlier", stage(profile_models(listings.where(~is_new))))
    old_groups = (
        table.read()
        .drop("listing_count")
        .toDF("model_name", "old_group_model", "old_size")
    )
    changed_models = stage(listings.where(is_new).select("model_name").distinct())
    table.update(
        "last-day", stage(profile_models(listings.join(changed_models, "model_name")))
    )
    return table.read().drop("listing_count").join(old_groups, "model_name", "left")
