"""Similar engines report: groups of models with mean horsepower and displacement within 10%.

The variants define groups differently. Similarity is neither symmetric nor transitive, so direct
neighbours, closed neighbourhoods and connected components give different results.
"""

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators.cleaning import clean
from forecourt.operators.cleaning_profiles import ENGINES_PRICED, VALID_WITH_CITY
from forecourt.operators.model_groups import (
    PROFILE_COLUMNS,
    component_groups,
    profile_models,
)
from forecourt.operators.tolerance import ToleranceSpec
from forecourt.plans import reports
from forecourt.plans.reports import run_listings_report
from forecourt.sources.listings import Source, read_listings
from forecourt.sources.sinks import prevent_input_overwrite, write_table
from forecourt.sources.tables import read_table
from forecourt.sources.workspace import (
    checkpoint,
    new_scratch_folder,
    short_lived_scratch,
)


@prevent_input_overwrite()
@short_lived_scratch()
def write_model_profiles(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Write each model's rounded means over listings with positive engine specs and price."""
    raw = read_listings(spark, source, PROFILE_COLUMNS)
    return write_table(
        profile_models(clean(raw, PROFILE_COLUMNS, ENGINES_PRICED)), output
    )


def model_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise one engine and price profile per model, as input to the similarity queries."""
    raw = read_table(spark, data_dir, "listings")
    return write_model_profiles(spark, raw, new_scratch_folder(spark))


def similar_groups_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each model with the similar models whose names sort later."""
    return run_listings_report(spark, data_dir, reports.FORWARD_GROUPS)


def similar_groups_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct set of a model and its direct neighbours. Sets may overlap."""
    return run_listings_report(spark, data_dir, reports.CLOSED_GROUPS)


def similar_neighbours_by_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's neighbours, with listing-weighted mean price, ranked by peak power."""
    return run_listings_report(spark, data_dir, reports.NEIGHBOURS_BY_LISTING)


def similar_neighbours_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's neighbours, with the mean of their mean prices, ranked by mean power."""
    return run_listings_report(spark, data_dir, reports.NEIGHBOURS_BY_MODEL)


def similar_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the model similarity graph, materialising each stage."""
    report = reports.STAGED_COMPONENTS
    return run_listings_report(
        spark, data_dir, report, as_text=True, keep_rejected=True
    )


def similar_components_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components per city, using unrounded means of that city's valid listings."""
    raw = read_table(spark, data_dir, "listings")
    listings = clean(raw, ["city", *PROFILE_COLUMNS], VALID_WITH_CITY)
    models = checkpoint(profile_models(listings, rounded=False, scope=["city"]))
    return component_groups(models, ToleranceSpec(scope=("city",)), rounded=False)
