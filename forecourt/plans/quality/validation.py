"""Split raw listings into a typed table of valid rows and a quarantine table."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators.cleaning import clean
from forecourt.operators.cleaning_profiles import (
    BANDS_NULL_TOKENS,
    VALID,
    CleaningProfile,
)
from forecourt.operators.screening import validate_source
from forecourt.sources.listings import Source, read_listings, require_columns
from forecourt.sources.replacement import OutputTransaction
from forecourt.sources.sinks import (
    read_back_parquet,
    prevent_input_overwrite,
    write_table,
)
from forecourt.sources.tables import CAR_FIELDS, MODEL_KEYS, read_table
from forecourt.sources.workspace import new_scratch_folder, short_lived_scratch

OPTIONAL_INTEGERS = ("daysonmarket", "dealer_zip", "owner_count", "maximum_seating")
CLEAN_COLUMNS = ("listing_id", *CAR_FIELDS, "city", *OPTIONAL_INTEGERS, "description")

# Sentinel for missing or unparseable integers in the typed table.
UNKNOWN = -1


@prevent_input_overwrite()
@short_lived_scratch()
def write_clean_listings(
    spark: SparkSession, source: Source, output: str, profile: CleaningProfile = VALID
) -> DataFrame:
    """Write the listings that pass ``profile`` as a typed table, with defaults for optional fields."""
    raw = read_listings(spark, source, profile.checked_columns, profile.arity)
    require_columns(raw.columns, CLEAN_COLUMNS)
    defaults = {
        **dict.fromkeys(("listing_id", *OPTIONAL_INTEGERS), UNKNOWN),
        "description": "",
    }
    return write_table(clean(raw, CLEAN_COLUMNS, profile).fillna(defaults), output)


@prevent_input_overwrite()
@short_lived_scratch()
def write_quarantine(
    spark: SparkSession, source: Source, output: str, profile: CleaningProfile = VALID
) -> DataFrame:
    """Write the listings and CSV lines rejected by ``profile``, each with its first failed rule.

    Use ``screening.read_counts`` afterwards for the valid row count and the count per reject reason.
    """
    validated = validate_source(spark, source, profile)
    with OutputTransaction(spark) as txn:
        validated.write_rejected(txn.draft(output))
    return read_back_parquet(validated.rejected, output)


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the valid listings as a typed table for downstream reports to share."""
    raw = read_table(spark, data_dir, "listings")
    return write_clean_listings(spark, raw, new_scratch_folder(spark))


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings rejected by the ``price_band_alpha_words`` report, with their reasons."""
    raw = read_table(spark, data_dir, "listings")
    quarantine = write_quarantine(
        spark, raw, new_scratch_folder(spark), BANDS_NULL_TOKENS
    )
    return quarantine.select(
        "listing_id", *MODEL_KEYS, "price", "year", "city", "reject_reason"
    )
