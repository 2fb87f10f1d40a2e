"""The marketplace's raw tables, each stored as ``<name>.parquet`` in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.sources.storage import join_path

MODEL_KEYS = ("make_name", "model_name")
MODEL_YEAR_KEYS = (*MODEL_KEYS, "year")
ENGINE_FIELDS = ("horsepower", "engine_displacement")

# Fields used to validate a listing.
CAR_FIELDS = (*MODEL_KEYS, "price", "year", *ENGINE_FIELDS)

# Fields used by the reports. The change feed carries the same fields.
REPORT_FIELDS = (*CAR_FIELDS, "city", "daysonmarket", "description")

# All listing fields except the ID. They are ingested as strings.
TEXT_FIELDS = (
    *REPORT_FIELDS,
    "vin",
    "dealer_zip",
    "owner_count",
    "maximum_seating",
    "mileage",
    "body_type",
    "fuel_type",
    "listed_date",
    "photo_key",
)
LISTING_FIELDS = ("listing_id", *TEXT_FIELDS)

SCHEMAS = {
    "listings": "listing_id bigint, "
    + ", ".join(f"{name} string" for name in TEXT_FIELDS),
    "listing_changes": (
        "change_id bigint, listing_id bigint, change_type string, changed_at timestamp, "
        "received_at timestamp, "
        + ", ".join(f"{name} string" for name in REPORT_FIELDS)
    ),
    "export_lines": "folder string, file_id bigint, line_no bigint, line string",
    "datasets": "dataset string, folder string",
    "dealer_uploads": "upload_id bigint, received_at timestamp, content string",
    "shortlists": "shortlist_id bigint, members array<string>",
    "engine_searches": (
        "search_id bigint, city string, horsepower double, engine_displacement double, "
        "max_price double"
    ),
}


def get_table_location(data_dir: str, table_name: str) -> str:
    """Return a table's path under ``data_dir``. It may be a single file or a folder of files."""
    return join_path(data_dir, f"{table_name}.parquet")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a raw table using its schema from ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        get_table_location(data_dir, table_name)
    )


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition small inputs across all cores for costly per-row work; leave large ones as is."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )
