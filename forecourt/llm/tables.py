"""Text corpus table schemas. Each table is stored as ``<name>.parquet`` in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.sources.tables import get_table_location

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, selecting the columns in ``SCHEMAS`` and keeping their stored types."""
    columns = [field.split()[0] for field in SCHEMAS[name].split(", ")]
    return spark.read.parquet(get_table_location(data_dir, name)).select(columns)
