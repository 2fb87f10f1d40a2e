"""Helpers for building small test corpora. All text is synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from forecourt.llm.tables import SCHEMAS
from tests.support import ARROW_TYPES

CORPUS_ARROW_TYPES = ARROW_TYPES | {
    "boolean": pa.bool_(),
    "array<float>": pa.list_(pa.float32()),
    "array<bigint>": pa.list_(pa.int64()),
}

# Names that may collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = (
    "spare",
    "KEY",
    "facts",
    "score",
    "path",
    "count",
    "words",
    "row",
    "a.b",
)


def prose(seed: int, num_words: int, vocab_size: int = 5_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def make_arrow_table(records, schema: str) -> pa.Table:
    """Build an Arrow table from tuples, filling missing trailing fields with nulls.

    `schema` is either a DDL string or the name of a corpus table.
    """
    fields = dict(field.split() for field in SCHEMAS.get(schema, schema).split(", "))
    arrow_schema = pa.schema(
        {name: CORPUS_ARROW_TYPES[dtype] for name, dtype in fields.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(fields, row)) for row in records], arrow_schema
    )


def table(spark, records, schema: str = "documents"):
    return spark.createDataFrame(make_arrow_table(records, schema)).repartition(3)


def with_conflicting_columns(df):
    """Add a constant string column for each name in CONFLICTING_COLUMNS."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def preserves_conflicting_columns(rows, replaced=()) -> bool:
    """Return whether all conflicting columns not listed in `replaced` are unchanged in `rows`."""
    return all(
        row[name] == "mine"
        for row in rows
        for name in {*CONFLICTING_COLUMNS} - {*replaced}
    )


def write_corpus(folder: Path, **tables: list) -> str:
    """Write all corpus tables as Parquet and return the folder path. Omitted tables are empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(tables.get(name, []), name), folder / f"{name}.parquet"
        )
    return str(folder)
