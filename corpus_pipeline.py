"""Process raw documents into token files for training.

Each stage consumes the full output of the previous one. Stage outputs are written as Parquet to
the shared folder and read back, so losing an executor never recomputes an earlier stage. Each is
deleted once the next stage's output is written, leaving only the token files and their digests.

    spark-submit corpus_pipeline.py DATA_FOLDER TOKEN_FOLDER
"""

import argparse
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from forecourt.llm.decontamination import decontaminate
from forecourt.llm.mixing import sample_mixture, training_order, with_epochs
from forecourt.llm.queries import (
    training_labels,
    training_mixture,
    write_and_digest_tokens,
)
from forecourt.llm.simhash import drop_near_duplicates
from forecourt.llm.tables import read_corpus
from forecourt.llm.toxicity import fit_toxicity, with_toxicity
from forecourt.session import build_session
from forecourt.sources.workspace import (
    new_persistent_folder,
    short_lived_scratch,
    apply_staged_steps,
)

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the rows that score below their language's toxicity threshold.

    Null text is scored as empty, and long text is not truncated. A null language uses the default
    threshold. Duplicate rows are kept or dropped together. Other columns pass through regardless
    of name, and empty input gives empty output.
    """
    model = fit_toxicity(docs, training_labels(spark, sf_dir))
    scored = with_toxicity(_select_inputs_with_row(docs, "text", "lang"), model)
    return scored.where("NOT rejected").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the row with the smallest id in each SimHash group.

    Null texts and texts without words form one group, and long text is not truncated. Exact
    duplicates are reduced to one row. Other columns pass through regardless of name, and empty
    input gives empty output.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the rows that contain a benchmark item. Null and empty texts are kept.

    Long text is not truncated, and duplicate rows are kept or dropped together. Other columns pass
    through regardless of name. Empty input gives empty output; an empty benchmark drops nothing.
    """
    return decontaminate(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mixture, emitting each row once per epoch it is selected for.

    Rows without words are never selected. A null source is treated as web text, and a null language
    as a separate low-resource language. Long text is not truncated, and duplicate rows are kept or
    dropped together. Other columns pass through regardless of name; empty input gives empty output.
    """
    selected = sample_mixture(
        _select_inputs_with_row(docs, "doc_id", "text", "lang", "source"),
        training_mixture(),
    )
    return selected.select("row.*")


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write every row to token files and return each row's position, length and checksum.

    Epochs are written in sequence, each in a seeded order. Duplicates are kept: a row's n-th copy
    goes in epoch n. Null ids sort first. Null or empty text is encoded as just the end token, and
    long text is not truncated. Other columns are ignored, and empty input gives empty output.
    """
    return _write_for_training(docs, new_persistent_folder(spark))


STAGES: list[Stage] = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to a data folder's ``documents`` and return the final stage's result."""
    return _apply_stages(spark, sf_dir, STAGES)


@short_lived_scratch()
def export(spark: SparkSession, sf_dir: str, location: str) -> DataFrame:
    """Like ``run``, but write the token files to a new folder at ``location``."""
    return _write_for_training(_apply_stages(spark, sf_dir, STAGES[:-1]), location)


def _apply_stages(
    spark: SparkSession, sf_dir: str, stages: Sequence[Stage]
) -> DataFrame:
    steps = [partial(stage_fn, spark, sf_dir=sf_dir) for _, stage_fn in stages]
    return apply_staged_steps(read_corpus(spark, sf_dir, "documents"), steps)


def _write_for_training(docs: DataFrame, location: str) -> DataFrame:
    order = training_order(training_mixture())
    return write_and_digest_tokens(
        with_epochs(docs.select("doc_id", "text")), location, order
    )


def _select_inputs_with_row(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select an operator's inputs plus a ``row`` struct that preserves the original columns."""
    return docs.select(*input_cols, struct("*").alias("row"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_folder", help="holds documents, labels and benchmark as Parquet"
    )
    parser.add_argument("token_folder", help="a new folder for the token files")
    arguments = parser.parse_args()
    written = export(build_session(), arguments.data_folder, arguments.token_folder)
    written.agg(count("*").alias("documents"), F.sum("n_tokens").alias("tokens")).show()
