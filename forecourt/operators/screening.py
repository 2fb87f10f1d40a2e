"""Split input listings into valid and rejected rows according to a cleaning profile.

Both outputs are counted with ``DataFrame.observe`` during an existing pass, so the row counts
require no extra scan.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, struct, when

from forecourt.operators import cleaning
from forecourt.operators.cleaning_profiles import CleaningProfile
from forecourt.sources import storage
from forecourt.sources.csv_lines import LINE_PROBLEMS, SKIPPED
from forecourt.sources.listings import (
    LINE_PROBLEM_COLUMN,
    LINEAGE_COLUMNS,
    Source,
    read_listings_with_malformed,
)
from forecourt.sources.sinks import write_table
from forecourt.sources.storage import join_path
from forecourt.sources.text_files import get_position_columns, with_line_numbers
from forecourt.sources.workspace import stage

KEPT = "kept"
COUNTS_FILE = "_counts.json"


@dataclass(frozen=True)
class ValidationResult:
    """Valid, typed listings (``kept``) and raw ``rejected`` rows with their ``reject_reason``."""

    kept: DataFrame
    rejected: DataFrame
    _observed: Observation

    def write_rejected(self, path: str) -> dict[str, int]:
        """Write the rejected rows and a sidecar file with the ``kept`` and per-reason row counts.

        The path must hold no existing data, as with a draft output. Returns the counts.
        """
        write_table(self.rejected, path)
        counts = {
            outcome: count for outcome, count in self._observed.get.items() if count
        }
        counts_path = join_path(path, COUNTS_FILE)
        storage.write_note(self.rejected.sparkSession, counts_path, json.dumps(counts))
        return counts


def validate_source(
    spark: SparkSession,
    source: Source,
    profile: CleaningProfile,
    columns: Sequence[str] = (),
) -> ValidationResult:
    """Validate every row of a source and select the given columns from the valid rows.

    CSV is scanned and parsed once for both outputs, and its rejected rows also include the
    ``LINEAGE_COLUMNS``. A table is read once per output, which is cheaper than staging a copy.
    """
    source_columns = cleaning.get_source_columns(profile, columns)
    raw_df = read_listings_with_malformed(spark, source, source_columns, profile.arity)
    reason = col("reject_reason")
    observation = Observation()
    reasons = [*LINE_PROBLEMS, *cleaning.build_validation_rules(profile)]
    validated_df = cleaning.judge(raw_df, profile).observe(
        observation,
        count_if(reason.isNull()).alias(KEPT),
        *[count_if(reason == name).alias(name) for name in reasons],
    )
    if LINE_PROBLEM_COLUMN not in raw_df.columns:
        return ValidationResult(
            cleaning.clean(raw_df, columns, profile),
            cleaning.filter_invalid_rows(validated_df),
            observation,
        )

    is_rejected = reason != SKIPPED
    data_columns = raw_df.drop(
        *get_position_columns(raw_df), "raw_text", LINE_PROBLEM_COLUMN
    ).columns
    staged_df = stage(
        validated_df.select(
            *get_position_columns(raw_df),
            reason,
            when(is_rejected, col("raw_text")).alias("raw_text"),
            when(is_rejected, struct(data_columns)).alias("raw"),
            *cleaning.values(columns, profile),
        )
    )
    rejected_df = (
        with_line_numbers(staged_df)
        .where(is_rejected)
        .select("raw.*", *LINEAGE_COLUMNS, reason)
    )
    return ValidationResult(
        staged_df.where(reason.isNull()).select(*columns), rejected_df, observation
    )


def read_counts(spark: SparkSession, quarantine_path: str) -> dict[str, int]:
    """Read the row counts from the sidecar file in a quarantine directory."""
    return json.loads(
        storage.read_text_file(spark, join_path(quarantine_path, COUNTS_FILE))
    )
