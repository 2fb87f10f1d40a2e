"""Training data preparation and the holdout split used for model evaluation."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, col, explode, lit

HOLDOUT_START_DATE = date(2025, 7, 1)
PRIOR_WEIGHT = 1e-6


def mark_held_out(
    listings: DataFrame, start_date: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Replace the parsed ``listed_date`` with a ``held_out`` flag, true on or after ``start_date``.

    A time-based split evaluates a model as it will be used: on listings newer than its training set.
    """
    held_out = (col("listed_date") >= start_date).eqNullSafe(True)
    return listings.withColumn("held_out", held_out).drop("listed_date")


def get_training_rows(listings: DataFrame) -> DataFrame:
    """Return the rows that are not in the holdout set."""
    return listings.where(~col("held_out"))


def with_prior(
    examples: DataFrame, labels: Sequence[float], feature_count: int
) -> DataFrame:
    """Return weighted ``label`` and ``features`` rows, plus a low-weight zero vector per label.

    The prior is negligible next to real examples. It only ensures that the model sees every class
    and makes a neutral prediction instead of failing when the training set is empty.
    """
    prior = examples.sparkSession.range(1, numPartitions=1).select(
        explode(lit([float(label) for label in labels])),
        array_to_vector(array_repeat(lit(0.0), feature_count)),
        lit(PRIOR_WEIGHT),
    )
    return examples.select("label", "features", lit(1.0).alias("weight")).union(prior)
