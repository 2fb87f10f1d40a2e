"""Predict a listing's price band from its description with a naive Bayes classifier.

Words are feature-hashed, so training takes a single pass and needs no vocabulary.
"""

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_position, coalesce, col, get, lit

from forecourt.functions.market import BANDS
from forecourt.functions.words import ascii_words
from forecourt.learning.examples import mark_held_out, get_training_rows, with_prior
from forecourt.operators.cleaning import clean
from forecourt.sources.listings import Source, materialize_source, read_listings
from forecourt.sources.replacement import MODEL_SUBFOLDERS, OutputTransaction
from forecourt.sources.sinks import prevent_input_overwrite, write_table
from forecourt.sources.storage import join_path
from forecourt.sources.tables import CAR_FIELDS, read_table, repartition_small_input
from forecourt.sources.workspace import new_scratch_folder, short_lived_scratch

FEATURE_COUNT = 2**14

# Most hash buckets are empty, so full add-one smoothing would dominate the minority classes.
SMOOTHING = 0.2


def fit_band_model(train_df: DataFrame, location: str) -> None:
    """Train a model to predict ``price_band`` from ``description``, and save it."""
    label = array_position(lit(list(BANDS)), col("price_band")) - 1.0
    examples = _with_features(train_df).withColumn("label", label)
    classifier = NaiveBayes(smoothing=SMOOTHING, weightCol="weight")
    model = classifier.fit(with_prior(examples, range(len(BANDS)), FEATURE_COUNT))
    with OutputTransaction(train_df.sparkSession) as transaction:
        model.save(transaction.draft(join_path(location, "words"), MODEL_SUBFOLDERS))


def predict_bands(listings: DataFrame, location: str) -> DataFrame:
    """Add ``predicted_band`` using a saved model. Rows without words get the most frequent band."""
    model = NaiveBayesModel.load(join_path(location, "words"))
    scored = model.transform(_with_features(listings))
    band = get(lit(list(BANDS)), col("prediction").cast("int"))
    return scored.select(*listings.columns, band.alias("predicted_band"))


@prevent_input_overwrite(output="location")
@short_lived_scratch()
def learn_bands(spark: SparkSession, source: Source, location: str) -> DataFrame:
    """Save a band model fit on pre-holdout listings and write ``scores`` for all valid listings."""
    source = materialize_source(spark, source)
    extra_cols = ["listing_id", "description", "listed_date"]
    raw = read_listings(spark, source, [*CAR_FIELDS, *extra_cols]).select(
        *CAR_FIELDS, *extra_cols
    )
    listings = mark_held_out(
        clean(repartition_small_input(raw), ["price_band", *extra_cols])
    )
    fit_band_model(get_training_rows(listings), location)
    predictions = predict_bands(listings, location)
    scores = predictions.select(
        "listing_id", "price_band", "held_out", "predicted_band"
    )
    return write_table(scores, join_path(location, "scores"))


def band_from_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid listing's actual price band and the band predicted from its description."""
    return learn_bands(
        spark, read_table(spark, data_dir, "listings"), new_scratch_folder(spark)
    )


def _with_features(listings: DataFrame) -> DataFrame:
    words = coalesce(ascii_words(col("description")), array())
    hashing_tf = HashingTF(
        numFeatures=FEATURE_COUNT, binary=True, inputCol="words", outputCol="features"
    )
    return hashing_tf.transform(listings.withColumn("words", words))
