"""Predict the risk that a listing is slow to sell.

A logistic regression uses the type of car, its city, and its markup over the typical price for the
same make, model and year. Categorical features are hashed, so the model has a fixed size.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, log, tanh, when, zeroifnull

from forecourt.learning.examples import mark_held_out, get_training_rows, with_prior
from forecourt.operators.cleaning import clean
from forecourt.sources.listings import Source, read_listings
from forecourt.sources.replacement import MODEL_SUBFOLDERS, OutputTransaction
from forecourt.sources.sinks import prevent_input_overwrite, write_table
from forecourt.sources.storage import join_path
from forecourt.sources.tables import ENGINE_FIELDS, MODEL_YEAR_KEYS, read_table
from forecourt.sources.workspace import new_scratch_folder, short_lived_scratch, stage

SLOW_DAYS = 60
CATEGORIES = ("body_type", "fuel_type", "make_name", "city")
FEATURE_COUNT = 2**15


@short_lived_scratch()
def fit_slow_sale_model(training: DataFrame, location: str) -> None:
    """Fit the model on valid listings with a non-null ``is_slow`` label, and save it."""
    labelled = training.where(col("is_slow").isNotNull())
    usual_prices = stage(
        labelled.groupBy(*MODEL_YEAR_KEYS).agg(
            avg(log("price")).alias("usual_log_price")
        )
    )
    examples = _with_features(labelled, usual_prices).withColumn(
        "label", col("is_slow").cast("double")
    )
    # Disable standardisation so that regularisation penalises rare categories the most.
    regression = LogisticRegression(
        regParam=1e-4, standardization=False, tol=1e-4, maxIter=40, weightCol="weight"
    )
    model = regression.fit(with_prior(examples, [0, 1], FEATURE_COUNT))
    with OutputTransaction(training.sparkSession) as txn:
        model.save(txn.draft(join_path(location, "weights"), MODEL_SUBFOLDERS))
        write_table(usual_prices, txn.draft(join_path(location, "usual_prices")))


def score_slow_sales(listings: DataFrame, location: str) -> DataFrame:
    """Add ``risk``, the probability of a slow sale, using a saved model."""
    usual_prices = listings.sparkSession.read.parquet(
        join_path(location, "usual_prices")
    )
    model = LogisticRegressionModel.load(join_path(location, "weights"))
    scored = model.transform(_with_features(listings, usual_prices))
    return scored.select(
        *listings.columns, vector_to_array("probability")[1].alias("risk")
    )


@prevent_input_overwrite(output="location")
@short_lived_scratch()
def learn_slow_sales(spark: SparkSession, source: Source, location: str) -> DataFrame:
    """Train on the earlier listings, then save the model and ``scores`` for all valid listings."""
    attributes = dict.fromkeys([*MODEL_YEAR_KEYS, *CATEGORIES, "price"])
    columns = ["listing_id", *attributes, "daysonmarket", "listed_date"]
    valid = clean(read_listings(spark, source, [*columns, *ENGINE_FIELDS]), columns)
    days = col("daysonmarket")
    labelled = valid.withColumn("is_slow", when(days >= 0, days >= SLOW_DAYS)).drop(
        days
    )
    listings = stage(mark_held_out(labelled))
    fit_slow_sale_model(get_training_rows(listings), location)
    scores = score_slow_sales(listings, location)[
        "listing_id", "is_slow", "held_out", "risk"
    ]
    return write_table(scores, join_path(location, "scores"))


def slow_sale_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid listing's risk of 60 or more days on the market, and the actual outcome."""
    return learn_slow_sales(
        spark, read_table(spark, data_dir, "listings"), new_scratch_folder(spark)
    )


def _with_features(listings: DataFrame, usual: DataFrame) -> DataFrame:
    # Bound the markup with tanh, so a mistyped price has about the same effect as an aggressive one.
    markup = zeroifnull(tanh(3 * (log("price") - col("usual_log_price"))))
    with_markup = listings.join(usual, list(MODEL_YEAR_KEYS), "left").withColumn(
        "markup", markup
    )
    hasher = FeatureHasher(
        numFeatures=FEATURE_COUNT,
        inputCols=[*CATEGORIES, "markup"],
        outputCol="features",
    )
    return hasher.transform(with_markup)
