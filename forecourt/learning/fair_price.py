"""Fair price estimation for car listings.

Log price is modelled as a market-wide regression on engine, age and mileage, plus make and model
premiums. Premiums are joined from lookup tables, so the approach scales to any number of car
models, and an unseen make or model gets a premium of zero.
"""

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    when,
    zeroifnull,
)

from forecourt.functions.market import MEDIUM_MIN_PRICE
from forecourt.learning.examples import mark_held_out, get_training_rows, with_prior
from forecourt.operators.cleaning import clean
from forecourt.operators.cleaning_profiles import VALID
from forecourt.sources.listings import Source, read_listings
from forecourt.sources.replacement import MODEL_SUBFOLDERS, OutputTransaction
from forecourt.sources.sinks import prevent_input_overwrite, write_table
from forecourt.sources.storage import join_path
from forecourt.sources.tables import CAR_FIELDS, MODEL_KEYS, read_table
from forecourt.sources.workspace import (
    checkpoint,
    new_scratch_folder,
    short_lived_scratch,
    stage,
)

# Knots of the piecewise linear depreciation curve, in years of age. Classic cars appreciate again.
AGE_BENDS = (0, 3, 8, 15, 25, 45)

# The mileage feature is log(1 + miles / MILEAGE_SCALE), so extra miles have a diminishing effect.
MILEAGE_SCALE = 100_000

# Pseudo-count of zero-premium listings, which shrinks the premiums of rare makes and models.
PRIOR_LISTINGS = 0.5


@short_lived_scratch()
def fit_price_model(training: DataFrame, location: str) -> None:
    """Fit and save the price model. Expects valid listings with a ``mileage`` column."""
    examples = _with_features(training).withColumn("label", log("price"))
    regression = LinearRegression(solver="normal", regParam=1e-4, weightCol="weight")
    base_model = regression.fit(
        with_prior(examples, [math.log(MEDIUM_MIN_PRICE)], len(_features()))
    )

    residuals = checkpoint(
        base_model.transform(examples)
        .groupBy(*MODEL_KEYS)
        .agg(
            count("*").alias("count"),
            F.sum(col("label") - col("prediction")).alias("rest"),
        )
    )
    premium = F.sum("rest") / (F.sum("count") + PRIOR_LISTINGS)
    make_premiums = stage(
        residuals.groupBy("make_name").agg(premium.alias("make_premium"))
    )
    model_residual = col("rest") - col("count") * col("make_premium")
    model_premiums = residuals.join(make_premiums, "make_name").select(
        *MODEL_KEYS,
        (model_residual / (col("count") + PRIOR_LISTINGS)).alias("model_premium"),
    )
    with OutputTransaction(training.sparkSession) as txn:
        base_model.save(txn.draft(join_path(location, "curve"), MODEL_SUBFOLDERS))
        write_table(make_premiums, txn.draft(join_path(location, "makes")))
        write_table(model_premiums, txn.draft(join_path(location, "models")))


def estimate_prices(listings: DataFrame, location: str) -> DataFrame:
    """Add ``estimated_price`` using a saved model. No ``price`` column is required."""
    spark = listings.sparkSession
    base_model = LinearRegressionModel.load(join_path(location, "curve"))
    log_price = (
        col("prediction") + zeroifnull("make_premium") + zeroifnull("model_premium")
    )
    price = exp(_clamp(log_price, 0, math.log(VALID.price_cap)))
    return (
        base_model.transform(_with_features(listings))
        .join(spark.read.parquet(join_path(location, "makes")), "make_name", "left")
        .join(
            spark.read.parquet(join_path(location, "models")), list(MODEL_KEYS), "left"
        )
        .select(*listings.columns, price.alias("estimated_price"))
    )


@prevent_input_overwrite(output="location")
@short_lived_scratch()
def learn_prices(spark: SparkSession, source: Source, location: str) -> DataFrame:
    """Train on the earlier listings, then save the model and ``scores`` for all valid listings."""
    columns = ["listing_id", *CAR_FIELDS, "mileage", "listed_date"]
    listings = stage(
        mark_held_out(clean(read_listings(spark, source, columns), columns))
    )
    fit_price_model(get_training_rows(listings), location)
    estimated = estimate_prices(listings, location)
    scores = estimated.select(
        "listing_id", *MODEL_KEYS, "year", "price", "held_out", "estimated_price"
    )
    return write_table(scores, join_path(location, "scores"))


def price_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid listing's actual and estimated price, training on the earlier listings."""
    return learn_prices(
        spark, read_table(spark, data_dir, "listings"), new_scratch_folder(spark)
    )


def _with_features(listings: DataFrame) -> DataFrame:
    return listings.withColumn("features", array_to_vector(array(_features())))


def _features() -> list[Column]:
    age = VALID.last_year - col("year")
    miles = when(col("mileage") >= 0, col("mileage"))
    return [
        log("horsepower"),
        log("engine_displacement"),
        *[greatest(age - knot, lit(0.0)) for knot in AGE_BENDS],
        zeroifnull(log1p(miles / MILEAGE_SCALE)),
        miles.isNull().cast("double"),
    ]


def _clamp(value: Column, low: float, high: float) -> Column:
    return greatest(least(value, lit(high)), lit(low))
