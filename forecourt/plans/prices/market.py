"""Exact market statistics over valid listings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count_if,
    date_from_unix_date,
    desc,
    explode,
    first,
    inline,
    lag,
    lead,
    lit,
    sequence,
    struct,
    unix_date,
    when,
)

from forecourt.functions.means import mean
from forecourt.operators.cleaning import clean
from forecourt.operators.joins import skew_safe_join
from forecourt.operators.quantiles import median, quantile, rank_values
from forecourt.operators.ranking import top_row
from forecourt.sources.listings import Source, read_listings
from forecourt.sources.tables import (
    CAR_FIELDS,
    ENGINE_FIELDS,
    MODEL_KEYS,
    MODEL_YEAR_KEYS,
    read_table,
)
from forecourt.sources.workspace import checkpoint

# Outliers lie more than this many interquartile ranges below Q1 or above Q3.
OUTLIER_IQR_MULTIPLIER = 1.5

MARKET_BY_YEAR = """
    SELECT year,
           count(*) AS listing_count,
           count_if(price_band = 'low') AS low_count,
           count_if(price_band = 'medium') AS medium_count,
           count_if(price_band = 'high') AS high_count,
           count(DISTINCT make_name, model_name) AS model_count,
           avg(price) AS avg_price
    FROM cars
    GROUP BY year
"""


def query_cars(spark: SparkSession, source: Source, sql: str) -> DataFrame:
    """Register valid, typed listings with their price band as temp view ``cars``; run ``sql``."""
    raw = read_listings(spark, source, CAR_FIELDS).drop("price_band")
    clean(raw, [*raw.columns, "price_band"]).createOrReplaceTempView("cars")
    return spark.sql(sql)


def cars_sql_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price band counts, distinct models and mean price per model year with Spark SQL."""
    return query_cars(spark, read_table(spark, data_dir, "listings"), MARKET_BY_YEAR)


def benchmark_prices(raw: DataFrame) -> DataFrame:
    """Compute the mean price of valid listings per make, model and year."""
    listings = clean(raw, [*MODEL_YEAR_KEYS, "price"])
    return listings.groupBy(*MODEL_YEAR_KEYS).agg(
        mean("price").alias("benchmark_price")
    )


def market_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up prices with exact medians by model year (``depth`` 3), model, make and market (0)."""
    listings = clean(
        read_table(spark, data_dir, "listings"), [*MODEL_YEAR_KEYS, "price", "city"]
    )
    price_keys = [*MODEL_YEAR_KEYS, "price"]
    city_keys = [*MODEL_YEAR_KEYS, "city"]
    counts = checkpoint(
        listings.groupingSets([price_keys, city_keys], *listings.columns).count()
    )
    group_keys = ["depth", *MODEL_YEAR_KEYS]

    def roll_up_counts(df: DataFrame, value_col: str) -> DataFrame:
        grouping_sets = [
            [*MODEL_YEAR_KEYS[:depth], value_col]
            for depth in range(len(MODEL_YEAR_KEYS) + 1)
        ]
        rollup = df.groupingSets(grouping_sets, *MODEL_YEAR_KEYS, value_col).agg(
            F.sum("count").alias("count")
        )
        depth = sum(col(name).isNotNull().cast("int") for name in MODEL_YEAR_KEYS)
        return rollup.withColumn("depth", depth)

    price_counts = roll_up_counts(counts.where(col("price").isNotNull()), "price")
    stats = (
        rank_values(price_counts, group_keys, "price")
        .groupBy(struct(*group_keys).alias("group"))
        .agg(
            F.sum("count").alias("listing_count"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            (F.sum(col("price") * col("count")) / F.sum("count")).alias("avg_price"),
            median("price").alias("median_price"),
        )
    )
    city_counts = (
        roll_up_counts(counts.where(col("city") != ""), "city")
        .groupBy(struct(*group_keys).alias("group"))
        .agg(F.count("*").alias("city_count"))
    )
    joined = stats.join(city_counts, "group", "left").fillna({"city_count": 0})
    return joined.select("group.*", *joined.drop("group").columns)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price outliers per make, model and year using the IQR rule with exact quartiles."""
    columns = ["listing_id", *MODEL_YEAR_KEYS, "price"]
    listings = clean(read_table(spark, data_dir, "listings"), columns)
    quartiles = (
        rank_values(
            listings.groupBy(*MODEL_YEAR_KEYS, "price").count(),
            MODEL_YEAR_KEYS,
            "price",
        )
        .groupBy(*MODEL_YEAR_KEYS)
        .agg(quantile("price", 0.25).alias("q1"), quantile("price", 0.75).alias("q3"))
    )
    price = col("price")
    q1 = col("q1")
    q3 = col("q3")
    iqr_margin = OUTLIER_IQR_MULTIPLIER * (q3 - q1)
    side = when(price < q1 - iqr_margin, "low").when(price > q3 + iqr_margin, "high")
    joined = skew_safe_join(listings, quartiles, MODEL_YEAR_KEYS)
    return joined.where(side.isNotNull()).select(*columns, q1, q3, side.alias("side"))


def price_by_model_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute depreciation: each year's mean price relative to the model's next and newest year."""
    listings = clean(
        read_table(spark, data_dir, "listings"), [*MODEL_YEAR_KEYS, "price"]
    )
    yearly_stats = listings.groupBy(*MODEL_YEAR_KEYS).agg(
        F.count("*").alias("listing_count"), avg("price").alias("avg_price")
    )
    # Each window partition holds one row per valid year, regardless of the model's listing count.
    year_desc_window = Window.partitionBy(*MODEL_KEYS).orderBy(desc("year"))
    price = col("avg_price")
    return yearly_stats.select(
        "*",
        lag("year").over(year_desc_window).alias("next_year"),
        (price / lag(price).over(year_desc_window)).alias("ratio_to_next"),
        (price / first(price).over(year_desc_window)).alias("ratio_to_newest"),
    )


def city_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of each city's mean price to the market-wide mean for the same cars."""
    listings = clean(
        read_table(spark, data_dir, "listings"), ["city", *MODEL_YEAR_KEYS, "price"]
    )
    city_totals = checkpoint(
        listings.groupBy("city", *MODEL_YEAR_KEYS).agg(
            F.count("*").alias("count"), F.sum("price").alias("price_sum")
        )
    )
    count = F.sum("count")
    avg_price = F.sum("price_sum") / count
    expected_price = F.sum(col("market_price") * col("count")) / count
    market_prices = city_totals.groupBy(*MODEL_YEAR_KEYS).agg(
        avg_price.alias("market_price")
    )
    return (
        skew_safe_join(
            city_totals.where(col("city") != ""), market_prices, MODEL_YEAR_KEYS
        )
        .groupBy("city")
        .agg(
            count.alias("listing_count"),
            avg_price.alias("avg_price"),
            expected_price.alias("expected_price"),
            (avg_price / expected_price).alias("price_index"),
        )
    )


def most_powerful_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing with the highest horsepower for each make and model year."""
    columns = ["make_name", "year", "model_name", *ENGINE_FIELDS, "price", "listing_id"]
    listings = clean(read_table(spark, data_dir, "listings"), columns)
    tiebreakers = [
        "model_name",
        "price",
        "engine_displacement",
        asc_nulls_last("listing_id"),
    ]
    return top_row(listings, ["make_name", "year"], [desc("horsepower"), *tiebreakers])


def daily_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active and new listings per make, price band and day, up to the last listing date.

    Each listing produces two events, an arrival and a departure, regardless of its days on market.
    Their running sum gives the inventory level, which is forward-filled over days with no events.
    """
    keys = ["make_name", "price_band"]
    raw = read_table(spark, data_dir, "listings")
    listings = clean(raw, [*keys, "listed_date", "daysonmarket"])
    listed_day = unix_date("listed_date").cast("long")
    days_on_market = col("daysonmarket")
    arrival = struct(listed_day.alias("day"), lit(1).alias("change"))
    departure = struct(
        (listed_day + days_on_market + 1).alias("day"), lit(-1).alias("change")
    )
    events = when(
        listed_day.isNotNull() & (days_on_market >= 0), array(arrival, departure)
    )
    changes = checkpoint(
        listings.select(*keys, inline(events))
        .groupBy(*keys, "day")
        .agg(
            F.sum("change").alias("change"),
            count_if(col("change") > 0).alias("arrivals"),
        )
    )
    max_listed_day = changes.where(col("arrivals") > 0).agg(F.max("day")).first()[0]
    day = col("day")
    last_day = lit(max_listed_day).cast("long")

    # Each window partition holds at most one row per calendar day.
    day_window = Window.partitionBy(*keys).orderBy(day)
    inventory_levels = changes.where(day <= last_day).withColumns(
        {
            "on_offer_count": F.sum("change").over(day_window),
            "until": coalesce(lead(day).over(day_window) - 1, last_day),
        }
    )
    return (
        inventory_levels.where(col("on_offer_count") > 0)
        .withColumn("offer_day", explode(sequence(day, "until")))
        .select(
            *keys,
            date_from_unix_date(col("offer_day").cast("int")).alias("offer_date"),
            "on_offer_count",
            when(col("offer_day") == day, col("arrivals"))
            .otherwise(0)
            .alias("new_count"),
        )
    )
