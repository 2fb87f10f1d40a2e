"""DuckDB SQL equivalents of the price queries."""

from forecourt.plans.sql import (
    has_value,
    cast_to_int,
    number,
    rounded_mean,
    select_valid_listings,
)


def stats_sql(
    relation: str, keys: str = "make_name, model_name", more: str = ""
) -> str:
    """Build the model statistics query over a typed relation."""
    return f"""
        SELECT {keys}, count(*) AS listing_count, min(price) AS min_price, max(price) AS max_price,
               {rounded_mean("price")} AS avg_price, list_sort(list(DISTINCT year)) AS years {more}
        FROM {relation} GROUP BY {keys}"""


def null_token_stats_sql(relation: str, keys: str = "make_name, model_name") -> str:
    """Build the model statistics query over a raw relation, treating the string NULL as missing."""
    return f"""
        WITH present AS (
            SELECT {keys}, {number("price", "[$,]")} AS price, {cast_to_int("year")} AS year
            FROM {relation}
            WHERE {has_value("make_name")} AND {has_value("model_name")}
              AND {has_value("horsepower")} AND {has_value("engine_displacement")}
        ), kept AS (
            FROM present WHERE price > 0 AND price < 1000000 AND year BETWEEN 1900 AND 2025
        ) {stats_sql("kept", keys)}"""


def format_amount_sql(expr: str) -> str:
    """Build SQL that formats a price or mean for the text reports."""
    return f"regexp_replace({expr}::VARCHAR::DECIMAL(18, 2)::VARCHAR, '0$', '')"


STATS_LINE = rf"""
    regexp_replace(make_name || ' ' || model_name, '[\r\n]', ' ', 'g')
    || ' | count=' || listing_count || ' | min=' || {format_amount_sql("min_price")}
    || ' | max=' || {format_amount_sql("max_price")} || ' | avg=' || {format_amount_sql("avg_price")}
    || ' | years=' || years::VARCHAR"""

MODEL_STATS = stats_sql(select_valid_listings())

MODEL_STATS_NULL_TOKENS = null_token_stats_sql("listings")

MODEL_STATS_TEXT_REPORT = f"SELECT {STATS_LINE} AS line FROM ({MODEL_STATS})"

MODEL_STATS_FIRST_ROWS = f"""
    SELECT (row_number() OVER (ORDER BY make_name, model_name))::INTEGER AS row_no, *
    FROM ({MODEL_STATS}) QUALIFY row_no <= 10"""

CARS_SQL_VIEW = f"""
    SELECT year, count(*) AS listing_count,
           count(*) FILTER (price < 20000) AS low_count,
           count(*) FILTER (price BETWEEN 20000 AND 50000) AS medium_count,
           count(*) FILTER (price > 50000) AS high_count,
           count(DISTINCT (make_name, model_name)) AS model_count, avg(price) AS avg_price
    FROM {select_valid_listings()} GROUP BY year"""

MARKET_ROLLUP = f"""
    SELECT (3 - bit_count(grouping(make_name, model_name, year)))::INTEGER AS depth,
           make_name, model_name, year, count(*) AS listing_count, min(price) AS min_price,
           max(price) AS max_price, avg(price) AS avg_price, median(price) AS median_price,
           count(DISTINCT nullif(city, '')) AS city_count
    FROM {select_valid_listings()} GROUP BY ROLLUP (make_name, model_name, year) HAVING count(*) > 0"""

PRICE_OUTLIERS = f"""
    WITH cars AS {select_valid_listings()}, quartiles AS (
        SELECT make_name, model_name, year,
               list(price ORDER BY price)[(count(*) + 3) // 4] AS q1,
               list(price ORDER BY price)[(3 * count(*) + 3) // 4] AS q3
        FROM cars GROUP BY ALL)
    SELECT listing_id, make_name, model_name, year, price, q1, q3,
           CASE WHEN price < q1 THEN 'low' ELSE 'high' END AS side
    FROM cars JOIN quartiles USING (make_name, model_name, year)
    WHERE price < q1 - 1.5 * (q3 - q1) OR price > q3 + 1.5 * (q3 - q1)"""

PRICE_BY_MODEL_YEAR = f"""
    WITH years AS (
        SELECT make_name, model_name, year, count(*) AS listing_count, avg(price) AS avg_price
        FROM {select_valid_listings()} GROUP BY ALL)
    SELECT *, lead(year) OVER by_year AS next_year,
           avg_price / lead(avg_price) OVER by_year AS ratio_to_next,
           avg_price / arg_max(avg_price, year) OVER (PARTITION BY make_name, model_name)
               AS ratio_to_newest
    FROM years WINDOW by_year AS (PARTITION BY make_name, model_name ORDER BY year)"""

CITY_PRICE_INDEX = f"""
    WITH cars AS (
        SELECT city, price, avg(price) OVER (PARTITION BY make_name, model_name, year) AS expected
        FROM {select_valid_listings()})
    SELECT city, count(*) AS listing_count, avg(price) AS avg_price,
           avg(expected) AS expected_price, avg(price) / avg(expected) AS price_index
    FROM cars WHERE city <> '' GROUP BY city"""

MOST_POWERFUL_LISTING = f"""
    SELECT make_name, year, model_name, horsepower, engine_displacement, price, listing_id
    FROM {select_valid_listings()}
    QUALIFY row_number() OVER (
        PARTITION BY make_name, year
        ORDER BY horsepower DESC, model_name, price, engine_displacement, listing_id NULLS LAST
    ) = 1"""

DAILY_INVENTORY = f"""
    WITH dated AS (
        SELECT make_name, price_band, {cast_to_int("daysonmarket")} AS days,
               try_cast(listed_date AS DATE) AS listed
        FROM {select_valid_listings()}
        WHERE regexp_full_match(listed_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
    ), used AS (FROM dated WHERE listed IS NOT NULL AND days >= 0
    ), offered AS (
        SELECT *, unnest(range(least(days, (SELECT max(listed) FROM used) - listed) + 1)) AS age
        FROM used)
    SELECT make_name, price_band, listed + age::INTEGER AS offer_date,
           count(*) AS on_offer_count, count(*) FILTER (age = 0) AS new_count
    FROM offered GROUP BY ALL"""
