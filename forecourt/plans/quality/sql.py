"""DuckDB reference SQL for the cleaning and audit queries."""

from forecourt.plans.bands import sql as bands
from forecourt.plans.engines import sql as engines
from forecourt.plans.prices import sql as prices
from forecourt.plans.sql import (
    INTEGER_PATTERN,
    LENIENT_CITY_PATTERN,
    MAKE_IS_LENGTH,
    STRICT_CITY_PATTERN,
    UNSIGNED_NUMBER_PATTERN,
    has_value,
    cast_to_int,
    money,
    number,
    trim,
    cast_listing_columns,
    select_valid_listings,
)

INTEGER_COLUMNS = ["daysonmarket", "dealer_zip", "owner_count", "maximum_seating"]
REQUIRED_COLUMNS = [
    "make_name",
    "model_name",
    "horsepower",
    "engine_displacement",
    "city",
    "description",
]

CLEAN_LISTINGS = f"""
    SELECT coalesce(listing_id, -1) AS listing_id, make_name, model_name, price, year, horsepower,
           engine_displacement, city,
           {", ".join(f"coalesce({cast_to_int(name)}, -1) AS {name}" for name in INTEGER_COLUMNS)},
           coalesce(description, '') AS description
    FROM {select_valid_listings()}"""

_PRICE = number("price", "[$,]")
REJECT_REASON = f"""
    CASE {" ".join(f"WHEN NOT {has_value(name)} THEN 'missing_{name}'" for name in REQUIRED_COLUMNS)}
         WHEN ({_PRICE} > 0 AND {_PRICE} < 1000000) IS NOT TRUE THEN 'bad_price'
         WHEN ({cast_to_int("year", UNSIGNED_NUMBER_PATTERN)} BETWEEN 1900 AND 2025) IS NOT TRUE THEN 'bad_year'
         WHEN NOT regexp_full_match({trim("city")}, '{STRICT_CITY_PATTERN}') THEN 'bad_city'
    END"""

REJECTED_ROWS = f"""
    SELECT listing_id, make_name, model_name, price, year, city, {REJECT_REASON} AS reject_reason
    FROM listings WHERE reject_reason IS NOT NULL"""

CLEAN_NUMBERS = f"""
    SELECT listing_id, price AS price_text, {money("price")} AS as_money,
           {number("price", "[$,]")} AS as_currency, {number("price", "[^0-9.]")} AS as_digits,
           {number("price")} AS as_plain
    FROM listings"""

COERCE_INTS = f"""
    SELECT column_name, raw_text, count(*) AS row_count,
           coalesce({cast_to_int("raw_text")}, -1) AS as_truncate,
           coalesce({cast_to_int("raw_text", INTEGER_PATTERN)}, -1) AS as_strict,
           coalesce({cast_to_int("raw_text", UNSIGNED_NUMBER_PATTERN)}, -1) AS as_unsigned
    FROM listings
    UNPIVOT INCLUDE NULLS (raw_text FOR column_name IN (year, {", ".join(INTEGER_COLUMNS)}))
    GROUP BY column_name, raw_text"""

MISSING_VALUE_PROFILE = f"""
    WITH cells AS (
        SELECT column_name, raw_text, {trim("raw_text")} AS bare FROM listings
        UNPIVOT INCLUDE NULLS (raw_text FOR column_name IN (COLUMNS(* EXCLUDE (listing_id)))))
    SELECT column_name, count(cells.column_name) AS row_count,
           count(cells.column_name) - count(raw_text) AS null_count,
           count(*) FILTER (raw_text = '') AS empty_count,
           count(*) FILTER (raw_text <> '' AND bare = '') AS blank_count,
           count(*) FILTER (upper(bare) = 'NULL') AS token_count,
           count(*) FILTER (bare <> '' AND bare <> raw_text) AS padded_count
    FROM (DESCRIBE listings) LEFT JOIN cells USING (column_name)
    WHERE column_name <> 'listing_id' GROUP BY column_name"""

CLEANING_RULE_AUDIT = f"""
    WITH verdicts AS (
        SELECT list_transform([
                   make_name <> '' AND model_name <> '', horsepower > 0 AND engine_displacement > 0,
                   price > 0 AND price < 1000000, year BETWEEN 1900 AND 2025,
                   {MAKE_IS_LENGTH} IS NOT TRUE, regexp_full_match(city, '{STRICT_CITY_PATTERN}')
               ], lambda passed: (passed IS NOT TRUE)::INTEGER) AS failed
        FROM {cast_listing_columns("listings")}
    ), rules(rule_no, rule_name) AS (
        VALUES (1, 'names'), (2, 'engine'), (3, 'price'), (4, 'year'), (5, 'make'), (6, 'city'))
    SELECT rule_no, rule_name, count(*) FILTER (failed[rule_no] = 1) AS failed_count,
           count(*) FILTER (failed[rule_no] = 1 AND list_sum(failed) = 1) AS sole_count,
           count(*) FILTER (list_sum(failed[:rule_no]) = 0) AS remaining_count
    FROM rules LEFT JOIN verdicts ON true GROUP BY rule_no, rule_name"""

CITY_RULE_AUDIT = f"""
    SELECT name AS city, count(*) AS listing_count, count(DISTINCT spelling) AS spelling_count,
           regexp_full_match(name, '{STRICT_CITY_PATTERN}') AS passes_strict,
           regexp_full_match(name, '{LENIENT_CITY_PATTERN}') AS passes_lenient
    FROM (SELECT city AS spelling, {trim("city")} AS name FROM listings WHERE city IS NOT NULL)
    GROUP BY name"""

DEDUPE_LISTINGS = f"""
    WITH counts AS (
        SELECT listing_id, count(*) AS row_count, count(DISTINCT listings) AS version_count
        FROM listings GROUP BY listing_id
    ), versions AS (
        SELECT listing_id, {cast_to_int("daysonmarket")} AS daysonmarket, {money("price")} AS price,
               make_name, model_name
        FROM listings)
    FROM counts JOIN versions USING (listing_id)
    QUALIFY row_number() OVER (
        PARTITION BY listing_id
        ORDER BY daysonmarket DESC NULLS LAST, price NULLS LAST, make_name, model_name) = 1"""

SAME_VEHICLE_GROUPS = """
    WITH RECURSIVE links AS (
        SELECT a.listing_id AS src, b.listing_id AS dst
        FROM listings a JOIN listings b USING (vin) WHERE length(vin) = 17
        UNION
        SELECT a.listing_id, b.listing_id
        FROM listings a JOIN listings b USING (photo_key) WHERE photo_key <> ''
    ), reach(listing_id, other) AS (
        SELECT listing_id, listing_id FROM listings WHERE listing_id IS NOT NULL
        UNION
        SELECT listing_id, dst FROM reach JOIN links ON src = other WHERE dst IS NOT NULL)
    SELECT listing_id, min(other) AS vehicle_id, count(*) AS group_size
    FROM reach GROUP BY listing_id"""


def _build_reconciliation_sql(
    name: str, left: str, right: str, keys: str, exact: str, doubles: str
) -> str:
    diff_conditions = {
        column: f"a.{column} IS DISTINCT FROM b.{column}" for column in exact.split()
    }
    diff_conditions |= {
        column: f"abs(a.{column} - b.{column}) > 0.015" for column in doubles.split()
    }
    if "top_words" in diff_conditions:
        diff_conditions["top_words"] = (
            "list_sort(a.top_words) <> list_sort(b.top_words)"
        )
    diff_exprs = ", ".join(
        f"if(on_left AND on_right AND {condition}, '{column}', NULL)"
        for column, condition in diff_conditions.items()
    )
    return f"""
        SELECT '{name}' AS report, row_key,
               CASE WHEN on_right IS NULL THEN 'left_only' WHEN on_left IS NULL THEN 'right_only'
                    WHEN len(differing_columns) > 0 THEN 'different' ELSE 'equal' END AS status,
               differing_columns
        FROM (SELECT [{", ".join(f"{key}::VARCHAR" for key in keys.split())}] AS row_key,
                     on_left, on_right, list_sort(list_distinct([{diff_exprs}])) AS differing_columns
              FROM (SELECT *, true AS on_left FROM ({left})) a
              FULL JOIN (SELECT *, true AS on_right FROM ({right})) b
              USING ({", ".join(keys.split())}))"""


REPORT_RECONCILIATION = " UNION ALL ".join(
    [
        _build_reconciliation_sql(
            "model_stats",
            prices.MODEL_STATS,
            prices.MODEL_STATS_NULL_TOKENS,
            keys="make_name model_name",
            exact="listing_count years",
            doubles="min_price max_price avg_price",
        ),
        _build_reconciliation_sql(
            "price_band_report",
            bands.PRICE_BAND_REPORT,
            bands.PRICE_BAND_ALPHA_WORDS,
            keys="city year price_band",
            exact="listing_count top_words",
            doubles="avg_days",
        ),
        _build_reconciliation_sql(
            "similar_neighbours_by_listing",
            engines.SIMILAR_NEIGHBOURS_BY_LISTING,
            engines.SIMILAR_NEIGHBOURS_BY_MODEL,
            keys="group_model",
            exact="members top_power_model",
            doubles="avg_price",
        ),
    ]
)
