"""DuckDB SQL for the engine similarity and shortlist queries."""

from forecourt.plans.sql import (
    INTEGER_PATTERN,
    MAKE_IS_LENGTH,
    cast_to_int,
    mean,
    number,
    rounded_mean,
    trim,
    cast_listing_columns,
    select_valid_listings,
)


def within_tolerance_sql(
    a: str, b: str, tolerance: str = "0.1::DOUBLE", features=("avg_hp", "avg_ed")
) -> str:
    """Build a predicate testing whether row b's features are within a relative tolerance of a's."""
    tolerance_checks = [
        f"abs({a}.{name} - {b}.{name}) / {a}.{name} <= {tolerance}" for name in features
    ]
    positive_checks = [f"{a}.{name} > 0" for name in features]
    return f"(CASE WHEN {' AND '.join(positive_checks)} THEN {' AND '.join(tolerance_checks)} ELSE false END)"


def priced_rows_sql(
    relation: str = "listings", remove: str | None = "[$,]", market: str = "''"
) -> str:
    """Select rows with a model name and positive engine specs and price, tagged with ``market``."""
    return f"""(
        FROM (SELECT {market} AS market, {trim("model_name")} AS model_name,
                     {number("horsepower")} AS horsepower, {number("price", remove)} AS price,
                     {number("engine_displacement")} AS engine_displacement FROM {relation})
        WHERE model_name <> '' AND horsepower > 0 AND engine_displacement > 0 AND price > 0)"""


def profiles_sql(relation: str, avg_fn=rounded_mean, market: str = "market") -> str:
    """Build a subquery that aggregates listings into one profile per market and model."""
    return f"""(
        SELECT {market} AS market, model_name, count(*) AS listing_count,
               {avg_fn("horsepower")} AS avg_hp, {avg_fn("engine_displacement")} AS avg_ed,
               {avg_fn("price")} AS avg_price, fsum(price) AS price_sum, max(horsepower) AS max_hp
        FROM {relation} GROUP BY ALL)"""


def components_cte(profiles: str, tolerance: str = "0.1::DOUBLE") -> str:
    """Build the connected-component CTEs: ``models`` (nodes), ``links`` (edges) and ``members``."""
    return f"""
        WITH RECURSIVE models AS MATERIALIZED {profiles}, links AS MATERIALIZED (
            SELECT market, a.model_name AS src, b.model_name AS dst
            FROM models a JOIN models b USING (market)
            WHERE src <> dst AND ({within_tolerance_sql("a", "b", tolerance)} OR {within_tolerance_sql("b", "a", tolerance)})
        ), reach(market, origin, model_name) AS (
            SELECT market, src, src FROM links GROUP BY market, src HAVING src < min(dst)
            UNION
            SELECT reach.market, origin, dst
            FROM reach JOIN links ON links.market = reach.market AND src = model_name
        ), members AS (
            FROM (SELECT market, model_name, min(origin) AS group_model FROM reach GROUP BY ALL)
            JOIN models USING (market, model_name))"""


def group_summary_sql(
    avg_price_expr: str = rounded_mean("avg_price"), power_column: str = "avg_hp"
) -> str:
    """Build the aggregate expressions for a group's members, mean price and most powerful model."""
    return f"""list_sort(list(DISTINCT model_name)) AS members, {avg_price_expr} AS avg_price,
               first(model_name ORDER BY {power_column} DESC, model_name) AS top_power_model"""


PROFILES = profiles_sql(priced_rows_sql())
ENGINE = ("horsepower", "engine_displacement")
SYMMETRIC_NEAR_CONDITION = f"if(a.model_name < b.model_name, {within_tolerance_sql('a', 'b')}, {within_tolerance_sql('b', 'a')})"
MEMBERS = f"""(
    SELECT DISTINCT shortlist_id, {trim("member")} AS model_name
    FROM (SELECT shortlist_id, unnest(members) AS member FROM shortlists) WHERE model_name <> '')"""

MODEL_PROFILES = f"SELECT * EXCLUDE (market) FROM {PROFILES}"

SIMILAR_GROUPS_FORWARD = f"""
    WITH kept AS (
        FROM {cast_listing_columns("listings")}
        WHERE make_name <> '' AND model_name <> '' AND NOT {MAKE_IS_LENGTH}
          AND horsepower_text <> '' AND displacement_text <> ''
          AND price > 0 AND price < 1000000 AND year BETWEEN 1900 AND 2025
    ), models AS {profiles_sql("kept", mean, "''")}
    SELECT group_model, {group_summary_sql()}
    FROM (SELECT a.model_name AS group_model, b.* FROM models a JOIN models b
          ON a.model_name <= b.model_name AND {within_tolerance_sql("a", "b")})
    GROUP BY group_model"""

SIMILAR_GROUPS_CLOSED = f"""
    WITH kept AS (FROM {select_valid_listings()} WHERE {cast_to_int("year_text", INTEGER_PATTERN)} > 0),
         models AS {profiles_sql("kept", mean, "''")}
    SELECT DISTINCT min(model_name) AS group_model, {group_summary_sql()}
    FROM (SELECT a.model_name AS centre, b.* FROM models a JOIN models b ON {SYMMETRIC_NEAR_CONDITION})
    GROUP BY centre"""

SIMILAR_NEIGHBOURS_BY_LISTING = f"""
    WITH kept AS {priced_rows_sql(remove=None)}, models AS {profiles_sql("kept", mean)}
    SELECT group_model, {group_summary_sql(rounded_mean("price"), "horsepower")}
    FROM (SELECT a.model_name AS group_model, b.model_name FROM models a JOIN models b
          ON a.model_name <> b.model_name AND {SYMMETRIC_NEAR_CONDITION})
    JOIN kept USING (model_name) GROUP BY group_model"""

SIMILAR_NEIGHBOURS_BY_MODEL = f"""
    WITH models AS {PROFILES}
    SELECT group_model, {group_summary_sql()}
    FROM (SELECT a.model_name AS group_model, b.* FROM models a JOIN models b
          ON a.model_name <> b.model_name AND {SYMMETRIC_NEAR_CONDITION})
    GROUP BY group_model"""

SIMILAR_COMPONENTS = f"""
    {components_cte(PROFILES)} SELECT group_model, {group_summary_sql()} FROM members GROUP BY group_model"""

SIMILAR_COMPONENTS_BY_CITY = f"""
    {components_cte(profiles_sql(f"{select_valid_listings()} WHERE city <> ''", mean, "city"))}
    SELECT market AS city, group_model, {group_summary_sql("avg(avg_price)")}
    FROM members GROUP BY market, group_model"""

SIMILAR_MODEL_PAIRS = f"""
    WITH models AS {PROFILES}
    SELECT a.model_name AS src, b.model_name AS dst, {within_tolerance_sql("a", "b")} AS from_src,
           {within_tolerance_sql("b", "a")} AS from_dst, {SYMMETRIC_NEAR_CONDITION} AS from_first
    FROM models a JOIN models b ON a.model_name <> b.model_name WHERE from_src OR from_dst"""

CHEAPER_ALTERNATIVES = f"""
    WITH models AS {PROFILES}
    SELECT a.model_name,
           (row_number() OVER (
               PARTITION BY a.model_name ORDER BY b.avg_price, b.model_name
           ))::INTEGER AS alternative_rank,
           b.model_name AS alternative, a.avg_price, b.avg_price AS alternative_price
    FROM models a JOIN models b ON b.avg_price < a.avg_price AND {within_tolerance_sql("a", "b")}
    QUALIFY alternative_rank <= 3"""

_PERCENTS = "unnest([2, 5, 10, 15, 20])"
SIMILARITY_TOLERANCE_SWEEP = f"""
    {components_cte(f"(SELECT * REPLACE ({_PERCENTS} AS market) FROM {PROFILES})", "market / 100")},
    sizes AS (SELECT market, group_model, count(*) AS size FROM members GROUP BY ALL)
    SELECT tolerance_percent,
           (SELECT count(*) FROM links WHERE market = tolerance_percent AND src < dst)
               AS pair_count,
           coalesce(sum(size), 0)::BIGINT AS linked_models, count(size) AS group_count,
           coalesce(max(size), 0) AS largest_group
    FROM (SELECT {_PERCENTS} AS tolerance_percent) LEFT JOIN sizes ON market = tolerance_percent
    GROUP BY tolerance_percent"""

SIMILARITY_HOPS = f"""
    {components_cte(PROFILES)},
    walk(model_name, top_power_model, hops) USING KEY (model_name) AS (
        SELECT top_power_model, top_power_model, 0
        FROM (SELECT {group_summary_sql()} FROM members GROUP BY group_model)
        UNION ALL
        SELECT DISTINCT dst, top_power_model, hops + 1 FROM walk JOIN links ON src = model_name
        WHERE dst NOT IN (SELECT model_name FROM recurring.walk))
    FROM walk"""

LISTING_COMPARABLES = f"""
    WITH cars AS MATERIALIZED (
        SELECT row_number() OVER () AS row_no, listing_id, city, year, price, {", ".join(ENGINE)}
        FROM {select_valid_listings()} WHERE city <> '')
    SELECT a.listing_id, a.city, a.year, a.price,
           count(*) FILTER (a.row_no <> b.row_no) AS comparable_count,
           avg(b.price) FILTER (a.row_no <> b.row_no) AS comparable_price
    FROM cars a JOIN cars b USING (city, year) WHERE {within_tolerance_sql("a", "b", features=ENGINE)}
    GROUP BY a.row_no, a.listing_id, a.city, a.year, a.price"""

SEARCH_MATCHES = f"""
    SELECT search_id,
           (row_number() OVER (
               PARTITION BY search_id ORDER BY min(price), listing_id
           ))::INTEGER AS match_rank,
           listing_id, min(price) AS price
    FROM engine_searches a JOIN {select_valid_listings()} b USING (city)
    WHERE city <> '' AND listing_id IS NOT NULL AND {within_tolerance_sql("a", "b", features=ENGINE)}
      AND (max_price IS NULL OR isnan(max_price) OR price <= max_price)
    GROUP BY search_id, listing_id QUALIFY match_rank <= 3"""

SHORTLIST_MEMBER_PROFILES = f"""
    SELECT shortlist_id, model_name, listing_count IS NOT NULL AS is_known,
           coalesce(listing_count, 0) AS listing_count, coalesce(avg_hp, 0) AS avg_hp,
           coalesce(avg_ed, 0) AS avg_ed, coalesce(avg_price, 0) AS avg_price
    FROM {MEMBERS} LEFT JOIN {PROFILES} USING (model_name)"""

SHORTLIST_SUMMARY = f"""
    WITH cars AS (SELECT * REPLACE ({trim("model_name")} AS model_name) FROM {select_valid_listings()})
    SELECT shortlist_id, list(model_name ORDER BY model_name) AS members,
           sum(listing_count)::BIGINT AS listing_count, avg(avg_price) AS avg_price_by_model,
           sum(price_sum) / sum(listing_count) AS avg_price_by_listing,
           first(model_name ORDER BY avg_hp DESC, model_name) AS top_by_mean,
           first(model_name ORDER BY max_hp DESC, model_name) AS top_by_peak
    FROM {MEMBERS} JOIN {profiles_sql("cars", mean, "''")} USING (model_name)
    GROUP BY shortlist_id"""

SHORTLIST_DISTINCT_SETS = f"""
    SELECT members, members[1] AS group_model, count(*) AS shortlist_count,
           min(shortlist_id) AS first_shortlist_id
    FROM (SELECT shortlist_id, list(model_name ORDER BY model_name) AS members
          FROM {MEMBERS} GROUP BY shortlist_id)
    GROUP BY members"""

SHORTLIST_PAIRS = f"""
    WITH saved AS {MEMBERS}, models AS {PROFILES}, pairs AS (
        SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS shortlist_count
        FROM saved a JOIN saved b USING (shortlist_id) WHERE model_a < model_b GROUP BY ALL)
    SELECT pairs.*, CASE WHEN a.model_name IS NOT NULL AND b.model_name IS NOT NULL
                         THEN {within_tolerance_sql("a", "b")} OR {within_tolerance_sql("b", "a")} END AS similar_engine
    FROM pairs LEFT JOIN models a ON a.model_name = model_a
               LEFT JOIN models b ON b.model_name = model_b"""
