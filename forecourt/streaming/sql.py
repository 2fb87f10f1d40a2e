"""DuckDB reference queries that compute each stream's expected final result from its full input."""

from forecourt.plans.bands.sql import ALPHA_WORDS, band_report_sql
from forecourt.plans.engines.sql import PROFILES, components_cte
from forecourt.plans.exports.sql import CAR_COLUMNS, UPLOAD_RECORDS, UPLOADS
from forecourt.plans.prices.sql import MODEL_STATS
from forecourt.plans.sql import (
    IS_VALID,
    cast_to_int,
    mean,
    money,
    cast_listing_columns,
    select_valid_listings,
)
from forecourt.plans.upkeep.sql import DISTINCT_CHANGES, LATEST_CHANGES

STREAM_MODEL_STATS = MODEL_STATS

STREAM_PRICE_BAND_WORDS = band_report_sql(
    f"""SELECT *, coalesce({cast_to_int("daysonmarket")}, 0) AS days FROM {select_valid_listings(DISTINCT_CHANGES)}
        WHERE change_type = 'add' AND city <> ''""",
    ALPHA_WORDS,
    join="LEFT",
    avg_days="avg(days)",
)

STREAM_SIMILAR_COMPONENTS = f"""
    {components_cte(PROFILES)}
    SELECT *, count(*) OVER (PARTITION BY group_model) AS group_size
    FROM (SELECT model_name, models.listing_count, coalesce(group_model, model_name) AS group_model
          FROM models LEFT JOIN members USING (model_name))"""

STREAM_CURRENT_LISTINGS = f"""
    SELECT listing_id, change_id, changed_at, make_name, model_name, city, {money("price")} AS price
    FROM {LATEST_CHANGES} WHERE change_type <> 'remove'"""

STREAM_DAILY_ACTIVITY = f"""
    SELECT make_timestamp(epoch_us(changed_at))::DATE AS change_date, change_type,
           count(*) FILTER (delay <= 86400e6) AS on_time_count,
           count(*) FILTER (delay > 86400e6) AS late_count
    FROM (SELECT *, epoch_us(received_at) - epoch_us(changed_at) AS delay FROM {DISTINCT_CHANGES})
    GROUP BY ALL"""

STREAM_PRICE_DROPS = f"""
    SELECT change_id, listing_id, changed_at,
           lag(price) OVER (PARTITION BY listing_id ORDER BY changed_at, change_id) AS old_price,
           price AS new_price
    FROM {cast_listing_columns(DISTINCT_CHANGES)} WHERE change_type <> 'remove' AND price > 0 AND price < 1000000
    QUALIFY new_price < old_price"""

STREAM_DEAL_ALERTS = f"""
    WITH benchmarks AS (
        SELECT make_name, model_name, year, {mean("price")} AS benchmark_price
        FROM {select_valid_listings()} GROUP BY ALL)
    SELECT change_id, listing_id, make_name, model_name, year, price, benchmark_price
    FROM {select_valid_listings(DISTINCT_CHANGES)} JOIN benchmarks USING (make_name, model_name, year)
    WHERE change_type <> 'remove' AND price / benchmark_price < 0.9::DOUBLE"""

STREAM_TIME_TO_REMOVAL = f"""
    SELECT a.change_id AS add_change_id, r.change_id AS remove_change_id, listing_id,
           a.changed_at AS added_at, r.changed_at AS removed_at,
           (epoch_us(r.changed_at) - epoch_us(a.changed_at)) / 3600e6 AS hours_on_market
    FROM {DISTINCT_CHANGES} a JOIN {DISTINCT_CHANGES} r USING (listing_id)
    WHERE a.change_type = 'add' AND r.change_type = 'remove' AND hours_on_market BETWEEN 0 AND 336
    QUALIFY row_number() OVER (PARTITION BY a.change_id ORDER BY r.changed_at, r.change_id) = 1"""

STREAM_UPLOAD_INGEST = f"""
    WITH files AS (
        SELECT upload_id,
               CASE WHEN NOT is_well_formed THEN 'ill_formed' WHEN len(records) = 0 THEN 'empty'
                    WHEN NOT list_has_all(header, {CAR_COLUMNS}) THEN 'missing_columns'
                    ELSE 'loaded' END AS status
        FROM {UPLOADS}
    ), screened AS (
        SELECT upload_id, 'loaded' AS status, {IS_VALID} AND len(fields) <= len(header) AS is_good
        FROM {cast_listing_columns(UPLOAD_RECORDS)})
    SELECT upload_id, status, count(*) FILTER (is_good) AS loaded_count,
           count(*) FILTER (NOT is_good) AS rejected_count
    FROM files LEFT JOIN screened USING (upload_id, status) GROUP BY upload_id, status"""
