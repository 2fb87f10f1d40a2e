"""DuckDB equivalents of the upkeep queries, each computed non-incrementally from its full input."""

from forecourt.plans.bands.sql import KEYS, PRICE_BAND_REPORT
from forecourt.plans.engines.sql import (
    SIMILAR_COMPONENTS,
    components_cte,
    priced_rows_sql,
    profiles_sql,
)
from forecourt.plans.prices.sql import MODEL_STATS, stats_sql
from forecourt.plans.sql import cast_to_int, money, select_valid_listings

DISTINCT_CHANGES = "(SELECT DISTINCT * FROM listing_changes)"
LATEST_CHANGES = """(
    FROM listing_changes QUALIFY row_number() OVER (
        PARTITION BY listing_id ORDER BY changed_at DESC, change_id DESC) = 1)"""
MERGED_LISTINGS = f"""(
    FROM listings ANTI JOIN listing_changes USING (listing_id)
    UNION ALL BY NAME FROM {LATEST_CHANGES} WHERE change_type <> 'remove')"""


def _build_band_totals_sql(relation: str) -> str:
    return f"""(
        SELECT {KEYS}, count(*) AS listings, sum(coalesce({cast_to_int("daysonmarket")}, 0)) AS days
        FROM {select_valid_listings(relation)} WHERE city <> '' GROUP BY ALL)"""


LISTINGS_UPSERT = f"""
    SELECT listing_id, make_name, model_name, price, year, city, daysonmarket, change_id
    FROM {MERGED_LISTINGS}"""

PRICE_HISTORY = f"""
    WITH asked AS (
        SELECT listing_id, changed_at, change_id,
               CASE WHEN change_type <> 'remove' AND amount > 0 THEN amount END AS price
        FROM (SELECT *, {money("price")} AS amount FROM {DISTINCT_CHANGES})
    ), steps AS (
        SELECT *, lead(changed_at) OVER feed AS next_at, row_number() OVER feed AS step,
               row_number() OVER feed - row_number() OVER (
                   PARTITION BY listing_id, price ORDER BY changed_at, change_id) AS run
        FROM asked WINDOW feed AS (PARTITION BY listing_id ORDER BY changed_at, change_id))
    SELECT listing_id,
           (row_number() OVER (PARTITION BY listing_id ORDER BY min(step)))::INTEGER AS period_no,
           price, min(changed_at) AS valid_from, last(next_at ORDER BY step) AS valid_to,
           count(*) AS change_count
    FROM steps WHERE price IS NOT NULL GROUP BY listing_id, price, run"""

MODEL_STATS_INCREMENTAL = stats_sql(
    select_valid_listings(),
    more=""", count(DISTINCT coalesce(
        CASE WHEN regexp_full_match(listed_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN date_trunc('quarter', try_cast(listed_date AS DATE))::VARCHAR END, 'undated'
    )) AS batch_count""",
)

BAND_STATS_REFRESH = f"""
    SELECT {KEYS}, coalesce(a.listings, 0) AS old_count, coalesce(b.listings, 0) AS new_count,
           a.days / a.listings AS old_avg_days, b.days / b.listings AS new_avg_days
    FROM {_build_band_totals_sql("listings")} a FULL JOIN {_build_band_totals_sql(MERGED_LISTINGS)} b USING ({KEYS})
    WHERE a.listings IS DISTINCT FROM b.listings OR a.days <> b.days"""

PUBLISH_ALL_REPORTS = f"""
    SELECT 'model_stats' AS report, count(*) AS row_count,
           coalesce(sum(listing_count), 0)::BIGINT AS covered_count
    FROM ({MODEL_STATS})
    UNION ALL SELECT 'price_band_report', count(*), coalesce(sum(listing_count), 0)::BIGINT
    FROM ({PRICE_BAND_REPORT})
    UNION ALL SELECT 'similar_components', count(*), coalesce(sum(len(members)), 0)::BIGINT
    FROM ({SIMILAR_COMPONENTS})"""

_FIRST_ADDS = """(
    FROM listing_changes WHERE change_type = 'add'
    QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY changed_at, change_id) = 1)"""
SELL_THROUGH_CURVE = f"""
    WITH spells AS (
        SELECT price_band, epoch_us(changed_at) AS began, (
            SELECT min(epoch_us(later.changed_at)) FROM listing_changes later
            WHERE later.listing_id = own.listing_id AND later.change_type = 'remove'
              AND (later.changed_at, later.change_id) > (own.changed_at, own.change_id)) AS removed
        FROM {select_valid_listings(_FIRST_ADDS)} own
    ), ends AS (
        SELECT price_band, ((coalesce(removed, feed_end) - began) // 86400000000)::INTEGER AS days,
               count(removed) AS removed_count, count(*) - count(removed) AS open_count
        FROM spells, (SELECT max(epoch_us(changed_at)) AS feed_end FROM listing_changes)
        GROUP BY ALL
    ), risks AS (
        SELECT price_band, days,
               sum(removed_count + open_count) OVER later_ends::BIGINT AS at_risk_count,
               removed_count, open_count
        FROM ends WINDOW later_ends AS (PARTITION BY price_band ORDER BY days DESC))
    SELECT *, product(1 - removed_count / at_risk_count)
                  OVER (PARTITION BY price_band ORDER BY days) AS share_on_offer
    FROM risks"""


def _build_engine_groups_sql(relation: str) -> str:
    return f"""({components_cte(profiles_sql(priced_rows_sql(relation)))}
        SELECT model_name, coalesce(group_model, model_name) AS first_name,
               count(*) OVER (PARTITION BY coalesce(group_model, model_name)) AS size
        FROM models LEFT JOIN members USING (model_name))"""


_LISTED_DATE = """CASE WHEN regexp_full_match(listed_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
               THEN try_cast(listed_date AS DATE) END"""
_EARLIER_LISTINGS = f"""(
    FROM listings WHERE ({_LISTED_DATE} = (SELECT max(market) FROM {priced_rows_sql(market=_LISTED_DATE)})) IS NOT TRUE)"""
ENGINE_GROUP_CHANGES = f"""
    SELECT model_name, now.first_name AS group_model, now.size AS group_size,
           old.first_name AS old_group_model, old.size AS old_size
    FROM {_build_engine_groups_sql("listings")} now LEFT JOIN {_build_engine_groups_sql(_EARLIER_LISTINGS)} old USING (model_name)"""
