"""DuckDB SQL equivalents of the CSV queries."""

from forecourt.plans.bands.sql import (
    KEYS,
    alpha_band_report_sql,
    validated_band_report_sql,
)
from forecourt.plans.engines.sql import (
    components_cte,
    priced_rows_sql,
    profiles_sql,
    group_summary_sql,
)
from forecourt.plans.prices.sql import (
    STATS_LINE,
    format_amount_sql,
    null_token_stats_sql,
    stats_sql,
)
from forecourt.plans.quality.sql import REJECT_REASON
from forecourt.plans.sql import (
    INTEGER_PATTERN,
    IS_VALID,
    cast_to_int,
    number,
    trim,
    cast_listing_columns,
    select_valid_listings,
)

QUOTED = '"([^"]|"")*"'
FIELD = f'({QUOTED}|[^",]*)'
CAR_COLUMNS = [
    "make_name",
    "model_name",
    "price",
    "year",
    "horsepower",
    "engine_displacement",
]
COLUMNS = [*CAR_COLUMNS, "city", "daysonmarket", "description"]
NAMED_FIELDS = ", ".join(
    f"nullif(fields[list_position(header, '{name}')], '') AS {name}" for name in COLUMNS
)


def split_fields_sql(line: str) -> str:
    """Build SQL that splits a CSV line into unquoted fields, or null if it is malformed."""
    return f"""CASE WHEN regexp_full_match({line}, '{FIELD}(,{FIELD})*') THEN list_transform(
        regexp_extract_all({line} || ',', '{FIELD},', 1),
        lambda f: if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)) END"""


def parse_header_sql(line: str) -> str:
    """Build SQL that parses a header line into trimmed column names."""
    names = f"list_transform({split_fields_sql(line)}, lambda name: {trim('name')})"
    return f"coalesce(CASE WHEN {line} <> '' THEN {names} END, [])"


def _components_sql(records: str) -> str:
    return f"""
        {components_cte(profiles_sql(priced_rows_sql(records, market="dataset")))}
        SELECT market AS dataset, group_model, {group_summary_sql()}
        FROM members GROUP BY market, group_model"""


def _quoted_list_sql(items: str) -> str:
    quote = "if(contains(item, chr(39)), chr(34), chr(39))"
    quoted = f"list_transform({items}, lambda item: {quote} || item || {quote})"
    return f"concat('[', array_to_string({quoted}, ', '), ']')"


FILES = f"""(
    SELECT *, {parse_header_sql("header_line")} AS header
    FROM (SELECT folder, file_id, arg_min(line, line_no) AS header_line
          FROM export_lines GROUP BY ALL))"""
LINES = f"""(
    SELECT *, {NAMED_FIELDS}
    FROM (SELECT *, line IN ('', header_line) AS is_skipped, {split_fields_sql("line")} AS fields
          FROM export_lines JOIN {FILES} USING (folder, file_id)))"""
RECORDS = f"(FROM {LINES} WHERE NOT is_skipped AND fields IS NOT NULL)"
DATASET_RECORDS = f"(FROM {RECORDS} JOIN datasets USING (folder))"

_FILE_FIELD_PATTERN = rf'({QUOTED}|[^",\n]*)'
_LINE_PATTERN = r'((?:"[^"]*"|[^"\n])*?)(?:\r?\n|$)'
UPLOADS = rf"""(
    SELECT *, {parse_header_sql("lines[1]")} AS header,
           list_filter(lines, lambda line: line NOT IN ('', lines[1])) AS records
    FROM (SELECT upload_id, content, regexp_extract_all(content, '{_LINE_PATTERN}', 1) AS lines,
                 regexp_full_match(content, '{_FILE_FIELD_PATTERN}((,|\r?\n){_FILE_FIELD_PATTERN})*') AS is_well_formed
          FROM dealer_uploads))"""
UPLOAD_RECORDS = f"""(
    SELECT *, {NAMED_FIELDS}
    FROM (SELECT upload_id, header, {split_fields_sql("line")} AS fields
          FROM (SELECT upload_id, header, unnest(records) AS line
                FROM {UPLOADS} WHERE is_well_formed)))"""

MODEL_STATS_BY_DATASET = stats_sql(
    select_valid_listings(DATASET_RECORDS), "dataset, make_name, model_name"
)

MODEL_STATS_UNCAPPED = f"""
    WITH picked AS (
        SELECT dataset, {trim("fields[43]")} AS make_name, {trim("fields[46]")} AS model_name,
               {number("fields[49]", "[$,]")} AS price, {cast_to_int("fields[66]", INTEGER_PATTERN)} AS year
        FROM {DATASET_RECORDS}
    ), kept AS (
        FROM picked
        WHERE make_name <> '' AND model_name <> '' AND price > 0 AND year BETWEEN 1900 AND 2025
    ) {stats_sql("kept", "dataset, make_name, model_name")}"""

PRICE_BANDS_BY_DATASET = validated_band_report_sql(DATASET_RECORDS, f"dataset, {KEYS}")

SIMILAR_COMPONENTS_BY_DATASET = _components_sql(DATASET_RECORDS)

_RECORDS_WITHOUT_EXTRA_FIELDS = (
    f"(FROM {DATASET_RECORDS} WHERE len(fields) <= len(header))"
)
DATASET_TEXT_REPORTS = rf"""
    SELECT dataset, 'model_stats_null_tokens' AS report,
           row_number() OVER (PARTITION BY dataset ORDER BY make_name, model_name) AS line_no,
           {STATS_LINE} AS line
    FROM ({null_token_stats_sql(_RECORDS_WITHOUT_EXTRA_FIELDS, "dataset, make_name, model_name")})
    UNION ALL
    SELECT dataset, 'price_band_alpha_words',
           row_number() OVER (PARTITION BY dataset ORDER BY {KEYS}),
           concat_ws(' | ', {KEYS}, 'num=' || listing_count, 'avg_days=' || {format_amount_sql("avg_days")},
                     'top3=' || {_quoted_list_sql("top_words")})
    FROM ({alpha_band_report_sql(_RECORDS_WITHOUT_EXTRA_FIELDS, f"dataset, {KEYS}")})
    UNION ALL
    SELECT dataset, 'similar_components',
           row_number() OVER (PARTITION BY dataset ORDER BY group_model),
           regexp_replace(concat_ws(' | ', group_model, 'members=' || {_quoted_list_sql("members")},
                                    'avg_price=' || {format_amount_sql("avg_price")},
                                    'top_power_model=' || top_power_model), '[\r\n]', ' ', 'g')
    FROM ({_components_sql(_RECORDS_WITHOUT_EXTRA_FIELDS)})"""

DATASET_STATUS = f"""
    WITH files AS (
        SELECT folder, count(*) AS files, list_sort(list_distinct(flatten(list(
                   list_filter({CAR_COLUMNS}, lambda name: NOT list_contains(header, name))
               )))) AS lacking
        FROM {FILES} GROUP BY folder
    ), records AS (
        SELECT folder, count(*) AS records, count(*) FILTER ({IS_VALID}) AS usable
        FROM {cast_listing_columns(RECORDS)} GROUP BY folder)
    SELECT dataset,
           CASE WHEN files.files IS NULL THEN 'missing' WHEN records.records IS NULL THEN 'empty'
                WHEN usable > 0 THEN 'ok' WHEN len(lacking) > 0 THEN 'missing_columns'
                ELSE 'no_valid_rows' END AS status,
           coalesce(files.files, 0) AS file_count, coalesce(records.records, 0) AS record_count,
           coalesce(usable, 0) AS valid_count, coalesce(lacking, []) AS missing_columns
    FROM datasets LEFT JOIN files USING (folder) LEFT JOIN records USING (folder)"""

DATASET_DRIFT = f"""
    WITH makes AS MATERIALIZED (
        SELECT dataset, make_name, count(*) AS listings, avg(price) AS price,
               count(*) / sum(count(*)) OVER (PARTITION BY dataset) AS part
        FROM {select_valid_listings(DATASET_RECORDS)} GROUP BY dataset, make_name
    ), wanted AS (
        SELECT DISTINCT a.dataset, b.make_name FROM makes a JOIN makes b
        ON a.dataset <> '100%' AND b.dataset IN (a.dataset, '100%'))
    SELECT wanted.*, coalesce(own.listings, 0) AS listing_count,
           coalesce(base.listings, 0) AS base_count, coalesce(own.part, 0) AS listing_share,
           coalesce(base.part, 0) AS base_share, own.price / base.price AS price_ratio
    FROM wanted LEFT JOIN makes own USING (dataset, make_name)
    LEFT JOIN makes base ON base.dataset = '100%' AND base.make_name = wanted.make_name"""

EXPORT_INGEST = f"""
    SELECT folder, file_id, count(*) AS line_count,
           count(*) FILTER (outcome = 'skipped') AS skipped_count,
           count(*) FILTER (outcome = 'malformed') AS malformed_count,
           count(*) FILTER (outcome = 'rejected') AS rejected_count,
           count(*) FILTER (outcome = 'loaded') AS loaded_count,
           coalesce(fsum(price) FILTER (outcome = 'loaded'), 0) AS price_sum
    FROM (SELECT *, CASE WHEN is_skipped THEN 'skipped'
                         WHEN len(fields) IS DISTINCT FROM len(header) THEN 'malformed'
                         WHEN {IS_VALID} THEN 'loaded' ELSE 'rejected' END AS outcome
          FROM {cast_listing_columns(LINES)})
    GROUP BY folder, file_id"""

CSV_MALFORMED_LINES = f"""
    SELECT folder, file_id, line_no,
           CASE WHEN fields IS NULL THEN 'ill_formed'
                WHEN len(fields) < len(header) THEN 'short' ELSE 'long' END AS problem,
           len(fields)::INTEGER AS field_count, problem = 'short' AS passes_at_most,
           coalesce(list_has_all(header[:len(fields)],
               ['model_name', 'horsepower', 'engine_displacement', 'price']
           ), false) AS passes_enough
    FROM {LINES} WHERE NOT is_skipped AND len(fields) IS DISTINCT FROM len(header)"""

CSV_SCHEMA_INFERENCE = f"""
    WITH names AS (
        SELECT DISTINCT folder, unnest(header) AS column_name FROM {FILES}
    ), cells AS (
        SELECT folder, unnest(header) AS column_name, unnest(fields) AS cell,
               unnest(list_transform(header, lambda name, i: list_position(header, name) = i))
                   AS own
        FROM {RECORDS} WHERE len(fields) = len(header)
    ), filled AS (
        SELECT folder, column_name, {trim("cell")} AS v, regexp_full_match(v, '{INTEGER_PATTERN}') AS whole
        FROM cells WHERE own AND cell <> '')
    SELECT folder, column_name,
           CASE WHEN count(v) = 0 THEN 'string'
                WHEN bool_and(whole AND try_cast(v AS INTEGER) IS NOT NULL) THEN 'int'
                WHEN bool_and(whole AND try_cast(v AS BIGINT) IS NOT NULL) THEN 'bigint'
                WHEN bool_and({number("v")} IS NOT NULL) THEN 'double'
                WHEN bool_and(lower(v) IN ('true', 'false')) THEN 'boolean'
                ELSE 'string' END AS inferred_type,
           count(v) AS value_count
    FROM names LEFT JOIN filled USING (folder, column_name)
    WHERE column_name <> '' GROUP BY folder, column_name"""

CSV_SCAN_BY_NAME = f"""
    SELECT upload_id, {", ".join(COLUMNS)} FROM {UPLOAD_RECORDS}
    WHERE list_has_all(header, {COLUMNS}) AND len(fields) <= len(header)"""

REPORT_SKIPPED_LINES = f"""
    WITH pieces AS (
        SELECT upload_id, header, lines[1] AS header_line, unnest(lines) AS line,
               generate_subscripts(lines, 1) AS place
        FROM {UPLOADS} WHERE is_well_formed
    ), numbered AS (
        SELECT *, {split_fields_sql("line")} AS fields,
               1 + coalesce(sum(len(string_split(line, chr(10)))) OVER before, 0)::BIGINT AS line_no
        FROM pieces WINDOW before AS (
            PARTITION BY upload_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    ), every_line AS (
        FROM {LINES} WHERE NOT is_skipped
        UNION ALL BY NAME
        SELECT *, upload_id AS file_id, {NAMED_FIELDS}
        FROM numbered WHERE line NOT IN ('', header_line)
        UNION ALL BY NAME
        SELECT upload_id AS file_id, 1 AS line_no, content AS line
        FROM {UPLOADS} WHERE NOT is_well_formed)
    SELECT folder, file_id, line_no, line AS raw_text,
           CASE WHEN fields IS NULL THEN 'ill_formed'
                WHEN len(fields) > len(header) THEN 'surplus_fields'
                ELSE {REJECT_REASON} END AS reject_reason
    FROM every_line WHERE reject_reason IS NOT NULL"""

EXPORT_OUTCOMES = f"""
    SELECT outcome, count(*) AS line_count, count(*) / sum(count(*)) OVER () AS share
    FROM (SELECT coalesce(CASE WHEN fields IS NULL THEN 'ill_formed'
                               WHEN len(fields) > len(header) THEN 'surplus_fields'
                               ELSE {REJECT_REASON} END, 'kept') AS outcome
          FROM {LINES} WHERE NOT is_skipped)
    GROUP BY outcome"""

_CASTS_BY_TYPE = {
    "int": "if(whole, try_cast(v AS INTEGER), NULL)",
    "bigint": "if(whole, try_cast(v AS BIGINT), NULL)",
    "double": number("v"),
    "boolean": "CASE lower(v) WHEN 'true' THEN true WHEN 'false' THEN false END",
    "string": "cell",
}
_VALUE_LIST_AGGREGATES = ", ".join(
    f"coalesce(list({expr} ORDER BY column_name) FILTER (inferred_type = '{dtype}'), [])"
    f" AS {dtype}_values"
    for dtype, expr in _CASTS_BY_TYPE.items()
)
_CAST_FAILED = " OR ".join(
    f"inferred_type = '{dtype}' AND {expr} IS NULL"
    for dtype, expr in _CASTS_BY_TYPE.items()
)
CSV_SCAN_INFERRED = f"""
    WITH cells AS (
        SELECT folder, file_id, line_no, copy, column_name, inferred_type,
               nullif(fields[list_position(header, column_name)], '') AS cell,
               {trim("cell")} AS v, regexp_full_match(v, '{INTEGER_PATTERN}') AS whole
        FROM (SELECT *, row_number() OVER () AS copy FROM {RECORDS})
        LEFT JOIN ({CSV_SCHEMA_INFERENCE}) USING (folder))
    SELECT dataset, file_id, line_no, {_VALUE_LIST_AGGREGATES},
           coalesce(list(column_name ORDER BY column_name)
                    FILTER (cell IS NOT NULL AND ({_CAST_FAILED})), []) AS unfit_columns
    FROM cells JOIN datasets USING (folder) GROUP BY dataset, file_id, line_no, copy"""
