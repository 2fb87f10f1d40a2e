"""SQL helpers for the DuckDB reference queries that tests compare Spark results against.

The queries favour clarity over performance: they compare all pairs, recurse over entire graphs
and use decimal arithmetic for means. They share no code or algorithms with the Spark jobs.
"""

WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"
UNSIGNED_NUMBER_PATTERN = r"([0-9]+\.?[0-9]*|\.[0-9]+)"
NUMBER_PATTERN = rf"[+-]?{UNSIGNED_NUMBER_PATTERN}([eE][+-]?[0-9]+)?"
INTEGER_PATTERN = "-?[0-9]+"
STRICT_CITY_PATTERN = "[A-Za-zÀ-ÖØ-öø-ÿ'' -]{1,50}"
LENIENT_CITY_PATTERN = f"[{WHITESPACE_CHARS}A-Za-zÀ-ÖØ-öø-ÿ0-9'',.-]{{1,100}}"
PRICE_BAND_EXPR = "CASE WHEN price < 20000 THEN 'low' WHEN price <= 50000 THEN 'medium' ELSE 'high' END"
MAKE_IS_LENGTH = r"regexp_full_match(make_name, '[0-9]+(\.[0-9]+)? in')"
IS_VALID = f"""coalesce(
    make_name <> '' AND model_name <> '' AND NOT {MAKE_IS_LENGTH}
    AND horsepower > 0 AND engine_displacement > 0
    AND price > 0 AND price < 1000000 AND year BETWEEN 1900 AND 2025, false)"""


def trim(expr: str) -> str:
    """Return SQL that strips leading and trailing whitespace."""
    return f"regexp_replace({expr}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def number(
    expr: str, remove_pattern: str | None = None, spelling: str = NUMBER_PATTERN
) -> str:
    """Return SQL that parses a finite double after stripping any ``remove_pattern`` matches."""
    cleaned = (
        f"regexp_replace({expr}, '{remove_pattern}', '', 'g')"
        if remove_pattern
        else expr
    )
    extracted = f"regexp_extract({cleaned}, '^[{WHITESPACE_CHARS}]*({spelling})[{WHITESPACE_CHARS}]*$', 1)"
    return f"nullif(nullif(try_cast({extracted} AS DOUBLE), 'inf'::DOUBLE), '-inf'::DOUBLE)"


def money(expr: str) -> str:
    """Return SQL that parses a double after stripping dollar signs, commas and whitespace."""
    return number(expr, f"[$,{WHITESPACE_CHARS}]")


def cast_to_int(expr: str, spelling: str = NUMBER_PATTERN) -> str:
    """Return SQL that parses a 32-bit integer, truncating toward zero."""
    return f"try_cast(trunc({number(expr, spelling=spelling)}) AS INTEGER)"


def has_value(expr: str) -> str:
    """Return a SQL predicate that checks a string is not null, empty or the literal "NULL"."""
    return f"coalesce({expr} <> '' AND upper({trim(expr)}) <> 'NULL', false)"


def mean(value: str) -> str:
    """Return a SQL aggregate for the mean of doubles, computed from their exact sum."""
    return f"({_sum_in_billionths(value)}::DOUBLE / (count({value}) * 1e9))"


def rounded_mean(value: str) -> str:
    """Return a SQL aggregate for the exact mean, rounded half away from zero to two decimals."""
    total = _sum_in_billionths(value)
    divisor = f"(count({value}) * 10000000::HUGEINT)"
    return f"(sign({total}) * ((2 * abs({total}) + {divisor}) // (2 * {divisor})))::DOUBLE / 100"


def cast_listing_columns(relation: str) -> str:
    """Return a subquery that casts the price, year and engine columns to numbers.

    The raw year and engine strings are preserved in ``*_text`` columns.
    """
    return f"""(
        SELECT * REPLACE ({money("price")} AS price, {cast_to_int("year")} AS year,
                          {number("horsepower")} AS horsepower,
                          {number("engine_displacement")} AS engine_displacement),
               year AS year_text, horsepower AS horsepower_text,
               engine_displacement AS displacement_text
        FROM {relation})"""


def select_valid_listings(relation: str = "listings") -> str:
    """Return a subquery that selects valid, typed listings and adds their price band."""
    return f"(SELECT *, {PRICE_BAND_EXPR} AS price_band FROM {cast_listing_columns(relation)} WHERE {IS_VALID})"


def _sum_in_billionths(value: str) -> str:
    return f"round(sum(({value})::VARCHAR::DECIMAL(28, 12)) * 1000000000)::HUGEINT"
