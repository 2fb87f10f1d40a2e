"""Parse and validate raw listings against a cleaning profile, without shuffling.

``clean`` and ``get_rejected_rows`` are the main entry points. To keep valid and invalid rows in one
DataFrame, call ``parse`` and then use the ``values``, ``passes`` and ``reject_reason`` expressions.
"""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, struct, when

from forecourt.functions.market import is_city, is_length, price_band
from forecourt.functions.numbers import to_day, to_id, to_integer, to_number
from forecourt.functions.reuse import evaluate_once, reusable
from forecourt.functions.text import is_present, trimmed
from forecourt.operators.cleaning_profiles import VALID, CleaningProfile
from forecourt.sources.listings import LINE_PROBLEM_COLUMN


def clean(
    raw_df: DataFrame, columns: Sequence[str], profile: CleaningProfile = VALID
) -> DataFrame:
    """Filter to rows that pass validation and return the requested columns as typed values.

    ``columns`` may include ``price_band``. Columns that need no parsing pass through unchanged.
    """
    return (
        parse(raw_df, profile).where(passes(profile)).select(values(columns, profile))
    )


def get_rejected_rows(raw_df: DataFrame, profile: CleaningProfile = VALID) -> DataFrame:
    """Return the raw rows that ``clean`` drops, with a ``reject_reason`` column."""
    return filter_invalid_rows(judge(raw_df, profile))


def judge(raw_df: DataFrame, profile: CleaningProfile) -> DataFrame:
    """``parse`` the rows and add ``reject_reason``. Line-level CSV errors take precedence."""
    reason = reject_reason(profile)
    if LINE_PROBLEM_COLUMN in raw_df.columns:
        reason = coalesce(LINE_PROBLEM_COLUMN, reason)
    return parse(raw_df, profile).withColumn("reject_reason", reason)


def filter_invalid_rows(validated_df: DataFrame) -> DataFrame:
    """Keep rows that have a ``reject_reason`` and drop their parsed values."""
    return validated_df.where(col("reject_reason").isNotNull()).drop("_parsed")


def get_source_columns(profile: CleaningProfile, columns: Sequence[str]) -> list[str]:
    """Return the raw columns that ``clean`` needs to produce ``columns``."""
    names = dict.fromkeys([*profile.checked_columns, *columns])
    return [name for name in names if name != "price_band"]


def parse(raw_df: DataFrame, *profiles: CleaningProfile) -> DataFrame:
    """Add a ``_parsed`` struct of the values to validate, evaluating each distinct parser spec once."""
    return raw_df.withColumn("_parsed", evaluate_once(_parsed(profiles)))


def values(names: Iterable[str], profile: CleaningProfile) -> list[Column]:
    """Return the named columns as parsed by the profile, aliased to their original names."""
    return [_parse_column(name, profile).alias(name) for name in names]


def build_validation_rules(profile: CleaningProfile) -> dict[str, Column]:
    """Return the predicates a row must satisfy, in order, keyed by reject reason."""
    rules = {
        f"missing_{name}": is_present(name, profile.missing)
        for name in profile.required
    }
    if profile.positive_engine:
        horsepower = _parse_column("horsepower", profile)
        rules["bad_engine"] = (horsepower > 0) & (
            _parse_column("engine_displacement", profile) > 0
        )
    price = _parse_column("price", profile)
    rules["bad_price"] = price > profile.price_floor
    if profile.price_cap is not None:
        rules["bad_price"] &= price < profile.price_cap
    if profile.year_style:
        rules["bad_year"] = _parse_column("year", profile).between(
            profile.first_year, profile.last_year
        )
    if profile.drop_length_makes:
        rules["bad_make"] = ~is_length(_parse_column("make_name", profile))
    if profile.city_rule:
        rules["bad_city"] = is_city(_parse_column("city", profile), profile.city_rule)
    return rules


@reusable
def passes(profile: CleaningProfile) -> Column:
    """Return a predicate that is true if a row passes every rule, and false or null otherwise."""
    return reduce(operator.and_, build_validation_rules(profile).values())


@reusable
def reject_reason(profile: CleaningProfile) -> Column:
    """Return the name of the first rule a row fails, or null if it passes all rules."""
    failures = [
        when(rule, None).otherwise(reason)
        for reason, rule in build_validation_rules(profile).items()
    ]
    return coalesce(*failures)


@reusable
def _parsed(profiles: tuple[CleaningProfile, ...]) -> Column:
    specs = [
        _get_parser_spec(name, profile)
        for profile in profiles
        for name in profile.checked_columns
    ]
    specs_by_field = {_parsed_field_name(spec): spec for spec in specs if spec}
    return struct(
        *[
            parser(*args).alias(field)
            for field, (parser, *args) in specs_by_field.items()
        ]
    )


@reusable
def _parse_column(name: str, profile: CleaningProfile) -> Column:
    if name == "price_band":
        return price_band(_parse_column("price", profile))
    spec = _get_parser_spec(name, profile)
    if spec and name in profile.checked_columns:
        return col(f"_parsed.{_parsed_field_name(spec)}")
    parser, *args = spec or (col, name)
    return parser(*args)


def _get_parser_spec(name: str, profile: CleaningProfile) -> tuple | None:
    """Return ``(parser, *args)`` for a raw column, or ``None`` if it needs no parsing."""
    if name in profile.trimmed:
        return trimmed, name
    return {
        "listing_id": (to_id, name),
        "price": (to_number, name, profile.price_style),
        "horsepower": (to_number, name, profile.horsepower_style),
        "engine_displacement": (to_number, name, profile.displacement_style),
        "mileage": (to_number, name),
        "year": (to_integer, name, profile.year_style or "truncate"),
        "daysonmarket": (to_integer, name, profile.days_style, profile.unknown_days),
        "dealer_zip": (to_integer, name),
        "owner_count": (to_integer, name),
        "maximum_seating": (to_integer, name),
        "listed_date": (to_day, name),
    }.get(name)


def _parsed_field_name(spec: tuple) -> str:
    return "_".join(map(str, spec[1:]))
