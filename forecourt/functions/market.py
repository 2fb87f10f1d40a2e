"""Marketplace business rules for price bands, makes, cities and VINs."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, length, lit, when

from forecourt.functions.text import SPACE, as_text, get_option, matches

BANDS = ("low", "medium", "high")

# Inclusive bounds of the medium price band.
MEDIUM_MIN_PRICE = 20_000
MEDIUM_MAX_PRICE = 50_000

# A length such as "35.1 in", which appears in the make column when CSV fields are misaligned.
LENGTH_PATTERN = r"[0-9]+(\.[0-9]+)? in"

# Validation patterns for city names. "St. Louis" passes only the lenient rule.
CITY_RULES = {
    "strict": "[A-Za-zÀ-ÖØ-öø-ÿ' -]{1,50}",
    "lenient": f"[{SPACE}A-Za-zÀ-ÖØ-öø-ÿ0-9',.-]{{1,100}}",
}

VIN_LENGTH = 17


def price_band(
    price: Column, low: float = MEDIUM_MIN_PRICE, high: float = MEDIUM_MAX_PRICE
) -> Column:
    """Return ``low`` below the lower bound, ``high`` above the upper bound, else ``medium``."""
    return (
        when(price < low, "low")
        .when(price <= high, "medium")
        .when(price > high, "high")
    )


def is_length(make: Column | str) -> Column:
    """Check whether the make value is a length measurement; false for null."""
    return as_text(make).endswith(" in").eqNullSafe(True) & matches(
        make, LENGTH_PATTERN
    )


def is_city(city: Column | str, rule: str) -> Column:
    """Check whether the city name matches the given rule in ``CITY_RULES``; false for null."""
    return coalesce(matches(city, get_option(CITY_RULES, rule)), lit(False))


def is_vin(vin: Column | str) -> Column:
    """Check whether the text has a VIN's length, ruling out placeholders such as ``UNKNOWN``."""
    return length(vin) == VIN_LENGTH
