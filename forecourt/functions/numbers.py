"""Parse numbers and dates from raw text. Invalid text returns null and never raises."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    nanvl,
    regexp_extract_all,
    regexp_replace,
    when,
)

from forecourt.functions.reuse import reusable
from forecourt.functions.text import SPACE, as_text, get_option, matches

INTEGER = r"-?[0-9]++"
UNSIGNED = r"[0-9]++\.?[0-9]*+|\.[0-9]++"
NUMBER = rf"[+-]?(?:{UNSIGNED})(?:[eE][+-]?[0-9]++)?"

# Characters that each style strips before parsing a number.
NUMBER_STYLES = {
    "money": f"[$,{SPACE}]",
    "currency": "[$,]",
    "digits": "[^0-9.]",
    "plain": None,
}

# Formats that each style accepts as an integer.
INTEGER_STYLES = {"truncate": NUMBER, "strict": INTEGER, "unsigned": UNSIGNED}


@reusable
def to_number(text: Column | str, style: str = "plain") -> Column:
    """Parse text as a finite double.

    ``money`` accepts ``$23 995``, ``currency`` accepts ``$23,995``, and ``digits`` strips
    everything except digits and decimal points, so ``-5000`` parses as 5000.
    """
    number = _parse_numeric_text(
        as_text(text), NUMBER, UNSIGNED, noise=get_option(NUMBER_STYLES, style)
    )
    # Modulo infinity leaves finite values unchanged and turns overflows into NaN.
    return nanvl(number % math.inf, lit(None))


@reusable
def to_integer(
    text: Column | str, style: str = "truncate", default: int | None = None
) -> Column:
    """Parse text as a 32-bit integer, truncating toward zero; return ``default`` on failure."""
    pattern = get_option(INTEGER_STYLES, style)
    value = _parse_numeric_text(as_text(text), pattern, pattern).try_cast("int")
    return value if default is None else coalesce(value, lit(default))


def to_id(name: str) -> Column:
    """Cast a column to a 64-bit id. Ids that are already numeric keep their value."""
    return col(name).try_cast("bigint")


def to_day(text: Column | str) -> Column:
    """Parse text as a date, accepting only valid dates in strict ``yyyy-mm-dd`` format."""
    is_iso = matches(text, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}")
    return when(is_iso, as_text(text).try_cast("date"))


def _parse_numeric_text(
    text: Column, pattern: str, fast_path_pattern: str, noise: str | None = None
) -> Column:
    """Cast text matching ``pattern``; a plain cast would also accept ``12d``, ``inf`` and ``NaN``.

    Most values match ``fast_path_pattern``, so they skip cleanup and cost a single regex match.
    """
    cleaned = regexp_replace(text, noise, "") if noise else text
    extracted = regexp_extract_all(cleaned, lit(rf"^{SPACE}*+({pattern}){SPACE}*+\z"))
    return (
        when(matches(text, fast_path_pattern), text)
        .otherwise(get(extracted, 0))
        .cast("double")
    )
