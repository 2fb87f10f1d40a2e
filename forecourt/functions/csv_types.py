"""Type casting for CSV values and collision-free column names for arbitrary headers."""

from collections.abc import Iterable
from itertools import chain, count

from pyspark.sql import Column
from pyspark.sql.functions import when

from forecourt.functions.numbers import INTEGER, to_number
from forecourt.functions.text import SPACE, get_option, matches, trimmed

TYPES = ("int", "bigint", "double", "boolean", "string")

# Patterns a trimmed value must match, for types where Spark's cast is too permissive.
TYPE_PATTERNS = {"int": INTEGER, "bigint": INTEGER, "boolean": "(?i:true|false)"}


def try_cast_text(text: Column, data_type: str) -> Column:
    """Cast text to one of ``TYPES``, returning null on failure. Strings pass through unchanged."""
    if data_type == "string":
        return text
    if data_type == "double":
        return to_number(text)
    pattern = get_option(TYPE_PATTERNS, data_type)
    trimmed_text = when(matches(text, f"{SPACE}*+{pattern}{SPACE}*+"), trimmed(text))
    return (
        when(matches(text, pattern), text).otherwise(trimmed_text).try_cast(data_type)
    )


def deduplicate_column_names(
    names: Iterable[str], reserved: Iterable[str] = ()
) -> dict[str, str]:
    """Map each distinct header name to a unique column name.

    Spark column names are case-insensitive, so a name that is reserved or differs from an earlier
    one only in case gets a numeric suffix: ``price`` after ``Price`` becomes ``price_2``.
    """
    names = list(dict.fromkeys(names))
    used = {name.casefold() for name in reserved}
    requested = {name.casefold() for name in names}
    mapping = {}
    for name in names:
        suffixed = (f"{name}_{suffix}" for suffix in count(2))
        fallbacks = (
            candidate for candidate in suffixed if candidate.casefold() not in requested
        )
        mapping[name] = next(
            candidate
            for candidate in chain([name], fallbacks)
            if candidate.casefold() not in used
        )
        used.add(mapping[name].casefold())
    return mapping


def quoted_name(name: str) -> str:
    """Quote and escape a column name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"
