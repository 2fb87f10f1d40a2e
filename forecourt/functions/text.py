"""Whitespace and missing-value handling for raw text."""

from collections.abc import Mapping
from typing import TypeVar

from pyspark.sql import Column
from pyspark.sql.functions import col, regexp_replace

T = TypeVar("T")

# Unicode whitespace, including tabs, line breaks and no-break spaces. Spark's trim strips only " ".
SPACE = r"\p{IsWhite_Space}"

# Pattern for the text treated as missing in each mode. Null is missing in every mode.
MISSING_TEXT = {
    "null": None,
    "empty": "",
    "blank": f"{SPACE}*+",
    "bare_token": "|(?i:null)",
    "token": f"|{SPACE}*+(?i:null){SPACE}*+",
}


def get_option(options: Mapping[str, T], name: str) -> T:
    """Return the named option, or raise a ``ValueError`` listing the valid names."""
    if name not in options:
        raise ValueError(f"{name!r} is not one of: {', '.join(options)}")
    return options[name]


def as_text(column: Column | str) -> Column:
    """Cast a column to string so that typed input can be cleaned like raw input."""
    return (col(column) if isinstance(column, str) else column).cast("string")


def matches(text: Column | str, pattern: str) -> Column:
    """Check whether the entire text matches the pattern; null for null input."""
    return as_text(text).rlike(rf"^(?:{pattern})\z")


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing whitespace."""
    return regexp_replace(as_text(text), rf"^{SPACE}++|(?<!{SPACE}){SPACE}++\z", "")


def is_present(text: Column | str, missing_mode: str = "empty") -> Column:
    """Check whether the text has a value under the given ``MISSING_TEXT`` mode; never null."""
    pattern = get_option(MISSING_TEXT, missing_mode)
    text = as_text(text)
    if pattern is None:
        return text.isNotNull()
    # A plain comparison can be pushed down to the Parquet scan; a regex match cannot.
    return text.isNotNull() & (~matches(text, pattern) if pattern else text != "")
