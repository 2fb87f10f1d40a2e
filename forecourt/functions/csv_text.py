"""Strict parsing of CSV text stored in a column.

Spark's CSV reader silently repairs broken quoting, hides a line's field count and applies one
header to all files. Audits and quarantines need the opposite, so these expressions parse the text
strictly: a field either contains no quotes, or is fully quoted with inner quotes doubled. The
patterns never backtrack, so they run in time linear in the length of the text.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    concat,
    get,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    struct,
    transform,
    when,
)

from forecourt.functions.reuse import reusable
from forecourt.functions.text import matches, trimmed

QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
FIELD = rf'(?:{QUOTED_FIELD}|[^",]*+)'
FIELD_IN_FILE = rf'(?:{QUOTED_FIELD}|[^",\n]*+)'
RECORD_FRAGMENT = r'(?:"[^"]*+"|[^"\r\n]++|\r(?!\n))'


def is_well_formed(line: Column) -> Column:
    """Check whether every field in a record is quoted correctly."""
    return matches(line, f"{FIELD}(?:,{FIELD})*+")


def is_complete_record(line: Column) -> Column:
    """Like ``is_well_formed``, but allow a trailing carriage return."""
    return matches(line, rf"{FIELD}(?:,{FIELD})*+\r?")


def has_unclosed_quote(line: Column) -> Column:
    """Check whether an otherwise well-formed line ends inside a quoted field."""
    return matches(line, rf'(?:{FIELD},)*+"(?:[^"]++|"")*+')


def is_well_formed_file(content: Column) -> Column:
    """Check whether every field in a file is quoted correctly."""
    return matches(content, rf"{FIELD_IN_FILE}(?:(?:,|\r?\n){FIELD_IN_FILE})*+")


def first_line(content: Column) -> Column:
    """Extract a file's header line, which may be empty."""
    return regexp_extract(content, f"^{RECORD_FRAGMENT}*+", 0)


def split_lines(content: Column) -> Column:
    """Split a well-formed file into non-empty records, preserving line breaks inside quotes."""
    return regexp_extract_all(content, lit(f"{RECORD_FRAGMENT}++"), 0)


def split_with_line_ends(content: Column) -> Column:
    """Split an entire file into records, keeping the line terminators.

    A line break inside quotes does not end a well-formed record. A malformed record ends at its
    first line break, so an unmatched quote corrupts one line rather than the rest of the file.
    """
    record_pattern = rf"{FIELD_IN_FILE}(?:,{FIELD_IN_FILE})*+"
    return regexp_extract_all(
        content, lit(rf"(?:{record_pattern}|[^\n]*+)(?:\r?\n|\z)"), 0
    )


def split_fields(line: Column) -> Column:
    """Split a line into fields, keeping their quotes; return null if the line is malformed."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(rf"\G({FIELD}),"))
    return when(is_well_formed(line), fields)


def unquoted(field: Column) -> Column:
    """Unquote and unescape a field; return null if it is empty."""
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )


def header_names(line: Column) -> Column:
    """Return a header's trimmed column names, or an empty array if it is empty or malformed."""
    names = transform(
        split_fields(line), lambda field: coalesce(trimmed(unquoted(field)), lit(""))
    )
    return coalesce(when(line != "", names), array())


@reusable
def positions_in(header: str, names: tuple[str, ...]) -> Column:
    """Build a struct of each name's first zero-based index in the header (null if absent)."""
    positions = {name: array_position(header, name).cast("int") for name in names}
    return struct(
        *[when(pos > 0, pos - 1).alias(name) for name, pos in positions.items()]
    )


@reusable
def field_text(fields: str, positions: str, name: str) -> Column:
    """Return the named field's unquoted value, using its index in the ``positions`` struct."""
    return unquoted(get(fields, f"{positions}.{name}")).alias(name)
