"""Reassemble multiline CSV records (quoted fields containing line breaks) in files of any size.

Whether a line starts inside quotes depends on all preceding lines, but only through one bit of
state. Most lines leave that state unchanged. The rest, the *transitions*, set, clear or toggle it:

* A line that *opens* a quoted field without closing it sets the state.
* A line that *ends* a record when parsed from inside quotes clears it, as does one that cannot be
  parsed from inside quotes at all.
* A line that can do both, such as a lone quote, toggles it.

The state before a transition is therefore the last assigned value plus the parity of the toggles
since. Window functions compute this within blocks of lines, and one summary row per block
propagates it across blocks. The windows never process the line text.

Counting all quotes would be simpler, but one stray quote would invert the state for the rest of
the file. Here it affects only its own line: lines are merged only if they form a well-formed record.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    lag,
    last,
    lit,
    max_by,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from forecourt.functions.csv_text import has_unclosed_quote, is_complete_record
from forecourt.sources.text_files import FILE_KEYS
from forecourt.sources.workspace import stage

BLOCK_LINES = 1 << 14


class JoinedLines(NamedTuple):
    """All ``records``, and each file's first (``firsts``), computed without shuffling the rest."""

    records: DataFrame
    firsts: DataFrame


def join_quoted_lines(
    lines: DataFrame, lines_per_block: int = BLOCK_LINES
) -> JoinedLines:
    """Merge each multiline record into a single ``line``, keeping its first ``line_no``.

    ``lines`` must contain every numbered line of its files and should be materialized. No task
    needs more than one record of a file. Other lines are shuffled only if there are too many
    multiline records to broadcast.
    """
    line_mapping = explode(sequence("first", "line_no")).alias("line_no")
    line_mapping = stage(
        _find_record_ends(lines, lines_per_block).select(
            *FILE_KEYS, "first", line_mapping
        )
    )
    first_records = _merge_record_lines(
        lines, stage(line_mapping.where(col("first") == 1))
    ).where(col("line_no") == 1)
    return JoinedLines(_merge_record_lines(lines, line_mapping), first_records)


def _merge_record_lines(lines: DataFrame, line_mapping: DataFrame) -> DataFrame:
    """Merge the lines in ``line_mapping``, which maps ``line_no`` to its record's ``first``."""
    join_keys = [*FILE_KEYS, "line_no"]
    # Both uses of the join reuse one shuffle as long as their input plans match. Spark would add
    # this filter to only one of them, and would push an anti join further down than the other.
    lines = lines.select(*join_keys, "line").where(
        " AND ".join(f"{name} IS NOT NULL" for name in join_keys)
    )
    mapped_df = lines.join(line_mapping, join_keys, "left")
    is_single_line = col("first").isNull()
    sorted_lines = sort_array(collect_list(struct("line_no", "line")))["line"]
    merged_df = (
        mapped_df.where(~is_single_line)
        .groupBy(*FILE_KEYS, "first")
        .agg(array_join(sorted_lines, "\n"))
    )
    return mapped_df.where(is_single_line).drop("first").union(merged_df)


def _find_record_ends(lines: DataFrame, lines_per_block: int) -> DataFrame:
    """Return the start (``first``) and end (``line_no``) line numbers of each multiline record."""
    block_keys = [*FILE_KEYS, "block"]
    line = col("line")
    opens_quote = col("opens")
    ends_record = col("ends")
    quote_prefixed_line = concat(lit('"'), line)
    transitions = (
        lines.where(line.contains('"') & ~has_unclosed_quote(quote_prefixed_line))
        .select(
            *FILE_KEYS,
            expr(f"line_no div {lines_per_block}").alias("block"),
            "line_no",
            has_unclosed_quote(line).alias("opens"),
            is_complete_record(quote_prefixed_line).alias("ends"),
        )
        .withColumn("flips", (opens_quote & ends_record).cast("int"))
        .withColumn("sets", when(~(opens_quote & ends_record), opens_quote.cast("int")))
    )
    transitions = stage(
        _with_cumulative_quote_state(
            transitions, Window.partitionBy(block_keys).orderBy("line_no")
        )
    )

    block_summaries = transitions.groupBy(block_keys).agg(
        F.sum("flips").alias("flips"),
        max_by("base", when(col("base").isNotNull(), col("line_no"))).alias("sets"),
        F.max("line_no").alias("line_no"),
    )
    block_start_states = _with_cumulative_quote_state(
        block_summaries, Window.partitionBy(FILE_KEYS).orderBy("block")
    ).select(
        *block_keys,
        (zeroifnull("last_base") + col("flipped")).alias("entry"),
        col("previous").alias("before_block"),
    )
    starts_in_quotes = (coalesce("last_base", "entry") + col("flipped")) % 2 == 1
    closing_lines = (
        transitions.where(ends_record)
        .join(block_start_states, block_keys)
        .where(starts_in_quotes)
    )
    return closing_lines.select(
        *FILE_KEYS, coalesce("previous", "before_block").alias("first"), "line_no"
    )


def _with_cumulative_quote_state(
    transitions: DataFrame, window: WindowSpec
) -> DataFrame:
    """Add the quote state accumulated over preceding rows, which may each set and then toggle it.

    The state before a row is the parity of ``last_base + flipped``. If no preceding row set it,
    ``last_base`` is null and the state at the start of the window should be used in its place.
    """
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        transitions.withColumn(
            "flipped", zeroifnull(F.sum("flips").over(preceding_window))
        )
        .withColumn("previous", lag("line_no").over(window))
        .withColumn("base", col("sets") + col("flipped"))
        .withColumn("last_base", last("base", ignorenulls=True).over(preceding_window))
    )
