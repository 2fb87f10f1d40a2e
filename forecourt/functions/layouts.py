"""Single-line text formats for report rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    format_string,
    regexp_replace,
    transform,
    when,
)

# Downstream consumers of the text reports depend on these formats.
MODEL_STATS_LAYOUT = "%s %s | count=%d | min=%s | max=%s | avg=%s | years=[%s]"
PRICE_BAND_LAYOUT = "%s | %d | %s | num=%d | avg_days=%s | top3=[%s]"
MODEL_GROUP_LAYOUT = "%s | members=[%s] | avg_price=%s | top_power_model=%s"


def format_model_stats_line() -> Column:
    """Format a model statistics row as a line of text.

    ``Ford Focus | count=3 | min=10000.0 | max=20000.5 | avg=15000.17 | years=[2018, 2020]``
    """
    prices = [
        _format_amount(col_name) for col_name in ("min_price", "max_price", "avg_price")
    ]
    years = array_join(col("years").cast("array<string>"), ", ")
    return _format_line(
        MODEL_STATS_LAYOUT, "make_name", "model_name", "listing_count", *prices, years
    )


def format_price_band_line() -> Column:
    """``Reno | 2020 | low | num=2 | avg_days=5.0 | top3=['car', 'the', 'and']``"""
    measures = [
        "listing_count",
        _format_amount("avg_days"),
        _format_quoted_items("top_words"),
    ]
    return _format_line(PRICE_BAND_LAYOUT, "city", "year", "price_band", *measures)


def format_model_group_line() -> Column:
    """``F | members=['F', 'G'] | avg_price=65000.0 | top_power_model=F``"""
    measures = [
        _format_quoted_items("members"),
        _format_amount("avg_price"),
        "top_power_model",
    ]
    return _format_line(MODEL_GROUP_LAYOUT, "group_model", *measures)


def _format_line(layout: str, *values: Column | str) -> Column:
    return regexp_replace(format_string(layout, *values), "[\r\n]", " ")


def _format_amount(col_name: str) -> Column:
    """Format to two decimal places (one if the second is 0), without scientific notation."""
    return regexp_replace(format_string("%.2f", F.round(col_name, 2)), "0$", "")


def _format_quoted_items(col_name: str) -> Column:
    """Join a string array, single-quoting each item (double-quoting those with an apostrophe)."""

    def quote_item(item: Column) -> Column:
        quote = when(item.contains("'"), '"').otherwise("'")
        return concat(quote, item, quote)

    return array_join(transform(col_name, quote_item), ", ")
