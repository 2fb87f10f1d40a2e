"""Tests for column expressions, using fixed examples and Python reference implementations."""

import csv
import io
import random
import re
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, transform

from forecourt.functions import csv_text, layouts
from forecourt.functions.market import is_city, is_length, price_band
from forecourt.functions.means import exact_sum, mean
from forecourt.functions.numbers import (
    INTEGER_STYLES,
    NUMBER_STYLES,
    to_day,
    to_integer,
    to_number,
)
from forecourt.functions.text import MISSING_TEXT, is_present, trimmed
from forecourt.functions.words import STOPWORDS, TOKENIZERS, content_words
from tests.support import make_df

few_large_examples = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)


def evaluate_expressions(spark, values, *columns, kind="string") -> dict:
    """Evaluate expressions on the ``value`` column and return the results keyed by input value."""
    df = make_df(spark, [(value,) for value in values], f"value {kind}")
    return {
        value: results for value, *results in df.select("value", *columns).collect()
    }


def test_number_styles(spark):
    expected = {
        "$12,500": [12500, 12500, 12500, None],
        "12\xa0500": [12500, None, 12500, None],
        "\t-5000 ": [-5000, -5000, 5000, -5000],
        "2.5e3": [2500, 2500, 2.53, 2500],
        "12d": [None, None, 12, None],
        "9" * 400: [None] * 4,
        "NaN": [None] * 4,
        None: [None] * 4,
    }
    exprs = [to_number("value", style) for style in NUMBER_STYLES]
    assert evaluate_expressions(spark, expected, *exprs) == expected


def test_integer_styles(spark):
    expected = {
        " 007 ": [7, 7, 7],
        "2024.9": [2024, -1, 2024],
        "-3": [-3, -3, -1],
        "+3e1": [30, -1, -1],
        "2147483648": [-1, -1, -1],
        "5 seats": [-1, -1, -1],
    }
    exprs = [to_integer("value", style, default=-1) for style in INTEGER_STYLES]
    assert evaluate_expressions(spark, expected, *exprs) == expected


def test_to_day_accepts_only_valid_iso_dates(spark):
    texts = [
        "2024-02-29",
        "2025-02-29",
        "2025-1-05",
        "05/01/2025",
        "0000-01-01",
        "2025-01-05T00",
    ]
    actual = evaluate_expressions(spark, texts, to_day("value"))
    assert [text for text in texts if actual[text] != [None]] == ["2024-02-29"]


def test_unknown_style_error_lists_supported_styles(spark):
    with pytest.raises(ValueError, match="money, currency, digits, plain"):
        to_number("value", "euros")


def test_missing_value_modes(spark):
    expected = {
        None: [False, False, False, False, False],
        "": [True, False, False, False, False],
        " \t": [True, True, False, True, True],
        "Null": [True, True, True, False, False],
        " NULL": [True, True, True, True, False],
    }
    exprs = [is_present("value", mode) for mode in MISSING_TEXT]
    assert evaluate_expressions(spark, expected, *exprs) == expected


def test_trim_is_fast_with_long_internal_whitespace(spark):
    inner = "a" + " " * 500_000 + "b"
    assert list(
        evaluate_expressions(spark, [f"\xa0{inner}\n"], trimmed("value")).values()
    ) == [[inner]]


def test_market_rules(spark):
    bands = {
        19999.99: ["low"],
        20000: ["medium"],
        50000: ["medium"],
        50000.01: ["high"],
    }
    bands[None] = [None]
    assert (
        evaluate_expressions(spark, bands, price_band(col("value")), kind="double")
        == bands
    )
    names = {
        "San José": [True, True, False],
        "St. Louis": [False, True, False],
        "35.1 in": [False, True, True],
        "ZONE_9": [False, False, False],
        None: [False, False, False],
    }
    rules = [
        is_city("value", "strict"),
        is_city("value", "lenient"),
        is_length("value"),
    ]
    assert evaluate_expressions(spark, names, *rules) == names


def test_tokenizers_on_one_sentence(spark):
    text = "The café's V6, 4WD: low-mileage a_b and CLEAN! ok"
    exprs = [tokenizer(col("value")) for tokenizer in TOKENIZERS.values()]
    exprs.append(content_words(col("value"), stopwords=(), min_length=2))
    assert [
        " ".join(words) for words in evaluate_expressions(spark, [text], *exprs)[text]
    ] == [
        "the caf s v6 4wd low mileage a_b and clean ok",
        "the low mileage and clean ok",
        "clean",
        "the and clean ok",
    ]


WORD_FRAGMENTS = [
    "the",
    "YOUR",
    "ab",
    "c",
    "é",
    "İ",
    "\N{KELVIN SIGN}",
    "\U0001d400",
    "車",
    "½",
    "7",
    "_",
]
WORD_SEPARATORS = [" ", " ", "\xa0", "\n", "-", "!", "🚗", "\N{COMBINING ACUTE ACCENT}"]


@few_large_examples
@given(st.randoms(use_true_random=True))
def test_tokenizers_match_python_reference(spark, rng):
    def expected_tokens(text):
        tokens = [re.sub(r"^\W+|\W+$", "", token) for token in text.lower().split()]
        return [
            [word.lower() for word in re.findall(r"\w+", text, re.ASCII)],
            [
                word
                for word in re.findall(r"\w+", text.lower())
                if re.fullmatch("[a-z]{2,}", word)
            ],
            [
                word
                for word in tokens
                if word.isalpha() and word[2:] and word not in STOPWORDS
            ],
        ]

    texts = [
        "".join(rng.choices(WORD_FRAGMENTS + WORD_SEPARATORS, k=size % 20))
        for size in range(500)
    ]
    exprs = [tokenizer(col("value")) for tokenizer in TOKENIZERS.values()]
    assert evaluate_expressions(spark, texts, *exprs) == {
        text: expected_tokens(text) for text in texts
    }


@few_large_examples
@given(st.randoms(use_true_random=True))
def test_csv_text_round_trip(spark, rng):
    def random_field():
        return "".join(rng.choices('a ,"\\\n\r🚗', k=rng.randrange(5)))

    records = [[random_field() for _ in range(2 + i % 4)] for i in range(200)]
    content = io.StringIO()
    csv.writer(content).writerows(records)
    parsed = transform(
        csv_text.split_lines(col("value")),
        lambda line: transform(csv_text.split_fields(line), csv_text.unquoted),
    )
    well_formed = csv_text.is_well_formed_file(col("value"))
    (actual,) = evaluate_expressions(
        spark, [content.getvalue()], well_formed, parsed
    ).values()
    assert actual == [True, [[text or None for text in record] for record in records]]


def test_means_are_exact_regardless_of_partitioning(spark):
    rng = random.Random(1)
    amounts = [Decimal(rng.randrange(-(10**7), 10**8)) / 100 for _ in range(301)]
    groups = {key: amounts[key : key + 2] * (key % 40 + 1) for key in range(300)}
    records = [
        (key, float(value)) for key, values in groups.items() for value in values
    ]
    df = make_df(spark, records, "key int, value double").repartition(7)
    result_df = df.groupBy("key").agg(
        exact_sum("value"), mean("value"), mean("value", True)
    )
    for key, total, raw_mean, rounded_mean in result_df.collect():
        exact, size = sum(groups[key]), len(groups[key])
        assert (total, raw_mean) == (float(exact), float(Fraction(exact) / size))
        assert rounded_mean == float(
            (exact / size).quantize(Decimal("0.01"), ROUND_HALF_UP)
        )


def test_mean_handles_extreme_values(spark):
    records = [(1, 1e305), (1, 3e305), (2, 1e-12), (3, None), (4, 0.0049999)]
    df = make_df(spark, records, "key int, value double")
    actual = (
        df.groupBy("key")
        .agg(mean("value"), mean("value", True))
        .orderBy("key")
        .collect()
    )
    assert [tuple(row)[1:] for row in actual] == [
        pytest.approx((2e305, 2e305), abs=0, rel=1e-12),
        pytest.approx((1e-12, 0), abs=0, rel=1e-12),
        (None, None),
        pytest.approx((0.0049999, 0), abs=0, rel=1e-12),
    ]


def test_model_group_line_replaces_newlines_and_quotes_members_without_escaping(spark):
    members = ["O'Neil", 'The "X"', "both ' and \"", "a\\b\nc", "x, y"]
    schema = "group_model string, members array<string>, avg_price double, top_power_model string"
    group_df = make_df(spark, [("A\nB", members, 12_000_000.0, "Z")], schema)
    (line,) = group_df.select(layouts.format_model_group_line()).first()
    members_text = """["O'Neil", 'The "X"', "both ' and "", 'a\\b c', 'x, y']"""
    assert (
        line
        == f"A B | members={members_text} | avg_price=12000000.0 | top_power_model=Z"
    )
