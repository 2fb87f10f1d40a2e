"""Three single-pass tokenizers that split a description into lowercase words.

For ``The café's V6, low-mileage and CLEAN!`` they return:

* ``ascii_words``: the, caf, s, v6, low, mileage, and, clean
* ``alpha_words``: the, low, mileage, and, clean
* ``content_words``: clean
"""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_remove, lit, lower, regexp_extract_all, replace

from forecourt.functions.text import SPACE

Tokenizer = Callable[[Column], Column]

# Words too common to be informative in a car description.
STOPWORDS = ("a", "and", "for", "in", "of", "on", "our", "the", "to", "with", "your")

WORD_CHARACTERS = r"\p{L}\p{N}_"

# The only non-ASCII characters that lowercase to an ASCII letter.
CHARS_LOWERCASING_TO_ASCII = (
    "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}",
    "\N{KELVIN SIGN}",
)


def ascii_words(text: Column) -> Column:
    """Extract every run of ASCII letters, digits and underscores."""
    for character in CHARS_LOWERCASING_TO_ASCII:
        text = replace(text, lit(character), lit(" "))
    return regexp_extract_all(lower(text), lit(r"\w++"), 0)


def alpha_words(text: Column) -> Column:
    """Extract whole words consisting solely of two or more ASCII letters."""
    return _extract_tokens(
        text,
        keep=f"([a-z]{{2,}}+)(?![{WORD_CHARACTERS}])",
        skip=f"[{WORD_CHARACTERS}]++",
    )


def content_words(
    text: Column, stopwords: Sequence[str] = STOPWORDS, min_length: int = 3
) -> Column:
    """Split on whitespace, strip surrounding punctuation and keep alphabetic tokens in any script.

    Stopwords and tokens shorter than ``min_length`` are dropped.
    """
    punctuation = f"[^{WORD_CHARACTERS}{SPACE}]*+"
    stopword_pattern = "|".join(
        re.escape(word) for word in stopwords if len(word) >= min_length
    )
    word = rf"(?!(?:{stopword_pattern})(?!\p{{L}}))(\p{{L}}{{{min_length},}}+)"
    return _extract_tokens(
        text,
        keep=f"{punctuation}{word}{punctuation}(?![^{SPACE}])",
        skip=f"[^{SPACE}]++",
    )


TOKENIZERS: dict[str, Tokenizer] = {
    "ascii": ascii_words,
    "alpha": alpha_words,
    "content": content_words,
}


def _extract_tokens(text: Column, keep: str, skip: str) -> Column:
    """Extract tokens captured by ``keep``. ``skip`` consumes others to avoid mid-token matches."""
    return array_remove(regexp_extract_all(lower(text), lit(f"{keep}|{skip}")), "")
