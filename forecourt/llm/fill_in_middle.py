"""Fill-in-the-middle (FIM) transformation of training documents (Bavarian et al., "Efficient
training of language models to fill in the middle", 2022).

Each text is split at two unit boundaries into prefix, middle and suffix, and the middle is moved to
the end. Batches are vectorized with Arrow compute kernels: split into lists of units, flatten,
index, filter by role, rebuild the lists and join them. All random choices derive from a hash of the
seed and document id, so task retries are deterministic. No shuffle is required.
"""

from dataclasses import dataclass
from itertools import permutations, product

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    lit,
    sha2,
    substring,
    substring_index,
    when,
)

from forecourt.llm.arrays import as_structs
from forecourt.llm.columns import map_text_batches, with_struct_fields

# Each pattern's matches cover the entire text. A word includes its leading whitespace.
UNIT_PATTERNS = {
    "words": r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+",
    "lines": r"[^\n]*\n|[^\n]+",
    "code_points": r"(?s:.)",
}

ROLES = ("prefix", "middle", "suffix")
PLAIN = "plain"
FORMS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}

RESULT_TYPE = (
    "n_units long, form string, prefix_chars long, middle_chars long, output string"
)

# This byte never occurs in UTF-8, so it is a safe unit delimiter for any text.
UNIT_DELIMITER = b"\xff"

# Each flattened unit uses about 40 bytes, so keep chunks small to limit memory use.
CHUNK_BYTES = 1 << 19


@dataclass(frozen=True)
class InfillingConfig:
    """Sampling and formatting options for the FIM transformation.

    Attributes:
        unit: a key of ``UNIT_PATTERNS``; texts are split only at unit boundaries.
        percent: the percentage of documents to transform.
        suffix_first_percent: the percentage of those in ``spm`` format. The rest use ``psm``.
        sentinels: the tokens inserted before the prefix, middle and suffix.
    """

    seed: int = 0
    unit: str = "words"
    percent: int = 50
    suffix_first_percent: int = 50
    sentinels: tuple[str, str, str] = ("<P>", "<M>", "<S>")

    def __post_init__(self):
        if self.unit not in UNIT_PATTERNS:
            raise ValueError(f"{self.unit!r} is not one of: {', '.join(UNIT_PATTERNS)}")
        if not (0 <= self.percent <= 100 and 0 <= self.suffix_first_percent <= 100):
            raise ValueError("shares must be from 0 to 100 percent")
        if len(self.sentinels) != len(ROLES) or self._can_overlap():
            raise ValueError(
                "give three sentinels that cannot overlap themselves or each other"
            )

    def sentinel(self, role: str) -> str:
        """Return the sentinel token that precedes the segment with the given role."""
        return self.sentinels[ROLES.index(role)]

    def apply(self, texts: pa.Array, *draws: pa.Array) -> pa.StructArray:
        """Transform a batch of texts into ``RESULT_TYPE`` structs.

        Each text uses four random draws: two for split points, one for sampling and one for format.
        """
        texts = texts.cast(pa.large_string()).fill_null("")
        *split_draws, rate_draw, form_draw = draws
        units = _split(texts, UNIT_PATTERNS[self.unit])
        # Each list has one trailing empty string, so its length is the number of unit boundaries.
        boundary_counts = pc.list_value_length(units).cast(pa.int64())
        splits = [
            _remainder(draw.fill_null(0), boundary_counts) for draw in split_draws
        ]
        segments = _split_by_role(
            units, pc.min_element_wise(*splits), pc.max_element_wise(*splits)
        )

        is_selected = pc.less(_remainder(rate_draw, 100), self.percent).fill_null(False)
        is_selected = pc.and_(is_selected, pc.not_equal(texts, ""))
        for sentinel in self.sentinels:
            is_selected = pc.and_not(is_selected, pc.match_substring(texts, sentinel))
        is_suffix_first = pc.less(_remainder(form_draw, 100), self.suffix_first_percent)
        spm, psm = (self._arranged(segments, FORMS[form]) for form in ("spm", "psm"))

        def segment_length(role: str) -> pa.Array:
            return pc.if_else(is_selected, pc.utf8_length(segments[role]), None)

        output = pc.if_else(is_selected, pc.if_else(is_suffix_first, spm, psm), texts)
        return as_structs(
            n_units=pc.subtract(boundary_counts, 1),
            form=pc.if_else(
                is_selected, pc.if_else(is_suffix_first, "spm", "psm"), PLAIN
            ),
            prefix_chars=segment_length("prefix"),
            middle_chars=segment_length("middle"),
            output=output.cast(pa.string()),
        )

    def _arranged(
        self, segments: dict[str, pa.Array], order: tuple[str, ...]
    ) -> pa.Array:
        parts = [
            part
            for role in order
            for part in (_string_scalar(self.sentinel(role)), segments[role])
        ]
        return pc.binary_join_element_wise(*parts, _string_scalar(""))

    def _can_overlap(self) -> bool:
        """Check whether a false sentinel match could occur where a sentinel adjoins a segment."""
        return any(
            left in right for left, right in permutations(self.sentinels, 2)
        ) or any(
            right.startswith(left[offset:])
            for left, right in product(self.sentinels, repeat=2)
            for offset in range(1, len(left))
        )


def fill_in_middle(
    documents: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Add each text's training ``output`` and its ``form``: ``plain``, ``psm`` or ``spm``.

    Also adds ``n_units``, ``prefix_chars`` and ``middle_chars``. The last two count code points and
    are null for plain texts. If the two split points are equal, the middle is empty.

    Null texts are treated as empty. A text stays plain if it is empty, contains a sentinel or has
    a null id. Texts are never truncated, and duplicate rows produce identical results. Existing
    columns with the output names are overwritten and all others are preserved. Empty input returns
    no rows.
    """
    digest = sha2(concat(lit(f"{config.seed}:"), col("doc_id").cast("string")), 256)
    draws = [
        conv(substring(digest, pos, 8), 16, 10).cast("long") for pos in (1, 9, 17, 25)
    ]
    result = map_text_batches(
        config.apply, "text", RESULT_TYPE, CHUNK_BYTES, beside=draws
    )
    return with_struct_fields(documents, result)


def restore_text(config: InfillingConfig = InfillingConfig()) -> Column:
    """Reconstruct the original text from the ``output`` and ``form`` columns."""
    output, form = col("output"), col("form")
    text = when(form == PLAIN, output)
    for name, order in FORMS.items():
        segments, remaining = {}, output
        for role in reversed(order):
            segments[role] = substring_index(remaining, config.sentinel(role), -1)
            remaining = substring_index(remaining, config.sentinel(role), 1)
        text = text.when(form == name, concat(*[segments[role] for role in ROLES]))
    return text


def _split(texts: pa.Array, pattern: str) -> pa.ListArray:
    delimited = pc.replace_substring_regex(texts, pattern, rb"\0" + UNIT_DELIMITER)
    return pc.split_pattern(delimited.cast(pa.large_binary()), UNIT_DELIMITER)


def _split_by_role(
    units: pa.ListArray, start: pa.Array, end: pa.Array
) -> dict[str, pa.Array]:
    """Split each text at unit indices ``start`` and ``end`` into segments keyed by role."""
    flat = pc.list_flatten(units)
    parents = pc.list_parent_indices(units)
    ordinals = pc.subtract(pa.arange(0, len(flat)), units.offsets.take(parents))
    after_split = [
        pc.greater_equal(ordinals, split.take(parents)).cast(pa.int8())
        for split in (start, end)
    ]
    role_ids = pc.add(*after_split)
    sizes = (
        start,
        pc.subtract(end, start),
        pc.subtract(pc.list_value_length(units), end),
    )
    segments = {}
    for role_id, role in enumerate(ROLES):
        offsets = pa.concat_arrays([pa.array([0]), pc.cumulative_sum(sizes[role_id])])
        lists = pa.LargeListArray.from_arrays(
            offsets, flat.filter(pc.equal(role_ids, role_id))
        )
        segments[role] = pc.binary_join(lists, pa.scalar(b"", flat.type)).cast(
            pa.large_string()
        )
    return segments


def _remainder(values: pa.Array, divisors: pa.Array | int) -> pa.Array:
    return pc.subtract(values, pc.multiply(pc.divide(values, divisors), divisors))


def _string_scalar(value: str) -> pa.Scalar:
    return pa.scalar(value, pa.large_string())
