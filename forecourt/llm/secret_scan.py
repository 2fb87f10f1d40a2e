"""Detect and redact credentials in documents.

Findings fall into two categories. *Suspected* secrets are heuristic matches: a value assigned to a
sensitive name, an access key ID, or a long hex string. *Confirmed* secrets were decoded from base64
or hex and parsed as a private key or token; candidates that fail to parse are not reported.

Each search prefilters the batch with a linear-time regex, so only texts containing a candidate are
processed in Python. No shuffle is required.
"""

import base64
import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import product
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from forecourt.llm.columns import map_text_batches, with_struct_fields
from forecourt.llm.key_formats import (
    detect_key_kind,
    detect_putty_kind,
    detect_jwt_kind,
    detect_jwk_kind,
)

SUSPECT_KINDS = ("assign", "access", "hex")

SECRETS_TYPE = "array<struct<kind: string, start: long, end: long, confirmed: boolean>>"
SECRET_FIELDS = {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}

ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
VALUE_CHAR = "[A-Za-z0-9+/_.=-]"
ASSIGNMENT_PREFIX = re.compile(ASSIGNMENT, re.ASCII)

# BASE64_CHAR covers the standard and URL-safe alphabets, and therefore hex. Tokens use base64url.
BASE64_CHAR = "[A-Za-z0-9+/_-]"
BASE64URL_CHAR = "[A-Za-z0-9_-]"

# Line separators in encoded data: whitespace or JSON-style escaped line breaks.
LINE_WRAP = r"(?:\s|\\[nr])++"

# The smallest key is 52 base64 characters, and no tool wraps lines below this threshold.
MIN_BASE64_LINE_CHARS = 40

FULL_LINE = re.compile(rf"(?:\\[nr])?+({BASE64_CHAR}{{{MIN_BASE64_LINE_CHARS},}}+=*+)")
ARMOUR_HEADER = re.compile(r"[A-Z][A-Za-z-]{1,30}: [^\n\\]*+")
ARMOUR_CHECKSUM = re.compile(r"=[A-Za-z0-9+/]{4}\Z")
ARMOUR_CIPHER = re.compile(r"DEK-Info: [A-Z0-9-]++,((?:[0-9A-Fa-f]{16}){1,2})")

# Separators between the lines of a key embedded in source code, email or HTML: code between
# string literals, markup line breaks, and comment or reply prefixes.
BETWEEN_LITERALS = re.compile(r"""(["'])[^"']*+\1""")
MARKUP_BREAK = re.compile(r"<br ?/?>|&#(?:1[03]|x[ADad]);")
LINE_DECORATION = re.compile(
    r"^[ \t]*+(?:[#>*;]|//(?= ))[#>*; ]*+|\\\r?$", re.MULTILINE
)

# The next byte in a delimited hex sequence such as 0x30, 0x82 or \x30\x82 or 30:82.
NEXT_BYTE = r"(?:[,:\s\v]+(?:0x)?|\\x)[0-9A-Fa-f]{2}\b"
LISTED_BYTE = re.compile(r"(?:0x|\\x)?([0-9A-Fa-f]{2})")
MIN_KEY_BYTES = 39

PUTTY_LINES = r"-Lines: \d++((?:\s++[A-Za-z0-9+/=]++(?!-))++)"


class Secret(NamedTuple):
    """A detected secret, with zero-based code point offsets and an exclusive end."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class Search:
    """A secret detection rule.

    Attributes:
        hint: RE2 prefilter pattern. Must match every text in which this rule can find a secret.
        candidates: Regex that matches potential secrets.
        judge: Callback that validates a candidate match and yields its secrets.
    """

    hint: str
    candidates: str
    judge: Callable[[re.Match], Iterator[Secret]]

    def run(self, text: str) -> list[Secret]:
        """Return the secrets in the leftmost non-overlapping candidate matches."""
        matches = re.finditer(self.candidates, text, re.ASCII)
        return [secret for match in matches for secret in self.judge(match)]


def scan_secrets(documents: DataFrame) -> DataFrame:
    """Add a ``secrets`` array with each finding's ``kind``, ``start``, ``end`` and ``confirmed``.

    Offsets are zero-based code point positions with an exclusive end. An assignment span covers
    both name and value. Spans of different kinds may overlap. Findings are sorted by start; on a
    tie, ``SUSPECT_KINDS`` come first, in that order.

    Null or empty text produces an empty array. Texts are never truncated, and duplicate rows get
    identical results. An existing ``secrets`` column is replaced and all others are preserved.
    Empty input returns no rows.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        rows = [
            [(*secret, secret.kind not in SUSPECT_KINDS) for secret in secrets]
            for secrets in find_secrets(texts)
        ]
        return pa.array(
            rows, pa.list_(pa.struct({**SECRET_FIELDS, "confirmed": pa.bool_()}))
        )

    return with_struct_fields(
        documents,
        struct(map_text_batches(scan_batch, "text", SECRETS_TYPE).alias("secrets")),
    )


def redact_secrets(
    documents: DataFrame, mask: str = "<SECRET>", confirmed_only: bool = False
) -> DataFrame:
    """Replace each contiguous region of ``text`` flagged by ``scan_secrets`` with a single mask.

    Only the value of an assignment is masked, so code stays readable. All rows, other columns and
    null texts are preserved.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        redacted = texts.to_pylist()
        for row, secrets in enumerate(find_secrets(texts)):
            to_mask = [
                secret
                for secret in secrets
                if not (confirmed_only and secret.kind in SUSPECT_KINDS)
            ]
            if to_mask:
                redacted[row] = mask.join(
                    _iter_non_secret_segments(
                        redacted[row],
                        _narrow_to_assigned_values(redacted[row], to_mask),
                    )
                )
        return pa.array(redacted, pa.string())

    return documents.withColumn(
        "text", map_text_batches(redact_batch, "text", "string")
    )


def find_secrets(texts: pa.Array) -> list[list[Secret]]:
    """Return the secrets in each text, sorted by start offset."""
    suspected, confirmed = ([[] for _ in range(len(texts))] for _ in range(2))
    for searches, findings in (
        (HEURISTIC_SEARCHES, suspected),
        (STRUCTURAL_SEARCHES, confirmed),
    ):
        for search in searches:
            for row in pc.indices_nonzero(
                pc.match_substring_regex(texts, search.hint)
            ).to_pylist():
                findings[row] += search.run(texts[row].as_py())
    return [
        sorted(
            [*row_suspected, *_drop_nested_secrets(row_confirmed)],
            key=lambda secret: secret.start,
        )
        for row_suspected, row_confirmed in zip(suspected, confirmed)
    ]


def _scan_min_length(kind: str, length: int, match: re.Match) -> Iterator[Secret]:
    if len(match[1]) >= length:
        yield Secret(kind, *match.span())


def _scan_armoured_block(match: re.Match) -> Iterator[Secret]:
    """Detect a key in a BEGIN/END block (RFC 7468) from its content rather than its label."""
    label, body = match.groups()
    cleaned_body = LINE_DECORATION.sub(
        "", MARKUP_BREAK.sub("\n", BETWEEN_LITERALS.sub("\n", body))
    )
    if kind := _detect_armoured_kind(label, body) or _detect_armoured_kind(
        label, cleaned_body.replace("\\/", "/")
    ):
        yield Secret(kind, *match.span())


def _detect_armoured_kind(label: str, body: str) -> str | None:
    cipher_match = ARMOUR_CIPHER.search(body)
    encoded = re.sub(
        LINE_WRAP,
        "",
        ARMOUR_HEADER.sub("", body[cipher_match.end() if cipher_match else 0 :]),
    )
    data = _decode_base64(ARMOUR_CHECKSUM.sub("", encoded))
    if not cipher_match:
        return detect_key_kind(data)
    # Legacy encrypted PEM is opaque, so only check that its length is a multiple of the IV size.
    is_block_aligned = data and len(data) % (len(cipher_match[1]) // 2) == 0
    return (
        "encrypted_key" if is_block_aligned and label.endswith("PRIVATE KEY") else None
    )


def _scan_base64_block(match: re.Match) -> Iterator[Secret]:
    """Detect secrets in unarmoured base64 or hex. A short last line may be an unrelated word."""
    text, start = match.string, match.start(1)
    for end in dict.fromkeys([match.end(1), match.end()]):
        if kind := _classify_encoded_secret(re.sub(LINE_WRAP, "", text[start:end])):
            yield Secret(kind, start, end)
            return
    lines = list(FULL_LINE.finditer(text, start, match.end()))
    for line in lines if len(lines) > 1 else ():
        if kind := _classify_encoded_secret(line[1]):
            yield Secret(kind, *line.span(1))


def _scan_jwt(match: re.Match) -> Iterator[Secret]:
    """Detect a JWT with three or five dot-separated parts. An extra dot may be punctuation."""
    parts = match[1].split(".")
    for token_parts in (parts[:3], parts):
        if kind := detect_jwt_kind([_decode_base64(part) for part in token_parts]):
            yield Secret(
                kind, match.start(), match.start() + len(".".join(token_parts))
            )
            return


def _detect_hex_bytes(match: re.Match) -> Iterator[Secret]:
    """Detect a key in delimited hex bytes. The first and last bytes may be unrelated words."""
    byte_matches = list(LISTED_BYTE.finditer(match.string, *match.span()))
    data = bytes.fromhex("".join(byte[1] for byte in byte_matches))
    for start, stop in product((0, 1), (len(data), len(data) - 1)):
        if kind := detect_key_kind(data[start:stop]):
            yield Secret(
                kind, byte_matches[start].start(), byte_matches[stop - 1].end()
            )


def _detect_json_web_key(match: re.Match) -> Iterator[Secret]:
    """Detect a secret JSON Web Key. Public keys have the same structure but fewer members."""
    try:
        string_members = {
            name: value
            for name, value in json.loads(match[0]).items()
            if isinstance(value, str)
        }
    except (ValueError, RecursionError):
        return
    decoded_members = {
        name: _decode_base64(text) for name, text in string_members.items()
    }
    if kind := detect_jwk_kind(
        string_members.get("kty", ""), string_members.get("crv", ""), decoded_members
    ):
        yield Secret(kind, *match.span())


def _detect_putty_key(match: re.Match) -> Iterator[Secret]:
    algorithm, cipher, *sections = match.groups()
    public_blob, private_blob = (
        _decode_base64("".join(lines.split())) for lines in sections
    )
    if kind := detect_putty_kind(algorithm, cipher, public_blob, private_blob):
        yield Secret(kind, *match.span())


HEURISTIC_SEARCHES = (
    Search(
        f"{ASSIGNMENT}{VALUE_CHAR}{{12}}",
        f"{ASSIGNMENT}({VALUE_CHAR}+)",
        partial(_scan_min_length, "assign", 12),
    ),
    Search(
        "AKIA[A-Z0-9]{14}", "(AKIA[A-Z0-9]+)", partial(_scan_min_length, "access", 18)
    ),
    Search("[0-9a-f]{16}", "([0-9a-f]{16,})", partial(_scan_min_length, "hex", 16)),
)

STRUCTURAL_SEARCHES = (
    Search(
        "-----BEGIN ",
        r"-----BEGIN ([A-Z0-9 ]++)-----((?:[^-]++|-(?!----))*+)-----END \1-----",
        _scan_armoured_block,
    ),
    Search(
        f"{BASE64_CHAR}{{{MIN_BASE64_LINE_CHARS}}}",
        rf"(?:\\[nr])?+({BASE64_CHAR}{{{MIN_BASE64_LINE_CHARS},}}+(?:{LINE_WRAP}{BASE64_CHAR}{{{MIN_BASE64_LINE_CHARS},}}+)*+=*+)"
        rf"(?:(?<!=){LINE_WRAP}{BASE64_CHAR}++=*+)?",
        _scan_base64_block,
    ),
    Search(
        rf"e[wy]{BASE64URL_CHAR}{{16,}}\.{BASE64URL_CHAR}*\.",
        rf"(?<!{BASE64URL_CHAR})(?=(e[wy]{BASE64URL_CHAR}{{16,}}+(?:\.{BASE64URL_CHAR}*+){{2,4}}))",
        _scan_jwt,
    ),
    Search(
        f"(?:{NEXT_BYTE}){{8}}",
        rf"(?:\b0x|\\x|\b)[0-9A-Fa-f]{{2}}(?:{NEXT_BYTE}){{{MIN_KEY_BYTES - 1},}}+",
        _detect_hex_bytes,
    ),
    Search('"kty"', r'\{(?=[^{}]*"kty")[^{}]*+\}', _detect_json_web_key),
    Search(
        "PuTTY-User-Key-File-",
        r"PuTTY-User-Key-File-[23]: (\S++)\s++Encryption: (\S++)\s++Comment:[^\n]{0,1000}+"
        rf"\s++Public{PUTTY_LINES}(?:\s++(?:Key|Argon2)-\w++: \w++)*+\s++Private{PUTTY_LINES}"
        r"\s++Private-MAC: [0-9a-f]{40,64}+",
        _detect_putty_key,
    ),
)


def _classify_encoded_secret(encoded: str) -> str | None:
    """Decode hex or base64 and return the kind of key or token it contains, if any.

    Config files often re-encode an entire key file, so decoded text is scanned recursively. Each
    decoding step shrinks the input, so the recursion terminates without a depth limit.
    """
    try:
        data = bytes.fromhex(encoded.removeprefix("0x"))
    except ValueError:
        data = _decode_base64(encoded)
    if kind := detect_key_kind(data):
        return kind
    try:
        text = data.decode()
    except UnicodeDecodeError:
        return None
    return next(
        (secret.kind for search in STRUCTURAL_SEARCHES for secret in search.run(text)),
        None,
    )


def _decode_base64(encoded: str) -> bytes:
    """Decode standard or URL-safe base64 with optional padding. Return empty bytes if invalid."""
    encoded = encoded.rstrip("=")
    try:
        return base64.b64decode(
            encoded + "=" * (-len(encoded) % 4), "-_", validate=True
        )
    except ValueError:
        return b""


def _drop_nested_secrets(secrets: list[Secret]) -> Iterator[Secret]:
    """Drop spans contained in another, so an armoured key's body is not reported separately."""
    max_end = 0
    for secret in sorted(secrets, key=lambda secret: (secret.start, -secret.end)):
        if secret.end > max_end:
            max_end = secret.end
            yield secret


def _narrow_to_assigned_values(text: str, secrets: list[Secret]) -> list[Secret]:
    """Narrow each assignment span to its value and return all secrets sorted by start offset."""
    narrowed = [
        Secret(
            kind,
            ASSIGNMENT_PREFIX.match(text, start).end() if kind == "assign" else start,
            end,
        )
        for kind, start, end in secrets
    ]
    return sorted(narrowed, key=lambda secret: secret.start)


def _iter_non_secret_segments(text: str, secrets: list[Secret]) -> Iterator[str]:
    """Yield the text before, between and after secrets, merging overlapping or adjacent spans."""
    yield text[: secrets[0].start]
    max_end = secrets[0].end
    for secret in secrets[1:]:
        if secret.start > max_end:
            yield text[max_end : secret.start]
        max_end = max(max_end, secret.end)
    yield text[max_end:]
