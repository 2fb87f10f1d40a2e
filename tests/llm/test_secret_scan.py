"""Test suspected secrets against reference regexes, and confirmation on valid and malformed data.

Every key, token and password here is synthetic test data, not a real credential.
"""

import json
import random
import re
import shutil
import subprocess
import textwrap
from base64 import b64encode, urlsafe_b64encode
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from forecourt.llm.key_formats import detect_key_kind
from forecourt.llm.queries import secret_findings
from forecourt.llm.secret_scan import (
    SUSPECT_KINDS,
    find_secrets,
    redact_secrets,
    scan_secrets,
)
from tests.llm.support import (
    preserves_conflicting_columns,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import read_records, rows

PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        12,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 18),
    "hex": ("([0-9a-f]+)", 16),
}


def find_candidate_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def find_confirmed_secrets(text):
    (secrets,) = find_secrets(pa.array([text]))
    return [
        (kind, text[start:end])
        for kind, start, end in secrets
        if kind not in SUSPECT_KINDS
    ]


def noise(size):
    return random.Random(size).randbytes(size)


def encode_der(tag, *parts):
    content = b"".join(parts)
    size = len(content).to_bytes(-(-len(content).bit_length() // 8) or 1)
    return (
        bytes([tag, 0x80 + len(size)] if len(content) > 127 else [tag]) + size + content
    )


def integers(*values):
    return b"".join(
        encode_der(2, value.to_bytes(value.bit_length() // 8 + 1)) for value in values
    )


def encode_algorithm_identifier(oid_hex):
    return encode_der(0x30, encode_der(6, bytes.fromhex(oid_hex)))


def wrapped(oid_hex, key):
    return encode_der(
        0x30, integers(0), encode_algorithm_identifier(oid_hex), encode_der(4, key)
    )


def encode_ssh_strings(*strings):
    return b"".join(len(string).to_bytes(4) + string for string in strings)


def make_openssh_key(cipher=b"none", checks=b"12341234"):
    private = (
        checks + encode_ssh_strings(b"ssh-ed25519", noise(32), noise(64), b"")
    ).ljust(136, b"\1")
    public = encode_ssh_strings(b"ssh-ed25519", noise(32))
    return (
        b"openssh-key-v1\0"
        + encode_ssh_strings(cipher, b"none", b"")
        + (1).to_bytes(4)
        + encode_ssh_strings(public, private)
    )


def base64_lines(data):
    return "\n".join(textwrap.wrap(b64encode(data).decode(), 64))


def armoured(data, label="PRIVATE KEY", headers="", trailer=""):
    return f"-----BEGIN {label}-----\n{headers}{base64_lines(data)}{trailer}\n-----END {label}-----"


def token(header, *parts):
    encoded = map(urlsafe_b64encode, [json.dumps(header).encode(), *parts])
    return b".".join(encoded).decode().replace("=", "")


P, Q = 2**521 - 1, 2**607 - 1
RSA_KEY = encode_der(
    0x30, integers(0, P * Q, 65537, P * Q // 3, P, Q, P // 3, Q // 3, P // 5)
)
EC_KEY = encode_der(
    0x30,
    integers(1),
    encode_der(4, noise(32)),
    encode_der(0xA0, encode_der(6, b"\x2b\x81\x04\x00\x0a")),
)
PGP_KEY = b"\x94\x58\x04\0\0\0\1\x16" + noise(82) + b"\xcd\x04test"
SIGNED_JWT = token({"alg": "HS256"}, b'{"sub":"nobody"}', noise(32))

KEYS = [
    ("rsa_key", RSA_KEY),
    ("rsa_key", wrapped("2a864886f70d010101", RSA_KEY)),
    ("ec_key", EC_KEY),
    ("ec_key", wrapped("2a8648ce3d0201", EC_KEY)),
    ("ec_key", wrapped("2b6570", encode_der(4, noise(32)))),
    ("dsa_key", encode_der(0x30, integers(0, 6 * P + 1, P, 2, Q // 7, 12345))),
    ("private_key", wrapped("2a8648ce380401", integers(P))),
    (
        "encrypted_key",
        encode_der(
            0x30,
            encode_algorithm_identifier("2a864886f70d01050d"),
            encode_der(4, noise(64)),
        ),
    ),
    (
        "key_store",
        encode_der(
            0x30,
            integers(3),
            encode_algorithm_identifier("2a864886f70d010701"),
            encode_der(0x30, integers(P)),
        ),
    ),
    ("openssh_key", make_openssh_key()),
    ("encrypted_key", make_openssh_key(b"aes256-ctr", noise(8))),
    ("pgp_key", PGP_KEY),
]

ENCODINGS = {
    "armour": armoured,
    "indented": lambda key: armoured(key).replace("\n", "\r\n    "),
    "json": lambda key: armoured(key).replace("\n", "\\n"),
    "flattened": lambda key: armoured(key).replace("\n", " "),
    "literals": lambda key: armoured(key).replace("\n", '\\n" +\n    "'),
    "appended": lambda key: armoured(key).replace("\n", "');\nlines.append('"),
    "continued": lambda key: armoured(key).replace("\n", "\\n\\\n"),
    "comment": lambda key: armoured(key).replace("\n", "\n  // "),
    "reply": lambda key: armoured(key).replace("\n", "\r\n> > "),
    "markup": lambda key: armoured(key).replace("\n", "<br />"),
    "slashes": lambda key: armoured(key).replace("\n", "\\n").replace("/", "\\/"),
    "array": lambda key: "\n  ".join(
        textwrap.wrap(", ".join(f"{byte:#04x}" for byte in key))
    ),
    "escapes": lambda key: "".join(f"\\x{byte:02X}" for byte in key),
    "colons": lambda key: key.hex(":"),
    "wrapped": base64_lines,
    "base64": lambda key: b64encode(key).decode(),
    "url": lambda key: urlsafe_b64encode(key).decode().rstrip("="),
    "hex": lambda key: key.hex().upper(),
    "twice": lambda key: b64encode(armoured(key).encode()).decode(),
    "thrice": lambda key: b64encode(b64encode(key)).hex(),
}


@pytest.mark.parametrize("encoding", ENCODINGS)
def test_every_key_is_confirmed_once_with_exact_span(encoding):
    for kind, key in KEYS:
        encoded = ENCODINGS[encoding](key)
        assert find_confirmed_secrets(f"😀 see: {encoded}\nand more") == [
            (kind, encoded)
        ]


def test_keys_on_consecutive_lines_are_detected_separately():
    assert find_confirmed_secrets(f"{EC_KEY.hex()}\n{RSA_KEY.hex()}") == [
        ("ec_key", EC_KEY.hex()),
        ("rsa_key", RSA_KEY.hex()),
    ]


def test_confirms_armoured_keys_with_headers_and_checksum():
    pgp = armoured(
        PGP_KEY, "PGP PRIVATE KEY BLOCK", "Comment: made-up key\n\n", "\n=AbCd"
    )
    headers = (
        f"Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,{noise(16).hex().upper()}\n\n"
    )
    encrypted, misaligned = (
        armoured(noise(size), "RSA PRIVATE KEY", headers) for size in (640, 641)
    )
    assert find_confirmed_secrets(f"{pgp} {misaligned} {encrypted}") == [
        ("pgp_key", pgp),
        ("encrypted_key", encrypted),
    ]


def test_jwt_segment_sizes_must_match_header_algorithm():
    encrypted_jwt = token(
        {"alg": "dir", "enc": "A256GCM"}, b"", noise(12), noise(50), noise(16)
    )
    assert find_confirmed_secrets(f"Bearer {SIGNED_JWT}. Or {encrypted_jwt}.") == [
        ("signed_token", SIGNED_JWT),
        ("encrypted_token", encrypted_jwt),
    ]
    headers = [
        {"alg": "HS512"},
        {"alg": "none"},
        {"alg": ["HS256"]},
        {"typ": "a web token"},
    ]
    assert not any(
        find_confirmed_secrets(token(header, b"{}", noise(32))) for header in headers
    )


def test_byte_list_span_excludes_adjacent_hex_like_words():
    assert find_confirmed_secrets(f"key 12: {EC_KEY.hex(' ')} be careful") == [
        ("ec_key", EC_KEY.hex(" "))
    ]
    assert find_confirmed_secrets(EC_KEY[:-1].hex(" ")) == []


def make_jwk(key_type, curve=None, **members):
    encoded = {
        name: urlsafe_b64encode(value).decode().rstrip("=")
        for name, value in members.items()
    }
    return json.dumps(
        {"kty": key_type, "crv": curve, "key_ops": ["sign"], **encoded}, indent=1
    )


def test_jwk_requires_private_members_consistent_with_public_members():
    public = {"n": (P * Q).to_bytes(141), "e": b"\1\0\1"}
    point = {"x": noise(32), "y": noise(32)}
    private = {
        "d": (P * Q // 3).to_bytes(141),
        "p": P.to_bytes(66),
        "q": Q.to_bytes(76),
    }
    secrets = [
        ("rsa_key", make_jwk("RSA", **public, **private)),
        ("rsa_key", make_jwk("RSA", **public, d=private["d"])),
        ("ec_key", make_jwk("EC", "P-256", **point, d=noise(32))),
        ("ec_key", make_jwk("OKP", "Ed448", x=noise(57), d=noise(57))),
        ("shared_key", make_jwk("oct", k=noise(32))),
    ]
    non_secrets = [
        make_jwk("RSA", **public),
        make_jwk("RSA", **public, d=b"removed"),
        make_jwk("RSA", **public, **{**private, "q": P.to_bytes(66)}),
        make_jwk("EC", "P-256", **point),
        make_jwk("EC", "P-384", **point, d=noise(32)),
        make_jwk("oct", k=b"short"),
    ]
    key_set = (
        f'{{"keys": [{", ".join([*non_secrets, *(text for _, text in secrets)])}]}}'
    )
    assert find_confirmed_secrets(key_set) == secrets


def make_putty_key(private_blob, cipher="none", named="ssh-ed25519", derivation=""):
    return (
        f"PuTTY-User-Key-File-3: {named}\nEncryption: {cipher}\nComment: made-up key\n"
        f"Public-Lines: 2\n{base64_lines(encode_ssh_strings(b'ssh-ed25519', noise(32)))}\n{derivation}"
        f"Private-Lines: 1\n{base64_lines(private_blob)}\nPrivate-MAC: {noise(32).hex()}"
    )


def test_putty_key_data_must_match_headers():
    unencrypted = make_putty_key(encode_ssh_strings(noise(32))).replace("\n", "\r\n")
    derivation = "Key-Derivation: Argon2id\nArgon2-Memory: 8192\n"
    encrypted = make_putty_key(noise(48), "aes256-cbc", derivation=derivation)
    malformed = [
        make_putty_key(noise(36)),
        make_putty_key(noise(47), "aes256-cbc"),
        make_putty_key(encode_ssh_strings(b"1"), named="ssh-rsa"),
    ]
    actual = find_confirmed_secrets("\n".join([unencrypted, *malformed, encrypted]))
    assert actual == [("putty_key", unencrypted), ("encrypted_key", encrypted)]


def test_public_malformed_and_random_data_are_not_confirmed():
    public_key = encode_der(
        0x30,
        encode_algorithm_identifier("2a864886f70d010101"),
        encode_der(3, b"\0", encode_der(0x30, integers(P, 3))),
    )
    non_secrets = [
        public_key,
        encode_der(
            0x30,
            encode_der(0x30, integers(2), public_key),
            encode_algorithm_identifier("2b6570"),
            encode_der(3, noise(65)),
        ),
        RSA_KEY.replace(integers(P), integers(P - 2)),
        wrapped("2a864886f70d010101", EC_KEY),
        wrapped("2b6570", encode_der(4, noise(31))),
        EC_KEY.replace(b"\x06\x05", b"\x06\x06"),
        make_openssh_key(checks=b"12345678"),
        b"\x98" + PGP_KEY[1:],
        *[corrupted for _, key in KEYS for corrupted in (key[:-1], key + b"\0")],
        *map(noise, range(30, 900)),
    ]
    for data in non_secrets:
        assert detect_key_kind(data) is None
        assert find_confirmed_secrets(f"{b64encode(data).decode()}, {data.hex()}") == []
    assert (
        find_confirmed_secrets(armoured(public_key))
        == find_confirmed_secrets(armoured(b"your key goes here"))
        == []
    )


@pytest.mark.skipif(not shutil.which("openssl"), reason="needs openssl")
@pytest.mark.parametrize(
    ("kind", "arguments"),
    [
        ("rsa_key", "genpkey -algorithm RSA"),
        ("ec_key", "genpkey -algorithm ED448"),
        ("ec_key", "ecparam -name secp384r1 -genkey"),
        ("encrypted_key", "genpkey -algorithm ED25519 -aes256 -pass pass:made-up"),
    ],
)
def test_confirms_openssl_generated_keys(kind, arguments):
    text = subprocess.run(
        ["openssl", *arguments.split()], capture_output=True, text=True
    ).stdout
    assert [detected_kind for detected_kind, _ in find_confirmed_secrets(text)] == [
        kind
    ]


@settings(deadline=None, max_examples=500)
@given(
    st.sampled_from(KEYS), st.integers(0, 60), st.binary(max_size=3), st.integers(0, 3)
)
def test_corrupted_keys_never_raise(case, offset, inserted, n_removed):
    detect_key_kind(case[1][:offset] + inserted + case[1][offset + n_removed :])


def test_pathological_inputs_complete_without_error():
    nested = b""
    for _ in range(3_000):
        nested = encode_der(0x30, nested)
    nested_header = urlsafe_b64encode(b'{"a":' * 50_000).decode().rstrip("=")
    fragments = [
        "-----BEGIN A-----",
        "ey" * 10 + ".",
        "token" + " " * 50,
        "A",
        "A" * 39 + " ",
        "\\n",
    ]
    fragments += [
        "30 ",
        "0x30, ",
        '{"kty":[',
        "PuTTY-User-Key-File-2: a Encryption: b Comment: ",
    ]
    for text in [
        nested.hex(),
        f"{nested_header}.a.b",
        *[fragment * 20_000 for fragment in fragments],
    ]:
        assert find_confirmed_secrets(text) == []


FRAGMENTS = [
    *["token", "PassWd", "api_key", "APIKEY", "ſecret", "to\N{KELVIN SIGN}en", "AKIA"],
    *["=", ":", " ", '"', "'", "\n", "é", "😀", "0123abcd", "ABCDEFG", "x"],
]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1)
)
def test_suspected_secrets_match_reference_regexes(texts):
    assert find_secrets(pa.array(texts)) == [
        find_candidate_spans(text) for text in texts
    ]


def test_secret_findings_match_reference_regexes(spark, data_root):
    expected = []
    for record in read_records(data_root / "sf0.01", "documents"):
        spans = find_candidate_spans(record["text"])
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERNS]
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        expected.append(
            (
                record["doc_id"],
                *counts,
                sha256(serialized.encode()).hexdigest(),
                serialized,
                0,
            )
        )
    assert rows(secret_findings(spark, str(data_root / "sf0.01"))) == sorted(expected)
    assert any(row[1] for row in expected) and any(row[3] for row in expected)


def test_scan_and_redaction_handle_edge_cases(spark):
    filler = prose(1, 300_000)
    overlapping = "é token=0123456789abcdef!"
    records = [
        (1, None),
        (2, ""),
        (3, overlapping),
        (3, overlapping),
        (None, f"{filler} {SIGNED_JWT}"),
    ]
    documents = with_conflicting_columns(table(spark, records)).withColumn(
        "secrets", lit(0)
    )
    actual = scan_secrets(documents).orderBy("doc_id").collect()
    jwt_spans = [("signed_token", len(filler) + 1, len(records[-1][1]), True)]
    overlapping_spans = [("assign", 2, 24, False), ("hex", 8, 24, False)]
    assert [[*map(tuple, row.secrets)] for row in actual] == [
        jwt_spans,
        [],
        [],
        overlapping_spans,
        overlapping_spans,
    ]
    assert preserves_conflicting_columns(actual)

    def get_redacted_texts(**options):
        return [
            text
            for _, text in rows(redact_secrets(documents, **options)["doc_id", "text"])
        ]

    assert get_redacted_texts(mask="*") == [
        f"{filler} *",
        None,
        "",
        "é token=*!",
        "é token=*!",
    ]
    assert get_redacted_texts(confirmed_only=True) == [
        f"{filler} <SECRET>",
        None,
        "",
        overlapping,
        overlapping,
    ]


def test_suspected_secret_sorts_before_confirmed_key_at_same_offset():
    end = 8 + 2 * len(EC_KEY)
    (secrets,) = find_secrets(pa.array([f"secret: {EC_KEY.hex()}"]))
    assert secrets == [("assign", 0, end), ("hex", 8, end), ("ec_key", 8, end)]


def test_redaction_preserves_assignment_names_and_quotes(spark):
    text = """{"Password" : "not-a-real-value", 'api_key':'AKIA00000000000000'} token=short"""
    expected = """{"Password" : "*", 'api_key':'*'} token=short"""
    assert redact_secrets(table(spark, [(1, text)]), mask="*").first().text == expected
