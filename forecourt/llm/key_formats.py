"""Private key and token detection by structural validation.

Data is classified as a key only if all nested lengths are consistent and the fields match a known
encoding. Random data, placeholders, public keys and certificates all fail this validation.
"""

import json
from collections.abc import Mapping
from typing import NamedTuple

# Distinguished Encoding Rules (ITU-T X.690) tags, and the bit that marks constructed types.
INTEGER = 0x02
OCTET_STRING = 0x04
OBJECT_ID = 0x06
SEQUENCE = 0x30
DER_CONSTRUCTED_BIT = 0x20

# Encoded OIDs of key algorithms, and OID prefixes for password-based encryption and content types.
RSA = bytes.fromhex("2a864886f70d010101")
EC_PUBLIC_KEY_OID = bytes.fromhex("2a8648ce3d0201")
PBE_OID_PREFIXES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)
CONTENT_TYPE_OID_PREFIX = bytes.fromhex("2a864886f70d0107")

# Private key sizes for X25519, X448, Ed25519 and Ed448 (RFC 8410), keyed by OID.
CURVE_KEY_BYTES = {
    bytes.fromhex("2b656e"): 32,
    bytes.fromhex("2b656f"): 56,
    bytes.fromhex("2b6570"): 32,
    bytes.fromhex("2b6571"): 57,
}

# Size of the private key and of each public coordinate, keyed by JSON Web Key curve name.
NAMED_CURVE_BYTES = {
    "P-256": 32,
    "P-384": 48,
    "P-521": 66,
    "secp256k1": 32,
    "X25519": 32,
    "X448": 56,
    "Ed25519": 32,
    "Ed448": 57,
}

# Shorter values are treated as placeholders.
MIN_MODULUS_BYTES = 64
MIN_SHARED_KEY_BYTES = 16

OPENSSH_MAGIC = b"openssh-key-v1\0"
AES_BLOCK_BYTES = 16

# OpenPGP (RFC 9580) secret key packet tag, packet versions and public key algorithm IDs.
PGP_SECRET_KEY = 5
PGP_VERSIONS = (4, 5, 6)
PGP_ALGORITHMS = (1, 2, 3, 16, 17, 18, 19, 22, 25, 26, 27, 28)

# Valid signature sizes for each signed token (JWS) algorithm (RFC 7518 and RFC 8037).
SIGNATURE_BYTES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
    **{
        f"{family}{bits}": range(128, 2049)
        for family in ("RS", "PS")
        for bits in (256, 384, 512)
    },
}

# Initialisation vector and authentication tag sizes for each encrypted token (JWE) cipher.
CIPHER_BYTES = {
    "A128CBC-HS256": (16, 16),
    "A192CBC-HS384": (16, 24),
    "A256CBC-HS512": (16, 32),
    **{f"A{bits}GCM": (12, 16) for bits in (128, 192, 256)},
}


class MalformedDataError(ValueError):
    """Raised when the data does not match the expected binary format."""


class ByteReader:
    """A sequential, bounds-checked reader over a byte buffer."""

    def __init__(self, data: bytes | memoryview):
        self.rest = memoryview(data)

    def take(self, size: int) -> memoryview:
        """Read the next ``size`` bytes."""
        if size > len(self.rest):
            raise MalformedDataError("a length reaches beyond the data")
        chunk, self.rest = self.rest[:size], self.rest[size:]
        return chunk

    def number(self, size: int) -> int:
        """Read an unsigned big-endian integer of ``size`` bytes."""
        return int.from_bytes(self.take(size))

    def string(self) -> memoryview:
        """Read an SSH string: a 32-bit length prefix followed by that many bytes."""
        return self.take(self.number(4))


class DerElement(NamedTuple):
    """The tag and content of a single DER element."""

    tag: int
    content: memoryview


def detect_key_kind(data: bytes) -> str | None:
    """Return the private key kind if the entire input encodes a key, otherwise None."""
    if data.startswith(OPENSSH_MAGIC):
        detect = _detect_openssh_kind
    else:
        detect = _detect_der_kind if data[:1] == bytes([SEQUENCE]) else _detect_pgp_kind
    try:
        return detect(data)
    except MalformedDataError:
        return None


def detect_jwt_kind(parts: list[bytes]) -> str | None:
    """Classify a JSON Web Token from its decoded parts, or return None.

    The part sizes must match the algorithm declared in the header. Unsigned tokens grant no
    access, so they are not treated as secrets.
    """
    try:
        header = json.loads(parts[0])
    except (ValueError, RecursionError):
        return None
    if not (isinstance(header, dict) and isinstance(header.get("alg"), str)):
        return None
    match [len(part) for part in parts[1:]]:
        case [_, signature_size] if signature_size in SIGNATURE_BYTES.get(
            header["alg"], ()
        ):
            return "signed_token"
        case [_, iv_size, _, tag_size] if (iv_size, tag_size) == CIPHER_BYTES.get(
            str(header.get("enc"))
        ):
            return "encrypted_token"
    return None


def detect_jwk_kind(
    key_type: str, curve: str, members: Mapping[str, bytes]
) -> str | None:
    """Classify a private JSON Web Key (RFC 7517) from its decoded members, or return None."""
    sizes = {name: len(members.get(name, b"")) for name in "dkxyn"}
    if key_type == "oct":
        return "shared_key" if sizes["k"] >= MIN_SHARED_KEY_BYTES else None
    if required_members := {"EC": "dxy", "OKP": "dx"}.get(key_type):
        is_valid = all(
            sizes[name] == NAMED_CURVE_BYTES.get(curve) for name in required_members
        )
        return "ec_key" if is_valid else None
    if key_type != "RSA" or sizes["n"] < MIN_MODULUS_BYTES:
        return None
    modulus, private_exponent, p, q = (
        int.from_bytes(members.get(name, b"")) for name in "ndpq"
    )
    has_exponent = 2 * sizes["d"] > sizes["n"] and private_exponent < modulus
    return (
        "rsa_key" if has_exponent and ("p" not in members or modulus == p * q) else None
    )


def detect_putty_kind(
    algorithm: str, cipher: str, public_blob: bytes, private_blob: bytes
) -> str | None:
    """Classify a PuTTY key file from its headers and decoded sections, or return None."""
    try:
        if not private_blob or _parse_ssh_strings(public_blob)[:1] != [
            algorithm.encode()
        ]:
            return None
        if cipher != "none":
            return None if len(private_blob) % AES_BLOCK_BYTES else "encrypted_key"
        return "putty_key" if all(_parse_ssh_strings(private_blob)) else None
    except MalformedDataError:
        return None


def _parse_ssh_strings(data: bytes) -> list[memoryview]:
    """Parse the entire input as consecutive SSH strings."""
    reader, strings = ByteReader(data), []
    while reader.rest:
        strings.append(reader.string())
    return strings


def _parse_der_elements(data: bytes | memoryview) -> list[DerElement]:
    """Parse the entire input as consecutive DER elements."""
    reader, elements = ByteReader(data), []
    while reader.rest:
        tag, size = reader.take(2)
        if size >= 0x80:
            width = size - 0x80
            size = reader.number(width)
            if size < max(0x80, 256 ** (width - 1)):
                raise MalformedDataError("a length is not in its shortest form")
        elements.append(DerElement(tag, reader.take(size)))
    return elements


def _parse_der_sequence(data: bytes | memoryview) -> list[DerElement]:
    """Parse a single DER sequence, validate all nested lengths and return its fields."""
    stack = _parse_der_elements(data)
    if [element.tag for element in stack] != [SEQUENCE]:
        raise MalformedDataError("not a single sequence")
    fields = _parse_der_elements(stack[0].content)
    while stack:
        tag, content = stack.pop()
        if tag & DER_CONSTRUCTED_BIT:
            stack += _parse_der_elements(content)
    return fields


def _read_oid(sequence: DerElement) -> bytes:
    """Return the object identifier at the start of a sequence."""
    elements = _parse_der_elements(sequence.content)
    if not elements or elements[0].tag != OBJECT_ID:
        raise MalformedDataError("no identifier")
    return bytes(elements[0].content)


def _detect_der_kind(data: bytes) -> str | None:
    """Detect a PKCS #8 (RFC 5958) or PKCS #12 (RFC 7292) container, or a bare DER key."""
    fields = _parse_der_sequence(data)
    tags = [field.tag for field in fields]
    version = int.from_bytes(fields[0].content) if tags[:1] == [INTEGER] else None
    if tags[1:3] == [SEQUENCE, OCTET_STRING] and version in (0, 1):
        return _detect_wrapped_key_kind(_read_oid(fields[1]), fields[2].content)
    if tags == [SEQUENCE, OCTET_STRING] and _read_oid(fields[0]).startswith(
        PBE_OID_PREFIXES
    ):
        return "encrypted_key"
    if tags[1:2] == [SEQUENCE] and version == 3:
        return (
            "key_store"
            if _read_oid(fields[1]).startswith(CONTENT_TYPE_OID_PREFIX)
            else None
        )
    return _detect_bare_key_kind(fields)


def _detect_wrapped_key_kind(algorithm: bytes, key: memoryview) -> str | None:
    """Classify a PKCS #8 key, checking that it matches the algorithm its container declares."""
    if expected := {RSA: "rsa_key", EC_PUBLIC_KEY_OID: "ec_key"}.get(algorithm):
        return (
            expected
            if _detect_bare_key_kind(_parse_der_sequence(key)) == expected
            else None
        )
    tags_and_sizes = [
        (element.tag, len(element.content)) for element in _parse_der_elements(key)
    ]
    if algorithm in CURVE_KEY_BYTES:
        return (
            "ec_key"
            if tags_and_sizes == [(OCTET_STRING, CURVE_KEY_BYTES[algorithm])]
            else None
        )
    return "private_key" if len(tags_and_sizes) == 1 else None


def _detect_bare_key_kind(fields: list[DerElement]) -> str | None:
    """Detect an RSA (RFC 8017), DSA or elliptic curve (RFC 5915) key with consistent parameters."""
    values = [
        int.from_bytes(field.content) if field.tag == INTEGER else field
        for field in fields
    ]
    match values:
        case [
            0 | 1,
            int(modulus),
            int(),
            int(),
            int(p),
            int(q),
            int(),
            int(),
            int(),
            *other_primes,
        ]:
            is_valid = min(p, q) > 1 and (
                modulus % (p * q) == 0 if other_primes else modulus == p * q
            )
            return "rsa_key" if is_valid else None
        case [0, int(p), int(q), int(), int(), int(private_key)]:
            return "dsa_key" if 0 < private_key < q and p % q == 1 else None
        case [1, DerElement(tag, private_key), *_] if (
            tag == OCTET_STRING and 20 <= len(private_key) <= 72
        ):
            return "ec_key"
    return None


def _detect_openssh_kind(data: bytes) -> str | None:
    """Detect an OpenSSH key: cipher, KDF, public keys and a private section with equal checkints."""
    reader = ByteReader(data.removeprefix(OPENSSH_MAGIC))
    cipher = reader.string()
    _kdf_name = reader.string()
    _kdf_options = reader.string()
    key_types = [ByteReader(reader.string()).string() for _ in range(reader.number(4))]
    private_reader = ByteReader(reader.string())
    # Authenticated ciphers append a tag after the private section.
    if (
        not (key_types and private_reader.rest)
        or len(private_reader.rest) % 8
        or len(reader.rest) not in (0, 16)
    ):
        return None
    if cipher != b"none":
        return "encrypted_key"
    is_valid = (
        private_reader.number(4) == private_reader.number(4)
        and private_reader.string() == key_types[0]
    )
    return "openssh_key" if is_valid else None


def _detect_pgp_kind(data: bytes) -> str | None:
    """Detect an OpenPGP key: the entire input must parse as packets, starting with a secret key."""
    reader = ByteReader(data)
    tag, body = _read_pgp_packet(reader)
    version = body.number(1)
    _created = body.number(4)
    algorithm = body.number(1)
    if (
        tag != PGP_SECRET_KEY
        or version not in PGP_VERSIONS
        or algorithm not in PGP_ALGORITHMS
    ):
        return None
    while reader.rest:
        _read_pgp_packet(reader)
    return "pgp_key"


def _read_pgp_packet(reader: ByteReader) -> tuple[int, ByteReader]:
    header_byte = reader.number(1)
    if header_byte < 0x80:
        raise MalformedDataError("not a packet")
    if header_byte < 0xC0:
        return header_byte >> 2 & 0x0F, ByteReader(
            reader.take(reader.number(1 << (header_byte & 0b11)))
        )
    size = reader.number(1)
    if size == 0xFF:
        size = reader.number(4)
    elif size >= 192:
        size = (size - 192 << 8) + reader.number(1) + 192
    return header_byte & 0x3F, ByteReader(reader.take(size))
