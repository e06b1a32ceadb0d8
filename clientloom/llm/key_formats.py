"""Detect private keys and signed tokens by validating their structure."""

import base64
import binascii
import json

_INTEGER = 0x02
_OCTETS = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
# OID prefixes of the password-based encryption schemes in PKCS #5 and PKCS #12.
_ENCRYPTION_IDS = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)
_OPENSSH_MAGIC = b"openssh-key-v1\0"
_MAX_FIELDS = 10
_MIN_KEY_BYTES = 16
# Token signature length in bytes, by algorithm. RSA signatures are as long as their key.
_SIGNATURE_BYTES = {
    "HS256": 32,
    "HS384": 48,
    "HS512": 64,
    "ES256": 64,
    "ES384": 96,
    "ES512": 132,
}
_MIN_SIGNATURE_BYTES = 64


def from_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, padded or not. Return empty bytes for invalid input."""
    unpadded = text.rstrip("=")
    try:
        return base64.b64decode(
            unpadded + "=" * (-len(unpadded) % 4), altchars="-_", validate=True
        )
    except binascii.Error:
        return b""


def _parse_der_field(data: bytes, start: int) -> tuple[int, bytes, int]:
    """Return a DER field's tag, content and end offset. Raise ValueError if it is truncated."""
    tag, length = data[start : start + 2]
    start += 2
    if length & 0x80:
        length, start = (
            int.from_bytes(data[start : start + length - 0x80]),
            start + length - 0x80,
        )
    if start + length > len(data):
        raise ValueError("A field is longer than what holds it")
    return tag, data[start : start + length], start + length


def _parse_der_fields(data: bytes) -> list[tuple[int, bytes]]:
    """Parse the entire content of a key's DER sequence into at most ``_MAX_FIELDS`` fields."""
    fields, offset = [], 0
    while offset < len(data):
        tag, content, offset = _parse_der_field(data, offset)
        fields.append((tag, content))
        if len(fields) > _MAX_FIELDS:
            raise ValueError("No key has so many fields")
    return fields


def _der_key_kind(content: bytes) -> str | None:
    tags, values = zip(*_parse_der_fields(content))
    if tags[:2] == (_SEQUENCE, _OCTETS):
        scheme_tag, scheme, _ = _parse_der_field(values[0], 0)
        is_encrypted = scheme_tag == _OBJECT_ID and scheme.startswith(_ENCRYPTION_IDS)
        return "encrypted_key" if is_encrypted else None
    if tags[0] != _INTEGER or values[0] not in (b"\0", b"\1"):
        return None
    if max(map(len, values)) < _MIN_KEY_BYTES:
        return None
    if tags[1:3] == (_SEQUENCE, _OCTETS):
        algorithm = _parse_der_fields(values[1])
        key = _parse_der_fields(values[2])
        return (
            "pkcs8_key" if algorithm and algorithm[0][0] == _OBJECT_ID and key else None
        )
    if tags[1:2] == (_OCTETS,) and set(tags[2:]) <= {0xA0, 0xA1}:
        return "ec_key"
    return {(_INTEGER,) * 9: "rsa_key", (_INTEGER,) * 6: "dsa_key"}.get(tags[:9])


def _openssh_key_end(data: bytes) -> int:
    """Return an OpenSSH key's end offset, past three strings, the public keys and the private part."""

    def skip_strings(offset: int, n_strings: int) -> int:
        for _ in range(n_strings):
            offset += 4 + int.from_bytes(data[offset : offset + 4])
            if offset > len(data):
                raise ValueError("A string is longer than the file")
        return offset

    offset = skip_strings(len(_OPENSSH_MAGIC), 3)
    n_keys = int.from_bytes(data[offset : offset + 4])
    if not n_keys:
        raise ValueError("The file holds no key")
    return skip_strings(offset + 4, n_keys + 1)


def detect_private_key(data: bytes) -> tuple[str, int] | None:
    """Return the kind and length of the private key at the start of ``data``, or None.

    All nested lengths must be consistent. Public keys and certificates are not secrets, so they
    return None.
    """
    try:
        if data.startswith(_OPENSSH_MAGIC):
            return "openssh_key", _openssh_key_end(data)
        tag, content, end = _parse_der_field(data, 0)
        kind = _der_key_kind(content) if tag == _SEQUENCE else None
    except ValueError:
        return None
    return (kind, end) if kind else None


def detect_signed_token(parts: list[str]) -> tuple[str, int] | None:
    """Return the kind and part count of the token starting the dot-separated ``parts``, or None.

    The header must be JSON that names an algorithm, and any signature's length must match it.
    """
    try:
        header = json.loads(from_base64(parts[0]))
    except (ValueError, RecursionError):
        return None
    algorithm = header.get("alg") if isinstance(header, dict) else None
    if not isinstance(algorithm, str) or algorithm.lower() == "none":
        return None
    if "enc" in header:
        is_complete = len(parts) >= 5 and all(map(from_base64, parts[2:5]))
        return ("jwe", 5) if is_complete else None
    length = len(from_base64(parts[2]))
    expected = _SIGNATURE_BYTES.get(algorithm, max(length, _MIN_SIGNATURE_BYTES))
    return ("jwt", 3) if length == expected else None
