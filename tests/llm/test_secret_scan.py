"""Tests for pattern-based and structural secret detection, including false positives.

All keys, tokens and passwords here are synthetic test data built from seeded random bytes.
"""

import base64
import hashlib
import json
import random
import re
import textwrap

import pytest
from hypothesis import given
from hypothesis import strategies as st

from clientloom.llm.key_formats import detect_private_key
from clientloom.llm.queries import secret_findings
from clientloom.llm.secret_scan import (
    PATTERN_KINDS,
    find_secrets,
    redact_secrets,
    scan_secrets,
)
from tests.llm.corpora import documents, with_edge_case_rows
from tests.support.rows import assert_same_rows

noise = random.Random(1).randbytes


def encode_der(tag: int, *parts: bytes) -> bytes:
    content = b"".join(parts)
    length = (
        bytes([len(content)])
        if len(content) < 128
        else b"\x82" + len(content).to_bytes(2)
    )
    return bytes([tag]) + length + content


def encode_ssh_strings(*strings: bytes) -> bytes:
    return b"".join(len(string).to_bytes(4) + string for string in strings)


def encode_base64(data: bytes) -> str:
    return base64.b64encode(data).decode()


def encode_pem(data: bytes, line_break: str = "\n") -> str:
    lines = ["-----BEGIN PRIVATE KEY-----", *textwrap.wrap(encode_base64(data), 64)]
    return line_break.join([*lines, "-----END PRIVATE KEY-----"])


def encode_jwt(header: object, *parts: bytes) -> str:
    encoded = map(base64.urlsafe_b64encode, [json.dumps(header).encode(), *parts])
    return ".".join(part.decode().rstrip("=") for part in encoded)


RSA_ALGORITHM_ID = encode_der(
    0x30, encode_der(6, bytes.fromhex("2a864886f70d010101")), encode_der(5)
)
RSA_KEY = encode_der(
    0x30, encode_der(2, b"\0"), *(encode_der(2, noise(64)) for _ in range(8))
)
EC_KEY = encode_der(
    0x30,
    encode_der(2, b"\1"),
    encode_der(4, noise(32)),
    encode_der(0xA0, encode_der(6, noise(8))),
)
PKCS8_KEY = encode_der(
    0x30, encode_der(2, b"\0"), RSA_ALGORITHM_ID, encode_der(4, RSA_KEY)
)
ED25519_KEY = encode_der(
    0x30,
    encode_der(2, b"\0"),
    encode_der(0x30, encode_der(6, b"+ep")),
    encode_der(4, encode_der(4, noise(32))),
)
ENCRYPTED_KEY = encode_der(
    0x30,
    encode_der(0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d"))),
    encode_der(4, noise(99)),
)
OPENSSH_KEY = (
    b"openssh-key-v1\0"
    + encode_ssh_strings(b"none", b"none", b"")
    + b"\0\0\0\1"
    + encode_ssh_strings(noise(51), noise(90))
)
SIGNED_JWT = encode_jwt({"alg": "HS256"}, b'{"sub":"nobody"}', noise(32))

VALID_SECRETS = [
    ("rsa_key", encode_pem(RSA_KEY)),
    ("rsa_key", encode_pem(RSA_KEY, "\r\n    ")),
    ("rsa_key", encode_pem(RSA_KEY, " ")),
    ("pkcs8_key", encode_pem(PKCS8_KEY, "\\n")),
    ("pkcs8_key", encode_base64(ED25519_KEY)),
    ("ec_key", encode_base64(EC_KEY)),
    ("ec_key", EC_KEY.hex()),
    ("ec_key", EC_KEY.hex().upper()),
    ("encrypted_key", encode_pem(ENCRYPTED_KEY)),
    ("openssh_key", encode_pem(OPENSSH_KEY)),
    ("rsa_key", encode_base64(encode_pem(RSA_KEY).encode())),
    ("jwt", SIGNED_JWT),
    ("jwt", encode_base64(f"Bearer {SIGNED_JWT}".encode())),
    ("jwt", encode_jwt({"alg": "RS256"}, b"{}", noise(256))),
    (
        "jwe",
        encode_jwt(
            {"alg": "dir", "enc": "A256GCM"}, b"", noise(12), noise(40), noise(16)
        ),
    ),
]
INVALID_SECRETS = [
    encode_pem(RSA_KEY[:-20]),
    encode_pem(RSA_KEY[:8] + b"\x7f" + RSA_KEY[9:]),
    encode_pem(noise(600)),
    encode_pem(encode_der(0x30, RSA_ALGORITHM_ID, encode_der(3, noise(140)))),
    encode_pem(OPENSSH_KEY[:-1]),
    encode_base64(b"\x89PNG" + noise(3000)),
    encode_jwt({"alg": "HS256"}, b"{}", noise(20)),
    encode_jwt({"alg": "none", "typ": "JWT"}, b"{}", b""),
    encode_jwt({"name": "no algorithm"}, b"{}", noise(32)),
    "ewwwwwwwwwwwwwww.example.com",
]
PATTERN_MATCH_TEXTS = [
    "😀 PassWord = 'hunter22' and api_key:abcdef, APIKEY\":\"x/y+z=1 secret=short",
    "token=a token=token=abcdef ſecret=abcdef toKen=abcdef token\t=abcdef",
    f"AKIA{'A1' * 8} AKIA{'B' * 15} xAKIAAKIA{'C' * 12}",
    f"{'a1' * 12} {'b' * 23} {'F' * 30} token = \"{'0f' * 20}\"",
]


@pytest.mark.parametrize("kind, secret", VALID_SECRETS)
@pytest.mark.parametrize(
    "before, after", [("", ""), ("é is ", " and more. Text"), ('k="', '",')]
)
def test_detects_structured_secrets_with_exact_spans(kind, secret, before, after):
    spans = [
        span
        for span in find_secrets(before + secret + after)
        if span[0] not in PATTERN_KINDS
    ]
    assert spans == [(kind, len(before), len(before + secret))]


@pytest.mark.parametrize("text", INVALID_SECRETS)
def test_invalid_secrets_are_not_reported(text):
    assert find_secrets(text) == []


@given(st.binary(max_size=40), st.integers(0, 60))
def test_corrupted_keys_do_not_raise(corrupt_bytes, offset):
    for key in (PKCS8_KEY, ENCRYPTED_KEY, OPENSSH_KEY):
        detection = detect_private_key(
            key[:offset] + corrupt_bytes + key[offset + len(corrupt_bytes) :]
        )
        assert detection is None or detection[1] <= len(key)


def reference_pattern_scan(doc_id: int | None, text: str | None) -> dict:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = {
        "assign": (assignment_pattern, 2, 6),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    spans = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(rules.items())
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    return {
        "doc_id": doc_id,
        **{f"n_{kind}": sum(span[2] == kind for span in spans) for kind in rules},
        "base_sha256": hashlib.sha256(serialized_spans.encode()).hexdigest(),
        "spans": ",".join(
            ":".join(map(str, span)) for span in find_secrets(text or "")
        ),
    }


def test_secret_findings_match_reference(spark, tmp_path):
    rows = with_edge_case_rows(
        [
            *PATTERN_MATCH_TEXTS,
            *INVALID_SECRETS,
            *(secret for _, secret in VALID_SECRETS),
        ]
    )
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(
        secret_findings(spark, tmp_path), (reference_pattern_scan(*row) for row in rows)
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    text = f"a token={'0f' * 20} b {encode_pem(RSA_KEY)} é {SIGNED_JWT}"
    redacted_text = "a [REDACTED] b [REDACTED] é [REDACTED]"
    input_df, expected_df = (
        documents(spark, with_edge_case_rows([content]))
        for content in (text, redacted_text)
    )
    assert_same_rows(
        redact_secrets(input_df), expected_df.replace("a" * 20_000, "[REDACTED]")
    )


def test_scan_secrets_handles_empty_input(spark):
    assert scan_secrets(documents(spark, [])).isEmpty()
