"""Detect and redact secrets, using regexes for distinctive formats and validation for the rest.

Long base64 or hex strings are mostly harmless, such as images and checksums. To avoid false
positives, they are decoded and only reported if they parse as a private key or a signed token.
"""

import re
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from clientloom.llm.key_formats import (
    from_base64,
    detect_private_key,
    detect_signed_token,
)
from clientloom.operators.sizes import ensure_parallelism

Span = tuple[str, int, int]

PATTERN_KINDS = ("assign", "access", "hex")
REDACTED = "[REDACTED]"

_ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_MIN_VALUE_CHARS = 6
_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX_KEY = re.compile(r"[0-9a-f]{24,}")

_BASE64 = "A-Za-z0-9+/_-"
# Separator between the lines of a key: a literal or JSON-escaped newline, plus any indentation.
_LINE_BREAK = r"[ \t]*+(?:\r?\n|(?:\\r)?\\n)[ \t]*+"
_LINE = re.compile(rf"(?:\\[rn])*+([{_BASE64}]++={{0,2}})")
_ENCODED = re.compile(
    rf"(?:(?<![\\{_BASE64}])|(?<=\\n))[{_BASE64}]{{40,}}+"
    rf"(?:(?:{_LINE_BREAK}| )[{_BASE64}]{{40,}}+)*+(?:(?:{_LINE_BREAK}| )[A-Za-z0-9+/]++)?={{0,2}}"
)
_HEX_DIGITS = re.compile(r"(?:0x)?((?:[0-9a-fA-F]{2}){20,})")
_TOKEN = re.compile(r"(?<![\w-])e[wy][\w-]{10,}+(?:\.[\w-]*+){2,4}", re.ASCII)
_ARMOUR_START = re.compile(rf"-----BEGIN [A-Z ]{{1,40}}-----(?:{_LINE_BREAK}| )\Z")
_ARMOUR_END = re.compile(rf"(?:{_LINE_BREAK}| )-----END [A-Z ]{{1,40}}-----")
_ARMOUR_CHARS = 100
# Prefixes of a base64-encoded DER sequence or OpenSSH key, and of a hex-encoded DER sequence.
_KEY_PREFIXES = ("M", "b3BlbnNzaC1r", "30", "0x30")
_MAX_KEY_LINES = 512
_MAX_DECODE_DEPTH = 2
# Prefilter: every finding contains a match. Arrow evaluates it far faster than a scan in Python.
_ANY_CANDIDATE = rf"(?i:passw|secret|token|api_?key)|AKIA|[0-9a-f]{{24}}|[{_BASE64}]{{40}}|e[wy][\w-]{{10,}}\.\S"
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def _find_pattern_spans(text: str) -> Iterator[Span]:
    for match in _ASSIGNMENT.finditer(text):
        if len(match[2]) >= _MIN_VALUE_CHARS:
            yield "assign", *match.span()
    for kind, pattern in (("access", _ACCESS_KEY), ("hex", _HEX_KEY)):
        yield from ((kind, *match.span()) for match in pattern.finditer(text))


def _decode_lines(lines: list[re.Match]) -> tuple[bytes, float]:
    """Decode hex or base64 lines, returning the bytes and the encoding's characters per byte."""
    encoded = "".join(line[1] for line in lines).rstrip("=")
    if hex_match := _HEX_DIGITS.match(encoded):
        return bytes.fromhex(hex_match[1]), 2
    return from_base64(encoded[:-1] if len(encoded) % 4 == 1 else encoded), 4 / 3


def _find_key_spans(text: str, lines: list[re.Match]) -> Iterator[Span]:
    """Yield the spans of private keys starting at any of the lines, including any PEM armour."""
    for index, line in enumerate(lines):
        if not line[1].startswith(_KEY_PREFIXES):
            continue
        data, chars_per_byte = _decode_lines(lines[index : index + _MAX_KEY_LINES])
        if key := detect_private_key(data):
            kind = key[0]
            remaining_chars = key[1] * chars_per_byte
            for last_line in islice(lines, index, None):
                if (remaining_chars := remaining_chars - len(last_line[1])) <= 0:
                    break
            start, end = line.start(1), last_line.end(1)
            header = _ARMOUR_START.search(text, max(start - _ARMOUR_CHARS, 0), start)
            footer = _ARMOUR_END.match(text, end)
            yield kind, header.start() if header else start, (
                footer.end() if footer else end
            )


def _find_validated_spans(
    text: str, max_depth: int = _MAX_DECODE_DEPTH
) -> Iterator[Span]:
    """Yield the spans of tokens, keys and encoded text containing them (as in Kubernetes YAML)."""
    for match in _TOKEN.finditer(text):
        parts = match[0].split(".")
        if token := detect_signed_token(parts):
            yield token[0], match.start(), match.start() + len(
                ".".join(parts[: token[1]])
            )
    for match in _ENCODED.finditer(text):
        lines = list(_LINE.finditer(text, *match.span()))
        yield from _find_key_spans(text, lines)
        if max_depth:
            yield from islice(_find_encoded_spans(lines, max_depth - 1), 1)


def _find_encoded_spans(lines: list[re.Match], max_depth: int) -> Iterator[Span]:
    """Decode and scan the lines, first without the last one, which may be an unrelated word."""
    for block in filter(None, [lines[:-1], lines]):
        for kind, _, _ in _find_validated_spans(
            _decode_lines(block)[0].decode("latin-1"), max_depth
        ):
            yield kind, block[0].start(1), block[-1].end(1)


def find_secrets(text: str) -> list[Span]:
    """Return the kind, start and exclusive end of every secret, with offsets in code points.

    Spans are sorted by start. Ties follow ``PATTERN_KINDS`` order, with validated secrets last.
    """
    return sorted(
        [*_find_pattern_spans(text), *_find_validated_spans(text)],
        key=lambda span: span[1],
    )


def _candidate_mask(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, _ANY_CANDIDATE).fill_null(False)


def secret_spans(text: Column | str) -> Column:
    """Apply :func:`find_secrets` to a column, returning an array of structs (empty for null)."""

    @F.arrow_udf(from_arrow_type(_SPANS_TYPE))
    def find_spans(texts: pa.Array) -> pa.Array:
        rows = zip(texts, _candidate_mask(texts).to_pylist())
        return pa.array(
            [
                find_secrets(t.as_py()) if is_candidate else []
                for t, is_candidate in rows
            ],
            _SPANS_TYPE,
        )

    return find_spans(text)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and the ``secrets`` in its ``text``, as kind, start and end.

    Matched by regex: ``assign`` (a name such as password with a value of six or more characters;
    the span includes the name), ``access`` (a cloud access key ID) and ``hex`` (24 or more
    lower-case hex digits).
    Validated by parsing: ``rsa_key``, ``dsa_key``, ``ec_key``, ``pkcs8_key``, ``encrypted_key``,
    ``openssh_key``, ``jwt`` and ``jwe``. Spans of different kinds may overlap.

    Null or empty text has no secrets, and long text is not truncated. Each input row produces one
    output row, including duplicates and rows with a null ID. Large inputs are not shuffled.
    """
    input_df = ensure_parallelism(docs.select("doc_id", "text"), "doc_id")
    return input_df.select("doc_id", secret_spans("text").alias("secrets"))


def _redact_text(text: str, mask: str) -> str:
    parts, cursor = [], 0
    for _, start, end in find_secrets(text):
        if start >= cursor:
            parts += text[cursor:start], mask
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def redact_secrets(docs: DataFrame, mask: str = REDACTED) -> DataFrame:
    """Replace every secret in ``text`` with ``mask``, merging overlapping spans into one.

    Null text, text without secrets and all other columns are unchanged.
    """

    @F.arrow_udf("string")
    def redact_batch(texts: pa.Array) -> pa.Array:
        is_candidate = _candidate_mask(texts)
        redacted = [
            _redact_text(text.as_py(), mask) for text in texts.filter(is_candidate)
        ]
        return pc.replace_with_mask(texts, is_candidate, pa.array(redacted, texts.type))

    return docs.withColumn("text", redact_batch("text"))
