"""Secrets in texts: passwords, access keys, hex strings, private keys and
signed tokens.

The first three are told by their looks.  Private keys and tokens are only
reported once their encoding is confirmed: the base64 or hex text is decoded,
every length in it must lead exactly to the next field, and the fields must be
those of a key, or the header of a token must name its algorithm.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "key", "token")

_ASSIGN = re.compile(r"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_ASSIGNED = 12  # characters that an assigned value has at least

# Keys start with a list or the name of their format.  In base64 they may be
# wrapped into lines, also by escaped line feeds.
_HEX_KEY = re.compile(r"(?<![0-9A-Fa-f])(?:30|6[Ff]70)(?:[0-9A-Fa-f]{2}){30,}")
_BREAK = r"\r?\n|(?:\\r)?\\n"
_BASE64_KEY = re.compile(rf"(?<![A-Za-z0-9+/])(?:M|b3BlbnNz)[A-Za-z0-9+/]{{30,}}(?:(?:{_BREAK})[A-Za-z0-9+/]+)*")
_BASE64_PART = re.compile(rf"{_BREAK}|([A-Za-z0-9+/])")
_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]*)\.([A-Za-z0-9_-]*)"
                    r"(?:\.([A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+))?(?![A-Za-z0-9_-])")
_OPENSSH = b"openssh-key-v1\0"
# Types of fields in a key: whole number, octets, object name, list, and two tagged ones.
_INTEGER, _OCTETS, _NAME, _LIST, _TAG_0, _TAG_1 = 0x02, 0x04, 0x06, 0x30, 0xA0, 0xA1


def _decoded(text: str) -> bytes:
    """Base64 in either alphabet, without padding; an odd last character is
    not part of it."""
    plain = text.translate({0x2D: "+", 0x5F: "/"})
    plain = plain[:-1] if len(plain) % 4 == 1 else plain
    return base64.b64decode(plain + "=" * (-len(plain) % 4))


def _fields(data: bytes) -> list[tuple[int, bytes]] | None:
    """(type, content) of the fields that fill ``data`` exactly."""
    fields, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        kind, size, at = data[at], data[at + 1], at + 2
        if size >= 0x80:  # the low bits count the bytes of the length
            width, size = size - 0x80, int.from_bytes(data[at:at + size - 0x80], "big")
            at += width
            if not 1 <= width <= 4 or size < 0x80:
                return None
        if at + size > len(data):
            return None
        fields.append((kind, data[at:at + size]))
        at += size
    return fields


def _is_algorithm(content: bytes) -> bool:
    parts = _fields(content)
    return bool(parts) and parts[0][0] == _NAME


def _is_der_key(content: bytes) -> bool:
    """RSA keys with their factors, elliptic-curve keys, and either of them or
    others in a plain or encrypted envelope."""
    fields = _fields(content)
    if not fields:
        return False
    kinds = [kind for kind, _ in fields]
    if kinds[:9] == [_INTEGER] * 9:
        modulus, p, q = (int.from_bytes(fields[k][1], "big") for k in (1, 4, 5))
        return modulus == p * q > 1
    if kinds[:3] == [_INTEGER, _LIST, _OCTETS]:
        return _is_algorithm(fields[1][1])
    if kinds == [_LIST, _OCTETS]:
        return _is_algorithm(fields[0][1])
    return (kinds[:2] == [_INTEGER, _OCTETS] and fields[0][1] == b"\x01" and len(fields[1][1]) >= 16
            and set(kinds[2:]) <= {_TAG_0, _TAG_1})


def _openssh_key_length(data: bytes) -> int:
    """Three texts, a count, as many public keys, and the private part, each
    after its length."""
    number = lambda at: int.from_bytes(data[at:at + 4], "big")
    at = len(_OPENSSH)
    for _ in range(3):
        at += 4 + number(at)
    left, at = number(at) + 1, at + 4
    while left and at + 4 <= len(data):
        left, at = left - 1, at + 4 + number(at)
    return 0 if left or at > len(data) else at


def private_key_length(data: bytes) -> int:
    """The bytes of the private key that ``data`` starts with, or 0."""
    if data.startswith(_OPENSSH):
        return _openssh_key_length(data)
    if len(data) < 2 or data[0] != _LIST:
        return 0
    width = max(0, data[1] - 0x80)
    start = 2 + width
    end = start + (int.from_bytes(data[2:start], "big") if width else data[1])
    return end if width <= 4 and end <= len(data) and _is_der_key(data[start:end]) else 0


def _key_spans(text: str) -> Iterator[tuple[str, int, int]]:
    for match in _HEX_KEY.finditer(text):
        if size := private_key_length(bytes.fromhex(match[0])):
            yield "key", match.start(), match.start() + 2 * size
    for match in _BASE64_KEY.finditer(text):
        parts = [part for part in _BASE64_PART.finditer(match[0]) if part[1]]
        if size := private_key_length(_decoded("".join(part[1] for part in parts))):
            end = match.start() + parts[-(-size * 4 // 3) - 1].end()
            yield "key", match.start(), end + len(re.match("={0,2}", text[end:end + 2])[0])


def _object(part: str) -> dict | None:
    """The JSON object that a part of a token encodes."""
    try:
        found = json.loads(_decoded(part))
    except (ValueError, RecursionError):
        return None
    return found if isinstance(found, dict) else None


def _is_token(match: re.Match) -> bool:
    """A header that names an algorithm, with claims and a signature, or with
    an encrypted content."""
    header = _object(match[1])
    if not header or not isinstance(header.get("alg"), str):
        return False
    if match[4]:
        return isinstance(header.get("enc"), str)
    return header["alg"].lower() != "none" and len(match[3]) >= 40 and _object(match[2]) is not None


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the secrets in ``text``, by start and kind."""
    spans = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= _ASSIGNED]
    spans += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in _HEX.finditer(text)]
    spans += _key_spans(text)
    spans += [("token", *m.span()) for m in _TOKEN.finditer(text) if _is_token(m)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id`` and ``spans``, an array of
    (kind, start, end) in characters, end exclusive, by start and kind.

    Spans of different kinds may overlap.  A NULL text counts as empty.
    """
    kinds = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), span)) for span in secret_spans(text.as_py() or "")]
                     for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kinds)], names=["doc_id", "spans"])

    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        scan, "doc_id bigint, spans array<struct<kind: string, start: bigint, end: bigint>>")


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
