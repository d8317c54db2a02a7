"""Secret scans on credentials that are made up for these tests."""

from __future__ import annotations

import base64
import json
import random
import re

import pytest
from pyspark.sql import functions as F

from tessera.llm.secret_scan import find_secrets, secret_spans


def _field(kind, content):
    size = len(content)
    length = bytes([size]) if size < 128 else bytes([0x80 + (size.bit_length() + 7) // 8]) + size.to_bytes(
        (size.bit_length() + 7) // 8, "big")
    return bytes([kind]) + length + content


def _number(value):
    return _field(2, value.to_bytes(value.bit_length() // 8 + 1, "big"))


P, Q = 2**521 - 1, 2**607 - 1
RSA = _field(0x30, b"".join(map(_number, [0, P * Q, 65537, 12345, P, Q, 3, 4, 5])))
WRONG_FACTORS = _field(0x30, b"".join(map(_number, [0, P * Q + 2, 65537, 12345, P, Q, 3, 4, 5])))
CURVE = _field(0x30, _number(1) + _field(4, b"k" * 32) + _field(0xA0, _field(6, b"\x2a\x86\x48")))
ENVELOPE = _field(0x30, _number(0) + _field(0x30, _field(6, b"\x2a\x86\x48") + _field(5, b"")) + _field(4, RSA))


def _text(*parts):
    return b"".join(len(p).to_bytes(4, "big") + p for p in parts)


OPENSSH = b"openssh-key-v1\0" + _text(b"none", b"none", b"") + b"\0\0\0\1" + _text(b"public" * 9, b"private" * 20)


def _lines(data, width=64, end="\n"):
    text = base64.b64encode(data).decode()
    return end.join(text[i:i + width] for i in range(0, len(text), width))


def _part(value):
    return base64.urlsafe_b64encode(json.dumps(value).encode()).decode().rstrip("=")


def _found(text, kind):
    return [text[a:b] for k, a, b in secret_spans(text) if k == kind]


@pytest.mark.parametrize("data", [RSA, CURVE, ENVELOPE, OPENSSH])
def test_keys_are_found_in_any_encoding(data):
    for written in (_lines(data), _lines(data, 10_000), _lines(data, 70, "\r\n"), _lines(data, 64, "\\n"), data.hex(),
                    data.hex().upper()):
        assert _found(f"é -----BEGIN KEY-----\n{written}\n-----END KEY-----", "key") == [written]
        assert _found(f"{written}\nand more words", "key") == [written]
        assert not _found(written[:len(written) * 2 // 3], "key")


def test_lookalikes_are_no_keys():
    broken = bytearray(RSA)
    broken[5] += 1  # a length that leads into the next field
    for data in (WRONG_FACTORS, bytes(broken), b"0" * 90, bytes(range(48, 200)), OPENSSH[:-9], _field(0x30, b"")):
        assert not _found(base64.b64encode(data).decode(), "key")
        assert not _found(data.hex(), "key")


def test_tokens_need_an_algorithm_and_a_signature():
    signature = "A" * 43
    good = f"{_part({'alg': 'HS256', 'typ': 'JWT'})}.{_part({'sub': 'made up'})}.{signature}"
    sealed = f"{_part({'alg': 'RSA-OAEP', 'enc': 'A256GCM'})}.key.{'b' * 16}.content.tag"
    assert _found(f"Bearer {good}, {sealed}.", "token") == [good, sealed]
    for header, claims, end in (({"alg": "none"}, {"a": 1}, signature), ({"typ": "JWT"}, {"a": 1}, signature),
                                ({"alg": "HS256"}, [1], signature), ({"alg": "HS256"}, {"a": 1}, "short")):
        assert not _found(f"{_part(header)}.{_part(claims)}.{end}", "token")
    assert not _found("eyJub3QganNvbg.eyJub3QganNvbg." + signature, "token")


def _plain_spans(text):
    """Passwords, access keys and hex strings, each pattern taken literally."""
    value = r"[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
    names = "|".join("".join(f"[{c}{c.upper()}]" for c in name) for name in
                     ("password", "passwd", "secret", "token", "apikey", "api~key")).replace("[~~]", "_")
    spans = [("assign", m.start(), m.end()) for m in re.finditer(f"({names}){value}", text) if len(m[2]) >= 12]
    spans += [("access", m.start(), m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    spans += [("hex", m.start(), m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(spans, key=lambda s: (s[1], ("assign", "access", "hex").index(s[0])))


def test_plain_kinds_equal_their_patterns():
    rng = random.Random(2)
    parts = ["password", "PassWd", "token", "ſecret", "api_key", "APIKEY", "secret", "=", ": ", "' = \"", "AKIA", "B7" * 7,
             "0af9" * 4, "0af9" * 3, "value.of-12+", "é", " ", "x", "\n"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(12))
        assert [s for s in secret_spans(text) if s[0] not in ("key", "token")] == _plain_spans(text)


def test_every_row_gets_its_spans(spark):
    long = "word " * 400_000 + "token=" + "a" * 16
    rows = [(1, "password: hunter2hunter2", "clash"), (2, None, "clash"), (2, "", None), (None, long, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, spans string").coalesce(1)
    assert [(r.doc_id, [tuple(s) for s in r.spans]) for r in find_secrets(docs).collect()] == [
        (1, [("assign", 0, 24)]), (2, []), (2, []),
        (None, [("assign", 2_000_000, 2_000_022), ("hex", 2_000_006, 2_000_022)])]
    assert find_secrets(docs.where(F.lit(False))).count() == 0
