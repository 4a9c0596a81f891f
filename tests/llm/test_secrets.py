"""Secrets against plain pattern searches. All credentials here are made up for these tests."""

from __future__ import annotations

import random
import re
import zlib
from hashlib import sha256

from tripscope.llm import secrets

PLAIN = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.ASCII | re.IGNORECASE), lambda m: len(m[2]) >= 6),
    ("access", re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    ("hex", re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 24),
]
ODD = [None, "", " ", "PASSWORD = 'abc123'", "password: secret=abcdef token=x", "İ token=abcdefg İ", "toKen=abcdef",
       "ſecret=abcdef", "AKIA" + "Z" * 16, "akia" + "Z" * 16, "AKIA" + "Z" * 15, "0123456789abcdef" * 2,
       "ABCD" + "a" * 24, "a" * 23, "a" * 100_000, "x " * 50_000 + "secret = 'x.y-z/='", "api_key=api_key=apikey"]


def plain_spans(text):
    return [(name, m.start(), m.end()) for name, pattern, ok in PLAIN for m in pattern.finditer(text or "") if ok(m)]


def with_sum(prefix, body):
    number, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        number, digit = divmod(number, 62)
        digits = secrets.BASE62[digit] + digits
    return prefix + body + digits


def base58(raw):
    number, out = int.from_bytes(raw, "big"), ""
    while number:
        number, digit = divmod(number, 58)
        out = secrets.BASE58[digit] + out
    return out


def test_base_kinds_equal_plain_searches(spark):
    rng = random.Random(4)
    parts = ["token", "secret", "=", ":", " ", "'", "abcdef", "AKIA", "0F", "deadbeef", "ZZ99", "é", "İ", "api_key", "\n"]
    texts = ODD + ["".join(rng.choice(parts) for _ in range(40)) for _ in range(400)]
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, secrets string")
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in secrets.find_secrets(rows).collect()}
    order = {name: i for i, (name, *_) in enumerate(PLAIN)}
    assert got == {i: sorted(plain_spans(t), key=lambda s: (s[1], order[s[0]])) for i, t in enumerate(texts)}


def test_checksums_decide(spark):
    body = "aB3" * 10
    right, wrong = with_sum("ghp_", body), with_sum("ghp_", body)[:-1] + "!"
    off = right[:-1] + ("0" if right[-1] != "0" else "1")
    payload = bytes.fromhex("0488ade4") + bytes(range(74))
    wallet = base58(payload + sha256(sha256(payload).digest()).digest()[:4])
    spans = secrets.Scanner().spans
    name = lambda text: [(secrets.KINDS[i].name, start, end) for start, i, end in spans(text)]
    assert name(f"x {right}.") == [("github", 2, 42)]
    assert name(with_sum("npm_", body)) == [("npm", 0, 40)]
    assert name(wallet) == [("wallet", 0, 111)]
    assert not name(off) and not name(wrong) and not name(right + "a") and not name(wallet[:-1] + "1")


def test_rows_without_an_id_and_repeated_rows_keep_their_own_secrets(spark):
    rows = [(None, "token=abcdef"), (None, "plain"), (1, "token=abcdef"), (1, "token=abcdef"), (1, None)]
    got = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, len(r.secrets)) for r in got) == [(0, 0), (0, 1), (1, 0), (1, 1), (1, 1)]
    assert secrets.find_secrets(spark.createDataFrame([], "doc_id long, text string")).collect() == []
