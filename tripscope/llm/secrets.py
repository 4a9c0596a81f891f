"""Passwords, keys and tokens that documents give away.

One pass of an Aho-Corasick automaton finds the places where a secret could
begin. Only there are the kinds' patterns tried, anchored to the place. Kinds
whose format embeds a checksum count only if it is right, so invented examples
and strings that merely look alike stay out.
"""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256
from itertools import product

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
#: Digits and letters without 0, O, I and l, which look alike.
BASE58 = "".join(c for c in BASE62 if c not in "0OIl")


def crc32_is_right(match: re.Match) -> bool:
    """Whether the last six base-62 digits are the CRC-32 of the random part before them."""
    body, digits = match["body"], match["sum"]
    number = 0
    for c in digits:
        number = number * 62 + BASE62.index(c)
    return number == zlib.crc32(body.encode())


def base58_is_right(match: re.Match) -> bool:
    """Whether the last four of the encoded bytes begin the double SHA-256 of the others."""
    number = 0
    for c in match[0]:
        number = number * 58 + BASE58.index(c)
    raw = number.to_bytes(82, "big")
    return sha256(sha256(raw[:-4]).digest()).digest()[:4] == raw[-4:]


@dataclass(frozen=True)
class Kind:
    """A sort of secret: every match of ``pattern`` begins with a keyword, whose letters count in either case."""

    name: str
    keywords: tuple[str, ...]
    pattern: str
    is_secret: Callable[[re.Match], bool]


KINDS = (
    Kind("assign", ("password", "passwd", "secret", "token", "api_key", "apikey"),
         r"(?ai)(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?(?P<value>[A-Za-z0-9+/_.=-]+)",
         lambda m: len(m["value"]) >= 6),
    Kind("access", ("akia",), r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    # Four hexadecimal digits in a row are rare enough in prose to serve as keywords.
    Kind("hex", tuple(map("".join, product("0123456789abcdef", repeat=4))), r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
    Kind("github", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
         r"gh[pousr]_(?P<body>[0-9A-Za-z]{30})(?P<sum>[0-9A-Za-z]{6})(?![0-9A-Za-z])", crc32_is_right),
    Kind("npm", ("npm_",), r"npm_(?P<body>[0-9A-Za-z]{30})(?P<sum>[0-9A-Za-z]{6})(?![0-9A-Za-z])", crc32_is_right),
    # Private keys of hierarchical wallets.
    Kind("wallet", ("xprv",), rf"xprv[{BASE58}]{{107}}(?![{BASE58}])", base58_is_right),
)


class Scanner:
    """Finds what ``finditer`` of each kind's pattern would, without trying it at every character."""

    def __init__(self, kinds: tuple[Kind, ...] = KINDS):
        self.kinds = kinds
        self.patterns = [re.compile(k.pattern).match for k in kinds]
        self.automaton = ahocorasick.Automaton()
        of: dict[str, list[int]] = {}
        for i, kind in enumerate(kinds):
            for word in kind.keywords:
                of.setdefault(word, []).append(i)
        for word, found in of.items():
            self.automaton.add_word(word, (len(word) - 1, found))
        self.automaton.make_automaton()

    def spans(self, text: str) -> list[tuple[int, int, int]]:
        """``(start, kind's number, end)`` of each secret, in this order."""
        # The dotted capital I is the one letter that becomes two in lower case and would move all after it.
        folded = text.replace("İ", "i").lower()
        hits = [(end - back, i) for end, (back, found) in self.automaton.iter(folded) for i in found]
        free = [0] * len(self.kinds)
        secrets = []
        # Keywords of one length come in order already; sorting lets long and short ones mix.
        for start, i in sorted(hits):
            if start >= free[i] and (match := self.patterns[i](text, start)):
                free[i] = match.end()
                if self.kinds[i].is_secret(match):
                    secrets.append((start, i, match.end()))
        return secrets


@lru_cache(maxsize=1)
def _scanner() -> Scanner:
    return Scanner()


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def find_secrets(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, secrets`` for each row: an array of ``kind, start, end``, by start and then in the order of ``KINDS``.

    Positions count code points, ``end`` is the first after the secret. Within a
    kind spans don't overlap; kinds may. Each row is looked at on its own: null
    and empty texts have no secrets, and rows that repeat an id or have none keep
    it. Other columns are not read.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _scanner()
        names = [k.name for k in scanner.kinds]
        for batch in batches:
            found = [[{"kind": names[i], "start": start, "end": end} for start, i, end in scanner.spans(t or "")]
                     for t in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(found, SPANS)], ["doc_id", "secrets"])

    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"doc_id {kind}, secrets array<struct<kind: string, start: bigint, end: bigint>>")
