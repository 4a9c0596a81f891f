"""Removal of passages that occur earlier in the corpus, byte for byte.

Every string of ``length`` bytes has an anchor: the short gram inside it whose
hash is smallest, the first of equals. Equal strings have equal anchors at equal
places, so it is enough to compare strings around equal anchors, and a run of
neighbouring strings that share an anchor is compared as one span.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.llm.batches import whole_groups
from tripscope.llm.storage import staged

GRAM = 32
SEGMENT = 1 << 20
PLACE = np.uint64(2 * SEGMENT - 1)
BASE = 0x9E3779B97F4A7C15
BYTE_HASHES = np.random.default_rng(42).integers(1, 1 << 63, 256, dtype=np.uint64)
POWERS = np.cumprod(np.r_[np.uint64(1), np.full(2 * SEGMENT, BASE, np.uint64)], dtype=np.uint64)
INVERSES = np.cumprod(np.r_[np.uint64(1), np.full(2 * SEGMENT, pow(BASE, -1, 1 << 64), np.uint64)], dtype=np.uint64)
#: An anchor with more different surroundings than this is compared string by string.
CROWD = 20_000
SPAN = "anchor long, content long, doc_id long, text_hash long, first long, last long"
#: What tells documents apart; the first of these also orders them.
DOCUMENT = ["doc_id", "text_hash"]


def _prefixes(data: np.ndarray) -> np.ndarray:
    return np.r_[np.uint64(0), np.cumsum(BYTE_HASHES[data] * POWERS[:len(data)], dtype=np.uint64)]


def _hashes(prefixes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the bytes from each start to each end, wherever they stand."""
    found = (prefixes[end] - prefixes[start]) * INVERSES[start]
    found ^= found >> np.uint64(32)
    found *= np.uint64(0xD6E8FEB86659FD93)
    found ^= found >> np.uint64(32)
    return found


def segments(data: np.ndarray, length: int, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Pieces of a long text that together hold each string of ``length`` bytes once."""
    for start in range(0, max(0, len(data) - length + 1), size):
        yield start, data[start:start + size + length - 1]


def anchored_spans(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, content hash, and first and last string start of each span of a text of at least ``length`` bytes."""
    prefixes = _prefixes(data)
    places = np.arange(len(data) - GRAM + 1)
    grams = _hashes(prefixes, places, places + GRAM)
    smallest = (grams & ~PLACE) | places.astype(np.uint64)
    reach, wanted = 1, length - GRAM + 1
    while reach < wanted:
        step = min(reach, wanted - reach)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        reach += step
    anchor = (smallest & PLACE).astype(np.int64)
    first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    last = np.r_[first[1:], len(anchor)] - 1
    # where in the span the anchor stands is part of what must be equal
    content = _hashes(prefixes, first, last + length) + (anchor[first] - first).astype(np.uint64)
    return grams[anchor[first]], content, first, last


def _table(columns: list[np.ndarray], names: list[str]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c.view(np.int64)) for c in columns], names)


def _settle(anchor: np.ndarray, content: np.ndarray, doc: np.ndarray, text: np.ndarray,
            first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of all spans: which repeat an earlier one, and which share only their anchor with another."""
    order = np.lexsort((first, text, doc, content, anchor))
    a, c, d, t, f = anchor[order], content[order], doc[order], text[order], first[order]
    new_anchor = np.r_[True, a[1:] != a[:-1]]
    new_content = new_anchor | np.r_[True, c[1:] != c[:-1]]
    head = np.maximum.accumulate(np.where(new_content, np.arange(len(a)), 0))
    repeats = (d != d[head]) | (t != t[head]) | (f != f[head])
    group = np.cumsum(new_anchor) - 1
    mixed = np.bincount(group, new_content)[group] > 1
    again, unsure = np.zeros(len(a), bool), np.zeros(len(a), bool)
    again[order], unsure[order] = repeats, mixed & new_content
    return again, unsure


def find_spans(rows: DataFrame, length: int, segment: int, crowd: int) -> DataFrame:
    """``doc_id, text_hash, first, last, settled`` for spans that occur again somewhere.

    Settled spans repeat an earlier one as a whole. The others share an anchor
    with a span that differs in part. Each batch settles its own repeats before
    the shuffle, so a passage that many documents share sends on one span per
    batch.
    """
    names = ["anchor", "content", *DOCUMENT, "first", "last"]

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for doc, mark, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), strict=True):
                data = np.frombuffer(text.as_buffer() or b"", np.uint8)
                for start, piece in segments(data, length, segment):
                    anchor, content, first, last = anchored_spans(piece, length)
                    parts.append((anchor, content, np.full(len(first), doc), np.full(len(first), mark), first + start, last + start))
            if not parts:
                continue
            spans = [np.concatenate(c) for c in zip(*parts, strict=True)]
            again, _ = _settle(*spans[:5])
            yield _table([c[~again] for c in spans], names)
            # settled runs are spread over all tasks; -1 as last marks them, and content holds their last start
            doc, mark, first, last = (c[again] for c in spans[2:])
            starts = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (mark[1:] != mark[:-1]) | (first[1:] != last[:-1] + 1)][:len(doc)])
            ends = np.r_[starts[1:], len(doc)][:len(starts)] - 1
            yield _table([mark[starts] * 31 + first[starts], last[ends], doc[starts], mark[starts], first[starts],
                          np.full(len(starts), -1)], names)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            anchor, content, doc, mark, first, last = (c.to_numpy() for c in table.columns)
            done = last < 0
            again, unsure = np.ones(len(doc), bool), np.zeros(len(doc), bool)
            again[~done], unsure[~done] = _settle(*(c[~done] for c in (anchor, content, doc, mark, first)))
            last = np.where(done, content, last)
            _, group, many = np.unique(anchor, return_inverse=True, return_counts=True)
            chosen = again | unsure
            yield pa.record_batch([pa.array(c[chosen]) for c in (doc, mark, first, last, again, anchor, many[group] > crowd)],
                                  [*DOCUMENT, "first", "last", "settled", "anchor", "crowded"])

    return (rows.mapInArrow(collect, SPAN).repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(compare, "doc_id long, text_hash long, first long, last long, settled boolean, anchor long, crowded boolean"))


def _runs(doc: np.ndarray, text: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring string starts of a document as runs: ``doc, text, first, last``."""
    order = np.lexsort((first, text, doc))
    doc, text, first = doc[order], text[order], first[order]
    starts = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (text[1:] != text[:-1]) | (first[1:] > first[:-1] + 1)][:len(doc)])
    ends = np.r_[starts[1:], len(doc)][:len(starts)] - 1
    return doc[starts], text[starts], first[starts], first[ends]


def compare_strings(unsure: DataFrame, length: int, segment: int) -> DataFrame:
    """``doc_id, text_hash, first, last``: runs of strings within unsure spans that start earlier elsewhere.

    ``unsure`` has ``doc_id, text_hash, body`` and the spans of each document. A span's
    bytes travel to its anchor's task and are compared there. Where an anchor is
    crowded, each string travels alone, by its own hash, and a batch sends each
    string once.
    """
    names = ["key", *DOCUMENT, "first", "last", "body"]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole, single = [], []
            for doc, mark, text, spans in zip(*(batch.column(i).to_pylist() for i in (0, 1)), batch.column(2),
                                              batch.column(3).to_pylist(), strict=True):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                crowded = [(s["first"], s["last"]) for s in spans if s["crowded"]]
                whole += [(s["anchor"], doc, mark, s["first"], s["last"], data[s["first"]:s["last"] + length].tobytes())
                          for s in spans if not s["crowded"]]
                for start, piece in segments(data, length, segment) if crowded else ():
                    own = [np.arange(a, b + 1) - start for a, b in crowded if start <= a < start + segment]
                    if own:
                        at = np.unique(np.concatenate(own))
                        single.append((_hashes(_prefixes(piece), at, at + length).view(np.int64), np.full(len(at), doc),
                                       np.full(len(at), mark), at + start))
            if whole:
                yield pa.record_batch([pa.array(c) for c in zip(*whole, strict=True)], names)
            if single:
                string, doc, mark, first = (np.concatenate(c) for c in zip(*single, strict=True))
                again, _ = _settle(string, string, doc, mark, first)
                runs = _runs(doc[again], mark[again], first[again])
                rest = [c[~again] for c in (string, doc, mark, first, first)]
                # runs that repeat within the batch have a null body and are spread over all tasks
                for columns, body in (((runs[1] * 31 + runs[2], *runs), None), (rest, b"")):
                    yield pa.record_batch([*map(pa.array, columns), pa.array([body] * len(columns[0]), pa.binary())], names)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            key, doc, mark, first, last = (c.to_numpy() for c in table.columns[:5])
            bodies = table.column(5).to_pylist()
            done = np.array([b is None for b in bodies])
            strings = [key[i:i + 1].view(np.uint64) if b == b"" else
                       _hashes(_prefixes(np.frombuffer(b, np.uint8)), np.arange(last[i] - first[i] + 1),
                               np.arange(last[i] - first[i] + 1) + length) for i, b in enumerate(bodies) if b is not None]
            runs = [c[done] for c in (doc, mark, first, last)]
            if strings:
                many = [len(s) for s in strings]
                at = np.concatenate([np.arange(a, b + 1) for a, b in zip(first[~done], last[~done], strict=True)])
                string, doc, mark = np.concatenate(strings), np.repeat(doc[~done], many), np.repeat(mark[~done], many)
                again, _ = _settle(string, string, doc, mark, at)
                runs = [np.r_[a, b] for a, b in zip(runs, _runs(doc[again], mark[again], at[again]), strict=True)]
            yield pa.record_batch([pa.array(c) for c in runs], [*DOCUMENT, "first", "last"])

    return (unsure.mapInArrow(send, "key long, doc_id long, text_hash long, first long, last long, body binary").repartition("key")
            .sortWithinPartitions("key").mapInArrow(compare, "doc_id long, text_hash long, first long, last long"))


def remove_repeats(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   length: int = 100, segment: int = SEGMENT, crowd: int = CROWD) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, removed, kept``.

    A byte goes if a string of ``length`` bytes covers it that also starts
    earlier: in a document with a smaller id, or further left in the same one.
    Strings are judged on the input, and none crosses documents. ``removed``
    lists the runs that went as ``start`` and ``end``; ``kept`` is what is left
    of the UTF-8 text, as bytes, since a run may end inside a character.

    Null texts count as empty and texts below ``length`` bytes stay whole. Rows
    without an id come first. Different texts without an id, or with the same
    one, are documents of their own, in the order of their hashes; rows that
    repeat both id and text are taken for one document and don't remove each
    other. Other columns are not read. Long texts are hashed ``segment`` bytes at a time, at most
    2^20, and anchors with more than ``crowd`` surroundings are compared string by
    string; neither changes a result.
    """
    lowest = -(1 << 63)
    rows = documents.select(F.coalesce(F.col(id_column).cast("long"), F.lit(lowest)).alias("doc_id"),
                            F.encode(F.coalesce(F.col(text_column), F.lit("")), "UTF-8").alias("body"))
    rows = rows.select("doc_id", F.xxhash64("body").alias("text_hash"), "body")
    spans = staged(find_spans(rows, length, segment, crowd), "repeated-spans")
    settled = spans.where("settled").select(*DOCUMENT, "first", "last")

    unsure = spans.where("not settled").groupBy(*DOCUMENT).agg(
        F.collect_list(F.struct("first", "last", "anchor", "crowded")).alias("unsure"))
    single = staged(compare_strings(rows.join(unsure, DOCUMENT), length, segment), "repeated-strings")
    runs = settled.union(single).groupBy(*DOCUMENT).agg(F.collect_list(F.struct("first", "last")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept = [], []
            for text, found in zip(batch.column(2), batch.column(3), strict=True):
                data = np.frombuffer(text.as_buffer() or b"", np.uint8)
                if not found.is_valid:
                    removed.append([])
                    kept.append(data.tobytes())
                    continue
                pairs = found.values
                change = np.zeros(len(data) + 1, np.int64)
                np.add.at(change, pairs.field(0).to_numpy(), 1)
                np.add.at(change, pairs.field(1).to_numpy() + length, -1)
                gone = np.cumsum(change)[:-1] > 0
                edges = np.flatnonzero(np.diff(np.r_[0, gone, 0])).reshape(-1, 2)
                removed.append([{"start": a, "end": b} for a, b in edges.tolist()])
                kept.append(data[~gone].tobytes())
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.record_batch([batch.column(0), pa.array(removed, kind), pa.array(kept, pa.binary())],
                                  ["doc_id", "removed", "kept"])

    result = rows.join(runs, DOCUMENT, "left").mapInArrow(
        cut, "doc_id long, removed array<struct<start: long, end: long>>, kept binary")
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["start"])
    return result.select(F.when(F.col("doc_id") != lowest, F.col("doc_id")).alias("doc_id"),
                         (F.octet_length("kept") + gone).alias("n_bytes"), "removed", "kept")
