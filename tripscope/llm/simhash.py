"""Near-duplicate detection with SimHash fingerprints and BK-trees."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripscope.llm.batches import whole_groups
from tripscope.llm.components import connected_components
from tripscope.llm.storage import staged

BITS = 64


def fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of a text's word shingles, 0 without words.

    Words are runs of anything but ASCII white space, A-Z lower-cased. A text
    with fewer words than a shingle counts as one shingle.
    """
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    hashes = np.array([xxhash.xxh64_intdigest(s, seed) for s in shingles], "<u8")
    counts = np.zeros(BITS, np.int64)
    for part in np.array_split(hashes, 1 + len(hashes) // 65536):
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (the 64 bits as a signed long) for each document."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)),
                                np.uint64, batch.num_rows)
            yield pa.record_batch([batch.column(0), pa.array(marks.view(np.int64))], ["doc_id", "fingerprint"])

    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(compute, "doc_id long, fingerprint long")


def tree_links(shard: np.ndarray, marks: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of row numbers, of one shard each, whose fingerprints differ in at most ``radius`` bits.

    ``shard`` is sorted and holds each fingerprint once. All shards' BK-trees
    grow together, a level at a time: a row moves down the edge that its
    distance to the node names, and the first to arrive there becomes the
    child. The search follows only edges within ``radius`` of that distance.
    """
    rows = np.arange(len(marks))
    starts = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1]])
    sizes = np.diff(np.r_[starts, len(marks)])
    roots = np.repeat(starts, sizes)
    at, moving, edges, children = roots.copy(), np.flatnonzero(roots != rows), [], []
    while len(moving):
        slot = at[moving] * (BITS + 1) + np.bitwise_count(marks[moving] ^ marks[at[moving]])
        slots, first, which = np.unique(slot, return_index=True, return_inverse=True)
        edges.append(slots)
        children.append(moving[first])
        at[moving] = moving[first][which]
        moving = moving[at[moving] != moving]
    if not edges:
        return rows[:0], rows[:0]
    edges, children = np.concatenate(edges), np.concatenate(children)
    order = np.argsort(edges)
    edges, children = edges[order], children[order]

    found = []
    block = max(1, 2_000_000 // int(sizes.max()))
    for start in range(0, len(marks), block):
        query = rows[start:start + block]
        node = roots[query]
        while len(query):
            distance = np.bitwise_count(marks[query] ^ marks[node]).astype(np.int64)
            near = (distance <= radius) & (node < query)
            found.append((query[near], node[near]))
            low = np.searchsorted(edges, node * (BITS + 1) + np.maximum(distance - radius, 0))
            high = np.searchsorted(edges, node * (BITS + 1) + np.minimum(distance + radius, BITS), "right")
            many = high - low
            query = np.repeat(query, many)
            node = children[np.repeat(low - np.cumsum(many) + many, many) + np.arange(len(query))]
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def lowest_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest label in each row's component, for rows linked by ``a`` and ``b``."""
    labels = labels.copy()
    while True:
        low = np.minimum(labels[a], labels[b])
        before = labels.copy()
        np.minimum.at(labels, a, low)
        np.minimum.at(labels, b, low)
        if np.array_equal(before, labels):
            return labels


def _link_cells(radius: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells in whole_groups(batches):
            cell, node, marks = (cells.column(i).to_numpy() for i in range(3))
            a, b = tree_links(cell, marks.view(np.uint64), radius)
            low = lowest_labels(node, a, b)
            linked = low != node
            yield pa.record_batch([pa.array(node[linked]), pa.array(low[linked])], ["a", "b"])
    return link


def _shard_keys(mark: Column, radius: int, blocks: int) -> Column:
    """Each choice of blocks that two fingerprints within the radius may have in common."""
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    parts = [F.shiftrightunsigned(F.shiftleft(mark, BITS - hi), BITS - hi + lo) for lo, hi in zip(edges, edges[1:], strict=False)]
    return F.array(*[F.xxhash64(F.lit(i), *[parts[k] for k in chosen])
                     for i, chosen in enumerate(combinations(range(blocks), blocks - radius))])


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = 3, radius: int = 3, blocks: int | None = None,
                    cell_size: int = 4096) -> DataFrame:
    """One row per document: ``doc_id, fingerprint, component_id``.

    Fingerprints that differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest id reachable over links. Equal
    fingerprints are searched once. Two that lie within the radius agree in
    some of ``blocks`` blocks of bits, so every such choice of blocks is a
    shard with a BK-tree of its own; trees reach their tasks by a shuffle, as
    their number grows with the corpus. A shard above ``cell_size`` is dealt
    into cells that together compare all its parts, so no task holds more than
    two parts. More blocks give smaller shards and more copies: keep
    ``radius + 1`` up to about 10^8 fingerprints and add one or two beyond.

    Null and blank texts have the fingerprint 0 and are linked like any other.
    A fingerprint that only rows without an id have stays unlinked, with a null
    ``component_id``. Repeated rows are answered alike. Other columns are not
    read.
    """
    marks = staged(fingerprints(documents, id_column, text_column, shingle_words), "fingerprints")
    nodes = staged(marks.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    keyed = nodes.where("node is not null").select(
        "node", "fingerprint", F.explode(_shard_keys(F.col("fingerprint"), radius, blocks or radius + 1)).alias("shard"))
    shards = keyed.groupBy("shard").count().where("count > 1")
    parts = F.ceil(F.col("count") / cell_size)
    own = F.pmod(F.xxhash64("fingerprint"), parts)
    cells = (keyed.join(shards, "shard")
             .select("shard", "node", "fingerprint", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("other"))
             .select(F.xxhash64("shard", F.least("own", "other"), F.greatest("own", "other")).alias("cell"),
                     "node", "fingerprint"))
    links = cells.repartition("cell").sortWithinPartitions("cell", "node").mapInArrow(_link_cells(radius), "a long, b long")
    components = connected_components(links)
    named = nodes.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return marks.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
