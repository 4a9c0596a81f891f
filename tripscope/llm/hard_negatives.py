"""Hard negatives for contrastive training: rows of other labels that score almost as high as a positive."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripscope.llm.storage import staged

#: Bits of an integer that a double holds exactly.
EXACT_BITS = 53
HIGHEST = (1 << 63) - 1


def inner_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The exact inner products of two integer matrices' rows.

    Components are made non-negative by a bias, so that those of several rows
    fit side by side into one wide integer whose fields never run over. One
    product with an anchor's component then serves all of them, and the sum
    over the components holds each row's score in its own field.

    Wide integers are doubles, which the fast matrix product takes, as long as
    two fields fit into their 53 exact bits. Larger components take Python's
    integers. Scores beyond 64 bits become the nearest 64-bit integer.
    """
    if not anchors.size or not rows.size:
        return np.zeros((len(anchors), len(rows)), np.int64)
    bias_a, bias_r = anchors.min(), rows.min()
    a, r = anchors - bias_a, rows - bias_r
    width = max(1, int(int(a.max()) * int(r.max()) * a.shape[1]).bit_length())
    fields, kind = (EXACT_BITS // width, float) if 2 * width <= EXACT_BITS else (8, object)
    places = -(-len(r) // fields)
    padded = np.zeros((fields, places, r.shape[1]), object if kind is object else np.int64)
    padded.reshape(fields * places, -1)[:len(r)] = r
    wide = sum(padded[i] << width * i for i in range(fields))
    product = a.astype(kind) @ wide.T.astype(kind)
    product = product if kind is object else product.astype(np.int64)
    scores = np.concatenate([product >> width * i & (1 << width) - 1 for i in range(fields)], axis=1)[:, :len(r)]
    scores = scores + bias_r * a.sum(axis=1)[:, None] + bias_a * r.sum(axis=1)[None] + bias_a * bias_r * a.shape[1]
    return np.clip(scores, -HIGHEST, HIGHEST).astype(np.int64)


def _components(vectors: pa.ListArray, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of each component; short vectors end in zeros."""
    lengths = vectors.value_lengths().to_numpy()
    out = np.zeros((len(vectors), max(1, lengths.max(initial=0))))
    out[np.arange(out.shape[1]) < lengths[:, None]] = np.floor(scale * vectors.flatten().to_numpy().astype(float))
    # Sums of a few thousand products of such components stay within 64 bits.
    return out.astype(np.int64) if np.abs(out).max(initial=0) < 1 << 24 else np.vectorize(int, otypes=[object])(out)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, equal ones by the smaller id."""
    places = np.arange(len(scores))
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    return places[np.lexsort((ids[places], -scores[places]))[:k]]


def _in_blocks(anchors: DataFrame, rows: DataFrame, size: tuple[int, int], find: Callable, schema: str) -> DataFrame:
    """What ``find`` returns for each block of anchors with each block of rows.

    Each block of anchors meets every row once. ``size`` gives the numbers of
    blocks, so that no task holds more than one of either kind.
    """
    def dealt(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n))

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    n_anchors, n_rows = size
    left = anchors.withColumn("block", dealt(n_anchors)).withColumn("part", each(n_rows))
    right = rows.withColumn("part", dealt(n_rows)).withColumn("block", each(n_anchors))
    return left.groupBy("block", "part").cogroup(right.groupBy("block", "part")).applyInArrow(find, schema)


def _scored(anchors: pa.Table, rows: pa.Table, scale: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each anchor's place with the scores of all rows."""
    a, r = (_components(t["vector"].combine_chunks(), scale) for t in (anchors, rows))
    width = max(a.shape[1], r.shape[1])
    a, r = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, r))
    step = max(1, (1 << 22) // max(1, len(r)))
    for start in range(0, len(a), step):
        yield from enumerate(inner_products(a[start:start + step], r), start)


def _top(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80, scale: int = 256, block: int = 1 << 22) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` picks
    the anchors among them. Components are scaled and cut to integers, and two
    rows' score is the inner product of these. Equal scores go by the smaller id.
    An anchor's positives are the best ``positives`` other rows of its label. A
    positive's negatives are the best ``negatives`` rows of other labels that
    score at most as high and at least ``least_percent`` of it.

    Rows without an id, a label or a vector take no part, nor do those with a
    component that is null, infinite or not a number. Of rows that repeat an id,
    the one with the smallest label, then vector, counts. Shorter vectors are
    filled up with zeros. Other columns are not read.

    Every anchor meets every row, in blocks of at most about ``block``
    components, each block pair in one task, which keeps only its best rows.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = staged(vectors.where("vec_id is not null and label is not null and embedding is not null").where(whole)
                  .groupBy(F.col("vec_id").cast("long").alias("id"))
                  .agg(F.min(F.struct("label", "embedding")).alias("row"), F.max(is_anchor).alias("anchor"))
                  .select("id", "row.label", F.col("row.embedding").alias("vector"), "anchor"), "vectors")
    anchors, rows = rows.where("anchor").drop("anchor"), rows.drop("anchor")
    count, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    most = max(1, block // max(1, width or 1))
    # Small tables are dealt to a few dozen tasks as well.
    size = max(1, -(-anchors.count() // most)), max(1, -(-count // most), min(48, count // 1024))

    def find_positives(a: pa.Table, r: pa.Table) -> pa.Table:
        ids, labels = r["id"].to_numpy(), r["label"].to_numpy()
        own, own_labels, out = a["id"].to_numpy(), a["label"].to_numpy(), []
        for label in np.unique(own_labels):
            mine, same = np.flatnonzero(own_labels == label), np.flatnonzero(labels == label)
            for i, scores in _scored(a.take(mine), r.take(same), scale):
                other = np.flatnonzero(ids[same] != own[mine[i]])
                best = other[_best(scores[other], ids[same][other], positives)]
                out.append((np.full(len(best), own[mine[i]]), ids[same][best], scores[best]))
        return _table(out, ["anchor_id", "id", "score"])

    def find_negatives(a: pa.Table, r: pa.Table) -> pa.Table:
        ids, labels = r["id"].to_numpy(), r["label"].to_numpy()
        own, own_labels, bounds, out = a["id"].to_numpy(), a["label"].to_numpy(), a["positives"].to_pylist(), []
        for i, scores in _scored(a, r, scale) if len(r) else ():
            other = np.flatnonzero((labels != own_labels[i]) & (scores <= max(p["score"] for p in bounds[i])))
            for p in bounds[i]:
                least = -(-least_percent * p["score"] // 100)
                near = other[(scores[other] <= p["score"]) & (scores[other] >= least)]
                best = near[_best(scores[near], ids[near], negatives)]
                out.append((np.full(len(best), own[i]), np.full(len(best), p["id"]), np.full(len(best), p["score"]),
                            ids[best], scores[best]))
        return _table(out, ["anchor_id", "positive_id", "positive_score", "id", "score"])

    found = _top(_in_blocks(anchors, rows, size, find_positives, "anchor_id long, id long, score long"), ["anchor_id"], positives)
    known = found.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    known = staged(anchors.join(known, "id"), "anchors")
    found = _in_blocks(known, rows, size, find_negatives,
                       "anchor_id long, positive_id long, positive_score long, id long, score long")
    return _top(found, ["anchor_id", "positive_id", "positive_score"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))


def _table(parts: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.Table:
    columns = [np.concatenate(c) for c in zip(*parts, strict=True)] if parts else [np.zeros(0)] * len(names)
    return pa.table([pa.array(c.astype(np.int64)) for c in columns], names)
