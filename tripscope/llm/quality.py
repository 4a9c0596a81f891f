"""Document quality scores from text statistics and a kernel ridge model."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripscope.llm.storage import staged

#: Groups of bytes whose shares are statistics; all bytes beyond ASCII are one more group.
BYTE_GROUPS = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b".", b",",
               b"!?;:'\"()-", b"|", b"#$%&*+/<=>@[\\]^_`{}~")
#: How many statistics a text has.
SIZE = len(BYTE_GROUPS) + 10


def _group_matrix() -> np.ndarray:
    table = np.zeros((256, len(BYTE_GROUPS) + 1))
    for i, group in enumerate(BYTE_GROUPS):
        table[list(group), i] = 1
    table[128:, -1] = 1
    return table


GROUPS = _group_matrix()


def statistics(text: str | None) -> list[float]:
    """What the model sees of a whole text; zeros for a null or blank one."""
    words = (text or "").split()
    if not words:
        return [0.0] * SIZE
    data = np.frombuffer(text.encode("utf-8"), np.uint8)
    shares = np.bincount(data, minlength=256) @ GROUPS / len(data)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    lines = text.count("\n") + 1
    n = len(words)
    return [*shares.tolist(), float(np.log1p(n)), float(np.log1p(lengths.mean())), float(np.log1p(lengths.std())),
            len(set(words)) / n, sum(map(eq, words, words[1:])) / n, float((lengths == 1).mean()),
            float((lengths <= 3).mean()), float(np.log1p(n / lines)),
            float(np.log1p(n / (1 + text.count(". ") + text.count(".\n"))))]


def statistics_of(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Replaces the text column by ``stats``, an array of its statistics."""
    others = [c for c in documents.columns if c != text_column]
    kinds = ", ".join(f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in others)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = pa.array([statistics(t.as_py()) for t in batch.column(0)], pa.list_(pa.float64()))
            yield pa.record_batch([*batch.columns[1:], stats], [*others, "stats"])

    return documents.select(text_column, *others).mapInArrow(run, f"{kinds + ', ' if kinds else ''}stats array<double>")


@dataclass(frozen=True)
class QualityModel:
    """Standardised statistics, random Fourier features, ridge weights and calibration steps."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        """Cosines whose inner products approximate a Gaussian kernel, and a constant."""
        x = (stats - self.mean) / self.scale
        waves = np.cos(np.clip(x, -8, 8) @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.c_[waves, np.ones(len(stats))]

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.features(stats) @ self.weights, self.raw, self.calibrated)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The closest non-decreasing values, by pooling neighbours that fall."""
    blocks: list[list[float]] = []
    for value, weight in zip(values.tolist(), weights.tolist(), strict=True):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            v, w, n = blocks.pop()
            u, x, m = blocks[-1]
            blocks[-1] = [(u * x + v * w) / (x + w), x + w, m + n]
    return np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


def _matrix(batch: pa.RecordBatch, name: str = "stats") -> np.ndarray:
    return batch.column(name).flatten().to_numpy().reshape(batch.num_rows, -1)


def fit_quality(examples: DataFrame, waves: int = 256, width: float = 4.0, ridge: float = 1e-3,
                bins: int = 1000, seed: int = 7) -> QualityModel:
    """Fits the model to all rows of ``stats, label``, where a good document has label 1.

    Every partition sums its share of the normal equations, and Spark adds the
    partitions up: the driver solves a system whose size is ``waves``, not the
    number of rows. Calibration pools the labels of equal slices of the raw
    score. Rows without a label are left out. Without any examples, or with one
    label only, each score is that label's share (0.5 without examples).
    """
    examples = examples.where("label is not null").select("stats", F.col("label").cast("double").alias("label"))
    sums = examples.select(*[f(F.col("stats")[i]) for i in range(SIZE) for f in (F.avg, F.stddev_pop)],
                           F.avg("label"), F.count("*")).first()
    count, share = sums[-1], 0.5 if sums[-2] is None else sums[-2]
    random = np.random.default_rng(seed)
    model = QualityModel(np.array([v or 0 for v in sums[0:2 * SIZE:2]]), np.array([v or 1 for v in sums[1:2 * SIZE:2]]),
                         random.normal(0, 1 / width, (SIZE, waves)), random.uniform(0, 2 * np.pi, waves),
                         np.zeros(waves + 1), np.array([0.0, 1.0]), np.array([share, share]))
    if not count or share in (0, 1):
        return model

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((waves + 1, waves + 2))
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                part = batch.slice(start, 4096)
                x = model.features(_matrix(part))
                total += x.T @ np.c_[x, part.column("label").to_numpy()]
        yield pa.record_batch([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

    cells = examples.mapInArrow(equations, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    system = np.array([r.value for r in sorted(cells.collect())]).reshape(waves + 1, waves + 2)
    penalty = np.eye(waves + 1) * ridge * count / waves
    penalty[-1, -1] = 0
    weights = np.linalg.solve(system[:, :-1] + penalty, system[:, -1])
    solved = QualityModel(model.mean, model.scale, model.directions, model.phases, weights,
                          np.array([-1.0, 2.0]), np.array([0.0, 1.0]))

    def raw_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = np.clip(solved.features(_matrix(batch)) @ weights, -1, 2)
            slot = np.minimum(((raw + 1) / 3 * bins).astype(np.int64), bins - 1)
            yield pa.record_batch([pa.array(slot), batch.column("label")], ["slot", "label"])

    slots = sorted(examples.mapInArrow(raw_scores, "slot long, label double").groupBy("slot").agg(
        F.avg("label"), F.count("*")).collect())
    slot, labels, many = (np.array(v, float) for v in zip(*slots, strict=True))
    return QualityModel(model.mean, model.scale, model.directions, model.phases, weights,
                        (slot + 0.5) / bins * 3 - 1, isotonic(labels, many))


def score_quality(stats: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score`` from ``doc_id, stats``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column("doc_id"), pa.array(model.score(_matrix(batch)))], ["doc_id", "score"])

    return stats.select("doc_id", "stats").mapInArrow(run, "doc_id long, score double")


def document_quality(documents: DataFrame, labels: DataFrame, training: Column, id_column: str = "doc_id",
                     text_column: str = "text", label_column: str = "quality", threshold: float = 0.3) -> DataFrame:
    """One row per document: ``doc_id, score, predicted``; a good document has a high score.

    Whole texts are read once, into a few statistics each. ``training`` is a
    condition on ``doc_id`` that says which labelled rows may be learned from.
    Null and blank texts have statistics of zero and a score like any other.
    Documents without an id are scored but never learned from; repeated rows
    are scored alike. Other columns are not read.
    """
    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    stats = staged(statistics_of(rows), "quality-statistics")
    known = labels.select(F.col(id_column).cast("long").alias("doc_id"), F.col(label_column).alias("label"))
    model = fit_quality(stats.join(known.where(training), "doc_id").select("stats", "label"))
    return score_quality(stats, model).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
