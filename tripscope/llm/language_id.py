"""Language identification with a bidirectional gated recurrent network over bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
PAD = 256
HALF = np.float32(0.5)


def run_cells(table: np.ndarray, recurrent: np.ndarray, data: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States of one direction for ``data`` (steps x texts); padding leaves the state at zero.

    ``table`` (3 x bytes x size) holds what each byte adds to the update gate,
    the reset gate and the candidate state, ``recurrent`` (3 x size x size) what
    the state before adds. ``keep`` collects what training needs of each step.
    """
    steps, count = data.shape
    states = np.zeros((steps + 1, count, recurrent.shape[1]), np.float32)
    padded = (data == PAD).any(axis=1)
    for t in range(steps):
        before = states[t]
        given, own = np.take(table, data[t], axis=1, mode="clip"), np.matmul(before, recurrent)
        gates = given[:2] + own[:2]
        gates *= HALF
        np.tanh(gates, out=gates)
        gates *= HALF
        gates += HALF
        candidate = gates[1] * own[2]
        candidate += given[2]
        np.tanh(candidate, out=candidate)
        after = np.subtract(before, candidate, out=states[t + 1])
        after *= gates[0]
        after += candidate
        if padded[t]:
            after *= (data[t] != PAD)[:, None]
        if keep is not None:
            keep.append((gates[0], gates[1], candidate, own[2]))
    return states[1:]


@dataclass
class LanguageModel:
    """Weights of both directions and of the layer that labels each position."""

    languages: list[str]
    weights: dict[str, np.ndarray]
    window: int = 256

    def positions(self, data: np.ndarray, keep: tuple[list, list] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Both directions' states, and language probabilities, at every position."""
        w = self.weights
        steps = data.astype(np.intp)
        ahead = run_cells(w["table_f"], w["recurrent_f"], steps, keep[0] if keep else None)
        back = run_cells(w["table_b"], w["recurrent_b"], steps[::-1], keep[1] if keep else None)[::-1]
        states = np.concatenate([ahead, back], axis=2)
        raw = states @ w["out"]
        raw += w["bias"]
        np.exp(np.minimum(raw, 60, out=raw), out=raw)
        raw /= (raw @ np.ones(raw.shape[2], np.float32))[:, :, None]
        return states, raw

    def predict(self, texts: list[str | None], batch: int = 2048) -> tuple[list[str], np.ndarray]:
        """The language of each whole text and its mean probability over all bytes."""
        windows, owner = [], []
        for i, text in enumerate(texts):
            data = np.frombuffer((text or "").encode("utf-8"), np.uint8)
            rows = -(-len(data) // self.window)
            padded = np.full(rows * self.window, PAD, np.int16)
            padded[:len(data)] = data
            windows.append(padded.reshape(rows, self.window))
            owner.append(np.full(rows, i))
        windows, owner = np.concatenate(windows), np.concatenate(owner)
        order = np.argsort((windows == PAD).sum(axis=1), kind="stable")  # windows of one length stay together
        pooled = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(order), batch):
            rows = order[start:start + batch]
            data = windows[rows].T
            data = data[:self.window - int((data == PAD).sum(axis=0).min())]
            probabilities = self.positions(np.ascontiguousarray(data))[1]
            if (data == PAD).any():
                probabilities *= (data != PAD)[:, :, None]
            np.add.at(pooled, owner[rows], probabilities.sum(axis=0))
        pooled /= np.maximum(pooled.sum(axis=1, keepdims=True), 1e-9)
        best = pooled.argmax(axis=1)
        written = np.array([any(map(str.isalpha, t or "")) for t in texts], bool)
        names = [self.languages[b] if w else UNKNOWN for b, w in zip(best, written, strict=True)]
        return names, np.where(written, pooled.max(axis=1), 0.0)


def _through_time(table: np.ndarray, recurrent: np.ndarray, data: np.ndarray, states: np.ndarray,
                  kept: list, pull: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of one direction: ``pull`` is the loss's gradient for each state."""
    given = np.zeros((3, *pull.shape), np.float32)
    recurrent_pull, carried = np.zeros_like(recurrent), np.zeros_like(pull[0])
    back = np.ascontiguousarray(recurrent.transpose(0, 2, 1))
    for t in range(len(data) - 1, -1, -1):
        update, reset, candidate, own = kept[t]
        before = states[t - 1] if t else np.zeros_like(carried)
        whole = (pull[t] + carried) * (data[t] != PAD)[:, None]
        given[2, t] = whole * (1 - update) * (1 - candidate * candidate)
        given[0, t] = whole * (before - candidate) * update * (1 - update)
        given[1, t] = given[2, t] * own * reset * (1 - reset)
        inner = np.stack([given[0, t], given[1, t], given[2, t] * reset])
        recurrent_pull += before.T @ inner
        carried = whole * update + np.matmul(inner, back).sum(axis=0)
    flat, seen = given.reshape(3, -1, given.shape[-1]), data.ravel()
    table_pull = np.array([[np.bincount(seen, flat[g, :, k], PAD + 1) for k in range(flat.shape[2])] for g in range(3)])
    return table_pull.transpose(0, 2, 1).astype(np.float32), recurrent_pull


def train(texts: list[str], languages: list[str], size: int = 8, steps: int = 500, batch: int = 192,
          length: int = 64, rate: float = 0.02, seed: int = 11) -> LanguageModel:
    """Fits the network to labelled texts by backpropagation through time.

    Each step takes windows at random places, as many from each language, and
    asks for the text's language at every position.
    """
    names = sorted(set(languages))
    random = np.random.default_rng(seed)

    def start(*shape: int) -> np.ndarray:
        return random.normal(0, 0.3, shape).astype(np.float32)

    w = {"out": start(2 * size, len(names)), "bias": np.zeros(len(names), np.float32)}
    for side in "fb":
        w[f"table_{side}"], w[f"recurrent_{side}"] = start(3, PAD + 1, size), start(3, size, size)
    model = LanguageModel(names, w)
    data = [np.frombuffer(t.encode("utf-8"), np.uint8) for t in texts]
    by_name = [[d for d, n in zip(data, languages, strict=True) if n == name and len(d)] for name in names]
    by_name = [b or [np.zeros(1, np.uint8)] for b in by_name]
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in w.items()}
    for step in range(1, steps + 1):
        goal = random.integers(len(names), size=batch)
        window = np.full((length, batch), PAD, np.int16)
        for i, g in enumerate(goal):
            text = by_name[g][random.integers(len(by_name[g]))]
            at = random.integers(max(1, len(text) - length + 1))
            part = text[at:at + length]
            window[:len(part), i] = part
        kept: tuple[list, list] = ([], [])
        states, probabilities = model.positions(window, kept)
        real = (window != PAD)[:, :, None]
        error = (probabilities - np.eye(len(names), dtype=np.float32)[goal]) * real / np.float32(real.sum())
        pull = error @ w["out"].T
        grads = {"out": np.einsum("tbs,tbl->sl", states, error), "bias": error.sum(axis=(0, 1))}
        grads["table_f"], grads["recurrent_f"] = _through_time(
            w["table_f"], w["recurrent_f"], window, states[:, :, :size], kept[0], pull[:, :, :size])
        grads["table_b"], grads["recurrent_b"] = _through_time(
            w["table_b"], w["recurrent_b"], window[::-1], states[::-1, :, size:], kept[1], pull[::-1, :, size:])
        norm = np.sqrt(sum(float((g * g).sum()) for g in grads.values()))
        pace = rate * (1 - step / (steps + 1))
        for k, g in grads.items():
            g = g * min(1.0, 1 / (norm + 1e-9))
            first, second = moments[k]
            first += 0.1 * (g - first)
            second += 0.01 * (g * g - second)
            w[k] -= (pace * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return model


def drawn(rows: DataFrame, lot: Column, number: int) -> DataFrame:
    """About 1.5 times ``number`` of the rows, those with the smallest ``lot``, which is a 64-bit hash.

    Taking the first ``number`` of all rows would send as many from each task to the driver."""
    share = 1.5 * number / max(1, rows.count())
    return rows.where(lot <= min((1 << 63) - 1, int(share * 2 ** 64) - (1 << 63)))


def identify_languages(documents: DataFrame, training: Column, id_column: str = "doc_id", text_column: str = "text",
                       language_column: str = "lang", examples: int = 6000, excerpt: int = 1000) -> DataFrame:
    """One row per document: ``doc_id, lang_pred, score``, over its whole text.

    ``training`` is a condition on the input's columns that says which rows may
    be learned from. Of these, ``examples`` with a language, chosen by a hash,
    each give an excerpt of ``excerpt`` characters from a place that the hash
    picks too; this bounds what the driver trains on.

    ``lang_pred`` is ``und`` with score 0 for texts that are null or have no
    letter, and for all texts if there is nothing to learn from. Repeated rows
    are answered alike; null ids stay null.
    """
    text, lot = F.col(text_column), F.xxhash64(id_column, text_column)
    start = F.pmod(lot, F.greatest(F.length(text) - excerpt, F.lit(0)) + 1) + 1
    labelled = documents.where(training).where(F.col(language_column).isNotNull() & (F.length(text) > 0))
    chosen = (drawn(labelled, lot, examples).select(F.substr(text, start.cast("int"), F.lit(excerpt)).alias("excerpt"), F.col(language_column).alias("language"),
                      lot.alias("lot")).orderBy("lot").limit(examples).collect())
    model = train([r.excerpt for r in chosen], [r.language for r in chosen]) if chosen else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 2048):
                part = batch.slice(begin, 2048)
                texts = part.column(1).to_pylist()
                names, scores = model.predict(texts) if model else ([UNKNOWN] * len(texts), np.zeros(len(texts)))
                yield pa.record_batch([part.column(0), pa.array(names, pa.string()), pa.array(scores)],
                                      ["doc_id", "lang_pred", "score"])

    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"), text.alias("text"))
    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double")
