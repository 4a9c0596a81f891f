"""SentencePiece encoding and decoding with a batched Viterbi search."""

from __future__ import annotations

import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"
NORMAL, CONTROL, USER_DEFINED, BYTE = 1, 3, 4, 6
UNIGRAM, BPE = 1, 2
BASE = np.uint64(0x9E3779B97F4A7C15)
DIRECTORY_BITS = 20
SHIFT = np.uint64(64 - DIRECTORY_BITS)
#: No piece has a space after another character, or a full stop or comma after a letter, so
#: what lies between such places is encoded alone.
WORD = re.compile(r"(?<=[^ ])(?= )|(?<=[A-Za-zÀ-ÖØ-öø-ÿ])(?=[.,])")


def _hash_table(codes: np.ndarray) -> np.ndarray:
    """Hashes of all prefixes of the rows of ``codes``: one column more than there are characters."""
    mixed = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(29)
    prefixes = np.zeros((codes.shape[0], codes.shape[1] + 1), np.uint64)
    for i in range(codes.shape[1]):
        prefixes[:, i + 1] = prefixes[:, i] * BASE + mixed[:, i]
    return prefixes


def _codes(words: list[str]) -> np.ndarray:
    """Code points of equally long words, a row each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), -1)


class PieceModel:
    """Pieces of a SentencePiece model, in the order in which merges apply, behind sorted hashes.

    Unigram models choose the segmentation with the largest sum of scores. In
    a BPE model two neighbours may stand side by side only if merging would
    leave the boundary between them; exactly one segmentation has only such
    boundaries, and the same search finds it.
    """

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        if proto.normalizer_spec.precompiled_charsmap or proto.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("only models that leave texts as they are can be decoded exactly")
        if any(p.type == USER_DEFINED for p in proto.pieces):
            raise ValueError("models with user-defined pieces are not supported")
        self.prefix = proto.normalizer_spec.add_dummy_prefix
        self.merges = proto.trainer_spec.model_type == BPE
        self.byte_ids = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == BYTE}
        self.unknown_id = next(i for i, p in enumerate(proto.pieces) if p.type == 2)
        self.raw = [bytes([int(p.piece[3:5], 16)]) if p.type == BYTE else b"" if p.type == CONTROL
                    else " ⁇ ".encode() if i == self.unknown_id else p.piece.replace(SPACE, " ").encode()
                    for i, p in enumerate(proto.pieces)]
        pieces = sorted(((len(p.piece) > 1, -p.score, len(p.piece), i, p.piece.replace(SPACE, " "))
                         for i, p in enumerate(proto.pieces) if p.type in (NORMAL, 0)))
        if any(len(WORD.split(p[-1])) > 1 for p in pieces):
            raise ValueError("pieces that span words are not supported")
        self.ids = np.array([p[3] for p in pieces])
        lengths = np.array([p[2] for p in pieces])
        self.longest = int(lengths.max())
        self.unknown = len(pieces)  # stands for any character without a piece
        self.scores = np.array([-p[1] for p in pieces] + [min(-p[1] for p in pieces) - 10])
        self.lengths = np.r_[lengths, 1]
        self.powers = np.cumprod(np.r_[np.uint64(1), np.full(self.longest, BASE)], dtype=np.uint64)
        self.hashes = np.full(len(pieces) + 1, 0x1234567, np.uint64)
        by_length = defaultdict(list)
        for rank, p in enumerate(pieces):
            by_length[p[2]].append(rank)
        tables = {n: _hash_table(_codes([pieces[r][4] for r in ranks])) for n, ranks in by_length.items()}
        for n, ranks in by_length.items():
            self.hashes[ranks] = tables[n][:, n]
        self.order = np.argsort(self.hashes[:-1])
        self.keys = np.r_[self.hashes[:-1][self.order], np.zeros(1, np.uint64)]
        first = np.searchsorted(self.keys[:-1], np.arange(1 << DIRECTORY_BITS, dtype=np.uint64) << SHIFT)
        self.directory = first.astype(np.int32)  # where the keys with given top bits start
        self.crowd = int(np.diff(np.r_[first, len(pieces)]).max())
        self.left = np.arange(len(pieces) + 1)
        self.right = self.left.copy()
        if self.merges:
            for n in sorted(by_length):
                ranks = np.array(by_length[n])
                for k in range(1, n):  # the last merge of each piece
                    a = self.find(tables[n][:, k])
                    b = self.find(tables[n][:, n] - tables[n][:, k] * self.powers[n - k])
                    fits = np.flatnonzero((a >= 0) & (b >= 0) & (a < ranks) & (b < ranks))
                    fits = fits[self.apart(a[fits], b[fits], ranks[fits])]
                    self.left[ranks[fits]], self.right[ranks[fits]] = a[fits], b[fits]

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The rank of the piece with each hash, -1 where there is none."""
        start = self.directory[hashes >> SHIFT]
        found = np.full(len(hashes), -1)
        for step in range(self.crowd):
            at = np.minimum(start + step, len(self.order))
            hit = np.flatnonzero(self.keys[at] == hashes)
            found[hit] = self.order[at[hit]]
        return found

    def apart(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray | None = None) -> np.ndarray:
        """Whether merging keeps the boundary between pieces ``a`` and ``b``.

        Undoes the merges inside the two pieces, latest first: the boundary
        falls if at any time the pieces that then met there had an earlier
        merge with each other than the one undone last.
        """
        keeps = np.ones(len(a), bool)
        live = np.arange(len(a))
        a, b = a.copy(), b.copy()
        limit = np.full(len(a), len(self.ids) + 2) if limit is None else limit.copy()
        while len(live):
            joined = self.lengths[a] + self.lengths[b]
            rank = self.find(self.hashes[a] * self.powers[self.lengths[b]] + self.hashes[b])
            lost = (rank >= 0) & (joined <= self.longest) & (rank < limit)
            keeps[live[lost]] = False
            whole_a, whole_b = self.right[a] == a, self.left[b] == b
            undo_a = ~whole_a & ((a > b) | whole_b)
            limit = np.where(undo_a, a, b + 1)
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b])
            stay = ~lost & ~(whole_a & whole_b)
            live, a, b, limit = live[stay], a[stay], b[stay], limit[stay]
        return keeps

    def segment(self, words: list[str]) -> np.ndarray:
        """Ranks of the pieces of equally long words, a row each, from the right and filled up with -1."""
        codes = _codes(words)
        count, length = codes.shape
        prefixes = _hash_table(codes)
        best = np.zeros((count, length + 1))
        best[:, 1:] = -np.inf
        last = np.full((count, length + 1), -1)
        for end in range(1, length + 1):
            rows = np.arange(count)  # in a BPE model, those whose only fitting piece isn't found yet
            for size in range(min(self.longest, end), 0, -1):
                start = end - size
                piece = self.find(prefixes[rows, end] - prefixes[rows, start] * self.powers[size])
                if size == 1:
                    piece[piece < 0] = self.unknown
                fits = np.flatnonzero(piece >= 0)
                if self.merges and start:
                    fits = fits[self.apart(last[rows[fits], start], piece[fits])]
                here, piece = rows[fits], piece[fits]
                score = best[here, start] + (0 if self.merges else self.scores[piece])
                better = score > best[here, end]
                best[here[better], end], last[here[better], end] = score[better], piece[better]
                if self.merges:
                    rows = np.delete(rows, fits)
        path, at, rows = np.full((count, length), -1), np.full(count, length), np.arange(count)
        for step in range(length):
            open_ = at > 0
            path[open_, step] = last[rows[open_], at[open_]]
            at[open_] -= self.lengths[path[open_, step]]
        return path

    def _spelled(self, word: str, path: list[int]) -> bytes:
        """Ids of a word with characters that have no piece: their bytes, or the unknown id."""
        ids, at = [], 0
        for rank in path:
            size = int(self.lengths[rank])
            if rank != self.unknown:
                ids.append(int(self.ids[rank]))
            elif self.byte_ids:
                ids.extend(self.byte_ids[b] for b in word[at:at + size].encode())
            else:
                ids.append(self.unknown_id)
            at += size
        return array("i", ids).tobytes()

    def encode_words(self, words: list[str]) -> dict[str, bytes]:
        """The ids of distinct words, as bytes of 32-bit integers."""
        found, by_length = {"": b""}, defaultdict(list)
        for w in filter(None, words):
            by_length[len(w)].append(w)
        for length, group in by_length.items():
            step = max(1, 250_000 // length)
            for at in range(0, len(group), step):
                part = group[at:at + step]
                path = self.segment(part)
                many = (path >= 0).sum(axis=1)
                odd = (path == self.unknown).any(axis=1)
                forward = path[:, ::-1]
                flat = self.ids[np.where(forward >= 0, forward, 0).clip(max=len(self.ids) - 1)].astype("<i4")
                for row, word in enumerate(part):
                    tail = length - many[row]
                    found[word] = self._spelled(word, forward[row, tail:].tolist()) if odd[row] else flat[row, tail:].tobytes()
        return found


class Codec:
    """Texts to piece ids and back; keeps about ``most`` words it has encoded, those used last.

    Words of more than ``longest`` characters aren't kept: in scripts without
    spaces they are whole texts.
    """

    def __init__(self, model: bytes, most: int = 300_000, longest: int = 64):
        self.model, self.most, self.longest = PieceModel(model), most, longest
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        distinct: dict[str, str] = {}  # so that a repeated word takes memory once
        words = []
        for text in texts:
            parts = WORD.split(" " + text if self.model.prefix and text else text)
            words.append([*map(distinct.setdefault, parts, parts)])
        missing = [w for w in distinct if w not in self.recent]
        self.recent |= {w: self.older[w] for w in missing if w in self.older}
        new = [w for w in missing if w not in self.recent]
        self.recent |= self.model.encode_words(new)
        found = [b"".join(map(self.recent.__getitem__, w)) for w in words]
        for word in new:
            if len(word) > self.longest:
                del self.recent[word]
        if len(self.recent) > self.most // 2:
            self.older, self.recent = self.recent, {}
        return found

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(map(self.model.raw.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if self.model.prefix and text else text


def _portions(batch: pa.RecordBatch, lengths: pa.Array, size: int) -> Iterator[pa.RecordBatch]:
    """The batch in slices whose rows have lengths of about ``size`` in all, so that long texts take no more memory."""
    ends = np.cumsum(pc.fill_null(lengths, 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    edges = [0, *(np.flatnonzero(np.diff(ends // size)) + 1).tolist(), batch.num_rows]
    for start, end in zip(edges, edges[1:], strict=False):
        yield batch.slice(start, end - start)


@lru_cache(maxsize=1)
def codec(model: bytes) -> Codec:
    return Codec(model)


def encode(documents: DataFrame, model: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, piece_ids`` for each document, over its whole text.

    ``model`` holds the bytes of a SentencePiece model file, which is as large
    as its vocabulary and is sent to each executor once. The ids are those that
    the model's own library gives. Null and empty texts have no ids; null ids
    stay null; repeated rows are encoded alike. Other columns are not read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(shared.value)
        for batch in batches:
            for part in _portions(batch, pc.binary_length(batch.column(1)), 2_000_000):
                found = own.encode([t or "" for t in part.column(1).to_pylist()])
                offsets = np.r_[0, np.cumsum([len(f) // 4 for f in found])].astype(np.int32)
                values = pa.array(np.frombuffer(b"".join(found), "<i4"))
                yield pa.record_batch([part.column(0), pa.ListArray.from_arrays(pa.array(offsets), values)],
                                      ["doc_id", "piece_ids"])
        pa.default_memory_pool().release_unused()  # the worker lives on, beside those of other tasks

    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, "doc_id long, piece_ids array<int>")


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """Adds ``text``, spelled from ``piece_ids``, to ``doc_id, piece_ids``; null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(shared.value)
        for batch in batches:
            for part in _portions(batch, pc.list_value_length(batch.column(1)), 500_000):
                lists = part.column(1)
                values, edges = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
                texts = [own.decode(values[a:b]) for a, b in zip(edges, edges[1:], strict=False)]
                yield pa.record_batch([part.column(0), lists, pa.array(texts, pa.string())], ["doc_id", "piece_ids", "text"])
        pa.default_memory_pool().release_unused()

    return encoded.select("doc_id", "piece_ids").mapInArrow(run, "doc_id long, piece_ids array<int>, text string")
