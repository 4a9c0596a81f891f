"""Which tokens of two tokenizers spell the same stretch of a text, and how often ids meet.

Texts are cut into the runs that neither tokenizer joins, and each distinct run
is encoded and aligned once. What a document links is then put together from
its runs, a few hundred documents at a time.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.llm.storage import staged

#: How byte-level tokenizers cut a text before they merge.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A single space between two words. No token holds a word and the space after it.
BETWEEN = re.compile(r"(?<=\S) (?=\S)")
#: Texts without these are cut the same by every single space.
ODD_SPACE = re.compile(r" (?:\s|\Z|(?<=\s )|(?<=\A ))")
PAST_WORD = re.compile(r"\S ")
#: SentencePiece's sign for a space.
SPACE = "▁"
NAMES = ["n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"]


def _byte_signs() -> dict[str, int]:
    """The signs that spell bytes in byte-level vocabularies: printable Latin-1 as itself, other bytes from U+0100 on."""
    printable = [b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_level_encoding(tokenizer_json: str) -> tuple[list[bytes], tiktoken.Encoding]:
    """The bytes of each id of a byte-level tokenizer, and its encoding, to which special tokens are plain text."""
    source = json.loads(tokenizer_json)
    vocabulary, merges = source["model"]["vocab"], source["model"]["merges"]
    merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in merges]
    if source["pre_tokenizer"]["type"] != "ByteLevel" or merged != sorted(merged):
        raise ValueError("a byte-level tokenizer is needed whose ids follow the order of its merges")
    signs = _byte_signs()
    added = {t["id"]: t["content"].encode() for t in source["added_tokens"]}
    plain = {i: bytes(map(signs.__getitem__, t)) for t, i in vocabulary.items() if i not in added}
    ranks = {t: i for i, t in plain.items()}
    spelled = plain | added
    return ([spelled.get(i, b"") for i in range(max(spelled) + 1)],
            tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={}))


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places in ``a`` and in ``b`` of each value that both hold; both ascend without repeats.

    The shorter list leads and looks its values up in the longer one, all of
    them together: each starts at the same share of the way, moves off in steps
    that double until the value lies between, and then halves what is left.
    """
    if len(a) > len(b):
        return common_ends(b, a)[::-1]
    if not len(a):
        return np.zeros(0, int), np.zeros(0, int)
    last = len(b) - 1
    low = np.arange(len(a)) * len(b) // len(a)
    high, step = low.copy(), 1
    while (far := np.flatnonzero((b[low] > a) & (low > 0))).size:
        high[far], low[far] = low[far], np.maximum(low[far] - step, 0)
        step *= 2
    step = 1
    while (far := np.flatnonzero((b[high] < a) & (high < last))).size:
        low[far], high[far] = high[far], np.minimum(high[far] + step, last)
        step *= 2
    while (low < high).any():
        middle = (low + high) // 2
        less = b[middle] < a
        low, high = np.where(less, np.minimum(middle + 1, high), low), np.where(less, high, middle)
    found = np.flatnonzero(b[low] == a)
    return found, low[found]


def _runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, ``lengths`` of them, one run after the other."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


def _distinct(group: np.ndarray, ids: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each group's distinct ids with their numbers, sorted by group."""
    keys, times = np.unique(group * most + ids, return_counts=True)
    return keys // most, keys % most, times


class Aligner:
    """Aligns texts word by word and remembers the words, up to ``most`` characters of them."""

    def __init__(self, tokenizer_json: str, model: bytes, most: int = 4_000_000):
        self.most = most
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.first_bytes, self.first = byte_level_encoding(tokenizer_json)
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.second_bytes = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace(SPACE, " ").encode()
                             for i, p in enumerate(pieces)]
        #: Whether texts may be cut between words: no token goes on after a word's end.
        self.cuts = not any(PAST_WORD.search(t.decode(errors="replace")) for t in [*self.first_bytes, *self.second_bytes])
        self.first_length, self.second_length = (np.array([*map(len, x)]) for x in (self.first_bytes, self.second_bytes))
        # Each id as it stands in `groups`, with the sign that follows it.
        self.first_text = np.array([f"{i}{sign}" for sign in ",|" for i in range(len(self.first_bytes))], object)
        self.second_text = np.array([f"{i}{sign}" for sign in ",;\n" for i in range(len(pieces))], object)
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.held = 0
        self.groups: list[str | None] = []
        #: For each word: its tokens in either tokenizer, groups and links; where its id pairs start.
        self.counts, self.starts = array("q"), array("q", [0])
        self.pairs, self.times = array("q"), array("q")

    def words(self, text: str) -> list[str]:
        if not self.cuts:
            return [text]
        return BETWEEN.split(text) if ODD_SPACE.search(text) else text.split(" ")

    def learn(self, words: list[str]) -> None:
        """Encodes and aligns ``words``, which are new, many in one text."""
        even = [w for w in words if self.cuts and w[:1].strip() and w[-1:].strip()]
        self._learn([even[i:i + 64] for i in range(0, len(even), 64)] + [[w] for w in set(words).difference(even)])

    def _learn(self, texts: list[list[str]]) -> None:
        whole = [f" {' '.join(words)}" for words in texts]
        first = [*map(self.first.encode_ordinary, whole)]
        second = self.second.encode([t[1:] for t in whole], num_threads=1)
        right = [b"".join(map(self.first_bytes.__getitem__, a)) == b"".join(map(self.second_bytes.__getitem__, b)) == t.encode()
                 for t, a, b in zip(whole, first, second, strict=True)]
        self._align([w for words, ok in zip(texts, right) if ok for w in words],
                    np.fromiter(chain.from_iterable(compress(first, right)), np.int64),
                    np.fromiter(chain.from_iterable(compress(second, right)), np.int64))
        changed = [words for words, ok in zip(texts, right) if not ok]
        for word in (words[0] for words in changed if len(words) == 1):
            self._remember([word], [None], np.zeros((1, 4), np.int64), np.zeros(1, np.int64))
        if apart := [[w] for words in changed if len(words) > 1 for w in words]:
            self._learn(apart)

    def _remember(self, words: list[str], groups: list[str | None], counts: np.ndarray, pairs: np.ndarray) -> None:
        """``pairs`` are the numbers of id pairs of each word."""
        self.number.update(zip(words, range(len(self.groups), len(self.groups) + len(words)), strict=True))
        self.held += sum(map(len, words))
        self.groups += groups
        self.counts.frombytes(counts.astype(np.int64).tobytes())
        self.starts.frombytes((self.starts[-1] + np.cumsum(pairs)).astype(np.int64).tobytes())

    def _align(self, words: list[str], a: np.ndarray, b: np.ndarray) -> None:
        """Aligns the ids of ``words``, which follow each other without a gap."""
        if not words:
            return
        a_ends, b_ends = np.cumsum(self.first_length[a]), np.cumsum(self.second_length[b])
        last_a, last_b = common_ends(a_ends, b_ends)
        # Between two common ends lies a group; the differences of their places are its numbers of tokens.
        n_a, n_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        word_ends = np.cumsum(np.fromiter((len(w.encode()) + 1 for w in words), np.int64, len(words)))
        word = np.searchsorted(word_ends, a_ends[last_a])
        counts = np.stack([np.bincount(word, x, len(words)) for x in (n_a, n_b, np.ones_like(n_a), n_a * n_b)], axis=1)

        group_a, group_b = np.repeat(np.arange(len(n_a)), n_a), np.repeat(np.arange(len(n_b)), n_b)
        follows_a, follows_b = np.zeros(len(a), int), np.zeros(len(b), int)
        follows_a[last_a] = follows_b[last_b] = 1
        follows_b[last_b[np.diff(word, append=len(words)) > 0]] = 2
        text = np.empty(len(a) + len(b), object)
        text[np.arange(len(a)) + (last_b + 1 - n_b)[group_a]] = self.first_text[follows_a * len(self.first_bytes) + a]
        text[np.arange(len(b)) + (last_a + 1)[group_b]] = self.second_text[follows_b * len(self.second_bytes) + b]

        group_a, id_a, times_a = _distinct(group_a, a, len(self.first_bytes))
        group_b, id_b, times_b = _distinct(group_b, b, len(self.second_bytes))
        many = np.bincount(group_b, minlength=len(n_b))
        partner = _runs((np.cumsum(many) - many)[group_a], many[group_a])
        self.pairs.frombytes((np.repeat(id_a, many[group_a]) * len(self.second_bytes) + id_b[partner]).tobytes())
        self.times.frombytes((np.repeat(times_a, many[group_a]) * times_b[partner]).tobytes())
        self._remember(words, "".join(text.tolist())[:-1].split("\n"), counts,
                       np.bincount(word[group_a], many[group_a], len(words)))

    def align(self, texts: list[str | None]) -> pa.RecordBatch:
        """One row per text, see ``align_tokens``."""
        if self.held > self.most:
            self.forget()
        words = [self.words(t) if t else [] for t in texts]
        if new := list(set().union(*words).difference(self.number)):
            self.learn(new)
        numbers, groups = [], []
        for own in words:
            own = list(map(self.number.__getitem__, own))
            parts = list(map(self.groups.__getitem__, own))
            whole = None not in parts
            numbers.append(own if whole else [])
            groups.append(";".join(parts) if whole else "")
        sizes = np.array([*map(len, numbers)], int)
        edges = np.concatenate([[0], np.cumsum(sizes)])
        word = np.fromiter(chain.from_iterable(numbers), np.int64, edges[-1])
        sums = np.concatenate([np.zeros((1, 4), int), np.cumsum(np.asarray(self.counts).reshape(-1, 4)[word], axis=0)])

        # Each distinct word of a text once, then its id pairs, then each distinct pair once.
        text, word, times = _distinct(np.repeat(np.arange(len(texts)), sizes), word, max(1, len(self.groups)))
        starts = np.asarray(self.starts)
        lengths = starts[word + 1] - starts[word]
        places = _runs(starts[word], lengths)
        pairs = len(self.first_bytes) * len(self.second_bytes)
        key, where = np.unique(np.repeat(text, lengths) * pairs + np.asarray(self.pairs)[places], return_inverse=True)
        times = np.bincount(where, np.asarray(self.times)[places] * np.repeat(times, lengths), len(key))
        a, b = np.divmod(key % pairs, len(self.second_bytes))
        offsets = pa.array(np.searchsorted(key, np.arange(len(texts) + 1) * pairs), pa.int32())
        return pa.record_batch([*map(pa.array, (sums[edges[1:]] - sums[edges[:-1]]).T), pa.array(groups, pa.string()),
                                pa.ListArray.from_arrays(offsets, pa.array(a << 32 | b)),
                                pa.ListArray.from_arrays(offsets, pa.array(times.astype(np.int64)))], NAMES)


@lru_cache(maxsize=1)
def _aligner(tokenizer_json: str, model: bytes) -> Aligner:
    return Aligner(tokenizer_json, model)


def align_tokens(documents: DataFrame, tokenizer_json: str, model: bytes, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """The tokens of each text in both tokenizers, in the smallest groups that spell the same bytes.

    ``tokenizer_json`` is a byte-level tokenizer, called A, and ``model`` a
    SentencePiece model, called B, which puts a space before each text; A gets
    that space too. Per row: ``doc_id``, the numbers of tokens ``n_a`` and
    ``n_b`` and of groups ``n_groups``; ``groups`` as ``a1,a2|b1;a3|b2,b3``; and
    what is linked, which is every token of A with every token of B in its
    group: ``n_links``, the distinct id pairs ``pairs`` (A's id times 2^32 plus
    B's) and ``times``, how often each is linked.

    Null and empty texts have no tokens, nor has a text that one tokenizer
    changes, such as one that holds SentencePiece's own sign for a space. Each
    row is aligned on its own, so repeated and missing ids stay as they are.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast((tokenizer_json, model))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                piece = batch.slice(start, 256)
                found = aligner.align(piece.column(1).to_pylist())
                yield pa.record_batch([piece.column(0), *found.columns], ["doc_id", *NAMES])

    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(align, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, "
                                  "pairs array<long>, times array<long>")


def with_link_counts(aligned: DataFrame, most_broadcast: int = 1 << 19) -> DataFrame:
    """``aligned`` with how common each row's links are in all of it; ``pairs`` and ``times`` go.

    An id pair's count is the number of rows that link it. ``count_sum`` adds
    the counts of a row's links; ``n_best`` is how many of them have the highest
    count that any pair with the same id of A has.

    At most ``most_broadcast`` of the most common pairs are looked up in a
    broadcast table. The others are rare and joined through a shuffle.
    """
    rows = staged(aligned.withColumn("row", F.monotonically_increasing_id()), "token-links")
    counts = staged(rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")), "pair-counts")
    first_id = F.shiftright("pair", 32)
    # One row for each id of the vocabulary at most.
    highest = counts.groupBy(first_id.alias("a")).agg(F.max("n").alias("highest"))
    counts = staged(counts.join(F.broadcast(highest), first_id == F.col("a"))
                    .select("pair", "n", (F.col("n") == F.col("highest")).cast("long").alias("best")), "pair-ranks")
    least = _least_common(counts, most_broadcast)
    common = F.broadcast(counts.where(F.col("n") >= least))
    links = rows.select("row", F.inline(F.arrays_zip("pairs", "times")).alias("pair", "times"))

    def sums(found: DataFrame) -> DataFrame:
        return found.groupBy("row").agg(F.sum(F.col("times") * F.col("best")).alias("n_best"),
                                        F.sum(F.col("times") * F.col("n")).alias("count_sum"))

    found = sums(links.join(common, "pair"))
    if least > 1:
        rare = links.join(common, "pair", "left_anti").join(counts.where(F.col("n") < least), "pair")
        found = found.unionByName(sums(rare)).groupBy("row").agg(F.sum("n_best").alias("n_best"),
                                                                 F.sum("count_sum").alias("count_sum"))
    return rows.drop("pairs", "times").join(found, "row", "left").drop("row").fillna(0, ["n_best", "count_sum"])


def _least_common(counts: DataFrame, most: int) -> int:
    """The least power of two that at most ``most`` pairs reach with their count."""
    sizes = dict(counts.groupBy(F.floor(F.log2("n")).cast("int")).count().collect())
    power, total = max(sizes, default=0) + 1, 0
    while power and total + sizes.get(power - 1, 0) <= most:
        power -= 1
        total += sizes.get(power, 0)
    return 1 << power
