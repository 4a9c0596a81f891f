"""Token ids as flat binary files with 64-bit document offsets."""

from __future__ import annotations

import gc
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: No token of a byte-level vocabulary reaches over these places: before a space that a word
#: follows, after a single line break, and between a letter and a full stop or comma.
WORD = re.compile(r"(?= \S)")
UNIT = re.compile(r"(?<=\S\n)(?=\S)|(?<=[A-Za-zÀ-ÖØ-öø-ÿ])(?=[.,])")
#: Plain string functions cut the same words from texts without these.
ODD_SPACE = re.compile(r" \s|\0")
PART = pa.schema([("part", pa.int32()), ("file", pa.string()), ("documents", pa.int64()), ("tokens", pa.int64()),
                  ("width", pa.int32())])
MANIFEST = "part int, file string, first_document long, first_token long, documents long, tokens long, width int"


def _words(text: str) -> list[str]:
    """The text cut before each space that a word follows."""
    return WORD.split(text) if ODD_SPACE.search(text) else text.replace(" ", "\0 ").split("\0")


class Encoder:
    """Encodes texts with a byte-level tokenizer, each distinct word and each distinct unit of words once.

    Both are kept as the bytes of their ids; the memory is emptied when it
    holds ``most`` of them, so its size does not follow the corpus.
    """

    def __init__(self, tokenizer_json: str, most: int = 2_000_000):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.code = {2: "H", 4: "I"}[self.width]
        self.most = most
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian integers of ``width`` bytes.

        Nothing here refers to itself, so the search for reference cycles, which
        would go through all these small objects again and again, is paused.
        """
        paused = gc.isenabled()
        gc.disable()
        try:
            return self._encode(texts)
        finally:
            if paused:
                gc.enable()

    def _encode(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > self.most:
            self.known = {}
        words = [_words(t) for t in texts]
        new = set().union(*words).difference(self.known)
        units = {w: UNIT.split(w) for w in new if not w[1:].isalpha()}
        single = list(new.difference(units).union(*units.values()).difference(self.known))
        for at in range(0, len(single), 256):  # few of the library's large results live at once
            part = single[at:at + 256]
            for unit, found in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False), strict=True):
                self.known[unit] = array(self.code, found.ids).tobytes()
        for word, parts in units.items():
            self.known[word] = b"".join(map(self.known.__getitem__, parts))
        return [b"".join(map(self.known.__getitem__, w)) for w in words]


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> Encoder:
    return Encoder(tokenizer_json)


def write_token_files(documents: DataFrame, folder: str, tokenizer_json: str, end_id: int | None = None,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Writes all documents' token ids to ``folder`` in ascending id order; returns the manifest.

    Each part is three flat files: ``.tokens`` (unsigned 16-bit ids, 32-bit for
    vocabularies beyond 65,536), ``.offsets`` (64-bit, one more than there are
    documents) and ``.ids`` (64-bit document ids). Offsets count from the part's
    start; the manifest, written beside the parts, adds each part's first token
    and document from the prefix sums of the parts' sizes. ``folder`` is new and
    on storage that all executors reach. A repeated task writes under another
    name, and only files that the manifest names count.

    Null texts count as empty. Rows without an id come first, with id
    -9223372036854775808. Rows that repeat an id are all written, in no fixed
    order among themselves. ``end_id``, if given, follows each document.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer_json)
    end = end_id

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        stop = b"" if end is None else array(encoder.code, [end]).tobytes()
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex[:12]}"
        store, path = fs.FileSystem.from_uri(f"{folder}/{name}")
        store.create_dir(path.rpartition("/")[0])
        total, documents_here = 0, 0
        with store.open_output_stream(f"{path}.tokens") as tokens, store.open_output_stream(f"{path}.offsets") as offsets, \
                store.open_output_stream(f"{path}.ids") as ids:
            offsets.write(np.zeros(1, "<i8").tobytes())
            for batch in batches:
                for start in range(0, batch.num_rows, 512):
                    piece = batch.slice(start, 512)
                    encoded = [e + stop for e in encoder.encode([t or "" for t in piece.column(1).to_pylist()])]
                    ends = total + np.cumsum([len(e) // encoder.width for e in encoded], dtype="<i8")
                    tokens.write(b"".join(encoded))
                    offsets.write(ends.tobytes())
                    ids.write(piece.column(0).to_numpy().astype("<i8").tobytes())
                    total, documents_here = int(ends[-1]), documents_here + piece.num_rows
        yield pa.RecordBatch.from_pylist([{"part": part, "file": name, "documents": documents_here, "tokens": total,
                                           "width": encoder.width}], PART)

    lowest = F.lit(-(1 << 63))
    rows = documents.select(F.coalesce(F.col(id_column).cast("long"), lowest).alias("doc_id"), F.col(text_column).alias("text"))
    parts = (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
             .mapInArrow(write, "part int, file string, documents long, tokens long, width int").collect())
    manifest, document, token = [], 0, 0
    for p in sorted(parts):
        manifest.append((p.part, p.file, document, token, p.documents, p.tokens, p.width))
        document, token = document + p.documents, token + p.tokens
    spark.createDataFrame(manifest, MANIFEST).coalesce(1).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def _opened(uri: str, kind: str) -> np.ndarray:
    """A flat file as an array: mapped where the store is a local or mounted folder, else read."""
    store, path = fs.FileSystem.from_uri(uri)
    if store.get_file_info(path).size == 0:
        return np.zeros(0, kind)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, kind, "r")
    with store.open_input_file(path) as f:
        return np.frombuffer(f.read(), kind)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document in the files: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before this one; ``ids_crc32`` is
    the CRC-32 of its ids as little-endian 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in b.to_pylist()):
            base = f"{folder}/{part['file']}"
            tokens = _opened(f"{base}.tokens", f"<u{part['width']}")
            offsets, ids = _opened(f"{base}.offsets", "<i8"), _opened(f"{base}.ids", "<i8")
            for start in range(0, len(ids), 8192):
                edges = offsets[start:start + 8193]
                sums = [zlib.crc32(tokens[a:b].astype("<u4")) for a, b in zip(edges, edges[1:], strict=False)]
                yield pa.record_batch([pa.array(ids[start:start + 8192]), pa.array(edges[:-1] + part["first_token"]),
                                       pa.array(np.diff(edges)), pa.array(sums, pa.int64())],
                                      ["doc_id", "start", "n_tokens", "ids_crc32"])

    manifest = read_manifest(spark, folder)
    parts = max(1, manifest.count())
    return manifest.repartitionByRange(parts, "part").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")
