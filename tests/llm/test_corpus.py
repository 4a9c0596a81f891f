"""Corpus operators against brute force on small rows made up for these tests."""

from __future__ import annotations

import hashlib
import os
import random
import tracemalloc
import zlib
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripscope.llm import (components, decontaminate, exact_dedup, language_id, quality, sentencepiece_codec, simhash,
                           storage, token_files)

DOCS = "doc_id long, text string, content string, node long"
ODD = [None, "", "   ", "\n", "a", "A b", "a B", "É", "é", "x y z", "X Y Z", "ß" * 3, "日本語 テキスト", "a " * 30000]


def documents(spark, texts):
    """Rows with extra columns named like ones that operators use inside."""
    return spark.createDataFrame([(i, t, "clash", -i) for i, t in enumerate(texts)], DOCS)


def lower(text):
    return (text or "").encode().lower()


@pytest.mark.parametrize("texts", [ODD + ["x y z"] * 20, []])
@pytest.mark.parametrize("collide", [False, True])
def test_exact_duplicates(spark, texts, collide):
    kind = {"content_hash": lambda t: F.substring(F.md5(t), 1, 0)} if collide else {}
    got = {r.doc_id: r for r in exact_dedup.exact_duplicates(documents(spark, texts), **kind).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        same = [j for j, u in enumerate(texts) if lower(u) == lower(t)]
        r = got[i]
        assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), i == max(same))
        assert r.text_sha256 == hashlib.sha256(lower(t)).hexdigest()


def plain_fingerprint(text):
    words = lower(text).split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(n, linked):
    label = list(range(n))
    for _ in range(n):
        for a in range(n):
            for b in range(a):
                if linked(a, b):
                    label[a] = label[b] = min(label[a], label[b])
    return label


@pytest.mark.parametrize("cell_size", [4096, 3])
def test_near_duplicates(spark, cell_size):
    rng = random.Random(3)
    base = [" ".join(rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(120)) for _ in range(4)]
    texts = ODD[:-1] + [" ".join(w if rng.random() > 0.01 else "new" for w in rng.choice(base).split()) for _ in range(40)]
    marks = [plain_fingerprint(t) for t in texts]
    label = plain_components(len(texts), lambda a, b: (marks[a] ^ marks[b]).bit_count() <= 3)
    got = simhash.near_duplicates(documents(spark, texts), cell_size=cell_size).collect()
    assert {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in got} == dict(enumerate(zip(marks, label)))
    assert len(set(label)) < len(label) - 15  # the rows do hold groups


def test_near_duplicates_of_no_rows(spark):
    assert simhash.near_duplicates(documents(spark, [])).collect() == []


def test_tree_links_finds_every_close_pair():
    rng = np.random.default_rng(5)
    marks = np.unique(rng.integers(0, 1 << 12, 600).astype(np.uint64))
    shard = np.sort(rng.integers(0, 5, len(marks)))
    a, b = simhash.tree_links(shard, marks, 2)
    found = {(int(x), int(y)) for x, y in zip(a, b)}
    assert found == {(i, j) for i in range(len(marks)) for j in range(i)
                     if shard[i] == shard[j] and int(marks[i] ^ marks[j]).bit_count() <= 2}


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(100, 90), (90, 95), (7, 7)]
    got = dict(components.connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**{i: 10 for i in range(11, 61)}, 95: 90, 100: 90}


def test_token_files_round_trip(spark):
    source = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(source)
    texts = ODD + ["two\n\nlines,  it's\t12.5 <|endoftext|> end ", "a \n b", "é.\nÉ, x"]
    folder = storage.new_folder(spark, "test")
    token_files.write_token_files(documents(spark, texts).repartition(5), folder, source, end_id=2)
    start = 0
    got = token_files.read_token_files(spark, folder).orderBy("doc_id").collect()
    assert len(got) == len(texts)
    for r, text in zip(got, texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    empty = storage.new_folder(spark, "test")
    token_files.write_token_files(documents(spark, []), empty, source)
    assert token_files.read_token_files(spark, empty).collect() == []


def test_pieces_match_the_library_and_decode_exactly(spark):
    path = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=str(path))
    texts = ODD + ["  two   spaces,end.", "aaaaaaaaaaaaaaa internationalization", "\U0001F600 1234.5"]
    encoded = sentencepiece_codec.encode(documents(spark, texts), path.read_bytes())
    got = {r.doc_id: r for r in sentencepiece_codec.decode(encoded, path.read_bytes()).collect()}
    for i, text in enumerate(texts):
        assert (got[i].piece_ids, got[i].text) == (library.encode(text or ""), text or "")


def test_encoding_holds_repeated_words_once_and_no_long_texts():
    codec = sentencepiece_codec.Codec(Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes())
    codec.encode(["one two three"])
    tracemalloc.start()
    codec.encode(["one two three " * 1000] * 100)
    repeated = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert repeated < 8_000_000  # 300,000 words, which take over 16 MB one by one
    tracemalloc.start()
    codec.encode([f"{i:04}" * 40 for i in range(1000)])
    kept = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert kept < 200_000


def test_forgotten_words_are_encoded_again():
    path = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=str(path))
    rng = random.Random(5)
    codec = sentencepiece_codec.Codec(path.read_bytes(), most=20, longest=6)
    for _ in range(40):
        texts = [" ".join("ab" * rng.randint(1, 5) + rng.choice("xyz") for _ in range(8)), ""]
        assert [np.frombuffer(ids, "<i4").tolist() for ids in codec.encode(texts)] == [library.encode(t) for t in texts]
        assert len(codec.recent) + len(codec.older) < 40


def test_unigram_segmentation_has_the_best_score():
    from sentencepiece import sentencepiece_model_pb2 as pb
    rng = random.Random(2)
    pieces = {p: -rng.uniform(1, 5) for p in ["a", "b", "c", "ab", "bc", "abc", "ca", "aa", "cab", "bca"]}
    proto = pb.ModelProto()
    proto.trainer_spec.model_type = sentencepiece_codec.UNIGRAM
    proto.normalizer_spec.remove_extra_whitespaces = proto.normalizer_spec.add_dummy_prefix = False
    for p, score, kind in [("<unk>", 0, 2), *((p, s, 1) for p, s in pieces.items())]:
        proto.pieces.add(piece=p, score=score, type=kind)
    codec = sentencepiece_codec.Codec(proto.SerializeToString())
    names = ["<unk>", *pieces]

    def best(word):
        return max((pieces[word[:k]] + best(word[k:]) for k in range(1, len(word) + 1) if word[:k] in pieces), default=0)

    for word in {"".join(rng.choice("abc") for _ in range(rng.randint(1, 9))) for _ in range(80)}:
        found = [names[i] for i in np.frombuffer(codec.encode([word])[0], "<i4")]
        assert "".join(found) == word and sum(map(pieces.get, found)) == pytest.approx(best(word))


def test_contained_items(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    items = [" ".join(rng.choices(words, k=n)) for n in (4, 5, 9, 20, 40, 60)] + [None, "", "a b a b a b a b", "Capital of France is", "日本の首都は東京です", "首都"]
    texts = [*ODD, "The capital of France is Paris.", "The capital of all France is Paris.", "日本の首都は東京です。", "東京の首"]
    for item in items[:6]:
        for broken in (0, 1, 2, 6):
            parts = item.split()
            for _ in range(broken):
                parts[rng.randrange(len(parts))] = "other"
            texts.append(" ".join(rng.choices(words, k=200)) + ". " + ", ".join(parts).upper() + "! " + " ".join(rng.choices(words, k=900)))

    def shingles(text):
        w = "".join(f" {c} " if "぀" < c < "鿿" else c if c.isalnum() else " " for c in (text or "").lower()).split()
        return {n: {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} for n in range(1, 6)}, min(5, len(w))

    known = [shingles(t)[0] for t in texts]
    expected = set()
    for i, (sets, n) in enumerate(map(shingles, items)):
        expected |= {(d, i) for d, own in enumerate(known) if n and len(sets[n] & own[n]) >= 0.8 * len(sets[n])}
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = decontaminate.contained_items(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == expected and len(got) == len(expected) > 8
    assert decontaminate.contained_items(documents(spark, []), benchmark).collect() == []
    halves = spark.createDataFrame([(1, "one two three four five six"), (1, "five six seven eight nine ten"), (None, "one two three")],
                                   "doc_id long, text string")
    whole = spark.createDataFrame([(1, "one two three four five six seven eight nine ten"), (2, "four five")], "item_id long, text string")
    assert [r.item_id for r in decontaminate.contained_items(halves.union(halves), whole).collect()] == [2]


def test_few_training_rows_reach_the_driver(spark):
    for rows in (0, 10, 100_000):
        got = language_id.drawn(spark.range(rows), F.xxhash64("id"), 1000).count()
        assert min(rows, 1000) <= got <= min(rows, 2000)


def test_quality_separates_held_out_texts(spark):
    rng = random.Random(6)
    good = [" ".join(rng.choices(["the", "river", "runs", "quietly", "past", "old", "stone", "mills."], k=60)) for _ in range(300)]
    bad = [" | ".join(rng.choices(["buy", "###", "$$$", "now"], k=40)) for _ in range(100)]
    texts = ODD + good + bad
    docs = documents(spark, texts)
    labels = docs.where(f"doc_id >= {len(ODD)}").select("doc_id", (F.col("doc_id") < len(ODD) + 300).cast("int").alias("quality"))
    got = {r.doc_id: r for r in quality.document_quality(docs, labels, F.col("doc_id") % 2 == 0).collect()}
    assert len(got) == len(texts) and all(0 <= r.score <= 1 for r in got.values())
    assert all(got[i].predicted == (i < len(ODD) + 300) for i in range(len(ODD), len(texts)) if i % 2)
    untrained = quality.document_quality(docs, labels.where("false"), F.lit(True)).collect()
    assert {r.score for r in untrained} == {0.5}


def test_isotonic_is_the_closest_rising_line():
    got = quality.isotonic(np.array([1.0, 0.0, 2.0, 1.0, 5.0]), np.array([1.0, 1.0, 1.0, 3.0, 1.0]))
    assert got.tolist() == [0.5, 0.5, 1.25, 1.25, 5.0]


def test_language_gradients_match_differences():
    rng = np.random.default_rng(1)
    data = rng.integers(0, 5, (6, 3))
    data[4:, 0] = language_id.PAD
    table, recurrent = rng.normal(size=(3, 257, 2)).astype("f4"), rng.normal(size=(3, 2, 2)).astype("f4")
    pull = rng.normal(size=(6, 3, 2)).astype("f4")
    kept = []
    states = language_id.run_cells(table, recurrent, data, kept)
    by_table, by_recurrent = language_id._through_time(table, recurrent, data, states, kept, pull)
    for values, gradient, at in [(table, by_table, (0, 1, 1)), (table, by_table, (1, 2, 0)), (table, by_table, (2, 3, 1)),
                                 (recurrent, by_recurrent, (0, 1, 0)), (recurrent, by_recurrent, (1, 0, 1)), (recurrent, by_recurrent, (2, 1, 1))]:
        sides = []
        for step in (0.01, -0.02):
            values[at] += step
            sides.append(float((language_id.run_cells(table, recurrent, data) * pull).sum()))
        values[at] += 0.01
        assert (sides[0] - sides[1]) / 0.02 == pytest.approx(gradient[at], abs=0.02)


def test_languages_of_held_out_texts(spark):
    rng = random.Random(8)
    vocabulary = {"en": ["the", "water", "is", "with", "that"], "de": ["der", "wasser", "ist", "mit", "dass"]}
    rows = [(i, " ".join(rng.choices(vocabulary[lang], k=12)), lang) for i in range(300) for lang in [rng.choice(["en", "de"])]]
    rows += [(1000, None, "en"), (1001, "", None), (1002, "12 !", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language_id.identify_languages(docs, F.col("doc_id") % 3 != 1).collect()}
    assert all(got[i].lang_pred == "und" and got[i].score == 0 for i in (1000, 1001, 1002))
    held = [(i, lang) for i, _, lang in rows[:300] if i % 3 == 1]
    assert sum(got[i].lang_pred == lang for i, lang in held) >= 0.98 * len(held)
