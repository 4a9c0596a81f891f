"""Removal of repeated passages against brute force, on texts made up for the test."""

from __future__ import annotations

import random

import pytest

from tripscope.llm import repeated_passages


def plain(rows, length):
    """Removed positions per document, by looking every string up in a set."""
    seen, gone = set(), {}
    for doc, text in sorted(rows):
        data = (text or "").encode()
        gone[doc] = set()
        for start in range(len(data) - length + 1):
            string = data[start:start + length]
            if string in seen:
                gone[doc].update(range(start, start + length))
            seen.add(string)
    return gone


@pytest.mark.parametrize("segment,crowd", [(1 << 20, 20_000), (700, 0)])
def test_remove_repeats(spark, segment, crowd):
    rng = random.Random(9)

    def make(n):
        return "".join(rng.choice("abcdeé ") for _ in range(n))

    shared = [make(n) for n in (90, 130, 400, 1500)]
    texts = [None, "", "ab" * 400, "x" * 99, "x" * 100, "x" * 101, shared[3], shared[3]]
    for _ in range(60):
        text = make(rng.randint(0, 300))
        for _ in range(rng.randint(0, 3)):
            passage = rng.choice(shared)
            at = rng.randrange(len(passage) // 2)
            text += passage[at:at + rng.randint(60, 1500)] + make(rng.randint(0, 150))
        texts.append(text)
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in rows], "doc_id long, text string, first string, body int")
    got = {r.doc_id: r for r in repeated_passages.remove_repeats(docs.repartition(7), segment=segment, crowd=crowd).collect()}
    expected = plain(rows, 100)
    assert len(got) == len(texts)
    for doc, text in rows:
        data = (text or "").encode()
        assert {i for run in got[doc].removed for i in range(run.start, run.end)} == expected[doc], doc
        assert bytes(got[doc].kept) == bytes(b for i, b in enumerate(data) if i not in expected[doc])
        assert got[doc].n_bytes == len(data)
    assert repeated_passages.remove_repeats(docs.where("false")).collect() == []
    twice = repeated_passages.remove_repeats(docs.where("doc_id = 6").union(docs.where("doc_id = 6"))).collect()
    assert [r.removed for r in twice] == [[], []]


@pytest.mark.parametrize("crowd", [20_000, 0])
@pytest.mark.parametrize("doc_id", [None, 5])
def test_texts_that_share_an_id_are_cut_apart(spark, doc_id, crowd):
    rng = random.Random(2)

    def make(n):
        return "".join(rng.choice("abcde ") for _ in range(n))

    shared = make(300)
    texts = [make(700) + shared, make(400) + shared + make(50), "short", make(900)]
    docs = spark.createDataFrame([(doc_id, t) for t in texts], "doc_id long, text string")
    got = repeated_passages.remove_repeats(docs.repartition(3), crowd=crowd).collect()
    assert [r.doc_id for r in got] == [doc_id] * 4
    kept = {bytes(r.kept).decode() for r in got}
    first, second = texts[0].replace(shared, ""), texts[1].replace(shared, "")
    assert kept in ({texts[0], second, *texts[2:]}, {first, texts[1], *texts[2:]})
