"""Near-duplicate lines against brute force, on texts made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tripscope.llm.line_dedup import BUCKETS, LONG, _with_tokens, remove_similar_lines


def test_remove_similar_lines(spark):
    rng = random.Random(12)
    words = [f"w{int(rng.expovariate(0.02))}" for _ in range(3000)]
    base = [rng.choices(words, k=rng.randint(1, 40)) for _ in range(12)]

    def line():
        own = list(rng.choice(base))
        for _ in range(rng.choice([0, 0, 1, 2, 4, 9])):
            own[rng.randrange(len(own))] = rng.choice(words)
        return " ".join(own) if rng.random() < 0.8 else "  ".join(own).upper()

    texts = [None, "", "\n\n", "a", "A\nb\na b c d e\nE D c b a"] + ["\n".join(line() for _ in range(rng.randint(1, 12))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] + [(None, "a\na", "clash")],
                                 "doc_id long, text string, line string")
    got = {r.doc_id: r for r in remove_similar_lines(docs.repartition(5)).collect()}
    seen, removed = [], 0
    for i, text in enumerate(texts):
        kept = []
        for one in (text or "").split("\n"):
            own = set(one.lower().split())
            if own and any(len(own & s) >= 0.8 * len(own | s) for s in seen):
                removed += 1
            else:
                kept.append(one)
            if own:
                seen.append(own)
        assert got[i].text == "\n".join(kept), i
        assert got[i].n_lines == len((text or "").split("\n")) == got[i].n_removed + len(kept)
    assert removed > 50 and got[None].text == "a\na" and len(got) == len(texts) + 1
    assert remove_similar_lines(docs.where("false")).collect() == []


def test_texts_that_share_an_id_keep_their_own_lines(spark):
    rows = [(1, "an early line"), (5, "first\nan early line"), (5, "second\nonly here"), (5, "second\nonly here")]
    got = remove_similar_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text for r in got) == ["an early line", "first", "second\nonly here", "second\nonly here"]


def test_long_and_short_lines_find_each_other(spark):
    rng = random.Random(5)
    base = [f"w{i}" for i in range(LONG + 8)]
    lines = []
    for _ in range(60):
        own = rng.sample(base, rng.randint(LONG - 10, LONG + 8))
        lines.append(" ".join(own + [f"x{rng.randrange(10 ** 6)}" for _ in range(rng.randint(0, 25))]))
    got = remove_similar_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")).collect()
    sets = [set(line.split()) for line in lines]
    alike = {i for i, a in enumerate(sets) if any(len(a & b) >= 0.8 * len(a | b) for b in sets[:i])}
    assert {r.doc_id for r in got if r.n_removed} == alike and 10 < len(alike) < 59


def test_word_numbers_are_never_null(spark):
    """Spark sorts arrays that may hold nulls as objects, which is slower."""
    lines = spark.createDataFrame([("a b  a",)], "line string")
    numbered = _with_tokens(lines, F.array_repeat(F.lit(0).cast("long"), BUCKETS))
    assert not numbered.schema["tokens"].dataType.containsNull
    assert len(numbered.first().tokens) == 2
