"""Token alignment against whole texts encoded by the libraries and a plain reading of the definition."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tripscope.llm import token_alignment

ODD = [None, "", " ", "  ", "a ", " a", "a  b", "a\n b", "a \nb", "\n", "▁", "a▁b x", "<|endoftext|> x", "</s> <s>",
       "日本語 テキスト です", "😀 a😀b", "a  b  c", "\x1c a \x1c", "=" * 4000, "\0 a\0b", "it's 12.50,  they'll"]


@pytest.fixture(scope="module")
def files():
    folder = Path(os.environ["TOKENIZER_DIR"])
    return (folder / "byte_bpe_50k.json").read_text(encoding="utf-8"), (folder / "piece_bpe_32k.model").read_bytes()


@pytest.fixture(scope="module")
def plain(files):
    first = Tokenizer.from_str(files[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_proto=files[1])
    known = token_alignment.Aligner(*files)

    def groups(text):
        """The groups of a text, as pairs of id lists."""
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes, b_bytes = [known.first_bytes[i] for i in a], [known.second_bytes[i] for i in b]
        if not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
            return []
        a_ends, b_ends = list(accumulate(map(len, a_bytes))), list(accumulate(map(len, b_bytes)))
        ends = [0, *sorted(set(a_ends) & set(b_ends))]
        return [([i for i, e in zip(a, a_ends) if low < e <= high], [i for i, e in zip(b, b_ends) if low < e <= high])
                for low, high in zip(ends, ends[1:])]

    return groups


def spelled(groups):
    return ";".join("|".join(",".join(map(str, ids)) for ids in g) for g in groups)


@pytest.mark.parametrize("most_broadcast", [1 << 19, 3, 0])
def test_alignment_and_link_counts(spark, files, plain, most_broadcast):
    rng = random.Random(2)
    texts = ODD + ["".join(rng.choice(" \n\tab'sé1.▁"[:13 if k % 4 else 10]) for _ in range(25)) for k in range(150)]
    rows = spark.createDataFrame([(None if i == 4 else i // 2 * 2, t, "clash", i) for i, t in enumerate(texts)],
                                 "doc_id long, text string, pairs string, row long")
    aligned = token_alignment.align_tokens(rows, *files)
    got = token_alignment.with_link_counts(aligned, most_broadcast).collect()

    links, number = [], Counter()
    for text in texts:
        own = Counter((a, b) for g in plain(text) for a in g[0] for b in g[1])
        links.append(own)
        number.update(own.keys())
    best = Counter()
    for (a, _), n in number.items():
        best[a] = max(best[a], n)
    want = []
    for i, (text, own) in enumerate(zip(texts, links)):
        groups = plain(text)
        want.append((-1 if i == 4 else i // 2 * 2, sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups),
                     own.total(), sum(n for p, n in own.items() if number[p] == best[p[0]]),
                     sum(n * number[p] for p, n in own.items()), spelled(groups)))
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum,
                   r.groups) for r in got) == sorted(want)


def test_no_rows(spark, files):
    aligned = token_alignment.align_tokens(spark.createDataFrame([], "doc_id long, text string"), *files)
    assert token_alignment.with_link_counts(aligned).collect() == []


def test_forgotten_words_are_learned_again(files, plain):
    aligner = token_alignment.Aligner(*files, most=5)
    for text in ["one two three", "two three four", "one  two"] * 2:
        assert aligner.align([text]).to_pylist()[0]["groups"] == spelled(plain(text))


def test_common_ends():
    rng = np.random.default_rng(3)
    for n, m in [(0, 5), (1, 1), (3, 400), (400, 3), (200, 220)]:
        a, b = (np.unique(rng.integers(0, 500, k)) for k in (n, m))
        i, j = token_alignment.common_ends(a, b)
        assert a[i].tolist() == b[j].tolist() == sorted(set(a.tolist()) & set(b.tolist()))
    skewed = np.concatenate([np.arange(300), [10**6]])
    assert token_alignment.common_ends(skewed, np.array([299, 10**6]))[0].tolist() == [299, 300]
