"""Repeated passages against a plain search for every window of bytes."""

import random
from collections import Counter

import numpy as np
import pytest

from streamtally.llm.repeats import long_matches, without_repeats


def plain(texts, length):
    """The spans and the kept bytes of each text, by counting all windows."""
    texts = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    for text in texts:
        gone = np.zeros(len(text) + 2, bool)
        for i in range(len(text) - length + 1):
            if seen[text[i:i + length]] > 1:
                gone[i + 1:i + 1 + length] = True
        edges = np.flatnonzero(gone[1:] != gone[:-1])
        yield ([tuple(map(int, e)) for e in edges.reshape(-1, 2)], bytes(b for b, g in zip(text, gone[1:]) if not g))


def made_up_texts(seed):
    """Texts that share passages, copies, repetitions of one letter and of a few, and odd ones."""
    draw = random.Random(seed)

    def prose(size):
        return "".join(draw.choices("abcde é", k=size))
    common, rare = prose(90), prose(300)
    texts = [prose(draw.randint(0, 200)) for _ in range(30)]
    texts += [prose(draw.randint(0, 40)) + common[draw.randint(0, 20):] + prose(draw.randint(0, 40)) for _ in range(40)]
    texts += [rare, rare[:150] + "x" + rare[150:], prose(50) + rare[100:200], rare[3:]]
    texts += ["a" * 45, "b" * 40, "c" * 41, "d" * 900, "xyz" * 60, "xyz" * 14, None, "", "short", prose(120)]
    return texts + [texts[-1], texts[3], texts[3]]


@pytest.mark.parametrize("seed,index_bytes", [(1, 2_000_000), (2, 3_000), (3, 100)])
def test_repeats_equal_a_plain_search(spark, seed, index_bytes):
    texts = made_up_texts(seed)
    table = spark.createDataFrame([(i if i else None, t, 1, "clash") for i, t in enumerate(texts)], "doc_id long, text string, start int, body string")
    got = {r.doc_id or 0: ([tuple(s) for s in r.spans], bytes(r.kept)) for r in without_repeats(table, 40, index_bytes=index_bytes).collect()}
    assert got == dict(enumerate(plain(texts, 40)))


def test_repeats_of_nothing_and_of_rows_given_twice(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    table = spark.createDataFrame([(1, "é" * 300), (1, "é" * 300), (2, "short")], "doc_id long, text string")
    assert sorted((r.doc_id, len(r.spans), len(r.kept)) for r in without_repeats(table).collect()) == [(1, 1, 0), (1, 1, 0), (2, 0, 5)]


def test_index_finds_all_long_matches():
    draw = random.Random(5)
    for _ in range(200):
        stretches = ["".join(draw.choices("ab", k=draw.randint(1, 40))).encode() for _ in range(6)]
        data = np.frombuffer(b"".join(stretches), np.uint8)
        left = np.concatenate([np.arange(len(s), 0, -1) for s in stretches])
        got, at = long_matches(data, left, 8) > 0, 0
        for stretch, (_, kept) in zip(stretches, plain([s.decode() for s in stretches], 8)):
            assert len(kept) == int((~got[at:at + len(stretch)]).sum())
            at += len(stretch)
