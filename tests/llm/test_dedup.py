"""Exact copies, near copies and boilerplate lines, against plain computations on small tables."""

import hashlib
import random

import pytest

from streamtally.llm.components import components
from streamtally.llm.exact_dedup import chained_copies, directory, exact_copies, text_index
from streamtally.llm.line_dedup import without_boilerplate
from streamtally.llm.near_dedup import near_copies

DOCS = "doc_id long, text string, source string, body string, cell int"


def docs_table(spark, texts):
    return spark.createDataFrame([(i, t, "a", "clash", 1) for i, t in texts], DOCS)


def test_exact_copies(spark):
    texts = [(1, "x"), (2, "x"), (3, "X"), (4, None), (5, ""), (6, "x "), (7, "é" * 50_000), (8, "é" * 50_000), (8, "z")]
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_copies(docs_table(spark, texts)).collect()}
    want = set()
    for i, text in texts:
        same = [j for j, other in texts if (other or "") == (text or "")]
        want.add((i, max(same), len(same), i == max(same), hashlib.sha256((text or "").encode()).hexdigest()))
    assert got == want


def test_exact_copies_of_nothing(spark):
    assert exact_copies(docs_table(spark, [])).count() == 0


def test_exact_copies_in_many_buckets(spark):
    draw = random.Random(3)
    texts = [(i, str(draw.randint(0, 300))) for i in range(1500)]
    got = {(r.doc_id, r.keep_id, r.group_size) for r in exact_copies(docs_table(spark, texts), bucket_entries=20).collect()}
    same = {t: [i for i, other in texts if other == t] for _, t in texts}
    assert got == {(i, max(same[t]), len(same[t])) for i, t in texts}


def test_directory_splits_overfull_buckets(spark):
    keys = spark.range(2000).selectExpr("xxhash64(cast(id as string)) as key")
    cells = directory(keys, 300)
    placed = keys.selectExpr("cast(shiftrightunsigned(key, 50) as int) as cell").join(cells, "cell")
    sizes = [r["count"] for r in placed.groupBy("bucket").count().collect()]
    assert sum(sizes) == 2000 and max(sizes) <= 300 and len(sizes) > 6
    one_text = directory(spark.range(2000).selectExpr("xxhash64('same') as key"), 300)
    assert [r.bucket for r in one_text.collect()] == ["00-00000"]


def test_texts_with_one_hash_are_chained(spark):
    texts = spark.createDataFrame([(1, "a", 7), (2, "b", 7), (3, "a", 7), (4, "c", 8)], "doc_id long, body string, key long")
    cells = directory(texts.select("key"), 10)
    chains = chained_copies(texts, text_index(texts, cells), cells).collect()
    assert sorted((r.key, r.keep_id, r.group_size) for r in chains) == [(7, 2, 1), (7, 3, 2)]


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (3, 2)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 150)}}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def reachable(texts, size, percent):
    """The smallest id that similarity links lead to, by comparing all pairs."""
    sets = {}
    for i, text in texts:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k:k + size]) for k in range(max(len(words) - size + 1, 1))} if words else set()
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    return {i: (len(s), label[i]) for i, s in sets.items()}


def near_texts():
    draw = random.Random(3)
    base = [[draw.choice("abcdefghij") + str(draw.randrange(500)) for _ in range(120)] for _ in range(4)]
    texts = [(0, None), (1, ""), (2, "Two words"), (3, "two  WORDS"), (4, " \t\n")]
    for i in range(5, 90):  # copies with more and more words changed, around the threshold
        words = list(base[i % 4])
        for _ in range(draw.randrange(8)):
            words[draw.randrange(len(words))] = "new" + str(draw.randrange(10**6))
        texts.append((i, " ".join(words)))
    return texts


@pytest.mark.parametrize("block_docs", [500, 8])
def test_near_copies_lose_no_link(spark, monkeypatch, block_docs):
    monkeypatch.setattr("streamtally.llm.near_dedup.BLOCK_DOCS", block_docs)
    texts = near_texts()
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies(docs_table(spark, texts), shingle_words=4).collect()}
    assert got == reachable(texts, 4, 80)


def test_boilerplate_lines_go_and_the_rest_stays(spark):
    rows = [(i, f"title {i}\nmenu \n\nmenu", "a", "x", 1) for i in range(10)]
    rows += [(10, "menu", "b", "x", 1), (11, None, "a", "x", 1), (12, "", None, "x", 1)]
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped, r.body) for r in without_boilerplate(
        spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {**{i: (f"title {i}\n", 4, 2, "x") for i in range(10)},
                   10: ("menu", 1, 0, "x"), 11: (None, 0, 0, "x"), 12: ("", 1, 0, "x")}
