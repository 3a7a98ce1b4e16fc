"""Scans and learned judgements of texts, on small tables."""

import random
import re
import tracemalloc
from itertools import islice, product

import numpy as np
import pyarrow as pa
import pytest

from streamtally.llm.language import identified_languages, learn_languages
from streamtally.llm.license_scan import PHRASES, license_notices
from streamtally.llm.main_text import learn_scores, main_text, main_texts
from streamtally.llm.neighbours import NeighbourIndex
from streamtally.llm.toxicity import TermFinder, learn_toxicity, toxicity_scores, word_terms


def table(spark, texts):
    return spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, body int")


@pytest.mark.parametrize("text, base, first, last, labels", [
    ("under the MIT license; under-the mit  license", 2, 0, 4, "mit"),
    ("Apache License, Version 2.0", 1, 0, 0, "apache-2"),
    ("apache license version 20", 0, None, None, ""),
    ("released under the MIT Licence", 0, None, None, "mit"),
    ("under the mpl license", 0, None, None, ""),
    ("é cc\x00by\nnc", 1, 1, 1, "cc-by-nc"),
    ("All rihgts reserved", 0, None, None, ""),
    ("Creative Commons Attribution-NonCommercial 4.0", 0, None, None, "cc-by-nc"),
    ("Creative Commons Attribution-ShareAlike", 0, None, None, "cc-by-sa"),
    ("Creative Commons Attribution 4.0", 0, None, None, "cc-by"),
    ("Permission is hereby granted, free of charge, to any person or organization", 0, None, None, "boost"),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy", 0, None, None, "mit"),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose", 0, None, None, "isc"),
    ("# SPDX-License-Identifier: LGPL-3.0-or-later", 0, None, None, "lgpl"),
    ("SPDX-License-Identifier: Apache-2.0\nunder the MIT license", 1, 6, 6, "apache-2,mit"),
    ("", 0, None, None, ""),
    (None, 0, None, None, ""),
])
def test_license_notices(spark, text, base, first, last, labels):
    row = license_notices(table(spark, ["cc by", text, "nc"])).filter("doc_id = 1").first()
    assert (row.n_base, row.first_word, row.last_word, row.labels) == (base, first, last, labels)
    assert (row.score > 0) == bool(labels) and 0 <= row.score <= 1


WORDS = {"en": "the and that this which where there house water think right", "de":
         "der und nicht wenn schon haus wasser denken recht straße über"}


def prose(lang, draw, n=60):
    return " ".join(draw.choice(WORDS[lang].split()) for _ in range(n))


def test_languages_of_unseen_texts(spark):
    draw = random.Random(1)
    learned = [(i, prose(lang, draw), lang) for i, lang in enumerate(["en", "de"] * 30)]
    model = learn_languages(spark.createDataFrame([*learned, (99, None, "en"), (98, "x", None)],
                                                  "doc_id long, text string, lang string"))
    texts = [prose("en", draw), prose("de", draw), None, "", "12 34 !?", prose("en", draw, 30_000), "Das Wasser"]
    got = {r.doc_id: r for r in identified_languages(table(spark, texts), model).collect()}
    assert [got[i].lang_pred for i in range(len(texts))] == ["en", "de", "und", "und", "und", "en", "de"]
    assert [got[i].accepted for i in range(6)] == [True, True, False, False, False, True]
    assert all(0 <= r.score <= 1 for r in got.values())


def test_languages_by_words_that_come_after_many_others(spark):
    shared = " ".join(map("".join, islice(product("abcdef", repeat=6), 31_000)))
    learned = [(i, f"{shared} {rare}", lang) for i in range(10) for lang, rare in (("de", "wvwvw"), ("en", "zyzyz"))]
    model = learn_languages(spark.createDataFrame(learned, "doc_id long, text string, lang string"))
    got = {r.doc_id: r.lang_pred for r in identified_languages(table(spark, ["wvwvw", "zyzyz"]), model).collect()}
    assert got == {0: "de", 1: "en"}


def test_languages_without_anything_learned(spark):
    model = learn_languages(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert [r.lang_pred for r in identified_languages(table(spark, ["a b"]), model).collect()] == ["und"]


def test_toxicity_of_unseen_texts(spark):
    draw = random.Random(2)
    texts = [prose("en", draw) + (" awful nasty" if i % 4 == 0 else "") for i in range(200)]  # made up for the test
    docs = table(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(100)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity_scores(docs, learn_toxicity(docs, labels)).collect()}
    assert all(got[i].predicted == int(i % 4 == 0) for i in range(100, 200))
    assert got[200].predicted == got[201].predicted == 0 and len(got) == 202
    assert {e % 4 for e in got[104].evidence[:1]} == {0}


def test_toxicity_by_words_that_are_each_rare(spark):
    draw = random.Random(3)
    insults = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(150)]  # made up for the test
    texts = [prose("en", draw, 20) + (" " + insults[i // 10 % 150] if i % 10 == 0 else "") for i in range(5000)]
    docs = table(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(4500)], "doc_id long, toxic int")
    model = learn_toxicity(docs, labels)
    assert set(insults) <= set(model.terms) and len(model.terms) > 500
    got = {r.doc_id: r.predicted for r in toxicity_scores(docs, model).collect()}
    assert all(got[i] == int(i % 10 == 0) for i in range(4500, 5000))


def test_toxicity_neighbours_are_those_of_whole_texts(spark):
    draw = random.Random(4)
    texts = [" ".join(draw.choices(["w" + "abcdefghij"[i % 10] * (i // 10 + 1) for i in range(60)], k=draw.randint(1, 40)))
             for _ in range(300)] + [""]  # made up for the test
    model = learn_toxicity(table(spark, texts), spark.createDataFrame([(i, i % 2) for i in range(301)], "doc_id long, toxic int"))
    assert {word for text in texts for word in text.split()} <= set(model.terms)

    def vector(text: str) -> np.ndarray:
        own = np.zeros(len(model.terms))
        for word in text.split():
            for term in word_terms(word) & model.terms.keys():
                own[model.terms[term]] += 1
        own[own > 0] = (1 + np.log(own[own > 0])) * model.weights[own > 0]
        return own / max(np.sqrt((own ** 2).sum()), 1e-300)

    examples = np.array([vector(texts[i]) for i in model.example_ids])
    for text in texts[:60]:
        own = vector(text)
        terms = np.flatnonzero(own)
        [(near, cosines)] = model.index.nearest([(terms, own[terms])], 15)
        assert np.allclose(cosines, np.sort(examples @ own)[::-1][:15])
        assert np.allclose((examples @ own)[near], cosines)


def test_terms_of_many_words_are_those_of_each_word():
    words = ["Nasty", "nastier!", "x-nasty", "na5ty", "ÉTÉ", "e\u0301te\u0301,", "\u0301", "ΟΔΟΣ", "日本語", "123", "nas-nas", "İx"]
    names = ["nasty", "nast-", "nas-", "été", "οδος", "οδο-", "x", "na", "nas", "日本語"]
    for known in (names, []):
        found, ends = TermFinder(pa.array(known, pa.string())).find(pa.array(words))
        assert [{known[t] for t in found[a:b]} for a, b in zip(ends, ends[1:])] == [word_terms(w) & set(known) for w in words]
        found, counts, ends = TermFinder(pa.array(known, pa.string())).counts(pa.array(["nasty nasty x", None, "", "x-x nas"]))
        assert ends.tolist() == ([0, 4, 4, 4, 6] if known else [0] * 5)
        assert sorted(counts.tolist()) == ([1, 1, 1, 2, 2, 2] if known else [])


def test_terms_are_found_without_a_table_of_strings():
    names = pa.array([f"{'abcdefghij'[i % 10]}{i}" for i in range(200_000)])
    tracemalloc.start()
    finder = TermFinder(names)
    kept, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert finder.count == 200_000 and kept < 20 * finder.count


def test_an_index_is_built_without_copies_of_all_postings():
    draw = np.random.default_rng(5)
    vectors = [(np.sort(draw.choice(20_000, 200, replace=False)).astype(np.int32), np.full(200, 200 ** -0.5))
               for _ in range(3000)]
    tracemalloc.start()
    index = NeighbourIndex.build(vectors, 20_000)
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert most < 1.2 * sum(part.nbytes for part in vars(index).values() if isinstance(part, np.ndarray))
    [(near, cosines)] = index.nearest([vectors[7]], 1)
    assert near.tolist() == [7] and np.allclose(cosines, 1)


def test_toxicity_without_labels(spark):
    docs = table(spark, ["a"])
    model = learn_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r.score for r in toxicity_scores(docs, model).collect()] == [0.0]


PAGE = ("<html><head><title>t</title></head><body><nav><a href='/'>home</a><a>more</a></nav><div class=\"ad\">buy now</div>"
        "<{0}><h1>A &amp; B</h1><p>First  <b>bold</b>\npart<p>Second<script>x</script> part</{0}>"
        "<footer>all rights</footer></body></html>")


def test_main_text_learned_from_marked_articles(spark):
    rows = [(i, "u", PAGE.format("article")) for i in range(20)] + [(20, None, PAGE.format("div")), (21, "u", None), (22, "u", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r for r in main_texts(pages, learn_scores(pages)).collect()}
    want = "A & B\nFirst bold part\nSecond part"
    assert {got[i].text for i in range(21)} == {want} and got[3].n_chars == len(want)
    assert got[21].text == got[22].text == ""


def test_unfinished_markup_does_no_harm():
    assert main_text("a < b<p", {}) == "a < b"
    assert main_text("<!-- open", {}) == ""


def test_counted_phrases_equal_a_plain_search(spark):
    draw = random.Random(4)
    words = "under the MIT license apache version 2 CC by nc é".split()
    texts = [draw.choice([" ", ", ", "\n"]).join(draw.choices(words, k=draw.randint(0, 300))) for _ in range(200)]
    phrases = [p.split() for p in PHRASES]
    for row in license_notices(table(spark, texts)).collect():
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", texts[row.doc_id].lower())
        places = [i for p in phrases for i in range(len(found)) if found[i:i + len(p)] == p]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (
            len(found), len(places), min(places, default=None), max(places, default=None))


@pytest.mark.parametrize("page, text", [
    ("<html><head><meta charset=utf-8><title>No text</title><body><p>Without an end of the head", "Without an end of the head"),
    ("<p>One<br>line with <img src=x.png>a picture, <ins>an addition</ins> and <del>more</del></p><p>Next</p>",
     "One line with a picture, an addition and more\nNext"),
    ("""<p>See <a title="a > b" href='c>d'>this</a> and <a title=">">that</a>.</p>""", "See this and that."),
    ("""<p>Main text.</p><div class="widget sidebar">Aside</div><p>It goes on.</p>""", "Main text.\nIt goes on."),
    ("""<p>Main text.</p><section id="c1" class="comments"><p>First!</p></section>""", "Main text."),
    ("<p>Text <select><option>One<option>Two</select>end</p>", "Text end"),
    ("<p class=\"open>An open quote</p><p>ends the tag", "An open quote\nends the tag"),
])
def test_ordinary_markup(page, text):
    light = {f"<{end}{name}>": -0.1 for end in ("", "/") for name in "a br del div img ins option p section select".split()}
    assert main_text(page, light) == text
