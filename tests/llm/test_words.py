"""Spelling variants and differences between sources, against plain computations on small tables."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from streamtally.llm.divergence import source_divergences
from streamtally.llm.spelling import LEAST_LETTERS, spelling_variants


def one_edit(a, b):
    """Whether one letter inserted, deleted or replaced turns ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def variants(words):
    counts = {w: n for w, n in Counter(w for w in words if w and len(w) >= LEAST_LETTERS).items() if n >= 2}
    near = {w: [] for w in counts}
    for a, b in combinations(counts, 2):
        if one_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[word] = best if best and counts[best] >= 10 * counts[word] else None
    found = set()
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        found.add((word, counts[word], len(near[word]), counts.get(form[word]), form[word], root))
    return found


@pytest.mark.parametrize("frequent", [1, 4, 200])
def test_spelling_variants(spark, frequent):
    draw = random.Random(frequent)
    stems = ["".join(draw.choices("abé😀", k=draw.randint(6, 13))) for _ in range(60)] + ["a" * 9, "a" * 10, "ab" * 5]
    words = [None, "", "short", "short"] + ["governmnt"] * 2 + ["government"] * 30 + ["governments"] * 400
    for stem in stems:
        for _ in range(4):
            at = draw.randrange(len(stem))
            edited = draw.choice([stem[:at] + stem[at + 1:], stem[:at] + "b" + stem[at:], stem[:at] + "b" + stem[at + 1:], stem])
            words += [edited] * draw.choice([1, 2, 3, 40])
    table = spark.createDataFrame([(w, 1, 2) for w in words], "word string, n int, near int")
    got = {tuple(r) for r in spelling_variants(table, frequent=frequent).select("word", "n", "n_near", "form_n", "form", "root").collect()}
    assert got == variants(words)
    assert ("governmnt", 2, 1, 30, "government", "governments") in got


def test_spelling_of_nothing(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0
    with pytest.raises(ValueError):
        spelling_variants(spark.createDataFrame([], "word string"), min_letters=LEAST_LETTERS - 1)


def divergences(rows, min_docs, top_terms):
    used, docs = {}, {}
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        used.setdefault(lang or "", {}).setdefault(source or "", Counter()).update(terms)
        docs.setdefault(lang or "", Counter()).update(set(terms))
    found = set()
    for lang, groups in used.items():
        kept = [t for t, n in docs[lang].items() if n >= min_docs]

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}
        whole = shares(sum(groups.values(), Counter()))
        own = {source: shares(counts) for source, counts in groups.items()}
        for source, p in own.items():
            differ = {"pair": [(-sum((p[t] - q[t])**2 // (p[t] + q[t]) for t in kept), other.encode())
                               for other, q in own.items() if other != source],
                      "term": [(-((p[t] - whole[t])**2 // (p[t] + whole[t])), t.encode())
                               for t in kept if groups[source][t] and p[t] > whole[t]]}
            differ["term"] = sorted(differ["term"])[:top_terms]
            found |= {(lang, source, part, item.decode(), -value, rank)
                      for part, items in differ.items() for rank, (value, item) in enumerate(sorted(items), 1)}
    return found


@pytest.mark.parametrize("blocks", [(64, 8192), (2, 3)])
def test_source_divergences(spark, blocks):
    draw = random.Random(2)
    words = ["The", "the", "été", "ÉTÉ", "x1y", "日本", " ", "a-b", "End."] + [f"w{c}" for c in "abcdefgh"]
    rows = [(" ".join(draw.choices(words, k=draw.randint(0, 30))), draw.choice(["en", "de", None]), draw.choice(["a", "b", "c", "", None, "é"]))
            for _ in range(120)]
    rows += [(None, "en", "silent"), ("only once", "xx", "a"), ("", "xx", "b"), ("alone " * 50_000, "yy", "a")] + [rows[0]] * 3
    table = spark.createDataFrame([(*r, 1, "clash") for r in rows], "text string, lang string, source string, n int, term string")
    got = source_divergences(table, min_docs=4, top_terms=3, block_sources=blocks[0], block_terms=blocks[1]).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == divergences(rows, 4, 3)


def test_source_divergences_of_nothing(spark):
    assert source_divergences(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
