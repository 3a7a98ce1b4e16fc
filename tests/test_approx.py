"""Approximate queries stay inside their stated error bounds against exact answers."""

import math

import pytest
from pyspark.sql import functions as F

from streamtally.operators.approx import heavy_hitters
from streamtally.plans import popularity_jobs, word_jobs


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_distinct_estimates_within_bound(spark, request, folder):
    path = request.getfixturevalue(folder)
    exact = {r.window_end: r.pages for r in popularity_jobs.distinct_pages_per_hour(spark, path).collect()}
    approx = {r.window_end: r.pages for r in popularity_jobs.approx_distinct_pages_per_hour(spark, path).collect()}
    assert exact.keys() == approx.keys()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= max(2, 0.05 * v)
    words = word_jobs.word_count_hourly(spark, path).groupBy("window_end").agg(F.count("*").alias("d"))
    exact = {r.window_end: r.d for r in words.collect()}
    approx = {r.window_end: r.distinct_words
              for r in word_jobs.approx_distinct_words_per_hour(spark, path).collect()}
    assert exact.keys() == approx.keys()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= max(2, 0.05 * v)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_quantiles_within_rank_bound(spark, request, folder):
    path = request.getfixturevalue(folder)
    scores = (popularity_jobs.popularity_score(spark, path).groupBy("page_id")
              .agg(F.sort_array(F.collect_list("score")).alias("s")))
    exact = {r.page_id: r.s for r in scores.collect()}
    got = popularity_jobs.approx_page_score_quantiles(spark, path).collect()
    assert len(got) == len(exact)
    for r in got:
        s = exact[r.page_id]
        assert r.messages == len(s)
        for q, v in [(0.5, r.p50), (0.9, r.p90)]:
            target = math.ceil(q * len(s))
            slack = max(1, 0.01 * len(s))
            ranks = [i + 1 for i, x in enumerate(s) if x == v]
            assert any(abs(k - target) <= slack for k in ranks), (r.page_id, q, v)


def test_heavy_hitters_bound_on_skewed_words(spark):
    # Made-up Zipf-like words for the test.
    rows = [(f"w{i}",) for i in range(1, 400) for _ in range(max(1, 4000 // i))]
    df = spark.createDataFrame(rows, "word string").repartition(6)
    n_total = len(rows)
    got = heavy_hitters(df, k=10, counters=50).collect()
    true = {f"w{i}": max(1, 4000 // i) for i in range(1, 400)}
    tenth = sorted(true.values(), reverse=True)[9]
    for r in got:
        assert abs(r.n - true[r.word]) <= 0.001 * n_total + n_total / 51
    present = {r.word for r in got}
    for w, c in true.items():
        if c > tenth + 0.2 * n_total / 100 + 2 * n_total / 51:
            assert w in present


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_approx_top_words_within_bound(spark, request, folder):
    path = request.getfixturevalue(folder)
    totals = {r.word: r.n for r in word_jobs.word_totals(spark, path).collect()}
    n_total = sum(totals.values())
    got = word_jobs.approx_top_words(spark, path).orderBy("rank").collect()
    assert [r.rank for r in got] == list(range(1, len(got) + 1))
    tenth = sorted(totals.values(), reverse=True)[min(9, len(totals) - 1)]
    for r in got:
        assert abs(r.n - totals[r.word]) <= 0.001 * n_total
    for w, c in totals.items():
        if c > tenth + 0.002 * n_total:
            assert w in {r.word for r in got}
