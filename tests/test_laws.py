"""Laws that relate jobs to each other, on the small and the odd tables."""

import pytest
from pyspark.sql import functions as F

from streamtally.plans import popularity_jobs, word_jobs


@pytest.fixture(params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_parse_and_quarantine_cover_each_record_once(spark, folder):
    ids = ["topic", "partition", "offset"]
    valid = popularity_jobs.behavior_parse(spark, folder).select(*ids)
    invalid = popularity_jobs.behavior_quarantine(spark, folder).select(*ids)
    everything = spark.read.parquet(f"{folder}/behavior_records.parquet").select(*ids).distinct()
    both = valid.unionByName(invalid)
    assert both.count() == both.distinct().count() == everything.count()
    assert both.exceptAll(everything).count() == 0


def test_top_k_is_the_head_of_the_ranking(spark, folder):
    top = [tuple(r) for r in popularity_jobs.popularity_top_k(spark, folder).orderBy("rank").collect()]
    ranked = [tuple(r) for r in popularity_jobs.popularity_ranking(spark, folder)
              .filter(F.col("rank") <= 5).orderBy("rank").collect()]
    assert top == ranked
    n = popularity_jobs.popularity_ranking(spark, folder).agg(F.count("*"), F.max("rank"),
                                                               F.countDistinct("rank")).first()
    assert n[0] == n[1] == n[2]


def test_word_count_laws(spark, folder):
    n_words = word_jobs.tokenize_words(spark, folder).count()
    assert word_jobs.word_totals(spark, folder).agg(F.sum("n")).first()[0] == n_words
    assert word_jobs.kafka_word_count(spark, folder).agg(F.sum("n")).first()[0] == n_words
    assert word_jobs.kafka_sliding_word_count(spark, folder).agg(F.sum("n")).first()[0] == 2 * n_words
    assert word_jobs.word_count_hourly(spark, folder).agg(F.sum("n")).first()[0] == n_words
    last = (word_jobs.kafka_running_word_count(spark, folder).groupBy("word")
            .agg(F.max("n").alias("n")))
    assert last.exceptAll(word_jobs.word_totals(spark, folder).select("word", "n")).count() == 0


def test_sliding_page_scores_total_twice(spark, folder):
    sliding = popularity_jobs.page_sliding_popularity(spark, folder).agg(F.sum("score")).first()[0]
    total = popularity_jobs.popularity_score(spark, folder).agg(F.sum("score")).first()[0]
    assert sliding == pytest.approx(2 * total, rel=1e-9)


def test_leaderboard_as_of_equals_the_board_at_that_tick(spark, folder):
    import datetime as dt
    at = dt.datetime(2026, 5, 4, 12, 0, 0, tzinfo=dt.timezone.utc)
    board = (popularity_jobs.page_popularity_leaderboard(spark, folder)
             .filter(F.col("window_end") == F.lit(at)).drop("window_end").orderBy("rank").collect())
    as_of = popularity_jobs.leaderboard_as_of(spark, folder, at).orderBy("rank").collect()
    assert [(r.rank, r.page_id) for r in board] == [(r.rank, r.page_id) for r in as_of]
    for a, b in zip(board, as_of):
        assert a.score == pytest.approx(b.score, rel=1e-9)


def test_encoded_messages_parse_back_to_the_same_fields(spark, folder):
    from streamtally.operators.behavior import parse_behavior
    encoded = popularity_jobs.behavior_encode(spark, folder)
    records = encoded.select(F.lit(None).cast("binary").alias("key"), F.encode("value", "UTF-8").alias("value"),
                             "topic", "partition", "offset", F.current_timestamp().alias("timestamp"),
                             F.lit(0).alias("timestampType"))
    again = parse_behavior(records).select("topic", "partition", "offset", "page_id", "clicks",
                                           "stay_minutes", "like_flag")
    original = popularity_jobs.behavior_parse(spark, folder).select(*again.columns)
    assert again.count() == original.count() == encoded.count()
    assert again.exceptAll(original).count() == 0
    numbers = F.split("value", r"\|")
    spaced = (numbers.getItem(1).rlike(r"\s") | numbers.getItem(2).rlike(r"\s")
              | numbers.getItem(3).rlike(r"\s") | (F.size(numbers) != 4))
    assert encoded.filter(spaced).count() == 0


def test_hourly_export_twice_leaves_the_same_rows(spark, small_dir, tmp_path):
    out = str(tmp_path / "export")
    first = popularity_jobs.behavior_hourly_export(spark, small_dir, out).toPandas()
    second = popularity_jobs.behavior_hourly_export(spark, small_dir, out)
    assert second.count() == len(first) == popularity_jobs.behavior_parse(spark, small_dir).count()
    assert second.select("topic", "partition", "offset").distinct().count() == len(first)
    hours = {(str(r.date), r.hour) for r in second.select("date", "hour").distinct().collect()}
    assert all(0 <= h <= 23 for _, h in hours)
