"""The synthetic message generator and the live board."""

from pyspark.sql import functions as F

from streamtally.operators.behavior import parse_behavior
from streamtally.operators.generate import synthetic_behavior
from streamtally.plans import popularity_jobs, stream_jobs
from tests.compare import assert_same_rows


def test_generator_is_partitioning_independent_and_in_range(spark):
    ids = spark.range(5000).select(F.col("id").cast("string").alias("k"))
    a = synthetic_behavior(ids, "k", seed=7).toPandas().sort_values("id").reset_index(drop=True)
    b = synthetic_behavior(ids.repartition(9), "k", seed=7).toPandas().sort_values("id").reset_index(drop=True)
    assert a.equals(b)
    assert a.page_id.str.fullmatch(r"page([1-9][0-9]?|100)").all()
    assert a.clicks.between(1, 5).all() and a.like_flag.isin([1, 0, -1]).all()
    assert ((a.stay_minutes >= 0) & (a.stay_minutes < 5)).all()
    c = synthetic_behavior(ids, "k", seed=8).toPandas().sort_values("id").reset_index(drop=True)
    assert not a.page_id.equals(c.page_id)


def test_generated_messages_parse_back(spark, small_dir):
    gen = popularity_jobs.behavior_generate(spark, small_dir)
    from streamtally.sources.topics import RECORD_SCHEMA
    import datetime as dt
    ts = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)
    rows = [(None, r.value.encode(), "t", 0, i, ts, 0) for i, r in enumerate(gen.collect())]
    parsed = parse_behavior(spark.createDataFrame(rows, RECORD_SCHEMA))
    assert parsed.count() == len(rows) == gen.count()


def test_live_board_equals_final_top_five(spark, small_dir):
    live = stream_jobs.live_page_leaderboard(spark, small_dir)
    last = live.filter(F.col("epoch") == live.agg(F.max("epoch")).first()[0]).drop("epoch")
    assert_same_rows(last.toPandas(), popularity_jobs.popularity_top_k(spark, small_dir).toPandas())
