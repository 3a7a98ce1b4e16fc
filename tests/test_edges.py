"""Results at the edges: empty and one-sided feeds, large numbers, long previews, forgotten keys."""

import datetime as dt
import operator
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.functions.behavior import float_text
from streamtally.operators.approx import heavy_hitters
from streamtally.operators.state import keyed_state_fold, sum_groups
from streamtally.plans import popularity_jobs, stream_jobs
from streamtally.sources.topics import RECORD_SCHEMA, kafka_options
from streamtally.streaming.sinks import preview

AT = dt.datetime(2026, 5, 4, 1, 2, 3)


def topic_folder(spark, folder, values):
    rows = [(None, v, "page-activity", 0, i, AT, 0) for i, v in enumerate(values)]
    spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, "behavior_records.parquet"))
    return str(folder)


@pytest.mark.parametrize("values, valid, invalid", [
    ([], 0, 0), ([b"page1|1|2|0", b"page2|1|2.5|1"], 2, 0), ([b"page1", None], 0, 2)])
def test_one_sided_behavior_topics(spark, tmp_path, values, valid, invalid):
    folder = topic_folder(spark, tmp_path, values)
    assert popularity_jobs.behavior_parse(spark, folder).count() == valid
    assert popularity_jobs.behavior_hourly_export(spark, folder).count() == valid
    assert popularity_jobs.behavior_quarantine(spark, folder).count() == invalid
    assert stream_jobs.behavior_topic_ingest(spark, folder).count() == valid + invalid


def test_republished_messages(spark, tmp_path):
    folder = topic_folder(spark, tmp_path, [b"page1| 3.0|1e1|-1|more", b"bad", b"p 2|0.5|3e7|0"])
    got = {(r.topic, r.key, bytes(r.value)) for r in popularity_jobs.behavior_republish(spark, folder).collect()}
    assert got == {("page-activity-clean", None, b"page1|3|10|-1"),
                   ("page-activity-clean", None, b"p 2|0.5|30000000|0")}


def test_large_integral_numbers_have_no_fraction(spark):
    values = [float(np.float32(x)) for x in (1e19, -1e30, 3.4028234663852886e38, 16777216, 3.0)]
    rows = spark.createDataFrame([(v,) for v in values], "x float").select(float_text(F.col("x")).alias("t")).collect()
    assert all(r.t.lstrip("-").isdigit() for r in rows)
    assert [float(np.float32(r.t)) for r in rows] == values


def test_equally_rare_words_still_fill_the_list(spark):
    words = spark.range(20_000).coalesce(1).select(F.col("id").cast("string").alias("word"))
    assert heavy_hitters(words).count() == 10


def test_every_previewed_row_is_printed(spark, capsys):
    batch = spark.range(450).select(F.timestamp_seconds(F.col("id") * 5).alias("window_end"),
                                    F.concat(F.lit("w"), "id").alias("word"), F.lit(1).alias("n"))
    preview(batch, "window_end", [F.desc("n"), F.asc("word")])
    assert len([line for line in capsys.readouterr().out.splitlines() if " | w" in line and "word" not in line]) == 450


def test_a_fold_can_forget_a_key(spark, tmp_path):
    source = str(tmp_path / "in")
    spark.createDataFrame([("a", 1.0), ("b", -1.0), ("c", 2.0)], "k string, v double").write.parquet(source)
    stream = spark.readStream.schema("k string, v double").parquet(source)

    def keep_positive(state, rows: pd.DataFrame):
        total = (state or 0.0) + float(rows["v"].sum())
        return total if total > 0 else None

    seen = []
    query = (keyed_state_fold(stream, "k", keep_positive, "total", T.DoubleType()).writeStream.outputMode("update")
             .foreachBatch(lambda batch, _: seen.extend(map(tuple, batch.collect())))
             .option("checkpointLocation", str(tmp_path / "ckpt")).trigger(availableNow=True).start())
    query.awaitTermination()
    assert sorted(seen) == [("a", 1.0), ("c", 2.0)]


def test_keys_with_few_rows_are_folded_together(spark, tmp_path):
    source = str(tmp_path / "in")
    rows = [(f"k{i % 700}" if i % 7 else None, float(i) if i % 5 else None) for i in range(1400)]
    spark.createDataFrame(rows, "k string, v double").coalesce(1).write.parquet(source)
    seeds = spark.createDataFrame([("k1", 0.5), ("unseen", 9.0)], "k string, total double")

    def one_by_one(state, rows: pd.DataFrame):
        raise AssertionError("a frame was made for a single key")

    seen = []
    folded = keyed_state_fold(spark.readStream.schema("k string, v double").parquet(source), "k", one_by_one, "total",
                              T.DoubleType(), initial=seeds, merge=operator.add, fold_groups=sum_groups("v"))
    query = (folded.writeStream.outputMode("update").foreachBatch(lambda batch, _: seen.extend(map(tuple, batch.collect())))
             .option("checkpointLocation", str(tmp_path / "ckpt")).trigger(availableNow=True).start())
    query.awaitTermination()
    want = {"k1": 0.5}
    for key, value in rows:
        want[key] = want.get(key, 0.0) + (value or 0.0)
    assert len(seen) == len(want) and dict(seen) == want


def test_kafka_options_start_at_the_latest_offset():
    assert kafka_options("h:1", ["a", "b"], maxOffsetsPerTrigger="5") == {
        "kafka.bootstrap.servers": "h:1", "subscribe": "a,b", "startingOffsets": "latest",
        "failOnDataLoss": "true", "maxOffsetsPerTrigger": "5"}
