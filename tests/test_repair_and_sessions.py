"""Repaired records, sessions and late corrections on hand-made messages."""

import datetime as dt
import os
import tempfile

from streamtally.operators.behavior import repair_quarantine
from streamtally.operators.spellings import with_page
from streamtally.sources.topics import RECORD_SCHEMA, recorded_topic_stream
from streamtally.streaming import jobs

DAY = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)


def test_repair_rewrites_foreign_numbers_only(spark):
    texts = [("page7|٣|1,5|1", "bad_number"), ("page7|x|1,5|1", "bad_number"), ("page7|1,5|2|1", "bad_number"),
             ("page7|2", "too_few_fields"), (None, "null_value"), ("|١|٢,٥|٠|more", "bad_number")]
    rows = spark.createDataFrame([("t", 0, i, DAY, *t) for i, t in enumerate(texts)],
                                 "topic string, partition int, offset long, ts timestamp, value string, reason string")
    got = {r.offset: (r.outcome, r.page_id, r.clicks, r.stay_minutes, r.like_flag, r.score and round(r.score, 6))
           for r in repair_quarantine(rows).collect()}
    rejected = ("rejected", None, None, None, None, None)
    assert got == {0: ("repaired", "page7", 3.0, 1.5, 1.0, 4.6), 1: rejected, 2: rejected, 3: rejected, 4: rejected,
                   5: ("repaired", "", 1.0, 2.5, 0.0, 2.8)}


def test_spellings_of_a_page(spark):
    pages = {"page1": "page1", "page001.html": "page1", " PAGE1": "page1", "\u00a0page0\t": "page0", "page000": "page0",
             "page1x": "page1x", " x": " x", "": "", "cafe\u0301": "café", "page١": "page١", "page1.htm": "page1.htm"}
    got = with_page(spark.createDataFrame([(p,) for p in pages], "spelling string"))
    assert {r.spelling: r.page_id for r in got.collect()} == pages


def _land(spark, folder, name, rows):
    """Write made-up messages (offset, time in seconds, page) as one more file of the topic."""
    table = [(None, f"{page}|1|0|0".encode(), "t", 0, o, DAY + dt.timedelta(seconds=s), 0) for o, s, page in rows]
    spark.createDataFrame(table, RECORD_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


def _sessions(spark, src):
    for q in jobs.page_sessions(recorded_topic_stream(spark, src, "*/*"), os.path.join(src, "ckpt")):
        q.awaitTermination()
    return {(r.page_id, int((r.session_start - DAY.replace(tzinfo=None)).total_seconds()),
             int((r.session_end - DAY.replace(tzinfo=None)).total_seconds()), r.messages, round(r.score, 6))
            for r in jobs.read_sessions(spark, os.path.join(src, "ckpt")).collect()}


def test_a_late_message_joins_two_sessions(spark, monkeypatch):
    src = tempfile.mkdtemp(prefix="sessions-")
    _land(spark, src, "a", [(0, 0, "p"), (1, 1800, "p"), (2, 3601, "p"), (3, 10_000, "p"), (4, 0, "q")])
    got = _sessions(spark, src)
    assert got == {("p", 0, 1800, 2, 1.6), ("p", 3601, 3601, 1, 0.8), ("p", 10_000, 10_000, 1, 0.8), ("q", 0, 0, 1, 0.8)}
    _land(spark, src, "b", [(5, 2000, "p"), (4, 0, "q")])
    assert _sessions(spark, src) == {("p", 0, 3601, 4, 3.2), ("p", 10_000, 10_000, 1, 0.8), ("q", 0, 0, 1, 0.8)}
