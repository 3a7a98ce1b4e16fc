"""Tokenizer, behavior parsing, scoring and canonical encoding on hand-made rows."""

import math
import struct

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from streamtally.functions import behavior as B
from streamtally.functions.text import words
from streamtally.operators.behavior import encode_behavior, parse_behavior, quarantine_behavior
from streamtally.sources.topics import RECORD_SCHEMA


def split_like_java(text):
    """Java's String.split(" "): trailing empty strings removed, an empty text is one word."""
    if text == "":
        return [""]
    parts = text.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


TOKEN_CASES = ["a b", "a  b", " a", "", "a\tb", "a  ", "  ", "\t ", " \t", "a\r\nb c", "  a  b  ", "é é"]


def test_tokenizer_matches_java_split(spark):
    df = spark.createDataFrame([(t,) for t in TOKEN_CASES] + [(None,)], "value string")
    got = [r.w for r in df.select(words(F.col("value")).alias("w")).collect()]
    assert got[:-1] == [split_like_java(t) for t in TOKEN_CASES]
    assert got[-1] is None


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet="a \t\n", max_size=6), min_size=1, max_size=20))
def test_tokenizer_property(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "value string")
    got = [r.w for r in df.select(words(F.col("value")).alias("w")).collect()]
    assert got == [split_like_java(t) for t in texts]


def _records(spark, values):
    rows = [(None, None if v is None else (v if isinstance(v, bytes) else v.encode("utf-8")),
             "page-activity", 0, i, None, 0) for i, v in enumerate(values)]
    import datetime as dt
    base = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)
    rows = [r[:5] + (base + dt.timedelta(seconds=i),) + r[6:] for i, r in enumerate(rows)]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


SCORE_CASES = [
    ("page001.html|1|0.5|1", "page001.html", 2.2),
    ("page37|5|1.5119122|-1", "page37", 4.209529781341553),
    ("page1|2|7.123|1", "page1", 8.298400115966798),
    ("page2|1|1|0|extra", "page2", 1.6),
    ("|1|1|1", "", 2.6),
    ("page3|1.5|-2|7", "page3", 6.6),
    ("page4| 3 |1e1|1f", "page4", 0.8 * 3 + 0.8 * 10 + 1),
    ("page5|5.|.5|+1\r", "page5", 0.8 * 5 + 0.8 * 0.5 + 1),
    ("Page7|1|1|1", "Page7", 2.6),
]
BAD_CASES = [
    (None, "null_value"), ("a|1", "too_few_fields"), ("page1|x|1|1", "bad_number"),
    ("page1|NaN|1|1", "bad_number"), ("page1|Infinity|1|1", "bad_number"), ("page1|1,5|1|1", "bad_number"),
    ("page1||1|1", "bad_number"), ("page1|0x2|1|1", "bad_number"), ("page1|1e400|1|1", "bad_number"),
    ("page1|٣|1|1", "bad_number"), ("page1|1|1|", "bad_number"), ("page1|1", "too_few_fields"),
    (b"page1|1|\xff|1", "bad_number"),
]


def test_parse_and_score_examples(spark):
    recs = _records(spark, [c[0] for c in SCORE_CASES])
    rows = (parse_behavior(recs).withColumn("score", B.score(F.col("clicks"), F.col("stay_minutes"),
                                                              F.col("like_flag")))
            .orderBy("offset").collect())
    assert [r.page_id for r in rows] == [c[1] for c in SCORE_CASES]
    for r, (_, _, want) in zip(rows, SCORE_CASES):
        assert math.isclose(r.score, want, rel_tol=1e-7), (r, want)
    assert rows[1].score == 4.209529781341553
    assert rows[2].score == 8.298400115966798


def test_invalid_records_are_quarantined_with_reason(spark):
    recs = _records(spark, [c[0] for c in BAD_CASES])
    assert parse_behavior(recs).count() == 0
    got = {r.offset: r.reason for r in quarantine_behavior(recs).collect()}
    assert got == {i: reason for i, (_, reason) in enumerate(BAD_CASES)}


def test_invalid_utf8_page_id_keeps_replacement_character(spark):
    recs = _records(spark, [b"pa\xffge|1|1|1"])
    assert parse_behavior(recs).first().page_id == "pa�ge"


def _f32(x):
    return struct.unpack("f", struct.pack("f", x))[0]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.floats(width=32, allow_nan=False, allow_infinity=False),
                          st.floats(width=32, allow_nan=False, allow_infinity=False),
                          st.sampled_from([1.0, 0.0, -1.0, 3.0, -0.0, 1e20, 5e-4])),
                min_size=1, max_size=10))
def test_encode_then_parse_round_trips(spark, values):
    texts = [f"p{i}|{repr(a)}|{repr(b)}|{c}" for i, (a, b, c) in enumerate(values)]
    recs = _records(spark, texts)
    encoded = encode_behavior(parse_behavior(recs))
    assert encoded.filter(F.col("value").rlike("\\s|\\|.*\\|.*\\|.*\\|")).count() == 0
    back = encoded.select("offset", F.encode("value", "UTF-8").alias("value"))
    again = _records(spark, [r.value for r in back.orderBy("offset").collect()])
    reparsed = parse_behavior(again).orderBy("offset").collect()
    assert len(reparsed) == len(values)
    for r, (a, b, c) in zip(reparsed, values):
        assert (r.clicks, r.stay_minutes, r.like_flag) == (_f32(a), _f32(b), _f32(c))


def test_integral_values_have_no_fraction(spark):
    recs = _records(spark, ["p|3|2.5|-1", "p|1e2|0.0001|0"])
    got = [r.value for r in encode_behavior(parse_behavior(recs)).orderBy("offset").collect()]
    assert got[0] == "p|3|2.5|-1"
    assert got[1].startswith("p|100|") and got[1].endswith("|0")


def test_strict_parsing_fails_on_invalid_message(spark):
    import pytest
    ok = _records(spark, ["page1|1|1|1", "page2|2|2|0"])
    assert parse_behavior(ok, on_error="fail").count() == 2
    bad = _records(spark, ["page1|1|1|1", "a|1"])
    with pytest.raises(Exception, match="invalid behavior message"):
        parse_behavior(bad, on_error="fail").select("offset").collect()
