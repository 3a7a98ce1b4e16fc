"""Window labels and UTC calendar fields do not depend on the session time zone."""

import datetime as dt

from pyspark.sql import functions as F

from streamtally.functions.windows import batch_end, hour_end, utc_date, utc_hour


def test_utc_fields_in_another_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ts = [dt.datetime(2026, 5, 4, 0, 30, tzinfo=dt.timezone.utc),
              dt.datetime(2026, 5, 4, 23, 59, 59, 999000, tzinfo=dt.timezone.utc),
              dt.datetime(2026, 5, 4, 0, 0, 5, tzinfo=dt.timezone.utc)]
        df = spark.createDataFrame([(t,) for t in ts], "ts timestamp")
        rows = df.select(utc_date(F.col("ts")).alias("d"), utc_hour(F.col("ts")).alias("h")).collect()
        batches = [r.b for r in df.select(F.unix_seconds(batch_end(F.col("ts"))).alias("b")).collect()]
        hours = [r.e for r in df.select(F.unix_seconds(hour_end(F.col("ts"))).alias("e")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [(r.d, r.h) for r in rows] == [(dt.date(2026, 5, 4), 0), (dt.date(2026, 5, 4), 23),
                                          (dt.date(2026, 5, 4), 0)]
    start = int(dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc).timestamp())
    assert batches == [start + 1805, start + 86400, start + 10]
    assert hours == [start + 3600, start + 86400, start + 3600]
