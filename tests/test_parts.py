"""Tables that are rewritten in parts: the archive of topics and running counts by day."""

import datetime as dt
import os
import tempfile

from streamtally.sources.topics import RECORD_SCHEMA, recorded_topic_stream
from streamtally.streaming import archive, jobs
from streamtally.streaming.parts import last_update, read_parts, replaced_files, save_parts
from streamtally.streaming.sinks import write_epoch

NOON = dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc)
SCHEMA = "name string, n long, part int"


def test_an_update_replaces_whole_parts_and_counts_only_when_logged(spark):
    path = tempfile.mkdtemp(prefix="parts-")
    assert last_update(spark, path) == -1 and read_parts(spark, path, SCHEMA).count() == 0
    save_parts(spark.createDataFrame([("a", 1, 0), ("b", 1, 0), ("c", 1, 1)], SCHEMA), path, ["part"], 0)
    save_parts(spark.createDataFrame([("a", 2, 0)], SCHEMA), path, ["part"], 1)
    save_parts(spark.createDataFrame([], SCHEMA), path, ["part"], 2)
    # What an update left behind that failed before it was logged.
    spark.createDataFrame([("x", 9, 1)], SCHEMA).write.partitionBy("part").parquet(os.path.join(path, "data", "update=3"))
    assert last_update(spark, path) == 2
    assert sorted(map(tuple, read_parts(spark, path, SCHEMA).collect())) == [("a", 2, 0), ("c", 1, 1)]
    replaced = [r.file for r in replaced_files(spark, path, SCHEMA).collect()]
    assert replaced and all("update=0/part=0" in f for f in replaced)
    save_parts(spark.createDataFrame([("c", 3, 1)], SCHEMA), path, ["part"], 3)
    assert sorted(map(tuple, read_parts(spark, path, SCHEMA).collect())) == [("a", 2, 0), ("c", 3, 1)]


def _records(spark, folder, name, rows):
    values = [(None, value, "2024", 0, offset, NOON + dt.timedelta(minutes=m), 0) for offset, m, value in rows]
    spark.createDataFrame(values, RECORD_SCHEMA).write.parquet(os.path.join(folder, name))


def test_archive_takes_late_records_into_compacted_hours(spark):
    base = tempfile.mkdtemp(prefix="archive-")
    src, out, ckpt = (os.path.join(base, d) for d in ("src", "out", "checkpoint"))

    def run():
        archive.archive_records(recorded_topic_stream(spark, src, "*/*.parquet"), out, ckpt).awaitTermination()
        archive.compact_archive(spark, out)
        return {r.offset: (r.hour, r.value) for r in archive.read_archive(spark, out).collect()}

    _records(spark, src, "first", [(0, 5, b"\xff\x00"), (1, 65, None), (1, 65, None)])
    assert run() == {0: (12, b"\xff\x00"), 1: (13, None)}
    files = set(archive.replaced_archive_files(spark, out).toPandas().iloc[:, 0])
    assert files and all("/received/" in f for f in files)
    # A late record, an empty one and a copy of a record that was archived before.
    _records(spark, src, "second", [(2, 7, b"late"), (3, 8, b""), (0, 5, b"\xff\x00")])
    want = {0: (12, b"\xff\x00"), 1: (13, None), 2: (12, b"late"), 3: (12, b"")}
    assert run() == want and archive.read_archive(spark, out).count() == 4
    replaced = [f for f in archive.replaced_archive_files(spark, out).toPandas().iloc[:, 0] if "/hours/" in f]
    assert replaced and all("hour=12" in f for f in replaced)
    assert {r.topic for r in archive.read_archive(spark, out).collect()} == {"2024"}
    last = last_update(spark, os.path.join(out, "hours"))
    assert run() == want and last_update(spark, os.path.join(out, "hours")) == last


def test_running_counts_rewrite_only_days_with_new_counts(spark):
    out = tempfile.mkdtemp(prefix="changelog-")
    day = dt.timedelta(days=1)

    def changelog(epoch, rows):
        write_epoch(spark.createDataFrame(rows, jobs.COUNTS), os.path.join(out, "counts"), epoch)
        got = jobs.word_changelog(spark, out).collect()
        return sorted(((r.window_end.timestamp() - NOON.timestamp()) // 3600, r.word, r.n) for r in got)

    assert changelog(0, [(NOON, "a", 2), (NOON + day, "a", 1), (NOON + 2 * day, "b", 1)]) == [
        (0, "a", 2), (24, "a", 3), (48, "b", 1)]
    # Late rows on the first day: a count that changed and a new one.
    hour = dt.timedelta(hours=1)
    assert changelog(1, [(NOON, "a", 5), (NOON + hour, "b", 1)]) == [(0, "a", 5), (1, "b", 1), (24, "a", 6), (48, "b", 2)]
    assert os.listdir(os.path.join(out, "changelog", "data", "update=1")).count("day=2024-01-01") == 1
    assert not [f for f in os.listdir(os.path.join(out, "changelog", "data", "update=1")) if f.startswith("day=2024-01-02")]
