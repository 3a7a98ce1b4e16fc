"""Feed reports and boards over a few records, with every expected row written out."""

from pyspark.sql import functions as F

from streamtally.operators import feeds, popularity, words

HOUR = 3600
TOPIC = "topic string, partition int, offset long, at double"


def records(spark, rows, schema=TOPIC):
    df = spark.createDataFrame(rows, schema)
    return df.withColumn("timestamp", F.timestamp_micros((F.col("at") * 1_000_000).cast("long"))).drop("at")


def rows_of(df, *times):
    """The rows, with the named times as seconds since 1970."""
    return sorted(tuple(r) for r in df.withColumns({t: F.unix_seconds(t) for t in times}).collect())


def test_partition_progress_counts_copies_and_gaps(spark):
    got = feeds.partition_progress(records(spark, [
        ("a", 0, 3, 10.0), ("a", 0, 3, 10.0), ("a", 0, 5, 30.0), ("a", 0, 8, 20.0), ("a", 1, 0, 5.0), ("b", 0, 7, 1.0)]))
    assert rows_of(got, "last_ts") == [
        ("a", 0, 3, 1, 3, 8, 9, 3, 30), ("a", 1, 1, 0, 0, 0, 1, 0, 5), ("b", 0, 1, 0, 7, 7, 8, 0, 1)]


def test_late_records_are_measured_from_the_latest_earlier_one(spark):
    far = feeds.OFFSET_CHUNK + 1  # its earlier records lie in another chunk of offsets
    got = feeds.late_records(records(spark, [
        ("a", 0, 0, 100.0), ("a", 0, 1, 98.5), ("a", 0, 1, 98.5), ("a", 0, 2, 100.0), ("a", 0, 3, 120.0),
        ("a", 0, far, 119.0), ("a", 1, 4, 1.0)]))
    assert rows_of(got, "timestamp") == [("a", 0, 1, 98, 1500), ("a", 0, far, 119, 1000)]


def test_line_quality_per_source_and_hour(spark):
    lines = records(spark, [("", 0.0), (" \t", 1.0), (None, 2.0), ("x" * 1001 + "\r", HOUR + 1.0)],
                    "value string, at double")
    topic = records(spark, [("t", 0, 0, 0.0, b"good words"), ("t", 0, 0, 0.0, b"good words"),
                            ("t", 0, 1, 0.0, b"broken \xff\xfe"), ("t", 0, 2, 0.0, None)],  # made up for the test
                    TOPIC + ", value binary")
    got = feeds.text_quality(lines, topic).select(
        "source", "window_end", "lines", "null_values", "empty", "blank", "with_cr", "with_tab", "long", "undecodable")
    by_hour = {r[:2]: r[2:] for r in rows_of(got, "window_end")}
    assert by_hour.keys() == {("socket", HOUR), ("socket", 2 * HOUR), ("topic", HOUR)}
    assert by_hour["socket", 2 * HOUR] == (1, 0, 0, 0, 1, 0, 1, 0)
    assert by_hour["topic", HOUR] == (3, 1, 0, 0, 0, 0, 0, 1)
    assert by_hour["socket", HOUR] == (3, 1, 1, 1, 0, 1, 0, 0)


def test_malformed_share_is_of_all_records_of_the_hour(spark):
    classified = spark.createDataFrame(
        [(0, None), (1, None), (2, "fields"), (3, "number"), (HOUR, "fields"), (2 * HOUR, None)], "s long, reason string")
    got = feeds.malformed_summary(classified.select(F.timestamp_seconds("s").alias("ts"), "reason"))
    assert rows_of(got, "window_end") == [
        (HOUR, "fields", 1, 0.25), (HOUR, "number", 1, 0.25), (2 * HOUR, "fields", 1, 1.0)]


def test_running_word_board_at_every_batch_end(spark):
    counts = spark.createDataFrame([(5, "a", 2), (5, "b", 1), (15, "b", 2), (15, "c", 1)], "s long, word string, n long")
    board = words.running_board(counts.select(F.timestamp_seconds("s").alias("window_end"), "word", "n"), k=2)
    assert rows_of(board.select("window_end", "rank", "word", "n"), "window_end") == [
        (5, 1, "a", 2), (5, 2, "b", 1), (10, 1, "a", 2), (10, 2, "b", 1), (15, 1, "b", 3), (15, 2, "a", 2)]


def test_board_changes_name_the_pages_that_came_in(spark):
    boards = {5: "ab", 10: "ab", 15: "ba", 20: "bc"}
    rows = [(t, rank, page, 1.0) for t, pages in boards.items() for rank, page in enumerate(pages, 1)]
    df = spark.createDataFrame(rows, "s long, rank int, page_id string, score double")
    got = popularity.board_changes(df.withColumn("window_end", F.timestamp_seconds("s")).drop("s"))
    assert rows_of(got, "window_end") == [(5, ["a", "b"], ["a", "b"]), (15, ["b", "a"], []), (20, ["b", "c"], ["c"])]
