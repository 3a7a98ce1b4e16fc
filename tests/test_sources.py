"""Source adapters: Kafka option handling, recorded topics and line files."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from streamtally.sources import kafka_subscribe, publish
from streamtally.sources.topics import RECORD_SCHEMA, recorded_topic_stream


def test_kafka_rejects_options_it_manages(spark):
    with pytest.raises(ValueError):
        kafka_subscribe(spark, "localhost:9092", "chat-lines", **{"kafka.enable.auto.commit": "true"})


def test_kafka_without_connector_fails_clearly(spark):
    try:
        kafka_subscribe(spark, "localhost:9092", ["chat-lines", "page-activity"])
    except RuntimeError as err:
        assert "spark-sql-kafka" in str(err)
    else:
        pytest.skip("a Kafka connector is on the classpath")


def test_publish_to_topic_folder_round_trips(spark):
    folder = tempfile.mkdtemp(prefix="topics-")
    records = spark.createDataFrame([(None, b"page1|1|1|1"), (b"k", b"page2|2|2|0")], "key binary, value binary")
    publish(records, "page-activity-clean", folder=folder)
    back = spark.read.parquet(os.path.join(folder, "page-activity-clean"))
    assert sorted((r.topic, r.value) for r in back.collect()) == [
        ("page-activity-clean", b"page1|1|1|1"), ("page-activity-clean", b"page2|2|2|0")]
    with pytest.raises(ValueError):
        publish(records, "t")


def test_recorded_topic_stream_has_kafka_shape(spark, small_dir):
    stream = recorded_topic_stream(spark, small_dir, "word_records")
    assert stream.isStreaming
    assert stream.schema == RECORD_SCHEMA
    table = spark.read.parquet(os.path.join(small_dir, "word_records.parquet"))
    assert [f.name for f in table.schema] == [f.name for f in RECORD_SCHEMA]
    assert table.select(F.col("timestamp")).schema[0].dataType == RECORD_SCHEMA["timestamp"].dataType
