"""Every stage of the corpus pipeline on small tables with odd rows; held-out labels teach nothing."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from streamtally.llm import jobs

#: Columns that the stages do not know, and none that they could do without.
DOCS = "doc_id long, text string, lang string, source string, body int"


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_with_odd_rows(spark, small_dir, name, stage):
    prose = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).limit(40).select("doc_id", "text", "lang", "source")
    odd = [(None, "without an id", "en", None, 1), (10**6, None, None, "a", 1), (10**6 + 1, "", "en", "a", 1)]
    docs = prose.withColumn("body", F.lit(1)).union(spark.createDataFrame(odd + odd[1:2], DOCS))
    got = stage(spark, docs, small_dir)
    if name == "packing":
        assert got.filter("doc_id = 1000001").count() == 1
    else:
        assert got.columns == docs.columns
        assert got.filter("doc_id is null").count() == 1
        assert got.filter("doc_id >= 1000000").count() == (0 if name == "language_id" else 3)
    assert stage(spark, spark.createDataFrame([], DOCS), small_dir).count() == 0


@pytest.mark.parametrize("job, table, column, held_out", [
    (jobs.toxicity, "labels", "toxic", "crc32(cast(doc_id as string)) % 5 = 0"),
    (jobs.language_id, "documents", "lang", "crc32(cast(doc_id as string)) % 4 = 2")])
def test_held_out_labels_teach_nothing(spark, small_dir, tmp_path, job, table, column, held_out):
    for name in ("documents", "labels"):
        rows = spark.read.parquet(os.path.join(small_dir, f"{name}.parquet"))
        if name == table:
            other = "1 - toxic" if column == "toxic" else "'xx'"
            rows = rows.withColumn(column, F.expr(f"if({held_out}, {other}, {column})"))
        rows.write.parquet(str(tmp_path / f"{name}.parquet"))
    before, after = (job(spark, folder).drop("evidence") for folder in (small_dir, str(tmp_path)))
    assert before.count() == after.count() and before.exceptAll(after).count() == 0
