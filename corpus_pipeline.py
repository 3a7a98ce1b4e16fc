"""Clean a table of documents and pack it into training sequences.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is
written and read back before the next stage.  All stages but the last return the
columns of ``docs``.  ``folder`` holds the ``labels`` that toxicity is learned from.

Every stage takes null texts as empty.  Texts without a letter are written in no
language, so that stage drops them; the others keep them.  Rows without an id are
never dropped; rows with the same id are dropped or kept together, and rows that
are equal count as copies.  An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.language import identified_languages, learn_languages
from streamtally.llm.line_dedup import without_boilerplate
from streamtally.llm.near_dedup import near_copies
from streamtally.llm.packing import packed_sequences
from streamtally.llm.storage import stored
from streamtally.llm.toxicity import learn_toxicity, toxicity_scores
from streamtally.sources.catalog import read_table


def _only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is not in ``ids``; rows without an id stay."""
    return docs.join(ids.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    model = learn_toxicity(docs, read_table(spark, folder, "labels"))
    return _only(docs, stored(toxicity_scores(docs, model).filter("predicted = 1").select("doc_id"), "toxic"))


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are written in none of the corpus's languages."""
    found = identified_languages(docs, learn_languages(docs))
    return _only(docs, stored(found.filter("not accepted").select("doc_id"), "unknown-languages"))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out the lines that a source repeats on more than a tenth of its documents."""
    cleaned = without_boilerplate(docs)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group with at least 80% of their five-word shingles in common."""
    return _only(docs, stored(near_copies(docs).filter("not kept").select("doc_id"), "near-copies"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into sequences of 4,096 tokens."""
    return packed_sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unknown_languages),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` of ``folder``; returns the packed pieces."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
