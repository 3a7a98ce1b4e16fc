"""Named corpus jobs: each takes ``(spark, folder)`` and reads the folder's tables whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.divergence import source_divergences
from streamtally.llm.exact_dedup import exact_copies
from streamtally.llm.language import identified_languages, learn_languages
from streamtally.llm.license_scan import license_notices
from streamtally.llm.line_dedup import without_boilerplate
from streamtally.llm.main_text import learn_scores, main_texts
from streamtally.llm.near_dedup import near_copies
from streamtally.llm.packing import packed_sequences
from streamtally.llm.pieces import piece_ids, piece_texts
from streamtally.llm.repeats import without_repeats
from streamtally.llm.toxicity import learn_toxicity, toxicity_scores
from streamtally.llm.vector_search import largest_products
from streamtally.sources.catalog import read_table


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of every group of documents with the same text."""
    return exact_copies(read_table(spark, folder, "documents"))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without the lines that their source repeats on more than a tenth of its pages."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return without_boilerplate(docs)


def near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with at least 80% of their four-word shingles in common."""
    return near_copies(read_table(spark, folder, "documents"), shingle_words=4, percent=80)


def packing(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 4,096 tokens."""
    return packed_sequences(read_table(spark, folder, "documents"))


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, folder, "documents")
    found = identified_languages(docs, learn_languages(docs.filter(~held_out)))
    return found.withColumn("held_out", held_out)


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is toxic, learned from four fifths of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    return toxicity_scores(docs, learn_toxicity(docs, labels.filter(~held_out))).withColumn("held_out", held_out)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The license notices in every document."""
    return license_notices(read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, folder, "pages")
    return main_texts(pages, learn_scores(pages))


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """The SentencePiece ids of every document, and the checksum of the UTF-8 text that they decode to."""
    decoded = piece_texts(piece_ids(read_table(spark, folder, "documents")))
    return decoded.withColumn("text_crc32", F.crc32("text")).drop("text")


def vector_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings by inner product of every twentieth one."""
    vectors = read_table(spark, folder, "embeddings")
    return largest_products(vectors, vectors.filter("vec_id % 20 = 0"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of each language differ in the words of their documents."""
    return source_divergences(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is left without passages of 400 bytes that also begin elsewhere."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return (without_repeats(read_table(spark, folder, "documents")).withColumn("n_removed", removed)
            .select("doc_id", (F.length("kept") + F.col("n_removed")).alias("n_bytes"), "n_removed",
                    F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")))
