"""Exact copies of texts, found through an extendible-hash index kept in shared files.

The directory starts with one bucket for all hashes and doubles until no bucket
holds more entries than it may.  Then every row is filed under its bucket, a
folder of the index that covers one range of hashes.  All later work stays
within the buckets: their owner tasks look for hashes that occur more than once,
compare the bytes of these texts only, and chain different texts with one hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.llm.storage import stored, text_or_empty

#: The directory never has more than 2 ** MAX_DEPTH cells, whatever the number of texts.
MAX_DEPTH = 14

ENTRY = ["bucket", "key"]


def _cell(key: str = "key") -> Column:
    """The directory cell of a hash: its highest bits."""
    return F.shiftrightunsigned(F.col(key), 64 - MAX_DEPTH).cast("int")


def directory(keys: DataFrame, bucket_entries: int) -> DataFrame:
    """The bucket of every directory cell in use: ``cell``, ``bucket``.

    ``keys`` has one ``key`` for each text; copies count as one entry, as well as
    a sketch of each cell can tell.  A bucket is named ``depth-prefix``.  It is
    split, one bit at a time, while it holds more than ``bucket_entries``
    entries and bits are left.
    """
    cells = keys.groupBy(_cell().alias("cell")).agg(F.approx_count_distinct("key").alias("entries"))
    depths = (cells.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(MAX_DEPTH))))
              .withColumn("prefix", F.expr(f"shiftright(cell, {MAX_DEPTH} - depth)")))
    filled = depths.groupBy("depth", "prefix").agg(F.sum("entries").alias("held"))
    fitting = ((F.col("held") <= bucket_entries) | (F.col("depth") == MAX_DEPTH))
    return (depths.join(filled.filter(fitting), ["depth", "prefix"])
            .groupBy("cell").agg(F.min(F.struct("depth", "prefix")).alias("b"))
            .select("cell", F.format_string("%02d-%05d", "b.depth", "b.prefix").alias("bucket")))


def _placed(rows: DataFrame, cells: DataFrame) -> DataFrame:
    """``rows`` with the bucket of their key."""
    return rows.withColumn("cell", _cell()).join(F.broadcast(cells), "cell").drop("cell")  # at most 2 ** MAX_DEPTH cells


def text_index(texts: DataFrame, cells: DataFrame) -> DataFrame:
    """File the rows of ``texts`` (doc_id, key, body) in the folder of their bucket, with the text's digest instead of it."""
    rows = _placed(texts.select("doc_id", "key", F.sha2("body", 256).alias("text_sha256")), cells)
    return stored(rows.repartitionByRange(*ENTRY, "doc_id"), "text-index", folders="bucket")


def chained_copies(texts: DataFrame, index: DataFrame, cells: DataFrame) -> DataFrame:
    """One entry for each text of a hash that occurs more than once: its largest id and its number of rows.

    Copies are combined before the shuffle, which keeps a frequent text from
    weighing on one task.
    """
    again = index.groupBy(*ENTRY).agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1").select(*ENTRY)
    return (_placed(texts, cells).join(again, ENTRY)
            .groupBy(*ENTRY, "body").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
            .select(*ENTRY, F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size"))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 bucket_entries: int = 1_000_000) -> DataFrame:
    """For every row, the row that stays of all rows with the same text.

    Returns ``doc_id``, ``keep_id`` (the largest id with this text),
    ``group_size`` (rows with this text), ``kept`` and ``text_sha256``.

    Null texts count as empty, and empty texts are copies of each other.  A row
    given twice is returned twice and counts twice; both are kept if theirs is
    the largest id.  A null id is never kept unless its whole group has none.
    An empty table gives an empty result.  Other columns are ignored.
    """
    texts = (docs.select(F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("body"))
             .withColumn("key", F.xxhash64("body")))
    cells = stored(directory(texts.select("key"), bucket_entries), "text-directory")
    index = text_index(texts, cells)
    chains = stored(chained_copies(texts, index, cells), "text-chains")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return (index.join(chains, [*ENTRY, "text_sha256"], "left")
            .select("doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256"))
