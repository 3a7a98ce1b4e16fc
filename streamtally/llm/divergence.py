"""How far the sources of a language differ in the words that they use.

Each source's use of a term is a share of a billion; two sources differ by the
sum of ``(p - q)² / (p + q)`` over the language's terms.  The work is a cube with
two axes of source blocks and one of term blocks.  One task owns one cell: it
gets the two slices of shares that meet there and returns partial sums, which
are then added up along the term axis.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamtally.llm.storage import stored, text_or_empty
from streamtally.llm.words import coded_words, slices

#: Sources and terms along the edges of a cell, on average: its shares take 8 MB at most.
BLOCK_SOURCES = 64
BLOCK_TERMS = 8192

GROUP = ["lang", "source"]
CELL = ["lang", "left", "right", "slab"]


def _term_bytes() -> np.ndarray:
    """What each byte becomes: A-Z lose their case, other ASCII bytes but a-z end a term."""
    table = np.arange(256, dtype=np.uint8)
    upper = slice(ord("A"), ord("Z") + 1)
    lower = table[ord("a"):ord("z") + 1].copy()
    table[:128] = ord(" ")
    table[upper] = table[ord("a"):ord("z") + 1] = lower
    return table


def _as_terms(texts: pa.Array, table: np.ndarray) -> pa.Array:
    """The texts with single terms left between spaces; no text changes its length."""
    texts = pa.concat_arrays([pc.fill_null(texts.cast(pa.string()), "")])
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[ends[0]:ends[-1]]
    return pa.Array.from_buffers(pa.string(), len(texts), [None, pa.py_buffer(ends - ends[0]), pa.py_buffer(table[data])])


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term in each source, for one slice of texts at a time."""
    table = _term_bytes()
    for batch in batches:
        for part in slices(batch, "text"):
            terms, codes, bounds = coded_words(_as_terms(part["text"], table))
            if not terms:
                continue
            langs, sources = part["lang"].dictionary_encode(), part["source"].dictionary_encode()
            group = (langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy())
            doc = np.repeat(np.arange(part.num_rows), np.diff(bounds))
            keys, n = np.unique(group[doc] * len(terms) + codes, return_counts=True)
            in_doc = np.unique(doc * len(terms) + codes)
            _, docs = np.unique(group[in_doc // len(terms)] * len(terms) + in_doc % len(terms), return_counts=True)
            group, term = keys // len(terms), keys % len(terms)
            yield pa.record_batch([langs.dictionary.take(pa.array(group // len(sources.dictionary))),
                                   sources.dictionary.take(pa.array(group % len(sources.dictionary))),
                                   pa.array(terms, pa.string()).take(pa.array(term)), pa.array(n), pa.array(docs)],
                                  ["lang", "source", "term", "n", "docs"])


def _share(count: Column, total: Column, terms: Column) -> Column:
    """A smoothed count as a share of a billion, exact for counts of any size."""
    whole = F.greatest(total + 2 * terms, F.lit(1)).cast("decimal(20,0)")
    smoothed = F.lit(1_000_000_000).cast("decimal(10,0)") * (count + 2).cast("decimal(20,0)")
    return 1 + F.call_function("div", smoothed, whole)


def _difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _cell_sums(cell: pa.Table) -> pa.Table:
    """Differences of all pairs of sources that meet in a cell, over the terms of its slab.

    Rows without a term describe a source: its share of a term that it never
    uses, its block, and the number of terms in the slab.
    """
    heads = cell.filter(pc.is_null(cell["term"]))
    uses = cell.filter(pc.is_valid(cell["term"]))
    names = heads["source"].combine_chunks()
    unused, block = heads["p"].to_numpy(), heads["block"].to_numpy()
    terms = uses["term"].combine_chunks().dictionary_encode()
    shares = np.repeat(unused[:, None], len(terms.dictionary) + 1, axis=1)  # the last column: a term that none of them uses
    shares[pc.index_in(uses["source"].combine_chunks(), names).to_numpy(), terms.indices.to_numpy()] = uses["p"].to_numpy()
    weight = np.ones(shares.shape[1], np.int64)
    weight[-1] = heads["terms"][0].as_py() - len(terms.dictionary)
    left, right = cell["left"][0].as_py(), cell["right"][0].as_py()
    others = np.flatnonzero(block == right)
    found = []
    for one in np.flatnonzero(block == left):
        p, q = shares[one], shares[others]
        sums = ((p - q) ** 2 // (p + q)) @ weight
        found += [(one, other, value) for other, value in zip(others, sums) if other != one]
    one, other, value = np.array(found, np.int64).reshape(-1, 3).T
    if left != right:
        one, other, value = np.append(one, other), np.append(other, one), np.append(value, value)
    return pa.table({"lang": pa.repeat(cell["lang"][0], len(one)), "source": names.take(pa.array(one)),
                     "item": names.take(pa.array(other)), "value": value})


def source_divergences(docs: DataFrame, min_docs: int = 10, top_terms: int = 10,
                       block_sources: int = BLOCK_SOURCES, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """How each source differs from the others of its language, and by which terms from the language.

    ``docs`` has ``text``, ``lang`` and ``source``; other columns are ignored.
    Terms are runs of ASCII letters and other non-ASCII characters, with A-Z as
    a-z; a language's terms stand in at least ``min_docs`` of its documents.
    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``:

    * part ``pair``: ``item`` is another source, ``value`` the difference;
    * part ``term``: ``item`` is a term that the source uses more than the
      language does, ``value`` its part of the difference; the first ``top_terms``.

    Larger values come first, ties in the order of the items.  Nulls count as
    empty texts and names.  A repeated row counts again.  A source without
    terms still has its pairs, with the value 0 if its language has no terms; a
    language's only source has none.  An empty table gives an empty result.
    """
    docs = docs.select(*(text_or_empty(c).alias(c) for c in ("text", *GROUP)))
    counts = stored(docs.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
                    .groupBy(*GROUP, "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "term-counts")
    kept = (counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"))
            .filter(F.col("docs") >= min_docs).drop("docs"))
    uses = stored(counts.drop("docs").join(kept, ["lang", "term"]), "kept-terms")

    known = uses.select("lang", "term", "lang_n").distinct().groupBy("lang").agg(
        F.count(F.lit(1)).alias("lang_terms"), F.sum("lang_n").alias("lang_total"))
    names = docs.groupBy(*GROUP).agg(F.lit(0).alias("n")).unionByName(uses.select(*GROUP, "n"))
    sources = names.groupBy(*GROUP).agg(F.sum("n").alias("total"))
    langs = (sources.groupBy("lang").agg(F.count(F.lit(1)).alias("sources")).join(known, "lang", "left")
             .na.fill(0).withColumn("blocks", F.ceil(F.col("sources") / block_sources))
             .withColumn("slabs", F.greatest(F.ceil(F.col("lang_terms") / block_terms), F.lit(1))))
    sources = stored(sources.join(langs, "lang").withColumn("block", F.pmod(F.xxhash64("source"), "blocks")), "sources")

    slab = F.pmod(F.xxhash64("term"), "slabs")
    shares = stored(uses.join(sources, GROUP).select(
        *GROUP, "term", "block", "blocks", slab.alias("slab"),
        _share(F.col("n"), F.col("total"), F.col("lang_terms")).alias("p"),
        _share(F.col("lang_n"), F.col("lang_total"), F.col("lang_terms")).alias("q")), "shares")
    slab_terms = shares.select("lang", "term", "slab").distinct().groupBy("lang", "slab").agg(F.count(F.lit(1)).alias("terms"))
    heads = (sources.select(*GROUP, "block", "blocks", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slabs") - 1)).alias("slab"),
                            _share(F.lit(0), F.col("total"), F.col("lang_terms")).alias("p"))
             .join(slab_terms, ["lang", "slab"], "left").na.fill(0, ["terms"]))
    cells = (shares.drop("q").unionByName(heads, allowMissingColumns=True)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("lang", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"),
                     "slab", "source", "term", "p", "block", "terms"))
    pairs = (cells.groupBy(*CELL).applyInArrow(_cell_sums, "lang string, source string, item string, value long")
             .groupBy(*GROUP, "item").agg(F.sum("value").alias("value")))
    order = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
    terms = (shares.filter("p > q").select(*GROUP, F.col("term").alias("item"), _difference(F.col("p"), F.col("q")).alias("value"))
             .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top_terms))
    return (pairs.withColumn("rank", F.row_number().over(order)).withColumn("part", F.lit("pair"))
            .unionByName(terms.withColumn("part", F.lit("term")))
            .select(*GROUP, "part", "item", "value", "rank"))
