"""Near copies of documents: min-max hashing finds candidates, full shingle sets confirm links.

Each permutation of the shingle hashes gives two signature values, its minimum
and its maximum, so half as many permutations are needed.  Documents that agree
in one band of the signature become candidates.  Candidates are compared on
their full sets, in blocks of bounded size, and the links found are joined into
components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamtally.llm.components import components
from streamtally.llm.shingles import CHAIN, shingle_sets
from streamtally.llm.storage import stored
from streamtally.llm.words import slices

#: Two documents with similarity 0.8 share no band with probability (1 - 0.8 ** BAND_ROWS) ** BANDS = 3e-6.
BANDS = 32
BAND_ROWS = 5

#: Documents compared with each other in one block, and the shingles that they hold together.
BLOCK_DOCS = 500
BLOCK_SHINGLES = 500_000

#: The best connected documents of a large candidate group are compared with all its blocks.
CENTRES = 8


def band_keys(shingles: np.ndarray, factors: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """One key per band: the first half from minima under the permutations, the rest from maxima."""
    low = np.full(len(factors), np.iinfo(np.uint64).max)
    high = np.zeros(len(factors), np.uint64)
    for start in range(0, len(shingles), 8192):
        mixed = shingles[start:start + 8192, None] * factors + terms
        mixed ^= mixed >> np.uint64(32)
        np.minimum(low, mixed.min(axis=0), out=low)
        np.maximum(high, mixed.max(axis=0), out=high)
    rows = np.concatenate([low, high]).reshape(BANDS, BAND_ROWS)
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in rows.T:
        keys = (keys ^ column) * CHAIN
        keys ^= keys >> np.uint64(29)
    return keys.view(np.int64)


def _sketches(shingle_words: int):
    draw = np.random.default_rng(1)
    factors = draw.integers(0, 2**63, BANDS * BAND_ROWS // 2, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    terms = draw.integers(0, 2**63, len(factors), dtype=np.uint64)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "body"):
                sets = list(shingle_sets(part["body"], shingle_words))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part["doc_id"], "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "set_key": pa.array([xxhash.xxh3_128_digest(s) if len(s) else None for s in sets], pa.binary()),
                    "bands": pa.array([band_keys(s, factors, terms) if len(s) else None for s in sets],
                                      pa.list_(pa.int64()))})
    return sketch


def _full_sets(shingle_words: int):
    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "body"):
                sets = [s.view(np.int64) for s in shingle_sets(part["body"], shingle_words)]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part["doc_id"], "shingles": pa.array(sets, pa.list_(pa.int64()))})
    return expand


def similar_rows(rows: pa.Table, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """For every row marked ``seek``, the rows whose set is similar enough, as row numbers."""
    column = rows["shingles"].combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    values, codes = np.unique(column.flatten().to_numpy(), return_inverse=True)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    by_value = np.argsort(codes, kind="stable")
    holders = owner[by_value]
    starts = np.searchsorted(codes[by_value], np.arange(len(values) + 1))
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    for row in np.flatnonzero(rows["seek"].to_numpy()):
        own = codes[bounds[row]:bounds[row + 1]]
        counts = starts[own + 1] - starts[own]
        own, counts = own[counts > 1], counts[counts > 1]
        if len(own) * 100 < percent * sizes[row]:
            continue
        steps = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        shared = np.bincount(holders[np.repeat(starts[own], counts) + steps], minlength=len(sizes))
        yield row, np.flatnonzero(100 * shared >= percent * (sizes + sizes[row] - shared))


def _links(percent: int):
    def compare(rows: pa.Table) -> pa.Table:
        """Enough links to connect what is similar within the block: each document's first partners."""
        ids, parent = rows["doc_id"].to_numpy(), np.arange(rows.num_rows)

        def root(x: int) -> int:
            while parent[x] != x:
                parent[x] = x = parent[parent[x]]
            return x

        found = []
        for row, others in similar_rows(rows, percent):
            for other in others:
                a, b = root(row), root(other)
                if a != b:
                    parent[max(a, b)] = min(a, b)
                    found.append((ids[row], ids[other]))
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})
    return compare


def candidate_groups(reps: DataFrame) -> DataFrame:
    """Documents connected by common bands: ``doc_id``, ``cluster``, ``weight`` (documents met in its bands)."""
    members = reps.select("doc_id", "n_shingles", F.explode("bands").alias("band"))
    buckets = stored(members.groupBy("band").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("met"))
                     .filter("met > 1"), "bands")
    shared = stored(members.join(buckets, "band").groupBy("doc_id", "n_shingles", "first_id")
                    .agg(F.sum("met").alias("met")), "band-links")
    clusters = components(shared.select("doc_id", "first_id"))
    clusters = clusters.union(clusters.select("component", "component").distinct()).toDF("doc_id", "cluster")
    return (shared.groupBy("doc_id", "n_shingles").agg(F.sum("met").alias("weight"))
            .join(clusters, "doc_id"))


def similarity_links(docs: DataFrame, reps: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between similar documents that connect all that are similar."""
    grouped = stored(candidate_groups(reps), "candidates")
    sizes = grouped.groupBy("cluster").agg(
        F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_DOCS, F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks"))
    placed = stored(grouped.join(sizes, "cluster")
                    .withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")), "blocks")
    sets = stored(docs.join(placed, "doc_id").select("doc_id", "body").dropDuplicates(["doc_id"])
                  .mapInArrow(_full_sets(shingle_words), "doc_id long, shingles array<long>"), "shingle-sets")

    # Inside each block, and between the best connected documents of a large group and its blocks.
    central = (placed.filter("blocks > 1")
               .withColumn("rank", F.row_number().over(
                   Window.partitionBy("cluster").orderBy(F.desc("weight"), "doc_id")))
               .filter(F.col("rank") <= CENTRES)
               .select("doc_id", "cluster", F.col("block").alias("own"),
                       F.explode(F.sequence(F.lit(0), F.col("blocks").cast("int") - 1)).alias("block"))
               .filter("block <> own").drop("own"))
    first = placed.select("doc_id", "cluster", "block").unionByName(central)
    links = stored(first.join(sets, "doc_id").withColumn("seek", F.lit(True))
                   .groupBy("cluster", "block").applyInArrow(_links(percent), "a long, b long"), "links-in-blocks")

    # Across the blocks of large groups, only documents outside the group's main component still seek partners.
    large = placed.filter("blocks > 1")
    if large.isEmpty():
        return links
    shared = large.join(sets, "doc_id").select("cluster", "doc_id", "n_shingles", F.explode("shingles").alias("s"))
    common = shared.groupBy("cluster", "s").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    able = (shared.join(common, ["cluster", "s"]).groupBy("cluster", "doc_id", "n_shingles")
            .agg(F.count(F.lit(1)).alias("n_common"))
            .filter(100 * F.col("n_common") >= percent * F.col("n_shingles")))  # the others have too much of their own
    found = components(links).toDF("doc_id", "component")
    able = stored(able.join(large.select("doc_id", "block", "blocks"), "doc_id").join(found, "doc_id", "left")
                  .withColumn("component", F.coalesce("component", "doc_id")), "large-groups")
    main = (able.groupBy("cluster", "component").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("cluster").agg(F.max_by("component", "n").alias("main")))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks").cast("int") - 1))
    seekers = (able.join(main, "cluster").filter("component <> main")
               .select("doc_id", "cluster", F.col("block").alias("from"), every.alias("to"), F.lit(True).alias("seek"))
               .filter("from <> to"))
    rounds = seekers.select("cluster", "from", "to").distinct()
    sought = (able.select("doc_id", "cluster", F.col("block").alias("to")).join(rounds, ["cluster", "to"])
              .select("doc_id", "cluster", "from", "to", F.lit(False).alias("seek")))
    across = (seekers.unionByName(sought).join(sets, "doc_id")
              .groupBy("cluster", "from", "to").applyInArrow(_links(percent), "a long, b long"))
    return links.union(stored(across, "links-across-blocks"))


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The component of near copies that every document belongs to.

    Two documents are linked when their sets of distinct ``shingle_words``-word
    shingles have at least ``percent`` per cent of their union in common.
    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that
    links lead to) and ``kept`` (whether that is the document itself).

    Words stand between ASCII white space and A-Z count as a-z.  A text with
    fewer words is one shingle.  Null and empty texts have no shingles, no links
    and are kept.  Documents with equal sets are compared once for all.  Ids are
    integers; rows that repeat an id are returned as given and linked like one
    document, and rows without an id are left out.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("body")).filter("doc_id is not null")
    sketches = stored(rows.mapInArrow(_sketches(shingle_words),
                                      "doc_id long, n_shingles long, set_key binary, bands array<long>"), "sketches")
    classes = stored(sketches.filter("set_key is not null").groupBy("set_key")
                     .agg(F.min("doc_id").alias("rep")), "set-classes")
    reps = sketches.join(classes, "set_key").filter("doc_id = rep").select("doc_id", "n_shingles", "bands")
    links = similarity_links(rows, reps, shingle_words, percent)
    found = components(links).toDF("rep", "component")
    return (sketches.select("doc_id", "n_shingles", "set_key").join(classes, "set_key", "left")
            .join(found, "rep", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "rep", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
