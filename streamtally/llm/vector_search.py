"""Exact search for the largest inner products, with metric trees.

Vectors are split among routing objects, and each part becomes a tree of pages
with a centre, a covering radius and the centre's distance from the routing
object.  A page can be ruled out without touching its vectors, since no vector x
in it has q.x > q.c + |q| r, and often without touching its centre, since
q.c <= q.p + |q| d(p, c).  Each query visits the most promising page first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamtally.llm.storage import stored

#: Vectors in a tree and in one of its pages, and queries searched together.
TREE_ROWS = 16_384
PAGE_ROWS = 128
QUERY_ROWS = 4_096
#: At most so many routing objects, taken from the rows whose ids have the smallest hashes.
ROUTES = 64

TREE = ("tree long, vec_ids array<long>, vectors array<double>, page_ends array<int>, centres array<double>, "
        "radii array<double>, parent array<double>, parent_distances array<double>")


def scaled_vectors(table: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``vec_id`` and ``vector`` with components floor(scale * x), for rows whose components are all finite."""
    parts = F.col(vector_col).cast("array<double>")
    sound = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (table.select(F.col(id_col).cast("long").alias("vec_id"), parts.alias("parts"), sound.alias("sound"))
            .filter("vec_id is not null and sound and size(parts) > 0")
            .select("vec_id", F.transform("parts", lambda x: F.floor(x * scale).cast("double")).alias("vector")))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products: doubles hold them while the components are small, else integers do."""
    if max(np.abs(a).max(initial=0), np.abs(b).max(initial=0)) < 2**22:
        return a @ b.T
    return a.astype(np.int64) @ b.astype(np.int64).T


def pages(vectors: np.ndarray) -> Iterator[np.ndarray]:
    """Rows split in two by nearness to far apart vectors, until each part fits a page."""
    waiting = [np.arange(len(vectors))]
    while waiting:
        rows = waiting.pop()
        if len(rows) <= PAGE_ROWS:
            yield rows
            continue
        own = vectors[rows]
        first = own[np.argmax(((own - own[0]) ** 2).sum(axis=1))]
        second = own[np.argmax(((own - first) ** 2).sum(axis=1))]
        order = np.argsort(own @ (second - first), kind="stable")
        waiting += np.array_split(rows[order], 2)


def _nearest_route(routes: np.ndarray):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _matrix(batch["vector"], routes.shape[1])
            nearest = ((routes ** 2).sum(axis=1) - 2 * own @ routes.T).argmin(axis=1)
            yield batch.append_column("route", pa.array(nearest, pa.int32()))
    return assign


def _grow(routes: np.ndarray):
    def grow(key: tuple, rows: pa.Table) -> pa.Table:
        vectors = _matrix(rows["vector"].combine_chunks(), routes.shape[1])
        parent = routes[key[0].as_py()]
        found = list(pages(vectors))
        order = np.concatenate(found)
        centres = np.array([vectors[page].mean(axis=0) for page in found])
        radii = [np.sqrt(((vectors[page] - c) ** 2).sum(axis=1).max()) for page, c in zip(found, centres)]
        lists = {"vec_ids": rows["vec_id"].to_numpy()[order], "vectors": vectors[order].ravel(),
                 "page_ends": np.cumsum([len(p) for p in found]).astype(np.int32), "centres": centres.ravel(),
                 "radii": np.array(radii), "parent": parent,
                 "parent_distances": np.sqrt(((centres - parent) ** 2).sum(axis=1))}
        return pa.table({"tree": [key[0].as_py() << 32 | key[1].as_py()], **{k: [v] for k, v in lists.items()}})
    return grow


def best_first(queries: np.ndarray, query_ids: np.ndarray, tree: dict[str, np.ndarray],
               count: int) -> tuple[np.ndarray, np.ndarray]:
    """The best ``count`` vectors of a tree for each query: scores and ids, padded with -inf."""
    width = queries.shape[1]
    vectors, centres = tree["vectors"].reshape(-1, width), tree["centres"].reshape(-1, width)
    starts = np.concatenate([[0], tree["page_ends"]])
    norms = np.sqrt((queries ** 2).sum(axis=1, keepdims=True))
    slack = 1e-9 * (1 + norms * (np.abs(centres).max() * width + tree["radii"].max()))
    # Bounds through the parent alone; a page's own centre is used once the page is next in line.
    bounds = (queries @ tree["parent"])[:, None] + norms * (tree["parent_distances"] + tree["radii"]) + slack
    exact = np.zeros(bounds.shape, bool)
    scores = np.full((len(queries), count), -np.inf)
    ids = np.full((len(queries), count), np.iinfo(np.int64).max)
    active = np.arange(len(queries))
    while len(active):
        page = bounds[active].argmax(axis=1)
        going = (bounds[active, page] >= scores[active, -1]) & (bounds[active, page] > -np.inf)
        active, page = active[going], page[going]
        for chosen in np.unique(page):
            own = active[page == chosen]
            coarse = own[~exact[own, chosen]]
            bounds[coarse, chosen] = (queries[coarse] @ centres[chosen] + norms[coarse, 0] * tree["radii"][chosen]
                                      + slack[coarse, 0])
            ready = own[exact[own, chosen]]
            exact[coarse, chosen] = True
            if len(ready):
                rows = slice(starts[chosen], starts[chosen + 1])
                found = _products(queries[ready], vectors[rows]).astype(float)
                held = np.broadcast_to(tree["vec_ids"][rows], found.shape)
                found[held == query_ids[ready, None]] = -np.inf
                all_scores, all_ids = np.hstack([scores[ready], found]), np.hstack([ids[ready], held])
                best = np.lexsort((all_ids, -all_scores), axis=-1)[:, :count]
                scores[ready], ids[ready] = (np.take_along_axis(x, best, axis=1) for x in (all_scores, all_ids))
                bounds[ready, chosen] = -np.inf
    return scores, ids


def _search(count: int):
    def search(pair: pa.Table) -> pa.Table:
        """One tree and one block of queries, as a table of one row."""
        part = {name: pair[name][0].values.to_numpy(zero_copy_only=False)
                for name in pair.schema.names if pa.types.is_list(pair.schema.field(name).type)}
        query_ids = part["query_ids"]
        scores, ids = best_first(part["queries"].reshape(len(query_ids), -1), query_ids, part, count)
        at, rank = np.nonzero(scores > -np.inf)
        return pa.table({"query_id": query_ids[at], "vec_id": ids[at, rank], "score": scores[at, rank].astype(np.int64)})
    return search


def largest_products(table: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                     count: int = 20, scale: int = 64) -> DataFrame:
    """The ``count`` rows of ``table`` with the largest inner product for each row of ``queries``.

    Components are read as floor(scale * x).  Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score``; ties go to the smaller id, and a row is
    no candidate for a query with its own id.  A query with fewer candidates
    gets them all.

    Vectors that are null or empty, or hold null or non-finite components, take
    no part, nor do vectors whose length is not the most frequent one.  Of rows
    that repeat an id, each is a candidate.  Scores are exact while they fit a
    64-bit integer and their doubles are whole numbers (below 2 ** 53).  Other
    columns are ignored, and an empty table gives an empty result.
    """
    columns = "query_id long, rank int, vec_id long, score long"
    spark = table.sparkSession
    vectors = scaled_vectors(table, id_col, vector_col, scale)
    lengths = vectors.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if lengths is None:
        return spark.createDataFrame([], columns)
    width, total = lengths
    vectors = vectors.filter(F.size("vector") == width)
    few = min(ROUTES, -(-total // TREE_ROWS) + 1)
    routes = np.array([r[0] for r in vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(few).select("vector").collect()])
    routed = stored(vectors.mapInArrow(_nearest_route(routes), "vec_id long, vector array<double>, route int"), "routed")
    parts = routed.groupBy("route").agg(F.ceil(F.count(F.lit(1)) / TREE_ROWS).alias("parts"))
    trees = stored(routed.join(F.broadcast(parts), "route")  # at most ROUTES rows
                   .withColumn("part", F.pmod(F.xxhash64("vec_id", F.lit(7)), "parts"))
                   .groupBy("route", "part").applyInArrow(_grow(routes), TREE), "trees")

    asked = scaled_vectors(queries, id_col, vector_col, scale).filter(F.size("vector") == width).distinct()
    blocks = -(-asked.count() // QUERY_ROWS)
    asked = (asked.withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit(3)), F.lit(max(blocks, 1))))
             .groupBy("block").agg(F.sort_array(F.collect_list(F.struct("vec_id", "vector"))).alias("rows"))
             .select("block", F.col("rows.vec_id").alias("query_ids"), F.flatten("rows.vector").alias("queries")))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(blocks, 1) - 1).cast("long")))
    found = (trees.withColumn("block", every).join(stored(asked, "queries"), "block").groupBy("tree", "block")
             .applyInArrow(_search(count), "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))
