"""Passages that stand more than once in a corpus, found through run-length compressed indexes.

Each window of ``length`` bytes belongs to the class of the smallest hash among
its shorter parts, so equal windows meet in one class wherever they stand.
Classes with more than one occurrence are dealt out to indexes of bounded size.
An index is the Burrows-Wheeler transform of its stretches of text, kept as
runs.  Only where a run ends and the next begins can a match start that is not
the rest of a longer one; the text positions sampled there therefore give the
matching statistics of the whole index in one pass, and with them all long
matches.  Copies of a stretch are indexed once, however many there are.

A class with too many different stretches for one index, such as the edge of a
very common passage, is split into classes of one whole window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.storage import stored, text_or_empty
from streamtally.llm.words import SLICE_BYTES, slices

#: Bytes of text in one index, on average.  A class with more text than that is split.
INDEX_BYTES = 2_000_000

#: An odd multiplier for rolling hashes, and its inverse modulo 2 ** 64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)

ROW = ["row", "twin"]
STRETCH = ["class", "content"]
SPANS = "array<struct<start: long, end: long>>"


def _powers(factor: int, count: int) -> np.ndarray:
    powers = np.full(count, factor, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def part_hashes(data: np.ndarray, size: int, seed: int = 1) -> np.ndarray:
    """A hash of the ``size`` bytes from each place of ``data`` on."""
    codes = np.random.default_rng(seed).integers(0, 2**64, 256, np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes[data] * _powers(INVERSE, len(data)))])
    mixed = (sums[size:] - sums[:-size]) * _powers(BASE, len(sums) - size)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(BASE)
    return mixed ^ (mixed >> np.uint64(29))


def _sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The least or largest of each ``width`` neighbouring values, from running ones within blocks."""
    blocks = np.resize(values, -(-len(values) // width) * width)
    blocks[len(values):] = values[-1]
    blocks = blocks.reshape(-1, width)
    up = best.accumulate(blocks, axis=1).ravel()[:len(values)]
    down = best.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()[:len(values)]
    return best(down[:len(values) - width + 1], up[width - 1:])


def _stretches(data: np.ndarray, whole: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Neighbouring windows of one class: start, number of windows, class, and places of the class's hash (1, or 2 for more).

    ``whole`` tells at which places a window begins that lies in one text.
    """
    part = length // 3
    width = length - part + 1
    hashes = part_hashes(data, part)
    classes = _sliding(np.minimum, hashes, width)
    begins = whole.copy()
    begins[1:] &= ~whole[:-1] | (classes[1:] != classes[:-1])
    starts = np.flatnonzero(begins)
    ends = np.flatnonzero(whole & np.append(begins[1:] | ~whole[1:], True)) + 1
    # Repetitive text can keep its class for ever: its stretches are cut, too.
    cuts = -(-(ends - starts) // width)
    nth = np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts)
    starts = np.repeat(starts, cuts) + nth * width
    windows = np.minimum(np.repeat(ends, cuts) - starts, width)
    # A hash that is the smallest of some window twice may belong to a window that repeats within its stretch.
    around = np.concatenate([np.zeros(width - 1, np.uint64), np.where(whole, classes, np.uint64(0)), np.zeros(width - 1, np.uint64)])
    chosen = np.flatnonzero(_sliding(np.maximum, around, width) == hashes)
    twice = (hashes[chosen[1:]] == hashes[chosen[:-1]]) & (np.diff(chosen) < width)
    places = 1 + np.isin(classes[starts], hashes[chosen[1:]][twice])
    return starts, windows, classes[starts].view(np.int64), places


def _text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text ends."""
    texts = pa.concat_arrays([texts.cast(pa.large_string())])
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", np.uint8)[bounds[0]:bounds[-1]], bounds[1:] - bounds[0]


def _find_stretches(length: int) -> Callable:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "body"):
                data, ends = _text_bytes(rows["body"])
                for at in range(0, len(data) - length + 1, SLICE_BYTES):
                    here = data[at:at + SLICE_BYTES + length - 1]
                    places = at + np.arange(len(here) - length + 1)
                    text = np.searchsorted(ends, places, side="right")
                    whole = places + length <= ends[text]
                    if not whole.any():
                        continue
                    starts, windows, classes, seen = _stretches(here, whole, length)
                    raw = here.tobytes()
                    content = [xxhash.xxh3_64_intdigest(raw[s:e]) for s, e in zip(starts.tolist(), (starts + windows + length - 1).tolist())]
                    text = text[starts]
                    yield pa.record_batch([rows["row"].take(pa.array(text)), rows["twin"].take(pa.array(text)),
                                           pa.array(at + starts - np.append(0, ends)[text]), pa.array(windows), pa.array(classes),
                                           pa.array(np.array(content, np.uint64).view(np.int64)), pa.array(seen)],
                                          [*ROW, "start", "windows", *STRETCH, "places"])
    return find


def _read_stretches(length: int) -> Callable:
    """The bytes of the stretches that are asked for in each text."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "body"):
                data, ends = _text_bytes(rows["body"])
                asked = rows["asked"].flatten()
                first = np.append(0, ends)[pc.list_parent_indices(rows["asked"]).to_numpy()] + asked.field("start").to_numpy()
                last = first + asked.field("windows").to_numpy() + length - 1
                raw = data.tobytes()
                for at in range(0, len(asked), 4096):
                    some = asked.slice(at, 4096)
                    yield pa.record_batch([*(some.field(c) for c in (*STRETCH, "copies", "bucket")),
                                           pa.array([raw[s:e] for s, e in zip(first[at:at + 4096].tolist(), last[at:at + 4096].tolist())], pa.binary())],
                                          [*STRETCH, "copies", "bucket", "bytes"])
    return read


def sorted_suffixes(data: np.ndarray, left: np.ndarray) -> np.ndarray:
    """The places of ``data`` in the order of what follows each up to the end of its stretch, ``left`` bytes on.

    Equal ones stand in the order of their places.  Each round doubles the
    number of bytes compared, for the places that are not told apart yet.
    """
    count, known = len(data), 7
    symbols = np.append(data.astype(np.int64) + 1, np.zeros(known, np.int64))
    key = np.zeros(count, np.int64)
    for ahead in range(known):
        key = (key << 9) | np.where(left > ahead, symbols[ahead:ahead + count], 0)
    order = np.argsort(key, kind="stable")
    new = np.append(True, np.diff(key[order]) != 0)
    rank = np.empty(count, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(count), 0))
    while known < left.max():
        open_slots = np.flatnonzero(~new | ~np.append(new[1:], True))
        if not len(open_slots):
            break
        places = order[open_slots]
        ahead = np.minimum(places + known, count - 1)
        key = rank[places] * (count + 1) + np.where(left[places] > known, rank[ahead] + 1, 0)
        by_key = np.argsort(key, kind="stable")
        order[open_slots] = places[by_key]
        new[open_slots] = np.append(True, np.diff(key[by_key]) != 0)
        rank[order[open_slots]] = np.maximum.accumulate(np.where(new[open_slots], open_slots, 0))
        known *= 2
    return order


def _common(data: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """How many bytes agree from the places ``a`` and ``b`` on, ``most`` at most."""
    padded = np.append(data, np.zeros(8, np.uint8))
    words = np.ndarray(len(data) + 1, np.uint64, padded, strides=(1,))
    found = most.copy()
    going, ahead = np.arange(len(a)), 0
    while len(going):
        other = words[a[going] + ahead] ^ words[b[going] + ahead]
        differ = other != 0
        lowest = (other & (~other + np.uint64(1)))[differ]
        equal = np.log2(lowest.astype(np.float64)).astype(np.int64) // 8
        ended = going[differ]
        found[ended] = np.minimum(found[ended], ahead + equal)
        ahead += 8
        going = going[~differ]
        going = going[most[going] > ahead]
    return found


def long_matches(data: np.ndarray, left: np.ndarray, length: int) -> np.ndarray:
    """For each place, how many bytes from it on lie in a match of at least ``length`` bytes that begins here or before."""
    order = sorted_suffixes(data, left)
    first = np.append(True, left[:-1] == 1)
    before = np.where(first, -1, np.append(0, data[:-1]).astype(np.int64))[order]
    runs = np.flatnonzero((before[1:] != before[:-1]) | (before[1:] < 0)) + 1
    a, b = order[runs - 1], order[runs]
    most = np.minimum(left[a], left[b])
    a, b, most = a[most >= length], b[most >= length], most[most >= length]
    matched = _common(data, a, b, most)
    a, b, matched = a[matched >= length], b[matched >= length], matched[matched >= length]
    reach = np.zeros(len(data), np.int64)
    np.maximum.at(reach, a, a + matched)
    np.maximum.at(reach, b, b + matched)
    return np.maximum(np.maximum.accumulate(reach) - np.arange(len(data)), 0)


def _index_bucket(length: int) -> Callable:
    """Index the stretches of one bucket; returns the repeated parts of each."""
    def index(bucket: pa.Table) -> pa.Table:
        texts = bucket["bytes"].combine_chunks()
        sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
        ends = np.cumsum(sizes)
        data = np.frombuffer(b"".join(texts.to_pylist()), np.uint8)
        repeated = long_matches(data, np.repeat(ends, sizes) - np.arange(len(data)), length) > 0
        repeated |= np.repeat(bucket["copies"].to_numpy() > 1, sizes)
        inside = np.ones(len(data), bool)
        inside[(ends - sizes)] = False
        starts = np.flatnonzero(repeated & ~(np.append(False, repeated[:-1]) & inside))
        stops = np.flatnonzero(repeated & ~np.append(repeated[1:] & inside[1:], False)) + 1
        owner = np.searchsorted(ends, starts, side="right")
        bounds = np.searchsorted(owner, np.arange(len(ends) + 1))
        begin = (ends - sizes)[owner]
        spans = pa.StructArray.from_arrays([pa.array(starts - begin), pa.array(stops - begin)], ["start", "end"])
        found = pa.table({**{c: bucket[c] for c in STRETCH}, "spans": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), spans)})
        return found.filter(pa.array(np.diff(bounds) > 0))
    return index


def _split_windows(length: int) -> Callable:
    """Each window of a stretch by two hashes."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, copies, data in zip(batch["content"].to_pylist(), batch["copies"].to_pylist(), batch["bytes"].to_pylist()):
                data = np.frombuffer(data, np.uint8)
                one, two = (part_hashes(data, length, seed).view(np.int64) for seed in (2, 3))
                same = [np.full(len(one), v, np.int64) for v in (content, copies)]
                yield pa.record_batch([pa.array(v) for v in (*same, np.arange(len(one)), one, two)], ["content", "copies", "at", "one", "two"])
    return split


def _window_repeats(stretches: DataFrame, length: int) -> DataFrame:
    """The repeated parts of stretches whose class is too large for one index."""
    windows = stored(stretches.select("content", "copies", "bytes").mapInArrow(
        _split_windows(length), "content long, copies long, at long, one long, two long"), "windows")
    often = windows.groupBy("one", "two").agg(F.sum("copies").alias("n")).filter("n > 1").drop("n")
    spans = (windows.join(often, ["one", "two"]).groupBy("content")
             .agg(F.collect_list(F.struct(F.col("at").alias("start"), (F.col("at") + length).alias("end"))).alias("spans")))
    return stretches.select(*STRETCH).join(spans, "content").select(*STRETCH, "spans")


def _take_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the spans of each text where they touch, and cut them out."""
    for batch in batches:
        for rows in slices(batch, "body"):
            joined, kept = [], []
            for text, found in zip(rows["body"], rows["found"].to_pylist()):
                data, spans, parts, end = text.as_buffer().to_pybytes(), [], [], 0
                for start, stop in sorted((f["start"] + s["start"], f["start"] + s["end"]) for f in found or () for s in f["spans"]):
                    if spans and start <= end:
                        end = spans[-1]["end"] = max(end, stop)
                    else:
                        parts.append(data[end:start])
                        spans.append({"start": start, "end": stop})
                        end = stop
                joined.append(spans)
                kept.append(b"".join([*parts, data[end:]]))
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.record_batch([rows["doc_id"], pa.array(joined, span), pa.array(kept, pa.binary())], ["doc_id", "spans", "kept"])


def without_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text",
                    index_bytes: int = INDEX_BYTES) -> DataFrame:
    """Every text without the passages of at least ``length`` UTF-8 bytes that also begin elsewhere.

    Elsewhere is any other place of any text, the same one included, also if both
    overlap; matches never run from one text into another.  All places of a
    passage are taken out, the first as well.  Returns ``doc_id``, ``spans``
    (the parts taken out: ``start`` and ``end`` in bytes, none touching the next)
    and ``kept`` (the bytes left, which need not be valid UTF-8).

    Null texts count as empty and keep nothing.  A row given twice is returned
    twice, and all of it is taken out if it is long enough.  Ids may be null.  An
    empty table gives an empty result.  Other columns are ignored.
    """
    if length < 8:
        raise ValueError("length must be at least 8 bytes")
    rows = docs.select(F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("body"))
    rows = rows.select("doc_id", F.xxhash64("doc_id", "body").alias("row"), F.xxhash64("body", "doc_id").alias("twin"), "body")

    found = stored(rows.drop("doc_id").mapInArrow(_find_stretches(length), "row long, twin long, start long, windows long, "
                                                  "class long, content long, places long"), "stretches")
    shared = found.groupBy("class").agg(F.sum("places").alias("n")).filter("n > 1").drop("n")
    found = stored(found.drop("places").join(shared, "class"), "shared-stretches")
    distinct = stored(found.groupBy(*STRETCH).agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct(*ROW, "start", "windows")).alias("at"))
                      .select(*STRETCH, "copies", "at.*"), "distinct-stretches")

    size = F.sum(F.col("windows") + length - 1)
    buckets = (distinct.agg(size).first()[0] or 0) // index_bytes + 1
    large = distinct.groupBy("class").agg(size.alias("size")).filter(F.col("size") > index_bytes).select("class", F.lit(-1).alias("split"))
    asked = (distinct.join(large, "class", "left")
             .withColumn("bucket", F.coalesce("split", F.pmod(F.xxhash64("class"), F.lit(buckets))).cast("long"))
             .groupBy(*ROW).agg(F.collect_list(F.struct(*STRETCH, "copies", "bucket", "start", "windows")).alias("asked")))
    texts = stored(rows.join(asked, ROW).select("body", "asked").mapInArrow(
        _read_stretches(length), "class long, content long, copies long, bucket long, bytes binary"), "stretch-texts")
    repeated = (texts.filter("bucket >= 0").groupBy("bucket")
                .applyInArrow(_index_bucket(length), f"class long, content long, spans {SPANS}")
                .union(_window_repeats(texts.filter("bucket < 0"), length)))
    spans = (found.join(stored(repeated, "repeated-parts"), STRETCH)
             .groupBy(*ROW).agg(F.collect_list(F.struct("start", "spans")).alias("found")))
    id_type = docs.schema[id_col].dataType.simpleString()
    return (rows.join(spans, ROW, "left").select("doc_id", "body", "found")
            .mapInArrow(_take_out, f"doc_id {id_type}, spans {SPANS}, kept binary"))
