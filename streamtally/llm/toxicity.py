"""Toxicity of whole texts, from the labelled examples nearest by TF-IDF cosine.

The terms are all words of the labelled examples, and the beginnings of words
that stand in toxic examples far more often than chance has it.  What stands out
in toxic examples weighs more than its rarity alone gives it, as a few words
decide whether a long text is toxic.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, fields
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.neighbours import NeighbourIndex, Vector
from streamtally.llm.storage import shared_arrays
from streamtally.llm.words import coded_words, encoded_words, letter_runs, letter_words, slices, string_list

#: Lengths of the word beginnings that may be terms.
STEMS = range(3, 9)
#: A term stands out if it is in so many toxic examples at least, and so many standard errors above chance.
LEAST_TOXIC = 3
LEAST_SURPLUS = 4
#: Examples that vote.
NEAREST = 15
#: Labelled texts are read in slices of about this many bytes, as each word has up to seven terms.
SAMPLE_BYTES = 1 << 19
#: Distinct vectors whose votes a task remembers.
KNOWN = 100_000


@dataclass
class ToxicityModel:
    """Terms with their weights, the labelled examples, and the chance of toxicity for each share of votes."""

    names: pa.StringArray
    weights: np.ndarray
    index: NeighbourIndex
    example_ids: np.ndarray
    counts: np.ndarray
    toxic: np.ndarray
    votes: np.ndarray
    chances: np.ndarray

    @cached_property
    def terms(self) -> dict[str, int]:
        """The number of each term."""
        return {term: at for at, term in enumerate(string_list(self.names))}

    def parts(self) -> dict:
        """The model as plain arrays, from which ``of`` makes it again."""
        own = {field.name: getattr(self, field.name) for field in fields(self)}
        return own | {"index": vars(self.index)}

    @staticmethod
    def of(parts: dict) -> ToxicityModel:
        return ToxicityModel(**parts | {"index": NeighbourIndex(**parts["index"])})


def _hashes(strings: pa.StringArray) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, string_list(strings)), np.uint64, len(strings))


def _beginnings(part: str) -> list[str]:
    return [part[:n] + "-" for n in STEMS if len(part) > n]


def word_terms(word: str) -> set[str]:
    """The words within a word, and the beginnings of each, marked by a hyphen."""
    parts = letter_words(word)
    return {*parts, *(term for part in parts for term in _beginnings(part))}


class TermFinder:
    """Finds the terms within words, for many words at once.

    Terms are looked up by hash and then compared, as a table of them as strings takes far more memory.
    """

    def __init__(self, names: pa.StringArray) -> None:
        self.names, self.count = names, len(names)
        hashes = np.concatenate([np.empty(0, np.uint64), *(_hashes(names[at:at + 50_000]) for at in range(0, len(names), 50_000))])
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        stems = pc.ends_with(names, "-")
        self.stems = pc.utf8_slice_codeunits(names.filter(stems), 0, -1)
        self.stem_numbers = np.flatnonzero(stems.to_numpy(zero_copy_only=False))
        self.heads = {n: pc.unique(pc.utf8_slice_codeunits(self.stems.filter(pc.greater_equal(pc.utf8_length(self.stems), n)), 0, n))
                      for n in STEMS}

    def _whole(self, runs: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Which runs are terms as a whole, and the number of each of these terms."""
        if not self.count:
            return np.zeros(len(runs), bool), np.empty(0, np.int64)
        at = np.minimum(np.searchsorted(self.hashes, _hashes(runs)), self.count - 1)
        terms = self.order[at]
        known = pc.equal(self.names.take(pa.array(terms)), runs).to_numpy(zero_copy_only=False)
        return known, terms[known]

    def find(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The distinct terms of all words in a row, and where each word's terms begin (and the end)."""
        runs, owner = letter_runs(words)
        known, terms = self._whole(runs)
        found = [owner[known] * self.count + terms]
        for n in STEMS:
            head = pc.utf8_slice_codeunits(runs, 0, n)
            going = pc.and_(pc.greater(pc.utf8_length(runs), n), pc.is_in(head, self.heads[n]))
            runs, head, owner = runs.filter(going), head.filter(going), owner[going.to_numpy(zero_copy_only=False)]
            stem = pc.index_in(head, self.stems)
            known = stem.is_valid().to_numpy(zero_copy_only=False)
            found.append(owner[known] * self.count + self.stem_numbers[stem.drop_null().to_numpy()])
        pairs = np.unique(np.concatenate(found))
        word, terms = np.divmod(pairs, max(self.count, 1))
        return terms, np.searchsorted(word, np.arange(len(words) + 1))

    def counts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each text in order: its terms, how often each occurs, and where the text's terms begin."""
        words, codes, bounds = encoded_words(texts)
        terms, ends = self.find(words)
        sizes = np.diff(ends)[codes]
        after = np.concatenate([[0], np.cumsum(sizes)])
        found = terms[np.repeat(ends[codes] - after[:-1], sizes) + np.arange(after[-1])]
        text = np.repeat(np.arange(len(texts)), np.diff(after[bounds]))
        pairs, counts = np.unique(text * max(self.count, 1) + found, return_counts=True)
        text, found = np.divmod(pairs, max(self.count, 1))
        return found, counts, np.searchsorted(text, np.arange(len(texts) + 1))


def _vector(terms: np.ndarray, counts: np.ndarray, weights: np.ndarray) -> Vector:
    """The unit vector of a text; one without known terms is empty."""
    own = (1 + np.log(counts)) * weights[terms]
    return terms, own / np.sqrt((own ** 2).sum()) if len(own) else own


def _vector_key(terms: np.ndarray, counts: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(terms.tobytes()) + xxhash.xxh3_128_digest(counts.tobytes())


def _sample_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts: dict[bool, Counter] = {True: Counter(), False: Counter()}
        for part in slices(batch, "body", SAMPLE_BYTES):
            words, codes, bounds = coded_words(part["body"])
            terms = [word_terms(w) for w in words]
            for toxic, start, end in zip(part["toxic"].to_pylist(), bounds[:-1], bounds[1:]):
                texts[toxic].update(set().union(*(terms[c] for c in np.unique(codes[start:end]))))
        both = texts[True].keys() | texts[False].keys()
        yield pa.RecordBatch.from_pydict({"term": pa.array(list(both), pa.string()),
                                          "toxic": pa.array([texts[True][t] for t in both], pa.int64()),
                                          "harmless": pa.array([texts[False][t] for t in both], pa.int64())})


def _texts_with_terms(shared):
    """How many texts of a task hold each term; the row after the last term counts all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = TermFinder(shared())
        texts = np.zeros(terms.count + 1, np.int64)
        for batch in batches:
            for part in slices(batch, "body"):
                found, _, _ = terms.counts(part["body"])
                texts[:-1] += np.bincount(found, minlength=terms.count)
                texts[-1] += part.num_rows
        held = np.flatnonzero(texts)
        yield pa.RecordBatch.from_pydict({"term": held, "texts": texts[held]})
    return count


def _example_terms(shared):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = TermFinder(shared())
        for batch in batches:
            for part in slices(batch, "body"):
                found, counts, bounds = terms.counts(part["body"])
                lists = [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(x.astype(np.int32)))
                         for x in (found, counts)]
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["toxic"], *lists],
                                                 ["doc_id", "toxic", "terms", "counts"])
    return read


def _rising(votes: np.ndarray, toxic: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The share of toxic examples as a rising function of their votes (isotonic regression)."""
    blocks: list[list[float]] = []
    for at in np.argsort(votes, kind="stable"):
        blocks.append([votes[at], weights[at], toxic[at]])
        while len(blocks) > 1 and blocks[-2][2] * blocks[-1][1] >= blocks[-1][2] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [last[0], blocks[-1][1] + last[1], blocks[-1][2] + last[2]]
    table = np.array(blocks).reshape(-1, 3)
    return table[:, 0], table[:, 2] / table[:, 1]


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", sample_docs: int = 12_000) -> ToxicityModel:
    """Learn from at most ``sample_docs`` labelled documents, those whose ids have the smallest hashes.

    All their words are terms, so the sample bounds the size of the model.  How
    many texts hold each term is counted over all of ``docs``.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("body"))
    chosen = (labels.select(F.col(id_col).cast("long").alias("doc_id"), (F.col(label_col) == 1).alias("toxic"))
              .filter("toxic is not null and doc_id is not null").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs))
    sample = texts.join(F.broadcast(chosen), "doc_id")  # at most sample_docs labels
    counts = (sample.select("body", "toxic").mapInArrow(_sample_terms, "term string, toxic long, harmless long")
              .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("harmless").alias("harmless")))
    toxic_docs, all_docs = sample.agg(F.count_if("toxic"), F.count("toxic")).first()
    expected = (F.col("toxic") + F.col("harmless")) * (toxic_docs / max(all_docs, 1))
    surplus = (F.col("toxic") - expected) / F.sqrt(expected)
    found = (counts.withColumn("surplus", F.when((F.col("toxic") >= LEAST_TOXIC) & (surplus >= LEAST_SURPLUS), surplus)
                               .otherwise(0.0))
             .filter("surplus > 0 or not endswith(term, '-')")
             .orderBy(F.desc("surplus"), F.desc(F.col("toxic") + F.col("harmless")), "term")
             .select("term", "surplus").toArrow())
    names = pa.concat_arrays([pa.array([], pa.string()), *found["term"].chunks])
    shared = shared_arrays(docs.sparkSession, names)
    held = np.zeros(len(names) + 1)
    texts_with = (texts.select("body").mapInArrow(_texts_with_terms(shared), "term long, texts long")
                  .groupBy("term").agg(F.sum("texts").alias("texts")).toArrow())
    held[texts_with["term"].to_numpy()] = texts_with["texts"].to_numpy()
    idf = 1 + np.log((1 + held[-1]) / (1 + held[:-1]))
    examples = (sample.mapInArrow(_example_terms(shared), "doc_id long, toxic boolean, terms array<int>, counts array<int>")
                .toArrow())
    return _model(names, idf * (1 + found["surplus"].to_numpy()), examples)


def _model(names: pa.StringArray, weights: np.ndarray, examples: pa.Table) -> ToxicityModel:
    """Examples with the same vector become one, which votes with the weight of all."""
    same: dict[bytes, list] = {}
    for at in pc.sort_indices(examples["doc_id"]).to_pylist():
        doc_id, toxic = examples["doc_id"][at].as_py(), examples["toxic"][at].as_py()
        found, counts = (examples[lists][at].values.to_numpy() for lists in ("terms", "counts"))
        key = _vector_key(found, counts)
        if key not in same:
            same[key] = [doc_id, 0, 0, _vector(found, counts, weights)]
        same[key][1] += 1
        same[key][2] += toxic
    entries = sorted(same.values(), key=lambda e: (e[3][0][:20].tolist(), e[0]))  # of equal cosines the earlier one counts as nearer
    vectors = [e[3] for e in entries]
    ids, counts, toxic = (np.array([e[k] for e in entries]) for k in range(3))
    model = ToxicityModel(names, weights, NeighbourIndex.build(vectors, len(weights)), ids, counts, toxic,
                          np.empty(0), np.empty(0))
    if entries:
        votes = np.array([v for v, _ in _votes(model, vectors, leave_out=True)])
        model.votes, model.chances = _rising(votes, toxic, counts)
    return model


def _votes(model: ToxicityModel, vectors: list[Vector], leave_out: bool = False) -> list[tuple[float, list[int]]]:
    """For each vector the toxic share of the nearest examples' votes, and the ids of these examples.

    Votes weigh more the smaller the distance is.  With ``leave_out`` the vectors
    are the examples themselves, and one document of the judged one does not vote.
    """
    judged = []
    for at, (near, cosines) in enumerate(model.index.nearest(vectors, NEAREST)):
        counts, toxic = model.counts[near].astype(float), model.toxic[near].astype(float)
        if leave_out:
            own = near == at
            toxic[own] *= (counts[own] - 1) / counts[own]
            counts[own] -= 1
        strength = np.minimum(counts, NEAREST) / (1.02 - np.minimum(cosines, 1)) ** 2
        total = strength.sum()
        judged.append(((strength * toxic / np.maximum(counts, 1)).sum() / total if total else 0.0,
                       model.example_ids[near].tolist()))
    return judged


def _score(shared):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = ToxicityModel.of(shared())
        terms = TermFinder(model.names)
        judged: dict[bytes, tuple[float, list[int]]] = {}
        for batch in batches:
            for part in slices(batch, "body"):
                found, counts, bounds = terms.counts(part["body"])
                texts = [(found[start:end], counts[start:end]) for start, end in zip(bounds[:-1], bounds[1:])]
                keys = [_vector_key(*text) for text in texts]
                if len(judged) >= KNOWN:
                    judged.clear()
                new = {key: text for key, text in zip(keys, texts) if key not in judged}
                judged.update(zip(new, _votes(model, [_vector(*text, model.weights) for text in new.values()])))
                rows = [judged[key] for key in keys]
                votes = np.array([r[0] for r in rows])
                chances = np.interp(votes, model.votes, model.chances) if len(model.votes) else np.zeros(len(rows))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part["doc_id"], "score": chances,
                    "predicted": (chances >= 0.5).astype(np.int32),
                    "evidence": pa.array([r[1] for r in rows], pa.list_(pa.int64()))})
    return score


def toxicity_scores(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """The chance that each whole text is toxic.

    Returns ``doc_id``, ``score`` (0 to 1), ``predicted`` (1 from a score of 0.5)
    and ``evidence``, the ids of the labelled examples that decided it, nearest first.

    Texts without a word of the examples, null and empty ones too, get no votes
    and the chance that goes with these.
    Without labelled examples every score is 0.  Repeated rows are scored each;
    other columns are ignored.
    """
    shared = shared_arrays(docs.sparkSession, model.parts())  # bounded by the sample it was learned from
    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("body"))
            .mapInArrow(_score(shared), "doc_id long, score double, predicted int, evidence array<long>"))
