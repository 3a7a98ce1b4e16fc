"""The language of whole texts, by character models learned from labelled documents."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamtally.llm.character_models import CharacterModels, fit, longest_ngrams
from streamtally.llm.storage import shared_value, stored
from streamtally.llm.words import WordValues, coded_words, letter_words, slices

UNKNOWN = "und"
#: Nats per character above the usual that a rejected text has at least; random letters have 2 or more.
LEAST_EXCESS = 1.5

SCORED = "doc_id long, letters long, entropies array<double>"


@dataclass
class LanguageModel:
    """Character models, the sharpness of their votes, and each language's usual cross-entropy and its spread."""

    models: CharacterModels
    sharpness: float
    usual: np.ndarray
    most: np.ndarray


def _scores_of(models: CharacterModels) -> WordValues:
    """For every word: the characters scored, and its log probability in each language."""
    def score(words: list[str]) -> np.ndarray:
        rows = np.zeros((len(words), len(models.languages) + 1), np.float32)
        for start in range(0, len(words), 20_000):
            parts = [letter_words(w) for w in words[start:start + 20_000]]
            scores, sizes = models.word_scores([p for ps in parts for p in ps])
            owner = start + np.repeat(np.arange(len(parts)), [len(ps) for ps in parts])
            np.add.at(rows, owner, np.column_stack([sizes, scores]))
        return rows
    return WordValues(score, np.float32)


def entropies(part: pa.RecordBatch, known: WordValues, languages: int) -> tuple[np.ndarray, np.ndarray]:
    """Of every text: the characters scored, and the cross-entropy per character in each language."""
    words, codes, bounds = coded_words(part["body"])
    rows = known.of(words)
    table = known.values.reshape(-1, languages + 1)[rows]
    owner = np.repeat(np.arange(part.num_rows), np.diff(bounds))
    sums = np.column_stack([np.bincount(owner, weights=column[codes], minlength=part.num_rows)
                            for column in table.T])
    return sums[:, 0].astype(np.int64), -sums[:, 1:] / np.maximum(sums[:, :1], 1)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "body"):
            words, codes, bounds = coded_words(part["body"])
            langs = part["lang"].dictionary_encode()
            of = np.repeat(langs.indices.to_numpy(zero_copy_only=False), np.diff(bounds))
            counts: dict[int, Counter] = defaultdict(Counter)
            pairs, n = np.unique(of.astype(np.int64) << 32 | codes, return_counts=True)
            for pair, times in zip(pairs.tolist(), n.tolist()):
                for word in letter_words(words[pair & 0xFFFFFFFF]):
                    counts[pair >> 32][word] += times
            for lang, times_of in counts.items():
                ngrams: Counter = Counter()
                for word, times in times_of.items():
                    for ngram in longest_ngrams(word):
                        ngrams[ngram] += times
                yield pa.RecordBatch.from_pydict({"lang": pa.array([langs.dictionary[lang].as_py()] * len(ngrams), pa.string()),
                                                  "ngram": pa.array(list(ngrams), pa.string()),
                                                  "n": pa.array(list(ngrams.values()), pa.int64())})


#: Spark limits groups before a shuffle up to this number of rows.
PART_DOCS = 1000


def learn_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                    sample_docs: int = 1500) -> LanguageModel:
    """Learn from all words of at most ``sample_docs`` documents of each language.

    The sample is the documents whose ids have the smallest hashes.  A fifth of
    it is kept from the models and sets how sure their votes are and which
    cross-entropies are usual.
    """
    texts = labelled.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("body"),
                            F.col(lang_col).alias("lang")).filter("body is not null and lang is not null")
    # Each language is first limited in parts, before the shuffle, so no task sees all ids of a frequent one.
    parts = sample_docs // (PART_DOCS // 2) + 1
    first = Window.partitionBy("lang", "part").orderBy("hash", "doc_id")
    order = Window.partitionBy("lang").orderBy("hash", "doc_id")
    few = (texts.select("doc_id", "lang", F.xxhash64("doc_id").alias("hash")).distinct()
           .withColumn("part", F.pmod("hash", F.lit(parts))).withColumn("at", F.row_number().over(first)).filter(F.col("at") <= PART_DOCS))
    chosen = stored(few.withColumn("at", F.row_number().over(order)).filter(F.col("at") <= sample_docs)
                    .select("doc_id", "lang", "at"), "language-sample")
    # At most sample_docs rows for each language.
    sample = texts.join(F.broadcast(chosen), ["doc_id", "lang"]).withColumn("aside", F.col("at") % 5 == 0)
    counts = (sample.filter("not aside").select("body", "lang")
              .mapInArrow(_count_ngrams, "lang string, ngram string, n long")
              .groupBy("lang", "ngram").agg(F.sum("n").alias("n")))
    ngrams: dict[str, dict[str, int]] = defaultdict(dict)
    for batch in counts.toArrow().to_batches():
        for lang, ngram, n in zip(*(batch[c].to_pylist() for c in ("lang", "ngram", "n"))):
            ngrams[lang][ngram] = n
    models = fit(ngrams) if ngrams else CharacterModels([], [(np.empty(0, np.uint64), np.empty((0, 0)))] * 5,
                                                        [(np.empty(0, np.uint64), np.empty((0, 0)))] * 5)
    return _calibrated(models, sample.filter("aside"))


def _calibrated(models: CharacterModels, aside: DataFrame) -> LanguageModel:
    n = len(models.languages)
    scored = (aside.select("doc_id", "body", "lang").mapInArrow(_entropies_of(models), SCORED + ", lang string")
              .filter("letters > 0").toArrow()) if n else None
    model = LanguageModel(models, 1.0, np.zeros(n), np.full(n, np.inf))
    if scored is None or not scored.num_rows:
        return model
    found = np.array(scored["entropies"].to_pylist())
    rows = np.array([models.languages.index(x) if x in models.languages else -1 for x in scored["lang"].to_pylist()])
    found, rows, letters = found[rows >= 0], rows[rows >= 0], scored["letters"].to_numpy()[rows >= 0]
    if len(rows):
        losses = {s: -np.log(_votes(found, s)[np.arange(len(rows)), rows] + 1e-12).mean() for s in np.geomspace(0.5, 64, 15)}
        model.sharpness = min(losses, key=losses.get)
    for language in range(n):
        own = found[rows == language, language]
        if len(own):
            model.usual[language] = np.median(own)
            away = np.abs(own - model.usual[language]) * np.sqrt(letters[rows == language])
            model.most[language] = 3 * np.quantile(away, 0.99)
    return model


def _votes(found: np.ndarray, sharpness: float) -> np.ndarray:
    odds = np.exp(-sharpness * (found - found.min(axis=1, keepdims=True)))
    return odds / odds.sum(axis=1, keepdims=True)


def _entropies_of(models: CharacterModels):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _scores_of(models)
        for batch in batches:
            for part in slices(batch, "body"):
                letters, found = entropies(part, known, len(models.languages))
                yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], "letters": letters,
                                                  "entropies": pa.array(list(found), pa.list_(pa.float64())),
                                                  "lang": part["lang"]})
    return score


def _identify(shared):
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: LanguageModel = shared()
        names = np.array([*model.models.languages, UNKNOWN], object)
        known = _scores_of(model.models)
        for batch in batches:
            for part in slices(batch, "body"):
                if len(names) == 1:
                    letters, found = np.zeros(part.num_rows, np.int64), np.zeros((part.num_rows, 1))
                else:
                    letters, found = entropies(part, known, len(names) - 1)
                best = np.where(letters > 0, found.argmin(axis=1), len(names) - 1)
                lowest = found.min(axis=1)
                language = np.minimum(best, max(len(names) - 2, 0))
                usual, most = (x[language] if len(x) else np.zeros(part.num_rows) for x in (model.usual, model.most))
                excess = np.maximum(most / np.sqrt(np.maximum(letters, 1)), LEAST_EXCESS)
                fits = (letters > 0) & (lowest <= usual + excess)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part["doc_id"], "lang_pred": pa.array(names[best], pa.string()),
                    "score": np.where(letters > 0, _votes(found, model.sharpness).max(axis=1), 0.0),
                    "cross_entropy": pa.array(lowest, mask=letters == 0), "accepted": fits})
    return identify


def identified_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """The language of every whole text, by the lowest cross-entropy per character.

    Returns ``doc_id``, ``lang_pred``, ``score`` (0 to 1), ``cross_entropy`` (nats
    per character) and ``accepted``.  A text is rejected when its cross-entropy
    is far above what its language usually has, given its length.

    Texts that are null or have no letter are ``und`` with score 0 and are
    rejected; so is every text if nothing was learned.  Ties go to the language
    whose name sorts first.  Repeated rows are scored each; other columns are ignored.
    """
    shared = shared_value(docs.sparkSession, model)  # bounded by the sample it was learned from
    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("body"))
            .mapInArrow(_identify(shared), "doc_id long, lang_pred string, score double, "
                                           "cross_entropy double, accepted boolean"))
