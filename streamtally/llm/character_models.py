"""Interpolated Kneser-Ney character models of several languages in shared sorted hash arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

ORDER = 5
#: Characters that a model has not seen share the probability of one in so many.
CHARACTERS = 1000
_BASE = np.uint64(0xD6E8FEB86659FD93)


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)


def ngram_keys(words: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """Keys of the n-grams of orders 1 to ORDER that end at each character, and each character's word.

    Words are read with a boundary before and after them.  Characters that only
    serve as the context of the first letters belong to word -1.
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + ORDER
    flat = "".join(" " * (ORDER - 1) + w + " " for w in words)
    codes = _codes(flat)
    owner = np.repeat(np.arange(len(words)), lengths)
    owner[np.arange(len(codes)) - np.repeat(np.cumsum(lengths) - lengths, lengths) < ORDER - 1] = -1
    keys, factor = [codes], np.ones(1, np.uint64)
    for back in range(1, ORDER):
        factor = factor * _BASE
        longer = keys[-1].copy()
        longer[back:] += codes[:len(codes) - back] * factor
        keys.append(longer)
    return keys, owner


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row of each key in a sorted array, and whether it is there."""
    if not len(table):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    rows = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return rows, table[rows] == keys


@dataclass
class CharacterModels:
    """For each order: sorted n-gram keys with log probabilities, sorted context keys with log backoff weights.

    The value arrays have one column per language.
    """

    languages: list[str]
    ngrams: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray]]

    def word_scores(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Log probability of every word in every language, and the number of characters that it covers."""
        keys, owner = ngram_keys(words)
        at = np.flatnonzero(owner >= 0)
        scores = np.zeros((len(words), len(self.languages)))
        sizes = np.bincount(owner[at], minlength=len(words))
        logs = np.zeros((len(at), len(self.languages)))
        todo = np.arange(len(at))
        for order in range(ORDER, 0, -1):
            table, values = self.ngrams[order - 1]
            rows, there = _find(table, keys[order - 1][at[todo]])
            logs[todo[there]] += values[rows[there]]
            todo = todo[~there]
            table, values = self.contexts[order - 1]
            before = keys[order - 2][at[todo] - 1] if order > 1 else np.zeros(len(todo), np.uint64)
            rows, there = _find(table, before)
            logs[todo[there]] += values[rows[there]]
        logs[todo] -= np.log(CHARACTERS)
        for language in range(len(self.languages)):
            scores[:, language] = np.bincount(owner[at], weights=logs[:, language], minlength=len(words))
        return scores, sizes


def _grouped(keys: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, one position of each, and their number or summed weight."""
    found, first, codes = np.unique(keys, return_index=True, return_inverse=True)
    return found, first, np.bincount(codes, weights=weights, minlength=len(found))


def longest_ngrams(word: str) -> list[str]:
    """The n-grams of the highest order that end at each character of a word and at the boundary after it."""
    padded = " " * (ORDER - 1) + word + " "
    return [padded[at:at + ORDER] for at in range(len(word) + 1)]


def _ending_keys(codes: np.ndarray) -> list[np.ndarray]:
    """Keys, as in ``ngram_keys``, of the last 1, 2 and more characters of each row."""
    keys, factor = [codes[:, -1]], np.ones(1, np.uint64)
    for back in range(1, codes.shape[1]):
        factor = factor * _BASE
        keys.append(keys[-1] + codes[:, -1 - back] * factor)
    return keys


def fit(ngrams_of: dict[str, dict[str, int]]) -> CharacterModels:
    """Models from the counts of each language's n-grams of the highest order.

    The highest order uses counts and the lower ones the number of different
    characters seen before the n-gram; what discounting frees goes to the next lower order.
    """
    languages = sorted(ngrams_of)
    counted = []  # per language and order: keys, suffix keys, context keys, counts
    for language in languages:
        codes = _codes("".join(ngrams_of[language])).reshape(-1, ORDER)
        keys, earlier = _ending_keys(codes), _ending_keys(codes[:, :-1])
        at = np.arange(len(codes))
        weights = np.fromiter(ngrams_of[language].values(), np.float64, len(codes))
        orders = []
        for order in range(ORDER, 0, -1):
            found, first, counts = _grouped(keys[order - 1][at], weights)
            at, weights = at[first], None
            none = np.zeros(len(at), np.uint64)
            orders.append((found, keys[order - 2][at] if order > 1 else none,
                           earlier[order - 2][at] if order > 1 else none, counts))
        counted.append(orders[::-1])
    ngrams, contexts = [], []
    for order in range(ORDER):
        keys, first = np.unique(np.concatenate([c[order][0] for c in counted]), return_index=True)
        suffix = np.concatenate([c[order][1] for c in counted])[first]
        before = np.concatenate([c[order][2] for c in counted])[first]
        seen_contexts = np.unique(before)
        if order:
            lower = np.exp(ngrams[-1][1][_find(ngrams[-1][0], suffix)[0]])
        else:
            lower = np.full((len(keys), len(languages)), 1 / CHARACTERS)
        chances, backoff = np.zeros(lower.shape), np.ones((len(seen_contexts), len(languages)))
        for column, orders in enumerate(counted):
            own, _, context, counts = orders[order]
            ones, twos = (counts == 1).sum(), (counts == 2).sum()
            discount = ones / (ones + 2 * twos) if ones and twos else 0.5
            of, _, kinds = _grouped(context)
            total = np.bincount(np.searchsorted(of, context), weights=counts, minlength=len(of))
            backoff[np.searchsorted(seen_contexts, of), column] = discount * kinds / total
            chances[np.searchsorted(keys, own), column] = (counts - discount) / total[np.searchsorted(of, context)]
        chances += backoff[np.searchsorted(seen_contexts, before)] * lower
        ngrams.append((keys, np.log(chances).astype(np.float32)))
        contexts.append((seen_contexts, np.log(backoff).astype(np.float32)))
    return CharacterModels(languages, ngrams, contexts)
