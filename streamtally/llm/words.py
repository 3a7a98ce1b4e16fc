"""Words of whole Arrow text columns: each distinct word of a slice is worked on once."""

from __future__ import annotations

import ctypes
import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

#: Texts are worked on in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 4 << 20

#: Distinct words whose values a task remembers.
KNOWN_WORDS = 500_000

LETTERS = regex.compile(r"\p{M}*\p{L}[\p{L}\p{M}]*")


def return_memory() -> None:
    """Give free memory back to the system: worker processes outlive their tasks, and the next one needs little of it."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only the GNU C library has it
        trim(0)


def slices(batch: pa.RecordBatch, text: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of ``batch`` with at most ``most`` bytes of text each, or one row.

    The memory of earlier tasks and of finished parts is given back.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False))
    start = 0
    return_memory()
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield batch.slice(start, end - start)
        start = end
        return_memory()


def encoded_words(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """The distinct words, the number of each word in a row, and where each text's words begin.

    Words stand between ASCII white space; null texts have none.  The last
    bound is the number of words.
    """
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words, owner = split.flatten(), pc.list_parent_indices(split).to_numpy(zero_copy_only=False)
    filled = pc.not_equal(pc.binary_length(words), 0)
    coded = words.filter(filled).dictionary_encode()
    bounds = np.searchsorted(owner[filled.to_numpy(zero_copy_only=False)], np.arange(len(texts) + 1))
    return coded.dictionary, coded.indices.to_numpy(zero_copy_only=False), bounds


def string_list(values: pa.StringArray) -> list[str]:
    """The strings of a column without nulls; ``to_pylist`` takes ten times as long."""
    return values.to_numpy(zero_copy_only=False).tolist()


def coded_words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """``encoded_words`` with the distinct words as a list."""
    words, codes, bounds = encoded_words(texts)
    return string_list(words), codes, bounds


def letter_words(word: str) -> list[str]:
    """The runs of letters in a word, in lower case."""
    if word.isascii() and word.isalpha():
        return [word.lower()]
    word = unicodedata.normalize("NFC", word).lower()
    return [word] if word.isalpha() else LETTERS.findall(word)


def letter_runs(words: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """The ``letter_words`` of all words in a row, and the number of the word that each is from."""
    ascii_only = pc.string_is_ascii(words)
    runs = pc.split_pattern_regex(pc.ascii_lower(words.filter(ascii_only)), "[^a-z]+")
    plain, owner = runs.flatten(), pc.list_parent_indices(runs).to_numpy()
    filled = pc.not_equal(pc.binary_length(plain), 0)
    ascii_only = ascii_only.to_numpy(zero_copy_only=False)
    others = [letter_words(w) for w in string_list(words.filter(pa.array(~ascii_only)))]
    return (pa.concat_arrays([plain.filter(filled), pa.array(chain.from_iterable(others), pa.string())]),
            np.concatenate([np.flatnonzero(ascii_only)[owner[filled.to_numpy(zero_copy_only=False)]],
                            np.repeat(np.flatnonzero(~ascii_only), np.fromiter(map(len, others), np.int64, len(others)))]))


class WordValues:
    """Values of the distinct words that a task has met, each computed once.

    ``compute`` returns the values of some words, one sequence per word.  After
    ``KNOWN_WORDS`` words the table starts anew, which bounds its memory.
    """

    def __init__(self, compute: Callable[[list[str]], Iterable[Sequence]], dtype: type) -> None:
        self.compute, self.dtype = compute, dtype
        self._forget()

    def _forget(self) -> None:
        self.rows: dict[str, int] = {}
        self.values, self.ends = np.empty(0, self.dtype), np.zeros(1, np.int64)

    def of(self, words: list[str]) -> np.ndarray:
        """The row of each word; the values of row r are ``values[ends[r]:ends[r + 1]]``."""
        rows = np.fromiter(map(self.rows.get, words, repeat(-1)), np.int64, len(words))
        new = np.flatnonzero(rows < 0)
        if self.rows and len(self.rows) + len(new) > KNOWN_WORDS:
            self._forget()
            new = np.arange(len(words))
        if len(new):
            rows[new] = np.arange(len(self.rows), len(self.rows) + len(new))
            new_words = [words[at] for at in new.tolist()]
            found = list(self.compute(new_words))
            ends = self.ends[-1] + np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))
            values = np.fromiter(chain.from_iterable(found), self.dtype, ends[-1] - self.ends[-1])
            self.rows.update(zip(new_words, rows[new].tolist()))
            self.values, self.ends = np.concatenate([self.values, values]), np.concatenate([self.ends, ends])
        return rows

    def joined(self, words: list[str], codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values of ``words[code]`` for all codes in a row, and where each begins (and the end)."""
        return self.in_a_row(self.of(words)[codes])

    def in_a_row(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values of some rows, and where each begins (and the end)."""
        starts, sizes = self.ends[rows], self.ends[rows + 1] - self.ends[rows]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return self.values[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])], ends
