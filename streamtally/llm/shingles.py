"""Word shingles of whole texts as 64-bit hashes, computed on Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from streamtally.llm.words import coded_words

#: An odd multiplier that chains word hashes into a shingle hash.
CHAIN = np.uint64(0x9E3779B97F4A7C15)


def word_lists(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in a row, and the position where each text's words begin.

    Words stand between ASCII white space; A-Z count as a-z.  Null texts have no words.
    """
    words, codes, bounds = coded_words(pc.ascii_lower(texts))
    known = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    return known[codes], bounds


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text; a shorter text is one shingle, an empty one has none."""
    words, bounds = word_lists(texts)
    runs = words.copy()
    for ahead in range(1, size):
        runs[:len(words) - ahead] = runs[:len(words) - ahead] * CHAIN + words[ahead:]
    for start, end in zip(bounds[:-1], bounds[1:]):
        if end - start >= size:
            yield np.unique(runs[start:end - size + 1])
        elif end > start:
            whole = words[start:start + 1]
            for at in range(start + 1, end):
                whole = whole * CHAIN + words[at:at + 1]
            yield whole
        else:
            yield np.empty(0, np.uint64)
