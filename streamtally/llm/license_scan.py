"""Short license notices in whole texts, also where they are misspelt or damaged.

A notice with at most k edits keeps at least one of any k + 1 parts unchanged.
Exact search for such parts finds the candidates; bounded-error matching then
verifies each of them and tells where it stands.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.words import slices

#: Phrases whose exact places are counted, with the license that each names.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Further notices, found like the phrases.
NOTICES = {
    "all rights reserved": "all-rights-reserved",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noderivs": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution noncommercial sharealike": "cc-by-nc-sa",
    "creative commons attribution noncommercial noderivatives": "cc-by-nc-nd",
    "creative commons attribution noncommercial noderivs": "cc-by-nc-nd",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "permission is hereby granted free of charge to any person or organization": "boost",
    "boost software license": "boost",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "under the isc license": "isc",
    "redistribution and use in source and binary forms": "bsd",
    "released into the public domain": "public-domain",
}
#: Identifiers in machine-readable license lines, as words.
IDENTIFIERS = {
    "agpl 3 0": "agpl", "apache 2 0": "apache-2", "bsd 2 clause": "bsd", "bsd 3 clause": "bsd", "bsl 1 0": "boost",
    "cc by 4 0": "cc-by", "cc by nc 4 0": "cc-by-nc", "cc by sa 4 0": "cc-by-sa", "cc0 1 0": "public-domain", "gpl 2 0": "gpl",
    "gpl 3 0": "gpl", "isc": "isc", "lgpl 2 1": "lgpl", "lgpl 3 0": "lgpl", "mit": "mit", "mpl 2 0": "mpl",
}
NOTICES |= {f"spdx license identifier {words}": label for words, label in IDENTIFIERS.items()}
#: One edit is allowed for so many characters of a notice.
CHARACTERS_PER_EDIT = 12
#: Words up to this length tell licenses apart, so they must stand unchanged.
SHORT_WORD = 3

_SPACE, _END = 32, 10
_LETTERS = np.full(256, _SPACE, np.uint8)  # what each byte of a text is read as
_LETTERS[48:58], _LETTERS[97:123], _LETTERS[128:] = np.arange(48, 58), np.arange(97, 123), np.arange(128, 256)
_LETTERS[65:91] = np.arange(97, 123)

MATCH = "array<struct<label: string, word: long, edits: int, text: string>>"


@dataclass
class Notice:
    phrase: bytes
    label: str
    edits: int
    counted: bool

    def __post_init__(self) -> None:
        bounds = np.linspace(0, len(self.phrase), self.edits + 2).astype(int)
        self.parts = [(int(a), regex.compile(regex.escape(self.phrase[a:b]))) for a, b in zip(bounds[:-1], bounds[1:])]
        self.near = regex.compile(rb"(?b)(?<![^ \n])(?:%s){e<=%d}(?![^ \n])" % (regex.escape(self.phrase), self.edits))
        self.fixed = {w for w in self.phrase.split() if len(w) <= SHORT_WORD}

    def places(self, text: bytes) -> dict[int, tuple[int, int]]:
        """The start of every match, with its end and number of edits."""
        found, size = {}, len(self.phrase)
        for start in sorted({m.start() - at for at, part in self.parts for m in part.finditer(text)}):
            if text.startswith(self.phrase, max(start, 0)) and text[start - 1] in b" \n" and text[start + size] in b" \n":
                found[start] = (start + size, 0)
            elif self.edits:
                low = max(start - self.edits - 1, 0)
                match = self.near.search(text, low, start + size + self.edits + 1)
                if match and self.fixed <= {*match[0].split()} and b"\n" not in match[0]:
                    found.setdefault(match.start(), (match.end(), sum(match.fuzzy_counts)))
        return found


def notices(phrases: dict[str, str], others: dict[str, str]) -> list[Notice]:
    return [Notice(text.encode(), label, len(text) // CHARACTERS_PER_EDIT, counted)
            for table, counted in ((phrases, True), (others, False)) for text, label in table.items()]


def best_matches(matches: list[tuple[Notice, int, int, int]]) -> list[tuple[Notice, int, int, int]]:
    """Matches (notice, start, end, edits) without those that overlap a longer one, or one with fewer edits.

    Counted phrases that stand word for word always stay.
    """
    kept: list[tuple[Notice, int, int, int]] = []
    for match in sorted(matches, key=lambda m: (2 * m[3] - len(m[0].phrase), m[1])):
        notice, start, end, edits = match
        if notice.counted and not edits or all(end <= s or e <= start for _, s, e, _ in kept):
            kept.append(match)
    return sorted(kept, key=lambda m: (m[1], m[2], m[0].phrase))


def plain_words(texts: pa.Array) -> tuple[bytes, np.ndarray, np.ndarray]:
    """All texts as lower-case words with one space between them and a line end round each text.

    Also returns where the words begin, and the number of the first word of each text and of the end.
    """
    parts = pc.fill_null(texts, "").cast(pa.binary()).to_pylist()
    ends = np.cumsum([0] + [len(p) + 1 for p in parts])
    plain = _LETTERS[np.frombuffer(b"\n" + b"\n".join(parts) + b"\n", np.uint8)]
    plain[ends] = _END
    kept = np.ones(len(plain), bool)
    kept[1:] = (plain[1:] != _SPACE) | (plain[:-1] > _SPACE)  # no space after a space or a line end
    ends = np.cumsum(kept)[ends] - 1
    plain = plain[kept]
    begins = np.flatnonzero((plain[1:] > _SPACE) & (plain[:-1] <= _SPACE)) + 1
    return plain.tobytes(), begins, np.searchsorted(begins, ends)


def _scan(sought: list[Notice]):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "body"):
                text, begins, firsts = plain_words(part["body"])
                matches: list[list[dict]] = [[] for _ in range(part.num_rows)]
                exact: list[list[int]] = [[] for _ in range(part.num_rows)]
                base: list[set[str]] = [set() for _ in range(part.num_rows)]
                scores = np.zeros(part.num_rows)
                found: dict[int, list] = defaultdict(list)
                for notice in sought:
                    for start, (end, edits) in notice.places(text).items():
                        word = int(np.searchsorted(begins, start))
                        found[int(np.searchsorted(firsts, word, side="right")) - 1].append((notice, start, end, edits))
                for row, in_text in found.items():
                    for notice, start, end, edits in best_matches(in_text):
                        place = int(np.searchsorted(begins, start)) - int(firsts[row])
                        matches[row].append({"label": notice.label, "word": place, "edits": edits,
                                             "text": text[start:end].decode("utf-8", "replace")})
                        scores[row] = max(scores[row], 1 - edits / len(notice.phrase))
                        if notice.counted and not edits:
                            exact[row].append(place)
                            base[row].add(notice.label)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part["doc_id"], "n_words": np.diff(firsts),
                    "n_base": pa.array(map(len, exact), pa.int64()),
                    "first_word": pa.array([min(x, default=None) for x in exact], pa.int64()),
                    "last_word": pa.array([max(x, default=None) for x in exact], pa.int64()),
                    "base_labels": pa.array([",".join(sorted(x)) for x in base], pa.string()),
                    "labels": pa.array([",".join(sorted({m["label"] for m in x})) for x in matches], pa.string()),
                    "score": scores,
                    "matches": pa.array(matches, pa.list_(pa.struct({
                        "label": pa.string(), "word": pa.int64(), "edits": pa.int32(), "text": pa.string()})))})
    return scan


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    phrases: dict[str, str] = PHRASES, others: dict[str, str] = NOTICES) -> DataFrame:
    """The license notices in every whole text.

    Returns ``doc_id``; ``n_words``; ``n_base``, ``first_word`` and ``last_word``
    (how often one of ``phrases`` stands word for word, and the first and last
    word, from 0, where one starts); ``base_labels`` (their licenses);
    ``labels`` (all licenses found, also with edits or through ``others``; of
    notices that overlap, the longest counts);
    ``score`` (of the best match: 1 less its edits per character) and
    ``matches`` with label, first word, edits and matched text.

    Words are runs of ASCII letters and digits and of all other non-ASCII
    characters; A-Z count as a-z.  Edits are counted in UTF-8 bytes.  Null and
    empty texts have no words and no matches.  Repeated rows are scanned each;
    other columns are ignored.
    """
    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("body"))
            .mapInArrow(_scan(notices(phrases, others)),
                        "doc_id long, n_words long, n_base long, first_word long, last_word long, "
                        f"base_labels string, labels string, score double, matches {MATCH}"))
