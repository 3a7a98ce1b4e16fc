"""Token sequences of a fixed length, packed from documents with little space left over.

Files and sources often hold documents of like lengths, which do not fit each
other.  Pieces are therefore dealt out to groups that all have the same mix of
lengths, and each group packs its own by best fit.  The emptiest bins are taken
apart again and dealt out to fewer groups, until one group is left.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import reduce
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from streamtally.llm.storage import stored
from streamtally.llm.words import WordValues, coded_words, slices

#: Pieces of a group, which bound a task's memory.
GROUP_PIECES = 100_000
#: The distinct words of about this many bytes of text are looked up at once.
READ_BYTES = 2 << 20
#: Texts are encoded in slices of about this many bytes, as their ids and places take many times as much.
ENCODED_BYTES = 1 << 19
#: Bins filled to this share are sequences at once.
FULL = 0.995

#: Kinds of ASCII characters, as bits: letters 1, marks 2, digits 4.  All else is 0 and stays with its neighbours, such
#: as bytes of other letters and marks, and the apostrophe, which can belong to the letters after it.
KINDS = bytes(1 if c.isalpha() else 4 if c.isdigit() else 2 if c.isprintable() and c not in " '" else 0
              for c in map(chr, range(128))) + bytes(128)
#: The kinds that must not stand right before each character.
KEPT_OFF = KINDS.translate(bytes([0, 2 | 4, 1 | 4, 0, 1 | 2 | 4]) + bytes(251))

PIECES = ["doc_id", "piece", "start", "length", "ids_crc32"]
DEALT = "doc_id long, piece int, start long, length long, ids_crc32 long, turn long"
PLACED = DEALT + ", sequence_id long, offset long, handed_on boolean"


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every item: longest first, each into the fullest bin with room for it."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = made = 0  # bit n of rooms: there is a bin with room for exactly n more
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        if fitting := rooms >> length:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, made = capacity, made, made + 1
        bins[item], offsets[item] = chosen, capacity - room
        if room := room - length:
            by_room[room].append(chosen)
            rooms |= 1 << room
    return bins, offsets


def _turns(lengths: np.ndarray, first: int) -> np.ndarray:
    """Numbers from ``first`` on in order of length: taken modulo the groups, they give each the same mix."""
    turns = np.empty(len(lengths), np.int64)
    turns[np.argsort(-lengths, kind="stable")] = first + np.arange(len(lengths))
    return turns


def _first_turn(dealer: int) -> int:
    """Where a dealer begins; many dealers with few pieces each must not all begin with the same group."""
    return zlib.crc32(dealer.to_bytes(8, "little"))


def _dealt_pieces(tokenizer_file: str, capacity: int, end_id: int):
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(Tokenizer.from_file(tokenizer_file))
        known = WordValues(encoder.encode, np.uint32)
        turn = _first_turn(TaskContext.get().partitionId())
        for batch in batches:
            for part in slices(batch, "body", READ_BYTES):
                pieces = pieces_of(part, encoder, known, capacity, end_id)
                turns = _turns(pieces["length"].to_numpy(), turn)
                turn += len(turns)
                yield from pieces.append_column("turn", pa.array(turns)).to_batches()
    return deal


def set_apart(texts: pa.Array) -> pa.Array:
    """The texts in lower case with spaces between letters, marks and digits, as far as these are ASCII.

    Fewer distinct words are left: "Tree," and "(tree)" share one.  A letter
    before a byte beyond ASCII keeps its case, as both can form one letter.
    """
    texts = pa.concat_arrays([pc.fill_null(texts, "").cast(pa.large_string())])
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data, bounds = bytes(memoryview(data or b"")[bounds[0]:bounds[-1]]), bounds - bounds[0]
    kinds, kept_off = (np.frombuffer(data.translate(table), np.uint8) for table in (KINDS, KEPT_OFF))
    cuts = np.flatnonzero((kinds[:-1] & kept_off[1:]).astype(bool)) + 1
    given, lower = np.frombuffer(data, np.uint8), np.frombuffer(bytearray(data.lower()), np.uint8)
    before_others = np.flatnonzero(given[1:] > 127)
    lower[before_others] = given[before_others]
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(bounds + np.searchsorted(cuts, bounds)),
                                            pa.py_buffer(np.insert(lower, cuts, ord(" "))))


class ModelLetters(dict):
    """How a tokenizer's model reads each letter, after its normalizer and pre-tokenizer; for ``str.translate``.

    A line feed stands for what is no letter or falls apart; spaces stay.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__({ord(" "): " "})
        self.tokenizer = tokenizer

    def __missing__(self, code: int) -> str:
        parts = self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(chr(code)))
        self[code] = parts[0][0] if len(parts) == 1 and chr(code).isalpha() else "\n"
        return self[code]


class WordEncoder:
    """Ids of single words, by a tokenizer that never joins what white space separates.

    Most words are letters only.  These go to the tokenizer's model directly,
    which takes a fraction of the time.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        tokenizer.model._resize_cache(0)  # words come once, and a worker process never gives the cache back
        self.tokenizer, self.letters = tokenizer, ModelLetters(tokenizer)
        parts = tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str("A.(12b"))
        self.sets_apart = [part for part, _ in parts] == ["a", ".(", "1", "2", "b"]

    def encode(self, words: list[str]) -> list[list[int]]:
        tokenize, reads = self.tokenizer.model.tokenize, " ".join(words).translate(self.letters).split(" ")
        others = [at for at, read in enumerate(reads) if "\n" in read or not is_normalized("NFC", words[at])]
        for at in others:
            reads[at] = ""
        found = [[token.id for token in tokenize(read)] for read in reads]
        for at, encoding in zip(others, self.tokenizer.encode_batch_fast([words[at] for at in others], add_special_tokens=False)):
            found[at] = encoding.ids
        return found


def pieces_of(part: pa.RecordBatch, encoder: WordEncoder, known: WordValues, capacity: int, end_id: int) -> pa.Table:
    """The pieces of each document: its ids and the end id, cut where a document is longer than a sequence."""
    words, codes, bounds = coded_words(set_apart(part["body"]) if encoder.sets_apart else part["body"])
    codes, done, rows = known.of(words)[codes], 0, []
    for few in slices(part, "body", ENCODED_BYTES):
        own_bounds = bounds[done:done + few.num_rows + 1]
        ids, ends = known.in_a_row(codes[own_bounds[0]:own_bounds[-1]])
        ends, done = ends[own_bounds - own_bounds[0]], done + few.num_rows
        for doc_id, start, end in zip(few["doc_id"].to_pylist(), ends[:-1], ends[1:]):
            own = np.append(ids[start:end], end_id).astype("<u4")
            for piece, at in enumerate(range(0, len(own), capacity)):
                cut = own[at:at + capacity]
                rows.append((doc_id, piece, at, len(cut), zlib.crc32(cut.tobytes())))
    columns = zip(*rows)
    types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
    return pa.table([pa.array(c, t) for c, t in zip(columns, types)],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"])


def _pack_group(capacity: int, rounds: int, last: bool):
    def pack(key: tuple, pieces: pa.Table) -> pa.Table:
        """Hands on the emptiest bins, with at most half of the pieces, so that every round has fewer.

        As all groups have the same mix, the fuller bins would come out alike again.
        """
        group, lengths = key[0].as_py(), pieces["length"].to_numpy()
        bins, offsets = best_fit(lengths, capacity)
        fill = np.bincount(bins, weights=lengths)
        emptiest = np.argsort(fill, kind="stable")
        going = np.zeros(len(fill), bool)
        if not last:
            going[emptiest[2 * np.cumsum(np.bincount(bins)[emptiest]) <= len(bins)]] = True
        handed_on = (going & (fill < FULL * capacity))[bins]
        turns = np.zeros(len(bins), np.int64)
        turns[handed_on] = _turns(lengths[handed_on], _first_turn(group))
        return pa.table({**{c: pieces[c] for c in PIECES}, "turn": turns,
                         "sequence_id": (rounds << 56) + (group << 32) + bins, "offset": offsets, "handed_on": handed_on})
    return pack


def packed_sequences(docs: DataFrame, tokenizer_file: str | None = None, id_col: str = "doc_id",
                     text_col: str = "text", capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Every document's place in sequences of at most ``capacity`` tokens.

    Returns one row per piece of a document: ``doc_id``, ``piece`` (from 0),
    ``start`` (tokens of the document before it), ``length``, ``ids_crc32`` (of
    its ids as little-endian 32-bit numbers), ``sequence_id`` and ``offset``
    (its place there; places follow each other without gaps).

    Each document is its token ids followed by ``end_id``; only documents longer
    than a sequence are cut.  Null and empty texts consist of the end id.  Rows
    given twice are packed twice.  An empty table gives an empty result, and
    other columns are ignored.  ``tokenizer_file`` must be readable on every
    executor; it defaults to ``word_bpe_49k.json`` in the folder TOKENIZER_DIR.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("body"))
    left = stored(rows.mapInArrow(_dealt_pieces(path, capacity, end_id), DEALT), "pieces")
    done, rounds, groups = [], 0, 0
    while groups != 1:
        # A bin has at most capacity pieces, so every group but the last has several bins.
        groups = max(1, -(-left.count() // max(GROUP_PIECES, 4 * capacity)))
        placed = stored(left.withColumn("g", F.col("turn") % groups).groupBy("g")
                        .applyInArrow(_pack_group(capacity, rounds, groups == 1), PLACED), "packed")
        done.append(placed.filter("not handed_on"))
        left, rounds = placed.filter("handed_on").select(*PIECES, "turn"), rounds + 1
    return reduce(DataFrame.union, done).drop("handed_on", "turn")
