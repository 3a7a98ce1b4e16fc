"""Encoding of whole texts into SentencePiece ids, and decoding, without holding a text's full lattice.

A byte-pair vocabulary splits a text such that every two neighbouring pieces
would also stay apart if they were encoded alone.  This makes the best path to
each position unique: one piece ends there whose neighbour before it fits.  The
search therefore needs backpointers for no more positions than the longest piece
has letters, and ids are final as soon as all backpointers in that window lead
through one boundary.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from streamtally.llm.words import WordValues, slices

SPACE = "▁"
#: No piece has a space after another character, so texts fall into these parts.
PARTS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Pairs of pieces whose fit is remembered.
KNOWN_PAIRS = 1_000_000
#: Documents decoded at once, which bounds a task's memory.
DECODED_ROWS = 500


class PieceEncoder:
    """Ids of texts under a byte-pair SentencePiece model with byte fallback."""

    def __init__(self, model_file: str) -> None:
        model = SentencePieceProcessor(model_file=model_file)
        self.pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        ordinary = [i for i in range(len(self.pieces))
                    if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.ids = {self.pieces[i]: i for i in ordinary}
        self.rank = {self.pieces[i]: -model.get_score(i) for i in ordinary}
        self.bytes = {int(p[3:5], 16): i for i, p in enumerate(self.pieces) if model.is_byte(i)}
        self.longest = max(map(len, self.ids))
        #: The lengths of the pieces that end in each two letters, longest first.
        self.lengths: dict[str, list[int]] = {}
        for piece in sorted(self.ids, key=len, reverse=True):
            lengths = self.lengths.setdefault(piece[-2:], [])
            if len(piece) > 1 and len(piece) not in lengths:
                lengths.append(len(piece))
        self.fits: dict[tuple[str, str], bool] = {}

    def merged(self, text: str) -> list[str]:
        """A short text's pieces by merging: the best neighbours first, the leftmost of equals."""
        parts, rank = list(text), self.rank.get
        ranks = [rank(a + b, np.inf) for a, b in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) < np.inf:
            at = ranks.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]  # only the neighbours of the new piece have others beside them now
            if at:
                ranks[at - 1] = rank(parts[at - 1] + parts[at], np.inf)
            if at < len(ranks):
                ranks[at] = rank(parts[at] + parts[at + 1], np.inf)
        return parts

    def fit(self, left: str, right: str) -> bool:
        """Whether two pieces stay apart next to each other."""
        if (known := self.fits.get((left, right))) is None:
            if len(self.fits) >= KNOWN_PAIRS:
                self.fits.clear()
            known = left + right not in self.ids and self.merged(left + right) == [left, right]
            self.fits[left, right] = known
        return known

    def split(self, text: str, last: dict[int, str] | None = None, known: int = 0) -> Iterator[str]:
        """The pieces of a text, each given out as soon as it is certain.

        ``last`` may hold the backpointers of the first ``known`` letters, from a
        text that begins alike; it gets those of the first window.
        """
        last = {0: ""} if last is None else last  # the piece that ends at each position of the window
        ids, lengths, fits, done = self.ids, self.lengths.get, self.fits, 0
        before = text[known - 1] if known else ""
        for end, letter in enumerate(text[known:], known + 1):
            found = letter
            for length in lengths(before + letter, ()):
                if (start := end - length) >= done and (piece := text[start:end]) in ids:
                    left = last[start]
                    if not left or ((fit := fits.get((left, piece))) is None and self.fit(left, piece)) or fit:
                        found = piece
                        break
            last[end], before = found, letter
            if end - done >= 2 * self.longest:
                settled = self._settled(last, done, end)
                yield from settled
                done += sum(map(len, settled))
                last = {at: last[at] for at in range(done, end + 1)}
        yield from self._path(last, done, len(text))

    def _path(self, last: dict[int, str], done: int, end: int) -> list[str]:
        pieces = []
        while end > done:
            pieces.append(last[end])
            end -= len(last[end])
        return pieces[::-1]

    def _settled(self, last: dict[int, str], done: int, end: int) -> list[str]:
        """The pieces before the last boundary that all paths still in use have in common."""
        paths = [self._path(last, done, at) for at in range(end - self.longest + 1, end + 1)]
        common = 0
        while all(len(p) > common for p in paths) and len({p[common] for p in paths}) == 1:
            common += 1
        return paths[0][:common]

    def encode(self, parts: list[str]) -> list[list[int]]:
        """Ids of parts of texts; letters without a piece become their UTF-8 bytes.

        Parts are taken in order, so that each starts from the backpointers of
        the letters that it shares with the first window of the one before.
        """
        found: list[list[int]] = [[] for _ in parts]
        before, last = "", {0: ""}
        for at in sorted(range(len(parts)), key=parts.__getitem__):
            part = parts[at]
            same = 0
            for a, b in zip(before, part[:2 * self.longest - 1]):
                if a != b:
                    break
                same += 1
            before, pieces = part, self.split(part, last, same)
            for piece in pieces:
                if piece in self.ids:
                    found[at].append(self.ids[piece])
                else:
                    found[at].extend(self.bytes[b] for b in piece.encode())
        return found


class PieceDecoder:
    """Texts of ids under a SentencePiece model with byte fallback."""

    def __init__(self, model_file: str) -> None:
        model = SentencePieceProcessor(model_file=model_file)
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self.pieces = pa.array([bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.encode() for i, p in enumerate(pieces)],
                               pa.binary())

    def decode(self, ids: pa.ListArray) -> list[str]:
        """The text of each list of ids, without the space that encoding puts in front."""
        bounds = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_pylist()])
        pieces = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), self.pieces.take(ids.flatten()))
        return [text.decode("utf-8", "replace").replace(SPACE, " ").removeprefix(" ")
                for text in pc.binary_join(pieces, b"").to_pylist()]


def _parts(text: str) -> list[str]:
    return PARTS.findall(SPACE + text.replace(" ", SPACE)) if text else []


def _encode(model_file: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model_file)
        known = WordValues(encoder.encode, np.int32)
        for batch in batches:
            for part in slices(batch, "body"):
                texts = [_parts(text or "") for text in part["body"].to_pylist()]
                coded = pa.array(chain.from_iterable(texts), pa.string()).dictionary_encode()
                ids, ends = known.joined(coded.dictionary.to_pylist(), coded.indices.to_numpy())
                bounds = ends[np.cumsum([0, *map(len, texts)])]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part["doc_id"], "n_ids": np.diff(bounds),
                    "ids": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids)),
                    "ids_crc32": pa.array([zlib.crc32(ids[a:b].tobytes()) for a, b in zip(bounds, bounds[1:])], pa.int64())})
    return encode


def _model_file(model_file: str | None) -> str:
    return model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_ids(docs: DataFrame, model_file: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The SentencePiece ids of every whole text: ``doc_id``, ``n_ids``, ``ids`` and ``ids_crc32``.

    The checksum is over the ids as little-endian 32-bit numbers.  Null and
    empty texts have no ids.  Repeated rows are encoded each; other columns are
    ignored.  ``model_file`` must be readable on every executor; it defaults to
    ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR.
    """
    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("body"))
            .mapInArrow(_encode(_model_file(model_file)), "doc_id long, n_ids long, ids array<int>, ids_crc32 long"))


def piece_texts(encoded: DataFrame, model_file: str | None = None) -> DataFrame:
    """Encoded documents with their ``text``, decoded from ``ids``; other columns stay.  No ids give an empty text."""
    path = _model_file(model_file)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = PieceDecoder(path)
        for batch in batches:
            for start in range(0, batch.num_rows, DECODED_ROWS):
                part = batch.slice(start, DECODED_ROWS)
                yield part.append_column("text", pa.array(decoder.decode(part["ids"]), pa.string()))
    return encoded.mapInArrow(decode, StructType([*encoded.schema, StructField("text", StringType())]))
