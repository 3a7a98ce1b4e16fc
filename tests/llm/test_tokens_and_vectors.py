"""Token sequences, piece ids and vector search, against the tokenizers themselves and brute force."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from streamtally.llm.jobs import piece_encoding
from streamtally.llm.packing import WordEncoder, best_fit, packed_sequences, pieces_of
from streamtally.llm.pieces import piece_ids, piece_texts
from streamtally.llm.vector_search import largest_products
from streamtally.llm.words import WordValues
from streamtally.sources.catalog import read_table

WORDS_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = ["Hello, world.", None, "", "it's 2024!! ÀÉ ΣΑΣ İx é", "a b c\x1cd", "日本語 text 😀", "word " * 3000,
         "x" * 5000, "<|endoftext|> a", "a  b   c ", "ﬁ ß Ǆ"]


def docs_table(spark, texts):
    return spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length int")


@pytest.mark.parametrize("capacity", [64, 4096])
def test_packing_places_every_token_once(spark, capacity):
    draw = random.Random(5)
    texts = TEXTS + [" ".join(["tree"] * draw.randrange(90)) for _ in range(300)]
    rows = packed_sequences(docs_table(spark, texts).repartition(20), capacity=capacity).toPandas()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    want = set()
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        for piece, at in enumerate(range(0, len(ids), capacity)):
            cut = ids[at:at + capacity]
            want.add((i, piece, at, len(cut), zlib.crc32(cut.tobytes())))
    assert {*rows[["doc_id", "piece", "start", "length", "ids_crc32"]].itertuples(index=False, name=None)} == want
    assert len(rows) == len(want)
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all()
        assert sequence.length.sum() <= capacity
    assert rows.sequence_id.nunique() <= 1.02 * rows.length.sum() / capacity + 1


def test_words_are_encoded_once_whatever_marks_and_case_they_have():
    asked, encoder = [], WordEncoder(Tokenizer.from_file(WORDS_FILE))
    known = WordValues(lambda words: asked.extend(words) or encoder.encode(words), np.uint32)
    part = pa.record_batch([[1, 2, 3], ["Tree, (tree) TREE.", None, "tree12! it's Tree"]], ["doc_id", "body"])
    pieces_of(part, encoder, known, 4096, 1)
    assert sorted(asked) == sorted(["tree", ",", "(", ")", ".", "1", "2", "!", "it's"])


def test_ids_of_texts_equal_the_library():
    # All texts are made up for the test, from characters that are read in special ways next to each other.
    draw, tokenizer = random.Random(3), Tokenizer.from_file(WORDS_FILE)
    tokenizer.encode_special_tokens = True
    parts = [*"aJIsTz09.,=<>-'’”(", "'s", "'LL", "é", "ß", "İ", "Σ", "\u030c", "\u0301", "\u0307", "\u0338", "\u1100", "\u1161",
             "\u00a0", "\u2028", "\x00", "\x1c", "\x7f", "\x85", " ", " ", "\n", "Ⅷ", "²", "😀", "日", "<|endoftext|>", "</w>"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(12))) for _ in range(20_000)] + [None, ""]
    encoder = WordEncoder(Tokenizer.from_file(WORDS_FILE))
    part = pa.record_batch([range(len(texts)), texts], ["doc_id", "body"])
    got = pieces_of(part.slice(7), encoder, WordValues(encoder.encode, np.uint32), 4096, 1)
    want = [np.array([*e.ids, 1], "<u4") for e in tokenizer.encode_batch([t or "" for t in texts[7:]], add_special_tokens=False)]
    assert got["length"].to_pylist() == [len(ids) for ids in want]
    assert got["ids_crc32"].to_pylist() == [zlib.crc32(ids.tobytes()) for ids in want]


@pytest.mark.parametrize("group_pieces", [100_000, 500])
def test_packing_joins_lengths_that_lie_in_different_partitions(spark, monkeypatch, group_pieces):
    monkeypatch.setattr("streamtally.llm.packing.GROUP_PIECES", group_pieces)
    texts = ["tree " * 24] * 2000 + ["tree " * 14] * 2000  # 25 and 15 tokens with the end id
    rows = packed_sequences(docs_table(spark, texts).repartitionByRange(4, "doc_id"), capacity=41).toPandas()
    assert len(rows) == 4000 and rows.groupby("sequence_id").length.sum().max() <= 41
    assert rows.sequence_id.nunique() == 2000


def test_best_fit_prefers_the_fullest_bin():
    bins, offsets = best_fit(np.array([6, 5, 4, 5, 10]), 10)
    assert bins[0] == bins[2] and bins[1] == bins[3] and bins[4] not in (bins[0], bins[1])
    assert offsets.tolist() == [0, 0, 6, 5, 0]


def test_packing_of_nothing(spark):
    assert packed_sequences(docs_table(spark, [])).count() == 0


def test_piece_ids_equal_the_library_and_decode_to_the_text(spark):
    draw = random.Random(7)
    parts = ["a", "th", "e", " ", "  ", "ing", "é", "本", "😀", "12", "\n", ".", "ion", "x" * 40, " " * 20]
    texts = TEXTS + ["".join(draw.choice(parts) for _ in range(draw.randrange(60))) for _ in range(500)]
    encoded = piece_ids(docs_table(spark, texts)).cache()
    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = {r.doc_id: r for r in encoded.collect()}
    assert all(list(rows[i].ids) == model.encode(text or "") for i, text in enumerate(texts))
    assert {r.doc_id: r.text for r in piece_texts(encoded).collect()} == {i: t or "" for i, t in enumerate(texts)}


def test_every_document_decodes_to_its_text(spark, small_dir):
    docs = read_table(spark, small_dir, "documents").selectExpr("doc_id", "crc32(coalesce(text, '')) as text_crc32")
    want = sorted(map(tuple, docs.collect()))
    assert sorted(map(tuple, piece_encoding(spark, small_dir).select("doc_id", "text_crc32").collect())) == want


def test_search_finds_what_brute_force_finds(spark, monkeypatch):
    monkeypatch.setattr("streamtally.llm.vector_search.TREE_ROWS", 300)
    monkeypatch.setattr("streamtally.llm.vector_search.PAGE_ROWS", 16)
    draw = np.random.default_rng(4)
    vectors = np.round(draw.normal(size=(900, 6)), 2)
    vectors[100:400] = vectors[100]  # one frequent vector
    odd = [(1000, None), (1001, []), (1002, [1.0, None] * 3), (1003, [float("nan")] * 6), (1004, [1.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {(r.query_id, r.rank, r.vec_id, r.score) for r in largest_products(table, table.filter("vec_id % 20 = 0"), count=7).collect()}
    whole = np.floor(64 * vectors).astype(int)
    want = set()
    for query in range(0, 900, 20):
        scores = whole @ whole[query]
        order = [i for i in np.lexsort((np.arange(900), -scores)) if i != query][:7]
        want |= {(query, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(order)}
    assert got == want


def test_search_in_nothing(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert largest_products(table, table).count() == 0
