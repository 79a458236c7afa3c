"""Word-level encoding, BPE by last-token states, and record files."""

import os
import random
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from plenaria.llm import queries
from plenaria.llm.records import (
    pack_record, read_records, store_index, stored_index, token_starts, unpack_record, write_records,
)
from plenaria.llm.suffix_bpe import SuffixBpe
from plenaria.llm.word_bpe import TrieBpe, encode_and_decode, read_tokenizer
from plenaria.llm.words import WordTable, split_words, words_are_separate

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SIGNS = "aaabbeeiinnttsshhrrQZ  '.,-!?:0123\t\n\x1c\x85\xa0ćéİΣσßẞ中文字🙂é"
ODD_TEXTS = [None, "", "  \n", "<|endoftext|>", "a<|startoftext|>B", "It's 12 o'clock", "aaaaaaaaaaaaaaaaaaaa", "x" * 3000, "naïve Straße"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(VOCABULARY)


@pytest.fixture(scope="module")
def bpe():
    return TrieBpe(read_tokenizer(VOCABULARY))


def test_encodes_and_decodes_like_the_library(library, bpe):
    draw = random.Random(5)
    texts = ["".join(draw.choices(SIGNS, k=draw.randrange(30))) for _ in range(3000)]
    texts += [t for t in ODD_TEXTS if t]
    for text, ids in zip(texts, bpe.table.encode(texts)):
        expected = library.encode(text, add_special_tokens=False).ids
        assert ids == expected, text
        assert bpe.decode(ids) == library.decode(expected, skip_special_tokens=False)


def test_states_agree_with_merging_on_the_vocabularys_own_words(library, bpe):
    draw = random.Random(6)
    stems = [t.removesuffix("</w>") for t in draw.sample(sorted(library.get_vocab()), 3000) if not t.startswith("<|")]
    pieces = {a + b for a, b in zip(stems, stems[1:])}
    for piece, ids in bpe.encode_pieces(pieces).items():
        assert list(ids) == [t.id for t in library.model.tokenize(piece)], piece


def test_separate_words_are_told_from_spaced_ones():
    assert words_are_separate(read_tokenizer(VOCABULARY))
    spaced = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert not words_are_separate(read_tokenizer(spaced))
    with pytest.raises(ValueError):
        TrieBpe(read_tokenizer(spaced))


def test_suffix_encoder_gives_the_librarys_ids(library):
    draw = random.Random(9)
    latin = [chr(c) for c in range(0x21, 0x250)] + list("eeeaaaiiissttnn'" * 30)
    words = ["".join(draw.choices(latin, k=draw.randrange(1, 20))) for _ in range(20_000)]
    odd = [w for t in ODD_TEXTS if t for w in split_words(t)] + ["a\0b", "ΟΔΟΣ", "e\u0301", "\x1c", "<|endoftext|>s"]
    for some in (words, words[:50] + odd + words[50:99], odd):
        for word, ids in zip(some, SuffixBpe(read_tokenizer(VOCABULARY)).encode(some), strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == library.encode(word, add_special_tokens=False).ids, word


def test_a_full_word_table_keeps_the_words_at_hand():
    calls = []

    def encode(words):
        calls.append(len(words))
        return [(len(w),) for w in words]

    table = WordTable(encode, limit=3)
    assert list(table.encode(["a bb", "a"])) == [[1, 2], [1]]
    assert list(table.encode(["ccc dddd a"])) == [[3, 4, 1]]
    assert calls == [2, 2]
    assert list(table.encode(["bb a"])) == [[2, 1]]
    assert calls == [2, 2, 1]
    assert split_words("a\x1cb \x85c") == ["a\x1cb", "c"]


def odd_documents(spark):
    rows = [(i if i != 4 else None, t, "clash", 1) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows + rows[5:6], "doc_id long, text string, ids string, id int")


def test_odd_rows_round_trip(spark, library):
    got = encode_and_decode(odd_documents(spark), VOCABULARY)
    assert got.columns == ["doc_id", "ids", "decoded"]
    expected = []
    for row in odd_documents(spark).collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        expected.append((row.doc_id, ids, library.decode(ids, skip_special_tokens=False)))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)
    assert encode_and_decode(odd_documents(spark).limit(0), VOCABULARY).count() == 0


def test_a_damaged_record_is_refused():
    record = pack_record(7, np.array([1, 70_000, 2], np.uint32))
    key, ids = unpack_record(record)
    assert key == 7 and ids.tolist() == [1, 70_000, 2]
    assert unpack_record(pack_record(None, np.array([], np.uint32)))[0] is None
    for at in (0, 9, 14, len(record) - 1):
        damaged = bytearray(record)
        damaged[at] ^= 1
        with pytest.raises(ValueError):
            unpack_record(bytes(damaged))


def test_records_come_back_in_order(spark, library, tmp_path):
    docs = odd_documents(spark).repartition(5)
    index = write_records(docs, VOCABULARY, str(tmp_path / "rec"), end_id=2).checkpoint(eager=True)
    got = read_records(token_starts(index), str(tmp_path / "rec")).orderBy("start").collect()
    expected = sorted(odd_documents(spark).collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text or ""))
    start = 0
    for row, want in zip(got, expected, strict=True):
        ids = library.encode(want.text or "", add_special_tokens=False).ids + [2]
        assert (row.id, row.start, row.n_tokens) == (want.doc_id, start, len(ids))
        assert crc32(bytes(row.ids)) == crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    # Shuffled reads take any part of the index.
    some = read_records(index.where(F.col("n_tokens") > 1).orderBy(F.rand(3)), str(tmp_path / "rec"))
    assert some.count() == sum(r.n_tokens > 1 for r in got)
    empty = write_records(docs.limit(0), VOCABULARY, str(tmp_path / "none"), end_id=2).checkpoint(eager=True)
    assert read_records(token_starts(empty), str(tmp_path / "none")).count() == 0


def test_a_later_session_finds_the_records(spark, tmp_path):
    folder = str(tmp_path / "rec")
    store_index(write_records(odd_documents(spark), VOCABULARY, folder, end_id=2), folder)
    assert read_records(token_starts(stored_index(spark, folder)), folder).count() == odd_documents(spark).count()


def test_token_record_figures(spark, library, tmp_path):
    rows = [(i, t) for i, t in enumerate(ODD_TEXTS)] + [(100, "the last one " * 5000)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    expected, start = set(), 0
    for key, text in rows:
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        expected.add((key, start, len(ids), crc32(ids.tobytes())))
        start += len(ids)
    found = queries.token_records(spark, str(tmp_path))
    assert found.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert set(map(tuple, found.collect())) == expected
