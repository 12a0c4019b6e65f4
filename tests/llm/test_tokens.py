import struct
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ratingsmith.llm import packing, token_store, tokens
from ratingsmith.llm.elias_fano import EliasFano
from ratingsmith.session import fresh_path


def library_ids(text):
    return Tokenizer.from_file(tokens.tokenizer_file()).encode(text or "", add_special_tokens=False).ids + [tokens.END_ID]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.sampled_from(["word", " ", "  ", "\n", "É", "don't", "x1", "　", "\x1c", "…", "<|endoftext|>", "日本", ", "])))
def test_stretches_encode_like_whole_texts(parts):
    text = "".join(parts)
    ids = next(tokens.load(tokens.tokenizer_file()).encode([text]))
    assert list(struct.unpack(f"<{len(ids) // 4}I", ids)) == library_ids(text)


@given(st.lists(st.integers(0, 1 << 40)))
def test_elias_fano_returns_the_numbers(numbers):
    numbers = sorted(numbers)
    coded = EliasFano.encode(np.array(numbers, np.int64))
    assert coded.numbers().tolist() == numbers == [coded.select(i) for i in range(len(numbers))]
    with pytest.raises(IndexError):
        coded.select(len(numbers))


def test_token_store_round_trip(spark, odd_docs, no_docs):
    path = fresh_path(spark, "token-store")
    docs = odd_docs.filter("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    token_store.write_tokens(docs, path)
    texts, start = {row.doc_id: row.text for row in docs.collect()}, 0
    for row in token_store.read_tokens(spark, path).orderBy("doc_id").collect():
        want = library_ids(texts[row.doc_id])
        assert (row.start, row.n_tokens) == (start, len(want))
        assert bytes(row.ids) == struct.pack(f"<{len(want)}I", *want)
        start += len(want)
    empty = fresh_path(spark, "token-store")
    token_store.write_tokens(no_docs, empty)
    assert token_store.read_tokens(spark, empty).count() == 0


def test_single_documents_are_found(spark, odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(token_store, "SEGMENT_BYTES", 1_000)
    path = fresh_path(spark, "token-store")
    token_store.write_tokens(odd_docs, path)
    texts = {row.doc_id: row.text for row in odd_docs.collect()}
    wanted = spark.createDataFrame([(0,), (3,), (6,), (8,), (8,), (999,), (None,)], "doc_id long")
    found = token_store.find_tokens(spark, path, wanted).collect()
    assert sorted(row.doc_id for row in found) == [0, 3, 6, 6, 8]  # 6 is stored twice
    for row in found:
        want = library_ids(texts[row.doc_id])
        assert row.n_tokens == len(want) and bytes(row.ids) == struct.pack(f"<{len(want)}I", *want)
    assert token_store.find_tokens(spark, path, no_docs).count() == 0


@given(st.lists(st.integers(1, 1024), min_size=1, max_size=200))
def test_best_fit_is_valid_and_never_below_the_bound(lengths):
    lengths = np.array(lengths)
    sequence, offset = packing.best_fit(lengths)
    for one in set(sequence.tolist()):
        members = np.flatnonzero(sequence == one)
        members = members[np.argsort(offset[members])]
        assert offset[members].tolist() == [0, *np.cumsum(lengths[members])[:-1]]
        assert lengths[members].sum() <= 1024
    assert len(set(sequence.tolist())) >= packing.least_sequences(np.bincount(lengths, minlength=1025))


def test_packed_pieces_hold_every_id(odd_docs, no_docs):
    pieces = packing.pack_documents(odd_docs.filter("doc_id = 8")).orderBy("piece").collect()
    ids = library_ids(odd_docs.filter("doc_id = 8").first().text)
    assert zlib.crc32(b"".join(bytes(p.ids) for p in pieces)) == zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
    assert all(p.length == 1024 for p in pieces[1:])
    assert packing.pack_documents(odd_docs).filter("offset = 0").count() > 0
    assert packing.pack_documents(no_docs).count() == 0


def test_exchange_between_groups_helps(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 50)
    rows = [(i, 1 + (i * 379) % 700) for i in range(1000)]
    placed = packing.place_pieces(spark.createDataFrame(rows, "piece_id long, length long"))
    assert placed.count() == 1000
    bound = packing.least_sequences(np.bincount([n for _, n in rows], minlength=1025))
    assert placed.select("sequence_id").distinct().count() <= bound * 1.02 + 1
