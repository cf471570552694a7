"""Token ids, packing, training order and piece encoding on small texts made up for these tests."""

import os
import tracemalloc
import zlib
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rancor.llm.jobs import write_documents_in_training_order
from rancor.llm.packing import pack_documents, plan_sequences
from rancor.llm.pieces import SLICE_ROWS, decode_ids, encode_texts, piece_ids, slices
from rancor.llm.token_shards import (DOCUMENT_END, FILLER, describe_token_shards, encode_batches, permuted,
                                     read_token_shards, write_token_shards)
from rancor.llm.word_ids import LONGEST_KEPT, WordEncoder

TEXTS = [None, "", "Hello, World! It's 3.14", "naïve ÉTÉ straße Σίσυφος", "a b \x00 \x1c c", "<|endoftext|> x",
         "emoji 🙂🙂 don't!!?", "é combining", "long " * 3000, "unbroken" * 2000, "same text", "same text"]


@pytest.fixture(scope="module")
def word_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def piece_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture()
def docs(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")


def whole(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


@cache
def forgetful_encoder():
    return WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 100)


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=60))
def test_word_by_word_ids_are_those_of_the_text(text):
    encoder = forgetful_encoder()
    expected = encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == expected


@settings(max_examples=200, deadline=None)
@given(st.integers(1, 40).flatmap(lambda c: st.tuples(st.just(c), st.lists(st.integers(1, c), max_size=200))))
def test_plan_places_every_piece_once(case):
    capacity, lengths = case
    counts = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    places = plan_sequences(counts, capacity)
    taken = set()
    for length in set(lengths):
        for rank in range(counts[length]):
            first, sequence, each, offset = places[length][places[length][:, 0] <= rank][-1]
            start = offset + (rank - first) % each * length
            cells = {(sequence + (rank - first) // each, at) for at in range(start, start + length)}
            assert start + length <= capacity and not cells & taken
            taken |= cells
    n_sequences = len({s for s, _ in taken})
    assert n_sequences <= 11 / 9 * -(-sum(lengths) // capacity) * 1.5 + 1


def test_packed_documents(spark, docs, word_file):
    tokenizer = Tokenizer.from_file(word_file)
    rows = pack_documents(docs, word_file, capacity=64).toPandas().sort_values(["sequence_id", "offset"])
    for i, text in enumerate(TEXTS):
        ids = np.array(whole(tokenizer, text), "<u4")
        mine = rows[rows["id"] == i].sort_values("piece")
        assert mine["length"].sum() == len(ids) and (mine["length"].iloc[:-1] == 64).all()
        assert [zlib.crc32(ids[s:s + n].tobytes()) for s, n in zip(mine["start"], mine["length"])] == \
            mine["ids_crc32"].tolist()
    for _, sequence in rows.groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum().tolist()[:-1]]
        assert sequence["length"].sum() <= 64
    assert pack_documents(docs.limit(0), word_file).count() == 0


@pytest.mark.parametrize("n", [1, 2, 3, 17, 1000])
def test_permutation_is_one_to_one(n):
    assert sorted(permuted(np.arange(n), n, 5)) == list(range(n))
    assert n < 17 or permuted(np.arange(n), n, 5).tolist() != permuted(np.arange(n), n, 6).tolist()


def documents_in(stream):
    """The ids of each document in a stream of ids."""
    content = stream[stream != FILLER]
    parts = np.split(content, np.flatnonzero(content == DOCUMENT_END) + 1)
    assert len(parts[-1]) == 0
    return sorted(part[:-1].tolist() for part in parts[:-1])


def test_shards_hold_all_documents_in_an_order_of_their_own(spark, docs, word_file, scratch):
    tokenizer = Tokenizer.from_file(word_file)
    settings = {"length": 32, "per_shard": 10}
    found = []
    for parts in (1, 4):
        path = f"{scratch}/shards-{parts}"
        n = write_token_shards(docs.repartition(parts), path, word_file, key=9, **settings)
        found.append(read_token_shards(spark, path, **settings).toPandas().sort_values("slot"))
    one, four = (np.stack(rows["ids"]) for rows in found)
    assert (one == four).all() and found[0]["slot"].tolist() == list(range(n))
    stream = one[permuted(np.arange(n), n, 9)]
    assert (stream[:, -1] == 0).all()
    assert documents_in(stream[:, :-1].ravel()) == sorted(whole(tokenizer, t)[:-1] for t in TEXTS)
    later = read_token_shards(spark, f"{scratch}/shards-1", from_slot=25, **settings).toPandas()
    assert sorted(later["slot"]) == list(range(25, n))
    described = describe_token_shards(spark, f"{scratch}/shards-4", **settings).toPandas()
    assert described["documents_ended"].sum() == len(TEXTS) and sorted(described["slot"]) == list(range(n))
    assert write_token_shards(docs.limit(0), f"{scratch}/none", word_file) == 0


def test_every_document_ends_once(spark, sf0001):
    rows = write_documents_in_training_order(spark, sf0001)
    assert rows.columns == ["slot", "documents_ended", "ids_hash"]
    assert rows.agg({"documents_ended": "sum"}).first()[0] == spark.read.parquet(f"{sf0001}/documents.parquet").count()


def test_a_batch_of_texts_is_encoded_without_copying_it(word_file):
    numbers = pa.array(range(2000))
    texts = pa.array([str(i).ljust(10_000) for i in range(2000)])
    batch = pa.RecordBatch.from_arrays([numbers, numbers, texts], ["group", "key", "text"])
    list(encode_batches([batch.slice(0, 1)], word_file))
    tracemalloc.start()
    try:
        rows = sum(part.num_rows for part in encode_batches([batch], word_file))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == 2000 and peak < batch.nbytes / 4


def test_merged_letters_have_the_ids_of_the_tokenizer(word_file):
    encoder = WordEncoder(word_file)
    letters = [chr(code) for code in range(0x300) if chr(code).isalpha()]
    for word in [*encoder.tokenizer.get_vocab(), *letters, *(letter * 7 + "Ab" for letter in letters), "naïvely***", "ends'"]:
        assert np.frombuffer(encoder.encode(word), "<u4").tolist() == whole(encoder.tokenizer, word)[:-1]


def test_long_words_are_encoded_but_not_remembered(word_file):
    encoder = WordEncoder(word_file)
    for word in ("unbroken" * 50, "漢字" * 500, "short"):
        assert np.frombuffer(encoder.encode(word), "<u4").tolist() == whole(encoder.tokenizer, word)[:-1]
    assert "short" in encoder and max(map(len, encoder)) <= LONGEST_KEPT


def test_other_tokenizers_are_refused():
    with pytest.raises(ValueError, match="word by word"):
        WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_pieces_of_split_texts_and_round_trip(spark, docs, piece_file):
    model = SentencePieceProcessor(model_file=piece_file)
    for chunk_chars in (50, 1_000_000):
        encoded = encode_texts(docs, piece_file, chunk_chars=chunk_chars)
        rows = decode_ids(encoded, piece_file, output="decoded").collect()
        assert len(rows) == len(TEXTS)
        for row in rows:
            assert row["ids"] == model.encode(row["text"] or "")
            assert row["decoded"] == (row["text"] or "")


def test_piece_ids_are_packed(piece_file):
    texts = ["A few words.", "", "naïve words"]
    packed = piece_ids(pd.Series(texts), piece_file)
    assert all(ids.dtype == np.int32 for ids in packed)
    assert [ids.tolist() for ids in packed] == SentencePieceProcessor(model_file=piece_file).encode(texts)


def test_few_rows_of_a_batch_are_python_objects_at_once():
    batches = [pa.array(range(10 * SLICE_ROWS + 1)), pa.array([], pa.int64()), pa.array([7, None])]
    parts = list(slices(batches))
    assert max(map(len, parts)) == SLICE_ROWS
    assert [x for part in parts for x in part.to_pylist()] == [*range(10 * SLICE_ROWS + 1), 7, None]


def test_pieces_of_more_rows_than_a_slice(spark, piece_file):
    texts = [f"Text {i} " * (i % 5) for i in range(3 * SLICE_ROWS + 5)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    rows = decode_ids(encode_texts(docs, piece_file), piece_file, output="decoded").collect()
    ids = SentencePieceProcessor(model_file=piece_file).encode(texts)
    assert sorted((row["doc_id"], row["ids"], row["decoded"]) for row in rows) == list(zip(range(len(texts)), ids, texts))
