"""Token alignment against a plain walk over both token sequences. The texts are made up for these tests."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor, SentencePieceTrainer
from tokenizers import Tokenizer

from rancor.llm.jobs import align_document_tokens
from rancor.llm.token_alignment import BATCH_CHARS, Vocabularies, align, shared_cuts, vocabularies

TEXTS = [None, "", " ", "Hello, World! It's 3.14", "naïve ÉTÉ straße Σίσυφος", "a  b \x00 \x1c c\r\n\n", "<|endoftext|> <s> x",
         "emoji 🙂🙂 don't!!?", "a lower ▁ bar", "漢字かな交じり文" * 50, "long " * 3000, "unbroken" * 2000, "same text", "same text",
         "x" * (BATCH_CHARS // 20), "  two  spaces   three"]


def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.sets(st.integers(1, 30)), st.sets(st.integers(1, 30))), max_size=5))
def test_every_shared_end_is_found(texts):
    ends_a, ends_b, last, offset = [], [], [], 0
    for a, b in texts:
        ends_a += sorted(offset + x for x in a | {31})
        ends_b += sorted(offset + x for x in b | {31})
        last.append(len(ends_a) - 1)
        offset += 31
    cuts = shared_cuts(np.array(ends_a, int), np.array(ends_b, int), np.array(last, int))
    assert cuts.tolist() == [i for i, end in enumerate(ends_a) if end in ends_b]


@pytest.fixture(scope="module")
def tokenizers():
    byte_level = Tokenizer.from_file(files()[0])
    byte_level.encode_special_tokens = True
    return byte_level, SentencePieceProcessor(model_file=files()[1])


def plain_groups(text, tokenizers):
    """[(A ids, B ids)] by walking both sequences side by side."""
    both = vocabularies(*files())
    a = tokenizers[0].encode(" " + text, add_special_tokens=False).ids
    b = tokenizers[1].encode(text)
    spelled = f" {text}".encode()
    if not text or any(b"".join(names[i] for i in ids) != spelled for names, ids in ((both.bytes_a, a), (both.bytes_b, b))):
        return []
    groups, group, lead, b = [], ([], []), 0, b[::-1]
    for i in a:
        group[0].append(i)
        lead += len(both.bytes_a[i])
        while lead > 0:
            group[1].append(b.pop())
            lead -= len(both.bytes_b[group[1][-1]])
        if lead == 0:
            groups.append(group)
            group = ([], [])
    return groups


def test_each_distinct_word_is_encoded_once():
    class Watched(Vocabularies):
        def tokens(self, words):
            seen.extend(words)
            return super().tokens(words)

    seen = []
    found = align(["one two one", "two  two", "", "one"], Watched(*files()))
    assert seen == ["one", "two", "two  two"]
    assert [n > 0 for n in found["n_a"].to_pylist()] == [True, True, False, True]


def test_pieces_may_span_words(tmp_path):
    SentencePieceTrainer.train(
        sentence_iterator=iter(["of the day", "of the sea", "of the sun"] * 20), model_prefix=str(tmp_path / "spanning"),
        vocab_size=40, model_type="bpe", split_by_whitespace=False, hard_vocab_limit=False, minloglevel=2)
    both = Vocabularies(files()[0], str(tmp_path / "spanning.model"))
    found = align(["of the sea"], both)
    assert found["n_b"].to_pylist() == [len(both.pieces.encode("of the sea"))]
    assert found["n_b"][0].as_py() < 3


def expected_rows(texts, tokenizers):
    all_groups = [plain_groups(text or "", tokenizers) for text in texts]
    counts = Counter((a[-1], b[-1]) for groups in all_groups for a, b in groups)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    for groups in all_groups:
        pairs = [(a[-1], b[-1]) for a, b in groups]
        line = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        yield (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(pairs),
               sum(counts[pair] == highest[pair[1]] for pair in pairs), sum(counts[pair] for pair in pairs),
               hashlib.sha256(line.encode()).hexdigest() if line else "")


def test_texts_of_all_kinds_equal_the_plain_walk(spark, scratch, tokenizers):
    table = [(i if i % 5 else None, text, "x") for i, text in enumerate(TEXTS)]
    spark.createDataFrame(table, "doc_id long, text string, groups string").write.parquet(f"{scratch}/documents.parquet")
    found = Counter(map(tuple, align_document_tokens(spark, scratch).collect()))
    assert found == Counter((row[0], *figures) for row, figures in zip(table, expected_rows(TEXTS, tokenizers)))


def test_whole_table_equals_the_plain_walk(spark, sf0001, tokenizers):
    rows = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    expected = {row.doc_id: figures for row, figures in zip(rows, expected_rows([row.text for row in rows], tokenizers))}
    assert {row[0]: tuple(row)[1:] for row in align_document_tokens(spark, sf0001).collect()} == expected


def test_empty_table(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    assert align_document_tokens(spark, scratch).isEmpty()
