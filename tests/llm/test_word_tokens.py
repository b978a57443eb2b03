"""Token ids word by word against whole texts encoded by the library, and back."""

from __future__ import annotations

import os

from tokenizers import Tokenizer

from tessera.llm import word_tokens
from tessera.llm.storage import stored
from tessera.llm.word_tokens import decode, encode, load_tokenizer
from tests.llm.samples import DOCUMENT, documents, prose

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = [
    "", None, " ", "  a   b \n\n c\t d ", "Don't  STOP x\x1c y\x85 z w\x0b\x0cv", "É é ́e 日本 ΣΑΣ Σ 😀  12 345",
    "<|endoftext|> a<|startoftext|>b <| endoftext|>", "a" * 5000, "\x00​﻿", "don' t 'S's 'll'", "İ ǅ ﬁ Å", "word " * 30000,
]


def test_round_trip_equals_whole_texts(spark):
    docs = documents(spark, [*ODD, *[" ".join(prose(s, 80)) for s in range(60)], (None, "no id"), (2, "same id")])
    docs = docs.withColumnRenamed("source", "words").withColumnRenamed("lang", "block").repartition(5)
    tokenizer = load_tokenizer(FILE)
    model = Tokenizer.from_file(FILE)
    ids = [(r.doc_id, model.encode(r.text or "", add_special_tokens=False).ids) for r in docs.collect()]
    expected = [(i, x, model.decode(x, skip_special_tokens=False)) for i, x in ids]
    got = decode(encode(docs, tokenizer), tokenizer)
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, expected))


def test_no_documents(spark):
    tokenizer = load_tokenizer(FILE)
    assert decode(encode(spark.createDataFrame([], DOCUMENT), tokenizer), tokenizer).count() == 0


def test_decode_keeps_columns(spark):
    tokenizer = load_tokenizer(FILE)
    coded = spark.createDataFrame([(1, None, "x"), (2, [], "y")], "doc_id long, ids array<int>, decoded string")
    assert sorted(map(tuple, decode(coded, tokenizer).collect())) == [(1, None, None), (2, [], "")]


def test_words_travel_packed(spark, monkeypatch):
    """What is kept of a block is smaller than its texts, and has a row for each group of words, not for each word."""
    kept = []

    def keep(rows, name):
        kept.append(stored(rows, name))
        return kept[-1]

    monkeypatch.setattr(word_tokens, "stored", keep)
    texts = [" ".join(prose(s, 2000)) for s in range(100)]
    assert encode(documents(spark, texts).coalesce(1), load_tokenizer(FILE)).count() == 100
    rows = kept[0].toArrow()
    assert rows.num_rows <= word_tokens.GROUPS + 1 and rows.nbytes < 0.6 * sum(map(len, texts))
