"""Exact search against brute force, and token files through a round trip."""

from __future__ import annotations

import math
import os
import random
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tessera.llm import vector_search
from tessera.llm.token_files import Encoder, read_document, read_tokens, write_tokens
from tests.llm.samples import DOCUMENT, documents, prose


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 70)
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 10)
    rng = random.Random(4)
    rows = [(i, [rng.gauss(0, 0.3) for _ in range(24)]) for i in range(300)]
    rows += [(300 + i, rows[7][1]) for i in range(20)] + [(10, rows[3][1]), (400, [0.5, -0.5])]
    odd = [(410, None), (420, [1.0, None]), (430, [float("nan")] * 24), (440, [float("inf")] * 24), (None, [0.1] * 24)]
    got = vector_search.search(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), "vec_id % 10 = 0")
    whole = [(i, [math.floor(256 * x) for x in v] + [0] * (24 - len(v))) for i, v in rows]
    expected = []
    for at, (query, q) in enumerate(whole):
        if query % 10 == 0:
            scores = sorted((-sum(a * b for a, b in zip(q, v)), i) for other, (i, v) in enumerate(whole) if other != at)
            expected += [(query, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)]
    assert sorted(map(tuple, got.collect())) == sorted(expected)
    assert got.count() == len(expected)
    assert sorted(r.score for r in got.select("score").collect()) == sorted(score for *_, score in expected)


def test_search_with_few_rows(spark):
    rows = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in vector_search.search(rows, "vec_id = 0").collect()] == [(0, 1, 1, 256 * 512)]
    assert vector_search.search(rows.limit(0), "vec_id = 0").count() == 0


def test_token_files_round_trip(spark, tmp_path):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    odd = ["", None, " ", "  a   b \n\n c\t d ", "don't  stop  x\x1c y\x85 z", "É 日本 😀  12 345", "<|endoftext|> a", "a" * 5000]
    docs = documents(spark, [*odd, *[" ".join(prose(s, 80)) for s in range(60)], (None, "no id"), (2, "same id")])
    path = str(tmp_path / "tokens")
    write_tokens(docs, path, file)
    tokenizer = Tokenizer.from_file(file)
    ids = {(r.doc_id, r.text): tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0] for r in docs.collect()}
    got = sorted(read_tokens(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((i for i, _ in ids), key=lambda i: -1 if i is None else i)
    assert sorted(np.frombuffer(r.ids, "<u4").tolist() for r in got) == sorted(ids.values())
    assert all(a.start + a.n_tokens == b.start for a, b in zip(got, got[1:])) and got[0].start == 0
    assert all(r.ids_crc32 == zlib.crc32(r.ids) and len(r.ids) == 4 * r.n_tokens for r in got)
    assert [x.tolist() for x in read_document(spark, path, 20)] == [ids[(20, " ".join(prose(12, 80)))]]


def test_no_documents_give_no_tokens(spark, tmp_path):
    write_tokens(spark.createDataFrame([], DOCUMENT), str(tmp_path / "none"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert read_tokens(spark, str(tmp_path / "none")).count() == 0


def test_new_pieces_are_encoded_many_at_a_time():
    """The ids are those of whole texts, though the tokenizer gets few strings."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    odd = ["", None, " ", " a", "a ", " a b ", "a  b", "x\x85 y", "x\x1c y", "a\n b", "é\u00a0 É 日本 1 2", "a <|endoftext|> b<|endoftext|> c", "don't 's"]
    texts = [*odd, *[" ".join(prose(s, 500)) for s in range(20)]]
    encoder, given = Encoder(tokenizer.to_str()), []

    class Counting:
        def encode_batch_fast(self, strings, **options):
            given.extend(strings)
            return tokenizer.encode_batch_fast(strings, **options)

    encoder.tokenizer = Counting()
    got = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode_all(pa.array(texts))]
    assert got == [tokenizer.encode(text or "", add_special_tokens=False).ids + [0] for text in texts]
    assert len(encoder.known) > 3000 and len(given) < 100
