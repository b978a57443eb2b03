"""Codebooks and codes against a plain version in whole numbers of any size."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest

from tessera.llm import vector_codes


def plain(rows: list[tuple], width: int, parts: int, entries: int, rounds: int) -> tuple[list, list]:
    """(vec_id, label, codes, error) and the codebooks for rows of vec_id, vector and label."""
    whole = [(i, [math.floor(1024 * x) for x in v] + [0] * (width - len(v)), label) for i, v, label in rows]
    size = width // parts
    cut = [[v[p * size : (p + 1) * size] for p in range(parts)] for _, v, _ in whole]
    first = sorted(range(len(whole)), key=lambda at: (whole[at][0] is None, whole[at][0] or 0, whole[at][1]))[:entries]
    books = [[cut[at][p] for at in first] for p in range(parts)]

    def nearest(piece, book):
        return min((sum((a - b) ** 2 for a, b in zip(piece, entry)), at) for at, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for pieces in cut:
                members.setdefault(nearest(pieces[p], book)[1], []).append(pieces[p])
            books[p] = [[sum(c) // len(members[at]) for c in zip(*members[at])] if at in members else e for at, e in enumerate(book)]
    found = [[nearest(pieces[p], books[p]) for p in range(parts)] for pieces in cut]
    return [(i, label, [at for _, at in f], sum(d for d, _ in f)) for (i, _, label), f in zip(whole, found)], books


@pytest.mark.parametrize("spread", [0.2, 20000.0])
def test_codes_equal_plain_version(spark, monkeypatch, spread):
    monkeypatch.setattr(vector_codes, "BLOCK_ROWS", 8)
    rng = random.Random(3)
    centres = [[rng.gauss(0, spread) for _ in range(10)] for _ in range(5)]
    rows = [(i * 3, [x + rng.gauss(0, spread / 20) for x in rng.choice(centres)], i % 4 or None) for i in range(300)]
    rows = [(i, [max(-30000.0, min(30000.0, x)) for x in v], label) for i, v, label in rows]
    rows += [(1000 + i, rows[5][1], 7) for i in range(60)] + [(3, rows[0][1], 1), (9, [0.5, -0.5], 2), (None, rows[1][1], 2), (2000, [], 2)]
    odd = [(1, None, 1), (2, [1.0, None], 1), (4, [float("nan")] * 10, 1), (5, [float("-inf")] * 10, 1)]
    frame = spark.createDataFrame([(*row, "x") for row in rows + odd], "vec_id long, embedding array<double>, label int, row string")
    got, books = vector_codes.compress(frame, parts=4, entries=16, rounds=3)
    expected, plain_books = plain(rows, 12, 4, 16, 3)
    assert books.tolist() == plain_books
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, expected))


def test_few_and_no_vectors(spark):
    frame = spark.createDataFrame([(0, [1.0, 2.0], "a"), (1, [1.0, 2.5], None)], "vec_id long, embedding array<float>, label string")
    got, books = vector_codes.compress(frame)
    assert books.shape == (4, 2, 1)
    assert sorted(map(tuple, got.collect())) == [(0, "a", [0, 0, 0, 0], 0), (1, None, [0, 1, 0, 0], 0)]
    got, books = vector_codes.compress(frame.limit(0))
    assert got.count() == 0 and books.shape[1] == 0


def test_neighbours_on_the_curve_are_neighbours_in_space():
    for dimensions, bits in ((2, 3), (3, 2), (4, 2)):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
        keys = vector_codes.hilbert_keys(cells, bits)
        assert sorted(keys) == list(range(len(cells)))
        assert np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1).max() == 1
