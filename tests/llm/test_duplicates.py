"""Near-duplicate documents, lines and passages against brute force."""

from __future__ import annotations

from collections import Counter

import numpy as np

from tessera.llm import neighbours, passages
from tessera.llm.components import connected_components
from tessera.llm.lines import drop_repeated_lines
from tessera.llm.near_duplicates import join_similar, keep_one_of_each
from tessera.llm.passages import compact_windows, find_repeated_passages
from tests.llm.samples import DOCUMENT, documents, prose, words


def _texts():
    base = prose(1, 200)
    near = [" ".join(base[:k] + ["changed"] + base[k + 1 :]) for k in range(10, 190, 12)]
    odd = [None, "", " .,", "one", "One.", "two words", (None, "no id here at all"), (None, "no id here at all"), (3, "one")]
    return [" ".join(base), " ".join(base).upper(), *near, *[" ".join(prose(s, 120)) for s in range(2, 12)], *odd]


def _links(texts):
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := words(t)) else set() for t in texts]
    return [sum(1 for j, b in enumerate(sets) if i != j and a and b and len(a & b) >= 0.8 * len(a | b)) for i, a in enumerate(sets)]


def test_links_equal_brute_force_with_blocks_of_any_size(spark, monkeypatch):
    docs = documents(spark, _texts())
    texts = [r.text for r in docs.collect()]
    for block in (1000, 4):
        monkeypatch.setattr(neighbours, "BLOCK", block)
        got = join_similar(docs).collect()
        assert sorted(r.n_links for r in got) == sorted(_links(texts))
        assert {r.class_id for r in got if r.doc_id is not None and r.doc_id < 17 and r.doc_id != 3} == {0}


def test_one_row_of_each_class_stays_with_its_columns(spark):
    docs = documents(spark, _texts()).withColumnsRenamed({"source": "component"})
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    got = Counter((r.doc_id, r.text) for r in kept.collect())
    assert got[(0, " ".join(prose(1, 200)))] == 1
    assert got[(None, "no id here at all")] == 1
    assert sum(n for (_, text), n in got.items() if not words(text)) == 3
    assert sum(got.values()) == 1 + 10 + 3 + 3  # prose, others, wordless, short ones


def test_empty_table_has_no_duplicates(spark):
    none = spark.createDataFrame([], DOCUMENT)
    assert join_similar(none).count() == keep_one_of_each(none).count() == 0
    assert find_repeated_passages(none).count() == drop_repeated_lines(none).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 200)]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


def test_first_of_similar_lines_stays(spark):
    line = " ".join(prose(5, 30))
    rows = [f"{line}\nown line of the first", f"{line.upper()}\n\n{line}!\nown words, second text", None, "", "x", "x"]
    got = {r.doc_id: (r.text, r.n_dropped) for r in drop_repeated_lines(documents(spark, rows)).collect()}
    assert got == {
        0: (rows[0], 0), 1: ("\nown words, second text", 2), 2: (None, 0), 3: ("", 0), 4: ("x", 0), 5: ("", 1),
    }


def test_compact_windows_cover_every_run_once():
    values = np.random.default_rng(3).integers(0, 1 << 60, 300, dtype=np.uint64) << np.uint64(3)
    windows = compact_windows(values, np.array([0, 300]), 20)
    for start in range(300 - 19):
        least = start + int(np.argmin(values[start : start + 20]))
        assert [c for left, c, right in windows if left <= start and start + 19 <= right and start <= c < start + 20] == [least]


def test_repeated_passages_are_found_where_they_stand(spark):
    shared = prose(9, 60)
    rows = [" ".join(prose(20, 80) + shared + prose(21, 40)), " ".join(prose(22, 10) + shared), " ".join(prose(23, 150)), " ".join(shared[:30]), None, ""]
    got = sorted(map(tuple, find_repeated_passages(documents(spark, rows)).collect()))
    assert [(d, o) for d, _, _, o in got] == [(0, 1), (1, 0)]
    for (_, first, last, _), start in zip(got, (80, 10)):
        assert abs(first - start) <= 5 and abs(last - start - 59) <= 5
    equal = find_repeated_passages(documents(spark, [rows[2]] * 3)).collect()
    assert sorted(map(tuple, equal)) == [(0, 0, 149, 2), (1, 0, 149, 0), (2, 0, 149, 0)]


def test_runs_scattered_over_another_document_are_no_passage(spark):
    shared, scattered = prose(31, 60), prose(30, 50)
    pieces = [word for i in range(0, 45, 2) for word in prose(100 + i, 60) + scattered[i : i + 6]]
    rows = [" ".join(shared + prose(32, 300) + scattered + prose(33, 50)), " ".join(shared + prose(34, 300) + pieces)]
    got = find_repeated_passages(documents(spark, rows)).collect()
    assert sorted((r.doc_id, r.first_word, r.other_id) for r in got) == [(0, 0, 1), (1, 0, 0)]
    assert all(59 <= r.last_word <= 64 for r in got)


def test_passages_of_documents_without_id(spark):
    shared = " ".join(prose(35, 60))
    rows = [(None, f"{shared} {' '.join(prose(36, 40))}"), (2**60 + 1, f"{shared} {' '.join(prose(37, 40))}")]
    got = find_repeated_passages(documents(spark, rows)).collect()
    assert {(r.doc_id, r.other_id) for r in got} == {(None, 2**60 + 1), (2**60 + 1, None)}


def _repeating(texts, share=0.8 * 2 / 1.8, width=46):
    """Texts with a stretch of 50 words whose runs of five words mostly stand in one other text."""
    runs = [[tuple(w[i : i + 5]) for i in range(len(w) - 4)] for w in map(words, texts)]
    sets = [set(r) for r in runs]

    def repeats(run, other):
        hits = np.cumsum([0] + [x in other for x in run])
        return (hits[width:] - hits[:-width] >= share * width).any()

    return {i for i, run in enumerate(runs) if any(i != j and len(other & sets[i]) > 30 and repeats(run, other) for j, other in enumerate(sets))}


def test_short_passages_are_found_exact_or_near(spark):
    texts = []
    for i in range(80):
        shared = prose(1000 + i, 50 + i % 11)
        near = shared[:25] + ["changed"] + shared[26:] if i % 2 else shared
        texts += [" ".join(prose(2000 + i, 40) + shared + prose(3000 + i, 40)), " ".join(prose(4000 + i, 30) + near + prose(5000 + i, 60))]
    assert {r.doc_id for r in find_repeated_passages(documents(spark, texts)).collect()} == _repeating(texts) == set(range(160))


def test_every_text_of_a_signature_is_compared(spark, monkeypatch):
    common, texts = prose(7, 40), []
    for i in range(60):
        own = prose(6000 + i // 2, 10)
        texts.append(" ".join(prose(7000 + i, 50) + common + own + prose(8000 + i, 50)))
    for block in (256, 9):
        monkeypatch.setattr(passages, "BLOCK", block)
        got = {r.doc_id: r.other_id for r in find_repeated_passages(documents(spark, texts)).collect()}
        assert got == {i: i ^ 1 for i in range(60)}
