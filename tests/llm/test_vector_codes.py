"""Vector codes equal those of Lloyd's rounds that compare every part with every entry."""

from __future__ import annotations

import math

import numpy as np
import pytest

from reelscope.llm.vector_codes import assign, codebook_digest, compress_vectors, vector_code_report


def plain(rows: list[tuple], parts: int, entries: int, rounds: int, scale: int) -> tuple[list[tuple], list[np.ndarray]]:
    """(key, entries, distances) by full comparison in every round."""
    rows = sorted(rows, key=lambda r: r[0])
    whole = np.array([[math.floor(scale * x) for x in v] for _, v in rows], np.int64)
    cut = np.split(whole, parts, axis=1)
    books = [p[:entries].copy() for p in cut]

    def nearest(p, book):
        away = ((p[:, None] - book[None]) ** 2).sum(2)
        return away.argmin(1), away.min(1)
    for _ in range(rounds):
        for p, book in zip(cut, books):
            held, _ = nearest(p, book)
            for k in range(len(book)):
                if (held == k).any():
                    book[k] = p[held == k].sum(0) // (held == k).sum()
    found = [nearest(p, book) for p, book in zip(cut, books)]
    return [(key, [int(h[k]) for h, _ in found], [int(d[k]) for _, d in found]) for k, (key, _) in enumerate(rows)], books


@pytest.mark.parametrize("spread", [3, 1000])
def test_equals_full_comparison(spark, spread):
    """A small spread makes many equal distances, so ties count."""
    made_up = np.random.default_rng(spread).integers(-spread, spread, (400, 8)) / 4
    rows = [(k, v) for k, v in zip(np.random.default_rng(1).permutation(400).tolist(), made_up.tolist())]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    coded, books = compress_vectors(df, parts=2, entries=16, rounds=3, scale=4)
    expected, plain_books = plain(rows, 2, 16, 3, 4)
    assert sorted((r.vec_id, r.entries, r.distances) for r in coded.collect()) == expected
    assert all((a == b).all() for a, b in zip(books, plain_books))


def test_parts_of_unmoved_entries_meet_moved_ones_only():
    parts, book = np.array([[0], [4], [9]]), np.array([[0], [10], [2]])
    held, away = assign(parts, book, np.ones(3, bool), None, None)
    assert held.tolist() == [0, 2, 1] and away.tolist() == [0, 4, 1]
    moved = np.array([[0], [10], [4]])
    # The second entry lies about its place: it did not move, so nobody but its own parts may look at it.
    held, away = assign(parts, moved, np.array([False, False, True]), held, away)
    assert held.tolist() == [0, 2, 1] and away.tolist() == [0, 0, 1]


def test_equal_distance_goes_to_the_lower_moved_entry():
    parts = np.array([[0]])
    held, away = assign(parts, np.array([[2], [-2]]), np.array([True, False]), np.array([1]), np.array([4]))
    assert held.tolist() == [0] and away.tolist() == [4]


def test_unusable_vectors_and_clashing_columns(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, 0.25], None, 7), (1, [0.5, 0.25], None, 7), (2, None, 1, 7), (3, [None, 1.0], 1, 7), (4, [nan, 1.0], 1, 7),
            (5, [inf, 1.0], 1, 7), (6, [1e30, 1.0], 1, 7), (7, [], 1, 7), (8, [1.0, 2.0, 3.0], 1, 7), (9, [1.0, 2.0], 3, 7)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, entries int")
    coded, books = compress_vectors(df, parts=2, entries=4)
    assert sorted((r.vec_id, r.distances) for r in coded.collect()) == [(1, [0, 0]), (1, [0, 0]), (9, [0, 0])]
    assert [b.tolist() for b in books] == [[[512], [512], [1024]], [[256], [256], [2048]]]
    assert len(codebook_digest(books)) == 64


def test_report_of_labels_and_empty_table(spark):
    rows = [(k, [float(k % 3)] * 4, None if k % 2 else 1) for k in range(300)]
    report = vector_code_report(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    found = report.collect()
    assert len(found) == 300 and all(len(r.code) == 8 and r.error == 0 and r.label_error == 0 for r in found)
    assert vector_code_report(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).collect() == []
