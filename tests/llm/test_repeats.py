"""Repeated passages equal those of a plain comparison of all windows."""

from __future__ import annotations

import random

import pytest

from reelscope.llm.repeats import find_repeats, remove_repeats


def expected(rows: list[tuple[int | None, str | None]], width: int) -> list[tuple]:
    """Every window is looked up among all windows; ids are distinct."""
    first: dict[tuple, tuple] = {}
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        found = (text or "").encode().split()
        for at in range(len(found) - width + 1):
            first.setdefault(tuple(found[at:at + width]), (doc_id, at))
    out = []
    for doc_id, text in rows:
        found = (text or "").encode().split()
        gone = set()
        for at in range(len(found) - width + 1):
            if first[tuple(found[at:at + width])] != (doc_id, at):
                gone |= set(range(at, at + width))
        out.append((doc_id, len(found), len(gone), b" ".join(w for k, w in enumerate(found) if k not in gone).decode()))
    return sorted(out, key=repr)


def made_up_rows(seed: int) -> list[tuple[int | None, str | None]]:
    """Made-up texts from few words, so that passages repeat within and across them."""
    pick = random.Random(seed)
    words = ["a", "b", "é", "D,", "x1"]
    base = [" ".join(pick.choice(words) for _ in range(pick.randint(0, 60))) for _ in range(25)]
    rows = []
    for k in range(200):
        found = pick.choice(base).split()
        if found and pick.random() < 0.5:
            found[pick.randrange(len(found))] = pick.choice(words)
        rows.append((k * 7 % 200, pick.choice([" ", "  ", "\n"]).join(found)))
    return rows + [(None, base[0] + " " + base[1]), (900, None), (901, ""), (902, " \t"), (903, "a " * 5000), (904, "b " * 300 + "a " * 400)]


@pytest.mark.parametrize("width", [20, 5])
def test_equals_plain_comparison(spark, width):
    rows = made_up_rows(width)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert sorted((tuple(r) for r in remove_repeats(docs, width).collect()), key=repr) == expected(rows, width)


def test_bucket_spread_over_many_batches(spark):
    """A passage's windows stay known while its bucket is read in small pieces."""
    passage = " ".join(f"w{k}" for k in range(30))
    rows = [(k, f"{passage} own{k} {passage if k % 9 == 0 else ''}") for k in range(150)]
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "7")
    try:
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(20)
        assert sorted((tuple(r) for r in remove_repeats(docs).collect()), key=repr) == expected(rows, 20)
    finally:
        spark.conf.set(size, before)


def test_copies_of_a_row_count_as_one_document(spark):
    text = " ".join(f"w{k}" for k in range(25))
    docs = spark.createDataFrame([(1, text), (1, text), (1, "x " + text), (2, text)], "doc_id long, text string").coalesce(1)
    removed = sorted((r.doc_id, r.n_words, r.n_removed) for r in remove_repeats(docs).collect())
    # Of the two texts with id 1, the one that counts as earlier stays whole.
    assert removed in ([(1, 25, 0), (1, 25, 0), (1, 26, 25), (2, 25, 25)], [(1, 25, 25), (1, 25, 25), (1, 26, 0), (2, 25, 25)])


def test_empty_table_and_clashing_columns(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeats(empty).collect() == [] and find_repeats(empty).collect() == []
    extra = spark.createDataFrame([(1, "a b", 5, "x")], "doc_id long, text string, first int, text_hash string")
    assert [tuple(r) for r in remove_repeats(extra).collect()] == [(1, 2, 0, "a b")]
