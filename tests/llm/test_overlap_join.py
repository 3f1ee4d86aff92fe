"""The similarity join against a comparison of all pairs, on small made-up texts."""

import random
import re
from itertools import combinations

import pytest

from reelscope.llm.overlap_join import link_similar


def _set(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))) if words else frozenset()


def _all_pairs(rows, width, percent):
    """doc_id -> (set size, smallest reachable id, number of direct links)."""
    sets = {i: _set(t, width) for i, t in rows}
    near = {i: set() for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            near[a].add(b), near[b].add(a)
    out = {}
    for i in sorted(sets):
        reach, todo = {i}, [i]
        while todo:
            for j in near[todo.pop()] - reach:
                reach.add(j), todo.append(j)
        out[i] = (len(sets[i]), min(reach), len(near[i]))
    return out


def _made_up_corpus(seed):
    """Families of edited copies of all lengths, a common line, repeats, and texts without words."""
    rng = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(400)]
    line, texts = " ".join(rng.choices(vocabulary, k=12)), []
    for length in (1, 3, 5, 7, 12, 25, 40, 90, 200, 700):
        for _ in range(3):
            base = rng.choices(vocabulary, k=length)
            for edits in (0, 0, 1, 2, 3, 5):
                copy = list(base)
                for _ in range(min(edits, length)):
                    copy[rng.randrange(length)] = rng.choice(vocabulary)
                texts.append(" ".join(copy) + (f"\n{line}" if rng.random() < 0.4 else ""))
    return list(enumerate(texts + [None, "", " \t\n", texts[5].upper()]))


@pytest.mark.parametrize("width,percent", [(4, 85), (5, 80)])
def test_equals_all_pairs(spark, width, percent):
    rows = _made_up_corpus(width)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in link_similar(docs, width, percent).collect()}
    assert got == _all_pairs(rows, width, percent)


def test_large_groups_are_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr("reelscope.llm.overlap_join.BLOCK_SHINGLES", 2_000)
    monkeypatch.setattr("reelscope.llm.overlap_join.LONG_LIST", 3)
    rng = random.Random(3)
    base = [f"w{k}" for k in range(120)]
    rows = []
    for i in range(90):
        copy = base[:rng.randint(80, 120)]
        for _ in range(rng.randint(0, 4)):
            copy[rng.randrange(len(copy))] = f"x{rng.randrange(50)}"
        rows.append((i, " ".join(copy)))
    got = {r.doc_id: (r.n_shingles, r.component_id, r.n_links)
           for r in link_similar(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85).collect()}
    assert got == _all_pairs(rows, 4, 85)


def test_odd_rows(spark):
    text = "one two three four five six seven eight"
    rows = [(None, text, 1), (3, text, 2), (3, text, 2), (3, "another text that is long enough to count", 3), (None, None, 4)]
    out = link_similar(spark.createDataFrame(rows, "doc_id long, text string, set_id int"))
    first = [(r.doc_id, r.component_id, r.is_first) for r in out.where("n_shingles = 4").orderBy("n_links", "doc_id").collect()]
    assert out.count() == 5
    assert first.count((3, 3, True)) >= 2 and (None, 3, False) in first
    empty = link_similar(spark.createDataFrame([], "doc_id long, text string"))
    assert empty.count() == 0
