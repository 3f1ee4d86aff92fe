"""Packing, mixing, token files, fingerprints and search against plain versions on made-up rows."""

import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from reelscope.llm import fingerprints, mixing, packing, token_files, top_k
from reelscope.llm.tokens import TextEncoder

TEXTS = [
    "A plain text.", None, "", "two  spaces and\n\nlines \n here", "  starts wide", "a\tb\x00c d", "don't stop İstanbul ΣΑΣ é",
    "日本語 のテキスト and 😀 signs", "<|endoftext|> is text", "word " * 3000, "A plain text.", "x"]


@pytest.fixture(scope="module")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def _docs(spark):
    rows = [(i, t, f"s{i % 3}" if i % 4 else None, "extra") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (None, "no id", "s1", "extra"), rows[0]], "doc_id long, text string, source string, length string")


def _plain(tokenizer, text):
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_words_give_the_ids_of_whole_texts(tokenizer_dir, name):
    path = os.path.join(tokenizer_dir, name)
    plain = Tokenizer.from_file(path)
    got = TextEncoder(path).encode(TEXTS)
    assert [g + b"\x02\0\0\0" for g in got] == [_plain(plain, t) for t in TEXTS]


def test_packing_holds_every_id_once(spark, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    rows = packing.pack_documents(_docs(spark), path, capacity=64).toPandas()
    plain = Tokenizer.from_file(path)
    for i, text in enumerate(TEXTS[1:], 1):
        ids, parts = _plain(plain, text), rows[rows.doc_id == i].sort_values("piece")
        assert parts.start.tolist() == (parts.length.cumsum() - parts.length).tolist() and parts.length.sum() * 4 == len(ids)
        assert [zlib.crc32(ids[4 * a:4 * (a + n)]) for a, n in zip(parts.start, parts.length)] == parts.ids_crc32.tolist()
    for _, one in rows.sort_values("offset").groupby("sequence_id"):
        assert one.length.sum() <= 64 and one.offset.tolist() == (one.length.cumsum() - one.length).tolist()
    assert packing.pack_documents(_docs(spark).limit(0), path).count() == 0


def test_packing_keeps_the_training_order(spark, tokenizer_dir, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_PIECES", 50)
    docs = spark.createDataFrame([(i, "word " * (1 + i % 90), 1_000 - i) for i in range(400)], "doc_id long, text string, turn long")
    rows = packing.pack_documents(docs, os.path.join(tokenizer_dir, "byte_bpe_50k.json"), capacity=64, order="turn").toPandas()
    rows = rows.assign(turn=1_000 - rows.doc_id).sort_values(["turn", "piece"], ignore_index=True)
    shard = rows.index // 50
    assert (rows.groupby(shard).sequence_id.min()[1:].to_numpy() > rows.groupby(shard).sequence_id.max()[:-1].to_numpy()).all()
    means = rows.assign(at=rows.index).groupby("sequence_id")["at"].mean()
    assert means.is_monotonic_increasing


def test_due_times_follow_the_words_used(spark):
    # Two long documents hold most of the only source, whose rate rises from 0.5 to 1.5.
    sizes = [3_000, 2_000, *[10] * 200]
    docs = spark.createDataFrame([(i, "w " * n, "a") for i, n in enumerate(sizes)], "doc_id long, text string, source string")
    rows = mixing.mixture(docs).toPandas().sort_values("first_due", ignore_index=True)
    used = (rows["size"].cumsum() - rows["size"]) / rows.target
    assert (0.5 * rows.first_due + 0.5 * rows.first_due**2).to_numpy() == pytest.approx(used.to_numpy())


def test_training_positions_follow_the_schedule(spark):
    # Source "a" is used more and more, "c" less and less.
    docs = spark.createDataFrame([(i, f"some words {i}", "abc"[i % 3]) for i in range(900)], "doc_id long, text string, source string")
    mix = mixing.training_order(docs).toPandas().sort_values("training_position")
    half = len(mix) // 2
    early, late = Counter(mix.source[:half]), Counter(mix.source[half:])
    assert mix.training_position.is_unique and early["a"] < late["a"] and early["c"] > late["c"]


def test_genetic_packing_is_close_to_the_bound():
    lengths = np.random.default_rng(5).integers(1, 1024, 2_000)
    bins = packing.pack(lengths)
    assert sorted(i for b in bins for i in b) == list(range(2_000)) and max(lengths[b].sum() for b in bins) <= 1024
    assert len(bins) <= 1.01 * lengths.sum() / 1024 + 1


def test_token_files_round_trip(spark, tokenizer_dir, scratch_dir, monkeypatch):
    monkeypatch.setattr(token_files, "SHARD_BYTES", 200)
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    shards = token_files.write_token_files(_docs(spark), path, f"{scratch_dir}/ids")
    rows = token_files.read_token_files(shards).toPandas().sort_values("start")
    assert rows.start.tolist() == (rows.n_tokens.cumsum() - rows.n_tokens).tolist() and len(rows) == len(TEXTS) + 2
    plain = Tokenizer.from_file(path)
    assert rows.ids_crc32.tolist() == [zlib.crc32(_plain(plain, t)) for t in ["no id", TEXTS[0], *TEXTS]]
    where = next(r for r in shards.collect() if r.first_id is not None and r.first_id <= 9 <= r.last_id)
    assert token_files.TokenShard(where.path).get(9).tobytes() == _plain(plain, TEXTS[9])
    assert token_files.TokenShard(where.path).get(12345) is None


def test_perfect_hash_is_minimal():
    keys = np.unique(np.random.default_rng(1).integers(-2**62, 2**62, 20_000))
    table = token_files.PerfectHash.build(keys)
    assert np.array_equal(np.sort(table.find(keys)), np.arange(len(keys)))
    assert np.array_equal(table.find(keys[:3]), table.find(keys)[:3])


def test_mixture_meets_targets(spark):
    docs = spark.createDataFrame(
        [(i, "w " * (1 + i % 7), ("a", "b", "c", None)[min(i % 11, 3)]) for i in range(4_000)] + [(None, None, "b")],
        "doc_id long, text string, source string")
    rows = mixing.mixture(docs).toPandas()
    total, weights = rows["size"].sum(), {"a": 5, "b": 2, "c": 1, None: 5}
    sizes = Counter()
    for r in docs.collect():
        sizes[r.source] += len((r.text or "").split())
    expected, capped = {}, set()
    while True:  # share again what exceeds twice a source's size
        left = 1.5 * total - sum(2 * sizes[s] for s in capped)
        expected = {s: 2 * sizes[s] if s in capped else left * weights[s] / sum(weights[o] for o in sizes if o not in capped) for s in sizes}
        more = {s for s in sizes if expected[s] > 2 * sizes[s] + 1e-6}
        if not more:
            break
        capped |= more
    source_of = {r.doc_id: r.source for r in docs.collect()}
    for source, part in rows.groupby(rows.doc_id.map(lambda i: source_of[None if i != i else int(i)] or "none")):
        target = expected[None if source == "none" else source]
        assert part.target.tolist() == pytest.approx([target] * len(part)) and abs(part.taken.sum() - target) < 0.02 * target + 10
    assert (rows.taken <= 2 * rows["size"]).all()
    planned = mixing.planned_copies(docs).agg({"_copies": "sum"}).first()[0]
    assert mixing.training_order(docs).count() == planned


def test_short_documents_make_up_for_long_ones(spark):
    sizes = [("a", 5_000)] * 9 + [("a", 10)] * 2_000 + [("b", 3_000)] * 9 + [("c", 40_000)] * 3 + [("c", 7)] * 900 + [("d", 90_000)]
    docs = spark.createDataFrame([(i, "w " * n, s) for i, (s, n) in enumerate(sizes)], "doc_id long, text string, source string")
    rows = mixing.mixture(docs, weights=(1.0, 3.0, 4.0, 2.0), budget=0.9).toPandas()
    assert len(rows) == len(sizes) and (rows.taken <= 2 * rows["size"]).all()
    for source, part in rows.groupby(rows.doc_id.map(lambda i: sizes[i][0])):
        shortest = part["size"].min()
        assert abs(part.taken.sum() - part.target.iloc[0]) <= shortest / 2, source


def test_fingerprints_follow_the_next_document(spark):
    texts = ["", "alpha beta gamma delta " * 3, None, "alpha beta gamma delta " * 3, "one two three four five six seven eight"]
    docs = spark.createDataFrame([(10 * i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id // 10: r for r in fingerprints.fingerprint_edits(docs).collect()}
    for i, text in enumerate(texts):
        text, after = text or "", texts[(i + 1) % len(texts)] or ""
        cut = len(text) // 4
        assert got[i].edited_sha256 == hashlib.sha256((text[:len(text) - cut] + after[:cut]).encode()).hexdigest()
    assert got[1].fingerprint == got[3].fingerprint != got[4].fingerprint
    assert fingerprints.fingerprint_edits(docs.limit(0)).count() == 0


def test_search_equals_all_scores(spark):
    rng = np.random.default_rng(7)
    rows = [(i, [float(x) for x in rng.normal(0, 0.2, 8).round(1)]) for i in range(300)]
    odd = [(300, None), (301, [0.1, None]), (302, [float("nan")] * 8), (303, [float("inf")] * 8), (None, [1.0] * 8)]
    got = top_k.nearest_embeddings(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")).collect()
    whole = np.floor(64 * np.array([v for _, v in rows], np.float32).astype(float)).astype(int)
    expected = []
    for q in range(0, 300, 20):
        scores = whole @ whole[q]
        best = [j for j in np.lexsort((np.arange(300), -scores)) if j != q][:20]
        expected += [(q, k + 1, j, scores[j]) for k, j in enumerate(best)]
    assert sorted(map(tuple, got)) == expected


def test_fingerprints_of_ids_far_apart(spark):
    rows = [(-2**63, "one two three four five"), (2**63 - 1, "six seven eight nine ten"), (0, "one two three four five")]
    found = fingerprints.fingerprint_edits(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.doc_id for r in found) == [-2**63, 0, 2**63 - 1]
    edited = {r.doc_id: r.edited_sha256 for r in found}
    assert edited[0] == hashlib.sha256(b"one two three foursix s").hexdigest()
