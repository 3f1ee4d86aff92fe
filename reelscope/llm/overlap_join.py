"""Exact similarity join of documents on their word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches a
percentage.  Equal sets count as one.  The join has two steps:

1. *Blocking.*  Linked sets differ in at most ``d`` shingles, so when hashing
   deals each set's shingles to more than ``d`` segments, some segment holds the
   same shingles in both.  Sets that agree on a segment holding a rare shingle
   fall into one candidate group; sets with few rare shingles are also grouped by
   single ones.  No link lies outside a group.
2. *T-occurrence search* inside each group, over inverted lists from shingle to
   sets: the short lists are merged and counted, sets that can still reach the
   required overlap are looked up in the long lists by binary search (the
   division of DivideSkip), and those that reach it are links.

A large group is cut by set size into blocks of bounded weight; only pairs of
blocks whose sizes allow a link are searched, each in its own task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscope.llm import words as W
from reelscope.llm.tables import store
from reelscope.operators.components import connected_components

# Shingles in one searched block: bounds a task's memory, not the result.
BLOCK_SHINGLES = 2_000_000
# Inverted lists longer than this are looked up instead of merged.
LONG_LIST = 4_096
# Each family of segments serves set sizes within this ratio.
SIZE_RATIO = 1.4
# Families up to this size use single shingles (a prefix of each set in hash order) instead of segments.
SMALL_SET = 24
# Blocking leans on rare shingles.  Common ones are those that occur at least COMMON_COUNT times in one of
# SAMPLED_SETS sets; they are kept as marks in a table of fixed size.  Any such table gives the same links.
SAMPLED_SETS, COMMON_COUNT, MARK_BITS = 16, 3, 22


def _size_families(percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(upper set size, number of segments, uninformative segments allowed) per family."""
    upper, segments, spare = [], [], []
    top = SMALL_SET
    while top < 1 << 31:
        differ = top * (100 - percent) // percent
        low, extra = max(top / SIZE_RATIO, 1), 0
        if top > SMALL_SET:
            while True:  # room for segments that happen to hold no rare shingle, in sets where one in ten is common
                few = (differ + 1 + extra) * math.exp(-0.9 * low / (differ + 1 + extra))
                need = math.ceil(few + 2 * math.sqrt(few))
                if need <= extra or extra > differ:
                    break
                extra += max(1, (need - extra) // 8)
        upper.append(top)
        segments.append(differ + 1 + extra if top > SMALL_SET else 0)
        spare.append(extra)
        top = int(top * SIZE_RATIO) + 1
    return np.array(upper), np.array(segments), np.array(spare)


def _set_ids(row: np.ndarray, shingle: np.ndarray, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """(id, size) of each row's shingle set; equal sets have equal ids, an empty set has size 0."""
    size = np.bincount(row, minlength=n_rows)
    ids = np.zeros(n_rows, np.uint64)
    has = np.flatnonzero(size)
    if len(has):
        starts = (np.cumsum(size) - size)[has]
        ids[has] = W.mix(np.add.reduceat(W.mix(shingle + np.uint64(1)), starts) + size[has].astype(np.uint64))
    return ids.view(np.int64), size


def _is_common(shingle: np.ndarray, marks: np.ndarray) -> np.ndarray:
    return marks[(shingle >> np.uint64(64 - MARK_BITS)).astype(np.int64)]


def _segment_keys(row, shingle, common, size, ids, family, upper, segments, spare, percent):
    """(key, set id) rows of the sets ``family`` places in a family (-1: none)."""
    keep = family[row] >= 0
    row, shingle, common = row[keep], shingle[keep], common[keep]
    of = family[row]
    out_key, out_id = [], []
    count = np.where(family >= 0, segments[family], 0)
    base = np.cumsum(count) - count
    long = segments[of] > 0
    needs_prefix = (family >= 0) & (count == 0)
    if long.any():
        r, s = row[long], W.mix(shingle[long])
        cell = base[r] + (s % count[r].astype(np.uint64)).astype(np.int64)
        total = int(count.sum())
        useful = np.bincount(cell, ~common[long], total) > 0
        # Sums of 32-bit halves stay exact in doubles.
        low = np.bincount(cell, (s & np.uint64(0xFFFFFFFF)).astype(np.float64), total).astype(np.uint64)
        high = np.bincount(cell, (s >> np.uint64(32)).astype(np.float64), total).astype(np.uint64)
        owner = np.repeat(np.arange(len(count)), count)
        place = (np.arange(total) - base[owner]).astype(np.uint64)
        key = W.mix(W.mix(low + W.mix(high + place)) + upper[family[owner]].astype(np.uint64))
        out_key.append(key[useful])
        out_id.append(ids[owner[useful]])
        blank = np.bincount(owner[~useful], minlength=len(count))
        needs_prefix |= (count > 0) & (blank > spare[family])
    pick = needs_prefix[row]
    if pick.any():
        # Linked sets share a shingle among each one's first (size - required overlap + 1), rare ones first.
        r, s, c = row[pick], shingle[pick], common[pick]
        order = np.lexsort((s, c, r))
        r, s = r[order], s[order]
        n = np.bincount(r, minlength=len(size))
        rank = np.arange(len(r)) - (np.cumsum(n) - n)[r]
        first = rank < size[r] - (size[r] * percent + 99) // 100 + 1
        out_key.append(W.mix(W.mix(s[first] + np.uint64(7)) + upper[family[r[first]]].astype(np.uint64)))
        out_id.append(ids[r[first]])
    return out_key, out_id


def _sets(texts: pa.Array, width: int) -> Iterator[tuple]:
    for at, end, data, offsets in W.slices(texts):
        row, _, word = W.words(data, offsets)
        row, shingle = W.shingles(row, word, width, end - at)
        yield at, end, row, shingle, *_set_ids(row, shingle, end - at)


def shingle_set_ids(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, text_hash, set_id, n_shingles for every row of (doc_id, text)."""
    def run(batches):
        for b in batches:
            for at, end, _, _, ids, size in _sets(b.column(1), width):
                yield pa.RecordBatch.from_arrays(
                    [b.column(0)[at:end], b.column(2)[at:end], pa.array(ids), pa.array(size)],
                    ["doc_id", "text_hash", "set_id", "n_shingles"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", F.xxhash64("text")).mapInArrow(
        run, f"doc_id {kind}, text_hash long, set_id long, n_shingles long")


def _common_marks(docs: DataFrame, width: int) -> np.ndarray:
    """Marks at the hashes of shingles that many sets share."""
    def sampled(batches):
        for b in batches:
            for _, _, row, shingle, ids, _ in _sets(b.column(1), width):
                once = np.zeros(len(ids), bool)
                once[np.unique(ids, return_index=True)[1]] = True
                part = (once & (ids.view(np.uint64) % np.uint64(SAMPLED_SETS) == 0))[row]
                yield pa.RecordBatch.from_arrays([pa.array(shingle[part].view(np.int64))], ["shingle"])
    counted = docs.select("doc_id", "text").mapInArrow(sampled, "shingle long").groupBy("shingle").count()
    places = counted.where(F.col("count") >= COMMON_COUNT).select(
        F.shiftrightunsigned("shingle", 64 - MARK_BITS).cast("int").alias("place")).distinct()
    marks = np.zeros(1 << MARK_BITS, bool)
    # At most 2**MARK_BITS small numbers.
    marks[places.toArrow().column(0).to_numpy()] = True
    return marks


def _blocking_keys(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """(key, set_id): linked sets have at least one key in common."""
    packed_marks = np.packbits(_common_marks(docs, width))
    upper, segments, spare = _size_families(percent)
    least = -(-percent // (100 - percent)) if percent < 100 else 1 << 62  # smaller sets link to equal ones only

    def run(batches):
        marks = np.unpackbits(packed_marks).view(bool)
        for b in batches:
            for _, _, row, shingle, ids, size in _sets(b.column(1), width):
                common = _is_common(shingle, marks)
                once = np.zeros(len(ids), bool)
                once[np.unique(ids, return_index=True)[1]] = True
                own = np.where(once & (size >= least), np.searchsorted(upper, size), -1)
                # A set also visits the family below when a smaller partner may lie there.
                below = np.where((own > 0) & (size * percent <= upper[np.maximum(own - 1, 0)] * 100), own - 1, -1)
                for family in (own, below):
                    keys, owners = _segment_keys(row, shingle, common, size, ids, family, upper, segments, spare, percent)
                    for k, o in zip(keys, owners):
                        yield pa.RecordBatch.from_arrays([pa.array(k.view(np.int64)), pa.array(o)], ["key", "set_id"])
    return docs.select("doc_id", "text").mapInArrow(run, "key long, set_id long")


def _tops(root: np.ndarray, of: np.ndarray) -> np.ndarray:
    """The ends of the chains in ``root``, where every set points to itself or an earlier one."""
    while (root[of] != of).any():
        of = root[of]
    return of


def _search(table: pa.Table, percent: int, long_list: int) -> pa.Table:
    """Links among one block's sets, or between two blocks: (set_id, root, links)."""
    # Whole rows that repeat bring their set again.
    table = table.take(pa.array(np.sort(np.unique(table.column("set_id").to_numpy(), return_index=True)[1])))
    side = table.column("side").to_numpy()
    size = table.column("n_shingles").to_numpy()
    order = np.lexsort((table.column("set_id").to_numpy(), size))
    side, size = side[order], size[order]
    ids, copies = table.column("set_id").to_numpy()[order], table.column("copies").to_numpy()[order]
    packed = table.column("shingles").combine_chunks().take(pa.array(order))
    tokens = np.concatenate([np.frombuffer(x.as_buffer(), np.int64) for x in packed]) if len(packed) else np.zeros(0, np.int64)
    n, crossed = len(ids), bool(len(side) and side.max() > 0)
    owner = np.repeat(np.arange(n), size)
    by = np.lexsort((owner, tokens))
    listed = owner[by]
    new = np.ones(len(by), bool)
    new[1:] = tokens[by][1:] != tokens[by][:-1]
    starts = np.flatnonzero(new)
    lengths = np.diff(np.append(starts, len(by)))
    list_of = np.empty(len(by), np.int64)
    list_of[by] = np.cumsum(new) - 1
    bounds = np.append(0, np.cumsum(size))
    root, links = np.arange(n), np.zeros(n, np.int64)
    for r in range(n):
        if crossed and side[r] == 0:
            continue
        lists = list_of[bounds[r]:bounds[r + 1]]
        lists = lists[lengths[lists] > 1]
        need = -(-int(size[r]) * percent // 100)
        if len(lists) < need:
            continue
        lists = lists[np.argsort(lengths[lists], kind="stable")]
        n_long = min(int((lengths[lists] > long_list).sum()), need - 1)
        short, long = lists[:len(lists) - n_long], lists[len(lists) - n_long:]
        run = lengths[short]
        at = np.repeat(starts[short] - (np.cumsum(run) - run), run) + np.arange(int(run.sum()))
        met = listed[at]
        if len(met) * 8 < n:  # count only the sets met, not the whole block
            met.sort()
            first = np.flatnonzero(np.append(True, met[1:] != met[:-1])) if len(met) else met
            seen, found = np.diff(np.append(first, len(met))), met[first]
        else:
            seen = np.bincount(met, minlength=n)
            found = np.arange(n)
        enough = seen >= need - n_long
        enough &= (side[found] == 0) if crossed else (found < r)
        found, shared = found[enough], seen[enough]
        # Overlap that reaches the similarity, given both sizes.
        required = -(-percent * (size[found] + size[r]) // (100 + percent))
        for left, one in zip(range(n_long, 0, -1), long):
            alive = shared + left >= required
            found, required, shared = found[alive], required[alive], shared[alive]
            if not len(found):
                break
            whole = listed[starts[one]:starts[one] + lengths[one]]
            place = np.minimum(np.searchsorted(whole, found), len(whole) - 1)
            shared = shared + (whole[place] == found)
        found = found[shared >= required]
        if len(found):
            links[r] += copies[found].sum()
            links[found] += copies[r]
            joined = _tops(root, np.append(found, r))
            root[joined] = root[found] = root[r] = joined.min()
    root = _tops(root, root)
    hit = links > 0
    return pa.table({"set_id": ids[hit], "root": ids[root[hit]], "links": links[hit]})


def _blocks(members: DataFrame, percent: int) -> DataFrame:
    """Deal candidate sets to search cells: (cell, side) rows per set; small groups share cells."""
    sizes = store(members.groupBy("component", "n_shingles").agg(F.sum("n_shingles").alias("weight")), "join-sizes")
    along = Window.partitionBy("component").orderBy("n_shingles")
    sizes = sizes.select("component", "n_shingles", "weight",
                         (F.sum("weight").over(along) - F.col("weight")).alias("before"),
                         F.sum("weight").over(Window.partitionBy("component")).alias("whole"))
    share = F.pmod(F.xxhash64("set_id"), F.lit(1_000_003)) / 1_000_003
    placed = members.join(sizes, ["component", "n_shingles"]).withColumn(
        "block", F.floor((F.col("before") + F.col("weight") * share) / BLOCK_SHINGLES))
    small = F.col("whole") <= BLOCK_SHINGLES
    total = sizes.where(small).agg(F.sum("weight")).first()[0] or 0
    cells = max(1, math.ceil(4 * total / BLOCK_SHINGLES))
    little = placed.where(small).select(
        "set_id", F.concat(F.lit("g"), F.pmod(F.xxhash64("component"), F.lit(cells))).alias("cell"), F.lit(0).alias("side"))
    big = placed.where(~small)
    ends = big.groupBy("component", "block").agg(F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most"))
    low, high = ends.alias("a"), ends.alias("b")
    pairs = low.join(high, F.expr("a.component = b.component AND a.block <= b.block")).where(
        F.col("b.least") * percent <= F.col("a.most") * 100
    ).select(F.col("a.component").alias("component"), F.col("a.block").alias("left"), F.col("b.block").alias("right"))
    cell = F.concat_ws("/", "component", "left", "right").alias("cell")
    first = big.join(pairs.withColumn("block", F.col("left")), ["component", "block"]).select("set_id", cell, F.lit(0).alias("side"))
    second = big.join(pairs.where("left < right").withColumn("block", F.col("right")), ["component", "block"]).select("set_id", cell, F.lit(1).alias("side"))
    return little.unionByName(first).unionByName(second)


def link_similar(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    ``docs`` holds ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row per row of ``docs``: doc_id, n_shingles, component_id (smallest
    doc_id reachable by links, itself included), n_links (other rows linked
    directly, copies counted), text_hash (xxhash64 of the text) and is_first (the
    row, by doc_id and text_hash, that stands for its component; whole repeated
    rows share it).  A text with fewer than ``width`` words is one
    shingle; one without words, or a null text, has none, links with nothing
    and is its own component.  Null doc_ids never name a component that holds
    another id.
    """
    docs, long_list = docs.select("doc_id", "text"), LONG_LIST
    known = store(shingle_set_ids(docs, width), "join-sets")
    by_key = Window.partitionBy("key").orderBy("set_id")
    edges = _blocking_keys(docs, width, percent).select(
        "set_id", F.lag("set_id").over(by_key).alias("other")
    ).where("set_id <> other").distinct()
    groups = connected_components(edges).withColumnRenamed("node", "set_id")

    sets = known.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("n_shingles").alias("n_shingles"), F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    members = store(sets.join(groups, "set_id"), "join-members")
    cells = _blocks(members, percent)

    places = cells.groupBy("set_id").agg(F.collect_list(F.struct("cell", "side")).alias("places"))
    wanted = members.join(places, "set_id").select(F.col("doc_id").alias("_doc"), F.col("set_id").alias("_set"), "copies", "places")
    texts = docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("_doc"))).select("doc_id", "text", "_set", "copies", "places")

    def pack(batches):
        for b in batches:
            for at, end, row, shingle, ids, size in _sets(b.column(1), width):
                cut = np.append(0, np.cumsum(size)) * 8
                raw = pa.Array.from_buffers(pa.large_binary(), end - at, [None, pa.py_buffer(cut.astype(np.int64)), pa.py_buffer(shingle)])
                # An id that names several texts also brings others than the one wanted.
                same = pa.array(ids == b.column(2)[at:end].to_numpy(zero_copy_only=False))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), pa.array(size), b.column(3)[at:end], b.column(4)[at:end], raw.cast(pa.binary())],
                    ["set_id", "n_shingles", "copies", "places", "shingles"]).filter(same)
    packed = texts.mapInArrow(pack, "set_id long, n_shingles long, copies long, places array<struct<cell: string, side: int>>, shingles binary")
    dealt = packed.select("set_id", "n_shingles", "copies", "shingles", F.inline("places"))
    found = store(dealt.groupBy("cell").applyInArrow(lambda t: _search(t, percent, long_list), "set_id long, root long, links long"), "join-links")

    joined = connected_components(found.select("set_id", "root")).withColumnRenamed("node", "set_id")
    per_set = sets.select("set_id", "copies").join(joined, "set_id", "left").join(
        found.groupBy("set_id").agg(F.sum("links").alias("links")), "set_id", "left"
    ).select("set_id", F.coalesce("component", "set_id").alias("component"),
             (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    rows = known.where("n_shingles > 0").join(per_set, "set_id")
    first = rows.groupBy("component").agg(
        F.min("doc_id").alias("component_id"),
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("_first"))
    some = rows.join(first, "component").select(
        "doc_id", "n_shingles", "component_id", "n_links", "text_hash",
        (F.col("doc_id").eqNullSafe(F.col("_first.doc_id")) & (F.col("text_hash") == F.col("_first.text_hash"))).alias("is_first"))
    none = known.where("n_shingles = 0").select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(0).cast("long").alias("n_links"),
        "text_hash", F.lit(True).alias("is_first"))
    return some.unionByName(none)
