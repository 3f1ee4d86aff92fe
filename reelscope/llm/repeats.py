"""Remove passages that repeat across or within documents, found by super-k-mer partitioning.

A window is a run of ``width`` consecutive words.  Its minimiser is the smallest
hash among its runs of ``ANCHOR`` words, so equal windows have equal minimisers
and consecutive windows mostly share one.  Windows in a row with one minimiser
travel as one packed string, six bytes a window, to the minimiser's bucket.
There the strings are unpacked in document order and the windows sorted, which
shows each window's first place and every repeat of it.

Windows are told apart by 64 bits of their minimiser and 48 bits of their words.
The words themselves would be right as well, but take three times the space, as
strings of neighbouring windows overlap in nearly all their words.

Strings that repeat within one batch of documents are reduced to their first
place before they travel, so large groups of copies reach a bucket as few rows.
A bucket is read as a stream and remembers its distinct windows only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.llm.words import mix, slices, words

# Consecutive words whose hash can be a minimiser.
ANCHOR = 3
# Bytes that stand for a window within its bucket.
MARK = 6
# Windows in one packed string; a longer run, as in text that repeats one word, is cut.
LONGEST = 64
_BASE = 0xD6E8FEB86659FD93
_PACKED = "bucket long, doc_id long, text_hash long, first int, windows int, packed binary"


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 2**64), np.uint64)
    up[:1] = down[:1] = 1
    return np.cumprod(up), np.cumprod(down)


def _run_hash(word: np.ndarray, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    """A hash of the words [start, start + length) of each run, whatever stands before them."""
    up, down = _powers(len(word) + 1)
    total = np.append(np.uint64(0), np.cumsum(word * up[:-1]))
    return mix((total[start + length] - total[start]) * down[start])


def _sliding_min(x: np.ndarray, span: int) -> np.ndarray:
    """Least of every ``span`` consecutive values."""
    done, out = 1, x
    while done * 2 <= span:
        out = np.minimum(out[:-done], out[done:])
        done *= 2
    n = len(x) - span + 1
    return np.minimum(out[:n], out[span - done:span - done + n])


def _take_bytes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The byte ranges [start, end) as one binary column."""
    size = end - start
    offsets = np.append(0, np.cumsum(size))
    picked = data[np.repeat(start - offsets[:-1], size) + np.arange(offsets[-1])]
    return pa.Array.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(picked)]).cast(pa.binary())


def _pack(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def runs(texts: pa.Array) -> Iterator[tuple]:
        """Per slice of the texts: its windows' marks, and (row, first word, windows, minimiser, hash, range of marks) of every run."""
        for at, end, data, offsets in slices(texts):
            row, _, word = words(data, offsets, lower=False)
            n = len(word) - width + 1
            if n < 1:
                continue
            anchors = _run_hash(word, np.arange(len(word) - ANCHOR + 1), ANCHOR)
            least = _sliding_min(anchors, width - ANCHOR + 1)
            whole = row[:n] == row[width - 1:]
            new = whole.copy()
            new[1:] &= (least[1:] != least[:-1]) | ~whole[:-1]
            since = np.arange(n) - np.maximum.accumulate(np.where(new, np.arange(n), 0))
            first = np.flatnonzero(whole & (since % LONGEST == 0))
            if not len(first):
                continue
            count = np.add.reduceat(whole, first, dtype=np.int64)
            place = first - np.searchsorted(row, row[first])
            marks = _run_hash(word, np.arange(n), width).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :MARK].ravel()
            yield marks, row[first] + at, place, count, least[first], _run_hash(word, first, count + width - 1), first, first + count

    def pack(batches):
        for b in batches:
            found = list(runs(b.column(2)))
            if not found:
                continue
            row, place, count, least, content = (np.concatenate(x) for x in list(zip(*found))[1:6])
            ids, hashes = b.column(0), b.column(1).to_numpy()
            known, ids = ids.is_valid().to_numpy(zero_copy_only=False), ids.fill_null(0).to_numpy()
            # Equal strings stand together, the earliest first.
            order = np.lexsort((place, hashes[row], ids[row], known[row], content, least))
            r, p = row[order], place[order]
            new = np.ones(len(order), bool)
            new[1:] = (content[order][1:] != content[order][:-1]) | (least[order][1:] != least[order][:-1]) | (count[order][1:] != count[order][:-1])
            lead = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
            same_place = (p == p[lead]) & (hashes[r] == hashes[r[lead]]) & (ids[r] == ids[r[lead]]) & (known[r] == known[r[lead]])
            travels, repeats = np.zeros(len(order), bool), np.zeros(len(order), bool)
            travels[order], repeats[order] = new, ~new & ~same_place
            # A repeat carries no windows, so any bucket can pass it on.
            bucket = np.where(travels, least, mix(least + row.astype(np.uint64))).view(np.int64)

            def rows(pick: np.ndarray, packed: pa.Array) -> pa.RecordBatch:
                k = row[pick]
                return pa.RecordBatch.from_arrays([
                    pa.array(bucket[pick]), pa.array(ids[k], mask=~known[k]), pa.array(hashes[k]), pa.array(place[pick], pa.int32()),
                    pa.array(count[pick], pa.int32()), packed], ["bucket", "doc_id", "text_hash", "first", "windows", "packed"])
            at = 0
            for marks, *_, start, stop in found:
                pick = np.flatnonzero(travels[at:at + len(start)])
                yield rows(pick + at, _take_bytes(marks, start[pick] * MARK, stop[pick] * MARK))
                at += len(start)
            pick = np.flatnonzero(repeats)
            yield rows(pick, pa.nulls(len(pick), pa.binary()))
    return pack


def _find_repeats(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Word ranges covered by repeated windows, from packed strings sorted by bucket and place."""
    names = ["bucket", "known", "doc_id", "text_hash", "place", "window"]
    kinds = [np.int64, bool, np.int64, np.int64, np.int64, np.uint64]

    def ranges(known, ids, hashes, first, end) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, mask=~known), pa.array(hashes), pa.array(first, pa.int32()), pa.array(end, pa.int32())],
            ["doc_id", "text_hash", "first", "end"])

    def find(batches):
        seen = [np.zeros(0, k) for k in kinds]  # the last bucket's distinct windows, each at its first place
        for b in batches:
            packed = b.column(5)
            sent = packed.is_valid().to_numpy(zero_copy_only=False)
            bucket, hashes, first, count = (b.column(k).to_numpy() for k in (0, 2, 3, 4))
            known, ids = b.column(1).is_valid().to_numpy(zero_copy_only=False), b.column(1).fill_null(0).to_numpy()
            old = ~sent
            yield ranges(known[old], ids[old], hashes[old], first[old], first[old] + count[old] + width - 1)
            if not sent.any():
                continue
            row = np.repeat(np.flatnonzero(sent), count[sent])
            marks = np.zeros((len(row), 8), np.uint8)
            marks[:, :MARK] = np.frombuffer(b"".join(packed.drop_null().to_pylist()), np.uint8).reshape(-1, MARK)
            window = marks.view("<u8").ravel()
            inside = np.arange(len(row)) - np.searchsorted(row, row)
            place = first[row] + inside
            now = [bucket[row], known[row], ids[row], hashes[row], place, window]
            keep = seen[0] == now[0][0]
            olds = int(keep.sum())
            table = dict(zip(names, (np.concatenate([s[keep], x]) for s, x in zip(seen, now))))
            # Rows come in document order, so a stable sort leaves each window's first place in front.
            order = np.lexsort((table["window"], table["bucket"]))
            new = np.ones(len(order), bool)
            new[1:] = np.logical_or.reduce([table[k][order][1:] != table[k][order][:-1] for k in ("bucket", "window")])
            lead = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
            same = np.logical_and.reduce([table[k][order] == table[k][lead] for k in ("known", "doc_id", "text_hash", "place")])
            repeat = np.zeros(len(order), bool)
            repeat[order] = ~same
            hit = np.flatnonzero(repeat[olds:])
            if len(hit):
                opens = np.ones(len(hit), bool)
                opens[1:] = (np.diff(hit) != 1) | (row[hit][1:] != row[hit][:-1])
                a = hit[opens]
                z = hit[np.append(opens[1:], True)]
                k = row[a]
                yield ranges(known[k], ids[k], hashes[k], place[a], place[z] + width)
            last = np.sort(order[new])
            last = last[table["bucket"][last] == now[0][-1]]
            seen = [table[k][last] for k in names]
    return find


def find_repeats(docs: DataFrame, width: int = 20) -> DataFrame:
    """Word ranges [first, end) of each document covered by windows that also start earlier.

    Earlier means in a document with a smaller ``doc_id`` (a missing one is the
    smallest), or further ahead in the same one.  Documents that share an id are
    told apart by ``text_hash``; rows equal in id and text count as one document.
    Ranges of one document can overlap.  Texts that are missing or have fewer
    than ``width`` words have no ranges.
    """
    if width < ANCHOR:
        raise ValueError(f"a window needs at least {ANCHOR} words")
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    packed = texts.mapInArrow(_pack(width), _PACKED)
    dealt = packed.repartition("bucket").sortWithinPartitions("bucket", "doc_id", "text_hash", "first")
    return dealt.mapInArrow(_find_repeats(width), "doc_id long, text_hash long, first int, end int")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        for at in range(0, b.num_rows, 512):
            part = b.slice(at, 512)
            total, removed, texts = [], [], []
            for text, repeats in zip(part.column(1).to_pylist(), part.column(2).to_pylist()):
                found = (text or "").encode().split()
                kept, done = [], 0
                for r in sorted(repeats or (), key=lambda r: r["first"]):
                    kept += found[done:r["first"]]
                    done = max(done, r["end"])
                kept += found[done:]
                total.append(len(found)), removed.append(len(found) - len(kept)), texts.append(b" ".join(kept).decode())
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_text"])


def remove_repeats(docs: DataFrame, width: int = 20) -> DataFrame:
    """doc_id, n_words, n_removed and kept_text (the kept words joined by one space) of every row.

    A missing text is an empty one.  See :func:`find_repeats` for what is removed.
    """
    ranges = find_repeats(docs, width).groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("first", "end")).alias("repeats"))
    ranges = ranges.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "repeats")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    joined = texts.join(ranges, same, "left").select("doc_id", "text", "repeats")
    return joined.mapInArrow(_cut, "doc_id long, n_words long, n_removed long, kept_text string")
