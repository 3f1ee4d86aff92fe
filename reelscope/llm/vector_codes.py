"""Compress vectors to a few one-byte codes with product quantisation, trained exactly on whole numbers.

Components are scaled and floored to whole numbers and vectors cut into equal
parts, each with a codebook of its own.  Lloyd's rounds alternate between
assigning every part to its nearest entry and moving entries to the mean of
their parts.

An assignment stores its exact distance.  In the next round a part whose entry
stayed where it was keeps that distance and is compared with moved entries
only, since all others were already farther (or equal with a higher index).
Parts of moved entries are compared with every entry.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.llm.tables import store
from reelscope.operators.joins import join_null_safe

# Scaled components at or beyond this would let a squared distance outgrow 64 bits.
LARGEST = 1 << 26
_STATE = "entries array<int>, distances array<long>"


def whole_vectors(vectors: DataFrame, column: str, scale: int) -> DataFrame:
    """``column`` as floor(scale * x) per component.

    Vectors that are null or empty, or hold null, non-finite or very large
    components (2**26 and more after scaling), are left out.
    """
    scaled = F.transform(column, lambda x: F.floor(x.cast("double") * F.lit(float(scale))))
    usable = F.forall(column, lambda x: x.isNotNull() & (F.abs(x.cast("double") * F.lit(float(scale))) < F.lit(float(LARGEST))))
    return vectors.where(F.coalesce(usable, F.lit(False)) & (F.size(column) > 0)).withColumn(column, scaled.cast("array<int>"))


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(kind)


def _squares(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of every part to every entry.

    Small numbers are multiplied as doubles, which hold every whole number up to 2**53.
    """
    peak = max(int(np.abs(parts).max(initial=0)), int(np.abs(entries).max(initial=0)))
    kind = np.float64 if 4 * parts.shape[1] * peak**2 < 2**53 else np.int64
    a, b = parts.astype(kind), entries.astype(kind)
    return ((a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)).astype(np.int64)


def assign(parts: np.ndarray, entries: np.ndarray, moved: np.ndarray, held: np.ndarray | None, away: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part and its squared distance; ties go to the lower index.

    ``held`` and ``away`` are the last round's entry and distance, ``moved``
    marks the entries that changed since.
    """
    if held is None:
        held, away, rescan = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64), np.ones(len(parts), bool)
    else:
        held, away, rescan = held.astype(np.int64), away.copy(), moved[held]
    full = _squares(parts[rescan], entries)
    held[rescan] = full.argmin(1)
    away[rescan] = full.min(1)
    changed, rest = np.flatnonzero(moved), np.flatnonzero(~rescan)
    if len(changed) and len(rest):
        some = _squares(parts[rest], entries[changed])
        best, near = changed[some.argmin(1)], some.min(1)
        better = (near < away[rest]) | ((near == away[rest]) & (best < held[rest]))
        held[rest[better]], away[rest[better]] = best[better], near[better]
    return held, away


def _assign_all(column: str, names: list[str], books: list[np.ndarray], moved: list[np.ndarray], first: bool) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if not b.num_rows:
                continue
            vectors = np.split(_matrix(b.column(column), np.int64), len(books), axis=1)
            held, away = (None, None) if first else (_matrix(b.column(k), np.int64).T for k in ("entries", "distances"))
            found = [assign(v, book, m, None if first else held[k], None if first else away[k])
                     for k, (v, book, m) in enumerate(zip(vectors, books, moved))]
            state = [pa.FixedSizeListArray.from_arrays(pa.array(np.stack(x, 1).ravel().astype(kind)), len(books)).cast(pa.list_(arrow))
                     for x, kind, arrow in zip(zip(*found), (np.int32, np.int64), (pa.int32(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([*(b.column(n) for n in names), *state], [*names, "entries", "distances"])
    return run


def _sum_parts(column: str, sizes: tuple[int, int, int]) -> Callable:
    """Per codebook component, the sum of its parts and their number."""
    n_books, n_entries, width = sizes

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((n_books, n_entries, width), np.int64), np.zeros((n_books, n_entries), np.int64)
        for b in batches:
            if not b.num_rows:
                continue
            held = _matrix(b.column("entries"), np.int64)
            for k, parts in enumerate(np.split(_matrix(b.column(column), np.int64), n_books, axis=1)):
                order = np.argsort(held[:, k], kind="stable")
                used, first, n = np.unique(held[order, k], return_index=True, return_counts=True)
                total[k, used] += np.add.reduceat(parts[order], first, axis=0)
                count[k, used] += n
        at = np.flatnonzero(np.repeat(count.ravel(), width))
        yield pa.RecordBatch.from_arrays(
            [pa.array(at), pa.array(total.ravel()[at]), pa.array(np.repeat(count.ravel(), width)[at])], ["slot", "total", "n"])
    return run


def compress_vectors(
    vectors: DataFrame, column: str = "embedding", key: str = "vec_id", parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024
) -> tuple[DataFrame, list[np.ndarray]]:
    """The usable rows with ``entries`` and ``distances`` (one per part) added, and the codebooks.

    Codebooks start as the parts of the ``entries`` smallest keys (fewer, if
    there are fewer rows), null keys first and equal keys in order of their
    vectors.  Means are floored, and entries without parts stay.  See
    :func:`whole_vectors` for the rows left out; vectors of another length
    than the first one's have no place in its codebooks and are left out too.
    The table is stored after every round; only codebooks reach the driver.
    """
    whole = whole_vectors(vectors, column, scale)
    clash = [c for c in ("entries", "distances") if c in whole.columns]
    table = store(whole.drop(*clash), "vector-codes")
    start = [r[0] for r in table.orderBy(F.col(key).asc_nulls_first(), column).limit(entries).select(column).collect()]
    if not start:
        return table.selectExpr("*", "cast(null as array<int>) entries", "cast(null as array<long>) distances"), []
    length = len(start[0])
    if length % parts:
        raise ValueError(f"{parts} equal parts can't be cut from {length} components")
    table = table.where(F.size(column) == length)
    books = np.split(np.array([v for v in start if len(v) == length], np.int64), parts, axis=1)
    names, schema = table.columns, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in table.schema)
    moved = [np.ones(len(b), bool) for b in books]
    for done in range(rounds + 1):
        table = store(table.mapInArrow(_assign_all(column, names, books, moved, done == 0), f"{schema}, {_STATE}"), "vector-codes")
        if done == rounds:
            return table, books
        shape = (parts, len(books[0]), length // parts)
        sums = table.select(column, "entries").mapInArrow(_sum_parts(column, shape), "slot long, total long, n long")
        # One row per codebook component.
        rows = sums.groupBy("slot").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect()
        means = np.stack(books)
        for slot, total, n in rows:
            means[np.unravel_index(slot, shape)] = total // n
        moved = [(new != old).any(axis=1) for new, old in zip(means, books)]
        books = list(means)


def codebook_digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all components as decimal numbers, by part, entry and place."""
    return sha256(",".join(str(x) for b in books for x in b.ravel().tolist()).encode()).hexdigest()


def vector_code_report(vectors: DataFrame) -> DataFrame:
    """vec_id, code (two hex digits a part), error, label_error and codebooks_sha256 of every usable embedding."""
    coded, books = compress_vectors(vectors.select("vec_id", "embedding", "label"))
    digits = F.transform("entries", lambda e: F.lpad(F.lower(F.hex(e)), 2, "0"))
    rows = coded.select("vec_id", "label", F.concat_ws("", digits).alias("code"),
                        F.aggregate("distances", F.lit(0).cast("long"), lambda a, b: a + b).alias("error"))
    by_label = rows.groupBy("label").agg(F.sum("error").alias("label_error"))
    return join_null_safe(rows, by_label, ["label"]).select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256"))
