"""Exact top-k search by inner product over integer vectors, in the manner of MaxScore.

A vector's components are its terms.  For each query, terms are ranked by how
much they can add to a score.  The essential ones are scored for every vector of
a block; the others can add at most a known bound, so they are looked up only
for vectors whose score so far plus that bound still reaches the query's k-th
best score.  Blocks are searched in parallel and their best lists merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.llm.tables import store

# Vectors packed in one row; queries handled by one group of tasks.
BLOCK_VECTORS = 8_192
QUERY_VECTORS = 65_536
# Queries scored together, so that scores stay in cache.
BATCH_QUERIES = 512
# Share of the terms scored for every vector; the rest is bounded first.
ESSENTIAL = 0.75


def _pack(batches):
    """Rows of (vec_id, components) to packed blocks: ids, components, their type and number."""
    ids, rows = [], []

    def block():
        dims = max(map(len, rows))
        packed = np.zeros((len(rows), dims), np.int64)
        for k, r in enumerate(rows):
            packed[k, :len(r)] = r
        small = np.min_scalar_type(-int(np.abs(packed).max(initial=0)) - 1)
        return pa.RecordBatch.from_pydict({
            "ids": [np.array(ids, np.int64).tobytes()], "vectors": [packed.astype(small).tobytes()],
            "kind": [np.dtype(small).str], "dims": pa.array([dims], pa.int32())})
    for b in batches:
        for i, v in zip(b.column(0).to_pylist(), b.column(1)):
            ids.append(i)
            rows.append(v.values.to_numpy(zero_copy_only=False))
            if len(ids) == BLOCK_VECTORS:
                yield block()
                ids, rows = [], []
    if ids:
        yield block()


def _unpack(row: dict) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(row["ids"], np.int64)
    return ids, np.frombuffer(row["vectors"], row["kind"]).reshape(len(ids), row["dims"])


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


class Searcher:
    """Keeps each query's best list while blocks of vectors pass by."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in ids]
        self.floor = np.full(len(ids), -np.inf)  # k-th best score so far

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        dims = max(vectors.shape[1], self.vectors.shape[1])
        wide = [np.pad(v, ((0, 0), (0, dims - v.shape[1]))) for v in (self.vectors, vectors)]
        # Sums of products of whole numbers are exact in a float type that holds the largest of them.
        reach = dims * float(np.abs(wide[0].astype(float)).max(initial=0)) * float(np.abs(wide[1].astype(float)).max(initial=0))
        kind = np.float32 if reach < 2**24 else np.float64 if reach < 2**53 else np.int64
        queries, rows = wide[0].astype(kind), wide[1].astype(kind)
        most, least = rows.max(axis=0), rows.min(axis=0)
        for at in range(0, len(queries), BATCH_QUERIES):
            q = queries[at:at + BATCH_QUERIES]
            bound = np.maximum(q * most, q * least)
            rank = np.argsort(-np.abs(q).sum(axis=0) * (most - least), kind="stable")
            first, later = rank[:int(np.ceil(dims * ESSENTIAL))], rank[int(np.ceil(dims * ESSENTIAL)):]
            score = q[:, first] @ rows[:, first].T
            hopeful = score + bound[:, later].sum(axis=1)[:, None] >= self.floor[at:at + len(q), None]
            for j in range(len(q)):
                n = at + j
                who = np.flatnonzero(hopeful[j] & (ids != self.ids[n]))
                total = (score[j, who] + rows[np.ix_(who, later)] @ q[j, later]).astype(np.int64)
                if len(who) > 4 * self.k:
                    # Everything tied with the k-th score stays for the tie-break.
                    cut = np.partition(total, len(total) - self.k)[len(total) - self.k]
                    who, total = who[total >= cut], total[total >= cut]
                s, i = self.best[n]
                self.best[n] = _best(np.append(s, total), np.append(i, ids[who]), self.k)
                if len(self.best[n][0]) == self.k:
                    self.floor[n] = self.best[n][0][-1]


def top_k(vectors: DataFrame, is_query, k: int = 20) -> DataFrame:
    """query_id, rank, vec_id, score: each query's ``k`` best other vectors, ties to the smaller id.

    ``vectors`` has vec_id and components (array of long); ``is_query`` is a
    condition on its rows.  Shorter vectors count as padded with zeros.  A
    query never meets rows of its own id.  Scores must fit 64 bits.
    """
    form = "ids binary, vectors binary, kind string, dims int"
    ready = store(vectors.select("vec_id", "components"), "search-vectors")
    blocks = store(ready.mapInArrow(_pack, form), "search-blocks")
    asked = ready.where(is_query)
    n_queries = asked.count()
    groups = max(1, -(-n_queries // QUERY_VECTORS))
    # With few query groups, each searches several parts of the vectors in parallel.
    parts = max(1, -(-int(ready.sparkSession.conf.get("spark.sql.shuffle.partitions")) // groups))
    queries = store(asked.mapInArrow(_pack, form), "search-queries").withColumn(
        "group", F.pmod(F.xxhash64("ids"), F.lit(groups)).cast("int"))
    # Every block meets every group of queries: the query set against all rows, in blocks.
    every_part = F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    every_group = F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))
    left = queries.withColumn("part", every_part).withColumn("asks", F.lit(True))
    right = blocks.withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(parts)).cast("int")).withColumn("group", every_group).withColumn("asks", F.lit(False))
    cells = left.unionByName(right).repartition("group", "part").sortWithinPartitions("group", "part", F.desc("asks"))

    def search(batches):
        now, open_queries, searcher = None, [], None

        def results(s):
            n = [len(b[0]) for b in s.best]
            return pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(s.ids, n)), pa.array(np.concatenate([b[1] for b in s.best])), pa.array(np.concatenate([b[0] for b in s.best]))],
                ["query_id", "vec_id", "score"])
        for b in batches:
            for k in range(b.num_rows):
                row = b.slice(k, 1).to_pylist()[0]
                cell = row["group"], row["part"]
                if cell != now:
                    if searcher:
                        yield results(searcher)
                    now, open_queries, searcher = cell, [], None
                if row["asks"]:
                    open_queries.append(_unpack(row))
                    continue
                if searcher is None and open_queries:
                    dims = max(v.shape[1] for _, v in open_queries)
                    searcher = Searcher(
                        np.concatenate([i for i, _ in open_queries]),
                        np.concatenate([np.pad(v.astype(np.int64), ((0, 0), (0, dims - v.shape[1]))) for _, v in open_queries]), k_best)
                if searcher:
                    searcher.add(*_unpack(row))
        if searcher:
            yield results(searcher)
    k_best = k
    partial = cells.mapInArrow(search, "query_id long, vec_id long, score long")

    def merge(table: pa.Table) -> pa.Table:
        q, v, s = (table.column(c).to_numpy() for c in ("query_id", "vec_id", "score"))
        order = np.lexsort((v, -s, q))
        q = q[order]
        first = np.searchsorted(q, q, "left")
        rank = np.arange(len(q)) - first
        keep = rank < k_best
        return pa.table({"query_id": q[keep], "rank": (rank[keep] + 1).astype(np.int32), "vec_id": v[order][keep], "score": s[order][keep]})
    # Each list has at most k entries per part, so a slice of the queries is small.
    slices = max(1, -(-n_queries // 4_096))
    return partial.groupBy(F.pmod(F.xxhash64("query_id"), F.lit(slices)).alias("slice")).applyInArrow(
        merge, "query_id long, rank int, vec_id long, score long")


def nearest_embeddings(embeddings: DataFrame, one_in: int = 20, k: int = 20) -> DataFrame:
    """Search with every vector whose id is divisible by ``one_in``, after scaling components to floor(64 * x).

    Vectors that are null, or hold a null, infinite or NaN component, take no part; nor do null ids.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    usable = embeddings.where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)) & (F.size("embedding") > 0))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("long"))
    return top_k(usable.select("vec_id", whole.alias("components")), F.col("vec_id") % one_in == 0, k)
