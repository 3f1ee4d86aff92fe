"""Pack tokenised documents into sequences of fixed length.

Documents longer than a sequence are cut into full pieces, the first piece
taking what is left over; all others stay whole.  The pieces are packed by a
grouping genetic algorithm: an individual is a set of filled sequences, and
crossover injects well-filled sequences of one parent into the other, removes
the sequences that then hold a document twice, and puts the displaced documents
back by best fit.  Each shard takes a run of bounded length from the order of the
documents, and on it a few islands evolve side by side and pass on their best
packing.  Sequences are numbered along that order, so a curriculum stays in force.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.llm.tables import running_total, store
from reelscope.llm.tokens import END_ID, encoder

SEQUENCE_TOKENS = 1_024
# Pieces packed together by one group of islands: bounds the work of a task, not the input.
SHARD_PIECES = 4_096
ISLANDS = 2
GENERATIONS = 12
MIGRATE_EVERY = 4


def pieces(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS, order: str | None = None) -> DataFrame:
    """doc_id, piece, start, length, ids_crc32, place and a unique row number per piece of each row's text.

    ``place`` is the row's value in column ``order``, or 0 without one.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches):
        encode, row = encoder(tokenizer_file).encode, TaskContext.get().partitionId() << 36
        for b in batches:
            for at in range(0, b.num_rows, 256):
                keys, places, out = b.column(0)[at:at + 256], b.column(2)[at:at + 256], []
                for k, ids in enumerate(encode(b.column(1)[at:at + 256].to_pylist())):
                    ids += END_ID.to_bytes(4, "little")
                    n = len(ids) // 4
                    begin = 0
                    for piece in range(-(-n // capacity)):
                        end = begin + ((n - 1) % capacity + 1 if piece == 0 else capacity)
                        out.append((k, piece, begin, end - begin, zlib.crc32(ids[4 * begin:4 * end]), row))
                        begin, row = end, row + 1
                k, *rest = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [keys.take(pa.array(k)), pa.array(rest[0], pa.int32()), *[pa.array(c, pa.int64()) for c in rest[1:]], places.take(pa.array(k))],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "row", "place"])
    place = F.col(order) if order else F.lit(0)
    return docs.select("doc_id", "text", place.cast("long").alias("place")).mapInArrow(
        run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, row long, place long")


class Packing:
    """Sequences as lists of item numbers; open ones are found by the room they have left."""

    def __init__(self, lengths: list[int], capacity: int):
        self.lengths, self.capacity = lengths, capacity
        self.bins: list[list[int]] = []
        self.room: list[int] = []
        self.with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.rooms = 0  # bit r is set when some sequence has room r

    def add(self, items: list[int], room: int) -> None:
        self.bins.append(items)
        self.room.append(room)
        self.with_room[room].append(len(self.bins) - 1)
        self.rooms |= 1 << room

    def best_fit(self, items: list[int]) -> None:
        """Put each item, longest first, where it leaves the least room."""
        for i in items:
            n = self.lengths[i]
            fits = self.rooms >> n
            if not fits:
                self.add([i], self.capacity - n)
                continue
            room = (fits & -fits).bit_length() - 1 + n
            at = self.with_room[room].pop()
            if not self.with_room[room]:
                self.rooms ^= 1 << room
            self.bins[at].append(i)
            self.room[at] = room - n
            self.with_room[room - n].append(at)
            self.rooms |= 1 << (room - n)

    def cost(self) -> tuple[int, float]:
        """Fewer sequences first, then unevenly spread room, which is easier to fill later."""
        return len(self.bins), -float(np.square(np.array(self.room, float)).sum())


def crossover(giver: Packing, taker: Packing, rng: np.random.Generator) -> Packing:
    child = Packing(taker.lengths, taker.capacity)
    room = np.array(giver.room)
    well_filled = np.flatnonzero(room <= np.quantile(room, 0.7))
    taken = np.zeros(len(taker.lengths), bool)
    for at in well_filled[rng.random(len(well_filled)) < 0.5]:
        child.add(list(giver.bins[at]), giver.room[at])
        taken[giver.bins[at]] = True
    displaced = []
    for items, left in zip(taker.bins, taker.room):
        if taken[items].any():
            displaced += [i for i in items if not taken[i]]
        else:
            child.add(items.copy(), left)
    child.best_fit(sorted(displaced, key=lambda i: -taker.lengths[i]))
    return child


def pack(lengths: np.ndarray, capacity: int = SEQUENCE_TOKENS, seed: int = 0) -> list[list[int]]:
    """Item numbers per sequence; ends early once no packing can use fewer sequences."""
    sizes, rng = lengths.tolist(), np.random.default_rng(seed)
    least = -(-int(lengths.sum()) // capacity)

    def fresh(noise: float) -> Packing:
        one = Packing(sizes, capacity)
        one.best_fit(np.argsort(-lengths * (1 + noise * rng.random(len(lengths))), kind="stable").tolist())
        return one

    islands = [[fresh(0.0 if k == 0 else 0.05), fresh(0.1), fresh(0.3)] for k in range(ISLANDS)]
    for generation in range(1, GENERATIONS + 1):
        if min(p.cost() for island in islands for p in island)[0] <= least:
            break
        for island in islands:
            island.sort(key=Packing.cost)
            a, b = rng.permutation(len(island))[:2]
            island[-1] = min(crossover(island[a], island[b], rng), island[-1], key=Packing.cost)
        if generation % MIGRATE_EVERY == 0:
            best = [min(island, key=Packing.cost) for island in islands]
            for k, island in enumerate(islands):
                island.sort(key=Packing.cost)
                island[-1] = best[k - 1]
    return min((p for island in islands for p in island), key=Packing.cost).bins


def _pack_shard(capacity: int):
    def run(key: tuple, shard: pd.DataFrame) -> pd.DataFrame:
        # Any order of the same rows gives the same packing, so a repeated task agrees with the first.
        shard = shard.sort_values("before", ignore_index=True)
        lengths = shard["length"].to_numpy()
        sequence, offset = np.zeros(len(shard), np.int64), np.zeros(len(shard), np.int64)
        # Full pieces fill a sequence alone.
        loose = np.flatnonzero(lengths < capacity)
        filled = [np.array([i]) for i in np.flatnonzero(lengths == capacity)]
        if len(loose):
            filled += [np.sort(loose[items]) for items in pack(lengths[loose], capacity, int(key[0]))]
        for number, items in enumerate(sorted(filled, key=lambda items: (items.mean(), items[0]))):
            sequence[items] = (int(key[0]) << 20) + number
            offset[items] = np.cumsum(lengths[items]) - lengths[items]
        return shard.drop(columns=["shard", "before"]).assign(sequence_id=sequence, offset=offset)
    return run


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS, order: str | None = None) -> DataFrame:
    """Place every piece of every row of ``docs`` (doc_id, text) in a sequence of at most ``capacity`` tokens.

    doc_id, piece, start, length, ids_crc32, sequence_id, offset.  A null or
    empty text is one piece holding the end token alone.  Repeated rows are
    packed as often as they occur.  ``sequence_id`` rises along the whole-number
    column ``order``, or along the rows as read without one; only documents less
    than SHARD_PIECES pieces apart change places.
    """
    cut = store(pieces(docs, tokenizer_file, capacity, order), "pack-pieces")
    placed = running_total(cut, [F.col("place"), F.col("row")], F.lit(1), "pack-order")
    columns = [f for f in cut.schema.fields if f.name not in ("row", "place")]
    dealt = placed.select(*[f.name for f in columns], "before", F.floor(F.col("before") / SHARD_PIECES).alias("shard"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in columns) + ", sequence_id long, offset long"
    return dealt.groupBy("shard").applyInPandas(_pack_shard(capacity), schema)
