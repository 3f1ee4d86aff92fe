"""Token-id files with constant-time access by document id.

A shard file holds, after a small header, the raw ids of consecutive documents
and an index: a minimal perfect hash from document id to a slot, and per slot a
fingerprint of the id and the number of its first row.  A lookup hashes the id,
compares one fingerprint and reads one range of ids; unknown ids are refused
but for one in 2**32.

The hash has levels of bits.  Ids that meet no other at a level's positions set
a bit there, the rest go on to the next level; an id's slot is the number of set
bits before its own.
"""

from __future__ import annotations

import json
import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelscope.llm.tables import store
from reelscope.llm.tokens import END_ID, encoder
from reelscope.llm.words import mix
from reelscope.session import new_run_dir

MAGIC = b"TOKSHRD1"
# Payload at which a shard file is closed; one longer document is kept whole.
SHARD_BYTES = 32 << 20
# Bits per remaining id at each level of the hash.
ROOM = 2
_BLOCK = 512


class PerfectHash:
    """Maps n distinct 64-bit keys to 0..n-1."""

    def __init__(self, bits: np.ndarray, levels: list[int]):
        self.bits, self.levels = bits, levels  # packed bits; bits per level, each a multiple of 8
        self.before = np.append(0, np.cumsum(np.bitwise_count(bits.reshape(-1, _BLOCK // 8)).sum(axis=1, dtype=np.int64)))

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys.view(np.uint64) ^ mix(np.array([level + 1], np.uint64))) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        rest, levels, marks = keys, [], []
        while len(rest):
            size = -(-len(rest) * ROOM // _BLOCK) * _BLOCK
            at = cls._place(rest, len(levels), size)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(size)
            marks.append(np.packbits(alone))
            rest = rest[~alone[at]]
        return cls(np.concatenate(marks) if marks else np.zeros(0, np.uint8), levels)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; keys that were not built in get any slot, or -1."""
        slot, todo, base = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, size in enumerate(self.levels):
            at = base + self._place(keys[todo], level, size)
            hit = (self.bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 == 1
            for i, p in zip(*(x[hit] for x in (todo, at))) if hit.sum() < 8 else ():
                slot[i] = self.before[p // _BLOCK] + int(np.unpackbits(self.bits[p // _BLOCK * (_BLOCK // 8):p // 8 + 1])[:p % _BLOCK].sum())
            if hit.sum() >= 8:
                ranks = np.cumsum(np.unpackbits(self.bits[base >> 3:(base + size) >> 3]), dtype=np.int64)
                slot[todo[hit]] = self.before[base // _BLOCK] + ranks[at[hit] - base] - 1
            todo, base = todo[~hit], base + size
        return slot


def _fingerprint(keys: np.ndarray) -> np.ndarray:
    return (mix(keys.view(np.uint64) + np.uint64(0x5851F42D4C957F2D)) >> np.uint64(32)).astype("<u4")


def shard_bytes(doc_ids: np.ndarray, known: np.ndarray, ids: list[bytes], width: int) -> list[bytes]:
    """A shard's parts: header, payload, then the index.  ``known`` is False where a row has no id."""
    lengths = np.array([len(x) // 4 for x in ids], np.int64)
    payload = np.frombuffer(b"".join(ids), "<u4").astype(f"<u{width}").tobytes()
    keys, first = np.unique(doc_ids[known], return_index=True)
    table = PerfectHash.build(keys)
    slots = table.find(keys)
    prints, rows = np.zeros(len(keys), "<u4"), np.zeros(len(keys), "<u4")
    prints[slots], rows[slots] = _fingerprint(keys), np.flatnonzero(known)[first]
    parts = [payload, np.append(0, np.cumsum(lengths)).astype("<i8").tobytes(), doc_ids.astype("<i8").tobytes(),
             known.astype(np.uint8).tobytes(), table.bits.tobytes(), prints.tobytes(), rows.tobytes()]
    header = json.dumps({"width": width, "rows": len(ids), "levels": table.levels, "parts": [len(p) for p in parts]}).encode()
    return [MAGIC, len(header).to_bytes(4, "little"), header, *parts]


class TokenShard:
    """Reads one shard file: all rows in order, or a document by its id."""

    def __init__(self, path: str):
        files, name = arrow_fs.FileSystem.from_uri(path)
        self.file = files.open_input_file(name)
        if self.file.read(8) != MAGIC:
            raise ValueError(f"{path} is not a token shard")
        size = int.from_bytes(self.file.read(4), "little")
        self.meta = json.loads(self.file.read(size))
        self.at = np.append(0, np.cumsum(self.meta["parts"])) + 12 + size
        self.offsets, self.doc_ids, known, bits, self.prints, self.rows = (
            np.frombuffer(self._part(k), kind) for k, kind in enumerate(["<i8", "<i8", "?", "u1", "<u4", "<u4"], 1))
        self.known, self.hash = known, PerfectHash(bits, self.meta["levels"])

    def _part(self, k: int) -> bytes:
        return self.file.read_at(int(self.at[k + 1] - self.at[k]), int(self.at[k]))

    def ids(self, row: int, end: int | None = None) -> np.ndarray:
        """The ids of one row, or of a run of rows."""
        a, b = self.offsets[row], self.offsets[row + 1 if end is None else end]
        width = self.meta["width"]
        return np.frombuffer(self.file.read_at(int(b - a) * width, int(self.at[0] + a * width)), f"<u{width}").astype("<u4")

    def find(self, doc_ids: np.ndarray) -> np.ndarray:
        """First row of each document id; -1 where the shard has none."""
        keys = np.asarray(doc_ids, np.int64)
        if not len(self.rows):
            return np.full(len(keys), -1)
        slot = self.hash.find(keys)
        return np.where((slot >= 0) & (self.prints[slot] == _fingerprint(keys)), self.rows[slot].astype(np.int64), -1)

    def get(self, doc_id: int) -> np.ndarray | None:
        row = int(self.find(np.array([doc_id]))[0])
        return None if row < 0 else self.ids(row)


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, width: int = 4) -> DataFrame:
    """Write the ids of every row's text in ascending doc_id order (nulls first) and return the shards.

    One row per file: path, rows, first_id, last_id, start (ids in all earlier
    files).  Files appear under their final names only when complete, so a
    repeated task leaves no half-written ones.  ``width`` is the bytes per id.
    """
    def write(batches):
        part, keys, known, ids, size, count = TaskContext.get().partitionId(), [], [], [], 0, 0
        files, root = arrow_fs.FileSystem.from_uri(folder)
        files.create_dir(root)

        def close():
            name = f"{part:06d}-{count:05d}.tokens"
            draft = f"{root}/.{name}-{uuid.uuid4().hex}"
            docs_, known_ = np.array(keys, np.int64), np.array(known, bool)
            with files.open_output_stream(draft) as out:
                for piece in shard_bytes(docs_, known_, ids, width):
                    out.write(piece)
            files.move(draft, f"{root}/{name}")
            named = docs_[known_]
            ends = [int(named[0]), int(named[-1])] if len(named) else [None, None]
            return pa.RecordBatch.from_pydict({
                "path": [f"{folder}/{name}"], "part": pa.array([part], pa.int32()), "file": pa.array([count], pa.int32()),
                "rows": pa.array([len(ids)], pa.int64()), "tokens": pa.array([size // 4], pa.int64()),
                "first_id": pa.array(ends[:1], pa.int64()), "last_id": pa.array(ends[1:], pa.int64())})
        encode = encoder(tokenizer_file).encode
        for b in batches:
            for at in range(0, b.num_rows, 256):
                names = b.column(0)[at:at + 256].to_pylist()
                for name, found in zip(names, encode(b.column(1)[at:at + 256].to_pylist())):
                    keys.append(name or 0), known.append(name is not None), ids.append(found + END_ID.to_bytes(4, "little"))
                    size += len(ids[-1])
                    if size >= SHARD_BYTES:
                        yield close()
                        keys, known, ids, size, count = [], [], [], 0, count + 1
        if ids:
            yield close()
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    shards = store(ordered.mapInArrow(
        write, "path string, part int, file int, rows long, tokens long, first_id long, last_id long"), "token-shards")
    # One row per file.
    earlier = Window.orderBy("part", "file").rowsBetween(Window.unboundedPreceding, -1)
    return shards.withColumn("start", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))


def read_token_files(shards: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens, ids_crc32 of every row in the shard files.

    Rows are found through the files' index; those without an id, and repeats of
    one, follow from their places.
    """
    def read(batches):
        for b in batches:
            for path, start in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                shard = TokenShard(path)
                n = shard.meta["rows"]
                row = np.arange(n)
                found = shard.find(shard.doc_ids)
                if (shard.doc_ids[np.maximum(found, 0)] != shard.doc_ids)[shard.known].any() or (found[shard.known] < 0).any():
                    raise ValueError(f"{path}: the index does not lead to its documents")
                for at in range(0, n, 4096):
                    end = min(at + 4096, n)
                    raw = memoryview(shard.ids(at, end).tobytes())
                    cut = ((shard.offsets[at:end + 1] - shard.offsets[at]) * 4).tolist()
                    part = row[at:end]
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(shard.doc_ids[part], mask=~shard.known[part]),
                        "start": pa.array(start + shard.offsets[part]), "n_tokens": pa.array(np.diff(shard.offsets)[part]),
                        "ids_crc32": pa.array([zlib.crc32(raw[a:z]) for a, z in zip(cut, cut[1:])], pa.int64())})
    spread = shards.select("path", "start").repartition(F.col("path"))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files_round_trip(spark: SparkSession, docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write the files to a new shared folder and return what they hold."""
    folder = new_run_dir(spark, "token-files")
    return read_token_files(write_token_files(docs, tokenizer_file, folder, width=2))
