"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 64 marks each; a full set of this many words takes some 40 MB wherever it is broadcast.
KEY_WORDS = 1 << 20


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join where NULL keys match NULL keys (``<=>``), keeping one copy of the keys."""
    renamed = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys])
    out = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti"):
        return out
    if how in ("right", "right_outer", "full", "full_outer", "outer"):
        for k in keys:
            out = out.withColumn(k, F.coalesce(left[k], F.col(f"__r_{k}")))
    return out.drop(*[f"__r_{k}" for k in keys])


def _mark(key: str) -> tuple[Column, Column]:
    """The word and the bit in it that stand for a key."""
    h = F.xxhash64(key)
    return F.pmod(h, F.lit(KEY_WORDS)), F.shiftrightunsigned(h, 58).cast("int")


def split_by_key(rows: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The ``rows`` whose ``key`` may be in ``keys``, and those whose key is certainly not.

    Each key sets one of 64 million marks, which are broadcast, so ``rows`` are told apart without a shuffle and
    only the first part needs an exact join.  A key that shares its mark with another one only makes that part larger.
    """
    word, bit = _mark(key)
    marks = keys.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word").agg(
        F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_marks"))
    marked = rows.join(F.broadcast(marks), word == F.col("_word"), "left")
    found = F.coalesce(F.getbit("_marks", bit), F.lit(0)) == 1
    return marked.where(found).select(*rows.columns), marked.where(~found).select(*rows.columns)
