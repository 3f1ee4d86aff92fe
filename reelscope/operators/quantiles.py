"""Exact and approximate quantiles per group, safe for hot groups.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, so a group holding a third of all rows lands in one task.
:func:`exact_median` instead selects the middle ranks in three bounded steps:

1. count each distinct value per group (map-side combined),
2. histogram those counts into value buckets that are monotone in the value
   (a few hundred per group), find the bucket(s) holding the middle ranks,
3. rank values only inside those buckets.

No step holds more than one group's bucket histogram or one bucket's
distinct values, however large the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelscope.operators.joins import join_null_safe

# Buckets per doubling of |value|; more buckets mean smaller target buckets.
BUCKETS_PER_OCTAVE = 16


def value_bucket(v: Column) -> Column:
    """Monotone non-decreasing bucket of a double."""
    mag = F.floor(F.log2(F.abs(v) + F.lit(1.0)) * F.lit(BUCKETS_PER_OCTAVE))
    return F.signum(v).cast("long") * mag


def exact_median(df: DataFrame, keys: Sequence[str], value: str, out: str = "median") -> DataFrame:
    """Continuous median of ``value`` per group of ``keys`` (NULL keys form groups).

    Even counts give the mean of the two middle values; NULL values are
    ignored and a group of only NULLs gives NULL.
    """
    keys = list(keys)
    freq = (
        df.select(*keys, F.col(value).cast("double").alias("_v"))
        .groupBy(*keys, "_v")
        .agg(F.count(F.lit(1)).alias("_c"))
        .withColumn("_b", value_bucket(F.col("_v")))
    )
    valued = freq.where(F.col("_v").isNotNull())
    hist = valued.groupBy(*keys, "_b").agg(F.sum("_c").alias("_bc"))
    by_group = Window.partitionBy(*keys)
    hist = (
        hist.withColumn("_hi", F.sum("_bc").over(by_group.orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_n", F.sum("_bc").over(by_group))
        .withColumn("_lo", F.col("_hi") - F.col("_bc"))
        .withColumn("_k1", F.expr("(_n + 1) div 2"))
        .withColumn("_k2", F.expr("_n div 2 + 1"))
        .where(
            ((F.col("_lo") < F.col("_k1")) & (F.col("_k1") <= F.col("_hi")))
            | ((F.col("_lo") < F.col("_k2")) & (F.col("_k2") <= F.col("_hi")))
        )
        .select(*keys, "_b", "_lo", "_k1", "_k2")
    )

    cand = join_null_safe(valued, hist, [*keys, "_b"])
    in_bucket = Window.partitionBy(*keys, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    cand = cand.withColumn("_hi", F.col("_lo") + F.sum("_c").over(in_bucket)).withColumn(
        "_lo", F.col("_hi") - F.col("_c")
    )
    hit1 = (F.col("_lo") < F.col("_k1")) & (F.col("_k1") <= F.col("_hi"))
    hit2 = (F.col("_lo") < F.col("_k2")) & (F.col("_k2") <= F.col("_hi"))
    picks = cand.select(*keys, F.when(hit1, F.col("_v")).alias("_v1"), F.when(hit2, F.col("_v")).alias("_v2"))
    # Every group, including those with only NULL values, from the frequency table.
    every_group = freq.select(*keys, F.lit(None).cast("double").alias("_v1"), F.lit(None).cast("double").alias("_v2"))
    picked = picks.unionByName(every_group).groupBy(*keys).agg(F.max("_v1").alias("_v1"), F.max("_v2").alias("_v2"))
    med = F.when(F.col("_v1") == F.col("_v2"), F.col("_v1")).otherwise(
        F.lit(0.5) * F.col("_v1") + F.lit(0.5) * F.col("_v2")
    )
    return picked.select(*keys, med.alias(out))


def approx_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, probs: dict[str, float], accuracy: int = 10_000
) -> DataFrame:
    """``percentile_approx`` per group: sketch-merged, so hot groups combine map-side.

    Each result is a value of the group whose rank is within n / accuracy of
    the target rank.
    """
    names = list(probs)
    arr = F.percentile_approx(F.col(value), [probs[n] for n in names], accuracy)
    agg = df.groupBy(*keys).agg(arr.alias("_q"))
    return agg.select(*keys, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
