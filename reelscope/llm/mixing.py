"""Mix sources to target weights along a time-varying curriculum.

Every source gets a share of a word budget by its weight, at most a multiple of
its own size; what exceeds that is shared again among the others.  A source
gives whole copies of its documents, and one more copy of those first in a fixed
random order.  Where the next ones no longer fit, later ones of fitting lengths
fill the rest, so a long document does not keep a source from its target.

Each source also has a schedule, a weight that changes linearly over training
time.  Its integral is the part of the source used by a given time; inverting it
at the words that come before a copy gives the time at which the copy is due.
Sorting copies by that time yields the training order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelscope.llm.tables import store

WEIGHTS = (5.0, 2.0, 1.0)
BUDGET = 1.5
MOST_COPIES = 2
# Schedules per weight: the source's rate at the start and at the end of training.
SCHEDULES = ((0.5, 1.5), (1.0, 1.0), (1.5, 0.5))
# Parts of the random order, whose words are summed first on their own.
ORDER_PARTS = 8_192


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def fill_lengths(rest: Column, lengths: Column) -> Column:
    """How many documents of which length fill ``rest`` words: an array of (size, n).

    ``lengths`` holds (size, n) structs by falling size.  The longest that fit go
    first.  Going over by one document ends the filling where that comes closer.
    """
    kind = "array<struct<size: bigint, n: bigint>>"
    none = F.array().cast(kind)
    start = F.struct(rest.alias("rest"), none.alias("picked"), rest.alias("miss"), none.alias("best"))

    def pick(size: Column, n: Column) -> Column:
        return F.array(F.struct(size.alias("size"), n.alias("n")))

    def step(state: Column, length: Column) -> Column:
        size = length["size"]
        n = F.least(length["n"], F.floor(state["rest"] / size))
        picked = F.when(n > 0, F.concat(state["picked"], pick(size, n))).otherwise(state["picked"])
        over = (n + 1) * size - state["rest"]
        closer = (n < length["n"]) & (over < state["miss"])
        return F.struct(
            (state["rest"] - n * size).alias("rest"), picked.alias("picked"), F.when(closer, over).otherwise(state["miss"]).alias("miss"),
            F.when(closer, F.concat(state["picked"], pick(size, n + 1))).otherwise(state["best"]).alias("best"))
    return F.aggregate(lengths, start, step, lambda s: F.when(s["miss"] < s["rest"], s["best"]).otherwise(s["picked"]))


def source_plan(sized: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET) -> DataFrame:
    """One row per source and part of (source, part, size).

    The source's turn, size and target, the copies taken of all the part's
    documents, one more copy of how many documents by length (``fill``), and the
    words of the source in earlier parts (``ahead``).
    """
    lengths = store(sized.groupBy("source", "part", "size").agg(F.count("*").alias("n")), "mix-lengths")
    parts = lengths.groupBy("source", "part").agg(F.sum(F.col("size") * F.col("n")).alias("words"))
    # The windows without partitions below run over one row per source.
    sources = parts.groupBy("source").agg(F.sum("words").alias("source_size")).withColumn(
        "turn", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
    turn = (F.col("turn") % len(weights) + 1).cast("int")
    most = (F.lit(MOST_COPIES) * F.col("source_size")).cast("double")
    sources = sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn)).withColumn("most", most)
    full_first = Window.orderBy(F.col("most") / F.col("weight"), "turn")
    everything = Window.partitionBy()
    # Words per unit of weight if exactly the sources before this one reach their most.  Any wrong
    # choice of those gives a lower level than the right one, so the highest level settles it.
    left = budget * F.sum("source_size").over(everything) - (F.sum("most").over(full_first) - F.col("most"))
    rest = F.sum("weight").over(everything) - (F.sum("weight").over(full_first) - F.col("weight"))
    sources = sources.withColumn("level", left / rest)
    settled = F.max("level").over(everything)
    sources = sources.withColumn("target", F.least(settled * F.col("weight"), "most"))
    sources = sources.withColumn("copies", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("int"))
    sources = sources.withColumn("quota", F.col("target") - F.col("copies") * F.col("source_size"))

    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ordered = parts.withColumn("ahead", F.coalesce(F.sum("words").over(earlier), F.lit(0))).withColumnRenamed("source", "_source")
    fits = F.col("ahead") + F.col("words") <= F.col("quota")
    planned = store(ordered.join(sources, F.col("source").eqNullSafe(F.col("_source"))).select(
        "source", "part", "turn", "source_size", "target", (F.col("copies") + fits.cast("int")).alias("copies"), "ahead",
        F.when(~fits, F.col("quota") - F.col("ahead")).alias("rest")), "mix-parts")

    # The first part that does not fit leaves the rest to fill, from its own documents and later ones.
    open_parts = planned.where("rest is not null").select("turn", F.col("source").alias("_source"), F.col("part").alias("_part"), "rest")
    spare = lengths.where("size > 0").join(
        open_parts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("part") == F.col("_part"))).select("turn", "part", "size", "n", "rest")
    rests = open_parts.groupBy("turn").agg(F.max("rest").alias("rest"))
    # One entry per different length, far fewer than documents.
    by_length = spare.groupBy("turn", "size").agg(F.sum("n").alias("n")).join(rests, "turn").where("size < 2 * rest")
    chosen = by_length.groupBy("turn").agg(
        F.max("rest").alias("rest"), F.sort_array(F.collect_list(F.struct("size", "n")), asc=False).alias("lengths")
    ).select("turn", F.inline(fill_lengths(F.col("rest"), F.col("lengths")))).withColumnRenamed("n", "wanted")
    before = F.coalesce(F.sum("n").over(
        Window.partitionBy("turn", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    given = spare.join(chosen, ["turn", "size"]).withColumn("n", F.least("n", F.col("wanted") - before)).where("n > 0")
    fill = given.groupBy("turn", "part").agg(F.map_from_entries(F.collect_list(F.struct("size", "n"))).alias("fill"))
    return planned.drop("rest").join(fill, ["turn", "part"], "left")


def planned_copies(docs: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET) -> DataFrame:
    """Add _size, _source_size, _target, _copies, _turn, _order and _before to every row of ``docs`` (doc_id, text, source).

    ``_before`` counts the words of the source's documents earlier in the random
    order.  A null source is a source of its own; a null text has size 0.
    """
    order = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    ready = docs.withColumn("_size", word_count()).withColumn("_order", order)
    ready = ready.withColumn("_part", F.floor(F.col("_order") * ORDER_PARTS).cast("int"))
    sized = ready.select("source", F.col("_part").alias("part"), F.col("_size").alias("size"))
    plan = store(source_plan(sized, weights, budget), "mix-plan").select(
        F.col("source").alias("_source"), F.col("part").alias("_plan_part"), F.col("turn").alias("_turn"),
        F.col("source_size").alias("_source_size"), F.col("target").alias("_target"), F.col("copies").alias("_copies"), F.col("ahead").alias("_ahead"), F.col("fill").alias("_fill"))
    joined = ready.join(plan, ready["source"].eqNullSafe(F.col("_source")) & (F.col("_part") == F.col("_plan_part")))
    earlier = Window.partitionBy("_turn", "_part").orderBy("_order", "doc_id", "_size").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("_ahead") + F.coalesce(F.sum("_size").over(earlier), F.lit(0))
    alike = F.row_number().over(Window.partitionBy("_turn", "_part", "_size").orderBy("_order", "doc_id"))
    one_more = F.coalesce(alike <= F.try_element_at("_fill", "_size"), F.lit(False)).cast("int")
    return joined.withColumn("_before", before).withColumn("_copies", F.col("_copies") + one_more).drop(
        "_source", "_part", "_plan_part", "_ahead", "_fill")


def due_time(copy: Column, schedules: Sequence[tuple[float, float]] = SCHEDULES) -> Column:
    """Training time (0 to 1) at which a copy is due, from the planned columns.

    The share of the target used before it is inverted through the integral of
    the linear schedule: start * t + (end - start) * t**2 / 2.
    """
    words = copy * F.col("_source_size") + F.col("_before")
    used = F.coalesce(F.least(F.try_divide(words.cast("double"), F.col("_target")), F.lit(1.0)), F.lit(0.0))
    start = F.element_at(F.array(*[F.lit(float(a)) for a, _ in schedules]), (F.col("_turn") % len(schedules) + 1).cast("int"))
    end = F.element_at(F.array(*[F.lit(float(b)) for _, b in schedules]), (F.col("_turn") % len(schedules) + 1).cast("int"))
    curved = (F.sqrt(start * start + (end * end - start * start) * used) - start) / F.when(end != start, end - start)
    return F.coalesce(curved, used)


def mixture(docs: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET) -> DataFrame:
    """How much of each document the mix takes, in order of first use.

    doc_id, size, source_size, target, taken (words, copies counted), first_due.
    """
    planned = planned_copies(docs.select("doc_id", "text", "source"), weights, budget)
    rows = planned.select(
        "doc_id", F.col("_size").alias("size"), F.col("_source_size").alias("source_size"), F.col("_target").alias("target"),
        (F.col("_size") * F.col("_copies")).alias("taken"), due_time(F.lit(0)).alias("first_due"))
    return rows.repartitionByRange("first_due", "doc_id").sortWithinPartitions("first_due", "doc_id")


def training_order(docs: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET) -> DataFrame:
    """The mix itself: every copy taken, with the columns of ``docs``, sorted by the time it is due.

    ``training_position`` rises in that order, which files read again do not keep.
    """
    planned = planned_copies(docs, weights, budget).where("_copies > 0")
    copies = planned.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)))
    due = copies.withColumn("_due", due_time(F.col("_copy")))
    ordered = due.repartitionByRange("_due", "_order").sortWithinPartitions("_due", "_order")
    return ordered.select(*docs.columns, F.monotonically_increasing_id().alias("training_position"))
