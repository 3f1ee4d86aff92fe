"""I-Match fingerprints: hashes of the terms in a band of inverse document frequency.

Very common terms say little and very rare ones are often noise, so only terms
within a band of document frequency count.  A document's distinct terms in the
band are sorted and hashed, once for each of several random subsets of that
lexicon.  Small edits leave the hashes of the subsets they miss unchanged, so
the share of equal hashes measures likeness.

Everything runs as Spark SQL expressions.  Terms are numbered by hash into a
fixed number of slots, which bounds the lexicon: it is one character per slot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelscope.llm.tables import store

SLOTS = 1 << 18
# Band of document frequency, as shares of all documents with text.
RAREST, COMMONEST = 1e-5, 0.2
# Random splits of the lexicon: into how many parts, and how many of those are hashed as subsets.
# Long documents show edits in the thin parts; short ones only have terms in the thick ones.
SPLITS = ((8, 8), (16, 12), (64, 16), (256, 16), (1024, 16))
# xxhash64 of an array without elements: its seed.
HASH_OF_NOTHING = 42
# Parts of the id range in which documents are put in order.
MOST_RANGES = 16_384


def term_slots(text: Column) -> Column:
    """The distinct slots of a text's lower-case terms (runs of letters and digits)."""
    terms = F.array_distinct(F.split(F.lower(text), r"[^\p{L}\p{N}]+"))
    return F.array_distinct(F.transform(F.array_remove(terms, ""), lambda t: F.pmod(F.xxhash64(t), F.lit(SLOTS)).cast("int")))


def lexicon(texts: DataFrame, rarest: float = RAREST, commonest: float = COMMONEST) -> str:
    """One character per slot, '1' where the slot's document frequency lies in the band.

    ``texts`` has a column ``text``; all its rows are counted.
    """
    slots = texts.select(F.explode(term_slots(F.col("text"))).alias("slot"))
    counted = store(slots.groupBy("slot").agg(F.count("*").alias("n")), "imatch-slots")
    total = texts.where("length(text) > 0").count()
    banded = F.when((F.col("n") >= rarest * total) & (F.col("n") <= F.greatest(F.lit(commonest * total), F.lit(2.0))), "1").otherwise("0")
    every = texts.sparkSession.range(SLOTS).select(F.col("id").cast("int").alias("slot"))
    marks = every.join(counted, "slot", "left").select("slot", F.coalesce(F.when(F.col("n").isNull(), "0"), banded).alias("mark"))
    # A bounded table: one character for each of SLOTS slots.
    return marks.agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("slot", "mark"))), lambda s: s["mark"]), "")).first()[0]


def band_terms(text: Column, band: str) -> Column:
    """A text's sorted term slots within the band."""
    marks = F.lit(band.encode())
    return F.sort_array(F.filter(term_slots(text), lambda s: F.substring(marks, s + 1, F.lit(1)) == F.lit(b"1")))


def with_hashes(df: DataFrame, text: str, band: str, name: str) -> DataFrame:
    """Add column ``name``: one hash per random subset of the lexicon, null where the text has no term in it."""
    df = df.withColumn("_terms", band_terms(F.col(text), band))
    # The terms of each split's subsets come first, in columns of their own, so that they are found once.
    for parts, used in SPLITS:
        df = df.withColumn(f"_of_{parts}", F.filter("_terms", lambda s: F.pmod(F.hash(s, F.lit(parts)), F.lit(parts)) < used))
    hashes = [
        F.nullif(F.xxhash64(F.filter(f"_of_{parts}", lambda s: F.pmod(F.hash(s, F.lit(parts)), F.lit(parts)) == k)), F.lit(HASH_OF_NOTHING))
        for parts, used in SPLITS for k in range(used)]
    return df.withColumn(name, F.array(*hashes)).drop("_terms", *[f"_of_{parts}" for parts, _ in SPLITS])


def as_text(hashes: Column) -> Column:
    """A fingerprint as text: the subsets' hashes in hexadecimal, '-' where a subset is empty."""
    return F.array_join(F.transform(hashes, lambda h: F.coalesce(F.lower(F.hex(h)), F.lit("-"))), ".")


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes among the subsets that either text fills; 1 for two empty fingerprints."""
    pairs = F.arrays_zip(a.alias("a"), b.alias("b"))
    filled = F.size(F.filter(pairs, lambda p: p["a"].isNotNull() | p["b"].isNotNull()))
    equal = F.size(F.filter(pairs, lambda p: p["a"] == p["b"]))
    return F.when(filled == 0, 1.0).otherwise(equal / filled)


def with_ranges(docs: DataFrame) -> DataFrame:
    """Add ``range`` and ``guest``: id ranges in which each document meets the next one.

    Ranges are equally wide parts of the ids, at most MOST_RANGES.  The first
    document of each range also appears as a guest of the range before it, and
    that of the first range as a guest of the last.
    """
    ends = docs.agg(F.min("doc_id"), F.max("doc_id"), F.count("*")).first()
    low, high, rows = ends[0] or 0, ends[1] or 0, ends[2]
    width = max(1, -(-(high - low + 1) // max(1, min(MOST_RANGES, rows // 100))))
    ranged = docs.withColumn("range", F.coalesce(F.floor((F.col("doc_id").cast("double") - float(low)) / float(width)), F.lit(-1)))
    firsts = ranged.groupBy("range").agg(F.min("doc_id").alias("_first"))
    # At most MOST_RANGES + 1 rows, so the window and the broadcast are bounded.
    along = Window.orderBy("range")
    around = Window.partitionBy()
    firsts = firsts.withColumn("_before", F.coalesce(F.lag("range").over(along), F.max("range").over(around)))
    placed = ranged.join(F.broadcast(firsts), "range")
    own = F.struct(F.col("range"), F.lit(False).alias("guest"))
    guest = F.struct(F.col("_before").alias("range"), F.lit(True).alias("guest"))
    seats = F.when(F.col("doc_id").eqNullSafe(F.col("_first")), F.array(own, guest)).otherwise(F.array(own))
    return placed.select(*docs.columns, F.inline(seats))


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited copy whose last quarter comes from the next document.

    doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited
    and near_next (likeness to the edited text and to the next document).  A null
    text is an empty one; equal texts have equal fingerprints; repeated rows are
    kept.  The next document is that of the next doc_id (nulls first, repeated
    ids by text hash); the first follows the last.  The texts are shuffled once.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    band = lexicon(docs)
    ranged = with_ranges(docs).repartitionByRange("range")
    hashed = with_hashes(ranged, "text", band, "hashes")
    order = Window.partitionBy("range").orderBy("guest", "doc_id", F.xxhash64("text"))
    quarter = F.floor(F.length("text") / 4).cast("int")
    followed = hashed.select(
        "doc_id", "text", "guest", "hashes",
        F.lead("text").over(order).alias("next_text"), F.lead("hashes").over(order).alias("next_hashes")).where(~F.col("guest"))
    edited = followed.withColumn("edited", F.concat(
        F.substring("text", F.lit(1), F.length("text") - quarter), F.substring("next_text", F.lit(1), quarter)))
    again = with_hashes(edited, "edited", band, "edited_hashes")
    return again.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("hashes")).alias("fingerprint"), as_text(F.col("edited_hashes")).alias("edited_fingerprint"),
        likeness(F.col("hashes"), F.col("edited_hashes")).alias("near_edited"),
        likeness(F.col("hashes"), F.col("next_hashes")).alias("near_next"))
