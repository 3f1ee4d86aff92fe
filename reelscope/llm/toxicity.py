"""Toxicity scores from a weighted lexicon.

Texts are folded first (look-alike letters and digits written for letters
become plain ones), then one Aho-Corasick pass finds all lexicon entries.  Words
that mix letters with digits or signs are looked up as written and with letters
throughout, and count by the heavier form.  A score grows with the weight found
per word of the text; entries inside an exception phrase do not count.

The lexicon is learned from labelled documents: words and word stems much more
frequent in toxic documents, weighted by their log-odds.  Words that carry such
a stem but occur in clean documents become exceptions.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from reelscope.llm.tables import labelled_sample

# Labelled documents the lexicon and its calibration are fitted on, at most.
LABELLED_ROWS = 12_000
# A lexicon entry occurs in this many toxic documents and has at least these log-odds.
LEAST_TOXIC_DOCS = 4
LEAST_LOG_ODDS = 2.5
# Surprise of its toxic count (twice the log-likelihood gain), so chance words stay out.
LEAST_SURPRISE = 24.0
SHORTEST_STEM, LONGEST_STEM = 4, 12
LEXICON_SIZE = 20_000

# Letters that look like Latin ones, each above its replacement.
LOOKALIKES = str.maketrans(
    "аеіорсухѕјһԁԛԝкмнтвɡıοαενικτρυχ",
    "aeiopcyxsjhdqwkmhtbgioaeviktpux",
)
# Digits and signs written for letters, each above the letter meant.
DIGITS = str.maketrans("013457@$", "oieastas")
# A word with such a digit or sign; each word is tried once, from its start.
_MIXED = re.compile(r"(?<![\w@$])[^\W013457]*+[013457@$][\w@$]*+")
# Digits and signs between letters, or before three or more, mostly stand for letters.
_MEANT = re.compile(r"[^\W\d][013457@$]+[^\W\d]|^[013457@$]+[^\W\d]{3}")
_LETTER = re.compile(r"[^\W\d]")
_GAP = re.compile(r"\W+")


def _spaced(text: str) -> str:
    return f" {_GAP.sub(' ', text).strip()} "


def readings(text: str | None) -> tuple[str, list[tuple[str, str]]]:
    """The folded text, and for each word mixing letters with digits or signs its form there and its other one."""
    text = (text or "").lower().replace("_", " ")
    if not text.isascii():
        text = text.translate(LOOKALIKES)
    others: list[tuple[str, str]] = []

    def read(m: re.Match) -> str:
        plain = m[0]
        if not _LETTER.search(plain):
            return plain
        likely, other = plain, plain.translate(DIGITS)
        if _MEANT.search(plain):
            likely, other = other, likely
        others.append((_spaced(likely), _spaced(other)))
        return likely
    return _spaced(_MIXED.sub(read, text)), others


def fold(text: str | None) -> str:
    """Lower-case words with plain letters in their likelier form, one space around each."""
    return readings(text)[0]


@dataclass(frozen=True)
class Lexicon:
    """Entries are matched against folded text: ' word ' is a whole word, ' stem' the start of one."""

    weights: tuple[tuple[str, float], ...]
    exceptions: tuple[str, ...] = field(default=())
    slope: float = 1.0
    offset: float = -2.0


@lru_cache(maxsize=2)
def _automaton(lexicon: Lexicon) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase, weight in lexicon.weights:
        found.add_word(phrase, (len(phrase), weight))
    for phrase in lexicon.exceptions:
        found.add_word(phrase, (len(phrase), None))
    found.make_automaton()
    return found


def _weight(folded: str, lexicon: Lexicon) -> float:
    hits, spared = [], []
    for end, (length, weight) in _automaton(lexicon).iter(folded):
        (spared if weight is None else hits).append((end - length + 1, end, weight))
    if spared:
        # A hit lies inside an exception if one that starts no later reaches its end.
        spared.sort(key=lambda s: s[:2])
        starts, reach = [a for a, _, _ in spared], list(accumulate((b for _, b, _ in spared), max))
        hits = [h for h in hits if not (at := bisect_right(starts, h[0])) or reach[at - 1] < h[1]]
    return sum(h[2] for h in hits)


def density(text: str | None, lexicon: Lexicon) -> float:
    """Lexicon weight per hundred words, on a log scale; texts below 50 words count as 50."""
    if not lexicon.weights:
        return 0.0
    folded, others = readings(text)
    weight = _weight(folded, lexicon)
    for likely, other in others:
        if more := _weight(other, lexicon):
            weight += max(more - _weight(likely, lexicon), 0)
    return math.log1p(100 * weight / max(folded.count(" ") - 1, 50))


def _term_counts(batches):
    """Per batch of (text, toxic): each word and stem with its number of toxic and of clean texts."""
    for b in (b.slice(at, 1_000) for b in batches for at in range(0, b.num_rows, 1_000)):
        counts: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for text, toxic in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
            folded, others = readings(text)
            words = set(folded.split()).union(*(other.split() for _, other in others))
            counts[toxic].update([f" {w} " for w in words])
            counts[toxic].update({f" {w[:n]}" for w in words for n in range(SHORTEST_STEM, min(len(w), LONGEST_STEM) + 1)})
        for toxic, found in counts.items():
            n = pa.array(found.values(), pa.int64())
            none = pa.array(np.zeros(len(n), np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), *((n, none) if toxic else (none, n))], ["term", "a", "b"])


def learn_lexicon(sample: DataFrame) -> Lexicon:
    """Fit entries, exceptions and calibration on a stored sample of (text, toxic)."""
    totals = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        return Lexicon(())
    terms = sample.select("text", "toxic").mapInArrow(_term_counts, "term string, a long, b long")
    a, b = F.col("a"), F.col("b")
    odds = F.log((a + 0.5) / (toxic - a + 0.5)) - F.log((b + 0.5) / (clean - b + 0.5))
    counts = terms.groupBy("term").agg(F.sum("a").alias("a"), F.sum("b").alias("b")).withColumn("odds", odds)
    surprise = 2 * a * F.log(a * (toxic + clean) / ((a + b) * toxic))
    strong = counts.where((a >= LEAST_TOXIC_DOCS) & (F.col("odds") >= LEAST_LOG_ODDS) & (surprise >= LEAST_SURPRISE))
    found = {r["term"]: r for r in strong.orderBy(F.desc("odds"), "term").limit(LEXICON_SIZE).collect()}
    # A stem must say more than its most telling word; a longer entry more than the stem it starts with.
    widest: dict[str, int] = {}
    for term, r in found.items():
        if term.endswith(" "):
            for n in range(SHORTEST_STEM + 1, len(term)):
                widest[term[:n]] = max(widest.get(term[:n], 0), r["a"])
    entries = {t for t, r in found.items() if t.endswith(" ") or r["a"] >= 2 * widest.get(t, 0)}
    weights = tuple(sorted(
        (t, found[t]["odds"]) for t in entries
        if not any(t[:n] in entries for n in range(SHORTEST_STEM + 1, len(t)))))
    stems = [t for t, _ in weights if not t.endswith(" ")]
    exceptions = ()
    if stems:
        harmless = counts.where((a == 0) & (b >= LEAST_TOXIC_DOCS) & F.col("term").endswith(" "))
        starts = F.broadcast(sample.sparkSession.createDataFrame([(s, len(s)) for s in stems], "stem string, n int"))
        lengths = sorted({len(s) for s in stems})
        begun = harmless.select("term", F.explode(F.array(*[F.substring("term", 1, n) for n in lengths])).alias("stem"))
        exceptions = tuple(sorted(r[0] for r in begun.join(starts, "stem").select("term").distinct().orderBy("term").limit(LEXICON_SIZE).collect()))
    raw = Lexicon(weights, exceptions)
    points = _with_density(sample.select("text", "toxic"), raw).select("toxic", "_density").toPandas()
    slope, offset = _logistic(points["_density"].to_numpy(), points["toxic"].to_numpy())
    return Lexicon(weights, exceptions, slope, offset)


def _with_density(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add column ``_density``; texts become Python strings a few at a time."""
    where = docs.columns.index("text")

    def run(batches):
        for b in batches:
            for at in range(0, b.num_rows, 256):
                part = b.slice(at, 256)
                found = pa.array([density(t, lexicon) for t in part.column(where).to_pylist()], pa.float64())
                yield pa.RecordBatch.from_arrays([*part.columns, found], [*b.schema.names, "_density"])
    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField("_density", DoubleType())]))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a lightly penalised logistic curve, by Newton steps."""
    design, beta = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        hessian = design.T @ (design * (p * (1 - p) + 1e-9)[:, None]) + np.diag([0.05, 0.0])
        step = np.linalg.solve(hessian, design.T @ (y - p) - np.array([0.05 * beta[0], 0.0]))
        beta += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return max(float(beta[0]), 0.0), float(beta[1])


def score_toxicity(docs: DataFrame, lexicon: Lexicon, threshold: float = 0.3) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) to every row.

    A null or empty text scores like one without any lexicon entry.
    """
    score = 1 / (1 + F.exp(-(F.col("_density") * lexicon.slope + lexicon.offset)))
    return _with_density(docs, lexicon).withColumn("score", score).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")).drop("_density")


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> Lexicon:
    """Learn a lexicon from at most ``rows`` labelled documents; labels other than 0 and 1 are ignored."""
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    return learn_lexicon(labelled_sample(docs, known, rows, "toxicity-sample"))


def held_out(doc_id: str = "doc_id"):
    """True for the quarter of documents whose labels are kept for evaluation."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """doc_id, held_out, score, predicted per document; fitted without the held-out labels."""
    lexicon = fit_toxicity(docs, labels.where(~held_out()))
    scored = score_toxicity(docs.select("doc_id", "text"), lexicon, threshold)
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
