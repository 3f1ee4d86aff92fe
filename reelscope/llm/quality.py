"""Text quality grades by ordinal regression.

A cumulative-link model gives each text one latent value, a weighted sum over
hashed text features, and compares it with ordered thresholds: the chance that
a text's grade is at least k is the logistic of the value minus threshold k.
All grades share the weights.  The features are shares of hashed words, of
hashed character-class triples (shouting, symbol noise, table debris), and of
words that repeat one of the two before them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from reelscope.llm import words as W
from reelscope.llm.tables import labelled_sample

# Graded documents the model is fitted on, at most.
GRADED_ROWS = 6_000
WORD_BINS = 2_048
SHAPE_BINS = 1_024
BINS = WORD_BINS + SHAPE_BINS + 2
STEPS = 300
# Words are many and mostly rare, so they are fitted more timidly than shapes.
WORD_TRUST = 0.03

# Character classes of bytes: letters by case, digits, line ends, white space; each sign is its own class.
_CLASS = np.arange(256, dtype=np.uint32) + 8
_CLASS[97:123], _CLASS[128:], _CLASS[65:91], _CLASS[48:58] = 1, 1, 2, 3
_CLASS[[9, 11, 12, 13, 32]], _CLASS[10] = 4, 5


@dataclass(frozen=True)
class GradeModel:
    weights: np.ndarray
    thresholds: np.ndarray


def _features(data: np.ndarray, offsets: np.ndarray):
    """For each feature group: (row of each item, its bin)."""
    row, _, word = W.words(data, offsets, lower=False)
    yield row, (word >> np.uint64(40)).astype(np.int64) % WORD_BINS
    kind = _CLASS[data]
    triple = (kind[:-2] * np.uint32(40503) + kind[1:-1] * np.uint32(2654435761) + kind[2:] * np.uint32(2246822519)) if len(data) > 2 else kind[:0]
    at = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(triple)]
    yield at, WORD_BINS + (triple >> np.uint32(12)).astype(np.int64) % SHAPE_BINS
    same = np.zeros((2, len(word)), bool)
    for back in (1, 2):
        same[back - 1, back:] = (word[back:] == word[:-back]) & (row[back:] == row[:-back])
    yield row, np.where(same.any(axis=0), BINS - 2, BINS - 1)


def latent(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """The weighted feature shares of each text; minus infinity for one without words."""
    out = np.zeros(len(texts))
    for at, end, data, offsets in W.slices(texts):
        for group, (row, bins) in enumerate(_features(data, offsets)):
            n = np.bincount(row, minlength=end - at)
            out[at:end] += np.bincount(row, weights[bins], end - at) / np.maximum(n, 1)
            if group == 0:
                out[at:end][n == 0] = -np.inf
    return out


def _sparse(batches):
    for b in batches:
        for at, end, data, offsets in W.slices(b.column(0)):
            cells, shares = [], []
            for row, bins in _features(data, offsets):
                n = np.bincount(row, minlength=end - at)
                cell, count = np.unique(row * BINS + bins, return_counts=True)
                cells.append(cell)
                shares.append(count / n[cell // BINS])
            cell, share = np.concatenate(cells), np.concatenate(shares).astype(np.float32)
            order = np.argsort(cell, kind="stable")
            cut = np.searchsorted(cell[order], np.arange(end - at + 1) * BINS)
            for k, grade in enumerate(b.column(1)[at:end].to_pylist()):
                part = order[cut[k]:cut[k + 1]]
                yield pa.RecordBatch.from_pydict({
                    "grade": pa.array([grade], pa.int32()),
                    "bins": [(cell[part] % BINS).astype("<u2").tobytes()],
                    "shares": [share[part].tobytes()]})


def fit_grades(x: np.ndarray, grade: np.ndarray, penalty: float = 1e-3) -> GradeModel:
    """Maximum likelihood with a ridge penalty, by Adam over the whole sample.

    ``grade`` counts from 0.  Thresholds stay ordered because all but the first
    are fitted as positive steps from the one before.
    """
    top = int(grade.max()) if len(grade) else 0
    scale = 1 / (x.std(axis=0) + 1e-4) if len(x) else np.ones(x.shape[1])
    scale = np.minimum(scale, 1e3).astype(np.float32)
    scale[:WORD_BINS] *= WORD_TRUST
    z, middle = x * scale, (x * scale).mean(axis=0) if len(x) else np.zeros(x.shape[1], np.float32)
    z -= middle
    reach = [np.mean(grade >= k) for k in range(1, top + 1)]
    theta = np.array([np.log((1 - p + 1e-3) / (p + 1e-3)) for p in reach])
    params = np.concatenate([np.zeros(x.shape[1]), theta[:1], np.log(np.maximum(np.diff(theta), 1e-2))])
    m, v = np.zeros_like(params), np.zeros_like(params)
    d = x.shape[1]
    for step in range(1, STEPS + 1 if top else 1):
        steps = np.exp(params[d + 1:])
        theta = params[d] + np.append(0, np.cumsum(steps))
        f = z @ params[:d].astype(np.float32)
        above = 1 / (1 + np.exp(-np.clip(f[:, None] - theta, -30, 30)))      # chance of grade >= k
        upper = np.column_stack([np.ones(len(f)), above])                     # >= grade
        lower = np.column_stack([above, np.zeros(len(f))])                    # >= grade + 1
        i = np.arange(len(f))
        p, q = upper[i, grade], lower[i, grade]
        likely = np.maximum(p - q, 1e-9)
        up, down = p * (1 - p) / likely, q * (1 - q) / likely
        to_theta = np.zeros(top)
        np.add.at(to_theta, grade[grade > 0] - 1, up[grade > 0])
        np.add.at(to_theta, grade[grade < top], -down[grade < top])
        g = np.empty_like(params)
        g[:d] = -(z.T @ (up - down).astype(np.float32)) / len(f) + penalty * params[:d]
        g[d] = to_theta.sum() / len(f)
        g[d + 1:] = np.cumsum(to_theta[::-1])[::-1][1:] * steps / len(f)
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        params -= 0.03 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    weights = params[:d] * scale
    theta = params[d] + np.append(0, np.cumsum(np.exp(params[d + 1:]))) if top else np.zeros(0)
    return GradeModel(weights, theta + float(middle @ params[:d]))


def train_grades(docs: DataFrame, graded: DataFrame, rows: int = GRADED_ROWS) -> GradeModel:
    """Fit on at most ``rows`` documents of ``graded`` (doc_id, grade from 0); null grades are ignored."""
    sample = labelled_sample(docs, graded.where("grade >= 0").select("doc_id", F.col("grade").cast("int").alias("grade")), rows, "grade-sample")
    found = sample.select("text", "grade").mapInArrow(_sparse, "grade int, bins binary, shares binary").toPandas()
    x = np.zeros((len(found), BINS), np.float32)
    for k, (bins, shares) in enumerate(zip(found["bins"], found["shares"])):
        x[k, np.frombuffer(bins, "<u2")] = np.frombuffer(shares, np.float32)
    return fit_grades(x, found["grade"].to_numpy(np.int64))


def grade_texts(docs: DataFrame, model: GradeModel, passing: int = 1) -> DataFrame:
    """Add ``expected_grade`` and ``pass_chance`` (chance of grade ``passing`` or better) to every row.

    A null or empty text has no features and gets the lowest values, 0.  With
    no graded documents to learn from, every other text gets a chance of 1.
    """
    where = docs.columns.index("text")
    weights, thresholds = model.weights, model.thresholds

    def run(batches):
        for b in batches:
            value = latent(b.column(where), weights)
            blank = np.isneginf(value)
            above = 1 / (1 + np.exp(-np.clip(value[:, None] - thresholds, -30, 30)))
            chance = above[:, passing - 1] if len(thresholds) >= passing else np.ones(len(value))
            yield pa.RecordBatch.from_arrays(
                [*b.columns, pa.array(np.where(blank, 0.0, above.sum(axis=1))), pa.array(np.where(blank, 0.0, chance))],
                [*b.schema.names, "expected_grade", "pass_chance"])
    added = [StructField("expected_grade", DoubleType()), StructField("pass_chance", DoubleType())]
    return docs.mapInArrow(run, StructType([*docs.schema.fields, *added]))


def usefulness(labels: DataFrame) -> DataFrame:
    """Grades from the two binary labels: 0 poor, 1 well written but toxic, 2 well written and clean."""
    grade = F.when(F.col("quality") == 0, 0).when(F.col("quality") == 1, F.when(F.col("toxic") == 1, 1).otherwise(2))
    return labels.select("doc_id", grade.alias("grade"))
