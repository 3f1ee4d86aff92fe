"""Prepare a corpus for training: filter, de-duplicate, mix and pack its documents.

``run`` applies the stages in order.  Each stage's result is written as Parquet
and read again as the next one's input, so a restart or a lost executor never
repeats an earlier stage.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.llm.mixing import training_order
from reelscope.llm.overlap_join import link_similar
from reelscope.llm.packing import pack_documents
from reelscope.llm.quality import grade_texts, train_grades, usefulness
from reelscope.llm.tables import store
from reelscope.llm.toxicity import fit_toxicity, score_toxicity


def accepted(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], rule: str) -> DataFrame:
    """The rows whose verdict, in columns that ``judge`` adds, meets ``rule``; own columns may have any names."""
    apart = {c: f"_own_{k}" for k, c in enumerate(docs.columns) if c not in ("doc_id", "text")}
    judged = judge(docs.withColumnsRenamed(apart)).where(rule)
    return judged.select(*[F.col(apart.get(c, c)).alias(c) for c in docs.columns])


def keep_well_written(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely poor than not; empty ones go too."""
    model = train_grades(docs, usefulness(spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return accepted(docs, lambda d: grade_texts(d, model), "pass_chance >= 0.5")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score reaches the threshold; empty ones stay."""
    lexicon = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return accepted(docs, lambda d: score_toxicity(d, lexicon), "predicted = 0")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates, once."""
    first = link_similar(docs).where("is_first").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    keyed = docs.withColumn("_text_hash", F.xxhash64("text"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_hash") == F.col("_hash"))
    return keyed.join(first, same, "left_semi").dropDuplicates(["doc_id", "_text_hash"]).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order, as many copies of each as its source's target asks for."""
    return training_order(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all copies and their places in sequences of 1,024 tokens, numbered along the training order."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), order="training_position")


STAGES = [
    ("quality", keep_well_written),
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed corpus of the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
