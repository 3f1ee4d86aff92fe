"""The corpus pipeline from start to end, with columns named like those its stages add."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from reelscope.llm.tables import store


def test_stages_follow_each_other(spark, sf_small, scratch_dir):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    own = docs.withColumn("score", F.lit("mine")).withColumn("pass_chance", F.col("doc_id") * 2).withColumn("predicted", F.lit(7))
    own.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.read.parquet(f"{sf_small}/labels.parquet").write.parquet(f"{scratch_dir}/labels.parquet")
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    for (name, stage), _ in zip(corpus_pipeline.STAGES, range(3)):
        kept = store(stage(spark, docs, scratch_dir), "stage")
        assert sorted(kept.columns) == sorted(own.columns), name
        assert 0 < kept.count() <= docs.count() and kept.exceptAll(own).count() == 0, name
    packed = corpus_pipeline.run(spark, scratch_dir)
    places = packed.groupBy("sequence_id").agg(F.sum("length").alias("used"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert packed.count() > 0 and places.where("used != end OR used > 1024").count() == 0


def test_empty_corpus(spark, sf_small, scratch_dir):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").limit(0).write.parquet(f"{scratch_dir}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
