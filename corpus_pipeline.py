"""Clean a text corpus for training, stage by stage.

Each stage takes the documents that the one before kept and returns those it keeps, with
the same columns; the last returns the mix. `run` writes every stage's result to the
cluster's shared checkpoint folder, so a stage never repeats the work before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.llm import decontamination, mixing, ngram_join, quality, repeated_spans
from feedworks.llm.common import read_table, saved
from feedworks.llm.jobs import quality_model

#: Documents with a lower quality score go.
LEAST_QUALITY = 0.7


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that read like the ones labelled as bad."""
    scored = quality.with_quality(docs, quality_model(spark, folder), "_quality")
    return scored.where(F.col("_quality") >= LEAST_QUALITY).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, once."""
    groups = ngram_join.similar_documents(docs, n=5, similarity=0.8)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document has; documents of which nothing is left go."""
    cut = repeated_spans.drop_repeated_spans(docs)
    cut = cut.where("n_removed = 0 or text != ''")
    return _with_length(cut).select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    found = decontamination.find_passages(docs, read_table(spark, folder, "benchmark"))
    return found.where("found.n_hit = 0").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents in training order, repeated as their source's weight asks for."""
    served = mixing.fair_queue(docs).where("served").groupBy("doc_id", "epoch").agg(F.min("finish").alias("finish"))
    return docs.join(served, "doc_id").orderBy("finish", "doc_id", "epoch")


def _with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else docs


STAGES = [
    ("quality", keep_good_quality),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", drop_benchmark_passages),
    ("mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
