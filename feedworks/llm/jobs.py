"""One function per job on the text tables, each taking (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.llm import (
    decontamination,
    language,
    mixing,
    ngram_join,
    quality,
    repeated_spans,
    simhash,
    vector_search,
    wrappers,
)
from feedworks.llm.common import held_out, read_table
from feedworks.llm.token_alignment import alignment_report


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a 5:2:1 mix of the sources takes from every document."""
    queue = mixing.fair_queue(read_table(spark, folder, "documents"))
    taken = F.sum(F.when(F.col("served"), F.col("size")).otherwise(0)).alias("taken")
    return queue.groupBy("doc_id", "size", "source_size", "target").agg(taken)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat ten consecutive words of a benchmark item."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"),
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85% of their distinct runs of four words."""
    docs = read_table(spark, folder, "documents")
    return ngram_join.similar_documents(docs, n=4, similarity=0.85).withColumnRenamed(
        "n_ngrams", "n_shingles"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", "lang", held_out(F.col("doc_id")).alias("held_out")
    )
    profiles = language.fit(docs.where("not held_out"))
    return language.with_language(docs.drop("lang"), profiles).select(
        "doc_id", "held_out", F.col("language.lang").alias("lang_pred"), "language.score"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return (
        quality.with_quality(docs, quality_model(spark, folder))
        .select(
            "doc_id",
            held_out(F.col("doc_id")).alias("held_out"),
            "score",
            (F.col("score") >= 0.7).cast("int").alias("predicted"),
        )
    )


def quality_model(spark: SparkSession, folder: str) -> quality.QualityModel:
    """The quality model of a folder's labels, without the documents held out for tests."""
    labels = read_table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    return quality.fit(labels, read_table(spark, folder, "documents"))


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier document or passage has."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return repeated_spans.drop_repeated_spans(docs)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return wrappers.extract_text(read_table(spark, folder, "pages")).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars")
    )


def most_similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth vector."""
    component = F.col("embedding")
    vectors = (
        read_table(spark, folder, "embeddings")
        .where(vector_search.usable(component))
        .select("vec_id", F.transform(
            component, lambda x: F.floor(x.cast("double") * 1024).cast("bigint")).alias("vector"))
    )
    return vector_search.nearest(vectors, vectors.where("vec_id % 100 = 0"))


def near_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHashes of four-word runs differ in at most four bits."""
    return simhash.near_fingerprints(read_table(spark, folder, "documents"), n=4, distance=4)


def token_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Agreement of a byte-level and a piece tokenizer on every document.

    `tokenizers` is the folder with their files; by default, the one that the environment
    variable TOKENIZER_DIR names.
    """
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    return alignment_report(
        read_table(spark, folder, "documents"),
        os.path.join(tokenizers, "byte_bpe_50k.json"),
        os.path.join(tokenizers, "piece_bpe_32k.model"),
    )
