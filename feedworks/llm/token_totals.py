"""Keep token totals by source, language and tokenizer up to date from batches of changes.

A change is an inserted or deleted document, or the two sides of a revision. Each adds
its tokens with a sign, so a batch comes down to a few signed sums. Every batch has a
partition of its own in the totals table; committing it again replaces that partition,
so a retried batch never counts twice. The totals are the sums over all partitions.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.sinks.warehouse import merge_partition

#: What each kind of change does to the totals.
SIGNS = {"insert": 1, "update_after": 1, "delete": -1, "update_before": -1}
#: How byte-level vocabularies split text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def token_count(text: Column, vocabulary: str, split: str = SPLIT) -> Column:
    """Number of tokens of a text; 0 for NULL.

    `vocabulary` is a file of ranked tokens that the driver can read; it travels to the
    executors with the tasks.
    """
    with open(vocabulary, "rb") as lines:
        ranked = lines.read()

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranked.splitlines())}
        encoding = tiktoken.Encoding("ranks", pat_str=split, mergeable_ranks=ranks, special_tokens={})
        for texts in batches:
            yield pa.array([len(encoding.encode_ordinary(t)) if t else 0 for t in texts.to_pylist()], pa.int64())

    return F.arrow_udf(count, "bigint")(text)


def commit_batch(
    changes: DataFrame, batch: str, table: str, vocabulary: str, version: str, split: str = SPLIT
) -> None:
    """Add a batch of changes (change, source, lang, text) to the totals, once.

    `batch` names it; `version` names the tokenizer. `change` is one of insert, delete,
    update_before and update_after; any other value, NULL too, fails the batch before it is
    committed. NULL sources and languages have totals of their own. An empty batch is
    committed as one without sums.
    """
    known = F.create_map(*[F.lit(x) for pair in SIGNS.items() for x in pair])
    sign = F.coalesce(
        F.try_element_at(known, F.coalesce("change", F.lit(""))),
        F.raise_error(F.concat(F.lit("unknown change: "), F.coalesce("change", F.lit("NULL")))).cast("int"),
    )
    sums = (
        changes.select(sign.alias("sign"), "source", "lang", token_count(F.col("text"), vocabulary, split).alias("n"))
        .groupBy("source", "lang")
        .agg(F.sum("sign").cast("bigint").alias("documents"), F.sum(F.col("sign") * F.col("n")).alias("tokens"))
        .select("source", "lang", F.lit(version).alias("tokenizer"), "documents", "tokens")
    )
    merge_partition(sums, table, "batch", batch)


def totals(spark: SparkSession, table: str) -> DataFrame:
    """Documents and tokens by source, lang and tokenizer; groups whose documents are all gone are left out."""
    return (
        spark.table(table).groupBy("source", "lang", "tokenizer")
        .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        .where("documents != 0 or tokens != 0")
    )
