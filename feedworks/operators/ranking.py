"""Top-k and rank operators that never gather an unbounded set into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_n(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first `n` rows under a total order, numbered 1..n in that order.

    `orderBy().limit()` plans as a distributed take-ordered (each partition
    keeps its own top n), so only n rows per partition ever move; the
    numbering window then runs over those n rows alone.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def rank_top_with_ties(
    df: DataFrame, metric: str, n: int, rank_col: str = "rank"
) -> DataFrame:
    """Rows whose competition rank by `metric` (descending) is at most `n`.

    rank = 1 + number of rows with a strictly larger metric, so ties share a
    rank and can give more than n rows. The n largest metric values are ranked
    among themselves (n rows), and every row whose metric equals one of them is
    exactly a row with rank <= n. That small rank table is broadcast, so no
    global window over all rows is needed.
    """
    top_values = df.select(metric).orderBy(F.col(metric).desc()).limit(n)
    ranks = (
        top_values.withColumn(rank_col, F.rank().over(Window.orderBy(F.col(metric).desc())))
        .groupBy(metric)
        .agg(F.min(rank_col).alias(rank_col))
    )
    return df.join(F.broadcast(ranks), metric, "inner")


def rank_within(
    df: DataFrame, partition: Sequence[str], metric: str, max_rank: int, rank_col: str = "rank"
) -> DataFrame:
    """Competition rank by `metric` descending inside each partition, kept up to `max_rank`.

    Meant for already aggregated rows, where each partition holds one row per
    distinct key and so stays small.
    """
    w = Window.partitionBy(*partition).orderBy(F.col(metric).desc())
    return df.withColumn(rank_col, F.rank().over(w)).where(F.col(rank_col) <= max_rank)
