"""Mix sources to target weights by weighted fair queueing.

Every source is a queue of its documents in a random but repeatable order,
repeated up to `max_epochs` times. A source's weight in the queue is its target: its
share of the budget, in which sources too small for theirs have left the rest to the others. A
document's virtual finish time is the number of words its source has served when half of it is,
divided by that weight. All copies are sorted by finish time. At time t fair service has
handed out t times the budget, so the queue is cut at time 1, for all sources at once.

The running total of a source is taken in two steps: blocks of neighbouring rows are
summed first, then rows are added up inside their block. A source that holds most of the
rows is therefore spread over many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedworks.llm.common import saved, word_count


def source_targets(
    sizes: DataFrame, weights: Sequence[float], share: float = 1.0, max_epochs: int = 3
) -> DataFrame:
    """Words to take per source: (source, source_size, weight, target).

    `sizes` has source and source_size. Sources in code point order, NULL last, get
    `weights` in turn. They share `share` times all words; no target exceeds
    `max_epochs` times its source, and what such a source leaves is shared by weight.
    Works on one row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = sizes.withColumn("place", F.row_number().over(order) - 1).withColumn(
        "weight",
        F.element_at(
            F.array(*[F.lit(float(w)) for w in weights]),
            (F.col("place") % len(weights) + 1).cast("int"),
        ),
    )
    # At level v a source gets min(limit, weight * v). Sources fill up in the order of
    # limit / weight; the level is found at the first source that does not fill up.
    limit = F.col("source_size") * F.lit(float(max_epochs))
    by_fill = Window.orderBy("full_at", "place")
    everything = Window.partitionBy()
    levels = (
        ranked.withColumn("limit", limit)
        .withColumn("full_at", F.col("limit") / F.col("weight"))
        .withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn(
            "filled",
            F.sum("limit").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .withColumn(
            "open_weight", F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
        )
        .withColumn(
            "level",
            (F.col("budget") - F.coalesce("filled", F.lit(0.0))) / F.col("open_weight"),
        )
        .withColumn(
            "level",
            F.min(
                F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "place", "level"))
            ).over(everything)["level"],
        )
    )
    return levels.select(
        "source",
        "source_size",
        "weight",
        F.least("limit", F.coalesce(F.col("weight") * F.col("level"), F.col("limit"))).alias("target"),
    )


def _blocks(rows: int) -> int:
    """As many blocks as each has rows: neither the blocks nor a block's rows become many."""
    return math.isqrt(rows) + 1


def fair_queue(
    docs: DataFrame,
    weights: Sequence[float] = (5.0, 2.0, 1.0),
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 17,
) -> DataFrame:
    """The mix: one row per served copy of a document, with its place in the queue.

    Reads doc_id, text and source. Returns doc_id, size (words), source, source_size,
    target (words wanted from the source), epoch (1 for the first copy), finish (virtual
    finish time, NULL for sources without words) and served, sorted by finish, doc_id and epoch: the order of the mix.
    Copies beyond the budget are kept with served = false, so every document has a row.
    Rows without words are never served. Repeated rows count as documents of their own.
    An empty table gives an empty mix. The order depends only on doc_id and `seed`.
    """
    slim = saved(
        docs.select(
            "doc_id",
            word_count(F.col("text")).alias("size"),
            "source",
            F.xxhash64("doc_id", F.lit(seed)).alias("shuffle"),
        ),
        "mix-sizes",
    )
    blocks = _blocks(slim.count())
    # The shuffle key is uniform over 64 bits, so equal ranges of it hold equally many rows.
    block = F.floor((F.col("shuffle") / F.lit(2.0**64) + 0.5) * blocks).cast("int")
    slim = slim.withColumn("block", block)

    sums = slim.groupBy("source", "block").agg(F.sum("size").alias("block_size"))
    targets = source_targets(
        sums.groupBy("source").agg(F.sum("block_size").alias("source_size")),
        weights, share, max_epochs,
    )
    same = F.col("s.source").eqNullSafe(F.col("t.source"))
    starts = (
        sums.alias("s")
        .join(targets.alias("t"), same)
        .select(
            "s.source", "block", "source_size", "target",
            (
                F.sum("block_size").over(Window.partitionBy("s.source").orderBy("block"))
                - F.col("block_size")
            ).alias("before"),
        )
    )
    in_block = Window.partitionBy("source", "block").orderBy("shuffle", "doc_id", "size")
    queued = (
        slim.withColumn("inside", F.sum("size").over(in_block.rowsBetween(Window.unboundedPreceding, 0)))
        .alias("d")
        .join(starts.alias("b"), (F.col("d.block") == F.col("b.block"))
              & F.col("d.source").eqNullSafe(F.col("b.source")))
        .select(
            "doc_id", "size", "d.source", "source_size", "target",
            F.explode(F.sequence(F.lit(1), F.lit(max_epochs))).alias("epoch"),
            (F.col("before") + F.col("inside")).alias("served_words"),
        )
        .withColumn("until", (F.col("epoch") - 1) * F.col("source_size") + F.col("served_words"))
        # Half of a document counts, so that a long one at the cut is served if most of it lies before.
        .withColumn("finish", F.try_divide(F.col("until") - F.col("size") / 2, F.col("target")))
        .withColumn("served", (F.col("size") > 0) & (F.col("finish") <= 1))
        .drop("served_words", "until")
    )
    order = ("finish", "doc_id", "epoch", "size")
    return saved(queued.orderBy(*order), "mix-order")
