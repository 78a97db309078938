"""What the text operators share: word splitting, reproducible splits and intermediate tables."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.session import scratch_folder

#: Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: Translation table for UTF-8 bytes: A-Z to a-z, all else unchanged.
LOWER_ASCII = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` to the cluster's shared checkpoint folder and read it back.

    Cuts the lineage, so later steps neither recompute it nor depend on the
    executors that made it. Parquet keeps it small and lets readers prune columns.
    """
    path = scratch_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def values(column: pa.Array, at_once: int = 200) -> Iterator[Any]:
    """The Python values of an Arrow column, made a few at a time, so that long texts don't pile up."""
    for at in range(0, len(column), at_once):
        yield from column.slice(at, at_once).to_pylist()


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that models never learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def word_count(text: Column) -> Column:
    """Number of words of a text as a long; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)).cast("long"), F.lit(0).cast("long"))
