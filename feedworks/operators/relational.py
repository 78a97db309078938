"""Generic relational operators over DataFrames.

Nothing here knows about flights or rentals: a dataset is a column mapping plus
a predicate. Each operator is a thin, declarative composition of DataFrame
calls so Catalyst can push filters to the scan, prune columns and collapse
projections.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def source_col(name: str) -> Column:
    """Reference a raw column by its exact header, even one with dots or spaces."""
    return F.col(f"`{name}`")


def project(
    df: DataFrame,
    mapping: Mapping[str, Column | str] | Sequence[str],
    where: Column | None = None,
) -> DataFrame:
    """Filter on raw values first, then keep, rename and convert columns in order.

    `mapping` is either a list of names to keep or an ordered dict from output
    name to a source name or a Column expression. Filtering before projecting
    means predicates see the raw text, never a converted value that happens to
    share the name.
    """
    if where is not None:
        df = df.where(where)
    if isinstance(mapping, Mapping):
        cols = [
            (source_col(src) if isinstance(src, str) else src).alias(out)
            for out, src in mapping.items()
        ]
    else:
        cols = [source_col(name) for name in mapping]
    return df.select(*cols)


def equals(c: Column | str, value: str) -> Column:
    """Exact, case-sensitive match; NULL never matches."""
    return (source_col(c) if isinstance(c, str) else c) == F.lit(value)


def any_of(c: Column | str, values: Iterable[str]) -> Column:
    """Exact match against any of `values`; NULL never matches."""
    return (source_col(c) if isinstance(c, str) else c).isin(list(values))


def excludes(c: Column | str, value: str) -> Column:
    """Drop one exact value and NULL (three-valued `!=`)."""
    return (source_col(c) if isinstance(c, str) else c) != F.lit(value)


def present(c: Column | str) -> Column:
    """The value is not NULL."""
    return (source_col(c) if isinstance(c, str) else c).isNotNull()


def keep(df: DataFrame, *predicates: Column) -> DataFrame:
    """Keep rows where every predicate is true (NULL counts as false)."""
    return df.where(reduce(lambda a, b: a & b, predicates)) if predicates else df


def fill_missing(df: DataFrame, cols: Sequence[str], value: float | int = 0) -> DataFrame:
    """Replace NULL (and NaN in floating columns) by `value` in the given columns."""
    return df.fillna(value, subset=list(cols))


def append_all(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name: every row of every input, repeats kept."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def newest_first(df: DataFrame, c: str, *ties: Column | str) -> DataFrame:
    """Order rows by `c` descending with NULLs last.

    A stable hash of the whole row is the last sort key, so a date holding a
    large share of the rows is split across range partitions instead of
    landing in one task; the order among equal dates stays free.
    """
    spread = F.xxhash64(*[source_col(x) for x in df.columns])
    return df.orderBy(F.col(c).desc_nulls_last(), *ties, spread)


def enrich(
    df: DataFrame,
    lookup: DataFrame,
    on: str,
    columns: Sequence[str],
) -> DataFrame:
    """Left outer equi-join that adds lookup columns.

    Unmatched rows get NULLs and a repeated lookup key multiplies rows. The
    lookup is narrowed to the key and the wanted columns first so no other
    name becomes ambiguous. Spark broadcasts it if its size in bytes allows.
    """
    narrow = lookup.select(on, *columns)
    return df.join(narrow, on, "left")


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once; NULL equals NULL and text compares exactly.

    Rows are dealt evenly over tasks first; otherwise the task that reads a large file holds
    all its different rows at once. Spark then aggregates partially before the second shuffle, so a row
    repeated many times collapses there instead of piling up in one task.
    """
    return df.repartition(F.monotonically_increasing_id()).distinct()


def rows_in_both(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct rows present at least once in both inputs (NULL equals NULL).

    One tagged union and one grouping on every column: a single shuffle with
    map-side combining instead of two de-duplications and a semi join.
    """
    cols = left.columns
    tag = "__side"
    both = left.select(*cols, F.lit(1).alias(tag)).unionByName(
        right.select(*cols, F.lit(2).alias(tag))
    )
    grouped = both.groupBy(*cols).agg(
        F.min(tag).alias("__lo"), F.max(tag).alias("__hi")
    )
    return grouped.where((F.col("__lo") == 1) & (F.col("__hi") == 2)).select(*cols)


def stack_columns(
    df: DataFrame, keep_cols: Sequence[str], label: str, value: str, columns: Sequence[str]
) -> DataFrame:
    """Turn several columns into (label, value) rows, one per input column."""
    return df.unpivot(list(keep_cols), list(columns), label, value)


def as_view(df: DataFrame, name: str) -> DataFrame:
    """Register `df` as a session view under `name` (replacing any earlier one) for SQL use."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
