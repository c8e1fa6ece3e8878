"""Deduplication and top-1-per-group operators.

"Latest arrival" and "best row" per key are aggregations (``max`` or
``min_by`` over a struct of the row), not windows: Spark computes a partial
result in every map task before the shuffle, so even a key that holds a third
of all rows sends only one row per task across the network.  Top-n lists use
a ``row_number`` window, which Catalyst plans as a window group limit that is
also applied before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(items: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """Rows equal in every column collapse to one."""
    return df.dropDuplicates()


def best_per_key(df: DataFrame, keys: Sequence[str], rank: Sequence[Column | str]) -> DataFrame:
    """One row per key: the row with the smallest ``rank`` tuple (compared left to right).

    Build descending or nulls-last orders into the rank, e.g.
    ``[col.isNull(), -col]`` for "highest first, NULL last".  NULL keys form
    their own group, as ``GROUP BY`` does.
    """
    others = [c for c in df.columns if c not in keys]
    ranked = F.struct(*[c.alias(f"_r{i}") for i, c in enumerate(_cols(rank))])
    out = df.groupBy(*keys).agg(F.min_by(F.struct(*others), ranked).alias("_row"))
    return out.select(*keys, "_row.*").select(df.columns)


def latest_per_key(df: DataFrame, keys: Sequence[str], arrival: Sequence[str],
                   tiebreak: Sequence[str] = ()) -> DataFrame:
    """The last arrival per key by the ``arrival`` columns (e.g. fetch time, page, position).

    Rows tied on arrival are decided by the ``tiebreak`` columns, largest first
    (NULL lowest), so the result never depends on how rows were partitioned.
    """
    order = [c for c in dict.fromkeys([*arrival, *tiebreak]) if c not in keys]
    others = [c for c in df.columns if c not in keys and c not in order]
    # The columns that decide come first in the struct, so each crosses the network once.
    out = df.groupBy(*keys).agg(F.max(F.struct(*order, *others)).alias("_row"))
    return out.select(*keys, "_row.*").select(df.columns)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key, the first by an arbitrary sort ``order`` (a window; use
    :func:`best_per_key` when the order can be written as a rank tuple)."""
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def top_n_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column | str],
                    n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows per group by ``order``, numbered 1..n in ``rank_col``."""
    w = Window.partitionBy(*groups).orderBy(*_cols(order))
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def rows_at_max(df: DataFrame, column: str) -> DataFrame:
    """All rows whose ``column`` equals its maximum, ties kept (a one-row broadcast semi-join)."""
    top = df.agg(F.max(column).alias("_max"))
    return df.join(F.broadcast(top), F.col(column) == F.col("_max"), "left_semi")
