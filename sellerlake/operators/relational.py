"""Generic projections, fills, unions and ordering for reports."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellerlake.session import checkpoint_root

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
            T.DecimalType)


def fill_zero(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """NULL numbers become 0; text stays NULL.  Applied last, after all arithmetic."""
    names = columns or [f.name for f in df.schema.fields if isinstance(f.dataType, _NUMERIC)]
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.select([
        F.coalesce(F.col(f.name), F.lit(0).cast(types[f.name])).alias(f.name)
        if f.name in names else F.col(f.name)
        for f in df.schema.fields
    ])


def union_batches(*dfs: DataFrame) -> DataFrame:
    """Concatenate frames by column name, keeping duplicates; a column missing in one is NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def stamp(df: DataFrame, updated_at: _dt.datetime | None = None, name: str = "updated_at") -> DataFrame:
    """Add the refresh time of a published report (the run time unless given)."""
    ts = updated_at or _dt.datetime.now().replace(microsecond=0)
    return df.withColumn(name, F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz"))


def project_report(df: DataFrame, columns: Sequence[str], as_text: bool = False,
                   updated_at: _dt.datetime | None = None) -> DataFrame:
    """Select and order report columns, optionally as text, and stamp the refresh time."""
    cols = [F.col(c).cast("string").alias(c) if as_text else F.col(c) for c in columns]
    return stamp(df.select(cols), updated_at)


def filter_period(df: DataFrame, column: str, start: _dt.date | None = None,
                  end: _dt.date | None = None) -> DataFrame:
    """Rows whose ``column`` lies in ``[start, end]`` (either bound optional).

    Written as plain comparisons so the predicate reaches the Parquet scan and
    prunes date partitions.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(column) >= F.lit(start))
    if end is not None:
        cond = cond & (F.col(column) <= F.lit(end))
    return df.where(cond)


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "row_no",
                partition_by: Sequence[str] = ()) -> DataFrame:
    """Number rows 1..N in a total ``order`` (restarting in each ``partition_by`` group)
    without funnelling a group through one task.

    The frame is range-sorted by (group, order), tagged with Spark's per-partition
    row ids and checkpointed to the shared checkpoint folder so both passes see
    the same partitioning.  A small table with one row per (group, Spark
    partition) gives each slice its offset: the rows of the group in earlier
    partitions.  ``order`` must be total within a group for a repeatable numbering.
    """
    checkpoint_root(df.sparkSession)
    groups = list(partition_by)
    sort_cols = [F.col(g).asc_nulls_first() for g in groups] + list(order)
    base = (df.sort(*sort_cols).withColumn("_mid", F.monotonically_increasing_id())
            .withColumn("_pid", F.shiftright(F.col("_mid"), 33)).checkpoint(eager=True))
    slices = base.groupBy(*groups, "_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    w = (Window.partitionBy(*groups) if groups else Window).orderBy("_pid") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    offsets = offsets.select(*[F.col(g).alias(f"_g_{g}") for g in groups],
                             F.col("_pid").alias("_opid"), "_off", "_first")
    on = F.col("_pid") == F.col("_opid")
    for g in groups:
        on = on & base[g].eqNullSafe(F.col(f"_g_{g}"))
    numbered = base.join(offsets, on)
    return (numbered.withColumn(name, (F.col("_off") + F.col("_mid") - F.col("_first") + 1).cast("int"))
            .drop("_pid", "_opid", "_off", "_first", "_mid", *[f"_g_{g}" for g in groups]))


def sort_report(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Sort a report with explicit null ordering (callers pass ``asc_nulls_last`` etc.)."""
    return df.orderBy(*order)


def first_n(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows in ``order``: a per-partition top-n merged once, never a full sort."""
    return df.orderBy(*order).limit(n)
