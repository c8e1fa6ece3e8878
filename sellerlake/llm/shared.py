"""What several operators of this package share."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellerlake.session import checkpoint_root

WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: What separates words of ASCII letters, digits and characters beyond ASCII.
SIGNS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def saved(df: DataFrame) -> DataFrame:
    """The frame's rows written once to the shared checkpoint folder, so that later passes
    neither repeat the work nor depend on the executors that did it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def fold(buckets: int, doc_id: str = "doc_id") -> Column:
    """A document's cross-validation fold: crc32 of its id as text, modulo ``buckets``
    (a null id belongs to fold 0)."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(buckets)), F.lit(0))


def unit_hash(*columns: str) -> Column:
    """A repeatable number in [0, 1) drawn from the columns' values."""
    steps = 1 << 30
    return F.pmod(F.xxhash64(*columns), F.lit(steps)) / F.lit(float(steps))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The words between runs of white space; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def plain_words(text: Column) -> Column:
    """The words of ASCII letters, digits and characters beyond ASCII, with A-Z lower-cased; none for a null text."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), SIGNS), "")


def number_within(df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str) -> DataFrame:
    """Number the rows of every group of ``keys`` from 0 without gaps.

    A group may hold most of the table, so no task takes a whole group: rows are
    numbered within the slice of the group that one task wrote, and a table with
    one count per group and slice gives each slice its first number.
    """
    rows = saved(df.withColumn("_slice", F.spark_partition_id()))
    slices = rows.groupBy(*keys, "_slice").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    first = slices.select(*keys, "_slice", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_first"))
    within = F.row_number().over(Window.partitionBy(*keys, "_slice").orderBy(*order))
    return (rows.withColumn("_within", within).join(first, [*keys, "_slice"])
            .withColumn(name, F.col("_first") + F.col("_within") - 1)
            .drop("_slice", "_first", "_within"))
