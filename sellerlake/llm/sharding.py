"""Sharding by vector bin packing.

Documents with equal texts form a group that stays in one shard.  Every group is a vector of
rows, bytes and tokens, each as a share of what one shard should hold.  Groups are placed from
large to small, each where the dot product with the shard's residual capacity is highest, so
bytes, tokens and rows come out balanced together.

Large groups are placed first, in one pass; fewer than ``3 * shards * FINE`` can exist.  All
others are dealt at random into cells of bounded size that fill their part of the remaining
capacity in parallel.  A group larger than a shard is spread in ``SLICES`` slices.

A null text has no bytes and is grouped with empty texts.  Repeated rows are equal texts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.llm.shared import documents, number_within, saved, words_of

SHARDS = 40
#: Bytes that a row takes beside its text.
ROW_BYTES = 16
#: Groups of more than 1 / FINE of a shard are placed before the cells.
FINE = 256
SLICES = 64
CELL = 50_000
MEASURES = ["rows", "bytes", "tokens"]
#: What each measure counts in the dot product.  Bytes must come out near equal, so they lead.
WEIGHTS = np.array([0.02, 1.0, 0.02])


def place(items: np.ndarray, room: np.ndarray) -> np.ndarray:
    """The shard of every item (items x measures), given each shard's ``room`` (shards x measures);
    ``room`` is reduced by what is placed."""
    shard = np.empty(len(items), np.int32)
    for i in np.argsort(-(items @ WEIGHTS), kind="stable").tolist():
        item = items[i]
        shard[i] = at = int((room @ (item * WEIGHTS)).argmax())
        room[at] -= item
    return shard


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot (the row's place in its shard) of every document."""
    text = F.coalesce("text", F.lit(""))
    rows = saved(docs.select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.size(words_of(F.col("text"))).cast("long").alias("tokens"), F.unhex(F.md5(text)).alias("group"),
        F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)).cast("int").alias("slice")))
    totals = rows.agg(F.count("*"), F.sum("size"), F.sum("tokens")).first()
    share = np.array([max(1, n or 0) / shards for n in totals])

    slices = rows.groupBy("group", "slice").agg(F.count("*").alias("rows"), F.sum("size").alias("bytes"), F.sum("tokens").alias("tokens"))
    groups = slices.groupBy("group").agg(*[F.sum(m).alias(m) for m in MEASURES])

    def largest(df: DataFrame):
        return F.greatest(*[df[m] / F.lit(float(s)) for m, s in zip(MEASURES, share)])

    groups = saved(groups.withColumn("part", largest(groups)))
    split = groups.where("part > 1").select("group")  # at most 3 * shards rows
    spread = slices.join(F.broadcast(split), "group")
    whole = groups.where("part <= 1").withColumn("slice", F.lit(None).cast("int"))
    large = (whole.where(F.col("part") > 1 / FINE).select("group", "slice", *MEASURES)
             .unionByName(spread.select("group", "slice", *MEASURES)).orderBy("group", "slice").toPandas())
    room = np.ones((shards, len(MEASURES)))
    large["shard"] = place(large[MEASURES].to_numpy(float) / share, room)

    small = whole.where(F.col("part") <= 1 / FINE)
    left = np.array([max(1, n or 0) for n in small.agg(F.sum("rows"), F.sum("bytes"), F.sum("tokens")).first()], float)
    cells = int(totals[0] // CELL + 1)

    def fill(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values("group")
        items = cell[MEASURES].to_numpy(float)
        part = items.sum(0) / left  # the cell's part of what the large groups left
        own = np.maximum(room, 0) * part
        own *= (items.sum(0) / share) / np.maximum(own.sum(0), 1e-12)
        return pd.DataFrame({"group": cell["group"], "slice": None, "shard": place(items / share, own)})

    columns = "group binary, slice int, shard int"
    placed = small.groupBy(F.pmod(F.xxhash64("group"), F.lit(cells))).applyInPandas(fill, columns)
    given = docs.sparkSession.createDataFrame(
        [(bytes(r.group), None if pd.isna(r.slice) else int(r.slice), int(r.shard)) for r in large.itertuples()], columns)
    # One row per group and slice that occurs, so that a group of many rows is joined in slices.
    shard_of = (slices.select("group", "slice").join(placed.unionByName(given).withColumnRenamed("slice", "only"), "group")
                .where("only is null or only = slice").select("group", "slice", "shard"))
    return number_within(rows.join(shard_of, ["group", "slice"]).select("doc_id", "size", "text_crc32", "shard"),
                         ["shard"], ["doc_id"], "slot").select("doc_id", "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot"))


def run_shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents to 40 shards of near equal bytes."""
    return shard_documents(documents(spark, folder)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
