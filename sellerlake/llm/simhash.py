"""Near-duplicate classes from 64-bit SimHash fingerprints.

Every shingle of a text votes with the bits of its XXH64 hash; a fingerprint bit is set when
more than half of the shingles set it.  Documents are linked when their fingerprints differ in
at most ``radius`` bits, and a class is everything that links connect.

Fingerprints are compared exactly, tile against tile, with exclusive-or and bit counts in numpy.
Two fingerprints within ``radius`` bits agree on at least one of ``radius + 1`` bands of bits, so
only rows that share a band meet; in a band the rows are sorted by population count, and
tile pairs whose counts differ beyond the radius are skipped.  A band value with many rows
is split into tiles that meet pairwise in separate tasks.  A task reports a spanning forest of
what it linked, never all pairs.

A null or empty text has the fingerprint zero and is linked like any other.  Rows that repeat
a doc_id each keep their row.  Null doc_ids are fingerprinted but have no class.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.llm.components import connected_components
from sellerlake.llm.shared import documents, saved

SHINGLE, RADIUS = 4, 4
#: The seed of Spark's own xxhash64.
SEED = 42
#: Rows compared at once, rows of one band value that one task holds, and rows grouped into a task.
BLOCK, TILE, TASK = 1024, 16_384, 16_384
UPPER_TO_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The SimHash of a text's word shingles; texts with fewer words are one shingle."""
    words = WORD.findall((text or "").encode().translate(UPPER_TO_LOWER))
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    size = min(shingle, len(words))
    starts = [0, *(ends[:-size] + 1).tolist()]
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends[size - 1:].tolist())], np.uint64)
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65_536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprint_of(text: Column, shingle: int = SHINGLE) -> Column:
    """The fingerprint's 64 bits as a long."""

    @F.arrow_udf("long")
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(np.array([fingerprint(text.as_py(), shingle) for text in batch], np.uint64).view(np.int64))

    return compute(text)


def _join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the trees of every pair (a, b); ``root`` names each row's root."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        differ = low != high
        if not differ.any():
            return root
        a, b = a[differ], b[differ]
        np.minimum.at(root, high[differ], low[differ])
        while not np.array_equal(root, above := root[root]):
            root = above


def link_rows(prints: np.ndarray, side: np.ndarray, radius: int = RADIUS) -> np.ndarray:
    """Each row's root after linking rows of different sides (of any rows, if there is one side)
    that differ in at most ``radius`` bits.  Rows are sorted by side and population count."""
    root, counts = np.arange(len(prints)), np.bitwise_count(prints).astype(np.int16)
    border = int(np.searchsorted(side, side[0], "right"))
    rows, columns = (0, border), (0 if border == len(prints) else border, len(prints))
    for i in range(*rows, BLOCK):
        own = slice(i, min(i + BLOCK, rows[1]))
        for j in range(i if columns[0] == 0 else columns[0], columns[1], BLOCK):
            other = slice(j, min(j + BLOCK, columns[1]))
            if counts[other][0] - counts[own][-1] > radius:
                break
            if counts[own][0] - counts[other][-1] > radius:
                continue
            near = np.bitwise_count(prints[own, None] ^ prints[None, other]) <= radius
            a, b = np.nonzero(near)
            root = _join_roots(root, a + i, b + j)
    return root


def near_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) that connect all distinct ``prints`` (node, bits) within ``radius`` bits."""
    width = -(-64 // (radius + 1))
    bands = F.array(*[F.shiftrightunsigned("bits", band * width).bitwiseAND((1 << width) - 1)
                      for band in range(radius + 1)])
    rows = prints.select("node", "bits", F.posexplode(bands).alias("band", "value"))
    # At most (radius + 1) * 2**width band values exist, so this table has a fixed bound.
    crowded = (rows.groupBy("band", "value").agg(F.count("*").alias("n")).where(F.col("n") > TILE)
               .select("band", "value", F.ceil(F.col("n") / TILE).cast("int").alias("tiles")))
    tasks = max(1, prints.count() // TASK)
    tile = F.pmod(F.xxhash64("bits"), F.col("tiles")).cast("int")
    rows = (rows.join(F.broadcast(crowded), ["band", "value"], "left")
            .select("node", "bits", "band", "value", tile.alias("tile"),
                    F.explode(F.sequence(F.lit(0), F.coalesce("tiles", F.lit(1)) - 1)).alias("other"))
            .select("node", "bits", "band", "value", F.coalesce("tile", F.lit(0)).alias("tile"),
                    F.when(F.col("tile").isNull(), F.pmod("value", F.lit(tasks))).otherwise(-1 - F.col("value")).alias("task"),
                    F.coalesce(F.least("tile", "other"), F.lit(0)).alias("low"),
                    F.coalesce(F.greatest("tile", "other"), F.lit(0)).alias("high")))

    def compare(table: pa.Table) -> pa.Table:
        node, bits, value, side = (table[c].to_numpy() for c in ("node", "bits", "value", "tile"))
        bits = bits.view(np.uint64)
        order = np.lexsort((np.bitwise_count(bits), side, value))
        node, bits, value, side = node[order], bits[order], value[order], side[order]
        edges = np.flatnonzero(np.diff(value, prepend=-1, append=-1))
        roots = np.arange(len(node))
        for start, end in zip(edges.tolist(), edges[1:].tolist()):
            if end - start > 1:
                roots[start:end] = start + link_rows(bits[start:end], side[start:end], radius)
        linked = roots != np.arange(len(node))
        return pa.table({"a": node[linked], "b": node[roots[linked]]})

    return rows.groupBy("band", "task", "low", "high").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """doc_id, bits (the fingerprint as a long) and component_id, the smallest doc_id of the class."""
    prints = saved(docs.select("doc_id", fingerprint_of(F.col("text"), shingle).alias("bits")))
    distinct = saved(prints.where("doc_id is not null").groupBy("bits").agg(F.min("doc_id").alias("node")))
    classes = connected_components(near_links(distinct, radius))
    named = (distinct.join(classes, "node", "left")
             .select("bits", F.coalesce("component", "node").alias("component_id")))
    return (prints.join(named, "bits", "left")
            .select("doc_id", "bits", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")))


def run_find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate class."""
    return near_duplicates(documents(spark, folder)).select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
