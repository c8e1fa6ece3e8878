"""Exact top-k search by inner product with no-random-access aggregation.

Every dimension of a block of vectors is a list sorted by value.  A query reads all lists from
their favourable ends at once (the largest values where its weight is positive, the smallest
where it is negative).  What has been read bounds each vector's score from below and above;
vectors whose upper bound is under the k-th best lower bound are out.  A query reads on, half of
what is unread at a time, until next to no outsider can qualify or the lists end.  The scores of
the remaining vectors are then resolved exactly.

Vectors are quantized to integers first, so scores are exact.  Blocks of vectors meet blocks
of queries in separate tasks, and each query's best ``k`` of every block are merged.

Null vectors and vectors with null or non-finite components take no part.  A query meets
only vectors of its own length.  Equal scores rank by smaller id; repeated rows are separate candidates,
except that a query never finds its own id.  Scores beyond a long are cut to its range.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

K, SCALE = 5, 256
#: Vectors and queries that meet in one task.
ROWS, QUERIES = 8192, 1024
#: A query stops reading once this many times ``k`` vectors are possible: resolving them costs less than reading on.
FEW = 4
LONG = np.iinfo(np.int64)


def _score_bounds(vectors: np.ndarray, lists: np.ndarray, depth: int, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds (queries x vectors) once ``depth`` entries of every list are read.

    An unread component lies between the last value read and the far end of its list."""
    ups, downs = np.maximum(queries, 0), np.minimum(queries, 0)
    high, low = lists[-depth], lists[depth - 1]
    upper = ups @ np.maximum(vectors, high).T + downs @ np.minimum(vectors, low).T
    lower = ups @ np.where(vectors >= high, vectors, lists[0]).T + downs @ np.where(vectors <= low, vectors, lists[-1]).T
    return lower, upper


def best_in_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                  k: int = K) -> list[tuple[int, int, int]]:
    """(query id, vector id, score) of each query's ``k`` best vectors of the block."""
    lists, found = np.sort(vectors, axis=0), []
    possible = query_ids[:, None] != ids[None, :]
    worst = -np.inf if vectors.dtype != object else -(1 << 2000)
    unread = len(ids) // 2 if vectors.shape[1] else 0
    while unread:
        reading = np.flatnonzero(possible.sum(axis=1) > FEW * k)
        if not len(reading):
            break
        lower, upper = _score_bounds(vectors, lists, len(ids) - unread, queries[reading])
        kth = np.partition(np.where(possible[reading], lower, worst), -k, axis=1)[:, -k]
        possible[reading] &= upper >= kth[:, None]
        unread //= 2
    for query, weights, left in zip(query_ids, queries, possible):
        at = np.flatnonzero(left)
        scores = vectors[at] @ weights
        for i in np.lexsort((ids[at], -scores))[:k]:
            found.append((int(query), int(ids[at[i]]), min(max(int(scores[i]), LONG.min), LONG.max)))
    return found


def search(vectors: DataFrame, is_query: str, k: int = K, scale: int = SCALE) -> DataFrame:
    """For every row that the SQL condition ``is_query`` selects, its ``k`` best others:
    query_id, rank, vec_id, score.  ``vectors`` has vec_id and embedding."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    limits = [F.lit(float(x)) for x in ("inf", "-inf", "nan")]
    rows = (vectors.where("vec_id is not null and embedding is not null")
            .where(~F.exists("embedding", lambda x: x.isNull() | x.cast("double").isin(*limits)))
            .select("vec_id", whole.alias("v"), F.size("embedding").alias("width"), F.expr(is_query).alias("asks")))
    size = vectors.select(F.count("*"), F.count_if(F.expr(is_query))).first()
    row_blocks, query_blocks = (max(1, -(-n // most)) for n, most in zip(size, (ROWS, QUERIES)))

    def sides(own: int, other: int, role: bool) -> list:
        block, every = F.pmod(F.xxhash64("vec_id"), F.lit(own)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(other - 1)))
        return ["vec_id", "v", "width", F.lit(role).alias("query"), block.alias("own"), every.alias("other")]

    asked = (rows.where("asks").select(*sides(query_blocks, row_blocks, True))
             .withColumnsRenamed({"own": "query_block", "other": "row_block"}))
    given = (rows.select(*sides(row_blocks, query_blocks, False))
             .withColumnsRenamed({"own": "row_block", "other": "query_block"}))

    def meet(table: pa.Table) -> pa.Table:
        width = table["width"][0].as_py()
        table = table.combine_chunks()
        values = table["v"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(table), width)
        if width and np.abs(values).max() ** 2 * width >= 2 ** 53:  # too large for exact doubles
            values = np.array([[int(x) for x in row] for row in values], object)
        ids, asks = table["vec_id"].to_numpy(), table["query"].to_numpy(zero_copy_only=False)
        best = best_in_block(ids[~asks], values[~asks], ids[asks], values[asks], k) if asks.any() else []
        return pa.table(dict(zip(("query_id", "vec_id", "score"), zip(*best)))
                        if best else {"query_id": [], "vec_id": [], "score": []},
                        schema=pa.schema([(c, pa.int64()) for c in ("query_id", "vec_id", "score")]))

    best = given.unionByName(asked).groupBy("row_block", "query_block", "width").applyInArrow(
        meet, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def run_search_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return search(spark.read.parquet(f"{folder}/embeddings.parquet"), "vec_id % 50 = 0")
