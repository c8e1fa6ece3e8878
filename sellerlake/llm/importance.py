"""Importance resampling towards a target distribution.

Texts are bags of hashed features: all runs of one to three words.  A feature's gain is how much
more often its bucket occurs in the target texts than in the corpus; a document's weight is
the sum of its gains.  Adding random Gumbel noise to the weights and keeping the highest sums draws documents
without replacement, in proportion to their importance.

Web texts repeat many lines, so the corpus is counted by segments: texts are cut at line ends, each
distinct line is hashed once and counted as often as it occurs, and the runs of words that cross line ends
are added separately.

A null text has no features, weight 0 and is never drawn.  Repeated rows are separate documents
with the same noise; equal scores go to the smaller doc_id, null ids last.  Without target texts all gains
follow from the corpus alone.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.llm.shared import documents, number_within, plain_words, saved

#: The longest feature in words, and the number of buckets, which bounds what reaches the driver.
LONGEST, BUCKETS = 3, 10_000
#: Documents with fewer words are never drawn; of the others, this percentage is.
MIN_WORDS, PERCENT = 20, 5
SEED = "42"


def _bucket(words: Column, start: Column, length: int, buckets: int) -> Column:
    """The bucket of the feature of ``length`` words at ``start``; null where the text ends before."""
    feature = F.concat_ws(" ", *[F.get(words, start + k) for k in range(length)])
    return F.when((start >= 0) & (start + length <= F.size(words)), F.crc32(feature) % buckets)


def line_features(texts: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """The buckets of the features inside lines, each distinct line once, with how often it occurs."""
    lines = texts.select(F.explode(F.split(F.coalesce("text", F.lit("")), "\n")).alias("line")).groupBy("line").agg(F.count("*").alias("times"))
    features = F.array(*[_bucket(F.col("w"), F.col("at"), n, buckets) for n in range(1, LONGEST + 1)])
    return (lines.select("times", plain_words(F.col("line")).alias("w")).select("times", "w", F.posexplode("w").alias("at", "_"))
            .select("times", F.explode(features).alias("bucket")))


def crossing_features(texts: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """The buckets of the features that cross line ends."""
    # Where each line begins among the text's words, with the place where the line before began.
    sizes = F.transform(F.split(F.coalesce("text", F.lit("")), "\n"), lambda line: F.size(plain_words(line)))
    begins = F.aggregate(F.filter(sizes, lambda n: n > 0), F.array(F.lit(0)), lambda seen, n: F.concat(seen, F.array(F.element_at(seen, -1) + n)))
    ends = (texts.select(plain_words(F.col("text")).alias("w"), begins.alias("b"))
            .select("w", F.explode(F.arrays_zip(F.slice("b", 2, F.greatest(F.size("b") - 2, F.lit(0))).alias("next"), F.col("b").alias("last"))).alias("x"))
            .where("x.next is not null").select("w", "x.*"))
    # A feature belongs to the first line end that it crosses.
    crossing = [F.when(F.col("next") - before >= F.col("last"), _bucket(F.col("w"), F.col("next") - before, n, buckets))
                for n in range(2, LONGEST + 1) for before in range(1, n)]
    return ends.select(F.lit(1).cast("long").alias("times"), F.explode(F.array(*crossing)).alias("bucket"))


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> dict[int, int]:
    """How many features of all texts fall into each bucket."""
    counts = (line_features(texts, buckets).unionByName(crossing_features(texts, buckets)).where("bucket is not null")
              .groupBy("bucket").agg(F.sum("times").alias("n")))
    return {r.bucket: r.n for r in counts.collect()}


def feature_gains(corpus: dict[int, int], target: dict[int, int], buckets: int = BUCKETS) -> list[int]:
    """1000 times the log ratio of each bucket's smoothed shares in target and corpus, rounded down."""
    s, t = sum(corpus.values()), sum(target.values())
    return [math.floor(1000 * math.log((target.get(b, 0) + 1.0) * (s + buckets) / ((corpus.get(b, 0) + 1.0) * (t + buckets))))
            for b in range(buckets)]


def weigh(docs: DataFrame, gains: list[int]) -> DataFrame:
    """doc_id, n_words, n_features and weight of every document."""
    table = F.split(F.lit(",".join(map(str, gains))), ",").cast("array<long>")
    gain = sum((F.coalesce(F.get(table, _bucket(F.col("w"), F.col("at"), n, len(gains)).cast("int")), F.lit(0)) for n in range(1, LONGEST + 1)), F.lit(0))
    words = F.col("n_words")
    return (docs.select("doc_id", F.monotonically_increasing_id().alias("row"), plain_words(F.col("text")).alias("w"))
            .select("doc_id", "row", "w", F.posexplode_outer("w").alias("at", "_"))
            .groupBy("row", "doc_id").agg(F.count("at").alias("n_words"), F.coalesce(F.sum(gain), F.lit(0)).alias("weight"))
            .select("doc_id", "n_words", sum((F.greatest(words - n, F.lit(0)) for n in range(LONGEST)), F.lit(0)).cast("long").alias("n_features"), "weight"))


def gumbel_noise(doc_id: Column, seed: str = SEED) -> Column:
    """A repeatable draw from the Gumbel distribution, in thousandths, rounded down."""
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((draw + 0.5) / F.lit(float(1 << 32)))))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS) -> DataFrame:
    """doc_id, n_features, weight, score and rank (null for documents that are not drawn).

    Draws ``percent`` of the documents with ``min_words`` words or more; both tables have ``text``."""
    gains = feature_gains(bucket_counts(docs), bucket_counts(target))
    scored = saved(weigh(docs, gains).withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"))))
    able = F.col("n_words") >= min_words
    drawn = scored.where(able).count() * percent // 100
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    ranked = number_within(scored.where(able).repartitionByRange(*order), [], order, "place").withColumn("rank", F.col("place").cast("long") + 1)
    return (ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).drop("place")
            .unionByName(scored.where(~able), allowMissingColumns=True).select("doc_id", "n_features", "weight", "score", "rank"))


def run_resample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw the twentieth of all documents that resembles the benchmark most."""
    return resample(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
