"""Benchmark decontamination by winnowing.

A document is contaminated where it repeats ``LENGTH`` consecutive words of a benchmark item (or all
words of a shorter item).  Of the word k-grams inside such a window, the one with the smallest hash
is the window's fingerprint, so equal windows have equal fingerprints wherever they stand, and
neighbouring windows mostly share theirs.  Documents keep one fingerprint per run of windows that
share it; these are joined with the items' fingerprints.  Every hit is then extended: the windows of its run are
compared with the items' windows word by word.  No shared window is missed and none is made up.

Rows that cross the network hold a fingerprint and the few words around it, never a text.  Documents
with equal texts share one result.  A null text has no words and is clean.  An item without words takes no
part; one without an id marks words but is not counted.  Repeated items count once, repeated documents each
keep their row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.llm.shared import documents, plain_words, saved

#: Words in a window.
LENGTH = 10


def _gram(length: int) -> int:
    """Words in a k-gram, for windows of ``length`` words."""
    return (length + 1) // 2


def _windows(rows: DataFrame, length: int) -> DataFrame:
    """One row per window of ``length`` words of the array ``w``: its place ``start`` and fingerprint ``mark``,
    with the mark of the window before.  A row without a window stays once, with a null mark."""
    gram = _gram(length)
    hashes = F.transform(F.sequence(F.lit(0), F.size("w") - gram), lambda i: F.xxhash64(*[F.get("w", i + k) for k in range(gram)]))
    hashed = rows.withColumn("h", F.when(F.size("w") >= length, hashes))

    def mark(start: Column) -> Column:
        return F.least(F.lit(None), *[F.get("h", start + k) for k in range(length - gram + 1)])

    return (hashed.select("*", F.posexplode_outer("h").alias("start", "_"))
            .where(F.col("start").isNull() | (F.col("start") <= F.size("w") - length))
            .select(*rows.columns, "start", mark(F.col("start")).alias("mark"), mark(F.col("start") - 1).alias("before")))


def _window_text(words: Column, start: Column, length: int) -> Column:
    return F.array_join(F.slice(words, start + 1, length), " ")


def _suspects(docs: DataFrame, items: DataFrame, length: int, keep_all: bool) -> DataFrame:
    """Fingerprints that documents share with items, each with the words of its run of windows.  With
    ``keep_all``, the first row of every document stays whether it is shared or not."""
    run = length - _gram(length) + 1  # a k-gram lies in so many windows at most
    first = F.coalesce(F.col("start") == 0, F.lit(True))
    marks = (_windows(docs, length).where(first | (F.col("mark") != F.col("before")) | (F.col("start") % run == 0))
             # Rows without a mark are spread by their text, so that they don't meet in one task.
             .select("doc_id", "digest", F.size("w").cast("long").alias("n_words"), "mark", "start", first.alias("first"),
                     F.coalesce("mark", F.xxhash64("digest")).alias("key"),
                     F.slice("w", F.col("start") + 1, length + run - 1).alias("around")))
    known = _windows(items, length).where("mark is not null").select(F.col("mark").alias("known")).distinct()
    shared = F.col("known").isNotNull() & F.col("mark").isNotNull()
    return (marks.join(known, marks.key == known.known, "left").where(shared | (F.col("first") & F.lit(keep_all)))
            .select("doc_id", "digest", "n_words", (F.col("first") & F.lit(keep_all)).alias("is_first"),
                    F.when(shared, F.lit(length)).alias("length"), "start", F.when(shared, F.col("around")).alias("around")))


def _matches(suspects: DataFrame, items: DataFrame, length: int) -> DataFrame:
    """Windows of suspects (digest, start, length) that equal one of an item, with the item's id."""
    inside = F.sequence(F.lit(0), F.size("around") - length)
    found = (suspects.where(F.col("length") == length).select("digest", "start", "around", F.explode(inside).alias("i"))
             .select("digest", (F.col("start") + F.col("i")).alias("start"), _window_text(F.col("around"), F.col("i"), length).alias("window")))
    known = (_windows(items, length).where("mark is not null")
             .select(_window_text(F.col("w"), F.col("start"), length).alias("window"), "item_id").distinct())
    return found.distinct().join(known, "window").select("digest", "start", F.lit(length).alias("length"), "item_id")


def _covered(places: Column) -> Column:
    """How many words the windows (start, length) cover together; ``places`` is sorted."""

    def add(seen: Column, place: Column) -> Column:
        end = place.start + place.length
        return F.struct((seen.n + F.greatest(F.lit(0), end - F.greatest(seen.end, place.start))).alias("n"),
                        F.greatest(seen.end, end).alias("end"))

    return F.aggregate(places, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), add, lambda seen: seen.n)


def find_contamination(docs: DataFrame, benchmark: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per document: doc_id, n_words, n_hit (words inside shared windows), items (sorted ids as text) and contaminated.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text."""
    texts = docs.select("doc_id", F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("digest"), plain_words(F.col("text")).alias("w"))
    items = benchmark.select("item_id", plain_words(F.col("text")).alias("w")).where(F.size("w") > 0)
    size = F.least(F.size("w"), F.lit(length))
    shorter = sorted(r[0] for r in items.select(size).distinct().collect() if r[0] < length)  # fewer than ``length`` numbers
    by_length = {n: items.where(size == n) for n in [length, *shorter]}

    suspects = _suspects(texts, by_length[length], length, keep_all=True)
    for n in shorter:
        suspects = suspects.unionByName(_suspects(texts, by_length[n], n, keep_all=False))
    suspects = saved(suspects)
    matches = _matches(suspects, by_length[length], length)
    for n in shorter:
        matches = matches.unionByName(_matches(suspects, by_length[n], n))
    hits = matches.groupBy("digest").agg(
        _covered(F.array_sort(F.collect_set(F.struct("start", "length")))).cast("long").alias("n_hit"),
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    return (suspects.where("is_first").select("doc_id", "n_words", "digest").join(hits, "digest", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated")))


def run_find_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document, with a digest of the items they come from."""
    found = find_contamination(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
