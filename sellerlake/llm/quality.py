"""Quality rules for documents, judged together with the record of their host.

A document is measured (words, symbols, repeated lines and passages) and checked against hard
rules, which always reject it, and soft rules.  Failures are counted by host; each host's rate is
shrunk towards all hosts' rates with a beta prior fitted to them, so that few documents
prove little.  A host with a clean record is forgiven isolated soft failures, a host that
mostly fails is rejected whole, and on all others the documents that break a soft rule go.

A null text counts as empty and fails for having too few words.  Null hosts form one host.
Repeated rows each count and keep their row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.llm.shared import documents, let, saved, words_of

MIN_WORDS, MAX_REPEATED = 10, 0.2
#: Soft rules: symbols per word, repeated lines per word, and letters per word at most.
MAX_SYMBOLS, MAX_REPEATED_LINES, MAX_WORD_LENGTH = 0.1, 0.05, 20.0
#: Soft failures are forgiven below the first shrunk host rate; the whole host is rejected from the second.
TRUSTED, REJECTED = 0.02, 0.6
SYMBOLS = "#*$%&|<>"
WINDOW = 5


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """How many words lie in windows of ``window`` words that occur twice or more."""

    def covered(starts: Column) -> Column:
        gaps = F.zip_with(starts, F.slice(starts, 2, 2_000_000_000), lambda a, b: F.least(b - a, F.lit(window)))
        return F.aggregate(gaps, F.lit(0), lambda n, gap: n + F.coalesce(gap, F.lit(window)))

    def starts(entries: Column) -> Column:
        def twin(a: Column, b: Column) -> Column:
            return F.when(a.h == b.h, F.array(a.i, b.i))

        pairs = F.zip_with(entries, F.slice(entries, 2, 2_000_000_000), twin)
        return F.array_sort(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull()))))

    def count(hashes: Column) -> Column:
        entries = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            let(entries, lambda e: let(starts(e), covered)))

    hashes = F.transform(F.sequence(F.lit(1), F.size(words) - (window - 1)),
                         lambda i: F.xxhash64(*[F.get(words, i + (k - 1)) for k in range(window)]))
    return F.when(F.size(words) <= window, F.lit(0)).otherwise(let(hashes, count)).cast("long")


def measure(docs: DataFrame) -> DataFrame:
    """doc_id, host and the measures of every text; ``docs`` has doc_id, host and text."""
    text = F.coalesce("text", F.lit(""))
    symbols = sum((F.length(text) - F.length(F.replace(text, F.lit(s))) for s in SYMBOLS), F.lit(0))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return (docs.select("doc_id", "host", words_of(F.col("text")).alias("w"), symbols.cast("long").alias("n_symbols"),
                        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))
            .select("doc_id", "host", F.size("w").cast("long").alias("n_words"),
                    F.length(F.array_join("w", "")).cast("long").alias("word_chars"),
                    "n_symbols", "n_dup_lines", repeated_words(F.col("w")).alias("n_repeat_words")))


def judge(measured: DataFrame) -> DataFrame:
    """Add base_failed, soft_failed, host_rate (the shrunk failure rate) and kept."""
    n = F.col("n_words")
    soft = ((F.col("n_symbols") > MAX_SYMBOLS * n) | (F.col("n_dup_lines") > MAX_REPEATED_LINES * n)
            | (F.col("word_chars") > MAX_WORD_LENGTH * n))
    rows = saved(measured.withColumn("base_failed", (n < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * n))
                 .withColumn("soft_failed", soft))
    hosts = (rows.groupBy("host").agg(F.count("*").alias("n"), F.count_if(F.col("base_failed") | F.col("soft_failed")).alias("f"))
             .withColumn("rate", F.col("f") / F.col("n")))
    # Method of moments: the rates' spread beyond what chance gives fixes the prior's weight.
    seen = hosts.agg(F.sum("f").alias("f"), F.sum("n").alias("n"), F.count("*").alias("hosts"),
                     F.coalesce(F.var_samp("rate"), F.lit(0.0)).alias("spread"), F.avg(1 / F.col("n")).alias("chance")).first()
    mean = (seen.f + 0.5) / (seen.n + 1) if seen.n else 0.5
    between = max(seen.spread - mean * (1 - mean) * (seen.chance or 0), mean * (1 - mean) / 1001)
    weight = max(1.0, mean * (1 - mean) / between - 1)
    rated = hosts.select(F.col("host").alias("h"), ((F.col("f") + mean * weight) / (F.col("n") + weight)).alias("host_rate"))
    good = ~F.col("base_failed") & (F.col("host_rate") < REJECTED) & (~F.col("soft_failed") | (F.col("host_rate") < TRUSTED))
    return rows.join(rated, rows.host.eqNullSafe(rated.h)).drop("h").withColumn("kept", good)


def run_judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document; its source is the host."""
    docs = documents(spark, folder).select("doc_id", F.col("source").alias("host"), "text")
    return judge(measure(docs)).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                       "base_failed", "kept", "host_rate")
