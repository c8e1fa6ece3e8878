"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns the documents that go on, with their columns
unchanged; the last one returns the packed pieces.  Rows that repeat a doc_id are one document:
they stay or go together.  Documents with null ids pass the stages that compare or draw by id.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.llm import language, mixing, packing, secret_scan, simhash
from sellerlake.llm.shared import documents, unit_hash
from sellerlake.session import fresh_folder

#: The share of a text's letters that its main language must have.
MIN_LANGUAGE_SHARE = 0.5


def keep_identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language cannot be told: no letters, or no language with half of them.
    Without any labelled document nothing can be told apart, and all stay."""
    model = language.train(docs)
    if model is None:
        return docs
    told = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), language.language_of(model, docs["text"]).alias("told"))
    return told.where((F.col("told.lang") != language.UNDETERMINED) & (F.col("told.score") >= MIN_LANGUAGE_SHARE)).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate class.  Rows that repeat a doc_id stay or
    go together: where one of them is the class's own document, all stay, so that no class loses its last text."""
    classes = simhash.near_duplicates(docs)
    kept = classes.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns).unionByName(docs.where("doc_id is null"))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    clean = docs.withColumn("text", secret_scan.redacted(F.col("text")))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Thin out domains that are over-represented beside the high-quality one, which stays whole.  Documents
    wanted more often than once stay once, so a domain too scarce for its target keeps all it has."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rated = mixing.document_rates(docs, mixing.quality_domains(labels), mixing.TARGETS)
    high = F.col("p")[list(mixing.TARGETS).index("high")]
    surest, most = rated.agg(F.max_by("rate", F.when(high >= 0.5, high)), F.max("rate")).first()
    left_out = rated.where((high < 0.5) & (unit_hash("doc_id") >= F.col("rate") / (surest or most or 1.0))).select("doc_id").distinct()
    return docs.join(left_out, "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))


STAGES = [
    ("identify_language", keep_identified),
    ("drop_near_duplicates", drop_near_duplicates),
    ("redact_secrets", redact_secrets),
    ("mix_to_targets", mix_to_targets),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a data folder, writing what each one keeps."""
    docs = documents(spark, folder)
    for name, stage in STAGES[:-1]:
        kept = fresh_folder(spark, name)
        stage(spark, docs, folder).write.parquet(kept)
        docs = spark.read.parquet(kept)
    return STAGES[-1][1](spark, docs, folder)
