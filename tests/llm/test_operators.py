"""Every operator and pipeline stage on small tables with odd rows, and on the sample documents.

The odd rows are made up for the test: nulls, an empty and a very long text, repeated rows and
extra columns whose names clash with the operators' own.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sellerlake.llm import (language, licenses, mixing, packing, quality, secret_scan, sharding, simhash, topk,
                            toxicity)
from sellerlake.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, row string, component_id int"
LABELS = "doc_id long, quality int, toxic int"


def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)


@pytest.fixture(scope="module")
def odd(spark):
    prose = "the quick brown fox jumps over the lazy dog and runs through the green field towards the river"
    rows = [(1, prose, "en", "a", 1), (2, prose, "en", "a", 1), (3, None, None, None, None), (4, "", "en", "", 0),
            (5, "der schnelle braune fuchs springt über den faulen hund und läuft weiter", "de", None, 5),
            (5, "der schnelle braune fuchs springt über den faulen hund und läuft weiter", "de", None, 5),
            (6, "x1 " * 30_000, "en", "b", 9), (None, "a text whose id is missing", "en", "b", 9), (7, "...", None, "b", 3)]
    return spark.createDataFrame([(*r, 0.5, "r", 7) for r in rows], SCHEMA)


def operators(spark):
    labels = spark.createDataFrame([(1, 1, 0), (5, 0, 1), (6, None, None), (None, 1, 1)], LABELS)
    return {
        "language": lambda d: d.select("doc_id", language.language_of(language.train(d), F.col("text")).alias("l")),
        "licenses": licenses.scan_licenses,
        "mixing": lambda d: mixing.document_rates(d, mixing.quality_domains(labels), mixing.TARGETS),
        "quality": lambda d: quality.judge(quality.measure(d.withColumn("host", F.col("source")))),
        "secrets": lambda d: d.select("doc_id", secret_scan.secrets_in(F.col("text"))),
        "sharding": sharding.shard_documents,
        "simhash": simhash.near_duplicates,
        "toxicity": lambda d: d.select("doc_id", toxicity.toxicity_of(toxicity.train(d, labels), F.col("text")).alias("s")),
    }


@pytest.mark.parametrize("name", ["language", "licenses", "mixing", "quality", "secrets", "sharding", "simhash", "toxicity"])
def test_every_row_keeps_a_result(spark, odd, name):
    run = operators(spark)[name]
    got = Counter(r.doc_id for r in run(odd).collect())
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 5: 2, 6: 1, None: 1, 7: 1}
    assert run(odd.limit(0)).collect() == []


def test_packing_round_trip(spark, odd):
    rows = packing.pack(odd, vocabulary()).collect()
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 1024
    tokens = packing.encoder(vocabulary())
    expected = sum(len(tokens.encode_ordinary(r.text or "")) + 1 for r in odd.collect())
    assert sum(r.length for r in rows) == expected
    assert packing.pack(odd.limit(0), vocabulary()).collect() == []


def test_special_tokens_in_a_text_are_single_ids(spark):
    tokenizers = pytest.importorskip("tokenizers")
    whole = tokenizers.Tokenizer.from_file(vocabulary().replace(".tiktoken", ".json"))
    text = "one text <|endoftext|>\n another<|endoftext|><|endoftext|> <|endof"  # made up for the test
    ids = whole.encode(text, add_special_tokens=False).ids
    assert ids.count(50256) == 3
    row, = packing.pack(spark.createDataFrame([(1, text)], "doc_id long, text string"), vocabulary()).collect()
    assert (row.length, row.ids_crc32) == (len(ids) + 1, zlib.crc32(np.array([*ids, packing.END_TOKEN], "<u4").tobytes()))


def test_pipeline_stages_keep_columns_and_clean_documents(spark, odd, tmp_path):
    spark.createDataFrame([(1, 1, 0)], LABELS).write.parquet(f"{tmp_path}/labels.parquet")
    docs = odd
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == odd.columns
    kept = {r.doc_id for r in docs.collect()}
    assert {1, 5, None} <= kept and not kept & {2, 3, 4, 7}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, odd.limit(0), str(tmp_path)).collect() == []


def test_clean_documents_stay_where_toxic_ones_are_scarce(spark, tmp_path):
    # The texts are made up for the test; 1 in 200 is toxic, less than the target.
    texts = ["awful rotten words here" if i % 200 == 0 else "fine pleasant words here" for i in range(4000)]
    docs = spark.createDataFrame([(i, text, "en", "a", 1, 0.5, "r", 7) for i, text in enumerate(texts)], SCHEMA)
    spark.createDataFrame([(i, 1, int(i % 200 == 0)) for i in range(4000)], LABELS).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.mix_to_targets(spark, docs, str(tmp_path)).count() == 4000


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (60, 61), (61, 60)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(11, 41), 10), **dict.fromkeys(range(101, 150), 100), 61: 60}


def test_search_skips_vectors_that_cannot_score(spark):
    rows = [(0, [1.0, 0.5]), (1, [0.5, 0.5]), (2, None), (3, [None, 1.0]), (4, [float("nan"), 1.0]), (5, [0.5, 0.5]),
            (6, [float("inf"), 0.0]), (7, [-1.0, 0.0]), (50, [1.0]), (8, [0.001, -0.001])]
    vectors = spark.createDataFrame([(*r, 1.0) for r in rows], "vec_id long, embedding array<float>, score double")
    got = [tuple(r) for r in topk.search(vectors, "vec_id % 50 = 0").orderBy("query_id", "rank").collect()]
    assert got == [(0, 1, 1, 256 * 128 + 128 * 128), (0, 2, 5, 256 * 128 + 128 * 128), (0, 3, 8, -128), (0, 4, 7, -65536)]
    assert topk.search(vectors.limit(0), "vec_id % 50 = 0").collect() == []


def test_near_duplicates_match_all_pairs_when_bands_are_split(spark, data_root, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 3)
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    got = {r.doc_id: (r.bits, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    group = {i: i for i in got}
    for a in sorted(got):
        for b in sorted(got):
            if a < b and ((got[a][0] ^ got[b][0]) & (2**64 - 1)).bit_count() <= 4 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    assert {i: c for i, (_, c) in got.items()} == group


def test_license_phrases_at_every_place(spark):
    texts = ["CC BY and cc-by, GENERAL public\nlicense", "general public domain license",
             "Licensed under the new Apache License, Version 2.0", "all rights reserved"]
    rows = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in rows] == [
        (8, 3, 0, 5, "cc-by,gpl", "cc-by,gpl"), (4, 0, None, None, "", ""),
        (9, 0, None, None, "", "apache-2.0"), (3, 1, 0, 0, "reserved", "reserved")]


def test_quality_measures_match_plain_python(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").withColumnRenamed("source", "host")
    got = {r.doc_id: r for r in quality.measure(docs).collect()}
    for doc in docs.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", doc.text or "")
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        seen = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
        r = got[doc.doc_id]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    told = language.run_identify_language(spark, folder).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert told.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.99
    scored = toxicity.run_score_toxicity(spark, folder).where("held_out").join(labels, "doc_id")
    right = {r.toxic: r[1] for r in scored.groupBy("toxic").agg(F.avg((F.col("toxic") == F.col("predicted")).cast("int"))).collect()}
    assert right[0] > 0.98 and right[1] > 0.7


def test_rates_meet_the_targets(spark, data_root):
    rated = mixing.run_mix_to_targets(spark, f"{data_root}/sf0.1")
    used = F.col("n_tokens") * F.col("rate")
    row = rated.agg(F.sum("n_tokens"), *[F.sum(used * F.col(f"p_{d}")) for d in mixing.TARGETS], F.min("rate")).first()
    assert row[-1] >= 0
    for share, target in zip(row[1:-1], mixing.TARGETS.values()):
        assert share / row[0] == pytest.approx(target, abs=0.005)


def test_shards_are_near_equal_and_gapless(spark, data_root):
    rows = sharding.run_shard_documents(spark, f"{data_root}/sf0.1").groupBy("shard").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("n"), F.max("slot").alias("last"), F.countDistinct("slot").alias("slots")).collect()
    assert len(rows) == 40 and all(r.n == r.slots == r.last + 1 for r in rows)
    assert max(r.bytes for r in rows) < 1.02 * min(r.bytes for r in rows)
