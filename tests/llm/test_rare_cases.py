"""Cases that real corpora hold rarely: long runs of one sign, scarce labels, hard targets, unknown scripts.

All texts are made up for the test.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sellerlake.llm import language, licenses, mixing, packing, toxicity


@pytest.mark.parametrize("run", [" ", "\n", "\t ", "!"])
def test_long_runs_of_one_sign_are_packed(spark, run):
    tokenizers = pytest.importorskip("tokenizers")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    text = "a" + run * (1_000_000 // len(run)) + "b"
    ids = tokenizers.Tokenizer.from_file(vocabulary.replace(".tiktoken", ".json")).encode(text, add_special_tokens=False).ids
    ids = np.array([*ids, packing.END_TOKEN], "<u4")
    rows = packing.pack(spark.createDataFrame([(1, text)], "doc_id long, text string"), vocabulary).orderBy("piece").collect()
    assert sum(r.length for r in rows) == len(ids)
    assert all(zlib.crc32(ids[r.start:r.start + r.length].tobytes()) == r.ids_crc32 for r in rows)


def test_rare_toxic_documents_are_learned(spark):
    names = ["ana", "ben", "cid", "dan", "eve", "fay", "gus", "hal"]

    def text(i):
        insult = i % 100 == 0 and i % 300 or i % 67 == 1  # in two thirds of toxic and a seventieth of clean texts
        return f"{names[i // 100 % 8]} {'grumblebum' if insult else 'neighbour'} came by on day {i}"

    docs = spark.createDataFrame([(i, text(i)) for i in range(20_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 100 == 0)) for i in range(20_000)], "doc_id long, toxic int")
    assert set(toxicity.train(docs, labels).weights) == {"grumblebum"}


@pytest.mark.parametrize("targets", [{"a": 0.999, "b": 0.001, "c": 0.0}, {"a": 0.1, "b": 0.1, "c": 0.8}])
def test_rates_meet_far_targets(spark, targets):
    words = {"a": "apple amber", "b": "birch bread", "c": "cedar candle"}
    rows = [(i, f"{words['abc'[i % 3]]} {words['abc'[i // 3 % 3]] if i % 5 == 0 else ''} text", "abc"[i % 3]) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    rated = mixing.document_rates(docs, docs.select("doc_id", "domain"), targets)
    total, least, *used = rated.agg(F.sum("n_tokens"), F.min("rate"), *[F.sum(F.col("n_tokens") * F.col("rate") * F.col("p")[k]) for k in range(3)]).first()
    assert least >= 0
    for share, target in zip(used, targets.values()):
        assert share / total == pytest.approx(target, abs=0.0011)


def test_only_texts_without_letters_are_undetermined(spark):
    rows = [(1, "the cat sat on the mat", "en"), (2, "der hund lief durch den wald", "de"), (3, "ภาษาไทย", None), (4, "12 ...", None), (5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    told = {r.doc_id: r.l for r in docs.select("doc_id", language.language_of(language.train(docs), F.col("text")).alias("l")).collect()}
    assert [told[i].lang for i in (1, 2, 4, 5)] == ["en", "de", "und", "und"]
    assert told[3].lang in ("en", "de") and told[3].score == 0 and told[3].spans == []


@pytest.mark.parametrize(("text", "labels"), [
    ("Licensed under the GNU General Public License version 3", "gpl,gpl-3"),
    ("see the Apache License, Version 2.0 for details", "apache-2.0"),
    ("released under the MIT License.", "mit"),
    ("Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that", "isc"),
    ('The software is provided "as is", without warranty of any kind, express or implied, including but not limited to the warranties of merchantability', "mit"),
    ("* Redistributions of source code must retain the above copyright\n * notice, this list of conditions and the following disclaimer.", "bsd"),
    ("the general public may use this software for any purpose, and the license fee is waived in all copies of the news", ""),
])
def test_license_names_and_passages(spark, text, labels):
    row, = licenses.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert row.labels == labels


def test_every_class_of_texts_keeps_a_document_when_ids_repeat(spark):
    x, y, z = ("one two three four five six", "seven eight nine ten eleven twelve", "alpha beta gamma delta epsilon zeta")
    rows = [(5, x), (9, x), (5, y), (3, y), (9, z), (7, z), (None, z)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert {r.text for r in kept.collect()} == {x, y, z} and kept.columns == docs.columns
