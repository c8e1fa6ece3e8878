"""Decontamination, collocations and resampling against plain computations.

The odd rows are made up for the test: nulls, empty and repeated texts, words repeated many times,
short benchmark items and extra columns.
"""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from sellerlake.llm import collocation, contamination, importance

UPPER_TO_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(UPPER_TO_LOWER))


@pytest.fixture(scope="module")
def docs(spark, data_root):
    odd = [(None, "One two three. ONE two three\none two four é É", None), (-1, None, "en"), (-2, "", None), (-3, "?!\n.\n", "en"),
           (-4, "a b\n" * 30, "en"), (-4, "a b\n" * 30, "en"), (-5, "x " * 40, "xx"), (-6, "\nend\n\nof\nlines here\n", "en")]
    given = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text", "lang")
    rows = spark.createDataFrame(odd, "doc_id long, text string, lang string")
    return given.unionByName(rows).selectExpr("*", "1 AS n", "'w' AS w", "0 AS words", "0 AS weight").cache()


@pytest.fixture(scope="module")
def benchmark(spark, data_root):
    odd = [(1001, "two THREE"), (1002, "four"), (1003, None), (1004, "..."), (None, "lines here"), (1005, "x " * 30), (1005, "x " * 30),
           (1006, "b a b a b a b a b"), (1007, "É")]
    given = spark.read.parquet(f"{data_root}/sf0.001/benchmark.parquet").selectExpr("cast(item_id AS long) item_id", "text")
    return given.unionByName(spark.createDataFrame(odd, "item_id long, text string"))


def test_contamination_matches_a_plain_scan(docs, benchmark):
    windows = {}
    for item in benchmark.collect():
        words = plain_words(item.text)
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[i:i + size]), set()).add(item.item_id)
    want = Counter()
    for doc in docs.collect():
        words, hit, items = plain_words(doc.text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if found := windows.get(tuple(words[i:i + size])):
                    hit.update(range(i, i + size))
                    items |= found
        want[doc.doc_id, len(words), len(hit), tuple(sorted(str(i) for i in items if i is not None)), bool(hit)] += 1
    got = Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"]), r.contaminated) for r in contamination.find_contamination(docs, benchmark).collect())
    assert got == want and sum(n for key, n in got.items() if key[-1]) > 10
    assert contamination.find_contamination(docs.limit(0), benchmark).collect() == []
    assert not any(r.contaminated for r in contamination.find_contamination(docs, benchmark.limit(0)).collect())


def features(text):
    words = plain_words(text)
    return Counter(zlib.crc32(" ".join(words[i:i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1))


def test_resampling_matches_a_plain_computation(docs, benchmark):
    rows, corpus = docs.collect(), Counter()
    target = sum((features(r.text) for r in benchmark.collect()), Counter())
    for r in rows:
        corpus += features(r.text)
    gains = [math.floor(1000 * math.log((target[b] + 1) * (corpus.total() + 10_000) / ((corpus[b] + 1) * (target.total() + 10_000)))) for b in range(10_000)]
    scored = []
    for r in rows:
        own = features(r.text)
        weight = sum(gains[b] * n for b, n in own.items())
        draw = int(hashlib.sha256(f"42:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()[:8], 16)
        scored.append((r.doc_id, own.total(), weight, weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2**32))), len(plain_words(r.text))))
    able = sorted((s for s in scored if s[4] >= 20), key=lambda s: (-s[3], s[0] is None, s[0]))
    drawn = len(able) * 5 // 100
    want = Counter((*s[:4], place if place <= drawn else None) for place, s in enumerate(able, 1)) + Counter((*s[:4], None) for s in scored if s[4] < 20)
    assert Counter(map(tuple, importance.resample(docs, benchmark).collect())) == want and drawn > 5
    assert importance.resample(docs.limit(0), benchmark).collect() == []


def plain_collocations(rows, least, listed):
    counts, total = Counter(), Counter()
    for r in rows:
        lang = "und" if r.lang is None else r.lang
        for piece in re.split(r"[.,;:!?\n-\r]", (r.text or "").translate(UPPER_TO_LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts.update((lang, *words[i:i + n]) for n in range(1, 6) for i in range(len(words) - n + 1))
    found = {p: n for p, n in counts.items() if n >= least and len(p) > 2}
    inside = Counter()
    for (lang, *words), n in found.items():
        for size in range(2, len(words)):
            for i in range(len(words) - size + 1):
                part = (lang, *words[i:i + size])
                inside[part] = max(inside[part], n)
    out = []
    for phrase, a in found.items():
        if inside[phrase] < a:
            lang, words = phrase[0], phrase[1:]
            cuts = [(1000 * a * total[lang] // (counts[lang, *words[:k]] * counts[lang, *words[k:]]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            out.append((lang, -score, -a, " ".join(words).encode(), counts[lang, *words[:k]], counts[lang, *words[k:]], total[lang]))
    ranks, rows = Counter(), []
    for lang, score, a, phrase, left, right, n in sorted(out):
        ranks[lang] += 1
        if ranks[lang] <= listed:
            rows.append((lang, ranks[lang], phrase.decode(), -a, left, right, n, -score))
    return rows


@pytest.mark.parametrize(("entries", "burst", "bits"), [(350_000, 100_000, 1 << 27), (500, 3, 1 << 15)])
def test_collocations_match_a_plain_count(docs, monkeypatch, entries, burst, bits):
    monkeypatch.setattr(collocation, "ENTRIES", entries)
    monkeypatch.setattr(collocation, "BITS", bits)
    monkeypatch.setattr(collocation, "BURST", burst)
    got = [tuple(r) for r in collocation.collocations(docs, min_count=8, listed=300).orderBy("lang", "rank").collect()]
    assert got == plain_collocations(docs.collect(), 8, 300) and len(got) > 300
    assert collocation.collocations(docs.limit(0)).collect() == []


def test_tries_keep_counts_through_bursts_and_spills():
    phrases = [" ".join(str((i * k) % 7) for k in range(1, 2 + i % 5)).encode() for i in range(500)]
    trie, got = collocation.PhraseTrie(burst=4), Counter()
    for first in range(0, 500, 50):
        trie.add(phrases[first:first + 50])
    assert trie.own
    before = trie.entries()
    got.update(trie.take_largest(before // 2))
    assert 0 < trie.entries() <= before - before // 2
    got.update(trie.take_largest(trie.entries()))
    assert got == Counter(phrases) and trie.entries() == 0


def test_tries_take_no_phrase_with_a_rare_pair(spark):
    texts = [f"new york w{i}. york w{i} new" for i in range(30)]
    docs = spark.createDataFrame([("en", text) for text in texts], "lang string, text string")
    bits = collocation._frequent_bits(docs, 30)
    batch = pa.record_batch({"lang": ["en"] * 30, "text": texts})
    found = {r["phrase"]: r["n"] for run in collocation.count_batches(iter([batch]), 5, bits) for r in run.to_pylist()}
    assert found == {"": 180, "new": 60, "york": 60, "new york": 30}


def test_tries_take_no_phrase_with_a_rare_triple(spark):
    # Made up for the test: "a b c" and "b c d" have frequent pairs but are rare; "d e f g" is frequent throughout.
    texts = [f"a b. b c. c d. {'a b c' if i == 0 else 'x'}. {'b c d a' if i == 1 else 'x'}. d e f g" for i in range(30)]
    docs = spark.createDataFrame([("en", text) for text in texts], "lang string, text string")
    bits = collocation._frequent_bits(docs, 30)
    batch = pa.record_batch({"lang": ["en"] * 30, "text": texts})
    found = {r["phrase"]: r["n"] for run in collocation.count_batches(iter([batch]), 5, bits) for r in run.to_pylist()}
    assert {phrase: n for phrase, n in found.items() if phrase.count(" ") > 1} == {"d e f": 30, "e f g": 30, "d e f g": 30}
    assert found["b c"] == 32 and found["a b"] == 31


def test_runs_do_not_grow_with_the_number_of_splits(spark):
    docs = spark.createDataFrame([("en", "new york in spring")] * 320, "lang string, text string").repartition(32)
    runs = collocation.phrase_runs(docs, min_count=100).collect()
    times = Counter()
    for r in runs:
        times[r.phrase] += r.n
    assert len(times) == 11 and times.pop("") == 1280 and set(times.values()) == {320}
    assert max(Counter(r.phrase for r in runs).values()) <= spark.sparkContext.defaultParallelism
