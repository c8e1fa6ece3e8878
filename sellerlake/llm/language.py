"""Language identification that also labels the spans of mixed-language text.

Script ranges narrow each word to the languages written in its script, character
trigrams score the word under each of them, and Viterbi decoding with a penalty for
every switch turns the word scores into spans of one language.

The model is trained on labelled documents: at most ``SAMPLE`` documents per language
(chosen by hash, about that many) are counted; every document is labelled.

A null text, or one without a letter, is ``und`` with score 0.  Equal scores go to the
language whose name sorts first.  Words in a script that no training language uses are left out; a text
of such words only gets the language whose trigrams fit best, without spans and with score 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.llm.shared import documents, fold, unit_hash

UNDETERMINED = "und"
#: Labelled documents to learn each language from.
SAMPLE = 3000
#: Log-probability that a change of language between two words costs.
SWITCH_PENALTY = 12.0
#: Trigrams are counted in this many hash buckets.
BUCKETS = 1 << 18
#: Letters decoded together, which bounds a task's memory.
CHUNK = 1 << 21
#: First and last code points of the scripts told apart; all other letters form one more script.
SCRIPTS = {
    "latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)], "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F)], "armenian": [(0x530, 0x58F)], "hebrew": [(0x590, 0x5FF)],
    "arabic": [(0x600, 0x6FF), (0x750, 0x77F)], "devanagari": [(0x900, 0x97F)], "bengali": [(0x980, 0x9FF)],
    "tamil": [(0xB80, 0xBFF)], "thai": [(0xE00, 0xE7F)], "georgian": [(0x10A0, 0x10FF)],
    "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)], "kana": [(0x3040, 0x30FF)],
    "han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x2FA1F)],
}


@lru_cache(maxsize=1)
def _script_table() -> np.ndarray:
    """Per code point: 0 for no letter, else 1 + the script's place in SCRIPTS, or the last number."""
    table = np.fromiter((chr(c).isalpha() for c in range(0x110000)), np.uint8, 0x110000)
    script = np.full(0x110000, len(SCRIPTS) + 1, np.uint8)
    for number, ranges in enumerate(SCRIPTS.values(), 1):
        for first, last in ranges:
            script[first:last + 1] = number
    return table * script


@dataclass
class Words:
    """The words of several texts: trigram buckets per letter, and per word its first letter,
    script, length and text."""

    buckets: np.ndarray
    starts: np.ndarray
    scripts: np.ndarray
    lengths: np.ndarray
    text: np.ndarray

    def buckets_of(self, text: int) -> np.ndarray:
        """The trigram buckets of one text."""
        first, last = np.searchsorted(self.text, [text, text + 1])
        return self.buckets[self.starts[first]:self.starts[last] if last < len(self.starts) else None]


def read_words(texts: list[str]) -> Words:
    folded = [t.lower() for t in texts]
    codes = np.frombuffer(("\n" + "\n".join(folded) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    script = _script_table()[codes]
    letters = np.flatnonzero(script)
    plain = np.where(script > 0, codes, 0).astype(np.uint64)
    mixed = (plain[letters - 1] * np.uint64(0x9E3779B97F4A7C15) ^ plain[letters] * np.uint64(0xC2B2AE3D27D4EB4F)
             ^ plain[letters + 1] * np.uint64(0x165667B19E3779F9)) * np.uint64(0x9E3779B97F4A7C15)
    starts = np.flatnonzero(np.diff(letters, prepend=-1) > 1)
    ends_of_texts = np.cumsum([len(t) + 1 for t in folded])
    return Words((mixed >> np.uint64(46)).astype(np.int64), starts, script[letters[starts]],
                 np.diff(starts, append=len(letters)), np.searchsorted(ends_of_texts, letters[starts], "left"))


@dataclass
class LanguageModel:
    """Languages, log-probabilities per trigram bucket and language, and the scripts each language uses."""

    languages: list[str]
    scores: np.ndarray
    uses: np.ndarray

    def word_scores(self, words: Words) -> np.ndarray:
        sums = np.add.reduceat(self.scores[words.buckets], words.starts, axis=0)
        return np.where(self.uses[words.scripts], sums, np.float32(-1e4))


def decode(scores: np.ndarray, text: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The best language of every word, per text, when each switch costs ``penalty``.

    The texts advance together, one word a step, the longest first, so that every
    step works on the texts that still have words.
    """
    firsts = np.flatnonzero(np.diff(text, prepend=-1))
    lengths = np.diff(firsts, append=len(text))
    order = np.argsort(-lengths, kind="stable")
    firsts, lengths = firsts[order], lengths[order]
    alive = np.searchsorted(-lengths, -np.arange(lengths[0]), "left")
    came_from = np.empty(scores.shape, np.int16)
    total = np.zeros((len(firsts), scores.shape[1]), np.float32)
    own = np.arange(scores.shape[1], dtype=np.int16)
    for step, n in enumerate(alive):
        now, at = total[:n], firsts[:n] + step
        best = now.argmax(1)
        switched = now[np.arange(n), best] - penalty
        switch = switched[:, None] > now
        came_from[at] = np.where(switch, best[:, None], own)
        total[:n] = np.where(switch, switched[:, None], now) + scores[at]
    labels = np.empty(len(text), np.int16)
    state = total.argmax(1)
    for step in range(len(alive) - 1, -1, -1):
        n = alive[step]
        at = firsts[:n] + step
        labels[at] = state[:n]
        state[:n] = came_from[at, state[:n]]
    return labels


def _chunks(texts: list[str | None]) -> Iterator[list[int]]:
    """Indices of the texts, similar lengths together, at most CHUNK letters at once where texts allow it."""
    chunk, size = [], 0
    for i in sorted((i for i, t in enumerate(texts) if t), key=lambda i: -len(texts[i])):
        if chunk and size + len(texts[i]) > CHUNK:
            yield chunk
            chunk, size = [], 0
        chunk.append(i)
        size += len(texts[i])
    if chunk:
        yield chunk


def train(labelled: DataFrame, sample: int = SAMPLE) -> LanguageModel | None:
    """Learn from the columns ``text`` and ``lang``; None when no labelled text has a letter."""
    labelled = labelled.select("text", "lang").where("lang is not null and text is not null")
    sizes = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample / n))])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang").text:
                words = read_words(list(texts))
                for kind, values, weights in (("trigram", words.buckets, None), ("script", words.scripts, words.lengths)):
                    n = np.bincount(values, weights)
                    keys = np.flatnonzero(n)
                    yield pd.DataFrame({"lang": lang, "kind": kind, "key": keys, "n": n[keys].astype(np.int64)})

    counts = (labelled.where(unit_hash("text") < share[F.col("lang")])
              .mapInPandas(count, "lang string, kind string, key long, n long")
              .groupBy("lang", "kind", "key").agg(F.sum("n").alias("n")).toPandas())
    if counts.empty:
        return None
    languages = sorted(counts.lang.unique())
    scores = np.full((BUCKETS, len(languages)), 0.5, np.float32)
    uses = np.zeros((len(SCRIPTS) + 2, len(languages)), np.float32)
    place = counts.lang.map({lang: i for i, lang in enumerate(languages)})
    for kind, table in (("trigram", scores), ("script", uses)):
        rows = counts.kind == kind
        table[counts.key[rows], place[rows]] += counts.n[rows]
    return LanguageModel(languages, np.log(scores / scores.sum(0)), uses > 0.01 * uses.sum(0))


def language_of(model: LanguageModel | None, text: Column) -> Column:
    """A struct of ``lang``, ``score`` (the share of letters in that language) and ``spans``:
    (lang, first word, number of words) for each run of words in one language."""
    spans_type = pa.list_(pa.struct([("lang", pa.string()), ("first", pa.int64()), ("words", pa.int64())]))

    @F.arrow_udf("struct<lang: string, score: double, spans: array<struct<lang: string, first: bigint, words: bigint>>>")
    def label(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = batch.to_pylist()
            langs, scores, spans = [UNDETERMINED] * len(texts), [0.0] * len(texts), [[] for _ in texts]
            for chunk in _chunks(texts) if model else ():
                words = read_words([texts[i] for i in chunk])
                known = model.uses[words.scripts].any(1)
                for row in np.setdiff1d(words.text, words.text[known]).tolist():
                    fit = model.scores[words.buckets_of(row)].sum(0)
                    langs[chunk[row]] = model.languages[int(fit.argmax())]
                if not known.any():
                    continue
                labels = decode(model.word_scores(words)[known], words.text[known])
                owner, length = words.text[known], words.lengths[known]
                letters = np.zeros((len(chunk), len(model.languages)))
                np.add.at(letters, (owner, labels), length)
                nth = (np.arange(len(words.text)) - np.searchsorted(words.text, words.text))[known]
                turn = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(labels, prepend=-1) != 0))
                for at, number in zip(turn.tolist(), np.diff(turn, append=len(owner)).tolist()):
                    spans[chunk[owner[at]]].append(
                        {"lang": model.languages[labels[at]], "first": int(nth[at]), "words": number})
                for row, i in enumerate(chunk):
                    if all_letters := letters[row].sum():
                        best = letters[row].argmax()
                        langs[i], scores[i] = model.languages[best], float(letters[row, best] / all_letters)
            yield pa.StructArray.from_arrays(
                [pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(spans, spans_type)],
                ["lang", "score", "spans"])

    return label(text)


def run_identify_language(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language with a model that never saw the documents of fold 1 of 3."""
    docs = documents(spark, folder)
    held_out = fold(3) == 1
    model = train(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language_of(model, F.col("text")).alias("l"))
            .select("doc_id", "held_out", F.col("l.lang").alias("lang_pred"), "l.score", "l.spans"))
