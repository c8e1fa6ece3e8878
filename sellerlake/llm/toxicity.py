"""Toxicity scores from a learned lexicon that also catches misspelled terms.

Training compares labelled toxic and clean documents word by word.  A word joins the lexicon
when it marks toxic documents and does so in many contexts (different preceding words), so a
passage that copies of one toxic document share adds nothing.  A Levenshtein automaton
intersected with the lexicon's trie then recognises every word within one edit of a term, also
with a digit or sign inside; only neighbours that clean documents use as words of their own are
no misspellings.  The window around each hit tells quotation ("he called me an ...") from abuse.
A logistic curve fitted on other training documents turns the evidence into a probability.

At most ``SAMPLE`` labelled documents (chosen by hash, about that many) are learned from; every
document is scored whole.  A null or empty text has no evidence and gets the base score, as does
every text when there is nothing to learn from.  Repeated labels of a document count once.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.llm.shared import documents, fold, saved, unit_hash

#: Labelled documents to learn from; their ids are broadcast, so this also bounds the broadcast.
SAMPLE = 30_000
#: The largest lexicon.
TERMS = 2000
#: A term's log odds between toxic and clean documents, the likelihood ratio statistic of its counts
#: (25: one word in two million by chance), and the different words before it, at least.
MIN_LOG_ODDS, MIN_RATIO, MIN_CONTEXTS = 2.0, 25.0, 4
#: Terms of this many letters or more are also caught with one edit.
FUZZY_LENGTH = 5
#: What a misspelled hit and a quoted hit count against a plain one.
MISSPELLED, QUOTED = 0.8, 0.3
WORD = re.compile(r"[^\W\d_]+")
#: Two runs of letters with one digit or sign between them; more signs would be more than one edit.
JOINED = re.compile(r"(?<![^\W\d_])(?=([^\W\d_]++(?:[^\w\s]|[\d_])[^\W\d_]++))")
WINDOW = 60
QUOTES = "\"“”„«»"
#: Words that introduce someone else's speech.
REPORTING = {"said", "says", "called", "calls", "wrote", "writes", "quote", "quoted", "word", "term", "comment",
             "reported", "says", "dit", "sagte", "dijo"}


def words_in(text: str) -> set[str]:
    """The words of a text, and those with a digit or sign inside."""
    return {*WORD.findall(text), *JOINED.findall(text)}


@dataclass
class FuzzyLexicon:
    """The intersection of a one-edit Levenshtein automaton with a trie of terms; ``clean`` words
    are no misspellings of a term.

    A state is the set of (trie node, edits so far) reachable by the letters read; states and
    their transitions are built when first needed, so most words end after a few lookups.
    """

    terms: list[str]
    clean: frozenset[str] = frozenset()
    nodes: list[dict[str, int]] = field(default_factory=lambda: [{}])
    ends: dict[int, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for term in self.terms:
            node = 0
            for letter in term:
                if letter not in self.nodes[node]:
                    self.nodes[node][letter] = len(self.nodes)
                    self.nodes.append({})
                node = self.nodes[node][letter]
            self.ends[node] = term
        self.start = self._closed({0: 0})
        self.steps: dict[tuple, dict[str, tuple]] = {}

    def _closed(self, state: dict[int, int]) -> tuple:
        """Add the nodes reached by leaving out one letter of a term."""
        for node, edits in list(state.items()):
            if edits == 0:
                for child in self.nodes[node].values():
                    state.setdefault(child, 1)
        return tuple(sorted(state.items()))

    def _step(self, state: tuple, letter: str) -> tuple:
        after: dict[int, int] = {}
        for node, edits in state:
            child = self.nodes[node].get(letter)
            if child is not None:
                after[child] = min(edits, after.get(child, 1))
            if edits == 0:  # an extra letter, or another one than the term's
                for other in (node, *self.nodes[node].values()):
                    after.setdefault(other, 1)
        return self._closed(after)

    def match(self, word: str) -> tuple[str, int] | None:
        """The term that ``word`` spells, and its edits (0 or 1)."""
        state, steps = self.start, self.steps
        for letter in word:
            known = steps.get(state)
            if known is None:
                known = steps[state] = {}
            after = known.get(letter)
            if after is None:
                after = known[letter] = self._step(state, letter)
            if not after:
                return None
            state = after
        found = sorted((edits, self.ends[node]) for node, edits in state if node in self.ends
                       and (edits == 0 or len(self.ends[node]) >= FUZZY_LENGTH and word not in self.clean))
        return (found[0][1], found[0][0]) if found else None


def is_quoted(text: str, start: int, end: int) -> bool:
    """Whether the hit at ``start:end`` stands in quotation marks that a reporting word introduces."""
    before, after = text[max(0, start - WINDOW):start], text[end:end + WINDOW]
    return (any(q in before for q in QUOTES) and any(q in after for q in QUOTES)
            and not REPORTING.isdisjoint(WORD.findall(before) + WORD.findall(after)))


@dataclass
class ToxicityModel:
    """Weights of the lexicon's terms, and the logistic curve from evidence to probability."""

    weights: dict[str, float]
    clean: frozenset[str] = frozenset()
    slope: float = 1.0
    bias: float = -3.0

    def __post_init__(self) -> None:
        self.lexicon = FuzzyLexicon(list(self.weights), self.clean)

    def evidence(self, text: str | None) -> float:
        folded, best = (text or "").lower(), {}
        for word in words_in(folded):
            if hit := self.lexicon.match(word):
                value = self.weights[hit[0]] * (MISSPELLED if hit[1] else 1.0)
                places = re.finditer(rf"(?<![^\W\d_]){re.escape(word)}(?![^\W\d_])", folded)
                if all(is_quoted(folded, *m.span()) for m in places):
                    value *= QUOTED
                best[hit[0]] = max(value, best.get(hit[0], 0.0))
        return math.fsum(best.values())


def evidence_of(model: ToxicityModel, text: Column) -> Column:
    weights, clean = model.weights, model.clean

    @F.arrow_udf("double")
    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = ToxicityModel(weights, clean)
        for batch in batches:
            yield pa.array([own.evidence(text.as_py()) for text in batch], pa.float64())

    return weigh(text)


def toxicity_of(model: ToxicityModel, text: Column) -> Column:
    """The probability that the text is toxic."""
    return 1 / (1 + F.exp(-(evidence_of(model, text) * model.slope + model.bias)))


def _fit_curve(evidence: np.ndarray, toxic: np.ndarray, number: np.ndarray) -> tuple[float, float]:
    """Logistic regression on one variable by Newton's method, lightly pulled to (1, -3)."""
    x, prior = np.stack([evidence, np.ones_like(evidence)], 1), np.array([1.0, -3.0])
    beta = prior.copy()
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (number * (toxic - p)) - (beta - prior)
        step = np.linalg.solve((x * (number * p * (1 - p))[:, None]).T @ x + np.eye(2), gradient)
        beta = beta + np.clip(step, -2, 2)
    return max(float(beta[0]), 1e-3), float(beta[1])


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Learn from the documents that ``labels`` (doc_id, toxic) marks."""
    marks = (labels.where("toxic is not null and doc_id is not null")
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    # Half of the sample for each label, so that rare toxic documents are all learned from.
    number = {mark: marks.where(F.col("toxic") == mark).count() for mark in (0, 1)}
    share = {mark: min(1.0, sample / 2 / max(1, n)) for mark, n in number.items()}
    chosen = (marks.where(unit_hash("doc_id") < F.when(F.col("toxic") == 1, F.lit(share[1])).otherwise(F.lit(share[0])))
              .where(F.col("toxic").isin(0, 1)).limit(2 * sample))
    texts = saved(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                  .select("toxic", F.lower("text").alias("text"), (fold(2) == 0).alias("for_curve")))

    words = F.regexp_extract_all("text", F.lit(r"\p{L}+"), F.lit(0))
    before = (texts.where(~F.col("for_curve")).select("toxic", words.alias("w"))
              .select("toxic", F.explode(F.arrays_zip("w", F.concat(F.array(F.lit("")), "w").alias("p"))).alias("x"))
              .select("toxic", F.col("x.w").alias("word"),
                      F.expr("shiftleft(1L, cast(pmod(xxhash64(x.p), 64) AS int))").alias("context"))
              .where("word is not null"))
    contexts = before.groupBy("word").agg(
        *[F.bit_count(F.coalesce(F.bit_or(F.when(F.col("toxic") == mark, F.col("context"))), F.lit(0))).alias(name)
          for mark, name in ((1, "bad"), (0, "good"))],
        F.count_if(F.col("toxic") == 1).alias("bad_uses"), F.count_if(F.col("toxic") == 0).alias("good_uses"))
    contexts = saved(contexts.where("bad >= 2 or good >= 2"))
    sizes = {r.toxic: r.n for r in texts.where(~F.col("for_curve")).groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if not sizes.get(1) or not sizes.get(0):
        return ToxicityModel({})
    return _with_curve(_choose_terms(texts, contexts, sizes), texts, share)


def _choose_terms(texts: DataFrame, contexts: DataFrame, sizes: dict[int, int]) -> ToxicityModel:
    """Count documents for the words that toxic texts use in several contexts, and keep the telling ones."""
    # Terms are several times as common in toxic texts, so only words that are twice as common are counted by document.
    common = F.col("bad_uses") * sizes[0] >= 2 * F.col("good_uses") * sizes[1]
    likely = contexts.where((F.col("bad") >= MIN_CONTEXTS) & common).select("word")
    found = (texts.where(~F.col("for_curve"))
             .select("toxic", F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(r"\p{L}+"), F.lit(0)))).alias("word"))
             .join(likely, "word").groupBy("word")
             .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")))
    odds = (F.log((F.col("bad") + 0.5) / (sizes[1] + 1.0)) - F.log((F.col("good") + 0.5) / (sizes[0] + 1.0)))
    total, rate = F.col("bad") + F.col("good"), sizes[1] / (sizes[0] + sizes[1])
    ratio = 2 * (F.col("bad") * F.log(F.col("bad") / (total * rate))
                 + F.when(F.col("good") > 0, F.col("good") * F.log(F.col("good") / (total * (1 - rate)))).otherwise(0))
    chosen = (found.select("word", "bad", odds.alias("weight")).where((odds >= MIN_LOG_ODDS) & (ratio >= MIN_RATIO))
              .orderBy(F.desc(F.col("weight") * F.log("bad")), "word").limit(TERMS).collect())
    weights = {r.word: r.weight for r in chosen}
    terms = list(weights)

    @F.arrow_udf("array<string>")
    def neighbours(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lexicon = FuzzyLexicon(terms)
        for batch in batches:
            yield pa.array([[word for word in words_in(text.as_py() or "") if (hit := lexicon.match(word)) and hit[1]]
                            for text in batch], pa.list_(pa.string()))

    # A neighbour is a clean word when two clean documents have it and it does not mark toxic ones as terms do.
    clean = (texts.where(~F.col("for_curve")).select("toxic", F.explode(neighbours("text")).alias("word")).groupBy("word")
             .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
             .where((F.col("good") >= 2) & (F.col("bad") / sizes[1] < math.exp(MIN_LOG_ODDS) * F.col("good") / sizes[0])))
    return ToxicityModel(weights, frozenset(r.word for r in clean.collect()))


def _with_curve(model: ToxicityModel, texts: DataFrame, share: dict[int, float]) -> ToxicityModel:
    """Fit the curve; each document counts for all that the sample's ``share`` of its label stands for."""
    bins = (texts.where("for_curve").select("toxic", F.round(evidence_of(model, F.col("text")), 1).alias("e"))
            .groupBy("toxic", "e").agg(F.count("*").alias("n")).toPandas())
    if bins.toxic.nunique() == 2:
        model.slope, model.bias = _fit_curve(bins.e.to_numpy(float), bins.toxic.to_numpy(float), (bins.n / bins.toxic.map(share)).to_numpy(float))
    return model


def run_score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model that never saw the labels of fold 0 of 5."""
    docs, held_out = documents(spark, folder), fold(5) == 0
    model = train(docs, spark.read.parquet(f"{folder}/labels.parquet").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity_of(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
