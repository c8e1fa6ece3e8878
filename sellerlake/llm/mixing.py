"""Mixing documents to target weights with soft domain membership.

A naive Bayes classifier, learned from a labelled table, gives every document a probability
for each domain.  Projected gradient steps then find nonnegative rates (how often to use a
document) for which the expected tokens of every domain meet its target share of the corpus.

The steps minimise the squared errors of the domain totals, weighted by the inverse of the
probabilities' second moments.  Scaled by document length, the gradient of a document's rate is
the sum over domains of its probability times the domain's weighted error; with this weighting a
step of size one always descends, and meets the targets at once where no rate falls to zero.  A
rate is thus a short formula over the errors of earlier steps: an iteration reads (tokens,
probabilities) once and brings one number per domain to the driver.

A null or empty text has no tokens; it gets the prior probabilities and a rate like any other.
Steps are taken until every domain meets its target.  Where a rate has fallen to zero, further steps are
weighted by the other documents alone, which keeps them long.  Targets that no nonnegative rates can meet
are missed by as little as possible, with a warning.  Without labels the rate is 1.
Repeated rows each get the same rate.
"""

from __future__ import annotations

import logging
import math
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.llm.shared import documents, let, saved, unit_hash

log = logging.getLogger(__name__)

#: Labelled documents to learn from; their ids are broadcast, so this also bounds the broadcast.
SAMPLE = 20_000
#: Tokens that tell domains apart best; the classifier looks for these only.
VOCABULARY = 300
#: A token must occur in this share and this number of some domain's documents, and so many times as
#: often as in another domain.
MIN_SHARE, MIN_DOCUMENTS, MIN_CONTRAST = 0.02, 10, 5.0
#: A target is met within this share of all tokens, and within a hundredth of itself.
TOLERANCE = 1e-3
#: Steps after which the rates are written down, so that their formula stays short.
STEPS = 12
TARGETS = {"high": 0.93, "low": 0.05, "toxic": 0.02}


def tokens_of(text: Column) -> Column:
    """The different words and runs of signs of a text."""
    return F.array_distinct(F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\p{L}+|[^\p{L}\s]+"), F.lit(0)))


def _classifier(docs: DataFrame, labelled: DataFrame, domains: list[str], sample: int) -> Column | None:
    """An array column of domain probabilities over the column ``text``; None without labels."""
    marks = labelled.where(F.col("domain").isin(domains) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.min("domain").alias("domain"))
    share = min(1.0, sample / max(1, marks.count()))
    chosen = marks.where(unit_hash("doc_id") < share).limit(2 * sample)
    texts = saved(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("domain", tokens_of(F.col("text")).alias("t")))
    sizes = {r.domain: r.n for r in texts.groupBy("domain").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return None
    total = sum(sizes.values())
    counts = (texts.select("domain", F.explode("t").alias("token")).groupBy("token")
              .agg(*[F.count_if(F.col("domain") == d).alias(f"n{i}") for i, d in enumerate(domains)]))
    shares = [F.col(f"n{i}") / F.lit(float(max(1, sizes.get(d, 0)))) for i, d in enumerate(domains)]
    most, least = F.greatest(*shares, F.lit(0.0)), F.least(*shares, F.lit(1.0))
    telling = most - least
    number = F.greatest(*[F.col(f"n{i}") for i in range(len(domains))], F.lit(0))
    best = (counts.where((number >= MIN_DOCUMENTS) & (most >= MIN_SHARE) & (most >= MIN_CONTRAST * least))
            .orderBy(F.desc(telling), "token").limit(VOCABULARY).collect())
    # Per domain: the score of a text with none of the tokens, and what each token adds.
    scores = []
    for i, domain in enumerate(domains):
        size = sizes.get(domain, 0)
        chances = {r.token: (r[f"n{i}"] + 0.5) / (size + 1) for r in best}
        none = math.log((size + 0.5) / (total + len(domains) / 2)) + sum(math.log1p(-p) for p in chances.values())
        scores.append((none, {token: math.log(p / (1 - p)) for token, p in chances.items()}))
    vocabulary = F.array(*[F.lit(r.token) for r in best]).cast("array<string>")
    gains = [F.create_map(*[F.lit(x) for pair in gain.items() for x in pair]).cast("map<string,double>") for _, gain in scores]

    def score(present: Column, none: float, gain: Column) -> Column:
        return F.aggregate(present, F.lit(none), lambda total, token: total + gain[token])

    def softmax(present: Column) -> Column:
        logs = F.array(*[score(present, none, gain) for (none, _), gain in zip(scores, gains)])
        powers = let(logs, lambda s: F.transform(s, lambda x: F.exp(x - F.array_max(s))))
        return let(powers, lambda e: F.transform(e, lambda x: x / F.aggregate(e, F.lit(0.0), lambda a, b: a + b)))

    return let(F.array_intersect(tokens_of(F.col("text")), vocabulary), softmax)


def _rate(errors: list[list[float]], domains: int) -> Column:
    """The rate that the steps with the given relative domain errors make of the column ``rate``."""
    if not errors:
        return F.col("rate")
    steps = F.array(*[F.array(*map(F.lit, step)) for step in errors])

    def descend(rate: Column, step: Column) -> Column:
        return F.greatest(F.lit(0.0), rate - reduce(add, [F.col("p")[k] * step[k] for k in range(domains)]))

    return F.aggregate(steps, F.col("rate"), descend)


def document_rates(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], sample: int = SAMPLE) -> DataFrame:
    """doc_id, n_tokens, p (domain probabilities, in the order of ``targets``) and rate.

    ``labelled`` has doc_id and domain; ``targets`` gives each domain's share of all tokens."""
    domains, whole = list(targets), sum(targets.values())
    chances = _classifier(docs, labelled, domains, sample)
    tokens = F.size(F.array_remove(F.split(F.coalesce("text", F.lit("")), r"\s+"), "")).cast("long")
    if chances is None:
        return docs.select("doc_id", tokens.alias("n_tokens"), F.lit(None).cast("array<double>").alias("p"), F.lit(1.0).alias("rate"))
    rows = saved(docs.select("doc_id", tokens.alias("n_tokens"), chances.alias("p"), F.lit(1.0).alias("rate")))
    chance = [F.col("p")[k] for k in range(len(domains))]
    target = np.array([targets[d] / whole for d in domains])
    close = np.minimum(TOLERANCE, np.maximum(target, TOLERANCE) / 100)

    def look(errors: list[list[float]]) -> tuple[np.ndarray, np.ndarray]:
        """By how much each domain misses its target, and the second moments of documents in use."""
        used = rows.select("n_tokens", "p", _rate(errors, len(domains)).alias("rate"))
        moments = [F.when(F.col("rate") > 0, a * b) for a in chance for b in chance]
        row = used.agg(F.sum("n_tokens"), *[F.sum(F.col("n_tokens") * value) for value in [*[F.col("rate") * p for p in chance], *moments]]).first()
        means = np.array([x or 0.0 for x in row[1:]]) / max(1, row[0] or 0)
        return means[:len(domains)] - target, means[len(domains):].reshape(len(domains), -1)

    def weights(moments: np.ndarray) -> np.ndarray:
        return np.linalg.pinv(moments, rcond=1e-6, hermitian=True)

    errors: list[list[float]] = []
    missed, first = look(errors)
    moments, least, idle = first, math.inf, 0
    while (np.abs(missed) > close).any():
        size = float(missed @ weights(first) @ missed)
        # A step weighted by the documents in use may overshoot; one weighted by all never does.
        sure = size > least
        idle = 0 if 1e-12 < size < 0.99 * least else idle + 1
        if idle > 5:
            log.warning("targets cannot be met; used shares differ by %s", dict(zip(domains, missed.round(5).tolist())))
            break
        least = min(size, least)
        errors.append((weights(first if sure else moments) @ missed).tolist())
        if len(errors) == STEPS:
            rows, errors = saved(rows.withColumn("rate", _rate(errors, len(domains)))), []
        missed, moments = look(errors)
    return rows.withColumn("rate", _rate(errors, len(domains)))


def quality_domains(labels: DataFrame) -> DataFrame:
    """The domains of the labels table: toxic, else low or high quality."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "low").when(F.col("quality") == 1, "high")
    return labels.select("doc_id", domain.alias("domain"))


def run_mix_to_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Rates that turn the corpus into 93 % good, 5 % low-quality and 2 % toxic tokens."""
    rated = document_rates(documents(spark, folder), quality_domains(spark.read.parquet(f"{folder}/labels.parquet")), TARGETS)
    return rated.select("doc_id", "n_tokens", *[F.col("p")[k].alias(f"p_{d}") for k, d in enumerate(TARGETS)], "rate")
