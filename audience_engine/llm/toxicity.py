"""Toxicity of whole texts, from the clauses that an insult grammar matches.

Labelled documents teach two things: which words and word stems mark toxic
texts, found by counting terms with Spark, and how much each kind of clause
(see ``insult_grammar``) counts, found by a small logistic regression.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audience_engine.llm.insult_grammar import KINDS, Lexicon, clause_weights
from audience_engine.llm.storage import stored

# Labelled documents to learn from, and terms to learn, at most.
TRAINING_ROWS = 10_000
LEARNT_TERMS = 5_000
STEM_SIZES = (4, 5, 6, 7)
# A term must be in so many toxic documents, and so much likelier there (as a logarithm).
LEAST_DOCUMENTS = 3
LEAST_LOG_ODDS = 2.0


def _sample(documents: DataFrame, labels: DataFrame, held_out: Column, rows: int) -> DataFrame:
    """``doc_id, text, toxic`` of at most ``rows`` labelled documents that are not held out."""
    chosen = (
        labels.where(F.col("toxic").isNotNull() & ~held_out)
        .select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic")
        .limit(rows)
    )
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    # The limit bounds what is broadcast, so texts need no shuffle.
    return texts.join(F.broadcast(chosen), "doc_id").dropDuplicates(["text", "toxic"])


def learn_terms(sample: DataFrame) -> dict[str, float]:
    """Words, and stems marked by ``*``, that tell toxic documents apart, with their log-odds.

    A term's association must be stronger than chance would give the best of
    all terms counted.
    """
    words = F.array_distinct(F.filter(F.split(F.lower("text"), r"[^\p{L}\p{N}_]+"), lambda word: word != ""))
    stems = [
        F.transform(F.filter("words", lambda w: F.length(w) >= size), lambda w: F.concat(F.left(w, F.lit(size)), F.lit("*")))
        for size in STEM_SIZES
    ]
    terms = sample.select("toxic", words.alias("words")).select(
        "toxic", F.explode(F.array_distinct(F.concat("words", *stems))).alias("term")
    )
    toxic, clean = (sample.where(F.col("toxic") == label).count() for label in (1, 0))
    if not toxic or not clean:
        return {}
    counts = terms.groupBy("term").agg(
        F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b"), F.count(F.lit(1)).alias("n")
    )
    a, b, share = F.col("a"), F.col("b"), toxic / (toxic + clean)
    odds = F.log((a + 0.5) / (toxic + 1)) - F.log((b + 0.5) / (clean + 1))
    # Twice the log-likelihood ratio against a term that ignores the label.
    surprise = 2 * (
        a * F.log(a / (F.col("n") * share))
        + F.when(b > 0, b * F.log(b / (F.col("n") * (1 - share)))).otherwise(0.0)
    )
    strong = (
        counts.where(a >= LEAST_DOCUMENTS)
        .select("term", odds.alias("odds"), surprise.alias("surprise"))
        .where((F.col("odds") >= LEAST_LOG_ODDS) & (F.col("surprise") >= 2 * math.log(100 * (toxic + clean))))
    )
    return {r["term"]: r["odds"] for r in strong.orderBy(F.desc("surprise"), "term").limit(LEARNT_TERMS).collect()}


def _inputs(weights: np.ndarray) -> np.ndarray:
    """What the regression sees: a constant and the damped weight of each kind of clause."""
    return np.column_stack([np.ones(len(weights)), np.log1p(weights)])


def fit_kinds(weights: np.ndarray, toxic: np.ndarray, steps: int = 50, shrink: float = 0.1) -> np.ndarray:
    """Coefficients of a logistic regression, by Newton steps with a ridge penalty."""
    inputs = _inputs(weights)
    found = np.array([-2.0] + [1.0] * len(KINDS))
    if not len(toxic):
        return found
    prior, penalty = found.copy(), shrink * np.eye(len(found))
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ found, -30, 30)))
        slope = inputs.T @ (toxic - chance) - penalty @ (found - prior)
        step = np.linalg.solve((inputs.T * (chance * (1 - chance))) @ inputs + penalty, slope)
        found = found + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return found


def clause_weigher(terms: dict[str, float]) -> Callable[[Column], Column]:
    """From a text column to an array: what each of the grammar's clause kinds weighs in the text."""

    @F.arrow_udf(returnType="array<double>")
    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lexicon = Lexicon(terms)
        for texts in batches:
            found = [clause_weights(text or "", lexicon) for text in texts.to_pylist()]
            yield pa.array(found, pa.list_(pa.float64()))

    return lambda text: weigh(text.cast("string"))


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted score that works on any text column, next to whatever other columns there are."""

    weights: Callable[[Column], Column]
    coefficients: tuple[float, ...]

    def score(self, weights: Column) -> Column:
        """How likely a text with these clause weights is toxic."""
        constant, *slopes = self.coefficients
        total = F.lit(constant)
        for kind, slope in enumerate(slopes):
            total = total + slope * F.log1p(F.get(weights, F.lit(kind)))
        return 1 / (1 + F.exp(-total))


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, held_out: Column, training_rows: int = TRAINING_ROWS
) -> ToxicityModel:
    """The model for ``labels`` (``doc_id``, and ``toxic``: 0 or 1; null labels are ignored).

    Learning uses only rows for which ``held_out``, a condition on ``doc_id``,
    is false, at most ``training_rows`` of them in the order of a hash.
    """
    sample = stored(_sample(documents, labels, held_out, training_rows), "toxicity-sample")
    weights = clause_weigher(learn_terms(sample))
    known = sample.select(weights(F.col("text")).alias("weights"), "toxic").toPandas()
    rows = np.array(known["weights"].tolist(), float).reshape(-1, len(KINDS))
    return ToxicityModel(weights, tuple(fit_kinds(rows, known["toxic"].to_numpy(float)).tolist()))


def score_toxicity(
    documents: DataFrame, labels: DataFrame, held_out: Column, training_rows: int = TRAINING_ROWS
) -> DataFrame:
    """``doc_id, held_out, score, predicted, weights`` of each document.

    See ``fit_toxicity`` for the labels. ``weights`` tells what each of the
    grammar's clause kinds adds. Empty and null texts match nothing and get the
    score of a text without insults. Other columns are ignored.
    """
    model = fit_toxicity(documents, labels, held_out, training_rows)
    weighed = documents.select(F.col("doc_id").cast("long"), model.weights(F.col("text")).alias("weights"))
    return weighed.withColumn("score", model.score(F.col("weights"))).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "weights"
    )
