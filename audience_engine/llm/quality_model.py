"""A quality classifier over simple measures of whole texts.

The model is additive with pairwise interactions (see ``boosted_bins``). It is
fitted on the driver to a bounded sample of labelled rows; measuring and scoring
run over all documents.
"""

from __future__ import annotations

from collections.abc import Callable
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from audience_engine.llm.boosted_bins import fit

# Labelled rows that the model is fitted to at most.
TRAINING_ROWS = 20_000
FEATURES = (
    "log_words", "word_length", "upper", "digits", "symbols", "punctuation",
    "lines_per_word", "next_equal", "distinct_words", "distinct_lines",
)

# The class of each byte: letters (bytes beyond ASCII belong to letters), capitals,
# digits, symbols, punctuation, and white space.
LETTER, CAPITAL, DIGIT, SYMBOL, PUNCTUATION, SPACE = range(6)
BYTE_CLASS = np.full(256, LETTER, np.uint8)
for _class, _bytes in (
    (CAPITAL, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    (DIGIT, b"0123456789"),
    (SYMBOL, b"#*$%&|<>@^~`_=+{}[]\\/"),
    (PUNCTUATION, b".,;:!?'\"()-"),
    (SPACE, bytes(range(33))),
):
    BYTE_CLASS[list(_bytes)] = _class


def measure(text: str) -> list[float]:
    """The features of one text; all zero for a text without words."""
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    coded = np.frombuffer(text.encode(), np.uint8)
    letters, capitals, digits, symbols, punctuation, _ = np.bincount(BYTE_CLASS[coded], minlength=6).tolist()
    marks = letters + capitals + digits + symbols + punctuation
    lines = [line for line in text.split("\n") if line]
    return [
        float(np.log(len(words))),
        marks / len(words),
        capitals / max(1, letters + capitals),
        digits / marks if marks else 0.0,
        symbols / marks if marks else 0.0,
        punctuation / marks if marks else 0.0,
        len(lines) / len(words),
        sum(map(eq, words, words[1:])) / len(words),
        len(set(words)) / len(words),
        len(set(lines)) / max(1, len(lines)),
    ]


def _features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text; a null text counts as empty."""
    return np.array([measure(text or "") for text in texts.to_pylist()], float).reshape(-1, len(FEATURES))


@F.arrow_udf(returnType=ArrayType(DoubleType()))
def measured(texts: pa.Array) -> pa.Array:
    """The features of each text, as an array."""
    return pa.array(_features(texts).tolist(), pa.list_(pa.float64()))


def fit_quality(
    documents: DataFrame, labels: DataFrame, held_out: Column, training_rows: int = TRAINING_ROWS
) -> Callable[[Column], Column]:
    """A function from a text column to the probability that a text is of good quality.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1; null labels are ignored).
    The model learns from rows for which ``held_out``, a condition on ``doc_id``,
    is false, at most ``training_rows`` of them in the order of a hash.
    """
    chosen = (
        labels.where(F.col("quality").isNotNull() & ~held_out)
        .select(F.col("doc_id").cast("long"), F.col("quality").cast("int"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(training_rows)
    )
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    # The limit bounds what is broadcast, so texts need no shuffle.
    known = texts.join(F.broadcast(chosen), "doc_id").select(measured("text").alias("features"), "quality").toPandas()
    rows = np.array(known["features"].tolist(), float).reshape(-1, len(FEATURES))
    model = fit(rows, known["quality"].to_numpy())

    @F.arrow_udf(returnType="double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(_features(texts)))

    return lambda text: score(text.cast("string"))


def score_quality(
    documents: DataFrame, labels: DataFrame, held_out: Column, training_rows: int = TRAINING_ROWS
) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of each document.

    See ``fit_quality`` for the labels. Empty and null texts are scored by their
    features, all zero. Without labels every score is one half. Other columns
    are ignored.
    """
    score = fit_quality(documents, labels, held_out, training_rows)
    return documents.select(F.col("doc_id").cast("long"), score(F.col("text")).alias("score")).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
