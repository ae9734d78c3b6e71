"""Token counts by section, from one encoding of each whole document.

Encoding sections apart would give other tokens than training sees. Here a
document is encoded once, its tokens get the character spans they cover, and
each token is attributed to a section of the document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audience_engine.llm.pretokens import read_ranks, token_bytes

# To which section a token that crosses a boundary counts.
FIRST_CHARACTER = "first_character"
MOST_CHARACTERS = "most_characters"


def line_ends(text: str) -> np.ndarray:
    """Character positions where the lines of a text end, each line with its line feed."""
    ends = np.cumsum([len(line) + 1 for line in text.split("\n")])
    ends[-1] -= 1  # no line feed follows the last
    return ends


def _spans(text: str, ids: np.ndarray, token_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First character of each token and the character after its last.

    A token may hold only some bytes of a character; it then spans that
    whole character.
    """
    ends = np.cumsum(token_sizes[ids])
    if text.isascii():
        return ends - token_sizes[ids], ends
    # The character that each byte belongs to.
    character = np.cumsum((np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80) - 1
    return character[ends - token_sizes[ids]], character[ends - 1] + 1


def section_counts(text: str, ids: np.ndarray, token_sizes: np.ndarray, ends: np.ndarray, rule: str) -> np.ndarray:
    """Tokens of each section; ``ends`` are the sections' character ends in order."""
    if not len(ids):
        return np.zeros(len(ends), np.int64)
    first, after = _spans(text, ids, token_sizes)
    section = np.searchsorted(ends, first, "right")
    if rule == MOST_CHARACTERS:
        last = np.searchsorted(ends, after - 1, "right")
        for token in np.flatnonzero(last > section):
            bounds = np.clip(ends[section[token] : last[token] + 1], first[token], after[token])
            section[token] += np.argmax(np.diff(bounds, prepend=first[token]))
    return np.bincount(section, minlength=len(ends))[: len(ends)]


def count_by_section(
    documents: DataFrame, ranks_path: str, ends: Column | None = None, rule: str = FIRST_CHARACTER
) -> DataFrame:
    """``doc_id, section, start, end, n_tokens``: one row per section of each document.

    ``ends`` gives each document's section ends as an ascending array of
    character positions, the last being the text's length; by default every
    line, with its line feed, is a section. A token counts where its first
    character lies, or, under ``MOST_CHARACTERS``, where most of its characters
    lie (the earlier section if as many). So the counts of a document add up
    to the tokens of its whole text. A null or empty text has one empty
    section without tokens. Every row is counted by itself, also where ids are
    null or repeated.
    """
    if rule not in (FIRST_CHARACTER, MOST_CHARACTERS):
        raise ValueError(f"unknown rule for tokens that cross a boundary: {rule}")
    with open(ranks_path, "rb") as file:
        ranks = documents.sparkSession.sparkContext.broadcast(file.read())

    def run(batches):
        encode = token_bytes(ranks.value).encode
        tokens = read_ranks(ranks.value)
        sizes = np.zeros(max(tokens.values()) + 1, np.int64)
        sizes[np.fromiter(tokens.values(), np.int64)] = np.fromiter(map(len, tokens), np.int64)
        for batch in batches:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            ends = [np.array(own, np.int64) for own in batch.column(2).to_pylist()] if given else map(line_ends, texts)
            ends = list(ends)
            counts = [
                section_counts(text, np.frombuffer(encode(text), "<u4"), sizes, own, rule)
                for text, own in zip(texts, ends, strict=True)
            ]
            kind = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ends, kind), pa.array(counts, kind)], ["doc_id", "ends", "counts"]
            )

    given = ends is not None
    chosen = [F.col("doc_id").cast("long"), F.col("text").cast("string")]
    if given:
        chosen.append(ends.cast("array<long>").alias("ends"))
    counted = documents.select(*chosen).mapInArrow(run, "doc_id long, ends array<long>, counts array<long>")
    return counted.select("doc_id", "ends", F.posexplode("counts").alias("section", "n_tokens")).select(
        "doc_id",
        "section",
        F.coalesce(F.get("ends", F.col("section") - 1), F.lit(0)).alias("start"),
        F.get("ends", "section").alias("end"),
        "n_tokens",
    )
