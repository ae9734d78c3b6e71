"""Language identification by compression.

A text compresses best beside other text of its own language. Each language gets
a dictionary of raw sample passages; Zstandard packs the text once with each, and
the dictionary that leaves the fewest bytes names the language. Where two
languages come out nearly alike, the answer is marked as rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What a model is fitted on: so many languages at most, and about so many passages of so many characters for each.
MAX_LANGUAGES = 256
PASSAGES = 350
PASSAGE_CHARS = 300

LEVEL = 6
# A text is packed in parts, so that its own repetition does not take the dictionary's place.
PART_BYTES = 2000
# A lead over the second best language of less than this share of its bytes is too narrow.
LEAST_MARGIN = 0.01
UNDETERMINED = "und"

NO_LETTERS = re.compile(r"[\W\d_]+")


def _letters(text: str) -> str:
    return NO_LETTERS.sub(" ", text).lower()


@dataclass(frozen=True)
class LanguageModel:
    """Sample passages of each language, the most frequent language first."""

    samples: dict[str, bytes]

    def packers(self) -> dict[str, zstandard.ZstdCompressor]:
        found = {}
        for language, sample in self.samples.items():
            passages = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            found[language] = zstandard.ZstdCompressor(
                level=LEVEL, dict_data=passages, write_content_size=False, write_dict_id=False
            )
        return found


def classify(text: str | None, packers: dict[str, zstandard.ZstdCompressor]) -> tuple[str, float]:
    """The language that packs ``text`` smallest, and its lead as a share of the second best's bytes.

    The first of equals wins, with a lead of 0. A text without letters is
    ``und``, and so is every text if no language was learnt.
    """
    letters = _letters(text or "")
    if not packers or not any(map(str.isalpha, letters)):
        return UNDETERMINED, 0.0
    data = memoryview(letters.encode("utf-8", "replace"))
    parts = [data[i : i + PART_BYTES] for i in range(0, len(data), PART_BYTES)]
    sizes = [sum(len(packer.compress(part)) for part in parts) for packer in packers.values()]
    best = min(range(len(sizes)), key=sizes.__getitem__)
    others = sizes[:best] + sizes[best + 1 :]
    lead = (min(others) - sizes[best]) / min(others) if others else 1.0
    return list(packers)[best], lead


def fit_languages(documents: DataFrame, held_out: Column, passages: int = PASSAGES) -> LanguageModel:
    """A model of the languages in ``lang``, from rows for which ``held_out`` is false.

    Each language's sample is one passage from the midst of each of about
    ``passages`` documents, chosen by a hash; the ``MAX_LANGUAGES`` most frequent
    languages are learnt. Null languages and texts are ignored.
    """
    known = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out)
    counted = known.groupBy(F.col("lang").cast("string").alias("lang")).count().orderBy(F.desc("count"), "lang")
    counts = {row["lang"]: row["count"] for row in counted.limit(MAX_LANGUAGES).collect()}
    if not counts:
        return LanguageModel({})
    # With the id, so that copies of one text are not all chosen together.
    chance = F.xxhash64("doc_id", "text")
    share = F.create_map(*(F.lit(x) for language, n in counts.items() for x in (language, passages / n)))
    start = F.pmod(chance, F.greatest(F.char_length("text") - PASSAGE_CHARS, F.lit(1))) + 1
    passage = F.substr(F.col("text"), start.cast("int"), F.lit(PASSAGE_CHARS))
    sampled = (
        known.where(F.pmod(F.shiftright(chance, 20), F.lit(1_000_000)) < 1_000_000 * F.try_element_at(share, F.col("lang").cast("string")))
        .select(F.col("lang").cast("string"), passage.alias("passage"))
        .distinct()
    )
    texts: dict[str, list[str]] = {language: [] for language in counts}
    for row in sampled.orderBy("lang", "passage").collect():
        texts[row["lang"]].append(_letters(row["passage"]))
    return LanguageModel({language: " ".join(own).encode() for language, own in texts.items()})


def identify(documents: DataFrame, held_out: Column, passages: int = PASSAGES) -> DataFrame:
    """``doc_id, held_out, lang_pred, score, rejected`` of each document.

    Whole texts are read. ``score``, from 0 to 1, is the lead over the second
    best language, and ``rejected`` tells that it is too narrow to rely on. Texts
    that are null, empty or without letters are ``und``. ``held_out``, a condition
    on ``doc_id``, marks rows that are not learnt from; where it is null, as for
    a null id, it counts as true. Rows with equal ids are judged each by its own
    text. Other columns are ignored.
    """
    kept_back = F.coalesce(held_out, F.lit(True))
    model = fit_languages(documents, kept_back, passages)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packers = shared.value.packers()
        for batch in batches:
            found = [classify(text, packers) for text in batch.column(2).to_pylist()]
            languages, leads = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), batch.column(1), pa.array(languages, pa.string()), pa.array(leads, pa.float64()),
                    pa.array([lead < LEAST_MARGIN for lead in leads], pa.bool_()),
                ],
                ["doc_id", "held_out", "lang_pred", "score", "rejected"],
            )

    return documents.select(F.col("doc_id").cast("long"), kept_back.alias("held_out"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, held_out boolean, lang_pred string, score double, rejected boolean"
    )
