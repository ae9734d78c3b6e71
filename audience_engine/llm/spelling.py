"""Spelling variants: rare words next to a frequent one that differs in one letter.

Near words are found by walking tries, one table of edges for each level. A
state is a word, how far it has been read, the trie node reached, and the edits
made so far. Every level joins all states with the edges that leave their nodes;
a step may match, replace one letter or skip one. States that reach the end of a
stored word with one edit are neighbours.

A single edit leaves one half of a word untouched. So the walk starts in the
middle, at the node that the first half leads to, and a second set of tries over
the reversed words covers edits in the other half. That keeps the states few, as
the nodes near the root, where any letter may follow, are never searched.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audience_engine.llm.storage import stored

SHORTEST = 7
LEAST_COUNT = 2
# A word's form is so many times as frequent as the word.
FORM_RATIO = 10
# Words that one task counts before it passes them on.
WORDS_IN_MEMORY = 200_000
# Halves longer than this are read several letters at a time, so that a word of any length takes as many levels.
LEVELS = 16


def word_counts(documents: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """``word, n``: how often each run of at least ``shortest`` Latin letters occurs.

    Only A-Z are put in lower case. Null texts have no words.
    """
    runs = re.compile(f"[a-z\u00c0-\u00ff]{{{shortest},}}")

    def batch(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for texts in batches:
            for text in texts.column(0).to_pylist():
                # Bytes know no letters but ASCII, so lower() leaves all others as they are.
                counts.update(runs.findall(text.encode().lower().decode()))
                if len(counts) > WORDS_IN_MEMORY:
                    yield batch(counts)
                    counts.clear()
        yield batch(counts)

    texts = documents.where("text is not null").select(F.col("text").cast("string"))
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _part(text: Column, start: Column, length: Column) -> Column:
    """Letters of ``text`` from ``start``, counted from 0."""
    return F.substr(text, start + 1, length)


def _sides(words: DataFrame) -> DataFrame:
    """``text, turned, size, n``: each word forwards and backwards."""
    sides = F.explode(F.array(F.struct(F.col("word").alias("text"), F.lit(False).alias("turned")),
                              F.struct(F.reverse("word").alias("text"), F.lit(True).alias("turned"))))
    return words.select("n", sides.alias("side")).select("n", "side.*", F.char_length("side.text").alias("size"))


def _untouched(size: Column) -> Column:
    """Letters that come before the searched half; both halves together are the whole word."""
    return F.when(F.col("turned"), F.ceil(size / 2)).otherwise(F.floor(size / 2)).cast("int")


def _stride(size: Column) -> Column:
    """Letters that a word of this length is read at a time."""
    return F.ceil(F.ceil(size / 2) / LEVELS).cast("int")


def _node(depth: Column, searched_by: Column, size: Column) -> Column:
    """A node of the trie over stored words of one length, as words of length ``searched_by`` walk it."""
    return F.xxhash64(F.left("text", depth), searched_by, size, "turned")


def _edges(sides: DataFrame, level: int) -> DataFrame:
    """``node, label, child, near, near_n``: steps of one level; ``near`` is the text that ends there, if any."""
    size, searched_by = F.col("size"), F.col("searched_by")
    # A word is found by words of its own length, and by those with a letter more.
    walks = sides.withColumn("searched_by", F.explode(F.array(size, size + 1)))
    at, stride = _untouched(searched_by) + level * _stride(searched_by), _stride(searched_by)
    ends = at + stride >= size
    return (
        walks.where(at < size)
        .select(
            _node(at, searched_by, size).alias("node"), _part(F.col("text"), at, stride).alias("label"),
            _node(at + stride, searched_by, size).alias("child"), F.when(ends, F.col("text")).alias("near"),
            F.when(ends, F.col("n")).alias("near_n"),
        )
        .distinct()
    )


def _first_states(sides: DataFrame) -> DataFrame:
    """``text, turned, n, at, node, edits, spare``: each word at the nodes that its untouched half leads to.

    ``spare`` is 1 while the word has a letter more than the words sought, which a step must skip.
    """
    size, spare = F.col("size"), F.col("spare")
    return sides.withColumn("spare", F.explode(F.array(F.lit(0), F.lit(1)))).select(
        "text", "turned", "n", _untouched(size).alias("at"), _node(_untouched(size), size, size - spare).alias("node"),
        F.lit(0).alias("edits"), "spare",
    )


def _steps(states: DataFrame, edges: DataFrame) -> DataFrame:
    """The states after one level, with ``near`` where a stored word ends."""
    stride = _stride(F.char_length("text"))
    ahead = states.select(
        "*", _part(F.col("text"), F.col("at"), stride).alias("same"), _part(F.col("text"), F.col("at"), stride + 1).alias("longer")
    )
    label, single = F.col("label"), F.char_length("label") == 1
    untouched, spare, ends = F.col("edits") == 0, F.col("spare") == 1, F.col("near").isNotNull()
    matched = label == F.col("same")
    # Of two words that differ in a letter, the smaller finds the larger.
    replaced = untouched & ~spare & (label > F.col("same")) & (single | (F.levenshtein("label", "same", 1) == 1))
    # A letter that could as well be skipped later is skipped later.
    skipped = untouched & spare & (ends | ~matched) & F.when(single, F.contains("longer", label)).otherwise(
        F.levenshtein("label", "longer", 1) == 1
    )
    edited = replaced | skipped
    return (
        # A node has few edges, so they spread evenly and need no sorting.
        ahead.join(edges.hint("shuffle_hash"), "node").where(edited | matched & ~(ends & untouched))
        .withColumn("edited", edited)
        .select(
            "text", "turned", "n", (F.col("at") + F.char_length("label") + F.when(F.col("edited"), F.col("spare")).otherwise(0)).alias("at"),
            F.col("child").alias("node"), F.when(F.col("edited"), 1).otherwise(F.col("edits")).alias("edits"),
            F.when(F.col("edited"), 0).otherwise(F.col("spare")).alias("spare"),
            "near", "near_n",
        )
    )


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n``: every pair of ``words`` that are one edit apart, listed both ways.

    ``words`` has ``word``, without repeats and with at least four code points,
    and ``n``, which ``near_n`` repeats for the near word. An edit inserts,
    deletes or replaces one code point.
    """
    sides = _sides(words)
    longest = words.agg(F.max(F.char_length("word"))).first()[0] or 0
    states, found = _first_states(sides), None
    for level in range(min(max((longest + 1) // 2, 1), LEVELS)):
        # Stored, so that each level reads only what the one before has left.
        reached = stored(_steps(states, _edges(sides, level)), f"spelling-level-{level}")
        ended = reached.where("near is not null").select("text", "near", "n", "near_n", "turned")
        found = ended if found is None else found.unionByName(ended)
        states = reached.where("near is null").drop("near", "near_n")
    one, other = (F.when(F.col("turned"), F.reverse(text)).otherwise(F.col(text)) for text in ("text", "near"))
    both = F.explode(
        F.array(
            F.struct(one.alias("word"), other.alias("near"), F.col("near_n").alias("near_n")),
            F.struct(other.alias("word"), one.alias("near"), F.col("n").alias("near_n")),
        )
    )
    # A letter doubled across the middle is found from both sides.
    return found.select(both.alias("pair")).select("pair.*").repartition("word").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for ``forms`` (``word, form``), following forms to the last.

    Each form is ``FORM_RATIO`` times as frequent as its word, so chains are
    short; every round doubles the part that is followed.
    """
    reached = forms.select("word", F.col("form").alias("root"))
    while True:
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stored(reached.join(ahead, "root", "left"), "spelling-roots")
        reached = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.where("next is not null").isEmpty():
            return reached


def variants(documents: DataFrame, shortest: int = SHORTEST, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of each word in the texts of ``documents``.

    Words are runs of at least ``shortest`` Latin letters that occur ``n`` times,
    ``least_count`` or more. ``form`` is the most frequent of the ``n_near`` words
    that are one edit away (of equals the smallest in code-point order) if it is at
    least ``FORM_RATIO`` times as frequent, and ``root`` the last in the chain of
    forms. Null and empty texts add nothing, repeated rows count each; an empty
    table has an empty result. Columns other than ``text`` are ignored.
    """
    counts = stored(word_counts(documents, shortest).where(F.col("n") >= least_count), "word-counts")
    best = (
        near_words(counts).groupBy("word")
        .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
        .select("word", "n_near", "best.near", (-F.col("best.less")).alias("near_n"))
    )
    follows = F.col("near_n") >= FORM_RATIO * F.col("n")
    judged = stored(
        counts.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(follows, F.col("near")).alias("form"), F.when(follows, F.col("near_n")).alias("form_n"),
        ),
        "spelling-forms",
    )
    roots = _roots(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
