"""Quality rules: a table of thresholds compiled into Spark expressions.

All measures come from built-in functions, so texts never leave the JVM. Each
rule of the table names a measure and the range that a text must keep; the table
becomes one projection that says which rules a text breaks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "it", "for", "was", "with", "as", "on", "be", "at", "by", "this",
    "der", "die", "das", "und", "ist", "nicht", "ein", "eine", "den", "von", "zu", "mit", "sich", "auf", "für",
    "le", "la", "les", "de", "des", "du", "et", "un", "une", "que", "qui", "dans", "est", "pour", "par", "sur",
    "el", "los", "las", "en", "y", "del", "se", "por", "con", "una", "su", "para", "al", "no", "es",
)


@dataclass(frozen=True)
class Rule:
    """A text passes when ``measure`` lies between ``least`` and ``most``, both included."""

    name: str
    measure: str
    least: float = float("-inf")
    most: float = float("inf")


# Measures are SQL expressions over the columns that `measured` adds.
RULES = (
    Rule("word_length", "word_chars / n_words", 2, 15),
    Rule("symbols", "n_symbols / n_words", most=0.25),
    Rule("repeated_lines", "n_dup_lines / n_lines", most=0.5),
    Rule("stop_words", "n_stop_words / n_words", least=0.01),
    Rule("line_length", "n_words / n_lines", least=1),
)


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def _repeated_words(words: Column) -> Column:
    """How many words lie in a window of ``WINDOW_WORDS`` words that the text has twice or more.

    Windows are sorted by their hash with their place, so that equal ones are
    neighbours; the places of repeated windows are then sorted, and each adds
    the words up to the next place, at most a window.
    """

    def windows(own: Column) -> Column:
        return F.array_sort(
            F.transform(
                F.sequence(F.lit(0), F.size(own) - WINDOW_WORDS),
                lambda i: F.struct(F.xxhash64(F.slice(own, i + 1, WINDOW_WORDS)).alias("hash"), i.alias("at")),
            )
        )

    def repeated(found: Column) -> Column:
        def again(window: Column, i: Column) -> Column:
            after = F.get(found, i + 1)["hash"] == window["hash"]
            return F.coalesce(after, F.lit(False)) | F.coalesce(
                F.get(found, i - 1)["hash"] == window["hash"], F.lit(False)
            )

        return F.array_sort(F.transform(F.filter(found, again), lambda window: window["at"]))

    def covered(places: Column) -> Column:
        each = F.transform(
            places, lambda at, i: F.least(F.coalesce(F.get(places, i + 1) - at, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS))
        )
        return F.aggregate(each, F.lit(0).cast("long"), lambda total, more: total + more)

    counted = _bound(words, lambda own: _bound(windows(own), lambda found: _bound(repeated(found), covered)))
    return F.when(F.size(words) > WINDOW_WORDS, counted).otherwise(F.lit(0).cast("long"))


def measured(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the measures of each text; a null text counts as empty.

    Words are runs of anything but ASCII white space. ``word_chars`` counts
    their characters, ``n_symbols`` the characters ``#*$%&|<>``, ``n_lines`` the
    lines that have a word, ``n_dup_lines`` those of them equal to an earlier
    line, ``n_repeat_words`` the words inside windows of eight that the text
    repeats.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split("text", "\n", -1), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    stop_words = F.array(*map(F.lit, STOP_WORDS))
    split = documents.select(F.col("doc_id").cast("long"), text.alias("text")).select(
        "doc_id",
        F.filter(F.split("text", "[\\x20\\x09-\\x0D]+"), lambda word: word != "").alias("words"),
        F.char_length(F.regexp_replace("text", "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        lines.alias("lines"),
    )
    return split.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).alias("n_repeat_words"),
        F.size(F.filter("words", lambda word: F.array_contains(stop_words, F.lower(word)))).cast("long").alias("n_stop_words"),
    )


def judge(measures: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``measures`` with ``base_failed``, ``broken`` (names of the rules broken) and ``kept``.

    ``base_failed`` holds for texts of fewer than 20 words and for those with
    over 30 % of their words in repeated windows. A measure that is undefined,
    such as a ratio to no words, breaks no rule.
    """
    base = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    )
    breaks = []
    for rule in rules:
        value = F.expr(f"try_divide(1.0D * {rule.measure.replace(' / ', ', ')})" if " / " in rule.measure else rule.measure)
        breaks.append(F.when((value < rule.least) | (value > rule.most), F.lit(rule.name)))
    return (
        measures.withColumn("base_failed", base)
        .withColumn("broken", F.array_compact(F.array(*breaks)))
        .withColumn("kept", ~F.col("base_failed") & (F.size("broken") == 0))
    )
