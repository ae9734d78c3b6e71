"""Language identification, spelling variants and ranked search against plain Python, on made-up rows."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from audience_engine.llm import language, lexical_search, spelling


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    longer, shorter = sorted((a, b), key=len, reverse=True)
    return len(longer) == len(shorter) + 1 and any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def made_up_words():
    rnd = random.Random(2)
    words = {"".join(rnd.choices("abé", k=rnd.randint(4, 9))) for _ in range(400)}
    # Long words are read several letters at a time, from 33 on.
    for size in (32, 33, 64, 65, 300):
        word = "".join(rnd.choices("abcdeé", k=size))
        for _ in range(8):
            i = rnd.randrange(size)
            words |= {word, word[:i] + word[i + 1 :], word[:i] + "x" + word[i + 1 :], word[:i] + "a" + word[i:]}
    return sorted(words)


def test_near_words_are_all_found(spark):
    words = made_up_words()
    table = spark.createDataFrame([(word, i) for i, word in enumerate(words)], "word string, n long")
    got = Counter(map(tuple, spelling.near_words(table).collect()))
    assert got == Counter((a, b, i) for a in words for i, b in enumerate(words) if near(a, b))
    assert spelling.near_words(table.where("n < 0")).count() == 0


def test_variants_follow_forms_to_the_root(spark):
    # Each form is ten times as frequent as the word before it.
    texts = ["Readable " * 200, "readible\n" * 20, "readibly-" * 2, "READABLE É", "Éreadable", "short", "", None, "once-only"]
    documents = spark.createDataFrame([(text, i) for i, text in enumerate(texts)], "text string, n long").repartition(3)
    got = {row["word"]: tuple(row)[1:] for row in spelling.variants(documents).collect()}
    assert got == {
        "readable": (None, "readable", 201, 1, None),
        "readible": ("readable", "readable", 20, 2, 201),
        "readibly": ("readible", "readable", 2, 1, 20),
    }
    assert spelling.variants(documents.where("n < 0")).count() == 0


def plain_ranking(documents, items, best):
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

    def terms(text):
        return [re.sub("[A-Z]", lambda m: m[0].lower(), term) for term in pattern.findall(text or "")]

    counted = [(doc_id, Counter(terms(text))) for doc_id, text in documents if terms(text)]
    n, words = len(counted), sum(sum(own.values()) for _, own in counted)
    holding = Counter(term for _, own in counted for term in own)
    wanted = defaultdict(set)
    for item_id, text in items:
        wanted[item_id].update(terms(text))
    rows = []
    for item_id, own_terms in wanted.items():
        weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) for t in own_terms}
        scored = []
        for doc_id, own in counted:
            m = 10 + 90 * sum(own.values()) * n // words
            score = sum(weight[t] * (10**9 * own[t] // (1000 * own[t] + 8 * m)) for t in own_terms if t in own)
            if score:
                scored.append((-score, doc_id is None, doc_id))
        rows += [(item_id, k, doc_id, -score) for k, (score, _, doc_id) in enumerate(sorted(scored)[:best], 1)]
    return Counter(rows)


@pytest.mark.parametrize("small", [False, True])
def test_ranking_equals_scoring_every_document(spark, small, monkeypatch):
    if small:
        # Several passes, and several documents blocked together at a time.
        monkeypatch.setattr(lexical_search, "PASS_QUERIES", 4)
    rnd = random.Random(4)
    vocabulary = [f"w{i}" for i in range(60)] + ["Élan", "naïve", "42", "猫"]
    shares = [1 / (i + 1) for i in range(len(vocabulary))]
    documents = [(i, " ".join(rnd.choices(vocabulary, shares, k=rnd.randint(1, 60)))) for i in range(400)]
    documents += [(7, documents[8][1]), (None, documents[9][1]), (401, None), (402, ""), (403, "?!"), (404, "w1_W2 " * 9000)]
    items = [(i, " ".join(rnd.choices(vocabulary, k=rnd.randint(1, 12)))) for i in range(10)]
    items += [(3, "w59 w58"), (None, "w50"), (11, None), (12, "unheard"), (13, documents[5][1])]
    clash = F.lit("clash").alias("rank")
    docs = spark.createDataFrame(documents, "doc_id long, text string").select("*", clash).repartition(3)
    wanted = spark.createDataFrame(items, "item_id long, text string").select("*", clash)
    assert Counter(map(tuple, lexical_search.search(docs, wanted, 5).collect())) == plain_ranking(documents, items, 5)
    assert lexical_search.search(docs.where("false"), wanted).count() == 0
    assert lexical_search.search(docs, wanted.where("false")).count() == 0


def test_languages_on_held_out_rows(spark, medium_tables):
    documents = spark.read.parquet(f"{medium_tables}/documents.parquet")
    found = language.identify(documents, F.col("doc_id") % 4 == 0)
    assert found.count() == documents.count()
    right = found.where("held_out").join(documents, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.95


def test_languages_of_odd_rows(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "die Katze und der Hund", "de"), (3, None, "de"), (4, "", None)]
    rows += [(5, "12 + 30 = ?", "en"), (None, "the cat and the", "en"), (6, "the cat and the dog " * 9000, None), (6, "die Katze und der Hund", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("clash"))
    found = language.identify(documents, F.col("doc_id") > 4).collect()
    assert Counter((row["doc_id"], row["lang_pred"], row["held_out"]) for row in found) == Counter(
        [(1, "en", False), (2, "de", False), (3, "und", False), (4, "und", False), (5, "und", True), (None, "en", True),
         (6, "en", True), (6, "de", True)]
    )
    assert all(row["rejected"] == (row["score"] < language.LEAST_MARGIN) for row in found)
    assert language.identify(documents.where("false"), F.lit(False)).count() == 0
    nothing_learnt = language.identify(documents, F.lit(True)).collect()
    assert {row["lang_pred"] for row in nothing_learnt} == {"und"}
