"""Corpus operators against plain Python, on small tables made up for the tests.

The rows include null and empty texts, repeated texts, ties, one very long text, and a column
whose name clashes with an operator's own.
"""

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from audience_engine.llm import (
    exact_dedup, line_dedup, packing, quality_model, quality_rules, segment_bpe, sharding, simhash, token_counts, toxicity,
)
from audience_engine.llm.boosted_bins import fit
from audience_engine.llm.insult_grammar import KINDS, Lexicon, clause_weights
from audience_engine.llm.pretokens import SPLIT_PATTERN, read_ranks

WORD = re.compile("[^ \t-\r]+")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
MULTI = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def made_up_texts():
    rnd = random.Random(3)
    words = ["the", "river", "Über", "naïve", "stone", "don't", "42", "猫が", "😀", "of", "and"]
    lines = [" ".join(rnd.choices(words, k=rnd.randint(1, 30))) for _ in range(60)]
    texts = [None, "", " \n\t ", "one", "one", "x" * 3000, "ab " * 9000, "a\n\nb\n", "  two  spaces \r\n"]
    texts += ["\n".join(rnd.choices(lines, k=rnd.randint(1, 12))) for _ in range(60)]
    near = rnd.choices(words, k=300)
    for i in range(12):
        near[i * 20] = "changed"
        texts.append(" ".join(near))
    return texts + texts[9:20]


TEXTS = made_up_texts()


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, "clash", i % 3) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, keep_id string, shard int").repartition(3)


@pytest.fixture(scope="module")
def nothing(documents):
    return documents.where("doc_id < 0")


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def test_bpe_equals_tiktoken_and_decodes(documents, nothing):
    with open(MULTI, "rb") as file:
        ranks = read_ranks(file.read())
    own = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = by_id(segment_bpe.decode(segment_bpe.encode(documents, MULTI), MULTI))
    for i, text in enumerate(TEXTS):
        assert np.frombuffer(got[i]["ids"], "<u4").tolist() == own.encode_ordinary(text or "")
        assert bytes(got[i]["decoded"]).decode() == (text or "")
    assert segment_bpe.encode(nothing, MULTI).count() == 0


def test_packing_covers_every_id_once(documents, nothing):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    rows = packing.pack(packing.pieces(documents, RANKS, 256), 256).collect()
    ids = [[*tokenizer.encode(text or "", add_special_tokens=False).ids, 1] for text in TEXTS]
    sequences, covered = defaultdict(list), Counter()
    for row in rows:
        own = ids[row["doc_id"]][row["start"] : row["start"] + row["length"]]
        assert row["ids_crc32"] == zlib.crc32(np.array(own, "<u4").tobytes())
        covered[row["doc_id"]] += row["length"]
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    assert covered == {i: len(own) for i, own in enumerate(ids)}
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert packing.pack(packing.pieces(nothing, RANKS)).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_patterns_hold_the_histogram(seed):
    rnd = random.Random(seed)
    histogram = {rnd.randint(1, 64): rnd.randint(1, 50) for _ in range(20)}
    held = Counter()
    for lengths, count in packing.packing_patterns(histogram, 64):
        assert sum(lengths) <= 64 and count > 0
        held.update({size: lengths.count(size) * count for size in set(lengths)})
    assert held == histogram


def test_token_counts_add_up_and_cross_by_rule(spark, documents, nothing):
    with open(RANKS, "rb") as file:
        own = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(file.read()), special_tokens={})
    total = Counter()
    for row in token_counts.count_by_section(documents, RANKS).collect():
        total[row["doc_id"]] += row["n_tokens"]
    assert total == {i: len(own.encode_ordinary(text or "")) for i, text in enumerate(TEXTS)}
    # "hello" is one token; the boundary after "h" leaves most of it to the second section.
    word = spark.createDataFrame([(1, "hello")], "doc_id long, text string")
    ends = F.array(F.lit(1), F.lit(5))
    for rule, want in ((token_counts.FIRST_CHARACTER, [1, 0]), (token_counts.MOST_CHARACTERS, [0, 1])):
        rows = token_counts.count_by_section(word, RANKS, ends, rule).orderBy("section").collect()
        assert [row["n_tokens"] for row in rows] == want
    assert token_counts.count_by_section(nothing, RANKS).count() == 0


@pytest.mark.parametrize("trie_bytes", [exact_dedup.TRIE_BYTES, 100])
def test_exact_groups(documents, nothing, trie_bytes):
    groups = defaultdict(list)
    for i, text in enumerate(TEXTS):
        groups[text or ""].append(i)
    for i, row in by_id(exact_dedup.exact_groups(documents, trie_bytes)).items():
        same = groups[TEXTS[i] or ""]
        assert (row["keep_id"], row["group_size"], row["kept"]) == (max(same), len(same), i == max(same))
    assert exact_dedup.exact_groups(nothing).count() == 0


def test_one_row_of_each_text_stays_whatever_its_id(spark):
    # Made-up texts; ids are missing, repeated with the same text, and repeated with another.
    one, two, three, four = (" ".join(f"{name}{i}" for i in range(30)) for name in "abcd")
    rows = [(None, one), (4, one), (None, two), (7, three), (7, three), (7, four), (None, two), (3, one)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    groups = {(row["doc_id"], row["keep_id"], row["group_size"], row["kept"]) for row in exact_dedup.exact_groups(documents).collect()}
    assert groups == {
        (None, 4, 3, False), (3, 4, 3, False), (4, 4, 3, True), (None, None, 2, True), (7, 7, 2, True), (7, 7, 1, True),
    }
    for stage, owner in ((corpus_pipeline.drop_copies, 4), (corpus_pipeline.drop_near_copies, 3)):
        kept = Counter(map(tuple, stage(spark, documents, "").collect()))
        assert kept == Counter([(owner, one), (None, two), (7, three), (7, four)])


def plain_fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("part_size", [simhash.PART_SIZE, 2])
def test_near_duplicates_link_all_that_is_close(documents, nothing, part_size, monkeypatch):
    monkeypatch.setattr(simhash.close_links, "__defaults__", (simhash.MAX_BITS, part_size))
    marks = [plain_fingerprint(text) for text in TEXTS]
    label = list(range(len(marks)))
    for _ in marks:
        for i, a in enumerate(marks):
            label[i] = min(label[j] for j, b in enumerate(marks) if (a ^ b).bit_count() <= 4)
    got = by_id(simhash.near_duplicates(documents))
    assert {i: (int(row["fingerprint"], 16), row["component_id"]) for i, row in got.items()} == dict(
        enumerate(zip(marks, label, strict=True))
    )
    assert simhash.near_duplicates(nothing).count() == 0


def test_rows_without_ids_and_with_repeated_ids(spark):
    # Made-up texts; "a" and "b" share the id 7 and nothing else.
    a, b, c, d = (" ".join(f"{name}{i}" for i in range(40)) for name in "abcd")
    rows = [(7, a), (7, b), (None, a), (None, c), (None, c), (9, b), (3, d), (3, d), (5, None), (None, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    groups = Counter((row["doc_id"], row["component_id"]) for row in simhash.near_duplicates(documents).collect())
    assert groups == Counter(
        [(7, 7), (7, 7), (None, 7), (None, None), (None, None), (9, 7), (3, 3), (3, 3), (5, 5), (None, 5)]
    )
    assert {simhash.near_duplicates(documents.where(f"text = '{c}'")).first()["component_id"]} == {None}
    counted = token_counts.count_by_section(documents, RANKS).groupBy("doc_id").count().collect()
    assert Counter({row["doc_id"]: row["count"] for row in counted}) == Counter(doc_id for doc_id, _ in rows)


def test_quality_rules(documents, nothing):
    for i, row in by_id(quality_rules.judge(quality_rules.measured(documents))).items():
        text = TEXTS[i] or ""
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {k + j for k, window in enumerate(windows) if often[window] > 1 for j in range(8)}
        want = (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert (row["n_words"], row["word_chars"], row["n_dup_lines"], row["n_repeat_words"]) == want
        assert row["base_failed"] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
    assert quality_rules.judge(quality_rules.measured(nothing)).count() == 0


def without_earlier_windows(texts, size=50):
    """Each text, and the numbers of its lines that go, without the word windows that occur earlier."""
    seen, results = set(), []
    for text in texts:
        lines = (text or "").split("\n")
        words = [(k, word) for k, line in enumerate(lines) for word in WORD.findall(line)]
        gone = set()
        for start in range(len(words) - size + 1):
            window = tuple(word for _, word in words[start : start + size])
            if window in seen:
                gone.update(range(start, start + size))
            seen.add(window)
        kept, removed, at = [], [], 0
        for k, line in enumerate(lines):
            pieces = re.findall("[ \t-\r]*[^ \t-\r]+(?:[ \t-\r]+$)?", line)
            left = [piece for i, piece in enumerate(pieces, at) if i not in gone]
            inside = not pieces and {at - 1, at} <= gone
            at += len(pieces)
            if inside or pieces and not left:
                removed.append(k)
            else:
                kept.append("".join(left) if pieces else line)
        results.append(("\n".join(kept), removed))
    return results


def test_repeated_passages_go(documents, nothing):
    first, found = {}, []
    for i, text in enumerate(TEXTS):
        lines = [(k, line) for k, line in enumerate((text or "").split("\n")) if WORD.search(line)]
        for a in range(len(lines)):
            for b in range(a, len(lines)):
                passage = tuple(line for _, line in lines[a : b + 1])
                if sum(len(WORD.findall(line)) for line in passage) >= 50:
                    first.setdefault(passage, (i, lines[a][0]))
                    found.append((i, lines[a][0], lines[b][0], passage))
    removed = defaultdict(set)
    for i, a, b, passage in found:
        if first[passage] < (i, a):
            removed[i].update(range(a, b + 1))
    assert any(removed.values())
    want = without_earlier_windows(TEXTS)
    for i, row in by_id(line_dedup.without_repeats(documents)).items():
        assert removed[i] <= set(row["removed_lines"])
        assert (row["text"], row["removed_lines"]) == want[i]
        assert row["n_lines"] == (TEXTS[i] or "").count("\n") + 1
    assert line_dedup.without_repeats(nothing).count() == 0


def test_passages_go_that_begin_and_end_inside_lines(spark):
    # Made-up words; the passage has 54, and only its middle line is whole in both texts.
    words = [f"w{i}" for i in range(54)]
    head, middle, tail = " ".join(words[:22]), " ".join(words[22:32]), " ".join(words[32:])
    texts = [
        f"one two {head}\n{middle}\n{tail} three",
        f"four {head}\n{middle}\n{tail} five six",
        f"seven {' '.join(words)} eight",
        f"nine {' '.join(words[:49])} ten",
    ]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = by_id(line_dedup.without_repeats(documents))
    assert [got[i]["text"] for i in range(4)] == [texts[0], "four\n five six", "seven eight", texts[3]]
    assert [got[i]["removed_lines"] for i in range(4)] == [[], [1], [], []]


def test_fingerprints_are_few_and_equal_in_equal_windows():
    words = np.random.default_rng(7).integers(0, 2**63, 6000, np.uint64)
    seeds, windows = line_dedup.fingerprints(words)
    assert len(seeds) == len(windows) == len(set(windows.tolist())) == 6000 - 49
    assert 6000 / 36 < len(set(seeds.tolist())) < 6000 / 12
    moved = line_dedup.fingerprints(words[1234:1300])
    assert [column.tolist() for column in moved] == [column[1234:1251].tolist() for column in (seeds, windows)]


def test_repeats_do_not_depend_on_how_texts_are_split(monkeypatch):
    # Made-up texts of few passages.
    rnd = random.Random(6)
    passages = [" ".join(f"{name}{i}" for i in range(60)) for name in "abcdef"]
    texts = [" ".join(rnd.choices(passages, k=rnd.randint(1, 3))) for _ in range(30)]
    rows = pa.table({"document": range(30), "content": range(30), "text": texts})

    def repeated():
        places = pa.Table.from_batches(line_dedup._places(iter(rows.to_batches(max_chunksize=7)), 50))
        places = places.sort_by([(name, "ascending") for name in ("seed", "document", "content", "first")])
        runs = line_dedup._repeats(iter(places.combine_chunks().to_batches(max_chunksize=4)), 50)
        return {(run["document"], i) for batch in runs for run in batch.to_pylist() for i in range(run["first"], run["end"])}

    seen, want = set(), set()
    for i, text in enumerate(texts):
        words = text.split()
        for start in range(len(words) - 49):
            window = tuple(words[start : start + 50])
            want |= {(i, start + k) for k in range(50)} if window in seen else set()
            seen.add(window)
    assert repeated() == want
    monkeypatch.setattr(line_dedup, "WINDOWS_AT_ONCE", 33)
    monkeypatch.setattr(line_dedup, "BYTES_AT_ONCE", 20)
    assert repeated() == want


def test_repeats_are_found_across_batches_and_for_odd_ids(spark):
    # Made-up texts of few passages, with ids missing, repeated, or repeated together with the text.
    rnd = random.Random(5)
    passages = [" ".join(f"{name}{i}" for i in range(70)) for name in "abcdefgh"]
    texts = ["\n".join(rnd.choices(passages, k=rnd.randint(1, 3))) + f" end{i}" for i in range(80)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    try:
        documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
        got = by_id(line_dedup.without_repeats(documents))
        assert [(got[i]["text"], got[i]["removed_lines"]) for i in range(80)] == without_earlier_windows(texts)
        a, b, c = passages[:3]
        rows = [(None, a), (None, a), (7, b), (7, b), (7, c), (None, c), (9, "short"), (9, "short")]
        odd = line_dedup.without_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
        assert Counter((row["doc_id"], row["text"]) for row in odd.collect()) == Counter(
            [(None, a), (None, ""), (7, b), (7, ""), (7, c), (None, ""), (9, "short"), (9, "short")]
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_shards_are_whole_and_even(spark, documents, nothing):
    shards, slots = defaultdict(set), defaultdict(list)
    for i, row in by_id(sharding.shard(documents, 5)).items():
        shards[TEXTS[i] or ""].add(row["shard"])
        slots[row["shard"]].append(row["slot"])
        assert row["size"] == len((TEXTS[i] or "").encode()) + 8
    assert all(len(own) == 1 for own in shards.values())
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    even = spark.range(2000).select(F.col("id").alias("doc_id"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    sizes = [row["count"] for row in sharding.shard(even, 7).groupBy("shard").count().collect()]
    assert len(sizes) == 7 and max(sizes) - min(sizes) <= 3
    assert sharding.shard(nothing).count() == 0


def test_shards_are_even_beside_heavy_texts(spark):
    number = F.col("id").cast("string")
    # One text holds a third of all bytes, another a tenth.
    text = F.when(F.col("id") % 30 < 10, "a" * 64).when(F.col("id") % 30 < 13, "b" * 64).otherwise(F.sha2(number, 256))
    documents = spark.range(6000).select(F.col("id").alias("doc_id"), text.alias("text"))
    sizes = sorted(row["count"] for row in sharding.shard(documents).groupBy("shard").count().collect())
    assert len(sizes) == 24 and sizes[-2:] == [600, 2000]
    assert sizes[21] - sizes[0] <= 8
    # A text just lighter than an even shard shares the tree with the others.
    text = F.when(F.col("id") % 25 == 0, "a" * 64).otherwise(F.sha2(number, 256))
    documents = spark.range(6000).select(F.col("id").alias("doc_id"), text.alias("text"))
    sizes = [row["count"] for row in sharding.shard(documents).groupBy("shard").count().collect()]
    assert len(sizes) == 24 and max(sizes) < 2 * min(sizes)


def test_clause_kinds():
    weights = [
        clause_weights(text, Lexicon({"zorb*": 3.0}))
        for text in ("you idiot", "what an idiot", "I will hurt you", "not an idiot", "they said: idiot", "fine, you", "a zorbling")
    ]
    kinds = [[KINDS[k] for k, weight in enumerate(row) if weight] for row in weights]
    assert kinds == [
        ["addressed_insult"], ["insult"], ["addressed_threat"], ["negated_insult"], ["reported_insult"], [], ["insult"],
    ]


def plain_clause_weights(symbols):
    """The weight of each kind in a list of symbols, read off the list anew for every word."""
    total = Counter()

    def since(i, marks):
        return next((k + 1 for k in range(i - 1, -1, -1) if symbols[k] in marks), 0)

    for i, symbol in enumerate(symbols):
        clause = since(i, ",."), next((k for k in range(i, len(symbols)) if symbols[k] in ",."), len(symbols))
        negated = "n" in symbols[since(i, ",.b") : i]
        reported = "r" in symbols[since(i, ".") : i]
        manner = "negated_" if negated else "reported_" if reported else ""
        object_before = "o" in symbols[clause[0] : i]
        if symbol == "i":
            addressed = not manner and {"t", "o"} & set(symbols[slice(*clause)])
            total["addressed_insult" if addressed else f"{manner}insult"] += 2.0
        elif (symbol == "v" and object_before) or (symbol in "to" and i and symbols[i - 1] == "v" and not object_before):
            total[f"{manner or 'addressed_'}threat"] += 2.0
    return total


def test_clauses_equal_a_plain_reading():
    words = {"i": "moron", "v": "kill", "t": "you", "o": "dich", "n": "isn't", "r": "said", "b": "but", ",": ",", ".": ".", "-": "table"}
    lexicon, rnd = Lexicon({}), random.Random(12)
    for _ in range(4000):
        symbols = rnd.choices(list(words), k=rnd.randint(1, 14))
        got = clause_weights(" ".join(words[symbol] for symbol in symbols), lexicon)
        assert {kind: weight for kind, weight in zip(KINDS, got, strict=True) if weight} == plain_clause_weights(symbols), symbols


@pytest.mark.parametrize(
    ("text", "kinds"),
    [
        ("I will not hurt you", ["negated_threat"]),
        ("they said I will kill you", ["reported_threat"]),
        ("beat the eggs until they foam", []),
        ("you aren't stupid", ["negated_insult"]),
        ("you are not stupid but a moron", ["addressed_insult", "negated_insult"]),
        ("ich werde dich töten", ["addressed_threat"]),
        ("ce n'est pas un crétin", ["negated_insult"]),
    ],
)
def test_clauses_are_read_rightly(text, kinds):
    assert [kind for kind, weight in zip(KINDS, clause_weights(text, Lexicon({})), strict=True) if weight] == kinds


def test_boosted_bins_learn_an_interaction():
    rnd = np.random.default_rng(5)
    features = rnd.random((4000, 3))
    labels = ((features[:, 0] > 0.5) ^ (features[:, 1] > 0.5)).astype(int)
    model = fit(features[:3000], labels[:3000])
    assert ((model.score(features[3000:]) >= 0.5) == labels[3000:]).mean() > 0.95


def test_scores_on_held_out_labels(spark, medium_tables, nothing):
    documents, labels = (spark.read.parquet(f"{medium_tables}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.col("doc_id") % 4 == 0
    for score, label in ((toxicity.score_toxicity, "toxic"), (quality_model.score_quality, "quality")):
        scored = score(documents, labels, held_out)
        right = scored.where("held_out").join(labels, "doc_id").agg(F.avg((F.col(label) == F.col("predicted")).cast("int")))
        assert right.first()[0] > 0.9
        assert scored.count() == documents.count()
        assert score(nothing, labels, held_out).count() == 0
        unlearnt = score(documents, labels.where("false"), held_out)
        assert unlearnt.where("score between 0 and 1").count() == documents.count()
