"""Ranked lexical search: the best documents for each of many queries, by term weights.

Every task searches the documents of its own partition, so that a frequent
term's posting list is dealt over all tasks, and keeps only each query's best.

Within a task, terms are visited from the rarest to the most frequent. A term's
posting list is cut into blocks of similar documents, and each block is summed
up by the largest impact that any of its documents has for each term. A query
weighs this summary first: no document of the block can score more. Only blocks
whose bound reaches the query's tenth best score so far are opened, and a query
is done when the terms not yet visited cannot reach that score together. Both
bounds are exact, so the result is that of scoring every document.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audience_engine.llm.storage import stored

BEST = 10
# Queries that are searched for together, and bytes of their texts, about.
PASS_QUERIES = 1000
PASS_BYTES = 4_000_000
# Documents that are blocked together, and documents in a block, about.
SHARD_ROWS = 5000
BLOCK_ROWS = 32
# Similarity of documents is judged by so many random projections of their impacts.
PROJECTIONS = 16

_SPLIT = bytes(byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256))
NO_ID = np.iinfo(np.int64).max


def terms_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and all characters beyond ASCII, with A-Z in lower case."""
    return (text or "").encode().translate(_SPLIT).lower().split()


@dataclass(frozen=True)
class Queries:
    """``terms[i]`` and ``weights[i]`` of query ``i``.

    Terms are numbered from the rarest to the most frequent; ``rank`` has these
    numbers by those in the stored table of counted terms.
    """

    terms: list[np.ndarray]
    weights: list[np.ndarray]
    rank: np.ndarray

    def holding(self) -> list[list[int]]:
        """For each term, the queries that hold it."""
        found: list[list[int]] = [[] for _ in range(len(self.rank))]
        for query, terms in enumerate(self.terms):
            for term in terms:
                found[term].append(query)
        return found


class Best:
    """The best documents of every query so far: higher scores first, then smaller ids."""

    def __init__(self, n_queries: int, size: int):
        self.size = size
        self.scores = [np.zeros(0, np.int64)] * n_queries
        self.ids = [np.zeros(0, np.int64)] * n_queries

    def least(self, query: int) -> int:
        """The score that a document needs to matter."""
        scores = self.scores[query]
        return int(scores[-1]) if len(scores) == self.size else 1

    def add(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        enough = scores >= self.least(query)
        if enough.any():
            scores, ids = np.append(self.scores[query], scores[enough]), np.append(self.ids[query], ids[enough])
            order = np.lexsort((ids, -scores))[: self.size]
            self.scores[query], self.ids[query] = scores[order], ids[order]


class Shard:
    """Documents with the impacts of their terms, and the posting lists over them."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_terms: int):
        self.ids, self.sizes, self.terms, self.impacts, self.n_terms = ids, sizes, terms, impacts, n_terms
        self.starts = np.cumsum(sizes) - sizes
        owners = np.repeat(np.arange(len(ids)), sizes)
        by_term = np.argsort(terms, kind="stable")
        self.postings = owners[by_term]
        self.bounds = np.searchsorted(terms[by_term], np.arange(n_terms + 1))
        self.most = np.zeros(n_terms, np.int64)
        np.maximum.at(self.most, terms, impacts)
        signs = np.random.default_rng(0).choice([-1.0, 1.0], (PROJECTIONS, n_terms))
        place = np.stack([np.bincount(owners, impacts * sign[terms], len(ids)) for sign in signs], 1)
        self.place = place / np.maximum(np.linalg.norm(place, axis=1, keepdims=True), 1e-9)

    def entries(self, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The entries of ``documents`` in ``terms``, and for each the place of its document."""
        sizes = self.sizes[documents]
        owners = np.repeat(np.arange(len(documents)), sizes)
        first = np.repeat(self.starts[documents] - (np.cumsum(sizes) - sizes), sizes)
        return first + np.arange(len(owners)), owners

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A posting list: its documents, each one's block, and the largest impacts in each block."""
        documents = self.postings[self.bounds[term] : self.bounds[term + 1]]
        count = -(-len(documents) // BLOCK_ROWS)
        centres = self.place[documents[:: max(len(documents) // max(count, 1), 1)][:count]]
        block = (self.place[documents] @ centres.T).argmax(1) if count else documents
        entries, owners = self.entries(documents)
        summary = np.zeros(count * self.n_terms, np.int64)
        np.maximum.at(summary, block[owners] * self.n_terms + self.terms[entries], self.impacts[entries])
        return documents, block, summary.reshape(count, self.n_terms)

    def search(self, queries: Queries, best: Best) -> None:
        """Enters this shard's documents into ``best``."""
        weight = np.zeros(self.n_terms, np.int64)
        scored = np.zeros((len(queries.terms), len(self.ids)), bool)
        # What the terms from here on can add for a query, the most frequent term last.
        ahead = [
            np.append(np.cumsum((weights * self.most[terms])[::-1])[::-1], 0)
            for terms, weights in zip(queries.terms, queries.weights, strict=True)
        ]
        visited = [0] * len(queries.terms)
        for term, holders in enumerate(queries.holding()):
            open_queries = []
            for query in holders:
                if ahead[query][visited[query]] >= best.least(query):
                    open_queries.append(query)
                visited[query] += 1
            if not open_queries or self.bounds[term] == self.bounds[term + 1]:
                continue
            documents, block, summary = self.blocks(term)
            for query in open_queries:
                terms, weights = queries.terms[query], queries.weights[query]
                reached = summary[:, terms] @ weights >= best.least(query)
                found = documents[reached[block] & ~scored[query, documents]]
                if len(found):
                    scored[query, found] = True
                    weight[terms] = weights
                    entries, owners = self.entries(found)
                    # Sums stay far below 2**53, so that floating-point sums are exact.
                    scores = np.bincount(owners, weight[self.terms[entries]] * self.impacts[entries], len(found))
                    best.add(query, scores.astype(np.int64), self.ids[found])
                    weight[terms] = 0


def _counted(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id, length, terms, counts`` of each document with any term; only those of ``vocabulary`` are listed."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = shared.value
        for batch in batches:
            ids, lengths, terms, counts = [], [], [], []
            for doc_id, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                words = terms_of(text)
                if words:
                    known = {numbers[word]: n for word, n in Counter(words).items() if word in numbers}
                    ids.append(doc_id)
                    lengths.append(len(words))
                    terms.append(list(known))
                    counts.append(list(known.values()))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids, pa.int64()), pa.array(lengths, pa.int64()),
                    pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64())),
                ],
                ["doc_id", "length", "terms", "counts"],
            )

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(run, "doc_id long, length long, terms array<int>, counts array<long>")


def _searched(counted: DataFrame, queries: Queries, n_documents: int, n_words: int, best: int) -> DataFrame:
    """``query, doc_id, score``: the best of each task."""
    shared = counted.sparkSession.sparkContext.broadcast(queries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value
        found = Best(len(wanted.terms), best)
        for batch in batches:
            for start in range(0, batch.num_rows, SHARD_ROWS):
                ids, lengths, terms, counts = batch.slice(start, SHARD_ROWS).columns
                sizes = np.diff(terms.offsets.to_numpy())
                times = counts.flatten().to_numpy()
                # Longer documents than the average need a term more often for the same impact.
                damping = 100 - 90 + 90 * lengths.to_numpy() * n_documents // n_words
                impacts = 1_000_000_000 * times // (1000 * times + 8 * np.repeat(damping, sizes))
                numbers = ids.fill_null(NO_ID).to_numpy()
                Shard(numbers, sizes, wanted.rank[terms.flatten().to_numpy()], impacts, len(wanted.rank)).search(wanted, found)
        of = np.repeat(np.arange(len(found.ids)), [len(own) for own in found.ids])
        ids, scores = (np.concatenate([*own, np.zeros(0, np.int64)]) for own in (found.ids, found.scores))
        yield pa.RecordBatch.from_arrays(
            [pa.array(of, pa.int64()), pa.array(ids, pa.int64(), mask=ids == NO_ID), pa.array(scores, pa.int64())],
            ["query", "doc_id", "score"],
        )

    return counted.mapInArrow(run, "query long, doc_id long, score long")


def _search_pass(documents: DataFrame, items: DataFrame, best: int) -> DataFrame | None:
    """The ranking for ``items``, which are few enough to be sent to every task."""
    terms_by_item: dict[int | None, set[bytes]] = defaultdict(set)
    for item_id, text in items.collect():
        terms_by_item[item_id].update(terms_of(text))
    vocabulary = sorted(set().union(*terms_by_item.values()))
    if not vocabulary:
        return None
    counted = stored(_counted(documents, {term: i for i, term in enumerate(vocabulary)}), "counted-terms")
    n_documents, n_words = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for term, count in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = count
    rank = np.empty(len(vocabulary), np.int64)
    rank[np.argsort(holding, kind="stable")] = np.arange(len(vocabulary))
    numbers = {term: i for i, term in enumerate(vocabulary)}
    terms, weights = [], []
    for own in terms_by_item.values():
        held = sorted((numbers[term] for term in own), key=rank.__getitem__)
        terms.append(rank[held])
        weights.append(np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holding[t] + 1))) for t in held], np.int64))
    found = _searched(counted, Queries(terms, weights, rank), n_documents, n_words, best)
    rank_in_item = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    names = documents.sparkSession.createDataFrame(
        [(i, item_id) for i, item_id in enumerate(terms_by_item)], "query long, item_id long"
    )
    return (
        found.withColumn("rank", rank_in_item).where(F.col("rank") <= best)
        .join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")
    )


def search(documents: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``best`` documents for each item, ranked from 1.

    ``items`` has ``item_id`` and ``text``; rows that share an id are one item
    with the terms of all of them. A term adds more to a score the fewer
    documents hold it and the more often it occurs for the document's length.
    Equal scores rank by ascending ``doc_id``, rows without an id last; repeated
    rows rank each by itself. Documents without any of an item's terms are never
    listed, so null and empty texts have no rows. Other columns are ignored.

    Items are taken in passes of a bounded size, each over all documents.
    """
    items = items.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    rows, size = items.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    passes = max(-(-rows // PASS_QUERIES), -(-size // PASS_BYTES), 1)
    of_pass = F.pmod(F.xxhash64("item_id"), F.lit(passes))
    result = items.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for number in range(passes):
        ranking = _search_pass(documents, items.where(of_pass == number), best)
        result = result if ranking is None else result.unionByName(ranking)
    return result
