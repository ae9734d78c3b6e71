"""SimHash near-duplicate detection with pigeonhole blocks.

Fingerprints of 64 bits are split into blocks. Two fingerprints that differ in
at most d bits leave all but d of the blocks untouched, so they agree on some
choice of the remaining ones. Each such choice of block values is a key on
which fingerprints meet, and only those that meet are compared bit by bit.

Only distinct fingerprints take part. Those that meet under a key need no
list of all their close pairs: a search from one to the next passes on just
enough links to connect them. Keys under which very many meet are
compared in parts, each pair of parts by a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audience_engine.llm.storage import stored
from audience_engine.operators.identity import star_components

SHINGLE_WORDS = 4
MAX_BITS = 4
BITS = 64
# Fingerprints that one task compares under one key.
PART_SIZE = 50_000
# With so many blocks beyond the differing bits, a key holds about 21 of the 64 bits.
SPARE_BLOCKS = 2

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def shingle_hashes(text: Column, words_in_shingle: int = SHINGLE_WORDS) -> Column:
    """XXH64 (seed 42) of each shingle of a text, repeats included.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A
    text with fewer words than a shingle has one shingle of all its words; a
    text without words, or a null one, has none.
    """
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    words = F.filter(F.split(lowered, "[\\x20\\x09-\\x0D]+"), lambda word: word != "")

    def hashes(own: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(own) - words_in_shingle)
        return (
            F.when(F.size(own) == 0, F.array().cast("array<long>"))
            .when(F.size(own) < words_in_shingle, F.array(F.xxhash64(F.array_join(own, " "))))
            .otherwise(
                F.transform(
                    starts,
                    lambda i: F.xxhash64(F.concat_ws(" ", *(F.get(own, i + k) for k in range(words_in_shingle)))),
                )
            )
        )

    # A transform over one array binds it to a name, so that it is made once.
    return F.get(F.transform(F.array(words), hashes), 0)


def fingerprint(hashes: np.ndarray) -> int:
    """The bits set in over half of the hashes, as a signed 64-bit integer."""
    if not len(hashes):
        return 0
    bits = np.unpackbits(np.ascontiguousarray(hashes, "<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int(np.packbits(2 * bits.sum(0, dtype=np.int64) > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, words_in_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint`` (a long) of each document."""

    def run(batches):
        for batch in batches:
            lists = batch.column(1)
            values, ends = lists.flatten().to_numpy(), lists.offsets.to_numpy()
            ends = ends - ends[0]
            found = [fingerprint(values[a:b]) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    hashed = documents.select(
        F.col("doc_id").cast("long"), shingle_hashes(F.col("text").cast("string"), words_in_shingle).alias("hashes")
    )
    return hashed.mapInArrow(run, "doc_id long, fingerprint long")


def block_keys(value: Column, max_bits: int = MAX_BITS) -> Column:
    """The keys of a fingerprint: two that differ in at most ``max_bits`` bits share one.

    Each key is a mixed hash of its blocks' places and values; two keys that
    meet by chance cost a comparison and change nothing.
    """
    blocks = max_bits + SPARE_BLOCKS
    bounds = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [((1 << bounds[i + 1]) - (1 << bounds[i])) for i in range(blocks)]
    keys = []
    for number, chosen in enumerate(combinations(masks, SPARE_BLOCKS)):
        mask = sum(chosen)
        signed = mask - (1 << BITS) if mask >> (BITS - 1) else mask
        keys.append(F.xxhash64(F.lit(number), value.bitwiseAND(F.lit(signed).cast("long"))))
    return F.array(*keys)


def spanning_links(values: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Positions of close fingerprints (unsigned) that connect all that closeness connects.

    A search takes each fingerprint once and compares it only with those not
    yet reached, so a crowd of near copies is reached after few comparisons.
    """
    unseen = np.arange(len(values))
    while len(unseen) > 1:
        waiting, unseen = [int(unseen[0])], unseen[1:]
        while waiting and len(unseen):
            here = waiting.pop()
            close = np.bitwise_count(values[unseen] ^ values[here]) <= max_bits
            for other in unseen[close].tolist():
                yield here, other
                waiting.append(other)
            unseen = unseen[~close]


def _links_by_key(max_bits: int):
    """A task over rows sorted by ``key``; yields links between the nodes of each key."""

    def links(keys: np.ndarray, nodes: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        sizes = np.diff(np.r_[starts, len(keys)])
        # Most keys join two fingerprints at most; those are compared at once.
        two = starts[sizes == 2]
        two = two[np.bitwise_count(values[two] ^ values[two + 1]) <= max_bits]
        one, other = [nodes[two]], [nodes[two + 1]]
        for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist(), strict=True):
            found = list(spanning_links(values[start : start + size], max_bits))
            if found:
                at = np.array(found) + start
                one.append(nodes[at[:, 0]])
                other.append(nodes[at[:, 1]])
        return np.concatenate(one), np.concatenate(other)

    def run(batches):
        held: list[list[np.ndarray]] = []

        def done(parts):
            one, other = links(*(np.concatenate(column) for column in zip(*parts, strict=True)))
            return pa.RecordBatch.from_arrays([pa.array(one), pa.array(other)], ["src", "dst"])

        for batch in batches:
            if not batch.num_rows:
                continue
            columns = [batch.column(name).to_numpy() for name in ("key", "node", "fingerprint")]
            columns[2] = columns[2].view(np.uint64)  # bits of negative numbers would be counted without their sign
            # The last key may go on in the next batch.
            cut = int(np.searchsorted(columns[0], columns[0][-1]))
            if cut:
                yield done([*held, [c[:cut] for c in columns]])
                held = []
            elif held and held[-1][0][-1] != columns[0][0]:
                yield done(held)
                held = []
            held.append([c[cut:] for c in columns])
        if held:
            yield done(held)

    return run


def close_links(distinct: DataFrame, max_bits: int = MAX_BITS, part_size: int = PART_SIZE) -> DataFrame:
    """``src, dst``: links that connect all fingerprints linked by closeness.

    ``distinct`` holds each ``fingerprint`` once, with its ``node``.
    """
    keyed = distinct.select("node", "fingerprint", F.explode(block_keys(F.col("fingerprint"), max_bits)).alias("key"))
    crowded = stored(
        keyed.groupBy("key").count().where(F.col("count") > part_size)
        .select("key", F.ceil(F.col("count") / part_size).cast("int").alias("parts")),
        "crowded-keys",
    )
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: other != F.col("part"))
    split = (
        keyed.join(crowded, "key")
        .withColumn("part", own)
        .withColumn("other", F.explode(others))
        .select(
            "node", "fingerprint",
            F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")).alias("key"),
        )
    )
    rest = keyed.join(crowded, "key", "left_anti").select("node", "fingerprint", "key")
    return (
        rest.unionByName(split)
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(_links_by_key(max_bits), "src long, dst long")
    )


def near_duplicates(
    documents: DataFrame, words_in_shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of each document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` reachable over links, itself
    included. ``fingerprint`` is written as 16 hexadecimal digits; texts
    without words have zero, and are linked like any other. Rows without an id
    or with a repeated one take part by their own text; ``component_id`` is null
    where no document of a group has an id. Other columns are ignored. An empty
    table has an empty result.
    """
    marked = stored(fingerprints(documents, words_in_shingle), "fingerprints")
    # Fingerprints are the nodes, since ids may be missing or repeated.
    distinct = stored(
        marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).withColumn("node", F.col("fingerprint")),
        "distinct-fingerprints",
    )
    roots = star_components(close_links(distinct, max_bits)).select(F.col("src").alias("node"), F.col("dst").alias("root"))
    rooted = distinct.join(roots, "node", "left").select("fingerprint", "first_id", F.coalesce("root", "node").alias("root"))
    # Stored, so that the join can split a group with very many fingerprints.
    first_ids = stored(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "component-ids")
    labels = stored(rooted.join(first_ids.hint("merge"), "root").select("fingerprint", "component_id"), "fingerprint-labels")
    return marked.join(labels, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
