"""Sharding a corpus by a k-d tree over document metadata.

Each node of the tree is split at a weighted median along its widest dimension,
until every leaf is one shard. Each side gets shards by the bytes it really
received. A text whose copies outweigh an even shard has a shard of its own
outside the tree. The dimensions come from the text itself (its
bytes, lines and words, the ties broken by a hash), so equal texts always have
the same place and share a shard, and no group of copies has to be gathered.

Medians are found without sorting or moving the data: each pass sums the
bytes within a fixed number of intervals of every node, and the next pass
looks into the interval that holds the median.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audience_engine.llm.storage import numbered, stored

SHARDS = 24
ROW_BYTES = 8
DIMENSIONS = ("bytes", "lines", "words")
# Intervals per node and pass; at most this many rows per node reach the driver.
INTERVALS = 4096
# A metadata value takes the upper bits of a coordinate, a hash of the text the lower ones.
HASH_BITS = 30


@dataclass
class Level:
    """One level of splits, by node: rows beyond ``cut`` along ``dimension`` go on to node ``second``."""

    dimension: list[int]
    cut: list[int]
    second: list[int]


def measured(documents: DataFrame) -> DataFrame:
    """``doc_id, size, text_crc32`` and the ``coordinates`` of each document, one for each of DIMENSIONS."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    mixed = F.shiftrightunsigned(F.xxhash64(text), 64 - HASH_BITS)

    def coordinate(value: Column) -> Column:
        return F.shiftleft(value.cast("long"), HASH_BITS).bitwiseOR(mixed)

    return documents.select(
        F.col("doc_id").cast("long"),
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.array(
            coordinate(F.octet_length(text)),
            coordinate(F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n")))),
            coordinate(F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))),
        ).alias("coordinates"),
    )


def _longs(values: list[int]) -> Column:
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})")


def _placed(rows: DataFrame, levels: list[Level]) -> DataFrame:
    """``rows`` with the ``node`` that each has reached.

    The tree is data that one expression walks through, so its size does not
    matter to the query plan.
    """
    if not levels:
        return rows.withColumn("node", F.lit(0).cast("long"))
    tree = F.array(
        *(
            F.struct(_longs(x.dimension).alias("dimension"), _longs(x.cut).alias("cut"), _longs(x.second).alias("second"))
            for x in levels
        )
    )

    def step(node: Column, level: Column) -> Column:
        at = node.cast("int")
        value = F.get("coordinates", F.get(level["dimension"], at).cast("int"))
        return F.when(value > F.get(level["cut"], at), F.get(level["second"], at)).otherwise(node)

    return rows.withColumn("node", F.aggregate(tree, F.lit(0).cast("long"), step))


def _medians(rows: DataFrame, wanted: dict[int, tuple[int, int, int, float, int]]) -> dict[int, tuple[int, int]]:
    """For each node the coordinate up to which its rows weigh nearest to a target, and what they weigh.

    ``wanted`` gives dimension, lowest and highest coordinate, target and the
    node's whole weight. Neither side is left empty unless all rows have one coordinate.
    """
    place = {node: (low, high) for node, (_, low, high, *_) in wanted.items()}
    before, found = dict.fromkeys(wanted, 0), {}
    nodes = range(max(wanted) + 1)
    while place:
        # By node; a node without a search has an empty range.
        lows, highs = (_longs([place.get(node, (1, 0))[end] for node in nodes]) for end in (0, 1))
        dimensions = _longs([wanted[node][0] if node in place else 0 for node in nodes])
        node = F.col("node").cast("int")
        low, high = F.get(lows, node), F.get(highs, node)
        summed = (
            rows.select("node", "size", F.get("coordinates", F.get(dimensions, node).cast("int")).alias("at"))
            .select("*", low.alias("from"), high.alias("to"), F.floor((high - low) / INTERVALS + 1).alias("step"))
            .where("at between from and to")
            .groupBy("node", F.floor((F.col("at") - F.col("from")) / F.col("step")).alias("interval"))
            .agg(F.sum("size").alias("size"), F.min("at").alias("low"), F.max("at").alias("high"))
        )
        sums: dict[int, list] = {node: [] for node in place}
        for row in sorted(summed.collect()):
            sums[row["node"]].append(row)
        for node in list(place):
            target, whole = wanted[node][3:]
            for row in sums[node]:
                if before[node] + row["size"] >= target:
                    break
                before[node] += row["size"]
            if row["low"] == row["high"]:
                through = before[node] + row["size"]
                nearer = through - target <= target - before[node]
                if before[node] == 0 or (nearer and through < whole):
                    found[node] = (row["low"], through)
                else:
                    found[node] = (row["low"] - 1, before[node])
                del place[node]
            else:
                place[node] = (row["low"], row["high"])
    return found


def split_tree(rows: DataFrame, shards: int = SHARDS) -> tuple[list[Level], dict[int, int]]:
    """The tree's splits, level by level, and the shard of each leaf.

    A node for k shards is split near where the weights are as k // 2 to the
    rest, and its shards are shared out by the weights on both sides of the cut.
    """
    levels: list[Level] = []
    share = {0: shards}
    whole: list[int] = []
    while any(count > 1 for count in share.values()):
        placed = _placed(rows, levels)
        every = range(len(DIMENSIONS))
        low, high = (
            F.array(*(end(F.get("coordinates", F.lit(d))) for d in every)) for end in (F.min, F.max)
        )
        wanted = {}
        for row in placed.groupBy("node").agg(F.sum("size").alias("size"), low.alias("low"), high.alias("high")).collect():
            width = [(row["high"][d] >> HASH_BITS) - (row["low"][d] >> HASH_BITS) for d in every]
            whole = whole or [max(1, w) for w in width]
            count = share[row["node"]]
            if count > 1:
                widest = max(every, key=lambda d: width[d] / whole[d])
                target = row["size"] * (count // 2) / count
                wanted[row["node"]] = (widest, row["low"][widest], row["high"][widest], target, row["size"])
        if not wanted:
            break  # only nodes without rows are left
        share |= dict.fromkeys(share.keys() - wanted.keys(), 1)
        cuts = _medians(placed, wanted)
        nodes = len(share)
        # Nodes that stay whole lead to themselves.
        levels.append(Level([0] * nodes, [0] * nodes, list(range(nodes))))
        for node, (cut, weight) in cuts.items():
            count, size = share[node], wanted[node][4]
            if weight == size:
                share[node] = 1  # one text, which stays whole
                continue
            second = len(share)
            for column, value in zip(vars(levels[-1]).values(), (wanted[node][0], cut, second), strict=True):
                column[node] = value
            share[node] = min(max(round(count * weight / size), 1), count - 1)
            share[second] = count - share[node]
    return levels, {node: shard for shard, node in enumerate(share)}


def heavy_texts(rows: DataFrame, shards: int = SHARDS) -> list[list[int]]:
    """The coordinates of the texts that outweigh an even share of what the heavier ones leave."""
    total = rows.agg(F.sum("size")).first()[0] or 0
    heaviest = rows.groupBy("coordinates").agg(F.sum("size").alias("size")).orderBy(F.desc("size"), "coordinates").limit(shards)
    heavy: list[list[int]] = []
    for row in heaviest.collect():
        left = shards - len(heavy)
        if left == 1 or row["size"] * left <= total:
            break
        heavy.append(row["coordinates"])
        total -= row["size"]
    return heavy


def shard(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` of each document.

    Shards hold nearly equal bytes, as far as equal texts, which always share a
    shard, allow. ``size`` is the text's UTF-8 bytes plus 8, a null text having
    none; ``slot`` numbers a shard's rows from 0 without gaps. Other columns
    are ignored. An empty table has an empty result.
    """
    rows = stored(measured(documents), "measured")
    heavy = heavy_texts(rows, shards)
    own = F.array_position(F.array(*map(_longs, heavy)), F.col("coordinates")) if heavy else F.lit(0)
    levels, leaf = split_tree(rows.where(own == 0), shards - len(heavy))
    # The texts with a shard of their own have the last ones.
    in_tree = F.get(_longs([leaf[node] for node in sorted(leaf)]), F.col("node").cast("int"))
    shard_of = F.when(own > 0, shards - own).otherwise(in_tree)
    placed = stored(
        _placed(rows, levels).select("doc_id", "size", "text_crc32", shard_of.cast("int").alias("shard")),
        "sharded",
    )
    return numbered(placed, "shard", "doc_id", "slot")
