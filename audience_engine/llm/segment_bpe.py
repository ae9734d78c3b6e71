"""Byte-level BPE encoding and decoding with a segment tree of pair ranks.

Encoding merges, again and again, the leftmost of the adjacent pairs with the
lowest rank. A segment tree over byte positions holds at each node the lowest
``(rank, position)`` below it, so its root names the next merge. A merge
changes three leaves: the merged pair, the pair before it, and the pair that
began at the swallowed symbol. Each change climbs to the root in a logarithmic
number of steps, so a match of n bytes takes O(n log n), whatever its form.

Many distinct matches of similar length are merged side by side, one merge
each per step, in numpy arrays with one row per match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

from audience_engine.llm.pretokens import WordEncoder, read_ranks

NEVER = np.int64(2**62)
# Rows converted at a time, which bounds what a worker holds besides its input.
ROWS_AT_A_TIME = 500
# Tree leaves held at a time by one group of matches.
LEAVES_AT_A_TIME = 1 << 18


class SegmentTreeBpe:
    """Ranks of a byte-level vocabulary, ready to encode matches and decode ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.token = {rank: token for token, rank in ranks.items()}
        self.size = max(ranks.values()) + 1
        self.byte_id = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {
            ranks[token[:cut]] * self.size + ranks[token[cut:]]: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[int(p)] for p in self.pairs], np.int64)

    def pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair's concatenation, or NEVER where it is no token."""
        key = np.where((left < 0) | (right < 0), -1, left * self.size + right)
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.merged[at], NEVER)

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each match, as little-endian unsigned 32-bit integers."""
        coded = [word.encode() for word in words]
        sizes = np.fromiter(map(len, coded), np.int64, len(coded))
        found: list[bytes] = [b""] * len(coded)
        order = np.argsort(sizes, kind="stable")
        start = int(np.searchsorted(sizes[order], 1))
        while start < len(order):
            leaves = 1 << int(sizes[order[start]] - 1).bit_length()
            same = int(np.searchsorted(sizes[order], leaves, "right"))
            stop = min(same, start + max(1, LEAVES_AT_A_TIME // leaves))
            group = order[start:stop]
            for word, ids in zip(group, self._merge([coded[i] for i in group], leaves), strict=True):
                found[word] = ids
            start = stop
        return found

    def _merge(self, words: list[bytes], leaves: int) -> Iterator[bytes]:
        """Merges matches of at most ``leaves`` bytes, one row each."""
        count, wide = len(words), leaves + 1
        sizes = np.fromiter(map(len, words), np.int64, count)
        live = np.arange(wide) < sizes[:, None]
        # Column `leaves` stands for "beyond the end"; it never pairs.
        symbol = np.full((count, wide), -1, np.int64)
        symbol[live] = self.byte_id[np.frombuffer(b"".join(words), np.uint8)]
        after = np.tile(np.arange(1, wide + 1), (count, 1))
        after[after >= sizes[:, None]] = leaves
        before = np.tile(np.arange(-1, leaves), (count, 1))
        tree = np.full((count, 2 * leaves), NEVER, np.int64)
        rank = self.pair_rank(symbol[:, :leaves], np.take_along_axis(symbol, after[:, :leaves], 1))
        tree[:, leaves:] = np.where(rank < NEVER, (rank << 32) | np.arange(leaves), NEVER)
        level = leaves
        while level > 1:
            half = level // 2
            tree[:, half:level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level = half
        # From here on, all arrays are flat; a match's part begins at `row` or `root`.
        ids, alive = symbol.ravel(), live.ravel()
        after, before, tree = after.ravel(), before.ravel(), tree.ravel()
        row, root = np.arange(count) * wide, np.arange(count) * 2 * leaves
        while True:
            best = tree[root + 1]
            on = best < NEVER
            if not on.all():
                row, root, best = row[on], root[on], best[on]
            if not len(row):
                break
            at = best & 0xFFFFFFFF
            swallowed = after[row + at]
            following = after[row + swallowed]
            ids[row + at] = best >> 32
            alive[row + swallowed] = False
            after[row + at] = following
            before[row + following] = at
            previous = before[row + at]
            has = previous >= 0
            rows, first = np.concatenate([row, row[has]]), np.concatenate([at, previous[has]])
            second = np.concatenate([following, at[has]])
            rank = self.pair_rank(ids[rows + first], ids[rows + second])
            leaf = np.concatenate([root, root[has]]) + leaves + first
            tree[leaf] = np.where(rank < NEVER, (rank << 32) | first, NEVER)
            tree[root + leaves + swallowed] = NEVER
            start = np.concatenate([root, root[has], root])
            node = (leaves + np.concatenate([first, swallowed])) >> 1
            for _ in range(leaves.bit_length() - 1):
                children = start + 2 * node
                tree[start + node] = np.minimum(tree[children], tree[children + 1])
                node >>= 1
        found = symbol[live].astype("<u4").tobytes()
        start = 0
        for end in (4 * np.cumsum(live.sum(1))).tolist():
            yield found[start:end]
            start = end

    def decode(self, ids: bytes) -> bytes:
        """The bytes that little-endian unsigned 32-bit ids stand for."""
        return b"".join(map(self.token.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_codecs: dict[int, tuple[SegmentTreeBpe, WordEncoder]] = {}


def _codec(ranks: bytes) -> tuple[SegmentTreeBpe, WordEncoder]:
    """The worker's codec for one rank file, kept between tasks with its cache."""
    key = hash(ranks)
    if key not in _codecs:
        _codecs.clear()
        bpe = SegmentTreeBpe(read_ranks(ranks))
        _codecs[key] = bpe, WordEncoder(bpe.encode_words)
    return _codecs[key]


def _with_binary(df: DataFrame, source: str, name: str, ranks_path: str, convert) -> DataFrame:
    """``df`` with the binary column ``name``, made from ``source`` by ``convert(codec, values)``."""
    with open(ranks_path, "rb") as file:
        ranks = df.sparkSession.sparkContext.broadcast(file.read())
    kept = [field for field in df.schema.fields if field.name != name]

    def run(batches):
        codec = _codec(ranks.value)
        for batch in (b.slice(at, ROWS_AT_A_TIME) for b in batches for at in range(0, b.num_rows, ROWS_AT_A_TIME)):
            made = pa.array(convert(codec, batch.column(source).to_pylist()), pa.binary())
            columns = [batch.column(field.name) for field in kept]
            yield pa.RecordBatch.from_arrays([*columns, made], [*(field.name for field in kept), name])

    return df.mapInArrow(run, StructType([*kept, StructField(name, BinaryType())]))


def encode(df: DataFrame, ranks_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``df`` with ``ids``: the text's ids as little-endian unsigned 32-bit integers.

    ``ranks_path`` names a ``.tiktoken`` rank file; no special token is ever
    produced. A null or empty text has no ids. Other columns stay, and a column
    already called ``ids`` is replaced.
    """
    return _with_binary(df, text, ids, ranks_path, lambda codec, texts: list(codec[1].encode(texts)))


def decode(df: DataFrame, ranks_path: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``df`` with ``decoded``: the bytes that ``ids`` stand for; null ids give no bytes."""
    return _with_binary(df, ids, decoded, ranks_path, lambda codec, rows: [codec[0].decode(row or b"") for row in rows])
