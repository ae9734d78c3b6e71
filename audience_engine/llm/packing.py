"""Packing documents into fixed-length training sequences, shortest pack first.

Documents are tokenized once, an end-of-text id follows each, and ids beyond a
full sequence start a new piece. Packing then looks only at how many pieces of
each length there are: lengths are placed longest first, each into the emptiest
open packs that still have room ("shortest pack first"), and packs of equal
content are one pattern with a count. So the work on the driver depends on the
sequence length, not on the number of documents. Pieces find their places by
rank: the k-th piece of a length takes the k-th slot that the patterns hold for
that length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audience_engine.llm.pretokens import token_bytes
from audience_engine.llm.storage import numbered, stored

SEQUENCE_LENGTH = 2048
END_ID = 1
ID_BYTES = 4


def pieces(
    documents: DataFrame, ranks_path: str, length: int = SEQUENCE_LENGTH, end_id: int = END_ID
) -> DataFrame:
    """Tokenized documents cut into pieces of at most ``length`` ids.

    ``doc_id, start, length, ids_crc32, doc_tokens``: ``start`` counts the
    document's ids before the piece, ``ids_crc32`` is the CRC-32 of its ids as
    little-endian unsigned 32-bit integers. A null or empty text is one piece
    with the end id alone.
    """
    with open(ranks_path, "rb") as file:
        ranks = documents.sparkSession.sparkContext.broadcast(file.read())
    end = end_id.to_bytes(ID_BYTES, "little")

    def run(batches):
        cache = token_bytes(ranks.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = cache.encode(text) + end
                tokens = len(ids) // ID_BYTES
                for start in range(0, tokens, length):
                    part = ids[start * ID_BYTES : (start + length) * ID_BYTES]
                    rows.append((doc_id, start, len(part) // ID_BYTES, zlib.crc32(part), tokens))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, pa.int64()) for column in zip(*rows, strict=True)] or [pa.array([], pa.int64())] * 5,
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens"],
            )
        cache.clear()  # the worker may next run something else

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def packing_patterns(histogram: dict[int, int], length: int = SEQUENCE_LENGTH) -> list[tuple[tuple[int, ...], int]]:
    """``(lengths, count)`` patterns that hold every piece of a length histogram.

    Lengths are taken from the longest to the shortest. Pieces of one length
    go to the open packs with the most room, many equal packs at a time; a
    pattern is split where fewer pieces than packs are left. New packs open
    only when no open one has room.
    """
    open_packs: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for size in sorted(histogram, reverse=True):
        left, room = histogram[size], length
        while left:
            # Packs just filled are met again further down, as they have less room.
            room = next((r for r in range(room, size - 1, -1) if open_packs[r]), None)
            if room is None:
                each = length // size
                for fill, count in ((each, left // each), (left % each, 1)):
                    if fill and count:
                        open_packs[length - fill * size].append(((size,) * fill, count))
                break
            pattern, count = open_packs[room].pop()
            taken = min(count, left)
            left -= taken
            if count > taken:
                open_packs[room].append((pattern, count - taken))
            open_packs[room - size].append(((*pattern, size), taken))
    return [item for packs in open_packs.values() for item in packs]


def _slots(patterns: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """``length, first_rank, first_sequence, offset`` of each run of slots, in order of length and rank."""
    ranks: dict[int, int] = defaultdict(int)
    rows, sequence = [], 0
    for lengths, count in patterns:
        offset = 0
        for size in lengths:
            rows.append((size, ranks[size], sequence, offset))
            ranks[size] += count
            offset += size
        sequence += count
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack(cut: DataFrame, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """``cut`` (see ``pieces``) with ``sequence_id`` and ``offset``.

    Offsets within a sequence run from 0 without gaps. An empty table has an
    empty result.
    """
    cut = stored(cut, "pieces")
    # One row per length: at most `length` rows reach the driver.
    histogram = {row["length"]: row["count"] for row in cut.groupBy("length").count().collect()}
    slots = _slots(packing_patterns(histogram, length))
    names = cut.columns
    ranked = numbered(cut.withColumn("piece", F.struct("doc_id", "start")), "length", "piece", "rank").drop("piece")

    def place(batches):
        # Rank ranges of all lengths on one line, so that one search finds the slot.
        line = slots[:, 0] << 48 | slots[:, 1]
        for batch in batches:
            rank, size = (batch.column(name).to_numpy() for name in ("rank", "length"))
            at = np.searchsorted(line, size << 48 | rank, "right") - 1
            found = {
                "sequence_id": slots[at, 2] + rank - slots[at, 1],
                "offset": slots[at, 3],
            }
            columns = {name: batch.column(name) for name in names}
            yield pa.RecordBatch.from_pydict(columns | {name: pa.array(v) for name, v in found.items()})

    return ranked.mapInArrow(place, f"{', '.join(f'{name} long' for name in names)}, sequence_id long, offset long")
