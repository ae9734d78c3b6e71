"""Exact deduplication: compressed radix tries decide which texts are equal.

Every task first puts its own rows into a trie, whose terminal nodes hold the
owner and the number of rows of one text. So a text with any number of copies
leaves a task once. The tasks' texts are then dealt by length and content hash
and merged in tries of their own. Tries compare full byte strings; hashes only
decide where texts meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audience_engine.llm.storage import stored

# Bytes of text that one trie holds before it passes on what it has.
TRIE_BYTES = 32 * 1024 * 1024
BATCH_ROWS = 1000

GROUPS = "digest string, size long, text binary, keep_id long, group_size long"


def _shared_prefix(one: bytes, other: bytes) -> int:
    """How many leading bytes two byte strings share."""
    size = min(len(one), len(other))
    differ = np.frombuffer(one, np.uint8, size) != np.frombuffer(other, np.uint8, size)
    return int(differ.argmax()) if differ.any() else size


class _Node:
    __slots__ = ("children", "digest", "keep_id", "label", "rows")

    def __init__(self, label: bytes):
        self.label = label
        self.children: dict[int, _Node] = {}
        self.rows = 0
        self.keep_id = self.digest = None


class RadixTrie:
    """Byte strings in a compressed trie; each terminal node owns one text."""

    def __init__(self) -> None:
        self.root = _Node(b"")
        self.bytes = 0

    def add(self, text: bytes, digest: str, keep_id: int | None, rows: int) -> None:
        """Adds ``rows`` copies of a text; the largest id becomes its owner, a null one only without any other."""
        node, at = self.root, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                child = node.children[text[at]] = _Node(text[at:])
                self.bytes += len(child.label)
            elif not text.startswith(child.label, at):
                shared = _shared_prefix(child.label, text[at : at + len(child.label)])
                upper = node.children[text[at]] = _Node(child.label[:shared])
                child.label = child.label[shared:]
                upper.children[child.label[0]] = child
                child = upper
            node, at = child, at + len(child.label)
        node.digest = digest
        if node.keep_id is None or (keep_id is not None and keep_id > node.keep_id):
            node.keep_id = keep_id
        node.rows += rows

    def drain(self) -> Iterator[tuple[str, int, bytes, int, int]]:
        """Passes on every text, subtree by subtree, and empties the trie."""
        stack = [(self.root, b"")]
        self.root, self.bytes = _Node(b""), 0
        while stack:
            node, prefix = stack.pop()
            text = prefix + node.label
            if node.rows:
                yield node.digest, len(text), text, node.keep_id, node.rows
            stack.extend((child, text) for child in node.children.values())
            node.children = {}


def _batches(groups: Iterator[tuple], with_text: bool) -> Iterator[pa.RecordBatch]:
    names = ["digest", "size", "text", "keep_id", "group_size"]
    types = [pa.string(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
    rows: list[tuple] = []

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)], names)

    for digest, size, text, keep_id, count in groups:
        rows.append((digest, size, text if with_text else None, keep_id, count))
        if len(rows) == BATCH_ROWS:
            yield batch()
            rows = []
    if rows:
        yield batch()


def _merge(ordered: bool, trie_bytes: int):
    """A task over ``GROUPS`` rows that merges equal texts.

    In ``ordered`` rows equal texts lie together, and the trie is emptied only
    between two digests, so that each text leaves once. Otherwise it may leave
    several times, to be merged later.
    """

    def groups(batches):
        trie, last = RadixTrie(), None
        for batch in batches:
            for digest, text, keep_id, rows in zip(
                *(batch.column(n).to_pylist() for n in ("digest", "text", "keep_id", "group_size")), strict=True
            ):
                if trie.bytes >= trie_bytes and not (ordered and digest == last):
                    yield from trie.drain()
                trie.add(text, digest, keep_id, rows)
                last = digest
        yield from trie.drain()

    return lambda batches: _batches(groups(batches), with_text=not ordered)


def exact_groups(documents: DataFrame, trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when all their bytes are; a null text counts as empty. Of
    equal texts the row with the largest ``doc_id`` stays, and one without an id
    only if none has any; rows that repeat an id, or its lack, share its verdict. Other columns are ignored. An empty table has an empty result.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    rows = documents.select(F.col("doc_id").cast("long"), text.alias("text"))
    digested = rows.withColumn("digest", F.sha2("text", 256))
    local = digested.select(
        "digest", F.octet_length("text").cast("long").alias("size"), "text",
        F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
    ).mapInArrow(_merge(False, trie_bytes), GROUPS)
    merged = (
        local.repartition("size", "digest")
        .sortWithinPartitions("size", "digest")
        .mapInArrow(_merge(True, trie_bytes), GROUPS)
    )
    # Only texts with copies need looking up. They are stored first, so that the
    # join can split a text that many documents share.
    shared = stored(merged.where("group_size > 1").select("digest", "keep_id", "group_size"), "equal-texts")
    return (
        digested.select("doc_id", F.col("digest").alias("text_sha256"))
        .join(shared.withColumnRenamed("digest", "text_sha256"), "text_sha256", "left")
        .select(
            "doc_id",
            F.coalesce("keep_id", "doc_id").alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
            F.coalesce("keep_id", "doc_id").eqNullSafe(F.col("doc_id")).alias("kept"),
            "text_sha256",
        )
    )
