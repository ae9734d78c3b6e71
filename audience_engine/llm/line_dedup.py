"""Deleting passages that repeat across documents, by winnowing word hashes.

A passage is any run of at least ``window_words`` words; it may begin and end
inside a line, and its lines may be broken elsewhere than in its copies.

Every window of ``window_words`` words has a fingerprint: the smallest hash of
the shorter runs of words in it. Neighbouring windows mostly share theirs, so a
document leaves its task as few rows, each holding one fingerprint and short
hashes of the windows around it. Equal windows have equal fingerprints and meet
in one task, which extends each match over all windows that the places of a
fingerprint have in common. All but the earliest place of a window are deleted;
such windows overlap, and together they reach exactly as far as a passage repeats.

Tasks settle repeats among their own documents first. So however many copies a
passage has, about one for each task is left to compare.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audience_engine.llm.storage import stored

WINDOW_WORDS = 50
# Windows, and bytes of text, that are hashed at a time.
WINDOWS_AT_ONCE = 1_000_000
BYTES_AT_ONCE = 1_000_000
# Bytes kept of a window's hash. It is only compared under equal fingerprints of 8 more bytes.
HASH_BYTES = 6

# Rows without an id come after all others.
LAST_ID = 2**63 - 1

BYTE_HASHES = np.random.default_rng(1).integers(1, 2**63, 256, np.uint64)
# Odd, so that its powers have inverses modulo 2^64.
BASE = 0x9E3779B97F4A7C15

PLACES = "seed long, document long, content long, first int, end int, windows binary"
RUNS = "document long, content long, first int, end int"
CLEANED = "doc_id long, text string, n_lines int, removed_lines array<int>"


def _mixed(values: np.ndarray) -> np.ndarray:
    """64-bit numbers spread evenly, each to another one."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


class _Sums:
    """Hashes of any slices of ``values`` that depend on what is in them only."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(BASE, len(values)), out=self.sums[1:])
        self.inverse = _powers(pow(BASE, -1, 2**64), len(values) + 1)

    def between(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return _mixed((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


def _word_bounds(text: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words in UTF-8 bytes; no word crosses a border."""
    letter = (text != 0x20) & ((text < 0x09) | (text > 0x0D))
    starts, ends = letter.copy(), letter.copy()
    inner = borders[(borders > 0) & (borders < len(text))]
    starts[1:] &= ~letter[:-1]
    ends[:-1] &= ~letter[1:]
    starts[inner] = letter[inner]
    ends[inner - 1] = letter[inner - 1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def _word_hashes(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    hashes, done = np.empty(len(starts), np.uint64), 0
    while done < len(starts):
        begin = starts[done]
        upto = max(done + 1, int(np.searchsorted(ends, begin + BYTES_AT_ONCE, "right")))
        sums = _Sums(BYTE_HASHES[text[begin : ends[upto - 1]]])
        hashes[done:upto] = sums.between(starts[done:upto] - begin, ends[done:upto] - begin)
        done = upto
    return hashes


def fingerprints(words: np.ndarray, window_words: int = WINDOW_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """For each window of the word hashes: its fingerprint, and a hash of all its words."""
    sums, size = _Sums(words), max(2, window_words // 3)
    lowest, reach, width = sums.between(slice(None, -size), slice(size, None)), window_words - size + 1, 1
    while width < reach:
        step = min(width, reach - width)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        width += step
    return lowest, sums.between(slice(None, -window_words), slice(window_words, None))


def _starts_of_runs(*columns: np.ndarray) -> np.ndarray:
    """Where any of the columns differs from the row before."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return np.flatnonzero(new)


def _places(batches: Iterator[pa.RecordBatch], window_words: int) -> Iterator[pa.RecordBatch]:
    """Each fingerprint's place with the windows around it, and the runs that repeat within a batch."""
    for batch in batches:
        batch = batch.sort_by([("document", "ascending"), ("content", "ascending")])
        ids, contents = (batch.column(name).to_numpy() for name in ("document", "content"))
        if not len(ids):
            continue
        # Rows repeated whole are dealt with where the texts are cut.
        batch = batch.take(pa.array(_starts_of_runs(ids, contents)))
        ids, contents = (batch.column(name).to_numpy() for name in ("document", "content"))
        texts = batch.column("text").cast(pa.large_binary())
        borders = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        text = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[borders[0] : borders[-1]]
        borders = borders - borders[0]
        starts, ends = _word_bounds(text, borders)
        words = _word_hashes(text, starts, ends)
        first_words = np.searchsorted(starts, borders[:-1])
        owner = np.repeat(np.arange(len(ids)), np.diff(np.append(first_words, len(words))))
        for begin in range(0, len(words) - window_words + 1, WINDOWS_AT_ONCE):
            upto = begin + WINDOWS_AT_ONCE + window_words - 1
            seeds, windows = fingerprints(words[begin:upto], window_words)
            own = owner[begin:upto]
            whole = np.flatnonzero(own[: len(seeds)] == own[window_words - 1 :])
            if not len(whole):
                continue
            seeds, windows, own = seeds[whole], windows[whole], own[whole]
            place = (whole + begin - first_words[own]).astype(np.int32)
            first = np.zeros(len(whole), bool)
            first[np.unique(windows, return_index=True)[1]] = True

            def rows(chosen: np.ndarray, runs: np.ndarray, seed: np.ndarray, kept: pa.Array) -> pa.RecordBatch:
                head, last = chosen[runs], chosen[np.append(runs[1:], len(chosen)) - 1]
                columns = [
                    seed.view(np.int64), ids[own[head]], contents[own[head]],
                    place[head], place[last] + np.int32(window_words),
                ]
                names = ["seed", "document", "content", "first", "end", "windows"]
                return pa.RecordBatch.from_arrays([*map(pa.array, columns), kept], names)

            new = np.flatnonzero(first)
            runs = _starts_of_runs(seeds[new], own[new], place[new] - np.arange(len(new)))
            short = np.ascontiguousarray(windows[new].view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES])
            offsets = (np.append(runs, len(new)) * HASH_BYTES).astype(np.int32)
            around = pa.Array.from_buffers(pa.binary(), len(runs), [None, pa.py_buffer(offsets), pa.py_buffer(short)])
            yield rows(new, runs, seeds[new[runs]], around)
            again = np.flatnonzero(~first)
            if len(again):
                runs = _starts_of_runs(own[again], place[again] - np.arange(len(again)))
                # They only pass through, spread over all tasks.
                spread = _mixed(contents[own[again[runs]]].view(np.uint64) + ids[own[again[runs]]].view(np.uint64))
                yield rows(again, runs, spread, pa.nulls(len(runs), pa.binary()))


def _repeats(batches: Iterator[pa.RecordBatch], window_words: int) -> Iterator[pa.RecordBatch]:
    """Runs of windows that have an earlier place; rows come sorted by fingerprint and place."""
    names = ["document", "content", "first"]
    # The earliest places of the windows of the last fingerprint, which may go on in the next batch.
    last_seed, held = None, [np.empty(0, np.uint64), *(np.empty(0, np.int64) for _ in names)]
    for batch in batches:
        if not batch.num_rows:
            continue
        settled = batch.filter(pc.is_null(batch.column("windows")))
        yield settled.select(["document", "content", "first", "end"])
        batch = batch.filter(pc.is_valid(batch.column("windows")))
        if not batch.num_rows:
            continue
        seed = batch.column("seed").to_numpy()
        if seed[0] != last_seed:
            held = [column[:0] for column in held]
        short = np.frombuffer(b"".join(batch.column("windows").to_pylist()), np.uint8).reshape(-1, HASH_BYTES)
        windows = np.zeros((len(short), 8), np.uint8)
        windows[:, :HASH_BYTES] = short
        document, content, start, end = (batch.column(name).to_numpy() for name in ("document", "content", "first", "end"))
        counts = end - start - window_words + 1
        row = np.repeat(np.arange(len(seed)), counts)
        place = start[row] + np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        keys = _mixed(seed.view(np.uint64))[row] ^ _mixed(windows.view(np.uint64)[:, 0])
        known = len(held[0])
        columns = [np.concatenate(pair) for pair in zip(held, [keys, document[row], content[row], place], strict=True)]
        _, first, which = np.unique(columns[0], return_index=True, return_inverse=True)
        earliest = first[which]
        # A row repeated whole has its windows at the same place.
        later = np.logical_or.reduce([column != column[earliest] for column in columns[1:]])[known:]
        again = np.flatnonzero(later)
        if len(again):
            runs = _starts_of_runs(row[again], place[again] - np.arange(len(again)))
            head, tail = again[runs], again[np.append(runs[1:], len(again)) - 1]
            found = [document[row[head]], content[row[head]], place[head].astype(np.int32), (place[tail] + window_words).astype(np.int32)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, found)], ["document", "content", "first", "end"])
        goes_on = np.append(np.full(known, seed[0] == seed[-1]), seed[row] == seed[-1])
        kept = first[goes_on[first]]
        last_seed, held = seed[-1], [column[kept] for column in columns]


def repeated_runs(documents: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``document, content, first, end``: runs of words, from 0, that occur earlier; they may overlap.

    ``documents`` has the columns ``document``, ``content`` and ``text``. Earlier is what
    has a smaller ``document``, then a smaller ``content``, or stands further up in the text.
    """
    places = documents.select("document", "content", "text").mapInArrow(lambda rows: _places(rows, window_words), PLACES)
    met = places.repartition("seed").sortWithinPartitions("seed", "document", "content", "first")
    return met.mapInArrow(lambda rows: _repeats(rows, window_words), RUNS)


def _cut(text: bytes, runs: list[dict], again: bool, window_words: int) -> tuple[str, list[int]]:
    """The text without the words of ``runs``, and the numbers of the lines that go as a whole."""
    data = np.frombuffer(text, np.uint8)
    starts, ends = _word_bounds(data, np.empty(0, np.int64))
    change = np.zeros(len(starts) + 1, np.int64)
    if again and len(starts) >= window_words:
        change[0] = 1
    for run in runs:
        change[run["first"]] += 1
        change[run["end"]] -= 1
    gone = np.cumsum(change[:-1]) > 0
    breaks = np.flatnonzero(data == 0x0A)
    line = np.searchsorted(breaks, starts)
    words, lost = np.bincount(line, minlength=len(breaks) + 1), np.bincount(line[gone], minlength=len(breaks) + 1)
    # Lines without words go if the words before and after them do.
    before = np.cumsum(words) - words
    around = np.concatenate([[False], gone, [False]])
    removed = np.where(words > 0, lost == words, around[before] & around[before + 1])
    # Each word goes with the white space before it in its line, the last one also with what follows.
    new_line = _starts_of_runs(line)
    piece = np.append(0, ends[:-1]) if len(ends) else ends
    piece[new_line] = np.append(0, breaks + 1)[line[new_line]]
    stop = ends.copy()
    last = np.append(new_line[1:], len(line))[: len(new_line)] - 1
    stop[last] = np.append(breaks, len(data))[line[last]]
    edges = np.zeros(len(data) + 1, np.int64)
    np.add.at(edges, piece[gone], 1)
    np.add.at(edges, stop[gone], -1)
    keep = np.cumsum(edges[:-1]) == 0
    line_starts, line_ends = np.append(0, breaks + 1), np.append(breaks, len(data))
    for number in np.flatnonzero(removed & (words == 0)):
        keep[line_starts[number] : line_ends[number]] = False
    # A line break belongs to the line after it, unless that is the first one left.
    left = np.flatnonzero(~removed)
    keep[breaks] = ~removed[1:]
    if len(left) and left[0] > 0:
        keep[breaks[left[0] - 1]] = False
    return data[keep].tobytes().decode(), np.flatnonzero(removed).tolist()


def _cleaned(batches: Iterator[pa.RecordBatch], window_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text, again = batch.column("text"), batch.column("again")
        touched = pc.or_(pc.is_valid(batch.column("runs")), again)
        removed: list[list[int]] = [[] for _ in range(batch.num_rows)]
        texts = []
        for i in np.flatnonzero(touched.to_numpy(zero_copy_only=False)).tolist():
            rest, removed[i] = _cut(text[i].as_py().encode(), batch.column("runs")[i].as_py() or [], again[i].as_py(), window_words)
            texts.append(rest)
        if texts:
            text = pc.replace_with_mask(text, touched, pa.array(texts, text.type))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), text, batch.column("n_lines"), pa.array(removed, pa.list_(pa.int32()))],
            ["doc_id", "text", "n_lines", "removed_lines"],
        )


def without_repeats(documents: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id, text, n_lines, removed_lines``: texts without passages that occur earlier.

    A passage is a run of at least ``window_words`` words, whatever white space
    separates them. Each of its words goes with the white space before it in
    its line. ``removed_lines`` are the numbers, from 0, of the lines that go as
    a whole, those without words in the midst of a passage included; lines that
    keep some words stay. All documents are returned, those deleted altogether
    with an empty text. A null text counts as empty. Other columns are ignored.

    Rows without an id count as later than all others. Rows with the same id, or
    without any, are documents of their own; of rows that are equal in id and
    text, one keeps what occurs nowhere earlier.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    own = documents.select(F.col("doc_id").cast("long"), text.alias("text")).select(
        "doc_id", "text", F.coalesce("doc_id", F.lit(LAST_ID)).alias("document"), F.xxhash64("text").alias("content")
    )
    key = ["document", "content"]
    runs = stored(
        repeated_runs(own, window_words).groupBy(*key).agg(F.sort_array(F.collect_list(F.struct("first", "end"))).alias("runs")),
        "repeated-runs",
    )
    again = F.row_number().over(Window.partitionBy(*key).orderBy("document")) > 1
    # The runs grow with the corpus, so they are never broadcast.
    marked = own.withColumn("again", again).join(runs.hint("merge"), key, "left")
    lines = F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"))) + 1
    return marked.select("doc_id", "text", lines.alias("n_lines"), "runs", "again").mapInArrow(
        lambda rows: _cleaned(rows, window_words), CLEANED
    )
