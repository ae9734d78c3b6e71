"""Splitting text for byte-level BPE, and encoding it word by word with a bounded cache.

Byte-level BPE never merges across the matches of its split pattern, so a text's
ids are its matches' ids in a row. Natural text repeats words; each distinct match is
encoded once and then looked up.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import regex
import tiktoken

# How byte-level BPE vocabularies of this family split text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Distinct matches that each of a worker's two generations of the cache keeps.
CACHED_WORDS = 150_000
# Characters split at a time, which bounds the lists of matches in memory.
CHARS_AT_A_TIME = 1_000_000


def _ranges(property_class: str, last: int) -> str:
    """The code points of a Unicode property up to ``last``, as ranges for a character class."""
    every = "".join(map(chr, (*range(0xD800), *range(0xE000, last + 1))))
    runs = regex.findall(f"{property_class}+", every)
    return "".join(f"\\U{ord(r[0]):08x}-\\U{ord(r[-1]):08x}" for r in runs)


@lru_cache(maxsize=2)
def _pattern(last: int) -> re.Pattern:
    """The split pattern for text without code points beyond ``last``."""
    letter, number, space = (_ranges(name, last) for name in (r"\p{L}", r"\p{N}", r"\p{White_Space}"))
    return re.compile(
        f"'(?:s|t|re|ve|m|ll|d)| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
        f"|[{space}]+(?![^{space}])|[{space}]+"
    )


def split(text: str) -> list[str]:
    """The matches of ``SPLIT_PATTERN``, in order.

    The standard ``re`` module, given the Unicode classes as ranges, runs it
    more than twice as fast as an engine that knows ``\\p{L}``, as long as all
    ranges lie in the basic plane; few texts need the others.
    """
    basic = len(text.encode("utf-16-le")) == 2 * len(text)
    return _pattern(0xFFFF if basic else 0x10FFFF).findall(text)


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from the lines of a ``.tiktoken`` file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


class WordEncoder:
    """Encodes texts through a cache from a pattern match to the bytes of its ids.

    ``encode_words`` gets distinct matches and returns, for each, its ids as
    little-endian unsigned 32-bit integers.
    """

    def __init__(self, encode_words: Callable[[list[str]], Iterable[bytes]], cached: int = CACHED_WORDS):
        self.encode_words, self.cached = encode_words, cached
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text in order; a null text counts as empty."""
        held, chars = [], 0
        for text in texts:
            held.append(text or "")
            chars += len(held[-1])
            if chars >= CHARS_AT_A_TIME:
                yield from self._encode(held)
                held, chars = [], 0
        yield from self._encode(held)

    def _encode(self, texts: list[str]) -> Iterator[bytes]:
        words = list(map(split, texts))
        every = set().union(*words)
        if len(self.known) > self.cached:
            self.known, self.older = {}, self.known
        new = every.difference(self.known)
        again = new.intersection(self.older)
        self.known.update((word, self.older[word]) for word in again)
        new = list(new.difference(again))
        self.known.update(zip(new, self.encode_words(new), strict=True))
        for own in words:
            yield b"".join(map(self.known.__getitem__, own))


class TokenBytes(dict):
    """Ids of each distinct match, encoded by ``tiktoken`` when first asked for.

    Values are little-endian unsigned 32-bit integers. The cache starts anew
    once it holds ``cached`` matches.
    """

    def __init__(self, ranks: bytes, cached: int = 2 * CACHED_WORDS):
        super().__init__()
        self.encoding = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(ranks), special_tokens={}
        )
        self.cached = cached

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.cached:
            self.clear()
        ids = self[word] = array("I", self.encoding.encode_ordinary(word)).tobytes()
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text; a null text counts as empty."""
        return b"".join(map(self.__getitem__, split(text or "")))


_token_bytes: dict[int, TokenBytes] = {}


def token_bytes(ranks: bytes) -> TokenBytes:
    """The worker's cache for one rank file, kept between tasks."""
    key = hash(ranks)
    if key not in _token_bytes:
        _token_bytes.clear()
        _token_bytes[key] = TokenBytes(ranks)
    return _token_bytes[key]
