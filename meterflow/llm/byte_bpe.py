"""Byte-level BPE encoding and decoding of whole corpora.

A text is cut into words by the tokenizer's split pattern, and each word is
merged on its own, so a word needs merging only once. Every task gathers the
distinct new words of a batch of texts and merges them all together: an
inverted index leads from each mergeable pair to the places where it stands,
the pairs are taken in rank order, and after a merge only the two neighbours
of the merged pair are looked up again.

Token ids are kept packed: little-endian unsigned 32-bit integers in one
binary value, the layout of training shards (`numpy.frombuffer(ids, "<u4")`).
"""

from __future__ import annotations

import base64
import functools
import heapq
import json
import re

import numpy as np
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField

from .batches import Remembered, append_columns

#: The split pattern that belongs to the public byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Under that pattern no word crosses a space that a visible character follows.
_CUT = re.compile(r" (?=\S)")
_SPACES_TOGETHER = re.compile(r" (?:\s|\Z)")
_SHIFT = 24
_LONG_GAP = 50_000
_NONE = 1 << 40  # the rank of a pair that forms no token
_TEXT_BYTES = 4 << 20  # texts whose new words are merged together


def read_vocabulary(path: str) -> dict[bytes, int]:
    """Token bytes and ids from a rank file (`.tiktoken`) or a tokenizer definition (`.json`)."""
    if not path.endswith(".json"):
        with open(path, "rb") as lines:
            return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(path, encoding="utf-8") as file:
        definition = json.load(file)
    special = {token["id"] for token in definition.get("added_tokens", ())}
    # The definition spells each byte as a printable character: itself, or 256 and up in turn.
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    spelled = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    return {bytes(spelled[c] for c in token): i for token, i in definition["model"]["vocab"].items() if i not in special}


class CorpusEncoder:
    """Encodes batches of texts; remembers words between batches."""

    def __init__(self, vocabulary: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.vocabulary = vocabulary
        self.bytes = np.array([vocabulary[bytes([b])] for b in range(256)])
        self.find = regex.compile(pattern).findall
        merges = {}
        for token, rank in vocabulary.items():
            for i in range(1, len(token)):
                left, right = vocabulary.get(token[:i]), vocabulary.get(token[i:])
                if left is not None and right is not None:
                    merges[left << _SHIFT | right] = rank
        self.pairs = np.array(sorted(merges), np.int64)
        self.ranks = np.array([merges[pair] for pair in self.pairs.tolist()] + [_NONE], np.int64)
        self.first = Remembered(self._pack)
        self.later = Remembered(lambda parts: self._pack([" " + part for part in parts]))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The packed ids of each text."""
        cut = [(_CUT.split(t) if _SPACES_TOGETHER.search(t) else t.split(" ")) for t in texts]
        heads = [parts.pop(0) for parts in cut]
        first, later = self.first.learn([heads]), self.later.learn(cut)
        return [first(head) + b"".join(map(later, parts)) for head, parts in zip(heads, cut)]

    def _pack(self, parts: list[str]) -> list[bytes]:
        words = [[word.encode() for word in self.find(part)] for part in parts]
        distinct = list({word for own in words for word in own})
        packed = dict(zip(distinct, self.merge(distinct)))
        return [b"".join(map(packed.__getitem__, own)) for own in words]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the token that each two tokens form, or _NONE."""
        pair = left << _SHIFT | right
        at = np.searchsorted(self.pairs, pair)
        at[self.pairs[np.minimum(at, len(self.pairs) - 1)] != pair] = len(self.pairs)
        return self.ranks[np.minimum(at, len(self.pairs))]

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Applies all merges to all words, in rank order, through the index of pairs."""
        if not words:
            return []
        whole = np.array([self.vocabulary.get(word, -1) for word in words])
        sizes = np.where(whole < 0, [len(word) for word in words], 1)
        ends = np.cumsum(sizes + 1)
        ids = np.full(ends[-1] + 1, -1)  # a -1 before each word and after the last: no pair crosses it
        spelled = np.ones(len(ids), bool)
        spelled[0] = spelled[ends] = False
        known = ends[whole >= 0] - 1
        spelled[known] = False
        ids[spelled] = self.bytes[np.frombuffer(b"".join(w for w, i in zip(words, whole) if i < 0), np.uint8)]
        ids[known] = whole[whole >= 0]
        after, before = np.arange(1, len(ids) + 1), np.arange(-1, len(ids) - 1)
        current = np.full(len(ids), _NONE)  # the rank of the pair that starts at each place
        index: dict[int, list[np.ndarray]] = {}
        queue: list[int] = []

        def look_up(places: np.ndarray) -> None:
            current[places] = ranks = self._rank(ids[places], ids[after[places]])
            found = ranks < _NONE
            places, ranks = places[found], ranks[found]
            if not len(places):
                return
            order = np.argsort(ranks, kind="stable")
            places, ranks = places[order], ranks[order]
            starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
            for rank, start, end in zip(ranks[starts[:-1]].tolist(), starts, starts[1:]):
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(queue, rank)
                index[rank].append(places[start:end])

        look_up(np.flatnonzero(spelled))
        while queue:
            rank = heapq.heappop(queue)
            at = np.unique(np.concatenate(index.pop(rank)))
            at = at[current[at] == rank]  # earlier merges have changed the others
            overlaps = after[at[:-1]] == at[1:]
            if overlaps.any():  # as in "aaa": of a run of overlapping pairs, every other one is merged
                number = np.arange(len(at))
                start = np.maximum.accumulate(np.where(np.concatenate([[False], overlaps]), 0, number))
                at = at[(number - start) % 2 == 0]
            right = after[at]
            beyond = after[right]
            ids[at], ids[right], current[right] = rank, -2, _NONE
            after[at], before[beyond] = beyond, at
            look_up(np.concatenate([before[at], at]))
        kept = ids >= 0
        packed, stops = ids[kept].astype("<u4").tobytes(), (np.cumsum(kept)[ends] * 4).tolist()
        return [packed[start:end] for start, end in zip([0, *stops], stops)]


@functools.lru_cache(maxsize=2)
def _encoder(vocabulary: frozenset, pattern: str) -> CorpusEncoder:
    return CorpusEncoder(dict(vocabulary), pattern)


def encode(df: DataFrame, vocabulary: dict[bytes, int], text: str = "text", into: str = "ids",
           pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Adds the packed token ids of each whole text; a null text has null ids, an empty one none.

    The vocabulary is a file of fixed size, so it is sent to every executor.
    Text that spells a special token is encoded as ordinary text.
    """
    shared = df.sparkSession.sparkContext.broadcast(frozenset(vocabulary.items()))

    def make():
        encoder = _encoder(shared.value, pattern)

        def work(texts: list) -> list[list]:
            packed = iter(encoder.encode([t for t in texts if t is not None]))
            return [[None if t is None else next(packed) for t in texts]]
        return work

    return append_columns(df, text, [StructField(into, BinaryType())], make, _TEXT_BYTES)


def encode_by_library(df: DataFrame, vocabulary: dict[bytes, int], text: str = "text", into: str = "ids",
                      pattern: str = SPLIT_PATTERN) -> DataFrame:
    """The same ids as `encode` gives, from the tiktoken library: faster where most words are new.

    The library can't split very long runs of white space; texts with one go to the other encoder.
    """
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)

    def make():
        known = tiktoken.Encoding("documents", pat_str=pattern, mergeable_ranks=shared.value, special_tokens={})

        def ids(t: str) -> bytes:
            if len(t) > _LONG_GAP and re.search(rf"\s{{{_LONG_GAP}}}", t):
                return CorpusEncoder(shared.value, pattern).encode([t])[0]
            return known.encode_to_numpy(t, disallowed_special=()).astype("<u4").tobytes()
        return lambda texts: [[None if t is None else ids(t) for t in texts]]

    return append_columns(df, text, [StructField(into, BinaryType())], make)


def decode(df: DataFrame, vocabulary: dict[bytes, int], ids: str = "ids", into: str = "decoded") -> DataFrame:
    """Adds the bytes that packed token ids stand for; null ids stay null, unknown ids raise an error."""
    shared = df.sparkSession.sparkContext.broadcast({i: token for token, i in vocabulary.items()})

    def make():
        token = shared.value.__getitem__
        return lambda packed: [[None if p is None else b"".join(map(token, memoryview(p).cast("I"))) for p in packed]]

    return append_columns(df, ids, [StructField(into, BinaryType())], make)
