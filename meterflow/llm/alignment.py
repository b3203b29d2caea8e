"""Which tokens of two tokenizers stand for the same bytes of a text.

Byte offsets where tokens of both end cut a text into groups, the smallest
parts that both tokenizers spell out completely. Two tokens are linked if they
share a byte, so a group is a connected component of links. They are found by
pointer jumping: every token points to the token of the other tokenizer that
overlaps it and reaches farthest to the right, or to itself if none reaches
farther; replacing each pointer by its target's pointer, all tokens at once,
soon leads every token to the last one of its group.

Neither tokenizer joins a visible character with a space after it. Texts are
therefore cut there, and a part that comes back in a batch is worked out once.

A text that is null or empty, or whose tokens don't spell it out exactly, has
no tokens. Repeated rows are counted each time; an empty table gives an empty
table.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from .batches import slices
from .byte_bpe import SPLIT_PATTERN, CorpusEncoder

# A space and all that follows, up to the next space that a visible character precedes; spaces that end a text don't stand alone.
_PART = re.compile(r" (?:[^ ]+|(?<=\s) | (?= *\Z))*")
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")
_LONG_GAP = 50_000
_SLICE_BYTES = 4 << 20
_RUN_CHARS = 20_000  # parts that are encoded in one go
_PIECES = 1 << 32  # a pair of ids in one number: first id * _PIECES + second id

COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def piece_bytes(piece: str) -> bytes:
    """The bytes that a sentence piece stands for."""
    byte = _BYTE_PIECE.fullmatch(piece)
    return bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode()


def groups_and_links(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The last token of each token's group, for both tokenizers, and the linked pairs.

    Takes the offsets where tokens end, which must cover the same bytes. Groups
    are named by the position of their last token of the second tokenizer.
    """
    n = len(a_ends)
    to_b = np.searchsorted(b_ends, a_ends)
    to_a = np.searchsorted(a_ends, b_ends)
    own = np.arange(len(b_ends)) + n
    target = np.concatenate([to_b + n, np.where(a_ends[to_a] > b_ends, to_a, own)])
    while True:
        farther = target[target]
        if np.array_equal(farther, target):
            break
        target = farther
    # Each stretch between two ends, of either tokenizer, belongs to one linked pair.
    ends = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")
    ends = ends[np.diff(ends, prepend=-1) > 0]
    return target[:n] - n, target[n:] - n, np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)


class Aligner:
    """Aligns batches of texts; what they share is worked out once a batch."""

    def __init__(self, vocabulary: dict[bytes, int], pieces: SentencePieceProcessor, pattern: str = SPLIT_PATTERN):
        self.vocabulary, self.pattern, self.pieces = vocabulary, pattern, pieces
        self.encoding = tiktoken.Encoding("first", pat_str=pattern, mergeable_ranks=vocabulary, special_tokens={})
        self.a_sizes = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
        self.a_sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        spelled = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
        self.b_bytes = [piece_bytes(p) for p in spelled]
        self.b_sizes = np.array([len(b) for b in self.b_bytes], np.int64)
        # Ids as they stand in the text of groups: within a list, and at its end.
        a, b = range(len(self.a_sizes)), range(len(self.b_sizes))
        self.shown = [f"{i}{mark}" for ids, marks in ((a, ",|"), (b, ",;")) for mark in marks for i in ids]
        crossing = any(re.search("[^▁]▁", p) for p in spelled)
        self.cut = (lambda text: [text]) if crossing else _PART.findall

    def _first_ids(self, part: str) -> np.ndarray:
        if len(part) > _LONG_GAP and re.search(rf"\s{{{_LONG_GAP}}}", part):  # too long a gap for the library
            return np.frombuffer(CorpusEncoder(self.vocabulary, self.pattern).encode([part])[0], "<u4").astype(np.int64)
        return self.encoding.encode_to_numpy(part, disallowed_special=()).astype(np.int64)

    def _encode(self, parts: list[str]) -> Iterator[tuple[list[str], np.ndarray, np.ndarray]]:
        """Both tokenizers' ids of parts that stand one after the other; parts that the second can't spell out are left out."""
        text = "".join(parts)
        second = self.pieces.encode(text[1:])  # the tokenizer puts the space back
        if b"".join(map(self.b_bytes.__getitem__, second)) == text.encode():
            yield parts, self._first_ids(text), np.array(second, np.int64)
        elif len(parts) > 1:
            half = len(parts) // 2
            yield from self._encode(parts[:half])
            yield from self._encode(parts[half:])

    def _align(self, parts: list[str]) -> tuple[list[str], np.ndarray, list[str], np.ndarray, np.ndarray]:
        """The parts spelled out by both tokenizers, their COUNTS, their groups as text, all linked pairs, and where each part's begin."""
        runs, size = [[]], 0
        for part in parts:
            if part[-1].isspace():  # it can't be told from white space after it
                runs.insert(0, [part])
                continue
            runs[-1].append(part)
            size += len(part)
            if size > _RUN_CHARS:
                runs.append([])
                size = 0
        encoded = [x for run in runs if run for x in self._encode(run)]
        if not encoded:
            return [], np.zeros((0, 4), np.int64), [], np.zeros(0, np.int64), np.zeros(0, np.int64)
        parts = [p for run, _, _ in encoded for p in run]
        a, b = (np.concatenate([x[k] for x in encoded]) for k in (1, 2))
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        a_group, b_group, a_link, b_link = groups_and_links(a_ends, b_ends)
        part_ends = np.cumsum([len(p.encode()) for p in parts])
        token_ends = [np.searchsorted(ends, part_ends) + 1 for ends in (a_ends, b_ends)]
        last_a, last_b = (np.append(np.diff(g) > 0, True) for g in (a_group, b_group))
        group_ends, link_ends = np.cumsum(last_b)[token_ends[1] - 1], np.searchsorted(b_link, token_ends[1])
        counts = np.diff(np.column_stack([*token_ends, group_ends, link_ends]), axis=0, prepend=0)

        n_a, n_b = len(self.a_sizes), len(self.b_sizes)
        codes = np.concatenate([a + n_a * last_a, 2 * n_a + b + n_b * last_b])
        order = np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")
        shown = list(map(self.shown.__getitem__, codes[order].tolist()))
        ends = (token_ends[0] + token_ends[1]).tolist()
        groups = ["".join(shown[start:end]) for start, end in zip([0, *ends], ends)]
        return parts, counts, groups, a[a_link] * _PIECES + b[b_link], link_ends - counts[:, 3]

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
        """COUNTS and groups of each text, the distinct linked pairs, and for each pair of a text (text, pair, links)."""
        cut = [self.cut(" " + t) if t else [] for t in texts]
        parts, table, shown, pairs, first = self._align(list(set().union(*cut)))
        place = dict(zip(parts, range(len(parts))))
        try:
            found = [list(map(place.__getitem__, own)) for own in cut]
        except KeyError:  # a part that isn't spelled out leaves its text without tokens
            found = [list(map(place.__getitem__, own)) if all(p in place for p in own) else [] for own in cut]
        groups = ["".join(map(shown.__getitem__, own))[:-1] for own in found]
        text = np.repeat(np.arange(len(found)), [len(own) for own in found])
        at = np.concatenate([np.array(own, np.int64) for own in found])
        counts = np.column_stack([np.bincount(text, c[at], len(found)) for c in table.T]).astype(np.int64)

        # How often each part stands in each text, then the pairs of those parts.
        size = max(len(parts), 1)
        keys = np.sort(text * size + at)
        starts = np.flatnonzero(np.diff(keys, prepend=-1))
        both, times = keys[starts], np.diff(starts, append=len(keys))
        text, at = both // size, both % size
        links = table[at, 3]
        spread = np.arange(links.sum()) - np.repeat(np.cumsum(links) - links, links)
        distinct, code = np.unique(pairs, return_inverse=True)
        size = max(len(distinct), 1)
        keys = np.repeat(text, links) * size + code[np.repeat(first[at], links) + spread]
        order = np.argsort(keys, kind="stable")
        keys, times = keys[order], np.repeat(times, links)[order]
        starts = np.flatnonzero(np.diff(keys, prepend=-1))
        n = np.add.reduceat(times, starts) if len(starts) else times
        keys = keys[starts]
        return counts, groups, distinct, np.column_stack([keys // size, keys % size, n])


def align(df: DataFrame, vocabulary: dict[bytes, int], pieces_file: str, text: str = "text") -> DataFrame:
    """Replaces a text column by its numbers of tokens (n_a, n_b), groups and links, and the `groups` as text.

    `groups` reads `a1,a2|b1;a3|b2,b3`, in decimal ids. All other columns stay
    in the struct `row`. What `with_link_counts` needs stands in `batch`,
    `batch_pairs` (on the first row of a batch), `pairs` and `links`.
    """
    shared = df.sparkSession.sparkContext.broadcast((vocabulary, open(pieces_file, "rb").read()))
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns if c.lower() != text.lower()])
    rows = df.select(row.alias("row"), F.col(text).alias("text"))
    kind = rows.schema["row"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        task, aligner = TaskContext.get().partitionId() << 32, None
        for number, batch in enumerate(slices(batches, 1, _SLICE_BYTES)):
            aligner = aligner or Aligner(shared.value[0], SentencePieceProcessor(model_proto=shared.value[1]))
            counts, groups, found, links = aligner.align(batch.column(1).to_pylist())
            starts = pa.array(np.searchsorted(links[:, 0], np.arange(batch.num_rows + 1)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(starts, pa.array(links[:, k].astype(np.int32))) for k in (1, 2)]
            totals = np.bincount(links[:, 1], links[:, 2], len(found)).astype(np.int64)
            pairs = pa.StructArray.from_arrays([pa.array(found), pa.array(totals)], ["pair", "links"])
            ends = np.full(batch.num_rows + 1, len(found), np.int32)
            ends[0] = 0
            first = pa.ListArray.from_arrays(pa.array(ends), pairs, mask=pa.array(np.arange(batch.num_rows) > 0))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, counts.T), pa.array(groups, pa.string()),
                 pa.array(np.full(batch.num_rows, task + number)), first, *lists],
                ["row", *COUNTS, "groups", "batch", "batch_pairs", "pairs", "links"])

    return rows.mapInArrow(run, f"row {kind}, {', '.join(f'{c} long' for c in COUNTS)}, groups string, batch long, "
                                "batch_pairs array<struct<pair: long, links: long>>, pairs array<int>, links array<int>")


def link_counts(aligned: DataFrame) -> DataFrame:
    """Every linked pair of ids, how many links of all texts hold it, and whether no other pair of its second id has more."""
    pairs = aligned.where("batch_pairs IS NOT NULL").select(F.explode("batch_pairs").alias("p"))
    totals = pairs.groupBy("p.pair").agg(F.sum("p.links").alias("count")).withColumn("second", F.col("pair") % _PIECES)
    most = totals.groupBy("second").agg(F.max("count").alias("most"))
    return totals.join(most, "second").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))


def with_link_counts(aligned: DataFrame, store: str) -> DataFrame:
    """Adds `n_best`, the links whose pair is the most frequent of its second id, and `count_sum`, all links' pair counts.

    The aligned rows are kept in `store`, a new folder that all executors share.
    Each batch of texts asks for the counts of its own distinct pairs, so no
    task needs the table of all pairs.
    """
    aligned.write.parquet(store)
    aligned = aligned.sparkSession.read.parquet(store)
    asked = aligned.where("batch_pairs IS NOT NULL").select(F.col("batch").alias("asker"), F.posexplode("batch_pairs").alias("at", "p"))
    answers = asked.select("asker", "at", "p.pair").join(link_counts(aligned), "pair").select("asker", "at", "count", "best")
    rows = aligned.drop("batch_pairs")
    kept = [c for c in rows.columns if c not in ("batch", "pairs", "links")]

    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        at = answers["at"].to_numpy()
        known = np.zeros((len(at), 2), np.int64)
        known[at, 0], known[at, 1] = answers["count"].to_numpy(), answers["best"].to_numpy()
        pairs, links = texts["pairs"].combine_chunks(), texts["links"].combine_chunks()
        sizes = np.diff(pairs.offsets.to_numpy())
        found = known[pairs.flatten().to_numpy()] * links.flatten().to_numpy()[:, None]
        sums = np.diff(np.concatenate([np.zeros((1, 2), np.int64), np.cumsum(found, 0)])[np.concatenate([[0], np.cumsum(sizes)])], axis=0)
        return texts.select(kept).append_column("count_sum", pa.array(sums[:, 0])).append_column("n_best", pa.array(sums[:, 1]))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(kept).schema)
    return rows.groupBy("batch").cogroup(answers.groupBy("asker")).applyInArrow(run, f"{fields}, count_sum long, n_best long")
