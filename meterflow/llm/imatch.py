"""I-Match fingerprints: hashes of a document's mid-frequency terms under several random lexicons."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import slices
from .hashing import ODD, letters_of, mix, word_hashes

#: Random lexicons keep every term, then half, a quarter and so on, eight of each share.
LEVELS, EACH = 10, 8
_WIDTH = 8
_DRAWS = np.array([2 * (k * int(ODD) % (1 << 62)) + 1 for k in range(EACH)], np.uint64)
#: The smallest lexicon, counted from 0, that keeps a term, by the term's random number.
_STEP = np.array([number.bit_length() for number in range(1 << LEVELS)])


def _terms(texts: list[str | None]) -> list[np.ndarray]:
    """The sorted hashes of each text's distinct words."""
    return [np.unique(own) for own in word_hashes([(t or "").lower() for t in texts], letters_of(r"\S"))]


def lexicon(df: DataFrame, text: str = "text", min_share: float = 0.0005, max_share: float = 0.1) -> np.ndarray:
    """Sorted hashes of the terms that between min_share and max_share of all documents contain.

    There are at most (distinct terms per document / min_share) of them, however many documents there are.
    """
    def count(batches):
        for batch in slices(batches, 0, 4 << 20):
            terms, found = np.unique(np.concatenate(_terms(batch.column(0).to_pylist())), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(found)], names=["term", "n"])

    total = df.count()
    counted = df.select(text).mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    kept = counted.where((F.col("n") >= max(2, min_share * total)) & (F.col("n") <= max(2, max_share * total))).select("term")
    return np.sort(np.array([r["term"] for r in kept.toLocalIterator()], np.int64).view(np.uint64))


class Fingerprinter:
    """Fingerprints texts against a lexicon."""

    def __init__(self, terms: np.ndarray):
        self.terms = terms

    def __call__(self, text: str | None) -> str:
        """Eight hex digits per random lexicon, dashes where the text has none of its terms.

        A text without any term of the lexicon is hashed by all its terms.
        """
        own = _terms([text])[0]
        at = np.searchsorted(self.terms, own)
        inside = own[(at < len(self.terms)) & (self.terms[np.minimum(at, len(self.terms) - 1)] == own)] if len(self.terms) else own[:0]
        if not len(inside):
            return xxhash.xxh3_64_hexdigest(own.tobytes())[:_WIDTH] * (LEVELS * EACH)
        draw = inside * _DRAWS[:, None]
        draw = (draw ^ (draw >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - LEVELS)
        # A lexicon is a part of the next larger one, so the hashes of its terms are summed step by step.
        step = (_STEP[draw] + np.arange(EACH)[:, None] * (LEVELS + 1)).reshape(-1)
        hashes, sizes = np.zeros((EACH, LEVELS + 1), np.uint64), np.bincount(step, minlength=EACH * (LEVELS + 1))
        np.add.at(hashes.reshape(-1), step, np.tile(mix(inside), EACH))
        hashes = mix(np.cumsum(hashes, axis=1) + _DRAWS[:, None])[:, 1:] >> np.uint64(32)
        empty = np.cumsum(sizes.reshape(EACH, -1), axis=1)[:, 1:].reshape(-1) == 0
        shown = hashes.astype(">u4").tobytes().hex()
        return "".join("-" * _WIDTH if none else shown[i * _WIDTH:(i + 1) * _WIDTH] for i, none in enumerate(empty.tolist()))


def likeness(a: str, b: str) -> float:
    """The share of random lexicons under which two fingerprints agree, of those where either has a term."""
    if a == b:
        return 1.0
    pairs = [(a[i:i + _WIDTH], b[i:i + _WIDTH]) for i in range(0, len(a), _WIDTH)]
    told = [x == y for x, y in pairs if x[0] != "-" or y[0] != "-"]
    return sum(told) / len(told) if told else 0.0


def compare_edits(df: DataFrame, terms: np.ndarray, id: str = "doc_id") -> DataFrame:
    """From (id, text, following): fingerprints of each text and its edited form, and how alike they and the following text's are.

    The edited form ends in the start of the following document instead of its own last third.
    """
    shared = df.sparkSession.sparkContext.broadcast(terms)

    def run(batches):
        from hashlib import sha256
        mark, last = Fingerprinter(shared.value), (None, None)
        for batch in batches:
            rows = []
            for key, text, following in zip(*(batch.column(c).to_pylist() for c in (id, "text", "following"))):
                text, following = text or "", following or ""
                n = len(text) // 3
                edited = text[:len(text) - n] + following[:n]
                own = last[1] if last[0] == text else mark(text)
                after, changed = mark(following), mark(edited)
                last = (following, after)
                rows.append((key, len(text), sha256(edited.encode()).hexdigest(), own, changed, likeness(own, changed), likeness(own, after)))
            names = [id, "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], names=names)

    return df.select(id, "text", "following").mapInArrow(
        run, f"{id} long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")


def with_following(df: DataFrame, id: str = "doc_id", text: str = "text", parts: int | None = None) -> DataFrame:
    """(id, text, following): each document with the text of the one before it in id order; the first gets the last's.

    The ids are cut into ranges, and a copy of each range's last document goes to
    the next range, so no task needs the whole order and each text moves once.
    """
    parts = parts or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = df.select(F.col(id).alias("id"), F.col(text).alias("text"))
    bounds = sorted({int(x) for x in docs.approxQuantile("id", [i / parts for i in range(1, parts)], 0.001)}) if parts > 1 else []
    part = F.size(F.filter(F.array(*[F.lit(b) for b in bounds]), lambda b: b <= F.col("id"))) if bounds else F.lit(0)
    docs = docs.withColumn("part", part)
    tops = sorted((r["part"], r["top"]) for r in docs.groupBy("part").agg(F.max("id").alias("top")).collect())
    goes = {top: tops[(i + 1) % len(tops)][0] for i, (_, top) in enumerate(tops)}
    target = F.create_map(*[F.lit(x) for pair in goes.items() for x in pair])[F.col("id")] if goes else F.lit(None).cast("int")
    spread = docs.withColumn("_to", target).select("id", "text", F.explode(F.when(F.col("_to").isNull(), F.array(F.struct("part", F.lit(False).alias("copy"))))
                           .otherwise(F.array(F.struct("part", F.lit(False).alias("copy")), F.struct(F.col("_to").alias("part"), F.lit(True).alias("copy"))))).alias("_s"))
    return (spread.selectExpr("id", "text", "_s.copy AS copy", "lead(text) OVER (PARTITION BY _s.part ORDER BY _s.copy, id DESC) AS following")
            .where("NOT copy").select(F.col("id").alias(id), F.col("text").alias("text"), "following"))
