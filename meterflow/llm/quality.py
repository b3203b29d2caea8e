"""Document quality: plain text rules, then a calibrated logistic regression over hashed n-grams."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, DoubleType, LongType, StructField

from .batches import append_columns
from .hashing import ODD, letters_of, mix
from .logistic import fit_logistic, sigmoid

BUCKETS = 1 << 15
#: Labelled rows that a model learns from at most.
MAX_ROWS = 6000
_SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def base_counts(text: str) -> tuple[int, ...]:
    """The COUNTS of a text. Words are parted by ASCII white space only, as bytes.split does."""
    data = text.encode("utf-8", "surrogatepass")
    each = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    repeated = 0
    if len(words) > 3:
        number = {}
        ids = np.array([number.setdefault(w, len(number)) for w in words], np.int64)
        pairs = ids[:-1] * len(number) + ids[1:]
        if len(number) >= 1 << 21:  # three numbers of words would not fit into 64 bits
            pairs = np.unique(pairs, return_inverse=True)[1]
        _, which, times = np.unique(pairs[:-1] * len(number) + ids[2:], return_inverse=True, return_counts=True)
        twice, inside = times[which] > 1, np.zeros(len(words), bool)
        for shift in range(3):
            inside[shift:len(words) - 2 + shift] |= twice
        repeated = int(inside.sum())
    return (len(words), len(text) - int(each[9:14].sum() + each[32]), int(each[_SYMBOLS].sum()), len(lines) - len(set(lines)), repeated)


def hashed_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashed features of texts: bucket, weight and the text's number for each word and character trigram.

    A word shares its weight among itself and its trigrams, capitals and marks
    included; the weights of a text with words add up to 1.
    """
    codes = np.frombuffer(f" {' '.join(t or '' for t in texts)} ".encode("utf-32-le", "surrogatepass"), "<u4")
    inside = letters_of(r"\S")[codes]
    at = np.flatnonzero(inside)
    if not len(at):
        return np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)
    spelled = np.where(inside, codes, 32).astype(np.uint64)
    grams = mix((spelled[at - 1] * ODD + spelled[at]) * ODD + spelled[at + 1])
    first = np.flatnonzero(~inside[at - 1])
    lengths = np.diff(first, append=len(at))
    text = np.searchsorted(np.cumsum([len(t or "") + 1 for t in texts]), at[first])
    weight = 1 / (1 + lengths) / np.bincount(text)[text]
    buckets = np.concatenate([grams, mix(np.add.reduceat(grams, first))]) % np.uint64(BUCKETS)
    return (buckets.astype(np.int64), np.concatenate([np.repeat(weight, lengths), weight]),
            np.concatenate([np.repeat(text, lengths), text]))


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float

    def good(self, texts: list[str | None]) -> np.ndarray:
        """The probability that each text is of good quality."""
        buckets, weight, text = hashed_features(texts)
        return sigmoid(np.bincount(text, weight * self.weights[buckets], len(texts)) + self.bias)


def train(labelled: DataFrame, text: str = "text", label: str = "quality", max_rows: int = MAX_ROWS) -> QualityModel:
    """Fits the regression on at most about max_rows labelled rows, half of each class where there are enough.

    Rows are chosen by a hash of their text; a third of them calibrates the
    probability. Rows with a null text or label are left out.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(label).isin(0, 1)).select(F.col(text).alias("text"), F.col(label).cast("int").alias("label"), F.xxhash64(text).alias("h"))
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    share = F.lit(0.0)
    for k, n in sizes.items():
        share = F.when(F.col("label") == k, min(1.0, max_rows / 2 / n)).otherwise(share)
    chosen = rows.where(F.pmod("h", F.lit(1000003)) < share * 1000003)

    def pack(texts: list) -> list[list]:
        buckets, weight, text = hashed_features(texts)
        keys, same = np.unique(text * BUCKETS + buckets, return_inverse=True)
        at, values = (keys % BUCKETS).astype("<u4"), np.bincount(same, weight).astype("<f4")
        edges = np.searchsorted(keys, np.arange(len(texts) + 1) * BUCKETS)
        return [[at[i:j].tobytes() + values[i:j].tobytes() for i, j in zip(edges, edges[1:])]]

    hashed = append_columns(chosen, "text", [StructField("features", BinaryType())], lambda: pack).select("features", "label", "h")
    blocks, y, h, rows = [], [], [], hashed.toLocalIterator()
    while part := list(islice(rows, 500)):  # the features stay packed, and each step looks at one block at a time
        sizes = [len(r["features"]) // 8 for r in part]
        blocks.append((np.concatenate([np.frombuffer(r["features"], "<u4", n) for r, n in zip(part, sizes)]),
                       np.concatenate([np.frombuffer(r["features"], "<f4", n, 4 * n) for r, n in zip(part, sizes)]),
                       np.repeat(np.arange(len(y), len(y) + len(part), dtype=np.int32), sizes)))
        y += [r["label"] for r in part]
        h += [r["h"] for r in part]
    if len(set(y)) < 2:
        return QualityModel(np.zeros(BUCKETS), 3.0 if not y or y[0] else -3.0)
    y, own = np.array(y, float), (np.array(h) >> 20) % 3 < 2
    balance = np.where(y == 1, 0.5 / max(1, y[own].sum()), 0.5 / max(1, (1 - y[own]).sum())) * own
    weights, bias, seen = np.zeros(BUCKETS), 0.0, np.full(BUCKETS, 1e-8)

    def evidence() -> np.ndarray:
        return sum(np.bincount(row, values * weights[at], len(y)) for at, values, row in blocks) + bias

    for _ in range(150):  # gradient steps scaled per feature
        slip = (sigmoid(evidence()) - y) * balance
        slope = sum(np.bincount(at, values * slip[row], BUCKETS) for at, values, row in blocks) + 1e-7 * weights
        seen += slope ** 2
        weights -= 1.0 * slope / np.sqrt(seen)
        bias -= slip.sum()
    z = evidence()
    slope, shift = fit_logistic(z[~own, None], y[~own]) if len(set(y[~own])) > 1 else (np.ones(1), 0.0)
    return QualityModel(weights * slope[0], float(bias * slope[0] + shift))


def judge(df: DataFrame, model: QualityModel, text: str = "text", threshold: float = 0.5, min_words: int = 50,
          max_repeated: float = 0.5) -> DataFrame:
    """Adds the COUNTS, base_failed, the probability of good quality and kept. A null text has no words and fails."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    def make():
        model = shared.value

        def work(texts: list) -> list[list]:
            counts = [base_counts(t or "") for t in texts]
            p = model.good(texts)
            failed = [n[0] < min_words or n[4] > max_repeated * n[0] for n in counts]
            return [*map(list, zip(*counts))] + [failed, p.tolist(), [not f and bool(x >= threshold) for f, x in zip(failed, p)]] if texts else [[]] * 8
        return work

    fields = [StructField(n, LongType()) for n in COUNTS]
    return append_columns(df, text, fields + [StructField("base_failed", BooleanType()), StructField("quality_score", DoubleType()), StructField("kept", BooleanType())], make)
