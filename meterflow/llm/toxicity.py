"""Toxicity scores from two class-conditional Kneser-Ney models over the characters of words.

One model describes the words of toxic documents, one those of ordinary ones.
Both fall back to the same shared counts, so what neither class knows well
weighs for neither, and a rare spelling is judged by the parts it shares with
known ones. An expression's evidence is the difference of its two log-likelihoods
per character; a document's score is a calibrated function of its strongest
expressions and its mean.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from .batches import Remembered, append_columns
from .hashing import ODD, spelling_hashes
from .logistic import fit_logistic, sigmoid

#: Characters of an expression that are looked at together, and those on which both classes fall back.
ORDER = 9
SHARED = 3
DISCOUNT = 0.75
STRONGEST = 3
#: Labelled rows of each class that a model learns from at most.
MAX_ROWS = 20000
#: Longer words, such as whole paragraphs of scripts without spaces, are looked at in parts of so many characters.
LONGEST_PART = 64
_STEP = LONGEST_PART - (ORDER - 1)  # parts overlap, so that every character keeps its context


class Spellings:
    """A number for each of many short spellings, found by their hashes."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order]

    def find(self, hashes: np.ndarray, otherwise: np.ndarray | float) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(hashes), otherwise)
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return np.where(self.keys[at] == hashes, self.values[at], otherwise)


@dataclass
class ToxicityModel:
    grams: Spellings  # log-likelihood difference of a character after its context
    contexts: Spellings  # the same where only the context is known
    weights: np.ndarray
    bias: float = 0.0

    def evidence(self, words: list[str]) -> list[float]:
        """Per word, the difference of its log-likelihoods per character; all words are looked up together."""
        if not words:
            return []
        spelled = [f" {word} " for word in words]
        sizes = np.array([len(s) for s in spelled])
        starts = np.cumsum(sizes) - sizes
        codes = np.frombuffer("".join(spelled).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
        place, context = np.arange(len(codes)) - np.repeat(starts, sizes), np.zeros(len(codes), np.uint64)
        for back in range(ORDER - 1, 0, -1):
            context = context * ODD + np.where(place >= back, np.roll(codes, back), np.uint64(0))
        found = self.grams.find(context * ODD + codes, self.contexts.find(context, 0.0))
        return (np.add.reduceat(np.where(place > 0, found, 0.0), starts) / (sizes - 1)).tolist()


def features(values: np.ndarray) -> tuple[float, float, float]:
    """The strongest expression, the mean of the strongest few, and the mean of all."""
    if not len(values):
        return 0.0, 0.0, 0.0
    top = np.partition(values, -STRONGEST)[-STRONGEST:] if len(values) > STRONGEST else values
    return top.max(), top.sum() / STRONGEST, values.mean()


def _words(text: str | None) -> list[str]:
    """The words of a text, long ones in overlapping parts."""
    return [word[i:i + LONGEST_PART] for word in (text or "").lower().split() for i in range(0, max(1, len(word) - ORDER + 1), _STEP)]


def _parts(word: Column) -> Column:
    """The same parts of one word as an array column."""
    last = F.floor(F.greatest(F.length(word) - ORDER, F.lit(0)) / _STEP).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(word, i * _STEP + 1, F.lit(LONGEST_PART)))


def _measure(df: DataFrame, model: ToxicityModel, text: str, into: str, finish) -> DataFrame:
    shared = df.sparkSession.sparkContext.broadcast(model)

    def make():
        known = Remembered(shared.value.evidence)

        def work(texts: list) -> list[list]:
            split = [_words(t) for t in texts]
            value = known.learn(split)
            return finish(shared.value, np.array([features(np.fromiter(map(value, words), float, len(words))) for words in split]).reshape(-1, 3))
        return work

    names = into if isinstance(into, list) else [into]
    return append_columns(df, text, [StructField(n, DoubleType()) for n in names], make)


def train(labelled: DataFrame, text: str = "text", label: str = "toxic", max_rows: int = MAX_ROWS, min_count: int = 2) -> ToxicityModel:
    """Fits the two models and the calibration on at most max_rows rows of each class, chosen by a hash of their text.

    Two thirds of the rows give the counts, one third the calibration. A word
    counts once per document, however often that repeats it; a spelling counted
    fewer than min_count times in all is left to the backoff. Rows
    with a null text or label are left out. The bound on the rows bounds the
    model; without rows of both classes every document scores 0.5 or its class's share.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(label).isin(0, 1)).select(
        F.col(text).alias("text"), F.col(label).cast("int").alias("label"), F.xxhash64(text).alias("h"))
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    share = F.lit(1.0)
    for k, n in sizes.items():
        share = F.when(F.col("label") == k, min(1.0, max_rows / n)).otherwise(share)
    rows = rows.where(F.pmod("h", F.lit(1000003)) < share * 1000003)
    counting, calibrating = rows.where("pmod(shiftright(h, 20), 3) < 2"), rows.where("pmod(shiftright(h, 20), 3) = 2")
    words = (counting.select("label", F.explode(F.array_distinct(F.flatten(F.transform(F.split(F.lower("text"), r"\s+"), _parts)))).alias("w")).where("w <> ''")
             .groupBy("w").agg(F.sum("label").alias("t"), F.count("*").alias("n"))
             .select(F.concat(F.lit(" "), F.col("w"), F.lit(" ")).alias("w"), "t", (F.col("n") - F.col("t")).alias("o")))
    gram = F.transform(F.sequence(F.lit(2), F.length("w")), lambda end: F.substring(
        F.col("w"), F.greatest(F.lit(1), end - ORDER + 1), F.least(end, F.lit(ORDER))))
    counts = words.select(F.explode(gram).alias("g"), "t", "o").groupBy("g").agg(F.sum("t").alias("t"), F.sum("o").alias("o")).where(F.col("t") + F.col("o") >= min_count)
    model = ToxicityModel(*_models(counts), np.zeros(3))
    measured = _measure(calibrating.select("text", "label"), model, "text", ["a", "b", "c"], lambda _, x: [list(x[:, i]) for i in range(3)])
    data = np.array([[r["a"], r["b"], r["c"], r["label"]] for r in measured.select("a", "b", "c", "label").toLocalIterator()]).reshape(-1, 4)
    model.weights, model.bias = fit_logistic(data[:, :3], data[:, 3])
    return model


def _differences(hashes: np.ndarray, counts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Log-likelihood differences of spellings and of their contexts, each with its hashes.

    Takes the hashes of every spelling, its context, its end and the end's context,
    and its counts per class. Continuation counts of both classes are the shared backoff.
    """
    grams, context, end, before = hashes.T
    contexts, own = np.unique(context, return_inverse=True)
    totals = np.column_stack([np.bincount(own, c) for c in counts.T])
    kinds = np.column_stack([np.bincount(own, c > 0) for c in counts.T])
    # In how many longer contexts an end occurs, of all that share the end's own context.
    longer = [np.unique(x, return_inverse=True, return_counts=True)[1:] for x in (end, before)]
    shared = np.divide(*[times[which] for which, times in longer])[:, None]
    rest = np.where(totals > 0, DISCOUNT * kinds / np.maximum(totals, 1), 1.0)
    p = np.where(totals[own] > 0, (np.maximum(counts - DISCOUNT, 0) + DISCOUNT * kinds[own] * shared) / np.maximum(totals[own], 1), shared)
    return [(grams, np.log(p[:, 0] / p[:, 1])), (contexts, np.log(rest[:, 0] / rest[:, 1]))]


def _models(counts: DataFrame) -> tuple[Spellings, Spellings]:
    """The differences of all counted spellings (g, t, o), worked out where the counts lie.

    Spellings whose ends have one context in common need only each other, so they
    are dealt by it. Hashes and differences come back packed, 12 bytes each.
    """
    size = F.length("g")
    before = F.substring(F.col("g"), F.greatest(F.lit(1), size - SHARED + 1), F.least(size, F.lit(SHARED)) - 1)

    def work(batches):
        hashes, found = [], []
        for batch in batches:
            grams = batch.column(0).to_pylist()
            ends = [g[-SHARED:] for g in grams]
            hashes.append(np.column_stack([spelling_hashes(x) for x in (grams, [g[:-1] for g in grams], ends, [e[:-1] for e in ends])]))
            found.append(np.column_stack([batch.column(i).to_numpy() for i in (1, 2)]).astype(float))
        if hashes:
            keys, values = zip(*_differences(np.concatenate(hashes), np.concatenate(found)))
            yield pa.RecordBatch.from_arrays([pa.array([0, 1], pa.int32()), pa.array([k.tobytes() for k in keys], pa.binary()),
                                              pa.array([v.astype("<f4").tobytes() for v in values], pa.binary())], names=["part", "keys", "differences"])

    packed = counts.repartition(before).mapInArrow(work, "part int, keys binary, differences binary").collect()
    return tuple(Spellings(np.frombuffer(b"".join(r["keys"] for r in packed if r["part"] == part), np.uint64),
                           np.frombuffer(b"".join(r["differences"] for r in packed if r["part"] == part), "<f4")) for part in (0, 1))


def score(df: DataFrame, model: ToxicityModel, text: str = "text", into: str = "score") -> DataFrame:
    """Adds the probability that each whole text is toxic; null and empty texts get that of a text without evidence."""
    return _measure(df, model, text, into, lambda m, x: [sigmoid(x @ m.weights + m.bias).tolist()])
