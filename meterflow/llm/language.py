"""Language identification by segmentation-marginalised unigram models.

Each language has a probability for every piece of a fixed public vocabulary.
A word's likelihood is the sum over all ways to cut it into pieces, found by a
forward pass over its letters; a text's is the product over its words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from .batches import Remembered, append_columns
from .hashing import ODD, spelling_hashes

_LETTERS = regex.compile(r"\p{L}+")
_LONGEST_PIECE = 16
_LONGEST_RUN = 40  # a longer run of letters is counted and scored in parts
_ONE = np.uint64(1)


@dataclass
class LanguageModel:
    languages: list[str]
    pieces: dict[str, int]
    log_p: np.ndarray  # piece x language; the last row is for a letter outside the vocabulary

    def __post_init__(self):
        keys = spelling_hashes(list(self.pieces))
        order = np.argsort(keys)
        self.keys, self.rows = keys[order], np.array(list(self.pieces.values()), np.int64)[order]

    def word_scores(self, words: list[str]) -> list[bytes]:
        """Per word, the log-likelihood in each language as packed doubles; nothing for words without a letter."""
        runs = [[run[i:i + _LONGEST_RUN] for run in _LETTERS.findall(w) for i in range(0, len(run), _LONGEST_RUN)] for w in words]
        index = {run: i for i, run in enumerate({run for own in runs for run in own})}
        sizes, packed = np.array([len(own) for own in runs], np.int64), [b""] * len(words)
        if index:
            value, filled = self._forward(list(index)), np.flatnonzero(sizes)
            starts = (np.cumsum(sizes) - sizes)[filled]
            for at, total in zip(filled.tolist(), np.add.reduceat(value[[index[run] for own in runs for run in own]], starts)):
                packed[at] = total.tobytes()
        return packed

    def _forward(self, runs: list[str]) -> np.ndarray:
        out = np.zeros((len(runs), len(self.languages)))
        p = np.vstack([np.exp(self.log_p), np.zeros(len(self.languages))])
        by_length: dict[int, list[int]] = {}
        for i, run in enumerate(runs):
            by_length.setdefault(len(run) + 1, []).append(i)
        for n, at in by_length.items():
            found = self._pieces_at(["▁" + runs[i] for i in at], len(p) - 1)
            ahead = np.zeros((n + 1, len(at), len(self.languages)))
            ahead[0] = 1.0
            scale = np.zeros(out[at].shape)
            for end in range(1, n + 1):
                for start in range(max(0, end - _LONGEST_PIECE), end):
                    ahead[end] += ahead[start] * p[found[end - start - 1][start]]
                if end % 8 == 0:  # keep the numbers in range
                    peak = ahead[end].copy()
                    ahead[max(0, end - _LONGEST_PIECE):end + 1] /= peak
                    scale += np.log(peak)
            out[at] = np.log(ahead[n]) + scale
        return out

    def _pieces_at(self, words: list[str], none: int) -> list[np.ndarray]:
        """For words of one length and each piece length: the row of the piece at each place of each word.

        Where no piece fits, the row is `none`, or the one before it for a single letter.
        """
        codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), -1).T + _ONE
        found, spelled = [], np.zeros(codes.shape, np.uint64)
        for length in range(1, min(_LONGEST_PIECE, len(codes)) + 1):
            spelled = spelled[:len(codes) - length + 1] * ODD + codes[length - 1:]
            rows = np.full(spelled.shape, none - 1 if length == 1 else none)
            if len(self.keys):
                at = np.minimum(np.searchsorted(self.keys, spelled), len(self.keys) - 1)
                rows = np.where(self.keys[at] == spelled, self.rows[at], rows)
            found.append(rows)
        return found


def train(labelled: DataFrame, vocabulary: list[str], text: str = "text", lang: str = "lang", max_rows: int = 2000,
          smoothing: float = 0.1) -> LanguageModel:
    """Piece probabilities per language, from at most max_rows rows of each, chosen by a hash of their text.

    Every place of a word where a piece fits adds to the piece's count, weighted
    so that longer pieces count for the letters they explain. Rows with a null
    text or language are left out.
    """
    spark = labelled.sparkSession
    rows = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(F.col(text).alias("text"), F.col(lang).alias("lang"), F.xxhash64(text).alias("h"))
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    share = spark.createDataFrame([(k, min(1.0, max_rows / n)) for k, n in sizes.items()], "lang string, share double")
    rows = rows.join(F.broadcast(share), "lang").where(F.pmod("h", F.lit(1000003)) < F.col("share") * 1000003)
    runs = rows.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("run")).where("run <> ''")
    part = F.explode(F.sequence(F.lit(1), F.length("run"), F.lit(_LONGEST_RUN)))
    words = (runs.select("lang", "run", part.alias("at"))
             .groupBy("lang", F.concat(F.lit("▁"), F.substring(F.col("run"), F.col("at"), F.lit(_LONGEST_RUN))).alias("w")).count())
    known = {piece: i for i, piece in enumerate(vocabulary) if piece and len(piece) <= _LONGEST_PIECE}
    column = {language: i for i, language in enumerate(languages)}
    by_length: dict[int, list[tuple]] = {}
    for row in words.toLocalIterator():
        by_length.setdefault(len(row["w"]), []).append((row["w"], row["count"], column[row["lang"]]))
    finder, none = LanguageModel(languages, known, np.zeros(0)), len(vocabulary) + 2
    counts = np.zeros((none + 1, max(1, len(languages))))
    for n, rows in by_length.items():
        spelled, times, spoken = zip(*rows)
        for length, found in enumerate(finder._pieces_at(spelled, none), 1):
            np.add.at(counts, (found, np.array(spoken)), np.array(times) * length / n)
    counts = counts[:-2]
    p = (counts + smoothing) / (counts + smoothing).sum(axis=0)
    return LanguageModel(languages, known, np.log(p))


def identify(df: DataFrame, model: LanguageModel, text: str = "text", into: str = "lang_pred", score: str = "score") -> DataFrame:
    """Adds the likeliest language of each whole text and its probability; `und` and 0 if the text is null or has no letter."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    def make():
        model = shared.value
        known = Remembered(model.word_scores)

        def work(texts: list) -> list[list]:
            split = [(t or "").lower().split() for t in texts]
            value = known.learn(split)
            languages, scores = [], []
            for words in split:
                own = b"".join(map(value, words))
                if not own:
                    languages.append("und")
                    scores.append(0.0)
                    continue
                total = np.frombuffer(own).reshape(-1, len(model.languages)).sum(axis=0)
                best = int(total.argmax())
                languages.append(model.languages[best])
                scores.append(float(1 / np.exp(total - total[best]).sum()))
            return [languages, scores]
        return work

    return append_columns(df, text, [StructField(into, StringType()), StructField(score, DoubleType())], make)
