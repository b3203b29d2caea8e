"""Near-duplicate documents by BagMinHash signatures, banding and an exact check of each link.

A document is the multiset of its five-word shingles. Every shingle runs Poisson
processes over its weight, one per doubling of the weight; a point counts if its
place on the weight axis lies below the shingle's count, and each register of the
signature keeps the earliest point it gets. Two registers are equal with the
probability of the weighted Jaccard similarity, and a process ends as soon as its
next point comes too late for every register.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField

from .. import session
from .batches import append_columns, slices
from .hashing import ODD, letters_of, mix, word_hashes

SHINGLE = 5
#: How many standard errors below the threshold a pair's estimated similarity may lie before the pair is given up.
MARGIN = 5
_LETTER = r"\w"


def shingles(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of a text's word hashes and how often each occurs; fewer than five words are one shingle."""
    if not len(hashes):
        return hashes, np.zeros(0, np.int64)
    n, rolled = min(SHINGLE, len(hashes)), np.zeros(max(1, len(hashes) - SHINGLE + 1), np.uint64)
    for i in range(n):
        rolled = mix(rolled * ODD + hashes[i:i + len(rolled)])
    return np.unique(rolled, return_counts=True)


def signatures(multisets: list[tuple[np.ndarray, np.ndarray]], registers: int) -> np.ndarray:
    """The BagMinHash registers of multisets with whole-number weights, one row each; those of an empty one are infinite."""
    first = np.full((len(multisets), registers), np.inf)
    if not multisets:
        return first
    owner = np.repeat(np.arange(len(multisets)), [len(items) for items, _ in multisets])
    items, weights = (np.concatenate(column) for column in zip(*multisets))
    for level in range(int(weights.max(initial=0)).bit_length()):
        chosen = weights >= 1 << level
        own, w, time = owner[chosen], weights[chosen], np.zeros(int(chosen.sum()))
        state = mix(mix(items[chosen]) + np.uint64((level + 1) * int(ODD) % (1 << 64)))
        while len(state):
            state = mix(state + ODD)
            time = time - np.log(((state >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)) / (1 << level)
            early = time < first.max(axis=1)[own]
            own, state, time, w = own[early], state[early], time[early], w[early]
            draw = mix(state ^ ODD)
            below = ((1 << level) + (draw >> np.uint64(32)).astype(np.int64) % (1 << level)) <= w
            register = ((draw & np.uint64(0xFFFFFFFF)) % np.uint64(registers)).astype(np.int64)
            np.minimum.at(first.reshape(-1), (own * registers + register)[below], time[below])
    return first


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two multisets."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][i], b[1][j]).sum()
    return float(shared / max(1, a[1].sum() + b[1].sum() - shared))


def multisets(texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Each text's distinct shingles and their counts."""
    return [shingles(own) for own in word_hashes([(t or "").lower() for t in texts], letters_of(_LETTER))]


def _promising(pairs: DataFrame, sketches: DataFrame, threshold: float, registers: int) -> DataFrame:
    """The pairs (a, b) that their sketches, one byte of each register, do not show to be far below the threshold.

    The share of equal bytes estimates the similarity from above. At MARGIN standard
    errors, a pair in a million that lies exactly at the threshold is lost.
    """
    joined = (pairs.join(sketches.select(F.col("id").alias("a"), F.col("sketch").alias("sketch_a")), "a")
              .join(sketches.select(F.col("id").alias("b"), F.col("sketch").alias("sketch_b")), "b"))
    least = registers * threshold - MARGIN * (registers * threshold * (1 - threshold)) ** 0.5

    def check(batches):
        for batch in batches:
            a, b = (np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, registers) for column in batch.columns[2:])
            yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).filter(pa.array((a == b).sum(axis=1) >= least))

    return joined.select("a", "b", "sketch_a", "sketch_b").mapInArrow(check, "a long, b long")


def _verified(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    joined = (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
              .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b"))

    def check(batches):
        for part in slices(batches, 2):
            a, b, text_a, text_b = part.columns
            same = [similarity(x, y) >= threshold for x, y in zip(multisets(text_a.to_pylist()), multisets(text_b.to_pylist()))]
            yield pa.RecordBatch.from_arrays([a, b], names=["a", "b"]).filter(pa.array(same, pa.bool_()))

    return joined.select("a", "b", "text_a", "text_b").mapInArrow(check, "a long, b long")


def _elements(texts: list[str | None]) -> list[list[np.ndarray]]:
    """Per text, one number for each shingle and each of its repeats: the overlap of two multisets is that of these sets."""
    out = []
    for items, counts in multisets(texts):
        repeat = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        out.append(mix(np.repeat(items, counts) + repeat.astype(np.uint64) * ODD).view(np.int64))
    return [out]


def _overlapping(texts: DataFrame, threshold: float, folder: str) -> DataFrame:
    """Every pair (a, b) of texts (id, class_id, text) of different classes that can overlap by the threshold.

    Texts put their elements in one order, the rarest first. From the first
    element that a pair shares, both must have as many elements left as the
    threshold asks them to share. So only the first few elements of each text
    are joined, fewer still for the shorter of the two, and what a large family
    has in common hardly ever is among them. An element's largest class is not
    joined with itself.
    """
    spark, slack = texts.sparkSession, 1e-6
    append_columns(texts, "text", [StructField("elements", ArrayType(LongType()))], lambda: _elements).drop("text").write.parquet(f"{folder}/elements")
    single = spark.read.parquet(f"{folder}/elements").select("id", "class_id", F.size("elements").alias("size"), F.explode("elements").alias("element"))
    common = single.groupBy("element").agg(F.count("*").alias("n")).where("n > 1")
    ordered = single.join(common, "element").groupBy("id", "class_id", "size").agg(F.sort_array(F.collect_list(F.struct("n", "element"))).alias("own"))
    (ordered.select("id", "class_id", "size", F.size("own").alias("shared"), F.posexplode("own").alias("at", "own"))
     .select("id", "class_id", "size", (F.col("shared") - F.col("at")).alias("left"), "own.element")
     .where(F.col("left") >= threshold * F.col("size") - slack).write.parquet(f"{folder}/prefixes"))
    prefixes = spark.read.parquet(f"{folder}/prefixes")
    largest = (prefixes.groupBy("element", "class_id").agg(F.count("*").alias("n")).groupBy("element")
               .agg(F.max(F.struct("n", "class_id"))["class_id"].alias("main"), F.count("*").alias("classes")).where("classes > 1"))
    placed = prefixes.join(largest, "element").select("element", "id", "class_id", "size", "left", (F.col("class_id") == F.col("main")).alias("main"))
    share = threshold / (1 + threshold)
    shorter, longer = placed.where(F.col("left") >= 2 * share * F.col("size") - slack).alias("x"), placed.alias("y")
    fits = ((F.col("x.element") == F.col("y.element")) & (F.col("x.class_id") != F.col("y.class_id")) & (F.col("x.size") <= F.col("y.size"))
            & (F.least("x.left", "y.left") >= share * (F.col("x.size") + F.col("y.size")) - slack))
    pairs = shorter.where("NOT main").join(longer, fits).select("x.id", "y.id").union(
        shorter.where("main").join(longer.where("NOT main"), fits).select("x.id", "y.id")).toDF("x", "y")
    return pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(id, class_id) of every node of an edge table (a, b); class_id is the smallest id that links lead to.

    Labels spread to neighbours and then jump to their own label's label, so
    long chains take few rounds. Each round is written to the shared work folder.
    """
    spark, folder = edges.sparkSession, session.work_dir(edges.sparkSession, "components")
    edges.select("a", "b").union(edges.select("b", "a")).distinct().write.parquet(f"{folder}/edges")
    both = spark.read.parquet(f"{folder}/edges")
    labels, turn = both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("a")).alias("class_id")), 0
    while True:
        labels.write.parquet(f"{folder}/{turn}")
        labels = spark.read.parquet(f"{folder}/{turn}")
        near = both.join(labels, both.b == labels.id).groupBy("a").agg(F.min("class_id").alias("near"))
        spread = labels.join(near, labels.id == near.a).select("id", "class_id", F.least("class_id", "near").alias("new"))
        if turn and spread.where("new < class_id").isEmpty():
            return labels
        up = labels.select(F.col("id").alias("new"), F.col("class_id").alias("further"))
        labels = spread.join(up, "new").select("id", F.least("new", "further").alias("class_id"))
        turn += 1


def _nodes(signed: DataFrame) -> DataFrame:
    """(key, id, row_id) of every distinct text: a number of its own, and the smallest id of a row that holds it.

    The number is the smallest id that names this text only. A text without such
    an id gets one from 2**62 up, made from its key.
    """
    unclear = (signed.where("id IS NOT NULL").groupBy("id").agg(F.min("key").alias("low"), F.max("key").alias("high"))
               .where("low < high").select("id", F.lit(True).alias("unclear")))
    own = F.when(F.col("unclear").isNull(), F.col("id"))
    return (signed.select("id", "key").join(unclear, "id", "left").groupBy("key")
            .agg(F.min(own).alias("own"), F.min(F.coalesce("id", F.lit(0))).alias("row_id"))
            .select("key", F.coalesce("own", F.shiftrightunsigned(F.xxhash64("key"), 2) + (1 << 62)).alias("id"), "row_id"))


def near_duplicates(df: DataFrame, id: str = "doc_id", text: str = "text", threshold: float = 0.8, bands: int = 25, rows: int = 7) -> DataFrame:
    """One row per document: id, class_id, text_md5 and first.

    class_id is the smallest id of the group of near copies (the document's own
    if it has none), and first tells whether the row holds the text that stands
    for the group. Every row counts, with or without an id. An id that names
    several texts names no group; a group of only such ids, or of null ids, gets a
    class_id from 2**62 up, made from its text. Rows that repeat both id and text
    are alike in all columns.

    Equal texts are reduced to one before anything else. Texts that share a band
    are compared with the text that shares most bands with others there, and,
    where they also share the next band, with one more chosen by a hash. That
    joins most groups at little cost, however large they are. Where it leaves
    several classes in one band, every pair of them that can reach the threshold
    is compared too, so no link between texts that share a band is missed. Only
    pairs whose multisets overlap by the threshold are linked. Ids are whole
    numbers. Null and empty texts are equal; texts without a word have no near
    copies but equal ones.
    """
    spark, folder = df.sparkSession, session.work_dir(df.sparkSession, "near_duplicates")
    docs = df.select(F.col(id).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("key", F.unhex(F.md5("text")))

    def sign(texts: list) -> list[list]:
        found = multisets(texts)
        registers = signatures(found, bands * rows).reshape(len(texts), bands, rows)
        sketches = (mix(registers.view(np.uint64)) & np.uint64(255)).astype(np.uint8)
        return [[[xxhash.xxh3_64_intdigest(r.tobytes(), seed=i) - (1 << 63) for i, r in enumerate(own)] if len(items) else []
                 for (items, _), own in zip(found, registers)], [own.tobytes() for own in sketches]]

    append_columns(docs, "text", [StructField("bands", ArrayType(LongType())), StructField("sketch", BinaryType())],
                   lambda: sign).drop("text").write.parquet(f"{folder}/signatures")
    signed = spark.read.parquet(f"{folder}/signatures")
    _nodes(signed).write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")
    one_row = signed.withColumn("row_id", F.coalesce("id", F.lit(0))).drop("id").join(nodes, ["key", "row_id"])
    distinct = one_row.select("id", "bands", "sketch").dropDuplicates(["id"])
    placed = distinct.select("id", "bands", F.posexplode("bands").alias("at", "bucket")).select(
        "id", "bucket", F.element_at("bands", (F.col("at") + 1) % bands + 1).alias("next"))
    shared = placed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    placed.join(shared, "bucket").write.parquet(f"{folder}/buckets")
    placed = spark.read.parquet(f"{folder}/buckets")
    central = placed.groupBy("id").agg(F.sum("n").alias("ties"))
    leaders = placed.join(central, "id").groupBy("bucket").agg(F.max(F.struct("ties", "id"))["id"].alias("a"))
    others = placed.groupBy("bucket", "next").agg(F.min(F.struct(F.xxhash64("id", "bucket"), "id"))["id"].alias("a"))
    pairs = placed.join(leaders, "bucket").select("a", F.col("id").alias("b")).union(
        placed.join(others, ["bucket", "next"]).select("a", F.col("id").alias("b"))).where("a <> b")
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    sketches = distinct.select("id", "sketch")
    _promising(pairs, sketches, threshold, bands * rows).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    linked = components(_verified(pairs, _texts(docs, nodes, pairs, f"{folder}/texts"), threshold))
    grouped = placed.where("n > 2").join(linked, "id", "left").select("id", "bucket", F.coalesce("class_id", "id").alias("class_id"))
    divided = grouped.groupBy("bucket").agg(F.min("class_id").alias("low"), F.max("class_id").alias("high")).where("low < high")
    apart = grouped.join(divided, "bucket", "left_semi").select("id", "class_id").distinct()
    apart.write.parquet(f"{folder}/apart")
    apart = spark.read.parquet(f"{folder}/apart")
    crowded = _texts(docs, nodes, apart.select(F.col("id").alias("a"), F.col("id").alias("b")), f"{folder}/crowded")
    _promising(_overlapping(crowded.join(apart, "id"), threshold, folder), sketches, threshold, bands * rows).write.parquet(f"{folder}/more_pairs")
    more = spark.read.parquet(f"{folder}/more_pairs")
    more = _verified(more, crowded, threshold)
    joined = components(more.join(apart.toDF("a", "class_a"), "a").join(apart.toDF("b", "class_b"), "b").select(
        F.col("class_a").alias("a"), F.col("class_b").alias("b")))
    linked = (linked.select("id", "class_id").union(apart.join(linked, "id", "left_anti").select("id", "class_id"))
              .join(joined.toDF("class_id", "wider"), "class_id", "left").select("id", F.coalesce("wider", "class_id").alias("class_id")))
    classes = nodes.join(linked, "id", "left").select("key", "row_id", "id", F.coalesce("class_id", "id").alias("class_id"))
    first = (F.col("node") == F.col("class_id")) & (F.coalesce("id", F.lit(0)) == F.col("row_id"))
    return signed.select("id", "key").join(classes.withColumnRenamed("id", "node"), "key").select(
        F.col("id").alias(id), "class_id", F.lower(F.hex("key")).alias("text_md5"), first.alias("first"))


def _texts(docs: DataFrame, nodes: DataFrame, pairs: DataFrame, path: str) -> DataFrame:
    """(id, text) of the distinct texts that pairs (a, b) name, each once, however many documents hold it.

    They are written to `path`, as each use would otherwise shuffle all documents again.
    """
    wanted = nodes.join(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct(), "id")
    (docs.withColumn("row_id", F.coalesce("id", F.lit(0))).drop("id").join(wanted, ["key", "row_id"])
     .dropDuplicates(["key", "row_id"]).select("id", "text").write.parquet(path))
    return docs.sparkSession.read.parquet(path)
