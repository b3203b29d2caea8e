"""A Merkle manifest of a dataset: one digest for all of it, and a proof for every row.

The rows of a group, in a given order, are the leaves of the group's tree;
every three consecutive nodes have a parent whose digest is the SHA-256 of
theirs, up to one node. The groups' tops are the leaves of one more tree.

Trees are worked through by time-forward processing. Nodes are labelled by
level and place; a priority queue ordered by label hands each digest to the
parent, and a sweep in the reverse order hands every node the part of its
proof that lies above it. A task holds BLOCK leaves and the nodes over them.
Between blocks Spark's sorted shuffle is the queue: blocks send up their top
and get the proof above it back, so a tree of any size, and a group that
holds most rows, spreads over all tasks.

Rows with equal order columns take places by their digests. A null group is
a group of its own, ordered first. An empty table gives an empty manifest.
"""

from __future__ import annotations

import hashlib
import heapq
import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RUN = 3
BLOCK_LEVELS = 6
BLOCK = RUN ** BLOCK_LEVELS
PATH = "array<struct<before: string, after: string>>"

_PAIR = pa.struct([("before", pa.string()), ("after", pa.string())])


def leaf_digest(*columns: str | Column) -> Column:
    """SHA-256 of the values in order, each as `<UTF-8 bytes>:<value>`, or `-` for null."""
    def framed(c):
        text = (F.col(c) if isinstance(c, str) else c).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(framed, columns)), 256)


def fold(leaf: str | Column, path: str | Column) -> Column:
    """The root that a leaf's digest leads to by the siblings in its proof."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, start, lambda below, step: F.sha2(F.concat(step["before"], below, step["after"]), 256))


def proof_digest(path: str | Column) -> Column:
    """SHA-256 of all siblings in a proof, from the leaf upwards."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def levels_over(nodes: int) -> int:
    """How many levels of parents `nodes` nodes have."""
    levels = 0
    while nodes > 1:
        nodes, levels = -(-nodes // RUN), levels + 1
    return levels


def sweep_up(digests: list[str], levels: int) -> list[list[str]]:
    """The digests of every level over the given nodes, these included."""
    made = [digests] + [[] for _ in range(levels)]
    queue = [(1, place // RUN, place, digest) for place, digest in enumerate(digests)] if levels else []
    while queue:
        level, place = queue[0][:2]
        children = []
        while queue and queue[0][:2] == (level, place):
            children.append(heapq.heappop(queue)[3])
        digest = hashlib.sha256("".join(children).encode()).hexdigest()
        made[level].append(digest)
        if level < levels:
            heapq.heappush(queue, (level + 1, place // RUN, place, digest))
    return made


def sweep_down(made: list[list[str]], above: list[tuple[str, str]]) -> list[list[tuple[str, str]]]:
    """For every node of the lowest level, its siblings on each level up to the top, then `above`."""
    proofs: list = [None] * len(made[0])
    queue = [(1 - len(made), 0, None)]
    while queue:
        level, place, proof = heapq.heappop(queue)
        if not level:
            proofs[-place] = proof
            continue
        below, first = made[-level - 1], -place * RUN
        children = below[first:first + RUN]
        for i in range(len(children)):
            step = ("".join(children[:i]), "".join(children[i + 1:]))
            heapq.heappush(queue, (level + 1, -first - i, (step, proof)))
    out = []
    for proof in proofs:
        steps = []
        while proof is not None:
            step, proof = proof
            steps.append(step)
        out.append(steps + above)
    return out


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """The rows of each block, from batches sorted by block.

    A row is (its batch, its index there, (group, block, place, size, digest)).
    """
    def rows():
        for batch in batches:
            for i, row in enumerate(zip(*(batch.column(c).to_pylist() for c in range(5)))):
                yield batch, i, row
    for _, block in itertools.groupby(rows(), key=lambda r: r[2][:2]):
        yield list(block)


def _chunks(blocks: Iterator[list[tuple]], rows: int = 4 * BLOCK) -> Iterator[list[list[tuple]]]:
    """Several small blocks at a time, so that a batch of results is worth sending."""
    held, n = [], 0
    for block in blocks:
        held.append(block)
        n += len(block)
        if n >= rows:
            yield held
            held, n = [], 0
    if held:
        yield held


def _numbered(nodes: DataFrame, order: list[str], store: str) -> DataFrame:
    """Nodes with their place among those of their group, and the group's size, kept in `store`."""
    keys = ["group", *order, "digest"]
    spread = nodes.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id())
    spread.write.parquet(store)
    spread = nodes.sparkSession.read.parquet(store).withColumn("part", F.shiftright("at", 33))
    runs = spread.groupBy("group", "part").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    before = Window.partitionBy("group").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(F.col("group").alias("of"), F.col("part").alias("in"), "first",
                       F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"),
                       F.sum("rows").over(Window.partitionBy("group")).alias("size"))
    placed = spread.join(runs, F.col("group").eqNullSafe(F.col("of")) & (F.col("part") == F.col("in")))
    return placed.select("group", (F.col("at") - F.col("first") + F.col("before")).alias("place"), "size", "digest", "row")


def _by_block(rows: DataFrame) -> DataFrame:
    return rows.repartition("group", "block").sortWithinPartitions("group", "block", "place")


def _climb(nodes: DataFrame) -> DataFrame:
    """One node for every block of nodes."""
    def run(batches):
        for blocks in _chunks(_blocks(batches)):
            made = []
            for block in blocks:
                group, place, _, size, _ = block[0][2]
                levels = sweep_up([row[4] for _, _, row in block], min(BLOCK_LEVELS, levels_over(size)))
                made.append((group, place, -(-size // BLOCK), levels[-1][0]))
            columns = [pa.array(c, t) for c, t in zip(zip(*made), (pa.string(), pa.int64(), pa.int64(), pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, ["group", "place", "size", "digest"])

    rows = nodes.select("group", F.floor(F.col("place") / BLOCK).alias("block"), "place", "size", "digest")
    return _by_block(rows).mapInArrow(run, "group string, place long, size long, digest string")


def _rounds(nodes: DataFrame, store: str) -> list[DataFrame]:
    """The nodes, the tops of their blocks, the tops of blocks of those, and so on to one node a group."""
    rounds, left = [nodes], nodes.agg(F.max("size")).first()[0] or 1
    while len(rounds) == 1 or left > 1:
        _climb(rounds[-1]).write.parquet(f"{store}-{len(rounds)}")
        rounds.append(nodes.sparkSession.read.parquet(f"{store}-{len(rounds)}"))
        left = -(-left // BLOCK)
    return rounds


def _descend(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """Nodes with the proofs that lie above them; `above` has the proof of each block's top, and heads to pass on."""
    has_row = "row" in nodes.columns
    rows = nodes.select("group", F.floor(F.col("place") / BLOCK).alias("block"), "place", "size", "digest",
                        *["row"] * has_row, F.lit(None).cast(PATH).alias("path"), F.lit(None).cast("array<string>").alias("heads"))
    tops = above.select("group", F.col("place").alias("block"), F.lit(-1).cast("long").alias("place"), "path", "heads")
    rows = _by_block(rows.unionByName(tops, allowMissingColumns=True))
    at = rows.columns.index
    kept = ["group", "place", *["row"] * has_row]

    def run(batches):
        for blocks in _chunks(_blocks(batches)):
            steps, ends, heads, slices = [], [0], [], []
            for (top, t, _), *leaves in blocks:
                over = [(s["before"], s["after"]) for s in top.column(at("path"))[t].as_py()]
                size = leaves[0][2][3]
                made = sweep_up([row[4] for _, _, row in leaves], min(BLOCK_LEVELS, levels_over(size)))
                for proof in sweep_down(made, over):
                    steps.extend(proof)
                    ends.append(len(steps))
                heads.extend([top.column(at("heads"))[t].as_py()] * len(leaves))
                for _, part in itertools.groupby(leaves, key=lambda r: id(r[0])):
                    part = list(part)
                    slices.append(part[0][0].slice(part[0][1], len(part)).select(kept))
            before, after = (pa.array([s[k] for s in steps], pa.string()) for k in (0, 1))
            path = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays([before, after], fields=list(_PAIR)))
            columns = [pa.concat_arrays([s.column(c) for s in slices]) for c in range(len(kept))]
            yield pa.RecordBatch.from_arrays([*columns, path, pa.array(heads, pa.list_(pa.string()))], [*kept, "path", "heads"])

    schema = rows.select(*kept, "path", "heads").schema
    return rows.mapInArrow(run, schema)


def prove(leaves: DataFrame, group: str, order: str, digest: str, store: str) -> DataFrame:
    """Adds to every row its proof `path`, its group's `subroot` and the `root` of all groups.

    `digest` names the column with the rows' leaf digests, `store` a new folder
    that all executors share. Leaves of a group ascend by `order`. Columns of
    the input that have one of the new names are replaced.
    """
    new = ("path", "subroot", "root")
    row = F.struct(*[F.col(f"`{c}`") for c in leaves.columns if c.lower() not in new])
    # Dealing leaves out in order reads them twice; once kept, their digests needn't be worked out again.
    leaves.select(F.col(group).cast("string").alias("group"), F.col(order).alias("key"), F.col(digest).alias("digest"),
                  row.alias("row")).write.parquet(f"{store}/digests")
    nodes = _numbered(leaves.sparkSession.read.parquet(f"{store}/digests"), ["key"], f"{store}/leaves")
    rounds = _rounds(nodes, f"{store}/nodes")
    groups = rounds[-1].select(F.lit("").alias("group"), F.col("group").alias("key"), "digest", F.struct("group", "digest").alias("row"))
    top_rounds = _rounds(_numbered(groups, ["key"], f"{store}/groups"), f"{store}/group-nodes")

    above = top_rounds[-1].select("group", "place", F.array().cast(PATH).alias("path"), F.array("digest").alias("heads"))
    for nodes in reversed(top_rounds[:-1]):
        above = _descend(nodes, above)
    above = above.select("row.group", F.lit(0).cast("long").alias("place"), "path", F.concat(F.array("row.digest"), "heads").alias("heads"))
    for nodes in reversed(rounds[:-1]):
        above = _descend(nodes, above)
    return above.select("row.*", "path", F.col("heads")[0].alias("subroot"), F.col("heads")[1].alias("root"))
