"""Packs tokenized documents into as few fixed-size training sequences as possible.

Packing depends only on how many pieces there are of each length, and those
counts fit in a small table whatever the size of the corpus. The plan is made
on the counts: pieces above a third of a sequence are matched greedily, at most
two to a sequence, the longest with the longest partner that fits; shorter
pieces then go, longest first, to the fullest sequence with room. Spark counts
the pieces, numbers those of equal length, and looks their places up.
"""

from __future__ import annotations

import bisect
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import session


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for counts[length] pieces of each length, as runs (length, first rank, pieces, first sequence, offset).

    The pieces of one run lie at the same offset of consecutive sequences. The
    number of runs depends on the capacity, not on the number of pieces.
    """
    runs, used = [], defaultdict(int)
    free: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left -> runs of sequences (first, how many)
    left, sequences = dict(counts), 0

    def put(length: int, n: int, first: int, room: int) -> None:
        runs.append((length, used[length], n, first, capacity - room))
        used[length] += n

    large = sorted(length for length in left if 3 * length > capacity and left[length])
    while large:
        longest = large[-1]
        n = left[longest]
        at = bisect.bisect_right(large, capacity - longest) - 1
        partner = large[at] if at >= 0 else None
        if partner is not None:
            n = max(1, n // 2) if partner == longest else min(n, left[partner])
            if partner == longest and left[longest] == 1:
                at -= 1
                partner, n = (large[at], 1) if at >= 0 else (None, 1)
        put(longest, n, sequences, capacity)
        left[longest] -= n
        room = capacity - longest
        if partner is not None:
            put(partner, n, sequences, room)
            left[partner] -= n
            room -= partner
        free[room].append((sequences, n))
        sequences += n
        large = [length for length in large if left[length]]
    rooms = sorted(room for room in free if room)
    for length in sorted((x for x in left if 3 * x <= capacity), reverse=True):
        while left[length]:
            at = bisect.bisect_left(rooms, length)
            if at == len(rooms):  # nothing has room: open as many sequences as these pieces fill
                free[capacity].append((sequences, n := -(-left[length] // (capacity // length))))
                sequences += n
                bisect.insort(rooms, capacity)
                continue
            room = rooms[at]
            first, n = free[room].pop()
            taken = min(n, left[length])
            if taken < n:
                free[room].append((first + taken, n - taken))
            if not free[room]:
                rooms.pop(at)
            put(length, taken, first, room)
            left[length] -= taken
            if room > length:
                if not free[room - length]:
                    bisect.insort(rooms, room - length)
                free[room - length].append((first, taken))
    return runs


def cut(documents: DataFrame, ids: str = "ids", capacity: int = 2048) -> DataFrame:
    """One row per piece of each document's packed ids: piece, start, length, ids_crc32.

    Only documents longer than a sequence are cut; what does not fill a whole
    sequence is their first piece. A document without ids has no piece.
    """
    n = (F.octet_length(ids) / 4).cast("long")
    first = F.when(n % capacity == 0, F.lit(capacity)).otherwise(n % capacity)
    ends = F.when(n > 0, F.sequence(first, n, F.lit(capacity).cast("long")))
    pieces = documents.withColumn("_first", first).select(
        "*", F.posexplode(ends).alias("piece", "_end"))
    start = F.greatest(F.lit(0).cast("long"), F.col("_end") - F.when(F.col("piece") == 0, F.col("_first")).otherwise(capacity))
    pieces = pieces.withColumn("start", start).withColumn("length", F.col("_end") - F.col("start"))
    own = F.substring(F.col(ids), (F.col("start") * 4 + 1).cast("int"), (F.col("length") * 4).cast("int"))
    return pieces.withColumn("ids_crc32", F.crc32(own)).drop("_first", "_end", ids)


def pack(pieces: DataFrame, capacity: int = 2048, buckets: int = 64) -> DataFrame:
    """Adds sequence_id and offset to pieces with a `length` of 1 to capacity; sequences have no gaps.

    The pieces are written once to the shared work folder, so that counting and
    placing see the same rows even if executors are lost. Pieces of one length
    are numbered bucket by bucket, in the order of their columns: a length that
    fills a third of the table still spreads over many tasks, and whole sequences,
    which are most pieces of long documents, over `buckets` times as many.
    """
    spark = pieces.sparkSession
    folder = session.work_dir(spark, "packing")
    key = F.pmod(F.xxhash64(*[c for c in pieces.columns]), F.when(F.col("length") == capacity, buckets ** 2).otherwise(buckets))
    pieces.withColumn("_bucket", key).write.parquet(folder)
    kept = spark.read.parquet(folder)
    counted = [(r["length"], r["_bucket"], r["count"]) for r in kept.groupBy("length", "_bucket").count().collect()]
    totals: dict[int, int] = defaultdict(int)
    starts = []
    for length, bucket, n in sorted(counted):
        starts.append((length, bucket, totals[length]))
        totals[length] += n
    places: dict[int, list] = defaultdict(list)
    for length, rank, n, first, offset in sorted(plan(totals, capacity)):
        places[length].append((rank, n, first, offset))
    # Each bucket of a length gets the runs that its ranks meet.
    ends = {(length, bucket): before + n for (length, bucket, before), (_, _, n) in zip(starts, sorted(counted))}
    rows = []
    for length, bucket, before in starts:
        own, end = places[length], ends[length, bucket]
        at = bisect.bisect_right(own, (before, float("inf"))) - 1
        met = []
        while at < len(own) and own[at][0] < end:
            met.append(own[at])
            at += 1
        rows.append((length, bucket, before, met))
    table = spark.createDataFrame(rows, "length long, _bucket long, _before long, _runs array<struct<rank:long,n:long,first:long,offset:long>>")
    numbered = kept.withColumn("_rank", F.row_number().over(Window.partitionBy("length", "_bucket").orderBy(*pieces.columns)) - 1)
    rank = F.col("_before") + F.col("_rank")
    run = F.element_at(F.filter("_runs", lambda r: (r["rank"] <= rank) & (rank < r["rank"] + r["n"])), 1)
    return (numbered.join(table, ["length", "_bucket"]).withColumn("_run", run)
            .withColumn("sequence_id", F.col("_run.first") + rank - F.col("_run.rank")).withColumn("offset", F.col("_run.offset"))
            .select(*pieces.columns, "sequence_id", "offset"))
