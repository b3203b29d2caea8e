"""Shared helpers for operators that look at whole texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType


#: Bytes of text that a task splits into words at a time; it bounds the memory of the word lists.
SLICE_BYTES = 2 << 20


def slices(batches: Iterable[pa.RecordBatch], column: int, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts batches so that the texts of a slice hold about max_bytes; a longer text has a slice of its own."""
    for batch in batches:
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), np.int64)
        ends = np.flatnonzero(np.diff(np.cumsum(sizes) // max_bytes)) + 1
        for start, end in zip([0, *ends], [*ends, batch.num_rows]):
            if end > start:
                yield batch.slice(start, end - start)


def append_columns(df: DataFrame, source: str, fields: list[StructField],
                   make: Callable[[], Callable[[list], list[list]]], max_bytes: int = SLICE_BYTES) -> DataFrame:
    """Adds columns that plain Python computes from one source column.

    `make` runs once per task and returns the function that turns the source
    column's values of one batch into one list per new field. All other
    columns pass through; one whose name a new field takes is replaced, as
    withColumn does. An empty table gives an empty table.
    """
    taken = {f.name.lower() for f in fields}
    passed = [i for i, f in enumerate(df.schema) if f.name.lower() not in taken]
    at = [name.lower() for name in df.columns].index(source.lower())
    schema = StructType([df.schema[i] for i in passed] + fields)
    names = [f.name for f in schema]
    kinds = [ARROW[f.dataType.simpleString()] for f in fields]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in slices(batches, at, max_bytes):
            made = work(batch.column(at).to_pylist())
            arrays = [batch.column(i) for i in passed]
            yield pa.RecordBatch.from_arrays(arrays + [pa.array(x, k) for x, k in zip(made, kinds)], names=names)

    return df.mapInArrow(run, schema)


ARROW = {"string": pa.string(), "binary": pa.binary(), "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(),
         "boolean": pa.bool_(), "array<bigint>": pa.list_(pa.int64()), "array<int>": pa.list_(pa.int32())}


class Remembered:
    """What a task has worked out per word, forgotten once the words' characters pass a bound.

    Words repeat, so most lookups hit. Forgetting only costs time: `learn`
    works a word out again when it comes back.
    """

    def __init__(self, work_out: Callable[[list[str]], list], max_chars: int = 4_000_000):
        self.work_out, self.max_chars, self.chars = work_out, max_chars, 0
        self.known: dict = {}

    def learn(self, texts: Iterable[Iterable[str]]) -> Callable:
        """Makes sure that every word of these texts has its value, and returns the lookup."""
        if self.chars > self.max_chars:
            self.known, self.chars = {}, 0
        known, new = self.known, set()
        for words in texts:
            new.update(set(words).difference(known))
        words = list(new)
        known.update(zip(words, self.work_out(words)))
        self.chars += sum(map(len, words))
        return known.__getitem__
