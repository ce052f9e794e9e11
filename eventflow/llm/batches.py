"""Small helpers for functions that work through Arrow batches of texts inside Spark tasks."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = 4 << 20, rows: int = 50_000
) -> Iterator[pa.RecordBatch]:
    """The same rows in slices whose texts hold about ``limit`` bytes; a longer text is a slice of its own.

    Working memory then follows the longest text, not the number of rows in an Arrow batch.
    """
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            end = min(end, start + rows)
            yield batch.slice(start, end - start)
            start = end


def spaced_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, each text followed by a space, and the text boundaries.

    A null text counts as empty. Text i lies between boundaries i and i + 1.
    """
    large = pa.large_binary()
    texts = pc.fill_null(texts, "").cast(large)
    joined = pc.binary_join_element_wise(texts, pa.scalar(b"", large), pa.scalar(b" ", large))
    ends = np.frombuffer(joined.buffers()[1], dtype=np.int64)[joined.offset : joined.offset + len(joined) + 1]
    data = joined.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8)[ends[0] : ends[-1]] if data else np.zeros(0, np.uint8)
    return data, ends - ends[0]


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def shared(name: str, definition: object, build: Callable[[], object]) -> object:
    """What ``build`` made for this ``definition``, once for all tasks that a Python worker runs.

    Functions reach the workers by value, so a module's own variables would start afresh in each task.
    Only the latest object of each ``name`` is kept.
    """
    held = vars(sys).setdefault("_eventflow_shared", {})
    if name not in held or held[name][0] != definition:
        held[name] = (definition, build())
    return held[name][1]
