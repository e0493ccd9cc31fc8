"""Vectors in integer steps, as matrices of Arrow batches, and sums of arrays over all tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sums of tasks are added up by this many tasks before the rest is done where the job was started.
SUM_TASKS = 16


def steps(vector: str | Column, scale: int) -> Column:
    """Components as floor(scale * x), or null for a vector that is null or holds null or non-finite components."""
    x = F.transform(vector, lambda c: c.cast("double"))
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite, F.transform(x, lambda c: F.floor(c * scale).cast("double")))


def matrix(lists: pa.Array) -> np.ndarray:
    """Rows of a list column without nulls as a matrix; shorter vectors are filled with zeros."""
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), int(sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def integers(lists: pa.Array, width: int) -> np.ndarray:
    """Rows of a list column as integers, filled with zeros up to ``width`` components."""
    found = matrix(lists).astype(np.int64)
    return np.pad(found, ((0, 0), (0, width - found.shape[1])))


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact product of integer matrices: in floating point where no sum can reach 2**53, else in 64-bit integers."""
    if not a.size or not b.size or float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] >= 2**53:
        return a @ b
    return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)


def summed(rows: DataFrame, work: Callable[[pa.Array], np.ndarray], shape: tuple[int, ...], kind: type = np.int64) -> np.ndarray:
    """Sum of the arrays that ``work`` makes of the batches of the only column of ``rows``.

    A task holds one array, whatever it reads, and at most ``SUM_TASKS`` arrays are
    collected.
    """

    def one(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, kind)
        for batch in batches:
            total += work(batch.column(0))
        yield pa.RecordBatch.from_pydict({"task": pa.array([TaskContext.get().partitionId()], pa.int32()), "total": pa.array([total.tobytes()], pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, kind)
        for batch in batches:
            for raw in batch.column(0):
                total += np.frombuffer(raw.as_buffer(), kind).reshape(shape)
        yield pa.RecordBatch.from_pydict({"total": pa.array([total.tobytes()], pa.binary())})

    parts = rows.mapInArrow(one, "task int, total binary").repartition(SUM_TASKS, "task").select("total")
    found = [np.frombuffer(bytes(r[0]), kind).reshape(shape) for r in parts.mapInArrow(add, "total binary").collect()]
    return np.sum(found, axis=0, dtype=kind) if found else np.zeros(shape, kind)
