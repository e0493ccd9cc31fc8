"""Exact top-k search by inner product, with a uniform threshold in three phases.

A score is the sum of partial scores over slices of the vector.  First every block
of vectors gives, for each query, the best entries of each slice; the k-th best full
score among them is a safe cutoff, sent along with the query.  The second phase scores
all slices but the last, and collects the entries that can still reach the cutoff: the
last slice adds at most the product of its lengths.  The third scores the last slice
for those alone and ranks them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.runtime import cut_lineage
from meridian.sources.tables import read_table

SLICES = 4
#: Queries and vectors of a block; a task scores ``AT_ONCE`` queries of a block at a time.
QUERY_BLOCK = 4096
ROW_BLOCK = 4096
AT_ONCE = 512
#: Pairs of one query and one vector that are scored at a time.
PAIRS = 1 << 17
#: Bounds are real numbers; this much of them makes up for their rounding.
SLACK = 1e-9
SALTS = 24


def whole_vectors(vectors: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """``id, v`` with components floor(scale * x); vectors that are null or hold null or non-finite values are left out."""
    x = F.transform(F.col(vector), lambda c: c.cast("double"))
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    floors = F.transform(x, lambda c: F.floor(c * scale).cast("double"))
    return vectors.where(F.col(vector).isNotNull() & finite).select(F.col(key).cast("long").alias("id"), floors.alias("v"))


def _matrix(lists: pa.Array) -> np.ndarray:
    """Rows of a list column as a matrix; shorter vectors are filled with zeros."""
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), int(sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def _packed(rows: DataFrame, size: int) -> DataFrame:
    """Rows ``id, low, v`` gathered into blocks of at most ``size`` by the task that reads them; ``part`` numbers the task."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for batch in batches:
            for start in range(0, len(batch), size):
                ids, low, v = batch.slice(start, size).columns
                yield pa.RecordBatch.from_pydict(
                    {"part": pa.array([part], pa.int32()), "ids": [ids.to_numpy().tobytes()], "low": [low.to_numpy().tobytes()], "data": [_matrix(v).tobytes()]}
                )

    return rows.select("id", "low", "v").mapInArrow(pack, "part int, ids binary, low binary, data binary")


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest finite scores of each row, ties to the smaller id."""
    bar = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] > k else np.full(len(scores), -np.inf)
    row, column = np.nonzero((scores >= bar[:, None]) & (scores > -np.inf))
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    return row[rank < k], column[rank < k]


def _pair_scores(q: np.ndarray, v: np.ndarray, row: np.ndarray, column: np.ndarray) -> np.ndarray:
    """Inner product of row ``row[i]`` of ``q`` and row ``column[i]`` of ``v`` for each ``i``."""
    parts = [np.einsum("ij,ij->i", q[row[i : i + PAIRS]], v[column[i : i + PAIRS]]) for i in range(0, len(row), PAIRS)]
    return np.concatenate(parts) if parts else np.zeros(0)


def _local_lists(q: np.ndarray, v: np.ndarray, cuts: np.ndarray, other: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """First phase: the best entries of each slice, and their full scores."""
    seen = np.zeros(other.shape, bool)
    for a, b in zip(cuts[:-1], cuts[1:]):
        seen[_best(np.where(other, q[:, a:b] @ v[:, a:b].T, -np.inf), ids, k)] = True
    row, column = np.nonzero(seen)
    return row, column, _pair_scores(q, v, row, column)


def _above_cutoff(q: np.ndarray, v: np.ndarray, cuts: np.ndarray, other: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, ...]:
    """Second phase: entries that can reach the query's cutoff ``low``, and their scores without the last slice."""
    last = cuts[-2]
    known = q[:, :last] @ v[:, :last].T
    most = np.outer(np.linalg.norm(q[:, last:], axis=1), np.linalg.norm(v[:, last:], axis=1)) * (1 + SLACK)
    row, column = np.nonzero(other & (known + most >= low[:, None]))
    return row, column, known[row, column]


def _meet(queries: DataFrame, blocks: DataFrame, parts: int, k: int, collect: bool) -> DataFrame:
    """``query_id, vec_id, score`` of the entries that each block of vectors gives for each block of queries.

    Without ``collect`` these are the local lists of the first phase, else what the
    second and third phase leave.
    """

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for all_ids, all_low, q_data, ids, data in (tuple(c[i].as_py() for c in b.columns) for b in batches for i in range(len(b))):
            all_ids, all_low, ids = np.frombuffer(all_ids, np.int64), np.frombuffer(all_low), np.frombuffer(ids, np.int64)
            all_q, v = np.frombuffer(q_data).reshape(len(all_ids), -1), np.frombuffer(data).reshape(len(ids), -1)
            width = min(all_q.shape[1], v.shape[1])
            cuts, v = np.linspace(0, width, SLICES + 1).astype(int), v[:, :width]
            for start in range(0, len(all_ids), AT_ONCE):
                q_ids, low, q = (x[start : start + AT_ONCE] for x in (all_ids, all_low, all_q[:, :width]))
                other = q_ids[:, None] != ids
                if collect:
                    row, column, known = _above_cutoff(q, v, cuts, other, low)
                    score = known + _pair_scores(q[:, cuts[-2] :], v[:, cuts[-2] :], row, column)
                    kept = score >= low[row]
                    row, column, score = row[kept], column[kept], score[kept]
                else:
                    row, column, score = _local_lists(q, v, cuts, other, ids, k)
                order = np.lexsort((ids[column], -score, row))
                row, column, score = row[order], column[order], score[order]
                first = np.arange(len(row)) - np.searchsorted(row, row) < k
                found = {"query_id": q_ids[row[first]], "vec_id": ids[column[first]], "score": score[first].astype(np.int64)}
                yield pa.RecordBatch.from_pydict(found)

    # every block of vectors goes to one of several copies of each query block, so the pairs spread over many tasks
    spread = queries.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    spread = spread.select("part", "salt", F.col("ids").alias("q_ids"), F.col("low").alias("q_low"), F.col("data").alias("q_data"))
    rows = blocks.select(F.pmod(F.xxhash64("ids"), F.lit(SALTS)).cast("int").alias("salt"), "ids", "data")
    rows = rows.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    pairs = rows.join(spread, ["part", "salt"]).select("q_ids", "q_low", "q_data", "ids", "data")
    return pairs.mapInArrow(entries, "query_id long, vec_id long, score long")


def _ranked(entries: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return entries.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "embedding", scale: int = 256) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors of highest inner product with each query.

    Components count as floor(scale * x).  Vectors that are null or hold null or
    non-finite components take no part.  A query never finds rows of its own id;
    ties go to the smaller id.  Of several query rows with one id, one is used.
    Missing components of a shorter vector count as 0.  Scores are exact below 2**53.
    """
    unbounded = F.lit(float("-inf"))
    asked = cut_lineage(whole_vectors(queries, key, vector, scale).dropDuplicates(["id"]).withColumn("low", unbounded))
    parts = max(1, -(-asked.count() // QUERY_BLOCK))
    blocks = cut_lineage(_packed(whole_vectors(vectors, key, vector, scale).withColumn("low", unbounded), ROW_BLOCK))
    first = _ranked(_meet(_packed(asked.repartition(parts), QUERY_BLOCK), blocks, parts, k, collect=False), k)
    cutoff = first.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").cast("double").alias("cutoff"))
    bounded = asked.join(cutoff, "id", "left").withColumn("low", F.coalesce("cutoff", "low"))
    return _ranked(_meet(_packed(bounded.repartition(parts), QUERY_BLOCK), blocks, parts, k, collect=True), k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every 50th embedding, the five others of highest inner product."""
    vectors = read_table(spark, sf_dir, "embeddings", ["vec_id", "embedding"])
    return top_k(vectors.where(F.col("vec_id") % 50 == 0), vectors)
