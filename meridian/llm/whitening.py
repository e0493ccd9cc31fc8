"""Whiten vectors along the main axes of their covariance.

Spark sums the covariance in integers, so it is exact.  Its eigenvectors are found in
single precision and then corrected with matrix products of higher precision, by the
iteration of Ogita and Aishima, which doubles the number of right digits each time.
The iteration can't tell eigenvalues apart that lie closer together than the error of
the moment; the vectors of such a group are turned by solving the small problem that the
group makes by itself.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.vectors import integers, product, steps, summed
from meridian.sources.tables import read_table

SCALE = 1024
RESULT = pa.struct([("deviation", pa.int64()), ("values", pa.list_(pa.float64()))])
#: An axis with less than this share of the variance has none but rounding errors.
LEAST_SHARE = 1e-14


def refined(a: np.ndarray, x: np.ndarray, most: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors of the symmetric ``a``, from approximate eigenvectors ``x``.

    Works in the precision of ``np.longdouble``, until a correction no longer changes
    double-precision digits.
    """
    a, x = a.astype(np.longdouble), x.astype(np.longdouble)
    norm = lambda m: np.linalg.norm(m.astype(np.float64))
    size, one = norm(a), np.eye(len(a), dtype=np.longdouble)
    for _ in range(most):
        r, s = one - x.T @ x, x.T @ (a @ x)
        values = np.diag(s) / (1 - np.diag(r))
        blur = 2 * (norm(s - np.diag(values)) + size * norm(r))
        gaps = values - values[:, None]
        apart = np.abs(gaps) > blur
        step = np.where(apart, (s + values * r) / np.where(apart, gaps, 1), r / 2)
        x = x + x @ step
        order = np.argsort(-values, kind="stable")
        values, x = values[order], x[:, order]
        groups = np.split(np.arange(len(a)), np.flatnonzero(-np.diff(values) > blur) + 1)
        for group in (g for g in groups if len(g) > 1):
            part, middle = x[:, group], values[group].mean()
            inner = part.T @ (a @ part) - middle * (part.T @ part)
            turn = np.linalg.eigh((inner / max(norm(inner), np.finfo(np.float64).tiny)).astype(np.float64))[1][:, ::-1]
            x[:, group] = part @ turn.astype(np.longdouble)
        if norm(step) < 1e-17 * len(a):
            break
    for _ in range(2):  # vectors of nearly equal eigenvalues may not be at right angles yet
        x = x + x @ (one - x.T @ x) / 2
    values = (x * (a @ x)).sum(axis=0)
    order = np.argsort(-values, kind="stable")
    return values[order], x[:, order]


def main_axes(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors in columns; the largest component of each is positive."""
    scale = np.abs(covariance).max() or 1
    scaled = covariance / scale
    values, axes = refined(scaled, np.linalg.eigh(scaled.astype(np.float32))[1])
    lead = np.abs(axes).argmax(axis=0)
    return values * scale, axes * np.where(axes[lead, np.arange(len(axes))] < 0, -1, 1)


def with_whitened(
    vectors: DataFrame, components: int = 8, vector: str = "embedding", name: str = "whitened"
) -> tuple[DataFrame, dict[str, object]]:
    """``vectors`` with a struct column ``name``, and what was found on the way.

    A component c counts as the integer x = floor(1024 * c) + 100000; the constant changes
    no result and is left out of the sums.  ``values`` has
    the whitened vector along each main axis, null along an axis without variance;
    ``deviation`` is the sum of (n * x - S)**2 over all dimensions, S being the sum of x
    over the ``n`` vectors (exact while it fits in 64 bits).  A vector that is null or holds
    null or non-finite components takes no part and gets a null.  Missing
    components of a shorter vector count as 0.  A column already called ``name`` is
    replaced.

    The findings are ``n``, the share of variance ``explained`` by each axis, and
    ``identity_error``: how far the covariance of the whitened vectors is from the identity.
    """
    x = steps(vector, SCALE)
    rows = vectors.select(x.alias("v")).where("v is not null")
    dims = rows.agg(F.max(F.size("v"))).first()[0] or 0
    if not dims:
        nothing = F.lit(None).cast("struct<deviation:bigint,values:array<double>>")
        return vectors.withColumn(name, nothing), {"n": rows.count(), "explained": [], "identity_error": 0.0}

    counted = summed(rows, lambda c: np.append(integers(c, dims).sum(axis=0), len(c)), (dims + 1,))
    n, totals = int(counted[-1]), counted[:-1]
    # whole numbers near the mean keep products small; what is left of the mean is below one
    centre = (2 * totals + n) // (2 * n)
    rest = totals - n * centre

    def products(column: pa.Array) -> np.ndarray:
        y = integers(column, dims) - centre
        return product(y.T, y)

    mean = rest.astype(np.longdouble) / n
    covariance = summed(rows, products, (dims, dims)).astype(np.longdouble) / n - np.outer(mean, mean)
    values, axes = main_axes(covariance)
    total = np.trace(covariance)
    values, axes = values[:components], axes[:, :components]
    flat = values <= LEAST_SHARE * total
    turn = np.where(flat, 0, axes / np.sqrt(np.where(flat, 1, values))).astype(np.float64)
    offset = mean.astype(np.float64)

    def whitened(column: pa.Array) -> np.ndarray:
        return (integers(column, dims) - centre - offset) @ turn

    def spread(column: pa.Array) -> np.ndarray:
        w = whitened(column)
        return np.vstack((w.T @ w, w.sum(axis=0)))

    sums = summed(rows, spread, (len(values) + 1, len(values)), np.float64) / n
    error = np.abs(sums[:-1] - np.outer(sums[-1], sums[-1]) - np.eye(len(values)))[~flat][:, ~flat]

    @F.arrow_udf("deviation long, values array<double>")
    def whiten(column: pa.Array) -> pa.Array:
        there = column.is_valid().to_numpy(zero_copy_only=False)
        found = column.drop_null()
        far = n * (integers(found, dims) - centre) - rest
        w, deviation = np.zeros((len(column), len(values))), np.zeros(len(column), np.int64)
        w[there], deviation[there] = whitened(found), (far * far).sum(axis=1)
        items = pa.array(w.ravel(), mask=np.tile(flat, len(column)))
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(column) + 1) * len(values), pa.int32()), items)
        return pa.StructArray.from_arrays([pa.array(deviation), lists], fields=list(RESULT), mask=pa.array(~there))

    found = {"n": n, "explained": [float(e / total) if total > 0 else 0.0 for e in values], "identity_error": float(error.max(initial=0))}
    return vectors.withColumn(name, whiten(x)), found


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding along the eight main axes of all, scaled to variance one."""
    table, found = with_whitened(read_table(spark, sf_dir, "embeddings", ["vec_id", "embedding"]))
    rows = table.where("whitened is not null").select("vec_id", "whitened.deviation", F.posexplode("whitened.values").alias("place", "value"))
    explained = F.array(*[F.lit(x) for x in found["explained"]]).cast("array<double>")
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(found["n"]).cast("long").alias("n"),
        "deviation",
        F.col("value").alias("whitened"),
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(found["identity_error"]).alias("identity_error"),
    )
