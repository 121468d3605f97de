"""Whitening of embeddings along their leading principal components.

The components are eigenvectors of the covariance matrix, found by the
Jacobi-Davidson method. The matrix is never built: all it takes are its products
with a few vectors at a time, and each is one pass over the stored embeddings that
sums every task's share. Small systems (as wide as the embeddings) are solved on the
driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from craftmart.session import materialize

# Entries are counted in 64ths and moved into the positive range, so that sums
# over any number of rows are exact.
STEPS, SHIFT = 64, 1_000_000

# Embeddings that a task reads in one product: starting a task costs more than
# the arithmetic on fewer.
TASK_BYTES = 32 << 20
# MINRES steps for one correction; spare directions that the search keeps beside
# the wanted ones, which speed up close eigenvalues.
INNER_STEPS, SPARE = 5, 8
# A residual this small, next to the largest eigenvalue, is at the limit of doubles.
PRECISION = 1e-14


def whole_steps(embedding: Column) -> Column:
    """Each entry as a whole number of 64ths above -1,000,000."""
    return F.transform(embedding, lambda c: F.floor(F.lit(float(STEPS)) * c.cast("double")) + F.lit(SHIFT).cast("long"))


def _is_finite(c: Column) -> Column:
    c = c.cast("double")
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))


class Covariance:
    """Sums over the centred vectors of ``fit``, a stored table of ``x``."""

    def __init__(self, fit: DataFrame, width: int):
        self.fit, self.width = fit, width
        totals = fit.select(F.posexplode("x").alias("i", "v")).groupBy("i").agg(F.sum("v").alias("s"), F.count("*").alias("n"))
        found = sorted(tuple(r) for r in totals.select("i", "s", "n").collect())
        self.count = found[0][2]
        self.sums = np.array([s for _, s, _ in found], np.int64)
        parts = max(fit.sparkSession.sparkContext.defaultParallelism, -(-8 * width * self.count // TASK_BYTES))
        self.fit = fit.coalesce(parts)

    def mean_of(self, part: Callable[[np.ndarray], np.ndarray], columns: int) -> np.ndarray:
        """``part`` of all centred vectors, a matrix that adds up over them, per vector."""
        count, sums, width = self.count, self.sums, self.width

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                x = batch["x"].flatten().to_numpy().reshape(-1, width)
                share = part((count * x - sums) / count)
                total = share if total is None else total + share
            if total is not None:
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), *map(pa.array, total.T.copy())],
                                                 ["i", *names])

        names = [f"c{k}" for k in range(columns)]
        rows = (self.fit.select("x").mapInArrow(run, "i long, " + ", ".join(f"{c} double" for c in names))
                .groupBy("i").agg(*[F.sum(c) for c in names]).collect())
        return np.array([r[1:] for r in sorted(map(tuple, rows))]) / count

    def times(self, vectors: np.ndarray) -> np.ndarray:
        """The covariance matrix times each column."""
        return self.mean_of(lambda x: x.T @ (x @ vectors), vectors.shape[1])


def _without(basis: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """``vectors`` less their parts in ``basis``; twice, against rounding."""
    for _ in range(2):
        vectors = vectors - basis @ (basis.T @ vectors)
    return vectors


def _corrections(times: Callable, known: np.ndarray, values: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    """Solve (A - value) t = -residual across from ``known``, for all columns side
    by side, with ``INNER_STEPS`` steps of MINRES."""
    def norm(v: np.ndarray) -> np.ndarray:
        return np.maximum(np.linalg.norm(v, axis=0), 1e-300)

    rhs = -_without(known, residuals)
    beta = eta = norm(rhs)
    v, v_old = rhs / beta, np.zeros_like(rhs)
    w, w_old, solution = np.zeros_like(rhs), np.zeros_like(rhs), np.zeros_like(rhs)
    cos = cos_old = np.ones(rhs.shape[1])
    sin = sin_old = np.zeros(rhs.shape[1])
    for _ in range(INNER_STEPS):
        image = _without(known, times(v) - v * values)
        alpha = (v * image).sum(axis=0)
        image = image - alpha * v - beta * v_old
        beta_new = norm(image)
        low, top = cos * alpha - cos_old * sin * beta, sin * alpha + cos_old * cos * beta
        turned = np.maximum(np.hypot(low, beta_new), 1e-300)
        w, w_old = (v - sin_old * beta * w_old - top * w) / turned, w
        cos_old, sin_old, cos, sin = cos, sin, low / turned, beta_new / turned
        solution = solution + cos * eta * w
        eta = -sin * eta
        v, v_old, beta = image / beta_new, v, beta_new
    return solution


def leading_eigenpairs(times: Callable[[np.ndarray], np.ndarray], width: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a symmetric matrix, falling, and their
    unit eigenvectors as columns. ``times`` multiplies the matrix with columns."""
    wanted = min(wanted, width)
    block = min(width, wanted + SPARE)
    most = max(4 * block, 64)
    locked, values = np.zeros((width, 0)), np.zeros(0)
    basis = np.linalg.qr(np.random.default_rng(1).standard_normal((width, block)))[0]
    images, least = times(basis), np.inf
    while True:
        # The best directions within the basis, and how far they are from eigenvectors.
        inside = basis.T @ images
        ritz, turn = np.linalg.eigh((inside + inside.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        basis, images = basis @ turn, images @ turn
        need = wanted - len(values)
        residuals = images[:, :need] - basis[:, :need] * ritz[:need]
        sizes = np.linalg.norm(residuals, axis=0) / max(ritz[0], *values[:1], 1e-300)
        # Once the basis spans everything, or rounding keeps residuals from falling
        # further, what is left of them is rounding.
        ended = basis.shape[1] + len(values) >= width or least < 1e-12 and sizes.max() > least / 2
        least = sizes.max()
        done = (sizes <= PRECISION) | ended
        locked, values = np.hstack([locked, basis[:, :need][:, done]]), np.append(values, ritz[:need][done])
        if done.all():
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        kept = np.append(~done, np.ones(basis.shape[1] - need, bool))
        basis, images, ritz = basis[:, kept], images[:, kept], ritz[kept]
        left = need - int(done.sum())
        if basis.shape[1] + left > most:
            basis, images = basis[:, :block], images[:, :block]
        known = np.hstack([locked, basis[:, :left + SPARE]])
        more = _corrections(times, known, ritz[:left], residuals[:, ~done])
        more = _without(np.hstack([locked, basis]), more / np.maximum(np.linalg.norm(more, axis=0), 1e-300))
        # Directions that add nothing new are left out.
        fresh, size, _ = np.linalg.svd(more, full_matrices=False)
        room = width - basis.shape[1] - len(values)
        fresh = _without(np.hstack([locked, basis]), fresh[:, size > 1e-10][:, :room])
        fresh = np.linalg.qr(fresh if fresh.shape[1] else _without(
            np.hstack([locked, basis]), np.random.default_rng(basis.shape[1]).standard_normal((width, 1))))[0]
        basis, images = np.hstack([basis, fresh]), np.hstack([images, times(fresh)])


def whiten(embeddings: DataFrame, components: int = 16) -> DataFrame:
    """One row per embedding and component, the component with most variance first.

    ``embeddings`` has ``vec_id`` and ``embedding``; other columns are ignored.
    Returned are ``vec_id``, ``component`` (from 1), ``n`` (distinct vectors that the
    components were fitted on), ``deviation`` (squared distance of ``n`` times the
    vector from the sum of all), ``whitened`` (the vector's place along the component,
    scaled to variance 1), ``explained`` (the component's share of all variance) and
    ``identity_error`` (how far the results' covariance is from the identity).

    Entries are rounded down to 64ths first. A NULL vector, one with a NULL or
    non-finite entry, and an empty one are left out, and so are vectors of another
    length than most have. Repeated vectors count once in the fit and keep a row
    each. Components without variance are not returned, so equal vectors give none.
    """
    spark = embeddings.sparkSession
    nothing = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    rows = (embeddings.where(F.col("embedding").isNotNull() & F.forall("embedding", _is_finite))
            .select(F.col("vec_id").cast("long").alias("vec_id"), whole_steps(F.col("embedding")).alias("x")))
    fit = materialize(rows.select("x").distinct(), "distinct-embeddings")
    lengths = fit.groupBy(F.size("x").alias("width")).count().where("width > 0")
    usual = lengths.orderBy(F.desc("count"), F.desc("width")).first()
    if usual is None:
        return spark.createDataFrame([], nothing)
    width = usual.width
    covariance = Covariance(fit.where(F.size("x") == width), width)
    total = covariance.mean_of(lambda x: np.array([[(x * x).sum()]]), 1)[0, 0]
    if total == 0:
        return spark.createDataFrame([], nothing)
    values, vectors = leading_eigenpairs(covariance.times, width, components)
    vectors, values = vectors[:, values > 1e-12 * total], values[values > 1e-12 * total]
    scaled = vectors / np.sqrt(values)
    k = len(values)

    def moments(x: np.ndarray) -> np.ndarray:
        z = x @ scaled
        return np.vstack([z.T @ z, z.sum(axis=0)])

    found = covariance.mean_of(moments, k)
    error = float(np.abs(found[:k] - np.outer(found[k], found[k]) - np.eye(k)).max())
    n, sums = covariance.count, covariance.sums

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch["x"].flatten().to_numpy().reshape(-1, width)
            places = ((n * x - sums) / n) @ scaled
            each = pa.array(np.repeat(np.arange(len(x)), k))
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"].take(each), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                 batch["deviation"].take(each), pa.array(places.ravel()),
                 pa.array(np.tile(values / total, len(x)))], ["vec_id", "component", "deviation", "whitened", "explained"])

    # Computed by Spark, so that a sum too large for a long is an error.
    offsets = F.zip_with("x", F.lit(sums.tolist()), lambda x, s: F.lit(n).cast("long") * x - s.cast("long"))
    deviation = F.aggregate(offsets, F.lit(0).cast("long"), lambda sum_, d: sum_ + d * d)
    placed = rows.where(F.size("x") == width).withColumn("deviation", deviation).select("vec_id", "x", "deviation") \
        .mapInArrow(project, "vec_id long, component int, deviation long, whitened double, explained double")
    return placed.select("vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened", "explained",
                         F.lit(error).alias("identity_error"))
