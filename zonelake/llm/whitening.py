"""Whitening embeddings with the leading eigenvectors of their covariance, by Jacobi-Davidson.

The covariance is never built. It only acts on vectors: Spark multiplies the centred
rows with a block of them and adds up the products of all partitions. The driver holds
a search space of a few vectors per wanted component. Rayleigh-Ritz finds the best
pairs in it, and for each pair that is not yet exact a few MINRES steps solve the
projected correction equation for a vector that extends the space. All pairs go
through these steps together, so each step is one pass over the rows. Pairs whose
residual is down to rounding are locked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelake.session import stored
from zonelake.sources.tables import read_table

COMPONENTS = 32
SCALE, SHIFT = 64, 1_000_000
#: Passes for each correction equation, and rounds of corrections before giving up.
INNER_STEPS, MOST_ROUNDS = 6, 100
#: A residual below this share of the largest eigenvalue is rounding.
ROUNDING = 64 * np.finfo(float).eps
#: Rows that a task multiplies at a time.
BLOCK_ROWS = 8192

Product = Callable[[np.ndarray], np.ndarray]


def _blocks(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Each batch in parts of ``BLOCK_ROWS``, with the part's vectors as a matrix of whole numbers."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(start, BLOCK_ROWS)
            yield part, part.column(column).flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)


@dataclass(frozen=True)
class Fit:
    """Number of rows and exact sum of each dimension."""

    n: int
    sums: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Rows less their mean. The difference is taken in whole numbers, so only the quotient is rounded."""
        return (self.n * x - self.sums) / self.n


def covariance_product(rows: DataFrame, fit: Fit) -> Product:
    """A function that multiplies the covariance of ``rows`` (x) with the columns of a matrix."""
    def multiply(block: np.ndarray) -> np.ndarray:
        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(block.shape)
            for _, x in _blocks(batches, 0):
                centred = fit.centred(x)
                total += centred.T @ (centred @ block)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["i", "v"])

        # As many numbers as the block has, whatever the number of rows.
        sums = rows.select("x").mapInArrow(partial, "i long, v double").groupBy("i").agg(F.sum("v").alias("v")).toPandas()
        out = np.zeros(block.size)
        out[sums["i"].to_numpy()] = sums["v"].to_numpy()
        return out.reshape(block.shape) / fit.n

    return multiply


def _apart_from(basis: np.ndarray, block: np.ndarray) -> np.ndarray:
    """The part of each column at right angles to the basis."""
    block = block - basis @ (basis.T @ block)
    return block - basis @ (basis.T @ block)


def _correct(multiply: Product, values: np.ndarray, vectors: np.ndarray, fixed: np.ndarray,
             residuals: np.ndarray, steps: int) -> np.ndarray:
    """A few MINRES steps on each pair's correction equation, all pairs at once.

    For a pair (e, u) with residual r this is P (V - e) P t = -r, where P removes u
    and the locked vectors.
    """
    def project(block: np.ndarray) -> np.ndarray:
        block = _apart_from(fixed, block)
        return block - vectors * np.sum(vectors * block, axis=0)

    def norms(block: np.ndarray) -> np.ndarray:
        return np.linalg.norm(block, axis=0)

    tiny = np.finfo(float).tiny
    now = project(-residuals)
    beta = norms(now)
    now, before = now / np.maximum(beta, tiny), np.zeros_like(now)
    left, beta = beta, np.zeros_like(beta)
    found, way, way_before = np.zeros_like(now), np.zeros_like(now), np.zeros_like(now)
    cos, sin, cos_before, sin_before = np.ones_like(beta), np.zeros_like(beta), np.ones_like(beta), np.zeros_like(beta)
    for _ in range(steps):
        # One Lanczos step, then the rotations that keep its matrix triangular.
        after = project(multiply(now) - now * values)
        alpha = np.sum(now * after, axis=0)
        after = after - alpha * now - beta * before
        beta_after = norms(after)
        far, rest = sin_before * beta, cos_before * beta
        near, diagonal = cos * rest + sin * alpha, cos * alpha - sin * rest
        pivot = np.maximum(np.hypot(diagonal, beta_after), tiny)
        cos_before, sin_before, cos, sin = cos, sin, diagonal / pivot, beta_after / pivot
        way, way_before = (now - near * way - far * way_before) / pivot, way
        found, left = found + left * cos * way, -left * sin
        # A column without a next direction is solved; it stays where it is.
        before, now, beta = now, np.where(beta_after > 1e-13 * np.abs(values), after / np.maximum(beta_after, tiny), 0), beta_after
    return project(found)


def leading_pairs(multiply: Product, width: int, wanted: int, inner_steps: int = INNER_STEPS,
                  seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    ``multiply`` is a symmetric matrix of ``width`` rows without negative eigenvalues.
    """
    wanted = min(wanted, width)
    widest = min(width, 4 * wanted + 8)
    rng = np.random.default_rng(seed)
    basis = np.linalg.qr(rng.standard_normal((width, min(width, wanted + 8))))[0]
    product = multiply(basis)
    for _ in range(MOST_ROUNDS):
        values, turn = np.linalg.eigh((basis.T @ product + product.T @ basis) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        vectors, images = basis @ turn, product @ turn
        residuals = images[:, :wanted] - vectors[:, :wanted] * values[:wanted]
        exact = np.linalg.norm(residuals, axis=0) <= ROUNDING * max(values[0], np.finfo(float).tiny)
        if exact.all():
            return values[:wanted], vectors[:, :wanted]
        open_, locked = np.flatnonzero(~exact), vectors[:, :wanted][:, exact]
        new = _correct(multiply, values[open_], vectors[:, open_], locked, residuals[:, open_], inner_steps)
        if basis.shape[1] + len(open_) > widest and basis.shape[1] < width:
            # Start anew from the best pairs found.
            keep = min(vectors.shape[1], max(wanted + 8, widest - len(open_)))
            basis, product = vectors[:, :keep], images[:, :keep]
        else:
            basis, product = vectors, images
        new = _apart_from(basis, new / np.maximum(np.linalg.norm(new, axis=0), np.finfo(float).tiny))
        side, sizes, _ = np.linalg.svd(new, full_matrices=False)
        new = _apart_from(basis, side[:, sizes > 1e-10][:, :width - basis.shape[1]])
        if new.shape[1]:
            new = np.linalg.qr(new)[0]
            basis, product = np.hstack([basis, new]), np.hstack([product, multiply(new)])
        else:
            # The space is complete; fresh products remove what rounding has gathered.
            basis = np.linalg.qr(basis)[0]
            product = multiply(basis)
    raise RuntimeError(f"{int((~exact).sum())} of {wanted} eigenvectors did not settle in {MOST_ROUNDS} rounds")


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``: each component c as the whole number floor(64 c) + 1,000,000.

    Rows take no part whose vector is null, empty, or holds a null or non-finite
    component, nor those of another width than most rows have.
    """
    c = F.col("embedding")
    rows = stored(embeddings.where(F.size(c) > 0).where(
        F.forall(c, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))).select(
        "vec_id", F.transform(c, lambda v: F.floor(v.cast("double") * SCALE).cast("long") + SHIFT).alias("x")))
    widths = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), "width").limit(1).collect()
    return rows.where(F.size("x") == widths[0]["width"]) if widths else rows


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each usable row of ``embeddings`` (vec_id, embedding) on every leading component.

    A row and component give ``whitened``, the centred row's coordinate over the
    component's standard deviation, beside ``explained``, the component's share of the
    total variance. Components number from 1 by falling eigenvalue; those without any
    variance do not exist. ``deviation`` is the exact squared length of n x less the
    sum of all rows, and ``identity_error`` the largest entry by which the covariance of all
    whitened values differs from the identity. Repeated rows count each for itself.
    """
    schema = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, "
              "identity_error double")
    rows = usable_vectors(embeddings)
    sums = (rows.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("s"), F.count("col").alias("n"))
            .orderBy("pos").collect())
    if not sums:
        return embeddings.sparkSession.createDataFrame([], schema)
    fit = Fit(sums[0]["n"], np.array([r["s"] for r in sums], np.int64))
    multiply = covariance_product(rows, fit)
    values, vectors = leading_pairs(multiply, len(sums), components)
    real = values > ROUNDING * len(sums) * max(values[0], 1e-300)
    values, vectors = values[real], vectors[:, real]
    scaled = vectors / np.sqrt(values)
    error = float(np.abs(scaled.T @ multiply(scaled) - np.eye(len(values))).max()) if len(values) else 0.0

    def squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((float((fit.centred(x) ** 2).sum()) for _, x in _blocks(batches, 0)), 0.0)
        yield pa.RecordBatch.from_arrays([pa.array([total])], ["s"])

    variance = rows.select("x").mapInArrow(squares, "s double").agg(F.sum("s")).first()[0] / fit.n
    shares = values / variance if len(values) else values

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for part, x in _blocks(batches, 1):
            away = fit.n * x - fit.sums
            if float(np.abs(away).max()) ** 2 * len(sums) >= 2 ** 62:
                away = away.astype(object)
            deviation = pa.array([int(d) for d in (away * away).sum(axis=1)], pa.decimal128(38))
            each = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(len(each), fit.n)), deviation.take(pa.array(each)),
                 pa.array((fit.centred(x) @ scaled).ravel()), pa.array(np.tile(shares, len(x))),
                 pa.array(np.full(len(each), error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.select(F.col("vec_id").cast("long"), "x").mapInArrow(project, schema)


def run_whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The embeddings on their 32 leading components, each with variance 1.

    A deviation beyond the range of a long is null.
    """
    return whiten(read_table(spark, tables_dir, "embeddings")).withColumn(
        "deviation", F.col("deviation").try_cast("long"))
