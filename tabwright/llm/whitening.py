"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The rows are centred and multiplied where they lie: a pass over the table
computes ``P = X Q`` for a few directions at once and sends back ``X' P``, a small
matrix.  The directions found so far are kept orthogonal to each new one on both
sides.  In the two orthogonal bases the data are a small bidiagonal matrix (of
blocks as wide as the passes), whose singular values and vectors give standard
deviations and components.  Left vectors are never stored: each is ``X`` times a
short vector, which is kept instead.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.llm.scratch import stored

WIDTH = 16  # directions a pass handles
TOLERANCE = 1e-13  # of the largest singular value
FLAT = 1e-7  # directions with less deviation, relative to the largest, can't be told from none


def finite_vectors(table: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector holds only finite numbers, all of the table's most
    common length (of equally common ones the longest)."""
    good = table.where(F.forall(vector, lambda c: F.coalesce(F.abs(c) < F.lit(float("inf")), F.lit(False))) & (F.size(vector) > 0))
    usual = good.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return good.where(F.size(vector) == (usual["size"] if usual else 0))


def _rows(batch: pa.RecordBatch, column: int = 0) -> np.ndarray:
    return batch.column(column).flatten().to_numpy().reshape(batch.num_rows, -1)


def _summed(rows: DataFrame, shape: tuple[int, ...], term, kind: str = "double") -> np.ndarray:
    """Sum of ``term(matrix of rows)`` over the table: summed within tasks, then by Spark."""

    def run(batches):
        total = 0
        for batch in batches:
            total = total + term(_rows(batch))
        if not np.isscalar(total):
            flat = total.ravel()
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat), dtype=np.int32)), pa.array(flat)], ["i", "value"])

    sums = rows.mapInArrow(run, f"i int, value {kind}").groupBy("i").agg(F.sum("value").alias("value")).toPandas()
    out = np.zeros(int(np.prod(shape)), np.int64 if kind == "bigint" else np.float64)
    out[sums["i"]] = sums["value"]
    return out.reshape(shape)


class Centre:
    """Exact centring of whole-number vectors: ``x - sums / n`` from ``n * x - sums``."""

    def __init__(self, n: int, sums: np.ndarray):
        self.n, self.sums = n, sums

    def whole(self, x: np.ndarray) -> np.ndarray:
        return x * self.n - self.sums

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return self.whole(x) / self.n


def _new_directions(against: np.ndarray, wanted: np.ndarray, scale: float) -> np.ndarray:
    """An orthonormal basis of what ``wanted`` adds to the orthonormal ``against``."""
    for _ in range(2):
        wanted = wanted - against @ (against.T @ wanted)
    basis, sizes, _ = np.linalg.svd(wanted, full_matrices=False)
    basis = basis[:, sizes > scale]
    basis = basis - against @ (against.T @ basis)
    return np.linalg.qr(basis)[0]


def principal_components(fit: DataFrame, centre: Centre, count: int, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """(components as columns, standard deviations), the largest ``count`` first.

    ``fit`` has one column of whole-number vectors and is read once per pass.
    Components without deviation are left out.
    """
    size = len(centre.sums)
    rng = np.random.default_rng(7)
    right = np.zeros((size, 0))  # V: orthonormal directions
    short = np.zeros((size, 0))  # W: the left vectors are U = X W
    back = np.zeros((size, 0))  # X' U
    new = _new_directions(right, rng.normal(size=(size, min(width, size))), 0)
    largest = 0.0
    while True:
        right = np.hstack([right, new])
        # X v less its part in the left vectors so far, as far as the recurrence tells.
        ask = new - short @ (back.T @ new)
        product = _summed(fit, ask.shape, lambda x, q=ask: (c := centre(x)).T @ (c @ q))
        for _ in range(2):  # full reorthogonalisation against all left vectors
            part = short.T @ product
            ask, product = ask - short @ part, product - back @ part
        squares, turn = np.linalg.eigh((g := ask.T @ product) / 2 + g.T / 2)
        largest = max(largest, float(squares.max(initial=0)))
        held = squares > FLAT**2 * largest if largest else squares > 0
        turn = turn[:, held] / np.sqrt(squares[held])
        short, back = np.hstack([short, ask @ turn]), np.hstack([back, product @ turn])
        # U'XV is bidiagonal in blocks; its singular triplets approximate those of X.
        left, sizes, across = np.linalg.svd(back.T @ right, full_matrices=False)
        components = right @ across.T
        missed = np.linalg.norm(back @ left - components * sizes, axis=0)[:count]
        if right.shape[1] == size or (len(sizes) >= count and (missed <= TOLERANCE * sizes[0]).all()):
            kept = np.flatnonzero(sizes > FLAT * (sizes[0] if len(sizes) else 0))[:count]
            return components[:, kept], sizes[kept] / np.sqrt(centre.n)
        new = _new_directions(right, product @ turn, TOLERANCE * np.sqrt(largest))
        if not new.shape[1]:  # these directions are closed in themselves: start anew beside them
            new = _new_directions(right, rng.normal(size=(size, min(width, size - right.shape[1]))), 0)


def whiten(table: DataFrame, vector: str, count: int = 16) -> DataFrame:
    """Project every row on the principal components, each scaled to deviation one.

    ``vector`` holds whole numbers of equal count, such as scaled embeddings, so
    that sums and deviations are exact however far the values lie from zero.  The
    components come from the table's distinct vectors, so copies don't weigh.
    The vector gives way to: component (from 1, by falling deviation), n (distinct
    vectors), deviation (the sum of ``(n * x - sums)^2``; null beyond 64 bits),
    whitened, explained (share of all variance) and identity_error, how far the
    whitened covariance is from the identity.  An empty table, or one without any
    deviation, gives no rows.
    """
    keep = [c for c in table.columns if c not in (
        vector, "component", "n", "deviation", "whitened", "explained", "identity_error")]
    table = stored(table.select(*keep, F.col(vector).alias("_x")), "vectors")
    fit = stored(table.select("_x").distinct(), "distinct-vectors")
    sized = fit.select(F.size("_x").alias("size")).first()
    size = sized["size"] if sized else 0
    totals = _summed(fit, (size + 1,), lambda x: np.append(x.sum(axis=0), len(x)), "bigint")
    centre = Centre(int(totals[-1]), totals[:-1])
    trace, scaled, deviations = 0.0, np.zeros((size, 0)), np.zeros(0)
    if centre.n:
        trace = float(_summed(fit, (1,), lambda x: np.array([np.square(centre(x)).sum()]))[0]) / centre.n
    if trace:
        components, deviations = principal_components(fit, centre, count)
        scaled = components / deviations
    error = 0.0
    if len(deviations):
        spread = _summed(fit, (len(deviations),) * 2, lambda x: (z := centre(x) @ scaled).T @ z) / centre.n
        error = float(np.abs(spread - np.eye(len(deviations))).max())

    def project(batches):
        for batch in batches:
            x = _rows(batch, len(keep))
            off = centre.whole(x) if len(x) else x
            fits = np.square(off.astype(float)).sum(axis=1) < 2.0**63
            white = (off / max(centre.n, 1)) @ scaled
            ends = np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(np.square(off).sum(axis=1), mask=~fits),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(white.ravel()))], [*keep, "deviation", "whitened"])

    kinds = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in table.schema.fields[:-1])
    rows = table.where(F.lit(len(deviations) > 0)).mapInArrow(project, f"{kinds}deviation bigint, whitened array<double>")
    shares = F.array(*(F.lit(float(d * d / trace)) for d in deviations)) if len(deviations) else F.array().cast("array<double>")
    return rows.select(*keep, "deviation", F.posexplode("whitened").alias("_at", "whitened")).select(
        *keep, (F.col("_at") + 1).alias("component"), F.lit(centre.n).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("_at")).alias("explained"), F.lit(error).alias("identity_error"))


def fixed_point(vector: Column, scale: int, offset: int = 0) -> Column:
    """``floor(scale * c) + offset`` of each entry, as whole numbers."""
    return F.transform(vector, lambda c: F.floor(F.lit(scale) * c.cast("double")).cast("bigint") + offset)
