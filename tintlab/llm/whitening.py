"""Whitening of embeddings on their principal components, found by the Jacobi-Davidson method.

The covariance matrix is never built. Spark multiplies it with a few vectors at a time:
each task centres its rows and returns one small product, and Spark adds these up. On the
driver there are only tables of as many rows as a vector has entries, and a few dozen columns.

The leading components come from Rayleigh-Ritz steps on a growing subspace. Each step adds
the solutions of the projected correction equations, found roughly by MINRES for all open
components at once, and locks the components whose residual is down at rounding error.

Embeddings are first turned into whole numbers, so that sums and deviations are exact, and
repeated vectors count once in all statistics.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tintlab.llm.vectors import usable_vectors
from tintlab.session import stage

WHITENED_SCHEMA = "vec_id long, deviation decimal(38,0), whitened array<double>"
Product = Callable[[np.ndarray], np.ndarray]


def whole_vectors(embeddings: DataFrame, vector: str = "embedding", scale: int = 64, shift: int = 1_000_000) -> DataFrame:
    """(vec_id, x) with x = floor(scale * entry) + shift, for the rows that :func:`usable_vectors` keeps."""
    x = F.transform("v", lambda c: F.floor(c.cast("double") * scale).cast("long") + shift)
    return usable_vectors(embeddings, vector).select("vec_id", x.alias("x"))


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _pack(batches):
    for batch in batches:
        if len(batch):
            x = _matrix(batch["x"])
            yield pa.record_batch({"n": pa.array([len(x)]), "x": pa.array([x.tobytes()], pa.binary())})


def _unpacked(batch: pa.RecordBatch):
    for n, x in zip(batch["n"].to_pylist(), batch["x"], strict=True):
        yield np.frombuffer(x.as_buffer(), np.int64).reshape(n, -1)


def _sums(batches):
    """Per dimension the sum and the sum of squares, exact."""
    total = 0
    for batch in batches:
        for x in _unpacked(batch):
            total = total + np.stack([x.sum(axis=0), (x * x).sum(axis=0)]).astype(object)
    if not isinstance(total, int):
        squares = pa.array(map(Decimal, total[1]), pa.decimal128(38, 0))
        yield pa.record_batch({"i": np.arange(total.shape[1]), "s": pa.array(total[0], pa.int64()), "q": squares})


@dataclass
class Centre:
    """The mean as a whole part and a remainder over n, so that differences from it are exact."""

    n: int
    whole: np.ndarray
    rest: np.ndarray

    def differences(self, x: np.ndarray) -> np.ndarray:
        return (x - self.whole) - self.rest / self.n


def _products(centre: Centre, vectors: np.ndarray):
    def multiply(batches):
        total = np.zeros(vectors.shape)
        for batch in batches:
            for x in _unpacked(batch):
                z = centre.differences(x)
                total += z.T @ (z @ vectors)
        i, j = np.indices(total.shape)
        yield pa.record_batch({"i": i.ravel(), "j": j.ravel(), "y": total.ravel() / centre.n})

    return multiply


def _minres(operator: Product, rhs: np.ndarray, steps: int) -> np.ndarray:
    """A few MINRES steps for each column of ``rhs``, all columns at once."""
    tiny = np.finfo(float).tiny
    x, before, w, w_before = (np.zeros_like(rhs) for _ in range(4))
    beta = np.linalg.norm(rhs, axis=0)
    v, eta = rhs / np.maximum(beta, tiny), beta
    c_before, c, s_before, s = np.ones_like(beta), np.ones_like(beta), np.zeros_like(beta), np.zeros_like(beta)
    for _ in range(steps):
        new = operator(v)
        alpha = (v * new).sum(axis=0)
        new = new - alpha * v - beta * before
        beta_new = np.linalg.norm(new, axis=0)
        delta = c * alpha - c_before * s * beta
        rho = np.maximum(np.hypot(delta, beta_new), tiny)
        w_before, w = w, (v - s_before * beta * w_before - (s * alpha + c_before * c * beta) * w) / rho
        c_before, c, s_before, s = c, delta / rho, s, beta_new / rho
        x += c * eta * w
        eta = -s * eta
        before, v, beta = v, new / np.maximum(beta_new, tiny), beta_new
    return x


def _new_directions(vectors: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Orthonormal vectors for the part of ``vectors`` that lies outside the span of ``known``."""
    vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=0), np.finfo(float).tiny)
    for _ in range(2):  # once more against rounding errors
        vectors = vectors - known @ (known.T @ vectors)
        u, size, _ = np.linalg.svd(vectors, full_matrices=False)
        vectors = u[:, size > 1e-10]
    return vectors


def leading_eigenpairs(product: Product, d: int, k: int, inner: int = 4, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues, falling, and their unit eigenvectors of a symmetric matrix of size ``d``.

    ``product`` multiplies the matrix with the columns it is given. A pair is done when its residual
    is within ``d`` rounding errors of the largest eigenvalue, or close to that and no longer falling.
    """
    k, most = min(k, d), min(d, max(4 * k, 20))
    locked, values, top = np.zeros((d, 0)), np.zeros(0), 0.0
    last = np.full(k, np.inf)
    basis = _new_directions(np.random.default_rng(0).standard_normal((d, k)), locked)
    image = product(basis)
    for _ in range(rounds):
        small = basis.T @ image
        theta, s = np.linalg.eigh((small + small.T) / 2)
        theta, s = theta[::-1], s[:, ::-1]
        wanted = k - len(values)
        ritz, residual = basis @ s[:, :wanted], image @ s[:, :wanted] - (basis @ s[:, :wanted]) * theta[:wanted]
        residual -= locked @ (locked.T @ residual)
        size, top = np.linalg.norm(residual, axis=0), max(top, theta[0])
        near = d * np.finfo(float).eps * top
        done = (size <= near) | ((size <= 100 * near) & (size > last[: len(size)] / 2))
        n_done = len(done) if done.all() else int(np.argmin(done))  # in order, so that no larger one is missed
        if n_done:
            locked, values = np.hstack([locked, ritz[:, :n_done]]), np.concatenate([values, theta[:n_done]])
            if len(values) == k:
                order = np.argsort(-values, kind="stable")
                return values[order], locked[:, order]
        last = size[n_done:]
        keep = s[:, n_done:] if basis.shape[1] + wanted <= most else s[:, n_done : n_done + 2 * wanted]
        basis, image = basis @ keep, image @ keep
        known = np.hstack([locked, ritz[:, n_done:]])

        def project(v: np.ndarray) -> np.ndarray:
            return v - known @ (known.T @ v)

        open_theta = theta[n_done:wanted]
        step = _minres(lambda v: project(product(v) - v * open_theta), -project(residual[:, n_done:]), inner)
        new = _new_directions(step, np.hstack([locked, basis]))
        basis, image = np.hstack([basis, new]), np.hstack([image, product(new)]) if new.shape[1] else image
    raise RuntimeError(f"{len(values)} of {k} components found in {rounds} rounds")


@dataclass
class Whitening:
    """Components of the distinct vectors: ``components`` has one column for each, by falling ``variance``."""

    centre: Centre
    components: np.ndarray
    variance: np.ndarray
    explained: np.ndarray
    identity_error: float


def fit_whitening(vectors: DataFrame, k: int = 16) -> Whitening | None:
    """Fit on the distinct vectors of :func:`whole_vectors`; None without any.

    Directions in which the vectors don't vary have no component, so there can be fewer than ``k``.
    """
    blocks = stage(vectors.select("x").distinct().mapInArrow(_pack, "n long, x binary"), "fit-list")
    n = blocks.agg(F.sum("n")).first()[0]
    if not n:
        return None
    rows = blocks.mapInArrow(_sums, "i long, s long, q decimal(38,0)").groupBy("i").agg(F.sum("s"), F.sum("q")).orderBy("i").collect()
    sums = np.array([r[1] for r in rows])
    total = sum(int(r[2]) * n - r[1] * r[1] for r in rows) / n**2
    centre = Centre(n, sums // n, sums % n)

    def product(v: np.ndarray) -> np.ndarray:
        added = blocks.mapInArrow(_products(centre, v), "i long, j long, y double").groupBy("i", "j").agg(F.sum("y").alias("y")).toArrow()
        out = np.zeros(v.shape)
        out[added["i"].to_numpy(), added["j"].to_numpy()] = added["y"].to_numpy()
        return out

    values, components = leading_eigenpairs(product, len(sums), k) if total else (np.zeros(0), np.zeros((len(sums), 0)))
    used = values > 1e-10 * total
    values, components = values[used], components[:, used]
    error = 0.0
    if len(values):
        covariance = components.T @ product(components) / np.sqrt(np.outer(values, values))
        error = float(np.abs(covariance - np.eye(len(values))).max())
    return Whitening(centre, components, values, values / (total or 1), error)


def _whiten(model: Whitening):
    c = model.centre

    def whiten(batches):
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch["x"])
            off = x - c.whole
            # Exact in 64 bits up to this size, in whole numbers of any size beyond.
            if (int(np.abs(off).max()) + 1) ** 2 * c.n**2 * x.shape[1] < 2**63:
                deviation = pa.array(((off * c.n - c.rest) ** 2).sum(axis=1)).cast(pa.decimal128(38, 0))
            else:
                exact = ((off.astype(object) * c.n - c.rest.astype(object)) ** 2).sum(axis=1)
                deviation = pa.array([Decimal(v) if v < 10**38 else None for v in exact], pa.decimal128(38, 0))
            white = c.differences(x) @ model.components / np.sqrt(model.variance)
            offsets = np.arange(len(x) + 1, dtype=np.int32) * white.shape[1]
            yield pa.record_batch({"vec_id": batch["vec_id"], "deviation": deviation, "whitened": pa.ListArray.from_arrays(offsets, white.ravel())})

    return whiten


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """One row per row of :func:`whole_vectors`: its whitened coordinates, and ``deviation``, n squared times
    its squared distance from the mean, exact (null from 10^38 on)."""
    return vectors.mapInArrow(_whiten(model), WHITENED_SCHEMA)
