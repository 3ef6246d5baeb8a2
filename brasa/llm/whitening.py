"""Whitening of embedding vectors by shifted Cholesky QR."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brasa.llm.text import read_corpus
from brasa.llm.vectors import add_up, integer_vectors, to_matrix

Batches = Iterator[pa.RecordBatch]
#: Times that the rows are made orthogonal; three suffice for double precision.
PASSES = 3
#: A direction with less than this part of the largest standard deviation has none but rounding errors.
NO_SPREAD = 1e-7


def _factor(gram: np.ndarray) -> np.ndarray:
    """The upper triangular R with R'R = ``gram``, shifted by as little as makes it positive."""
    size = len(gram)
    shift = 0.0
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(size)).T
        except np.linalg.LinAlgError:
            shift = max(100 * shift, 11 * size * (size + 1) * np.finfo(float).eps * np.trace(gram))


def whiten(rows: DataFrame, most: int = 32) -> DataFrame:
    """Each vector in terms of the principal components of all, each scaled to variance 1.

    ``rows`` has vec_id and ``vector``, whole numbers. Returns a row for each vector
    and each of the first ``most`` components: vec_id, ``component`` from 1 by falling
    variance, ``n`` vectors in all, ``deviation``, the exact squared distance from the
    mean times n squared (NULL if it exceeds 64 bits), ``whitened``, ``explained``, the
    component's share of all variance, and ``identity_error``, by how much the covariances
    of the whitened values differ from the identity matrix at most. Repeated rows count each time. A component without any variance
    is left out, so equal vectors or a single one give no rows. If vectors differ in
    length, those of the most frequent length are used, of the greatest one at a tie.
    The number of vectors times a component must fit in 64 bits.

    Columns are centred by exact sums of whole numbers. Each pass over the rows adds up
    the products of all pairs of columns, in every task for its own rows. The Cholesky factor of that
    matrix makes the columns nearly orthogonal, and the next pass does so again with what
    error is left. The product of the factors has the singular values and directions of the centred
    rows. Only matrices as large as the square of a vector's length leave the tasks.
    """
    found = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length, n = (found.length, found["count"]) if found else (0, 0)
    rows = rows.where(F.size("vector") == length)

    def column_sums(batches: Batches) -> Batches:
        sums = np.zeros(length, np.int64)
        for batch in batches:
            sums += to_matrix(batch.column("vector"), length).sum(axis=0)
        yield pa.RecordBatch.from_pydict({"part": pa.array([sums], pa.list_(pa.int64()))})

    sums = add_up(rows.mapInArrow(column_sums, "part array<long>"), length)

    def products(change: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
        """The sums over all rows of the products of any two columns, once ``change`` has made them from the centred ones."""

        def multiply(batches: Batches) -> Batches:
            total = np.zeros((width, width))
            for batch in batches:
                x = change((n * to_matrix(batch.column("vector"), length) - sums) / n)
                total += x.T @ x
            yield pa.RecordBatch.from_pydict({"part": pa.array([total.ravel()], pa.list_(pa.float64()))})

        return add_up(rows.mapInArrow(multiply, "part array<double>"), width * width).reshape(width, width)

    factors: list[np.ndarray] = []

    def orthogonal(x: np.ndarray) -> np.ndarray:
        for factor in factors:
            x = np.linalg.solve(factor.T, x.T).T
        return x

    triangle, spread = np.eye(length), 0.0
    for _ in range(PASSES if n else 0):
        gram = products(orthogonal, length)
        spread = spread or np.trace(gram)
        if not spread:
            break
        factors.append(_factor(gram))
        triangle = factors[-1] @ triangle
    _, singular, directions = np.linalg.svd(triangle)
    kept = min(most, int((singular > NO_SPREAD * singular[:1].sum()).sum())) if spread else 0
    to_components = directions[:kept].T * (np.sqrt(n) / singular[:kept])
    error = float(np.abs(products(lambda x: x @ to_components, kept) / n - np.eye(kept)).max()) if kept else 0.0

    def project(batches: Batches) -> Batches:
        for batch in batches:
            far = n * to_matrix(batch.column("vector"), length) - sums
            squares = (far * far).sum(axis=1)  # exact where it fits: what exceeds 64 bits returns to the same place
            fits = np.square(far.astype(np.float64)).sum(axis=1) < 9.2e18
            columns = [batch.column("vec_id"), pa.array(squares, mask=~fits), pa.array(list(far / n @ to_components), pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "deviation", "whitened"])

    explained = F.array(*[F.lit(float(x)) for x in singular[:kept] ** 2 / (spread or 1.0)]).cast("array<double>")
    out = rows.mapInArrow(project, "vec_id long, deviation long, whitened array<double>")
    out = out.select("vec_id", "deviation", F.posexplode("whitened").alias("component", "whitened"))
    return out.select(
        "vec_id",
        (F.col("component") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("component")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings in fixed-point numbers, whitened; the large offset cancels when columns are centred."""
    return whiten(integer_vectors(read_corpus(spark, folder, "embeddings"), scale=64, offset=1_000_000))
