"""What the operators on embedding vectors share: whole-number vectors, and sums over all rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def integer_vectors(rows: DataFrame, scale: int, offset: int = 0, vector: str = "embedding") -> DataFrame:
    """vec_id and ``vector``: each component x of the given column as floor(scale * x) + offset.

    Whole numbers make sums and products exact, so results do not depend on how rows
    are spread over tasks. Rows whose vector is NULL or has a NULL, NaN or infinite
    component are left out.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale) + F.lit(offset).cast("long"))
    return rows.where(finite).select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector"))


def to_matrix(column: pa.Array, length: int) -> np.ndarray:
    """A column of lists of vectors, or of one each, as rows of ``length`` entries."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1 if length else len(column), length)


def add_up(parts: DataFrame, size: int) -> np.ndarray:
    """The sum, entry by entry, of the arrays in column ``part``, each with ``size`` entries."""
    each = parts.select(F.posexplode("part").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("value"))
    found = each.toArrow()
    out = np.zeros(size, np.float64 if pa.types.is_floating(found.schema.field("value").type) else np.int64)
    out[found["at"].to_numpy()] = found["value"].to_numpy()
    return out
