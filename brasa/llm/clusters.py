"""Clustering of vectors around centroids, with zone maps along a space-filling curve."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brasa.llm.text import read_corpus
from brasa.llm.vectors import add_up, integer_vectors, to_matrix
from brasa.scratch import ScratchTables

Batches = Iterator[pa.RecordBatch]
#: Vectors in a block with one box around them.
BLOCK_ROWS = 32
#: Steps in each direction of the grid that the curve runs through, as a power of two.
CURVE_BITS = 4


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place of each cell (a row of coordinates below 2**bits) on the Hilbert curve, as big-endian bytes.

    Coordinates are turned into the curve's own by undoing its rotations from the coarsest
    level to the finest, followed by a Gray code; their bits, interleaved, are the place.
    """
    axes = cells.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for axis in axes:
            flip = (axis >> level & 1).astype(bool)
            swap = np.where(flip, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(flip, below, swap)
            axis ^= swap
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    turned = np.zeros_like(axes[-1])
    for level in range(bits - 1, 0, -1):
        turned ^= np.where(axes[-1] >> level & 1, (1 << level) - 1, 0)
    axes ^= turned
    planes = [axes >> level & 1 for level in range(bits - 1, -1, -1)]
    return np.packbits(np.concatenate(planes).astype(np.uint8), axis=0).T


def _blocks(tables: ScratchTables, rows: DataFrame, length: int) -> DataFrame:
    """``rows`` in the order of the curve, stored in blocks: ids, vectors, and the box around them."""
    least, most = rows.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    step = (most - least + 1) / (1 << CURVE_BITS) if least is not None else 1

    def locate(batches: Batches) -> Batches:
        for batch in batches:
            cells = ((to_matrix(batch.column("vector"), length) - least) / step).astype(np.int64)
            keys = [k.tobytes() for k in hilbert_keys(cells, CURVE_BITS)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.binary())], ["vec_id", "vector", "key"])

    def pack(batches: Batches) -> Batches:
        for batch in batches:
            vectors = to_matrix(batch.column("vector"), length)
            starts = np.arange(0, len(vectors), BLOCK_ROWS)
            ends = np.append(starts, len(vectors)).astype(np.int32)
            boxes = [f.reduceat(vectors, starts) for f in (np.minimum, np.maximum)] if len(vectors) else [vectors, vectors]
            columns = [
                pa.ListArray.from_arrays(ends, batch.column("vec_id")),
                pa.ListArray.from_arrays(ends * length, pa.array(vectors.ravel())),
                *[pa.array(list(box), pa.list_(pa.int64())) for box in boxes],
            ]
            yield pa.RecordBatch.from_arrays(columns, ["ids", "vectors", "low", "high"])

    # Ids part equal vectors, however many there are.
    placed = tables.put(rows.mapInArrow(locate, "vec_id long, vector array<long>, key binary"))
    ordered = placed.repartitionByRange("key", "vec_id").sortWithinPartitions("key", "vec_id").select("vec_id", "vector")
    return tables.put(ordered.mapInArrow(pack, "ids array<long>, vectors array<long>, low array<long>, high array<long>"))


def _assign(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The vectors of some blocks, the nearest centroid of each, and its squared distance.

    No vector of a block is farther from a centroid than the far corner of its box, and none
    is nearer than the box itself. A centroid whose least distance exceeds another one's greatest
    cannot be the nearest of any vector there.
    """
    length = centroids.shape[1]
    low, high = (to_matrix(batch.column(c), length)[:, None] for c in ("low", "high"))
    near = np.square(np.maximum(np.maximum(low - centroids, centroids - high), 0)).sum(axis=2)
    far = np.square(np.maximum(np.abs(centroids - low), np.abs(centroids - high))).sum(axis=2)
    possible = near <= far.min(axis=1, keepdims=True)
    sizes = np.diff(batch.column("ids").offsets.to_numpy())
    vectors = to_matrix(batch.column("vectors"), length)
    cluster, distance = np.zeros(len(vectors), np.int64), np.full(len(vectors), np.iinfo(np.int64).max)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero(np.repeat(possible[:, number], sizes))
        apart = vectors[rows] - centroid
        found = np.einsum("ij,ij->i", apart, apart)
        closer = found < distance[rows]
        cluster[rows[closer]], distance[rows[closer]] = number, found[closer]
    return vectors, cluster, distance


def cluster_vectors(rows: DataFrame, starts: DataFrame, length: int, rounds: int = 10) -> DataFrame:
    """Each of ``rows`` (vec_id, ``vector`` of whole numbers) with the nearest of some centroids.

    The centroids are first the vectors of ``starts``, in its order. In each of ``rounds``
    rounds every vector goes to the nearest one (squared Euclidean distance, the smaller
    number at a tie), and every centroid moves to the mean of its vectors, rounded down; one
    without any stays. Then vectors are assigned once more. Returns vec_id, cluster,
    distance, ``cluster_inertia`` and ``inertia`` (the distances summed over the cluster and over
    all), and ``centroid``. Vectors of any other length than ``length`` take no part; repeated rows
    count each time, and without any centroid no row is returned. Components below 2**28 keep distances within 64 bits.

    The vectors are stored once in the order of a Hilbert curve, in blocks with the least
    and greatest value of each component. A round compares a block only with centroids that its box
    allows, and returns counts and sums for each task and cluster.
    """
    spark = rows.sparkSession
    tables = ScratchTables(spark, "clusters")
    alike = F.size("vector") == length
    centroids = np.array([r.vector for r in starts.where(alike).collect()], np.int64).reshape(-1, length)
    blocks = _blocks(tables, rows.where(alike & F.lit(len(centroids) > 0)), length)

    def gather(batches: Batches) -> Batches:
        sums = np.zeros((len(centroids), 1 + length), np.int64)
        for batch in batches:
            vectors, cluster, _ = _assign(batch, centroids)
            for number in range(len(centroids)):
                own = vectors[cluster == number]
                sums[number] += np.append(len(own), own.sum(axis=0))
        yield pa.RecordBatch.from_pydict({"part": pa.array([sums.ravel()], pa.list_(pa.int64()))})

    for _ in range(rounds):
        sums = add_up(blocks.mapInArrow(gather, "part array<long>"), centroids.size + len(centroids))
        sums = sums.reshape(len(centroids), 1 + length)
        moved = np.where(sums[:, :1] > 0, sums[:, 1:] // np.maximum(sums[:, :1], 1), centroids)
        if (moved == centroids).all():  # no later round would move them either
            break
        centroids = moved

    def nearest(batches: Batches) -> Batches:
        for batch in batches:
            _, cluster, distance = _assign(batch, centroids)
            yield pa.RecordBatch.from_arrays([batch.column("ids").flatten(), pa.array(cluster), pa.array(distance)], ["vec_id", "cluster", "distance"])

    assigned = tables.put(blocks.mapInArrow(nearest, "vec_id long, cluster long, distance long"))
    inertia = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    about = [(i, inertia[i], sum(inertia.values()), c.tolist()) for i, c in enumerate(centroids) if i in inertia]
    about = spark.createDataFrame(about, "cluster long, cluster_inertia long, inertia long, centroid array<long>")
    out = assigned.join(F.broadcast(about), "cluster")  # a row for each centroid
    return out.select("vec_id", F.col("cluster").cast("int").alias("cluster"), "distance", "cluster_inertia", "inertia", "centroid")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings of 64 components in 8 clusters; the vectors that centroids start from are drawn by a hash of their ids."""
    rows = integer_vectors(read_corpus(spark, folder, "embeddings"), scale=1024).where(F.size("vector") == 64)
    drawn = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256)
    starts = rows.where(F.col("vec_id").isNotNull()).orderBy(drawn, "vector").limit(8)
    out = cluster_vectors(rows, starts, length=64)
    return out.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")
