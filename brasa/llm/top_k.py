"""Exact search for the rows with the highest inner products, by histograms of all scores."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brasa.llm.text import read_corpus
from brasa.llm.vectors import integer_vectors, to_matrix
from brasa.scratch import ScratchTables

Batches = Iterator[pa.RecordBatch]
#: Each look at the scores tells this many bits more of every k-th highest one.
BITS = 8
#: Scores that a task holds at a time.
HELD = 1 << 22


def _scores(batches: Batches, ids: np.ndarray, queries: np.ndarray, exact: type) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids of some rows, and their scores with each query; a query's own row scores less than any other."""
    rows = max(1, HELD // len(ids))
    for batch in batches:
        everyone = batch.column("vec_id").to_numpy()
        vectors = to_matrix(batch.column("vector"), queries.shape[1]).astype(exact)
        for at in range(0, len(everyone), rows):
            who = everyone[at : at + rows]
            scores = (vectors[at : at + rows] @ queries.T).astype(np.int64)
            for i in np.flatnonzero(np.isin(who, ids)):
                scores[i, ids == who[i]] = np.iinfo(np.int64).min
            yield who, scores


def _best(query: np.ndarray, who: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The first ``k`` entries of each query, by falling score, then by id."""
    order = np.lexsort((who, -score, query))
    query, who, score = query[order], who[order], score[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    return query[place < k], who[place < k], score[place < k]


def _count_bins(ids: np.ndarray, queries: np.ndarray, exact: type, low: np.ndarray, need: np.ndarray, shift: int) -> Callable[[Batches], Batches]:
    """How many scores of each query fall into each of the bins from ``low`` up, each 2**shift wide."""

    def count(batches: Batches) -> Batches:
        bins = 1 << BITS
        counts = np.zeros(len(ids) * bins, np.int64)
        for _, scores in _scores(batches, ids, queries, exact):
            row, query = np.nonzero(scores >= low)
            place = (scores[row, query] - low[query]) >> shift
            inside = place < bins
            counts += np.bincount(query[inside] * bins + place[inside], minlength=len(counts))
        counts = counts.reshape(-1, bins)
        above = counts[:, ::-1].cumsum(axis=1)[:, ::-1] - counts
        # Where these rows alone have enough above a bin, the score sought is not in it.
        query, place = np.nonzero((counts > 0) & (above < need[:, None]))
        yield pa.RecordBatch.from_pydict({"query": query, "bin": place, "n": counts[query, place], "need": need[query]})

    return count


def _choose(ids: np.ndarray, queries: np.ndarray, exact: type, least: np.ndarray, k: int) -> Callable[[Batches], Batches]:
    """The rows that score ``least`` or more with each query; of equal scores only the ``k`` smallest ids."""

    def choose(batches: Batches) -> Batches:
        best = tuple(np.zeros(0, np.int64) for _ in range(3))
        for who, scores in _scores(batches, ids, queries, exact):
            row, query = np.nonzero(scores >= least)
            best = tuple(map(np.concatenate, zip(best, (query, who[row], scores[row, query]), strict=True)))
            if len(best[0]) > max(HELD // 4, 2 * k * len(ids)):
                best = _best(*best, k)
        query, who, score = _best(*best, k)
        yield pa.RecordBatch.from_pydict({"query": query, "query_id": ids[query], "vec_id": who, "score": score})

    return choose


def _search(rows: DataFrame, ids: np.ndarray, queries: np.ndarray, bound: int, k: int) -> DataFrame:
    """The ``k`` best of ``rows`` for each query; no score is beyond ``bound`` either way."""
    exact = np.float64 if bound < 1 << 53 else np.int64
    queries = queries.astype(exact)
    low, need = np.full(len(ids), -bound), np.full(len(ids), k)
    rounds = -(-(2 * bound + 1).bit_length() // BITS)
    from_top = Window.partitionBy("query").orderBy(F.desc("bin"))
    for shift in range(BITS * (rounds - 1), -1, -BITS):
        counted = rows.mapInArrow(_count_bins(ids, queries, exact, low, need, shift), "query long, bin long, n long, need long")
        counted = counted.groupBy("query", "bin").agg(F.sum("n").alias("n"), F.max("need").alias("need"))
        counted = counted.withColumn("above", F.sum("n").over(from_top) - F.col("n")).where("above < need")
        found = counted.groupBy("query").agg(F.min(F.struct("bin", "above")).alias("at")).select("query", "at.*").toArrow()
        query = found["query"].to_numpy()
        low[query] += found["bin"].to_numpy() << shift
        need[query] -= found["above"].to_numpy()
    chosen = rows.mapInArrow(_choose(ids, queries, exact, low, k), "query long, query_id long, vec_id long, score long")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    chosen = chosen.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return chosen.select("query_id", "rank", "vec_id", "score")


def top_scores(rows: DataFrame, is_query: Column, k: int = 20, block_rows: int = 1 << 14) -> DataFrame:
    """The ``k`` rows with the highest inner products for each query, compared with every row.

    ``rows`` has vec_id and ``vector``, whole numbers; ``is_query`` tells which of
    them are queries. Returns query_id, rank from 1, vec_id and score; equal scores go
    to the smaller vec_id. A query with fewer than ``k`` other rows gets them all.
    Rows with the query's own id are not its candidates, so repeated rows do not find
    each other; a repeated query gets its rows again. Rows without an id take no part,
    and vectors meet only those of their own length. Scores must fit in 62 bits.

    Queries are taken in blocks of about ``block_rows``, small enough to go along with
    every task. For each block all rows are scored, and a histogram of the scores over
    all tasks tells in which bin the k-th highest score of each query lies. That bin is
    divided again until the score is known exactly; then only rows that reach it
    are returned by the tasks. Neither equal scores nor equal vectors gather anywhere:
    a task gives at most ``k`` rows for each query.
    """
    tables = ScratchTables(rows.sparkSession, "top_scores")
    rows = rows.where(F.col("vec_id").isNotNull())
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    kinds = rows.groupBy(F.size("vector").alias("length")).agg(
        F.max(square).alias("bound"), F.count(F.when(is_query, True)).alias("queries")
    )
    queries = tables.put(rows.where(is_query).withColumn("row", F.monotonically_increasing_id()))
    out = rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    for kind in kinds.where("queries > 0").collect():
        if kind.bound >= 1 << 62:
            raise ValueError("inner products of these vectors do not fit in 62 bits")
        alike = F.size("vector") == kind.length
        blocks = -(-kind.queries // block_rows)
        for block in range(blocks):
            some = queries.where(alike & (F.pmod(F.xxhash64("row"), F.lit(blocks)) == block)).toArrow().combine_chunks()
            if some.num_rows:
                vectors = to_matrix(some["vector"].chunk(0), kind.length)
                found = _search(rows.where(alike), some["vec_id"].to_numpy(), vectors, int(kind.bound) + 1, k)
                out = out.unionByName(tables.put(found))
    return out


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors most like each twentieth one, by inner products of fixed-point components."""
    return top_scores(integer_vectors(read_corpus(spark, folder, "embeddings"), scale=64), F.col("vec_id") % 20 == 0)
