"""Approximate and sampled answers with stated error bounds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brasa.functions.units import split_units
from brasa.plans.incidents import curated_incidents, latest_landings
from brasa.plans.quality import account_latencies
from brasa.session import shared_dir
from brasa.sources.tables import read_table

# Relative standard deviation of the HyperLogLog++ sketch behind approximate distinct counts.
DISTINCT_RSD = 0.01
# Accuracy of the percentile sketch: rank error at most 1 / accuracy of the row count.
PERCENTILE_ACCURACY = 10_000


def approx_distinct_units_daily(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct unit codes per local date (HyperLogLog++, about 1% error).

    Days whose incidents name no unit keep a row with 0.
    """
    cur = curated_incidents(spark, base).where(F.col("fecha").isNotNull())
    units = cur.select("fecha", F.explode_outer(split_units(F.col("unidades"))).alias("unit"))
    return units.groupBy("fecha").agg(F.approx_count_distinct("unit", rsd=DISTINCT_RSD).alias("units"))


def approx_latency_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Per requested account: exact post count and sketch-based 50th, 90th and 99th
    percentile landing delays (each an actual latency within 0.01% of its rank)."""
    lat = account_latencies(read_table(spark, base, "posts"))
    q = F.percentile_approx("latency", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    g = lat.groupBy("account").agg(F.count(F.lit(1)).alias("posts"), q.alias("_q"))
    return g.select("account", "posts", *[F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def heavy_hitters(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Values of ``column`` holding at least ``min_share`` of the non-NULL rows, with counts.

    Counts are exact (a partial, map-side combined aggregation), so the reported
    estimates have zero error. The per-value counts are checkpointed once, then
    summed for the total (the only number that reaches the driver) and filtered.
    """
    shared_dir(df.sparkSession)
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    total = counts.agg(F.sum("n").alias("t")).first()["t"] or 0
    return counts.where(F.col("n") >= F.lit(min_share * total))


def approx_top_locations(spark: SparkSession, base: str, min_share: float = 0.0015) -> DataFrame:
    """Locations holding at least ``min_share`` of the located incidents."""
    hits = heavy_hitters(curated_incidents(spark, base), "ubicacion", min_share)
    return hits.select("ubicacion", F.col("n").cast("long").alias("incidents"))


def uniform_draw(key: Column, seed: int) -> Column:
    """A reproducible uniform number in [0, 1) from a key and a seed (no partition dependence)."""
    bits = F.xxhash64(key, F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))
    return bits.cast("double") / float(1 << 53)


def stratified_sample(df: DataFrame, stratum: str, key: str, per_stratum: int, seed: int) -> DataFrame:
    """Each row drawn independently with probability min(1, per_stratum / stratum size).

    Stratum sizes are one small aggregate (one row per stratum); draws hash the
    row key with the seed, so the same seed gives the same sample on any layout.
    """
    sizes = df.groupBy(stratum).agg(F.count(F.lit(1)).alias("_c"))
    probs = sizes.select(stratum, F.least(F.lit(1.0), F.lit(float(per_stratum)) / F.col("_c")).alias("_p"))
    joined = df.join(F.broadcast(probs), stratum)
    return joined.where(uniform_draw(F.col(key), seed) < F.col("_p")).drop("_p")


def review_sample(spark: SparkSession, base: str, m: int = 200, seed: int = 7) -> DataFrame:
    """A type-balanced random sample of original posts for manual review."""
    posts = latest_landings(spark, base).select("tweet_id", "tipo_incidente", "text")
    return stratified_sample(posts, "tipo_incidente", "tweet_id", m, seed)
