"""Row filters and per-account limits over raw posts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brasa.functions.dates import parse_instant

REPOST_KINDS = ("retweets", "replies")


def original_posts(df: DataFrame, kind: str | Column = "kind", exclude: Sequence[str] = REPOST_KINDS) -> DataFrame:
    """Drops reposts and replies; NULL or any other kind stays (exact, case-sensitive)."""
    k = F.col(kind) if isinstance(kind, str) else kind
    return df.where(k.isNull() | ~k.isin(*exclude))


def tweet_number(tweet_id: Column) -> Column:
    """A post id read as a number, for ordering ids numerically."""
    return tweet_id.try_cast("decimal(38,0)")


def latest_per_account(df: DataFrame, limits: DataFrame, account: str = "account") -> DataFrame:
    """At most ``max_results`` newest posts per account, ranked from 1.

    ``limits`` (one row per account with its ``max_results``) is joined on ``account``. Newest is by
    ``created_at`` as an instant (unparsable last), ties to the larger id. The
    largest limit is read once and used as a literal bound on the rank, which lets
    Spark keep only that many rows per account in every task before the shuffle,
    so a busy account never sends all its posts to one task.
    """
    bound = limits.agg(F.max("max_results")).first()[0] or 0
    w = Window.partitionBy(account).orderBy(
        parse_instant(F.col("created_at")).desc_nulls_last(),
        tweet_number(F.col("tweet_id")).desc_nulls_last(),
        F.col("tweet_id").desc(),
    )
    joined = df.join(limits, account)
    ranked = joined.withColumn("rank", F.row_number().over(w).cast("long"))
    return ranked.where(F.col("rank") <= F.lit(bound)).where(F.col("rank") <= F.col("max_results")).drop("max_results")


def union_batches(*dfs: DataFrame) -> DataFrame:
    """Concatenates post batches by column name, keeping duplicates."""
    if not dfs:
        raise ValueError("nothing to union")
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out
