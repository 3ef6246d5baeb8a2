"""Learned jobs: incident type from reviewed posts, and next week's incident volume."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brasa.operators.classifier import classifier_features, fit_classifier, predict
from brasa.operators.posts import tweet_number
from brasa.plans.incidents import curated_incidents, latest_landings
from brasa.plans.quality import review_labels
from brasa.sources.tables import read_table

log = logging.getLogger(__name__)


def holdout(tweet_id) -> object:
    """Reviewed posts kept out of training: ids divisible by 5 as numbers."""
    return F.coalesce((tweet_number(tweet_id) % 5) == 0, F.lit(False))


def featured_posts(spark: SparkSession, base: str, only: DataFrame | None = None) -> DataFrame:
    """Original posts with their features, one per id; of those named in ``only`` (tweet_id), if given."""
    posts = latest_landings(spark, base, only=only).select("tweet_id", "text_clean", "tipo_incidente")
    return classifier_features(posts)


def labelled_posts(spark: SparkSession, base: str, held_out: bool) -> DataFrame:
    """Featured original posts with their review label, in the hold-out or outside it."""
    reviews = review_labels(read_table(spark, base, "reviews")).where(holdout(F.col("tweet_id")) == held_out)
    labels = reviews.select("tweet_id", F.col("reviewed").alias("label"))
    return featured_posts(spark, base, only=labels.select("tweet_id")).join(labels, "tweet_id")


def learn_incident_type(spark: SparkSession, base: str) -> DataFrame:
    """Labels every original post with a model fitted on reviewed posts outside the hold-out."""
    model = fit_classifier(labelled_posts(spark, base, held_out=False))
    return predict(model, featured_posts(spark, base)).select("tweet_id", "predicted", "confidence")


def holdout_accuracy(spark: SparkSession, base: str, predictions: DataFrame) -> dict[str, float]:
    """Share of hold-out posts where the model and the keyword rules agree with the review."""
    joined = labelled_posts(spark, base, held_out=True).join(predictions, "tweet_id")
    row = joined.agg(
        F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("model"),
        F.avg((F.col("tipo_incidente") == F.col("label")).cast("double")).alias("rules"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    return {"model": row["model"], "rules": row["rules"], "n": row["n"]}


def daily_series(curated: DataFrame) -> DataFrame:
    """Incidents per type and day over the whole dated span, missing days as 0.

    The per-type table has one row per label, so the span it carries (by an
    unpartitioned window) is computed over a handful of rows.
    """
    c = curated.where(F.col("fecha").isNotNull()).groupBy("tipo_incidente", "fecha").agg(
        F.count(F.lit(1)).alias("n")
    )
    everywhere = Window.partitionBy()
    types = c.groupBy("tipo_incidente").agg(F.min("fecha").alias("lo"), F.max("fecha").alias("hi"))
    types = types.select("tipo_incidente", F.min("lo").over(everywhere).alias("lo"), F.max("hi").over(everywhere).alias("hi"))
    grid = types.select("tipo_incidente", F.explode(F.sequence("lo", "hi")).alias("fecha"))
    return grid.join(c, ["tipo_incidente", "fecha"], "left").select(
        "tipo_incidente", "fecha", F.coalesce("n", F.lit(0)).cast("long").alias("incidents")
    )


def incident_volume_forecast(spark: SparkSession, base: str, horizon: int = 7, weeks: int = 8) -> DataFrame:
    """Expected incidents per type for each of the ``horizon`` days after the last curated date.

    Seasonal average: the mean of the same weekday over the last ``weeks`` weeks,
    scaled by how the last four weeks compare with that whole window (a level
    adjustment). The daily series has one row per type and calendar day, so the
    windows below run over a small table.
    """
    series = daily_series(curated_incidents(spark, base))
    series = series.withColumn("hi", F.max("fecha").over(Window.partitionBy()))
    recent = series.where(F.col("fecha") > F.date_sub(F.col("hi"), 7 * weeks)).withColumn(
        "dow", F.dayofweek("fecha")
    ).withColumn("late", F.col("fecha") > F.date_sub(F.col("hi"), 28))
    by_dow = recent.groupBy("tipo_incidente", "dow").agg(
        F.avg("incidents").alias("dow_mean"), F.max("hi").alias("hi")
    )
    level = recent.groupBy("tipo_incidente").agg(
        F.avg("incidents").alias("all_mean"), F.avg(F.when(F.col("late"), F.col("incidents"))).alias("late_mean")
    )
    days = by_dow.select(
        "tipo_incidente", "dow", "dow_mean",
        F.explode(F.sequence(F.date_add("hi", 1), F.date_add("hi", horizon))).alias("fecha"),
    ).where(F.dayofweek("fecha") == F.col("dow"))
    out = days.join(level, "tipo_incidente")
    scale = F.when(F.col("all_mean") > 0, F.col("late_mean") / F.col("all_mean")).otherwise(F.lit(1.0))
    return out.select("tipo_incidente", "fecha", (F.col("dow_mean") * scale).alias("expected"))
