"""Mixing sources to target weights by weighted sampling without replacement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brasa.llm.text import WORD, read_corpus, whole
from brasa.scratch import ScratchTables


def source_targets(
    sources: DataFrame, weights: Sequence[float], total_share: float, max_epochs: float
) -> DataFrame:
    """``sources`` (source, source_size, n_docs) with the words that each gives to the mix.

    Sources by code point, NULL last, have the ``weights`` in turn. They share
    ``total_share`` of all words by weight; none gives more than ``max_epochs``
    times its size, and what it can't give is shared among the others. The sources
    that reach their limit first are those with the least limit for their weight,
    so ordering by that ratio settles all of them in one pass.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    ranked = sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
    limit = F.col("source_size") * float(max_epochs)
    ranked = ranked.withColumns(
        {
            "most": limit,
            "ratio": limit / F.col("weight"),
            "total": F.sum("source_size").over(everything) * float(total_share),
        }
    )
    so_far = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("most").over(so_far.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    still = F.sum("weight").over(so_far.rowsBetween(0, Window.unboundedFollowing))
    ranked = ranked.withColumn("full", (F.col("total") - before) / still >= F.col("ratio"))
    given = F.sum(F.when(F.col("full"), F.col("most")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything)
    level = (F.col("total") - given) / open_weight
    target = F.when(F.col("full"), F.col("most")).otherwise(F.least(F.col("most"), level * F.col("weight")))
    return ranked.select("source", "source_size", "n_docs", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    quality: DataFrame | None = None,
    weights: Sequence[float] = (5, 2, 1),
    total_share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """How many words of each document of ``docs`` a mix of its sources takes.

    Returns, for each row of ``docs`` (doc_id, source, text): doc_id, ``size`` in
    words, ``source_size``, the ``target`` of its source, ``taken``, and source and
    ``version`` (a hash of the text). A source first gives complete epochs. The
    rest comes from documents in order of exponential keys divided by their
    quality weight (``quality``: doc_id, weight; 1 where it has none), up to the
    target; of the document in which the target falls, only the words that are
    still missing count.

    NULL text has no words; rows without a source form a source of their own;
    repeated rows are sampled as rows of their own. Reruns give the same mix.

    No source is ever sorted as a whole: keys fall into about as many ranges as
    the root of the source's documents, ranges are summed, and only the one range
    in which the target falls is ordered.
    """
    tables = ScratchTables(docs.sparkSession, "mix")
    sized = docs.select(
        "doc_id",
        "source",
        F.regexp_count(whole(F.col("text")), F.lit(WORD)).cast("long").alias("size"),
        F.xxhash64("text").alias("version"),
    )
    if quality is None:
        sized = sized.withColumn("quality", F.lit(1.0))
    else:
        known = quality.where(F.col("weight") > 0).groupBy("doc_id").agg(F.avg("weight").alias("quality"))
        sized = sized.join(known, "doc_id", "left").withColumn("quality", F.coalesce("quality", F.lit(1.0)))
    drawn = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "version"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    sized = tables.put(sized.withColumn("key", -F.log(drawn) / F.col("quality")).drop("quality"))

    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    targets = tables.put(source_targets(sources, weights, total_share, max_epochs))
    targets = targets.withColumnRenamed("source", "of_source")
    rows = sized.join(targets, F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rows = rows.withColumn("epochs", epochs.cast("long"))
    rows = rows.withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    rows = rows.withColumn("range", F.floor((1 - F.exp(-F.col("key"))) * F.ceil(F.sqrt("n_docs"))))

    ranges = rows.groupBy("source", "range").agg(F.sum("size").alias("in_range"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = tables.put(ranges.withColumn("before", F.coalesce(F.sum("in_range").over(earlier), F.lit(0))))
    ranges = ranges.select(F.col("source").alias("s"), F.col("range").alias("r"), "in_range", "before")
    rows = rows.join(ranges, F.col("source").eqNullSafe(F.col("s")) & (F.col("range") == F.col("r"))).drop("s", "r")

    split = (F.col("before") < F.col("rest")) & (F.col("before") + F.col("in_range") > F.col("rest"))
    in_order = Window.partitionBy("source").orderBy("key", "doc_id", "version")
    ahead = F.coalesce(F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    missing = F.floor(F.col("rest")) - F.col("before") - ahead
    ordered = rows.where(split).withColumn("part", F.greatest(F.lit(0), F.least(F.col("size"), missing)))
    whole_ranges = rows.where(~split).withColumn("part", F.when(F.col("before") < F.col("rest"), F.col("size")).otherwise(0))
    return ordered.unionByName(whole_ranges).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("epochs") * F.col("size") + F.col("part")).cast("long").alias("taken"),
        "source",
        "version",
    )


def quality_weights(labels: DataFrame) -> DataFrame:
    """Sampling weights from quality labels: 2 for good documents, 0.5 for poor ones."""
    return labels.where(F.col("quality").isNotNull()).select(
        "doc_id", F.when(F.col("quality") > 0, 2.0).otherwise(0.5).alias("weight")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the training mix takes from each document, good documents first."""
    labels = read_corpus(spark, folder, "labels")
    return mix_sources(read_corpus(spark, folder, "documents"), quality_weights(labels))
