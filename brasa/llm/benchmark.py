"""Finding passages of evaluation benchmarks in a corpus."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brasa.llm.text import SENT_BYTES, read_corpus, whole
from brasa.scratch import ScratchTables

BITS = 64


def _words(text: Column) -> Column:
    """Words in lower case without punctuation, at least one (empty) word."""
    return F.split(F.regexp_replace(F.lower(whole(text)), r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", ""), r"[^\p{L}\p{N}]+")


def _shingles(words: Column, size: int) -> Column:
    """Hashes of all runs of ``size`` words in order; fewer words are one run."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - (size - 1), F.lit(1)))
    return F.transform(starts, lambda at: F.xxhash64(*[F.get(words, at - 1 + i) for i in range(size)]))


def simhash(words: Column) -> Column:
    """64 bits that differ in few places between arrays that share most words.

    Each word votes for the bits of its hash and against the others; a word that
    comes twice votes twice.
    """
    votes = F.transform(words, lambda w: F.xxhash64(w))
    bit = lambda i: F.aggregate(votes, F.lit(0), lambda n, h: n + F.shiftrightunsigned(h, i).bitwiseAND(F.lit(1)).cast("int"))
    set_bits = [F.when(2 * bit(i) > F.size(votes), F.lit(1 << i if i < 63 else -(1 << 63))).otherwise(F.lit(0)) for i in range(BITS)]
    return reduce(lambda a, b: a.bitwiseOR(b), set_bits)


def _weighted_similarity(a: Column, b: Column) -> Column:
    """Weighted Jaccard similarity of two arrays of shingles; a shingle weighs as often as it comes."""
    count = lambda items, x: F.size(items) - F.size(F.array_remove(items, x))
    shared = F.aggregate(
        F.array_intersect(a, b), F.lit(0), lambda n, x: n + F.least(count(a, x), count(b, x))
    )
    return shared / (F.size(a) + F.size(b) - shared)


def _blocks(fingerprint: Column, radius: int) -> Column:
    """The fingerprint cut into ``radius`` + 1 blocks, as (number, bits).

    Fingerprints that differ in at most ``radius`` bits agree in at least one block.
    """
    cuts = [BITS * i // (radius + 1) for i in range(radius + 2)]
    return F.array(
        *[
            F.struct(F.lit(i).alias("no"), F.shiftrightunsigned(fingerprint, lo).bitwiseAND(F.lit((1 << (hi - lo)) - 1)).alias("bits"))
            for i, (lo, hi) in enumerate(zip(cuts, cuts[1:], strict=False))
        ]
    )


def _anchors(items: DataFrame, index: DataFrame, similarity: float) -> DataFrame:
    """The runs of each item of which every passage similar to it has at least one.

    A similar passage lacks at most 1 - ``similarity`` of an item's runs, so one more than that many are enough. The
    rarest are taken: phrases that many items share bring nothing together unless an item has nothing else.
    """
    runs = items.select("item", "n", "item_print", F.explode("item_runs").alias("run")).join(index.select("run", "held"), "run")
    runs = runs.groupBy("item", "n", "item_print").agg(F.sort_array(F.collect_list(F.struct("held", "run"))).alias("runs"))
    enough = F.floor(F.size("runs") * (1 - similarity) + 1e-6).cast("int") + 1
    rarest = F.array_distinct(F.slice("runs", F.lit(1), enough)["run"])
    return runs.select("item", "n", "item_print", F.explode(rarest).alias("run"))


def benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    similarity: float = 0.8,
    size: int = 5,
    radius: int = 20,
    sent_bytes: int = SENT_BYTES,
    short_items: bool = True,
) -> DataFrame:
    """Passages of ``docs`` (doc_id, text) that repeat an item of ``benchmark`` (item_id, text).

    Returns doc_id, ``version`` (a hash of the text), item_id, ``start`` (the word at
    which the passage begins), and ``similarity``: the greatest weighted Jaccard
    similarity, on runs of ``size`` words, of the item and a window of as many words.
    Only passages of ``similarity`` or more are returned, one for each document and item.

    A window that shares no run of words with an item has similarity 0, so windows
    are laid only where a document shares one, aligned with it. Their SimHash
    fingerprints meet those of items of the same length that share a telling run (see ``_anchors``)
    by blocks, which finds all within ``radius`` bits; the exact similarity then decides.

    An item of fewer than ``size`` words is one run, so its passages are the places with
    just these words, at similarity 1. As such words also come up by chance,
    ``short_items=False`` finds them only in documents that are nothing else.

    Documents are searched in one pass. The runs of the benchmark are sent to every task if they take no more than
    ``sent_bytes``, so no document moves until it has a match; beyond that, hashes of runs are shuffled, never texts.
    NULL and empty texts on either side match nothing. Items with
    equal text are all reported; repeated rows of a document are reported once.
    """
    tables = ScratchTables(docs.sparkSession, "benchmark")
    items = benchmark.where(F.col("text").isNotNull()).select("item_id", _words(F.col("text")).alias("item_words"))
    items = items.where(F.col("item_words")[0] != "").distinct()
    items = items.select(
        F.monotonically_increasing_id().alias("item"),
        "item_id",
        F.size("item_words").alias("n"),
        _shingles(F.col("item_words"), size).alias("item_runs"),
        simhash(F.col("item_words")).alias("item_print"),
    )
    items = tables.put(items)
    is_short = (F.col("n") < size) & F.lit(short_items)
    index = items.select("n", is_short.alias("short"), F.posexplode("item_runs").alias("item_at", "run"))
    index = index.groupBy("run").agg(F.count("*").alias("held"), F.collect_set(F.struct("n", "short", "item_at")).alias("places"))
    index = tables.put(index)
    lengths = [row.n for row in items.where(is_short).select("n").distinct().collect()]
    taken = index.agg(F.sum(32 + 16 * F.size("places"))).first()[0] or 0
    places = index.select("run", "places")

    words = docs.select("doc_id", F.xxhash64("text").alias("version"), _words(F.col("text")).alias("words"))
    runs = [F.transform(_shingles(F.col("words"), n), lambda run, at: F.struct(at.alias("at"), run.alias("run"))) for n in [*lengths, size]]
    runs = words.select("doc_id", "version", F.inline(F.concat(*runs)))
    hits = runs.join(F.broadcast(places) if taken <= sent_bytes else places, "run")
    hits = hits.select("doc_id", "version", "run", "at", F.explode("places").alias("p"))
    start = F.greatest(F.col("at") - F.col("p.item_at"), F.lit(0)).alias("start")
    hits = hits.select("doc_id", "version", start, "p.n", F.when(F.col("p.short"), F.col("run")).alias("short_run"))
    # Every place of a long item counts, of a short one only the first.
    place = F.when(F.col("short_run").isNull(), F.col("start")).alias("place")
    hits = tables.put(hits.groupBy("doc_id", "version", "n", "short_run", place).agg(F.min("start").alias("start")))

    starts = hits.where(F.col("short_run").isNull())
    starts = starts.groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "n")).alias("windows"))
    whole_texts = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("v"), "text")
    windows = whole_texts.join(starts, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("v") == F.col("version")))
    windows = windows.dropDuplicates(["doc_id", "version"])
    windows = windows.select("doc_id", "version", _words(F.col("text")).alias("words"), "windows")
    cut = F.transform(
        "windows", lambda w: F.struct(w["start"].alias("start"), w["n"].alias("n"), F.slice(F.col("words"), w["start"] + 1, w["n"]).alias("words"))
    )
    windows = windows.select("doc_id", "version", F.explode(cut).alias("w")).select("doc_id", "version", "w.*")
    windows = windows.select(
        F.monotonically_increasing_id().alias("window"),
        "doc_id", "version", "start", "n", _shingles(F.col("words"), size).alias("runs"), simhash(F.col("words")).alias("print"),
    )
    windows = tables.put(windows)

    anchors = tables.put(_anchors(items.where(~is_short), index, similarity))
    telling = windows.select("window", "n", "print", F.explode(F.array_distinct("runs")).alias("run"))
    telling = telling.join(anchors.select("n", "run").distinct(), ["n", "run"], "left_semi")
    telling = telling.withColumn("block", F.explode(_blocks(F.col("print"), radius)))
    anchors = anchors.withColumn("block", F.explode(_blocks(F.col("item_print"), radius)))
    near = telling.join(anchors, ["n", "run", "block"]).where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= radius)
    near = near.select("window", "item").distinct().join(windows.drop("n", "print"), "window")
    near = near.join(items.select("item", "item_id", "item_runs"), "item")
    near = near.withColumn("similarity", _weighted_similarity(F.col("runs"), F.col("item_runs")))
    near = near.where(F.col("similarity") >= similarity)
    near = near.groupBy("doc_id", "version", "item_id").agg(
        F.min_by("start", F.struct(-F.col("similarity"), "start")).alias("start"), F.max("similarity").alias("similarity")
    )
    if not lengths:
        return near
    short = items.where(is_short).select("item_id", F.col("item_runs")[0].alias("short_run"))
    same = hits.join(short, "short_run").groupBy("doc_id", "version", "item_id")
    return near.unionByName(same.agg(F.min("start").alias("start"), F.lit(1.0).alias("similarity")))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the place and similarity of each."""
    found = benchmark_passages(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "benchmark"))
    return found.select("doc_id", "item_id", "start", "similarity")
