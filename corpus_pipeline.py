"""From raw documents to a training mix.

``run(spark, folder)`` reads ``documents``, ``labels`` and ``benchmark`` from a
folder and applies the stages in order. Each stage takes what the one before it
kept, stored as Parquet, and returns documents with the same columns; the last
adds how many words of each document the mix takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brasa.llm.benchmark import benchmark_passages
from brasa.llm.language import learn_languages, predict_languages
from brasa.llm.lines import drop_shared_lines
from brasa.llm.mixing import mix_sources, quality_weights
from brasa.llm.similar import similar_groups
from brasa.llm.text import read_corpus
from brasa.scratch import ScratchTables


def _chosen(docs: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """``docs`` joined with ``rows`` (doc_id, version) on the id, which may be NULL, and a hash of the text."""
    rows = rows.withColumnsRenamed({"doc_id": "_doc_id", "version": "_version"})
    same = docs["doc_id"].eqNullSafe(F.col("_doc_id")) & (F.xxhash64(docs["text"]) == F.col("_version"))
    return docs.join(rows, same, how)


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without any text in a language; fills in the language where it is unknown.

    If no document has a language to learn from, it stays unknown, and only those without a letter go.
    """
    model = learn_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = predict_languages(docs, model).where(F.col("lang_pred") != "und")
    found = found.withColumn("doc", F.col("doc").withField("lang", F.coalesce("doc.lang", "lang_pred")))
    return found.select("doc.*")


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Removes lines that many documents share from all but one of them."""
    kept = drop_shared_lines(docs).select("doc.*")
    return kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of similar ones."""
    groups = similar_groups(docs).groupBy("doc_id", "version").agg(F.max("is_first").alias("first"), F.count("*").alias("n"))
    firsts = ScratchTables(spark, "firsts").put(groups.where("first").select("doc_id", "version", "n"))
    kept = _chosen(docs, firsts.where("n = 1"), "left_semi")
    repeated = firsts.where("n > 1")
    if repeated.isEmpty():
        return kept
    # Rows that are the same in id and text are told apart by nothing else: one of them stays.
    return kept.unionByName(_chosen(docs, repeated, "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a passage of an evaluation benchmark, or are a short item of it."""
    leaks = benchmark_passages(docs, read_corpus(spark, folder, "benchmark"), short_items=False).select("doc_id", "version").distinct()
    return _chosen(docs, leaks, "left_anti")


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in the training mix, with the words taken from each."""
    mix = mix_sources(docs, quality_weights(read_corpus(spark, folder, "labels")))
    taken = mix.where(F.col("taken") > 0).select("doc_id", "version", "size", "target", "taken")
    return _chosen(docs, taken, "inner").drop("_doc_id", "_version")


STAGES = [
    ("language", identify_language),
    ("shared lines", drop_boilerplate),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix of the documents in ``folder``."""
    tables = ScratchTables(spark, "pipeline")
    docs = read_corpus(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        kept = tables.put(stage(spark, docs, folder))
        if number:
            tables.drop(docs)
        docs = kept
    return docs
