"""Telling the language of a text by its words, and by parts of words it doesn't know."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brasa.llm.text import read_corpus

WORDS = re.compile(r"[^\W\d_]+")
#: Longest part of a word that is scored, then shorter ones.
LONGEST = 4
#: Words whose score a worker keeps.
REMEMBERED = 150_000


class LanguageModel(NamedTuple):
    """``words`` and ``parts`` give the log frequency in each of ``languages``."""

    languages: list[str]
    words: dict[str, list[float]]
    parts: dict[str, list[float]]


def learn_languages(
    docs: DataFrame, max_rows: int = 10_000, min_count: int = 3, max_words: int = 50_000, max_parts: int = 100_000
) -> LanguageModel:
    """A model of the languages in column ``lang`` of ``docs`` (doc_id, text, lang).

    Learns from whole texts of at most about ``max_rows`` labelled rows of each
    language, chosen by a hash of the text; a language with fewer rows is learned from
    all of them. Counting runs on the executors; of the counts, the
    ``max_words`` most frequent words and the ``max_parts`` most frequent parts come
    to the driver. Rows without text or language teach nothing.
    """
    rows = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang")
    large = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().where(F.col("count") > max_rows).collect()}
    if large:
        below = F.create_map(*[F.lit(x) for lang, n in large.items() for x in (lang, int(max_rows / n * (1 << 30)))])
        chosen = F.pmod(F.xxhash64(F.lit("learn"), "text"), F.lit(1 << 30)) < below[F.col("lang")]
        rows = rows.where(F.coalesce(chosen, F.lit(True)))
    words = rows.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("gram"))
    words = words.groupBy("lang", "gram").agg(F.count("*").alias("n")).cache()

    places = F.explode(F.sequence(F.lit(1), F.char_length("gram"))).alias("at")
    parts = words.select("gram", "lang", "n", places).withColumn("size", F.explode(F.sequence(F.lit(1), F.lit(LONGEST))))
    parts = parts.where(F.col("at") + F.col("size") - 1 <= F.char_length("gram"))
    parts = parts.select("lang", "n", F.substring("gram", F.col("at"), F.col("size")).alias("gram"))
    parts = parts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))

    languages = sorted(r[0] for r in words.select("lang").distinct().collect())

    def log_frequencies(counts: DataFrame, most: int) -> dict[str, list[float]]:
        by_size = counts.withColumn("size", F.lit(0) if counts is words else F.char_length("gram"))
        totals = {(r["lang"], r["size"]): r["n"] for r in by_size.groupBy("lang", "size").agg(F.sum("n").alias("n")).collect()}
        table = counts.groupBy("gram").agg(
            F.sum("n").alias("n"), F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by")
        )
        table = table.where(F.col("n") >= min_count).orderBy(F.desc("n"), "gram").limit(most)
        out = {}
        for r in table.toLocalIterator():
            size = 0 if counts is words else len(r["gram"])
            out[r["gram"]] = [float(np.log((r["by"].get(k, 0) + 0.1) / (totals.get((k, size), 0) + 100))) for k in languages]
        return out

    model = LanguageModel(languages, log_frequencies(words, max_words), log_frequencies(parts, max_parts))
    words.unpersist()
    return model


class WordScores(dict):
    """Row of ``scores`` for each word, worked out when a word first comes up."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model = model
        self.scores = np.zeros((REMEMBERED, len(model.languages)))

    def __missing__(self, word: str) -> int:
        row = len(self)
        self.scores[row] = self.score(word)
        self[word] = row
        return row

    def score(self, word: str) -> list[float] | float:
        """Log frequency by language: of the word, or else the mean over its longest known parts."""
        known = self.model.words.get(word)
        if known is not None:
            return known
        for size in range(min(LONGEST, len(word)), 0, -1):
            found = [p for i in range(len(word) - size + 1) if (p := self.model.parts.get(word[i : i + size]))]
            if found:
                return [sum(by_language) / len(found) for by_language in zip(*found, strict=True)]
        return 0.0

    def language(self, text: str | None) -> tuple[str, float]:
        if not any(map(str.isalpha, text or "")) or not self.model.languages:
            return "und", 0.0
        words = WORDS.findall(text.lower())
        total = np.zeros(len(self.model.languages))
        for i in range(0, len(words), 10_000):
            if len(self) + 10_000 > REMEMBERED:
                self.clear()
            total += self.scores[[self[w] for w in words[i : i + 10_000]]].sum(axis=0)
        best = int(total.argmax())
        return self.model.languages[best], float(1 / np.exp(total - total[best]).sum())


def predict_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """The rows of ``docs`` in a struct ``doc`` with ``lang_pred`` and its probability ``score``.

    Every word of the text counts: known words by their log frequency in each
    language, others by that of their longest known parts. A text that is NULL or
    has no letter is ``und``, with score 0. Repeated rows get equal answers; other
    columns may have any name or value and are not looked at.
    """

    @F.pandas_udf("struct<lang_pred: string, score: double>")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scores = WordScores(model)
        for texts in batches:
            yield pd.DataFrame([scores.language(t) for t in texts], columns=["lang_pred", "score"])

    out = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), predict(docs[text]).alias("p"))
    return out.select("doc", "p.lang_pred", "p.score")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning, to measure on: a quarter, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_corpus(spark, folder, "documents")
    model = learn_languages(docs.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))))
    out = predict_languages(docs.select("doc_id", "text"), model)
    return out.select("doc.doc_id", held_out(F.col("doc.doc_id")).alias("held_out"), "lang_pred", "score")
