"""Scoring texts for toxicity with a chain of linear models."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brasa.llm.text import read_corpus, whole
from brasa.scratch import ScratchTables

#: Letters of a word's beginnings that count as words of their own.
BEGINNINGS = (4, 5)


class ToxicityChain(NamedTuple):
    """For each category, in order, a model or the one probability that all texts get."""

    categories: tuple[str, ...]
    models: tuple[LogisticRegressionModel | float, ...]
    features: int


def _features(df: DataFrame, known: Sequence[str], size: int) -> DataFrame:
    """Column ``_features``: the words of ``_text``, each once, how many of them begin alike, and ``known`` probabilities.

    Inflected forms of a word share their beginning, so the forms that learning has not
    seen count too, and a text with several of them differs from one with a single mention.
    The probability of an earlier category counts as a word for each tenth.
    """
    words = F.array_distinct(F.split(F.lower(whole(F.col("_text"))), r"[^\p{L}\p{N}]+"))
    parts = F.transform(words, lambda w: F.array(w, *[F.concat(F.substring(w, 1, n), F.lit("-")) for n in BEGINNINGS]))
    tenths = [F.array(F.concat(F.lit(f"{name} "), _tenth(name))) for name in known]
    return _hashing(size).transform(df.withColumn("_parts", F.concat(F.flatten(parts), *tenths))).drop("_parts")


def _hashing(size: int) -> HashingTF:
    return HashingTF(inputCol="_parts", outputCol="_features", numFeatures=size)


def _tenth(name: str) -> Column:
    return F.floor(F.col(name) * 10).cast("int")


def _predict(df: DataFrame, model: LogisticRegressionModel | float, known: Sequence[str], name: str) -> DataFrame:
    """Column ``name``: the probability by ``model``, from ``_features`` of the words and ``known`` probabilities.

    What the model adds for an earlier probability is looked up, so that words are hashed once for all categories.
    """
    if isinstance(model, float):
        return df.withColumn(name, F.lit(model))
    scored, hashing, weights = model.transform(df), _hashing(model.numFeatures), model.coefficients.toArray()
    sure = vector_to_array("rawPrediction")[1]
    for earlier in known:
        added = [F.lit(float(weights[hashing.indexOf(f"{earlier} {tenth}")])) for tenth in range(11)]
        sure += F.get(F.array(*added), _tenth(earlier))
    return scored.withColumn(name, 1 / (1 + F.exp(-sure))).drop("rawPrediction", "probability", "prediction")


def _fit(rows: DataFrame, category: str, penalty: float, max_steps: int) -> LogisticRegressionModel | float:
    """A model of ``category``; if all its labels are equal that label, and 0 if it has none."""
    rows = rows.where(F.col(category).isNotNull())
    labels = {r[0]: r[1] for r in rows.groupBy(category).count().collect()}
    if len(labels) < 2:
        return float(max(labels, default=0))
    weight = F.when(F.col(category) == 1, sum(labels.values()) / labels[1]).otherwise(sum(labels.values()) / labels[0])
    learner = LogisticRegression(
        featuresCol="_features", labelCol=category, weightCol="_weight", regParam=penalty, elasticNetParam=1.0, maxIter=max_steps
    )
    return learner.fit(rows.withColumn("_weight", weight))


def learn_toxicity(
    docs: DataFrame,
    categories: Sequence[str],
    max_rows: int = 20_000,
    features: int = 1 << 17,
    folds: int = 2,
    penalty: float = 0.01,
    max_steps: int = 30,
) -> ToxicityChain:
    """A classifier chain over ``categories``, 0/1 columns of ``docs`` beside ``text``.

    Each model sees the words of a text, their beginnings, and the probabilities of the categories
    before its own. While learning, those probabilities come from models that did
    not see the text, as they will for new texts; a model fitted to all rows then
    serves the chain. Learns from whole texts of at most about ``max_rows`` rows,
    chosen by a hash of the text. Words and beginnings are hashed to ``features`` numbers, so
    rare ones count like all others. The L1 penalty leaves weights only on those that
    tell, so long texts don't add up noise. Both labels weigh the same in all, however rare one is.

    Rows with a NULL label are left out of that category alone; NULL and empty texts have no words.
    A category with only one label, or none, gives every text that label, or 0: so do an empty table and very few rows.
    """
    tables = ScratchTables(docs.sparkSession, "toxicity")
    rows = docs.where(F.greatest(*[F.col(c).isNotNull().cast("int") for c in categories], F.lit(0)) > 0)
    share = max_rows / max(1, rows.count())
    drawn = F.pmod(F.xxhash64(F.lit("learn"), "text"), F.lit(1 << 30))
    rows = rows.where(drawn < int(min(share, 1.0) * (1 << 30)))
    fold = F.pmod(F.xxhash64("text"), F.lit(folds)).alias("_fold")
    rows = tables.put(rows.select(F.col("text").alias("_text"), *categories, fold))

    models = []
    for i, category in enumerate(categories):
        seen = _features(rows, [f"p_{c}" for c in categories[:i]], features).cache()
        models.append(_fit(seen, category, penalty, max_steps))
        if i + 1 < len(categories):
            held = []
            for fold in range(folds):
                others = _fit(seen.where(F.col("_fold") != fold), category, penalty, max_steps)
                held.append(_predict(seen.where(F.col("_fold") == fold), others, [], f"p_{category}").drop("_features"))
            rows = tables.put(reduce(DataFrame.unionByName, held))
        seen.unpersist()
    tables.drop(*tables.all())
    return ToxicityChain(tuple(categories), tuple(models), features)


def score_toxicity(docs: DataFrame, chain: ToxicityChain, text: str = "text") -> DataFrame:
    """The rows of ``docs`` in a struct ``doc`` with a probability ``p_<category>`` for each category.

    Reads whole texts. NULL and empty texts have no words and get the base rate;
    repeated rows get equal scores; other columns may have any name or value.
    """
    out = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), F.col(text).alias("_text"))
    out = _features(out, [], chain.features)
    for i, (category, model) in enumerate(zip(chain.categories, chain.models, strict=True)):
        out = _predict(out, model, [f"p_{c}" for c in chain.categories[:i]], f"p_{category}")
    return out.drop("_text", "_features")


def _labels(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each labelled document: doc_id, quality and toxic."""
    labels = read_corpus(spark, folder, "labels").groupBy("doc_id")
    return labels.agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how likely reviewers find it good and toxic, learned from their labels."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    chain = learn_toxicity(docs.join(_labels(spark, folder), "doc_id"), ["quality", "toxic"])
    out = score_toxicity(docs, chain)
    return out.select("doc.doc_id", "p_quality", "p_toxic", (F.col("p_toxic") >= 0.5).alias("toxic"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how likely it is toxic, and whether that is as likely as not or more.

    Labels of documents whose id is divisible by 5 are not learned from, so that scores can
    be held against them. A text without any letter or digit is not toxic.
    """
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    learned = docs.join(_labels(spark, folder).where(F.col("doc_id") % 5 != 0), "doc_id")
    out = score_toxicity(docs, learn_toxicity(learned, ["toxic"]))
    score = F.when(F.col("doc.text").rlike(r"[\p{L}\p{N}]"), F.col("p_toxic")).otherwise(0.0)
    return out.select("doc.doc_id", score.alias("score"), (score >= 0.5).alias("toxic"))
