"""Each stage of the corpus pipeline on a small made-up corpus with known answers, and the stages as a whole."""

from __future__ import annotations

import random

import pytest

from corpus_pipeline import STAGES, run

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def words(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefghij", k=pick.randint(3, 8))) for _ in range(n)]


FOOTER = "This line stands below every article of the made-up paper, word for word."
ITEM = " ".join(words(900, 40))
BASE = words(901, 150)


def corpus() -> list[tuple]:
    texts = {i: " ".join(words(i, 80)) for i in range(30)}
    texts |= {30 + i: f"{' '.join(words(30 + i, 80))}\n{FOOTER}" for i in range(6)}
    texts |= {40 + i: " ".join([*BASE[: 20 * i], f"changed{i}", *BASE[20 * i + 1 :]]) for i in range(4)}
    texts |= {50: f"{' '.join(words(50, 30))} {ITEM} {' '.join(words(51, 30))}", 60: None, 61: "", 62: "12 34 ½", 63: texts[0]}
    return [(i, t, None if i % 7 == 3 else "xx", None if i % 5 == 4 else f"s{i % 2}", len(t or "")) for i, t in texts.items()]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = corpus()
    spark.createDataFrame([*rows, rows[5]], SCHEMA).write.parquet(f"{path}/documents.parquet")
    labels = [(i, i % 5 + 1, False) for i, *_ in rows[::3]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic boolean").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_drops_what_it_should_and_nothing_else(spark, folder):
    stages = dict(STAGES)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = sorted((r.doc_id, r.text) for r in docs.where("text IS NOT NULL").collect())
    result = lambda name: stages[name](spark, docs, folder)

    kept = result("language")
    assert kept.columns == docs.columns and kept.where("lang IS NULL").isEmpty()
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [row for row in before if row[0] not in (61, 62)]

    kept = result("shared lines")
    assert kept.columns == docs.columns and kept.count() == docs.count()
    assert [r.doc_id for r in kept.where(kept.text.contains(FOOTER)).collect()] == [35]
    assert kept.where("n_chars <> length(text)").isEmpty()

    kept = result("near copies")
    ids = sorted(r.doc_id for r in kept.collect())
    assert kept.columns == docs.columns and len(ids) == len(set(ids))
    assert len({0, 63} & set(ids)) == 1 and len({40, 41, 42, 43} & set(ids)) == 1
    assert set(range(1, 36)) | {50, 60, 61, 62} <= set(ids)

    kept = result("benchmark leaks")
    assert kept.columns == docs.columns and kept.count() == docs.count() - 1 and kept.where("doc_id = 50").isEmpty()

    kept = result("source mix")
    assert set(docs.columns) < set(kept.columns)
    assert kept.where("taken <= 0 OR taken > 2 * size").isEmpty() and kept.select("source").distinct().count() == 3


def test_whole_pipeline(spark, folder):
    mix = run(spark, folder).collect()
    ids = {r.doc_id for r in mix}
    assert len(mix) == len(ids) > 20 and not ids & {50, 60, 61, 62} and len(ids & {40, 41, 42, 43}) <= 1
    assert sum(FOOTER in r.text for r in mix) <= 1


def test_pipeline_of_an_empty_corpus(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert run(spark, str(tmp_path)).isEmpty()
