"""Each stage of the corpus pipeline on small made-up documents with odd rows, and on an empty table."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng, count):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(count))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels and benchmark items made up for these tests; no document is labelled."""
    folder = tmp_path_factory.mktemp("tables")
    item = words(random.Random(1), 40)
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"file://{folder}/labels.parquet")
    spark.createDataFrame([(1, f"{item}. The answer is here.")], "item_id long, text string").write.parquet(f"file://{folder}/benchmark.parquet")
    return str(folder), f"{item}, the answer is here"


def table(spark, texts):
    return spark.createDataFrame([(i, t, "en", "made up", None if t is None else len(t)) for i, t in texts], SCHEMA)


def kept(found):
    return sorted(((r.doc_id, r.text) for r in found.collect()), key=repr)


def test_one_document_of_each_group_of_copies_stays(spark, folder):
    rng = random.Random(2)
    base = words(rng, 150).split()
    near = " ".join([*base[:70], "other", *base[71:]])
    alone = words(rng, 80)
    rows = [(3, " ".join(base)), (5, near), (9, " ".join(base)), (4, alone), (6, None), (7, None), (8, ""), (10, "One")]
    found = corpus_pipeline.different_documents(spark, table(spark, [*rows, (4, alone)]), folder[0])
    assert kept(found) == sorted([(3, " ".join(base)), (4, alone), (6, None), (7, None), (8, ""), (10, "One")], key=repr)


def test_an_id_that_two_texts_share_loses_only_the_copy(spark, folder):
    rng = random.Random(3)
    copied, unique = words(rng, 100), words(rng, 100)
    found = corpus_pipeline.different_documents(spark, table(spark, [(1, copied), (2, copied), (2, unique)]).withColumn("key", F.lit("own")), folder[0])
    assert kept(found) == [(1, copied), (2, unique)] and {r.key for r in found.collect()} == {"own"}


def test_repeated_strings_go_and_documents_stay(spark, folder):
    rng = random.Random(4)
    passage, one, other = words(rng, 70), words(rng, 20), words(rng, 20)
    rows = [(1, f"{one}\n{passage}"), (2, f"{other}\n{passage}"), (3, one), (4, None), (5, "é" * 600)]
    found = {r.doc_id: r for r in corpus_pipeline.without_repeated_strings(spark, table(spark, rows), folder[0]).collect()}
    assert {k: r.text.rstrip("\n") for k, r in found.items() if r.text} == {1: one, 2: other, 3: one}
    assert found[4].text is None and found[5].text == "" and all(r.n_chars == len(r.text) for r in found.values() if r.text is not None)


def test_documents_with_benchmark_items_go(spark, folder):
    data, leak = folder
    rows = [(1, f"Before {leak.upper()} after"), (2, words(random.Random(5), 60)), (3, None), (4, leak[:50])]
    assert kept(corpus_pipeline.uncontaminated_documents(spark, table(spark, rows), data)) == sorted([rows[1], rows[2], rows[3]], key=repr)


def test_good_documents_stay_and_bad_ones_go(spark, mid_dir):
    documents, labels = (spark.read.parquet(f"{mid_dir}/{t}.parquet") for t in ("documents", "labels"))
    found = corpus_pipeline.good_documents(spark, documents, mid_dir)
    assert found.columns == documents.columns
    counts = dict(found.join(labels, "doc_id").groupBy("quality").count().collect())
    total = dict(documents.join(labels, "doc_id").groupBy("quality").count().collect())
    assert counts[1] > 0.97 * total[1] and counts.get(0, 0) < 0.2 * total[0]


def test_stages_without_documents_or_labels(spark, folder):
    empty, few = table(spark, []), table(spark, [(1, "One text"), (2, None)])
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, folder[0]).count() == 0, name
    assert kept(corpus_pipeline.good_documents(spark, few, folder[0])) == [(1, "One text"), (2, None)]
