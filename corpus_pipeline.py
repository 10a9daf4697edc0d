"""From raw documents to packed training sequences, in five stages.

Each stage is a function of the session, the documents that the stage before it kept, and the folder
of tables. Its result is stored as Parquet and read again by the next stage, so a lost executor never
costs more than the stage that runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.config import reusable
from crease.llm import decontamination, packing, quality, repeats, similarity
from crease.llm.jobs import GOOD_SCORE
from crease.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality network, fitted on the labelled ones, does not reject."""
    network = quality.fit_on_labels(docs, read_table(spark, sf_dir, "labels"), F.lit(True))
    return quality.with_quality(docs, network).where(F.col("score") >= GOOD_SCORE).select(docs.columns)


def different_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest doc_id, of each group of near or exact copies.

    Rows are told apart by id and text, so of texts that share an id only the copies go. Equal rows count once. Documents
    without words are copies of nothing and stay.
    """
    key = F.xxhash64("doc_id", "text")
    found = similarity.similar_documents(docs.select(key.alias("doc_id"), "text"), similarity.Likeness(words=5, percent=80))
    groups = found.where("n_shingles > 0").select(F.col("doc_id").alias("key"), "component_id").distinct()
    members = reusable(groups.join(docs.select(key.alias("key"), "doc_id").distinct(), "key"))
    firsts = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))["key"].alias("first"))
    copies = members.join(firsts, "component_id").where("key != first").select("key")
    return docs.join(copies, key == copies["key"], "left_anti").dropDuplicates(["doc_id", "text"])


def without_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents without byte strings of 200 that occur more than once.

    Characters that a cut leaves incomplete go too; a document that was nothing but repeats stays, empty.
    """
    cut = repeats.without_repeats(docs.withColumn("whole", F.col("text")))
    left = F.translate(F.make_valid_utf8(F.col("kept").cast("string")), "�", "")
    changed = cut.withColumn("text", F.when(F.col("n_removed") > 0, left).otherwise(F.col("whole")))
    return changed.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long")).select(docs.columns)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    items = decontamination.questions_and_answers(read_table(spark, sf_dir, "benchmark"))
    return decontamination.with_leaks(docs, items).where(F.size("leaks") == 0).select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The remaining documents as pieces of token sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", different_documents),
    ("repeated_strings", without_repeated_strings),
    ("decontamination", uncontaminated_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = reusable(stage(spark, docs, sf_dir))
    return docs
