"""The corpus operators as jobs over a folder of tables, with production settings.

Each function takes the session and the folder that holds ``documents.parquet``, ``labels.parquet``,
``pages.parquet`` and ``benchmark.parquet``, and returns one row for each thing judged.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.config import reusable, run_dir
from crease.llm import archives, byte_tokens, decontamination, language_model, languages, merkle, packing, quality, repeats, similarity, token_alignment
from crease.sources.tables import read_table

GOOD_SCORE = 0.3


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(folds: int) -> Column:
    """Which of ``folds`` parts a document belongs to: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; fold 0 of 5 is held out from learning."""
    documents, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    network = quality.fit_on_labels(documents, labels, fold(5) != 0)
    return quality.with_quality(documents.select("doc_id", "text"), network).select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; fold 2 of 4 is held out from learning."""
    documents = read_table(spark, data_dir, "documents")
    model = languages.fit_centroids(documents, fold(4) != 2)
    return languages.predict_languages(documents, model).select(
        "doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token sequences of at most 4096, in the lower-case vocabulary of ``TOKENIZER_DIR``."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(read_table(spark, data_dir, "documents"), vocabulary)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, likened to an edited copy and to the next document."""
    return merkle.compare_neighbours(read_table(spark, data_dir, "documents"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives in shared storage and read their records back."""
    packages = archives.write_archives(read_table(spark, data_dir, "pages"), run_dir(spark, "archives"))
    return archives.read_archives(packages).drop("payload")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, a row for each pair."""
    items = decontamination.questions_and_answers(read_table(spark, data_dir, "benchmark"))
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return decontamination.with_leaks(documents, items).select("doc_id", F.inline("leaks"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents whose four-word shingles have a Jaccard similarity of at least 0.85."""
    return similarity.similar_documents(read_table(spark, data_dir, "documents"), similarity.Likeness(words=4, percent=85))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document when byte strings of 200 that occur more than once are removed."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return repeats.without_repeats(documents).select(
        "doc_id", (F.octet_length("kept") + F.col("n_removed")).alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document; fold 2 of 7 is held out from learning."""
    documents = read_table(spark, data_dir, "documents")
    return language_model.log_probabilities(documents, fold(7) != 2).select(
        "doc_id", (fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as byte-level tokens and decoded again, a digest of each."""
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    tokens = byte_tokens.with_token_ids(read_table(spark, data_dir, "documents").select("doc_id", "text"), ranks).drop("text")
    return byte_tokens.with_decoded(tokens, ranks).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's byte-level tokens aligned with its sentence pieces, and how common their links are."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    aligned = token_alignment.with_alignment(documents, vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    stored = reusable(aligned.select(F.col("doc_id").cast("long"), "n_a", "n_b", "n_groups", "links", digest.alias("groups_sha256")))
    return token_alignment.with_link_counts(stored).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
