"""Language of documents by the nearest centroid of character n-grams.

A text becomes a vector of byte trigram counts, weighted by inverse document frequency and scaled
to length one. Each language has several centroids, found by spherical k-means among its sample
texts, so that prose, tables and shouting of one language need not share one average. A text gets
the language of the centroid with the largest cosine; when even that one is farther than the
rejection distance, or the text has no letter, its language is ``und`` (undetermined).

Document frequencies come from all texts that may be learned from; only the clustering uses a
bounded sample of each language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.llm.arrays import LOWER, encoded, slices

FEATURES = 4096
UNDETERMINED = "und"

_CODES = LOWER.copy()
_CODES[[b for b in range(128) if not chr(b).isalpha()]] = 32


def trigram_counts(data: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """A row per text: how often each hashed byte trigram occurs; marks and digits count as spaces."""
    texts = len(borders) - 1
    if len(data) < 3:
        return np.zeros((texts, FEATURES), np.float32)
    codes = _CODES[data].astype(np.uint32)
    grams = (codes[:-2] * np.uint32(0x9E3779B1)) ^ (codes[1:-1] * np.uint32(0x85EBCA77)) ^ (codes[2:] * np.uint32(0xC2B2AE3D))
    grams = (grams * np.uint32(0x27D4EB2F)) >> np.uint32(20)
    counts = np.empty((texts, FEATURES), np.float32)
    for row, (start, stop) in enumerate(zip(borders[:-1], borders[1:], strict=True)):
        counts[row] = np.bincount(grams[start:max(start, stop - 2)], minlength=FEATURES)
    return counts


@dataclass
class Centroids:
    """Unit centroids (a row each), their languages, and the weight of each n-gram."""

    vectors: np.ndarray
    languages: list[str]
    weights: np.ndarray

    def vectorize(self, counts: np.ndarray) -> np.ndarray:
        rows = np.sqrt(counts) * self.weights
        return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)

    def nearest(self, data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest centroid of every text, and the cosine with it."""
        alike = self.vectorize(trigram_counts(data, borders)) @ self.vectors.T
        best = alike.argmax(1)
        return best, alike[np.arange(len(best)), best].astype(np.float64)


def document_frequencies(documents: DataFrame) -> np.ndarray:
    """In how many texts each hashed trigram occurs; every task sends one row per trigram."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FEATURES, np.int64)
        for batch in batches:
            data, borders = encoded(batch.column("text"))
            for a, b in slices(borders):
                total += (trigram_counts(data[borders[a]:borders[b]], borders[a:b + 1] - borders[a]) > 0).sum(0)
        yield pa.record_batch([pa.array(np.arange(FEATURES, dtype=np.int32)), pa.array(total)], ["feature", "texts"])

    out = np.zeros(FEATURES)
    for row in documents.select("text").mapInArrow(count, "feature int, texts long").groupBy("feature").agg(F.sum("texts").alias("n")).collect():
        out[row.feature] = row.n
    return out


def clusters(vectors: np.ndarray, count: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means, started from the vectors least like those already chosen."""
    centres = vectors[:1]
    while len(centres) < min(count, len(vectors)):
        centres = np.append(centres, vectors[[(vectors @ centres.T).max(1).argmin()]], axis=0)
    for _ in range(rounds):
        member = (vectors @ centres.T).argmax(1)
        sums = np.stack([vectors[member == k].sum(0) if (member == k).any() else centres[k] for k in range(len(centres))])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centres


def fit_centroids(documents: DataFrame, learn: Column, per_language: int = 600, centroids: int = 4,
                  fit_bytes: int = 32_768) -> Centroids:
    """Learn from documents that ``learn`` allows and whose ``lang`` is not null.

    About ``per_language`` texts of each language, of at most ``fit_bytes`` bytes and chosen by a hash
    of their id, are clustered into ``centroids`` groups. Without any such text there is no centroid.
    """
    usable = documents.where(learn & F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r.lang: r.n for r in usable.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    frequencies = document_frequencies(usable)
    weights = (np.log((1 + sum(sizes.values())) / (1 + frequencies)) + 1).astype(np.float32)
    model = Centroids(np.empty((0, FEATURES), np.float32), [], weights)
    if not sizes:
        return model
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / F.lit(1_000_003.0)
    share = F.create_map(*[F.lit(x) for lang, n in sorted(sizes.items()) for x in (lang, min(1.0, per_language / n))])
    sample = (usable.where((place < share[F.col("lang")]) & (F.octet_length("text") <= fit_bytes))
              .select("lang", "text").toPandas().sort_values(["lang", "text"]))
    for lang, rows in sample.groupby("lang"):
        data, borders = encoded(pa.array(rows["text"], pa.string()))
        found = clusters(model.vectorize(trigram_counts(data, borders)), centroids)
        model.vectors = np.append(model.vectors, found, axis=0)
        model.languages += [lang] * len(found)
    return model


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def predict_languages(documents: DataFrame, model: Centroids, reject_distance: float = 1.0) -> DataFrame:
    """doc_id, lang_pred and score (cosine, 0 to 1) of every document, repeated rows included.

    A text farther than ``reject_distance`` (1 - cosine) from every centroid is ``und``; at 1 only texts
    that are null or have no letter are. ``und`` rows of the latter kind score 0.
    """
    names = np.array([*model.languages, UNDETERMINED], object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("text")
            data, borders = encoded(column)
            best, score = np.full(len(column), len(names) - 1), np.zeros(len(column))
            if model.languages:
                for a, b in slices(borders, 1 << 20):
                    best[a:b], score[a:b] = model.nearest(data[borders[a]:borders[b]], borders[a:b + 1] - borders[a])
            readable = np.fromiter((has_letter(t.as_py()) for t in column), bool, len(column))
            best[(1 - score > reject_distance) | ~readable] = len(names) - 1
            score = np.where(readable, np.clip(score, 0, 1), 0)
            yield pa.record_batch([batch.column("doc_id"), pa.array(pd.Series(names[best]), pa.string()), pa.array(score)],
                                  ["doc_id", "lang_pred", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")
