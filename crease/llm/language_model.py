"""Log probability of texts under a hashed maximum-entropy model with class-factored softmax.

A token's probability is that of its class, given the tokens before it, times that of the token within
its class. Classes are clusters of spellings that keep company in the training texts. The first factor is
a softmax over hashed features of the context: the token before, the pair before, and, skipping one or
two, the tokens further back. The more training tokens, the more features tell pairs apart. The second is the softmax whose only feature is the token itself; its
maximum-entropy weights are the logarithms of the token's counts, with one added for tokens never seen.

The features are trained by distributed gradient steps: tasks start from common weights, each steps
through its own texts, and the results are averaged. Counts cover every training text. They stay in
buckets by the hash of the token, and what moves is packed arrays: each batch of texts sends its different
tokens once, and gets back, for each of its texts, the sum over tokens of what the bucket knows.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.config import reusable
from crease.llm.arrays import LOWER, encoded, mix, slices, word_hashes
from crease.llm.languages import clusters

SPELLINGS = 4096
END, START = SPELLINGS, SPELLINGS + 1
END_HASH = np.uint64(0x51ED270B0929F9D5)
LEAST_PAIRS = 16384
CLASSES = 24  # the last one holds only the end of a text
TABLES = np.arange(4) * (SPELLINGS + 2)  # first rows of the weights for one, two and three tokens before, and for pairs
PART_ROWS = 2048
SIGNS = 64
STEP_TOKENS = 1 << 15
SCORES = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
SENT = "bucket int, batch long, words binary, kinds binary, learned binary, times binary, texts binary, doc_id array<long>, n_tokens array<long>, context array<double>, classes array<long>"
KNOWN = "batch long, texts binary, sums binary, known binary, doc_id array<long>, n_tokens array<long>, context array<double>, classes array<long>, class_tokens array<long>, class_words array<long>"


def tokens(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and spelling (first and last two bytes, hashed) of all tokens, an end after each text, and the texts' borders."""
    hashes, starts, stops, counts = word_hashes(data, borders)
    letters = LOWER[data].astype(np.uint64)
    spelling = np.zeros(len(hashes), np.int64)
    if len(hashes):
        second, before_last = np.minimum(starts + 1, stops - 1), np.maximum(stops - 2, starts)
        code = (letters[starts] << np.uint64(24)) | (letters[second] << np.uint64(16)) | (letters[before_last] << np.uint64(8)) | letters[stops - 1]
        spelling = (mix(code) % np.uint64(SPELLINGS)).astype(np.int64)
    return np.insert(hashes, counts[1:], END_HASH), np.insert(spelling, counts[1:], END), counts + np.arange(len(counts))


def pair_features(train_tokens: int) -> int:
    """Features for pairs of tokens: as the square root of the training tokens, so that a task can always hold the weights."""
    return max(LEAST_PAIRS, 4 * isqrt(train_tokens))


def contexts(spelling: np.ndarray, borders: np.ndarray, rows: int) -> np.ndarray:
    """Which of the weight table's rows each token uses: one before, two before, three before, and the pair before."""
    place = np.arange(len(spelling)) - np.repeat(borders[:-1], np.diff(borders))
    back = [np.where(place >= k, np.concatenate([np.zeros(min(k, len(spelling)), np.int64), spelling[:-k]]), START) for k in (1, 2, 3)]
    pair = (mix((back[0] * (SPELLINGS + 2) + back[1]).astype(np.uint64)) % np.uint64(rows - TABLES[-1])).astype(np.int64)
    return np.stack([*back, pair]) + TABLES[:, None]


def class_chances(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    chances = weights[features[0]]
    for row in features[1:]:
        chances += weights[row]
    chances -= chances.max(1, keepdims=True)
    np.exp(chances, out=chances)
    chances /= chances.sum(1, keepdims=True)
    return chances


def step(weights: np.ndarray, seen: np.ndarray, features: np.ndarray, classes: np.ndarray, rate: float) -> None:
    """One gradient step over a few thousand tokens; rows that were updated often move less."""
    slope = class_chances(weights, features)
    slope[np.arange(len(classes)), classes] -= 1
    for row in features:
        order = np.argsort(row, kind="stable")
        starts = np.flatnonzero(np.concatenate([[True], np.diff(row[order]) > 0]))
        used = row[order[starts]]
        seen[used] += np.diff(np.append(starts, len(row)))
        weights[used] -= rate * np.add.reduceat(slope[order], starts, axis=0) / np.sqrt(seen[used])[:, None]


def company(documents: DataFrame) -> np.ndarray:
    """For each spelling, its place among all texts and, in the last column, how often it occurs.

    Every text has 64 random signs. A spelling's place is the sum of the signs of its texts, each times the root of
    how often it occurs there, so spellings of the same texts lie in the same direction. Sums are whole numbers,
    equal however the texts are dealt out.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((SPELLINGS + 2, SIGNS + 1), np.int64)
        for batch in batches:
            data, borders = encoded(batch.column("text"))
            marks = batch.column("mark").to_numpy()
            for a, b in slices(borders):
                _, spelling, limits = tokens(data[borders[a]:borders[b]], borders[a:b + 1] - borders[a])
                signs = 1 - 2 * ((marks[a:b, None] >> np.arange(SIGNS)) & 1).astype(np.int32)
                total[:, -1] += np.bincount(spelling, minlength=len(total))
                cells, times = np.unique(spelling * (b - a) + np.repeat(np.arange(b - a), np.diff(limits)), return_counts=True)
                own, text, weight = cells // (b - a), cells % (b - a), np.rint(16 * np.sqrt(times)).astype(np.int32)
                for k in range(0, len(cells), STEP_TOKENS):
                    part = slice(k, k + STEP_TOKENS)
                    starts = np.flatnonzero(np.concatenate([[True], np.diff(own[part]) > 0]))
                    total[own[part][starts], :-1] += np.add.reduceat(weight[part, None] * signs[text[part]], starts, axis=0)
        if total.any():
            parts = np.array_split(total, -(-len(total) // PART_ROWS))
            yield pa.record_batch([pa.array(range(len(parts)), pa.int32()), pa.array([x.tobytes() for x in parts], pa.binary())], ["part", "sums"])

    def unite(key: tuple[pa.Scalar, ...], tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(np.frombuffer(x.as_buffer(), np.int64) for table in tables for x in table["sums"])
        yield pa.record_batch([pa.array([key[0].as_py()], pa.int32()), pa.array([total.tobytes()], pa.binary())], ["part", "sums"])

    rows = (documents.select("text", F.xxhash64("doc_id", "text").alias("mark")).mapInArrow(add, "part int, sums binary")
            .groupBy("part").applyInArrow(unite, "part int, sums binary").collect())
    return np.concatenate([np.frombuffer(r.sums, np.int64) for r in sorted(rows)] or [np.zeros((SPELLINGS + 2) * (SIGNS + 1), np.int64)]).reshape(-1, SIGNS + 1)


def fit_classes(places: np.ndarray) -> np.ndarray:
    """The class of each spelling, by k-means over their directions; spellings without texts are in the first."""
    directions = places[:SPELLINGS] / np.maximum(np.linalg.norm(places[:SPELLINGS], axis=1, keepdims=True), 1e-12)
    centres = clusters(directions, CLASSES - 1)
    return np.append((directions @ centres.T).argmax(1), [CLASSES - 1, CLASSES - 1]).astype(np.uint8)


def train(documents: DataFrame, classes: np.ndarray, weights: np.ndarray, rate: float = 0.3) -> np.ndarray:
    """Step through all documents from the given weights, in every task apart, and average the results."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, seen, used = weights.copy(), np.full(len(weights), 10.0, np.float32), False
        for batch in batches:
            data, borders = encoded(batch.column("text"))
            for a, b in slices(borders):
                _, spelling, limits = tokens(data[borders[a]:borders[b]], borders[a:b + 1] - borders[a])
                features, wanted = contexts(spelling, limits, len(weights)), classes[spelling]
                for k in range(0, len(wanted), STEP_TOKENS):
                    step(own, seen, features[:, k:k + STEP_TOKENS], wanted[k:k + STEP_TOKENS], rate)
                used = True
        if used:
            parts = -(-len(own) // PART_ROWS)
            moved = [(w * s[:, None]).astype(np.float32).tobytes() for w, s in zip(np.array_split(own, parts), np.array_split(seen, parts), strict=True)]
            yield pa.record_batch([pa.array(range(parts), pa.int32()), pa.array(moved, pa.binary()), pa.array([s.tobytes() for s in np.array_split(seen, parts)], pa.binary())], ["part", "weights", "seen"])

    def average(key: tuple[pa.Scalar, ...], tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = seen = 0.0
        for table in tables:
            for w, s in zip(table["weights"], table["seen"], strict=True):
                total = total + np.frombuffer(w.as_buffer(), np.float32).reshape(-1, CLASSES)
                seen = seen + np.frombuffer(s.as_buffer(), np.float32)
        yield pa.record_batch([pa.array([key[0].as_py()], pa.int32()), pa.array([(total / seen[:, None]).astype(np.float32).tobytes()], pa.binary())], ["part", "weights"])

    rows = (documents.select("text").mapInArrow(learn, "part int, weights binary, seen binary")
            .groupBy("part").applyInArrow(average, "part int, weights binary").collect())
    if not rows:
        return weights
    return np.concatenate([np.frombuffer(r.weights, np.float32) for r in sorted(rows)]).reshape(-1, CLASSES)


def _sender(classes: np.ndarray, weights: np.ndarray, buckets: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(batches):
            data, borders = encoded(batch.column("text"))
            learned = batch.column("learned").to_numpy(zero_copy_only=False)
            parts, sizes, context, histogram = [], [], [], []
            for a, b in slices(borders):
                hashes, spelling, limits = tokens(data[borders[a]:borders[b]], borders[a:b + 1] - borders[a])
                features, kinds = contexts(spelling, limits, len(weights)), classes[spelling]
                chances = np.concatenate([class_chances(weights, features[:, k:k + STEP_TOKENS])[np.arange(len(kinds[k:k + STEP_TOKENS])), kinds[k:k + STEP_TOKENS]]
                                          for k in range(0, len(kinds), STEP_TOKENS)])
                text = np.repeat(np.arange(a, b), np.diff(limits))
                context.append(np.add.reduceat(np.log10(np.maximum(chances, 1e-30).astype(np.float64)), limits[:-1]))
                histogram.append(np.bincount((text - a) * CLASSES + kinds, minlength=(b - a) * CLASSES))
                sizes.append(np.diff(limits))
                parts.append((hashes, kinds, text.astype(np.uint32)))
            if not parts:
                continue
            hashes, kinds, text = (np.concatenate(x) for x in zip(*parts, strict=True))
            bucket = (hashes % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(hashes)
            order = order[np.argsort(bucket[order], kind="stable")]
            hashes, kinds, text, bucket = hashes[order], kinds[order], text[order], bucket[order]
            starts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
            times = np.diff(np.append(starts, len(hashes))).astype(np.uint32)
            taught = np.add.reduceat(learned[text].astype(np.int64), starts)
            home = number % buckets  # the texts' own figures travel with one of the blocks
            used = np.union1d(bucket[starts], [home])
            words, places = np.searchsorted(bucket[starts], [used, used + 1]), np.searchsorted(bucket, [used, used + 1])
            packed = lambda x, limits: pa.array([x[i:j].tobytes() for i, j in limits.T], pa.binary())
            own = lambda x, kind: pa.array([np.concatenate(x) if k == home else None for k in used], pa.list_(kind))
            ids = pa.array([batch.column("doc_id").to_pylist() if k == home else None for k in used], pa.list_(pa.int64()))
            yield pa.record_batch(
                [pa.array(used, pa.int32()), pa.array(np.full(len(used), TaskContext.get().partitionId() * 2**32 + number)), packed(hashes[starts], words),
                 packed(kinds[starts], words), packed(taught, words), packed(times, words), packed(text, places), ids,
                 own(sizes, pa.int64()), own(context, pa.float64()), own(histogram, pa.int64())], [c.split()[0] for c in SENT.split(", ")])

    return send


def _counted(rows: pa.Table) -> pa.Table:
    """Total counts of a bucket's tokens, summed up for each text of each batch that sent them."""
    unpack = lambda c, kind: [np.frombuffer(x.as_buffer(), kind) for x in rows[c]]
    words, kinds, learned, times, texts = (unpack(c, k) for c, k in (("words", np.uint64), ("kinds", np.uint8), ("learned", np.int64), ("times", np.uint32), ("texts", np.uint32)))
    different, first, where = np.unique(np.concatenate(words), return_index=True, return_inverse=True)
    counts = np.bincount(where, np.concatenate(learned), len(different))
    kind = np.concatenate(kinds)[first]
    out: dict[str, list] = {"texts": [], "sums": [], "known": []}
    at = 0
    for own, often, text in zip(words, times, texts, strict=True):
        count = np.repeat(counts[where[at:at + len(own)]], often)
        at += len(own)
        present, place = np.unique(text, return_inverse=True)
        out["texts"].append(present.tobytes())
        out["sums"].append(np.bincount(place, np.log10(count + 1), len(present)).tobytes())
        out["known"].append(np.bincount(place, count > 0, len(present)).tobytes())
    once = lambda x: pa.array([x.astype(np.int64)] + [None] * (len(words) - 1), pa.list_(pa.int64()))
    return pa.table([rows["batch"], *(pa.array(c, pa.binary()) for c in out.values()), *(rows[c] for c in ("doc_id", "n_tokens", "context", "classes")),
                     once(np.bincount(kind, counts, CLASSES)), once(np.bincount(kind, counts > 0, CLASSES))], [c.split()[0] for c in KNOWN.split(", ")])


def log_probabilities(documents: DataFrame, learn: Column) -> DataFrame:
    """Score every document with a model of those that ``learn`` allows.

    Returns doc_id, n_tokens, n_known (tokens seen in training), train_tokens, base_score (unigrams with one added) and
    score, both as log10 of the text's probability. Null text is empty and has only its end. Repeated rows are scored
    each. Classes, weights and counts all come from all training documents.
    """
    docs = documents.withColumn("learned", F.coalesce(learn, F.lit(False))).select(F.col("doc_id").cast("long"), "text", "learned")
    training = docs.where("learned")
    places = company(training)
    classes = fit_classes(places[:, :-1])
    weights = np.zeros((TABLES[-1] + pair_features(int(places[:, -1].sum())), CLASSES), np.float32)
    for half in (0, 1):
        weights = train(training.where(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2)) == half), classes, weights)
    buckets = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    known = reusable(docs.mapInArrow(_sender(classes, weights, buckets), SENT).groupBy("bucket").applyInArrow(_counted, KNOWN))
    totals = (known.where("class_tokens IS NOT NULL").select(F.posexplode(F.arrays_zip("class_tokens", "class_words")).alias("class", "n"))
              .groupBy("class").agg(F.sum("n.class_tokens").alias("tokens"), F.sum("n.class_words").alias("words")).orderBy("class").collect())
    sizes = np.array([[r.tokens, r.words] for r in totals], np.float64).reshape(-1, 2)
    train_tokens, base = int(sizes[:, 0].sum()), np.log10(sizes.sum() + 1)
    within = np.log10(sizes.sum(1) + 1)

    def finish(rows: pa.Table) -> pa.Table:
        own = rows.filter(rows["doc_id"].is_valid()).slice(0, 1)
        figures = {c: own[c].combine_chunks().flatten() for c in ("doc_id", "n_tokens", "context", "classes")}
        size, context = figures["n_tokens"].to_numpy(), figures["context"].to_numpy()
        sums, seen = np.zeros(len(size)), np.zeros(len(size))
        for texts, part, count in zip(rows["texts"], rows["sums"], rows["known"], strict=True):
            texts = np.frombuffer(texts.as_buffer(), np.uint32)
            sums[texts] += np.frombuffer(part.as_buffer(), np.float64)
            seen[texts] += np.frombuffer(count.as_buffer(), np.float64)
        score = context + sums - figures["classes"].to_numpy().reshape(-1, CLASSES) @ within
        return pa.table([figures["doc_id"], pa.array(size), pa.array(seen.astype(np.int64)), pa.array(np.full(len(size), train_tokens)),
                         pa.array(sums - size * base), pa.array(score)], [c.split()[0] for c in SCORES.split(", ")])

    return known.drop("class_tokens", "class_words").groupBy("batch").applyInArrow(finish, SCORES)
