"""Document quality by a convolutional network over bytes.

Every text is read as bytes. Learned filters of eight bytes slide over it in steps of four; their
responses are averaged in chunks of 256 bytes that overlap by half, the largest average of each
filter over all chunks of the document is kept, and a logistic unit combines these maxima into
the probability that the document is good. One bad passage anywhere in a long text thus counts.
One more response, the echo, tells how much of a chunk repeats the bytes a fixed distance before,
which filters of eight bytes cannot see: words that are said over and over.

The network is fitted in numpy on a bounded sample of labelled documents and applied to all
documents in Arrow batches, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.llm.arrays import encoded, slices

DIM, STEP, FILTERS, HALF_CHUNK = 8, 4, 24, 128
WINDOWS = HALF_CHUNK // STEP
LAGS = range(2, 33)
FILTERED_AT_ONCE = 256 << 10  # bytes; each takes up to a hundred in memory
ECHO_WEIGHT = 8  # brings echoes to the range of the filters' responses


@dataclass
class ByteNetwork:
    """Byte embedding, filters for the two halves of a window, and the output unit."""

    embedding: np.ndarray
    left: np.ndarray
    right: np.ndarray
    offset: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fresh(cls, seed: int, share: float) -> ByteNetwork:
        rng = np.random.default_rng(seed)
        draw = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
        share = min(max(share, 0.01), 0.99)
        return cls(draw(256, DIM, scale=0.5), draw(STEP * DIM, FILTERS, scale=0.2), draw(STEP * DIM, FILTERS, scale=0.2),
                   np.zeros(FILTERS, np.float32), draw(FILTERS + 1, scale=0.1),
                   np.array([np.log(share / (1 - share))], np.float32))

    def parameters(self) -> list[np.ndarray]:
        return [self.embedding, self.left, self.right, self.offset, self.output, self.bias]

    def filtered(self, padded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Embedded steps of padded bytes, and the filters' responses to them."""
        steps = self.embedding[padded].reshape(-1, STEP * DIM)
        response = steps @ self.left + self.offset
        response[:-1] += steps[1:] @ self.right
        np.maximum(response, 0, out=response)
        return steps, response

    def score(self, data: np.ndarray, borders: np.ndarray) -> np.ndarray:
        padded, begins = padded_texts(data, borders)
        half = np.empty((begins[-1], FILTERS), np.float32)
        for at in range(0, len(padded), FILTERED_AT_ONCE):
            # The last window of a part reaches one step into the next.
            _, response = self.filtered(padded[at:at + FILTERED_AT_ONCE + STEP])
            first, whole = at // HALF_CHUNK, response[:FILTERED_AT_ONCE // STEP].reshape(-1, WINDOWS, FILTERS)
            half[first:first + len(whole)] = whole.mean(1)
        chunks = chunk_averages(half, padded)
        ranges = np.stack([begins[:-1], begins[1:] - 1], axis=1).ravel()
        pooled = np.maximum.reduceat(chunks, ranges)[::2]
        return probability(pooled @ self.output + self.bias[0])

    def gradients(self, data: np.ndarray, borders: np.ndarray, wanted: np.ndarray) -> list[np.ndarray]:
        padded, begins = padded_texts(data, borders)
        steps, response = self.filtered(padded)
        chunks = chunk_averages(response.reshape(-1, WINDOWS, FILTERS).mean(1), padded)
        best = np.stack([a + chunks[a:b - 1].argmax(0) for a, b in zip(begins[:-1], begins[1:], strict=True)])
        pooled = chunks[best, np.arange(FILTERS + 1)]
        error = ((probability(pooled @ self.output + self.bias[0]) - wanted) / len(wanted)).astype(np.float32)
        back = np.zeros((len(chunks), FILTERS), np.float32)
        share = error[:, None] * self.output[:FILTERS] / (2 * WINDOWS)
        for side in (0, 1):
            np.add.at(back, (best[:, :FILTERS] + side, np.arange(FILTERS)), share)
        touched = np.flatnonzero(back.any(1))
        rows = (touched[:, None] * WINDOWS + np.arange(WINDOWS)).ravel()
        down = np.repeat(back[touched], WINDOWS, axis=0) * (response[rows] > 0)
        after = np.minimum(rows + 1, len(steps) - 1)
        embedding = np.zeros_like(self.embedding)
        codes = padded.reshape(-1, STEP)
        for at, filters in ((rows, self.left), (after, self.right)):
            seen, shares = codes[at].ravel(), (down @ filters.T).reshape(-1, DIM)
            embedding += np.stack([np.bincount(seen, shares[:, d], 256) for d in range(DIM)], axis=1)
        return [embedding, steps[rows].T @ down, steps[after].T @ down, down.sum(0), pooled.T @ error,
                np.array([error.sum()], np.float32)]


def padded_texts(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts in whole half chunks, the last of each empty, and the half chunks where they begin."""
    sizes = np.diff(borders)
    begins = np.concatenate([[0], np.cumsum(sizes // HALF_CHUNK + 2)])
    padded = np.zeros(begins[-1] * HALF_CHUNK, np.uint8)
    for at, start, size in zip(begins * HALF_CHUNK, borders, sizes, strict=False):
        padded[at:at + size] = data[start:start + size]
    return padded, begins


def chunk_averages(half: np.ndarray, padded: np.ndarray) -> np.ndarray:
    """Responses and echo of each chunk, from the filters' averages over half chunks."""
    half = np.append(half, echoes(padded) * ECHO_WEIGHT, axis=1)
    return np.append((half[:-1] + half[1:]) / 2, np.zeros((1, FILTERS + 1), np.float32), axis=0)


def echoes(padded: np.ndarray) -> np.ndarray:
    """For each half chunk, how far its bytes equal those a fixed distance before them; padding never does.

    The distance is chosen anew for every 32 bytes, since repeated words differ in length.
    """
    out = np.zeros(len(padded) // 32, np.int64)
    text, same = padded > 0, np.zeros(len(padded), bool)
    for lag in LAGS:
        np.equal(padded[lag:], padded[:-lag], out=same[lag:])
        same &= text
        np.maximum(out, np.count_nonzero(same.reshape(-1, 32), axis=1), out=out)
    return (out.reshape(-1, HALF_CHUNK // 32).mean(1, keepdims=True) / 32).astype(np.float32)


def probability(evidence: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(evidence.astype(np.float64), -50, 50)))


def fit(texts: list[str], good: list[int], epochs: int = 8, batch: int = 32, rate: float = 0.01, seed: int = 7) -> ByteNetwork:
    """Fit by Adam; every batch draws from both classes alike, and the bias is set right for the true shares.

    With no rows, or rows of one class only, the network answers the same for every text.
    """
    wanted = np.asarray(good, np.float32)
    network = ByteNetwork.fresh(seed, float(wanted.mean()) if len(wanted) else 0.5)
    groups = [np.flatnonzero(wanted == c) for c in (0, 1)]
    if not all(map(len, groups)):
        network.output[:] = 0
        return network
    network.bias[:] = 0
    rng = np.random.default_rng(seed)
    raw = [np.frombuffer(t.encode(), np.uint8) for t in texts]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in network.parameters()]
    for step in range(1, epochs * -(-len(raw) // batch) + 1):
        rows = np.concatenate([rng.choice(g, batch // 2) for g in groups])
        borders = np.concatenate([[0], np.cumsum([len(raw[i]) for i in rows])])
        found = network.gradients(np.concatenate([raw[i] for i in rows]), borders, wanted[rows])
        for p, g, (mean, square) in zip(network.parameters(), found, moments, strict=True):
            mean += 0.1 * (g - mean)
            square += 0.001 * (g * g - square)
            p -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    network.bias += np.log(len(groups[1]) / len(groups[0]))
    return network


def fit_on_labels(documents: DataFrame, labels: DataFrame, learn: Column, fit_rows: int = 4_000,
                  fit_bytes: int = 32_768) -> ByteNetwork:
    """Fit on at most ``fit_rows`` labelled documents of at most ``fit_bytes`` bytes, drawn by a hash of their id.

    ``learn`` says, from ``doc_id``, which labels may be used. Labels that are null are passed over.
    """
    drawn = (labels.where(learn & F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
             .select("doc_id", F.col("quality").cast("int").alias("good"))
             .orderBy(F.xxhash64("doc_id"), "doc_id", "good").limit(fit_rows))
    rows = (documents.select("doc_id", "text").where(F.octet_length("text") <= fit_bytes)
            .join(F.broadcast(drawn), "doc_id").select("doc_id", "text", "good").collect())
    rows.sort(key=lambda r: (r.doc_id, r.text, r.good))
    return fit([r.text for r in rows], [r.good for r in rows])


def with_quality(documents: DataFrame, network: ByteNetwork) -> DataFrame:
    """Every document with its ``score`` (0 to 1); null text counts as empty, a column of that name is replaced."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            data, borders = encoded(texts)
            parts = [network.score(data[borders[a]:borders[b]], borders[a:b + 1] - borders[a]) for a, b in slices(borders)]
            yield pa.array(np.concatenate([*parts, np.empty(0)]))

    return documents.withColumn("score", score("text"))
