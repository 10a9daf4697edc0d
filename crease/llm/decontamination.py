"""Benchmark decontamination: which documents contain test items.

The items are few and indexed; the documents are many and searched with. The index is an inverted
one with BM25 weights, scaled so that an item scores 1 against itself. Its terms are pairs of adjacent
words: single words recur in every passage and would tell nothing apart. Every document is cut into
overlapping passages, long enough for each item to lie whole in one of them, and every passage is
a query: block-max WAND finds all items that score at least ``least_score``. A hit counts as a leak
only if the passage holds enough of both the item's question and its answer, by five-word shingles.

Words are runs of letters and digits, with A-Z lower-cased.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.arrays import NOT_ALPHANUMERIC, encoded, mix, slices, word_hashes

BLOCK = 16
SHINGLE = 5
PAIR_FACTOR = 0xBF58476D1CE4E5B9
ITEMS_AT_ONCE = 20_000
LEAKS = "array<struct<item_id:long,score:double,question_overlap:double,answer_overlap:double>>"
LEAK_FIELDS = ("item_id", "score", "question_overlap", "answer_overlap")


def _words(texts: list[str | None]) -> list[np.ndarray]:
    data, borders = encoded(pa.array(texts, pa.string()))
    words, _, _, counts = word_hashes(data, borders, NOT_ALPHANUMERIC)
    return [words[a:b] for a, b in zip(counts[:-1], counts[1:], strict=True)]


def _pairs(words: np.ndarray) -> np.ndarray:
    """A hash of each word and the word after it; the last one has no pair."""
    return mix(words[:-1] * np.uint64(PAIR_FACTOR) + words[1:])


def _runs(words: np.ndarray, size: int) -> set[bytes]:
    return {words[k:k + size].tobytes() for k in range(len(words) - size + 1)}


def _overlap(part: np.ndarray, passage: np.ndarray) -> float:
    """The share of ``part``'s shingles that the passage holds; a shorter part is one shingle, an empty one is held."""
    size = min(SHINGLE, len(part))
    wanted = _runs(part, size) if size else set()
    return len(wanted & _runs(passage, size)) / len(wanted) if wanted else 1.0


class ItemIndex:
    """Inverted index over items (item_id, question, answer), with the largest weight of each term and block."""

    def __init__(self, items: list[tuple[int, str | None, str | None]], k1: float = 1.2, b: float = 0.75):
        questions, answers = _words([q for _, q, _ in items]), _words([a for *_, a in items])
        kept = [i for i in range(len(items)) if len(questions[i]) + len(answers[i]) > 1]
        self.ids = [items[i][0] for i in kept]
        self.questions, self.answers = [questions[i] for i in kept], [answers[i] for i in kept]
        counts = [Counter(_pairs(np.concatenate(p)).tolist()) for p in zip(self.questions, self.answers, strict=True)]
        lengths = np.array([c.total() for c in counts])
        self.longest = int(lengths.max(initial=1)) + 1
        holders = Counter(t for c in counts for t in c)
        self.terms = np.array(sorted(holders), np.uint64)
        self.likely = np.zeros(1 << 20, bool)
        self.likely[self.terms >> np.uint64(44)] = True
        place = {t: k for k, t in enumerate(self.terms.tolist())}
        self.items: list[list[int]] = [[] for _ in place]
        self.weights: list[list[float]] = [[] for _ in place]
        for number, found in enumerate(counts):
            norm = k1 * (1 - b + b * lengths[number] / lengths.mean())
            weight = {t: np.log1p((len(kept) - holders[t] + 0.5) / (holders[t] + 0.5)) * n * (k1 + 1) / (n + norm) for t, n in found.items()}
            total = sum(weight.values())
            for t, w in weight.items():
                self.items[place[t]].append(number)
                self.weights[place[t]].append(float(w / total))
        self.blocks = [[max(w[k:k + BLOCK]) for k in range(0, len(w), BLOCK)] for w in self.weights]
        self.bounds = np.array([max(b) for b in self.blocks])

    def term_numbers(self, pairs: np.ndarray) -> np.ndarray:
        """The number of each pair's term, -1 for pairs that no item has."""
        out = np.full(len(pairs), -1)
        maybe = np.flatnonzero(self.likely[pairs >> np.uint64(44)])
        found = np.minimum(np.searchsorted(self.terms, pairs[maybe]), len(self.terms) - 1)
        out[maybe] = np.where(self.terms[found] == pairs[maybe], found, -1)
        return out

    def search(self, terms: list[int], least: float) -> list[tuple[int, float]]:
        """All items whose summed weights over ``terms`` reach ``least``, by block-max WAND."""
        found, least = [], least - 1e-9
        cursors = [[self.items[t][0], 0, t] for t in terms]

        def advance(some: list[list[int]], target: int) -> None:
            for cursor in some:
                postings = self.items[cursor[2]]
                cursor[1] = bisect_left(postings, target, cursor[1])
                cursor[0] = postings[cursor[1]] if cursor[1] < len(postings) else -1

        while cursors:
            cursors.sort()
            bound, upto = 0.0, 0
            while upto < len(cursors) and bound < least:
                bound += self.bounds[cursors[upto][2]]
                upto += 1
            if bound < least:
                break
            pivot = cursors[upto - 1][0]
            while upto < len(cursors) and cursors[upto][0] == pivot:
                upto += 1
            block_bound, block_end = 0.0, cursors[upto][0] if upto < len(cursors) else len(self.ids)
            for _, at, term in cursors[:upto]:
                postings = self.items[term]
                block = bisect_left(postings, pivot, at) // BLOCK
                if block < len(self.blocks[term]):
                    block_bound += self.blocks[term][block]
                    if (block + 1) * BLOCK < len(postings):
                        block_end = min(block_end, postings[(block + 1) * BLOCK])
            if block_bound < least:
                advance(cursors[:upto], max(block_end, pivot + 1))
            elif cursors[0][0] == pivot:
                score = sum(self.weights[t][at] for _, at, t in cursors[:upto])
                if score >= least:
                    found.append((pivot, score))
                advance(cursors[:upto], pivot + 1)
            else:
                advance([c for c in cursors[:upto] if c[0] < pivot], pivot)
            cursors = [c for c in cursors if c[0] >= 0]
        return found

    def leaks(self, data: np.ndarray, borders: np.ndarray, least_score: float, least_overlap: float) -> list[list[dict]]:
        """For each text, the items that it contains, each with the figures of its best passage."""
        words, _, _, counts = word_hashes(data, borders, NOT_ALPHANUMERIC)
        if len(words) < 2:
            return [[] for _ in borders[1:]]
        numbers = np.append(self.term_numbers(_pairs(words)), -1)
        step = self.longest
        texts = np.repeat(np.arange(len(borders) - 1), np.maximum(-(-np.diff(counts) // step) - 1, 1))
        order = np.arange(len(texts)) - np.searchsorted(texts, texts)
        begins = np.minimum(counts[:-1][texts] + order * step, counts[1:][texts])
        ends = np.minimum(begins + 2 * step, counts[1:][texts])
        weights = np.where(numbers >= 0, self.bounds[numbers], 0.0)
        sums = np.concatenate([[0.0], np.cumsum(weights)])
        lasts = np.maximum(ends - 1, begins)  # the pair at the last word reaches out of the passage
        best: list[dict[int, tuple[float, float, float]]] = [{} for _ in range(len(borders) - 1)]
        for k in np.flatnonzero(sums[lasts] - sums[begins] >= least_score - 1e-6):
            terms = np.unique(numbers[begins[k]:lasts[k]])
            terms = terms[terms >= 0]
            if self.bounds[terms].sum() < least_score - 1e-9:
                continue
            for item, score in self.search(terms.tolist(), least_score):
                passage = words[begins[k]:ends[k]]
                figures = score, _overlap(self.questions[item], passage), _overlap(self.answers[item], passage)
                if min(figures[1:]) >= least_overlap:
                    best[texts[k]][item] = max(figures, best[texts[k]].get(item, figures))
        return [[dict(zip(LEAK_FIELDS, (self.ids[i], *f), strict=True)) for i, f in sorted(b.items())] for b in best]


def questions_and_answers(benchmark: DataFrame) -> DataFrame:
    """item_id, question and answer of plain items (item_id, text): the answer is the last sentence, if there are several."""
    parts = r"(?s)^(.*[.!?]\s+)?(.*)$"
    return benchmark.select("item_id", F.regexp_extract("text", parts, 1).alias("question"), F.regexp_extract("text", parts, 2).alias("answer"))


def leak_finder(index: ItemIndex, least_score: float, least_overlap: float):
    """A column function from texts to their leaks."""
    kind = pa.list_(pa.struct([(f, pa.int64() if f == "item_id" else pa.float64()) for f in LEAK_FIELDS]))

    @F.arrow_udf(LEAKS)
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            data, borders = encoded(texts)
            parts = [index.leaks(data[borders[a]:borders[b]], borders[a:b + 1] - borders[a], least_score, least_overlap) for a, b in slices(borders)]
            yield pa.array([row for part in parts for row in part], kind)

    return found


def with_leaks(documents: DataFrame, items: DataFrame, least_score: float = 0.5, least_overlap: float = 0.8) -> DataFrame:
    """Every document with ``leaks``: the items (item_id, question, answer) it contains, with score and overlaps.

    Items are indexed a block of at most about 20,000 at a time, so any number of them can be searched for.
    Null text counts as empty and contains nothing, and items of fewer than two words are passed over; without items no document leaks.
    """
    items = items.select(F.col("item_id").cast("long"), "question", "answer")
    blocks = -(-items.count() // ITEMS_AT_ONCE)
    documents = documents.withColumn("leaks", F.expr("array()").cast(LEAKS))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "question"), F.lit(blocks)) == block).collect()
        index = ItemIndex(sorted(map(tuple, part), key=repr))
        if index.ids:
            documents = documents.withColumn("leaks", F.concat("leaks", leak_finder(index, least_score, least_overlap)("text")))
    return documents
