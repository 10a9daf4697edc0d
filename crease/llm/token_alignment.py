"""Alignment of two tokenizations of the same text: byte-level BPE (A) and sentence pieces (B).

Where a token of A and a token of B end at the same byte, the text is cut. The cuts are found by halving:
in a stretch of tokens, a common end near the middle is looked up by bisection; both halves go on by
themselves until a stretch has no common end left and forms a group. All stretches of a batch of texts are
halved together, a level at a time.

Two tokens that end together are linked: the shorter one's bytes end the longer one's. Hence a vocabulary
allows at most as many different links as its tokens have bytes, however large the corpus is, and the
corpus-wide counts of links stay small enough to go to every task.
"""

from __future__ import annotations

import itertools
import json
import re
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.llm.arrays import encoded, slices
from crease.llm.byte_tokens import SPLIT_PATTERN

# No token of either vocabulary goes on past a space between other characters, so words are tokenized by themselves.
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
REMEMBERED, LONGEST = 200_000, 64


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies: itself, or one from U+0100 on."""
    letters = {chr(b): b for b in (*range(33, 127), *range(161, 173), *range(174, 256))}
    hidden = [b for b in range(256) if b not in letters.values()]
    return letters | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary(NamedTuple):
    """A tokenizer and the bytes of each of its tokens."""

    tokenizer: tiktoken.Encoding | sentencepiece.SentencePieceProcessor
    tokens: list[bytes]
    lengths: np.ndarray


@cache
def byte_level(path: str) -> Vocabulary:
    """Vocabulary A: a ``tokenizer.json`` with byte-level BPE. Its ids are in the order of its merges."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    letters, special = byte_letters(), {t["content"] for t in content["added_tokens"]}
    ranks = {bytes(map(letters.__getitem__, t)): i for t, i in content["model"]["vocab"].items() if t not in special}
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    return Vocabulary(tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), tokens, np.array([*map(len, tokens)]))


@cache
def piece_level(path: str) -> Vocabulary:
    """Vocabulary B: a sentence-piece model, which sets a space before every text."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    tokens = [bytes([int(name[3:-1], 16)]) if model.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)]
    return Vocabulary(model, tokens, np.array([*map(len, tokens)]))


class Words:
    """Token ids of words in A and B, as little-endian 32-bit numbers. A word seen before is not tokenized again."""

    def __init__(self, a: Vocabulary, b: Vocabulary):
        self.a, self.b = a, b
        self.of_a: dict[str, bytes] = {}
        self.of_b: dict[str, bytes] = {}

    def learn(self, words: list[str]) -> None:
        """Words that B does not give back exactly get no ids at all."""
        for word, of_b in zip(words, self.b.tokenizer.encode(words, num_threads=1), strict=True):
            same = b"".join(map(self.b.tokens.__getitem__, of_b)) == b" " + word.encode()
            self.of_a[word] = np.array(self.a.tokenizer.encode_ordinary(" " + word) if same else [], "<i4").tobytes()
            self.of_b[word] = np.array(of_b if same else [], "<i4").tobytes()

    def __call__(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of a space and each text in A and in B; none unless both give back exactly these bytes."""
        if len(self.of_a) > REMEMBERED:
            self.of_a.clear()
            self.of_b.clear()
        split = [BETWEEN_WORDS.split(text) if text else [] for text in texts]
        new = list(set().union(*split).difference(self.of_a))
        self.learn(new)
        for text, words in zip(texts, split, strict=True):
            ids = [np.frombuffer(b"".join(map(known.__getitem__, words)), "<i4") for known in (self.of_a, self.of_b)]
            whole = not words or self.a.lengths[ids[0]].sum() == len(text.encode()) + 1
            yield tuple(ids) if whole else (ids[0][:0], ids[1][:0])
        for word in new:
            if len(word) > LONGEST:
                del self.of_a[word], self.of_b[word]


@cache
def words_of(byte_level_path: str, piece_path: str) -> Words:
    """The words that this process has met so far."""
    return Words(byte_level(byte_level_path), piece_level(piece_path))


def shared_ends(ends_a: np.ndarray, ends_b: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Which tokens of A end where a token of B ends, in ascending order.

    ``ends_a`` and ``ends_b`` ascend strictly; ``borders`` holds the number of A's tokens before each text and
    at the end. A text's last token always ends with one of B.
    """
    filled = borders[1:] > borders[:-1]
    first, last = borders[:-1][filled], borders[1:][filled] - 1
    found = [last]
    while len(first):
        middle = (first + last) // 2
        low, high = middle.copy(), middle.copy()  # no common end within [low, high)
        cut = np.full(len(first), -1)
        open_ = np.flatnonzero(first < last)
        while len(open_):
            right = (high[open_] < last[open_]) & ((high[open_] - middle[open_] <= middle[open_] - low[open_]) | (low[open_] == first[open_]))
            probe = np.where(right, high[open_], low[open_] - 1)
            place = np.searchsorted(ends_b, ends_a[probe])
            hit = ends_b[np.minimum(place, len(ends_b) - 1)] == ends_a[probe]
            cut[open_[hit]] = probe[hit]
            missed_right, missed_left = ~hit & right, ~hit & ~right
            high[open_[missed_right]] += 1
            low[open_[missed_left]] -= 1
            open_ = open_[~hit]
            open_ = open_[(low[open_] > first[open_]) | (high[open_] < last[open_])]
        halved = cut >= 0
        found.append(cut[halved])
        first, last, low, high, cut = first[halved], last[halved], low[halved], high[halved], cut[halved]
        # What was probed on the way to the cut need not be probed again.
        first, last = np.concatenate([first, np.maximum(cut + 1, high)]), np.concatenate([np.minimum(cut, low), last])
        worth = first < last
        first, last = first[worth], last[worth]
    return np.sort(np.concatenate(found))


class Alignment(NamedTuple):
    """Some texts' tokens. Groups end after the first ``cuts_a`` tokens of A and ``cuts_b`` of B, counted over all texts."""

    ids_a: np.ndarray
    ids_b: np.ndarray
    cuts_a: np.ndarray
    cuts_b: np.ndarray
    borders: np.ndarray  # for each text border, the tokens of A, tokens of B and groups before it


def align(texts: list[str], words: Words) -> Alignment:
    ids_a, ids_b = zip(*words(texts), strict=True)
    before_a, before_b = (np.concatenate([[0], np.cumsum([*map(len, ids)])]) for ids in (ids_a, ids_b))
    all_a, all_b = np.concatenate(ids_a), np.concatenate(ids_b)
    ends_a, ends_b = np.cumsum(words.a.lengths[all_a]), np.cumsum(words.b.lengths[all_b])
    cuts = shared_ends(ends_a, ends_b, before_a)
    borders = np.stack([before_a, before_b, np.searchsorted(cuts, before_a)])
    return Alignment(all_a, all_b, cuts + 1, np.searchsorted(ends_b, ends_a[cuts]) + 1, borders)


@cache
def numerals(count: int) -> list[str]:
    """Every id followed by each of the marks ``,|;``."""
    return [f"{i}{mark}" for mark in ",|;" for i in range(count)]


def written_groups(found: Alignment, ids: int = 2**16) -> list[str]:
    """For each text its groups' ids, those of A before those of B: ``a1,a2|b1;a3|b2,b3``."""
    of_a = np.repeat(np.arange(len(found.cuts_a)), np.diff(found.cuts_a, prepend=0))
    of_b = np.repeat(np.arange(len(found.cuts_b)), np.diff(found.cuts_b, prepend=0))
    order = np.empty(len(of_a) + len(of_b), np.int64)
    order[np.arange(len(of_a)) + np.append(0, found.cuts_b)[of_a]] = found.ids_a
    order[np.arange(len(of_b)) + found.cuts_a[of_b]] = found.ids_b
    order[found.cuts_a + np.append(0, found.cuts_b[:-1]) - 1] += ids
    order[found.cuts_a + found.cuts_b - 1] += 2 * ids
    written = numerals(ids)
    ends = found.borders[0] + found.borders[1]
    return ["".join(map(written.__getitem__, order[first:last].tolist()))[:-1] for first, last in itertools.pairwise(ends.tolist())]


def linked_pairs(found: Alignment) -> pa.ListArray:
    """For each text the different pairs of tokens that end together, with how often they do."""
    row = np.repeat(np.arange(found.borders.shape[1] - 1), np.diff(found.borders[2]))
    of_a, of_b = found.ids_a[found.cuts_a - 1].astype(np.int64), found.ids_b[found.cuts_b - 1]
    pair = of_a << 32 | of_b
    order = np.lexsort((pair, row))
    row, pair = row[order], pair[order]
    new = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(pair, prepend=-1) != 0))
    columns = [pair[new] >> 32, pair[new] & 0xFFFFFFFF, np.diff(new, append=len(row))]
    pairs = pa.StructArray.from_arrays([pa.array(c, pa.int32()) for c in columns], names=["a", "b", "n"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row[new], np.arange(found.borders.shape[1])), pa.int32()), pairs)


ADDED = {"n_a": "long", "n_b": "long", "n_groups": "long", "groups": "string", "links": "array<struct<a: int, b: int, n: int>>"}


def with_alignment(documents: DataFrame, byte_level_path: str, piece_path: str) -> DataFrame:
    """Every row of ``documents`` with the alignment of the two tokenizations of a space and its ``text``.

    Adds how many tokens of A and B (``n_a``, ``n_b``) and groups there are, the groups' ids as text
    (``a1,a2|b1;a3|b2,b3``), and ``links``: the different pairs of tokens that end together, with how often they
    do. The names of special tokens are ordinary text. A null or empty text, and one whose bytes a tokenization
    does not give back, has no tokens. Repeated rows stay; no rows give none. Columns of these names are
    replaced, all others are kept.
    """
    documents = documents.drop(*ADDED)

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = words_of(byte_level_path, piece_path)
        for batch in batches:
            _, borders = encoded(batch.column("text"))
            for first, last in slices(borders):
                part = batch.slice(first, last - first)
                found = align([t or "" for t in part.column("text").to_pylist()], words)
                yield pa.record_batch([*part.columns, *map(pa.array, np.diff(found.borders)), pa.array(written_groups(found), pa.string()),
                                       linked_pairs(found)], [*part.schema.names, *ADDED])

    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema] + [f"{name} {kind}" for name, kind in ADDED.items()]
    return documents.mapInArrow(aligned, ", ".join(kinds))


def with_link_counts(linked: DataFrame) -> DataFrame:
    """Every row of ``linked`` with what its ``links`` count in all rows together.

    Adds ``n_links``, ``n_best`` (links that are the most frequent, or one of them, of their token of B) and
    ``count_sum`` (the sum of all links' counts), all 0 without links. ``links`` is left out. ``linked`` is
    read twice.
    """
    in_b = Window.partitionBy("b")
    counts = (linked.select(F.inline("links")).groupBy("a", "b").agg(F.sum("n").alias("count"))
              .withColumn("best", F.col("count") == F.max("count").over(in_b)))
    others = [c for c in linked.columns if c != "links"]
    numbered = linked.withColumn("_row", F.monotonically_increasing_id()).select("_row", *others, F.inline_outer("links"))
    total = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast("long")
    return (numbered.join(F.broadcast(counts), ["a", "b"], "left").groupBy("_row", *others)
            .agg(total(F.col("n")).alias("n_links"), total(F.when(F.col("best"), F.col("n"))).alias("n_best"),
                 total(F.col("n") * F.col("count")).alias("count_sum"))
            .drop("_row"))
