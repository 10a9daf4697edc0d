"""Packing of tokenized documents into sequences of equal length, by hierarchical best fit.

Documents are tokenized where they are read, and those longer than a sequence are cut. The pieces, a few numbers
each, are then dealt to partitions by a hash and packed there by best fit, largest first. No two sequences that a
partition makes could be joined, so at most one of them is less than half full. Only these can still go into
others, and there is one for each partition: they travel up a tree as items of their own, several nodes at a
time, together with the emptiest of the rest, which offer the most room. All others are final where they were
made. Every node gets more places than it has sequences to place, so none that could still be joined is left out.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.config import reusable

END_OF_DOCUMENT = 1
FAN_IN, CARRIED = 8, 16
MEMBER = pa.struct([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])
BINS = pa.schema([("node", pa.int64()), ("open", pa.bool_()), ("members", pa.list_(MEMBER))])
BINS_SQL = ("node long, open boolean, "
            "members array<struct<doc_id long, piece int, start long, length long, ids_crc32 long>>")


class Tokens:
    """Token ids of texts, as little-endian unsigned 32-bit numbers.

    The vocabulary folds case (texts with special tokens, or a sigma whose small form depends on its place, are
    left to it) and never joins characters across white space, so the ids of a text are those
    of its words in order, and a word that was seen before need not be tokenized again. Neither does it join
    a letter and the full stop or comma after it, which saves tokenizing words anew at the end of sentences.
    """

    REMEMBERED, LONGEST = 1_200_000, 64

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.words: dict[str, bytes] = {}
        self.marks = dict(zip(".,", self.encode([".", ","]), strict=True))

    def encode(self, words: list[str]) -> list[bytes]:
        return [np.asarray(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def __call__(self, texts: list[str]) -> Iterator[bytes]:
        if len(self.words) > self.REMEMBERED:
            self.words.clear()
        split = [(t if "<|" in t or "Σ" in t else t.lower()).replace("\n", " ").split(" ") for t in texts]
        known = self.words
        new = set().union(*split).difference(known)
        marked = [w for w in new if w[-1:] in self.marks and w[-2:-1].lower().isalpha()]
        plain = list(new.difference(marked).union([w[:-1] for w in marked]).difference(known))
        known.update(zip(plain, self.encode(plain), strict=True))
        known.update([(w, known[w[:-1]] + self.marks[w[-1]]) for w in marked])
        for words in split:
            yield b"".join(map(known.__getitem__, words))
        for word in new.union(plain):
            if len(word) > self.LONGEST:
                del known[word]


def best_fit(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Indexes of the items in each bin: largest items first, each into the fullest bin with room for it."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some bin has exactly r left
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            room, chosen = capacity, len(bins)
            bins.append([])
        bins[chosen].append(item)
        if left := room - size:
            by_room[left].append(chosen)
            rooms |= 1 << left
    return bins


def packed(node: int, members: pa.StructArray, item_ends: np.ndarray, capacity: int) -> pa.Table:
    """Pack items, each a run of ``members`` that ends at its ``item_ends``, into the bins of one node."""
    lengths = np.concatenate([[0], np.cumsum(members.field("length").to_numpy(zero_copy_only=False))])
    item_starts = np.concatenate([[0], item_ends[:-1]]).astype(np.int64)
    sizes = lengths[item_ends] - lengths[item_starts]
    bins = best_fit(sizes, capacity)
    used = np.array([sizes[b].sum() for b in bins])
    still_open = np.zeros(len(bins), bool)
    still_open[np.argsort(used, kind="stable")[:CARRIED]] = True
    still_open &= used < capacity
    order = [np.concatenate([np.arange(item_starts[i], item_ends[i]) for i in b]) for b in bins]
    borders = np.concatenate([[0], np.cumsum([len(o) for o in order])])
    rows = members.take(pa.array(np.concatenate(order)))
    return pa.table([pa.array(np.full(len(bins), node)), pa.array(still_open),
                     pa.ListArray.from_arrays(pa.array(borders, pa.int32()), rows)], schema=BINS)


@cache
def tokens_of(path: str) -> Tokens:
    """The vocabulary at ``path`` with the words that this process has met so far."""
    return Tokens(path)


def token_pieces(documents: DataFrame, tokenizer_path: str, capacity: int) -> DataFrame:
    """Tokenize and cut all documents; a row describes each piece."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = tokens_of(tokenizer_path)
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        for batch in batches:
            ids, numbers = [], []
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                texts = [t or "" for t in part.column("text").to_pylist()]
                for doc_id, text in zip(part.column("doc_id").to_pylist(), tokens(texts), strict=True):
                    text += end
                    for piece, start in enumerate(range(0, len(text) // 4, capacity)):
                        ids_of_piece = text[4 * start:4 * (start + capacity)]
                        ids.append(doc_id)
                        numbers.append((piece, start, len(ids_of_piece) // 4, zlib.crc32(ids_of_piece)))
            columns = np.array(numbers, np.int64).reshape(-1, 4).T
            yield pa.record_batch([pa.array(ids, pa.int64()), *(pa.array(c, f.type) for c, f in zip(columns, list(MEMBER)[1:], strict=True))],
                                  names=[f.name for f in MEMBER])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def local_bins(pieces: DataFrame, capacity: int) -> DataFrame:
    """Deal the pieces by a hash, so that every partition has long and short ones, and pack them there."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches([b for b in batches if len(b)] or [], pa.schema(list(MEMBER))).combine_chunks()
        if len(rows):
            members = pa.StructArray.from_arrays([c.chunk(0) for c in rows.columns], fields=list(MEMBER))
            yield from packed(TaskContext.get().partitionId(), members, np.arange(1, len(rows) + 1), capacity).to_batches()

    partitions = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.repartition(partitions, F.xxhash64("doc_id", "piece"))
    return dealt.mapInArrow(pack, BINS_SQL)


def merged(bins: DataFrame, capacity: int) -> DataFrame:
    """Pack the open bins of every ``FAN_IN`` neighbouring nodes again, each bin as one item."""

    def pack(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        order = np.argsort([m[0]["length"].as_py() * 2**40 + (m[0]["doc_id"].as_py() or 0) for m in rows["members"]], kind="stable")
        lists = rows["members"].take(pa.array(order)).combine_chunks()
        lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
        ends = np.cumsum(np.diff(lists.offsets.to_numpy()))
        return packed(key[0].as_py(), lists.flatten(), ends, capacity)

    return (bins.withColumn("node", F.floor(F.col("node") / FAN_IN))
            .groupBy("node").applyInArrow(pack, BINS_SQL))


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = 4096) -> DataFrame:
    """Place every document, as token ids with an end mark, in sequences of at most ``capacity`` tokens.

    Returns a row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset. Only documents
    longer than a sequence are cut. Null text counts as empty and gives the end mark alone; repeated rows
    are packed once each; no documents give no rows. Other columns are ignored.
    """
    pieces = reusable(token_pieces(documents, tokenizer_path, capacity))
    bins = reusable(local_bins(pieces, capacity))
    done = bins.where(~F.col("open"))
    rest = bins.where("open")
    nodes = (rest.agg(F.max("node")).first()[0] or 0) + 1
    while nodes > 1:
        nodes = -(-nodes // FAN_IN)
        level = reusable(merged(rest, capacity))
        done = done.unionByName(level.where(~F.col("open")))
        rest = level.where("open")
    numbered = done.unionByName(rest).select(F.monotonically_increasing_id().alias("sequence_id"), "members")
    placed = F.transform("members", lambda m, i: F.struct(
        m.alias("m"), F.aggregate(F.slice("members", 1, i), F.lit(0).cast("long"), lambda total, x: total + x["length"]).alias("offset")))
    return numbered.select("sequence_id", F.inline(placed)).select("m.*", "sequence_id", "offset")
