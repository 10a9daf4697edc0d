"""Documents whose sets of word shingles are alike, found by signatures of partitioned sets.

Two sets link when the size of their intersection is at least a given share of their union's
(Jaccard). Sets of similar size are compared within size bands, where linked sets differ in at most
k shingles. The domain of shingles is divided into more than k / 2 parts of three pieces each. Sets that
differ in at most k shingles differ at most once in some part, hence agree on two of its pieces:
every pair of pieces of every part gives a signature, and linked sets share at least one.
Pieces without shingles say nothing and give none. Two linked sets can lack a common signature only
if both have few filled pieces; such sets are signed anew under another division.

Texts that only have a very common passage in common would still agree on pieces filled by that passage alone.
So shingles that more than one text in a thousand has are left out of the domain, except for sets that have hardly any
others. Linked sets differ in at most k of the rest too, so this loses none: sets are grouped by how many
rare shingles they have, in groups that overlap by k.

Signatures only propose. Sets that share one form a company, known by a leader: the member that comes first in a
random order. Companies of alike sets mostly have the same leader and are compared as one, in blocks that
fit a task: by their shingles, exactly, leaving out pairs already connected and those whose sizes rule a link out.
Only links that connect something new leave a task. A company of several blocks has its leader in each of them, so
copies are connected after a few comparisons for each. What stays apart from the company's largest
component is then compared with every other block. So no link is lost, and no table of pairs is ever made.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.config import discard, reusable
from crease.llm.arrays import encoded, mix, shingle_hashes, slices, word_hashes
from crease.llm.graph import components

BROADCAST_ROWS = 1_000_000  # of one or two 64-bit numbers each
SIGNATURES_AT_ONCE = 1_000_000  # in the memory of one task
SIGNED_BYTES = 1 << 20  # of text, signed in one go: some forty bytes of memory for each
BLOCK = 1_000_000  # shingles compared with each other in one task
BUCKET = 250_000  # shingles whose signatures meet in one group: about twice as many signatures
DIVISIONS = 8
PIECES = ((0, 1), (0, 2), (1, 2))
COMMON = 1_000  # a shingle is common if more than one text in so many has it
RARE = ((0, 2.5), (1.5, 3.5), (2.5, np.inf))  # groups by number of rare shingles, in multiples of k; the first signs common ones too


@dataclass(frozen=True)
class Likeness:
    """Link when 100 * intersection >= percent * union, over shingles of ``words`` words."""

    words: int = 5
    percent: int = 80

    def bands(self, largest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First size of each band, how many shingles linked sets may differ in there, and the parts of its domain for each group."""
        firsts = [1]
        while firsts[-1] <= largest:
            firsts.append(max(firsts[-1] + 1, firsts[-1] * 4 // 3))
        smaller = np.array(firsts[1:]) - 1
        allowed = (smaller + smaller * 100 // self.percent) * (100 - self.percent) // (100 + self.percent)
        firsts = np.array(firsts[:-1])
        return firsts, allowed, np.stack([enough_parts(allowed, least * allowed if least else firsts) for least, _ in RARE])

    def sets(self, data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Shingles of all texts, the borders between texts, and a hash of each whole set."""
        words, _, _, counts = word_hashes(data, borders)
        shingles, limits = shingle_hashes(words, counts, self.words)
        totals = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles + np.uint64(1)))])
        return shingles, limits, mix(totals[limits[1:]] - totals[limits[:-1]] + np.diff(limits).astype(np.uint64))

    def signatures(self, shingles: np.ndarray, limits: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All signatures, and the text each belongs to. ``common`` holds the common shingles, sorted."""
        sizes = np.diff(limits)
        firsts, allowed, parts_of = self.bands(int(sizes.max(initial=1)))
        band = lambda size: np.searchsorted(firsts, size, side="right") - 1
        low, high = band(-(-sizes * self.percent // 100)), band(sizes)
        texts = np.concatenate([np.arange(len(sizes)), np.flatnonzero(low < high)])
        bands = np.concatenate([high, low[low < high]])
        useful = (sizes[texts] > 0) & (allowed[bands] > 0)  # else only equal sets link
        texts, bands = texts[useful], bands[useful]
        rare = np.ones(len(shingles), bool)
        if len(common):
            rare = common[np.minimum(np.searchsorted(common, shingles), len(common) - 1)] != shingles
        rare_limits = np.concatenate([[0], np.cumsum(rare)])[limits]
        share = np.diff(rare_limits)[texts] / allowed[bands]
        found, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for group, (above, most) in enumerate(RARE):
            inside = ((share > above) | (above == 0)) & (share <= most)
            domain = (shingles[rare], rare_limits) if group else (shingles, limits)
            for values, owner in sign_parts(*domain, texts[inside], bands[inside], allowed, parts_of[group], group):
                found.append(values)
                owners.append(owner)
        owner = np.concatenate(owners)
        order = np.argsort(owner, kind="stable")  # equal neighbours compress well
        return np.concatenate(found)[order], owner[order]


def enough_parts(allowed: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Parts for sets of at least so many members that may differ in ``allowed``: more than half of
    that, and as many more as chance leaves without two filled pieces."""
    needed = parts = allowed // 2 + 1
    for _ in range(6):
        empty = np.exp(-members / (3 * parts))
        missing = parts * (2 * empty**3 + 3 * (1 - empty) * empty**2)
        parts = needed + np.ceil(missing / 2 + np.sqrt(missing)).astype(np.int64)
    return parts


def sign_parts(shingles: np.ndarray, limits: np.ndarray, texts: np.ndarray, bands: np.ndarray,
               allowed: np.ndarray, parts_of: np.ndarray, group: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Signatures of the given texts, each in the band beside it, and their owners, division by division."""
    sizes = np.diff(limits)
    for division in range(DIVISIONS):
        if not len(texts):
            return
        parts = parts_of[bands]
        begins = np.concatenate([[0], np.cumsum(parts)])
        size = sizes[texts]
        row = np.repeat(np.arange(len(texts)), size)
        member = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + limits[texts][row]
        values = mix(shingles[member] + np.uint64(division * 2 + 3))
        place = begins[row] * 3 + ((values >> np.uint64(32)) * (parts[row] * 3).astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        pieces = np.zeros(begins[-1] * 3, np.uint64)
        np.add.at(pieces, place, values)
        pieces = pieces.reshape(-1, 3)
        owner = np.repeat(np.arange(len(texts)), parts)
        part = np.arange(begins[-1]) - begins[owner]
        label = mix((((bands[owner] * len(RARE) + group) * DIVISIONS + division) * 2**40 + part).astype(np.uint64))
        for number, (a, b) in enumerate(PIECES):
            filled = (pieces[:, a] != 0) | (pieces[:, b] != 0)
            yield mix(label[filled] + np.uint64(number) + mix(pieces[filled, a]) * np.uint64(3) + pieces[filled, b]), texts[owner[filled]]
        thin = np.add.reduceat(np.minimum((pieces != 0).sum(1), 2), begins[:-1]) <= allowed[bands]
        texts, bands = texts[thin], bands[thin]
    yield mix((bands * len(RARE) + group).astype(np.uint64)), texts


def shingle_sets(documents: DataFrame, likeness: Likeness) -> DataFrame:
    """doc_id, n_shingles and set_id (equal for equal sets) of every document.

    The first document of every few megabytes also lists which shingles are ``frequent`` there, and in how many ``texts``.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, borders = encoded(batch.column("text"))
            for a, b in slices(borders):
                shingles, limits, ids = likeness.sets(data[borders[a]:borders[b]], borders[a:b + 1] - borders[a])
                values, texts = np.unique(shingles, return_counts=True)
                often = texts >= max(2, (b - a) / COMMON)
                lists = (pa.array([x[often].view(np.int64), *[None] * (b - a - 1)], pa.list_(pa.int64())) for x in (values, texts))
                yield pa.record_batch([batch.column("doc_id")[a:b], pa.array(np.diff(limits)), pa.array(ids.view(np.int64)), *lists],
                                      ["doc_id", "n_shingles", "set_id", "frequent", "texts"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        describe, "doc_id long, n_shingles long, set_id long, frequent array<long>, texts array<long>")


def common_shingles(sets: DataFrame) -> np.ndarray:
    """Shingles that more than one text in ``COMMON`` has, sorted: at most ``COMMON`` times the mean size of a set.

    Few enough for every task to hold. A shingle missed here for being rare in most places costs time, not links.
    """
    least = sets.count() / COMMON
    counts = sets.select(F.inline(F.arrays_zip("frequent", "texts"))).groupBy("frequent").agg(F.sum("texts").alias("texts"))
    found = counts.where(F.col("texts") > least).select("frequent").toArrow()["frequent"]
    return np.sort(found.to_numpy().view(np.uint64))


def shared_signatures(documents: DataFrame, likeness: Likeness, common: np.ndarray, buckets: int) -> DataFrame:
    """leader and set_id: different sets that share a signature, under the leader of their company.

    Signatures are exchanged as packed arrays, a few for each bucket; equal sets of a batch send one. Alike sets
    share hundreds of signatures, so what leaves a bucket is named for a member, not for the signature.
    """
    def deal(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        signatures, ids = (np.concatenate(x) for x in zip(*parts, strict=True))
        bucket = (signatures % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket.astype(np.int16) if buckets < 2**15 else bucket, kind="stable")
        short, ids = (signatures[order] >> np.uint64(32)).astype(np.uint32), ids[order]
        used, starts = np.unique(bucket[order], return_index=True)
        spans = list(zip(starts, [*starts[1:], len(order)], strict=True)) if len(order) else []
        return pa.record_batch([pa.array(used, pa.int64()), *(pa.array([x[a:b].tobytes() for a, b in spans], pa.binary()) for x in (short, ids))],
                               ["bucket", "signatures", "ids"])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, borders = encoded(batch.column("text"))
            parts, waiting = [], 0
            for a, b in slices(borders, SIGNED_BYTES):
                shingles, limits, ids = likeness.sets(data[borders[a]:borders[b]], borders[a:b + 1] - borders[a])
                signatures, owners = likeness.signatures(shingles, limits, common)
                once = np.zeros(len(ids), bool)
                once[np.unique(ids, return_index=True)[1]] = True
                kept = once[owners]
                parts.append((signatures[kept], ids[owners[kept]]))
                waiting += len(parts[-1][0])
                if waiting > SIGNATURES_AT_ONCE:
                    yield deal(parts)
                    parts, waiting = [], 0
            if parts:
                yield deal(parts)

    def match(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        short = np.frombuffer(b"".join(rows["signatures"].to_pylist()), np.uint32)
        ids = np.frombuffer(b"".join(rows["ids"].to_pylist()), np.int64)
        order = np.argsort(short, kind="stable")
        short, ids = short[order], ids[order]
        starts = np.flatnonzero(np.concatenate([[True], short[1:] != short[:-1]]))
        several = np.minimum.reduceat(ids, starts) != np.maximum.reduceat(ids, starts)
        kept = np.repeat(several, np.diff(np.append(starts, len(ids))))
        short, ids = short[kept], ids[kept]
        if not len(ids):
            return pa.table([pa.array([], pa.int64())] * 2, ["leader", "set_id"])
        starts = np.flatnonzero(np.concatenate([[True], short[1:] != short[:-1]]))
        ranks = mix(ids.view(np.uint64))  # invertible, so a rank stands for its set
        leaders = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(np.append(starts, len(ids))))
        order = np.lexsort((ranks, leaders))
        leaders, ranks, ids = leaders[order], ranks[order], ids[order]
        new = np.concatenate([[True], (leaders[1:] != leaders[:-1]) | (ranks[1:] != ranks[:-1])])
        first = np.maximum.accumulate(np.where(np.concatenate([[True], leaders[1:] != leaders[:-1]]), np.arange(len(ids)), 0))
        return pa.table([pa.array(ids[first[new]]), pa.array(ids[new])], ["leader", "set_id"])

    return (documents.select("text").mapInArrow(sign, "bucket long, signatures binary, ids binary")
            .groupBy("bucket").applyInArrow(match, "leader long, set_id long").distinct())


def packed_shingles(shingles: np.ndarray) -> bytes:
    """The upper 40 bits of each hash: 32 of all shingles, then 8 of all. Within two sets these hardly ever collide."""
    return (shingles >> np.uint64(32)).astype(np.uint32).tobytes() + (shingles >> np.uint64(24)).astype(np.uint8).tobytes()


def unpacked_shingles(packed: bytes) -> np.ndarray:
    count = len(packed) // 5
    return (np.frombuffer(packed, np.uint32, count).astype(np.uint64) << np.uint64(8)) | np.frombuffer(packed, np.uint8, count, 4 * count)


def packed_sets(documents: DataFrame, likeness: Likeness) -> DataFrame:
    """set_id and the sorted shingles, packed."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, borders = encoded(batch.column("text"))
            for a, b in slices(borders):
                shingles, limits, ids = likeness.sets(data[borders[a]:borders[b]], borders[a:b + 1] - borders[a])
                packed = [packed_shingles(shingles[x:y]) for x, y in zip(limits[:-1], limits[1:], strict=True)]
                yield pa.record_batch([pa.array(ids.view(np.int64)), pa.array(packed, pa.binary())], ["set_id", "shingles"])

    return documents.select("text").mapInArrow(pack, "set_id long, shingles binary")


def connections(sets: list[np.ndarray], labels: np.ndarray, asks: np.ndarray, answers: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Places of sets that link and connect what had different labels before.

    Every set that ``asks`` is compared with all that answer. This ends early once all that have not asked are connected.
    """
    sizes = np.array([len(x) for x in sets])
    by_size = np.argsort(sizes, kind="stable")
    sizes, asks, answers = sizes[by_size], asks[by_size], answers[by_size]
    labels = np.unique(labels[by_size], return_inverse=True)[1]
    known, members = np.unique(np.concatenate([sets[k] for k in by_size]), return_inverse=True)
    limits = np.concatenate([[0], np.cumsum(sizes)])
    present = np.zeros(len(known), np.uint8)
    lows = np.searchsorted(sizes, -(-sizes * percent // 100))
    highs = np.searchsorted(sizes, sizes * 100 // percent, side="right")
    waiting, silent, found = asks.copy(), np.ones(len(sets), bool), []
    while waiting.any():
        counts = np.bincount(labels[silent])
        largest = counts.argmax()
        if counts[largest] == counts.sum():
            break
        outside = waiting & (labels != largest)
        one = int((outside if outside.any() else waiting).argmax())
        waiting[one] = silent[one] = False
        low, high = lows[one], highs[one]
        open_pairs = answers[low:high] & (labels[low:high] != labels[one])
        if not open_pairs.any():
            continue
        own = members[limits[one]:limits[one + 1]]
        present[own] = 1
        both = np.add.reduceat(present[members[limits[low]:limits[high]]], limits[low:high] - limits[low], dtype=np.int64)
        present[own] = 0
        links = low + np.flatnonzero(open_pairs & (100 * both >= percent * (sizes[one] + sizes[low:high] - both)))
        joined, firsts = np.unique(labels[links], return_index=True)
        found += [(int(by_size[one]), int(by_size[k])) for k in links[firsts]]
        labels[np.isin(labels, joined)] = labels[one]
    return found


def compare(members: DataFrame, shingles: DataFrame, likeness: Likeness) -> DataFrame:
    """a and b: links that connect the members of a company within a block.

    Members have a room and a block, which name the task, leader, set_id, component, and whether they ask and answer.
    """

    def link(rows: pa.Table) -> pa.Table:
        leader, ids, labels, asks, answers = (rows[c].to_numpy() for c in ("leader", "set_id", "component", "asks", "answers"))
        packed = rows["shingles"]
        order = np.argsort(leader, kind="stable")
        found = []
        for places in np.split(order, np.flatnonzero(np.diff(leader[order])) + 1):
            sets = [unpacked_shingles(packed[int(k)].as_py()) for k in places]
            found += [(ids[places[a]], ids[places[b]]) for a, b in connections(sets, labels[places], asks[places], answers[places], likeness.percent)]
        return pa.table([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    return members.join(shingles, "set_id").groupBy("room", "block").applyInArrow(link, "a long, b long")


def blocks(size: str) -> Column:
    return F.ceil(F.col(size) / BLOCK).cast("int")


def all_blocks(count: Column) -> Column:
    """The numbers from 0 to below a count, none if that is 0."""
    return F.filter(F.sequence(F.lit(0), count), lambda k: k < count)


def leftover_members(members: DataFrame, found: DataFrame) -> DataFrame:
    """Members of companies of several blocks that are not one component yet, once for each block to compare them in.

    Those outside the largest component ask each other and all inside it.
    """
    members = members.where("blocks > 1").drop("component").join(found.withColumnRenamed("node", "set_id"), "set_id", "left")
    stored = members = reusable(members.select("leader", "set_id", "size", F.coalesce("component", "set_id").alias("component")))
    parts = members.groupBy("leader", "component").agg(F.sum("size").alias("size"))
    parts = parts.groupBy("leader").agg(F.max_by("component", F.struct("size", "component")).alias("largest"),
                                        F.max("size").alias("inside"), (F.sum("size") - F.max("size")).alias("outside"))
    parts = parts.where("outside > 0").select("leader", "largest", blocks("inside").alias("inside"), blocks("outside").alias("outside"))
    members = members.join(parts, "leader").withColumn("main", F.col("component") == F.col("largest"))
    own = F.pmod(F.xxhash64("set_id"), F.when(F.col("main"), F.col("inside")).otherwise(F.col("outside"))).cast("int")
    place = lambda one, other, asks, answers: F.struct(
        F.concat_ws("-", one, other).alias("block"), asks.alias("asks"), answers.alias("answers"))
    with_main = lambda k: F.concat(F.lit("main"), k.cast("string"))
    yes, no = F.lit(True), F.lit(False)
    inside = F.transform(all_blocks(F.col("outside")), lambda k: place(k, with_main(F.col("own")), no, yes))
    outside = F.concat(
        F.transform(all_blocks(F.col("inside")), lambda k: place(F.col("own"), with_main(k), yes, no)),
        F.transform(all_blocks(F.col("outside")), lambda k: place(F.least(k, "own"), F.greatest(k, "own"), k >= F.col("own"), k <= F.col("own"))))
    left = reusable(members.withColumn("own", own).select(
        F.col("leader").alias("room"), "leader", "set_id", "component", F.inline(F.when(F.col("main"), inside).otherwise(outside))))
    discard(stored)
    return left


def set_components(documents: DataFrame, sets: DataFrame, likeness: Likeness) -> DataFrame:
    """node (set_id) and component of every set that links with a different one."""
    buckets = 1 + (sets.agg(F.sum("n_shingles")).first()[0] or 0) // BUCKET
    companies = reusable(shared_signatures(documents, likeness, common_shingles(sets), buckets))
    known = reusable(sets.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"))
                     .join(companies.select("set_id").distinct(), "set_id", "left_semi"))
    texts = documents.select("doc_id", "text").join(bounded(known.select("doc_id")), "doc_id", "left_semi")
    shingles = reusable(packed_sets(texts, likeness).dropDuplicates(["set_id"]))
    members = companies.join(known.select("set_id", "size"), "set_id")
    totals = members.groupBy("leader").agg(F.sum("size").alias("total")).select("leader", "total", blocks("total").alias("blocks"))
    members = reusable(members.join(totals, "leader").withColumn("component", F.col("set_id")))
    rooms = 1 + 4 * (members.agg(F.sum("size")).first()[0] or 0) // BLOCK  # small companies share a task
    own = F.pmod(F.xxhash64("set_id"), "blocks").cast("int")
    everywhere = F.when(F.col("set_id") == F.col("leader"), all_blocks(F.col("blocks"))).otherwise(F.array(own))
    room = F.when(F.col("blocks") > 1, F.col("leader")).otherwise(F.pmod(F.xxhash64("leader"), F.lit(rooms)))
    dealt = members.select(room.alias("room"), F.explode(everywhere).alias("block"), (F.col("blocks") > 1).alias("large"), "leader", "set_id", "component",
                           F.lit(True).alias("asks"), F.lit(True).alias("answers"))
    dealt = dealt.withColumn("block", F.when(F.col("large"), F.col("block")).otherwise(-1))
    links = reusable(compare(dealt, shingles, likeness))
    found = components(links)
    rest = leftover_members(members, found)
    if not rest.isEmpty():
        found = components(links.unionByName(compare(rest, shingles, likeness)))
    discard(companies, known, shingles, members, links, rest)
    return found


def bounded(rows: DataFrame) -> DataFrame:
    """The rows, marked for broadcast if there are few enough; else Spark joins them as it sees fit."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def similar_documents(documents: DataFrame, likeness: Likeness = Likeness()) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id reachable by links) of every document.

    A text of fewer words than a shingle has all its words as its only shingle. Null texts and texts without
    words have none and link with nothing. Repeated rows are kept and link like other equal texts. Rows
    without doc_id may link others; alone they have no component_id. Other columns are ignored.
    """
    sets = reusable(shingle_sets(documents, likeness))
    found = set_components(documents, sets.where("n_shingles > 0 AND doc_id IS NOT NULL"), likeness)
    sets = sets.join(found.withColumnRenamed("node", "set_id"), "set_id", "left")
    sets = sets.withColumn("group", F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_id")))
    firsts = sets.where("group IS NOT NULL").groupBy("group").agg(F.min("doc_id").alias("first"))
    return sets.join(firsts, "group", "left").select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id"))
