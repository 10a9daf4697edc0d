"""Removal of long byte strings that occur more than once in a corpus, with a merged suffix array.

A string of 200 bytes counts as repeated if it starts anywhere else too. Not every suffix is needed to
find all such strings: of the 32-byte grams in a string, the one with the smallest hash is its anchor,
and equal strings have their anchors at equal places. So only suffixes at anchors are sorted, each
together with the bytes before it, and of these only those whose gram occurs twice in the corpus.

The suffixes are sorted by a distributed merge sort that knows common prefixes. Each task sorts its
own into runs and sends them front-coded: the length of the prefix shared with the suffix before, and
the rest. Receiving tasks merge runs with a loser tree that compares those lengths first and bytes
only beyond them. In the merged order, suffixes that share any prefix lie together, which shows for each
anchor the repeated strings around it.

Equal texts are told apart from repeats by a 64-bit hash: each different text is searched once, and
a text of 200 bytes or more that has copies is removed whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.config import reusable
from crease.llm.arrays import encoded, mix, powers, slices

LENGTH, GRAM = 200, 32
BEFORE = LENGTH - GRAM  # an anchor has at most so many bytes of its string before it
WIDTH = LENGTH + BEFORE
SEGMENT = 1 << 20
SLICE = 1 << 19  # bytes whose anchors are looked for at once: some thirty bytes of memory for each
SUFFIXES = 1 << 16  # sorted at once in a task, WIDTH bytes each
PLACE = np.uint64((1 << 23) - 1)
FACTOR = 0x9E3779B97F4A7C15
RUN_FIELDS = {"prefixes": np.uint16, "rests": np.uint8, "texts": np.int64, "places": np.int64, "least": np.uint8, "most": np.uint8, "solved": np.int64}
RUNS = "bucket int, " + ", ".join(f"{name} binary" for name in RUN_FIELDS)
SPANS = "text_key long, start long, stop long"


@cache
def _factors() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    values = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64)
    size = 1 << 21
    return values, powers(size, FACTOR), powers(size, pow(FACTOR, -1, 2**64))


def pieces(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Bytes, borders, text number and first byte of texts, about ``SLICE`` bytes at a time.

    Very long texts come in segments that overlap by one byte less than a repeated string.
    """
    data, borders = encoded(texts)
    for a, b in slices(borders, SLICE):
        if borders[b] - borders[a] <= 2 * SEGMENT:
            yield data[borders[a]:borders[b]], borders[a:b + 1] - borders[a], np.arange(a, b), np.zeros(b - a, np.int64)
            continue
        for text in range(a, b):
            for start in range(0, max(1, borders[text + 1] - borders[text] - LENGTH + 1), SEGMENT):
                part = data[borders[text] + start:min(borders[text + 1], borders[text] + start + SEGMENT + LENGTH - 1)]
                yield part, np.array([0, len(part)]), np.array([text]), np.array([start])


def anchors(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, ...]:
    """Place and gram hash of every anchor, its text, and the first and last start of the strings it stands for."""
    if len(data) < LENGTH:
        return (np.empty(0, np.int64), np.empty(0, np.uint64)) + (np.empty(0, np.int64),) * 3
    values, up, down = _factors()
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[:len(data)], out=sums[1:])
    grams = mix((sums[GRAM:] - sums[:-GRAM]) * down[:len(data) - GRAM + 1])
    least = (grams & ~PLACE) | np.arange(len(grams), dtype=np.uint64)
    width, wanted = 1, BEFORE + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    place = (least & PLACE).astype(np.int64)
    whole = np.zeros(len(place) + 1, bool)
    text = np.repeat(np.arange(len(borders) - 1), np.diff(borders))[:len(place)]
    whole[:-1] = np.arange(len(place)) + LENGTH <= borders[1:][text]
    starts = np.flatnonzero(whole[:-1])
    if not len(starts):
        return (np.empty(0, np.int64), np.empty(0, np.uint64)) + (np.empty(0, np.int64),) * 3
    new = np.concatenate([[True], place[starts[1:]] != place[starts[:-1]]])
    first = starts[new]
    last = starts[np.append(np.flatnonzero(new)[1:] - 1, len(starts) - 1)]
    return place[first], grams[place[first]], text[first], first, last


def repeated_anchors(documents: DataFrame, buckets: int) -> DataFrame:
    """text_key and the places of those anchors whose gram occurs more than once."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("text_key").to_numpy()
            found = [(grams, keys[texts[text]], place - borders[text] + begin[text])
                     for data, borders, texts, begin in pieces(batch.column("text"))
                     for place, grams, text, *_ in [anchors(data, borders)]]
            if not found:
                continue
            grams, owners, places = (np.concatenate(x) for x in zip(*found, strict=True))
            bucket = (grams % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
            used = np.flatnonzero(np.diff(ends))
            packed = lambda x: pa.array([x[order[ends[k]:ends[k + 1]]].tobytes() for k in used], pa.binary())
            yield pa.record_batch([pa.array(used, pa.int32()), packed(grams), packed(owners), packed(places)], ["bucket", "grams", "texts", "places"])

    def match(rows: pa.Table) -> pa.Table:
        grams, texts, places = (np.frombuffer(b"".join(rows[c].to_pylist()), np.int64) for c in ("grams", "texts", "places"))
        order = np.lexsort((places, texts, grams))
        grams, texts, places = grams[order], texts[order], places[order]
        same = grams[1:] == grams[:-1]
        once = np.concatenate([[True], ~(same & (texts[1:] == texts[:-1]) & (places[1:] == places[:-1]))])
        grams, texts, places = grams[once], texts[once], places[once]
        same = np.concatenate([[False], grams[1:] == grams[:-1], [False]])
        kept = same[1:] | same[:-1]
        texts, places = texts[kept], places[kept]
        order = np.argsort(texts, kind="stable")
        texts, places = texts[order], places[order]
        starts = np.flatnonzero(np.concatenate([[True], texts[1:] != texts[:-1]])) if len(texts) else np.empty(0, np.int64)
        lists = pa.ListArray.from_arrays(pa.array(np.append(starts, len(texts)), pa.int32()), pa.array(places))
        return pa.table([pa.array(texts[starts]), lists], ["text_key", "places"])

    return (documents.select("text_key", "text").mapInArrow(send, "bucket int, grams binary, texts binary, places binary")
            .groupBy("bucket").applyInArrow(match, "text_key long, places array<long>"))


def common_prefixes(rows: np.ndarray) -> np.ndarray:
    """How many bytes each row shares with the row before; 0 for the first."""
    differ = rows[1:] != rows[:-1]
    return np.concatenate([[0], np.where(differ.any(1), differ.argmax(1), rows.shape[1])]).astype(np.uint16)


def front_coded(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    prefixes = common_prefixes(rows)
    return prefixes, rows[np.arange(rows.shape[1]) >= prefixes[:, None]]


def decoded(prefixes: np.ndarray, rests: np.ndarray) -> np.ndarray:
    """The rows of a front-coded run: each column holds the last value that was sent for it."""
    sent = np.arange(WIDTH) >= prefixes[:, None]
    rows = np.zeros(sent.shape, np.uint8)
    rows[sent] = rests
    source = np.maximum.accumulate(np.where(sent, np.arange(len(rows), dtype=np.int32)[:, None], 0), axis=0)
    return np.take_along_axis(rows, source, axis=0)


def merge_runs(runs: list[tuple[np.ndarray, list[bytes]]]) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted runs (shared prefixes, suffixes): positions in their concatenation, and shared prefixes.

    A loser tree. Every waiting suffix carries the length of the prefix it shares with the last one put out;
    the longer goes first, and only for equal lengths are bytes compared, from there on.
    """
    begins = np.concatenate([[0], np.cumsum([len(s) for _, s in runs])]).tolist()
    leaves = 1 << max(0, len(runs) - 1).bit_length()
    prefixes, suffixes = [p.tolist() for p, _ in runs], [s for _, s in runs]
    at, shared = [0] * len(runs), [0] * leaves
    ended = [k >= len(runs) or not suffixes[k] for k in range(leaves)]

    def contest(one: int, other: int) -> tuple[int, int]:
        """Winner and loser; the loser's shared prefix becomes that with the winner."""
        if ended[one] or ended[other]:
            return (other, one) if ended[one] else (one, other)
        known = shared[one]
        if known != shared[other]:
            return (one, other) if known > shared[other] else (other, one)
        a, b = suffixes[one][at[one]][known:], suffixes[other][at[other]][known:]
        if a == b:
            shared[other] = WIDTH
            return one, other
        difference = int.from_bytes(a, "big") ^ int.from_bytes(b, "big")
        winner, loser = (one, other) if a < b else (other, one)
        shared[loser] = known + (8 * len(a) - difference.bit_length()) // 8
        return winner, loser

    losers, winners = [0] * leaves, [0] * leaves + list(range(leaves))
    for node in range(leaves - 1, 0, -1):
        winners[node], losers[node] = contest(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if leaves > 1 else 0
    order, lengths = [], []
    while not ended[best]:
        order.append(begins[best] + at[best])
        lengths.append(shared[best])
        at[best] += 1
        if at[best] < len(suffixes[best]):
            shared[best] = prefixes[best][at[best]]
        else:
            ended[best] = True
        node = (leaves + best) >> 1
        while node:
            best, losers[node] = contest(best, losers[node])
            node >>= 1
    return np.array(order, np.int64), np.array(lengths, np.int64)


def repeated_strings(rows: np.ndarray, shared: np.ndarray, least: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each sorted suffix, the fewest and most bytes before it in a repeated string; (1, 0) if there is none.

    A string with b bytes before its anchor is repeated if another suffix shares LENGTH - b bytes after and b before.
    """
    low, high = np.ones(len(rows), np.int64), np.zeros(len(rows), np.int64)
    before = np.zeros(len(rows), np.uint64)
    for b in range(BEFORE + 1):
        if b:
            before = before * np.uint64(FACTOR) + rows[:, LENGTH + b - 1] + np.uint64(1)
        able = np.flatnonzero((least <= b) & (b <= most))
        if len(able) < 2:
            continue
        after = np.cumsum(shared < LENGTH - b)[able].astype(np.uint64)
        strings = mix(before[able] + after * np.uint64(0xD1342543DE82EF95))
        order = np.argsort(strings)
        same = np.concatenate([[False], strings[order[1:]] == strings[order[:-1]], [False]])
        found = able[order[same[1:] | same[:-1]]]
        low[found] = np.where(low[found] > high[found], b, low[found])
        high[found] = b
    return low, high


def suffixes_at(batch: pa.RecordBatch, buckets: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Suffixes at the ``places`` of each text with the bytes before them, backwards; their bucket, text, place, and fewest and most bytes before."""
    keys, lists = batch.column("text_key").to_numpy(), batch.column("places")
    wanted, limits = lists.values.to_numpy(), lists.offsets.to_numpy()
    taken = set()
    for data, borders, numbers, begin in pieces(batch.column("text")):
        place, grams, text, first, last = anchors(data, borders)
        local = place - borders[text] + begin[text]
        ends = np.searchsorted(text, np.arange(len(borders)))
        kept = np.zeros(len(place), bool)
        for t, number in enumerate(numbers):
            once = keys[number], begin[t]
            if ends[t] < ends[t + 1] and once not in taken:
                taken.add(once)
                kept[ends[t]:ends[t + 1]] = np.isin(local[ends[t]:ends[t + 1]], wanted[limits[number]:limits[number + 1]])
        place, text = place[kept], text[kept]
        padded = np.concatenate([np.zeros(BEFORE, np.uint8), data, np.zeros(LENGTH, np.uint8)])
        around = np.lib.stride_tricks.sliding_window_view(padded, WIDTH)[place]
        rows = np.concatenate([around[:, BEFORE:], around[:, BEFORE - 1::-1]], axis=1)
        rows[:, :LENGTH][np.arange(LENGTH) >= (borders[1:][text] - place)[:, None]] = 0
        rows[:, LENGTH:][np.arange(BEFORE) >= (place - borders[:-1][text])[:, None]] = 0
        yield rows, (grams[kept] % np.uint64(buckets)).astype(np.int64), keys[numbers[text]], local[kept], place - last[kept], place - first[kept]


def runs_of(parts: list[tuple[np.ndarray, ...]], buckets: int) -> pa.RecordBatch:
    """A sorted run for each bucket; equal suffixes are sent once, and their spans as solved."""
    rows, bucket, owners, places, least, most = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.argsort(rows.view(f"S{WIDTH}").ravel(), kind="stable")
    order = order[np.argsort(bucket[order], kind="stable")]
    ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
    columns: dict[str, list] = {"bucket": [], **{f: [] for f in RUN_FIELDS}}
    for k in np.flatnonzero(np.diff(ends)):
        own = order[ends[k]:ends[k + 1]]
        run = rows[own]
        equal = np.append(common_prefixes(run) == WIDTH, False)
        solved, sent = own[equal[1:] | equal[:-1]], own[~equal[:-1]]
        values = dict(zip(("prefixes", "rests"), front_coded(run[~equal[:-1]]), strict=True))
        values |= {"texts": owners[sent], "places": places[sent], "least": least[sent], "most": most[sent]}
        values["solved"] = np.stack([owners[solved], places[solved] - most[solved], places[solved] - least[solved] + LENGTH], axis=1)
        columns["bucket"].append(k)
        for f, kind in RUN_FIELDS.items():
            columns[f].append(values[f].astype(kind).tobytes())
    return pa.record_batch([pa.array(columns["bucket"], pa.int32()), *(pa.array(columns[f], pa.binary()) for f in RUN_FIELDS)], list(columns))


def sorted_runs(texts: DataFrame, buckets: int) -> DataFrame:
    """Suffixes at the given ``places`` of each text, as sorted front-coded runs for the bucket of their gram.

    Suffixes that are equal within a task, bytes before included, are repeated for certain: their spans are
    sent along as solved, and only one of them takes part in the merge.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, waiting = [], 0
            for part in suffixes_at(batch, buckets):
                parts.append(part)
                waiting += len(part[0])
                if waiting >= SUFFIXES:
                    yield runs_of(parts, buckets)
                    parts, waiting = [], 0
            if waiting:
                yield runs_of(parts, buckets)

    return texts.select("text_key", "text", "places").mapInArrow(send, RUNS)


def merged_spans(rows: pa.Table) -> pa.Table:
    """Merge all runs of a bucket and give the spans of texts that repeated strings cover."""
    runs = [{f: np.frombuffer(row[f], kind) for f, kind in RUN_FIELDS.items()} for row in rows.select(list(RUN_FIELDS)).to_pylist()]
    suffixes = [decoded(r["prefixes"], r["rests"]) for r in runs]
    order, shared = merge_runs([(r["prefixes"], [s.tobytes() for s in rows]) for r, rows in zip(runs, suffixes, strict=True)])
    joined = lambda f: np.concatenate([r[f] for r in runs])[order]
    texts, places, least, most = (joined(f) for f in ("texts", "places", "least", "most"))
    once = np.zeros(len(order), bool)  # copies of a text send the same suffixes; two segments send an anchor with different strings
    once[np.unique(np.stack([texts, places, least, most]), axis=1, return_index=True)[1]] = True
    kept = np.flatnonzero(once)
    since = np.minimum.accumulate(shared) if not len(kept) else np.minimum.reduceat(shared, np.concatenate([[0], kept[:-1] + 1]))
    low, high = repeated_strings(np.concatenate(suffixes)[order[kept]], since, least[kept], most[kept])
    found = low <= high
    spans = np.stack([texts[kept], places[kept] - high, places[kept] - low + LENGTH], axis=1)[found]
    spans = np.concatenate([spans, *(r["solved"].reshape(-1, 3) for r in runs)])
    return pa.table([pa.array(c) for c in spans.T], ["text_key", "start", "stop"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for a, b in slices(encoded(whole.column("text"))[1]):
            batch = whole.slice(a, b - a)
            kept, removed, spans = [], [], []
            for text, found, copies in zip(*(batch.column(c).to_pylist() for c in ("text", "spans", "copies")), strict=True):
                data = (text or "").encode()
                if copies and len(data) >= LENGTH:
                    found = [{"start": 0, "stop": len(data)}]
                parts, at, count, stop = [], 0, 0, -1
                for span in sorted(found or [], key=lambda s: s["start"]):
                    if span["start"] > stop:
                        parts.append(data[at:span["start"]])
                        count += 1
                    stop = at = max(stop, span["stop"])
                parts.append(data[at:])
                kept.append(b"".join(parts))
                removed.append(len(data) - len(kept[-1]))
                spans.append(count)
            names = [c for c in batch.schema.names if c not in ("text", "spans", "copies")]
            yield pa.record_batch([*(batch.column(c) for c in names), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())], [*names, "kept", "n_removed", "n_spans"])


def without_repeats(documents: DataFrame) -> DataFrame:
    """Every document, its ``text`` replaced by ``kept`` (bytes), ``n_removed`` and ``n_spans``.

    Each byte that lies in a 200-byte string which also starts elsewhere, in the same text or another, is
    removed, at every occurrence; strings are judged on the texts as given and never span two. Null text counts
    as empty; repeated rows are copies of each other. Other columns stay; any named kept, n_removed or n_spans is replaced.
    """
    documents = documents.drop("kept", "n_removed", "n_spans", "text_key", "spans", "copies")
    buckets = 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = documents.withColumn("text_key", F.xxhash64(F.coalesce("text", F.lit(""))))
    places = repeated_anchors(keyed, buckets).groupBy("text_key").agg(F.flatten(F.collect_list("places")).alias("places"))
    runs = sorted_runs(keyed.join(places, "text_key"), buckets)
    spans = reusable(runs.groupBy("bucket").applyInArrow(merged_spans, SPANS))
    copies = keyed.groupBy("text_key").count().where("count > 1").select("text_key", F.lit(True).alias("copies"))
    by_text = spans.distinct().groupBy("text_key").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    changes = by_text.join(copies, "text_key", "full")
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema if f.name != "text")
    return (keyed.join(changes, "text_key", "left").drop("text_key")
            .mapInArrow(_cut, f"{kinds}{', ' if kinds else ''}kept binary, n_removed long, n_spans long"))
