"""Stretches of a text that say the same words over and over, found in whole texts of any length.

A run repeats a period of q words at least ``TIMES`` times, so each of its words occurs at least that often
within it. Words that occur more rarely in a segment of the text therefore belong to no run, and split the
segment. In the smaller segments more words have become rare: splitting goes on until nothing changes. What
survives is scanned lag by lag. A run with period q holds several multiples of q in a row, so only
these places are compared at lag q, and a text of n words costs about n log n comparisons, not n squared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.arrays import encoded, slices

TIMES, SHORTEST = 4, 6
STEP = 256


def segments(words: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last (exclusive) places of the segments in which every word is frequent enough for a run.

    ``words`` holds the words of all texts as numbers, ``borders`` the places where texts begin and end.
    """
    places = np.arange(len(words))
    segment = np.repeat(np.arange(len(borders) - 1), np.diff(borders))
    while len(places):
        _, kind, counts = np.unique(segment * (int(words.max()) + 1) + words[places], return_inverse=True, return_counts=True)
        frequent = counts[kind] >= TIMES
        before = len(places)
        places, segment = places[frequent], segment[frequent]
        new = (np.diff(places, prepend=-2) > 1) | (np.diff(segment, prepend=-1) != 0)
        sizes = np.diff(np.flatnonzero(new), append=len(places))
        long_enough = np.repeat(sizes >= SHORTEST, sizes)
        segment = np.cumsum(new)[long_enough]
        places = places[long_enough]
        if len(places) == before:
            break
    firsts = np.flatnonzero(np.diff(segment, prepend=-1))
    return places[firsts], places[np.append(firsts[1:], len(places)) - 1] + 1 if len(places) else places


def same_until(words: np.ndarray, place: int, lag: int, end: int, step: int) -> int:
    """The first place from ``place`` on (down from it, if ``step`` is -1) whose word differs from that ``lag`` later.

    ``end`` is the first place beyond the segment in that direction.
    """
    size = STEP
    while place != end:
        stop = min(place + size, end) if step > 0 else max(place - size, end)
        part = slice(place, stop) if step > 0 else slice(stop + 1, place + 1)
        differ = np.flatnonzero(words[part] != words[part.start + lag:part.stop + lag])
        if len(differ):
            return int(part.start + (differ[0] if step > 0 else differ[-1]))
        place, size = stop, 4 * size
    return end


def runs_of_segment(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run in one segment, by ascending period."""
    found: list[tuple[int, int, int]] = []
    known: dict[int, tuple[np.ndarray, np.ndarray]] = {}  # starts and ends of the runs of each period
    for lag in range(1, len(words) // TIMES + 1):
        grid = words[::lag]
        alike = grid[1:] == grid[:-1]
        at = np.flatnonzero(alike[2:] & alike[1:-1] & alike[:-2]) * lag
        if not len(at):
            continue
        # A run whose period divides the lag repeats at this lag too, but is no new one.
        for period, (starts, ends) in known.items():
            if not lag % period:
                run = np.searchsorted(starts, at, side="right") - 1
                at = at[(run < 0) | (at + 3 * lag >= ends[run])]
        new, past = [], 0
        for place in at.tolist():
            if place >= past:
                past = same_until(words, place, lag, len(words) - lag, 1)
                start = same_until(words, place, lag, -1, -1) + 1
                if place + 2 * lag < past and past + lag - start >= max(SHORTEST, TIMES * lag):
                    new.append((start, past + lag - start, lag))
        if new:
            found += new
            known[lag] = (np.array([start for start, _, _ in new]), np.array([start + length for start, length, _ in new]))
    return found


class Vocabulary(dict):
    """A number for each different word, given when it is first seen."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def find_runs(texts: list[str]) -> tuple[list[list[bytes]], list[list[tuple[int, int, int]]]]:
    """The words of each text and its runs as (start, length, period), ordered by start, then period."""
    numbers = Vocabulary()
    split = [text.encode().split() for text in texts]  # bytes are split at ASCII white space only
    borders = np.concatenate([[0], np.cumsum([*map(len, split)])])
    words = np.fromiter((numbers[w] for text in split for w in text), np.int64, borders[-1])
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for first, last in zip(*(places.tolist() for places in segments(words, borders)), strict=True):
        text = int(np.searchsorted(borders, first, side="right")) - 1
        offset = first - int(borders[text])
        runs[text] += [(start + offset, length, period) for start, length, period in runs_of_segment(words[first:last])]
    return split, [sorted(found, key=lambda run: (run[0], run[2])) for found in runs]


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words joined by single spaces, without those that lie in a run beyond its first period."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(kept).tolist()]
    return b" ".join(words).decode()


RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def with_runs(documents: DataFrame) -> DataFrame:
    """Every row of ``documents`` with the ``runs`` of its whole ``text`` and its text without them, ``collapsed``.

    Words are parted by white space in ASCII and compared exactly. A run is a stretch of at least 6 words and 4
    periods whose words equal those a smallest period later, and that cannot be longer; ``runs`` lists start,
    length and period in words, by start, then period. ``collapsed`` keeps a run's first period and joins all
    words left by single spaces. Null and empty texts have no runs and an empty ``collapsed``. Repeated rows
    stay; no rows give none. Columns named ``runs`` or ``collapsed`` are replaced, all others are kept.
    """

    @F.arrow_udf("struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            _, borders = encoded(texts)
            runs, rest = [], []
            for first, last in slices(borders):
                words, of_texts = find_runs([t or "" for t in texts[first:last].to_pylist()])
                runs += of_texts
                rest += map(collapsed, words, of_texts)
            sizes = np.concatenate([[0], np.cumsum([*map(len, runs)])])
            columns = np.array([run for of_text in runs for run in of_text], np.int64).reshape(-1, 3).T
            listed = pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.StructArray.from_arrays([*map(pa.array, columns)], fields=list(RUN)))
            yield pa.StructArray.from_arrays([listed, pa.array(rest, pa.string())], names=["runs", "collapsed"])

    columns = [c for c in documents.columns if c not in ("runs", "collapsed")]
    return documents.select(*columns, found("text").alias("_found")).select(*columns, "_found.*")


def longest_runs(documents: DataFrame) -> DataFrame:
    """Per document: how many runs it has, its longest one, and digests of all runs and of the text without them.

    Of runs equally long the first counts, then that with the smallest period; without runs the four figures
    of the longest are null. Returns doc_id, n_runs, start, length, period, exponent_milli, runs_sha256 (of a
    line ``start,length,period`` for each run) and collapsed_sha256.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    found = with_runs(documents.select(F.col("doc_id").cast("long"), "text"))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length",
        (-F.col("longest.period")).alias("period"), F.expr("longest.length * 1000 div -longest.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
