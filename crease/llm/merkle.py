"""Document fingerprints: Merkle trees over passages, paragraphs and sections.

The leaves are digests of passages (a sentence or so, never across a line break). A paragraph's
digest is made from those of its passages, a section's from those of its paragraphs, and the root from those of
the sections. Sections end after paragraphs whose digest says so, so an insertion moves no later border. Equal
roots mean equal texts. Unequal trees are compared from the top: equal branches are passed over whole, and only
branches that differ are opened, down to the passages that were edited.

A fingerprint is a string: the root, then each section as ``/digest``, each of its paragraphs as
``-digest`` and each passage as eight hexadecimal digits. Digests are shortened for this only after those above were made.
A short text may be a single passage, so ``~`` and the digests of its smallest parts, a word or a few each, follow;
two short texts are likened by these.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PASSAGE = re.compile(r"[^\n]{1,128}(?<=[.!?] )|[^\n]{1,128}")
SHORT = 512
# Up to two small words and the one after them. The first three characters stand alone: they outlast an edit of the last quarter in any text.
WORDS = re.compile(r"\A[\w\W]{1,3}|\W{0,8}(?:\w{1,3}\W{1,8}){0,2}\w{1,8}\W{0,8}|\W{1,8}")
SECTION_ENDS = 4  # one paragraph in so many ends a section
COMPARISON = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _leaf(part: str) -> bytes:
    return blake2b(part.encode(), digest_size=32).digest()


def _branch(below: list[bytes]) -> bytes:
    return blake2b(b"".join(below), digest_size=32, person=b"branch").digest()


def fingerprint(text: str) -> str:
    """The tree of a text as a string."""
    sections, paragraphs, shown, tree = [], [], [], []
    lines = text.split("\n")
    for number, line in enumerate(lines):
        passages = [_leaf(p) for p in PASSAGE.findall(line)]
        paragraphs.append(_branch(passages))
        shown.append("-" + "".join([d[:4].hex() for d in (paragraphs[-1], *passages)]))
        if paragraphs[-1][0] % SECTION_ENDS == 0 or number == len(lines) - 1:
            sections.append(_branch(paragraphs))
            tree += ["/", sections[-1][:8].hex(), *shown]
            paragraphs, shown = [], []
    words = ["~", *[_leaf(w)[:4].hex() for w in WORDS.findall(text)]] if len(text) <= SHORT else []
    return "".join([_branch(sections).hex(), *tree, *words])


def edits(text: str, other: str) -> list[tuple[int, int]]:
    """Where ``text`` holds passages that the text with the fingerprint ``other`` lacks: start and stop of each such stretch."""
    own, other = (tree.partition("~")[0].split("/")[1:] for tree in (fingerprint(text), other))
    sections, paragraphs = set(other), {p for s in other for p in s.split("-")[1:]}
    passages = {p[at:at + 8] for p in paragraphs for at in range(8, len(p), 8)}
    found, start, lines = [], 0, iter(text.split("\n"))
    for section in own:
        for paragraph in section.split("-")[1:]:
            line = next(lines)
            if section not in sections and paragraph not in paragraphs:
                for at, passage in enumerate(PASSAGE.finditer(line), 1):
                    if paragraph[8 * at:8 * at + 8] not in passages:
                        first, last = start + passage.start(), start + passage.end()
                        if found and found[-1][1] == first:
                            first = found.pop()[0]
                        found.append((first, last))
            start += len(line) + 1
    return found


def _branches(tree: str, mark: str) -> Counter[str]:
    return Counter(tree.split(mark)[1:])


def differing(one: Counter[str], other: Counter[str]) -> tuple[Counter[str], Counter[str]]:
    """What is left of two groups of branches when equal ones are taken from both."""
    return one - other, other - one


def _passages(paragraphs: Counter[str]) -> Counter[str]:
    found: Counter[str] = Counter()
    for paragraph, times in paragraphs.items():
        for at in range(8, len(paragraph), 8):
            found[paragraph[at:at + 8]] += times
    return found


def likeness(one: str, other: str) -> float:
    """The share of passages, or words of two short texts, that fingerprints have in common: 1 for equal texts, 0 if none is.

    Two texts without any passage, such as empty ones, are alike only if they are equal.
    """
    if one[:64] == other[:64]:
        return 1.0
    (one, short, words), (other, also_short, other_words) = one.partition("~"), other.partition("~")
    if short and also_short:
        groups = [Counter(w[at:at + 8] for at in range(0, len(w), 8)) for w in (words, other_words)]
        return 1 - sum(sum(side.values()) for side in differing(*groups)) / sum(sum(g.values()) for g in groups)
    passages = sum(sum((len(p) - 8) // 8 for p in s[16:].split("-")[1:]) for t in (one, other) for s in t.split("/")[1:])
    if not passages:
        return 0.0
    sections = differing(_branches(one, "/"), _branches(other, "/"))
    opened = [Counter(p for s in side.elements() for p in s.split("-")[1:]) for side in sections]
    left = differing(*(_passages(side) for side in differing(*opened)))
    return 1 - sum(sum(side.values()) for side in left) / passages


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as many characters from the start of ``following``."""
    quarter = len(text) // 4
    return text[:len(text) - quarter] + following[:quarter]


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each document with the row after it; rows are in order, and ``ahead`` rows are only looked at."""
    waiting = None
    for batch in batches:
        rows = []
        for bucket, ahead, doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("bucket", "ahead", "doc_id", "text")), strict=True):
            text = text or ""
            tree = fingerprint(text)
            if waiting and waiting[0] == bucket:
                _, before_id, before, before_tree = waiting
                changed = edited(before, text)
                changed_tree = fingerprint(changed)
                rows.append((before_id, len(before), sha256(changed.encode()).hexdigest(), before_tree, changed_tree,
                             likeness(before_tree, changed_tree), likeness(before_tree, tree)))
            waiting = None if ahead else (bucket, doc_id, text, tree)
        if rows:
            yield pa.record_batch([pa.array(c) for c in zip(*rows, strict=True)], COLUMNS)


COLUMNS = [c.split()[0] for c in COMPARISON.split(", ")]


def compare_neighbours(documents: DataFrame, rows_per_range: int = 20_000) -> DataFrame:
    """Fingerprint every document and its edited text, and liken it to that and to the next document.

    Next is by ascending doc_id, equal ids by text, and the first follows the last. Ids are cut into
    ranges at quantiles; the first row of each range also goes to the range before it, so each range is
    sorted and read on its own. Null text counts as empty, rows without doc_id come first, and a single
    document is its own next one. Other columns are ignored.
    """
    docs = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    place = F.coalesce(F.col("doc_id").cast("double"), F.lit(-1e300)).alias("place")
    ids = docs.select("doc_id", place)
    count = ids.count()
    if not count:
        return docs.sparkSession.createDataFrame([], COMPARISON)
    wanted = -(-count // rows_per_range)
    cuts = sorted(set(ids.approxQuantile("place", [i / wanted for i in range(wanted)], 0.1 / wanted)))
    ranges = len(cuts)  # the first cut is the smallest place, so no range is empty
    if ranges > 1:
        cutter = Bucketizer(splits=[-float("inf"), *cuts[1:], float("inf")], inputCol="place", outputCol="bucket")
        docs = cutter.transform(docs.select("*", place)).withColumn("bucket", F.col("bucket").cast("int"))
    else:
        docs = docs.select("*", place, F.lit(0).alias("bucket"))
    firsts = docs.groupBy("bucket").agg(F.min(F.struct("place", "doc_id", "text")).alias("first"))
    ahead = firsts.select(F.pmod(F.col("bucket") - 1, F.lit(ranges)).alias("bucket"), F.lit(True).alias("ahead"), "first.*")
    rows = docs.select("bucket", F.lit(False).alias("ahead"), "place", "doc_id", "text").unionByName(ahead)
    return (rows.repartitionById(ranges, F.col("bucket")).sortWithinPartitions("bucket", "ahead", "place", "doc_id", "text")
            .select("bucket", "ahead", "doc_id", "text").mapInArrow(_compared, COMPARISON))
