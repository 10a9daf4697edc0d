"""Byte-level tokens, aligned tokenizations and periodic runs against plain versions, odd rows included."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import accumulate, pairwise

import pytest

from crease.llm import byte_tokens, jobs, periodic, token_alignment

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS, BYTE_LEVEL, PIECES = (os.path.join(FOLDER, n) for n in ("byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model"))
SCHEMA = "doc_id long, text string, token_ids string, links long, runs int, size long"

TEXTS = [None, "", " ", "\n\n  \n", "It's they'll  see;  well\x1cdone<|endoftext|></s>", "a" * 3000, "日本語、テキスト。" * 40, "▁ is no space", "<0x41> 🏏é",
         "one two " * 30 + "end", "one two " * 30 + "end", "x\ty\r\nz !!'s 12,345.67 " * 9, "�́ ​"]


@pytest.fixture(scope="module")
def table(spark):
    rows = [(i if i else None, t, "own", 1, 2, 3) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def mixed_text(rng, size):
    """A text made up for the test, of letters, marks and white space of several kinds."""
    return "".join(rng.choice(["a", "The", "é", "'s", "'", ".", "!!", " ", "  ", "\n", "\t", "7", "½", "。", "語", " ", "\x1c", "🏏"]) for _ in range(size))


def test_parts_are_encoded_as_the_whole_text():
    vocabulary, rng = byte_tokens.encoding(RANKS), random.Random(1)
    for _ in range(200):
        text = mixed_text(rng, rng.randint(1, 300))
        cut = list(byte_tokens.parts(text, 10))
        assert "".join(cut) == text
        ids = [i for part in cut for i in vocabulary.encode_ordinary(part)]
        assert ids == vocabulary.encode_ordinary(text)
    assert len(list(byte_tokens.parts("word " * 100, 10))) > 40


def test_tokens_decode_to_the_same_text(table):
    vocabulary = byte_tokens.encoding(RANKS)
    rows = byte_tokens.with_decoded(byte_tokens.with_token_ids(table, RANKS), RANKS).collect()
    assert len(rows) == len(TEXTS) and rows[0].size == 3
    for row in rows:
        assert bytes(row.decoded) == (row.text or "").encode()
        assert row.token_ids == vocabulary.encode_ordinary(row.text or "")


def plain_alignment(text, words):
    """Tokens in A and B as groups that end at every common end, found from sets of ends."""
    a, b = words.a, words.b
    ids = a.tokenizer.encode_ordinary(" " + text), b.tokenizer.encode(text)
    if not text or any(b"".join(v.tokens[i] for i in found) != (" " + text).encode() for v, found in zip((a, b), ids)):
        return []
    ends = [[*accumulate(len(v.tokens[i]) for i in found)] for v, found in zip((a, b), ids)]
    shared = sorted(set(ends[0]) & set(ends[1]))
    sides = [[found[i:j] for i, j in pairwise([0, *(of.index(e, n) + 1 for n, e in enumerate(shared))])] for found, of in zip(ids, ends)]
    return list(zip(*sides, strict=True))


def written(groups):
    return ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)


def test_alignment(table):
    words = token_alignment.words_of(BYTE_LEVEL, PIECES)
    rows = token_alignment.with_alignment(table, BYTE_LEVEL, PIECES).collect()
    assert len(rows) == len(TEXTS) and {r.size for r in rows} == {3}
    for row in rows:
        groups = plain_alignment(row.text or "", words)
        assert (row.groups, row.n_groups, row.n_b) == (written(groups), len(groups), sum(len(b) for _, b in groups))
    rng = random.Random(2)
    texts = [mixed_text(rng, rng.randint(0, 200)) for _ in range(600)]
    assert token_alignment.written_groups(token_alignment.align(texts, words)) == [written(plain_alignment(t, words)) for t in texts]


def test_special_names_are_ordinary_text():
    words = token_alignment.words_of(BYTE_LEVEL, PIECES)
    of_a, of_b = next(words(["<|endoftext|> <s></s><unk>"]))
    assert len(of_a) and 50256 not in of_a and len(of_b) and not {0, 1, 2} & set(of_b.tolist())


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_aligned_documents(spark, tables, request):
    folder = request.getfixturevalue(tables)
    words = token_alignment.words_of(BYTE_LEVEL, PIECES)
    linked, plain = [], []
    for row in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect():
        groups = plain_alignment(row.text or "", words)
        linked.append([(of_a[-1], of_b[-1]) for of_a, of_b in groups])
        plain.append((row.doc_id, *(sum(map(len, side)) for side in zip(*groups, strict=True)), len(groups)) if groups else (row.doc_id, 0, 0, 0))
    counts = Counter(pair for pairs in linked for pair in pairs)
    best = {}
    for (_, of_b), n in counts.items():
        best[of_b] = max(n, best.get(of_b, 0))
    expected = [(*row, len(pairs), sum(counts[p] == best[p[1]] for p in pairs), sum(counts[p] for p in pairs)) for row, pairs in zip(plain, linked)]
    key = lambda row: (row[0] is None, row)
    assert sorted([tuple(r)[:7] for r in jobs.aligned_tokens(spark, folder).collect()], key=key) == sorted(expected, key=key)


def plain_runs(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            stretch = words[i:j + period]
            smaller = any(stretch[q:] == stretch[:-q] for q in range(1, period))
            if len(stretch) >= max(6, 4 * period) and not smaller:
                found.append((i, len(stretch), period))
            i = max(j, i + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_against_plain_search():
    rng = random.Random(3)
    for _ in range(400):
        words = []
        while len(words) < rng.randint(0, 90):
            period = rng.choices("aAbé", k=rng.randint(1, 7))
            words += (period * 7)[:rng.randint(1, 6 * len(period))]
        text = " \t".join(words) + "\n"
        split, runs = periodic.find_runs(["b a", text, text[:30]])
        assert (split[1], runs[1]) == (text.encode().split(), plain_runs(text.encode().split()))


def test_runs_of_long_texts():
    rng = random.Random(4)
    before, period = ([f"w{rng.randint(0, 500)}" for _ in range(n)] for n in (200_000, 3_000))
    text = " ".join([*before, "start", *period * 5, "end", *["same"] * 50_000])
    assert periodic.find_runs([text])[1] == [[(200_001, 15_000, 3_000), (215_002, 50_000, 1)]]


def test_run_columns(table, spark):
    rows = {r.doc_id: r for r in periodic.with_runs(table).collect()}
    assert rows[9].collapsed == "one two end" and [tuple(r) for r in rows[9].runs] == [(0, 60, 2)]
    assert rows[None].collapsed == "" and rows[None].runs == [] and rows[1].size == 3
    report = {r.doc_id: r for r in periodic.longest_runs(table).collect()}
    assert tuple(report[9])[:6] == (9, 1, 0, 60, 2, 30_000) and tuple(report[1])[:6] == (1, 0, None, None, None, None)


def test_no_documents(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert byte_tokens.with_decoded(byte_tokens.with_token_ids(none, RANKS), RANKS).count() == 0
    assert token_alignment.with_alignment(none, BYTE_LEVEL, PIECES).count() == 0
    assert periodic.longest_runs(none).count() == 0
