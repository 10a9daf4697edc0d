"""Each corpus operator against brute force, a round trip or held-out labels, on small made-up tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest

from crease.llm import archives, decontamination, language_model, languages, merkle, packing, quality, repeats, similarity
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, score double, size long"


def words(rng, count):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(1, 7))) for _ in range(count))


def texts():
    rng = random.Random(4)
    base, line = words(rng, 150), words(rng, 60)
    changed = base.split()
    changed[70] = "other"
    plain = [words(rng, rng.randint(1, 200)) for _ in range(25)]
    return [base, base, " ".join(changed), f"{words(rng, 30)}\n{line}\nend", f"É {line} {words(rng, 9)}", line * 3, None, "", " \n", "One", "one", "é" * 700, *plain]


@pytest.fixture(scope="module")
def table(spark):
    rows = [(i, t, 0.5, 1) for i, t in enumerate(texts())]
    return spark.createDataFrame([*rows, (None, "no id at all", None, None)], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenized(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_repeated_strings(table, empty):
    data = {r.doc_id: (r.text or "").encode() for r in table.collect()}
    starts: dict[bytes, int] = {}
    for text in data.values():
        for i in range(len(text) - 199):
            starts[text[i:i + 200]] = starts.get(text[i:i + 200], 0) + 1
    for row in repeats.without_repeats(table).collect():
        text = data[row.doc_id]
        gone = {j for i in range(len(text) - 199) if starts[text[i:i + 200]] > 1 for j in range(i, i + 200)}
        assert bytes(row.kept) == bytes(b for i, b in enumerate(text) if i not in gone)
        assert (row.n_removed, row.n_spans) == (len(gone), sum(i - 1 not in gone for i in gone))
    assert repeats.without_repeats(empty).count() == 0


class InProcess:
    """Stands for a table, and gives the function that its tasks would run."""

    def select(self, *columns):
        return self

    def mapInArrow(self, function, schema):
        return function


def test_repeats_across_segments_of_long_texts(monkeypatch):
    monkeypatch.setattr(repeats, "SEGMENT", 1000)
    rng = random.Random(6)
    long = "".join(rng.choices("abcdefghijklmnop", k=60_300))
    passages = [long[k - rng.randint(50, 350):k + rng.randint(210, 350)] for k in range(1000, 60_000, 1000)]
    texts = [long, "".join(p + "".join(rng.choices("qrstuvwxyz", k=250)) for p in passages)]
    rows = []
    for key, text in enumerate(texts):
        data = np.frombuffer(text.encode(), np.uint8)
        places = repeats.anchors(data, np.array([0, len(data)]))[0]
        batch = pa.record_batch([pa.array([key]), pa.array([text]), pa.array([places])], ["text_key", "text", "places"])
        rows += repeats.sorted_runs(InProcess(), 1)(iter([batch]))
    covered = {(s["text_key"], i) for s in repeats.merged_spans(pa.Table.from_batches(rows)).to_pylist() for i in range(s["start"], s["stop"])}
    starts: dict[str, int] = {}
    for text in texts:
        for i in range(len(text) - 199):
            starts[text[i:i + 200]] = starts.get(text[i:i + 200], 0) + 1
    assert covered == {(key, j) for key, text in enumerate(texts) for i in range(len(text) - 199) if starts[text[i:i + 200]] > 1 for j in range(i, i + 200)}


def test_suffixes_are_sorted_in_little_memory_and_borders_of_runs_do_not_matter(monkeypatch):
    """The texts are made up for the test: random letters, each text twice, once with another letter before it."""
    rng = np.random.default_rng(2)

    def batch(pairs, size):
        halves = [rng.integers(97, 123, size, dtype=np.uint8).tobytes().decode() for _ in range(pairs)]
        texts = [text for half in halves for text in (half, "X" + half)]
        places = [repeats.anchors(np.frombuffer(t.encode(), np.uint8), np.array([0, len(t)]))[0] for t in texts]
        return pa.record_batch([pa.array(range(len(texts))), pa.array(texts), pa.array(places)], ["text_key", "text", "places"])

    large = batch(8, 500_000)
    tracemalloc.start()
    for _ in repeats.sorted_runs(InProcess(), 64)(iter([large])):
        pass
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 150e6  # 243 MB if all suffixes of the batch are sorted at once

    monkeypatch.setattr(repeats, "SUFFIXES", 100)
    monkeypatch.setattr(repeats, "SLICE", 5000)
    runs = list(repeats.sorted_runs(InProcess(), 1)(iter([batch(5, 4000).slice(2, 6)])))
    covered = {(s["text_key"], i) for s in repeats.merged_spans(pa.Table.from_batches(runs)).to_pylist() for i in range(s["start"], s["stop"])}
    assert len(runs) > 1
    assert covered == {(key, i + key % 2) for key in range(2, 8) for i in range(4000)}


def test_runs_merge_as_sorted():
    rng = np.random.default_rng(1)
    runs = [np.array(sorted(map(bytes, rng.integers(0, 2, (n, repeats.WIDTH), dtype=np.uint8) * (np.arange(repeats.WIDTH) < 9)))) for n in (1, 7, 0, 12, 5)]
    rows = [np.array([np.frombuffer(s.ljust(repeats.WIDTH, b"\0"), np.uint8) for s in r]).reshape(-1, repeats.WIDTH) for r in runs]
    coded = [repeats.front_coded(r) if len(r) else (np.empty(0, np.uint16), np.empty(0, np.uint8)) for r in rows]
    assert all((repeats.decoded(*c) == r).all() for c, r in zip(coded, rows))
    order, shared = repeats.merge_runs([(c[0], [x.tobytes() for x in r]) for c, r in zip(coded, rows)])
    merged = np.concatenate(rows)[order]
    assert [m.tobytes() for m in merged] == sorted(m.tobytes() for m in merged)
    assert (shared == repeats.common_prefixes(merged)).all()


@pytest.fixture
def chains(spark):
    """Made-up texts that differ from one text in more and more words: chains of links, and many that just miss one."""
    rng = random.Random(9)
    base, rows = [f"w{k}" for k in range(90)], []
    for doc_id in range(60):
        words = list(base)
        for k in rng.sample(range(90), rng.choice([1, 2, 3, 5, 8])):
            words[k] = f"x{rng.randrange(40)}"
        rows.append((doc_id, " ".join(words[:rng.choice([70, 85, 90])])))
    return spark.createDataFrame(rows, "doc_id long, text string")


@pytest.mark.parametrize("size, percent, block", [(4, 85, 1_000_000), (5, 80, 1_000_000), (4, 85, 700), (3, 80, 2000)])
def test_similar_documents(table, chains, empty, monkeypatch, size, percent, block):
    monkeypatch.setattr(similarity, "BLOCK", block)
    if block < 1_000_000:  # companies of several blocks
        table = chains
    sets = {}
    for row in table.collect():
        w = tokenized(row.text)
        sets[row.doc_id] = {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()
    component = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and None not in (a, b) and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    found = similarity.similar_documents(table, similarity.Likeness(size, percent)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {d: (len(s), component[d]) for d, s in sets.items()}
    assert similarity.similar_documents(empty).count() == 0


def test_packing(table, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, pieces = Tokenizer.from_file(path), packing.pack_documents(table, path, 64).collect()
    expected = []
    for row in table.collect():
        ids = np.array([*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 1], "<u4")
        expected += [(row.doc_id, k // 64, k, len(ids[k:k + 64]), zlib.crc32(ids[k:k + 64].tobytes())) for k in range(0, len(ids), 64)]
    assert sorted(((p.doc_id, p.piece, p.start, p.length, p.ids_crc32) for p in pieces), key=repr) == sorted(expected, key=repr)
    sequences: dict[int, list] = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))] and sum(n for _, n in places) <= 64
    assert len(sequences) <= 1.05 * sum(e[3] for e in expected) / 64 + 1
    assert packing.pack_documents(empty, path).count() == 0


def test_fingerprints(table, empty):
    rows = sorted(((r.doc_id if r.doc_id is not None else -1, r.text or "") for r in table.collect()))
    found = {r.doc_id if r.doc_id is not None else -1: r for r in merkle.compare_neighbours(table, rows_per_range=9).collect()}
    for (doc_id, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        changed = text[:len(text) - len(text) // 4] + following[:len(text) // 4]
        assert found[doc_id].edited_sha256 == hashlib.sha256(changed.encode()).hexdigest()
        assert found[doc_id].fingerprint == merkle.fingerprint(text) and (found[doc_id].near_next == 1) == (text == following)
    assert 0.5 < merkle.likeness(merkle.fingerprint("One line. " * 9 + "\nTwo\nThree"), merkle.fingerprint("One line. " * 9 + "\nTwo\nFour")) < 1
    assert merkle.compare_neighbours(empty).count() == 0


def test_next_document_of_ids_beyond_a_double(spark):
    rows = [(2**60 + i, text) for i, text in enumerate(["z" * 40, "m" * 40, "a" * 40])]
    found = {r.doc_id: r.edited_sha256 for r in merkle.compare_neighbours(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for (doc_id, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        assert found[doc_id] == hashlib.sha256(merkle.edited(text, following).encode()).hexdigest()


def test_roots_come_from_branches_and_differing_branches_locate_edits():
    rng = random.Random(7)
    text = "\n".join(". ".join(words(rng, 12) for _ in range(rng.randint(0, 5))) for _ in range(60))
    tree = merkle.fingerprint(text)
    assert merkle.edits(text, tree) == [] and merkle.edits("", merkle.fingerprint("")) == []
    assert merkle.edits("new", tree) == [(0, 3)]
    for at in rng.sample([i for i, letter in enumerate(text) if letter.isalpha()], 60):
        changed = f"{text[:at]}Z{text[at + 1:]}"
        other = merkle.fingerprint(changed)
        (start, stop), = merkle.edits(changed, tree)
        assert start <= at < stop <= start + 256 and other[:64] != tree[:64]
        differing = set(other.split("/")[1:]) - set(tree.split("/")[1:])
        assert 1 <= len(differing) <= 2 and 0.9 < merkle.likeness(tree, other) < 1


def test_short_texts_keep_what_an_edit_leaves():
    rng = random.Random(3)
    for count in range(1, 120):
        text, following = f"abcd{words(rng, count)}", words(rng, 120)
        tree = merkle.fingerprint(text)
        assert merkle.likeness(tree, merkle.fingerprint(merkle.edited(text, following))) > max(0.2, merkle.likeness(tree, merkle.fingerprint(following)))


def test_language_model(table, empty):
    counts: dict = {}
    for row in table.where("doc_id % 3 != 0").collect():
        for w in [*tokenized(row.text), None]:
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    for r in language_model.log_probabilities(table, F.col("doc_id") % 3 != 0).join(table.select("doc_id", "text"), "doc_id").collect():
        own = [*tokenized(r.text), None]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert r.base_score == pytest.approx(sum(np.log10((counts.get(w, 0) + 1) / (total + len(counts) + 1)) for w in own)) and r.score < 0
    assert language_model.log_probabilities(empty, F.lit(True)).count() == 0


def test_token_classes_come_from_every_training_text(spark):
    rng = random.Random(8)
    speak = lambda letters, count: " ".join("".join(rng.choices(letters, k=4)) for _ in range(count))
    groups = {"abcd": 50, "klmn": 9_000, "wxyz": 9_000}  # few words in short texts, or many in long ones
    rows = [(i, speak(letters, count)) for i, (letters, count) in enumerate(list(groups.items()) * 6)]
    places = language_model.company(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert places[:, -1].sum() == sum(len(t.split()) + 1 for _, t in rows)
    classes, usual = language_model.fit_classes(places[:, :-1]), set()
    for letters in groups:
        data = np.frombuffer(speak(letters, 900).encode(), np.uint8)
        spelling = language_model.tokens(data, np.array([0, len(data)]))[1][:-1]
        usual.add(np.bincount(classes[spelling]).argmax())
    assert len(usual) == len(groups)


def test_context_features_grow_with_the_corpus():
    sizes = [language_model.pair_features(n) for n in (0, 10**8, 10**10, 10**12)]
    assert sizes == sorted(set(sizes))


def test_archives(spark, tmp_path):
    page = "<p>é</p>" * 20
    rows = [(1, "http://a/ b", page), (2, None, page), (3, "x", "short"), (4, "x", "short"), (5, "x", None), (6, "x", "line\r\n\r\nline"), (0, "y", page)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r for r in archives.read_archives(archives.write_archives(pages, f"file://{tmp_path}")).collect()}
    for page_id, _, html in rows:
        data, row = (html or "").encode(), found[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 0) if page_id in (1, 2) else ("response", None))
        assert row.payload == ("" if page_id in (1, 2) else html or "")
    assert archives.read_archives(archives.write_archives(pages.limit(0), f"file://{tmp_path}/none")).count() == 0


def test_decontamination(spark, table, empty):
    item = words(random.Random(9), 40)
    items = spark.createDataFrame([(1, f"{item}. The answer is here."), (2, None), (3, "")], "item_id long, text string")
    docs = table.unionByName(spark.createDataFrame([(900, f"Before {item.upper()}, the answer is here! After", None, None), (901, item[:60], None, None)], SCHEMA))
    questions = decontamination.questions_and_answers(items)
    assert [(r.doc_id, [x.item_id for x in r.leaks]) for r in decontamination.with_leaks(docs, questions).where(F.size("leaks") > 0).collect()] == [(900, [1])]
    assert decontamination.with_leaks(empty, questions).count() == 0


def test_block_max_search_equals_scoring_all():
    rng = random.Random(2)
    index = decontamination.ItemIndex([(i, " ".join(rng.choice("abcdef") for _ in range(12)), "x y") for i in range(150)])
    for _ in range(40):
        terms = rng.sample(range(len(index.terms)), 12)
        totals: dict[int, float] = {}
        for t in terms:
            for i, w in zip(index.items[t], index.weights[t]):
                totals[i] = totals.get(i, 0) + w
        assert {i for i, _ in index.search(terms, 0.4)} == {i for i, s in totals.items() if s >= 0.4 - 1e-9}


def test_quality_and_language_on_held_out_rows(spark, mid_dir):
    documents, labels = (spark.read.parquet(f"{mid_dir}/{t}.parquet") for t in ("documents", "labels"))
    held = F.col("doc_id") % 3 == 0
    scored = quality.with_quality(documents, quality.fit_on_labels(documents, labels, ~held)).join(labels, "doc_id").where(held)
    assert scored.agg(F.avg(((F.col("score") >= 0.3) == (F.col("quality") == 1)).cast("int"))).first()[0] > 0.93
    named = languages.predict_languages(documents, languages.fit_centroids(documents, ~held)).join(documents.select("doc_id", "lang"), "doc_id").where(held)
    assert named.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_models_without_rows(table, empty):
    labels = empty.selectExpr("doc_id", "int(size) AS quality")
    assert {r.score for r in quality.with_quality(table, quality.fit_on_labels(table, labels, F.lit(True))).collect()} == {0.5}
    nothing = languages.fit_centroids(table.withColumn("lang", F.lit(None).cast("string")), F.lit(True))
    assert {r.lang_pred for r in languages.predict_languages(table, nothing).collect()} == {"und"}
