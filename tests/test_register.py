"""Files ingested in steps leave the lake and warehouse of one fresh run. All files here are made up for the test."""

from __future__ import annotations

from datetime import datetime

import pytest

from crease.plans import ingest, publish
from crease.schemas import CLEAN_MATCH, DELIVERY, DELIVERY_COLUMNS, MATCH_COLUMNS
from crease.sources.lake import read_lake_or_empty
from crease.streaming.landing import LANDING_SCHEMA, read_outcome
from tests.test_bad_files import BALL, FILES, MATCH, aliases, csv_body


def csv_rows(columns, row, changes):
    header, _ = csv_body(columns, row).split(b"\n", 1)
    return b"\n".join([header, *(csv_body(columns, row, **c).split(b"\n")[1] for c in changes), b""])


# (kind, name, body), in order of arrival, some of them replacing files of the same name.
STEPS = [
    [("match", "a.csv", csv_rows(MATCH_COLUMNS, MATCH, [{"id": "1", "season": "2015"}, {"id": "2", "season": "2016"}])),
     ("match", "b.csv", csv_rows(MATCH_COLUMNS, MATCH, [{"id": "3", "season": "2014"}])),
     ("match", "c=1.csv", csv_rows(MATCH_COLUMNS, MATCH, [{"id": "4", "season": "2013"}])),
     ("ball", "d.csv", csv_rows(DELIVERY_COLUMNS, BALL, [{"id": i, "is_wicket_delivery": "1", "dismissal_type": "bowled"} for i in "1234"])),
     ("umpire", "e.csv", b"x\n1\n")],
    [("match", "a.csv", csv_rows(MATCH_COLUMNS, MATCH, [{"id": "2", "season": "2016"}])),
     ("match", "c=1.csv", b"too,short\n1,2\n"),
     *((kind, name, body) for name, (kind, body, reason) in FILES.items() if reason)],
    [("match", "b.csv", csv_rows(MATCH_COLUMNS, MATCH, [{"id": "3", "winning_team": "nobody"}])),
     ("match", "c=1.csv", b"again,short\n")],
]


@pytest.fixture(scope="module")
def landed(spark):
    rows, drops = [], []
    for step, files in enumerate(STEPS):
        for kind, name, body in files:
            rows.append((len(rows), kind, name, datetime(2023, 4, 1 + 9 * step, len(rows) % 24), len(body), bytearray(body)))
        drops.append(spark.createDataFrame(rows, LANDING_SCHEMA))
    return drops


def contents(spark, lake):
    tables = {"matches": CLEAN_MATCH, "deliveries": DELIVERY}
    found = {name: sorted(map(tuple, read_lake_or_empty(spark, f"{lake}/{name}", schema).collect()), key=repr) for name, schema in tables.items()}
    for name in ("other_files", "quarantine"):
        found[name] = sorted(r.file_id for r in spark.read.parquet(f"{lake}/{name}").collect())
    return found | {"outcome": sorted(map(tuple, read_outcome(spark, lake).collect()), key=repr)}


def test_steps_leave_the_lake_of_one_run(spark, landed, aliases, tmp_path):
    fresh, stepwise, backwards = (f"file://{tmp_path}/{name}" for name in ("fresh", "stepwise", "backwards"))
    everything = landed[-1]
    ingest.ingest(everything, aliases, fresh)
    for files in landed:
        ingest.ingest(files, aliases, stepwise)
    for step in (2, 1, 0):
        ingest.ingest(everything.where(f"day(arrived_at) = {1 + 9 * step}"), aliases, backwards)
    expected = contents(spark, fresh)
    assert [r[0] for r in expected["matches"]] == [2] and len(expected["deliveries"]) == 4
    assert contents(spark, stepwise) == expected
    assert contents(spark, backwards) == expected


def test_republish_equals_full_publish(spark, landed, aliases, tmp_path):
    root = f"file://{tmp_path}"

    def lake():
        return read_lake_or_empty(spark, f"{root}/lake/matches", CLEAN_MATCH), read_lake_or_empty(spark, f"{root}/lake/deliveries", DELIVERY)

    ingest.ingest(landed[0], aliases, f"{root}/lake")
    publish.publish(*lake(), f"{root}/warehouse")
    touched = ingest.incremental_republish(landed[-1], aliases, f"{root}/lake", f"{root}/warehouse", datetime(2023, 4, 5))
    assert [tuple(r) for r in touched.collect()] == [(2016, 1)]
    publish.publish(*lake(), f"{root}/full")
    for name in publish.TABLES:
        ours, full = (sorted(map(tuple, publish.read_published(spark, f"{root}/{folder}", name).collect()), key=repr) for folder in ("warehouse", "full"))
        assert ours == full and full


def test_dashboards_after_a_second_run(landed, aliases, tmp_path):
    runs = [sorted(map(tuple, ingest.refresh_dashboards(landed[-1], aliases, f"file://{tmp_path}").collect()), key=repr) for _ in range(2)]
    assert runs[0] == runs[1] == sorted([
        ("matches_per_venue", "Ground", None, "matches", 1.0), ("result_share", "batting_1", None, "matches", 1.0), ("result_share", "batting_1", None, "pct", 100.0),
        ("team_all_time", "Blues", None, "matches_played", 1.0), ("team_all_time", "Blues", None, "matches_won", 0.0),
        ("team_all_time", "Reds", None, "matches_played", 1.0), ("team_all_time", "Reds", None, "matches_won", 1.0),
        ("recent_batting", "A. One", 2016, "runs", 4.0), ("top_batters", "A. One", None, "runs", 4.0)], key=repr)
