"""One bad landed file never stops the good ones beside it. All files here are made up for the test."""

from __future__ import annotations

import io
import zipfile
from datetime import datetime

import pytest

from crease.plans import ingest
from crease.schemas import DELIVERY_COLUMNS, MATCH_COLUMNS

MATCH = ["7", "Town", "2016-04-01", "2016", "1", "Reds", "Blues", "Ground", "Reds", "bat", "N", "Reds", "Runs", "5", "", "A. One", "['A']", "['B']", "U", "V"]
BALL = ["7", "1", "0", "1", "A. One", "B. Two", "C. Three", "", "4", "0", "4", "0", "0", "", "", "", "Reds"]


def csv_body(columns, row, **changes):
    row = [changes.get(c, v) for c, v in zip(columns, row, strict=True)]
    return (",".join(columns) + "\n" + ",".join(row) + "\n").encode()


def damaged_archive():
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        archive.writestr("balls.csv", csv_body(DELIVERY_COLUMNS, BALL))
    body = bytearray(out.getvalue())
    body[60] ^= 0xFF
    return bytes(body)


FILES = {
    "good_match.csv": ("match", csv_body(MATCH_COLUMNS, MATCH), None),
    "good_ball.csv": ("ball", csv_body(DELIVERY_COLUMNS, BALL), None),
    "word_for_number.csv": ("ball", csv_body(DELIVERY_COLUMNS, BALL, innings="abc"), "malformed_value"),
    "match_id.csv": ("match", csv_body(MATCH_COLUMNS, MATCH, id="x9"), "malformed_value"),
    "season.csv": ("match", csv_body(MATCH_COLUMNS, MATCH, season="spring"), "malformed_value"),
    "margin.csv": ("match", csv_body(MATCH_COLUMNS, MATCH, margin="Infinity"), "malformed_value"),
    "damaged.zip": ("ball", damaged_archive(), "malformed_value"),
    "latin.csv": ("match", csv_body(MATCH_COLUMNS, MATCH).replace(b"Town", b"\xe9t\xe9"), "malformed_value"),
}


@pytest.fixture(scope="module")
def landing(spark):
    rows = [(i, kind, name, datetime(2023, 4, 1 + i), len(body), bytearray(body)) for i, (name, (kind, body, _)) in enumerate(FILES.items())]
    return spark.createDataFrame(rows, "file_id long, kind string, file_name string, arrived_at timestamp, size_bytes long, body binary")


@pytest.fixture(scope="module")
def aliases(spark):
    return spark.createDataFrame([("Red Team", "Reds", 2008, 2022), ("Blue Team", "Blues", 2008, 2022)], "raw_name string, canonical string, first_season long, last_season long")


def test_ingest_loads_the_good_files(spark, landing, aliases, tmp_path):
    ingest.ingest(landing, aliases, f"file://{tmp_path}/lake").collect()
    assert [r.id for r in spark.read.parquet(f"{tmp_path}/lake/{ingest.LAKE_MATCHES}").collect()] == [7]
    assert [r.id for r in spark.read.parquet(f"{tmp_path}/lake/{ingest.LAKE_DELIVERIES}").collect()] == [7]


def test_merge_takes_the_good_match(landing, aliases, tmp_path):
    assert [r.id for r in ingest.merge_into(f"file://{tmp_path}/matches", landing, aliases).collect()] == [7]
