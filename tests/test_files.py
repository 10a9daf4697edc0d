"""Reading raw CSV and ZIP files from storage, checked against the landed-file scans."""

from __future__ import annotations

import io
import os
import uuid
import zipfile

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from crease.plans import jobs
from crease.sources import files


def _export(root, data_dir, kind, suffix):
    """A fresh folder and the landed rows of one kind and suffix."""
    out = os.path.join(root, f"{kind}-{uuid.uuid4().hex[:8]}")
    os.makedirs(out)
    table = pq.read_table(os.path.join(data_dir, "landing_files.parquet")).to_pylist()
    return out, [r for r in table if r["kind"] == kind and r["file_name"].endswith(suffix)]


def test_read_csv_matches_landed_scan(spark, scratch, mid_dir, small_dir):
    data_dir = os.path.join(os.path.dirname(mid_dir), "sf0.1")
    valid = {r.file_id for r in jobs.landing_file_validation(spark, data_dir).collect() if r.reason is None}
    out, rows = _export(scratch, data_dir, "match", ".csv")
    for r in rows:
        if r["file_id"] in valid:
            with open(os.path.join(out, f"{r['file_id']}.csv"), "wb") as fh:
                fh.write(r["body"])
    got = files.read_csv(spark, out, "match", multi_line=True)
    expected = jobs.csv_scan(spark, data_dir).drop("file_id")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_read_zipped_csv_matches_landed_scan(spark, scratch, mid_dir):
    valid = {r.file_id for r in jobs.landing_file_validation(spark, mid_dir).collect() if r.reason is None}
    out, rows = _export(scratch, mid_dir, "ball", ".zip")
    for r in rows:
        if r["file_id"] in valid:
            with open(os.path.join(out, f"{r['file_id']}.zip"), "wb") as fh:
                fh.write(r["body"])
    got = files.read_zipped_csv(spark, out, "ball")
    expected = jobs.zip_csv_scan(spark, mid_dir).drop("file_id")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in members:
            z.writestr(name, text)
    return buf.getvalue()


def test_bad_archives_fail(spark, scratch):
    header = ",".join(f"h{i}" for i in range(17))
    good = header + "\n" + ",".join(["1"] * 4 + ["B", "W", "N"] + ["NA"] + ["1"] * 5 + ["NA"] * 4) + "\n"
    for members in ([], [("a.csv", good), ("b.csv", good)], [("a.csv", header + "\n1,2,3\n")]):
        folder = os.path.join(scratch, f"bad-{uuid.uuid4().hex[:8]}")
        os.makedirs(folder)
        with open(os.path.join(folder, "x.zip"), "wb") as fh:
            fh.write(_zip(members))
        with pytest.raises((PySparkException, Py4JJavaError)):
            files.read_zipped_csv(spark, folder, "ball").collect()


def test_csv_quoting_tokens_and_width(spark, scratch):
    folder = os.path.join(scratch, f"csv-{uuid.uuid4().hex[:8]}")
    os.makedirs(folder)
    header = ",".join(f"Col{i}" for i in range(17))
    # Made-up rows: a quoted comma, a doubled quote, and missing-value tokens.
    row = '7,1,0,1,"Smith, J.","O""Neil",N/A,,4,NA,4,#N/A,0,<NA>,null,NaN,"Team, A"'
    with open(os.path.join(folder, "balls.csv"), "w", encoding="utf-8") as fh:
        fh.write(header + "\n" + row + "\n")
    got = files.read_csv(spark, folder, "ball").collect()
    assert len(got) == 1
    r = got[0]
    assert (r.id, r.batter, r.bowler, r.non_striker, r.extra_type, r.extras_run, r.batting_team) == (
        7, "Smith, J.", 'O"Neil', None, None, None, "Team, A")
    with open(os.path.join(folder, "wide.csv"), "w", encoding="utf-8") as fh:
        fh.write(header + "\n" + row + ",extra\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        files.read_csv(spark, os.path.join(folder, "wide.csv"), "ball").collect()
