"""Landed-file jobs against the plain-Python restatement in ``landing_brute``."""

from __future__ import annotations

import os

import pytest

from crease.plans import jobs
from crease.schemas import MATCH_COLUMNS
from tests import landing_brute as brute


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_validation(spark, data_dir):
    got = {r.file_id: (r.kind, r.records, r.reason) for r in jobs.landing_file_validation(spark, data_dir).collect()}
    assert got == brute.validation(data_dir)


def _scan_rows(data_dir, kind, suffix, typed):
    verdicts = brute.validation(data_dir)
    rows = []
    for f in brute.load(data_dir, "landing_files"):
        if f["kind"] == kind and f["file_name"].endswith(suffix) and verdicts[f["file_id"]][2] is None:
            rows += [(f["file_id"], *typed(r).values()) for r in brute.records(f)[1:]]
    return sorted(rows, key=repr)


def test_csv_scan(spark, data_dir):
    got = sorted([tuple(r) for r in jobs.csv_scan(spark, data_dir).collect()], key=repr)
    assert got == _scan_rows(data_dir, "match", ".csv", brute.typed_match)


def test_zip_csv_scan(spark, data_dir):
    got = sorted([tuple(r) for r in jobs.zip_csv_scan(spark, data_dir).collect()], key=repr)
    assert got == _scan_rows(data_dir, "ball", ".zip", brute.typed_ball)


def test_ingest_outcome(spark, data_dir):
    got = {r.file_id: (r.kind, r.status, r.rows_before, r.rows_after)
           for r in jobs.ingest_landing_files(spark, data_dir).collect()}
    assert got == brute.ingest_outcome(data_dir)


def test_landing_stream_matches_batch(spark, data_dir):
    got = {r.file_id: (r.kind, r.status, r.rows_before, r.rows_after)
           for r in jobs.landing_stream_ingest(spark, data_dir).collect()}
    assert got == brute.ingest_outcome(data_dir)


def test_upsert(spark, data_dir):
    got = {r.id: r.asDict() for r in jobs.upsert_landed_matches(spark, data_dir).collect()}
    expected = brute.current_matches(data_dir)
    assert set(got) == set(expected)
    for i, row in expected.items():
        assert {c: got[i][c] for c in MATCH_COLUMNS} == {c: row[c] for c in MATCH_COLUMNS}


def test_touched_seasons(spark, data_dir):
    got = {r.season: r.files for r in jobs.incremental_season_republish(spark, data_dir).collect()}
    assert got == brute.touched_seasons(data_dir)


def test_stream_restart_and_late_files(spark, scratch, mid_dir):
    """Files arrive in three drops, the last holding late files; the stream is restarted
    between drops and must end with the batch outcome and one lake copy per file name."""
    import uuid

    from pyspark.sql import functions as F

    from crease.plans import ingest
    from crease.sources.tables import read_table
    from crease.streaming import landing

    landing_df = read_table(spark, mid_dir, "landing_files")
    aliases = read_table(spark, mid_dir, "team_aliases")
    root = os.path.join(scratch, f"stream-{uuid.uuid4().hex[:8]}")
    source = os.path.join(root, "source")
    ordered = landing_df.withColumn("drop", F.when(F.col("file_id") % 3 == 0, 2)
                                    .when(F.col("arrived_at") < F.lit("2023-04-15").cast("timestamp"), 0)
                                    .otherwise(1))
    for drop in (0, 1, 2):
        ordered.where(F.col("drop") == drop).drop("drop").write.parquet(os.path.join(source, f"d{drop}"))
        stream = landing.landing_stream(spark, os.path.join(source, f"d{drop}"))
        # One checkpoint per drop folder keeps progress; rerunning a drop must change nothing.
        for _ in range(2):
            landing.run_landing_ingest(stream, aliases, f"{root}/lake", f"{root}/ckpt-d{drop}").awaitTermination()
    got = {r.file_id: (r.kind, r.status, r.rows_before, r.rows_after)
           for r in landing.read_outcome(spark, f"{root}/lake").collect()}
    assert got == brute.ingest_outcome(mid_dir)

    batch_lake = os.path.join(root, "batch")
    ingest.ingest(landing_df, aliases, batch_lake)
    for name in (ingest.LAKE_MATCHES, ingest.LAKE_DELIVERIES):
        a = spark.read.parquet(f"{root}/lake/{name}")
        b = spark.read.parquet(f"{batch_lake}/{name}")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
