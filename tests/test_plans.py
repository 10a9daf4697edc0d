"""Warehouse publish, snapshot refresh, lake round trip, merge and season republish."""

from __future__ import annotations

import glob
import math
import os
import uuid

import pytest
from pyspark.sql import functions as F

from crease.operators import cleansing, reports, stats
from crease.plans import ingest, jobs, publish
from crease.schemas import CLEAN_MATCH
from crease.sources.tables import read_table
from crease.streaming import batting


def fresh(scratch, name):
    return os.path.join(scratch, f"{name}-{uuid.uuid4().hex[:8]}")


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def inputs(spark, mid_dir):
    raw_m = read_table(spark, mid_dir, "match_rows")
    raw_d = read_table(spark, mid_dir, "ball_rows")
    aliases = read_table(spark, mid_dir, "team_aliases")
    return raw_m, raw_d, aliases


def test_publish_writes_five_tables(spark, scratch, inputs):
    raw_m, raw_d, aliases = inputs
    clean_m, clean_d = cleansing.clean_matches(raw_m, aliases), cleansing.clean_deliveries(raw_d)
    wh = fresh(scratch, "wh")
    counts = {r.table_name: r.rows for r in publish.publish(clean_m, clean_d, wh).collect()}
    assert counts["matches"] == clean_m.count()
    assert counts["scores"] == clean_d.count()
    assert os.path.isdir(os.path.join(wh, "matches", "season=2016"))
    assert os.path.isdir(os.path.join(wh, "batting_stats", "season=2016"))
    back = publish.read_published(spark, wh, "matches")
    assert back.schema == CLEAN_MATCH
    assert same_rows(back, clean_m)
    batting_back = publish.read_published(spark, wh, "batting_stats")
    assert batting_back.columns == ["season", "batter", "runs"]
    assert same_rows(batting_back, stats.batting_stats(clean_d, clean_m))


def test_publish_replaces_whole_tables(spark, scratch, inputs):
    raw_m, raw_d, aliases = inputs
    wh = fresh(scratch, "wh")
    clean_m, clean_d = cleansing.clean_matches(raw_m, aliases), cleansing.clean_deliveries(raw_d)
    publish.publish(clean_m, clean_d, wh)
    fewer = clean_m.where(F.col("season") != 2016)
    publish.publish(fewer, clean_d, wh)
    assert not os.path.isdir(os.path.join(wh, "matches", "season=2016"))
    assert publish.read_published(spark, wh, "teams_stats").where("season = 2016").count() == 0


def test_publication_withheld_on_failed_check(spark, scratch, inputs):
    raw_m, raw_d, aliases = inputs
    clean_m, clean_d = cleansing.clean_matches(raw_m, aliases), cleansing.clean_deliveries(raw_d)
    teams = stats.team_season_stats(clean_m).withColumn("matches_won", F.col("matches_played") + 1)
    checks = {r.check_name: r.ok for r in publish.reconciliation(
        clean_m, clean_d, teams, stats.batting_stats(clean_d, clean_m)).collect()}
    assert checks["won_within_played"] is False and checks["played_twice_matches"] is True


def test_reconciliation_all_ok(spark, mid_dir):
    assert all(r.ok for r in jobs.publish_reconciliation(spark, mid_dir).collect())


def test_refresh_is_repeatable(spark, scratch, inputs, mid_dir):
    raw_m, raw_d, aliases = inputs
    root = fresh(scratch, "refresh")
    first = sorted(tuple(r) for r in publish.refresh(raw_m, raw_d, aliases, f"{root}/lake", f"{root}/wh").collect())
    tables = {n: publish.read_published(spark, f"{root}/wh", n) for n in publish.TABLES}
    snapshot = {n: sorted(map(tuple, df.collect()), key=repr) for n, df in tables.items()}
    second = sorted(tuple(r) for r in publish.refresh(raw_m, raw_d, aliases, f"{root}/lake", f"{root}/wh").collect())
    assert first == second == sorted(tuple(r) for r in jobs.cleansing_audit(spark, mid_dir).collect())
    again = {n: sorted(map(tuple, publish.read_published(spark, f"{root}/wh", n).collect()), key=repr)
             for n in publish.TABLES}
    assert again == snapshot


def test_lake_round_trip_keeps_types_and_rows(spark, scratch, inputs):
    raw_m, _, aliases = inputs
    clean_m = cleansing.clean_matches(raw_m, aliases)
    path = fresh(scratch, "lake")
    back = publish.lake_round_trip(clean_m, path)
    assert back.schema == CLEAN_MATCH
    assert same_rows(back, clean_m)
    assert glob.glob(os.path.join(path, "season=*", "*.gz.parquet"))


def test_merge_into_is_idempotent(spark, scratch, mid_dir):
    landing = read_table(spark, mid_dir, "landing_files")
    aliases = read_table(spark, mid_dir, "team_aliases")
    path = fresh(scratch, "current")
    early = landing.where(F.col("arrived_at") < F.lit("2023-05-01").cast("timestamp"))
    ingest.merge_into(path, early, aliases)
    ingest.merge_into(path, landing, aliases)
    once = ingest.merge_into(path, landing, aliases)
    assert same_rows(once, jobs.upsert_landed_matches(spark, mid_dir))


def test_republish_touched_seasons_equals_full_publish(spark, scratch, inputs):
    raw_m, raw_d, aliases = inputs
    clean_m, clean_d = cleansing.clean_matches(raw_m, aliases), cleansing.clean_deliveries(raw_d)
    full, partial = fresh(scratch, "full"), fresh(scratch, "partial")
    publish.publish(clean_m, clean_d, full)
    old = clean_m.where(~F.col("season").eqNullSafe(2016))
    publish.publish(old, clean_d, partial)
    touched = clean_m.where(F.col("season") == 2016).select("season")
    publish.republish_seasons(clean_m, clean_d, touched, partial)
    for name in ("teams_stats", "batting_stats", "bowling_stats"):
        assert same_rows(publish.read_published(spark, partial, name), publish.read_published(spark, full, name))


def test_streaming_batting_totals_survive_restart(spark, scratch, inputs):
    raw_m, raw_d, aliases = inputs
    clean_m = cleansing.clean_matches(raw_m, aliases)
    source, root = fresh(scratch, "balls"), fresh(scratch, "stream")
    parts = raw_d.withColumn("part", F.pmod(F.col("innings") + F.col("overs"), F.lit(3)))
    parts.where(F.col("part") == 0).drop("part").write.parquet(os.path.join(source, "p0"))
    stream = batting.delivery_stream(spark, source, recursive=True)
    batting.run_batting_totals(stream, clean_m, f"{root}/result", f"{root}/ckpt").awaitTermination()
    first = batting.read_batting_totals(spark, f"{root}/result")
    assert first.agg(F.sum("runs")).first()[0] > 0
    # More deliveries arrive, including old seasons; the restarted query resumes from its checkpoint.
    for p in (1, 2):
        parts.where(F.col("part") == p).drop("part").write.parquet(os.path.join(source, f"p{p}"))
    batting.run_batting_totals(stream, clean_m, f"{root}/result", f"{root}/ckpt").awaitTermination()
    batting.run_batting_totals(stream, clean_m, f"{root}/result", f"{root}/ckpt").awaitTermination()
    got = batting.read_batting_totals(spark, f"{root}/result")
    assert same_rows(got, stats.batting_stats(cleansing.clean_deliveries(raw_d), clean_m))


def test_approx_distinct_batters_within_tolerance(spark, mid_dir, inputs):
    raw_m, raw_d, aliases = inputs
    clean_m, clean_d = cleansing.clean_matches(raw_m, aliases), cleansing.clean_deliveries(raw_d)
    exact = {r.season: r.n for r in jobs.deliveries_with_season(spark, mid_dir)
             .groupBy("season").agg(F.count_distinct("batter").alias("n")).collect()}
    approx = {r.season: r.batters for r in reports.approx_distinct_batters(clean_d, clean_m).collect()}
    assert set(exact) == set(approx)
    for s, n in exact.items():
        assert approx[s] >= 1 and abs(approx[s] - n) <= 0.05 * n


def test_percentiles_are_near_exact_ranks(spark, mid_dir):
    rows = {}
    for r in jobs._batting(spark, mid_dir).where("season IS NOT NULL").collect():
        rows.setdefault(r.season, []).append(r.runs)
    got = {r.season: r for r in jobs.season_run_percentiles(spark, mid_dir).collect()}
    assert set(got) == set(rows)
    for s, runs in rows.items():
        runs.sort()
        n = len(runs)
        for frac, value in ((0.5, got[s].p50), (0.9, got[s].p90), (0.99, got[s].p99)):
            exact_rank = max(1, math.ceil(round(frac * n, 9)))
            ranks = [i + 1 for i, v in enumerate(runs) if v == value]
            assert ranks, value
            assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * n


def test_incremental_republish_equals_full_publish(spark, scratch, mid_dir):
    from crease.schemas import DELIVERY
    from crease.sources.lake import read_lake

    # The larger tables have new files touching several seasons after the cutoff.
    big_dir = os.path.join(os.path.dirname(mid_dir), "sf0.1")
    landing = read_table(spark, big_dir, "landing_files")
    aliases = read_table(spark, big_dir, "team_aliases")
    root = fresh(scratch, "incremental")
    cutoff = landing.agg(F.max("arrived_at") - F.expr("INTERVAL 7 DAYS")).first()[0]
    earlier = landing.where(F.col("arrived_at") <= F.lit(cutoff))
    ingest.ingest(earlier, aliases, f"{root}/lake")

    def lake():
        return (read_lake(spark, f"{root}/lake/matches", CLEAN_MATCH),
                read_lake(spark, f"{root}/lake/deliveries", DELIVERY))

    publish.publish(*lake(), f"{root}/wh")
    touched = ingest.incremental_republish(landing, aliases, f"{root}/lake", f"{root}/wh", cutoff)
    assert touched.count() > 0
    publish.publish(*lake(), f"{root}/full")
    for name in ("teams_stats", "batting_stats", "bowling_stats"):
        assert same_rows(publish.read_published(spark, f"{root}/wh", name),
                         publish.read_published(spark, f"{root}/full", name))


def test_merge_touches_only_incoming_buckets(spark, scratch, mid_dir):
    landing = read_table(spark, mid_dir, "landing_files")
    aliases = read_table(spark, mid_dir, "team_aliases")
    path = fresh(scratch, "current")
    first = landing.where(F.col("arrived_at") < F.lit("2023-04-01").cast("timestamp"))
    ingest.merge_into(path, first, aliases)
    before = {p: os.path.getmtime(p) for p in glob.glob(os.path.join(path, "id_bucket=*"))}
    later = landing.where(F.col("arrived_at") >= F.lit("2023-04-01").cast("timestamp"))
    ingest.merge_into(path, later, aliases)
    after = {p: os.path.getmtime(p) for p in glob.glob(os.path.join(path, "id_bucket=*"))}
    assert any(after.get(p) == t for p, t in before.items())
    assert same_rows(spark.read.parquet(path).select(*CLEAN_MATCH.names), jobs.upsert_landed_matches(spark, mid_dir))


def test_long_alias_table_gives_the_same_answers(spark, small_dir):
    raw, aliases = (read_table(spark, small_dir, t) for t in ("match_rows", "team_aliases"))
    unused = spark.range(10_001).selectExpr("concat('Unused ', id) AS raw_name", "concat('U', id % 50) AS canonical")
    many = aliases.select("raw_name", "canonical").unionByName(unused)
    few, joined = (cleansing.clean_matches(raw, a) for a in (aliases, many))
    assert joined.schema == few.schema
    assert few.count() > 0
    assert few.exceptAll(joined).isEmpty() and joined.exceptAll(few).isEmpty()
    rejected = [sorted(map(tuple, cleansing.rejected_matches(raw, a).collect()), key=repr) for a in (aliases, many)]
    assert rejected[0] == rejected[1] and rejected[0]


def test_streams_read_tables_of_several_part_files(spark, scratch, small_dir):
    folder = f"{scratch}/parts-{uuid.uuid4().hex}"
    for name in ("match_rows", "ball_rows", "team_aliases", "landing_files"):
        read_table(spark, small_dir, name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    streamed, batch = jobs.streaming_batting_totals(spark, folder), jobs.batting_season_stats(spark, small_dir)
    assert sorted(map(tuple, streamed.select(sorted(batch.columns)).collect())) == sorted(map(tuple, batch.select(sorted(batch.columns)).collect()))
    assert jobs.landing_stream_ingest(spark, folder).count() == jobs.landing_stream_ingest(spark, small_dir).count() > 0
