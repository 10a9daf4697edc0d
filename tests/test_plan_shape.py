"""Physical-plan properties that keep the jobs cheap at large scale."""

from __future__ import annotations

import os
import re
import uuid

import pytest
from pyspark.sql import functions as F

from crease.operators import cleansing, stats
from crease.plans import jobs, publish
from crease.sources.tables import read_table

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    """The untruncated formatted plan, as ``df.explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def scans_of(text: str, table: str) -> int:
    return len(re.findall(rf"FileScan parquet [^\n]*{table}\.parquet", text))


@pytest.mark.parametrize("name", [
    "_team_records", "_batting", "_bowling", "season_control_totals",
    "deliveries_with_season", "result_share", "duplicate_deliveries", "clean_matches",
])
def test_no_python_in_statistics(spark, small_dir, name):
    text = plan(getattr(jobs, name)(spark, small_dir))
    assert not any(node in text for node in PYTHON_NODES), name


def test_team_records_scan_matches_once(spark, small_dir):
    text = plan(jobs._team_records(spark, small_dir))
    assert scans_of(text, "match_rows") == 1
    assert text.count("Exchange hashpartitioning") == 1


def test_delivery_filters_reach_the_scan(spark, small_dir):
    text = plan(jobs._batting(spark, small_dir))
    scan = next(line for line in text.splitlines() if "ball_rows.parquet" in line)
    assert "PushedFilters: [IsNotNull(id), IsNotNull(innings)" in scan
    assert "ReadSchema: struct<id:bigint,innings:bigint" in scan and "extra_type" not in scan


def test_bowling_filter_pushed_down(spark, small_dir):
    text = formatted(jobs._bowling(spark, small_dir))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters") and "dismissal_type" in line]
    assert pushed and "IsNotNull(dismissal_type)" in pushed[0] and "Not(EqualTo(dismissal_type,run out))" in pushed[0]


def test_small_match_side_is_broadcast(spark, small_dir):
    text = plan(jobs._batting(spark, small_dir))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_large_match_side_is_shuffled_after_pre_aggregation(spark, small_dir):
    deliveries = cleansing.clean_deliveries(read_table(spark, small_dir, "ball_rows"))
    matches = cleansing.clean_matches(read_table(spark, small_dir, "match_rows"),
                                      read_table(spark, small_dir, "team_aliases"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(stats.batting_stats(deliveries, matches, broadcastable=False))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" not in text
    join_at = text.index("SortMergeJoin")
    # The per-(id, batter) sum sits below the join on the delivery side.
    assert re.search(r"keys=\[id#\d+L, batter#\d+\]", text[join_at:])


def test_published_seasons_prune_partitions(spark, scratch, small_dir):
    wh = os.path.join(scratch, f"wh-{uuid.uuid4().hex[:8]}")
    publish.publish(jobs.clean_matches(spark, small_dir), jobs.clean_deliveries(spark, small_dir), wh)
    df = publish.read_published(spark, wh, "batting_stats").where(F.col("season") == 2016)
    text = plan(df)
    assert "PartitionFilters: [isnotnull(season" in text
    assert df.count() == jobs.batting_season_stats(spark, small_dir).where("season = 2016").count()


def test_audit_reads_each_table_once(spark, small_dir):
    text = plan(jobs.cleansing_audit(spark, small_dir))
    assert scans_of(text, "match_rows") == 1 and scans_of(text, "ball_rows") == 1


def test_bucketed_lake_joins_without_shuffling_either_side(spark, scratch, small_dir):
    root = os.path.join(scratch, f"bucketed-{uuid.uuid4().hex[:8]}")
    raw_m, raw_d = read_table(spark, small_dir, "match_rows"), read_table(spark, small_dir, "ball_rows")
    aliases = read_table(spark, small_dir, "team_aliases")
    audit = publish.refresh(raw_m, raw_d, aliases, f"{root}/lake", f"{root}/wh", buckets=8, database="crease_test")
    assert sorted(map(tuple, audit.collect())) == sorted(map(tuple, jobs.cleansing_audit(spark, small_dir).collect()))
    matches = spark.table("crease_test.lake_matches")
    deliveries = spark.table("crease_test.lake_deliveries")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = stats.batting_stats(deliveries, matches, broadcastable=False)
        text = plan(df)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in text
    assert "Exchange hashpartitioning(id" not in text
    expected = jobs._batting(spark, small_dir)
    assert df.exceptAll(expected).count() == 0 and expected.exceptAll(df).count() == 0


@pytest.mark.parametrize("name", ["batting_season_stats", "bowling_season_stats", "season_control_totals",
                                  "season_delivery_count", "orphan_deliveries", "approx_distinct_batters"])
def test_past_the_broadcast_bound_jobs_shuffle_and_agree(spark, small_dir, name):
    from crease.operators import sql
    from tests.compare import assert_same

    before = getattr(jobs, name)(spark, small_dir).collect()
    spark.conf.set("crease.broadcast.maxRows", "10")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = getattr(jobs, name)(spark, small_dir)
        text = plan(df)
        assert "BroadcastHashJoin" not in text
        after = df.collect()
        references = {
            "batting_season_stats": sql.BATTING_SEASON_STATS_SQL, "bowling_season_stats": sql.BOWLING_SEASON_STATS_SQL,
            "season_control_totals": sql.SEASON_CONTROL_TOTALS_SQL, "season_delivery_count": sql.SEASON_DELIVERY_COUNT_SQL,
            "orphan_deliveries": sql.ORPHAN_DELIVERIES_SQL,
        }
        if name in references:
            assert_same(df, small_dir, references[name])
    finally:
        spark.conf.unset("crease.broadcast.maxRows")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sorted(map(tuple, before), key=repr) == sorted(map(tuple, after), key=repr)
