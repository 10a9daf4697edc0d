"""Hand-built rows with expected results worked out by hand.

All team, ground and player names here are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crease.operators import cleansing, joins, quality, reports, stats
from crease.schemas import DELIVERY, RAW_MATCH

ALIASES = [
    ("Ardmore Falcons", "Ardmore", 2008, 2022), ("Bellhaven Royals", "Bellhaven", 2008, 2022),
    ("Corrib Chargers", "Corrib", 2008, 2012), ("Corrib Sunriders", "Corrib", 2013, 2022),
    ("Dunlow Daredevils", "Dunlow", 2008, 2018), ("Dunlow Capitals", "Dunlow", 2019, 2022),
    ("Lornton XI", "Lornton", 2008, 2020), ("Lornton Kings", "Lornton", 2021, 2022),
]

# id, date, season, team1, team2, venue, toss_winner, winning_team, won_by, margin
MATCHES = [
    (1, "2008-04-18", "2007/08", "Dunlow Daredevils", "Ardmore Falcons", "North Oval", "Ardmore Falcons", "Dunlow Daredevils", "Runs", 12.0),
    (2, "2010-03-12", "2009/10", "Ardmore Falcons", "Corrib Chargers", "South Field", "Ardmore Falcons", "Corrib Chargers", "Wickets", 5.0),
    (3, "2016-04-09", "2016", "Corrib Sunriders", "Ardmore Falcons", "North Oval", "Ardmore Falcons", "Ardmore Falcons", "wicket", 1.0),
    (4, "2016-04-10", "2016", "Ardmore", "Bellhaven Royals", "North Oval", "Ardmore", "Ardmore", "RUN", 1.0),
    (5, "2020-09-20", "2020/21", "Dunlow Capitals", "Lornton XI", "South Field", "Lornton XI", "Dunlow Capitals", "SuperOver", None),
    (6, "2016-05-01", "2016", "Ardmore Falcons", "Dunlow Daredevils", "South Field", "Ardmore Falcons", None, "NoResults", None),
    (7, "2022-04-01", "2022", "Unknown XI", "Lornton Kings", "North Oval", "Lornton Kings", "Lornton Kings", "Runs", 30.0),
]

# id, innings, overs, ball_number, batter, bowler, batsman_run, extras_run, total_run, is_wicket_delivery, dismissal_type
DELIVERIES = [
    (1, 1, 0, 1, "A", "X", 4, 1, 5, 0, None),
    (1, 1, 0, 2, "A", "X", 0, 0, 0, 1, "caught"),
    (1, 1, 1, 1, "B", "Y", 1, 0, 1, 1, "run out"),
    (2, 1, 0, 1, "B", "Y", 6, None, 6, 0, None),
    (3, 1, 0, 1, "A", "X", 2, 0, 2, 0, None),
    (3, 1, 1, 1, "D", "Y", 0, 0, 0, 1, "retired hurt"),
    (4, 1, 0, 1, "C", "X", 2, 0, 2, 0, None),
    (4, 1, 0, 2, None, "X", 4, 0, 4, 0, None),
    (5, 3, 0, 1, "B", "Z", 6, 0, 6, 0, None),
    (5, 3, 0, 2, "B", "Z", 0, 0, 0, 1, "bowled"),
    (6, 1, 0, 1, "A", "X", 6, 0, 6, 0, None),
]


@pytest.fixture(scope="module")
def tables(spark):
    aliases = spark.createDataFrame(ALIASES, "raw_name string, canonical string, first_season long, last_season long")
    rows = []
    for (i, date, season, t1, t2, venue, toss, winner, won_by, margin) in MATCHES:
        rows.append((i, "Town", date, season, str(i), t1, t2, venue, toss, "bat", "N", winner, won_by, margin,
                     None, "P. One", "['P. One', 'P. Two']", "[Ardmore Falcons]", "U. One", "U. Two"))
    matches = spark.createDataFrame(rows, RAW_MATCH)
    drows = []
    for (i, inn, ov, ball, bat, bowl, br, er, tr, w, dis) in DELIVERIES:
        drows.append((i, inn, ov, ball, bat, bowl, "N. S", None, br, er, tr, 0, w, bat if w else None, dis, None, "Team"))
    deliveries = spark.createDataFrame(drows, DELIVERY)
    return matches, deliveries, aliases


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_clean_matches(tables):
    matches, _, aliases = tables
    clean = cleansing.clean_matches(matches, aliases)
    got = sorted(rows(clean.select("id", "season", "won_by", "margin")))
    assert got == [(1, 2008, "batting_1", 12), (2, 2010, "batting_2", 5), (3, 2016, "batting_2", 1),
                   (4, 2016, "batting_1", 1), (5, 2020, "SuperOver", -1)]
    first = clean.where("id = 1").first()
    assert first.date == dt.datetime(2008, 4, 18)
    assert first.team1_players == ["['P. One'", " 'P. Two']"]
    assert first.team2_players == ["[Ardmore Falcons]"]


def test_canonicalize_whole_cells_only(spark, tables):
    matches, _, aliases = tables
    odd = matches.limit(1).withColumns({"venue": F.lit("Ardmore Falcons"), "city": F.lit("Ardmore Falcons Park"),
                                       "umpire1": F.lit("ardmore falcons"), "umpire2": F.lit("Ardmore Falcons ")})
    row = cleansing.canonicalize_teams(odd, aliases).first()
    assert (row.venue, row.city, row.umpire1, row.umpire2) == (
        "Ardmore", "Ardmore Falcons Park", "ardmore falcons", "Ardmore Falcons ")
    assert row.team2_players == "[Ardmore Falcons]"
    twice = cleansing.canonicalize_teams(cleansing.canonicalize_teams(matches, aliases), aliases)
    assert sorted(rows(twice), key=repr) == sorted(rows(cleansing.canonicalize_teams(matches, aliases)), key=repr)


def test_audit(tables):
    matches, deliveries, aliases = tables
    got = sorted(rows(cleansing.cleansing_audit(matches, aliases, deliveries)))
    assert got == [("deliveries", 11, 10), ("matches", 7, 5)]


def test_rejections(tables):
    matches, deliveries, aliases = tables
    assert sorted(rows(cleansing.rejected_matches(matches, aliases))) == [
        (6, "winning_team", None), (7, "team1", "Unknown XI")]
    assert rows(cleansing.rejected_deliveries(deliveries)) == [(4, 1, 0, 2, ["batter"])]


def test_team_stats(tables):
    matches, _, aliases = tables
    clean = cleansing.clean_matches(matches, aliases)
    assert rows(stats.team_season_stats(clean)) == [
        ("Ardmore", 2008, 1, 0), ("Dunlow", 2008, 1, 1), ("Ardmore", 2010, 1, 0), ("Corrib", 2010, 1, 1),
        ("Ardmore", 2016, 2, 2), ("Bellhaven", 2016, 1, 0), ("Corrib", 2016, 1, 0),
        ("Dunlow", 2020, 1, 1), ("Lornton", 2020, 1, 0)]
    assert sorted(rows(stats.team_all_time(stats.team_season_stats(clean)))) == [
        ("Ardmore", 4, 2), ("Bellhaven", 1, 0), ("Corrib", 2, 1), ("Dunlow", 2, 2), ("Lornton", 1, 0)]


@pytest.mark.parametrize("broadcastable", [True, False])
def test_batting_and_bowling(tables, broadcastable):
    matches, deliveries, aliases = tables
    clean, d = cleansing.clean_matches(matches, aliases), cleansing.clean_deliveries(deliveries)
    assert rows(stats.batting_season_stats(d, clean, broadcastable)) == [
        (2020, "B", 6), (2016, "A", 2), (2016, "C", 2), (2016, "D", 0), (2010, "B", 6), (2008, "A", 4), (2008, "B", 1)]
    assert rows(stats.bowling_season_stats(d, clean, broadcastable)) == [(2020, "Z", 1), (2016, "Y", 1), (2008, "X", 1)]
    assert rows(joins.season_delivery_count(d, clean, 2016, broadcastable)) == [(3,)]
    assert rows(joins.season_delivery_count_join(d, clean, 2016, broadcastable)) == [(3,)]
    assert rows(joins.season_delivery_count(d, clean, 1999, broadcastable)) == [(0,)]


def test_repeated_match_row_multiplies_join_not_semi(tables):
    matches, deliveries, aliases = tables
    doubled = cleansing.clean_matches(matches.unionByName(matches.where("id = 3")), aliases)
    d = cleansing.clean_deliveries(deliveries)
    assert rows(joins.season_delivery_count(d, doubled, 2016)) == [(3,)]
    assert rows(joins.season_delivery_count_join(d, doubled, 2016)) == [(5,)]


def test_reports(tables):
    matches, deliveries, aliases = tables
    clean, d = cleansing.clean_matches(matches, aliases), cleansing.clean_deliveries(deliveries)
    assert sorted(rows(reports.matches_per_venue(clean))) == [("North Oval", 3), ("South Field", 2)]
    assert sorted(rows(reports.result_share(clean))) == [
        ("SuperOver", 1, 20.0), ("batting_1", 2, 40.0), ("batting_2", 2, 40.0)]
    recent = reports.recent_batting(stats.batting_stats(d, clean))
    assert sorted(rows(recent)) == [(2016, "A", 2), (2016, "C", 2), (2016, "D", 0), (2020, "B", 6)]
    assert rows(reports.top_batters(recent, 2)) == [("B", 6), ("A", 2)]
    assert sorted(rows(reports.selected_batters(recent, ["A", "B", "A", "Q"]))) == [(2016, "A", 2), (2020, "B", 6)]
    assert sorted(rows(reports.selected_batters(recent, k=2))) == [(2016, "A", 2), (2020, "B", 6)]


def test_orphans_and_violations(spark, tables):
    matches, deliveries, aliases = tables
    extra = spark.createDataFrame([(99, 1, 25, 1, "E", "X", "N. S", None, 9, 0, 8, 2, 1, None, None, None, "T")], DELIVERY)
    d = cleansing.clean_deliveries(deliveries.unionByName(extra))
    assert sorted(rows(quality.orphan_deliveries(d, matches, aliases))) == [(6, 1, "dropped"), (99, 1, "missing")]
    rules_broken = sorted(r.rule for r in quality.delivery_domain_violations(extra).collect())
    assert rules_broken == ["batsman_run", "flag", "overs", "total_run", "wicket_detail"]


def test_duplicates(spark, tables):
    matches, deliveries, _ = tables
    assert rows(quality.duplicate_deliveries(deliveries.unionByName(deliveries.where("id = 5")))) == [(5, 2)]
    no_id = deliveries.where("id = 4").withColumn("id", F.lit(None).cast("bigint"))
    got = sorted(rows(quality.duplicate_deliveries(deliveries.unionByName(no_id).unionByName(no_id))), key=repr)
    assert got == [(None, 2)]
    changed = matches.where("id = 2").withColumn("venue", F.lit("Elsewhere"))
    dup = matches.unionByName(matches.where("id = 1")).unionByName(changed)
    assert sorted(rows(quality.duplicate_match_ids(dup))) == [(1, 2, 1), (2, 2, 2)]


def test_empty_input(spark, tables):
    matches, deliveries, aliases = tables
    none_m, none_d = matches.limit(0), deliveries.limit(0)
    clean, d = cleansing.clean_matches(none_m, aliases), cleansing.clean_deliveries(none_d)
    assert rows(joins.season_delivery_count(d, clean)) == [(0,)]
    assert rows(stats.batting_stats(d, clean)) == []
    assert sorted(rows(cleansing.cleansing_audit(none_m, aliases, none_d))) == [("deliveries", 0, 0), ("matches", 0, 0)]
    assert rows(reports.recent_batting(stats.batting_stats(d, clean))) == []
