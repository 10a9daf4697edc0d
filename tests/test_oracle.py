"""Every deterministic query against its reference SQL, on small data and on odd data."""

from __future__ import annotations

import pytest

from crease.operators import sql
from crease.plans import jobs, publish
from tests.compare import assert_same

CASES = [
    ("clean_matches", sql.CLEAN_MATCHES_SQL),
    ("clean_deliveries", sql.CLEAN_DELIVERIES_SQL),
    ("cleansing_audit", sql.CLEANSING_AUDIT_SQL),
    ("canonicalize_teams", sql.CANONICAL_MATCHES_SQL),
    ("keep_known_teams", sql.KNOWN_TEAM_MATCHES_SQL),
    ("rejected_matches", sql.REJECTED_MATCHES_SQL),
    ("rejected_deliveries", sql.REJECTED_DELIVERIES_SQL),
    ("season_label_map", sql.SEASON_LABEL_MAP_SQL),
    ("result_label_map", sql.RESULT_LABEL_MAP_SQL),
    ("match_rosters", sql.MATCH_ROSTERS_SQL),
    ("deliveries_with_season", sql.DELIVERIES_WITH_SEASON_SQL),
    ("season_deliveries_join", sql.SEASON_DELIVERIES_JOIN_SQL),
    ("season_deliveries_semi", sql.SEASON_DELIVERIES_SEMI_SQL),
    ("season_delivery_count", sql.SEASON_DELIVERY_COUNT_SQL),
    ("season_delivery_count_join", sql.SEASON_DELIVERY_COUNT_JOIN_SQL),
    ("slot_season_records", sql.SLOT_SEASON_RECORDS_SQL),
    ("team_season_stats", sql.TEAM_SEASON_STATS_SQL),
    ("batting_season_stats", sql.BATTING_SEASON_STATS_SQL),
    ("bowling_season_stats", sql.BOWLING_SEASON_STATS_SQL),
    ("matches_per_venue", sql.MATCHES_PER_VENUE_SQL),
    ("venue_season_matches", sql.VENUE_SEASON_MATCHES_SQL),
    ("result_share", sql.RESULT_SHARE_SQL),
    ("team_all_time", sql.TEAM_ALL_TIME_SQL),
    ("recent_batting", sql.RECENT_BATTING_SQL),
    ("top_batters", sql.TOP_BATTERS_SQL),
    ("selected_batters", sql.SELECTED_BATTERS_SQL),
    ("season_control_totals", sql.SEASON_CONTROL_TOTALS_SQL),
    ("duplicate_match_ids", sql.DUPLICATE_MATCH_IDS_SQL),
    ("duplicate_deliveries", sql.DUPLICATE_DELIVERIES_SQL),
    ("orphan_deliveries", sql.ORPHAN_DELIVERIES_SQL),
    ("delivery_domain_violations", sql.DELIVERY_DOMAIN_VIOLATIONS_SQL),
    ("unknown_team_names", sql.UNKNOWN_TEAM_NAMES_SQL),
    ("team1_season_record", sql.TEAM1_SEASON_RECORD_SQL),
    ("team2_season_record", sql.TEAM2_SEASON_RECORD_SQL),
    ("exclude_run_outs", sql.CREDITED_WICKET_PAIRS_SQL),
    ("filter_season", sql.SEASON_MATCHES_SQL),
    ("match_scorecards", sql.MATCH_SCORECARDS_SQL),
    ("season_standings", sql.SEASON_STANDINGS_SQL),
    ("player_season_figures", sql.PLAYER_SEASON_FIGURES_SQL),
    ("batter_bowler_matchups", sql.BATTER_BOWLER_MATCHUPS_SQL),
    ("live_scoreboard", sql.INNINGS_SCORES_SQL),
    ("season_honours", jobs.SEASON_LEADERS_OVER_INPUTS_SQL),
    ("sql_over_views", jobs.SEASON_SUMMARY_OVER_VIEWS_SQL),
    ("publish_reconciliation", publish.RECONCILIATION_CHECKS_SQL),
    ("publish_warehouse", publish.PUBLISHED_TABLE_ROWS_SQL),
]

ORDERED = {"team_season_stats", "batting_season_stats", "bowling_season_stats", "top_batters"}


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_small(spark, small_dir, name, query):
    assert_same(getattr(jobs, name)(spark, small_dir), small_dir, query, ordered=name in ORDERED)


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_odd(spark, odd_dir, name, query):
    assert_same(getattr(jobs, name)(spark, odd_dir), odd_dir, query, ordered=name in ORDERED)
