"""Deliveries that were sent again are found by one exchange of whole matches, in tasks whose rows fit in memory."""

from __future__ import annotations

import re

import pytest

from crease.operators import forecasts, ratings, scorecards
from crease.plans import jobs


@pytest.mark.parametrize("name", [
    "player_impact",
    "match_scorecards",
    "season_standings",
    "player_season_figures",
    "batter_bowler_matchups",
    "opponent_adjusted_ratings",
    "chase_win_chances",
])
def test_whole_matches_are_exchanged(spark, small_dir, monkeypatch, name):
    plans, store = [], scorecards.reusable
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    for module in (forecasts, ratings, scorecards):
        monkeypatch.setattr(module, "reusable", lambda df: plans.append(plan(df)) or store(df))
    monkeypatch.setattr(scorecards, "ROWS_PER_TASK", 1_000)
    plans.append(plan(getattr(jobs, name)(spark, small_dir)))
    keys = re.findall(r"Exchange hashpartitioning\((.*?)\), REPARTITION_BY_NUM", "\n".join(plans))
    assert keys and all(re.fullmatch(r"id#\d+L, \d+", key) and int(key.split()[1]) > 8 for key in keys)
    assert not re.search(r"hashpartitioning\([^)]*fielders_involved", "\n".join(plans))
