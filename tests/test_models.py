"""Ratings against a direct solution, and forecasts learned from earlier seasons only."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from crease.operators import cleansing, forecasts, ratings, sql
from crease.plans import jobs
from crease.sources.tables import read_table
from tests.compare import duck


@pytest.fixture(scope="module")
def cleansed(spark, mid_dir):
    matches, balls, aliases = (read_table(spark, mid_dir, t) for t in ("match_rows", "ball_rows", "team_aliases"))
    return cleansing.clean_deliveries(balls).cache(), cleansing.clean_matches(matches, aliases).cache()


def test_ratings_solve_the_least_squares_problem(cleansed):
    met = ratings.meetings(*cleansed).cache()
    rows = met.collect()
    players = sorted({("batter", r.batter) for r in rows} | {("bowler", r.bowler) for r in rows})
    place = {p: i for i, p in enumerate(players)}
    mean = sum(r.runs for r in rows) / sum(r.balls for r in rows)
    matrix, wanted = np.eye(len(players)) * 100, np.zeros(len(players))
    for r in rows:
        i, j = place["batter", r.batter], place["bowler", r.bowler]
        matrix[[i, i, j, j], [i, j, i, j]] += r.balls
        wanted[[i, j]] += r.runs - mean * r.balls
    expected = mean + np.linalg.solve(matrix, wanted)
    found = {(r.role, r.player): r for r in ratings.opponent_adjusted_ratings(met).collect()}
    assert sorted(found) == players
    assert max(abs(found[p].rating - expected[i]) for p, i in place.items()) < 1e-7
    assert sum(r.balls for p, r in found.items() if p[0] == "batter") == sum(r.balls for r in rows)


def test_ratings_without_deliveries(cleansed):
    assert ratings.opponent_adjusted_ratings(ratings.meetings(cleansed[0].limit(0), cleansed[1])).count() == 0


def test_forecasts_beat_the_plain_projection(spark, mid_dir):
    large = os.path.join(os.path.dirname(mid_dir), "sf0.1")
    matches, balls, aliases = (read_table(spark, large, t) for t in ("match_rows", "ball_rows", "team_aliases"))
    rows = forecasts.innings_score_forecast(cleansing.clean_deliveries(balls), cleansing.clean_matches(matches, aliases)).collect()
    plain = sum(abs(20 * r.runs / (r.overs + 1) - r.total) for r in rows)
    assert len({r.id for r in rows}) >= 30 and all(r.forecast >= r.runs for r in rows)
    assert sum(abs(r.forecast - r.total) for r in rows) <= 0.8 * plain


def test_later_balls_cannot_change_a_forecast(cleansed):
    deliveries, matches = cleansed
    latest = matches.where(F.col("season") == matches.agg(F.max("season")).first()[0]).select("id").distinct()
    early = deliveries.join(latest, "id", "left_anti").unionByName(deliveries.where("overs < 9").join(latest, "id", "left_semi"))
    whole, cut = ({(r.id, r.overs): r.forecast for r in forecasts.innings_score_forecast(d, matches).collect()} for d in (deliveries, early))
    assert cut and {k: v for k, v in whole.items() if k[1] < 9} == pytest.approx(cut)


def test_no_earlier_season(cleansed):
    deliveries, matches = cleansed
    first = matches.agg(F.min("season")).first()[0]
    assert forecasts.innings_score_forecast(deliveries, matches, first).count() == 0
    assert forecasts.chase_win_chances(deliveries, matches.where(F.col("season") == first)).count() == 0


@pytest.mark.parametrize("tables", ["mid_dir", "odd_dir"])
def test_chase_win_chances(spark, tables, request):
    matches, balls, aliases = (read_table(spark, request.getfixturevalue(tables), t) for t in ("match_rows", "ball_rows", "team_aliases"))
    deliveries, matches = cleansing.clean_deliveries(balls).cache(), cleansing.clean_matches(matches, aliases).cache()
    rows = forecasts.chase_win_chances(deliveries, matches).collect()

    played = {}
    for r in deliveries.distinct().select("id", "innings", "overs", "total_run").collect():
        played.setdefault((r.id, r.innings), []).append((r.overs, r.total_run))
    dated = {(r.season, r.id) for r in matches.select("season", "id").distinct().collect() if r.season is not None and (r.id, 1) in played and (r.id, 2) in played}
    expected = {}
    for season, match in dated:
        target, chase = sum(n for _, n in played[match, 1]) + 1, played[match, 2]
        for over in {o for o, _ in chase}:
            needed = target - sum(n for o, n in chase if o <= over)
            if needed > 0 and season > min(s for s, _ in dated):
                expected[season, match, over] = needed, sum(n for _, n in chase) >= target
    assert {(r.season, r.id, r.overs): (r.runs_needed, r.won) for r in rows} == expected and len(rows) == len(expected)
    won, chance = np.array([[r.won, r.chance] for r in rows], float).T
    assert chance.min() >= 0 and chance.max() <= 1 and len({r.id for r in rows}) >= 300
    assert ((chance - won) ** 2).mean() <= 0.8 * won.var()


def test_later_balls_cannot_change_a_chance(cleansed):
    deliveries, matches = cleansed
    latest = matches.agg(F.max("season")).first()[0]
    ids = matches.where(F.col("season") == latest).select("id").distinct()
    later = (F.col("innings") == 2) & (F.col("overs") >= 9)
    early = deliveries.join(ids, "id", "left_anti").unionByName(deliveries.where(~later).join(ids, "id", "left_semi"))
    whole, cut = ({(r.id, r.overs): r.chance for r in forecasts.chase_win_chances(d, matches).where(F.col("season") == latest).collect()}
                  for d in (deliveries, early))
    assert cut and {k: v for k, v in whole.items() if k[1] < 9} == pytest.approx(cut)


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_player_impact(spark, tables, request):
    folder = request.getfixturevalue(tables)
    found = {tuple(r)[:4]: r.impact for r in jobs.player_impact(spark, folder).collect()}
    assert found == pytest.approx({row[:4]: row[4] for row in duck(folder, sql.PLAYER_IMPACT_SQL)[1]}, abs=1e-6)
    totals = {}
    for (season, role, *_), impact in found.items():
        totals.setdefault(season, dict.fromkeys(("batter", "bowler"), 0.0))[role] += impact
    assert all(t["batter"] == pytest.approx(t["bowler"], abs=1e-6) for t in totals.values())
