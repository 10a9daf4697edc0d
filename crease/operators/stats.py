"""Season statistics: team records, batting runs and bowling wickets.

Team records read each cleansed match once and emit one contribution per team slot, so one
scan and one shuffle serve both slots. Delivery statistics join deliveries to the season of
their match. When the match side is broadcast, deliveries are joined as they are and
aggregated with map-side combine. Otherwise deliveries are first summed per (match id, key);
that reduces a match's ~240 balls to a handful of rows before the join shuffle, so a match id
holding a large share of all balls no longer makes one join task hot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease import rules
from crease.functions import win_flag
from crease.operators.joins import join_dimension, match_seasons, small_side


def _slot_rows(clean: DataFrame) -> DataFrame:
    slots = F.array(
        F.struct(F.lit(1).alias("slot"), F.col("team1").alias("team")),
        F.struct(F.lit(2).alias("slot"), F.col("team2").alias("team")),
    )
    return clean.select("season", "winning_team", F.inline(slots))


def _record(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("matches_played"),
        F.sum(win_flag(F.col("team"), F.col("winning_team"))).cast("bigint").alias("matches_won"),
    )


def slot_record(clean: DataFrame, slot_column: str) -> DataFrame:
    """Matches played and won per (team in ``slot_column``, season)."""
    df = clean.select(F.col(slot_column).alias("team"), "season", "winning_team")
    return _record(df, ["team", "season"]).select("team", "season", "matches_played", "matches_won")


def slot_season_records(clean: DataFrame) -> DataFrame:
    """Per-slot season records: team1 figures then team2 figures, not merged.

    Computed from one scan: each match contributes to (1, team1, season) and (2, team2, season).
    """
    return (
        _record(_slot_rows(clean), ["slot", "team", "season"])
        .select(F.col("slot").cast("int").alias("slot"), "team", "season", "matches_played", "matches_won")
        .orderBy("slot", "season", "team")
    )


def team_records(clean: DataFrame) -> DataFrame:
    """Matches played and won per canonical team and season, counting both slots."""
    return _record(_slot_rows(clean), ["team", "season"]).select("team", "season", "matches_played", "matches_won")


def team_season_stats(clean: DataFrame) -> DataFrame:
    """``team_records`` in order of season, then team."""
    return team_records(clean).orderBy(F.asc_nulls_first("season"), F.asc("team"))


def team_all_time(team_stats: DataFrame) -> DataFrame:
    """Matches played and won per team over all seasons together."""
    return team_stats.groupBy("team").agg(
        F.sum("matches_played").cast("bigint").alias("matches_played"),
        F.sum("matches_won").cast("bigint").alias("matches_won"),
    )


def seasonal_sums(deliveries: DataFrame, clean_matches: DataFrame, key: str, measure: str,
                  alias: str, broadcastable: bool | None = None) -> DataFrame:
    """Sum ``measure`` per (season, ``key``) over (delivery, cleansed match) pairs of equal id."""
    seasons = match_seasons(clean_matches)
    if broadcastable is None:
        broadcastable = small_side(seasons)
    d = deliveries.select("id", key, measure)
    if not broadcastable:
        d = d.groupBy("id", key).agg(F.sum(measure).alias(measure))
    pairs = join_dimension(d, seasons, "id", broadcastable=broadcastable)
    return pairs.groupBy("season", key).agg(F.sum(measure).cast("bigint").alias(alias))


def batting_stats(deliveries: DataFrame, clean_matches: DataFrame, broadcastable: bool | None = None) -> DataFrame:
    """Runs off the bat per (season, batter); extras excluded, super overs included."""
    return seasonal_sums(deliveries, clean_matches, "batter", "batsman_run", "runs", broadcastable)


def credited_wickets(deliveries: DataFrame, excluded=rules.EXCLUDED_DISMISSALS) -> DataFrame:
    """Deliveries with a dismissal credited to the bowler (not null, not an excluded text)."""
    return deliveries.where(F.col("dismissal_type").isNotNull() & ~F.col("dismissal_type").isin(*excluded))


def bowling_stats(deliveries: DataFrame, clean_matches: DataFrame, excluded=rules.EXCLUDED_DISMISSALS,
                  broadcastable: bool | None = None) -> DataFrame:
    """Wickets per (season, bowler); the dismissal filter runs before the join and is pushed to the scan."""
    return seasonal_sums(credited_wickets(deliveries, excluded), clean_matches, "bowler",
                         "is_wicket_delivery", "wickets", broadcastable)


def leaderboard(df: DataFrame, measure: str, name: str) -> DataFrame:
    """Season descending, measure descending, then name ascending."""
    return df.select("season", name, measure).orderBy(F.desc("season"), F.desc(measure), F.asc(name))


def batting_season_stats(deliveries: DataFrame, clean_matches: DataFrame, broadcastable: bool | None = None) -> DataFrame:
    return leaderboard(batting_stats(deliveries, clean_matches, broadcastable), "runs", "batter")


def bowling_season_stats(deliveries: DataFrame, clean_matches: DataFrame, broadcastable: bool | None = None) -> DataFrame:
    return leaderboard(bowling_stats(deliveries, clean_matches, broadcastable=broadcastable), "wickets", "bowler")
