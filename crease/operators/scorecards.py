"""Scorecards, league tables and player figures, counting deliveries that were sent again once.

All of them start from the distinct deliveries, so neither the order of the input nor repeats change anything.
Figures that depend on the order of play (first appearance, last dismissal) are least or greatest values of a
key, which merge like sums: no innings is gathered into a list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.config import reusable
from crease.operators.joins import join_dimension, match_seasons, small_side

BATTING, AT_OTHER_END, BOWLING, OUT = range(4)
ROWS_PER_TASK = 250_000


def distinct_deliveries(deliveries: DataFrame, by: str = "id") -> DataFrame:
    """Every delivery once: rows equal in all columns are the same one sent again.

    Whole matches (or whatever else ``by`` tells) go to one task, so sums by match and joins with matches move no delivery
    again, and neighbouring rows stay together, which packs them well. Tasks are as many as keep their rows in memory.
    """
    tasks = max(int(deliveries.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-deliveries.count() // ROWS_PER_TASK))
    return deliveries.repartition(tasks, by).distinct()


def _is_not(column: str, *values: str) -> Column:
    """Whether the value is none of ``values``; null is none of them."""
    return ~F.coalesce(F.col(column).isin(*values), F.lit(False))


def _total(condition: Column, value: Column | str | int = 1) -> Column:
    return F.coalesce(F.sum(F.when(condition, value if isinstance(value, Column) else F.lit(value) if isinstance(value, int) else F.col(value))), F.lit(0)).cast("bigint")


def match_scorecards(deliveries: DataFrame) -> DataFrame:
    """A row for each player who batted in an innings, at either end: order of appearance, figures and dismissal."""
    roles = F.array(*[F.struct(F.lit(role).alias("role"), F.col(name).alias("player"))
                      for role, name in ((BATTING, "batter"), (AT_OTHER_END, "non_striker"), (OUT, "player_out"))])
    seen = distinct_deliveries(deliveries).select("*", F.inline(roles)).where(F.col("player").isNotNull())
    faced, present, out = F.col("role") == BATTING, F.col("role") != OUT, F.col("role") == OUT
    boundary = lambda runs: faced & (F.col("batsman_run") == runs) & _is_not("non_boundary", 1)
    # The least of these keys belongs to the last dismissal.
    end = F.struct((-F.col("overs")).alias("overs"), (-F.col("ball_number")).alias("ball"), F.col("dismissal_type").isNull().alias("unknown"),
                   F.col("dismissal_type").alias("dismissal"), "bowler")
    players = seen.groupBy("id", "innings", "player").agg(
        F.min(F.when(present, F.struct("overs", "ball_number", "role"))).alias("first"),
        _total(faced, "batsman_run").alias("runs"), _total(faced & _is_not("extra_type", "wides")).alias("balls"),
        _total(boundary(4)).alias("fours"), _total(boundary(6)).alias("sixes"), F.min(F.when(out, end)).alias("end"))
    order = Window.partitionBy("id", "innings").orderBy("first", "player")
    return players.where(F.col("first").isNotNull()).select(
        "id", "innings", F.row_number().over(order).alias("position"), "player", "runs", "balls", "fours", "sixes", "end.dismissal", "end.bowler")


def season_standings(deliveries: DataFrame, clean_matches: DataFrame, aliases: DataFrame) -> DataFrame:
    """League table of each season: matches played, won and lost, and net run rate, in order of rank."""
    matches = clean_matches.where("team1 != team2").select("id", "season", "team1", "team2", "winning_team").distinct()
    sides = F.array(F.struct(F.col("team1").alias("team"), F.col("team2").alias("opponent")),
                    F.struct(F.col("team2").alias("team"), F.col("team1").alias("opponent")))
    sides = matches.select("id", "season", "winning_team", F.inline(sides))

    scores = distinct_deliveries(deliveries).where(F.col("innings").isin(1, 2)).groupBy("id", "batting_team").agg(
        F.sum("total_run").alias("runs"), _total(_is_not("extra_type", "wides", "noballs")).alias("balls"))
    names = aliases.select(F.col("raw_name").alias("batting_team"), "canonical")
    scores = join_dimension(scores, names, "batting_team", "left").select("id", F.coalesce("canonical", "batting_team").alias("side"), "runs", "balls")

    zero = F.lit(0).cast("bigint")
    results = sides.select("season", "team", F.lit(1).alias("played"), (F.col("winning_team") == F.col("team")).cast("bigint").alias("won"),
                           *[zero.alias(c) for c in ("runs", "balls", "runs_against", "balls_against")])
    ours, theirs = F.col("side") == F.col("team"), F.col("side") == F.col("opponent")
    rates = sides.join(scores, "id").where(ours | theirs).select(
        "season", "team", zero.alias("played"), zero.alias("won"), *[F.when(ours, F.col(c)).otherwise(0).alias(c) for c in ("runs", "balls")],
        *[F.when(theirs, F.col(c)).otherwise(0).alias(f"{c}_against") for c in ("runs", "balls")])
    figures = ("played", "won", "runs", "balls", "runs_against", "balls_against")
    table = results.unionByName(rates).groupBy("season", "team").agg(*[F.sum(c).cast("bigint").alias(c) for c in figures])
    rate = F.try_divide(6 * F.col("runs"), F.col("balls")) - F.try_divide(6 * F.col("runs_against"), F.col("balls_against"))
    order = Window.partitionBy("season").orderBy(F.desc("won"), F.desc_nulls_last("net_run_rate"), "team")
    return table.withColumn("net_run_rate", rate).select(
        "season", F.row_number().over(order).alias("rank"), "team", "played", "won", (F.col("played") - F.col("won")).alias("lost"), "net_run_rate")


def player_season_figures(deliveries: DataFrame, clean_matches: DataFrame, broadcastable: bool | None = None) -> DataFrame:
    """Batting and bowling figures of every player in each season."""
    pairs = join_dimension(distinct_deliveries(deliveries), match_seasons(clean_matches).distinct(), "id", broadcastable=broadcastable)
    roles = F.array(*[F.struct(F.lit(role).alias("role"), F.col(name).alias("player"))
                      for role, name in ((BATTING, "batter"), (BOWLING, "bowler"), (OUT, "player_out"))])
    seen = pairs.select("*", F.inline(roles)).where(F.col("player").isNotNull())
    batting, bowling, out = (F.col("role") == role for role in (BATTING, BOWLING, OUT))
    legal = _is_not("extra_type", "wides", "noballs")
    figures = seen.groupBy("season", "player").agg(
        _total(batting, "batsman_run").alias("runs"), _total(batting & _is_not("extra_type", "wides")).alias("balls_faced"),
        _total(out & _is_not("dismissal_type", "retired hurt")).alias("outs"), _total(bowling & legal).alias("balls_bowled"),
        _total(bowling, F.when(legal, F.col("batsman_run")).otherwise(F.col("total_run"))).alias("runs_conceded"),
        _total(bowling & F.col("dismissal_type").isNotNull() & _is_not("dismissal_type", "run out"), "is_wicket_delivery").alias("wickets"))
    per = lambda value, count, scale=1: F.try_divide(scale * F.col(value), F.col(count)).cast("double")
    return figures.select(
        "season", "player", "runs", "balls_faced", "outs", per("runs", "outs").alias("average"), per("runs", "balls_faced", 100).alias("strike_rate"),
        "balls_bowled", "runs_conceded", "wickets", per("runs_conceded", "balls_bowled", 6).alias("economy"))


def batter_bowler_matchups(deliveries: DataFrame, clean_matches: DataFrame, broadcastable: bool | None = None) -> DataFrame:
    """Balls, runs and dismissals of each batter against each bowler they met, over all seasons."""
    known = join_dimension(distinct_deliveries(deliveries), clean_matches.select("id").distinct(), "id", "left_semi", broadcastable)
    dismissed = ((F.col("is_wicket_delivery") == 1) & (F.col("player_out") == F.col("batter"))
                 & F.col("dismissal_type").isNotNull() & _is_not("dismissal_type", "run out"))
    return known.groupBy("batter", "bowler").agg(
        _total(_is_not("extra_type", "wides")).alias("balls"), F.sum("batsman_run").alias("runs"), _total(dismissed).alias("dismissals"))


def player_impact(deliveries: DataFrame, clean_matches: DataFrame) -> DataFrame:
    """What each batter's and bowler's deliveries added to the total that an innings could expect, by season.

    The state of an innings at a ball is that ball's number and the wickets lost before it; its value is the mean of
    the runs that followed, over all matches. A delivery is credited with its runs and the change in value.
    """
    seasons = match_seasons(clean_matches).distinct().groupBy("id").agg(F.collect_list(F.struct("season")).alias("seasons"))
    known = join_dimension(distinct_deliveries(deliveries.where(F.col("innings").isin(1, 2))), seasons, "id")

    innings = Window.partitionBy("id", "innings")
    known = known.withColumn("nth", F.dense_rank().over(innings.orderBy("overs", "ball_number")))
    balls = innings.orderBy("nth")
    total = lambda column, last: F.coalesce(F.sum(column).over(balls.rangeBetween(Window.unboundedPreceding, last)), F.lit(0))
    following = F.min(F.struct("overs", "ball_number")).over(balls.rangeBetween(1, 1))
    known = known.select(
        "seasons", "batter", "bowler", "total_run", (F.sum("total_run").over(innings) - total("total_run", -1)).alias("rest"),
        F.struct("innings", "overs", "ball_number", total("is_wicket_delivery", -1).alias("lost")).alias("state"),
        following.alias("following"), total("is_wicket_delivery", 0).alias("lost"))
    later = F.struct("state.innings", "following.overs", "following.ball_number", "lost")
    known = reusable(known.select("seasons", "batter", "bowler", "total_run", "rest", "state", F.when(F.col("following").isNotNull(), later).alias("later")))

    values = reusable(known.groupBy("state").agg(F.avg("rest").alias("value")))
    few = small_side(values)
    valued = join_dimension(known, values, "state", broadcastable=few)
    valued = join_dimension(valued, values.select(F.col("state").alias("later"), F.col("value").alias("later_value")), "later", "left", few)
    impact = F.col("total_run") - F.col("value") + F.coalesce("later_value", F.lit(0.0))
    roles = F.array(*[F.struct(F.lit(role).alias("role"), F.col(role).alias("player")) for role in ("batter", "bowler")])
    credited = valued.select(F.explode("seasons.season").alias("season"), roles.alias("roles"), impact.alias("impact"))
    return credited.select("season", F.inline("roles"), "impact").groupBy("season", "role", "player").agg(
        F.count(F.lit(1)).alias("balls"), F.sum("impact").alias("impact"))
