"""Forecasts while a match is played: the total of a first innings, the chance of a chase, learned from earlier seasons.

For every over, the runs still to come are fitted as a linear function of the runs and wickets so far. The fit
needs only sums over the earlier innings, so one aggregation learns all overs, and the result has a row for each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.config import reusable
from crease.operators.joins import join_dimension, match_seasons
from crease.operators.scorecards import distinct_deliveries

OVERS, STEADYING = 20, 1.0
LEAST_VARIANCE = 0.1  # of the runs still to come
LOGISTIC = 1.702  # makes a logistic curve follow the normal distribution within 0.01


def innings_progress(deliveries: DataFrame, number: int = 1) -> DataFrame:
    """First innings (or those of another number) after each over: id, overs, runs and wickets so far, and the final total."""
    per_over = distinct_deliveries(deliveries).where(F.col("innings") == number).groupBy("id", "overs").agg(
        F.sum("total_run").alias("runs"), F.sum("is_wicket_delivery").alias("wickets"))
    innings = Window.partitionBy("id")
    so_far = innings.orderBy("overs")
    return per_over.select("id", "overs", F.sum("runs").over(so_far).alias("runs"), F.sum("wickets").over(so_far).alias("wickets"),
                           F.sum("runs").over(innings).alias("total"))


def runs_to_come(progress: DataFrame) -> DataFrame:
    """For each over: how the runs still to come depend on runs and wickets so far (centre and slopes)."""
    rest = F.col("total") - F.col("runs")
    spread = lambda a, b: F.coalesce(F.covar_pop(a, b), F.lit(0.0))
    sums = progress.groupBy("overs").agg(
        F.avg("runs").alias("mean_runs"), F.avg("wickets").alias("mean_wickets"), F.avg(rest).alias("mean_rest"),
        (spread("runs", "runs") + STEADYING).alias("rr"), (spread("wickets", "wickets") + STEADYING).alias("ww"), spread("runs", "wickets").alias("rw"),
        spread("runs", rest).alias("r_rest"), spread("wickets", rest).alias("w_rest"))
    # STEADYING keeps this above 0 where all innings are alike.
    scale = F.col("rr") * F.col("ww") - F.col("rw") * F.col("rw")
    return sums.select("overs", "mean_runs", "mean_wickets", "mean_rest",
                       ((F.col("r_rest") * F.col("ww") - F.col("w_rest") * F.col("rw")) / scale).alias("per_run"),
                       ((F.col("w_rest") * F.col("rr") - F.col("r_rest") * F.col("rw")) / scale).alias("per_wicket"))


def innings_score_forecast(deliveries: DataFrame, clean_matches: DataFrame, season: int | None = None) -> DataFrame:
    """Every first innings of ``season`` (default: the latest) after each over, with a forecast of its total.

    Learns from all earlier seasons, but from no match that also counts in ``season``. An over that no earlier
    innings reached is forecast at the scoring rate so far. Without earlier seasons there are no rows.
    """
    seasons = match_seasons(clean_matches).where("season IS NOT NULL").distinct()
    if season is None:
        season = seasons.agg(F.max("season")).first()[0]
    now = seasons.where(F.col("season") == F.lit(season)).select("id")
    before = seasons.where(F.col("season") < F.lit(season)).select("id").distinct()
    progress = innings_progress(deliveries)
    learned = runs_to_come(join_dimension(progress, before.join(now, "id", "left_anti"), "id", "left_semi"))
    rest = (F.col("mean_rest") + F.col("per_run") * (F.col("runs") - F.col("mean_runs"))
            + F.col("per_wicket") * (F.col("wickets") - F.col("mean_wickets")))
    at_this_rate = F.col("runs") * (OVERS / F.greatest(F.col("overs") + 1, F.lit(1)) - 1)
    forecast = F.col("runs") + F.greatest(F.coalesce(rest, at_this_rate), F.lit(0.0))
    asked = join_dimension(progress, now, "id", "left_semi")
    if before.isEmpty():
        asked = asked.limit(0)
    return join_dimension(asked, learned, "overs", "left").select("id", "overs", "runs", "total", forecast.cast("double").alias("forecast"))


def lessons_by_season(progress: DataFrame, seasons: DataFrame, asked: DataFrame) -> DataFrame:
    """For each season and over that is ``asked`` for: what all earlier seasons tell of the runs still to come.

    Sums per season add up to those of all seasons before, so one pass over the innings serves every season.
    A match recorded under several seasons teaches nothing, since it would tell its own result in the later one.
    """
    once = seasons.groupBy("id").agg(F.min("season").alias("season"), F.count(F.lit(1)).alias("n")).where("n = 1").drop("n")
    values = {"r": F.col("runs"), "w": F.col("wickets"), "y": F.col("total") - F.col("runs")}
    products = {a + b: values[a] * values[b] for a, b in ("rr", "ww", "yy", "rw", "ry", "wy")}
    sums = {"n": F.lit(1)} | values | products
    taught = join_dimension(progress, once, "id").groupBy("season", "overs").agg(*[F.sum(v).cast("double").alias(k) for k, v in sums.items()])
    wanted = asked.select("season", "overs", *[F.lit(0.0).alias(k) for k in sums])
    earlier = Window.partitionBy("overs").orderBy("season").rangeBetween(Window.unboundedPreceding, -1)
    table = (taught.unionByName(wanted).groupBy("season", "overs").agg(*[F.sum(k).alias(k) for k in sums])
             .select("season", "overs", *[F.sum(k).over(earlier).alias(k) for k in sums]).where("n > 0"))
    mean = {k: F.col(k) / F.col("n") for k in sums}
    return table.select("season", "overs", *[mean[k].alias(f"mean_{k}") for k in values],
                        *[(mean[k] - mean[k[0]] * mean[k[1]] + (STEADYING if k in ("rr", "ww") else 0.0)).alias(k) for k in products])


def chase_win_chances(deliveries: DataFrame, clean_matches: DataFrame) -> DataFrame:
    """Every chase after each over that left it short of the target: runs needed, the chance to get them, and whether they came.

    The chance is that of adding what is needed to the same runs and wickets, judged by what chases of earlier
    seasons still added, taken as normally distributed. It is 0.5 where none of them was open after that over.
    The earliest season with a chase has no rows. A match of several seasons has rows in each.
    """
    seasons = match_seasons(clean_matches).where("season IS NOT NULL").distinct()
    first = distinct_deliveries(deliveries).where("innings = 1")
    targets = first.groupBy("id").agg((F.sum("total_run") + 1).alias("target"))
    chases = reusable(innings_progress(deliveries, 2).join(targets, "id"))
    dated = join_dimension(chases, seasons, "id")
    begun = dated.agg(F.min("season")).first()[0]
    still_open = F.col("runs") < F.col("target")
    open_chases = dated.where(still_open & (F.col("season") > F.lit(begun)))

    learned = lessons_by_season(chases.where(still_open), seasons, open_chases.select("season", "overs").distinct())
    scale = F.col("rr") * F.col("ww") - F.col("rw") * F.col("rw")
    per_run = (F.col("ry") * F.col("ww") - F.col("wy") * F.col("rw")) / scale
    per_wicket = (F.col("wy") * F.col("rr") - F.col("ry") * F.col("rw")) / scale
    left_open = F.greatest(F.col("yy") - per_run * F.col("ry") - per_wicket * F.col("wy"), F.lit(0.0)) + LEAST_VARIANCE
    expected = F.col("mean_y") + per_run * (F.col("runs") - F.col("mean_r")) + per_wicket * (F.col("wickets") - F.col("mean_w"))
    needed = F.col("target") - F.col("runs")
    chance = 1 / (1 + F.exp(-LOGISTIC * (expected - needed + 0.5) / F.sqrt(left_open)))
    return join_dimension(open_chases, learned, ["season", "overs"], "left").select(
        "season", "id", F.col("overs").cast("bigint").alias("overs"), needed.cast("bigint").alias("runs_needed"),
        F.coalesce(chance, F.lit(0.5)).alias("chance"), (F.col("total") >= F.col("target")).alias("won"))
