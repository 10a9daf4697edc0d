"""Ratings of batters and bowlers that allow for the opponents each of them faced.

The runs off a delivery are taken as a common mean, plus an effect of the batter, plus one of the bowler. The
effects are those of least squares with a penalty on their size, and solve one linear system with a row for each
player. It is solved by conjugate gradients: each round multiplies the table of how often players met by one
value for each player, a join and a sum in Spark. The deliveries are read once, to count these meetings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.config import discard, reusable
from crease.operators.joins import join_dimension, small_side
from crease.operators.scorecards import distinct_deliveries

PRECISION, MOST_ROUNDS = 1e-10, 500


def meetings(deliveries: DataFrame, clean_matches: DataFrame, broadcastable: bool | None = None) -> DataFrame:
    """Balls (wides excluded) and runs for every batter and bowler who met in a known match."""
    known = join_dimension(distinct_deliveries(deliveries), clean_matches.select("id").distinct(), "id", "left_semi", broadcastable)
    return (known.where("extra_type IS NULL OR extra_type != 'wides'").groupBy("batter", "bowler")
            .agg(F.count(F.lit(1)).alias("balls"), F.sum("batsman_run").alias("runs")))


def opponent_adjusted_ratings(met: DataFrame, penalty: float = 100.0) -> DataFrame:
    """Expected runs per ball of every batter and bowler against an average opponent.

    ``met`` is what ``meetings`` returns. The effects minimize the squared errors over all balls, plus ``penalty``
    times the sum of all squared effects. Returns role, player, balls and rating; nothing for no meetings.
    """
    sides = F.array(F.struct(F.lit("batter").alias("role"), F.col("batter").alias("player"), F.lit("bowler").alias("role_2"), F.col("bowler").alias("player_2")),
                    F.struct(F.lit("bowler").alias("role"), F.col("bowler").alias("player"), F.lit("batter").alias("role_2"), F.col("batter").alias("player_2")))
    links = reusable(met.select(F.inline(sides), "balls", "runs"))
    mean = links.agg(F.sum("runs") / F.sum("balls")).first()[0] or 0.0

    # effect: the solution so far; rest: what it leaves of the right side; way: the direction of the next step.
    weight = F.sum("balls") + penalty
    rest = F.sum("runs") - mean * F.sum("balls")
    state = links.groupBy("role", "player").agg(
        F.sum("balls").alias("balls"), weight.alias("weight"), F.lit(0.0).alias("effect"), rest.alias("rest"), (rest / weight).alias("way"))
    state = reusable(state)
    few = small_side(state)
    first = None
    for _ in range(MOST_ROUNDS):
        opponents = state.select(F.col("role").alias("role_2"), F.col("player").alias("player_2"), "way")
        pulled = (join_dimension(links, opponents, ["role_2", "player_2"], broadcastable=few)
                  .groupBy("role", "player").agg(F.sum(F.col("balls") * F.col("way")).alias("pulled")))
        moved = reusable(join_dimension(state, pulled, ["role", "player"], broadcastable=few)
                         .withColumn("change", F.col("weight") * F.col("way") + F.col("pulled")).drop("pulled"))
        discard(state)
        total = lambda a, b: F.sum(F.col(a) * F.col(b) / F.col("weight"))
        left, along, cross, square = moved.agg(
            total("rest", "rest"), F.sum(F.col("way") * F.col("change")), total("rest", "change"), total("change", "change")).first()
        first = left if first is None else first
        if not left or left <= PRECISION**2 * first:
            state = moved
            break
        step = left / along
        turn = max(left - 2 * step * cross + step * step * square, 0.0) / left
        rest = F.col("rest") - step * F.col("change")
        state = moved.select("role", "player", "balls", "weight", (F.col("effect") + step * F.col("way")).alias("effect"),
                             rest.alias("rest"), (rest / F.col("weight") + turn * F.col("way")).alias("way"))
        state, moved = reusable(state), discard(moved)
    discard(links)
    return state.select("role", "player", "balls", (F.lit(mean) + F.col("effect")).alias("rating"))
