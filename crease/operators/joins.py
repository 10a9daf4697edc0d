"""Joins of deliveries to matches, with a checked choice between broadcast and shuffle.

The match side of every join is narrowed to the columns it contributes (usually
``id, season``). It is broadcast only after a bounded row count proves it small; otherwise
the join is a shuffle join, and callers that aggregate pre-aggregate deliveries per match id
first so that neither the shuffle volume nor a hot match id grows with the ball count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.config import broadcast_row_limit


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; every task sends only its count."""
    return df.count() <= max_rows


def small_side(df: DataFrame, max_rows: int | None = None) -> bool:
    """Whether ``df`` may be broadcast: its row count is checked against the session bound."""
    limit = broadcast_row_limit(df.sparkSession) if max_rows is None else max_rows
    return has_at_most(df, limit)


def join_dimension(fact: DataFrame, dim: DataFrame, on, how: str = "inner",
                   broadcastable: bool | None = None) -> DataFrame:
    """Join ``fact`` to ``dim``, broadcasting ``dim`` only when its size is proven small."""
    if broadcastable is None:
        broadcastable = small_side(dim)
    return fact.join(F.broadcast(dim) if broadcastable else dim, on, how)


def match_seasons(clean_matches: DataFrame) -> DataFrame:
    """The (id, season) of every cleansed match row; repeated rows stay so pairs multiply."""
    return clean_matches.select("id", "season")


def deliveries_with_season(deliveries: DataFrame, clean_matches: DataFrame,
                           broadcastable: bool | None = None) -> DataFrame:
    """Every (delivery, cleansed match) pair of equal id, with the fields statistics need."""
    return join_dimension(
        deliveries.select("id", "batter", "batsman_run", "bowler", "is_wicket_delivery", "dismissal_type"),
        match_seasons(clean_matches),
        "id",
        broadcastable=broadcastable,
    ).select("id", "batter", "batsman_run", "bowler", "is_wicket_delivery", "dismissal_type", "season")


def season_match_ids(clean_matches: DataFrame, season: int) -> DataFrame:
    return clean_matches.where(F.col("season") == F.lit(int(season))).select("id", "season")


def season_deliveries_join(deliveries: DataFrame, clean_matches: DataFrame, season: int = 2016,
                           broadcastable: bool | None = None) -> DataFrame:
    """Delivery and match pairs of one season; the season test sits on the match side of the join."""
    return join_dimension(
        deliveries.select("id", "batter", "batsman_run", "bowler", "is_wicket_delivery", "dismissal_type"),
        season_match_ids(clean_matches, season),
        "id",
        broadcastable=broadcastable,
    ).select("id", "batter", "batsman_run", "bowler", "is_wicket_delivery", "dismissal_type", "season")


def season_deliveries_semi(deliveries: DataFrame, clean_matches: DataFrame, season: int = 2016,
                           broadcastable: bool | None = None) -> DataFrame:
    """Cleansed deliveries whose match belongs to ``season``, each once, all 17 columns."""
    ids = season_match_ids(clean_matches, season).select("id")
    return join_dimension(deliveries, ids, "id", "left_semi", broadcastable=broadcastable).select(*deliveries.columns)


def _per_match_counts(deliveries: DataFrame) -> DataFrame:
    return deliveries.groupBy("id").agg(F.count(F.lit(1)).alias("n"))


def season_delivery_count(deliveries: DataFrame, clean_matches: DataFrame, season: int = 2016,
                          broadcastable: bool | None = None) -> DataFrame:
    """One row: deliveries whose match belongs to ``season``, each delivery counted once.

    Deliveries are first counted per match id (partial aggregation), so the semi join sees one
    row per match instead of one per ball.
    """
    ids = season_match_ids(clean_matches, season).select("id")
    counted = join_dimension(_per_match_counts(deliveries), ids, "id", "left_semi", broadcastable=broadcastable)
    return counted.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("deliveries"))


def season_delivery_count_join(deliveries: DataFrame, clean_matches: DataFrame, season: int = 2016,
                               broadcastable: bool | None = None) -> DataFrame:
    """One row: (delivery, match) pairs of ``season``; repeated match rows count again."""
    pairs = join_dimension(_per_match_counts(deliveries), season_match_ids(clean_matches, season), "id",
                           broadcastable=broadcastable)
    return pairs.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("deliveries"))
