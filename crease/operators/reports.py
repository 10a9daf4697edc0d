"""Report queries over cleansed matches and the season statistics.

Venue counts, result shares, all-time team records, recent batting, the top scorers list and
per-season control totals, plus approximate distinct-count and percentile summaries that stay
cheap at large volumes (HyperLogLog++ and quantile sketches merge map-side).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease import rules
from crease.operators.joins import join_dimension, match_seasons, small_side


def matches_per_venue(clean: DataFrame) -> DataFrame:
    """Cleansed matches per venue text, spellings not merged, null venue its own row."""
    return clean.groupBy("venue").agg(F.count(F.lit(1)).alias("matches"))


def venue_season_matches(clean: DataFrame) -> DataFrame:
    """Cleansed matches per (venue, season)."""
    return clean.groupBy("venue", "season").agg(F.count(F.lit(1)).alias("matches"))


def result_share(clean: DataFrame) -> DataFrame:
    """Matches and percentage of all cleansed matches per recoded result.

    The total is a scalar subquery, so no step gathers rows into a single task.
    """
    total = clean.agg(F.count(F.lit(1)).alias("n")).scalar()
    return (
        clean.groupBy("won_by").agg(F.count(F.lit(1)).alias("matches"))
        .select("won_by", "matches", (F.lit(100.0) * F.col("matches") / total).cast("double").alias("pct"))
    )


def recent_batting(batting: DataFrame, years: int = 10) -> DataFrame:
    """Batting rows of the last ``years`` seasons, counted back from the latest season present.

    ``batting`` is read twice (for the latest season and for the rows); pass a materialized
    table so the deliveries behind it are scanned once.
    """
    latest = batting.agg(F.max("season").alias("latest")).scalar()
    return batting.where(F.col("season") > latest - F.lit(int(years))).select("season", "batter", "runs")


def top_batters(recent: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` batters with most runs over ``recent``; ties broken by name (code-point order)."""
    return (
        recent.groupBy("batter").agg(F.sum("runs").cast("bigint").alias("runs"))
        .orderBy(F.desc("runs"), F.asc("batter"))
        .limit(int(k))
    )


def selected_batters(recent: DataFrame, names: Iterable[str] | DataFrame | None = None, k: int = 5) -> DataFrame:
    """Rows of ``recent`` whose batter is one of ``names`` (default: the top ``k`` batters).

    A list of names becomes an IN filter; a DataFrame of names a semi join, broadcast only when
    the default top-k list (at most k rows) or a checked small list is given.
    """
    if names is None:
        chosen = top_batters(recent, k).select("batter")
        return recent.join(F.broadcast(chosen), "batter", "left_semi").select("season", "batter", "runs")
    if isinstance(names, DataFrame):
        chosen = names.select(F.col(names.columns[0]).alias("batter"))
        return join_dimension(recent, chosen, "batter", "left_semi").select("season", "batter", "runs")
    return recent.where(F.col("batter").isin(*sorted(set(names))))


def _pair_totals(deliveries: DataFrame, clean: DataFrame, broadcastable: bool | None = None) -> DataFrame:
    """Per season: pairs, runs, credited wickets and distinct batters over delivery-match pairs."""
    seasons = match_seasons(clean)
    if broadcastable is None:
        broadcastable = small_side(seasons)
    d = deliveries.select(
        "id", "batter", "batsman_run",
        F.when(F.col("dismissal_type").isNotNull() & ~F.col("dismissal_type").isin(*rules.EXCLUDED_DISMISSALS),
               F.col("is_wicket_delivery")).otherwise(F.lit(0)).alias("wickets"),
        F.lit(1).cast("bigint").alias("n"),
    )
    if not broadcastable:
        d = d.groupBy("id", "batter").agg(
            F.sum("batsman_run").alias("batsman_run"), F.sum("wickets").alias("wickets"), F.sum("n").alias("n"))
    pairs = join_dimension(d, seasons, "id", broadcastable=broadcastable)
    return pairs.groupBy("season").agg(
        F.sum("n").cast("bigint").alias("deliveries"),
        F.sum("batsman_run").cast("bigint").alias("runs"),
        F.sum("wickets").cast("bigint").alias("wickets"),
        F.count_distinct("batter").alias("batters"),
    )


def season_control_totals(deliveries: DataFrame, clean: DataFrame, broadcastable: bool | None = None) -> DataFrame:
    """Per season of the cleansed matches: matches, paired deliveries, runs, wickets, batters.

    Pairs only exist for seasons of cleansed matches, so the two per-season tables are
    stacked and summed per season (null season included) instead of joined.
    """
    zero = F.lit(0).cast("bigint")
    per_season = clean.groupBy("season").agg(F.count(F.lit(1)).alias("matches")).select(
        "season", "matches", *[zero.alias(c) for c in ("deliveries", "runs", "wickets", "batters")])
    totals = _pair_totals(deliveries, clean, broadcastable).select(
        "season", zero.alias("matches"), "deliveries", "runs", "wickets", "batters")
    return per_season.unionByName(totals).groupBy("season").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("matches", "deliveries", "runs", "wickets", "batters")])


def approx_distinct_batters(deliveries: DataFrame, clean: DataFrame, rsd: float = 0.01,
                            broadcastable: bool | None = None) -> DataFrame:
    """Estimated distinct batters per season over delivery-match pairs (HyperLogLog++).

    With ``rsd`` 0.01 the estimate is well inside 5% of the exact count; small counts are
    exact because the sketch starts sparse.
    """
    seasons = match_seasons(clean)
    if broadcastable is None:
        broadcastable = small_side(seasons)
    d = deliveries.select("id", "batter")
    if not broadcastable:
        d = d.distinct()
    pairs = join_dimension(d, seasons, "id", broadcastable=broadcastable)
    return pairs.groupBy("season").agg(F.approx_count_distinct("batter", rsd).cast("bigint").alias("batters"))


def season_run_percentiles(batting: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of seasonal runs per batter, per season.

    Each value is an actual runs value whose rank is within 1/accuracy of the row count of
    the exact nearest rank.
    """
    q = F.percentile_approx("runs", [0.5, 0.9, 0.99], accuracy)
    return (
        batting.where(F.col("season").isNotNull())
        .groupBy("season").agg(q.alias("q"))
        .select("season", *[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])
    )
