"""Publishing the warehouse tables, refreshing from a snapshot, and reconciliation checks.

Warehouse tables (under one folder, one sub-folder per table):

* ``matches``: cleansed matches, partitioned by season
* ``scores``: cleansed deliveries
* ``teams_stats``: matches played and won per team and season
* ``batting_stats``: runs per batter and season, partitioned by season
* ``bowling_stats``: wickets per bowler and season

Every publish replaces whole tables (seasons absent from the input disappear). Statistics
are checked against the cleansed inputs first and nothing is written when a check fails.
Row counts are observed during the writes themselves, so no table is scanned twice for them.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from crease.config import reusable
from crease.operators import cleansing, reports, sql, stats
from crease.operators.joins import join_dimension, small_side
from crease.schemas import (
    AUDIT, BATTING_STATS, BOWLING_STATS, CLEAN_MATCH, DELIVERY, TEAM_STATS, conform,
)
from crease.sources.lake import (
    empty_partitions, read_lake, read_table_at, replace_partitions, save_named_table, write_bucketed, write_lake, write_table,
)

TABLES = {
    "matches": (CLEAN_MATCH, ("season",)),
    "scores": (DELIVERY, ()),
    "teams_stats": (TEAM_STATS, ()),
    "batting_stats": (BATTING_STATS, ("season",)),
    "bowling_stats": (BOWLING_STATS, ()),
}

CHECKS = ("played_twice_matches", "won_within_played", "slots_resum", "runs_total", "semi_le_join")


# Reference SQL (DuckDB-compatible, over match_rows, ball_rows and team_aliases): the rows each
# published table receives, and the reconciliation verdicts on correct inputs.
PUBLISHED_TABLE_ROWS_SQL = f"""
WITH cm AS ({sql.CLEAN_MATCHES_SQL}), cd AS ({sql.CLEAN_DELIVERIES_SQL}),
ts AS ({sql.TEAM_SEASON_STATS_SQL}), bs AS ({sql.BATTING_SEASON_STATS_SQL}), ws AS ({sql.BOWLING_SEASON_STATS_SQL})
SELECT 'matches' AS table_name, (SELECT count(*) FROM cm) AS rows
UNION ALL SELECT 'scores', (SELECT count(*) FROM cd)
UNION ALL SELECT 'teams_stats', (SELECT count(*) FROM ts)
UNION ALL SELECT 'batting_stats', (SELECT count(*) FROM bs)
UNION ALL SELECT 'bowling_stats', (SELECT count(*) FROM ws)
"""

RECONCILIATION_CHECKS_SQL = """
SELECT 'played_twice_matches' AS check_name, true AS ok
UNION ALL SELECT 'won_within_played', true
UNION ALL SELECT 'slots_resum', true
UNION ALL SELECT 'runs_total', true
UNION ALL SELECT 'semi_le_join', true
"""


class PublicationWithheld(RuntimeError):
    """A reconciliation check failed, so the statistics were not published."""


def _check(df: DataFrame, name: str, ok) -> DataFrame:
    return df.agg(ok.alias("ok")).select(F.lit(name).alias("check_name"), F.coalesce("ok", F.lit(False)).alias("ok"))


def reconciliation(clean_matches: DataFrame, clean_deliveries: DataFrame, team_stats: DataFrame,
                   batting: DataFrame, broadcastable: bool | None = None) -> DataFrame:
    """Five checks that published statistics agree with the cleansed inputs (ok true when they do).

    Each check recomputes its figure along an independent path: totals of deliveries come
    from per-match counts times the number of cleansed rows of that match, not from the
    statistics being checked.
    """
    matches_total = clean_matches.agg(F.count(F.lit(1))).scalar()
    played = _check(team_stats, "played_twice_matches",
                    F.coalesce(F.sum("matches_played"), F.lit(0)) == 2 * matches_total)
    within = _check(team_stats, "won_within_played", F.count_if(F.col("matches_won") > F.col("matches_played")) == 0)

    resummed = stats.slot_season_records(clean_matches).groupBy("team", "season").agg(
        F.sum("matches_played").alias("p"), F.sum("matches_won").alias("w"))
    t = team_stats.select(F.col("team").alias("t_team"), F.col("season").alias("t_season"),
                          "matches_played", "matches_won")
    both = resummed.join(t, resummed["team"].eqNullSafe(t["t_team"]) & resummed["season"].eqNullSafe(t["t_season"]),
                         "full_outer")
    same = (F.col("p") == F.col("matches_played")) & (F.col("w") == F.col("matches_won"))
    slots = _check(both, "slots_resum", F.count_if(~F.coalesce(same, F.lit(False))) == 0)

    per_id = clean_deliveries.groupBy("id").agg(F.count(F.lit(1)).alias("n"), F.sum("batsman_run").alias("r"))
    per_match_season = clean_matches.groupBy("id", "season").agg(F.count(F.lit(1)).alias("k"))
    pairs = join_dimension(per_id, per_match_season, "id", broadcastable=broadcastable)
    runs_expected = pairs.agg(F.coalesce(F.sum(F.col("r") * F.col("k")), F.lit(0))).scalar()
    runs = _check(batting, "runs_total", F.coalesce(F.sum("runs"), F.lit(0)) == runs_expected)

    per_season = pairs.groupBy("season").agg(F.sum("n").alias("semi"), F.sum(F.col("n") * F.col("k")).alias("pairs"))
    semi = _check(per_season, "semi_le_join", F.count_if(F.col("semi") > F.col("pairs")) == 0)
    return played.unionByName(within).unionByName(slots).unionByName(runs).unionByName(semi)


def _observed_write(df: DataFrame, folder: str, name: str, partition_by: Iterable[str], database: str | None) -> int:
    obs = Observation()
    counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if database:
        save_named_table(counted, database, name, folder)
    else:
        write_table(counted, f"{folder}/{name}", tuple(partition_by))
    return int(obs.get["rows"])


def build_statistics(clean_matches: DataFrame, clean_deliveries: DataFrame,
                     broadcastable: bool | None = None) -> dict[str, DataFrame]:
    """The three statistics tables, each materialized once for checking and writing."""
    return {
        "teams_stats": reusable(stats.team_season_stats(clean_matches)),
        "batting_stats": reusable(stats.batting_stats(clean_deliveries, clean_matches, broadcastable)),
        "bowling_stats": reusable(stats.bowling_stats(clean_deliveries, clean_matches,
                                                      broadcastable=broadcastable)),
    }


def publish(clean_matches: DataFrame, clean_deliveries: DataFrame, warehouse_dir: str,
            verify: bool = True, stored: bool = False, database: str | None = None) -> DataFrame:
    """Check and write the five warehouse tables; returns (table_name, rows) per table written.

    With ``database`` they are also tables of that database, found by name in SQL and replaced by the next
    publication; their rows are then clustered by season, not partitioned.

    Cleansed matches (the small side) are materialized once (unless ``stored`` says they are
    already a stored table) and size-checked once; every statistic and check reads that copy,
    and deliveries are read column-pruned per use.
    """
    spark = clean_matches.sparkSession
    if not stored:
        clean_matches = reusable(clean_matches)
    fit = small_side(clean_matches.select("id"))
    tables = build_statistics(clean_matches, clean_deliveries, fit)
    if verify:
        failed = [r.check_name for r in reconciliation(
            clean_matches, clean_deliveries, tables["teams_stats"], tables["batting_stats"], fit).collect()
            if not r.ok]
        if failed:
            raise PublicationWithheld(f"reconciliation failed: {', '.join(failed)}")
    tables = {"matches": clean_matches, "scores": clean_deliveries, **tables}
    root = warehouse_dir.rstrip("/")
    written = []
    for name, (schema, partition_by) in TABLES.items():
        rows = _observed_write(conform(tables[name], schema), root, name, partition_by, database)
        written.append((name, rows))
    return spark.createDataFrame(written, "table_name string, rows bigint")


def read_published(spark: SparkSession, warehouse_dir: str, name: str) -> DataFrame:
    """A published table with its declared column order and types."""
    schema, _ = TABLES[name]
    return read_table_at(spark, f"{warehouse_dir.rstrip('/')}/{name}", schema)


SEASON_LEADERS_SQL = """
WITH figures AS (
    SELECT season, 'runs' AS honour, batter AS holder, runs AS value FROM {batting}
    UNION ALL SELECT season, 'wickets', bowler, wickets FROM {bowling}
    UNION ALL SELECT season, 'wins', team, matches_won FROM {teams}
), best AS (
    SELECT season, honour, max(value) AS value FROM figures GROUP BY season, honour
)
SELECT f.season, f.honour, f.holder, f.value
FROM figures f JOIN best b ON f.season IS NOT DISTINCT FROM b.season AND f.honour = b.honour AND f.value = b.value
"""


def season_honours(spark: SparkSession, database: str) -> DataFrame:
    """Who led each season in runs, wickets and wins, from the named tables of ``database``; ties share an honour."""
    return spark.sql(SEASON_LEADERS_SQL.format(
        batting=f"`{database}`.batting_stats", bowling=f"`{database}`.bowling_stats", teams=f"`{database}`.teams_stats"))


def refresh(raw_matches: DataFrame, raw_deliveries: DataFrame, aliases: DataFrame,
            lake_dir: str, warehouse_dir: str, buckets: int | None = None,
            database: str | None = None) -> DataFrame:
    """Replace lake and warehouse from one complete snapshot; returns the cleansing audit.

    Each lake write counts its input and output rows in the same pass (observed metrics).
    The warehouse is then published from the lake just written. Every write replaces
    whole datasets, so a rerun, or a rerun after a stop at any point, ends in the same state.

    With ``buckets``, both lake datasets are also catalog tables ``<database>.lake_matches``
    and ``<database>.lake_deliveries`` bucketed by match id, so publishing joins them without
    a shuffle even when the match side is too large to broadcast.
    """
    spark = raw_matches.sparkSession
    lake = lake_dir.rstrip("/")
    m_before, m_after, d_before, d_after = Observation(), Observation(), Observation(), Observation()
    count = F.count(F.lit(1)).alias("rows")

    matches = cleansing.clean_matches(raw_matches.observe(m_before, count), aliases).observe(m_after, count)
    deliveries = cleansing.clean_deliveries(raw_deliveries.observe(d_before, count)).observe(d_after, count)
    if buckets:
        db = database or "default"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
        write_bucketed(matches, f"{db}.lake_matches", f"{lake}/matches", buckets, partition_by=["season"])
        write_bucketed(deliveries, f"{db}.lake_deliveries", f"{lake}/deliveries", buckets)
        lake_matches = conform(spark.table(f"{db}.lake_matches"), CLEAN_MATCH)
        lake_deliveries = conform(spark.table(f"{db}.lake_deliveries"), DELIVERY)
    else:
        write_lake(matches, f"{lake}/matches", ["season"])
        write_lake(deliveries, f"{lake}/deliveries")
        lake_matches = read_lake(spark, f"{lake}/matches", CLEAN_MATCH)
        lake_deliveries = read_lake(spark, f"{lake}/deliveries", DELIVERY)

    publish(lake_matches, lake_deliveries, warehouse_dir, stored=True)
    audit = [
        ("matches", int(m_before.get["rows"]), int(m_after.get["rows"])),
        ("deliveries", int(d_before.get["rows"]), int(d_after.get["rows"])),
    ]
    return spark.createDataFrame(audit, AUDIT)


def dashboard_figures(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """The figures behind the dashboards, from the published tables: one row per report, row of it and measure.

    ``item`` is the venue, result, team or batter; ``season`` is null in reports that have none.
    """
    matches, teams, batting = (read_published(spark, warehouse_dir, t) for t in ("matches", "teams_stats", "batting_stats"))
    recent = reports.recent_batting(batting)
    found = {
        "matches_per_venue": (reports.matches_per_venue(matches), "venue"),
        "result_share": (reports.result_share(matches), "won_by"),
        "team_all_time": (stats.team_all_time(teams), "team"),
        "recent_batting": (recent, "batter"),
        "top_batters": (reports.top_batters(recent), "batter"),
    }

    def rows(name: str, report: DataFrame, item: str) -> DataFrame:
        season = F.col("season") if "season" in report.columns else F.lit(None)
        measures = [F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in report.columns if c not in ("season", item)]
        return report.select(F.lit(name).alias("report"), F.col(item).alias("item"), season.cast("bigint").alias("season"), F.inline(F.array(*measures)))

    return reduce(DataFrame.unionByName, [rows(name, *report) for name, report in found.items()])


def lake_round_trip(clean_matches: DataFrame, path: str) -> DataFrame:
    """Store cleansed matches as gzip Parquet partitioned by season and read them back.

    Read by path, the partition column comes back last and as a narrower integer; the read
    restores the declared order and types.
    """
    write_lake(clean_matches, path, ["season"])
    return read_lake(clean_matches.sparkSession, path, CLEAN_MATCH)


def republish_seasons(clean_matches: DataFrame, clean_deliveries: DataFrame, seasons: DataFrame,
                      warehouse_dir: str) -> None:
    """Bring the five warehouse tables up to date after a change that concerns only ``seasons``.

    ``matches`` and ``batting_stats`` get new partitions for these seasons, or none where nothing is left;
    ``teams_stats`` and ``bowling_stats`` keep their other seasons' rows; ``scores``, which has no season, is
    replaced. Inputs hold all valid data, so the result equals a full publish.
    """
    spark = clean_matches.sparkSession
    root = warehouse_dir.rstrip("/")
    touched = reusable(seasons.select(F.col("season").alias("touched")).distinct())
    if touched.isEmpty():
        return
    fit = small_side(touched)

    def in_touched(df: DataFrame, how: str) -> DataFrame:
        on = df["season"].eqNullSafe(touched["touched"])
        picked = df.join(F.broadcast(touched) if fit else touched, on, how)
        return picked.select(*df.columns)

    m = reusable(in_touched(clean_matches, "left_semi"))
    for name, fresh in (("matches", m), ("batting_stats", reusable(stats.batting_stats(clean_deliveries, m)))):
        schema, _ = TABLES[name]
        replace_partitions(conform(fresh, schema), f"{root}/{name}", ["season"], compression="snappy")
        gone = touched.join(fresh, touched["touched"].eqNullSafe(fresh["season"]), "left_anti")
        empty_partitions(spark, f"{root}/{name}", "season", [row.touched for row in gone.toLocalIterator()], schema)
    for name, fresh in (("teams_stats", stats.team_records(m)), ("bowling_stats", stats.bowling_stats(clean_deliveries, m))):
        schema, _ = TABLES[name]
        kept = in_touched(read_published(spark, root, name), "left_anti")
        merged = reusable(conform(kept, schema).unionByName(conform(fresh, schema)))
        write_table(merged, f"{root}/{name}")
    write_table(conform(clean_deliveries, DELIVERY), f"{root}/scores")
