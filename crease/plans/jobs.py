"""One job per question the library answers, each a function of (spark, data_dir).

``data_dir`` holds the input tables as ``<name>.parquet``: ``match_rows`` and ``ball_rows``
(raw snapshot of all history), ``team_aliases`` (franchise naming rules) and
``landing_files`` (files as they land for ingest). Each job returns a DataFrame; jobs that
also write (lake, warehouse, stream state) put their output under a fresh folder of the
session's storage root (see ``crease.config``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.config import reusable, run_dir, storage_root
from crease.operators import cleansing, forecasts, joins, lineups, quality, ratings, reports, scorecards, sql, stats
from crease.plans import ingest, publish
from crease.schemas import CLEAN_MATCH, DELIVERY
from crease.sources import landing, typed
from crease.sources.lake import read_lake_or_empty, save_named_table
from crease.sources.tables import BALL_ROWS, LANDING_FILES, MATCH_ROWS, TEAM_ALIASES, read_table, register_views, table_pattern
from crease.streaming import batting as batting_stream
from crease.streaming import scoreboard
from crease.streaming import landing as landing_stream

DEFAULT_SEASON = 2016


def _matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MATCH_ROWS)


def _balls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, BALL_ROWS)


def _aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TEAM_ALIASES)


def _clean_matches(spark, data_dir) -> DataFrame:
    return cleansing.clean_matches(_matches(spark, data_dir), _aliases(spark, data_dir))


def _clean_deliveries(spark, data_dir) -> DataFrame:
    return cleansing.clean_deliveries(_balls(spark, data_dir))


def _matches_fit(spark, data_dir) -> bool:
    """Whether match-side tables may be broadcast.

    Cleansing only removes rows, so the raw match row count bounds every match-side table
    (cleansed rows, (id, season) pairs, per-id verdicts); checking it is a cheap scan of
    one column.
    """
    return joins.small_side(_matches(spark, data_dir).select("id"))


# Cleansing -------------------------------------------------------------------------------

def clean_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, canonically named matches with known teams and a known winner."""
    return _clean_matches(spark, data_dir)


def clean_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries holding all ten required fields."""
    return _clean_deliveries(spark, data_dir)


def cleansing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before and after cleansing for matches and deliveries."""
    return cleansing.cleansing_audit(_matches(spark, data_dir), _aliases(spark, data_dir), _balls(spark, data_dir))


def canonicalize_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw matches with franchise names folded in every text column; no row dropped."""
    return cleansing.canonicalize_teams(_matches(spark, data_dir), _aliases(spark, data_dir))


def keep_known_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw matches (names folded) whose four team fields are all canonical teams."""
    aliases = _aliases(spark, data_dir)
    return cleansing.keep_known_teams(cleansing.canonicalize_teams(_matches(spark, data_dir), aliases), aliases)


def rejected_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw matches dropped by cleansing, with the first offending team field."""
    return cleansing.rejected_matches(_matches(spark, data_dir), _aliases(spark, data_dir))


def rejected_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw deliveries dropped by cleansing, with the required fields they lack."""
    return cleansing.rejected_deliveries(_balls(spark, data_dir))


def season_label_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw season labels, their season year and row counts."""
    return cleansing.season_label_map(_matches(spark, data_dir))


def result_label_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw result labels, their code and row counts."""
    return cleansing.result_label_map(_matches(spark, data_dir))


def match_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per roster entry of each cleansed match."""
    return cleansing.match_rosters(_clean_matches(spark, data_dir))


# Joins -----------------------------------------------------------------------------------

def deliveries_with_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleansed delivery paired with the season of each cleansed match of its id."""
    return joins.deliveries_with_season(_clean_deliveries(spark, data_dir), _clean_matches(spark, data_dir),
                                       _matches_fit(spark, data_dir))


def season_deliveries_join(spark: SparkSession, data_dir: str, season: int = DEFAULT_SEASON) -> DataFrame:
    """Delivery-match pairs of one season."""
    return joins.season_deliveries_join(_clean_deliveries(spark, data_dir), _clean_matches(spark, data_dir), season,
                                       _matches_fit(spark, data_dir))


def season_deliveries_semi(spark: SparkSession, data_dir: str, season: int = DEFAULT_SEASON) -> DataFrame:
    """Cleansed deliveries of one season, each once."""
    return joins.season_deliveries_semi(_clean_deliveries(spark, data_dir), _clean_matches(spark, data_dir), season,
                                       _matches_fit(spark, data_dir))


def season_delivery_count(spark: SparkSession, data_dir: str, season: int = DEFAULT_SEASON) -> DataFrame:
    """Number of cleansed deliveries of one season, each once."""
    return joins.season_delivery_count(_clean_deliveries(spark, data_dir), _clean_matches(spark, data_dir), season,
                                      _matches_fit(spark, data_dir))


def season_delivery_count_join(spark: SparkSession, data_dir: str, season: int = DEFAULT_SEASON) -> DataFrame:
    """Number of delivery-match pairs of one season."""
    return joins.season_delivery_count_join(
        _clean_deliveries(spark, data_dir), _clean_matches(spark, data_dir), season, _matches_fit(spark, data_dir))


# Statistics ------------------------------------------------------------------------------

def slot_season_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team records per slot and season, both slots kept apart."""
    return stats.slot_season_records(_clean_matches(spark, data_dir))


DATABASE = "crease"


def _saved(df: DataFrame, name: str, database: str) -> DataFrame:
    """Replace the named table by these rows and read them from it."""
    spark = df.sparkSession
    save_named_table(df, database, name, _tables_dir(spark, database))
    return spark.table(f"`{database}`.`{name}`")


def _tables_dir(spark: SparkSession, database: str) -> str:
    return f"{storage_root(spark)}/crease/databases/{database}"


def team_season_stats(spark: SparkSession, data_dir: str, database: str = DATABASE) -> DataFrame:
    """Matches played and won per team and season; replaces table teams_stats of ``database``."""
    table = _saved(_team_records(spark, data_dir), "teams_stats", database)
    return table.orderBy(F.asc_nulls_first("season"), F.asc("team"))


def batting_season_stats(spark: SparkSession, data_dir: str, database: str = DATABASE) -> DataFrame:
    """Runs per batter and season, leaders first; replaces table batting_stats of ``database``."""
    return stats.leaderboard(_saved(_batting(spark, data_dir), "batting_stats", database), "runs", "batter")


def bowling_season_stats(spark: SparkSession, data_dir: str, database: str = DATABASE) -> DataFrame:
    """Wickets per bowler and season excluding run outs, leaders first; replaces table bowling_stats of ``database``."""
    return stats.leaderboard(_saved(_bowling(spark, data_dir), "bowling_stats", database), "wickets", "bowler")


def season_honours(spark: SparkSession, data_dir: str, database: str = "crease_honours") -> DataFrame:
    """Save the five warehouse tables by name in ``database`` and read from them who led each season."""
    publish.publish(_clean_matches(spark, data_dir), _clean_deliveries(spark, data_dir), _tables_dir(spark, database), database=database)
    return publish.season_honours(spark, database)


def team1_season_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches played and won per (team1, season), the first slot's half of the team records."""
    return stats.slot_record(_clean_matches(spark, data_dir), "team1")


def team2_season_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches played and won per (team2, season), the second slot's half of the team records."""
    return stats.slot_record(_clean_matches(spark, data_dir), "team2")


def exclude_run_outs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery-match pairs whose dismissal is credited to the bowler (the input of bowling figures)."""
    return stats.credited_wickets(joins.deliveries_with_season(
        _clean_deliveries(spark, data_dir), _clean_matches(spark, data_dir), _matches_fit(spark, data_dir)))


def filter_season(spark: SparkSession, data_dir: str, season: int = DEFAULT_SEASON) -> DataFrame:
    """Cleansed matches of one season."""
    return _clean_matches(spark, data_dir).where(F.col("season") == F.lit(int(season)))


# Reports ---------------------------------------------------------------------------------

def matches_per_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansed matches per venue."""
    return reports.matches_per_venue(_clean_matches(spark, data_dir))


def venue_season_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansed matches per venue and season."""
    return reports.venue_season_matches(_clean_matches(spark, data_dir))


def result_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of matches per recoded result."""
    return reports.result_share(_clean_matches(spark, data_dir))


def team_all_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches played and won per team over all seasons."""
    return stats.team_all_time(stats.team_season_stats(_clean_matches(spark, data_dir)))


def _batting(spark, data_dir) -> DataFrame:
    return stats.batting_stats(_clean_deliveries(spark, data_dir), _clean_matches(spark, data_dir),
                               _matches_fit(spark, data_dir))


def _bowling(spark, data_dir) -> DataFrame:
    return stats.bowling_stats(_clean_deliveries(spark, data_dir), _clean_matches(spark, data_dir),
                               broadcastable=_matches_fit(spark, data_dir))


def _team_records(spark, data_dir) -> DataFrame:
    return stats.team_records(_clean_matches(spark, data_dir))


def _stored_batting(spark, data_dir) -> DataFrame:
    """Batting statistics materialized once, so questions that read them twice scan deliveries once."""
    return reusable(_batting(spark, data_dir))


def recent_batting(spark: SparkSession, data_dir: str, years: int = 10) -> DataFrame:
    """Seasonal runs per batter over the last ten seasons in the data."""
    return reports.recent_batting(_stored_batting(spark, data_dir), years)


def top_batters(spark: SparkSession, data_dir: str, k: int = 5, years: int = 10) -> DataFrame:
    """The k leading run scorers over the recent period."""
    return reports.top_batters(reports.recent_batting(_stored_batting(spark, data_dir), years), k)


def selected_batters(spark: SparkSession, data_dir: str, names=None, k: int = 5, years: int = 10) -> DataFrame:
    """Recent seasonal runs of chosen batters (default: the top k)."""
    return reports.selected_batters(reports.recent_batting(_stored_batting(spark, data_dir), years), names, k)


def season_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-season control totals for reconciling published statistics."""
    return reports.season_control_totals(_clean_deliveries(spark, data_dir), _clean_matches(spark, data_dir),
                                         _matches_fit(spark, data_dir))


def approx_distinct_batters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct batters per season."""
    return reports.approx_distinct_batters(_clean_deliveries(spark, data_dir), _clean_matches(spark, data_dir),
                                           broadcastable=_matches_fit(spark, data_dir))


def season_run_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of seasonal runs per batter, per season."""
    return reports.season_run_percentiles(_batting(spark, data_dir))


def match_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batting scorecard of every innings."""
    return scorecards.match_scorecards(_clean_deliveries(spark, data_dir))


def season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The league table of every season."""
    return scorecards.season_standings(_clean_deliveries(spark, data_dir), _clean_matches(spark, data_dir), _aliases(spark, data_dir))


def player_season_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batting and bowling figures of every player in each season."""
    return scorecards.player_season_figures(_clean_deliveries(spark, data_dir), _clean_matches(spark, data_dir), _matches_fit(spark, data_dir))


def batter_bowler_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each batter fared against each bowler."""
    return scorecards.batter_bowler_matchups(_clean_deliveries(spark, data_dir), _clean_matches(spark, data_dir), _matches_fit(spark, data_dir))


def player_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """What players added to the totals their innings could expect, by season."""
    return scorecards.player_impact(_clean_deliveries(spark, data_dir), _clean_matches(spark, data_dir))


def opponent_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batters and bowlers by runs per ball, the opponents they faced allowed for."""
    return ratings.opponent_adjusted_ratings(
        ratings.meetings(_clean_deliveries(spark, data_dir), _clean_matches(spark, data_dir), _matches_fit(spark, data_dir)))


def innings_score_forecast(spark: SparkSession, data_dir: str, season: int | None = None) -> DataFrame:
    """Forecast totals of the first innings of one season (default: the latest), after each over."""
    return forecasts.innings_score_forecast(_clean_deliveries(spark, data_dir), _clean_matches(spark, data_dir), season)


def chase_win_chances(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance of every chase after each of its overs."""
    return forecasts.chase_win_chances(_clean_deliveries(spark, data_dir), _clean_matches(spark, data_dir))


def winning_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of players who often stood in one line-up, and how often they won."""
    return lineups.winning_combinations(lineups.line_ups(_clean_matches(spark, data_dir)))


# Data quality ----------------------------------------------------------------------------

def duplicate_match_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated match ids: copies and distinct versions."""
    return quality.duplicate_match_ids(_matches(spark, data_dir))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extra identical delivery rows per match id."""
    return quality.duplicate_deliveries(_balls(spark, data_dir))


def orphan_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansed deliveries whose match id has no cleansed match."""
    return quality.orphan_deliveries(_clean_deliveries(spark, data_dir), _matches(spark, data_dir),
                                     _aliases(spark, data_dir), _matches_fit(spark, data_dir))


def delivery_domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw deliveries breaking documented value domains, one row per broken rule."""
    return quality.delivery_domain_violations(_balls(spark, data_dir))


def unknown_team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team-name texts the naming rules do not know."""
    return quality.unknown_team_names(_matches(spark, data_dir), _aliases(spark, data_dir))


# SQL -------------------------------------------------------------------------------------

SEASON_SUMMARY_SQL = """
SELECT m.season,
       count(DISTINCT m.id) AS matches,
       CAST(coalesce(sum(d.balls), 0) AS BIGINT) AS deliveries,
       CAST(coalesce(sum(d.runs), 0) AS BIGINT) AS runs
FROM matches m
LEFT JOIN (SELECT id, count(*) AS balls, sum(batsman_run) AS runs FROM deliveries GROUP BY id) d ON d.id = m.id
GROUP BY m.season
"""


# Reference SQL (DuckDB-compatible, over the raw input tables): the same summary over views
# built by the cleansing rules.
SEASON_SUMMARY_OVER_VIEWS_SQL = (
    f"WITH matches AS ({sql.CLEAN_MATCHES_SQL}), deliveries AS ({sql.CLEAN_DELIVERIES_SQL})"
    + SEASON_SUMMARY_SQL
)


# Reference SQL (DuckDB-compatible, over the raw input tables): the leaders of each season, without named tables.
SEASON_LEADERS_OVER_INPUTS_SQL = (
    f"WITH ts AS ({sql.TEAM_SEASON_STATS_SQL}), bs AS ({sql.BATTING_SEASON_STATS_SQL}), ws AS ({sql.BOWLING_SEASON_STATS_SQL})"
    f" SELECT * FROM ({publish.SEASON_LEADERS_SQL.format(batting='bs', bowling='ws', teams='ts')})"
)


def sql_over_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register views ``matches`` and ``deliveries`` and run a season summary in SQL over them."""
    register_views(_clean_matches(spark, data_dir), _clean_deliveries(spark, data_dir))
    return spark.sql(SEASON_SUMMARY_SQL)


# Landed files ----------------------------------------------------------------------------

def _landing(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, LANDING_FILES)


def _decode_partitions(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def landing_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed file with its record count and the reason it cannot be loaded, if any."""
    return landing.landing_file_validation(_landing(spark, data_dir), _decode_partitions(spark))


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw match rows of the valid plain-CSV match files."""
    return landing.csv_scan(_landing(spark, data_dir), _decode_partitions(spark))


def zip_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw deliveries of the valid zipped ball files."""
    return landing.zip_csv_scan(_landing(spark, data_dir), _decode_partitions(spark))


def ingest_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every landed file into a fresh lake folder and report each file's outcome."""
    return ingest.ingest(_landing(spark, data_dir), _aliases(spark, data_dir), run_dir(spark, "lake"),
                         _decode_partitions(spark))


def landed_csv_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of every readable landed file, with inferred types; files without a fixed layout are stored so typed."""
    records = reusable(landing.split_records(_landing(spark, data_dir), _decode_partitions(spark)))
    columns = reusable(typed.column_types(records))
    typed.store_typed(records, columns, run_dir(spark, "typed_files"))
    return columns


def upsert_landed_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge landed matches by id into a fresh current-matches table; its rows after the merge."""
    return ingest.merge_into(run_dir(spark, "current_matches"), _landing(spark, data_dir),
                             _aliases(spark, data_dir), _decode_partitions(spark))


# Warehouse -------------------------------------------------------------------------------

def publish_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check and write the five warehouse tables to a fresh folder; rows written per table."""
    return publish.publish(_clean_matches(spark, data_dir), _clean_deliveries(spark, data_dir),
                           run_dir(spark, "warehouse"))


def publish_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five checks run before statistics are published."""
    clean = _clean_matches(spark, data_dir)
    deliveries = _clean_deliveries(spark, data_dir)
    fit = _matches_fit(spark, data_dir)
    return publish.reconciliation(clean, deliveries, stats.team_season_stats(clean),
                                  stats.batting_stats(deliveries, clean, fit), fit)


def refresh_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace lake and warehouse (fresh folders) from the snapshot; the cleansing audit."""
    root = run_dir(spark, "refresh")
    return publish.refresh(_matches(spark, data_dir), _balls(spark, data_dir), _aliases(spark, data_dir),
                           f"{root}/lake", f"{root}/warehouse")


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files taken through a fresh lake and warehouse to the figures behind the dashboards."""
    return ingest.refresh_dashboards(_landing(spark, data_dir), _aliases(spark, data_dir), run_dir(spark, "dashboards"), _decode_partitions(spark))


def lake_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansed matches stored season-partitioned in a fresh lake folder and read back."""
    return publish.lake_round_trip(_clean_matches(spark, data_dir), run_dir(spark, "lake_matches"))


# Streams ---------------------------------------------------------------------------------

def streaming_batting_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batting runs per season kept by a stream over ball_rows; the result after it drains."""
    root = run_dir(spark, "batting_stream")
    stream = batting_stream.delivery_stream(spark, table_pattern(data_dir, BALL_ROWS))
    query = batting_stream.run_batting_totals(stream, _clean_matches(spark, data_dir), f"{root}/result",
                                              f"{root}/checkpoint")
    query.awaitTermination()
    return batting_stream.read_batting_totals(spark, f"{root}/result")


def live_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all innings kept by a stream over ball_rows; the result after it drains."""
    root = run_dir(spark, "scoreboard")
    stream = batting_stream.delivery_stream(spark, table_pattern(data_dir, BALL_ROWS))
    scoreboard.run_scoreboard(stream, root, f"{root}/checkpoint").awaitTermination()
    return scoreboard.read_scores(spark, root)


def landing_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files ingested by a stream into a fresh lake; the per-file outcome after it drains."""
    root = run_dir(spark, "landing_stream")
    stream = landing_stream.landing_stream(spark, table_pattern(data_dir, LANDING_FILES))
    query = landing_stream.run_landing_ingest(stream, _aliases(spark, data_dir), f"{root}/lake",
                                              f"{root}/checkpoint")
    query.awaitTermination()
    return landing_stream.read_outcome(spark, f"{root}/lake")


def incremental_season_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasons touched by files landed in the last 7 days, with the number of files each.

    Runs the whole cycle in a fresh folder: files up to the cutoff are ingested and
    published, then the newer files are ingested and only the seasons they touch are
    republished.
    """
    root = run_dir(spark, "incremental")
    files, aliases, parts = _landing(spark, data_dir), _aliases(spark, data_dir), _decode_partitions(spark)
    cutoff = files.agg(F.max("arrived_at") - F.expr("INTERVAL 7 DAYS")).first()[0]
    earlier = files.where(F.col("arrived_at") <= F.lit(cutoff))
    ingest.ingest(earlier, aliases, f"{root}/lake", parts)
    publish.publish(read_lake_or_empty(spark, f"{root}/lake/{ingest.LAKE_MATCHES}", CLEAN_MATCH),
                    read_lake_or_empty(spark, f"{root}/lake/{ingest.LAKE_DELIVERIES}", DELIVERY),
                    f"{root}/warehouse")
    return ingest.incremental_republish(files, aliases, f"{root}/lake", f"{root}/warehouse", cutoff, parts)
