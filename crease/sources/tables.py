"""Reads of the input tables and SQL views over cleansed data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MATCH_ROWS = "match_rows"
BALL_ROWS = "ball_rows"
TEAM_ALIASES = "team_aliases"
LANDING_FILES = "landing_files"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_pattern(data_dir: str, name: str) -> str:
    """A pattern that matches only this table. Streams accept it whether the table is one file or a folder of part files."""
    return f"{data_dir.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet input table ``<data_dir>/<name>.parquet`` with its stored schema."""
    return spark.read.parquet(table_path(data_dir, name))


def register_views(matches: DataFrame, deliveries: DataFrame,
                   match_view: str = "matches", delivery_view: str = "deliveries") -> None:
    """Expose cleansed matches and deliveries as temporary views for ad-hoc SQL."""
    matches.createOrReplaceTempView(match_view)
    deliveries.createOrReplaceTempView(delivery_view)
