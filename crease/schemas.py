"""Schemas of raw inputs, cleansed datasets and published tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S, _L, _D = T.StringType(), T.LongType(), T.DoubleType()

MATCH_COLUMNS = (
    "id", "city", "date", "season", "match_number", "team1", "team2", "venue",
    "toss_winner", "toss_decision", "superover", "winning_team", "won_by", "margin",
    "method", "player_of_the_match", "team1_players", "team2_players", "umpire1", "umpire2",
)

DELIVERY_COLUMNS = (
    "id", "innings", "overs", "ball_number", "batter", "bowler", "non_striker",
    "extra_type", "batsman_run", "extras_run", "total_run", "non_boundary",
    "is_wicket_delivery", "player_out", "dismissal_type", "fielders_involved", "batting_team",
)


def _struct(columns, types) -> T.StructType:
    return T.StructType([T.StructField(c, types.get(c, _S), True) for c in columns])


# Raw match rows as read from a source: every cell text except id and margin.
RAW_MATCH = _struct(MATCH_COLUMNS, {"id": _L, "margin": _D})

# Cleansed matches.
CLEAN_MATCH = _struct(
    MATCH_COLUMNS,
    {
        "id": _L,
        "date": T.TimestampNTZType(),
        "season": _L,
        "margin": _L,
        "team1_players": T.ArrayType(_S),
        "team2_players": T.ArrayType(_S),
    },
)

_DELIVERY_LONGS = (
    "id", "innings", "overs", "ball_number", "batsman_run", "extras_run", "total_run",
    "non_boundary", "is_wicket_delivery",
)

# Deliveries, raw and cleansed alike.
DELIVERY = _struct(DELIVERY_COLUMNS, {c: _L for c in _DELIVERY_LONGS})

DELIVERY_LONG_COLUMNS = _DELIVERY_LONGS

TEAM_STATS = T.StructType([
    T.StructField("team", _S), T.StructField("season", _L),
    T.StructField("matches_played", _L), T.StructField("matches_won", _L),
])
BATTING_STATS = T.StructType([
    T.StructField("season", _L), T.StructField("batter", _S), T.StructField("runs", _L),
])
BOWLING_STATS = T.StructType([
    T.StructField("season", _L), T.StructField("bowler", _S), T.StructField("wickets", _L),
])

AUDIT = T.StructType([
    T.StructField("dataset", _S), T.StructField("rows_before", _L), T.StructField("rows_after", _L),
])


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns in its order, cast to its types.

    Used after reads that may move or narrow columns (a partition column comes back last
    and as the narrowest fitting type when read by path).
    """
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
