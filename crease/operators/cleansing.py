"""Cleansing of raw matches and deliveries.

Matches: typed columns (day, season year, whole margin, roster arrays), recoded results,
franchise names folded to canonical names in every text column, and only matches whose two
teams, toss winner and winner are all known canonical teams kept. Deliveries: balls lacking
a required field dropped, nothing recoded. All steps are narrow (no shuffle), unless the alias
table is too large to travel with every task; then it is joined.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease import rules
from crease.functions import (
    MAX_ALIAS_RULES,
    canonical_teams,
    is_known_team,
    match_day,
    match_margin,
    replace_whole_cells,
    result_code,
    roster,
    season_year,
    team_alias_map,
)
from crease.operators.joins import has_at_most
from crease.schemas import DELIVERY_COLUMNS, MATCH_COLUMNS

KEPT = "_kept"


def bind_by_position(df: DataFrame, names) -> DataFrame:
    """Name columns by position, ignoring header text; a different width is an error."""
    if len(df.columns) != len(names):
        raise ValueError(f"expected {len(names)} columns, found {len(df.columns)}")
    return df.toDF(*names)


def few_rules(aliases: DataFrame) -> bool:
    """Whether the alias table is small enough to travel as one value instead of being joined."""
    return has_at_most(aliases, MAX_ALIAS_RULES)


def canonicalize_teams(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Fold raw franchise names to canonical names in every string match column (whole cells only)."""
    if few_rules(aliases):
        return replace_whole_cells(raw, team_alias_map(aliases), MATCH_COLUMNS)
    folded = raw
    for c in (f.name for f in raw.schema.fields if f.name in MATCH_COLUMNS and f.dataType.simpleString() == "string"):
        names = aliases.select(F.col("raw_name").alias(c), F.col("canonical").alias("_canonical"))
        folded = folded.join(names, c, "left").withColumn(c, F.coalesce("_canonical", c)).drop("_canonical")
    return folded.select(raw.columns)


def flag_known_teams(df: DataFrame, aliases: DataFrame, fields=rules.TEAM_FIELDS) -> DataFrame:
    """``df`` plus a boolean ``_kept`` column: whether all ``fields`` hold canonical names."""
    if few_rules(aliases):
        names = canonical_teams(aliases)
        return df.withColumn(KEPT, reduce(and_, [is_known_team(F.col(c), names) for c in fields]))
    flagged = df.withColumn(KEPT, F.lit(True))
    for c in fields:
        names = aliases.select(F.col("canonical").alias(c)).distinct().withColumn("_known", F.lit(True))
        flagged = flagged.join(names, c, "left").withColumn(KEPT, F.col(KEPT) & F.col("_known").isNotNull()).drop("_known")
    return flagged.select(*df.columns, KEPT)


def keep_known_teams(canonical: DataFrame, aliases: DataFrame) -> DataFrame:
    """Keep rows whose team1, team2, toss_winner and winning_team are all canonical names."""
    return flag_known_teams(canonical, aliases).where(F.col(KEPT)).drop(KEPT)


def typed_matches(raw: DataFrame) -> DataFrame:
    """Raw match rows with typed day, season year, result code, whole margin and rosters.

    Columns beyond the 20 match columns (such as a record's file id) follow them unchanged.
    """
    extras = [c for c in raw.columns if c not in MATCH_COLUMNS]
    return raw.withColumns({
        "date": match_day(F.col("date")),
        "season": season_year(F.col("season")),
        "won_by": result_code(F.col("won_by")),
        "margin": match_margin(F.col("margin")),
        "team1_players": roster(F.col("team1_players")),
        "team2_players": roster(F.col("team2_players")),
    }).select(*MATCH_COLUMNS, *extras)


def flag_matches(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Typed, canonically named matches plus a boolean ``_kept`` column (cleansing verdict)."""
    canonical = canonicalize_teams(typed_matches(raw), aliases)
    return flag_known_teams(canonical, aliases)


def clean_matches(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Cleansed matches: typed, canonically named, only known teams and a known winner."""
    canonical = canonicalize_teams(typed_matches(raw), aliases)
    return keep_known_teams(canonical, aliases)


def complete_delivery(fields=rules.REQUIRED_DELIVERY_FIELDS) -> Column:
    cond = F.lit(True)
    for c in fields:
        cond = cond & F.col(c).isNotNull()
    return cond


def clean_deliveries(raw: DataFrame, required=rules.REQUIRED_DELIVERY_FIELDS) -> DataFrame:
    """Drop deliveries lacking a required field; all 17 columns pass unchanged.

    Written as IS NOT NULL conjuncts (not ``dropna``) so the tests reach the Parquet scan.
    """
    return raw.where(complete_delivery(required)).select(*DELIVERY_COLUMNS)


def cleansing_audit(raw_matches: DataFrame, aliases: DataFrame, raw_deliveries: DataFrame) -> DataFrame:
    """Row counts before and after cleansing, each dataset counted in a single pass."""
    canonical = canonicalize_teams(raw_matches, aliases)
    matches = (
        flag_known_teams(canonical, aliases)
        .agg(F.count(F.lit(1)).alias("rows_before"), F.count_if(F.col(KEPT)).alias("rows_after"))
        .select(F.lit("matches").alias("dataset"), "rows_before", "rows_after")
    )
    deliveries = (
        raw_deliveries.select(complete_delivery().alias(KEPT))
        .agg(F.count(F.lit(1)).alias("rows_before"), F.count_if(F.col(KEPT)).alias("rows_after"))
        .select(F.lit("deliveries").alias("dataset"), "rows_before", "rows_after")
    )
    return matches.unionByName(deliveries)


def rejected_matches(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Raw matches that cleansing drops, with the first team field that made it drop."""
    canonical = canonicalize_teams(raw, aliases)
    field = F.lit(None).cast("string")
    value = F.lit(None).cast("string")
    for c in reversed(rules.TEAM_FIELDS):
        names = aliases.select(F.col("canonical").alias(c)).distinct().withColumn(f"_known_{c}", F.lit(True))
        canonical = canonical.join(names, c, "left")
        bad = F.col(f"_known_{c}").isNull()
        field = F.when(bad, F.lit(c)).otherwise(field)
        value = F.when(bad, F.col(c)).otherwise(value)
    return (
        canonical.select("id", field.alias("field"), value.alias("value"))
        .where(F.col("field").isNotNull())
    )


def rejected_deliveries(raw: DataFrame, required=rules.REQUIRED_DELIVERY_FIELDS) -> DataFrame:
    """Raw deliveries that cleansing drops, naming the required fields each one lacks."""
    missing = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]),
        lambda x: x.isNotNull(),
    )
    return (
        raw.where(~complete_delivery(required))
        .select("id", "innings", "overs", "ball_number", missing.alias("missing"))
    )


def season_label_map(raw: DataFrame) -> DataFrame:
    """Each distinct raw season label, its season year and how many raw rows carry it."""
    return (
        raw.groupBy(F.col("season").alias("season_label"))
        .agg(F.count(F.lit(1)).alias("matches"))
        .select("season_label", season_year(F.col("season_label")).alias("season"), "matches")
    )


def result_label_map(raw: DataFrame) -> DataFrame:
    """Each distinct raw result label, its code and how many raw rows carry it."""
    return (
        raw.groupBy("won_by")
        .agg(F.count(F.lit(1)).alias("matches"))
        .select("won_by", result_code(F.col("won_by")).alias("won_by_code"), "matches")
    )


def match_rosters(clean: DataFrame) -> DataFrame:
    """One row per roster entry of each cleansed match, with its slot's team and position."""
    slots = F.array(
        F.struct(F.lit(1).alias("slot"), F.col("team1").alias("team"), F.col("team1_players").alias("players")),
        F.struct(F.lit(2).alias("slot"), F.col("team2").alias("team"), F.col("team2_players").alias("players")),
    )
    return (
        clean.select("id", "season", F.inline(slots))
        .select("id", "season", "slot", "team", F.posexplode("players").alias("pos", "player"))
        .select("id", "season", "slot", "team", (F.col("pos") + 1).cast("int").alias("position"), "player")
    )
