"""Data-quality checks on raw and cleansed data.

Duplicates are found by grouping whole rows with map-side combine first, so a match id that
holds many rows is spread over tasks by the other columns' values instead of landing in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease import rules
from crease.config import reusable
from crease.operators.cleansing import KEPT, flag_matches
from crease.operators.joins import join_dimension, small_side


def duplicate_match_ids(raw: DataFrame) -> DataFrame:
    """Match ids on two or more raw rows: copies, and distinct versions among them."""
    versions = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("n"))
    return (
        versions.groupBy("id").agg(
            F.sum("n").cast("bigint").alias("copies"),
            F.count(F.lit(1)).alias("versions"),
        )
        .where(F.col("copies") >= 2)
    )


def duplicate_deliveries(raw: DataFrame, broadcastable: bool | None = None) -> DataFrame:
    """Per match id, raw delivery rows repeating an identical earlier row (nulls equal).

    Two exact phases keep the shuffle narrow: rows are first grouped by (id, 64-bit hash of
    the whole row), moving 16 bytes per row instead of 17 columns; only rows whose (id, hash)
    repeats are then grouped on all their columns, which removes hash collisions. The
    candidates are written once, so their size check and the join read the same small table.
    """
    fingerprint = F.xxhash64(*[F.col(c) for c in raw.columns]).alias("row_hash")
    hashed = raw.select("id", fingerprint)
    candidates = reusable(
        hashed.groupBy("id", "row_hash").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        .select(F.col("id").alias("c_id"), F.col("row_hash").alias("c_hash"))
    )
    if broadcastable is None:
        broadcastable = small_side(candidates)
    rows = raw.withColumn("row_hash", fingerprint)
    on = rows["id"].eqNullSafe(candidates["c_id"]) & (rows["row_hash"] == candidates["c_hash"])
    suspects = rows.join(F.broadcast(candidates) if broadcastable else candidates, on, "left_semi").drop("row_hash")
    groups = suspects.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return groups.groupBy("id").agg(F.sum(F.col("n") - 1).cast("bigint").alias("extra_rows"))


def orphan_deliveries(clean_deliveries: DataFrame, raw_matches: DataFrame, aliases: DataFrame,
                      broadcastable: bool | None = None) -> DataFrame:
    """Ids of cleansed deliveries with no cleansed match: count and reason (missing or dropped).

    One pass over the raw matches gives each id's verdict (any row kept or not); deliveries
    are counted per id before they meet it.
    """
    status = flag_matches(raw_matches, aliases).groupBy("id").agg(F.max(F.col(KEPT)).alias("any_kept"))
    per_id = clean_deliveries.groupBy("id").agg(F.count(F.lit(1)).alias("deliveries"))
    joined = join_dimension(per_id, status, "id", "left", broadcastable=broadcastable)
    return (
        joined.where(F.col("any_kept").isNull() | ~F.col("any_kept"))
        .select("id", "deliveries",
                F.when(F.col("any_kept").isNull(), F.lit("missing")).otherwise(F.lit("dropped")).alias("reason"))
    )


def _outside(c: Column, bounds) -> Column:
    low, high = bounds
    return c.isNotNull() & ((c < low) | (c > high))


def _not_flag(c: Column) -> Column:
    return c.isNotNull() & ~c.isin(0, 1)


def delivery_domain_violations(raw: DataFrame) -> DataFrame:
    """One row per raw delivery and documented value domain it breaks (narrow, no shuffle)."""
    b, e, t = F.col("batsman_run"), F.col("extras_run"), F.col("total_run")
    w, d = F.col("is_wicket_delivery"), F.col("dismissal_type")
    checks = [
        ("innings", _outside(F.col("innings"), rules.INNINGS_RANGE)),
        ("overs", _outside(F.col("overs"), rules.OVERS_RANGE)),
        ("batsman_run", _outside(b, rules.BATSMAN_RUN_RANGE)),
        ("flag", _not_flag(F.col("non_boundary")) | _not_flag(w)),
        ("total_run", b.isNotNull() & e.isNotNull() & t.isNotNull() & (t != b + e)),
        ("wicket_detail", ((w == 1) & d.isNull()) | ((w == 0) & d.isNotNull())),
    ]
    broken = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]),
        lambda x: x.isNotNull(),
    )
    return (
        raw.select("id", "innings", "overs", "ball_number", broken.alias("broken"))
        .where(F.size("broken") > 0)
        .select("id", "innings", "overs", "ball_number", F.explode("broken").alias("rule"))
    )


def unknown_team_names(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Team-name cells that are neither a raw alias nor a canonical name, per column.

    Each distinct cell is counted first, so the join with the naming rules sees few rows.
    """
    cells = F.array(*[F.struct(F.col(c).alias("name"), F.lit(c).alias("column")) for c in rules.TEAM_FIELDS])
    names = raw.select(F.inline(cells)).where(F.col("name").isNotNull())
    known = aliases.select(F.explode(F.array("raw_name", "canonical")).alias("name"))
    return names.groupBy("name", "column").agg(F.count(F.lit(1)).alias("rows")).join(known, "name", "left_anti")
