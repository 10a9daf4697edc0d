"""Ingest of landed files into the lake, and merging landed matches by id.

Per landed file the outcome is ``rejected`` (validation gave a reason), ``superseded`` (a later file, by arrival
time then file id, has the same name) or ``stored``. A register of all files ever seen decides which one is
current, so batch runs and the stream give the same lake however the files are spread over runs.

Landed matches can also be merged into a current-version table keyed by id (latest delivery wins, rewriting only
the id buckets that incoming ids fall into), and the seasons that newly landed files touch can be republished
on their own.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease import rules
from crease.config import reusable
from crease.operators.cleansing import KEPT, complete_delivery, flag_matches
from crease.operators.joins import join_dimension, small_side
from crease.plans import register
from crease.plans.publish import dashboard_figures, publish, republish_seasons
from crease.schemas import CLEAN_MATCH, DELIVERY, DELIVERY_COLUMNS, MATCH_COLUMNS
from crease.sources import landing as landed
from crease.sources.lake import empty_partitions, read_lake_or_empty, replace_partitions

# Ordering of match records: later arrival, then larger file id, then later line wins.
VERSION = ("arrived_at", "file_id", "line")

LAKE_MATCHES = "matches"
LAKE_DELIVERIES = "deliveries"
LAKE_OTHER = "other_files"
LAKE_QUARANTINE = "quarantine"


@dataclass
class DecodedLanding:
    """Landed files decoded once: file metadata, per-file verdicts and valid records."""

    files: DataFrame        # file_id, kind, file_name, arrived_at
    reasons: DataFrame      # file_id, kind, records, reason
    records: DataFrame      # cells of data records of files without a reason
    broadcastable: bool     # whether per-file tables may be broadcast


def decode(landing: DataFrame, partitions: int | None = None, materialize: bool = True) -> DecodedLanding:
    """Decode every landed file once, then derive per-file verdicts and valid records.

    With ``materialize`` the decoded records and the verdicts are staged once in shared storage, so
    counts and lake writes read them instead of decoding and checking again.
    """
    files = landing.select("file_id", "kind", "file_name", "arrived_at")
    parsed = landed.split_records(landing, partitions)
    if materialize:
        parsed = reusable(parsed)
    reasons = landed.file_reasons(parsed)
    if materialize:
        reasons = reusable(reasons)
    bc = small_side(files.select("file_id"))
    return DecodedLanding(files, reasons, landed.valid_records(parsed, reasons, bc), bc)


def match_records(decoded: DecodedLanding, aliases: DataFrame) -> DataFrame:
    """Typed, canonically named records of valid match files, with ``_kept``, file id and line."""
    recs = decoded.records.where(F.col("kind") == rules.MATCH_KIND)
    return flag_matches(landed.typed_match_records(recs, keep=("file_id", "line")), aliases)


def ball_records(decoded: DecodedLanding) -> DataFrame:
    """Typed records of valid ball files, with ``_kept`` (all required fields present)."""
    recs = decoded.records.where(F.col("kind") == rules.BALL_KIND)
    typed = landed.typed_ball_records(recs, keep=("file_id", "line"))
    return typed.withColumn(KEPT, complete_delivery())


def verdicts(decoded: DecodedLanding, aliases: DataFrame) -> DataFrame:
    """What the register keeps of each decoded file: name, arrival, records, reason, and records left by cleansing."""
    kept = (
        match_records(decoded, aliases).select("file_id", KEPT)
        .unionByName(ball_records(decoded).select("file_id", KEPT))
        .groupBy("file_id").agg(F.count_if(F.col(KEPT)).alias("kept"))
    )
    bc = decoded.broadcastable
    files = join_dimension(decoded.files, decoded.reasons.select("file_id", "records", "reason"), "file_id", broadcastable=bc)
    return join_dimension(files, kept, "file_id", "left", broadcastable=bc)


def match_ids(decoded: DecodedLanding, aliases: DataFrame) -> DataFrame:
    """The different match ids of each valid file, with their season where a match file names it."""
    matches = match_records(decoded, aliases).where(F.col(KEPT)).select("file_id", F.lit(rules.MATCH_KIND).alias("kind"), "id", "season")
    balls = ball_records(decoded).select("file_id", F.lit(rules.BALL_KIND).alias("kind"), "id", F.lit(None).cast("bigint").alias("season"))
    return matches.unionByName(balls).distinct()


def _dataset() -> Column:
    """The lake dataset that files of a kind go to."""
    return (F.when(F.col("kind") == rules.MATCH_KIND, LAKE_MATCHES).when(F.col("kind") == rules.BALL_KIND, LAKE_DELIVERIES)
            .otherwise(LAKE_OTHER))


def ingest(landing: DataFrame, aliases: DataFrame, lake_dir: str, partitions: int | None = None) -> DataFrame:
    """Store landed files in the lake under ``lake_dir`` and return the outcome of these files.

    Writes ``matches`` and ``deliveries`` (cleansed, from stored files) and ``other_files`` (other kinds, bodies
    unchanged), partitioned by file name with one copy per name, and ``quarantine`` (rejected files with their
    reason), partitioned by file id. The register (``crease.plans.register``) tells which file of a name is
    current, also among files of earlier runs. So files may come in any order and any number of steps, again or
    late: the lake ends as if all had been ingested at once. A name whose latest file is rejected has no copy.
    """
    spark, lake = landing.sparkSession, lake_dir.rstrip("/")
    decoded = decode(landing, partitions)
    bc = decoded.broadcastable
    found = reusable(verdicts(decoded, aliases))
    names = found.select("file_name").distinct()
    before = reusable(join_dimension(register.known_files(spark, lake), names, "file_name", "left_semi", bc).select("file_id"))
    register.add_files(found, match_ids(decoded, aliases), lake)

    of_these_names = join_dimension(register.known_files(spark, lake), names, "file_name", "left_semi", bc)
    files = reusable(register.with_status(of_these_names).withColumn("dataset", _dataset()))
    new = reusable(join_dimension(files, found.select("file_id"), "file_id", "left_semi", bc))
    written = new.where((F.col("status") == "stored") & ((F.col("kept") > 0) | (F.col("dataset") == LAKE_OTHER)))

    def of(df: DataFrame, chosen: DataFrame, *columns: str) -> DataFrame:
        return join_dimension(df, chosen.select("file_id", *columns), "file_id", broadcastable=bc)

    matches = of(match_records(decoded, aliases).where(F.col(KEPT)), written, "file_name")
    replace_partitions(matches.select(*MATCH_COLUMNS, "file_name"), f"{lake}/{LAKE_MATCHES}", ["file_name"])
    balls = of(ball_records(decoded).where(F.col(KEPT)), written, "file_name")
    replace_partitions(balls.select(*DELIVERY_COLUMNS, "file_name"), f"{lake}/{LAKE_DELIVERIES}", ["file_name"])

    bodies = landing.select("file_id", "body")
    others = of(bodies, written.where(F.col("dataset") == LAKE_OTHER), "kind", "file_name", "arrived_at")
    replace_partitions(others, f"{lake}/{LAKE_OTHER}", ["file_name"])
    rejected = of(bodies, new.where("status = 'rejected'"), "kind", "file_name", "arrived_at", "reason")
    replace_partitions(rejected, f"{lake}/{LAKE_QUARANTINE}", ["file_id"])

    # Copies of earlier runs that no new copy has replaced, though their file is no longer current.
    earlier = files.where("status = 'superseded'").join(before, "file_id", "left_semi")
    current = files.where("status = 'stored'").join(found.select("file_id"), "file_id", "left_anti").unionByName(written)
    left_over = earlier.select("dataset", "file_name").distinct().join(current, ["dataset", "file_name"], "left_anti")
    schemas = {LAKE_MATCHES: CLEAN_MATCH, LAKE_DELIVERIES: DELIVERY, LAKE_OTHER: others.schema}
    for row in left_over.toLocalIterator():
        empty_partitions(spark, f"{lake}/{row.dataset}", "file_name", [row.file_name], schemas[row.dataset])
    return register.outcome(new)


def latest_versions(versions: DataFrame) -> DataFrame:
    """One row per match id: the version with the greatest (arrived_at, file_id, line).

    ``max_by`` merges map-side, so an id with very many versions never gathers in one task.
    """
    payload = F.struct(*MATCH_COLUMNS, *VERSION)
    best = versions.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.max_by(payload, F.struct(*VERSION)).alias("v"))
    return best.select(*[F.col(f"v.{c}").alias(c) for c in (*MATCH_COLUMNS, *VERSION)])


def landed_match_versions(decoded: DecodedLanding, aliases: DataFrame) -> DataFrame:
    """Kept match records of valid (stored or superseded) files, with their version."""
    recs = match_records(decoded, aliases).where(F.col(KEPT))
    arrivals = decoded.files.select("file_id", "arrived_at")
    return join_dimension(recs, arrivals, "file_id", broadcastable=decoded.broadcastable).select(
        *MATCH_COLUMNS, *VERSION)


def upsert_landed_matches(landing: DataFrame, aliases: DataFrame, partitions: int | None = None) -> DataFrame:
    """The current version of every landed match id: the latest valid record wins."""
    decoded = decode(landing, partitions)
    return latest_versions(landed_match_versions(decoded, aliases)).select(*MATCH_COLUMNS)


ID_BUCKETS = 64


def id_bucket(buckets: int = ID_BUCKETS):
    return F.pmod(F.xxhash64("id"), F.lit(int(buckets))).cast("int").alias("id_bucket")


def merge_into(table_path: str, landing: DataFrame, aliases: DataFrame, partitions: int | None = None,
               buckets: int = ID_BUCKETS) -> DataFrame:
    """Merge landed matches into the table at ``table_path`` by id; returns the merged rows.

    The table is partitioned by a hash bucket of the id and keeps each row's version
    (arrival, file id, line). Only buckets that incoming ids fall into are read, merged
    (latest version per id wins) and replaced; other buckets are not touched. Merging the
    same files again, in any order or in several batches, leaves the same rows. The merged
    buckets are materialized before they replace the table, so the write never reads the
    files it replaces.
    """
    spark = landing.sparkSession
    decoded = decode(landing, partitions)
    incoming = reusable(landed_match_versions(decoded, aliases).where(F.col("id").isNotNull())
                        .withColumn("id_bucket", id_bucket(buckets)))
    stored_schema = T.StructType(CLEAN_MATCH.fields + [
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("file_id", T.LongType()),
        T.StructField("line", T.LongType()),
        T.StructField("id_bucket", T.IntegerType()),
    ])
    current = read_lake_or_empty(spark, table_path, stored_schema)
    touched = incoming.select("id_bucket").distinct()
    current_touched = join_dimension(current, touched, "id_bucket", "left_semi", broadcastable=True)
    merged = latest_versions(current_touched.drop("id_bucket").unionByName(incoming.drop("id_bucket")))
    merged = reusable(merged.withColumn("id_bucket", id_bucket(buckets)))
    replace_partitions(merged, table_path, ["id_bucket"])
    return merged.select(*MATCH_COLUMNS)


def incremental_republish(landing: DataFrame, aliases: DataFrame, lake_dir: str, warehouse_dir: str,
                          cutoff: datetime | None = None, partitions: int | None = None) -> DataFrame:
    """Ingest the files that the register does not know yet and republish only the seasons they change.

    Returns the seasons touched by valid files that arrived after ``cutoff`` (default: 7 days before the latest
    arrival), null excluded, with the number of these files. Also republished are the null season and those of
    files that a new one replaces. Only files new to the register are decoded.
    """
    spark, lake = landing.sparkSession, lake_dir.rstrip("/")
    if cutoff is None:
        cutoff = landing.agg(F.max("arrived_at") - F.expr("INTERVAL 7 DAYS")).first()[0]
    unknown = landing.select("file_id", "file_name").join(register.known_files(spark, lake).select("file_id"), "file_id", "left_anti")
    unknown = reusable(unknown)
    ingest(landing.join(unknown.select("file_id"), "file_id", "left_semi"), aliases, lake, partitions)

    known = register.known_files(spark, lake)
    typed = known.where(F.col("kind").isin(rules.MATCH_KIND, rules.BALL_KIND) & F.col("reason").isNull())
    new = typed.where(F.col("arrived_at") > F.lit(cutoff))
    touched = reusable(register.file_seasons(new, lake))
    changed = typed.join(unknown.select("file_name").distinct(), "file_name", "left_semi")
    seasons = register.file_seasons(changed, lake).select("season").unionByName(touched.select("season"))
    republish_seasons(read_lake_or_empty(spark, f"{lake}/{LAKE_MATCHES}", CLEAN_MATCH),
                      read_lake_or_empty(spark, f"{lake}/{LAKE_DELIVERIES}", DELIVERY), seasons, warehouse_dir)
    return touched.where(F.col("season").isNotNull()).groupBy("season").agg(F.count("file_id").alias("files"))


def refresh_dashboards(landing: DataFrame, aliases: DataFrame, root: str, partitions: int | None = None) -> DataFrame:
    """Take landed files through the lake and the warehouse under ``root`` to the figures behind the dashboards.

    Each step replaces what it owns, so a second run over the same files, or one after a stop at any point, ends with
    the same tables and figures.
    """
    spark, root = landing.sparkSession, root.rstrip("/")
    ingest(landing, aliases, f"{root}/lake", partitions)
    publish(read_lake_or_empty(spark, f"{root}/lake/{LAKE_MATCHES}", CLEAN_MATCH),
            read_lake_or_empty(spark, f"{root}/lake/{LAKE_DELIVERIES}", DELIVERY), f"{root}/warehouse", stored=True)
    return dashboard_figures(spark, f"{root}/warehouse")
