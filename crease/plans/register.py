"""The register of landed files: what was found in each file ever ingested, and which file is current for each name.

Beside the register, an index keeps the match ids of every valid match and ball file, with the season for
match files. So a later run can tell which seasons a file touched without decoding it again. Each ingest adds its
files in a partition named by a hash of their ids: repeating it replaces the same partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crease import rules
from crease.operators.joins import join_dimension
from crease.sources.lake import read_lake_or_empty, replace_partitions

FILES, MATCH_IDS = "_register", "_match_ids"
FILE_SCHEMA = (StructType().add("file_id", "long").add("kind", "string").add("file_name", "string").add("arrived_at", "timestamp")
               .add("records", "long").add("reason", "string").add("kept", "long"))
ID_SCHEMA = StructType().add("file_id", "long").add("kind", "string").add("id", "long").add("season", "long")


def add_files(files: DataFrame, match_ids: DataFrame, lake_dir: str) -> None:
    """Enter ``files`` (columns of ``FILE_SCHEMA``) and their ``match_ids`` (``ID_SCHEMA``)."""
    batch = files.agg(F.concat(F.lit("b"), F.hex(F.bit_xor(F.xxhash64("file_id")))).alias("batch")).first()[0]
    if batch:
        replace_partitions(files.withColumn("batch", F.lit(batch)), f"{lake_dir}/{FILES}", ["batch"], compression="snappy")
        replace_partitions(match_ids.withColumn("batch", F.lit(batch)), f"{lake_dir}/{MATCH_IDS}", ["batch"], compression="snappy")


def known_files(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every file in the register once, however many runs entered it."""
    return read_lake_or_empty(spark, f"{lake_dir}/{FILES}", FILE_SCHEMA).dropDuplicates(["file_id"])


def with_status(files: DataFrame) -> DataFrame:
    """``rejected``, ``superseded`` (a later file, by arrival, then id, has the name) or ``stored`` for each file.

    ``files`` must hold all files of the names in it.
    """
    latest = files.groupBy("file_name").agg(F.max(F.struct("arrived_at", "file_id")).alias("latest"))
    status = (F.when(F.col("reason").isNotNull(), "rejected").when(F.struct("arrived_at", "file_id") < F.col("latest"), "superseded")
              .otherwise("stored"))
    return files.join(latest, "file_name").withColumn("status", status).select(*files.columns, "status")


def outcome(files: DataFrame) -> DataFrame:
    """Per file: kind, status, and data records before and after cleansing (null when rejected)."""
    valid = F.col("status") != "rejected"
    typed = F.col("kind").isin(rules.MATCH_KIND, rules.BALL_KIND)
    return files.select("file_id", "kind", "status", F.when(valid, F.col("records")).alias("rows_before"),
                        F.when(valid, F.when(typed, F.coalesce("kept", F.lit(0).cast("bigint"))).otherwise(F.col("records"))).alias("rows_after"))


def file_seasons(files: DataFrame, lake_dir: str) -> DataFrame:
    """The seasons that each of ``files`` touches: file_id, season.

    A match file touches the seasons of its cleansed matches, a ball file those that any valid match file gives the
    matches it has deliveries of.
    """
    ids = read_lake_or_empty(files.sparkSession, f"{lake_dir}/{MATCH_IDS}", ID_SCHEMA).distinct()
    chosen = join_dimension(ids, files.select("file_id"), "file_id", "left_semi")
    seasons = ids.where(F.col("kind") == rules.MATCH_KIND).select("id", "season").distinct()
    balls = chosen.where(F.col("kind") == rules.BALL_KIND).select("file_id", "id").join(seasons, "id")
    return chosen.where(F.col("kind") == rules.MATCH_KIND).select("file_id", "season").unionByName(balls.select("file_id", "season")).distinct()
