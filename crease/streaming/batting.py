"""Seasonal batting runs kept current while deliveries stream in.

Deliveries stream from Parquet files; each passes the delivery cleansing rules and pairs with
every cleansed match row of equal id (a static side, broadcast only when its size is proven
small). Runs are summed per (season, batter) in streaming state; no watermark is used, so a
late delivery of an old season still counts. After each micro-batch the whole (small) result,
one row per season and batter, replaces the result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators.cleansing import clean_deliveries
from crease.operators.joins import join_dimension, match_seasons
from crease.schemas import BATTING_STATS, DELIVERY, conform


def delivery_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                    files_per_batch: int | None = None, recursive: bool = False) -> DataFrame:
    """Raw deliveries arriving as Parquet files in ``folder`` whose names match ``file_glob``
    (with ``recursive``, also in its sub-folders)."""
    reader = spark.readStream.schema(DELIVERY).option("pathGlobFilter", file_glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(folder)


def running_batting_totals(deliveries: DataFrame, clean_matches: DataFrame) -> DataFrame:
    """Streaming runs per (season, batter) over cleansed deliveries paired with cleansed matches."""
    pairs = join_dimension(clean_deliveries(deliveries).select("id", "batter", "batsman_run"),
                           match_seasons(clean_matches), "id")
    return pairs.groupBy("season", "batter").agg(F.sum("batsman_run").cast("bigint").alias("runs"))


def run_batting_totals(deliveries: DataFrame, clean_matches: DataFrame, result_path: str,
                       checkpoint_path: str, available_now: bool = True):
    """Start the stream; each micro-batch replaces the result table at ``result_path``.

    With ``available_now`` the query processes everything present and stops; otherwise it
    keeps running. Returns the StreamingQuery.
    """
    def replace_result(batch: DataFrame, _batch_id: int) -> None:
        conform(batch, BATTING_STATS).write.mode("overwrite").parquet(result_path)

    writer = (
        running_batting_totals(deliveries, clean_matches).writeStream
        .outputMode("complete")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(replace_result)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_batting_totals(spark: SparkSession, result_path: str) -> DataFrame:
    return conform(spark.read.parquet(result_path), BATTING_STATS)
