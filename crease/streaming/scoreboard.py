"""The score of every innings, kept current while deliveries stream in.

Deliveries are kept once each, in blocks of matches with neighbouring ids, and every micro-batch recomputes only the
blocks it has deliveries of. A block is written by one task, or storage would get a file from every task. Adding a delivery that is there already changes nothing, so neither late or repeated
deliveries nor a batch replayed after a stop can spoil a score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from crease.config import discard, reusable
from crease.operators.cleansing import clean_deliveries
from crease.operators.joins import join_dimension
from crease.operators.scorecards import distinct_deliveries
from crease.schemas import DELIVERY
from crease.sources.lake import read_lake_or_empty, replace_partitions

MATCHES_PER_BLOCK = 100
BLOCK = "block"
SCORES = ("id", "innings", "team", "runs", "wickets", "balls", "last_over", "last_ball", "target")


def scoreboard(deliveries: DataFrame) -> DataFrame:
    """Score of every innings from its different deliveries; the second side of a pair of innings also has a target."""
    counts = lambda condition: F.count_if(F.coalesce(condition, F.lit(False))).alias
    extra = F.coalesce("extra_type", F.lit(""))
    innings = deliveries.groupBy("id", "innings").agg(
        F.min("batting_team").alias("team"), F.sum("total_run").alias("runs"),
        counts((F.col("is_wicket_delivery") == 1) & ~F.col("dismissal_type").eqNullSafe("retired hurt"))("wickets"),
        counts(~extra.isin("wides", "noballs"))("balls"), F.max(F.struct("overs", "ball_number")).alias("last"))
    runs_of = lambda number: F.max(F.when(F.col("innings") == number, F.col("runs"))).over(Window.partitionBy("id"))
    target = F.when(F.col("innings") == 2, runs_of(1)).when(F.col("innings") == 4, runs_of(3)) + 1
    return innings.select("id", "innings", "team", "runs", "wickets", "balls", F.col("last.overs").alias("last_over"),
                          F.col("last.ball_number").alias("last_ball"), target.alias("target"))


def update_scores(batch: DataFrame, folder: str) -> None:
    """Add the deliveries of one micro-batch and recompute the scores of the blocks they belong to."""
    spark = batch.sparkSession
    block = F.floor(F.col("id") / MATCHES_PER_BLOCK).cast("long")
    new = clean_deliveries(batch).withColumn(BLOCK, block)
    blocks = reusable(new.select(BLOCK).distinct())
    stored = read_lake_or_empty(spark, f"{folder}/deliveries", StructType([*DELIVERY.fields, StructField(BLOCK, LongType())]))
    touched = join_dimension(stored, blocks, BLOCK, "left_semi")
    deliveries = reusable(distinct_deliveries(touched.unionByName(new), BLOCK))
    replace_partitions(deliveries, f"{folder}/deliveries", [BLOCK], compression="snappy")
    scores = scoreboard(deliveries).withColumn(BLOCK, block).repartition(BLOCK)
    replace_partitions(scores, f"{folder}/scores", [BLOCK], compression="snappy")
    discard(blocks, deliveries)


def run_scoreboard(deliveries: DataFrame, folder: str, checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
    """Start keeping the scores of the raw ``deliveries`` stream under ``folder``."""
    writer = (deliveries.writeStream.option("checkpointLocation", checkpoint_path)
              .foreachBatch(lambda batch, _: update_scores(batch, folder.rstrip("/"))))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The scores as of the last finished micro-batch."""
    kinds = [StructField(c, DELIVERY["batting_team"].dataType if c == "team" else LongType()) for c in SCORES]
    return read_lake_or_empty(spark, f"{folder.rstrip('/')}/scores", StructType(kinds))
