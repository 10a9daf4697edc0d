"""Landed files ingested continuously, with the same per-file outcome as the batch ingest.

Each micro-batch is one ingest: the register of files decides which file of a name is current, whatever batch or
run it came in. A replayed batch holds the same files and so replaces its own entries and copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease.plans import ingest, register

LANDING_SCHEMA = (
    "file_id bigint, kind string, file_name string, arrived_at timestamp, size_bytes bigint, body binary"
)


def landing_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                   files_per_batch: int | None = None) -> DataFrame:
    """Landing-file rows arriving as Parquet files in ``folder`` matching ``file_glob``."""
    reader = spark.readStream.schema(LANDING_SCHEMA).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(folder)


def run_landing_ingest(files: DataFrame, aliases: DataFrame, lake_dir: str, checkpoint_path: str,
                       available_now: bool = True):
    """Start continuous ingest of the landing stream ``files`` into ``lake_dir``."""
    writer = (
        files.writeStream
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(lambda batch, _: ingest.ingest(batch, aliases, lake_dir))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_outcome(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per-file outcome of everything ingested so far."""
    return register.outcome(register.with_status(register.known_files(spark, lake_dir.rstrip("/"))))
