"""Reading raw match and delivery CSV files from storage (plain or zipped).

Plain CSV goes through Spark's CSV reader: a header line per file is skipped whatever its
text, columns bind by position, quoted commas and doubled quotes stay in their field, and a
record of the wrong width fails the read. ``multi_line`` admits line breaks inside quoted
fields but makes each file a single split, so it is off by default.

ZIP archives cannot be split: each is read whole (``binaryFile``) and decoded by one task,
many archives in parallel. An archive without exactly one member, or a record of the wrong
width, fails the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease import rules
from crease.functions import missing_to_null
from crease.operators.cleansing import bind_by_position
from crease.schemas import DELIVERY, RAW_MATCH
from crease.sources import landing as landed

LAYOUTS = {rules.MATCH_KIND: RAW_MATCH, rules.BALL_KIND: DELIVERY}


def _layout(kind: str) -> T.StructType:
    if kind not in LAYOUTS:
        raise ValueError(f"unknown kind {kind!r}; expected one of {sorted(LAYOUTS)}")
    return LAYOUTS[kind]


def read_csv(spark: SparkSession, path: str, kind: str, multi_line: bool = False) -> DataFrame:
    """Raw rows of the CSV files at ``path`` (a file, folder or glob) for ``kind``.

    Cells that are empty or a missing-value token are null; ``id`` and numeric columns are
    cast to their types, every other cell keeps its exact text.
    """
    layout = _layout(kind)
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in layout.fields])
    raw = (
        spark.read.schema(text)
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("mode", "FAILFAST")
        .option("nullValue", None)
        .csv(path)
    )
    named = bind_by_position(raw, [f.name for f in layout.fields])
    return named.select(*[missing_to_null(F.col(f.name)).cast(f.dataType).alias(f.name) for f in layout.fields])


def read_zipped_csv(spark: SparkSession, path: str, kind: str, partitions: int | None = None) -> DataFrame:
    """Raw rows of the ZIP archives at ``path`` (each holding one CSV member) for ``kind``."""
    layout = _layout(kind)
    archives = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(path)
        .select(F.xxhash64("path").alias("file_id"), F.lit(kind).alias("kind"),
                F.col("path").alias("file_name"), F.col("content").alias("body"))
    )
    cells = landed.with_cells(landed.split_records(archives, partitions))
    width = len(layout.fields)
    checked_line = (
        F.when(F.col("line").isNull(), F.raise_error(F.concat(
            F.lit("archive must hold exactly one member: "), F.col("file_id").cast("string"))))
        .when(F.col("width") != width, F.raise_error(F.concat(
            F.lit(f"record is not {width} fields wide in archive "), F.col("file_id").cast("string"))))
        .otherwise(F.col("line"))
    )
    records = cells.withColumn("line", checked_line).where(F.col("line") >= 1)
    return records.select(*[landed.cell(i).cast(f.dataType).alias(f.name) for i, f in enumerate(layout.fields)])
