"""Lake and warehouse storage on any Spark file system (local, HDFS, object stores).

Lake datasets are gzip Parquet. Datasets fed by landed files are partitioned by source file
name and written with dynamic partition overwrite, so storing a file again replaces exactly
its previous copy and a rerun changes nothing. Warehouse tables replace the whole table on
every write; season-partitioned tables can also replace chosen seasons only.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from crease.schemas import conform

LAKE_COMPRESSION = "gzip"


def write_lake(df: DataFrame, path: str, partition_by=(), compression: str = LAKE_COMPRESSION) -> None:
    """Replace the whole lake dataset at ``path`` (static overwrite, whatever the session default)."""
    writer = (df.write.mode("overwrite").option("partitionOverwriteMode", "static")
              .option("compression", compression))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by, compression: str = LAKE_COMPRESSION) -> None:
    """Replace only the partitions present in ``df``; others stay as they are."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("compression", compression).partitionBy(*partition_by).parquet(path))


def read_lake(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a lake dataset; with ``schema``, restore its declared column order and types."""
    if schema is None:
        return spark.read.parquet(path)
    return conform(spark.read.parquet(path), schema)


def read_lake_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """As ``read_lake`` with a schema, but an absent dataset reads as empty."""
    try:
        return read_lake(spark, path, schema)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise


def write_table(df: DataFrame, path: str, partition_by=(), fmt: str = "parquet", **options) -> None:
    """Replace a whole warehouse table stored at ``path``.

    Static overwrite: partitions (e.g. seasons) absent from ``df`` are gone afterwards.
    """
    writer = df.write.format(fmt).mode("overwrite").option("partitionOverwriteMode", "static").options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def save_named_table(df: DataFrame, database: str, name: str, folder: str) -> None:
    """Replace table ``database.name``, stored in ``folder``; SQL finds it by that name.

    The table has the columns of ``df`` in their order and types. It has no partitions, since those would move
    their column to the end; a ``season`` column clusters the rows instead, so that a filter on it skips files.
    """
    df.sparkSession.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    clustered = df.repartitionByRange("season") if "season" in df.columns else df
    (clustered.write.mode("overwrite").format("parquet").option("path", f"{folder.rstrip('/')}/{name}")
     .saveAsTable(f"`{database}`.`{name}`"))


# Characters that Hive-style partition folders write as % and two hexadecimal digits.
ESCAPED_IN_FOLDERS = "\"#%'*/:=?\\{[]^" + "".join(map(chr, [*range(1, 32), 127]))


def partition_folder(column: str, value: object) -> str:
    """Name of the folder that holds the rows with ``value`` in partition column ``column``."""
    text = "__HIVE_DEFAULT_PARTITION__" if value in (None, "") else str(value)
    return f"{column}=" + "".join(f"%{ord(c):02X}" if c in ESCAPED_IN_FOLDERS else c for c in text)


def empty_partitions(spark: SparkSession, path: str, column: str, values: Iterable[object], schema: T.StructType) -> None:
    """Leave no rows in these partitions. ``replace_partitions`` can't, as it only sees partitions that get rows."""
    nothing = spark.createDataFrame([], T.StructType([f for f in schema.fields if f.name != column]))
    for value in values:
        nothing.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{partition_folder(column, value)}")


def read_table_at(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a warehouse table with its declared column order and types."""
    return conform(spark.read.format(fmt).load(path), schema)


def write_bucketed(df: DataFrame, table: str, path: str, buckets: int, by: str = "id", partition_by=(),
                   compression: str = LAKE_COMPRESSION) -> None:
    """Replace catalog table ``table`` stored at ``path``, hash-bucketed and sorted by ``by``.

    Two tables bucketed on the join key with the same bucket count join without shuffling
    either side, and aggregations keyed by (key, ...) reuse the bucketing, so the largest
    join of the workload moves no rows.
    """
    writer = (df.write.mode("overwrite").format("parquet").option("path", path)
              .option("compression", compression).bucketBy(int(buckets), by).sortBy(by))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(table)
