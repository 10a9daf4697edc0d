"""Session-level settings: where jobs store data and how large a broadcast may be.

Jobs that write (lake, warehouse, checkpoints, stream state) take explicit paths. The
convenience entry points in ``crease.plans.jobs`` derive default paths from the session:

* ``crease.storage.dir`` when set, else
* the shared checkpoint folder named by ``spark.checkpoint.dir``, else
* ``spark.sql.warehouse.dir``, if Spark runs on one machine only.
"""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

STORAGE_KEY = "crease.storage.dir"
BROADCAST_ROWS_KEY = "crease.broadcast.maxRows"

# A dimension side is broadcast only when it has at most this many rows; beyond it the
# join is a shuffle join. 2M rows of (id, season) is about 32 MB before compression.
DEFAULT_BROADCAST_ROWS = 2_000_000


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session, or None when none is configured."""
    value = _conf(spark, "spark.checkpoint.dir")
    if value:
        return value
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def storage_root(spark: SparkSession) -> str:
    """Root folder for lake, warehouse and stream state written by the entry points."""
    root = _conf(spark, STORAGE_KEY) or checkpoint_dir(spark)
    if root is None and spark.sparkContext.master.startswith("local"):
        root = _conf(spark, "spark.sql.warehouse.dir")
    if root is None:
        raise RuntimeError(f"set {STORAGE_KEY} or spark.checkpoint.dir to a shared folder")
    return root.rstrip("/")


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the storage root for one run of ``purpose``."""
    return f"{storage_root(spark)}/crease/{purpose}/run-{uuid.uuid4().hex[:12]}"


def broadcast_row_limit(spark: SparkSession) -> int:
    value = _conf(spark, BROADCAST_ROWS_KEY)
    return int(value) if value else DEFAULT_BROADCAST_ROWS


_STORED: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def reusable(df: DataFrame) -> DataFrame:
    """Materialize ``df`` once for several later reads, as a Parquet table in shared storage.

    The table goes to a fresh run folder under the checkpoint folder (or the storage root),
    in a single pass, and later reads start from it: lineage is cut, and lost executors
    recompute nothing upstream of this point.
    """
    spark = df.sparkSession
    base = checkpoint_dir(spark)
    path = (f"{base.rstrip('/')}/crease/staging/run-{uuid.uuid4().hex[:12]}" if base
            else run_dir(spark, "staging"))
    df.write.parquet(path)
    stored = spark.read.parquet(path)
    _STORED[stored] = path
    return stored


def discard(*tables: DataFrame) -> None:
    """Delete what ``reusable`` stored for these tables, once nothing reads them or what derives from them."""
    for table in tables:
        if stored := _STORED.pop(table, None):
            session = table.sparkSession
            path = session._jvm.org.apache.hadoop.fs.Path(stored)
            path.getFileSystem(session._jsc.hadoopConfiguration()).delete(path, True)
