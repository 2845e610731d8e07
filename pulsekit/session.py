"""Session-level helpers: shared work folders, bounded broadcasts, outputs that are whole or absent."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count of a lookup side that jobs broadcast to every executor.
BROADCAST_ROW_LIMIT = 100_000


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    ``spark.checkpoint.dir`` names it, or else a checkpoint folder set on the
    SparkContext.  Only a session on one machine may do without; it then uses
    a folder in the SQL warehouse.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir") + "/_pulsekit_work"
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused folder name under the work root for one run."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex[:16]}"


def written(df: DataFrame, purpose: str, options: dict[str, str] | None = None) -> DataFrame:
    """The rows, written to the shared work folder and read back: they outlive any executor."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.options(**(options or {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def persisted(df: DataFrame) -> Iterator[DataFrame]:
    """Keep ``df`` materialised while several jobs read it, then release it.

    Lost blocks are computed again, so an executor loss costs time, not results.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield kept
    finally:
        kept.unpersist()


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet rows under a path, or None where nothing was ever written."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


@contextmanager
def staged_folder(spark: SparkSession, path: str, overwrite: bool = False) -> Iterator[str]:
    """A new folder to write an output into; it becomes ``path`` once everything in it is written.

    An existing ``path`` is refused, whatever it holds.  With ``overwrite`` it is
    not removed but kept beside the new one, under a name ending in
    ``.replaced-<id>``.  A job that stops half way leaves ``path`` as it was.
    """
    path, run = path.rstrip("/"), uuid.uuid4().hex[:16]
    hadoop = spark._jvm.org.apache.hadoop.fs.Path
    target, stage = hadoop(path), hadoop(f"{path}.writing-{run}")
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(target) and not overwrite:
        raise FileExistsError(f"{path} already exists; choose another folder or ask to overwrite it")
    try:
        yield f"{path}.writing-{run}"
        if files.exists(target) and not (overwrite and files.rename(target, hadoop(f"{path}.replaced-{run}"))):
            raise FileExistsError(f"{path} appeared while its output was written, or could not be replaced")
        if not files.rename(stage, target):
            raise OSError(f"{path} could not be given its final name")
    finally:
        files.delete(stage, True)


def lookup_join(
    big: DataFrame,
    small: DataFrame,
    on,
    how: str = "inner",
    max_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join a large frame with a lookup frame, broadcasting only a proven-small side.

    The lookup side is counted first; it is broadcast when it holds at most
    ``max_rows`` rows, which bounds what every executor receives.  Beyond that
    the join stays a shuffle join, where adaptive execution splits skewed keys.
    """
    if small.count() <= max_rows:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
