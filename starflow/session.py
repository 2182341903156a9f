"""Session-level helpers: the shared work folder, file-system access and bounded broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Lookups larger than this many rows are joined without a broadcast.
BROADCAST_ROW_LIMIT = 2_000_000
# Lookups up to this many rows are fetched once and held as a local relation.
LOCAL_LOOKUP_ROWS = 100_000


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Warehouses built by the jobs, staged rows and stream checkpoints live below it,
    so every executor sees them. Only a local-mode session without the setting gets
    a temporary folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="starflow-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the work root for one run."""
    return f"{work_root(spark)}/starflow/{name}-{uuid.uuid4().hex[:12]}"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def files_state(spark: SparkSession, path: str) -> int:
    """A number that changes when a file below ``path`` is added, removed or written again."""
    fs, jpath = _fs_and_path(spark, path)
    files, found = fs.listFiles(jpath, True), []
    while files.hasNext():
        f = files.next()
        found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return hash(tuple(sorted(found)))


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly in ``path``; none if it is absent."""
    fs, jpath = _fs_and_path(spark, path)
    return [f.getPath().getName() for f in fs.listStatus(jpath)] if fs.exists(jpath) else []


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file, used to mark a finished multi-step build."""
    fs, jpath = _fs_and_path(spark, path)
    fs.create(jpath, True).close()


def delete_own_path(spark: SparkSession, path: str) -> None:
    """Remove a folder this library created in the same run (staging of one load)."""
    fs, jpath = _fs_and_path(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def broadcast_if_bounded(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast a lookup only after counting it; a larger one is joined by shuffle.

    Counting a lookup is one cheap job and proves the bound that a broadcast needs,
    instead of trusting a size estimate.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def bounded_lookup(df: DataFrame, max_rows: int = LOCAL_LOOKUP_ROWS) -> DataFrame:
    """A lookup proven small by a bounded fetch, held as a local relation and broadcast.

    Fetching at most ``max_rows + 1`` rows proves the bound; the rows then travel as one
    Arrow batch, so every later join reads them without scanning or shuffling the source
    again. A larger lookup stays distributed and is joined by shuffle.
    """
    head = df.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows:
        return df
    return F.broadcast(df.sparkSession.createDataFrame(head).select(*df.columns))
