"""Spark session and per-run working folders.

Jobs that write tables or keep streaming checkpoints put them under the shared
folder the cluster names in ``spark.checkpoint.dir``. A local session without
that setting (tests, a laptop) gets a fresh temporary folder; a cluster session
without it is an error, because a machine-local folder would not survive the
loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "routewatch", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    master = spark.conf.get("spark.master", "") or ""
    return master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only a
    local session may fall back to a new temporary folder, which is then also set
    as the context's checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.sparkContext.getCheckpointDir()
        except Exception:
            configured = None
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a shared folder for checkpoints and job tables"
        )
    folder = tempfile.mkdtemp(prefix="routewatch-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Queries run inside delete their shuffle files when they end.

    Otherwise the files stay until the driver happens to collect its garbage, and the
    steps of a long job add up on the executors' disks.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


class RunFolder:
    """A folder made for one run of one job; everything the run writes lives in it."""

    def __init__(self, spark: SparkSession, job: str, root: str | None = None):
        stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
        base = (root or shared_dir(spark)).rstrip("/")
        self.spark = spark
        self.job = job
        self.path = f"{base}/routewatch/{job}/{stamp}-{uuid.uuid4().hex[:10]}"
        self._written: set = set()

    def table(self, name: str) -> str:
        return f"{self.path}/{name}"

    def materialize(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as a Parquet table of this run and read it back.

        Cuts the lineage, so later stages start from stored rows rather than
        recomputing the shuffle that produced them, and survive executor loss.
        """
        target = self.table(name)
        with shuffles_released(self.spark):
            df.write.mode("overwrite").parquet(target)
        self._written.add(name)
        return self.spark.read.parquet(target)

    def discard(self, name: str) -> None:
        """Delete a table that this run stored with ``materialize`` and that nothing reads any more."""
        if name not in self._written:
            raise ValueError(f"{name} is not a stored table of this run")
        fs, target = _file_system(self.spark, self.table(name))
        fs.delete(target, True)
        self._written.remove(name)


def _file_system(spark: SparkSession, path: str) -> tuple:
    """The Hadoop file system that Spark uses for ``path``, and the path for it."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists where Spark would read it."""
    fs, target = _file_system(spark, path)
    return fs.exists(target)


def list_names(spark: SparkSession, path: str) -> list:
    """Names of the files and folders in a folder."""
    fs, target = _file_system(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(target)]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file that appears whole or not at all (written aside, then renamed)."""
    fs, target = _file_system(spark, path)
    _, aside = _file_system(spark, f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(aside, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(aside, target):
        raise OSError(f"cannot write {path}")
