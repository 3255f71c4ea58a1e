"""Results that last between runs: each run adds a release, and readers see it whole or not at all."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

from routewatch.session import list_names, path_exists, shared_dir, write_text


class Releases:
    """Folders under one stable path, oldest first.

    A release counts from the moment its marker file appears, which is written last. A run
    that stops earlier leaves nothing behind that readers would see. One run at a time adds
    releases.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def all(self) -> list:
        if not path_exists(self.spark, f"{self.path}/released"):
            return []
        return [f"{self.path}/{name}" for name in sorted(list_names(self.spark, f"{self.path}/released")) if not name.endswith((".tmp", ".crc"))]

    def latest(self) -> str | None:
        return (self.all() or [None])[-1]

    def new(self) -> str:
        """A folder for the next release."""
        return f"{self.path}/{len(self.all()):08d}-{uuid.uuid4().hex[:10]}"

    def release(self, folder: str, note: str = "") -> None:
        write_text(self.spark, f"{self.path}/released/{folder.rsplit('/', 1)[-1]}", note)


def kept_for(spark: SparkSession, data_dir: str, name: str) -> Releases:
    """The default place of a job's lasting results for one data folder, in the shared folder."""
    key = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return Releases(spark, f"{shared_dir(spark)}/routewatch/kept/{key}/{name}")
