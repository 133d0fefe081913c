"""Stored tables that are published version by version, so readers see finished versions only.

A version is a short JSON file that names the Parquet folders it consists of. New data always goes
to new folders, and the version file is put in place last, by a rename. A run that stops before that
leaves the version before it as it was; what it wrote is never read.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession


class Releases:
    """The versions under ``root``. Each maps names to folders, and may carry a few settings of its own."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._fs = self._path("").getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _path(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}" if name else self.root)

    def number(self) -> int:
        """The number of the latest version, 0 if there is none."""
        folder = self._path("versions")
        if not self._fs.exists(folder):
            return 0
        names = [f.getPath().getName() for f in self._fs.listStatus(folder)]
        return max((int(n.removesuffix(".json")) for n in names if n.endswith(".json") and not n.startswith((".", "_"))), default=0)

    def current(self) -> dict:
        """What the latest version consists of, empty if there is none."""
        number = self.number()
        if not number:
            return {}
        stream = self._fs.open(self._path(f"versions/{number}.json"))
        try:
            return json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def write(self, rows: DataFrame, name: str, *partition_by: str) -> str:
        """Write rows to a new folder, which no version names yet, and return its path."""
        folder = f"{self.root}/{name}/{uuid.uuid4().hex}"
        rows.write.partitionBy(*partition_by).parquet(folder)
        return folder

    def publish(self, version: dict, after: int) -> int:
        """Make ``version`` the latest one. Raises an error if another writer published since version ``after``."""
        written, target = self._path(f"versions/_{uuid.uuid4().hex}"), self._path(f"versions/{after + 1}.json")
        stream = self._fs.create(written, False)
        stream.write(bytearray(json.dumps(version, sort_keys=True).encode()))
        stream.close()
        if self._fs.exists(target) or not self._fs.rename(written, target):
            raise RuntimeError(f"version {after + 1} of {self.root} was published by another run")
        return after + 1
