"""Parquet tables of the bronze, silver and gold layers.

A ``TableStore`` is a root folder holding ``<layer>/<table>`` Parquet tables.
Bronze tables are append-only and partitioned by ``load_id``; each load writes
its own partition with dynamic partition overwrite, so a retried or replayed
load replaces exactly what it wrote before and never duplicates rows.

Silver and gold tables are replaced wholesale if their contract checks pass.  Each
version is a folder of its own.  A small numbered file beside the versions names the
newest one; it appears at once and only after its version is complete, so readers see
the old table or the new one, never a part.  Creating the file fails if another writer
took the number, which also decides who creates a table.  That needs a file system with
exclusive creation, such as HDFS or a local one.  Earlier versions are kept.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from quaver.operators.contracts import write_checked

BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"
LEDGER = "_ledger"
VERSIONS = "_versions"


class TableExists(ValueError):
    """A table that was to be created is there already."""


class TableChanged(RuntimeError):
    """A table got a new version while another one was made from the version before."""


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, layer: str, name: str) -> str:
        if "://" in self.root:
            return f"{self.root.rstrip('/')}/{layer}/{name}"
        return os.path.join(self.root, layer, name)

    def read(self, layer: str, name: str) -> DataFrame | None:
        """The stored table, or None if it was never written."""
        try:
            return self.spark.read.parquet(self.current(layer, name) or self.path(layer, name))
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return None
            raise

    # -------------------------------------------------------------- versions
    def _files(self, folder: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        return path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def versions(self, layer: str, name: str) -> list[int]:
        """Numbers of a table's versions, in order; none if it is not kept in versions."""
        path, files = self._files(f"{self.path(layer, name)}/{VERSIONS}")
        return sorted(int(s.getPath().getName()) for s in files.listStatus(path) if s.getPath().getName().isdigit()) if files.exists(path) else []

    def current(self, layer: str, name: str) -> str | None:
        """The folder of a table's newest version."""
        numbers = self.versions(layer, name)
        if not numbers:
            return None
        path, files = self._files(f"{self.path(layer, name)}/{VERSIONS}/{numbers[-1]:012d}")
        stream = files.open(path)
        try:
            return f"{self.path(layer, name)}/{stream.readUTF()}"
        finally:
            stream.close()

    def _commit(self, layer: str, name: str, number: int, version: str) -> bool:
        """Make a complete version the newest one; False if another writer took its number."""
        path, files = self._files(f"{self.path(layer, name)}/{VERSIONS}/{number:012d}")
        # The name is written elsewhere first, so that no reader finds an empty file.
        ready, _ = self._files(f"{self.path(layer, name)}/{VERSIONS}/_{version}")
        stream = files.create(ready, False)
        stream.writeUTF(version)
        stream.close()
        try:
            files.create(self._files(f"{path}_taken")[0], False).close()
        except Py4JJavaError:
            return False
        return files.rename(ready, path)

    def publish(self, layer: str, name: str, write: Callable[[str], None], new: bool = False, after: int | None = None) -> None:
        """Let ``write`` fill a new version's folder, then make it the table.

        With ``new`` the table must not exist, neither before nor after the write.  With
        ``after`` it must still have that many versions, because the new one builds on them.
        """
        numbers = self.versions(layer, name)
        if new and (numbers or self.read(layer, name) is not None):
            raise TableExists(f"{layer}.{name}")
        version = f"version-{uuid.uuid4().hex}"
        write(f"{self.path(layer, name)}/{version}")
        number = after if after is not None else numbers[-1] + 1 if numbers else 0
        while not self._commit(layer, name, number, version):
            if after is not None:
                raise TableChanged(f"{layer}.{name}")
            if new:
                raise TableExists(f"{layer}.{name}")
            number += 1

    def partition(self, layer: str, name: str, partition: str, value: str) -> str:
        """The folder of the partition ``value`` of ``partition``."""
        folder = re.sub(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""", lambda c: f"%{ord(c[0]):02X}", value)
        return f"{self.path(layer, name)}/{partition}={folder}"

    # ---------------------------------------------------------------- writes
    def write_partition(self, df: DataFrame, layer: str, name: str, partition: str) -> None:
        """Write ``df`` as the partitions it holds of ``partition``, replacing only those."""
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(partition)
            .parquet(self.path(layer, name))
        )

    def write_one_partition(self, df: DataFrame, layer: str, name: str, partition: str, value: str) -> None:
        """Write ``df`` as the whole partition ``value`` of ``partition``, replacing only that.

        All rows go to one folder, so they are written as they come.  :meth:`write_partition`
        sorts them by partition first, which takes memory for all rows of a task.
        """
        df.write.mode("overwrite").parquet(self.partition(layer, name, partition, value))

    def replace(self, df: DataFrame, layer: str, name: str, check: bool = True, limits: dict | None = None) -> None:
        """Replace a table wholesale.

        Its NOT NULL and length contracts are checked while the rows are written.  A
        breach raises, and the old table stays.
        """
        self.publish(layer, name, self._checked(df, name, limits) if check else df.write.parquet)

    def _checked(self, df: DataFrame, name: str, limits: dict | None = None) -> Callable[[str], None]:
        return lambda folder: write_checked(df, folder, name, limits)

    def create(self, df: DataFrame, layer: str, name: str) -> None:
        """Create a table that must not exist yet; of two creations at once one succeeds.

        Raises :class:`TableExists` otherwise.  A breach of the table's contract, or a
        write that fails half-way, leaves no table.
        """
        self.publish(layer, name, self._checked(df, name), new=True)

    def create_once(self, build: Callable[[], DataFrame], layer: str, name: str) -> bool:
        """Create a table unless it exists, which is looked up before anything is built; says whether it did."""
        if self.read(layer, name) is not None:
            return False
        try:
            self.create(build(), layer, name)
        except TableExists:
            return False
        return True
