"""Versioned table storage with per-source publication.

Parquet folders cannot update or delete rows, and overwriting a folder that a
job is still reading destroys its input.  ``TableStore`` therefore never
overwrites data in place:

* every write goes to a fresh version folder
  ``<root>/<table>/<partition>/<uuid>``;
* what a table *is* is recorded in a small manifest per partition (a source
  system such as ``SAKILA``, or ``ALL`` for unpartitioned tables):
  ``<root>/_manifests/<partition>/<seq>.json`` maps each table to its list of
  version folders;
* publishing writes the next manifest under a temporary name and renames it;
  readers take the highest one.  So a set of tables written together becomes
  visible together, or not at all.  This needs a file system whose rename is
  atomic and refuses an existing target, such as HDFS or a store with a
  hierarchical namespace; on plain object stores and local disks let one
  writer at a time publish.

A ``TableStore`` instance reads each manifest once and keeps it until it
publishes to that partition itself, so a job sees one consistent snapshot of
the tables; open a new instance to see what other writers published since.

Replacing one source's rows therefore rewrites only that source's data, an
empty input still clears it, and a failed load leaves the previous manifest -
and so the previous rows - in place.  Appends add a version folder to the
table's list.  Old version folders are left for a retention job; the library
deletes only folders it created in the same run (an aborted write).
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

MANIFESTS = "_manifests"
ALL = "ALL"


class PublishConflict(RuntimeError):
    """Another writer published to the partition first."""


class _FS:
    """Minimal Hadoop FileSystem access (works for any URI the cluster reads)."""

    def __init__(self, spark: SparkSession):
        self._gateway = spark.sparkContext._gateway
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self, p: str):
        return self._path(p).getFileSystem(self._conf)

    def exists(self, p: str) -> bool:
        return bool(self._fs(p).exists(self._path(p)))

    def list_names(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs(p).listStatus(self._path(p))]

    def create_text(self, p: str, text: str) -> None:
        """Create a new file that is never seen half-written; fails if it exists."""
        folder, _, name = p.rpartition("/")
        aside = f"{folder}/.{name}.{uuid.uuid4().hex}"
        out = self._fs(aside).create(self._path(aside), False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        target = self._fs(p).makeQualified(self._path(p))
        files = self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), self._conf)
        refuse_existing = self._gateway.new_array(self._jvm.org.apache.hadoop.fs.Options.Rename, 0)
        try:
            files.rename(self._fs(p).makeQualified(self._path(aside)), target, refuse_existing)
        except Exception:
            self.delete_own(aside)
            raise

    def read_text(self, p: str) -> str:
        fs = self._fs(p)
        stream = fs.open(self._path(p))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def delete_own(self, p: str) -> None:
        """Remove a file or folder this process created in the current run."""
        self._fs(p).delete(self._path(p), True)


class TableStore:
    """Tables under one root folder, published per partition via manifests."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = _FS(spark)
        self._manifests: dict[str, tuple[int, dict[str, list[str]]]] = {}
        self._partitions: list[str] | None = None
        self._lock = threading.Lock()

    # Manifests.

    def _manifest_dir(self, partition: str) -> str:
        return f"{self.root}/{MANIFESTS}/{partition}"

    def _read_latest_manifest(self, partition: str) -> tuple[int, dict[str, list[str]]]:
        names = sorted(n for n in self.fs.list_names(self._manifest_dir(partition)) if n.endswith(".json") and n[0] != ".")
        if not names:
            return 0, {}
        latest = names[-1]
        return int(latest.split(".")[0]), json.loads(self.fs.read_text(f"{self._manifest_dir(partition)}/{latest}"))

    def _latest_manifest(self, partition: str) -> tuple[int, dict[str, list[str]]]:
        with self._lock:
            if partition not in self._manifests:
                self._manifests[partition] = self._read_latest_manifest(partition)
            return self._manifests[partition]

    def partitions(self) -> list[str]:
        with self._lock:
            if self._partitions is None:
                self._partitions = sorted(self.fs.list_names(f"{self.root}/{MANIFESTS}"))
            return list(self._partitions)

    def versions(self, table: str, partition: str) -> list[str]:
        return list(self._latest_manifest(partition)[1].get(table, []))

    # Writing.

    def write_version(self, df: DataFrame, table: str, partition: str = ALL) -> str:
        """Write ``df`` to a fresh version folder (not yet visible) and return it."""
        path = f"{self.root}/{table}/{partition}/{uuid.uuid4().hex}"
        try:
            df.write.mode("errorifexists").parquet(path)
        except Exception:
            if self.fs.exists(path):
                self.fs.delete_own(path)
            raise
        return path

    def publish(
        self,
        partition: str,
        replace: Mapping[str, str] | None = None,
        append: Mapping[str, str] | None = None,
        if_unchanged: bool = False,
    ) -> None:
        """Make written versions visible in one step for one partition.

        Builds on the partition's latest manifest on storage; if another
        writer published in between, creating the same next manifest fails
        instead of overwriting theirs.  With ``if_unchanged`` it fails too if
        they published after this store had read the partition, for writers
        whose rows depend on what they read.
        """
        read = self._latest_manifest(partition)[0] if if_unchanged else None
        with self._lock:
            seq, manifest = self._read_latest_manifest(partition)
            if if_unchanged and seq != read:
                raise PublishConflict(f"{partition} is at {seq}, not at {read}")
            manifest = {k: list(v) for k, v in manifest.items()}
            for table, path in (replace or {}).items():
                manifest[table] = [path]
            for table, path in (append or {}).items():
                manifest.setdefault(table, []).append(path)
            path = f"{self._manifest_dir(partition)}/{seq + 1:012d}.json"
            try:
                self.fs.create_text(path, json.dumps(manifest, indent=1))
            except Exception as error:
                if self.fs.exists(path):
                    raise PublishConflict(f"{path} exists") from error
                raise
            self._manifests[partition] = (seq + 1, manifest)
            if self._partitions is not None and partition not in self._partitions:
                self._partitions = sorted([*self._partitions, partition])

    def replace(self, df: DataFrame, table: str, partition: str = ALL) -> None:
        """Replace the rows of one partition of ``table`` (all of it for ALL)."""
        self.publish(partition, replace={table: self.write_version(df, table, partition)})

    def refresh(self, df: DataFrame, table: str, partition: str = ALL) -> tuple[int, int]:
        """Replace a table partition and report its row counts (before, after)."""
        versions = self.versions(table, partition)
        before = self.spark.read.parquet(*versions).count() if versions else 0
        self.replace(df, table, partition)
        return before, self.spark.read.parquet(*self.versions(table, partition)).count()

    def append(self, df: DataFrame, table: str, partition: str = ALL) -> None:
        self.publish(partition, append={table: self.write_version(df, table, partition)})

    def clear(self, table: str, schema: StructType, partition: str = ALL) -> None:
        """Publish an empty version (the table exists, with no rows)."""
        self.replace(self.spark.createDataFrame([], schema), table, partition)

    # Reading.

    def paths(self, table: str) -> list[str]:
        out: list[str] = []
        for partition in self.partitions():
            out.extend(self.versions(table, partition))
        return out

    def exists(self, table: str) -> bool:
        return any(table in self._latest_manifest(p)[1] for p in self.partitions())

    def read(self, table: str, schema: StructType | None = None) -> DataFrame | None:
        """The current rows of ``table`` across all partitions (None if never written)."""
        paths = self.paths(table)
        if not paths:
            return None if schema is None else self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*paths)
