"""Versioned Parquet tables with an applied-batch log.

A stored table is a folder::

    <root>/v=000001-5f3a9c1e/   one complete Parquet copy per version and attempt
    <root>/_commits/000001.json {"version": 1, "batches": [...], ...}

A version becomes visible only when its commit file is created, and commit
files are created with ``overwrite=false`` through the Hadoop FileSystem API,
which is atomic on HDFS and local disks and refuses a second writer of the
same version. Readers take the highest commit. Each attempt writes to a folder
of its own, which the commit file names, so a run that stops or fails before
committing leaves an unreferenced folder and is simply redone; a batch already named in the latest commit is skipped, so re-running
it changes nothing. Nothing is ever deleted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


class CommitConflict(RuntimeError):
    """Another writer committed the same version first."""


class _FS:
    """The few Hadoop FileSystem calls the store needs (works for any Hadoop URI)."""

    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._path = jvm.org.apache.hadoop.fs.Path(root)
        self._fs = self._path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def path(self, rel: str):
        return self._jvm.org.apache.hadoop.fs.Path(self._path, rel)

    def exists(self, rel: str) -> bool:
        return bool(self._fs.exists(self.path(rel)))

    def list_names(self, rel: str) -> list[str]:
        if not self.exists(rel):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(self.path(rel))]

    def read_text(self, rel: str) -> str:
        stream = self._fs.open(self.path(rel))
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

    def create_exclusive(self, rel: str, text: str) -> None:
        """Create a new file; raises ``CommitConflict`` if it already exists."""
        try:
            out = self._fs.create(self.path(rel), False)
        except Exception as e:
            if self.exists(rel):
                raise CommitConflict(rel) from e
            raise
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()


class VersionedTable:
    """A Parquet table that is replaced as one unit and remembers applied batches."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = _FS(spark, self.root)

    # -- reading ---------------------------------------------------------
    def latest_commit(self) -> dict | None:
        names = sorted(n for n in self._fs.list_names("_commits") if n.endswith(".json"))
        if not names:
            return None
        return json.loads(self._fs.read_text(f"_commits/{names[-1]}"))

    def version(self) -> int:
        c = self.latest_commit()
        return c["version"] if c else 0

    def applied(self) -> list:
        c = self.latest_commit()
        return list(c["batches"]) if c else []

    def read(self) -> DataFrame | None:
        c = self.latest_commit()
        return None if c is None else self._at(c)

    def read_previous(self) -> DataFrame | None:
        """The table as it was before the latest commit; None if there was none."""
        version = self.version() - 1
        return self._at(json.loads(self._fs.read_text(f"_commits/{version:06d}.json"))) if version > 0 else None

    def _at(self, commit: dict) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{commit['path']}")

    # -- writing ---------------------------------------------------------
    def commit(self, df: DataFrame, batches: Iterable = (), partition_by: Iterable[str] = (), **info) -> int:
        """Write ``df`` as the next version and make it current.

        With ``partition_by``, readers prune the version's files on filters of
        those columns.
        """
        prev = self.latest_commit()
        version = (prev["version"] if prev else 0) + 1
        rel = f"v={version:06d}-{uuid.uuid4().hex[:8]}"
        df.write.partitionBy(*partition_by).parquet(f"{self.root}/{rel}")
        done = (list(prev["batches"]) if prev else []) + [b for b in batches]
        record = {"version": version, "path": rel, "batches": done, **info}
        self._fs.create_exclusive(f"_commits/{version:06d}.json", json.dumps(record, default=str))
        return version
