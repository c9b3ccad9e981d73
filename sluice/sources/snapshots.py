"""Parquet tables that a stream changes while others read them.

A table is a folder of Parquet files, grouped by a partition key, and a list of
snapshots.  A snapshot is a small file that names the folders in force for each
key.  Changes are written to new folders first and take effect when the next
snapshot appears under its final name, which happens in one step.  Readers see the
state before or after a change, never half of it; what a failed run has written
without a snapshot is never read.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class SnapshotTable:
    """Rows of ``schema`` below the folder ``root``, grouped by the column ``key``, which is not stored in the files.

    ``key`` should have few values, as a snapshot lists them all.  One stream at a time may write; a second
    writer fails when both publish the same snapshot.  Folders that a later snapshot replaces are removed
    ``keep_s`` seconds afterwards, which leaves running reads their time.  Only folders that this object has
    written itself are removed; those that an earlier run left behind stay, unread.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: str, keep_s: float = 3600):
        self.spark, self.root, self.schema, self.key, self.keep_s = spark, root.rstrip("/"), schema, key, keep_s
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._files = self._path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())
        self._made: set[str] = set()
        self._replaced: list[tuple[float, str]] = []

    def _path(self, name: str):
        return self._hadoop.Path(name)

    def _names(self, folder: str) -> list[str]:
        path = self._path(folder)
        return [f.getPath().getName() for f in self._files.listStatus(path)] if self._files.exists(path) else []

    def _newest(self) -> int:
        numbers = [int(n[:-5]) for n in self._names(f"{self.root}/snapshots") if n.endswith(".json") and n[0] != "."]
        return max(numbers, default=-1)

    def state(self) -> dict:
        """The snapshot in force: ``folders`` per key, the last ``batch`` applied, and what its writer noted."""
        newest = self._newest()
        if newest < 0:
            return {"batch": -1, "folders": {}}
        return json.loads(self.spark.read.text(f"{self.root}/snapshots/{newest:010d}.json", wholetext=True).first()[0])

    def read(self, keys: Iterable[str] | None = None) -> DataFrame:
        """All rows of the snapshot in force, or those of some keys."""
        folders = self.state()["folders"]
        chosen = folders if keys is None else [k for k in keys if k in folders]
        paths = [f"{self.root}/{folder}" for k in chosen for folder in folders[k]]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def write(self, rows: DataFrame, name: str) -> dict[str, str]:
        """Write rows, which have the column ``key`` too, to a new folder; nothing reads it before it is published.

        Returns the folder of each key that has rows.
        """
        folder = f"{name}-{uuid.uuid4().hex}"
        rows.select(self.key, *self.schema.names).write.partitionBy(self.key).parquet(f"{self.root}/{folder}")
        written = {n.split("=", 1)[1]: f"{folder}/{n}" for n in self._names(f"{self.root}/{folder}") if "=" in n}
        self._made.update(written.values())
        return written

    def publish(self, before: dict, **changes) -> None:
        """Put the snapshot ``before`` with ``changes`` in force."""
        after, number = before | changes, self._newest() + 1
        draft, final = (f"{self.root}/snapshots/{n}" for n in (f".{uuid.uuid4().hex}", f"{number:010d}.json"))
        out = self._files.create(self._path(draft))
        out.write(bytearray(json.dumps(after).encode()))
        out.close()
        options = self.spark.sparkContext._gateway.new_array(self._hadoop.Options.Rename, 0)
        context = self._hadoop.FileContext.getFileContext(self._path(final).toUri(), self.spark._jsc.hadoopConfiguration())
        context.rename(self._path(draft), self._path(final), options)

        used = {f for folders in after["folders"].values() for f in folders}
        gone = {f for folders in before["folders"].values() for f in folders} - used
        previous = f"snapshots/{number - 1:010d}.json"
        self._replaced += [(time.monotonic(), f) for f in sorted(gone | {previous}) if f in self._made]
        self._made.add(f"snapshots/{number:010d}.json")
        self._remove_replaced()

    def _remove_replaced(self) -> None:
        due = [f for at, f in self._replaced if time.monotonic() - at >= self.keep_s]
        self._replaced = [(at, f) for at, f in self._replaced if f not in due]
        for name in due:
            self._files.delete(self._path(f"{self.root}/{name}"), True)
            self._made.discard(name)
            parent = name.split("/")[0]
            if parent != "snapshots" and not any("=" in n for n in self._names(f"{self.root}/{parent}")):
                self._files.delete(self._path(f"{self.root}/{parent}"), True)
