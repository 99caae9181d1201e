"""Tables that grow run by run, several of them changed by one commit.

A run writes its rows to folders of its own and then publishes one small commit file that names them. Readers
see only folders that a commit names, so a run that stops halfway changes nothing, and its repeat starts from
the same state. A commit file appears whole, by a rename.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from empcast.session import path_exists

_SCHEMA = "number long, folders map<string, string>, state map<string, long>"


class CommittedTables:
    """Named tables below ``root`` and a ``state`` of whole numbers that each commit replaces."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _commits(self) -> list:
        folder = f"{self.root}/commits"
        if not path_exists(self.spark, folder):
            return []
        return self.spark.read.schema(_SCHEMA).json(folder).orderBy("number").collect()

    def state(self) -> tuple[int, dict[str, int]]:
        """Number of the last commit (0 before the first) and its state."""
        commits = self._commits()
        return (commits[-1]["number"], commits[-1]["state"]) if commits else (0, {})

    def read(self, table: str, schema: str) -> DataFrame:
        """All committed rows of a table."""
        folders = [c["folders"][table] for c in self._commits()]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def append(self, rows: dict[str, DataFrame], after: int, state: dict[str, int]) -> None:
        """Write ``rows`` by table and commit them together with ``state``, as the commit that follows ``after``."""
        run = f"{after + 1:08d}-{uuid.uuid4().hex}"
        folders = {table: f"{self.root}/{table}/{run}" for table in rows}
        for table, df in rows.items():
            df.write.parquet(folders[table])
        self._publish(after + 1, json.dumps({"number": after + 1, "folders": folders, "state": state}))

    def _publish(self, number: int, text: str) -> None:
        context = self.spark.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path
        target, draft = path(f"{self.root}/commits/{number:08d}.json"), path(f"{self.root}/drafts/{uuid.uuid4().hex}")
        fs = target.getFileSystem(context._jsc.hadoopConfiguration())
        out = fs.create(draft, False)
        out.write(bytearray(text.encode()))
        out.close()
        fs.mkdirs(target.getParent())
        if fs.exists(target) or not fs.rename(draft, target):
            raise RuntimeError(f"another run has published commit {number} of {self.root}")
