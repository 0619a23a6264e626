"""Stored tables that runs and stream batches commit into, exactly once.

A stored table is a folder of immutable Parquet folders plus a commit log
(``_commits``). A commit is a marker file whose name records its sequence
number, the id of the run or stream batch that made it, and the data folder it
makes visible. Markers are created only after their data is fully written and
nothing is ever deleted, so:

* a run that stops part way leaves an uncommitted folder that readers ignore;
* of several commits under one run id only the first counts, so a repeated
  run, a replayed stream batch or two writers of one run change nothing;
* a compaction lists the folders that it merges and replaces just those, so a
  commit made meanwhile stays. A compaction of folders that another one has
  replaced already is ignored.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession

_COMMITS = "_commits"
#: Encoded run ids hold no plain "!".
_COMPACTION = "!compaction"
_END = "end"
_LONGEST_ID = 150


@dataclass(frozen=True)
class Commit:
    seq: int
    run: str
    folder: str


def _file_name(run: str) -> str:
    """A run id as part of a file name, different for different ids."""
    name = quote(run, safe="").replace("_", "%5F")
    return name if len(name) <= _LONGEST_ID else f"%00{hashlib.sha256(run.encode()).hexdigest()}"


class BatchLog:
    """A table made of committed deltas, one per run or stream batch.

    ``read`` returns the rows of all live folders; the caller merges them
    (sum, max, latest...). ``compact`` stores such a merged result in their
    place, so later reads start from it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._Path = self._jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._read: list[Commit] = []

    def _markers(self) -> list[tuple[int, str, str]]:
        """(sequence number, kind or encoded run id, folder) in order."""
        log = self._Path(f"{self.path}/{_COMMITS}")
        if not self._fs.exists(log):
            return []
        names = [status.getPath().getName().split("__") for status in self._fs.listStatus(log)]
        return sorted((int(n[0]), n[1], n[2]) for n in names if len(n) == 3 and n[0].isdigit())

    def _commits(self) -> list[tuple[Commit, str]]:
        first: dict[str, tuple[Commit, str]] = {}
        for seq, name, folder in self._markers():
            if name != _COMPACTION:
                first.setdefault(name, (Commit(seq, unquote(name), folder), name))
        return list(first.values())

    def commits(self) -> list[Commit]:
        """The commit of each run, in order."""
        return [c for c, _ in self._commits()]

    def _replaced(self, marker: tuple[int, str, str]) -> list[str] | None:
        """The folders that a compaction replaces; None while it is being written."""
        stream = self._fs.open(self._Path(f"{self.path}/{_COMMITS}/{marker[0]:010d}__{marker[1]}__{marker[2]}"))
        try:
            lines = self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").split("\n")
        finally:
            stream.close()
        return lines[:-1] if lines[-1] == _END else None

    def live_commits(self) -> list[Commit]:
        """The commits and compactions that make up the table."""
        live = {c.folder: c for c in self.commits()}
        for marker in self._markers():
            if marker[1] == _COMPACTION:
                replaced = self._replaced(marker)
                if replaced and all(f in live for f in replaced):
                    for f in replaced:
                        del live[f]
                    live[marker[2]] = Commit(marker[0], _COMPACTION, marker[2])
        return list(live.values())

    def _store(self, df: DataFrame, name: str, content: str = "") -> None:
        folder = f"data-{uuid.uuid4().hex}"
        df.write.parquet(f"{self.path}/{folder}")
        markers = self._markers()
        seq = markers[-1][0] + 1 if markers else 1
        out = self._fs.create(self._Path(f"{self.path}/{_COMMITS}/{seq:010d}__{name}__{folder}"), False)
        out.write(bytearray(content.encode()))
        out.close()

    def commit(self, df: DataFrame, run: str) -> bool:
        """Write ``df`` and commit it under ``run``; False if ``run`` is committed."""
        name = _file_name(run)
        if any(n == name for _, n in self._commits()):
            return False
        self._store(df, name)
        return True

    def read(self) -> DataFrame | None:
        self._read = self.live_commits()
        if not self._read:
            return None
        return self.spark.read.parquet(*[f"{self.path}/{c.folder}" for c in self._read])

    def compact(self, merged: DataFrame) -> None:
        """Store ``merged``, made from the latest ``read()``, in place of what that read."""
        if len(self._read) > 1:
            self._store(merged, _COMPACTION, "\n".join([*(c.folder for c in self._read), _END]))
