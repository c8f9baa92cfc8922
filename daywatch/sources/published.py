"""Result tables that readers always see complete, and that a rerun replaces exactly.

Every run writes into a folder of its own, ``<path>/runs/run=<id>``. Only when
all of it is there does the run publish it: one small file under
``<path>/published`` lists the folder of each part, and the newest such file is
what readers follow. So a reader sees the tables of before a run or of after it,
never a mix, a stopped run changes nothing, and rows that a rerun no longer has
are gone. A run may replace all parts or only its own, such as one report date,
and the list can carry notes, such as how far the run got.

Folders that no list names any more stay on disk until the storage's own
clean-up removes them, so a reader that started earlier can finish.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RUN = "run"


@dataclass(frozen=True)
class Listing:
    """What one published list says: the folder of each part, and the notes of the run."""

    number: int = 0
    parts: Mapping[str, str] = field(default_factory=dict)
    notes: Mapping[str, object] = field(default_factory=dict)


@dataclass(frozen=True)
class PublishedTables:
    """Tables under ``path``, read and replaced by parts."""

    spark: SparkSession
    path: str

    def _files(self, *names: str):
        """The file system and path of something below ``path``."""
        where = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(posixpath.join(self.path, *names))
        return where.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), where

    def latest(self) -> Listing:
        """The newest published list; one without parts if nothing has been published."""
        files, folder = self._files("published")
        if not files.exists(folder):
            return Listing()
        names = [s.getPath().getName() for s in files.listStatus(folder)]
        numbers = [int(name.removesuffix(".json")) for name in names if name.endswith(".json")]
        if not numbers:
            return Listing()
        files, file = self._files("published", f"{max(numbers):012d}.json")
        stream = files.open(file)
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return Listing(max(numbers), **json.loads(text))

    def new_folder(self) -> str:
        """A folder for the tables of one run, relative to ``path``; unseen until it is published."""
        return posixpath.join("runs", f"{RUN}={uuid.uuid4().hex}")

    def full_path(self, folder: str) -> str:
        return posixpath.join(self.path, folder)

    def publish(self, parts: Mapping[str, str], notes: Mapping[str, object] | None = None, keep_others: bool = False) -> None:
        """Let readers see ``parts``, names with their folders, instead of all earlier ones or of those so named.

        Two runs that publish at once come one after the other.
        """
        while True:
            known = self.latest()
            content = {
                "parts": {**known.parts, **parts} if keep_others else dict(parts),
                "notes": {**known.notes, **(notes or {})} if keep_others else dict(notes or {}),
            }
            files, draft = self._files("published", f".{uuid.uuid4().hex}")
            stream = files.create(draft)
            stream.write(bytearray(json.dumps(content, ensure_ascii=False), "utf-8"))
            stream.close()
            # A rename shows the whole list at once, and fails where another run was first.
            _, target = self._files("published", f"{known.number + 1:012d}.json")
            if not files.exists(target) and files.rename(draft, target):
                return
            files.delete(draft, False)

    def read(self, schema: T.StructType, *tables: str, format: str = "parquet", **options: str) -> DataFrame:
        """Published rows of ``tables`` (all by default) with the columns of ``schema``; none where nothing is published.

        A table is a part of that name together with all parts named ``<table>/...``.
        """
        listed = self.latest().parts.items()
        folders = {f for name, f in listed if not tables or any(name == t or name.startswith(f"{t}/") for t in tables)}
        if not folders:
            return self.spark.createDataFrame([], schema)
        # All runs lie below one folder, so parts of several runs are one table.
        reader = self.spark.read.schema(schema).format(format).options(**options)
        rows = reader.option("basePath", self.full_path("runs")).load([self.full_path(f) for f in sorted(folders)])
        return rows.select(*schema.names)
