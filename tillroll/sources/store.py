"""Versioned Parquet tables with atomic publication.

A table lives in one folder::

    <table>/tillroll_write=<id>/[<partition>=<value>/]part-*.parquet   data of one write attempt
    <table>/_versions/<n>.json                                      the record of version n

Each attempt writes to a folder of its own, and a version exists once its record does. The record is
one small file, written last and moved into place as a whole, so a writer that fails or is
stopped at any point leaves nothing that readers see or that stands in the way of the next attempt.

A record lists the folders of its snapshot, one for each partition and write. A new version can therefore
replace some partitions and keep the others where they are. It also carries how far each stream
has come, so a batch that is delivered again is recognised from the newest record alone.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid
from collections import Counter
from dataclasses import asdict, dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WRITE_COLUMN = "tillroll_write"
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


class ConcurrentWrite(RuntimeError):
    """Another writer has published the version that this one was about to publish."""


@dataclass
class Commit:
    """The record of one version."""

    version: int
    schema: str
    partition_by: list[str]
    folders: list[str]
    streams: dict[str, int] = field(default_factory=dict)   # last batch of each stream in this version
    base: int | None = None                                 # the version that streams started from
    layout: dict[str, int] = field(default_factory=dict)    # how many values a hashed partition column has
    meta: dict = field(default_factory=dict)


class TableStore:
    """A folder of versioned tables on shared storage."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: dict[str, set[str]] = {}

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    # -- files, through Hadoop's file systems, so any path that Spark reads will do ------------------
    def _path(self, path: str):
        found = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return found.getFileSystem(self.spark._jsc.hadoopConfiguration()), found

    def _names(self, folder: str) -> list[tuple[str, bool]]:
        """Names in a folder, and whether each is a folder; none if it doesn't exist."""
        fs, path = self._path(folder)
        return [(s.getPath().getName(), s.isDirectory()) for s in fs.listStatus(path)] if fs.exists(path) else []

    def _record(self, name: str, version: int) -> Commit:
        fs, path = self._path(f"{self.table_dir(name)}/_versions/{version:010d}.json")
        stream = fs.open(path)
        try:
            return Commit(**json.loads(bytes(stream.readAllBytes())))
        finally:
            stream.close()

    # -- reading -----------------------------------------------------------------------
    def versions(self, name: str) -> list[int]:
        names = self._names(f"{self.table_dir(name)}/_versions")
        return sorted(int(n[:-5]) for n, _ in names if n.endswith(".json") and n[:-5].isdigit())

    def latest(self, name: str) -> Commit | None:
        versions = self.versions(name)
        return self._record(name, versions[-1]) if versions else None

    def commits(self, name: str) -> list[Commit]:
        """The records of all versions, oldest first (for inspection; jobs need only the latest)."""
        return [self._record(name, v) for v in self.versions(name)]

    def exists(self, name: str) -> bool:
        return bool(self.versions(name))

    def schema(self, name: str) -> T.StructType:
        """Columns of the stored table, without reading its data."""
        return T.StructType.fromJson(json.loads(self._existing(name).schema))

    def _existing(self, name: str) -> Commit:
        commit = self.latest(name)
        if commit is None:
            raise FileNotFoundError(f"table {name!r} has no version under {self.root}")
        return commit

    def writes(self, name: str) -> Counter[tuple]:
        """How many writes each partition is made of, by its values as text."""
        return Counter(map(self._values, self._existing(name).folders))

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """The table as of ``version`` (default: the latest)."""
        return self._snapshot(name, self._existing(name) if version is None else self._record(name, version))

    def _snapshot(self, name: str, commit: Commit) -> DataFrame:
        schema = T.StructType.fromJson(json.loads(commit.schema))
        if not commit.folders:
            return self.spark.createDataFrame([], schema)
        stored = [f for f in schema.fields if f.name not in commit.partition_by]
        parts = [f for f in schema.fields if f.name in commit.partition_by]
        files = T.StructType([*stored, T.StructField(WRITE_COLUMN, T.StringType()), *parts])
        df = (self.spark.read.schema(files).option("basePath", self.table_dir(name))
              .parquet(*(f"{self.table_dir(name)}/{folder}" for folder in commit.folders)))
        return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])

    # -- writing -----------------------------------------------------------------------
    def publish(self, name: str, df: DataFrame, *, partition_by: list[str] | None = None,
                replace_partitions: DataFrame | None = None, append: bool = False,
                stream: tuple[str, int] | None = None, base: bool = False, layout: dict[str, int] | None = None,
                meta: dict | None = None, arranged: bool = False) -> int:
        """Write ``df`` as the next version and return its number.

        The new version replaces the whole table. With ``replace_partitions`` (a DataFrame of partition
        values, e.g. the months a batch touched) ``df`` has the new content of exactly these
        partitions, and the others are kept; with ``append`` everything is kept and ``df`` is added. Neither rewrites
        what is kept. To join the files of many small appends, publish the table as read.
        ``stream`` records the stream and batch that the version holds, and ``base`` marks it as the
        version that streams start from. ``layout`` is kept by later versions. Rows that are ``arranged`` already are
        written by the tasks that hold them.
        """
        partition_by = list(partition_by or [])
        before = self.latest(name)
        folder = f"{WRITE_COLUMN}={uuid.uuid4().hex}"
        # Rebalancing merges small shuffle blocks and splits large ones, so a partition
        # folder gets a few well-sized files instead of one for each task.
        rows = df.hint("rebalance", *partition_by) if partition_by and not arranged else df
        rows.write.partitionBy(*partition_by).option("compression", "zstd").parquet(f"{self.table_dir(name)}/{folder}")
        self._written.setdefault(name, set()).add(folder)
        folders = self._partition_folders(name, folder, len(partition_by))
        if before is not None and append:
            folders = before.folders + folders
        elif before is not None and replace_partitions is not None:
            if before.partition_by != partition_by:
                raise ValueError("partition layout differs from the previous version")
            replaced = {tuple(None if v is None else str(v) for v in row)
                        for row in replace_partitions.select(*partition_by).distinct().collect()}
            folders = [f for f in before.folders if self._values(f) not in replaced] + folders
        version = 1 if before is None else before.version + 1
        streams = dict(before.streams) if before is not None else {}
        if stream is not None:
            streams[stream[0]] = stream[1]
        started = version if base else before.base if before is not None else None
        self._commit(name, Commit(
            version=version, schema=df.schema.json(), partition_by=partition_by, folders=folders, streams=streams,
            base=started, layout=layout or (before.layout if before is not None else {}), meta={**(meta or {}), "committed_at": _dt.datetime.now(_dt.timezone.utc).isoformat()}))
        return version

    def _commit(self, name: str, commit: Commit) -> None:
        """Make a version visible: its record appears whole or not at all."""
        folder = f"{self.table_dir(name)}/_versions"
        fs, draft = self._path(f"{folder}/.{uuid.uuid4().hex}.draft")
        _, final = self._path(f"{folder}/{commit.version:010d}.json")
        stream = fs.create(draft, False)
        stream.write(bytearray(json.dumps(asdict(commit)).encode()))
        stream.close()
        if fs.exists(final) or not fs.rename(draft, final):
            fs.delete(draft, False)
            raise ConcurrentWrite(f"version {commit.version} of {name!r} was published by another writer")

    def _partition_folders(self, name: str, folder: str, depth: int) -> list[str]:
        if depth == 0:
            return [folder]
        inner = [f"{folder}/{n}" for n, is_folder in self._names(f"{self.table_dir(name)}/{folder}") if is_folder and "=" in n]
        return [f for sub in sorted(inner) for f in self._partition_folders(name, sub, depth - 1)]

    @staticmethod
    def _values(folder: str) -> tuple:
        """Partition values that a folder's name spells out."""
        raw = [part.partition("=")[2] for part in folder.split("/")[1:]]
        return tuple(None if v == NULL_FOLDER else unquote(v) for v in raw)

    def clean(self, name: str, keep: int = 2) -> int:
        """Delete data that this instance wrote and that no kept version needs; returns the folders deleted.

        The last ``keep`` versions and the one that streams started from are kept. Older versions written by this
        instance can no longer be read afterwards. Data of other writers is never touched.
        """
        versions = self.versions(name)
        kept = [self._record(name, v) for v in versions[-keep:]]
        if kept and kept[-1].base is not None:
            kept.append(self._record(name, kept[-1].base))
        needed = {folder.split("/")[0] for commit in kept for folder in commit.folders}
        unused = self._written.get(name, set()) - needed
        for folder in unused:
            fs, path = self._path(f"{self.table_dir(name)}/{folder}")
            fs.delete(path, True)
        self._written[name] = self._written.get(name, set()) & needed
        return len(unused)
