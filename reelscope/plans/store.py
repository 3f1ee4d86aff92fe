"""A folder of stored tables with an atomic commit log.

Parquet files cannot be updated in place, and a job must never overwrite a
path it is reading.  Each write therefore goes to a fresh version folder, and
a commit appends one log entry naming the current folder of *every* table.
Readers take the newest log entry, so a set of tables written together (the
four derived tables, say) becomes visible together, and a failed job leaves
the previous versions in force.  Retrying a job writes new version folders
and commits again; nothing is appended twice.

The log is itself a small Parquet dataset (one ``seq=N`` partition per
commit) so it works on any file system Spark writes to.  One writer per store
is assumed, as with a scheduled import.

Large tables are kept *by date*: one directory per value of a date column,
listed in a manifest (one row per date).  A new version rewrites only the
dates it touches and lists the untouched directories of the previous version
unchanged, so a daily import rewrites a few days, not the whole history.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException


class TableStore:
    def __init__(self, spark: SparkSession, root: str, fresh: bool = False):
        """Open the store at ``root``; ``fresh`` declares a new, empty folder
        (nothing is read until the first commit)."""
        self.spark = spark
        self.root = root.rstrip("/")
        self._entries: dict[str, str] | None = {} if fresh else None
        self._seq: int | None = 0 if fresh else None
        # Versions are immutable, so what was read of them is kept by path until they are replaced.
        self._manifests: dict[str, dict[str | None, str]] = {}
        self._schemas: dict[str, StructType] = {}
        self._listed: dict[str, DataFrame] = {}

    # ------------------------------------------------------------------ log
    @property
    def log_path(self) -> str:
        return f"{self.root}/_log"

    def _load(self) -> None:
        try:
            log = self.spark.read.parquet(self.log_path)
            last = log.agg(F.max("seq")).first()[0]
        except AnalysisException:
            last = None
        if last is None:
            self._entries, self._seq = {}, 0
            return
        rows = log.where(F.col("seq") == last).select("name", "path").collect()
        self._entries, self._seq = {r.name: r.path for r in rows}, int(last)

    def entries(self) -> dict[str, str]:
        if self._entries is None:
            self._load()
        return dict(self._entries)

    def has(self, name: str) -> bool:
        return name in self.entries()

    def path(self, name: str) -> str:
        entries = self.entries()
        if name not in entries:
            raise KeyError(f"no stored table {name!r} under {self.root}")
        return entries[name]

    def commit(self, **paths: str | None) -> None:
        """Make the given table versions current together; None removes an entry."""
        entries = self.entries()
        entries.update(paths)
        entries = {name: path for name, path in entries.items() if path is not None}
        seq = self._seq + 1
        listed = self._listing("name", sorted(entries.items()))
        listed.write.mode("errorifexists").parquet(f"{self.log_path}/seq={seq}")
        self._entries, self._seq = entries, seq
        current = set(entries.values())
        for kept in (self._manifests, self._schemas, self._listed):
            for path in kept.keys() - current:
                del kept[path]

    def _listing(self, key: str, rows: list[tuple[str | None, str]]) -> DataFrame:
        """``rows`` as a table of ``key`` and path, built without starting Python workers."""
        columns = {key: [k for k, _ in rows], "path": [path for _, path in rows]}
        schema = pa.schema([(key, pa.string()), ("path", pa.string())])
        return self.spark.createDataFrame(pa.table(columns, schema=schema)).coalesce(1)

    # ------------------------------------------------------------------ data
    def attach(self, name: str, path: str, commit: bool = True) -> None:
        """Register an existing Parquet table as the current version of ``name``.

        With ``commit=False`` the table is in force for this handle at once and
        is written to the log with the next commit.
        """
        if commit:
            self.commit(**{name: path})
        else:
            self.entries()
            self._entries[name] = path

    def new_path(self, name: str) -> str:
        return f"{self.root}/{name}/v-{uuid.uuid4().hex}"

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write a new version of ``name`` (not yet committed) and return its path."""
        path = self.new_path(name)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        else:
            self._schemas[path] = df.schema
        writer.parquet(path)
        return path

    def read(self, name: str) -> DataFrame:
        return self.read_path(self.path(name))

    def read_path(self, path: str) -> DataFrame:
        """Read one table version, committed or not, in either layout."""
        if "/_manifests/" not in path:
            known = self._schemas.get(path)
            return (self.spark.read.schema(known) if known else self.spark.read).parquet(path)
        if path not in self._listed:
            self._listed[path] = self._read_dirs(path, self._manifest_at(path).values())
        return self._listed[path]

    def _read_dirs(self, path: str, dirs: Iterable[str]) -> DataFrame:
        """The rows in some directories of a version kept by date; the others are not even listed."""
        if path not in self._schemas:
            self._schemas[path] = self.spark.read.parquet(f"{path}/_schema").schema
        schema, dirs = self._schemas[path], sorted(dirs)
        return self.spark.read.schema(schema).parquet(*dirs) if dirs else self.spark.createDataFrame([], schema)

    def put(self, name: str, df: DataFrame) -> DataFrame:
        """Write and commit one table; return it read back from storage."""
        self.commit(**{name: self.write(name, df)})
        return self.read(name)

    # ------------------------------------------------------------------ by date
    def is_by_date(self, name: str) -> bool:
        return "/_manifests/" in self.path(name)

    def manifest(self, name: str) -> dict[str | None, str]:
        """Date (as text, None for NULL dates) -> directory of the current version."""
        return self._manifest_at(self.path(name))

    def _manifest_at(self, path: str) -> dict[str | None, str]:
        if path not in self._manifests:
            rows = self.spark.read.parquet(path).select("part", "path").collect()
            self._manifests[path] = {r.part: r.path for r in rows}
        return dict(self._manifests[path])

    def read_dates(self, path: str, dates: set[str | None]) -> DataFrame:
        """The rows of a version that lie under ``dates``; all rows of one not kept by date."""
        if "/_manifests/" not in path:
            return self.read_path(path)
        return self._read_dirs(path, [d for date, d in self._manifest_at(path).items() if date in dates])

    def read_differing(self, old: str, new: str) -> tuple[DataFrame, DataFrame]:
        """The rows of two versions without the dates that both share; all rows unless both are kept by date."""
        if "/_manifests/" not in old or "/_manifests/" not in new:
            return self.read_path(old), self.read_path(new)
        before, after = set(self._manifest_at(old).values()), set(self._manifest_at(new).values())
        return self._read_dirs(old, before - after), self._read_dirs(new, after - before)

    def write_by_date(
        self,
        name: str,
        df: DataFrame,
        date_col: str | Column,
        keep: dict[str | None, str] | None = None,
        sort_by: str | None = "post_id",
    ) -> str:
        """Write ``df`` as one directory per date and return a manifest path
        (not yet committed) listing those directories plus ``keep``.
        ``date_col`` is a column name or an expression over ``df`` (a month, say).

        Rows are rebalanced by date: adaptive execution splits a big date over
        as many tasks as its size asks for and keeps a small one in one file.
        Files are sorted by ``sort_by`` so their statistics prune lookups by
        that key.
        """
        token = uuid.uuid4().hex
        version = f"{self.root}/{name}/v-{token}"
        part = F.col(date_col) if isinstance(date_col, str) else date_col
        parted = df.withColumn("_part", part.cast("string"))
        if sort_by:
            parted = parted.hint("rebalance", "_part").sortWithinPartitions("_part", sort_by)
        parted.write.mode("errorifexists").partitionBy("_part").parquet(version)
        entries: dict[str | None, str] = dict(keep or {})
        for f in self.spark.read.schema(df.schema).parquet(version).inputFiles():
            directory = f.rsplit("/", 1)[0]
            value = unquote(directory.rsplit("/_part=", 1)[1])
            entries[None if value == "__HIVE_DEFAULT_PARTITION__" else value] = directory
        manifest = f"{self.root}/{name}/_manifests/m-{token}"
        rows = [(k, v) for k, v in sorted(entries.items(), key=lambda kv: (kv[0] is None, kv[0] or ""))]
        self._listing("part", rows).write.parquet(manifest)
        df.limit(0).write.parquet(f"{manifest}/_schema")
        self._manifests[manifest] = entries
        self._schemas[manifest] = df.schema
        return manifest
