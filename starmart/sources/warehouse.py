"""A versioned Parquet warehouse with all-or-nothing publishing.

Parquet tables cannot be updated in place, and a load must make seven tables
visible together.  Each table is therefore a list of Parquet folders
(segments).  A change writes new segments into a fresh staging folder that
no reader looks at; publishing renames one small manifest into the
``_versions`` folder.  Readers take the newest manifest, so they see either
the whole change or none of it, and a stopped job leaves only an unreferenced
staging folder behind.

A change always becomes the version after the one it began from.  A manifest
is never replaced, so of two changes begun from one version the second fails
and no published row is lost.

Sale lines are by far the largest table.  They lie in folders by the month of
their invoice, which lets a report read its own months only, and changes to
products don't rewrite them: ``product_changes`` holds what lines of earlier
versions are read with (:mod:`starmart.sources.line_changes`).
"""

from __future__ import annotations

import datetime as _dt
import itertools
import json
import re
import tempfile
import uuid
from collections import defaultdict
from dataclasses import dataclass, field
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.schema import ALL_TABLES, WAREHOUSE_TABLES, Star, conform
from starmart.sources.line_changes import with_product_changes

#: A column that splits the segment being written into folders, one for each month as yyyymm.
MONTH = "sale_month"


def workspace(spark: SparkSession) -> str:
    """The shared folder that jobs write their tables to.

    It is the cluster's ``spark.checkpoint.dir``.  Only when that is unset, as
    in a local test session, a new local folder is taken and set for the
    session, so that ``DataFrame.checkpoint`` works as well.  On a cluster
    that would be a folder of one machine, so the setting is required there.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        folder = tempfile.mkdtemp(prefix="starmart-")
        try:
            spark.conf.set("spark.checkpoint.dir", folder)
        except Exception:
            pass
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


class ConcurrentChange(RuntimeError):
    """Another change was published since this one began; nothing of this one was."""


def _path(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path in it."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm_path


def _written(path: str) -> int:
    """The version that wrote a segment."""
    return int(re.search(r"/v(\d+)-[0-9a-f]+/", path)[1])


def _in_months(path: str, months: tuple[int, int]) -> bool:
    """Whether a segment can hold lines of these months; one without a known month always can."""
    month = re.search(rf"/{MONTH}=(\d+)$", path)
    return month is None or months[0] <= int(month[1]) <= months[1]


@dataclass
class Snapshot:
    """One published version: table name to its Parquet folders."""

    version: int
    tables: dict[str, list[str]]


@dataclass
class Transaction:
    """Writes of one change; invisible until :meth:`commit`."""

    warehouse: "Warehouse"
    version: int
    folder: str
    tables: dict[str, list[str]]
    written: list[str] = field(default_factory=list)
    committed: bool = False
    _serial: itertools.count = field(default_factory=itertools.count)

    def table(self, name: str) -> DataFrame:
        return self.warehouse.table(name, Snapshot(self.version, self.tables))

    def star(self) -> Star:
        return self.warehouse.star(Snapshot(self.version, self.tables))

    def _write(
        self, name: str, df: DataFrame, sort_by: tuple[str, ...] | None, keep: tuple[str, ...] = ()
    ) -> str:
        months = (MONTH,) if MONTH in df.columns else ()
        keep, sort_by = (*keep, *months), sort_by and (*months, *sort_by)
        schema = WAREHOUSE_TABLES[name][0]
        out = conform(df, schema)
        if keep:
            # Extra columns (such as load bookkeeping) ride along; readers select
            # the declared schema and never see them.
            declared = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
            out = df.select(*declared, *keep)
        if sort_by:
            # Range-partition and sort so each file holds a narrow key range and
            # Parquet row-group statistics let range reads skip the rest.
            out = out.repartitionByRange(*sort_by).sortWithinPartitions(*sort_by)
        path = f"{self.folder}/{name}/part-{next(self._serial):04d}"
        out.write.mode("errorifexists").partitionBy(*months).parquet(path)
        self.written.append(path)
        return path

    def segments(self, path: str) -> list[str]:
        """The segments that were written to ``path``: its folders by month, or ``path`` itself."""
        system, folder = _path(self.warehouse.spark, path)
        names = [status.getPath().getName() for status in system.listStatus(folder)]
        return sorted(f"{path}/{name}" for name in names if name.startswith(f"{MONTH}=")) or [path]

    def append(self, name: str, df: DataFrame, sort_by: tuple[str, ...] | None = None) -> DataFrame:
        """Add the rows of ``df`` to ``name`` as a new segment; returns the new rows."""
        path = self._write(name, df, sort_by)
        self.tables[name] = [*self.tables.get(name, []), *self.segments(path)]
        return self.warehouse._read(name, self.segments(path))

    def replace(self, name: str, df: DataFrame, sort_by: tuple[str, ...] | None = None) -> DataFrame:
        """Make ``df`` the whole content of ``name``; returns the new table."""
        path = self._write(name, df, sort_by)
        self.tables[name] = self.segments(path)
        return self.table(name)

    def discard(self, name: str | None = None) -> None:
        """Delete this change's own staging folder, or the part ``name`` of it."""
        system, path = _path(self.warehouse.spark, f"{self.folder}/{name}" if name else self.folder)
        system.delete(path, True)

    def commit(self) -> Snapshot:
        """Publish every table of this transaction at once."""
        if self.committed:
            raise RuntimeError("transaction already committed")
        self.warehouse._publish(self.version, self.folder, self.tables)
        self.committed = True
        return Snapshot(self.version, dict(self.tables))


class Warehouse:
    """The star tables of one retail warehouse, under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_versions"

    def _publish(self, version: int, folder: str, tables: dict[str, list[str]]) -> None:
        """Make ``version`` visible by renaming its manifest; fails if that version exists."""
        jvm, gateway = self.spark.sparkContext._jvm, self.spark.sparkContext._gateway
        system, draft = _path(self.spark, f"{folder}/manifest.json")
        _, final = _path(self.spark, f"{self.log_path}/{version:09d}.json")
        system.mkdirs(final.getParent())
        now = _dt.datetime.now(_dt.timezone.utc).isoformat()
        out = system.create(draft, False)
        out.write(bytearray(json.dumps({"version": version, "committed_at": now, "tables": tables}).encode()))
        out.close()
        files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(final.toUri(), self.spark.sparkContext._jsc.hadoopConfiguration())
        no_overwrite = gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
        try:
            files.rename(system.makeQualified(draft), system.makeQualified(final), no_overwrite)
        except Py4JJavaError as error:
            if "AlreadyExists" not in str(error.java_exception):
                raise
            raise ConcurrentChange(f"version {version} was published since this change began") from error

    def current(self) -> Snapshot | None:
        """The newest published version, or None for an empty warehouse."""
        system, folder = _path(self.spark, self.log_path)
        names = [status.getPath().getName() for status in system.listStatus(folder)] if system.exists(folder) else []
        versions = [name for name in names if re.fullmatch(r"\d+\.json", name)]
        if not versions:
            return None
        text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils
        stream = system.open(_path(self.spark, f"{self.log_path}/{max(versions)}")[1])
        manifest = json.loads(text.toString(stream, "UTF-8"))
        stream.close()
        return Snapshot(manifest["version"], manifest["tables"])

    def _read(self, name: str, paths: list[str]) -> DataFrame:
        schema = WAREHOUSE_TABLES[name][0]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _lines(self, tables: dict[str, list[str]], months: tuple[int, int] | None) -> DataFrame:
        """Sale lines, each with the changes that were made to its product since it was stored."""
        by_changes = defaultdict(list)
        for path in tables.get("lines", []):
            if months is None or _in_months(path, months):
                by_changes[tuple(c for c in tables.get("product_changes", []) if _written(c) > _written(path))].append(path)
        parts = [
            with_product_changes(self._read("lines", paths), self._read("product_changes", list(changes))) if changes else self._read("lines", paths)
            for changes, paths in by_changes.items()
        ]
        return reduce(DataFrame.unionByName, parts) if parts else self._read("lines", [])

    def table(self, name: str, snapshot: Snapshot | None = None, months: tuple[int, int] | None = None) -> DataFrame:
        """One table of the newest (or the given) version.

        With ``months``, first and last as yyyymm, sale lines of other months
        needn't be there and their files aren't read; other tables are whole.
        """
        snap = snapshot if snapshot is not None else self.current()
        tables = snap.tables if snap else {}
        return self._lines(tables, months) if name == "lines" else self._read(name, tables.get(name, []))

    def star(self, snapshot: Snapshot | None = None, months: tuple[int, int] | None = None) -> Star:
        """All tables of the newest (or the given) version, with the sale lines of all or certain ``months``."""
        snap = snapshot if snapshot is not None else self.current()
        return Star(**{name: self.table(name, snap, months) for name in ALL_TABLES}, version=snap.version if snap else 0)

    def branch(self, root: str) -> "Warehouse":
        """A new warehouse at ``root`` whose first version shares this one's newest tables.

        Only a manifest is written; the data folders are referenced, not copied,
        so changes can be tried out without touching this warehouse.
        """
        other = Warehouse(self.spark, root)
        snap = self.current()
        if snap:
            other._publish(snap.version, f"{other.root}/v{snap.version:06d}-{uuid.uuid4().hex[:12]}", snap.tables)
        return other

    def begin(self, since: int | None = None) -> Transaction:
        """Start a change on top of the newest version, in a fresh staging folder.

        ``since`` is the version that the change was worked out from; if there
        is a newer one by now, it fails at once.
        """
        base = self.current() or Snapshot(0, {})
        if since is not None and since != base.version:
            raise ConcurrentChange(f"version {base.version} was published since this change began from {since}")
        folder = f"{self.root}/v{base.version + 1:06d}-{uuid.uuid4().hex[:12]}"
        return Transaction(self, base.version + 1, folder, dict(base.tables))
