"""Versioned tables on any Hadoop-compatible file system, written a month at a time.

A table is a set of folders, each with the rows that one load wrote for one month.
A version is a small file ``<root>/<table>/versions/<number>.json`` that names the
folders it consists of. Folders and version files never change once written, so a
reader sees the old version or the new one, never a mix, and a load writes only
the months it touches.

An upsert writes even less: its rows, and the keys that they replace. The list of
folders is in the order of the loads, and a folder of keys hides the rows with these
keys in all folders before it. Every few upserts the table is written anew without
its hidden rows.

A writer bases its work on one version and commits the next number. The version
file is moved into place without overwriting, so of two writers that started from
the same version one fails with :class:`CommitConflict` and can run again.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tintlab.operators.joins import fits_broadcast
from tintlab.schemas import MONTH_SOURCE, TABLE_SCHEMAS
from tintlab.sources.tables import conform

_MONTH = "stored_month"
#: Stands for the table's starting content in a version's list of folders.
_BASE = ""
#: Begins the names of folders that hold replaced keys; the key's column ends them.
_KEYS = "keys-"
#: So many upserts may wait in a table before it is written anew.
_WAITING = 8


class CommitConflict(RuntimeError):
    """Another writer committed the version that this one wanted to write."""


class SnapshotStore:
    """Versioned tables under ``root``.

    ``base`` optionally names an existing Parquet dataset per table that serves as
    its content before the first version. It is only read; later versions go on
    naming it until a load touches its rows.
    """

    def __init__(self, spark: SparkSession, root: str, base: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = dict(base or {})
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self._conf), p

    def _names(self, path: str) -> list[str]:
        fs, p = self._fs(path)
        return sorted(st.getPath().getName() for st in fs.listStatus(p)) if fs.exists(p) else []

    def table_dir(self, table: str) -> str:
        return f"{self.root}/{table}"

    def versions(self, table: str) -> list[int]:
        """Numbers of the committed versions, oldest first."""
        names = self._names(f"{self.table_dir(table)}/versions")
        return [int(n.removesuffix(".json")) for n in names if n.endswith(".json") and n[0].isdigit()]

    def version(self, table: str) -> int:
        """The newest version's number; 0 before the first commit."""
        return max(self.versions(table), default=0)

    def _state(self, table: str, version: int) -> dict:
        if version == 0:
            fs, p = self._fs(self.base[table]) if table in self.base else (None, None)
            return {"folders": [_BASE] if fs and fs.exists(p) else [], "tags": {}}
        fs, p = self._fs(f"{self.table_dir(table)}/versions/{version:012d}.json")
        stream = fs.open(p)
        try:
            return json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def has_tag(self, table: str, tag: str) -> bool:
        """Whether ``tag`` is the last one committed by its writer (see :meth:`commit`)."""
        return self._state(table, self.version(table))["tags"].get(tag.rpartition("/")[0]) == tag

    def _scan(self, table: str, folders: list[str], schema: T.StructType, with_folder: bool = False) -> DataFrame:
        keys = [f for f in folders if f.startswith(_KEYS)]
        parts: list[list[str]] = [[]]  # cut at the keys
        for f in folders:
            if f in keys:
                parts.append([])
            else:
                parts[-1].append(f)
        frames = self._folder_rows(table, parts.pop(), schema)
        older = [rows.withColumn("_part", F.lit(i)) for i, part in enumerate(parts) for rows in self._folder_rows(table, part, schema)]
        if older:
            frames.append(self._without_replaced(table, reduce(DataFrame.unionByName, older), keys))
        if not frames:
            frames.append(self.spark.createDataFrame([], schema).withColumn("_folder", F.lit(_BASE)))
        rows = reduce(DataFrame.unionByName, frames)
        return rows if with_folder else rows.drop("_folder")

    def _folder_rows(self, table: str, folders: list[str], schema: T.StructType) -> list[DataFrame]:
        """All rows that the folders hold, with their folder's name."""
        path = F.col("_metadata.file_path")
        frames = []
        if _BASE in folders:
            raw = self.spark.read.parquet(self.base[table])
            frames.append(conform(raw, schema).withColumn("_folder", F.lit(_BASE)))
        own = [f"{self.table_dir(table)}/{f}" for f in folders if f != _BASE]
        if own:
            rows = self.spark.read.schema(schema).parquet(*own)
            frames.append(rows.select("*", F.regexp_extract(path, f"(data-[0-9a-f]+(/{_MONTH}=[^/]+)?)/[^/]+$", 1).alias("_folder")))
        return frames

    def _without_replaced(self, table: str, rows: DataFrame, keys: list[str]) -> DataFrame:
        """Rows whose key no later upsert carries; ``keys[i]`` replace rows whose ``_part`` is ``i`` or less."""
        for column in sorted({k.rpartition("/")[2] for k in keys}):
            reader = self.spark.read.schema(T.StructType([TABLE_SCHEMAS[table][column]]))
            replaced = reduce(
                DataFrame.unionByName,
                [
                    reader.parquet(f"{self.table_dir(table)}/{k}").select(F.col(column).alias("_key"), F.lit(i).alias("_last"))
                    for i, k in enumerate(keys)
                    if k.endswith(f"/{column}")
                ],
            )
            # With one row a key, each task of a shuffle join holds its share in memory and needs no sorting of whole rows.
            last = replaced.groupBy("_key").agg(F.max("_last").alias("_last")).hint("broadcast" if fits_broadcast(replaced) else "shuffle_hash")
            rows = rows.join(last, (F.col(column) == F.col("_key")) & (F.col("_part") <= F.col("_last")), "left_anti")
        return rows.drop("_part")

    def read(self, table: str, schema: T.StructType | None = None, version: int | None = None) -> DataFrame:
        """The newest (or a given) version, typed by the table schema; an empty frame when the table does not exist."""
        version = self.version(table) if version is None else version
        return self._scan(table, self._state(table, version)["folders"], schema or TABLE_SCHEMAS[table])

    def commit(self, table: str, df: DataFrame, tag: str | None = None, based_on: int | None = None) -> int:
        """Make ``df`` the table's whole content and return the new version's number.

        ``tag`` (``<writer>/<batch>``) lets a writer recognise its last commit when it
        runs again. ``based_on`` is the version that ``df`` was made from, the newest if not given.
        """
        based_on = self.version(table) if based_on is None else based_on
        return self._publish(table, based_on, self._write(table, df), tag)

    def append(self, table: str, df: DataFrame, tag: str | None = None, based_on: int | None = None) -> int:
        """Add rows without rewriting any; no rows, no new version."""
        based_on = self.version(table) if based_on is None else based_on
        new = self._write(table, df)
        return self._publish(table, based_on, self._state(table, based_on)["folders"] + new, tag) if new else based_on

    def rewrite(
        self,
        table: str,
        touched: Callable[[DataFrame], DataFrame],
        change: Callable[[DataFrame], DataFrame],
        tag: str | None = None,
        based_on: int | None = None,
    ) -> int:
        """Replace the months that hold a touched row by ``change`` of all their rows.

        ``touched`` filters the stored rows, keeping their columns. Other months stay as they
        are, so ``change`` may only alter touched rows and add new ones. Only the names
        of the folders concerned come to the driver. Without any change there is no new version.
        """
        based_on = self.version(table) if based_on is None else based_on
        folders, schema = self._state(table, based_on)["folders"], TABLE_SCHEMAS[table]
        hit = {r[0] for r in touched(self._scan(table, folders, schema, with_folder=True)).select("_folder").distinct().collect()}
        months = {f.partition("/")[2] for f in hit if f != _BASE}
        keys = [f for f in folders if f.startswith(_KEYS)]
        old = [f for f in folders if f in hit or (f not in (_BASE, *keys) and f.partition("/")[2] in months)]
        new = self._write(table, change(self._scan(table, [f for f in folders if f in old or f in keys], schema)))
        if not old and not new:
            return based_on
        return self._publish(table, based_on, [f for f in folders if f not in old] + new, tag)

    def upsert(self, table: str, df: DataFrame, key: str, tag: str | None = None, based_on: int | None = None) -> int:
        """Add rows in place of all stored ones with the same ``key``; NULL keys replace nothing. No rows, no new version."""
        based_on = self.version(table) if based_on is None else based_on
        new, keys = f"data-{uuid.uuid4().hex}", f"{_KEYS}{uuid.uuid4().hex}/{key}"
        df.write.parquet(f"{self.table_dir(table)}/{new}")
        rows = self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(f"{self.table_dir(table)}/{new}")
        if rows.isEmpty():
            return based_on
        folders = self._state(table, based_on)["folders"]
        if folders:
            rows.select(key).filter(F.col(key).isNotNull()).write.parquet(f"{self.table_dir(table)}/{keys}")
            folders = [*folders, keys]
        folders = [*folders, new]
        if sum(f.startswith(_KEYS) for f in folders) > _WAITING:
            folders = self._write(table, self._scan(table, folders, TABLE_SCHEMAS[table]))
        return self._publish(table, based_on, folders, tag)

    def unused_folders(self, table: str, keep: int = 10) -> list[str]:
        """Folders that older versions name and the newest ``keep`` do not; once no reader uses those versions, they can be deleted."""
        versions = self.versions(table)
        named = [{f for v in part for f in self._state(table, v)["folders"]} for part in (versions[:-keep], versions[-keep:])]
        return [f"{self.table_dir(table)}/{f}" for f in sorted(named[0] - named[1] - {_BASE})]

    def _write(self, table: str, df: DataFrame) -> list[str]:
        """Write rows into fresh folders, one a month where the table has a date; returns their names."""
        name = f"data-{uuid.uuid4().hex}"
        path, date = f"{self.table_dir(table)}/{name}", MONTH_SOURCE.get(table)
        if date is None:
            df.write.parquet(path)
            return [name]
        # Rebalancing gives each month few files and splits a month too large for one task.
        by_month = df.withColumn(_MONTH, F.date_format(date, "yyyy-MM")).hint("rebalance", F.col(_MONTH))
        by_month.write.partitionBy(_MONTH).parquet(path)
        return [f"{name}/{m}" for m in self._names(path) if m.startswith(f"{_MONTH}=")]

    def _publish(self, table: str, based_on: int, folders: list[str], tag: str | None) -> int:
        tags = dict(self._state(table, based_on)["tags"])
        if tag:
            tags[tag.rpartition("/")[0]] = tag
        target = f"{self.table_dir(table)}/versions/{based_on + 1:012d}.json"
        fs, draft = self._fs(f"{self.table_dir(table)}/versions/draft-{uuid.uuid4().hex}")
        out = fs.create(draft, False)
        out.write(bytearray(json.dumps({"folders": folders, "tags": tags}).encode()))
        out.close()
        hadoop = self._jvm.org.apache.hadoop.fs
        no_options = self.spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
        try:
            # Unlike FileSystem.rename, this one never replaces a file that is there.
            hadoop.FileContext.getFileContext(fs.getUri(), self._conf).rename(draft, hadoop.Path(target), no_options)
        except Exception as e:
            if "FileAlreadyExists" not in str(e):
                raise
            raise CommitConflict(f"{table}: version {based_on + 1} was committed by another writer") from e
        return based_on + 1
