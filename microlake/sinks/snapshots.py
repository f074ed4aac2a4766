"""A table kept as one whole Parquet copy and the rows that changed since.

A load writes only the rows it changes, to a folder of its own, and becomes visible when one
line is added to the log.  That line names everything its version consists of, so readers never see
half a load, a load that fails leaves the last version as it was, and every earlier version stays readable.
Each commit may carry a tag (a load name, a streaming batch id) so that replaying the same load is
detected and skipped.

This is the merge-by-key pattern for plain Parquet storage.  With a table format that supports
``MERGE INTO`` on the cluster, the same ``merge`` call maps onto it directly.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from microlake.operators.latest import latest_per_key
from microlake.session import path_exists

_LOG_SCHEMA = "version bigint, tag string, whole string, changes array<string>, keys array<string>, committed_at timestamp"


class SnapshotTable:
    """Versioned Parquet table under ``root``: data in ``root/data``, versions in ``root/log``.

    After ``compact_after`` loads the next one writes a whole copy, so that a read never merges more;
    None keeps the changes of every load apart.
    """

    def __init__(self, spark: SparkSession, root: str, compact_after: int | None = 16):
        self.spark = spark
        self.root = root.rstrip("/")
        self.compact_after = compact_after

    def log(self) -> DataFrame:
        """One row per version: what it consists of, its tag and when it was committed."""
        path = f"{self.root}/log"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], _LOG_SCHEMA)
        return self.spark.read.schema(_LOG_SCHEMA).parquet(path)

    def _state(self, tag: str | None = None, version: int | None = None) -> tuple[Row | None, bool]:
        """Log entry of ``version`` (default: the latest) and whether ``tag`` was committed, in one pass."""
        entry = F.struct("version", "whole", "changes", "keys")
        wanted = F.lit(True) if version is None else F.col("version") == version
        row = self.log().agg(F.max_by(entry, F.when(wanted, F.col("version"))).alias("entry"), F.bool_or(F.col("tag") == tag).alias("seen")).first()
        return row.entry, bool(row.seen)

    def current_version(self) -> int | None:
        entry = self._state()[0]
        return entry and entry.version

    def has_tag(self, tag: str) -> bool:
        return self._state(tag)[1]

    def read(self, version: int | None = None) -> DataFrame | None:
        """The table at ``version``, by default the latest, or None if there is no such version."""
        entry = self._state(version=version)[0]
        return entry and self._rows(entry)

    def whole_path(self) -> str | None:
        """Folder that alone holds the latest version, if there is one."""
        entry = self._state()[0]
        return entry.whole if entry and not entry.changes else None

    def changed_rows(self) -> DataFrame:
        """Every row that a version since the last whole copy wrote, with that version as ``_version``."""
        return self.spark.read.parquet(*self._state()[0].changes)

    def _written(self, entry: Row) -> DataFrame:
        """Every row that a version consists of, replaced ones too, with the version that wrote it as ``_version``."""
        parts = [self.spark.read.parquet(entry.whole).withColumn("_version", F.lit(-1).cast("bigint"))] if entry.whole else []
        if entry.changes:
            parts.append(self.spark.read.parquet(*entry.changes).where(F.col("_version") <= entry.version))
        return reduce(DataFrame.unionByName, parts)

    def _latest(self, entry: Row, rows: DataFrame) -> DataFrame:
        return (latest_per_key(rows, entry["keys"], [F.desc("_version")]) if entry.changes else rows).drop("_version")

    def _rows(self, entry: Row) -> DataFrame:
        return self._latest(entry, self._written(entry))

    def _new_folder(self) -> str:
        return f"{self.root}/data/{uuid.uuid4().hex}"

    def _commit(self, entries: list[tuple]) -> int:
        rows = self.spark.createDataFrame(entries, _LOG_SCHEMA.rsplit(",", 1)[0]).withColumn("committed_at", F.current_timestamp())
        rows.coalesce(1).write.mode("append").parquet(f"{self.root}/log")
        return entries[-1][0]

    def replace(self, df: DataFrame, keys: Sequence[str] = (), tag: str | None = None) -> int:
        """Publish ``df`` as the next version, in place of all rows."""
        entry, folder = self._state()[0], self._new_folder()
        df.write.parquet(folder)
        return self._commit([(entry.version + 1 if entry else 0, tag, folder, [], list(keys))])

    def _add(self, entry: Row | None, rows: DataFrame, keys: Sequence[str], tag: str | None) -> int:
        """Publish ``rows``, one for each key that changes, as the next version."""
        if entry is None:
            return self.replace(rows, keys, tag)
        version, folder = entry.version + 1, self._new_folder()
        if self.compact_after is not None and len(entry.changes) >= self.compact_after:
            stored = self._rows(entry)
            both = stored.withColumn("_new", F.lit(0)).unionByName(rows.select(*stored.columns, F.lit(1).alias("_new")))
            latest_per_key(both, keys, [F.desc("_new")]).drop("_new").write.parquet(folder)
            return self._commit([(version, tag, folder, [], list(keys))])
        rows.withColumn("_version", F.lit(version).cast("bigint")).write.parquet(folder)
        return self._commit([(version, tag, entry.whole, [*entry.changes, folder], list(keys))])

    def merge(self, updates: DataFrame, keys: Sequence[str], order: Sequence[Column], tag: str | None = None) -> int | None:
        """Merge ``updates`` by ``keys``: per key, the first row under ``order`` of the stored and incoming rows wins.

        Only incoming rows that win are written.  A load whose ``tag`` is already in the log is skipped, so a
        replay changes nothing; an empty load commits nothing.  Returns the committed version."""
        entry, seen = self._state(tag)
        if seen or updates.isEmpty():
            return None
        if entry is None:
            return self._add(None, latest_per_key(updates, keys, order), keys, tag)
        # stored and incoming rows compete in one pass; only the keys of the load are needed to find its stored rows,
        # and they are found before the latest of each key is chosen, so that no other row of the table is shuffled for that
        named = updates.select(*(F.col(k).alias(f"_key_{k}") for k in keys))
        same = reduce(Column.__and__, (F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys))
        stored = self._latest(entry, self._written(entry).join(named, same, "left_semi"))
        both = stored.withColumn("_new", F.lit(0)).unionByName(updates.select(*stored.columns, F.lit(1).alias("_new")))
        best = latest_per_key(both, keys, [*order, F.asc("_new")]).where("_new = 1").drop("_new")
        return self._add(entry, best, keys, tag)

    def merge_loads(self, rows: DataFrame, load: str, keys: Sequence[str], order: Sequence[Column]) -> list[str]:
        """Merge many loads in one write, each as a version of its own, and return the new ones' names.

        Column ``load`` names a row's load; loads follow each other in that order, and a later one's row always
        replaces an earlier one's.  Loads that the log already holds are skipped."""
        entry = self._state()[0]
        done = [r.tag for r in self.log().where("tag is not null").select("tag").distinct().collect()]
        names = sorted(r[0] for r in rows.select(F.col(load).cast("string")).distinct().collect() if r[0] not in done)
        if not names:
            return []
        first, folder = entry.version + 1 if entry else 0, self._new_folder()
        number = F.array_position(F.array(*map(F.lit, names)), F.col(load).cast("string"))
        new = rows.withColumn("_version", first - 1 + number).where(number > 0).drop(load)
        latest_per_key(new, [*keys, "_version"], order).write.parquet(folder)
        whole, changes = (entry.whole, entry.changes) if entry else (None, [])
        self._commit([(first + i, name, whole, [*changes, folder], list(keys)) for i, name in enumerate(names)])
        return names

    def upsert(self, updates: DataFrame, keys: Sequence[str], tag: str | None = None) -> int | None:
        """Replace the stored rows of every key present in ``updates``, which holds each key once, with the
        incoming row (streaming aggregates emit full running values per key); an empty batch commits nothing."""
        entry, seen = self._state(tag)
        if seen or updates.isEmpty():
            return None
        return self._add(entry, updates, keys, tag)
