"""Publishing Parquet folders as named tables and querying them with SQL.

:class:`Lake` keeps named tables in a folder that later sessions can reopen, whatever catalog they have.

A registered name is an *external* table over the folder, so dropping it never
deletes data.  After an overwrite with the same schema the table is refreshed
(the cached file listing would otherwise point at deleted files); when the
schema or location changed it is dropped and created again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from microlake.session import path_exists
from microlake.sinks.snapshots import SnapshotTable


def _quoted(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def register_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Publish the Parquet folder ``path`` as table ``name`` and return a scan of it.

    Call it only after the write to ``path`` succeeded.  A managed table of the
    same name is never dropped (that would delete its data); it raises instead.
    """
    fresh = spark.read.parquet(path)
    if spark.catalog.tableExists(name):
        table = spark.catalog.getTable(name)
        if table.tableType != "EXTERNAL":
            raise ValueError(f"{name!r} is a {table.tableType} table; refusing to replace it")
        spark.catalog.refreshTable(name)
        location = _location(spark, name)
        same_place = location is not None and _same_path(location, path)
        if same_place and spark.table(name).schema == fresh.schema:
            return spark.table(name)
        spark.sql(f"DROP TABLE {_quoted(name)}")
    spark.catalog.createTable(name, path=path, source="parquet")
    return spark.table(name)


def _location(spark: SparkSession, name: str) -> str | None:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quoted(name)}").collect()
    for r in rows:
        if r[0] == "Location":
            return r[1]
    return None


def _same_path(a: str, b: str) -> bool:
    from microlake.sinks.parquet import _norm

    return _norm(a) == _norm(b)


class Lake:
    """Named tables in the folder ``root``.  Each publication is a new version; readers keep the old one until it is complete."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def names(self) -> list[str]:
        """Names of all tables published here, by any session."""
        path = f"{self.root}/names"
        if not path_exists(self.spark, path):
            return []
        return sorted(r[0] for r in self.spark.read.schema("name string").parquet(path).distinct().collect())

    def table(self, name: str, compact_after: int | None = 16) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.root}/tables/{name}", compact_after)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version of table ``name`` and let SQL find it by that name."""
        self.table(name).replace(df)
        return self.register(name)

    def register(self, name: str) -> DataFrame:
        """Let this session's SQL find the latest version of table ``name``, and list the name for later sessions."""
        if name not in self.names():
            self.spark.createDataFrame([(name,)], "name string").coalesce(1).write.mode("append").parquet(f"{self.root}/names")
        return self._open(name)

    def _open(self, name: str) -> DataFrame:
        self.spark.catalog.dropTempView(name)
        path = self.table(name).whole_path()
        if path:
            return register_table(self.spark, name, path)
        self.table(name).read().createOrReplaceTempView(name)
        return self.spark.table(name)

    def open(self) -> list[str]:
        """Let this session's SQL find every table of the lake; returns their names."""
        names = self.names()
        for name in names:
            self._open(name)
        return names


def warehouse_lake(spark: SparkSession, name: str) -> Lake:
    """The lasting lake ``name`` in the session's warehouse folder."""
    return Lake(spark, f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{name}")


def query_lake(spark: SparkSession, sql: str, args: dict | None = None) -> DataFrame:
    """Run ad hoc SQL over the registered tables (named parameters via ``args``)."""
    return spark.sql(sql, args=args) if args else spark.sql(sql)
