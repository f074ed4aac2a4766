"""Replacing a Parquet folder.

``mode("overwrite")`` deletes the target before the new files are committed,
so overwriting a folder the same job reads from would destroy its own input.
:func:`write_parquet` refuses any target that overlaps an input path of the
DataFrame, before anything is deleted.
"""

from __future__ import annotations

import posixpath
from urllib.parse import urlparse

from pyspark.sql import DataFrame


class OverlapError(ValueError):
    """The write target contains, or lies inside, a folder the job reads from."""


def _norm(path: str) -> tuple[str, str]:
    u = urlparse(path)
    scheme = u.scheme if u.scheme and len(u.scheme) > 1 else "file"
    netloc = u.netloc if scheme != "file" else ""
    p = u.path if u.scheme and len(u.scheme) > 1 else path
    p = posixpath.normpath(p) if p else "/"
    return f"{scheme}://{netloc}", p.rstrip("/") or "/"


def paths_overlap(a: str, b: str) -> bool:
    """True when one path equals or contains the other (scheme and host must match)."""
    ra, pa = _norm(a)
    rb, pb = _norm(b)
    if ra != rb:
        return False
    return pa == pb or pa.startswith(pb + "/") or pb.startswith(pa + "/")


def input_paths(df: DataFrame) -> set[str]:
    """The files and folders that ``df`` was told to read, without listing what is in them."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    relations = [leaf.relation() for leaf in map(leaves.apply, range(leaves.size())) if leaf.getClass().getSimpleName() == "LogicalRelation"]
    roots = [r.location().rootPaths() for r in relations if r.getClass().getSimpleName() == "HadoopFsRelation"]
    return {paths.apply(i).toString() for paths in roots for i in range(paths.size())}


def check_target(df: DataFrame, target: str) -> None:
    """Raise :class:`OverlapError` when ``target`` overlaps a file or folder ``df`` reads."""
    for path in sorted(input_paths(df)):
        if paths_overlap(path, target):
            raise OverlapError(f"refusing to write {target!r}: the job reads from {path!r}")


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by=None) -> None:
    """Write ``df`` as Parquet, replacing ``path`` whole by default.

    The overlap check runs first, so a refused write leaves the target untouched.
    """
    check_target(df, path)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    writer.parquet(path)
