"""Writing job outputs: appends, whole-table replacement and run folders.

Tables are Parquet datasets addressed by path. A table that is replaced as a whole
keeps each version in a folder of its own, and a version counts only once a mark
beside the tables names it. Tables that belong together share one mark, so readers
see all of them change in a single step, and a job that fails at any point leaves
the previous versions in force. :func:`read_current` follows the marks.
"""

from __future__ import annotations

import atexit
import re
import tempfile
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "spark.jamlens.warehouse"
CHECKPOINT_CONF = "spark.checkpoint.dir"

#: Versions of a table that a process leaves in place of those that it wrote itself.
KEPT_VERSIONS = 2
_MARKS = "_published"

_WORK_FOLDERS: list[str] = []
_OWN_VERSIONS: dict[str, list[str]] = {}
_FALLBACK_FOLDERS: dict[str, str] = {}


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Where it is unset, a single-process session gets a temporary folder of its
    own; on a cluster the setting is required, since executors share no disk.
    """
    folder = spark.conf.get(CHECKPOINT_CONF, None)
    if not folder:
        if not re.fullmatch(r"local(\[[^,]*(,\s*\d+)?\])?", spark.sparkContext.master):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
        app = spark.sparkContext.applicationId
        folder = _FALLBACK_FOLDERS.setdefault(app, "") or tempfile.mkdtemp(prefix="jamlens-")
        _FALLBACK_FOLDERS[app] = folder
    return folder.rstrip("/")


def warehouse_root(spark: SparkSession, warehouse: str | None = None) -> str:
    """Where job tables go: the argument, ``spark.jamlens.warehouse``, or under the checkpoint folder."""
    if warehouse:
        return warehouse.rstrip("/")
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return f"{shared_folder(spark)}/jamlens-warehouse"


def run_folder(spark: SparkSession, name: str, warehouse: str | None = None) -> str:
    """A new, empty folder for one run of a job."""
    return f"{warehouse_root(spark, warehouse)}/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_paths(spark: SparkSession, folder: str) -> list[str]:
    """Every file under ``folder``, recursively (file-system listing only)."""
    fs, hpath = _fs(spark, folder)
    it = fs.listFiles(hpath, True)
    out = []
    while it.hasNext():
        out.append(it.next().getPath().toString())
    return sorted(out)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder this run created (never a caller's or a setting's path)."""
    fs, hpath = _fs(spark, path)
    fs.delete(hpath, True)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Rename ``src`` to ``dst`` on their file system; raises when it fails."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    if not fs.rename(s, d):
        raise RuntimeError(f"could not rename {src} to {dst}")


@contextmanager
def publication(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Write new versions of tables that come into force together.

    Gives ``put(df, path, partition_by=None)``, which writes a version and returns it
    as written. Leaving the block without an error publishes all of them by creating
    one file; an error removes them, and the previous versions stay. The tables lie in
    the same folder. Versions that this process wrote before are removed, but for the
    last ``KEPT_VERSIONS``, so that readers of the previous one can finish.
    """
    version, paths = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}", []

    def put(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
        paths.append(path.rstrip("/"))
        if len({p.rpartition("/")[0] for p in paths}) > 1:
            raise ValueError(f"tables published together must lie in one folder, not {paths}")
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{paths[-1]}/{version}")
        return spark.read.schema(df.schema).parquet(f"{paths[-1]}/{version}")

    try:
        yield put
        if paths:
            fs, mark = _fs(spark, f"{paths[0].rpartition('/')[0]}/{_MARKS}/{version}")
            if not fs.createNewFile(mark):
                raise RuntimeError(f"could not publish {paths}")
    except BaseException:
        for path in paths:
            remove_own_folder(spark, f"{path}/{version}")
        raise
    for path in paths:
        own = _OWN_VERSIONS.setdefault(path, [])
        own.append(version)
        while len(own) > KEPT_VERSIONS:
            remove_own_folder(spark, f"{path}/{own.pop(0)}")


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` by ``df`` once ``df`` is fully written; returns the new table."""
    with publication(df.sparkSession) as put:
        return put(df, path, partition_by)


def current_path(spark: SparkSession, path: str) -> str | None:
    """Folder of the version in force of the table at ``path``; None while there is none."""
    folder, _, _ = path.rstrip("/").rpartition("/")
    marks = set(names_in(spark, f"{folder}/{_MARKS}"))
    found = [name for name in names_in(spark, path) if name in marks]
    return f"{path.rstrip('/')}/{max(found)}" if found else None


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The version in force of a table that is replaced as a whole."""
    found = current_path(spark, path)
    if found is None:
        raise FileNotFoundError(f"no table was published at {path}")
    return spark.read.parquet(found)


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of what lies directly under ``folder``; none if it doesn't exist."""
    fs, hpath = _fs(spark, folder)
    return [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Append rows to the table at ``path`` (created on first use)."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> str:
    """Rewrite only the partitions present in ``df`` (dynamic partition overwrite).

    Re-running the same write leaves the table unchanged, which makes
    replayed micro-batches safe.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and continue from that copy.

    Used where a job reads the same prepared rows in several branches or loops
    over them: the rows are computed once, later steps still read only the
    columns they need, and lost executors re-read the files instead of
    recomputing the lineage. The folders are removed when the program ends.
    """
    path = run_folder(df.sparkSession, "work", shared_folder(df.sparkSession))
    df.write.parquet(path)
    if not _WORK_FOLDERS:
        atexit.register(_remove_work_folders)
    _WORK_FOLDERS.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _remove_work_folders() -> None:
    """Delete the folders that ``materialize`` made in this process, if a session is still up."""
    spark = SparkSession.getActiveSession()
    while spark and _WORK_FOLDERS:
        try:
            remove_own_folder(spark, _WORK_FOLDERS.pop())
        except Exception:  # the session is going down; the folders stay for the cluster's own clean-up
            return


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", batch_rows: int = 1000,
               **properties: str) -> None:
    """Write ``df`` to a database table through Spark's JDBC writer.

    ``mode="overwrite"`` empties the table with ``TRUNCATE`` (keeping its
    definition) before inserting; rows are sent in batches of ``batch_rows`` by
    every task in parallel. Connection settings (user, password, driver) come
    from the caller.
    """
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_rows)
    if mode == "overwrite":
        writer = writer.option("truncate", "true")
    writer.options(**properties).mode(mode).save()
