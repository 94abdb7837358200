"""Where jobs keep their stored layers, and small file-system helpers.

Stored outputs go under the shared folder the cluster names in
``spark.checkpoint.dir``; every executor and the Spark driver can read it.
Only a local-mode session without that setting gets a fresh private folder,
which is then also registered as its checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Intermediates stored within the innermost block of release_intermediates.
_intermediates: ContextVar[list[str] | None] = ContextVar("intermediates", default=None)


def shared_root(spark: SparkSession) -> str:
    """The shared folder for stored layers and lineage checkpoints."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="txnrisk-")
    spark.conf.set("spark.checkpoint.dir", root)
    sc.setCheckpointDir(root)
    return root


@contextmanager
def release_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark remove the shuffle files of each query in the block when the query ends.

    Otherwise they stay on the executors' disks until the session's garbage collection.
    For writes only: a DataFrame that is executed again would have to shuffle again.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet into the shared folder and continue from it.

    Used for intermediates that several branches of a plan read: they are
    computed once instead of once per branch, and the plan below them is
    cut, so a lost executor re-reads the stored files instead of
    recomputing.  (A reliable ``checkpoint()`` would compute the plan twice
    unless it were also cached; a written table computes it once.)
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    made = _intermediates.get()
    if made is not None:
        made.append(path)
    with release_shuffles(spark):
        df.write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


@contextmanager
def release_intermediates(spark: SparkSession) -> Iterator[None]:
    """Remove at the end what :func:`cut_lineage` stored within the block.

    Store or collect results inside it: a DataFrame that still reads an
    intermediate fails afterwards.  Nothing else is removed.
    """
    made: list[str] = []
    outer = _intermediates.set(made)
    try:
        yield
    finally:
        _intermediates.reset(outer)
        for path in made:
            fs, hpath = _fs_and_path(spark, path)
            fs.delete(hpath, True)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; never reused."""
    return f"{shared_root(spark)}/txnrisk/{job}-{uuid.uuid4().hex[:12]}"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def rename_path(spark: SparkSession, src: str, dst: str) -> None:
    """Move a finished folder into its published place.

    On HDFS and local disks a folder rename is atomic, so readers see either
    nothing or the whole folder.
    """
    fs, hsrc = _fs_and_path(spark, src)
    _, hdst = _fs_and_path(spark, dst)
    parent = hdst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(hsrc, hdst):
        raise RuntimeError(f"could not publish {src} as {dst}")


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is absent)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small marker file (used to record finished stages).

    It is written under another name first, so it never appears half-written.
    """
    if not path_exists(spark, path):
        aside = f"{path}.{uuid.uuid4().hex}"
        _write_text(spark, aside, text)
        rename_path(spark, aside, path)
    else:
        _write_text(spark, path, text)


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hpath = _fs_and_path(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")
