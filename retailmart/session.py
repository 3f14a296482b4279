"""Session helpers: intermediate tables in the cluster's shared folder, and
this package on the executors."""

from __future__ import annotations

import atexit
import os
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

#: Folders this process wrote with :func:`cut_lineage` and has not removed yet.
_written: list[str] = []
#: Work folder of sessions on one machine that name no shared folder.
_local_folder: list[str] = []


def work_folder(spark: SparkSession, folder: str | None = None) -> str:
    """Where intermediate tables go: ``folder`` when given, else the shared
    folder the cluster names in ``spark.checkpoint.dir``, else the context's
    checkpoint folder.

    Only a session that runs on one machine may name none of them; it gets a
    temporary folder.  The session's own settings are never changed.
    """
    chosen = folder or spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if chosen:
        return chosen
    if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
        raise RuntimeError("executors share no folder: set spark.checkpoint.dir")
    if not _local_folder:
        _local_folder.append(tempfile.mkdtemp(prefix="run-work-"))
    return _local_folder[0]


def cut_lineage(df: DataFrame, name: str = "stage", folder: str | None = None) -> DataFrame:
    """Write ``df`` once as Parquet below :func:`work_folder` and return a
    DataFrame reading it back.

    Later actions then neither recompute its plan nor depend on executors
    that may be lost.  Unlike an eager ``checkpoint()``, which runs the plan
    once to count and again to save, the plan runs exactly once.  What is
    written goes when :func:`remove_cut` is called, else when Python exits.
    """
    spark = df.sparkSession
    path = os.path.join(work_folder(spark, folder), "retailmart", f"{name}-{uuid.uuid4().hex}")
    _written.append(path)
    df.write.option("compression", "zstd").parquet(path)
    back = spark.read.schema(df.schema).parquet(path)
    back._cut_path = path
    return back


def ship_package(spark: SparkSession) -> None:
    """Let the executors' Python workers import this package, once per session.

    Needed only where the package is not installed on them."""
    context = spark.sparkContext
    if getattr(context, "_retailmart_shipped", False):
        return
    package = Path(__file__).parent
    archive = os.path.join(tempfile.mkdtemp(prefix="run-package-"), "retailmart.zip")
    with zipfile.ZipFile(archive, "w") as files:
        for source in sorted(package.rglob("*.py")):
            files.write(source, source.relative_to(package.parent))
    context.addPyFile(archive)
    context._retailmart_shipped = True


def _delete(path: str) -> None:
    jvm = SparkContext._active_spark_context._jvm if SparkContext._active_spark_context else SparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(jvm.org.apache.hadoop.conf.Configuration()).delete(p, True)


def remove_cut(*frames: DataFrame) -> None:
    """Delete what :func:`cut_lineage` wrote for ``frames``, once nothing reads
    them any more.  Frames that did not come from it are left alone."""
    for frame in frames:
        path = getattr(frame, "_cut_path", None)
        if path in _written:
            _delete(path)
            _written.remove(path)


@atexit.register
def _remove_rest() -> None:
    """Delete the remaining intermediate tables of this process."""
    while _written:
        path = _written.pop()
        try:
            _delete(path)
        except Exception:  # the JVM may already be gone; the folder then stays
            return
