"""Session helpers: the shared working folder and Hadoop file-system calls.

Jobs that write intermediate tables or checkpoints put them under the folder the
cluster names in ``spark.checkpoint.dir``.  Only when the session has none and
runs in local mode (tests, notebooks) is a private temporary folder created.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide working folder, setting a local one only in local mode."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; a cluster job needs a shared folder for checkpoints"
            )
        root = tempfile.mkdtemp(prefix="feedwright-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


_OWNED_ROOTS: set[str] = set()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder, unique to this call.

    The path is recorded as made by this session, so jobs may later remove
    entries under it (see :func:`owned_roots`).
    """
    path = f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    _OWNED_ROOTS.add(local_form(path))
    return path


def local_form(path: str) -> str:
    """A path without a 'file:' scheme, with one trailing '/', for prefix checks."""
    for prefix in ("file://", "file:"):
        if path.startswith(prefix):
            path = path[len(prefix):]
            break
    return path.rstrip("/") + "/"


def owned_roots() -> list[str]:
    """Folders this session created itself; the only places its jobs delete from."""
    return sorted(_OWNED_ROOTS)


def _jpath(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _jpath(spark, path)
    return bool(fs.exists(p))


def path_bytes(spark: SparkSession, path: str) -> int:
    """Total bytes stored under a path (file-system metadata only)."""
    fs, p = _jpath(spark, path)
    return int(fs.getContentSummary(p).getLength())


def data_file_count(spark: SparkSession, path: str) -> int:
    """Number of data files under a table folder, ignoring hidden and marker files."""
    fs, p = _jpath(spark, path)
    it = fs.listFiles(p, True)
    n = 0
    while it.hasNext():
        name = it.next().getPath().getName()
        if not name.startswith(("_", ".")):
            n += 1
    return n


def rename_path(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _jpath(spark, src)
    _, d = _jpath(spark, dst)
    if not fs.rename(s, d):
        raise OSError(f"rename failed: {src} -> {dst}")


def delete_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created itself (staging or backup copies)."""
    fs, p = _jpath(spark, path)
    fs.delete(p, True)


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    fs, p = _jpath(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _jpath(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (for pandas UDFs), once per session.

    The package folder is zipped on the driver; on a cluster the archive is
    copied into the shared folder and added from there with ``addPyFile``, so
    every executor fetches the same code from shared storage.
    """
    import os
    import shutil

    flag = "feedwright.shipped"
    if spark.conf.get(flag, "false") == "true":
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="feedwright-zip-")
    archive = shutil.make_archive(os.path.join(staging, "feedwright"), "zip", os.path.dirname(package_dir), "feedwright")
    if not spark.sparkContext.master.startswith("local"):
        shared = f"{scratch_path(spark, 'code')}/feedwright.zip"
        fs, target = _jpath(spark, shared)
        fs.copyFromLocalFile(False, True, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(archive), target)
        archive = shared
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(flag, "true")


# Runtime settings the jobs are designed around; applied only where the session leaves them unset.
SCALE_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2048",
}


def apply_scale_defaults(spark: SparkSession) -> dict[str, str]:
    """Set the adaptive-execution and file-split settings the jobs assume, keeping any value already set.

    Adaptive execution coalesces small shuffle partitions, splits skewed join
    partitions and broadcasts join sides only after measuring them; image
    batches of 2,048 rows keep Arrow transfers well under executor memory.
    Returns the settings that were applied.
    """
    applied = {}
    explicit = spark._jsparkSession.sessionState().conf()
    for key, value in SCALE_DEFAULTS.items():
        if not explicit.contains(key) and not spark.sparkContext.getConf().contains(key):
            spark.conf.set(key, value)
            applied[key] = value
    return applied
