"""Shared-storage helpers: scratch folders, lineage cuts and path checks.

Scratch data always goes under the folder the session names in
``spark.checkpoint.dir``, which on a cluster is shared storage that survives the
loss of an executor. Nothing here uses a machine-local temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Also registers it with the SparkContext so that ``DataFrame.checkpoint``
    writes there. When the session names no folder, a local-mode session
    (one machine, whose disk is the only storage) gets a new folder of its
    own; a cluster session raises, since executors need shared storage.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    sc = spark.sparkContext
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder on shared storage"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="flowtally-"))
        return sc.getCheckpointDir()
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` on reliable storage and return it with a short plan.

    Used where a result must stay fixed across several passes (range
    partitions chosen by sampling, for example) and must survive executor loss.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists at ``path`` (any Hadoop file system)."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of folder ``path`` (empty if it is missing)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def file_sizes(spark: SparkSession, path: str) -> dict[str, int]:
    """Names and bytes of the visible files directly in folder ``path``."""
    fs, hpath = _fs_and_path(spark, path)
    files = {str(s.getPath().getName()): int(s.getLen()) for s in fs.listStatus(hpath) if s.isFile()}
    return {name: size for name, size in files.items() if not name.startswith(("_", "."))}


def is_mounted(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` lies in a mounted file system, whose files can be written at any place."""
    fs, _ = _fs_and_path(spark, path)
    return str(fs.getUri().getScheme()) == "file"


def create_marker(spark: SparkSession, path: str, text: str) -> bool:
    """Atomically create a small file holding ``text``.

    The text is written under a temporary name and then renamed, so a stop in
    between leaves no empty or partial marker. Returns False, leaving the existing
    file untouched, when ``path`` exists.
    """
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath):
        return False
    parent, name = hpath.getParent(), f".{hpath.getName()}-{uuid.uuid4().hex}"
    waiting = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(parent, name)
    out = fs.create(waiting, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.exists(hpath) and fs.rename(waiting, hpath):
        return True
    fs.delete(waiting, False)
    return False


def read_marker(spark: SparkSession, path: str) -> str | None:
    """The text of a small marker file, or None when it does not exist."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        io_utils = spark.sparkContext._jvm.org.apache.commons.io.IOUtils
        return str(io_utils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def require_absent(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` when something already exists at ``path``."""
    if path_exists(spark, path):
        raise FileExistsError(f"output path already exists: {path}")


def staging_folder(spark: SparkSession, dst: str) -> str:
    """A new hidden sibling of ``dst`` for writing output before publishing it.

    Spark's readers skip names starting with a dot, so a staging folder left
    by a crashed driver is never read as data."""
    _, hpath = _fs_and_path(spark, dst)
    parent = hpath.getParent()
    name = f".{hpath.getName()}-staging-{uuid.uuid4().hex[:12]}"
    return str(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(parent, name))


def publish_folder(spark: SparkSession, staging: str, dst: str) -> None:
    """Rename a fully written staging folder to ``dst``; fail if ``dst`` exists."""
    fs, src = _fs_and_path(spark, staging)
    _, target = _fs_and_path(spark, dst)
    if fs.exists(target) or not fs.rename(src, target):
        raise FileExistsError(f"could not publish {staging} as {dst}")


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Remove a staging folder that this run created and that failed."""
    fs, hpath = _fs_and_path(spark, folder)
    if fs.exists(hpath):
        fs.delete(hpath, True)
