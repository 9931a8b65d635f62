"""Spark session set-up and the shared work folder.

Jobs that cut lineage or keep state (warehouse snapshots, streaming checkpoints,
materialised analysis tables) write under the cluster's shared checkpoint folder,
``spark.checkpoint.dir``. It is read from the session; a private folder is created only
for a local session that has none, as in tests and laptops.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOCAL_ROOTS: dict[int, str] = {}


def build_session(app_name: str = "ledgerline", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the library relies on.

    ANSI mode stays on (bad casts must go through ``try_*``), the session clock is UTC,
    adaptive execution re-plans joins and coalesces small shuffles at run time, and skewed
    join partitions are split.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.ansi.enabled", "true")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and persisted tables.

    Uses ``spark.checkpoint.dir`` when the cluster names one. A local session without it
    gets a private folder (and the checkpoint directory is pointed there); a cluster
    session without it is an error, because a machine-local folder is not shared.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    key = id(sc._jsc)
    if key not in _LOCAL_ROOTS:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="ledgerline-")
        sc.setCheckpointDir(os.path.join(_LOCAL_ROOTS[key], "checkpoints"))
    return _LOCAL_ROOTS[key]


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    root = work_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root + "/checkpoints")


_CODE_VERSION: list[str] = []


def code_version() -> str:
    """A hash of this package's source, so persisted results never outlive the code that made them."""
    if not _CODE_VERSION:
        h = hashlib.sha1()
        pkg = os.path.dirname(os.path.abspath(__file__))
        for dirpath, _, files in sorted(os.walk(pkg)):
            for name in sorted(files):
                if name.endswith((".py", ".sql")):
                    with open(os.path.join(dirpath, name), "rb") as fh:
                        h.update(name.encode())
                        h.update(fh.read())
        _CODE_VERSION.append(h.hexdigest()[:12])
    return _CODE_VERSION[0]


def file_listing(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """(name, length, modification time) of every data file under ``path`` (metadata only)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    out = []
    it = fs.listFiles(hpath, True)
    while it.hasNext():
        st = it.next()
        out.append((st.getPath().getName(), int(st.getLen()), int(st.getModificationTime())))
    return sorted(out)


def full_path(path: str) -> str:
    """A local path made absolute; a path with a scheme as it is."""
    return path.rstrip("/") if "://" in path else os.path.abspath(path)


def input_key(spark: SparkSession, data_dir: str, *tables: str) -> str:
    """A short stable key for a set of input tables and the code reading them.

    Combines the folder, the package version hash and each table's file listing (names,
    sizes, modification times: file-system metadata, no Spark job), so that persisted
    results are reused only for the same input files and code.
    """
    parts = [full_path(data_dir), code_version()]
    for name in tables:
        parts.append(f"{name}:{file_listing(spark, f'{data_dir}/{name}.parquet')}")
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder or file exists, through the Hadoop file system of the path."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """The names of the folders directly under ``path`` (none if it doesn't exist)."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()] if fs.exists(hpath) else []


def read_text(spark: SparkSession, path: str) -> str | None:
    """What a small text file says (None if it doesn't exist)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_once(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file, whole and in one step, unless it exists: of several writers the first wins."""
    jvm = spark.sparkContext._jvm
    hpath, draft = (jvm.org.apache.hadoop.fs.Path(p) for p in (path, f"{path}-{uuid.uuid4().hex}"))
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(draft)
    out.write(bytearray(text.encode()))
    out.close()
    if fs.getScheme() == "file":  # where a rename would replace the file
        try:
            os.link(draft.toUri().getPath(), hpath.toUri().getPath())
        except FileExistsError:
            pass
    else:
        fs.rename(draft, hpath)
    fs.delete(draft, False)


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder in one step. Nothing happens if it is gone, moved by another process, or the target exists."""
    jvm = spark.sparkContext._jvm
    old, new = (jvm.org.apache.hadoop.fs.Path(p) for p in (source, target))
    fs = old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(old) or fs.exists(new):
        return
    fs.mkdirs(new.getParent())
    try:
        moved = fs.rename(old, new)
    except Py4JJavaError:
        moved = False
    if not moved and not fs.exists(new):
        raise OSError(f"could not move {source} to {target}")


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has made itself."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def completed_write(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder in the shared work folder and read it back.

    For rows that several later steps read: unlike a checkpoint, each step reads only the
    columns it needs.
    """
    path = f"{work_root(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
