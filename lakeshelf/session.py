"""Session helpers: building a session, the shared work folder and file-system calls.

Jobs write intermediate results only under the folder the cluster names in
``spark.checkpoint.dir``; that folder is shared by all executors, so a lost
executor never takes written data with it.  Small file-system operations go
through Hadoop's ``FileSystem`` so they work on HDFS, object stores and local
disks alike.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "lakeshelf", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, extra: dict | None = None) -> SparkSession:
    """A session with adaptive execution, UTC time and no web UI.

    ``checkpoint_dir`` is used only when the cluster configuration names none.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not has_shared_dir(spark):
        # The setting is fixed once the context runs, so the context is told directly.
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    if has_shared_dir(spark):
        ensure_checkpoint_dir(spark)
    return spark


def has_shared_dir(spark: SparkSession) -> bool:
    return bool(spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir())


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and staged writes."""
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
        )
    return configured.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write under the configured shared folder."""
    path = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def materialize(df):
    """Compute a frame once into the shared checkpoint folder and cut its lineage.

    Used before a frame is both checked and written, so the plan behind it
    runs once; the checkpoint is reliable, so a lost executor does not force a
    recomputation.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run."""
    return f"{shared_dir(spark)}/lakeshelf-work/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def rename_path(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(s, d):
        raise OSError(f"could not rename {src} to {dst}")


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty if it is missing."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(status.getPath().getName()) for status in fs.listStatus(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new small text file: a sibling is written, then renamed into place.

    An existing file is never replaced, so readers see either no file or the
    whole text.
    """
    fs, p = _fs(spark, path)
    if fs.exists(p):
        raise FileExistsError(path)
    tmp_path = f"{path}.tmp-{uuid.uuid4().hex[:8]}"
    _, tmp = _fs(spark, tmp_path)
    stream = fs.create(tmp, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    if not fs.rename(tmp, p):
        delete_own_path(spark, tmp_path)
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file written by :func:`write_text`; None when missing."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def delete_own_path(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling code created itself during this run."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
