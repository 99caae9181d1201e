"""Table access and the shared folder that jobs write their outputs and checkpoints to."""

from __future__ import annotations

import functools
import hashlib
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_table_stream(spark: SparkSession, tables_dir: str, name: str, schema, max_files: int | None = None) -> DataFrame:
    """Read one input table of ``tables_dir``, a file or a folder of part files, as a file stream.

    New files become new micro-batches.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isFile():
        # A file stream watches a folder, so a single file is picked from the one around it.
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
    return reader.parquet(path)


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs keep everything that must survive an executor loss or a restart there: batch files,
    rejects, saved models, the prediction history and streaming checkpoints.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


def fingerprint(*parts: object) -> str:
    """A short stable name for a job's inputs and settings, so a rerun finds its own outputs."""
    text = "\x1f".join(repr(p) for p in parts)
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:16]


@functools.cache
def code_version() -> str:
    """Hash of the library's own source, so outputs of a changed job are never reused."""
    h = hashlib.sha1()
    root = Path(__file__).resolve().parent
    for p in sorted(root.rglob("*")):
        if p.suffix in (".py", ".sql"):
            h.update(str(p.relative_to(root)).encode())
            h.update(p.read_bytes())
    return h.hexdigest()[:12]


def files_state(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Name, size and time of every file at or below ``path``; empty where there is nothing."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    if fs.exists(p):
        files = fs.listFiles(p, True)
        while files.hasNext():
            f = files.next()
            found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return sorted(found)


def job_dir(spark: SparkSession, job: str, tables_dir: str, *settings: object) -> str:
    """Output folder of one job over the present files of ``tables_dir``, below the shared root.

    The same files, settings and library version give the same folder, so a restarted job resumes from
    its own outputs. Once a file is added or changed, the job has a new folder and computes anew.
    """
    state = files_state(spark, tables_dir)
    return f"{shared_root(spark)}/empcast/{job}/{fingerprint(job, code_version(), tables_dir, state, *settings)}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write below the shared root."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/empcast/rdd-checkpoints")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


COMMIT_MARKER = "_EMPCAST_COMMITTED"


def _touch(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(p, True).close()


def is_committed(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` finished: Spark's success file or our own commit marker."""
    return path_exists(spark, f"{path}/{COMMIT_MARKER}") or path_exists(spark, f"{path}/_SUCCESS")


def write_once(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None,
               **options) -> DataFrame:
    """Write ``df`` to ``path`` unless an earlier run already committed it, then read it back.

    Spark's commit protocol publishes files only when the whole job succeeds, and a marker is
    written right after that commit (also where success files are turned off), so a rerun after
    a failure writes once more and a rerun after success only reads.
    """
    spark = df.sparkSession
    if not is_committed(spark, path):
        df.write.mode("append").format(fmt).options(**options).save(path, partitionBy=partition_by)
        _touch(spark, f"{path}/{COMMIT_MARKER}")
    return spark.read.format(fmt).options(**options).load(path)
