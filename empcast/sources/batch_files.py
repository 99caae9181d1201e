"""Batch files: the CSV files the consumer writes, one per batch, and the rows read from them.

Rows of batch files are a DataFrame ``(file_path, line_no, <15 fields as text>)``; ``line_no`` is the
line within the file (the header is line 1). Files whose name does not end in '.csv' are ignored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from empcast import schemas
from empcast.functions import typing as TY
from empcast.operators.ordinals import rank_within

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',  # a quote inside a value is doubled, as Python's csv module writes it
    "multiLine": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def file_name(path_col: str = "file_path"):
    """Text after the last '/'."""
    return F.regexp_extract(F.col(path_col), r"([^/]*)$", 1)


def folder(path_col: str = "file_path"):
    """Text before the last '/' ('' when there is none)."""
    return F.regexp_extract(F.col(path_col), r"^(.*)/[^/]*$", 1)


def csv_rows(rows: DataFrame) -> DataFrame:
    """Rows of files whose name ends exactly in '.csv'."""
    return rows.where(file_name().endswith(".csv"))


def number_files(rows: DataFrame) -> DataFrame:
    """One row per CSV file: ``file_path, batch_number, n_lines``.

    Files are sorted by name in binary string order within their folder and numbered from 1, so
    output10.csv comes before output2.csv. Line counts are a partial aggregate per file.
    """
    files = (csv_rows(rows).groupBy("file_path").agg(F.count(F.lit(1)).alias("n_lines"))
             .withColumn("_folder", folder()).withColumn("_name", file_name()))
    ranked = rank_within(files, ["_folder"], ["_name", "file_path"], "batch_number")
    return ranked.select("file_path", F.col("batch_number").cast("int"), "n_lines")


def typed_rows(rows: DataFrame) -> DataFrame:
    """Batch rows with declared types: numbers parsed, '' and unparsable text as null."""
    return csv_rows(rows).select("file_path", "line_no", *TY.typed_fields())


def preview(rows: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` rows with the smallest line numbers of each file.

    The rank filter lets Spark keep only ``n`` rows per file in each task before the shuffle.
    """
    w = F.row_number().over(Window.partitionBy("file_path").orderBy("line_no"))
    return (csv_rows(rows).withColumn("_rn", w).where(F.col("_rn") <= n).drop("_rn")
            .select("file_path", "line_no", *schemas.FIELDS))


def source_rows_as_strings(source: DataFrame) -> DataFrame:
    """Source rows with every field as text and a missing (null) field as ''."""
    return source.select("row_num", *[F.coalesce(F.col(f).cast("string"), F.lit("")).alias(f) for f in schemas.FIELDS])


def read_csv_strings(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a header, every value kept as text and empty values as ''."""
    df = spark.read.options(**CSV_OPTIONS).schema(schemas.STRING_RECORD_SCHEMA).csv(path)
    return df.fillna("")


def read_csv_typed(spark: SparkSession, path: str) -> DataFrame:
    """Read batch CSV files and type them; empty and unparsable values become null."""
    df = spark.read.options(**CSV_OPTIONS).schema(schemas.STRING_RECORD_SCHEMA).csv(path)
    return df.select(*TY.typed_fields())


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def write_batch_csvs(rows: DataFrame, out_dir: str, batch_col: str = "batch_number",
                     order_col: str = "line_no", group_cols: list[str] | None = None,
                     named_files: bool = True) -> None:
    """Write each batch's rows as one CSV file with a header: ``<out_dir>/output<n>.csv``.

    With ``group_cols`` (for example the topic partition) batches are numbered within each group
    and land in ``<out_dir>/<col>=<value>/output<n>.csv``. The 15 fields are written in fixed order;
    quotes inside values are doubled; spaces, commas and Unicode are kept. One task writes each
    batch in row order. With ``named_files`` the part file is then moved to its ``output<n>.csv``
    name (one metadata operation per batch on the driver); without it each batch keeps Spark's
    folder layout ``<batch_col>=<n>/part-*.csv``, which needs no per-batch driver work.

    A batch file that already exists is left as it is, so rerunning the same job is idempotent
    and nothing outside the job's own staging folder is ever removed.
    """
    spark = rows.sparkSession
    group_cols = group_cols or []
    out_dir = out_dir.rstrip("/")
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    staging = f"{out_dir}/_staging-{uuid.uuid4().hex}" if named_files else out_dir
    keys = group_cols + [batch_col]
    (rows.repartition(n_parts, *keys).sortWithinPartitions(*keys, order_col)
     .select(*keys, *schemas.FIELDS)
     .write.options(**CSV_OPTIONS).option("emptyValue", '""').option("maxRecordsPerFile", 0).partitionBy(*keys)
     .mode("errorifexists" if named_files else "append").csv(staging))
    if not named_files:
        return
    jvm = spark.sparkContext._jvm
    fs, staging_path = _hadoop_fs(spark, staging)

    def walk(path, rel: list[str]) -> None:
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if not status.isDirectory() or "=" not in name:
                continue
            if len(rel) < len(group_cols):
                walk(status.getPath(), rel + [name])
                continue
            n = name.split("=", 1)[1]
            target = jvm.org.apache.hadoop.fs.Path("/".join([out_dir, *rel, f"output{n}.csv"]))
            if fs.exists(target):
                continue
            fs.mkdirs(target.getParent())
            parts = [s.getPath() for s in fs.listStatus(status.getPath()) if s.getPath().getName().endswith(".csv")]
            if len(parts) != 1 or not fs.rename(parts[0], target):
                raise OSError(f"could not move {[p.toString() for p in parts]} to {target.toString()}")

    walk(staging_path, [])
    fs.delete(staging_path, True)


def discover_batch_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(file_path, batch_number)`` of the CSV files in a folder, numbered by name from 1.

    Only the file listing is read (no file contents); names sort in binary order, so
    output10.csv comes before output2.csv, and other files such as notes.txt are ignored.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(folder)
             .select(F.col("path").alias("file_path"), F.lit(1).alias("line_no")))
    return number_files(files).select("file_path", "batch_number")


def read_batch_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of every CSV batch file in a folder, as ``(file_path, line_no, <15 fields as text>)``."""
    return read_batch_csvs(spark, folder, "*.csv").drop("file_name")


def read_batch_csvs(spark: SparkSession, out_dir: str, pattern: str = "output*.csv") -> DataFrame:
    """Read batch CSV files back as text, with their path, file name and line numbers.

    Each file is one split (multi-line CSV is not split), so row ids rise in line order within a
    file; the first data line is line 2.
    """
    df = (spark.read.options(**CSV_OPTIONS).schema(schemas.STRING_RECORD_SCHEMA)
          .option("pathGlobFilter", pattern).option("recursiveFileLookup", "true").csv(out_dir)
          .withColumn("_file", F.col("_metadata.file_path"))
          .withColumn("_rid", F.monotonically_increasing_id()))
    first = df.groupBy("_file").agg(F.min("_rid").alias("_first"))
    return (df.join(first, "_file")
            .select(F.col("_file").alias("file_path"), file_name("_file").alias("file_name"),
                    (F.col("_rid") - F.col("_first") + 2).cast("int").alias("line_no"),
                    *[F.coalesce(F.col(f), F.lit("")).alias(f) for f in schemas.FIELDS]))
