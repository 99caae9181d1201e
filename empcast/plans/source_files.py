"""The survey's way from its source to batch files: published on a topic, consumed, written as numbered CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from empcast import schemas
from empcast.operators.ordinals import rank_within
from empcast.session import job_dir, read_table
from empcast.sources import batch_files as BF
from empcast.sources import topic as TP
from empcast.sources.commits import CommittedTables


def publish_new_rows(source: DataFrame, topic: CommittedTables) -> bool:
    """Append the source rows that no earlier run has published to the topic; returns whether there were any.

    A row's number is its message's offset, so the topic keeps the source's order. The messages and the number to
    go on from are committed together.
    """
    number, state = topic.state()
    new = source.where(F.col("row_num") >= state.get("next_row", 0))
    last = new.agg(F.max("row_num")).first()[0]
    if last is None:
        return False
    messages = TP.encode_messages(new.where(F.col("row_num") <= last)).select(
        F.lit(0).alias("partition"), F.col("row_num").cast("bigint").alias("offset"),
        F.current_timestamp().alias("timestamp"), "value")
    topic.append({"messages": messages}, number, {"next_row": last + 1})
    return True


def consume_to_files(messages: DataFrame, group: CommittedTables, out_dir: str, batch_size: int = schemas.BATCH_SIZE) -> bool:
    """Write the messages that no earlier run has read to ``<out_dir>/output<n>.csv``; returns whether there were any.

    A file holds ``batch_size`` records and a run's last one the rest; numbers go on from run to run. The run first
    commits which offsets it takes and the next offset only once all files are there. A run that stops in between
    is finished by the next one over the same offsets, which gives the same files, before it takes newer messages.
    """
    number, state = group.state()
    start, end, files = (state.get(name, 0) for name in ("next_offset", "taken_to", "files"))
    if start == end:
        last = messages.where(F.col("offset") >= start).agg(F.max("offset")).first()[0]
        if last is None:
            return False
        end = last + 1
        group.append({}, number, {"next_offset": start, "taken_to": end, "files": files})
        number += 1
    taken = TP.dedupe_messages(messages.where((F.col("offset") >= start) & (F.col("offset") < end)))
    ranked = rank_within(TP.conform_records(taken), ["partition"], ["offset"])
    batches = ranked.withColumn("batch_number", F.lit(files) + F.ceil(F.col("rank") / batch_size))
    BF.write_batch_csvs(batches, out_dir, order_col="offset")
    records = ranked.count()
    group.append({}, number, {"next_offset": end, "taken_to": end, "files": files - (-records // batch_size)})
    return True


def source_to_batch_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          batch_size: int = schemas.BATCH_SIZE) -> DataFrame:
    """Publish the source rows, consume them, and return what the batch files hold, every value as text.

    With a fixed ``out_dir``, rows that were added to the source since the last run go to new files, and a run
    without new rows changes nothing.
    """
    out_dir = out_dir or job_dir(spark, "source_to_batch_files", tables_dir, batch_size)
    topic = CommittedTables(spark, f"{out_dir}/topic")
    publish_new_rows(read_table(spark, tables_dir, "survey_source"), topic)
    group = CommittedTables(spark, f"{out_dir}/consumer")
    while consume_to_files(topic.read("messages", schemas.TOPIC_SCHEMA), group, f"{out_dir}/files", batch_size):
        pass
    if not group.state()[0]:
        return spark.createDataFrame([], schemas.STRING_RECORD_SCHEMA).select(
            F.lit("").alias("file_name"), F.lit(0).alias("line_no"), *schemas.FIELDS)
    return BF.read_batch_csvs(spark, f"{out_dir}/files").drop("file_path")
