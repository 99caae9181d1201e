"""Jobs over the captured survey topic (``survey_messages``) and the publisher's source CSV rows
(``survey_source``): deduplication, offsets, decoding, rejects, batching and ingest into batch files.
"""

from __future__ import annotations

import functools
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from empcast import schemas
from empcast.operators import batching as BT
from empcast.operators import first_batches as FB
from empcast.session import is_committed, job_dir, read_table, write_once
from empcast.sources import batch_files as BF
from empcast.sources import topic as TP


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TP.dedupe_messages(read_table(spark, tables_dir, "survey_messages"))


def dedupe_captured_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (partition, offset); rows captured twice collapse."""
    return _messages(spark, tables_dir).select("partition", "offset", "timestamp", "value")


def messages_from_committed_offsets(spark: SparkSession, tables_dir: str,
                                    committed: dict[int, int] | None = None,
                                    group_dir: str | None = None) -> DataFrame:
    """Messages from each partition's committed offset on; uncommitted partitions start at the end.

    The offsets come from ``committed`` when given. Otherwise they come from the consumer group's
    checkpoint folder ``group_dir``. Each run reads up to the end that a partition has as it starts,
    writes the rows below the group folder, and only then commits the ends of all partitions, so a
    crash in between re-reads the same rows and the next run goes on where this one stopped.
    """
    if committed is not None or not group_dir:
        offsets = committed if committed is not None else {}
        return TP.messages_from_offsets(_messages(spark, tables_dir), offsets).select(
            "partition", "offset", "timestamp", "value")
    offsets = TP.read_committed_offsets(spark, group_dir)
    messages = _messages(spark, tables_dir)
    ends = TP.partition_ends(messages)
    read = TP.messages_from_offsets(messages, offsets, ends).select("partition", "offset", "timestamp", "value")
    written = write_once(read, f"{group_dir.rstrip('/')}-reads/{uuid.uuid4().hex}")
    TP.commit_offsets(spark, {p: max(end, offsets.get(p, 0)) for p, end in ends.items()}, group_dir)
    return written


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct message as the 15 survey fields, with whether it is a JSON object."""
    return TP.decode_messages(_messages(spark, tables_dir))


def conform_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records in the fixed 15-column order; missing keys as null."""
    return TP.conform_records(_messages(spark, tables_dir))


def message_rejects(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Messages that cannot become records, with the reason, written to their own table.

    With ``strict`` the job fails on the first reject instead, as a consumer without a rejects
    table would stop.
    """
    rejects = TP.message_rejects(_messages(spark, tables_dir), strict=strict)
    return write_once(rejects, job_dir(spark, "message_rejects", tables_dir))


def typed_topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records with declared types, ready for cleaning and training."""
    return TP.typed_records(TP.conform_records(_messages(spark, tables_dir)))


def source_rows_as_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source CSV rows with every field as text and missing values as ''."""
    return BF.source_rows_as_strings(read_table(spark, tables_dir, "survey_source"))


def publish_source_to_topic(spark: SparkSession, tables_dir: str, topic_dir: str | None = None,
                            kafka_servers: str | None = None) -> DataFrame:
    """Publish every source row as one JSON message of 15 strings, in row order, and return them.

    Messages go to Kafka when ``kafka_servers`` is given, else to a file-backed topic folder; the
    returned rows are read back from that folder.
    """
    source = read_table(spark, tables_dir, "survey_source")
    messages = TP.encode_messages(source, "row_num")
    if kafka_servers:
        TP.publish(messages, kafka_servers=kafka_servers)
        return messages
    topic_dir = topic_dir or job_dir(spark, "publish_source_to_topic", tables_dir)
    if not is_committed(spark, topic_dir):
        write_once(messages.repartitionByRange("row_num").sortWithinPartitions("row_num"), topic_dir)
    return spark.read.parquet(topic_dir).select("row_num", "value")


def count_batches(spark: SparkSession, tables_dir: str, batch_size: int = schemas.BATCH_SIZE) -> DataFrame:
    """Each partition's messages cut into consecutive batches of ``batch_size`` rows by offset."""
    return BT.count_batches(_messages(spark, tables_dir), batch_size)


def _cot(spark: SparkSession, tables_dir: str, batch_size: int, interval: float, max_batch: int | None = None) -> DataFrame:
    # Copies are dropped inside the batching step, which groups by partition and offset range.
    messages = read_table(spark, tables_dir, "survey_messages")
    return BT.count_or_time_batches(messages, batch_size, interval, max_batch=max_batch)


def count_or_time_batches(spark: SparkSession, tables_dir: str, batch_size: int = schemas.BATCH_SIZE,
                          interval_seconds: float = schemas.BATCH_INTERVAL_SECONDS) -> DataFrame:
    """Count-or-time batch of every distinct message, and whether it closes its batch."""
    return _cot(spark, tables_dir, batch_size, interval_seconds).select("partition", "offset", "batch_id", "closes_batch")


def batch_limit(spark: SparkSession, tables_dir: str, limit: int = schemas.BATCH_LIMIT,
                batch_size: int = schemas.BATCH_SIZE,
                interval_seconds: float = schemas.BATCH_INTERVAL_SECONDS) -> DataFrame:
    """Messages of each partition's first ``limit`` count-or-time batches; reading stops where they end."""
    out_dir = job_dir(spark, "batch_limit", tables_dir, limit, batch_size, interval_seconds)
    found = FB.first_batches(read_table(spark, tables_dir, "survey_messages"), out_dir, limit, batch_size, interval_seconds)
    return found.labelled.select("partition", "offset", "batch_id", "closes_batch")


def open_tail_batches(spark: SparkSession, tables_dir: str, batch_size: int = schemas.BATCH_SIZE,
                      interval_seconds: float = schemas.BATCH_INTERVAL_SECONDS) -> DataFrame:
    """Per partition, the unfinished last batch; its records are written as a batch file of their own.

    The files are ``tails/partition=<p>/output<batch>.csv`` in the job's folder, as the consumer flushes what it
    holds once its input is drained.
    """
    out_dir = job_dir(spark, "open_tail_batches", tables_dir, batch_size, interval_seconds)
    tails = write_once(BT.open_tails(_cot(spark, tables_dir, batch_size, interval_seconds)), f"{out_dir}/report")
    flush_tails(read_table(spark, tables_dir, "survey_messages"), tails, f"{out_dir}/tails")
    return tails


def flush_tails(messages: DataFrame, tails: DataFrame, out_dir: str) -> None:
    """Write the records between each tail's first and last offset as one numbered CSV file per partition."""
    tail = F.broadcast(tails.withColumnRenamed("partition", "_partition"))  # one row per topic partition
    inside = (F.col("partition") == F.col("_partition")) & F.col("offset").between(F.col("first_offset"), F.col("last_offset"))
    held = messages.join(tail, inside).select("partition", "offset", "timestamp", "value", "batch_id")
    batches = held.select("partition", "offset", "batch_id").distinct()
    records = TP.conform_records(TP.dedupe_messages(held))
    BF.write_batch_csvs(records.join(batches, ["partition", "offset"]), out_dir, batch_col="batch_id", order_col="offset",
                        group_cols=["partition"])


def batch_progress(spark: SparkSession, tables_dir: str, batch_size: int = schemas.BATCH_SIZE,
                   interval_seconds: float = schemas.BATCH_INTERVAL_SECONDS) -> DataFrame:
    """Rows per count-or-time batch and the running total per partition."""
    s = BT.batch_summary(_cot(spark, tables_dir, batch_size, interval_seconds))
    return s.select("partition", "batch_id", "n_rows", "running_rows", "closed")


def ingest(spark: SparkSession, messages: DataFrame, out_dir: str, batch_size: int = schemas.BATCH_SIZE,
           interval_seconds: float = schemas.BATCH_INTERVAL_SECONDS, limit: int = schemas.BATCH_LIMIT,
           named_files: bool = True) -> DataFrame:
    """Decode, reject, batch and write: the consumer as one batch job over captured messages.

    Reading a partition stops where its last kept batch closes. Writes ``<out_dir>/rejects`` (the messages up to
    there that are no records, with a reason), one CSV per kept batch under
    ``<out_dir>/batches/partition=<p>/output<n>.csv`` (the unclosed last batch among the kept ones
    included), then commits the next offset per partition to ``<out_dir>/offsets``. Every write
    is idempotent, so a rerun after a stop neither loses nor repeats a record. Returns the kept
    records with their batch.
    """
    # Every message that is read is parsed and classified once; rejects, batching and the kept records
    # all read the written tables, each only the columns it needs.
    parts: list[DataFrame] = []

    def records_of(part: DataFrame, number: int) -> DataFrame:
        parts.append(write_once(TP.classify(TP.dedupe_messages(part)), f"{out_dir}/classified-{number}"))
        return parts[-1].where(F.col("reason").isNull()).select("partition", "offset", "timestamp")

    found = FB.first_batches(messages, out_dir, limit, batch_size, interval_seconds, records_of)
    classified = functools.reduce(DataFrame.unionByName, parts)
    records = classified.where(F.col("reason").isNull())
    kept = found.labelled.join(records.select("partition", "offset", *schemas.FIELDS), ["partition", "offset"]).select(
        "partition", "offset", "batch_id", "closes_batch", *schemas.FIELDS)
    done = f"{out_dir}/offsets"
    written = write_once(kept, f"{out_dir}/records")
    if not TP.read_committed_offsets(spark, done):
        read = FB.in_ranges({p: (0, end) for p, end in found.next_offsets.items()})
        write_once(classified.where(F.col("reason").isNotNull() & read).select("partition", "offset", "reason", "value"),
                   f"{out_dir}/rejects")
        BF.write_batch_csvs(written, f"{out_dir}/batches", batch_col="batch_id", order_col="offset",
                            group_cols=["partition"], named_files=named_files)
        TP.commit_offsets(spark, found.next_offsets, done)
    return written


def ingest_topic_to_batches(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The consumer over the captured topic: records cut into count-or-time batches, first three kept."""
    out_dir = out_dir or job_dir(spark, "ingest_topic_to_batches", tables_dir)
    return ingest(spark, read_table(spark, tables_dir, "survey_messages"), out_dir)
