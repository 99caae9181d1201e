"""The survey topic: captured messages, decoding into records, rejects, and publishing.

A topic is a DataFrame ``(partition, offset, timestamp, value)``, as the Kafka source delivers it.
Where no broker exists, the same columns live in a folder of Parquet files (a file-backed topic),
which batch jobs read with ``spark.read`` and streaming jobs with ``spark.readStream``.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from empcast import schemas
from empcast.functions import json as J
from empcast.functions import typing as TY
from empcast.session import is_committed, write_once

MESSAGE_KEYS = ["partition", "offset"]

#: Size of the row groups of an ordered capture's files.
ROW_GROUP_BYTES = 8 * 2 ** 20


def subscribe(spark: SparkSession, kafka_servers: str | None = None, topic: str = "kafka-server",
              starting_offsets: str = "latest", topic_dir: str | None = None,
              max_offsets_per_trigger: int | None = None) -> DataFrame:
    """The topic as a stream of ``(partition, offset, timestamp, value)``.

    From Kafka when servers are given: a new query starts at ``starting_offsets`` (the end, by
    default), and afterwards its checkpoint holds the offsets it has committed. Otherwise from a
    file-backed topic folder, whose new files become new micro-batches.
    """
    if kafka_servers:
        reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", kafka_servers)
                  .option("subscribe", topic).option("startingOffsets", starting_offsets))
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
        return reader.load().select("partition", "offset", "timestamp", F.col("value").cast("string").alias("value"))
    if topic_dir is None:
        raise ValueError("give topic_dir or kafka_servers")
    return spark.readStream.schema(schemas.TOPIC_SCHEMA).parquet(topic_dir)


def dedupe_messages(messages: DataFrame) -> DataFrame:
    """One row per (partition, offset): rows captured twice are copies and collapse into one.

    Equal values at different offsets are distinct messages and are all kept. The aggregation is
    partial (map-side) first, so copies are dropped before the shuffle.
    """
    return messages.dropDuplicates(MESSAGE_KEYS)


def messages_from_offsets(messages: DataFrame, committed: dict[int, int], ends: dict[int, int] | None = None
                          ) -> DataFrame:
    """Messages from each partition's committed offset up to its end; partitions without one give nothing.

    A consumer group that has committed nothing for a partition starts at its end, so it reads none
    of the rows already there. The offsets are a literal map, so the filter stays a plain predicate.
    """
    if not committed:
        return messages.limit(0)
    def offset_in(offsets: dict[int, int]) -> Column:
        pairs = [F.lit(int(x)).cast(kind) for item in sorted(offsets.items()) for x, kind in zip(item, ("int", "bigint"))]
        return F.element_at(F.create_map(*pairs), F.col("partition"))

    read = messages.where(F.col("partition").isin(list(committed)) & (F.col("offset") >= offset_in(committed)))
    return read.where(F.col("offset") < offset_in(ends)) if ends else read


def read_committed_offsets(spark: SparkSession, group_dir: str) -> dict[int, int]:
    """Next offset to read per partition, as the consumer group last committed it (empty if never)."""
    try:
        df = spark.read.parquet(group_dir)
    except Exception as exc:  # a group that never committed has no folder yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return {}
        raise
    rows = df.groupBy("partition").agg(F.max("next_offset").alias("next_offset")).collect()
    return {int(r["partition"]): int(r["next_offset"]) for r in rows}


def partition_ends(messages: DataFrame) -> dict[int, int]:
    """The offset after the last message of each partition."""
    ends = messages.groupBy("partition").agg((F.max("offset") + 1).alias("end")).collect()
    return {int(r["partition"]): int(r["end"]) for r in ends}


def commit_offsets(spark: SparkSession, ends: dict[int, int], group_dir: str) -> None:
    """Record the next offset of each partition after the rows before it were written.

    One small row per partition is appended; the latest (largest) offset wins on reading.
    """
    (spark.createDataFrame(sorted(ends.items()), "partition int, next_offset long")
     .coalesce(1).write.mode("append").parquet(group_dir))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Each message's JSON text as the 15 survey fields, plus whether it is a JSON object.

    A field is the string under exactly that key (escapes decoded); a non-string value gives its
    JSON text; an absent key or JSON null gives null. Non-objects give 15 nulls.
    """
    parsed = messages.select("partition", "offset", J.object_entries("value").alias("_entries"))
    return parsed.select("partition", "offset", F.col("_entries").isNotNull().alias("is_object"), *_fields())


def _fields() -> list[Column]:
    return [J.entry("_entries", f).alias(f) for f in schemas.FIELDS]


def _classified(messages: DataFrame) -> DataFrame:
    """Messages with their entries, parsed once, and the reason why they are no records."""
    messages = messages.withColumn("_entries", J.object_entries("value"))
    keys = F.map_keys("_entries")
    unknown = F.array_except(keys, F.array(*[F.lit(f) for f in schemas.FIELDS]))
    reason = (
        F.when(keys.isNotNull() & (F.size(unknown) > 0), F.lit("unknown_key"))
        .when(keys.isNotNull(), F.lit(None).cast("string"))
        .when(J.is_other_json("value"), F.lit("not_object"))
        .otherwise(F.lit("not_json"))
    )
    return messages.withColumn("reason", reason)


def classify(messages: DataFrame) -> DataFrame:
    """Messages with their reject ``reason`` (null for records) and the 15 fields, parsed once."""
    return _classified(messages).select("partition", "offset", "timestamp", "value", "reason", *_fields())


def conform_records(messages: DataFrame, keep_meta: bool = False) -> DataFrame:
    """Valid records in the fixed 15-column order; missing keys are null, values stay text.

    A record is a JSON object whose keys are all among the 15 field names (exact case); an empty
    object is a record. Everything else is left to ``message_rejects``.
    """
    meta = ["timestamp"] if keep_meta else []
    return (
        _classified(messages)
        .where(F.col("reason").isNull())
        .select("partition", "offset", *meta, *_fields())
    )


def message_rejects(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Messages that cannot become records, with a reason: not_json, not_object or unknown_key.

    With ``strict=True`` the first reject raises instead, as a consumer without a rejects table would.
    """
    out = _classified(messages).where(F.col("reason").isNotNull()).select("partition", "offset", "reason", "value")
    if strict:
        first = out.limit(1).collect()
        if first:
            r = first[0]
            raise ValueError(f"message {r['partition']}/{r['offset']} rejected: {r['reason']}")
    return out


def typed_records(records: DataFrame) -> DataFrame:
    """Conformed records with declared types: numbers parsed, '' and unparsable text as null."""
    return records.select("partition", "offset", *TY.typed_fields())


def encode_messages(rows: DataFrame, order_col: str = "row_num") -> DataFrame:
    """One JSON object of 15 string values per row; a null field is sent as ''.

    The value keeps every string exactly; its byte form is what ``to_json`` writes.
    """
    body = F.to_json(F.struct(*[F.coalesce(F.col(f).cast("string"), F.lit("")).alias(f) for f in schemas.FIELDS]))
    return rows.select(order_col, body.alias("value"))


def publish(messages: DataFrame, topic_dir: str | None = None, kafka_servers: str | None = None,
            topic: str = "kafka-server") -> None:
    """Send each message without a key: to Kafka when servers are given, else to a file-backed topic.

    The write is one Spark job; it returns after every message is flushed (the job commits).
    """
    if kafka_servers:
        (messages.select(F.col("value").cast("binary").alias("value"))
         .write.format("kafka").option("kafka.bootstrap.servers", kafka_servers)
         .option("topic", topic).save())
        return
    if topic_dir is None:
        raise ValueError("give topic_dir or kafka_servers")
    messages.write.mode("overwrite").parquet(topic_dir)


def write_in_offset_order(messages: DataFrame, folder: str, rows_per_file: int = 2_000_000) -> str:
    """Write a captured topic as files that follow one another in offset order, and return their folder.

    Offset ranges of about ``rows_per_file`` messages are written in turn, one file each, so a stream that
    takes files by age sees every partition's messages in order. The messages are first parted by range in
    one pass, so the capture is read once however many files follow, and a restart keeps the ranges.

    A stream keeps state for every partition and commits it with each file it takes, whatever the file holds, so
    files are large. Their row groups are small, so that several tasks read one file.
    """
    parted = f"{folder}-parted"
    if not is_committed(messages.sparkSession, parted):
        total = messages.count()
        if not total:
            write_once(messages.coalesce(1), f"{folder}/range-000000")
            return folder
        files = max(2, -(-total // rows_per_file))
        cuts = messages.approxQuantile("offset", [i / files for i in range(1, files)], 0.25 / files)
        bounds = [-math.inf, *sorted(set(cuts)), math.inf]
        numbered = Bucketizer(splits=bounds, inputCol="_offset", outputCol="_range").transform(
            messages.withColumn("_offset", F.col("offset").cast("double")))
        numbered = numbered.withColumn("_range", F.col("_range").cast("int")).drop("_offset")
        write_once(numbered.repartition("_range"), parted, partition_by=["_range"])
    schema = messages.withColumn("_range", F.lit(0)).schema
    ranges = messages.sparkSession.read.schema(schema).parquet(parted)
    for number in sorted(r[0] for r in ranges.select("_range").distinct().collect()):
        part = ranges.where(F.col("_range") == number).drop("_range")
        write_once(part.coalesce(1), f"{folder}/range-{number:06d}", **{"parquet.block.size": ROW_GROUP_BYTES})
    return folder
