"""The topic consumer as a daily job: every run goes on where the last one stopped."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from empcast import schemas
from empcast.operators.first_batches import in_ranges
from empcast.session import job_dir, read_table
from empcast.sources import topic as TP
from empcast.sources.commits import CommittedTables

_KEYS = "run_date date, partition int, offset long, timestamp timestamp"
RECORDS = ", ".join([_KEYS, *(f"{name} string" for name in schemas.FIELDS)])
REJECTS = f"{_KEYS}, reason string, value string"


def ingest_day(messages: DataFrame, tables: CommittedTables, day: dt.date) -> bool:
    """Ingest what the topic holds at the end of ``day`` (UTC) and no earlier run has read.

    By then a partition holds all messages up to its highest offset with an earlier timestamp. Records and rejects are
    appended to their tables and committed together with the next offset of each partition, so a run that
    stops anywhere can be repeated. Returns whether there was anything new; without it nothing changes.
    """
    number, committed = tables.state()
    midnight = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    ends = (messages.where(F.col("timestamp") < F.lit(midnight))
            .groupBy("partition").agg((F.max("offset") + 1).alias("end")).collect())
    new = {r["partition"]: (committed.get(str(r["partition"]), 0), r["end"]) for r in ends}
    new = {partition: span for partition, span in new.items() if span[0] < span[1]}
    if not new:
        return False
    read = TP.classify(TP.dedupe_messages(messages.where(in_ranges(new)))).withColumn("run_date", F.lit(day)).persist()
    keys = ["run_date", "partition", "offset", "timestamp"]
    tables.append({"records": read.where(F.col("reason").isNull()).select(*keys, *schemas.FIELDS),
                   "rejects": read.where(F.col("reason").isNotNull()).select(*keys, "reason", "value")},
                  number, committed | {str(partition): end for partition, (_, end) in new.items()})
    read.unpersist()
    return True


def run_report(tables: CommittedTables) -> DataFrame:
    """Per run and partition, the offsets read and how many messages became records or rejects."""
    parts = [tables.read(name, schema).select("run_date", "partition", "offset", F.lit(name).alias("kind"))
             for name, schema in (("records", RECORDS), ("rejects", REJECTS))]
    return parts[0].unionByName(parts[1]).groupBy("run_date", "partition").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.count_if(F.col("kind") == "records").alias("n_records"), F.count_if(F.col("kind") == "rejects").alias("n_rejects"))


def daily_topic_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the consumer at the end of each day of the captured topic, and report every run.

    A scheduler calls ``ingest_day`` once a day; here all days of the capture follow one another.
    """
    messages = read_table(spark, tables_dir, "survey_messages")
    tables = CommittedTables(spark, out_dir or job_dir(spark, "daily_topic_ingest", tables_dir))
    number = F.floor(F.unix_micros("timestamp") / 86_400_000_000)
    first, last = messages.agg(F.min(number), F.max(number)).first()
    for day in range(first, last + 1) if first is not None else ():
        ingest_day(messages, tables, dt.date(1970, 1, 1) + dt.timedelta(days=day))
    return run_report(tables)
