"""Jobs over tables that grow between runs, and streams over tables stored as folders."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from empcast import schemas
from empcast.plans import batch_jobs as BJ
from empcast.plans import topic_jobs as TJ
from empcast.sources import topic as TP

START = dt.datetime(2026, 5, 4)


def messages(spark, offsets, value='{"id":"1"}'):
    rows = [(o % 2, o, START + dt.timedelta(milliseconds=10 * o), value) for o in offsets]
    return spark.createDataFrame(rows, schemas.TOPIC_SCHEMA)


def test_rejects_follow_the_table(spark, scratch):
    table = f"{scratch}/survey_messages.parquet"
    messages(spark, range(4), "cut short {").write.parquet(table)
    assert TJ.message_rejects(spark, scratch).count() == 4
    assert TJ.message_rejects(spark, scratch).count() == 4
    messages(spark, range(4, 9), "cut short {").write.mode("append").parquet(table)
    assert TJ.message_rejects(spark, scratch).count() == 9


def test_consumer_goes_on_where_it_stopped(spark, scratch):
    table, group = f"{scratch}/survey_messages.parquet", f"{scratch}/group"
    messages(spark, range(6)).write.parquet(table)

    def read():
        return sorted(r.offset for r in TJ.messages_from_committed_offsets(spark, scratch, group_dir=group).collect())

    assert read() == read() == []
    messages(spark, range(6, 10)).write.mode("append").parquet(table)
    assert read() == [6, 7, 8, 9] and read() == []
    messages(spark, [10]).write.mode("append").parquet(table)
    assert read() == [10]


def test_a_stream_takes_many_messages_at_a_time(spark, scratch):
    """Each file costs a commit of all state, so a topic must not be cut into small ones."""
    capture = spark.range(600_000).select((F.col("id") % 4).cast("int").alias("partition"), F.col("id").alias("offset"),
                                          F.timestamp_seconds("id").alias("timestamp"), F.lit("{}").alias("value"))
    assert len(os.listdir(TP.write_in_offset_order(capture, f"{scratch}/ordered"))) == 2


def test_published_messages_rise_by_row(spark, scratch):
    fields = [F.lit("x").alias(f) for f in schemas.FIELDS]
    spark.range(5000).select((5000 - F.col("id")).alias("row_num"), *fields).write.parquet(f"{scratch}/survey_source.parquet")
    TJ.publish_source_to_topic(spark, scratch, topic_dir=f"{scratch}/topic")
    parts = spark.read.parquet(f"{scratch}/topic").select("row_num", F.spark_partition_id().alias("part"),
                                                          F.monotonically_increasing_id().alias("place"))
    lines = {}
    for r in sorted(parts.collect(), key=lambda r: r.place):
        lines.setdefault(r.part, []).append(r.row_num)
    assert all(x == sorted(x) for x in lines.values())


def test_batch_files_keep_all_rows(spark, scratch):
    fields = [F.lit("x").alias(f) for f in schemas.FIELDS]
    lines = spark.range(2, 32).select(F.explode(F.array(F.lit("a/output1.csv"), F.lit("b/output1.csv"))).alias("file_path"),
                                      F.col("id").cast("int").alias("line_no"), *fields)
    lines.write.parquet(f"{scratch}/batch_rows.parquet")
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 10)
    try:
        found = BJ.batch_csv_round_trip(spark, scratch)
        assert sorted(found.select("file_path", "line_no").collect()) == sorted(lines.select("file_path", "line_no").collect())
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")


def test_only_one_whole_object_is_a_record(spark):
    # Made-up messages, broken on purpose.
    cases = {'{"id":"1"}{"Age":"x"}': "not_json", '{"id":"1"} }': "not_json", "{'id':'1'}": "not_json",
             '{"id":"a\tb"}': "not_json", '[{"a":1,"a":2}]': "not_object", "{}": None, "[]": "not_object",
             "null": "not_object", '"x"': "not_object", "": "not_json", '{"id":"1"},{"id":"2"}': "not_json",
             '{"zz":"1"}': "unknown_key"}
    rows = [(0, i, START, v) for i, v in enumerate(cases)]
    found = TP.classify(spark.createDataFrame(rows, schemas.TOPIC_SCHEMA)).collect()
    assert {r.value: r.reason for r in found} == cases


def test_messages_are_parsed_once(spark, data_dir):
    plan = TJ.decode_messages(spark, str(data_dir / "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
