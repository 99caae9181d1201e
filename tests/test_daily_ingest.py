"""Daily runs read every message once, whatever step a run stops at. All messages here are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import DataFrameWriter

from empcast import schemas
from empcast.plans import daily_ingest as DI
from empcast.sources.commits import CommittedTables

MONDAY = dt.date(2026, 5, 4)
DAYS = [MONDAY + dt.timedelta(days=n) for n in range(4)]


def topic(spark):
    """Partition 0 has a message of Monday after one of Tuesday; 1 starts late; 2 is silent on Tuesday."""
    def at(day, hour):
        return dt.datetime.combine(DAYS[day], dt.time(hour))
    rows = [(0, 1, at(1, 1), '{"id": "1"}'), (0, 2, at(0, 23), "{}"), (0, 3, at(1, 2), "[]"), (0, 3, at(1, 2), "[]"),
            (1, 70, at(1, 0), "cut short"), (2, 5, at(0, 5), "{}"), (2, 9, at(2, 5), '{"Age": "x"}')]
    return spark.createDataFrame(rows, schemas.TOPIC_SCHEMA)


REPORT = [(DAYS[0], 0, 1, 2, 2, 0), (DAYS[0], 2, 5, 5, 1, 0), (DAYS[1], 0, 3, 3, 0, 1), (DAYS[1], 1, 70, 70, 0, 1),
          (DAYS[2], 2, 9, 9, 1, 0)]


def test_each_run_goes_on_where_the_last_stopped(spark, scratch):
    tables = CommittedTables(spark, scratch)
    assert [DI.ingest_day(topic(spark), tables, day) for day in DAYS] == [True, True, True, False]
    assert not DI.ingest_day(topic(spark), tables, DAYS[0])
    assert sorted(map(tuple, DI.run_report(tables).collect())) == REPORT
    assert tables.state() == (3, {"0": 4, "1": 71, "2": 10})


@pytest.mark.parametrize("step", ["records", "rejects", "commit"])
def test_a_stopped_run_loses_and_repeats_nothing(spark, scratch, monkeypatch, step):
    """Tuesday's run stops after it wrote the records, after the rejects, or while it publishes the commit."""
    tables = CommittedTables(spark, scratch)
    DI.ingest_day(topic(spark), tables, DAYS[0])
    write = DataFrameWriter.parquet

    def stop(*_):
        raise KeyboardInterrupt

    def write_and_stop(self, path, *args):
        write(self, path, *args)
        if f"/{step}/" in path:
            stop()

    with monkeypatch.context() as patch:
        patch.setattr(*((CommittedTables, "_publish", stop) if step == "commit" else (DataFrameWriter, "parquet", write_and_stop)))
        with pytest.raises(KeyboardInterrupt):
            DI.ingest_day(topic(spark), tables, DAYS[1])
    assert DI.run_report(tables).count() == 2
    for day in DAYS[1:]:
        DI.ingest_day(topic(spark), tables, day)
    assert sorted(map(tuple, DI.run_report(tables).collect())) == REPORT


def test_two_runs_at_once_commit_once(spark, scratch):
    tables = CommittedTables(spark, scratch)
    rows = spark.range(1)
    tables.append({"records": rows}, 0, {})
    with pytest.raises(RuntimeError, match="another run"):
        tables.append({"records": rows}, 0, {})
    assert tables.read("records", "id long").count() == 1
