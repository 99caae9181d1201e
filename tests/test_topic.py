"""Topic messages: decoding, records, rejects, committed offsets and publishing."""

from __future__ import annotations

import json

from empcast import schemas
from empcast.sources import topic as TP


def messages(spark, values):
    rows = [(0, i, None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schemas.TOPIC_SCHEMA)


def test_records_and_rejects_cover_every_message(spark):
    # Made-up messages for the test: a record, a record with a missing key, an unknown key,
    # a cut-short body, an array, a bare string, JSON null, an empty object and a null value.
    values = [json.dumps({f: "x" for f in schemas.FIELDS}), json.dumps({"id": "1", "Age": 35}),
              json.dumps({"id": "1", "age": "y"}), '{"id": "1', "[]", '"text"', "null", "{}", None]
    df = messages(spark, values)
    records = {r["offset"]: r for r in TP.conform_records(df).collect()}
    rejects = {r["offset"]: r["reason"] for r in TP.message_rejects(df).collect()}
    assert sorted(records) == [0, 1, 7]
    assert records[1]["Age"] == "35" and records[1]["Gender"] is None
    assert rejects == {2: "unknown_key", 3: "not_json", 4: "not_object", 5: "not_object", 6: "not_object", 8: "not_json"}
    decoded = {r["offset"]: r["is_object"] for r in TP.decode_messages(df).collect()}
    assert [decoded[i] for i in range(9)] == [True, True, True, False, False, False, False, True, False]


def test_strict_mode_stops_on_first_reject(spark):
    import pytest
    with pytest.raises(ValueError):
        TP.message_rejects(messages(spark, ["{bad"]), strict=True)


def test_committed_offsets(spark):
    df = spark.createDataFrame([(p, o, None, "{}") for p in range(3) for o in range(5)], schemas.TOPIC_SCHEMA)
    got = sorted((r["partition"], r["offset"]) for r in TP.messages_from_offsets(df, {0: 3, 1: 0}).collect())
    assert got == [(0, 3), (0, 4), (1, 0), (1, 1), (1, 2), (1, 3), (1, 4)]


def test_published_values_round_trip(spark):
    # Made-up source row for the test with quotes, commas, spaces and Unicode.
    row = ["1", " <35", "No", 'x "y", z', None, "Man ", "No", "Dev", "7.0", "", "Côte d'Ivoire", "NA",
           "a;;b;", "3", "1"]
    src = spark.createDataFrame([tuple([1] + row)], "row_num bigint, " + ", ".join(f"{f} string" for f in schemas.FIELDS))
    value = TP.encode_messages(src).collect()[0]["value"]
    assert json.loads(value) == {f: ("" if v is None else v) for f, v in zip(schemas.FIELDS, row)}


def test_offsets_commit_after_rows_are_written(spark, data_dir, scratch):
    from empcast.plans import topic_jobs as TJ
    group = f"{scratch}/group"
    spark.createDataFrame([(0, 5), (1, 0)], "partition int, next_offset bigint").write.parquet(group)
    first = TJ.messages_from_committed_offsets(spark, str(data_dir / "odd"), group_dir=group)
    assert first.count() > 0 and set(r["partition"] for r in first.select("partition").distinct().collect()) <= {0, 1}
    committed = TP.read_committed_offsets(spark, group)
    assert committed[0] == first.where("partition = 0").agg({"offset": "max"}).collect()[0][0] + 1
    again = TJ.messages_from_committed_offsets(spark, str(data_dir / "odd"), group_dir=group)
    assert again.count() == 0


def test_publish_law_on_source_rows(spark, data_dir, scratch):
    from empcast.plans import topic_jobs as TJ
    tables = str(data_dir / "odd")
    out = {r["row_num"]: json.loads(r["value"])
           for r in TJ.publish_source_to_topic(spark, tables, topic_dir=f"{scratch}/topic").collect()}
    src = spark.read.parquet(f"{tables}/survey_source.parquet").collect()
    assert len(out) == len(src)
    for r in src:
        assert out[r["row_num"]] == {f: ("" if r[f] is None else r[f]) for f in schemas.FIELDS}
