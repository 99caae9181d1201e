"""Request bodies: defaults, flags, the twelve-slot vector, fan-out, rejects and the tally."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from empcast.operators import scoring as SC
from empcast.sources import requests as RQ

# A made-up request in which every flag differs from its default.
FULL_BODY = {
    "age": ">35", "accessibility": "Yes", "edlevel": "Master", "employment": 0, "gender": "Woman",
    "mentalhealth": "Yes", "mainbranch": "NotDev", "yearscode": 12, "yearscodepro": 7, "previoussalary": 48500,
    "haveworkedwith": "Scala;SQL;Rust", "computerskills": 4,
}


def requests(spark, bodies, route="predict-employed"):
    rows = [(i, route, None, b if isinstance(b, str) else json.dumps(b)) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "request_id bigint, route string, path_model_id string, payload string")
    return df.withColumn("received_at", F.current_timestamp())


def vectors(spark, bodies):
    p = RQ.predict_requests(requests(spark, bodies))
    return {r["request_id"]: (r["features"], r["error"]) for r in SC.request_vector(p).collect()}


def test_feature_vector_examples(spark):
    got = vectors(spark, [FULL_BODY, {}])
    assert got[0] == ([1, 1, 1, 0, 0, 1, 0, 12, 7, 48500, 3, 4], None)
    assert got[1] == ([0, 0, 0, 1, 1, 0, 1, 0, 0, 0, 1, 0], None)


def test_explicit_nulls_and_string_numbers(spark):
    got = vectors(spark, [{"age": None, "gender": None, "employment": "1"}, {"haveworkedwith": None},
                          {"yearscode": "7.5", "computerskills": True}, {"yearscode": "seven"},
                          {"employment": 1.0, "yearscodepro": None}])
    f = got[0][0]
    assert (f[0], f[4], f[3]) == (1, 0, 0)
    assert got[1] == (None, "Invalid input")
    assert got[2][0][7] == 7.5 and got[2][0][11] == 1.0
    assert got[3] == (None, "Invalid input")
    assert got[4][0][3] == 1 and got[4][0][8] != got[4][0][8]


def test_defaults_only_for_absent_keys(spark):
    p = RQ.predict_requests(requests(spark, [{}, {"age": None, "yearscode": 13.0, "employment": True,
                                                  "previoussalary": 9999999999.0}]))
    rows = {r["request_id"]: r for r in SC.request_defaults(p).collect()}
    assert rows[0]["age"] == "<35" and rows[0]["haveworkedwith"] == "" and rows[0]["employment"] == "1"
    assert rows[1]["age"] is None and rows[1]["yearscode"] == "13.0" and rows[1]["employment"] == "true"
    assert rows[1]["previoussalary"] == "9999999999.0"


def test_fanout_keeps_order_and_repeats(spark):
    p = RQ.predict_requests(requests(spark, [{"model_ids": [1, 9, 1]}, {"model_ids": ["2", "x", 3.0]},
                                             {"model_ids": []}, {"model_ids": None}], "predict-multi-models"))
    rows = sorted((r["request_id"], r["position"], r["model_id"]) for r in SC.model_fanout(p).collect())
    assert rows == [(0, 0, 1), (0, 1, 9), (0, 2, 1), (1, 0, 2), (1, 1, None), (1, 2, None)]


def test_payload_rejects(spark):
    # Made-up bodies for the test: empty, blank, cut short, an array, a bare string and an object.
    df = requests(spark, ["", "   ", '{"age": ">3', "[1, 2]", '"text"', "{}"])
    got = {r["request_id"]: r["reason"] for r in RQ.payload_rejects(df).collect()}
    assert got == {0: "empty", 1: "empty", 2: "not_json", 3: "not_object", 4: "not_object"}
