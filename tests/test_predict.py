"""The two predict routes: path ids, list positions, errors and the history they append."""

from __future__ import annotations

from pyspark.sql import functions as F

from empcast.plans import request_jobs as RJ


def test_single_model_route(spark, data_dir):
    tables = str(data_dir / "sf0.01")
    out = RJ.predict_employed_single_model(spark, tables)
    reqs = spark.read.parquet(f"{tables}/prediction_requests.parquet").where(F.col("route") == "predict-employed")
    assert out.count() == reqs.select("request_id").distinct().count()
    rows = out.join(reqs.dropDuplicates(["request_id"]).select("request_id", "path_model_id"), "request_id").collect()
    for r in rows:
        if r["error"] is None:
            assert r["path_model_id"] in ("1", "2", "3") and r["employment_status"] in ("Employed", "Unemployed")
            assert r["model_id"] == int(r["path_model_id"])
        elif r["error"] != "Invalid JSON":
            assert r["error"] == f"Model {r['path_model_id']} not found" and r["employment_status"] is None
            assert r["model_id"] == (int(r["path_model_id"]) if r["path_model_id"].isdigit() else None)


def test_multi_model_route_and_history(spark, data_dir):
    tables = str(data_dir / "sf0.01")
    out = RJ.predict_multi_models(spark, tables)
    fan = RJ.request_model_fanout(spark, tables)
    scored = out.where(F.col("position").isNotNull())
    assert scored.count() == fan.count()
    joined = scored.join(fan, ["request_id", "position"]).collect()
    for r in joined:
        known = r["model_id"] in (1, 2, 3)
        assert (r["error"] is None) == known
        assert (r["employment_status"] is not None) == known
    appended = RJ.history_append(spark, tables)
    successes = (RJ.predict_multi_models(spark, tables).where(F.col("error").isNull()).count()
                 + RJ.predict_employed_single_model(spark, tables).where(F.col("error").isNull()).count())
    assert appended.count() == successes
    again = RJ.history_append(spark, tables)
    assert again.count() == successes
