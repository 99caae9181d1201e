"""Tallies count the log as it stood when they arrived."""

from __future__ import annotations

from pyspark.sql import functions as F

from empcast.operators.ordinals import running_sums
from empcast.plans import model_jobs as MJ
from empcast.plans import serving as SV
from empcast.session import read_table


def test_running_sums_over_several_slices(spark):
    rows = [(i % 3 or None, i, (i * 7) % 11 - 5) for i in range(200)]
    found = running_sums(spark.createDataFrame(rows, "part int, at int, x int"), ["part"], ["at"], {"total": F.col("x"), "n": F.lit(1)})
    expected = {(p, a, sum(x for q, b, x in rows if q == p and b <= a), sum(q == p and b <= a for q, b, _ in rows)) for p, a, _ in rows}
    assert {(r.part, r.at, r.total, r.n) for r in found.collect()} == expected


def test_tallies_equal_a_replay_one_by_one(spark, data_dir, scratch):
    tables = str(data_dir / "odd")
    models = MJ.models_of(spark, MJ.trained_models(spark, tables)[1])
    requests = read_table(spark, tables, "prediction_requests")
    found = {r.request_id: r for r in SV.serve(requests, models, scratch).collect()}
    answers = {}
    for r in spark.read.parquet(f"{scratch}/answers").where("error is null").collect():
        answers.setdefault(r.request_id, []).append((r.model_id, r.employment_status))
    log = []
    for r in sorted({(r.received_at, r.request_id) for r in requests.collect()}):
        log += answers.get(r[1], [])
        if r[1] in found:
            tally = found[r[1]]
            held = [status for model, status in log if model in tally.model_ids]
            assert (tally.n_predictions, tally.employed_count, tally.unemployed_count) == (
                len(held), held.count("Employed"), held.count("Unemployed"))
    assert len(log) == spark.read.parquet(f"{scratch}/log").count() > 0
    assert any(r.n_predictions for r in found.values())
