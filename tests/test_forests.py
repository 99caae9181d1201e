"""Forests as arrays predict exactly what MLlib's own models predict."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from empcast import schemas
from empcast.functions import typing as TY
from empcast.operators import features as FE
from empcast.operators import forests as FO
from empcast.operators import scoring as SC
from empcast.operators import training as TR
from empcast.plans import model_jobs as MJ
from empcast.session import read_table
from empcast.sources import registry as RG


def test_predictions_equal_those_of_the_saved_pipelines(spark, data_dir):
    tables = str(data_dir / "odd")
    _, registry = MJ.trained_models(spark, tables)
    models = MJ.models_of(spark, registry)
    source = read_table(spark, tables, "survey_source").select("row_num", *TY.typed_fields()).where(FE.numeric_mask())
    fanned = source.withColumn("model_id", F.explode(F.array(*map(F.lit, sorted(models)))))
    expected = SC.score(fanned, models, ["row_num"]).select("row_num", "model_id", "prediction", "employment_label")
    found = MJ.score_table_all_models(spark, tables)
    assert len(models) > 1 and sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.collect()))

    agreement = {r.row_num: r for r in MJ.score_table_all_models_agreement(spark, tables).collect()}
    counts = found.groupBy("row_num").pivot("employment_label", ["Employed", "Unemployed", "Other"]).count().fillna(0).collect()
    assert len(counts) == len(agreement) > 0
    for r in counts:
        a = agreement[r.row_num]
        assert (a.employed_models, a.unemployed_models, a.other_models) == (r.Employed, r.Unemployed, r.Other)
        assert a.n_models == len(models) and a.agreeing_models == max(r.Employed, r.Unemployed, r.Other)


def test_one_scan_serves_all_models(spark, data_dir):
    plan = MJ.score_table_all_models(spark, str(data_dir / "odd"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1


def test_no_models(spark):
    rows = spark.createDataFrame([], "row_num long").select("row_num", *(F.lit(None).cast("string").alias(c) for c in (
        "Age", "YearsCode", "YearsCodePro", "PreviousSalary", "ComputerSkills", "Gender", "MainBranch", "Country", "HaveWorkedWith")))
    assert FO.predict_all(rows, {}, "row_num").count() == 0


@pytest.fixture()
def made_up(spark, scratch):
    """A registry of three models trained on made-up survey rows, and the folder that it lies in."""
    pick = random.Random(7)
    rows = []
    for number in range(900):
        years, gender, skills = pick.randrange(30), pick.choice(["Man", "Woman", "Other"]), pick.choice(["a", "a;b", "b", "c;d", "d"])
        employed = (years > 12) != (gender == "Woman") or skills == "c;d"
        answers = {"id": number, "Age": pick.choice(["<35", ">35"]), "Employment": 1, "Gender": gender, "MainBranch": pick.choice(["Dev", "NotDev"]),
                   "Country": pick.choice(["Chile", "Kenya", "Nepal", "Malta"]), "HaveWorkedWith": skills, "YearsCode": years,
                   "YearsCodePro": years // 2, "PreviousSalary": pick.randrange(90_000), "ComputerSkills": pick.randrange(9), "Employed": int(employed)}
        rows.append((f"output/output{number % 3 + 1}.csv", number, *(str(answers.get(f, "x")) for f in schemas.FIELDS)))
    table = spark.createDataFrame(rows, f"file_path string, line_no int, {', '.join(f'{f} string' for f in schemas.FIELDS)}")
    TR.train_batches(spark, table, f"{scratch}/registry", f"{scratch}/work")
    return f"{scratch}/registry", scratch


def test_each_row_is_scored_by_its_own_model_in_one_pass(spark, made_up):
    registry, scratch = made_up
    rows = spark.read.parquet(f"{scratch}/work/training").drop("model_id").withColumn("model_id", F.explode(F.array(*map(F.lit, (1, 2, 3, 9)))))
    rows = rows.withColumn("Gender", F.when(F.col("line_no") % 7 > 0, F.col("Gender"))).withColumn(
        "YearsCode", F.when(F.col("line_no") % 5 > 0, F.col("YearsCode").cast("double")).otherwise(float("nan"))).withColumn(
        "Country", F.when(F.col("line_no") % 11 > 0, F.col("Country")).otherwise("Atlantis"))
    rows.write.parquet(f"{scratch}/rows")
    rows = spark.read.parquet(f"{scratch}/rows")
    found = SC.score(rows, FO.load_forests(spark, registry), ["line_no"])
    expected = SC.score(rows, RG.load_models(spark, registry), ["line_no"])
    assert found.columns == expected.columns and found.count() == 2700
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.collect()))
    assert found._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 1


def test_vectors_built_elsewhere_are_scored_as_by_the_bare_forests(spark, made_up):
    """Their slots hold other values than the forest learned: numbers that are no category, and more slots."""
    registry, _ = made_up
    pick = random.Random(8)
    values = [0.0, 1.0, 2.0, 3.0, 0.5, -1.0, 9.0, 70_000.0, float("nan")]
    rows = spark.createDataFrame([(i, i % 4, [pick.choice(values) for _ in range(12)]) for i in range(3000)],
                                 "request_id int, model_id int, features array<double>")
    found = SC.score_vectors(rows, FO.load_forests(spark, registry), ["request_id"])
    expected = SC.score_vectors(rows, RG.load_models(spark, registry), ["request_id"])
    assert found.columns == expected.columns and found.count() == 2250
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.collect()))


def test_a_task_scores_the_rows_of_a_model_together(spark, made_up):
    """So it unpacks each forest once, however the rows of many models are mixed."""
    registry, _ = made_up
    rows = spark.range(0, 90, 1, 1).select("id", (F.col("id") % 3 + 1).alias("model_id"), F.array_repeat(F.lit(1.0), 12).alias("features"))
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    try:
        found = [r.model_id for r in FO.score_vectors(rows, FO.load_forests(spark, registry), ["id"]).collect()]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert found == [1] * 30 + [2] * 30 + [3] * 30


def test_predictions_of_many_models_leave_a_task_in_small_parts(spark, made_up, monkeypatch):
    """The parts hold every row once, in order, with the same predictions."""
    registry, scratch = made_up
    forests, rows = FO.load_forests(spark, registry), spark.read.parquet(f"{scratch}/work/training").coalesce(1)
    whole = FO.predict_all(rows, forests, "line_no").collect()
    monkeypatch.setattr(FO, "HELD_PREDICTIONS", 300)
    monkeypatch.setattr(FO, "SENT_PREDICTIONS", 21)
    assert len(whole) == 900 and FO.predict_all(rows, forests, "line_no").collect() == whole
