"""Per-batch forests: shape, reproducibility, save and load, and scoring through own encoders."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from empcast import schemas
from empcast.operators import forests as FO
from empcast.operators import scoring as SC
from empcast.operators import training as TR
from empcast.sources import registry as RG


@pytest.fixture(scope="module")
def trained(spark, data_dir):
    root = spark.conf.get("spark.checkpoint.dir")
    rows = spark.read.parquet(str(data_dir / "sf0.001" / "batch_rows.parquet"))
    registry = os.path.join(root, "test-registry")
    return rows, registry, TR.train_batches(spark, rows, registry, os.path.join(registry, "_work"))


def test_one_model_per_csv_file(trained):
    _, _, batches = trained
    assert [b.model_id for b in batches] == [1, 2, 3]
    for b in batches:
        assert b.n_rows == b.employed_rows + b.unemployed_rows > 0
        assert b.num_classes == 2 and 1 <= b.max_depth <= schemas.MAX_DEPTH
        assert 0 <= b.correct <= b.n_rows


def test_saved_models_reload_with_same_predictions(spark, trained):
    rows, registry, batches = trained
    models = RG.load_models(spark, registry)
    assert sorted(models) == [1, 2, 3]
    train = spark.read.parquet(os.path.join(registry, "_work", "training"))
    for b in batches:
        saved = PipelineModel.load(b.path)
        a = saved.transform(train.where(F.col("model_id") == b.model_id)).select("line_no", "prediction")
        c = models[b.model_id].transform(train.where(F.col("model_id") == b.model_id)).select("line_no", "prediction")
        assert a.exceptAll(c).count() == 0


def test_same_seed_same_layout_same_forest(spark, trained):
    _, registry, batches = trained
    train = spark.read.parquet(os.path.join(registry, "_work", "training", "model_id=2"))
    vocab = spark.read.parquet(os.path.join(registry, "_work", "vocab", "model_id=2")).collect()
    b = batches[1]
    labels, _ = TR.encoder_labels(vocab, min(schemas.MAX_BINS, b.n_rows))
    m1 = TR.fit_forest(train, labels, TR.ForestSettings(), b.n_rows)
    m2 = TR.fit_forest(train, labels, TR.ForestSettings(), b.n_rows)
    def trees(m):
        return TR.forest_of(m).toDebugString.split("\n", 1)[1]
    assert trees(m1) == trees(m2)


def test_a_fit_prepares_each_row_once(spark, trained):
    _, registry, batches = trained
    read = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def seen(weight):
        read.add(1)
        return weight

    train = spark.read.parquet(os.path.join(registry, "_work", "training", "model_id=2"))
    vocab = spark.read.parquet(os.path.join(registry, "_work", "vocab", "model_id=2")).collect()
    n_rows = batches[1].n_rows
    labels, _ = TR.encoder_labels(vocab, min(schemas.MAX_BINS, n_rows))
    TR.fit_forest(train.withColumn("weight", seen("weight")), labels, TR.ForestSettings(), n_rows)
    assert read.value == n_rows


def test_weights_sum_to_rows_with_two_labels(spark, trained):
    _, registry, _ = trained
    train = spark.read.parquet(os.path.join(registry, "_work", "training"))
    sums = train.groupBy("model_id").agg(F.sum("weight").alias("w"), F.count(F.lit(1)).alias("n")).collect()
    for r in sums:
        assert r["w"] == pytest.approx(r["n"])


def test_only_missing_models_count_as_not_found(spark, scratch):
    def record(model_id, path):
        row = (f"{schemas.MODEL_PREFIX}{model_id}", model_id, dt.datetime(2026, 5, 4), "{}", path)
        spark.createDataFrame([row], RG.CATALOG_SCHEMA).write.parquet(f"{RG.catalog_dir(scratch)}/{model_id}")

    record(1, f"{scratch}/gone")
    assert RG.load_models(spark, scratch) == {}
    # Deliberately damaged for the test: the model's metadata is not JSON.
    damaged = Path(scratch) / "damaged" / "metadata"
    damaged.mkdir(parents=True)
    (damaged / "part-00000").write_text("cut sh")
    record(2, str(damaged.parent))
    with pytest.raises(Exception):
        RG.load_models(spark, scratch)


def test_unseen_and_null_categories_still_score(spark, trained):
    _, registry, _ = trained
    models = RG.load_models(spark, registry)
    rows = spark.createDataFrame(
        [(1, 1, "<35", 3.0, 1.0, 50000.0, 4.0, None, "Dev", "Atlantis", "Python"),
         (2, 2, ">35", float("nan"), 1.0, 50000.0, 4.0, "Man", None, None, "")],
        "request_id bigint, model_id int, Age string, YearsCode double, YearsCodePro double, "
        "PreviousSalary double, ComputerSkills double, Gender string, MainBranch string, Country string, "
        "HaveWorkedWith string")
    out = SC.score(rows, models, ["request_id"]).collect()
    assert len(out) == 2 and all(r["employment_label"] in ("Employed", "Unemployed") for r in out)
    assert all(abs(sum(r["probability"]) - 1) < 1e-9 for r in out)


def test_more_categories_than_bins_are_not_merged(spark, scratch):
    """Made-up rows: 20,000 skill lists, each once, of which the first half in order are employed."""
    half = F.col("id") < 10_000
    rows = spark.range(20_000).select(
        F.lit("output/output1.csv").alias("file_path"), (F.col("id") + 2).alias("line_no"), F.lit("<35").alias("Age"),
        *(F.lit("1").alias(c) for c in ("YearsCode", "YearsCodePro", "PreviousSalary", "ComputerSkills", "id", "Employment")),
        *(F.lit("x").alias(c) for c in ("Accessibility", "EdLevel", "Gender", "MentalHealth", "MainBranch", "Country")),
        F.format_string("skill%05d", "id").alias("HaveWorkedWith"), half.cast("int").cast("string").alias("Employed"))
    settings = TR.ForestSettings(num_trees=3, feature_subset="all")
    batch, = TR.train_batches(spark, rows, scratch, settings=settings)
    assert batch.n_rows == 20_000 and batch.correct > 19_900
    (forest,) = FO.load_forests(spark, scratch).values()
    assert [len(c) for c in forest.categories] == [1, 1, 1, 20_000]
