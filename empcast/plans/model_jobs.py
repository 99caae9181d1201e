"""Jobs that train, describe and apply the per-batch models, and read the model catalog.

Models are trained once per input folder and settings: ``trained_models`` saves them to a registry
below the shared folder and writes a summary table there; later jobs load that registry.
"""

from __future__ import annotations

from dataclasses import asdict

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from empcast import schemas
from empcast.functions import naming as NM
from empcast.functions import typing as TY
from empcast.operators import features as FE
from empcast.operators import forests as FO
from empcast.operators import scoring as SC
from empcast.operators import training as TR
from empcast.operators import tuning as TU
from empcast.session import is_committed, job_dir, path_exists, read_table, write_once
from empcast.sources import batch_files as BF
from empcast.sources import registry as RG

SUMMARY_SCHEMA = T.StructType([
    T.StructField("model_id", T.IntegerType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("employed_rows", T.LongType()),
    T.StructField("unemployed_rows", T.LongType()),
    T.StructField("correct", T.LongType()),
    T.StructField("num_classes", T.IntegerType()),
    T.StructField("max_depth", T.IntegerType()),
    T.StructField("path", T.StringType()),
    T.StructField("work_dir", T.StringType()),
])

_loaded: dict[tuple[str, str], dict[int, PipelineModel]] = {}
_forests: dict[tuple[str, str], FO.Forests] = {}


def registry_for(spark: SparkSession, tables_dir: str, settings: TR.ForestSettings | None = None) -> str:
    settings = settings or TR.ForestSettings()
    return job_dir(spark, "models", tables_dir, sorted(asdict(settings).items()))


def train_registry(spark: SparkSession, rows: DataFrame, registry: str,
                   settings: TR.ForestSettings | None = None) -> DataFrame:
    """Train one model per batch file of ``rows`` into ``registry`` unless already done there.

    Returns the training summary, one row per CSV file.
    """
    summary_dir = f"{registry}/_summary"
    if not is_committed(spark, summary_dir):
        work_dir = f"{registry}/_work"
        if path_exists(spark, work_dir):
            work_dir = f"{registry}/_work-{TR.now_ms()}"
        batches = TR.train_batches(spark, rows, registry, work_dir, settings)
        data = [(b.model_id, b.file_path, b.n_rows, b.employed_rows, b.unemployed_rows, b.correct,
                 b.num_classes, b.max_depth, b.path, work_dir) for b in batches]
        write_once(spark.createDataFrame(data, SUMMARY_SCHEMA).coalesce(1), summary_dir)
    return spark.read.schema(SUMMARY_SCHEMA).parquet(summary_dir)


def trained_models(spark: SparkSession, tables_dir: str, settings: TR.ForestSettings | None = None) -> tuple[DataFrame, str]:
    """The training summary and registry folder for the batch files of ``tables_dir``."""
    registry = registry_for(spark, tables_dir, settings)
    return train_registry(spark, read_table(spark, tables_dir, "batch_rows"), registry, settings), registry


def models_of(spark: SparkSession, registry: str) -> dict[int, PipelineModel]:
    """Every current model of a registry, loaded once per Spark application."""
    key = spark.sparkContext.applicationId, registry
    if key not in _loaded:
        _loaded[key] = RG.load_models(spark, registry)
    return _loaded[key]


def forests_of(spark: SparkSession, registry: str) -> FO.Forests:
    """Every current model of a registry for scoring in one pass, loaded once per Spark application."""
    key = spark.sparkContext.applicationId, registry
    if key not in _forests:
        _forests[key] = FO.load_forests(spark, registry)
    return _forests[key]


def train_models_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One class-weighted forest per batch file: rows kept, labels and training accuracy per model."""
    summary, _ = trained_models(spark, tables_dir)
    return summary.select(
        "model_id", BF.file_name("file_path").alias("file_name"), "n_rows", "employed_rows", "unemployed_rows",
        F.when(F.col("n_rows") > 0, F.col("correct") / F.col("n_rows")).alias("train_accuracy"))


def train_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shape of each batch's fitted forest: trees, features, classes and the deepest tree."""
    summary, _ = trained_models(spark, tables_dir)
    s = TR.ForestSettings()
    return summary.where(F.col("n_rows") > 0).select(
        "model_id", "file_path", F.lit(s.num_trees).alias("num_trees"),
        F.lit(len(schemas.FEATURE_COLUMNS)).alias("num_features"), "num_classes", "max_depth")


def training_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each model's unweighted accuracy on its own training rows."""
    summary, _ = trained_models(spark, tables_dir)
    return summary.where(F.col("n_rows") > 0).select(
        "model_id", "n_rows", "correct", (F.col("correct") / F.col("n_rows")).alias("accuracy"))


def score_batch_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every training row scored by its own batch's model: probabilities, prediction and label."""
    summary, registry = trained_models(spark, tables_dir)
    work_dir = summary.select("work_dir").first()["work_dir"]
    rows = spark.read.parquet(f"{work_dir}/training")
    return SC.score(rows, forests_of(spark, registry), ["file_path", "line_no"]).select(
        "file_path", "line_no", "model_id", "probability", "prediction", "employment_label")


def _scorable_predictions(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list[int]]:
    """Predictions of every model for each scorable source row, from one scan, and the models' ids in order."""
    _, registry = trained_models(spark, tables_dir)
    forests = forests_of(spark, registry)
    source = read_table(spark, tables_dir, "survey_source").select("row_num", *TY.typed_fields())
    return FO.predict_all(source.where(FE.numeric_mask()), forests, "row_num"), sorted(forests)


def score_table_all_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scorable source row scored by every model through that model's own encoders."""
    predicted, model_ids = _scorable_predictions(spark, tables_dir)
    ids = F.array(*map(F.lit, model_ids)).cast("array<int>")
    return (predicted.select("row_num", F.explode(F.arrays_zip(ids.alias("model_id"), F.col("predictions"))).alias("_p"))
            .select("row_num", F.col("_p.model_id").alias("model_id"), F.col("_p.predictions").alias("prediction"),
                    TY.employment_label(F.col("_p.predictions")).alias("employment_label")))


def score_table_all_models_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scorable source row, how many models give each label, and how many agree on the most frequent one."""
    predicted, _ = _scorable_predictions(spark, tables_dir)
    counts = predicted.select("row_num", F.size("predictions").cast("int").alias("n_models"),
                              FO.count_label("Employed").alias("employed_models"),
                              FO.count_label("Unemployed").alias("unemployed_models"), FO.count_label("Other").alias("other_models"))
    return counts.withColumn("agreeing_models", F.greatest("employed_models", "unemployed_models", "other_models"))


def tune_forest_by_cross_validation(spark: SparkSession, tables_dir: str, folds: int = 3) -> DataFrame:
    """Accuracy of each forest setting over all batches together, and which one was chosen.

    The chosen setting is then trained on all rows and saved with its encoders in a registry of its own,
    ``tuned/`` in the job's folder, so it never stands among the batch models.
    """
    out_dir = job_dir(spark, "tune_forest", tables_dir, folds)
    if not is_committed(spark, f"{out_dir}/trials"):
        rows = BF.csv_rows(read_table(spark, tables_dir, "batch_rows"))
        pooled = write_once(TU.pooled_rows(rows, folds), f"{out_dir}/pooled")
        labels = TU.common_labels(rows)
        grid = [TR.ForestSettings(num_trees=trees, max_depth=depth) for trees in (10, 20) for depth in (5, 10)]
        trials = TU.cross_validate(pooled, labels, grid, folds)
        best = TU.best_trial(trials)
        RG.save_model(spark, TU.fit(pooled, labels, best.settings), f"{out_dir}/tuned", 1)
        data = [(t.settings.num_trees, t.settings.max_depth, t.n_rows, t.accuracy, t is best) for t in trials]
        schema = "num_trees int, max_depth int, n_rows long, accuracy double, chosen boolean"
        write_once(spark.createDataFrame(data, schema).coalesce(1), f"{out_dir}/trials")
    return spark.read.parquet(f"{out_dir}/trials")


def evaluate_models_on_next_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each batch model measured on the training rows of the next file, without respondents it was trained on."""
    summary, registry = trained_models(spark, tables_dir)
    trained = summary.where(F.col("n_rows") > 0).select("model_id", "file_path", "work_dir").orderBy("model_id").collect()
    ids = [r["model_id"] for r in trained]
    texts = read_table(spark, tables_dir, "batch_rows").select("file_path", "line_no", F.col("id").alias("id_text"))
    pairs = spark.createDataFrame([(a, b) for a, b in zip(ids, ids[1:])], "tester int, model_id int")
    if not pairs.isEmpty():
        rows = spark.read.parquet(f"{trained[0]['work_dir']}/training").join(texts, ["file_path", "line_no"])
        known = rows.where("id_text != ''").select(F.col("model_id").alias("tester"), "id_text").distinct()
        unseen = rows.join(F.broadcast(pairs), "model_id").join(known, ["tester", "id_text"], "left_anti")
        scored = SC.score(unseen.drop("model_id").withColumnRenamed("tester", "model_id"), forests_of(spark, registry),
                          ["file_path", schemas.LABEL])
    else:
        scored = spark.createDataFrame([], f"file_path string, {schemas.LABEL} int, model_id int, prediction double")
    label, right = F.col(schemas.LABEL), (F.col("prediction") == F.col(schemas.LABEL)).cast("double")
    by_label = scored.groupBy("model_id", label.alias("label")).agg(F.count("*").alias("n"), F.sum(right).alias("right"))

    def recall(value: int) -> Column:
        return F.sum(F.when(F.col("label") == value, F.col("right"))) / F.sum(F.when(F.col("label") == value, F.col("n")))

    measured = by_label.groupBy("model_id").agg(
        F.sum("n").alias("n_rows"), (F.max("n") / F.sum("n")).alias("majority_share"), (F.sum("right") / F.sum("n")).alias("accuracy"),
        recall(1).alias("employed_recall"), recall(0).alias("unemployed_recall"))
    # A model whose next file holds only known respondents is reported with no rows.
    files = spark.createDataFrame([(a["model_id"], b["file_path"]) for a, b in zip(trained, trained[1:])], "model_id int, file_path string")
    return files.join(measured, "model_id", "left").select(
        "model_id", BF.file_name("file_path").alias("test_file"), F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        "majority_share", "accuracy", "employed_recall", "unemployed_recall")


def model_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved models with their current save, whether each is readable, and its recorded shape."""
    return RG.catalog_view(read_table(spark, tables_dir, "model_metadata"))


def model_naming(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct logged model id text as an integer id and a model name."""
    texts = read_table(spark, tables_dir, "prediction_history").select(F.col("model_id").alias("model_id_text")).distinct()
    mid = NM.model_id_from_text("model_id_text")
    return texts.select("model_id_text", mid.alias("model_id"), NM.model_name(mid).alias("model_name"))
