"""Class weighting and the per-batch random forest.

Counting, weighting and cleaning run as DataFrame jobs over all batches at once. Each batch's forest
is an MLlib fit of its own (batches are independent, not cumulative); fits run concurrently from a
small thread pool, and each is reproducible: fixed seed, fixed row layout.
"""

from __future__ import annotations

import json
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from empcast import schemas
from empcast.operators import features as FE
from empcast.operators import forests as FO
from empcast.sources import batch_files as BF
from empcast.sources import registry as RG


def training_rows(rows: DataFrame) -> DataFrame:
    """Typed batch rows that can train: categories present, numbers and label parsed."""
    return BF.typed_rows(rows).where(FE.training_mask())


def class_counts(training: DataFrame, group_col: str = "file_path") -> DataFrame:
    """``(group, Employed, class_count)``: training rows per label in each batch."""
    return training.groupBy(group_col, schemas.LABEL).agg(F.count(F.lit(1)).alias("class_count"))


def class_weights(counts: DataFrame, group_col: str = "file_path", n_classes: int = 2) -> DataFrame:
    """Weight ``N / (n_classes x class_count)`` per batch and label; ``N`` is the batch's training rows.

    The divisor is the fixed ``n_classes`` even when a batch has one label or more than two, so
    the weights of a batch with exactly two labels sum to ``N`` over its rows.
    """
    total = F.sum("class_count").over(Window.partitionBy(group_col))
    return counts.withColumn("weight", (total / (F.lit(n_classes) * F.col("class_count"))).cast("double"))


def attach_weights(training: DataFrame, weights: DataFrame, group_col: str = "file_path") -> DataFrame:
    """Every training row with the weight of its label in its batch (keyed by batch and label)."""
    return training.join(weights.select(group_col, schemas.LABEL, "weight"), [group_col, schemas.LABEL], "left")


@dataclass
class ForestSettings:
    num_trees: int = schemas.NUM_TREES
    max_depth: int = schemas.MAX_DEPTH
    max_bins: int = schemas.MAX_BINS
    seed: int = schemas.FOREST_SEED
    impurity: str = "gini"
    feature_subset: str = "auto"
    subsampling: float = 1.0
    rows_per_slice: int = 200_000


AGE_STAGE = "SELECT *, CASE WHEN Age = '>35' THEN 1 ELSE 0 END AS Age_numeric FROM __THIS__"
LABEL_STAGE = "SELECT *, CAST(Employed AS DOUBLE) AS label FROM __THIS__"


def encoder_labels(vocab_rows: list, limit: int) -> tuple[list[list[str]], list[str]]:
    """Per indexed column all values in index order, and the columns with more categories than ``limit``.

    The encoder keeps one extra index for values outside its labels, which counts as a category too.
    """
    by_col: dict[str, list[tuple[int, str]]] = {c: [] for c in schemas.CATEGORY_COLUMNS}
    for r in vocab_rows:
        by_col[r["column_name"]].append((int(r["category_index"]), r["value"]))
    labels = [[v for _, v in sorted(by_col[c])] for c in schemas.CATEGORY_COLUMNS]
    return labels, [c for c, values in zip(schemas.CATEGORY_COLUMNS, labels) if len(values) + 1 > limit]


def indexer(values: list[str], column: str, output: str) -> StringIndexerModel:
    """An encoder of ``column`` that gives each of ``values`` its place, and all others one more index.

    ``StringIndexerModel.from_labels`` hands values to the JVM one by one, which takes seconds for thousands of
    skill lists and keeps other fits waiting. Here they go as one text.
    """
    if len(values) < 2 or any("\0" in v for v in values):
        return StringIndexerModel.from_labels(values, inputCol=column, outputCol=output, handleInvalid="keep")
    jvm = SparkSession.active().sparkContext._jvm
    split = jvm.java.util.regex.Pattern.compile("\0").split("\0".join(values), -1)
    model = StringIndexerModel(jvm.org.apache.spark.ml.feature.StringIndexerModel(split))
    return model.setInputCol(column).setOutputCol(output).setHandleInvalid("keep")


def build_encoders(labels: list[list[str]], limit: int) -> list:
    """Stages that turn a typed survey row into the nine-slot ``features`` vector.

    A forest splits a column of at most ``limit`` categories by sets of them. The index of a column with more is
    given to it as a plain number, the rank by frequency, so no value is merged with another.
    """
    stages = [SQLTransformer(statement=AGE_STAGE)]
    for column, values in zip(schemas.CATEGORY_COLUMNS, labels):
        plain = len(values) + 1 > limit
        output = f"{column}_rank" if plain else f"{column}_index"
        stages.append(indexer(values, column, output))
        if plain:  # an expression drops the mark that makes a column categorical
            stages.append(SQLTransformer(statement=f"SELECT *, {output} + 0 AS {column}_index FROM __THIS__"))
    return [*stages, VectorAssembler(inputCols=schemas.FEATURE_COLUMNS, outputCol="features", handleInvalid="keep")]


def parallel_fits(spark: SparkSession) -> int:
    """How many forests to fit at once: one per core, 16 at most.

    A small forest's fit runs one task at a time, most of it the search for splits, so fewer fits leave cores idle.
    """
    return max(1, min(16, spark.sparkContext.defaultParallelism))


def fit_forest(train: DataFrame, labels: list[list[str]], settings: ForestSettings, n_rows: int) -> PipelineModel:
    """Fit one batch's weighted forest and return encoders plus forest as one pipeline.

    Rows are laid out by line number, in slices of fixed bounds, so the same seed gives the same trees
    on every run.
    """
    encoders = build_encoders(labels, min(settings.max_bins, n_rows))
    slices = max(1, -(-n_rows // settings.rows_per_slice))
    slice_of = F.floor(F.col("line_no") / settings.rows_per_slice)
    parted = train.repartition(slices, slice_of) if slices > 1 else train.coalesce(1)
    laid_out = parted.sortWithinPartitions("line_no")
    prepared = SQLTransformer(statement=LABEL_STAGE).transform(PipelineModel(stages=encoders).transform(laid_out))
    rf = RandomForestClassifier(
        featuresCol="features", labelCol="label", weightCol="weight",
        numTrees=settings.num_trees, maxDepth=settings.max_depth, maxBins=settings.max_bins,
        impurity=settings.impurity, featureSubsetStrategy=settings.feature_subset,
        subsamplingRate=settings.subsampling, bootstrap=True, seed=settings.seed)
    inputs = prepared.select("features", "label", "weight").persist()
    try:
        forest = rf.fit(inputs)
    finally:
        inputs.unpersist()
    return PipelineModel(stages=encoders + [forest])


def forest_of(model: PipelineModel):
    return model.stages[-1]


def tree_depth(model: PipelineModel) -> int:
    return max(t.depth for t in forest_of(model).trees)


def prepare_training_table(spark: SparkSession, rows: DataFrame, work_dir: str,
                           files: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Number the files, clean and weight every batch's rows, and write them partitioned by model id.

    ``files`` maps ``file_path`` to ``model_id``; by default files are numbered by name. Returns
    ``(files, counts, vocab)``: the numbered files, the class counts and the vocabularies. The
    written table cuts lineage before the fits and lets each fit read only its own partition.
    """
    if files is None:
        files = BF.number_files(rows).withColumnRenamed("batch_number", "model_id")
    training = training_rows(rows)
    counts = class_counts(training)
    weights = class_weights(counts)
    vocab = FE.vocabulary(BF.csv_rows(rows))
    table = (attach_weights(training, weights).join(files.select("file_path", "model_id"), "file_path")
             .repartitionByRange("model_id", "line_no"))
    table.write.mode("errorifexists").partitionBy("model_id").parquet(f"{work_dir}/training")
    (vocab.join(files.select("file_path", "model_id"), "file_path").repartition("model_id")
     .write.mode("errorifexists").partitionBy("model_id").parquet(f"{work_dir}/vocab"))
    return files, counts, spark.read.parquet(f"{work_dir}/vocab")


@dataclass
class TrainedBatch:
    model_id: int
    file_path: str
    n_rows: int
    employed_rows: int
    unemployed_rows: int
    correct: int | None
    num_classes: int | None
    max_depth: int | None
    path: str | None


def train_batches(spark: SparkSession, rows: DataFrame, registry_dir: str, work_dir: str | None = None,
                  settings: ForestSettings | None = None, max_parallel_fits: int | None = None,
                  files: DataFrame | None = None) -> list[TrainedBatch]:
    """Clean each batch file, fit one forest per file and save it with its encoders.

    Models are saved as ``rf_employment_model_<model_id>`` in ``registry_dir`` and recorded in its
    catalog; a later save of the same name becomes current. Files with no training rows are
    reported with ``n_rows == 0`` and no model. Returns one entry per CSV file.

    ``max_parallel_fits`` is ``parallel_fits`` by default. Accuracy is counted for all models in one pass over the
    training rows.
    """
    settings = settings or ForestSettings()
    work_dir = work_dir or f"{registry_dir.rstrip('/')}/_work/{uuid.uuid4().hex}"
    files, counts, vocab = prepare_training_table(spark, rows, work_dir, files)
    file_rows = sorted(files.collect(), key=lambda r: int(r["model_id"]))
    per_label: dict[str, dict[int, int]] = {}
    for r in counts.collect():
        per_label.setdefault(r["file_path"], {})[int(r[schemas.LABEL])] = int(r["class_count"])
    training = spark.read.parquet(f"{work_dir}/training") if per_label else None

    def own(table: DataFrame, folder: str, model_id: int) -> DataFrame:
        schema = T.StructType([f for f in table.schema if f.name != "model_id"])
        return spark.read.schema(schema).parquet(f"{work_dir}/{folder}/model_id={model_id}")

    def one(fr) -> tuple[TrainedBatch, tuple | None]:
        path, mid = fr["file_path"], int(fr["model_id"])
        labels_count = per_label.get(path, {})
        n_rows = sum(labels_count.values())
        emp, unemp = labels_count.get(1, 0), labels_count.get(0, 0)
        if n_rows == 0:
            return TrainedBatch(mid, path, 0, emp, unemp, None, None, None, None), None
        vocab_rows = own(vocab, "vocab", mid).select("column_name", "value", "category_index").collect()
        labels, _ = encoder_labels(vocab_rows, min(settings.max_bins, n_rows))
        model = fit_forest(own(training, "training", mid), labels, settings, n_rows)
        entry = RG.write_model(model, registry_dir, mid)
        return TrainedBatch(mid, path, n_rows, emp, unemp, 0, int(forest_of(model).numClasses), tree_depth(model),
                            entry[-1]), entry

    with ThreadPoolExecutor(max_parallel_fits or parallel_fits(spark)) as pool:
        batches, entries = zip(*pool.map(one, file_rows)) if file_rows else ((), ())
    saved = [entry for entry in entries if entry]
    if saved:
        RG.record_saves(spark, saved, registry_dir)
        scored = FO.score(training, FO.read_forests(spark, {b.path: b.model_id for b in batches if b.path}), [schemas.LABEL])
        right = scored.where(F.col("prediction") == F.col(schemas.LABEL)).groupBy("model_id").count().collect()
        correct = {r["model_id"]: r["count"] for r in right}
        for batch in batches:
            if batch.path:
                batch.correct = correct.get(batch.model_id, 0)
    return list(batches)


def metadata_json(model: PipelineModel, saved_at_ms: int) -> str:
    """One JSON line describing a saved forest, in the layout of MLlib's model metadata."""
    forest = forest_of(model)
    return json.dumps({
        "class": "org.apache.spark.ml.classification.RandomForestClassificationModel",
        "timestamp": saved_at_ms,
        "sparkVersion": forest._java_obj.getClass().getPackage().getImplementationVersion() or "",
        "uid": forest.uid,
        "paramMap": {
            "featuresCol": "features", "labelCol": "label", "weightCol": "weight",
            "numTrees": forest.getNumTrees, "maxBins": forest.getOrDefault("maxBins"),
        },
        "defaultParamMap": {
            "bootstrap": forest.getOrDefault("bootstrap"), "impurity": forest.getOrDefault("impurity"),
            "featureSubsetStrategy": forest.getOrDefault("featureSubsetStrategy"),
            "maxDepth": forest.getOrDefault("maxDepth"), "subsamplingRate": forest.getOrDefault("subsamplingRate"),
            "seed": forest.getOrDefault("seed"),
        },
        "numFeatures": forest.numFeatures,
        "numClasses": forest.numClasses,
        "numTrees": forest.getNumTrees,
    }, separators=(",", ":"))


def now_ms() -> int:
    return int(time.time() * 1000)
