"""Model registry: saved pipelines (encoders plus forest) and a catalog of saves.

Each save goes to its own folder ``<registry>/<model_name>/<save id>`` and adds one catalog row
``(model_name, model_id, saved_at, metadata, path)`` below ``<registry>/_catalog``. A name saved again is replaced by the newer
save: the catalog's latest row per name is the current model. Nothing is deleted.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from empcast import schemas
from empcast.functions import json as J
from empcast.session import path_exists

CATALOG_SCHEMA = T.StructType([
    T.StructField("model_name", T.StringType()),
    T.StructField("model_id", T.IntegerType()),
    T.StructField("saved_at", T.TimestampType()),
    T.StructField("metadata", T.StringType()),
    T.StructField("path", T.StringType()),
])


def catalog_dir(registry_dir: str) -> str:
    return f"{registry_dir.rstrip('/')}/_catalog"


def write_model(model: PipelineModel, registry_dir: str, model_id: int) -> tuple:
    """Write a pipeline as ``rf_employment_model_<model_id>`` and return its catalog row, to be recorded."""
    from empcast.operators.training import metadata_json, now_ms

    name = f"{schemas.MODEL_PREFIX}{model_id}"
    path = f"{registry_dir.rstrip('/')}/{name}/{uuid.uuid4().hex}"
    model.write().save(path)
    ms = now_ms()
    return name, int(model_id), dt.datetime.fromtimestamp(ms / 1000, tz=dt.timezone.utc), metadata_json(model, ms), path


def record_saves(spark: SparkSession, entries: list[tuple], registry_dir: str) -> None:
    """Add the catalog rows of written models; each call has a folder of its own, so that no two share a commit."""
    (spark.createDataFrame(entries, CATALOG_SCHEMA).coalesce(1)
     .write.parquet(f"{catalog_dir(registry_dir)}/{uuid.uuid4().hex}"))


def save_model(spark: SparkSession, model: PipelineModel, registry_dir: str, model_id: int) -> str:
    """Save a pipeline as ``rf_employment_model_<model_id>`` and record it in the catalog."""
    entry = write_model(model, registry_dir, model_id)
    record_saves(spark, [entry], registry_dir)
    return entry[-1]


def current_saves(catalog: DataFrame) -> DataFrame:
    """The latest save per model name (a name saved twice keeps only its later save)."""
    w = Window.partitionBy("model_name").orderBy(F.col("saved_at").desc())
    return catalog.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def read_catalog(spark: SparkSession, registry_dir: str) -> DataFrame:
    return (spark.read.schema(CATALOG_SCHEMA).option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.parquet").parquet(catalog_dir(registry_dir)))


def readable_saves(catalog: DataFrame) -> DataFrame:
    """The current saves whose metadata can be read and that belong to a numbered model."""
    return current_saves(catalog).where(J.is_object("metadata") & F.col("model_id").isNotNull())


def load_models(spark: SparkSession, registry_dir: str) -> dict[int, PipelineModel]:
    """Load every current, readable model once: ``{model_id: pipeline}``.

    A model whose folder is gone counts as not found. Any other failure to load is raised, so a storage
    fault never passes for a missing model.
    """
    cur = readable_saves(read_catalog(spark, registry_dir))
    models = {}
    for r in cur.select("model_id", "path").collect():
        if path_exists(spark, r["path"]):
            models[int(r["model_id"])] = PipelineModel.load(r["path"])
    return models
