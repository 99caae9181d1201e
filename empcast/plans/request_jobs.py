"""Jobs over prediction requests and the prediction log: parsing, encoding, scoring with the
per-batch models, logging successes, and tallying the log.

The scoring routes follow the service: ``predict-employed`` scores one request with the model
named in its path; ``predict-multi-models`` scores it with every model in its ``model_ids`` list
(one result or error per list position, never combined); ``aggregate-predict`` tallies the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from empcast import schemas
from empcast.operators import scoring as SC
from empcast.operators import training as TR
from empcast.plans import model_jobs as MJ
from empcast.functions import json as J
from empcast.session import fingerprint, job_dir, read_table, write_once
from empcast.sources import batch_files as BF
from empcast.sources import history as HI
from empcast.sources import requests as RQ

# Model ids the tally and history listing use when none are given.
DEFAULT_HISTORY_MODELS = [1, 3]


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "prediction_requests")


def parse_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request once with whether its body is a JSON object and its sorted top-level keys."""
    return RQ.parse_requests(_requests(spark, tables_dir))


def request_payload_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests whose body cannot be read as a JSON object, with the reason, in their own table.

    The scoring jobs still run the other requests (and answer these with 'Invalid JSON').
    """
    rejects = RQ.payload_rejects(_requests(spark, tables_dir))
    return write_once(rejects, job_dir(spark, "request_payload_rejects", tables_dir))


def request_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twelve request fields as text, defaults only where a key is absent."""
    return SC.request_defaults(RQ.predict_requests(_requests(spark, tables_dir)))


def request_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven exact-equality flags of the scoring service's vector."""
    return SC.request_flags(RQ.predict_requests(_requests(spark, tables_dir)))


def skill_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of ';'-separated pieces in each request's skill list."""
    return SC.request_skill_count(RQ.predict_requests(_requests(spark, tables_dir)))


def request_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twelve-slot vector the scoring service derives from each request, or 'Invalid input'."""
    return SC.request_vector(RQ.predict_requests(_requests(spark, tables_dir)))


def request_model_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each multi-model request paired with every listed model id, order and repeats kept."""
    p = RQ.predict_requests(_requests(spark, tables_dir)).where(F.col("route") == schemas.ROUTE_MULTI)
    return SC.model_fanout(p)


def known_model_ids(rows: DataFrame) -> DataFrame:
    """``(model_id)`` of batch files that have at least one training row."""
    files = BF.number_files(rows).select("file_path", F.col("batch_number").alias("model_id"))
    trained = TR.training_rows(rows).select("file_path").distinct()
    return files.join(trained, "file_path").select("model_id")


def resolve_request_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every requested model looked up: unknown ids become 'Model not found' error rows."""
    fan = request_model_fanout(spark, tables_dir)
    ids = known_model_ids(read_table(spark, tables_dir, "batch_rows")).withColumn("found", F.lit(True))
    out = fan.join(ids, "model_id", "left")
    found = F.coalesce(F.col("found"), F.lit(False))
    return out.select("request_id", "position", "model_id", found.alias("found"),
                      F.when(~found, F.lit("Model not found")).alias("error"))


# ---- scoring ---------------------------------------------------------------------------------

def _known(models: SC.Models, c: Column) -> Column:
    return c.isin(sorted(models)) if models else F.lit(False)


def score_single(requests: DataFrame, models: SC.Models) -> DataFrame:
    """``predict-employed`` results: ``request_id, position, model_id, input_data, employment_status, error``."""
    reqs = RQ.distinct_requests(requests).where(F.col("route") == schemas.ROUTE_SINGLE)
    p = RQ.parsed(reqs)
    path = F.col("path_model_id")
    model_id = F.when(path.rlike(r"^[0-9]+$"), path.try_cast("int"))
    exact = path.rlike(r"^(0|[1-9][0-9]*)$")
    error = (F.when(~F.col("is_object"), F.lit("Invalid JSON"))
             .when(~(exact & _known(models, model_id)), F.concat(F.lit("Model "), F.coalesce(path, F.lit("")), F.lit(" not found"))))
    base = p.withColumn("model_id", model_id).withColumn("error", error).withColumn("position", F.lit(0))
    return _score_base(base, models)


def score_multi(requests: DataFrame, models: SC.Models) -> DataFrame:
    """``predict-multi-models`` results, one row per list position (or one 'Invalid JSON' row)."""
    reqs = RQ.distinct_requests(requests).where(F.col("route") == schemas.ROUTE_MULTI)
    p = RQ.parsed(reqs)
    bad = (p.where(~F.col("is_object"))
           .select("request_id", F.lit(None).cast("int").alias("position"), F.lit(None).cast("int").alias("model_id"),
                   F.col("payload").alias("input_data"), F.lit(None).cast("string").alias("employment_status"),
                   F.lit("Invalid JSON").alias("error")))
    encoded = SC.request_records(p.where(F.col("is_object")).withColumn("_ids", _list(p)))
    fan = (encoded.select("*", F.posexplode("_ids").alias("position", "_e")).drop("_ids")
           .withColumn("position", F.col("position").cast("int"))
           .withColumn("model_id", F.col("_e").cast("int")).drop("_e"))
    fan = fan.withColumn("error", F.when(~F.coalesce(_known(models, F.col("model_id")), F.lit(False)),
                                         F.lit("Model not found")))
    return bad.unionByName(_score_base(fan, models, encoded=True))


def _list(p: DataFrame) -> Column:
    return F.transform(J.variant_list(F.col("var.model_ids")), lambda e: J.variant_id(e))


def _score_base(base: DataFrame, models: SC.Models, encoded: bool = False) -> DataFrame:
    cols = ["request_id", "position", "model_id", F.col("payload").alias("input_data")]
    errors = base.where(F.col("error").isNotNull()).select(
        *cols, F.lit(None).cast("string").alias("employment_status"), "error")
    ok = base.where(F.col("error").isNull())
    records = ok if encoded else SC.request_records(ok)
    records = records.select("request_id", "position", "model_id", "payload", *SC_FIELDS)
    scored = SC.score(records, models, ["request_id", "position", "payload"])
    good = scored.select("request_id", "position", "model_id", F.col("payload").alias("input_data"),
                         F.col("employment_label").alias("employment_status"), F.lit(None).cast("string").alias("error"))
    return errors.unionByName(good)


SC_FIELDS = ["Age", "YearsCode", "YearsCodePro", "PreviousSalary", "ComputerSkills",
             "Gender", "MainBranch", "Country", "HaveWorkedWith"]


def _history_dir(spark: SparkSession, tables_dir: str) -> str:
    return job_dir(spark, "history", tables_dir)


def _run(spark: SparkSession, tables_dir: str, route: str) -> DataFrame:
    """Score one route's requests, append its successes to the history once, return all results."""
    _, registry = MJ.trained_models(spark, tables_dir)
    models = MJ.forests_of(spark, registry)
    requests = _requests(spark, tables_dir)
    results = score_single(requests, models) if route == schemas.ROUTE_SINGLE else score_multi(requests, models)
    stored = job_dir(spark, "results", tables_dir, route, registry)
    results = write_once(results, stored)
    HI.append_successes(results, _history_dir(spark, tables_dir), (tables_dir, registry, route))
    return results


def predict_employed_single_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single-model requests scored with the model in their path; successes are logged."""
    return _run(spark, tables_dir, schemas.ROUTE_SINGLE).select("request_id", "model_id", "employment_status", "error")


def predict_multi_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multi-model requests scored with every listed model, one row per position; successes are logged."""
    return _run(spark, tables_dir, schemas.ROUTE_MULTI).select(
        "request_id", "position", "model_id", "employment_status", "error")


def history_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history rows a scoring run of both predict routes appends: one per successful result."""
    _run(spark, tables_dir, schemas.ROUTE_SINGLE)
    _run(spark, tables_dir, schemas.ROUTE_MULTI)
    _, registry = MJ.trained_models(spark, tables_dir)
    hist = _history_dir(spark, tables_dir)
    runs = [f"{hist}/run={fingerprint(tables_dir, registry, r)}" for r in (schemas.ROUTE_SINGLE, schemas.ROUTE_MULTI)]
    return spark.read.parquet(*runs).select("request_id", "position", "model_id", "input_data", "employment_status")


def positional_request_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests scored as the service scores them: its twelve-slot vector fed to each bare forest.

    The forest reads the first nine slots by position, so flags stand where the model learned
    years and salary. Kept to compare with pipeline scoring; rows: request, position, model,
    vector, prediction, status or error.
    """
    _, registry = MJ.trained_models(spark, tables_dir)
    models = MJ.forests_of(spark, registry)
    p = RQ.predict_requests(_requests(spark, tables_dir))
    vec = SC.request_vector(p).join(p.select("request_id", "route", "path_model_id", "var", "_keys"), "request_id")
    single = vec.where(F.col("route") == schemas.ROUTE_SINGLE).select(
        "request_id", "route", F.lit(0).alias("position"),
        F.when(F.col("path_model_id").rlike(r"^(0|[1-9][0-9]*)$"), F.col("path_model_id").try_cast("int")).alias("model_id"),
        "features", "error")
    multi = (vec.where(F.col("route") == schemas.ROUTE_MULTI)
             .select("request_id", "route", F.posexplode(_list(vec)).alias("position", "model_id"), "features", "error")
             .withColumn("position", F.col("position").cast("int")))
    rows = single.unionByName(multi)
    rows = rows.withColumn("error", F.coalesce("error", F.when(~_known(models, F.col("model_id")) | F.col("model_id").isNull(),
                                                               F.lit("Model not found"))))
    ok = rows.where(F.col("error").isNull())
    scored = SC.score_vectors(ok, models, ["request_id", "route", "position", "features"]) if models else ok.limit(0)
    good = scored.select("request_id", "route", "position", "model_id", "features", "prediction",
                         F.col("employment_label").alias("employment_status"), F.lit(None).cast("string").alias("error"))
    bad = rows.where(F.col("error").isNotNull()).select(
        "request_id", "route", "position", "model_id", "features", F.lit(None).cast("double").alias("prediction"),
        F.lit(None).cast("string").alias("employment_status"), "error")
    return good.unionByName(bad)


# ---- the log ---------------------------------------------------------------------------------

def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "prediction_history")


def prediction_history_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole prediction log in insertion order with integer model ids."""
    return HI.listing(_history(spark, tables_dir))


def history_for_models(spark: SparkSession, tables_dir: str, model_ids: list[int] | None = None) -> DataFrame:
    """Log entries whose model is in ``model_ids`` (default 1 and 3)."""
    return HI.for_models(_history(spark, tables_dir), DEFAULT_HISTORY_MODELS if model_ids is None else model_ids)


def prediction_tally(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each tally request, Employed and Unemployed log entries of the models in its list."""
    reqs = RQ.distinct_requests(_requests(spark, tables_dir)).where(F.col("route") == schemas.ROUTE_TALLY)
    p = RQ.parsed(reqs).where(F.col("is_object")).select("request_id", SC.tally_ids().alias("model_ids"))
    return HI.tally(p, HI.counts_per_model(_history(spark, tables_dir)))
