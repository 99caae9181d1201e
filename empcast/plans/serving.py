"""The scoring service as one job over its request log: predictions fill a log, and tallies count what it then holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from empcast import schemas
from empcast.operators import scoring as SC
from empcast.operators.ordinals import running_sums
from empcast.plans import model_jobs as MJ
from empcast.plans import request_jobs as RJ
from empcast.session import job_dir, read_table, write_once
from empcast.sources import history as HI
from empcast.sources import requests as RQ


def serve(requests: DataFrame, models: SC.Models, out_dir: str) -> DataFrame:
    """Answer all requests as if one after another by arrival, starting with an empty log.

    Writes the answers of both prediction routes, errors too, to ``<out_dir>/answers`` and each success to the log
    in ``<out_dir>/log``. Returns the tallies: per request its model ids and what the log held of them when it arrived.
    """
    requests = RQ.distinct_requests(requests)
    answers = write_once(RJ.score_single(requests, models).unionByName(RJ.score_multi(requests, models)), f"{out_dir}/answers")
    log = HI.append_successes(answers, f"{out_dir}/log", ("all requests",))

    tallies = (RQ.parsed(requests.where(F.col("route") == schemas.ROUTE_TALLY)).where("is_object")
               .select("request_id", "received_at", SC.tally_ids().alias("model_ids")))
    counts = {"n_predictions": F.count("*"), "employed_count": F.count_if(F.col("employment_status") == "Employed"),
              "unemployed_count": F.count_if(F.col("employment_status") == "Unemployed")}
    logged = (log.groupBy("request_id", "model_id").agg(*[value.alias(name) for name, value in counts.items()])
              .join(requests.select("request_id", "received_at"), "request_id").withColumn("asks", F.lit(False)))
    asked = tallies.select("request_id", "received_at", F.explode(F.array_distinct("model_ids")).alias("model_id"),
                           *[F.lit(0).cast("bigint").alias(name) for name in counts], F.lit(True).alias("asks"))
    # Each question stands among its model's log entries in order of arrival and reads the running counts there.
    held = running_sums(logged.unionByName(asked), ["model_id"], ["received_at", "request_id"],
                        {f"{name}_so_far": F.col(name) for name in counts}).where("asks")
    found = held.groupBy("request_id").agg(*[F.sum(f"{name}_so_far").alias(name) for name in counts])
    return tallies.join(found, "request_id", "left").select(
        "request_id", "model_ids", *[F.coalesce(name, F.lit(0)).alias(name) for name in counts])


def serve_requests_in_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer the logged requests in order of arrival with the per-batch models, and return every tally."""
    _, registry = MJ.trained_models(spark, tables_dir)
    return serve(read_table(spark, tables_dir, "prediction_requests"), MJ.forests_of(spark, registry),
                 job_dir(spark, "serve_requests_in_order", tables_dir))
