"""Prediction requests: ``(request_id, received_at, route, path_model_id, payload)``.

Requests are read once each (rows with equal ``request_id`` are copies). A body is parsed twice
with built-in expressions: once for the text of each key and once for its JSON type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from empcast import schemas
from empcast.functions import json as J

BODY_KEYS = schemas.REQUEST_KEYS + ["country", "model_ids"]


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request id (a request logged twice is the same request)."""
    return requests.dropDuplicates(["request_id"])


def parsed(requests: DataFrame) -> DataFrame:
    """Requests with ``is_object``, the sorted key list, the text (``txt``) and typed (``var``) body."""
    keys = J.object_keys("payload")
    return requests.select(
        "*",
        keys.isNotNull().alias("is_object"),
        keys.alias("_keys"),
        J.string_fields("payload", BODY_KEYS).alias("txt"),
        J.variant_fields("payload", BODY_KEYS).alias("var"),
    )


def parse_requests(requests: DataFrame) -> DataFrame:
    """Each request once, whether its body is a JSON object, and its top-level keys sorted."""
    p = parsed(distinct_requests(requests))
    return p.select("request_id", "received_at", "route", "path_model_id", "is_object",
                    F.when(F.col("is_object"), F.array_sort("_keys")).alias("keys"))


def payload_rejects(requests: DataFrame) -> DataFrame:
    """Requests whose body is not a JSON object: reason ``empty``, ``not_json`` or ``not_object``."""
    body = F.col("payload")
    reason = (
        F.when(F.coalesce(F.trim(F.regexp_replace(body, r"\s", "")), F.lit("")) == "", F.lit("empty"))
        .when(J.is_object(body), F.lit(None).cast("string"))
        .when(J.is_other_json(body), F.lit("not_object"))
        .otherwise(F.lit("not_json"))
    )
    return (distinct_requests(requests).select("request_id", "route", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def predict_requests(requests: DataFrame) -> DataFrame:
    """Parsed requests of both predict routes whose body is a JSON object."""
    routed = requests.where(F.col("route").isin(schemas.ROUTE_SINGLE, schemas.ROUTE_MULTI))
    p = parsed(distinct_requests(routed))
    return p.where(F.col("is_object"))


def present(key: str):
    return F.coalesce(F.array_contains(F.col("_keys"), key), F.lit(False))


def field_text(key: str):
    """A key's value as text: strings decoded, numbers and booleans as written, null when JSON null."""
    v = F.col(f"var.{key}")
    t = F.col(f"txt.{key}")
    return F.when(J.variant_is_number(v), J.number_text(t)).otherwise(t)
