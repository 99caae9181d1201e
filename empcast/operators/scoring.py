"""Request encoding and scoring with saved per-batch models.

Two encodings exist. The scoring service's own twelve-slot vector (``request_vector``) is built
from flags and raw numbers; a forest trained on nine features reads only its first nine slots.
Scoring through a model's pipeline (``request_records`` then ``score``) instead feeds each model the
request's fields through that model's own encoders, which is what the forest was trained on.

Models are loaded once per job. Given as ``Forests`` they score all rows in one pass, however many they are;
loaded pipelines each scan the rows for their own, and the results are unioned.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from empcast import schemas
from empcast.functions import json as J
from empcast.functions import typing as TY
from empcast.operators import forests as FO
from empcast.sources import requests as RQ

Models = dict[int, PipelineModel] | FO.Forests


def _v(key: str) -> Column:
    return F.col(f"var.{key}")


def request_defaults(parsed: DataFrame) -> DataFrame:
    """The twelve request fields as text; defaults apply only where a key is absent."""
    cols = []
    for k in schemas.REQUEST_KEYS:
        cols.append(F.when(RQ.present(k), RQ.field_text(k)).otherwise(F.lit(schemas.REQUEST_DEFAULTS[k])).alias(k))
    return parsed.select("request_id", *cols)


def _str_eq(key: str, value: str) -> Column:
    """The key holds exactly the string ``value`` (absent keys use their default)."""
    s = J.variant_string(_v(key))
    return F.when(RQ.present(key), F.coalesce(s == value, F.lit(False))).otherwise(
        F.lit(schemas.REQUEST_DEFAULTS[key] == value))


def _employment_is_one() -> Column:
    v = _v("employment")
    num = J.variant_is_number(v) & (F.try_variant_get(v, "$", "double") == 1.0)
    true = (J.variant_type(v) == "BOOLEAN") & F.coalesce(F.try_variant_get(v, "$", "boolean"), F.lit(False))
    return F.when(RQ.present("employment"), F.coalesce(num | true, F.lit(False))).otherwise(F.lit(True))


def flag_columns() -> list[Column]:
    """Slots 0-6: exact-equality flags; an explicit null equals nothing."""
    def b(c: Column) -> Column:
        return c.cast("int")
    return [
        b(~_str_eq("age", "<35")).alias("age_flag"),
        b(_str_eq("accessibility", "Yes")).alias("accessibility_flag"),
        b(~_str_eq("edlevel", "Undergraduate")).alias("edlevel_flag"),
        b(_employment_is_one()).alias("employment_flag"),
        b(_str_eq("gender", "Man")).alias("gender_flag"),
        b(_str_eq("mentalhealth", "Yes")).alias("mentalhealth_flag"),
        b(_str_eq("mainbranch", "Dev")).alias("mainbranch_flag"),
    ]


def request_flags(parsed: DataFrame) -> DataFrame:
    return parsed.select("request_id", *flag_columns())


def skill_count_column() -> Column:
    """Pieces of ``haveworkedwith``: absent counts as '', null or a non-string gives null."""
    s = J.variant_string(_v("haveworkedwith"))
    return F.when(~RQ.present("haveworkedwith"), F.lit(1)).otherwise(TY.skill_count(s))


def request_skill_count(parsed: DataFrame) -> DataFrame:
    return parsed.select("request_id", skill_count_column().alias("skill_count"))


def number_slot(key: str) -> tuple[Column, Column]:
    """(value, valid) of a number slot: absent 0, numbers as is, booleans 1/0, null NaN,
    a string holding a decimal number that number; any other value is invalid."""
    v = _v(key)
    t = J.variant_type(v)
    s = J.variant_string(v)
    value = (
        F.when(~RQ.present(key), F.lit(0.0))
        .when(F.is_variant_null(v), F.lit(float("nan")))
        .when(J.variant_is_number(v), F.try_variant_get(v, "$", "double"))
        .when(t == "BOOLEAN", F.try_variant_get(v, "$", "boolean").cast("double"))
        .when(s.rlike(TY.DECIMAL_PATTERN), s.try_cast("double"))
    )
    return value, value.isNotNull()


def request_vector(parsed: DataFrame) -> DataFrame:
    """``(request_id, features, error)``: the scoring service's twelve-slot vector of a request.

    A number slot holding other text, or a null or non-string skill list, gives ``features`` null
    and ``error`` 'Invalid input'.
    """
    flags = [c.cast("double") for c in flag_columns()]
    nums = {k: number_slot(k) for k in ["yearscode", "yearscodepro", "previoussalary", "computerskills"]}
    skills = skill_count_column()
    valid = skills.isNotNull()
    for _, ok in nums.values():
        valid = valid & ok
    slots = flags + [nums["yearscode"][0], nums["yearscodepro"][0], nums["previoussalary"][0],
                     skills.cast("double"), nums["computerskills"][0]]
    return parsed.select(
        "request_id",
        F.when(valid, F.array(*slots)).alias("features"),
        F.when(~valid, F.lit("Invalid input")).alias("error"),
    )


def request_records(parsed: DataFrame) -> DataFrame:
    """Requests as typed survey records for a model's own encoders.

    Absent numbers are 0 (null or unreadable ones NaN); categories are the string held, else null,
    so an absent, null or unseen category takes the encoder's extra index.
    """
    def num(key: str) -> Column:
        value, _ = number_slot(key)
        return F.coalesce(value, F.lit(float("nan")))

    def cat(key: str) -> Column:
        return J.variant_string(_v(key))

    age = F.when(RQ.present("age"), J.variant_string(_v("age"))).otherwise(F.lit(schemas.REQUEST_DEFAULTS["age"]))
    return parsed.select(
        *[c for c in parsed.columns if c not in ("var", "txt", "_keys")],
        age.alias("Age"),
        num("yearscode").alias("YearsCode"),
        num("yearscodepro").alias("YearsCodePro"),
        num("previoussalary").alias("PreviousSalary"),
        num("computerskills").alias("ComputerSkills"),
        cat("gender").alias("Gender"),
        cat("mainbranch").alias("MainBranch"),
        cat("country").alias("Country"),
        cat("haveworkedwith").alias("HaveWorkedWith"),
    )


def model_fanout(parsed: DataFrame) -> DataFrame:
    """``(request_id, position, model_id)``: one row per element of ``model_ids``, order and repeats kept."""
    return (parsed.select("request_id", F.posexplode(J.variant_list(_v("model_ids"))).alias("position", "_e"))
            .select("request_id", F.col("position").cast("int"), J.variant_id(F.col("_e")).alias("model_id")))


def tally_ids() -> Column:
    """Model ids of a tally request, in list order with repeats; non-id elements are skipped."""
    ids = F.transform(J.variant_list(_v("model_ids")), lambda e: J.variant_id(e))
    return F.filter(ids, lambda x: x.isNotNull())


def score(rows: DataFrame, models: Models, keep: list[str],
          model_col: str = "model_id") -> DataFrame:
    """Score each row with the model named in ``model_col``, through that model's pipeline.

    Adds ``probability`` (array), ``prediction`` and ``employment_label``. Rows naming a model
    that is not in ``models`` give no row here. Each model runs on its own rows only.
    """
    if isinstance(models, FO.Forests):
        return FO.score(rows, models, keep, model_col)
    parts = []
    for mid in sorted(models):
        sub = rows.where(F.col(model_col) == mid)
        out = models[mid].transform(sub)
        parts.append(out.select(*keep, F.col(model_col),
                                vector_to_array("probability").alias("probability"), "prediction"))
    if not parts:
        empty = rows.select(*keep, F.col(model_col)).limit(0)
        return (empty.withColumn("probability", F.array().cast("array<double>"))
                .withColumn("prediction", F.lit(None).cast("double"))
                .withColumn("employment_label", F.lit(None).cast("string")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("employment_label", TY.employment_label("prediction"))


def forest_only(model: PipelineModel):
    """The bare forest of a saved pipeline, for scoring vectors built elsewhere."""
    return model.stages[-1]


def score_vectors(rows: DataFrame, models: Models, keep: list[str],
                  model_col: str = "model_id", features_col: str = "features") -> DataFrame:
    """Score precomputed ``array<double>`` feature vectors with each model's bare forest.

    A forest trained on nine features reads the first nine slots of a longer vector.
    """
    if isinstance(models, FO.Forests):
        return FO.score_vectors(rows, models, keep, model_col, features_col)
    if not models:
        return (rows.select(*keep, F.col(model_col)).limit(0)
                .withColumn("prediction", F.lit(None).cast("double"))
                .withColumn("employment_label", F.lit(None).cast("string")))
    prepared = rows.withColumn("_vec", array_to_vector(F.col(features_col)))
    parts = []
    for mid in sorted(models):
        forest = forest_only(models[mid]).copy().setFeaturesCol("_vec")
        sub = prepared.where(F.col(model_col) == mid)
        parts.append(forest.transform(sub).select(*keep, F.col(model_col), "prediction"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("employment_label", TY.employment_label("prediction"))
