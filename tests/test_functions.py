"""Column expressions: typing, the age flag, labels, skill counts, model names and class weights."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from empcast.functions import typing as TY
from empcast.operators import features as FE
from empcast.operators import training as TR


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_age_flag(spark):
    assert one_col(spark, ["<35", ">35", "35", None, " >35", ">35 ", "Under 35"], TY.age_flag) == [0, 1, 0, 0, 0, 0, 0]


def test_parse_int(spark):
    vals = ["12", " 12 ", "+5", "-3", "7.0", "", "NA", "Less than 1 year", "99999999999", None]
    assert one_col(spark, vals, TY.parse_int) == [12, 12, 5, -3, None, None, None, None, None, None]


def test_parse_double(spark):
    vals = ["60000", "29968.0", " 1e3 ", ".5", "1.", "NaN", "Infinity", "NA", "", "1d"]
    assert one_col(spark, vals, TY.parse_double) == [60000.0, 29968.0, 1000.0, 0.5, 1.0, None, None, None, None, None]


def test_employment_label(spark):
    assert one_col(spark, [0, 1, 2, None], TY.employment_label, "int") == ["Unemployed", "Employed", "Other", "Other"]


def test_skill_count(spark):
    assert one_col(spark, ["", "Python;Java", "a;;b;", None], TY.skill_count) == [1, 2, 4, None]


@pytest.mark.parametrize("labels,weights", [([0, 0, 0, 1], {0: 2 / 3, 1: 2.0}), ([1, 1], {1: 0.5})])
def test_class_weights(spark, labels, weights):
    df = spark.createDataFrame([("f.csv", e) for e in labels], "file_path string, Employed int")
    got = {r["Employed"]: r["weight"] for r in TR.class_weights(TR.class_counts(df)).collect()}
    assert got == pytest.approx(weights)


def test_vocabulary_order_and_exact_text(spark):
    # b, a, B, c, c, null gives c 0, B 1, a 2, b 3; 'Man' and 'Man ' are different values.
    rows = [("f.csv", i, g, "Dev", "X", "Y") for i, g in enumerate(["b", "a", "B", "c", "c", None, ""])]
    df = spark.createDataFrame(rows, "file_path string, line_no int, Gender string, MainBranch string, "
                                     "Country string, HaveWorkedWith string")
    v = FE.vocabulary(df).where(F.col("column_name") == "Gender").collect()
    assert {r["value"]: r["category_index"] for r in v} == {"c": 0, "B": 1, "a": 2, "b": 3}
