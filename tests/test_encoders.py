"""Encoders take their values in one piece, and all models of a run are recorded together."""

from __future__ import annotations

import os

from pyspark.ml.feature import StringIndexerModel

from empcast import schemas
from empcast.operators import training as TR
from empcast.sources import registry as RG


def test_thousands_of_values_are_not_handed_over_one_by_one(spark, monkeypatch):
    def one_by_one(*_):
        raise AssertionError("one call for each value")

    monkeypatch.setattr(StringIndexerModel, "_new_java_array", one_by_one)
    values = [f"skill {i}" for i in range(5_000)]
    model = TR.indexer(["Käse;ß", "", "\U0001f600", *values, ""], "given", "place")
    assert list(model.labels) == ["Käse;ß", "", "\U0001f600", *values, ""]


def test_encoders_index_every_value_and_keep_one_place_for_others(spark):
    rows = spark.createDataFrame([("a",), ("b\0c",), ("b",), (None,)], "given string")
    for values in (["b\0c", "a"], ["a"], ["a", "b"]):
        found = {r.given: r.place for r in TR.indexer(values, "given", "place").transform(rows).collect()}
        assert found == {v: values.index(v) if v in values else len(values) for v in ("a", "b\0c", "b", None)}


def test_models_of_one_run_are_recorded_in_one_write(spark, scratch):
    rows = [(f"output/output{n % 3}.csv", n, *(str(n % 2) if f == "Employed" else "1" for f in schemas.FIELDS)) for n in range(60)]
    table = spark.createDataFrame(rows, f"file_path string, line_no int, {', '.join(f'{f} string' for f in schemas.FIELDS)}")
    batches = TR.train_batches(spark, table, scratch)
    assert len(os.listdir(RG.catalog_dir(scratch))) == 1
    assert sorted(RG.load_models(spark, scratch)) == [1, 2, 3] == [b.model_id for b in batches]
    assert all(b.correct is not None and b.n_rows == 20 for b in batches)
