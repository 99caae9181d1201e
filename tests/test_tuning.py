"""Cross-validation keeps respondents apart, and models are measured on rows they never saw."""

from __future__ import annotations

from pyspark.sql import functions as F

from empcast.operators import training as TR
from empcast.plans import model_jobs as MJ
from empcast.session import read_table


def test_models_are_measured_on_the_next_file(spark, data_dir):
    tables = str(data_dir / "odd")
    found = {r.model_id: r for r in MJ.evaluate_models_on_next_batch(spark, tables).collect()}
    training = TR.training_rows(read_table(spark, tables, "batch_rows").withColumn("id_text", F.col("id")))
    ids = {}
    texts = {(r.file_path, r.line_no): r.id for r in read_table(spark, tables, "batch_rows").collect()}
    for r in training.select("file_path", "line_no", "Employed").collect():
        ids.setdefault(r.file_path, []).append((texts[r.file_path, r.line_no], r.Employed))
    files = [r.file_path for r in MJ.trained_models(spark, tables)[0].where("n_rows > 0").orderBy("model_id").collect()]
    assert len(found) == len(files) - 1 > 0
    for (own, following), r in zip(zip(files, files[1:]), (found[m] for m in sorted(found))):
        known = {i for i, _ in ids[own] if i}
        left = [label for i, label in ids[following] if i not in known]
        assert r.test_file == following.rsplit("/", 1)[1] and r.n_rows == len(left)
        assert abs(r.majority_share - max(left.count(0), left.count(1)) / len(left)) < 1e-9
        right = r.employed_recall * left.count(1) + r.unemployed_recall * left.count(0)
        assert abs(r.accuracy - right / len(left)) < 1e-9
