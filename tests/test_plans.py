"""Plan shape: scans read only needed columns, and no row-level data is funnelled into one task."""

from __future__ import annotations

import pytest

from empcast.plans import batch_jobs, request_jobs, topic_jobs

ROW_LEVEL_JOBS = [
    batch_jobs.age_flag, batch_jobs.category_vocabulary, batch_jobs.preprocess_batches,
    batch_jobs.class_weights_per_batch, batch_jobs.attach_class_weights, batch_jobs.batch_file_numbering,
    batch_jobs.preview_batch_rows, topic_jobs.count_batches, topic_jobs.count_or_time_batches,
    topic_jobs.batch_progress, topic_jobs.open_tail_batches, request_jobs.prediction_tally,
    request_jobs.request_feature_vectors, request_jobs.history_for_models,
]


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", ROW_LEVEL_JOBS, ids=lambda j: j.__name__)
def test_no_single_partition_exchange(spark, data_dir, job):
    plan = executed_plan(job(spark, str(data_dir / "sf0.001")))
    assert "SinglePartition" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_projection_reaches_the_scan(spark, data_dir):
    plan = executed_plan(batch_jobs.age_flag(spark, str(data_dir / "sf0.001")))
    assert "ReadSchema: struct<file_path:string,line_no:int,Age:string>" in plan
    plan = executed_plan(request_jobs.history_for_models(spark, str(data_dir / "sf0.001")))
    assert "ReadSchema: struct<entry_id:bigint,model_id:string,employment_status:string>" in plan


def test_class_counts_aggregate_before_the_shuffle(spark, data_dir):
    plan = executed_plan(batch_jobs.class_counts_per_batch(spark, str(data_dir / "sf0.001")))
    assert "partial_count" in plan
