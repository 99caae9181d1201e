"""From source rows to batch files: exact texts, later rows, and runs that stop. All rows here are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from empcast import schemas
from empcast.plans import source_files as SF
from empcast.session import read_table
from empcast.sources import batch_files as BF
from empcast.sources.commits import CommittedTables

TEXTS = ["plain", " spaces ", 'a "quote", and comma', "two\nlines", "ends with\r\n", "", None, "ünï 日本", "\\", '"', "\\\"", "null"]


def add_rows(spark, folder, first, texts):
    rows = [(first + i, *[t] * len(schemas.FIELDS)) for i, t in enumerate(texts)]
    schema = "row_num long, " + ", ".join(f"{f} string" for f in schemas.FIELDS)
    spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{folder}/survey_source.parquet")


def lines(df):
    return [(r.file_name, r.line_no, r.id, r.Employed) for r in df.orderBy(F.length("file_name"), "file_name", "line_no").collect()]


def expected(texts, size, first_file=1):
    return [(f"output{first_file + i // size}.csv", i % size + 2, t or "", t or "") for i, t in enumerate(texts)]


def test_texts_are_kept_and_later_rows_go_to_new_files(spark, scratch):
    add_rows(spark, scratch, 5, TEXTS)
    out = f"{scratch}/out"
    first = expected(TEXTS, 5)
    assert lines(SF.source_to_batch_files(spark, scratch, out, 5)) == first
    assert lines(SF.source_to_batch_files(spark, scratch, out, 5)) == first
    add_rows(spark, scratch, 40, ["late", "later"])
    assert lines(SF.source_to_batch_files(spark, scratch, out, 5)) == first + expected(["late", "later"], 5, 4)


@pytest.mark.parametrize("stop_before_files", [True, False])
def test_a_stopped_run_is_finished_over_the_same_rows(spark, scratch, monkeypatch, stop_before_files):
    add_rows(spark, scratch, 0, ["a", "b", "c"])
    out, write = f"{scratch}/out", BF.write_batch_csvs

    def write_and_stop(*args, **options):
        if not stop_before_files:
            write(*args, **options)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(BF, "write_batch_csvs", write_and_stop)
        with pytest.raises(KeyboardInterrupt):
            SF.source_to_batch_files(spark, scratch, out, 2)
    add_rows(spark, scratch, 3, ["d"])
    found = lines(SF.source_to_batch_files(spark, scratch, out, 2))
    assert found == expected(["a", "b", "c"], 2) + expected(["d"], 2, 3)
    assert CommittedTables(spark, f"{out}/consumer").state()[1] == {"next_offset": 4, "taken_to": 4, "files": 3}


def test_all_rows_of_the_survey_arrive(spark, data_dir):
    tables = str(data_dir / "odd")
    source = BF.source_rows_as_strings(read_table(spark, tables, "survey_source")).select(*schemas.FIELDS)
    found = SF.source_to_batch_files(spark, tables).select(*schemas.FIELDS)
    assert found.count() == source.count() and found.exceptAll(source).isEmpty()


def test_an_empty_source_gives_no_files(spark, scratch):
    add_rows(spark, scratch, 0, [])
    assert SF.source_to_batch_files(spark, scratch, f"{scratch}/out").count() == 0
