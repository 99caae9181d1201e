"""Batch files: CSV write and read back unchanged, and file numbering by name."""

from __future__ import annotations

from pyspark.sql import functions as F

from empcast import schemas
from empcast.sources import batch_files as BF

TRICKY = ['x "y", z', " lead", "trail ", "", None, "Côte d'Ivoire", "a;;b;", "line\nbreak", "é😀"]


def test_csv_round_trip_keeps_values(spark, scratch):
    rows = []
    for i, v in enumerate(TRICKY):
        rec = {f: v for f in schemas.FIELDS}
        rows.append(("out/f1.csv" if i % 2 else "out/f2.csv", i + 2, 1 if i % 2 else 2, *[rec[f] for f in schemas.FIELDS]))
    df = spark.createDataFrame(rows, "file_path string, line_no int, batch_number int, "
                                     + ", ".join(f"{f} string" for f in schemas.FIELDS))
    BF.write_batch_csvs(df, scratch)
    BF.write_batch_csvs(df, scratch)
    back = BF.read_batch_csvs(spark, scratch).toPandas()
    assert sorted(back["file_name"].unique()) == ["output1.csv", "output2.csv"]
    assert len(back) == len(TRICKY)
    for name, n in [("output1.csv", 1), ("output2.csv", 2)]:
        got = back[back.file_name == name].sort_values("line_no")["Age"].tolist()
        want = ["" if v is None else v for i, v in enumerate(TRICKY) if (1 if i % 2 else 2) == n]
        assert got == want
        assert back[back.file_name == name]["line_no"].tolist() == sorted(back[back.file_name == name]["line_no"])


def test_file_numbering_is_binary_name_order(spark):
    paths = ["output/output1.csv", "output/output2.csv", "output/output10.csv", "output/notes.txt", "other/output3.csv"]
    df = spark.createDataFrame([(p, 2) for p in paths], "file_path string, line_no int")
    got = {r["file_path"]: r["batch_number"] for r in BF.number_files(df).collect()}
    assert got == {"output/output1.csv": 1, "output/output10.csv": 2, "output/output2.csv": 3, "other/output3.csv": 1}


def test_preview_keeps_twenty_smallest_lines(spark):
    df = spark.createDataFrame([("o/a.csv", i, *["v"] * 15) for i in range(50, 1, -1)],
                               "file_path string, line_no int, " + ", ".join(f"{f} string" for f in schemas.FIELDS))
    got = sorted(r["line_no"] for r in BF.preview(df).collect())
    assert got == list(range(2, 22))
    assert BF.preview(df).where(F.col("line_no") > 21).count() == 0


def test_folder_discovery_and_rows(spark, scratch):
    rows = [("x/a.csv", i + 2, n, *[f"v{n}-{i}"] * 15) for n in (1, 2, 10) for i in range(3)]
    df = spark.createDataFrame(rows, "file_path string, line_no int, batch_number int, "
                                     + ", ".join(f"{f} string" for f in schemas.FIELDS))
    BF.write_batch_csvs(df, scratch)
    with open(f"{scratch}/notes.txt", "w") as fh:
        fh.write("made-up free text for the test\n")
    found = {r["file_path"].rsplit("/", 1)[1]: r["batch_number"] for r in BF.discover_batch_files(spark, scratch).collect()}
    assert found == {"output1.csv": 1, "output10.csv": 2, "output2.csv": 3}
    back = BF.read_batch_folder(spark, scratch)
    assert back.count() == 9 and back.where(F.col("line_no") == 2).count() == 3
