"""Checksums and duplicate removal where sums pass 64 bits or rows repeat. All rows here are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from empcast.llm import components, html_text, minhash


def test_vectors_of_many_batches_add_up(spark):
    rows = spark.range(10_000).select(F.lit(2 ** 52 - 3).alias("vector"))
    assert rows.agg(html_text.merged_vectors("vector")).first()[0] == (2 ** 52 - 3) * 10_000 % 2 ** 52


def test_link_checksum_takes_any_hashes(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *_: F.lit(2 ** 63 - 1))
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 4)], "a long, b long")
    assert components._state(edges) == (3, 2 ** 63 - 1)


def test_removing_duplicates_keeps_one_of_each(spark, monkeypatch):
    text = " ".join(f"word{i}" for i in range(80))
    rows = [(1, text, "a"), (2, text + " more", "b"), (3, "another text altogether", "c"), (3, "another text altogether", "c"),
            (5, None, "d"), (6, "", "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, dropped string")
    expected = sorted(r.doc_id for r in minhash.drop_duplicates(docs).collect())
    assert expected.count(3) == 1 and len({1, 2} & set(expected)) == 1
    plan = minhash.drop_duplicates(docs)._jdf.queryExecution().toString()
    assert "BroadcastHashJoin" in plan
    monkeypatch.setattr(minhash, "MAX_SENT_IDS", -1)
    assert sorted(r.doc_id for r in minhash.drop_duplicates(docs).collect()) == expected
