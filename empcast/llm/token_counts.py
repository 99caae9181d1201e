"""Exact token counts of a corpus for every context limit, from a histogram of document lengths.

The histogram has one row per length that occurs, so it is far smaller than the corpus, and sums
over its tail answer every question about a limit at once: how many documents are longer, how many
tokens remain after truncation, and which length a given share of the documents stays below.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from empcast.llm.frames import checkpointed, slices, texts
from empcast.llm.tokens import encoder, vocabulary_path
from empcast.session import read_table

#: Lengths that one task sums; a longer range of lengths only adds more such blocks.
BLOCK = 1024


def length_histogram(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``(n_tokens, n_docs)`` for every encoded length of ``text``; a null or empty text has length 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[int] = Counter()
        for batch in slices(batches, "text"):
            found.update(encoder(vocabulary).lengths(texts(batch, "text")).tolist())
        encoder(vocabulary).clear()
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.int64())],
                                         ["n_tokens", "n_docs"])

    counted = docs.select(F.col("text").cast("string")).mapInArrow(run, "n_tokens long, n_docs long")
    return counted.groupBy("n_tokens").agg(F.sum("n_docs").alias("n_docs"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What every context limit that equals an occurring length keeps of the corpus.

    Columns: ``n_tokens`` (the limit) and ``n_docs`` of that length; ``docs_within`` and
    ``docs_beyond``; ``share_within``, the quantile that the limit stands for; ``total_tokens`` of the
    corpus; ``truncated_tokens`` left when every document is cut at the limit. For a limit between
    two rows, the lower row plus ``docs_beyond`` tokens per step above it is exact. An empty
    histogram gives no rows.

    Sums run within blocks of lengths, then over the blocks, so no task sees all lengths.
    """
    rows = checkpointed(histogram.withColumn("block", F.floor(F.col("n_tokens") / BLOCK)))
    tokens = F.col("n_tokens") * F.col("n_docs")
    blocks = rows.groupBy("block").agg(F.sum("n_docs").alias("docs"), F.sum(tokens).alias("tokens"))
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = blocks.select(
        "block", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("docs", "tokens")),
        *(F.sum(c).over(every).alias(f"{c}_all") for c in ("docs", "tokens")))
    inside = Window.partitionBy("block").orderBy("n_tokens")
    within = F.col("docs_before") + F.sum("n_docs").over(inside)
    tokens_within = F.col("tokens_before") + F.sum(tokens).over(inside)
    beyond = F.col("docs_all") - F.col("docs_within")
    return (rows.join(blocks, "block")
            .withColumns({"docs_within": within, "tokens_within": tokens_within})
            .select("n_tokens", "n_docs", "docs_within", beyond.alias("docs_beyond"),
                    (F.col("docs_within") / F.col("docs_all")).alias("share_within"),
                    F.col("tokens_all").alias("total_tokens"),
                    (F.col("tokens_within") + beyond * F.col("n_tokens")).alias("truncated_tokens")))


def corpus_context_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token totals, quantiles and truncated totals of all documents, per context limit."""
    return context_limits(length_histogram(read_table(spark, tables_dir, "documents"), vocabulary_path()))
