"""From raw documents to packed training sequences, in four stages.

Each stage takes the documents that the one before it kept and returns those it keeps, with all their
columns; the last returns the pieces of packed sequences. ``run`` writes every stage as Parquet below
the session's ``spark.checkpoint.dir`` and reads it back, so a lost executor never repeats more than
one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from empcast.llm import minhash, mixing, packing, toxicity
from empcast.llm.frames import unused
from empcast.llm.tokens import vocabulary_path
from empcast.session import read_table, shared_root


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score as toxic; the labels beside the documents teach the score."""
    return toxicity.drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def without_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return minhash.drop_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Choose four fifths of the tokens in the target proportions, each document at most once."""
    use = unused(docs, "use")
    chosen = mixing.mix(docs, mixing.corpus_levels(), mixing.CORPUS_WEIGHTS, share=0.8, max_epochs=1, epoch=use)
    return chosen.drop(use)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 4096 tokens."""
    return packing.pack_documents(docs, vocabulary_path())


STAGES = [("toxicity", without_toxic), ("near-duplicates", without_duplicates), ("mixing", mixed), ("packing", packed)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{shared_root(spark)}/corpus-pipeline-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
