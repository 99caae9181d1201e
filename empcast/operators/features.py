"""Per-batch feature encoding: vocabularies, category indices, cleaning and the nine-slot vector.

Every batch (one file of batch rows) has its own vocabulary, fitted on all its rows before any row
is dropped. Values are ranked by count (descending), ties by value in binary order, from 0.
All steps are DataFrame operations over every batch at once; nothing loops over batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from empcast import schemas
from empcast.functions import typing as TY
from empcast.operators.ordinals import rank_within


def long_categories(rows: DataFrame, group_col: str = "file_path") -> DataFrame:
    """``(group, line_no, column_name, value)`` for the four indexed columns, '' and null dropped."""
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in schemas.CATEGORY_COLUMNS
    ])).alias("_kv")
    return (rows.select(group_col, "line_no", stacked)
            .select(group_col, "line_no", "_kv.column_name", "_kv.value")
            .where(F.col("value").isNotNull() & (F.col("value") != "")))


def vocabulary(rows: DataFrame, group_col: str = "file_path") -> DataFrame:
    """``(group, column_name, value, value_count, category_index)`` per batch and indexed column.

    Counting is a partial aggregate, so a frequent value costs one row per task before the shuffle.
    Ranking uses ``rank_within``, so a batch with very many distinct values is still split.
    """
    counts = (long_categories(rows, group_col)
              .groupBy(group_col, "column_name", "value").agg(F.count(F.lit(1)).alias("value_count"))
              .withColumn("_neg", -F.col("value_count")))
    ranked = rank_within(counts, [group_col, "column_name"], ["_neg", "value"], "_rank")
    return ranked.select(group_col, "column_name", "value", "value_count",
                         (F.col("_rank") - 1).cast("int").alias("category_index"))


def fold_vocabulary(vocab: DataFrame, max_values: int = schemas.MAX_BINS) -> DataFrame:
    """Cap a vocabulary: ranks below ``max_values - 1`` are kept, the rest share ``max_values - 1``."""
    cap = max_values - 1
    return vocab.select(
        *[c for c in vocab.columns if c != "category_index"],
        F.least(F.col("category_index"), F.lit(cap)).cast("int").alias("folded_index"),
    )


def training_mask(prefix: str | None = None) -> Column:
    """A typed row is a training row: four categories present, four numbers and the label parsed."""
    def c(name: str) -> Column:
        return F.col(f"{prefix}.{name}" if prefix else name)

    cond = F.lit(True)
    for name in schemas.CATEGORY_COLUMNS:
        cond = cond & c(name).isNotNull() & (c(name) != "")
    for name in schemas.NUMERIC_FEATURES + [schemas.LABEL]:
        cond = cond & c(name).isNotNull() & ~F.isnan(c(name).cast("double"))
    return cond


def numeric_mask() -> Column:
    """The four numeric features are present and not NaN (the label is not checked)."""
    cond = F.lit(True)
    for name in schemas.NUMERIC_FEATURES:
        cond = cond & F.col(name).isNotNull() & ~F.isnan(F.col(name).cast("double"))
    return cond


def category_mask() -> Column:
    """The four indexed categories are neither null nor ''."""
    cond = F.lit(True)
    for name in schemas.CATEGORY_COLUMNS:
        cond = cond & F.col(name).isNotNull() & (F.col(name) != "")
    return cond


def index_categories(typed: DataFrame, vocab: DataFrame, group_col: str = "file_path",
                     index_col: str = "category_index", how: str = "inner") -> DataFrame:
    """Add ``<column>_index`` doubles by joining each category to its batch vocabulary.

    With ``how='inner'`` rows whose category is missing from the vocabulary (null or '') are
    dropped; with ``how='left'`` they get a null index. Each join is keyed by (batch, value), so a
    frequent value is spread over batches instead of landing in one task.
    """
    out = typed
    for name in schemas.CATEGORY_COLUMNS:
        v = (vocab.where(F.col("column_name") == name)
             .select(F.col(group_col).alias("_g"), F.col("value").alias("_v"),
                     F.col(index_col).cast("double").alias(f"{name}_index")))
        out = (out.join(v, (F.col(group_col) == F.col("_g")) & (F.col(name) == F.col("_v")), how)
               .drop("_g", "_v"))
    return out


def with_age_flag(df: DataFrame) -> DataFrame:
    return df.withColumn("Age_numeric", TY.age_flag("Age"))


def feature_array() -> Column:
    """The nine training features as ``array<double>`` in vector order."""
    return F.array(*[F.col(c).cast("double") for c in schemas.FEATURE_COLUMNS])


def preprocess(typed: DataFrame, vocab: DataFrame, group_col: str = "file_path") -> DataFrame:
    """Typed batch rows to ``(group, line_no, features, Employed)``; the label may be null.

    Rows are dropped when a category is null or '' (absent from the vocabulary) or a numeric
    feature is null or NaN. Vocabularies come from all rows, fitted before the drop.
    """
    indexed = index_categories(with_age_flag(typed.where(numeric_mask())), vocab, group_col)
    return indexed.select(group_col, "line_no", feature_array().alias("features"), schemas.LABEL)


def bin_check(vocab: DataFrame, training_counts: DataFrame, files: DataFrame,
              max_bins: int = schemas.MAX_BINS, group_col: str = "file_path") -> DataFrame:
    """Per batch and column: distinct values against ``min(max_bins, training rows)``.

    ``files`` lists every batch; ``training_counts`` has ``(group, n_rows)`` for batches with
    training rows. A column over the limit would make the forest refuse to fit.
    """
    cols = F.explode(F.array(*[F.lit(c) for c in schemas.CATEGORY_COLUMNS])).alias("column_name")
    grid = files.select(group_col, cols)
    n_values = vocab.groupBy(group_col, "column_name").agg(F.count(F.lit(1)).alias("n_values"))
    out = (grid.join(n_values, [group_col, "column_name"], "left")
           .join(training_counts, group_col, "left")
           .select(group_col, "column_name",
                   F.coalesce("n_values", F.lit(0)).cast("bigint").alias("n_values"),
                   F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")))
    limit = F.least(F.lit(max_bins).cast("bigint"), F.col("n_rows"))
    return out.withColumn("limit", limit).withColumn("too_many", F.col("n_values") > F.col("limit"))
