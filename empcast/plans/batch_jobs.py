"""Jobs over the rows of the consumer's batch files (``batch_rows``): typing, cleaning, encoding,
class weighting, file numbering, previews and the CSV round trip.

Each job takes a session and the folder holding the input tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from empcast import schemas
from empcast.functions import typing as TY
from empcast.operators import features as FE
from empcast.operators import training as TR
from empcast.session import job_dir, read_table
from empcast.sources import batch_files as BF


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "batch_rows")


def age_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age category and its 0/1 flag: 1 only for exactly '>35'."""
    rows = BF.csv_rows(_rows(spark, tables_dir))
    return rows.select("file_path", "line_no", "Age", TY.age_flag("Age").alias("Age_numeric"))


def batch_rows_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch rows with declared types; '' and unparsable values become null."""
    return BF.typed_rows(_rows(spark, tables_dir))


def drop_null_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose four numeric features are all present and not NaN."""
    typed = BF.typed_rows(_rows(spark, tables_dir))
    return typed.where(FE.numeric_mask()).select("file_path", "line_no", *schemas.NUMERIC_FEATURES)


def skip_invalid_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose four indexed categories are all in their batch's vocabulary (not null, not '')."""
    return BF.csv_rows(_rows(spark, tables_dir)).where(FE.category_mask()).select("file_path", "line_no")


def category_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch and indexed column: each value, its count and its index by falling frequency."""
    return FE.vocabulary(BF.csv_rows(_rows(spark, tables_dir)))


def index_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row's four category indices in its batch's vocabulary; rows with a missing category drop."""
    rows = BF.csv_rows(_rows(spark, tables_dir))
    vocab = FE.vocabulary(rows)
    out = FE.index_categories(rows, vocab)
    return out.select("file_path", "line_no", *[f"{c}_index" for c in schemas.CATEGORY_COLUMNS])


def preprocess_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nine-feature training rows with their label (null labels kept), per batch file."""
    rows = BF.csv_rows(_rows(spark, tables_dir))
    return FE.preprocess(BF.typed_rows(rows), FE.vocabulary(rows))


def _training_counts(rows: DataFrame) -> DataFrame:
    return TR.training_rows(rows).groupBy("file_path").agg(F.count(F.lit(1)).alias("n_rows"))


def vocabulary_bin_check(spark: SparkSession, tables_dir: str, max_bins: int = schemas.MAX_BINS) -> DataFrame:
    """Per batch and column: whether the distinct values exceed what the forest's bins allow."""
    rows = BF.csv_rows(_rows(spark, tables_dir))
    files = rows.select("file_path").distinct()
    return FE.bin_check(FE.vocabulary(rows), _training_counts(rows), files, max_bins)


def fold_rare_categories(spark: SparkSession, tables_dir: str, max_values: int = schemas.MAX_BINS) -> DataFrame:
    """Vocabularies capped at ``max_values`` indices; rarer values share the last one."""
    return FE.fold_vocabulary(FE.vocabulary(BF.csv_rows(_rows(spark, tables_dir))), max_values)


def label_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The label column mapped to 'Employed', 'Unemployed' or 'Other'."""
    rows = BF.csv_rows(_rows(spark, tables_dir))
    return rows.select("file_path", "line_no",
                       TY.employment_label(TY.parse_int("Employed")).alias("employment_label"))


def cleaned_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each batch file's line count and training-row count (zero included)."""
    rows = BF.csv_rows(_rows(spark, tables_dir))
    typed = BF.typed_rows(rows)
    return typed.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(FE.training_mask()).alias("n_rows"))


def class_counts_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows per label in each batch file."""
    return TR.class_counts(TR.training_rows(_rows(spark, tables_dir)))


def class_weights_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each label's balancing weight ``N / (2 x class_count)`` per batch file."""
    return TR.class_weights(TR.class_counts(TR.training_rows(_rows(spark, tables_dir))))


def attach_class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every training row with the weight of its label in its batch."""
    training = TR.training_rows(_rows(spark, tables_dir))
    weights = TR.class_weights(TR.class_counts(training))
    return TR.attach_weights(training, weights).select("file_path", "line_no", schemas.LABEL, "weight")


def batch_file_numbering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV batch files numbered from 1 by name within their folder, with their line counts."""
    return BF.number_files(_rows(spark, tables_dir))


def preview_batch_rows(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` data lines of each batch file."""
    return BF.preview(_rows(spark, tables_dir), n)


def batch_csv_round_trip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each batch file's rows as ``output<n>.csv`` with a header and read them back as text."""
    rows = BF.csv_rows(_rows(spark, tables_dir))
    # File numbers start anew in each input folder, so each has its own output folder.
    folder = F.sha1(F.regexp_extract("file_path", "^(.*)/", 1))
    files = BF.number_files(rows).select("file_path", "batch_number", folder.alias("folder"))
    out_dir = out_dir or job_dir(spark, "batch_csv_round_trip", tables_dir)
    BF.write_batch_csvs(rows.join(files, "file_path"), out_dir, group_cols=["folder"])
    back = BF.read_batch_csvs(spark, out_dir).withColumn("folder", F.regexp_extract("file_path", "folder=([0-9a-f]+)/", 1))
    names = files.select("file_path", "folder", F.concat(F.lit("output"), F.col("batch_number").cast("string"),
                                                         F.lit(".csv")).alias("file_name"))
    return back.drop("file_path").join(names, ["folder", "file_name"]).select("file_path", "line_no", *schemas.FIELDS)
