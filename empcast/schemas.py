"""Field names, types and the settings every job shares."""

from __future__ import annotations

from pyspark.sql import types as T

# The 15 survey fields, in the fixed order of the batch files and the topic records.
FIELDS = [
    "id", "Age", "Accessibility", "EdLevel", "Employment", "Gender", "MentalHealth",
    "MainBranch", "YearsCode", "YearsCodePro", "Country", "PreviousSalary",
    "HaveWorkedWith", "ComputerSkills", "Employed",
]

# Typed form of a survey record: integers, one double, the rest text.
BIGINT_FIELDS = ["id"]
INT_FIELDS = ["Employment", "YearsCode", "YearsCodePro", "ComputerSkills", "Employed"]
DOUBLE_FIELDS = ["PreviousSalary"]

TYPED_SCHEMA = T.StructType([
    T.StructField(
        f,
        T.LongType() if f in BIGINT_FIELDS
        else T.IntegerType() if f in INT_FIELDS
        else T.DoubleType() if f in DOUBLE_FIELDS
        else T.StringType(),
    )
    for f in FIELDS
])

STRING_RECORD_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in FIELDS])

# Training: the label, the indexed categories and the numeric features, in vector order.
LABEL = "Employed"
CATEGORY_COLUMNS = ["Gender", "MainBranch", "Country", "HaveWorkedWith"]
NUMERIC_FEATURES = ["YearsCode", "YearsCodePro", "PreviousSalary", "ComputerSkills"]
FEATURE_COLUMNS = [
    "Age_numeric", "YearsCode", "YearsCodePro", "PreviousSalary", "ComputerSkills",
    "Gender_index", "MainBranch_index", "Country_index", "HaveWorkedWith_index",
]

# Batching defaults of the topic consumer: 10,000 rows or 10 seconds, three batches per run.
BATCH_SIZE = 10_000
BATCH_INTERVAL_SECONDS = 10
BATCH_LIMIT = 3

# Forest settings of the per-batch model: 10 trees, depth 5, 10,000 bins, fixed seed.
NUM_TREES = 10
MAX_DEPTH = 5
MAX_BINS = 10_000
FOREST_SEED = 42

# Saved models are named with this prefix followed by the decimal model id.
MODEL_PREFIX = "rf_employment_model_"

# Topic messages as a Kafka source or a file-backed topic delivers them.
TOPIC_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

# Request body keys of the scoring service and the defaults used when a key is absent.
REQUEST_KEYS = [
    "age", "accessibility", "edlevel", "employment", "gender", "mentalhealth",
    "mainbranch", "yearscode", "yearscodepro", "previoussalary", "haveworkedwith",
    "computerskills",
]
REQUEST_DEFAULTS = {
    "age": "<35",
    "accessibility": "No",
    "edlevel": "Undergraduate",
    "employment": "1",
    "gender": "Man",
    "mentalhealth": "No",
    "mainbranch": "Dev",
    "yearscode": "0",
    "yearscodepro": "0",
    "previoussalary": "0",
    "haveworkedwith": "",
    "computerskills": "0",
}

ROUTE_SINGLE = "predict-employed"
ROUTE_MULTI = "predict-multi-models"
ROUTE_TALLY = "aggregate-predict"
