"""Column names, feature sets and table schemas shared by all jobs."""

from collections.abc import Iterable

ID = "txn_id"
BATCH = "batch_id"
TIME = "time_s"
AMOUNT = "amount"
LABEL = "class_label"

# Columns added by operators and detectors.
VECTOR = "features"
SCORE = "score"
PREDICTION = "is_anomaly"
APPROACH = "approach"

# Label values; anything else is treated as unlabelled.
LEGIT = 0
FRAUD = 1

COMPONENTS = tuple(f"v{i}" for i in range(1, 29))

# The amount and the three components most positively correlated with fraud. Used for IQR bounds and simulated drift.
MONITORED_COLUMNS = (AMOUNT, "v11", "v4", "v2")

# Input features for classifiers, isolation forests and DBSCAN.
FEATURES = (*COMPONENTS, AMOUNT)

# All transaction measures. k-means and synthetic fraud generation use time in addition to the features.
MEASURES = (TIME, *FEATURES)

COLUMNS = (*MEASURES, LABEL)

# Maps transaction column names to CSV header names.
CSV_HEADERS = {
    TIME: "Time",
    **{name: name.upper() for name in COMPONENTS},
    AMOUNT: "Amount",
    LABEL: "Class",
}

# Random seeds: one for sampling, splitting and classifiers, one for the unsupervised models.
SAMPLING_SEED = 3445
MODEL_SEED = 3345


def build_ddl(columns: Iterable[str], data_type: str) -> str:
    """Build a DDL schema string in which every column has type ``data_type``."""
    return ", ".join(f"{column} {data_type}" for column in columns)


TRANSACTION_SCHEMA = f"{build_ddl(MEASURES, 'double')}, {LABEL} int"
HISTORY_SCHEMA = f"{ID} bigint, {TRANSACTION_SCHEMA}"
FEED_SCHEMA = f"{ID} bigint, {BATCH} bigint, {TRANSACTION_SCHEMA}"
RAW_SCHEMA = f"{ID} bigint, {build_ddl(COLUMNS, 'string')}"
