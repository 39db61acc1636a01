"""Column names, sentinels and defaults of the impression log.

Values that must match the classic pipeline for identical features are kept
here together, in their natural order.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 21 categorical columns of the raw log, in file order.
CATEGORICAL_COLUMNS = [
    "C1", "banner_pos",
    "site_id", "site_domain", "site_category",
    "app_id", "app_domain", "app_category",
    "device_id", "device_ip", "device_model", "device_type", "device_conn_type",
    "C14", "C15", "C16", "C17", "C18", "C19", "C20", "C21",
]

# The 24 raw columns of the log, in file order.
RAW_COLUMNS = ["id", "click", "hour"] + CATEGORICAL_COLUMNS

# Identical impressions agree on these 22 columns (everything but id and click).
SIGNATURE_COLUMNS = ["hour"] + CATEGORICAL_COLUMNS

# The stored table adds the file a row arrived in and its arrival position.
IMPRESSION_COLUMNS = RAW_COLUMNS + ["split", "seq"]

IMPRESSION_SCHEMA = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("click", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in ["hour"] + CATEGORICAL_COLUMNS]
    + [T.StructField("split", T.StringType()), T.StructField("seq", T.LongType())]
)

# site_id of app traffic: rows with this exact site_id belong to the app channel.
APP_SITE_ID = "85f751fd"
# device_id of an unknown device: such rows are identified by address and model.
UNKNOWN_DEVICE_ID = "a99f214a"

TRAIN = "train"
VALID = "valid"
SPLITS = [TRAIN, VALID]
CHANNELS = ["app", "site"]

# The ten standard categorical fields of every recipe, in emission order.
STANDARD_FIELDS = [
    "pub_id", "pub_domain", "pub_category", "banner_pos", "device_model",
    "device_conn_type", "C14", "C17", "C20", "C21",
]
PUBLISHER_FIELDS = ["pub_id", "pub_domain", "pub_category"]

# Hash space of every feature encoder.
NUM_BUCKETS = 1_000_000

# Clip for probabilities before a logarithm.
EPSILON = 1e-15
