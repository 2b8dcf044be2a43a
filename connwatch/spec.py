"""Feature spec of a connection record and every schema derived from it.

A connection record has 41 features in a fixed order (3 categorical, 4 binary,
34 numeric) followed by a label.  The model reads them in *model order*: the
34 numeric features, then the 4 binary ones, then the 3 categoricals, each
group keeping feature order.  All schemas in the package are built from the
lists below, so the layout is declared exactly once.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 41 connection features, in record order, with their value kind:
# "int" (whole number), "rate" (fraction in [0, 1]) or "str" (category).
FEATURE_KINDS: list[tuple[str, str]] = [
    ("duration", "int"), ("protocol_type", "str"), ("service", "str"), ("flag", "str"),
    ("src_bytes", "int"), ("dst_bytes", "int"), ("land", "int"), ("wrong_fragment", "int"),
    ("urgent", "int"), ("hot", "int"), ("num_failed_logins", "int"), ("logged_in", "int"),
    ("num_compromised", "int"), ("root_shell", "int"), ("su_attempted", "int"), ("num_root", "int"),
    ("num_file_creations", "int"), ("num_shells", "int"), ("num_access_files", "int"),
    ("num_outbound_cmds", "int"), ("is_host_login", "int"), ("is_guest_login", "int"),
    ("count", "int"), ("srv_count", "int"), ("serror_rate", "rate"), ("srv_serror_rate", "rate"),
    ("rerror_rate", "rate"), ("srv_rerror_rate", "rate"), ("same_srv_rate", "rate"),
    ("diff_srv_rate", "rate"), ("srv_diff_host_rate", "rate"), ("dst_host_count", "int"),
    ("dst_host_srv_count", "int"), ("dst_host_same_srv_rate", "rate"),
    ("dst_host_diff_srv_rate", "rate"), ("dst_host_same_src_port_rate", "rate"),
    ("dst_host_srv_diff_host_rate", "rate"), ("dst_host_serror_rate", "rate"),
    ("dst_host_srv_serror_rate", "rate"), ("dst_host_rerror_rate", "rate"),
    ("dst_host_srv_rerror_rate", "rate"),
]

FEATURES: list[str] = [name for name, _ in FEATURE_KINDS]
LABEL = "label"
RECORD_COLUMNS: list[str] = FEATURES + [LABEL]

# Roles in the model.  Binary flags are passed through unscaled; categoricals
# are handed to the model as text; everything else is standardized.
BINARY: list[str] = ["land", "logged_in", "is_host_login", "is_guest_login"]
CATEGORICAL: list[str] = ["protocol_type", "service", "flag"]
NUMERIC: list[str] = [n for n in FEATURES if n not in BINARY and n not in CATEGORICAL]
MODEL_INPUTS: list[str] = NUMERIC + BINARY + CATEGORICAL

INTEGER_FEATURES: list[str] = [n for n, k in FEATURE_KINDS if k == "int"]
RATE_FEATURES: list[str] = [n for n, k in FEATURE_KINDS if k == "rate"]
NUMBER_FEATURES: list[str] = [n for n, k in FEATURE_KINDS if k != "str"]

# Columns changed by augmentation.
JITTERED_COUNTS: list[str] = ["duration", "src_bytes", "dst_bytes", "count", "srv_count"]

NORMAL_LABEL = "normal"

_SPARK_TYPE = {"int": T.LongType(), "rate": T.DoubleType(), "str": T.StringType()}


def feature_type(name: str) -> T.DataType:
    """Spark type of a feature: bigint, double or string."""
    return _SPARK_TYPE[dict(FEATURE_KINDS)[name]]


def record_struct(text_type: T.DataType = T.StringType()) -> T.StructType:
    """The 41 features and the label, typed, all nullable."""
    fields = [T.StructField(n, text_type if k == "str" else _SPARK_TYPE[k]) for n, k in FEATURE_KINDS]
    return T.StructType(fields + [T.StructField(LABEL, text_type)])


CORRUPT_COLUMN = "_corrupt_record"


def log_event_schema(text_type: T.DataType = T.StringType()) -> T.StructType:
    """Schema of a log message: event time text, device and nested features."""
    return T.StructType([
        T.StructField("timestamp", text_type),
        T.StructField("device_id", text_type),
        T.StructField("features", record_struct(text_type)),
    ])


STATUS_FIELDS: list[str] = ["device_id", "timestamp", "status", "original_label"]


def status_event_schema() -> T.StructType:
    """Schema of a published status event: four text fields."""
    return T.StructType([T.StructField(n, T.StringType()) for n in STATUS_FIELDS])


# Layout of a Kafka source (and of a topic dumped to Parquet).
TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

LOG_TOPIC = "nslkdd_logs"
STATUS_TOPIC = "device_status"

STATUS_ATTACK = "ATTACK"
STATUS_NORMAL = "NORMAL"
