"""Column names and schemas shared by every job."""

from pyspark.sql import types as T

# Model features: the anonymised transaction columns, in table order.
FEATURES = [f"V{i}" for i in range(1, 29)]

# The 31 fields of one transaction, in the order of the labelled export.
TRANSACTION_FIELDS = ["Time", *FEATURES, "Amount", "Class"]

# Fields of one alert in the keyed store; the key is (time, amount).
ALERT_FIELDS = ["time", "amount", "fraud_probability", "prediction", "clazz"]
ALERT_KEY = ["time", "amount"]

# Columns of a record as a message-stream source delivers it.
TOPIC_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# One write to the alert store, as the write log records it.
ALERT_WRITE_SCHEMA = T.StructType(
    [
        T.StructField("write_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("write_ts", T.TimestampType()),
        T.StructField("time", T.DoubleType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("fraud_probability", T.DoubleType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("clazz", T.DoubleType()),
    ]
)

# The scorer's fixed message schema: 31 nullable doubles.
MESSAGE_SCHEMA = T.StructType([T.StructField(n, T.DoubleType()) for n in TRANSACTION_FIELDS])

# Outcomes of a topic record, in the order they are tested.
OUTCOMES = ["tombstone", "not_object", "invalid_features", "null_key", "scorable"]

# Stored-alert outcomes: prediction against label.
ALERT_OUTCOMES = ["true_positive", "false_positive", "missed_fraud", "unlabelled_positive", "other"]
