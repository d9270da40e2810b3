"""Column lists and Spark schemas of the tables the library reads and writes."""

from pyspark.sql import types as T

# Columns of the bronze table, in the order of its DDL.
BRONZE_COLUMNS = [
    "event_id",
    "event_type",
    "event_ts",
    "payload",
    "raw_object_key",
    "ingested_at",
    "dag_run_id",
]

# The four fields every delivered CSV record must carry.
REQUIRED_FIELDS = ["event_id", "event_type", "event_ts", "payload"]

BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_ts", T.TimestampNTZType()),
        T.StructField("payload", T.StringType()),
        T.StructField("raw_object_key", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
        T.StructField("dag_run_id", T.StringType()),
    ]
)

# Columns of a file beyond the required ones, as names and values; null where they were never read.
EXTRA_FIELDS = T.StructField(
    "extra_fields",
    T.ArrayType(T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.StringType())])),
)
WIDE_BRONZE_SCHEMA = T.StructType([*BRONZE_SCHEMA.fields, EXTRA_FIELDS])

BRONZE_DDL = ", ".join(
    f"{f.name} {f.dataType.simpleString().upper()}" for f in BRONZE_SCHEMA.fields
)

BATCH_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("target", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
        T.StructField("body", T.BinaryType()),
    ]
)

GOLD_SCHEMA = T.StructType(
    [
        T.StructField("event_type", T.StringType()),
        T.StructField("event_count", T.LongType()),
        T.StructField("first_event_ts", T.TimestampNTZType()),
        T.StructField("last_event_ts", T.TimestampNTZType()),
    ]
)

SILVER_TABLE = "silver_sample_events"
GOLD_TABLE = "gold_event_type_metrics"
BRONZE_TABLE = "bronze_sample_events"
