"""Fixed schemas of the tables the jobs read and write."""

from pyspark.sql.types import (
    BinaryType, BooleanType, DoubleType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampType,
)

# The message topic as Spark's Kafka source presents it.
TOPIC_SCHEMA = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])

# Polled feed responses, one row per HTTP poll.
FEED_SCHEMA = StructType([
    StructField("response_id", LongType()),
    StructField("url", StringType()),
    StructField("fetched_at", TimestampType()),
    StructField("http_status", IntegerType()),
    StructField("body", StringType()),
])

# The landed raw layer: the untouched message text and its lineage.
BRONZE_SCHEMA = StructType([
    StructField("payload", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("landed_at", TimestampType()),
    StructField("record_name", StringType()),
])

# The curated table every report reads.
GOLD_SCHEMA = StructType([
    StructField("arrival_id", StringType()),
    StructField("line_name", StringType()),
    StructField("station", StringType()),
    StructField("seconds", LongType()),
])

# The station dimension used by the maps.
STATIONS_SCHEMA = StructType([
    StructField("station", StringType()),
    StructField("lat", DoubleType()),
    StructField("lon", DoubleType()),
])

# A listing of the storage layers.
LAYER_FILES_SCHEMA = StructType([
    StructField("path", StringType()),
    StructField("is_dir", BooleanType()),
    StructField("length", LongType()),
    StructField("modified_at", TimestampType()),
])

GOLD_COLUMNS = [f.name for f in GOLD_SCHEMA.fields]
BRONZE_COLUMNS = [f.name for f in BRONZE_SCHEMA.fields]
TOPIC_COLUMNS = [f.name for f in TOPIC_SCHEMA.fields]
