"""File-layout readers: landed JSON files and storage listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Fields read from landed record files.  Reading the wait as text keeps
# mistyped values visible; the curation decides which ones are integers.
RECORD_FILE_SCHEMA = StructType([
    StructField("id", StringType()),
    StructField("lineName", StringType()),
    StructField("stationName", StringType()),
    StructField("timeToStation", StringType()),
])


def read_json_records(spark: SparkSession, glob: str, schema: StructType = RECORD_FILE_SCHEMA) -> DataFrame:
    """Landed record files as rows: one per object, one per element of an array.

    Multi-line JSON under a fixed schema, so no inference pass runs and one
    badly typed value cannot change a column's type for every file.
    """
    return (spark.read.schema(schema).option("multiLine", "true").option("mode", "PERMISSIVE")
            .json(glob).withColumn("source_file", F.col("_metadata.file_path")))


def read_landed_payloads(spark: SparkSession, glob: str) -> DataFrame:
    """Landed files as bronze-like rows: ``record_name`` and the whole ``payload`` text."""
    files = spark.read.format("binaryFile").load(glob)
    return files.select(F.substring_index("path", "/", -1).alias("record_name"),
                        F.col("content").cast("string").alias("payload"))


def list_files(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Names and sizes of the files below ``path`` whose base name matches ``pattern``.

    Uses the ``binaryFile`` source without selecting ``content``, so no file is
    read.  Spark's listing leaves out zero-byte files.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(path))
    return files.select("path", "length", F.col("modificationTime").alias("modified_at"))
