"""Parquet tables in a folder, one ``{name}.parquet`` file or folder per table."""

from __future__ import annotations

import os
import uuid
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one table; filters and projections reach the Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_source_path(path: str, spark: SparkSession | None = None) -> str:
    """The path to give Spark's file stream source for a table file or folder.

    The stream source needs a folder or a glob.  A folder (partitioned or not)
    is passed as it is.  A single file becomes a glob that matches only itself,
    by wrapping its last character in a one-character class.  With ``spark`` the
    path's file system is asked which it is; without, only local files can be told,
    and a remote path is taken to be a folder.
    """
    path = path.rstrip("/")
    parsed = urlparse(path)
    if spark is not None:
        files, place = hadoop_path(spark, path)
        is_file = files.exists(place) and files.getFileStatus(place).isFile()
    else:
        is_file = parsed.scheme in ("", "file") and os.path.isfile(parsed.path if parsed.scheme else path)
    if not is_file:
        return path
    last = path[-1]
    if last in "*?[]{}\\":
        return path
    return f"{path[:-1]}[{last}]"


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The Parquet table at ``path``, or an empty one where nothing has been written yet.

    Only a missing path, or a folder without files, counts as empty; any other error is raised.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], schema)


def hadoop_path(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path within it."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def is_written(spark: SparkSession, folder: str) -> bool:
    """Whether a job has finished writing ``folder``."""
    files, done = hadoop_path(spark, f"{folder}/_SUCCESS")
    return files.exists(done)


def write_once(rows: DataFrame, folder: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write a micro-batch's rows, unless an earlier attempt of the batch has finished doing so.

    Streams that read the table take each file as new input, so the files of a
    finished attempt must stay as they are, and none of an unfinished one may show.
    The rows are therefore written under a hidden name beside the folder, which then
    gets its own name in one step (on an object store, where renaming copies, soon after).
    """
    spark = rows.sparkSession
    if is_written(spark, folder):
        return
    aside = _aside(folder)
    rows.write.partitionBy(*partition_by).parquet(aside)
    _show(spark, aside, folder)


def write_note_once(spark: SparkSession, note: pa.Table, folder: str) -> None:
    """Like :func:`write_once`, for a few rows that the driver has: written as they are, without a Spark job."""
    if is_written(spark, folder):
        return
    aside, content = _aside(folder), pa.BufferOutputStream()
    pq.write_table(note, content)
    for name, data in (("part-00000.parquet", content.getvalue().to_pybytes()), ("_SUCCESS", b"")):
        files, place = hadoop_path(spark, f"{aside}/{name}")
        file = files.create(place)
        file.write(bytearray(data))
        file.close()
    _show(spark, aside, folder)


def _aside(folder: str) -> str:
    return f"{folder.rpartition('/')[0]}/_unfinished-{uuid.uuid4().hex}"


def _show(spark: SparkSession, aside: str, folder: str) -> None:
    files, place = hadoop_path(spark, aside)
    _, target = hadoop_path(spark, folder)
    if files.exists(target) or not files.rename(place, target):
        raise FileExistsError(f"{folder} is there already, but was not written by this job")


def batch_numbers(spark: SparkSession, table: str, column: str) -> list[int]:
    """The numbers N of a table's folders ``column=N``, in order; the files in them are not looked at."""
    files, place = hadoop_path(spark, table)
    names = [s.getPath().getName() for s in files.listStatus(place)] if files.exists(place) else []
    return sorted(int(name.partition("=")[2]) for name in names if name.startswith(f"{column}="))
