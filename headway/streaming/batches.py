"""What all streaming jobs share: starting a query, and tables of which each batch writes a new version."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from headway.functions.jsonvalues import accept_repeated_keys
from headway.sources.tables import batch_numbers, hadoop_path, is_written, write_once

VERSION = "version"
RETAINED_VERSIONS = 8


def start_batches(stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str,
                  trigger_seconds: int | None = None, mode: str = "append") -> StreamingQuery:
    """Give every micro-batch and its number to ``write``, under a checkpoint.

    Without ``trigger_seconds`` the query processes what is there now and ends.
    """
    accept_repeated_keys()  # a query keeps the session's settings as they are when it starts
    writer = stream.writeStream.outputMode(mode).foreachBatch(write).option("checkpointLocation", checkpoint)
    if trigger_seconds is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=f"{trigger_seconds} seconds").start()


class Versions:
    """A small table that each micro-batch replaces, as numbered folders below ``folder``.

    Every version is written whole before it shows, so readers take the newest one.  The
    batch before is still there if a batch has to be done over.  Of the versions
    that this object has written, the last ``RETAINED_VERSIONS`` are kept.
    """

    def __init__(self, folder: str):
        self.folder = folder
        self.written: list[int] = []

    def save(self, rows: DataFrame, number: int) -> None:
        """Write version ``number``.  Where it is there already, the rows are still gone through, as a stream's state needs that."""
        folder = f"{self.folder}/{VERSION}={number}"
        if is_written(rows.sparkSession, folder):
            rows.write.format("noop").mode("overwrite").save()
        write_once(rows, folder)
        self.written.append(number)
        while len(self.written) > RETAINED_VERSIONS:
            files, place = hadoop_path(rows.sparkSession, f"{self.folder}/{VERSION}={self.written.pop(0)}")
            files.delete(place, True)

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """The newest version, or the newest of a number below ``before``; None if there is none."""
        numbers = [n for n in batch_numbers(spark, self.folder, VERSION) if before is None or n < before]
        return spark.read.parquet(f"{self.folder}/{VERSION}={numbers[-1]}") if numbers else None
