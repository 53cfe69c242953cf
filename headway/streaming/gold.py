"""Keep a streaming gold table current from bronze or straight from the topic.

Both jobs apply the batch curation to each micro-batch, so the streamed gold
equals a full rebuild over the same input, and write every batch's gold rows
and quarantine into folders named after the batch id; a retried batch leaves what
it has finished writing as it is.  The streaming gold table must
not share a path with the batch-rebuilt one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from headway.operators import messages, records
from headway.schemas import BRONZE_SCHEMA, GOLD_COLUMNS, GOLD_SCHEMA
from headway.sources.tables import read_or_empty, stream_source_path, write_once
from headway.sources.topic import Topic
from headway.streaming.batches import start_batches

BATCH_FOLDER = "gold_batch"


@dataclass
class GoldStreamPaths:
    gold: str
    quarantine: str
    checkpoint: str

    @classmethod
    def below(cls, folder: str) -> "GoldStreamPaths":
        folder = folder.rstrip("/")
        return cls(f"{folder}/gold", f"{folder}/quarantine", f"{folder}/checkpoints/gold")


def _writer(paths: GoldStreamPaths, curate, keep):
    def write(batch: DataFrame, batch_id: int) -> None:
        outcomes = curate(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            suffix = f"/{BATCH_FOLDER}={batch_id}"
            write_once(records.gold_of(outcomes), paths.gold + suffix)
            write_once(records.quarantine_of(outcomes, keep), paths.quarantine + suffix)
        finally:
            outcomes.unpersist()
    return write


def refresh_gold(spark: SparkSession, bronze_path: str, paths: GoldStreamPaths,
                 max_files_per_trigger: int | None = None, available_now: bool = True,
                 trigger_seconds: int = 10):
    """Stream new bronze rows through the curation into the streaming gold table.

    ``bronze_path`` is a bronze folder or a single Parquet file of bronze rows.
    With ``available_now`` the run processes what is present and stops;
    otherwise the query keeps running, triggered every ``trigger_seconds``, and
    is returned.
    """
    reader = spark.readStream.schema(BRONZE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(stream_source_path(bronze_path, spark))
    write = _writer(paths, records.curate_with_outcome, ("record_name",))
    return _run(stream, write, paths, available_now, trigger_seconds)


def stream_topic_to_gold(spark: SparkSession, topic: Topic, paths: GoldStreamPaths,
                         max_per_batch: int | None = None, available_now: bool = True,
                         trigger_seconds: int = 10):
    """Stream topic messages directly into gold rows, restartable from the checkpoint."""
    stream = topic.read_stream(spark, max_per_batch=max_per_batch)
    write = _writer(paths, messages.curate_messages, ("partition", "offset"))
    return _run(stream, write, paths, available_now, trigger_seconds)


def _run(stream: DataFrame, write, paths: GoldStreamPaths, available_now: bool, trigger_seconds: int):
    query = start_batches(stream, write, paths.checkpoint, None if available_now else trigger_seconds)
    if not available_now:
        return query
    query.awaitTermination()
    return None


def read_stream_gold(spark: SparkSession, paths: GoldStreamPaths) -> DataFrame:
    """The streaming gold table as of its last committed batch."""
    return read_or_empty(spark, paths.gold, GOLD_SCHEMA).select(*GOLD_COLUMNS)
