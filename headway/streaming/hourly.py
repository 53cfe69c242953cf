"""Predictions and mean wait per hour and line, kept current from the message topic.

A topic delivers messages late and more than once.  The stream therefore remembers which
offsets it has seen: as ranges, so that a stretch without gaps takes one pair of numbers, in
blocks of ``BLOCK`` offsets, so that a busy topic partition is spread over many tasks.  What is
new is added to the hour of the message's own time, however late it comes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from headway.operators import messages
from headway.sources.topic import Topic
from headway.streaming.batches import Versions, start_batches

BLOCK = 1 << 14
TOTALS = "hour timestamp, line_name string, predictions bigint, sum_seconds bigint"
_MESSAGE = ("topic", "partition", "offset", "timestamp")
_HOUR_MICROS = 3_600_000_000


def is_seen(ranges: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which offsets lie in one of the sorted ranges, rows of (start, end)."""
    at = np.searchsorted(ranges[:, 0], offsets, side="right") - 1
    return (at >= 0) & (offsets < np.append(ranges[:, 1], 0)[at])


def add_offsets(ranges: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The ranges with further offsets; ranges that touch become one."""
    new = np.setdiff1d(offsets, offsets[is_seen(ranges, offsets)])
    every = np.concatenate([ranges, np.stack([new, new + 1], axis=1)])
    every = every[np.argsort(every[:, 0])]
    apart = every[1:, 0] != every[:-1, 1]
    return np.stack([every[np.append(True, apart), 0], every[np.append(apart, True), 1]], axis=1) if len(every) else every


def _first_deliveries(_key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    ranges = np.frombuffer(state.get[0] if state.exists else b"", np.int64).reshape(-1, 2)
    rows = pd.concat(frames)
    offsets = rows["offset"].to_numpy(np.int64)
    new = rows[~is_seen(ranges, offsets)].drop_duplicates(["offset", "element"])
    state.update((add_offsets(ranges, offsets).tobytes(),))
    yield new.loc[new["seconds"].notna(), ["hour", "line_name", "seconds"]]


def new_predictions(stream: DataFrame) -> DataFrame:
    """The predictions (hour, line_name, seconds) of messages whose topic, partition and offset are new.

    Messages without a prediction pass too, so that the ranges of seen offsets have no gaps.
    """
    records = messages.curate_messages(stream, keep=_MESSAGE, with_skipped=True)
    hour = F.timestamp_micros(F.floor(F.unix_micros("timestamp") / _HOUR_MICROS).cast("bigint") * _HOUR_MICROS)
    slim = records.select("topic", "partition", F.floor(F.col("offset") / BLOCK).alias("block"), "offset", "element",
                          hour.alias("hour"), "line_name", "seconds")
    return slim.groupBy("topic", "partition", "block").applyInPandasWithState(
        _first_deliveries, "hour timestamp, line_name string, seconds bigint", "seen binary", "append", GroupStateTimeout.NoTimeout)


def start_hourly_service(spark: SparkSession, topic: Topic, output: str, checkpoint: str,
                         trigger_seconds: int | None = None, max_per_batch: int | None = None):
    """Keep the totals below ``output`` current; returns the running query.

    Without ``trigger_seconds`` it takes what the topic holds now and ends.
    """
    totals = Versions(output)

    def add(batch: DataFrame, batch_id: int) -> None:
        new = batch.groupBy("hour", "line_name").agg(F.count("*").alias("predictions"), F.sum("seconds").alias("sum_seconds"))
        before = totals.read(spark, before=batch_id)
        every = new if before is None else new.unionByName(before)
        totals.save(every.groupBy("hour", "line_name").agg(F.sum("predictions").alias("predictions"), F.sum("sum_seconds").alias("sum_seconds")), batch_id)

    return start_batches(new_predictions(topic.read_stream(spark, max_per_batch)), add, checkpoint, trigger_seconds)


def hourly_service(spark: SparkSession, output: str) -> DataFrame:
    """Per UTC hour and line (null lines included): predictions and their unrounded mean wait in minutes."""
    totals = Versions(output).read(spark)
    totals = spark.createDataFrame([], TOTALS) if totals is None else totals
    return totals.select("hour", "line_name", "predictions",
                         (F.col("sum_seconds").cast("double") / F.col("predictions") / 60).alias("avg_minutes"))
