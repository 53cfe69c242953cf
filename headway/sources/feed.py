"""The arrivals feed as a Spark data source: one HTTP poll per URL, on the executors.

Each URL becomes one input partition, so polls of many lines run in parallel
on the cluster.  A poll that gets an HTTP error response is recorded with its
status and body, and one that gets no response at all (timeout, refused
connection) with a null status, unless ``fail_on_error`` is set, which fails the
job instead.  A retried task polls again and
may get a newer answer, so :func:`poll_feed` stores the responses before any
later stage reads them.
"""

from __future__ import annotations

import datetime as dt
import json
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from headway.schemas import FEED_SCHEMA
from headway.sources.tables import batch_numbers, write_once

SOURCE_NAME = "arrivals_feed"
FEED_POLL_SCHEMA = "url string, fetched_at timestamp, http_status int, body string"
# Polls also carry an id: the URL's position in the list and, in a stream, the
# number of the poll interval in the bits above POSITION_BITS.
FEED_STREAM_SCHEMA = FEED_POLL_SCHEMA + ", response_id bigint"
DEFAULT_TIMEOUT_SECONDS = 10
DEFAULT_INTERVAL_SECONDS = 120
POSITION_BITS = 31
# Folders of the response table: one for each round of a batch job, or of a stream.
POLL_ROUND, STREAM_ROUND = "poll_round", "poll_batch"


class FeedSource(DataSource):
    """``spark.read.format("arrivals_feed").option("urls", '["u1", "u2"]')``, a JSON list;
    options ``timeout`` (seconds, default 10) and ``fail_on_error`` (default false)."""

    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self) -> str:
        return FEED_STREAM_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return FeedReader(self.options)

    def streamReader(self, schema) -> DataSourceStreamReader:
        return FeedStreamReader(self.options)


class FeedReader(DataSourceReader):
    def __init__(self, options):
        self.urls = json.loads(options.get("urls", "[]"))
        self.timeout = float(options.get("timeout", DEFAULT_TIMEOUT_SECONDS))
        self.fail_on_error = str(options.get("fail_on_error", "false")).lower() == "true"

    def partitions(self):
        return [InputPartition(poll) for poll in enumerate(self.urls)]

    def read(self, partition):
        index, url = partition.value
        yield (*fetch(url, self.timeout, self.fail_on_error), index)


def fetch(url: str, timeout: float, fail_on_error: bool) -> tuple:
    """One poll of one URL: (url, fetched_at, http_status, body).

    Runs on an executor.  An HTTP error response gives its status and
    body, no response at all null for both, unless ``fail_on_error`` is set.
    """
    import http.client
    import urllib.error
    import urllib.request

    status, body = None, None
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            raw = response.read()
            code = response.getcode()
            status = 200 if code is None else int(code)
            body = raw.decode("utf-8", errors="replace")
    except urllib.error.HTTPError as error:
        if fail_on_error:
            raise
        status, body = int(error.code), error.read().decode("utf-8", errors="replace")
    except (urllib.error.URLError, http.client.HTTPException, TimeoutError, OSError):
        if fail_on_error:
            raise
    return (url, dt.datetime.now(dt.timezone.utc), status, body)


class FeedStreamReader(DataSourceStreamReader):
    """Polls every URL once per interval of wall-clock time.

    The offset is the number of the current interval since the epoch, so a
    trigger that finds a new interval plans one partition per URL and a trigger
    within the same interval plans nothing; a restarted query continues from
    its checkpointed interval.  A feed cannot be replayed, so the answers are
    what the committed attempt fetched.
    """

    def __init__(self, options):
        reader = FeedReader(options)
        self.urls, self.timeout, self.fail_on_error = reader.urls, reader.timeout, reader.fail_on_error
        self.interval = float(options.get("interval", DEFAULT_INTERVAL_SECONDS))

    def _current(self) -> int:
        return int(time.time() // self.interval)

    def initialOffset(self) -> dict:
        return {"poll": 0}  # before any interval, however long the query takes to start

    def latestOffset(self) -> dict:
        return {"poll": self._current()}

    def partitions(self, start: dict, end: dict):
        if end["poll"] <= start["poll"]:
            return []
        return [InputPartition((url, end["poll"], i)) for i, url in enumerate(self.urls)]

    def read(self, partition):
        url, poll, index = partition.value
        yield (*fetch(url, self.timeout, self.fail_on_error), (poll << POSITION_BITS) + index)

    def commit(self, end: dict) -> None:
        return None


def register(spark: SparkSession) -> None:
    spark.dataSource.register(FeedSource)


def read_feed(spark: SparkSession, urls: Sequence[str], timeout: float = DEFAULT_TIMEOUT_SECONDS,
              fail_on_error: bool = False) -> DataFrame:
    """One row per URL: url, fetched_at, http_status and body, polled on the executors."""
    return _polls(spark, urls, timeout, fail_on_error).drop("response_id")


def _polls(spark: SparkSession, urls: Sequence[str], timeout: float, fail_on_error: bool) -> DataFrame:
    register(spark)
    return (spark.read.format(SOURCE_NAME).option("urls", json.dumps(list(urls))).option("timeout", str(timeout))
            .option("fail_on_error", str(fail_on_error).lower()).load())


def poll_feed(spark: SparkSession, urls: Sequence[str], responses_path: str,
              timeout: float = DEFAULT_TIMEOUT_SECONDS, fail_on_error: bool = False) -> DataFrame:
    """Poll every URL once and add the responses to the stored response table.

    Each round has a folder of its own and ids that go on from the round before, the only
    one that is read.  The responses are written before being returned, so every later stage reads
    the same answers.  Returns the stored rows of this round.
    """
    if not urls:
        return spark.createDataFrame([], FEED_SCHEMA)
    number = max(batch_numbers(spark, responses_path, POLL_ROUND), default=-1) + 1
    start = 0 if number == 0 else 1 + spark.read.parquet(f"{responses_path}/{POLL_ROUND}={number - 1}").agg(F.max("response_id")).first()[0]
    polled = _polls(spark, urls, timeout, fail_on_error)
    folder = f"{responses_path}/{POLL_ROUND}={number}"
    write_once(polled.select((F.lit(start) + F.col("response_id")).cast("bigint").alias("response_id"),
                             "url", "fetched_at", "http_status", "body"), folder)
    return spark.read.parquet(folder)


def stream_feed(spark: SparkSession, urls: Sequence[str], responses_path: str, checkpoint: str,
                interval_seconds: float = DEFAULT_INTERVAL_SECONDS, timeout: float = DEFAULT_TIMEOUT_SECONDS,
                available_now: bool = False, trigger_seconds: int = 10):
    """Poll every URL once per interval and store the responses, as a stream.

    The trigger fires every ``trigger_seconds`` and finds a new poll once per
    ``interval_seconds`` of wall-clock time, so the schedule is Spark's; each
    batch's responses go to a folder named after the batch id, and a retried batch
    keeps those it has stored.  With ``available_now`` one round of polls is taken (if
    the interval is new since the last run) and the query stops; otherwise the
    running query is returned.
    """
    register(spark)
    stream = (spark.readStream.format(SOURCE_NAME).option("urls", json.dumps(list(urls)))
              .option("timeout", str(timeout)).option("interval", str(interval_seconds)).load())

    def store(batch: DataFrame, batch_id: int) -> None:
        write_once(batch.select("response_id", "url", "fetched_at", "http_status", "body"),
                   f"{responses_path}/{STREAM_ROUND}={batch_id}")

    writer = stream.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return None
    return writer.trigger(processingTime=f"{min(trigger_seconds, max(1, int(interval_seconds)))} seconds").start()
