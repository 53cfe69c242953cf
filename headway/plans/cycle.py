"""Cycles from polled responses to gold: one over given responses, repeated ones that
carry only what is new, and all stages running together as chained streaming queries.

A cycle runs its stages in order and starts a stage only after the previous
one succeeded: publish the ingested records to the topic, land the topic in
bronze, bring gold up to date, then report gold's row count and a
preview.  Any failure stops the cycle with the stage's exception.
"""

from __future__ import annotations

import threading
import time
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from headway.operators import feed, metrics
from headway.plans.stages import CurationResult, rebuild_gold
from headway.schemas import BRONZE_SCHEMA, FEED_SCHEMA, GOLD_SCHEMA, TOPIC_SCHEMA
from headway.session import fresh_folder
from headway.sources.feed import DEFAULT_TIMEOUT_SECONDS, STREAM_ROUND, poll_feed, stream_feed
from headway.sources.tables import batch_numbers, read_or_empty, read_table, stream_source_path, table_path, write_once
from headway.sources.topic import PUBLISH_BATCH, Topic
from headway.streaming import gold as gold_stream
from headway.streaming import landing, live
from headway.streaming.batches import start_batches

# Seconds between the starts of two cycles.
CYCLE_SECONDS = 120


@dataclass
class CycleReport:
    gold_path: str
    gold_rows: int
    preview: list


def run_cycle(spark: SparkSession, responses: DataFrame, topic: Topic, paths: landing.LandingPaths,
              gold_path: str, gold_quarantine: str, max_errors: int = landing.DEFAULT_MAX_ERRORS) -> CycleReport:
    """Publish, land, curate and report, in that order."""
    topic.publish(feed.ingest_feed(responses))
    landing.land_bronze(spark, topic, paths, max_errors=max_errors)
    result: CurationResult = rebuild_gold(landing.read_bronze(spark, paths), gold_path, gold_quarantine)
    gold = spark.read.parquet(gold_path)
    return CycleReport(gold_path, result.gold_rows, metrics.preview(gold).collect())


def run_every(cycle: Callable[[], object], interval_seconds: int = CYCLE_SECONDS,
              cycles: int | None = None) -> None:
    """Run ``cycle`` every ``interval_seconds``; a failing cycle stops the loop.

    A cycle that runs longer than the interval delays the next start instead of
    overlapping it.
    """
    done = 0
    while cycles is None or done < cycles:
        started = time.monotonic()
        cycle()
        done += 1
        if cycles is not None and done >= cycles:
            break
        time.sleep(max(0.0, interval_seconds - (time.monotonic() - started)))


def scheduled_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One cycle over the polled responses into a fresh topic, bronze and gold."""
    out = fresh_folder(spark, "cycle")
    topic = Topic("arrivals_raw", log_path=f"{out}/topic")
    report = run_cycle(spark, read_table(spark, tables_dir, "feed_responses"), topic,
                       landing.LandingPaths.below(out), f"{out}/gold", f"{out}/gold_quarantine")
    return spark.read.parquet(report.gold_path)


CYCLE = "cycle"


@dataclass
class PollingReport:
    """One polling cycle: its new responses, the messages they gave, and gold after it."""

    cycle: int
    responses: int
    published: int
    gold_rows: int
    preview: list


def _identified(topic: Topic | None, folder: str) -> Topic:
    """The topic of a cycle, by default a log below ``folder``; on Kafka, which may repeat messages, they carry ids."""
    topic = topic or Topic("arrivals_raw", log_path=f"{folder}/topic")
    return replace(topic, has_ids=topic.has_ids or topic.is_kafka)


def polling_cycle(spark: SparkSession, offered: DataFrame, folder: str, topic: Topic | None = None,
                  max_errors: int = landing.DEFAULT_MAX_ERRORS) -> PollingReport:
    """Carry the responses that no earlier cycle has handled through topic and bronze to gold.

    ``offered`` may hold any responses, old ones too.  Below ``folder``, each cycle has the
    responses that it handles as ``responses/cycle=N``, the ledger that later cycles compare
    with, and the unusable ones with their reason as ``rejected_responses/cycle=N``.  Every stage adds to
    its table only what is new.  A cycle that broke off is done over under its number,
    with the same responses, and repeats nothing that a stage had finished.
    """
    topic = _identified(topic, folder)
    ledger, done = f"{folder}/responses", f"{folder}/finished_cycles"
    cycle = max(batch_numbers(spark, done, CYCLE), default=0) + 1
    own = f"/{CYCLE}={cycle}"
    handled = read_or_empty(spark, ledger, FEED_SCHEMA).select("response_id")
    write_once(offered.select(FEED_SCHEMA.names).join(handled, "response_id", "left_anti").dropDuplicates(["response_id"]), ledger + own)
    new = spark.read.parquet(ledger + own)
    write_once(feed.rejected_responses(new), f"{folder}/rejected_responses{own}")
    topic.publish(feed.identified_messages(new), batch_id=cycle)
    landing.land_bronze(spark, topic, landing.LandingPaths.below(folder), max_errors=max_errors)
    paths = gold_stream.GoldStreamPaths.below(folder)
    gold_stream.refresh_gold(spark, landing.LandingPaths.below(folder).bronze, paths)
    gold = gold_stream.read_stream_gold(spark, paths)
    responses, published = feed.producer_run_counts(new).agg(F.count("*"), F.coalesce(F.sum("sent"), F.lit(0))).first()
    report = PollingReport(cycle, responses, published, gold.count(), metrics.preview(gold).collect())
    figures = spark.createDataFrame([(report.responses, report.published, report.gold_rows)], "responses bigint, published bigint, gold_rows bigint")
    write_once(figures, done + own)
    return report


def finished_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Each finished polling cycle below ``folder``: cycle, responses, published, gold_rows."""
    figures = read_or_empty(spark, f"{folder}/finished_cycles", "responses bigint, published bigint, gold_rows bigint, cycle int")
    return figures.select(F.col(CYCLE).cast("int"), "responses", "published", "gold_rows")


def poll_and_carry(spark: SparkSession, urls: list[str], folder: str, timeout: float = DEFAULT_TIMEOUT_SECONDS) -> PollingReport:
    """One live cycle: request every address once, then carry all polls not yet handled to gold.

    Polls of a cycle that failed are taken up by the next one.  ``run_every`` repeats it.
    """
    poll_feed(spark, urls, f"{folder}/polls", timeout=timeout)
    return polling_cycle(spark, spark.read.parquet(f"{folder}/polls"), folder)


@dataclass
class RunningCycle:
    """The cycle as chained streaming queries, each reading the table the previous one writes:
    (feed polls →) responses → topic → bronze → gold → live figures."""

    folder: str
    publishing: StreamingQuery
    landing: StreamingQuery
    gold: StreamingQuery
    live: StreamingQuery
    feed: StreamingQuery | None = None

    @property
    def queries(self) -> list[StreamingQuery]:
        return [q for q in (self.feed, self.publishing, self.landing, self.gold, self.live) if q is not None]

    def process_all_available(self, timeout_seconds: float | None = None) -> None:
        """Wait until every stage has processed what its input holds, in order.

        Raises ``TimeoutError`` when that takes longer than ``timeout_seconds``.
        """
        finished = threading.Event()
        errors: list[BaseException] = []

        def wait_for_stages() -> None:
            try:
                for query in self.queries:
                    query.processAllAvailable()
            except BaseException as error:
                errors.append(error)
            finally:
                finished.set()

        threading.Thread(target=wait_for_stages, daemon=True).start()
        if not finished.wait(timeout_seconds):
            raise TimeoutError(f"the cycle did not catch up within {timeout_seconds} s")
        if errors:
            raise errors[0]

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


def _seed(spark: SparkSession, path: str, schema: StructType, folder: str) -> None:
    """Create an empty table at ``path`` (in one batch folder) unless one is there,
    so a stream reading it can start before the stage writing it has run."""
    if not read_or_empty(spark, path, schema).inputFiles():
        write_once(spark.createDataFrame([], schema), f"{path}/{folder}")


def start_publishing(spark: SparkSession, responses_path: str, topic: Topic, folder: str, trigger_seconds: int = 10) -> StreamingQuery:
    """Publish the records of every response that is added to a table; keep unusable ones aside with their reason."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        write_once(feed.rejected_responses(batch), f"{folder}/rejected_responses/{PUBLISH_BATCH}={batch_id}")
        topic.publish(feed.identified_messages(batch), batch_id=batch_id)

    responses = spark.readStream.schema(FEED_SCHEMA).parquet(stream_source_path(responses_path, spark))
    return start_batches(responses, publish, f"{folder}/checkpoints/publishing", trigger_seconds)


def start_response_streams(spark: SparkSession, responses_path: str, folder: str, topic: Topic | None = None,
                           trigger_seconds: int = 10, refresh_seconds: int = live.DEFAULT_REFRESH_SECONDS) -> RunningCycle:
    """Carry the responses of a growing table to live station figures, all stages running together.

    Every ``trigger_seconds`` the stages look for new input: publishing to ``topic`` (by
    default a log below ``folder``), landing in bronze, curating into gold; the figures
    refresh every ``refresh_seconds``.  Every stage keeps its own checkpoint
    below ``folder`` and names what it writes after its batch, so stages may be stopped, started and
    made to repeat their last batch without any row counting twice.  Kafka may repeat messages;
    there the landing tells them by their ids.
    """
    topic = _identified(topic, folder)
    land_paths = landing.LandingPaths.below(folder)
    gold_paths = gold_stream.GoldStreamPaths.below(folder)
    if not topic.is_kafka:
        _seed(spark, topic.log_path, TOPIC_SCHEMA, f"{PUBLISH_BATCH}=-1")
    _seed(spark, land_paths.bronze, BRONZE_SCHEMA, f"{landing.BATCH_FOLDER}=-1")
    _seed(spark, gold_paths.gold, GOLD_SCHEMA, f"{gold_stream.BATCH_FOLDER}=-1")
    return RunningCycle(
        folder,
        start_publishing(spark, responses_path, topic, folder, trigger_seconds),
        landing.start_landing(spark, topic, land_paths, trigger_seconds=trigger_seconds),
        gold_stream.refresh_gold(spark, land_paths.bronze, gold_paths, available_now=False, trigger_seconds=trigger_seconds),
        live.start_live_figures(spark, gold_paths.gold, f"{folder}/figures", f"{folder}/checkpoints/live", refresh_seconds=refresh_seconds))


def start_cycle_streams(spark: SparkSession, urls: list[str], folder: str,
                        poll_seconds: int = CYCLE_SECONDS, trigger_seconds: int = 10,
                        refresh_seconds: int = live.DEFAULT_REFRESH_SECONDS, topic: Topic | None = None) -> RunningCycle:
    """Run the whole cycle continuously with Spark's triggers as the schedule.

    Polls every URL once each ``poll_seconds``, stores the responses, and carries
    them on as :func:`start_response_streams` does.
    """
    responses = f"{folder}/feed_responses"
    _seed(spark, responses, FEED_SCHEMA, f"{STREAM_ROUND}=-1")
    polls = stream_feed(spark, urls, responses, f"{folder}/checkpoints/feed", interval_seconds=poll_seconds, trigger_seconds=trigger_seconds)
    running = start_response_streams(spark, responses, folder, topic, trigger_seconds, refresh_seconds)
    return replace(running, feed=polls)


def continuous_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, sum and minimum of waits per station, carried from the polled responses by streams alone."""
    out = fresh_folder(spark, "continuous-cycle")
    running = start_response_streams(spark, table_path(tables_dir, "feed_responses"), out, trigger_seconds=1, refresh_seconds=live.MIN_REFRESH_SECONDS)
    try:
        running.process_all_available()
    finally:
        running.stop()
    return live.latest_snapshot(spark, f"{out}/figures", live.STATION_STATS)
