"""CLI commands for streaming jobs."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from clicktide.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS, SECOND_MS, now_ms
from clicktide.ingest.stream import read_uningested_messages
from clicktide.models.next_page import score_clicks, train_next_page
from clicktide.models.online_conversion import OnlineConversionModel
from clicktide.plans.batch_layer import LOOK_BACK_MS
from clicktide.plans.recovery import recover_speed_layer
from clicktide.plans.serving import ServedActivity, store_counts_with_offsets
from clicktide.plans.speed_layer import start_speed_layer
from clicktide.sources.messages import MessageSource
from clicktide.storage.batch_views import VersionedOutput
from clicktide.storage.folders import Folder
from clicktide.storage.master import MasterDataset
from clicktide.streaming.brands import count_by_brand
from clicktide.streaming.closed_hours import close_hours
from clicktide.streaming.feed_health import monitor_feed
from clicktide.streaming.first_arrivals import drop_retries, find_new_visitors
from clicktide.streaming.idle_timeout import track_lives
from clicktide.streaming.job import ARRIVAL_TOLERANCE_MS, BATCH_INTERVAL_MS, StreamJob
from clicktide.streaming.leaders import keep_leaderboard, track_heavy_hitters
from clicktide.streaming.profiles import keep_profiles
from clicktide.streaming.sessions import build_sessions
from clicktide.streaming.spike_alerts import raise_spike_alerts, usual_levels
from clicktide.streaming.view_to_purchase import match_purchases

log = logging.getLogger(__name__)

KeyValuePairs = Sequence[tuple[str, str]]

INTERVAL_SECONDS = BATCH_INTERVAL_MS / SECOND_MS
SLACK_MINUTES = ARRIVAL_TOLERANCE_MS // MINUTE_MS
BATCH_VIEW_DIR = "batch_view"


def _start_spike_alerts(messages: DataFrame, job: StreamJob, master: DataFrame) -> None:
    raise_spike_alerts(messages, job, usual_levels(master, now_ms() // DAY_MS * DAY_MS))


def _predict_next_pages(messages: DataFrame, job: StreamJob, master: DataFrame) -> None:
    score_clicks(
        messages, job, job.pinned("model", lambda: train_next_page(master)).path
    )


# Job name -> (start function, option naming the table it requires besides the message stream).
STREAM_JOBS = {
    "brands": (count_by_brand, "products"),
    "cart-scores": (OnlineConversionModel, "dataset"),
    "closed-hours": (close_hours, None),
    "deduplicate": (drop_retries, None),
    "feed-health": (monitor_feed, None),
    "heavy-hitters": (track_heavy_hitters, None),
    "key-lives": (track_lives, None),
    "leaderboard": (keep_leaderboard, None),
    "new-visitors": (find_new_visitors, "dataset"),
    "next-pages": (_predict_next_pages, "dataset"),
    "profiles": (keep_profiles, "dataset"),
    "purchase-views": (match_purchases, None),
    "sessions": (build_sessions, None),
    "spike-alerts": (_start_spike_alerts, "dataset"),
}
# These jobs bootstrap from the master dataset, then read the stream from the dataset's end offsets.
STATEFUL_JOBS = ("cart-scores", "next-pages", "profiles")


def _build_message_source(
    source: str,
    topics: Sequence[str],
    options: KeyValuePairs,
    partitions: KeyValuePairs = (),
) -> MessageSource:
    partition_counts = {topic: int(count) for topic, count in partitions}
    return MessageSource(source, topics, dict(options), partition_counts)


@contextmanager
def _stream_job_context(
    spark: SparkSession,
    output: str,
    checkpoint: str,
    interval: float,
    once: bool,
    slack: int = SLACK_MINUTES,
) -> Iterator[StreamJob]:
    """Yield a job for starting streaming queries, and wait for them when the context exits."""
    interval_ms = round(interval * SECOND_MS)
    with StreamJob(spark, output, checkpoint, interval_ms, slack * MINUTE_MS) as job:
        yield job
        if once:
            job.drain()
        else:
            job.wait()


def speed(
    spark: SparkSession,
    *,
    source: str,
    output: str,
    checkpoint: str,
    dataset: str | None = None,
    topics: Sequence[str] = (),
    partitions: KeyValuePairs = (),
    source_options: KeyValuePairs = (),
    interval: float = INTERVAL_SECONDS,
    once: bool = False,
) -> None:
    """Run the speed layer: update the master dataset, running counts and visitor estimates."""
    with _stream_job_context(spark, output, checkpoint, interval, once) as job:
        start_speed_layer(
            _build_message_source(source, topics, source_options, partitions),
            job,
            dataset,
        )


def recover(
    spark: SparkSession,
    *,
    source: str,
    checkpoint: str,
    dataset: str,
    as_of: int | None = None,
    look_back: int = LOOK_BACK_MS // HOUR_MS,
    topics: Sequence[str] = (),
    partitions: KeyValuePairs = (),
    source_options: KeyValuePairs = (),
    interval: float = INTERVAL_SECONDS,
    once: bool = False,
) -> None:
    """Run a speed layer on a new checkpoint, restoring views from the dataset's lookback window."""
    message_source = _build_message_source(source, topics, source_options, partitions)
    master = MasterDataset.existing(Folder(spark, dataset))
    with _stream_job_context(spark, checkpoint, checkpoint, interval, once) as job:
        recover_speed_layer(message_source, job, master, as_of, look_back * HOUR_MS)


def serve(
    spark: SparkSession,
    *,
    source: str,
    output: str,
    checkpoint: str,
    dataset: str | None = None,
    topics: Sequence[str] = (),
    partitions: KeyValuePairs = (),
    source_options: KeyValuePairs = (),
    interval: float = INTERVAL_SECONDS,
    renew: float | None = None,
    once: bool = False,
) -> None:
    """Maintain served_activity: a batch view merged with the messages it does not yet cover.

    With --dataset, write a new batch view first and, with --renew, refresh it periodically.
    Otherwise, resume from the latest batch view.
    """
    if renew and not dataset:
        raise SystemExit("--renew needs --dataset")
    versions = VersionedOutput(Folder(spark, output) / BATCH_VIEW_DIR)
    master = MasterDataset.existing(Folder(spark, dataset)) if dataset else None
    if master:
        store_counts_with_offsets(master.read(), versions)
    with _stream_job_context(spark, output, checkpoint, interval, once) as job:
        serving_view = ServedActivity(
            _build_message_source(source, topics, source_options, partitions),
            job,
            versions,
        )
        while (
            renew and not once and job.wait(limit_seconds=renew * MINUTE_MS / SECOND_MS)
        ):
            with serving_view.handover(master.read()):
                log.info(
                    "a newer batch view takes over once its speed view has caught up"
                )


def stream(
    spark: SparkSession,
    job_name: str,
    *,
    source: str,
    output: str,
    checkpoint: str,
    dataset: str | None = None,
    products: str | None = None,
    topics: Sequence[str] = (),
    partitions: KeyValuePairs = (),
    source_options: KeyValuePairs = (),
    interval: float = INTERVAL_SECONDS,
    slack: int = SLACK_MINUTES,
    once: bool = False,
    show: int = 0,
) -> None:
    """Run one of the additional streaming jobs on the message stream.

    Messages that lag by more than --slack minutes are reported and saved to a table next to the
    output.
    """
    start_job, required_option = STREAM_JOBS[job_name]
    if (
        required_option
        and not {"dataset": dataset, "products": products}[required_option]
    ):
        raise SystemExit(f"the job {job_name} needs --{required_option}")
    message_source = _build_message_source(source, topics, source_options, partitions)
    master = (
        MasterDataset.existing(Folder(spark, dataset))
        if required_option == "dataset"
        else None
    )

    with _stream_job_context(spark, output, checkpoint, interval, once, slack) as job:
        resume_from_master = job_name in STATEFUL_JOBS
        messages = (
            read_uningested_messages(message_source, master, job)
            if resume_from_master
            else message_source.stream(spark)
        )
        if master:
            start_job(messages, job, master.read())
        elif required_option:
            start_job(
                messages,
                job,
                spark.read.parquet(products).select("product", "brand").distinct(),
            )
        else:
            start_job(messages, job)
    for query_name, late_rows in job.lagging.items():
        if late_rows.count:
            print(
                f"{query_name} lacks {late_rows.count} lagging rows, kept in {late_rows.table.folder.path}"
            )
    if show:
        for query_name in job.queries:
            spark.table(query_name).show(show, truncate=False)


COMMANDS = (speed, recover, serve, stream)
