"""Page-level session metrics: entries, exits, dwell time and paths to purchase."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.frames import union_by_name
from clicktide.functions.clock import saturating_subtract
from clicktide.functions.measures import PAGE_VIEW, PURCHASE, is_action, sums
from clicktide.functions.text import filled
from clicktide.journeys.sessions import (
    RECORD_ORDER,
    SESSION,
    along_records,
    in_sessions,
    position,
)
from clicktide.operators.joins import join_lookup
from clicktide.operators.ranking import top_per_group
from clicktide.operators.running import RunningAggregate
from clicktide.operators.sessions import SESSION_GAP_MS
from clicktide.sources import tables
from clicktide.storage.scratch import materialize

# The relative rank error of a page's quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def count_entries_and_exits(records: DataFrame) -> DataFrame:
    """Count hits, sessions, entries, exits, bounces and converting entries per page."""
    session_pages = (
        in_sessions(records)
        .groupBy(*SESSION, "page")
        .agg(
            F.count("*").alias("hits"),
            F.min(position()).alias("first"),
            F.max(position()).alias("last"),
            F.count_if(is_action(PURCHASE)).alias("purchases"),
        )
    )
    session_pages = materialize(session_pages, "stays")
    sessions = session_pages.groupBy(*SESSION).agg(
        F.array(F.min_by("page", "first"), F.max_by("page", "last")).alias("ends"),
        (F.sum("hits") == 1).alias("bounced"),
        (F.sum("purchases") > 0).alias("bought"),
    )
    is_entry = F.col("end") == 0
    metric_conditions = {
        "entries": is_entry,
        "exits": ~is_entry,
        "bounces": is_entry & F.col("bounced"),
        "buying_entries": is_entry & F.col("bought"),
    }
    entry_exit_pages = sessions.select(
        "bounced", "bought", F.posexplode("ends").alias("end", "page")
    )
    return (
        union_by_name(session_pages.select("page", "hits"), entry_exit_pages)
        .groupBy("page")
        .agg(
            *sums(["hits"]),
            F.count("hits").alias("sessions"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in metric_conditions.items()
            ),
        )
        .withColumn("bounce_rate", F.try_divide("bounces", "entries"))
    )


def compute_dwell_times(records: DataFrame) -> DataFrame:
    """Compute approximate quantiles per page of the time from a view to its session's next hit."""
    with_next_hit = along_records(
        records.filter(filled("visitor")).select(
            "visitor", *RECORD_ORDER, "action", "page"
        ),
        ["visitor"],
        next_ms=RunningAggregate(
            F.min, F.col("event_ms"), backward=True, inclusive=False
        ),
    )
    dwell_ms = saturating_subtract("next_ms", "event_ms")
    quantiles = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}
    quantile_values = F.percentile_approx(
        dwell_ms, list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        with_next_hit.filter(
            is_action(PAGE_VIEW) & filled("page") & (dwell_ms <= SESSION_GAP_MS)
        )
        .groupBy("page")
        .agg(
            F.count("*").alias("samples"),
            *(
                quantile_values[index].alias(name)
                for index, name in enumerate(quantiles)
            ),
        )
    )


def count_purchase_paths(records: DataFrame, max_steps: int = 4) -> DataFrame:
    """Count sessions by the last `max_steps` pages visited before their first purchase.

    Consecutive hits on a page count as one step. A session that starts with a purchase has an
    empty path.
    """
    hits = in_sessions(records).select(*SESSION, *RECORD_ORDER, "action", "page")
    hits = materialize(hits, "hits")
    purchases = hits.filter(is_action(PURCHASE)).groupBy(*SESSION)
    converting_sessions = materialize(
        purchases.agg(F.min(position()).alias("purchase")), "buying"
    )

    session_hits = join_lookup(
        hits.filter(filled("page")), converting_sessions, SESSION, "inner"
    )
    steps = along_records(
        session_hits.filter(position() < F.col("purchase")).select(
            *SESSION, *RECORD_ORDER, "page"
        ),
        SESSION,
        previous=RunningAggregate(
            F.max, F.struct(*RECORD_ORDER, "page"), inclusive=False
        ),
    ).filter(~F.col("previous.page").eqNullSafe(F.col("page")))
    last_steps = top_per_group(
        steps, SESSION, list(map(F.desc, RECORD_ORDER)), max_steps
    )

    return (
        union_by_name(last_steps, converting_sessions.select(*SESSION))
        .groupBy(*SESSION)
        .agg(_concat_page_path().alias("path"))
        .groupBy("path")
        .agg(
            F.count("*").alias("sessions"),
            F.count_distinct("visitor").alias("visitors"),
        )
        .withColumn(
            "share", F.try_divide("sessions", F.lit(converting_sessions.count()))
        )
    )


def _concat_page_path() -> Column:
    sorted_steps = F.sort_array(F.collect_list(F.struct(*RECORD_ORDER, "page")))
    return F.array_join(sorted_steps["page"], ">")


def page_entry_exit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report entries, exits, bounces and converting entries for each page."""
    return count_entries_and_exits(tables.weblog_records(spark, data_dir))


def dwell_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the p50, p90 and p99 dwell time for each page."""
    return compute_dwell_times(tables.weblog_records(spark, data_dir))


def paths_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sequences of up to four pages that lead to a session's first purchase."""
    return count_purchase_paths(tables.weblog_records(spark, data_dir))
