"""An online cart conversion model, trained incrementally on the message stream.

The log-odds of a purchase are a site-wide intercept plus a visitor weight and a product weight.
The model is a table of sums per feature, from which each weight is derived by one Newton step under
a Gaussian prior. Training only adds to these sums, so the model scales beyond a single machine and
each batch is applied exactly once, like any other upsert.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.frames import record, union_by_name
from clicktide.functions.clock import HOUR_MS, broker_ms, saturating_add, slot
from clicktide.functions.lines import parse_messages
from clicktide.functions.measures import ADD_TO_CART, PURCHASE, is_action, sums
from clicktide.functions.text import filled
from clicktide.journeys.carts import CART_TTL_MS, match_cart_closing_events
from clicktide.operators.joins import join_lookup_salted, collect_bounded
from clicktide.schemas import OFFSET_KEY
from clicktide.session import default_settings
from clicktide.sources import tables
from clicktide.storage.scratch import cached, materialize, scratch_scope
from clicktide.storage.stream_table import MAX_PARTS
from clicktide.streaming.bootstrap import bootstrap_from_master
from clicktide.streaming.job import StreamJob
from clicktide.streaming.replay import replay

CART_SCORES = "cart_scores"
FEATURES = ("visitor", "product")
SHOP = "shop"
PRIOR_PRECISION = 3.0
# The model is updated whenever broker time enters a new period of this length.
TRAINING_INTERVAL_MS = 6 * HOUR_MS
# Round scores for reproducibility: floating-point sums vary slightly with the number of tasks.
SCORE_DECIMAL_PLACES = 9
# Let Spark coalesce a batch's small cached DataFrames, regardless of the shuffle partition count.
SMALL_CACHE_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}

MODEL_KEY = ("feature", "value")
MODEL_SCHEMA = "feature string, value string, evidence double, precision double"
HIT_SCHEMA = "visitor string, product string, event_ms bigint"
SCORE_SCHEMA = (
    f"topic string, kafka_partition bigint, msg_offset bigint, {HIT_SCHEMA}, broker_ms bigint, "
    "lesson bigint, batch_id bigint, probability double"
)


def _merge_model_updates(model: DataFrame) -> DataFrame:
    return model.groupBy(*MODEL_KEY).agg(*sums(["evidence", "precision"]))


def _max_broker_time(arrivals: DataFrame) -> DataFrame:
    return arrivals.agg(F.max("broker_ms").alias("broker_ms"))


def _label_carts_from_hits(hits: DataFrame, *id_cols: str) -> DataFrame:
    """Return the carts in `hits` labelled with `converted`. Purchases sort last on time ties."""
    ordered = hits.withColumn("record_id", F.struct(is_action(PURCHASE), *id_cols))
    carts = match_cart_closing_events(ordered, [PURCHASE])
    return carts.withColumn("converted", F.col("closing").isNotNull())


def _label_carts(carts: DataFrame, purchases: DataFrame) -> DataFrame:
    """Add `converted`: whether a purchase followed the cart within a day, in event time."""
    purchase_hits = purchases.select(
        *FEATURES, "event_ms", F.lit(PURCHASE).alias("action")
    ).distinct()
    hits = union_by_name(carts.withColumn("action", F.lit(ADD_TO_CART)), purchase_hits)
    return _label_carts_from_hits(hits, *OFFSET_KEY).select(*carts.columns, "converted")


def _explode_feature_keys() -> Column:
    """Explode a cart into model keys: one row for the intercept and one per feature."""
    feature_keys = (record(feature=name, value=F.col(name)) for name in FEATURES)
    return F.inline(F.array(record(feature=SHOP, value=""), *feature_keys))


def _model_keys(carts: DataFrame) -> DataFrame:
    """Return the distinct model keys needed to score `carts`."""
    return carts.select(_explode_feature_keys()).distinct()


def _weight(feature: str) -> Column:
    """Return a feature's contribution to the log-odds, or zero if it has no model row yet.

    The intercept (`SHOP`) row stores the purchase count as `evidence` and cart count as `precision`.
    """
    if feature == SHOP:
        weight = F.expr("ln((evidence + 1) / (precision - evidence + 1))")
    else:
        weight = F.col("evidence") / (F.col("precision") + PRIOR_PRECISION)
    return F.zeroifnull(F.max(F.when(F.col("feature") == feature, weight)))


def _predict(carts: DataFrame, model: DataFrame) -> DataFrame:
    """Add feature weights and the predicted `probability` to `carts`, which must be distinct."""
    terms = (SHOP, *FEATURES)
    log_odds = sum(F.col(f"{name}_weight") for name in terms)
    return (
        join_lookup_salted(
            carts.select("*", _explode_feature_keys()),
            model,
            MODEL_KEY,
            spread_by=OFFSET_KEY,
        )
        .groupBy(*carts.columns)
        .agg(*(_weight(name).alias(f"{name}_weight") for name in terms))
        .withColumn(
            "probability", F.round(1 / (1 + F.exp(-log_odds)), SCORE_DECIMAL_PLACES)
        )
    )


def _compute_model_updates(predictions: DataFrame, carts: Column) -> DataFrame:
    """Compute additive model updates from labelled predictions, weighted by the `carts` count."""
    label = F.col("converted").cast("double")
    probability = F.col("probability")
    gradient = carts * (label - probability)
    curvature = carts * probability * (1 - probability)
    updates = [F.struct(F.lit(SHOP), F.lit(""), carts * label, carts)] + [
        F.struct(
            F.lit(name), name, gradient + curvature * F.col(f"{name}_weight"), curvature
        )
        for name in FEATURES
    ]
    update_array = F.array(
        *(update.cast(f"struct<{MODEL_SCHEMA}>") for update in updates)
    )
    return _merge_model_updates(predictions.select(F.inline(update_array)))


def initial_model(master: DataFrame) -> DataFrame:
    """Train the initial model on the master dataset's carts, which have only hourly timestamps."""
    hits = master.groupBy(
        *FEATURES, "action", F.col("timestamp_hour").alias("event_ms")
    ).count()
    carts = materialize(
        _label_carts_from_hits(hits).select(*FEATURES, "converted", "count"), "carts"
    )
    converted_count, cart_count = carts.agg(
        F.expr("sum(count) FILTER (WHERE converted)"), F.sum("count")
    ).first()
    base_rate = ((converted_count or 0) + 1) / ((cart_count or 0) + 2)
    zero_weights = {f"{feature}_weight": F.lit(0.0) for feature in FEATURES}
    return _compute_model_updates(
        carts.withColumns(zero_weights | {"probability": F.lit(base_rate)}),
        F.col("count"),
    )


class OnlineConversionModel:
    """Score carts into `cart_scores` on arrival, and train on them after their conversion window.

    Training waits for the full one-day window, even for carts that convert immediately, so that
    early purchases do not bias the model. Carts are partitioned by `lesson`, the training period
    that will consume them, so the job needs no watermark: a cart that arrives after its window is
    assigned to the next period. A purchase that arrives after its cart was used for training is
    reflected in `results`, but does not update the model.
    """

    def __init__(self, messages: DataFrame, job: StreamJob, master: DataFrame):
        self.model = job.table(
            "conversion_model", MODEL_SCHEMA, _merge_model_updates, bucket_by=MODEL_KEY
        )
        self.scores = job.table(CART_SCORES, SCORE_SCHEMA, split_by="lesson").publish(
            CART_SCORES
        )
        self.purchases = job.table(
            "purchases", f"{HIT_SCHEMA}, period bigint", split_by="period"
        )
        self.clock = job.table("broker_clock", "broker_ms bigint", _max_broker_time)

        new_messages = bootstrap_from_master(
            messages, job, master, self.model, initial_model
        )
        job.start(
            CART_SCORES,
            new_messages.select(*OFFSET_KEY, broker_ms(), "msg_value"),
            self._advance,
        )

    def _advance(self, batch: DataFrame, batch_id: int) -> None:
        first_ms, last_ms = batch.agg(F.min("broker_ms"), F.max("broker_ms")).first()
        if last_ms is None:
            return
        (previous_ms,) = self.clock.read(before=batch_id).first()
        previous_ms = last_ms if previous_ms is None else previous_ms
        due_periods = range(
            previous_ms // TRAINING_INTERVAL_MS,
            max(previous_ms, last_ms) // TRAINING_INTERVAL_MS,
        )

        carts_and_purchases = parse_messages(batch).filter(
            filled(*FEATURES) & is_action(ADD_TO_CART, PURCHASE)
        )
        hits = carts_and_purchases.select(
            *OFFSET_KEY, *FEATURES, "event_ms", "broker_ms", "action"
        )
        with cached(hits), scratch_scope():
            purchases = hits.filter(is_action(PURCHASE)).select(
                *FEATURES, "event_ms", _training_period()
            )
            self.purchases.write(purchases, batch_id)
            if due_periods:
                self._learn(due_periods, batch_id)
            carts = hits.filter(is_action(ADD_TO_CART)).drop("action").distinct()
            already_scored = self.scores.read(before=batch_id).filter(
                (F.col("lesson") >= first_ms // TRAINING_INTERVAL_MS)
                & (F.col("broker_ms") >= first_ms)
            )
            self._score(
                carts.join(already_scored, list(OFFSET_KEY), "left_anti"),
                due_periods.stop,
                batch_id,
            )
        clock_update = batch.sparkSession.range(
            last_ms, last_ms + 1, numPartitions=1
        ).toDF("broker_ms")
        self.clock.write(clock_update, batch_id)

    def _learn(self, training_periods: range, batch_id: int) -> None:
        carts = self.scores.read().filter(
            F.col("lesson").between(training_periods[0], training_periods[-1])
        )
        carts = carts.select(*OFFSET_KEY, *FEATURES, "event_ms")
        cart_periods = collect_bounded(
            carts.select(_training_period()).distinct(), MAX_PARTS, "periods"
        )
        if not cart_periods:
            return
        period_offsets = range(CART_TTL_MS // TRAINING_INTERVAL_MS + 1)
        purchase_periods = sorted(
            {period + offset for (period,) in cart_periods for offset in period_offsets}
        )
        purchases = self.purchases.read().filter(F.col("period").isin(purchase_periods))
        model = self.model.read(before=batch_id, keys=_model_keys(carts))
        with cached(_label_carts(carts, purchases)) as labelled:
            self.model.write(
                _compute_model_updates(_predict(labelled, model), carts=F.lit(1)),
                batch_id,
            )

    def _score(self, carts: DataFrame, next_period: int, batch_id: int) -> None:
        training_period = F.greatest(
            slot(saturating_add("event_ms", CART_TTL_MS), TRAINING_INTERVAL_MS),
            F.lit(next_period),
        )
        metadata_cols = {
            "lesson": training_period,
            "batch_id": F.lit(batch_id).cast("bigint"),
        }
        with cached(carts):
            scored = _predict(
                carts, self.model.read(keys=_model_keys(carts))
            ).withColumns(metadata_cols)
            self.scores.write(scored.select(*self.scores.schema.names), batch_id)

    def results(self) -> DataFrame:
        """Return each cart's score and `converted` label (null until its conversion window ends)."""
        (now_ms,) = self.clock.read().first()
        is_window_closed = saturating_add("event_ms", CART_TTL_MS) <= F.lit(now_ms)
        return _label_carts(self.scores.read(), self.purchases.read()).select(
            *OFFSET_KEY,
            *FEATURES,
            "batch_id",
            "probability",
            F.when(is_window_closed, F.col("converted")).alias("converted"),
        )


def _training_period() -> Column:
    return slot("event_ms", TRAINING_INTERVAL_MS).alias("period")


def online_conversion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the retained messages and return each new cart's score on arrival and its outcome."""
    master = tables.master_activity(spark, data_dir)
    messages = tables.weblog_messages(spark, data_dir)
    with default_settings(spark, SMALL_CACHE_SETTINGS):
        return replay(
            messages,
            OnlineConversionModel,
            batch_ms=TRAINING_INTERVAL_MS,
            master=master,
        ).results()
