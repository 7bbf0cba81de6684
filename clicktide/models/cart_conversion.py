"""Predict whether a cart converts to a purchase within a day."""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.clock import utc_ms
from clicktide.functions.measures import ADD_TO_CART, INTERNAL, PURCHASE, is_action
from clicktide.functions.text import filled
from clicktide.journeys.carts import CART_TTL_MS, match_cart_closing_events
from clicktide.journeys.sessions import RECORD_ORDER, along_records
from clicktide.models.classifier import train_classifier, with_probability
from clicktide.operators.running import RunningAggregate
from clicktide.sources import tables
from clicktide.storage.scratch import materialize, create_scratch_folder

# Pseudo-counts that smooth each entity's historical conversion rate towards a prior of 1/3.
PRIOR_CART_COUNTS = {"visitor": 3, "product": 12}
HASHED_FEATURES = 256


def _prior_action_count(action: str) -> RunningAggregate:
    return RunningAggregate(F.sum, is_action(action).cast("bigint"), inclusive=False)


def _history_features(entity: str) -> dict[str, Column]:
    """Build features from the earlier carts and purchases of a visitor or product."""
    carts = F.coalesce(f"{entity}_carts", F.lit(0))
    purchases = F.coalesce(f"{entity}_purchases", F.lit(0))
    prior = PRIOR_CART_COUNTS[entity]
    return {
        f"{entity}_rate": (purchases + prior / 3)
        / (F.greatest(carts, purchases) + prior),
        f"{entity}_evidence": carts / (carts + prior),
        f"{entity}_has_bought": (purchases > 0).cast("double"),
    }


def build_cart_examples(records: DataFrame) -> DataFrame:
    """Return one example per cart, with a `converted` label and a `features` vector.

    Features cover visitor and product purchase history and the traffic source. To avoid leakage,
    they use only the cart event and earlier records.
    """
    has_external_referrer = filled("referrer") & (F.col("referrer") != INTERNAL)
    is_cart_or_purchase = is_action(ADD_TO_CART, PURCHASE)
    by_visitor = along_records(
        records.filter(
            filled("visitor") & (is_cart_or_purchase | has_external_referrer)
        ).drop("page", "prev_page"),
        ["visitor"],
        visitor_carts=_prior_action_count(ADD_TO_CART),
        visitor_purchases=_prior_action_count(PURCHASE),
        touch=RunningAggregate(
            F.max, F.when(has_external_referrer, F.struct(*RECORD_ORDER, "referrer"))
        ),
    )
    by_product = along_records(
        materialize(
            by_visitor.filter(filled("product") & is_cart_or_purchase), "shopping"
        ),
        ["product"],
        product_carts=_prior_action_count(ADD_TO_CART),
        product_purchases=_prior_action_count(PURCHASE),
    )
    labels = match_cart_closing_events(records, [PURCHASE]).select(
        "record_id", F.col("closing").isNotNull().alias("converted")
    )
    feature_cols = _history_features("visitor") | _history_features("product")
    feature_cols["source"] = F.col("touch.referrer")
    carts = by_product.join(labels, "record_id").withColumns(feature_cols)
    hasher = FeatureHasher(
        inputCols=list(feature_cols), outputCol="features", numFeatures=HASHED_FEATURES
    )
    return hasher.transform(carts).select(*RECORD_ORDER, "converted", "features")


def train_and_score_carts(
    records: DataFrame, split_ms: int, model_path: str
) -> DataFrame:
    """Train on the records before `split_ms`, save the model, and score all later carts with it.

    Training excludes carts from the last day before the split, as they may convert after it.
    """
    examples = materialize(build_cart_examples(records), "carts")
    training_examples = examples.filter(F.col("event_ms") < split_ms - CART_TTL_MS)
    model = train_classifier(training_examples, "converted")
    if model is not None:
        model.save(model_path)
        model = LogisticRegressionModel.load(model_path)
    scored = with_probability(examples.filter(F.col("event_ms") >= split_ms), model)
    return scored.select("record_id", "converted", "probability")


def cart_conversion_model(
    spark: SparkSession, data_dir: str, split: str = "2025-02-25"
) -> DataFrame:
    """Return the label and predicted conversion probability of each cart from `split` onwards."""
    model_path = create_scratch_folder(spark, "cart_model").path
    return train_and_score_carts(
        tables.weblog_records(spark, data_dir), utc_ms(split), model_path
    )
