"""Predict the probability that a basket of core products includes an add-on."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from dialmart.functions.sales import basket_bucket, is_add_on, is_core
from dialmart.operators.scorecard import (
    fit_scorecard,
    with_target_encoding,
    with_probability,
)
from dialmart.plans.warehouse.activations import read_activations
from dialmart.rules import HOLDOUT_START
from dialmart.session import materialize
from dialmart.sources.warehouse import Warehouse

BASKET_KEYS = ("sold_ban", "data_dt", "agent")
FEATURES = ("first_product", "last_product", "portfolio", "size", "habit")

# Target encoding smoothing: at this many baskets, an agent's attach rate and the company's have equal weight.
_PRIOR_BASKETS = 20


def core_baskets(activations: DataFrame) -> DataFrame:
    """Return baskets containing a core product, with the `attached` label and features from core activations only."""
    core_product_id = when(is_core(), col("css_product_id"))
    return (
        activations.groupBy(*BASKET_KEYS, "month")
        .agg(
            (count_if(is_add_on()) > 0).cast("int").alias("attached"),
            F.min(core_product_id).cast("string").alias("first_product"),
            F.max(core_product_id).cast("string").alias("last_product"),
            F.min(when(is_core(), col("css_portfolio_id")))
            .cast("string")
            .alias("portfolio"),
            basket_bucket(count_if(is_core())).alias("size"),
        )
        .dropna(subset="first_product")
    )


def attach_propensity_model(
    spark: SparkSession, source_dir: str, *, first: date = HOLDOUT_START, **options
) -> DataFrame:
    """Predict add-on probability for core baskets on or after `first`, training on earlier baskets.

    A high-probability basket that is not `attached` is a missed opportunity.
    """
    baskets = materialize(
        core_baskets(read_activations(Warehouse(spark, source_dir, **options)))
    )
    encoded = with_target_encoding(
        baskets, "agent", "attached", col("data_dt") < first, _PRIOR_BASKETS
    )
    scorecard = fit_scorecard(
        encoded.filter(col("data_dt") < first), FEATURES, "attached"
    )
    scored = with_probability(encoded.filter(col("data_dt") >= first), scorecard)
    return scored.select(*BASKET_KEYS, "attached", "probability")
