"""Predict the probability that a new core sale is cancelled within the grace period."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dialmart.functions.dates import start_of_month
from dialmart.functions.sales import is_core
from dialmart.operators.scorecard import (
    fit_scorecard,
    with_target_encoding,
    with_probability,
)
from dialmart.plans.retention.lifecycle import read_lifecycle
from dialmart.rules import HOLDOUT_START
from dialmart.session import materialize
from dialmart.sources.warehouse import Warehouse

CATEGORICAL_FEATURES = ("css_product_id", "prod_lob", "term_months")


def early_cancellation_model(
    spark: SparkSession, source_dir: str, *, first: date = HOLDOUT_START, **options
) -> DataFrame:
    """Score early cancellation risk for core sales on or after `first`, using product, term and closing agent.

    To avoid data leakage, the model is trained only on sales whose grace period ended before
    `first`, so it sees no cancellations on or after that date.
    """
    warehouse = Warehouse(spark, source_dir, **options)
    grace_days = warehouse.rules.grace_days
    sale_cols = ("core_sales_id", "data_dt", "agent")
    label = (
        (col("days_active") <= grace_days)
        .eqNullSafe(True)
        .cast("int")
        .alias("cancelled_early")
    )
    features = [
        "handler",
        start_of_month("data_dt").alias("month"),
        *[col(name).cast("string") for name in CATEGORICAL_FEATURES],
    ]
    sales = materialize(
        read_lifecycle(warehouse).filter(is_core()).select(*sale_cols, label, *features)
    )
    is_training_row = col("data_dt") < first - timedelta(days=grace_days + 1)
    encoded = with_target_encoding(
        sales, "handler", "cancelled_early", is_training_row, prior_rows=50
    )
    scorecard = fit_scorecard(
        encoded.filter(is_training_row),
        [*CATEGORICAL_FEATURES, "habit"],
        "cancelled_early",
    )
    scored = with_probability(encoded.filter(col("data_dt") >= first), scorecard)
    return scored.select(*sale_cols, "cancelled_early", "probability")
