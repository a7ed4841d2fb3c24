"""Audits for business key collisions, double-credited sales and inconsistent agent IDs."""

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    length,
    lower,
    lpad,
    regexp_replace,
    struct,
    translate,
    when,
)

from dialmart.functions.sales import BUSINESS_KEY_COLUMNS, business_key
from dialmart.operators.joins import flag_matches, skew_join
from dialmart.rules import SYSTEM_AGENT
from dialmart.sources.feeds import ORDER_LINE_KEYS
from dialmart.sources.warehouse import Warehouse


def business_key_collisions(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """List the business keys that collide because their components are concatenated without a separator.

    Two sales with the same key differ if and only if a component differs in length. Lengths are
    cheap to aggregate, so distinct counts are computed only for the few colliding keys.
    """
    warehouse = Warehouse(spark, source_dir, **options)
    length_cols = [f"{name}_length" for name in BUSINESS_KEY_COLUMNS]
    keyed_sales = (
        warehouse.all_sales()
        .join(warehouse.product_file(), "css_product_id")
        .select(
            business_key("prod_name").alias("core_sales_id"),
            "sale_rec_id",
            "sold_ban",
            *[
                length(col(name).cast("string")).alias(f"{name}_length")
                for name in BUSINESS_KEY_COLUMNS
            ],
        )
    )
    length_spread = sum(
        F.max(length_col) - F.min(length_col) for length_col in length_cols
    )
    colliding_keys = (
        keyed_sales.groupBy("core_sales_id")
        .agg(length_spread.alias("spread"))
        .filter(col("spread") > 0)
    )
    return (
        skew_join(keyed_sales, colliding_keys, "core_sales_id", "semi")
        .groupBy("core_sales_id")
        .agg(
            count_distinct(*length_cols).alias("variants"),
            count_distinct("sale_rec_id").alias("records"),
            count_distinct("sold_ban").alias("accounts"),
        )
    )


def double_credit_audit(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """List order lines credited to multiple agents. The agent is part of the business key, so each one is paid."""
    sales = (
        Warehouse(spark, source_dir, **options)
        .current_sales()
        .select(
            *ORDER_LINE_KEYS,
            lower("orig_agent_id").alias("agent"),
            "sale_rec_id",
            "data_dt",
        )
        .dropna()
        .filter(col("order_id") != "")
    )
    shared_lines = (
        sales.groupBy(*ORDER_LINE_KEYS)
        .agg(count_distinct("agent").alias("agents"))
        .filter(col("agents") > 1)
    )
    return (
        skew_join(sales, shared_lines, ORDER_LINE_KEYS, "inner")
        .groupBy(*ORDER_LINE_KEYS, "agents")
        .agg(
            count_distinct("sale_rec_id").alias("records"),
            F.min(struct("data_dt", "agent")).agent.alias("first_agent"),
            F.min("data_dt").alias("first_day"),
            F.max("data_dt").alias("last_day"),
        )
    )


def agent_id_cleanup(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Map each raw agent ID in the sales data to a valid, normalised ID where possible."""
    warehouse = Warehouse(spark, source_dir, **options)
    raw_ids = warehouse.all_sales().select(
        explode(array("agent_id", "orig_agent_id")).alias("raw_id")
    )
    raw_id_counts = raw_ids.dropna().groupBy("raw_id").agg(count("*").alias("uses"))

    normalised_id = translate(
        regexp_replace("raw_id", r"[ \t\r\n-]", ""),
        string.ascii_lowercase,
        string.ascii_uppercase,
    )
    clean_id = when(normalised_id.rlike(r"^X?[0-9]{6}\z"), lpad(normalised_id, 7, "X"))
    status = (
        when(normalised_id == SYSTEM_AGENT, "system")
        .when(clean_id.isNull(), "invalid")
        .when(clean_id == col("raw_id"), "valid")
        .otherwise("repaired")
    )
    cleaned = raw_id_counts.withColumns(
        {"status": status, "clean_id": clean_id, "person": lower(clean_id)}
    )
    roster_ids = warehouse.source("agent_roster_scd").select(
        lower("agent_id").alias("person")
    )
    return flag_matches(cleaned, roster_ids, "person", "in_roster").drop("person")
