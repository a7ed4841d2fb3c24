"""Next-product recommendations based on product co-ownership.

A candidate's score for an account is the sum, over the account's products, of the share of each
product's owners who also own the candidate. Accounts with the same products form one *portfolio*,
which is counted and scored once. The co-occurrence matrix is sparse: only co-owned pairs become rows.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    desc,
    explode,
    floor,
    lit,
    posexplode,
    rint,
    row_number,
    sequence,
    size,
    sort_array,
)

from dialmart.functions.measures import ratio
from dialmart.operators.joins import skew_join
from dialmart.operators.rows import top_n_per_key
from dialmart.plans.warehouse.activations import read_activations
from dialmart.rules import HOLDOUT_START
from dialmart.session import materialize, get_shuffle_partitions
from dialmart.sources.warehouse import Warehouse

# Products per portfolio slice. Slicing avoids skew by spreading a large (e.g. dealer) portfolio's pairs across tasks.
_SLICE_SIZE = 32


def count_co_owners(portfolios: DataFrame) -> DataFrame:
    """Count the `accounts` that own both `held` and `offer`; a self-pair gives the product's owner count."""
    slice_starts = explode(sequence(lit(1), size("owned"), lit(_SLICE_SIZE)))
    slices = portfolios.withColumn("start", slice_starts).repartition(
        get_shuffle_partitions(portfolios.sparkSession)
    )
    holdings = slices.withColumn(
        "held", explode(F.slice("owned", "start", _SLICE_SIZE))
    )
    pairs = holdings.withColumn("offer", explode("owned"))
    return pairs.groupBy("held", "offer").agg(F.sum("accounts").alias("accounts"))


def recommend_products(
    portfolios: DataFrame, co_owners: DataFrame, count: int
) -> DataFrame:
    """Return the top `count` products each portfolio lacks, among products with at least one owner.

    Ties are broken by highest owner count, then lowest product ID. Best sellers are therefore added as
    fallback candidates with a score of 0, enough to provide `count` products that the portfolio lacks.
    """
    owner_counts = co_owners.filter(col("held") == col("offer")).select(
        "offer", col("accounts").alias("owners")
    )
    ranking = materialize(
        owner_counts.withColumn(
            "rank", row_number().over(Window.orderBy(desc("owners"), "offer"))
        )
    )
    shares = skew_join(
        co_owners, ranking.select(col("offer").alias("held"), "owners"), "held"
    )
    shares = skew_join(shares, ranking.drop("owners"), "offer").select(
        "held",
        "rank",
        ratio("accounts", "owners").alias("share"),
        (col("held") == col("offer")).alias("has"),
    )
    holdings = portfolios.select(
        "portfolio", posexplode("owned").alias("place", "held")
    )
    holdings = holdings.repartition(
        get_shuffle_partitions(holdings.sparkSession),
        "portfolio",
        floor(col("place") / _SLICE_SIZE),
    )
    top_ranks = explode(sequence(lit(1), size("owned") + count)).alias("rank")
    best_sellers = portfolios.select(
        "portfolio", top_ranks, lit(0.0).alias("share"), lit(False).alias("has")
    )
    scores = (
        skew_join(holdings, materialize(shares), "held", "inner")
        .unionByName(best_sellers, allowMissingColumns=True)
        .groupBy("portfolio", "rank")
        .agg(rint(F.sum("share") * 1e9).alias("score"), bool_or("has").alias("has"))
    )
    top_products = top_n_per_key(
        scores.filter(~col("has")),
        ["portfolio"],
        [desc("score"), col("rank")],
        count,
        "place",
    )
    return skew_join(top_products, ranking, "rank", "inner").select(
        "portfolio", "place", col("offer").alias("css_product_id")
    )


def next_product_recommendations(
    spark: SparkSession,
    source_dir: str,
    *,
    before: date = HOLDOUT_START,
    count: int = 3,
    **options
) -> DataFrame:
    """Recommend `count` ranked products to every account, using activations earlier than `before`."""
    activations = read_activations(Warehouse(spark, source_dir, **options)).filter(
        col("data_dt") < before
    )
    owned_products = sort_array(collect_set("css_product_id")).alias("owned")
    holdings = materialize(activations.groupBy("sold_ban").agg(owned_products))
    portfolio_counts = holdings.groupBy("owned").agg(
        F.min("sold_ban").alias("portfolio"), F.count("*").alias("accounts")
    )
    portfolios = materialize(portfolio_counts)
    recommendations = recommend_products(
        portfolios, materialize(count_co_owners(portfolios)), count
    )
    account_portfolios = skew_join(holdings, portfolios, "owned").select(
        "sold_ban", "portfolio"
    )
    return skew_join(account_portfolios, recommendations, "portfolio", "inner").drop(
        "portfolio"
    )
