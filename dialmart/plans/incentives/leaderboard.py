"""Top agents by core sales for each month and portfolio."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, desc

from dialmart.functions.measures import ratio
from dialmart.functions.sales import is_lowercase_agent_id
from dialmart.operators.joins import skew_join
from dialmart.plans.warehouse.activations import read_core_sales
from dialmart.session import materialize
from dialmart.sources.warehouse import Warehouse

LEADERBOARD_KEYS = ("month", "css_portfolio_id")


def with_leaderboard_rank(scores: DataFrame) -> DataFrame:
    """Add each agent's leaderboard rank (`place`) and `share` of sales. Agents with equal `core_sales` share a rank.

    The window runs over each leaderboard's distinct scores to avoid sorting all of its agents.
    """
    leaderboard_window = Window.partitionBy(*LEADERBOARD_KEYS)
    agents_ahead = F.sum("count").over(
        leaderboard_window.orderBy(desc("core_sales"))
    ) - col("count")
    share = ratio(
        "core_sales", F.sum(col("core_sales") * col("count")).over(leaderboard_window)
    )
    score_counts = scores.groupBy(*LEADERBOARD_KEYS, "core_sales").count()
    ranks = score_counts.select(
        *LEADERBOARD_KEYS,
        "core_sales",
        (agents_ahead + 1).cast("int").alias("place"),
        share.alias("share")
    )
    return skew_join(scores, ranks, [*LEADERBOARD_KEYS, "core_sales"], "inner")


def agent_leaderboard(
    spark: SparkSession, source_dir: str, *, places: int = 10, **options
) -> DataFrame:
    """List agents ranked in the top `places` by core sales per month and portfolio, with their prior month's rank."""
    core_sales = read_core_sales(Warehouse(spark, source_dir, **options))
    eligible_sales = core_sales.filter(is_lowercase_agent_id("agent")).dropna(
        subset="css_portfolio_id"
    )
    ranked = with_leaderboard_rank(
        materialize(
            eligible_sales.groupBy(*LEADERBOARD_KEYS, "agent").agg(
                count("*").alias("core_sales")
            )
        )
    )
    previous_ranks = ranked.select(
        add_months("month", 1).alias("month"),
        "css_portfolio_id",
        "agent",
        col("place").alias("previous_place"),
    )
    top_agents = ranked.filter(col("place") <= places).join(
        previous_ranks, [*LEADERBOARD_KEYS, "agent"], "left"
    )
    return top_agents.select(
        *LEADERBOARD_KEYS, "agent", "core_sales", "place", "previous_place", "share"
    )
