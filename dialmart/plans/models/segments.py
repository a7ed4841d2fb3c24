"""Cluster agents with similar performance into coaching segments."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    lit,
    lower,
    stddev_pop,
    struct,
    when,
)

from dialmart.functions.measures import non_negative, zero_if_null, ratio
from dialmart.functions.sales import is_lowercase_agent_id
from dialmart.operators.joins import skew_join
from dialmart.operators.rows import top_n_per_key
from dialmart.session import materialize
from dialmart.sources.warehouse import Warehouse

MEASURES = ("conversion", "avg_talk", "avg_records")

# K-means can converge to a poor local optimum, so fit with several seeds and keep the lowest-cost model.
_NUM_INITIALIZATIONS = 3


def agent_profiles(call_legs: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute each agent's call count, conversion rate, average talk time and sale records per converted call."""
    calls = (
        call_legs.dropna(subset="connect_rec_id")
        .filter(is_lowercase_agent_id(lower("agent_id")))
        .distinct()
        .groupBy(lower("agent_id").alias("agent"), "connect_rec_id")
        .agg(F.sum(non_negative("talk_seconds")).alias("talk"))
    )
    sales_per_call = sales.groupBy("connect_rec_id").agg(
        count_distinct("sale_rec_id").alias("records")
    )
    return (
        skew_join(calls, sales_per_call, "connect_rec_id")
        .groupBy("agent")
        .agg(
            count("*").alias("calls"),
            ratio(count("records"), count("*")).alias("conversion"),
            ratio(F.sum("talk"), count("*")).alias("avg_talk"),
            zero_if_null(avg("records")).alias("avg_records"),
        )
    )


def assign_segments(profiles: DataFrame, segments: int) -> DataFrame:
    """Cluster the profiles on their standardised measures; `segment` 0 has the lowest conversion."""
    stats = profiles.agg(
        *[struct(avg(name), stddev_pop(name)).alias(name) for name in MEASURES]
    ).first()
    z_scores = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in stats.asDict().items()
        if stddev
    ]
    if not z_scores:
        return profiles.withColumn("segment", lit(0))

    features = profiles.withColumn("features", array_to_vector(array(*z_scores)))
    models = [
        KMeans(k=segments, seed=seed, maxIter=100, tol=0.01).fit(features)
        for seed in range(_NUM_INITIALIZATIONS)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    return best_model.transform(features).select(
        *profiles.columns, segment_ids[col("prediction")].alias("segment")
    )


def fill_empty_segments(assignments: DataFrame, segments: int) -> DataFrame:
    """Reassign one agent to each empty segment from a segment with more than one agent.

    Empty segments occur when there are too few distinct profiles. The profiles within each segment
    are then identical, so reassignment does not change the agent's distance to their centroid.
    """
    candidates = top_n_per_key(
        assignments, ["segment"], [col("agent")], segments, "place"
    ).collect()
    empty_segments = sorted(set(range(segments)) - {row.segment for row in candidates})
    segment = col("segment")
    for segment_id, agent in zip(
        empty_segments,
        sorted(row.agent for row in candidates if row.place > 1),
        strict=False,
    ):
        segment = when(col("agent") == agent, segment_id).otherwise(segment)
    return assignments.withColumn("segment", segment)


def agent_segments(
    spark: SparkSession,
    source_dir: str,
    *,
    segments: int = 4,
    least_calls: int = 20,
    **options
) -> DataFrame:
    """Segment agents with at least `least_calls` calls by conversion, talk time and basket size, for coaching."""
    warehouse = Warehouse(spark, source_dir, **options)
    profiles = agent_profiles(
        warehouse.source("calls_current"), warehouse.source("sales_current")
    )
    eligible_profiles = materialize(profiles.filter(col("calls") >= least_calls))
    return fill_empty_segments(assign_segments(eligible_profiles, segments), segments)
