"""Logistic regression whose training cost does not grow with the number of rows."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if

from dialmart.functions.measures import sum_if
from dialmart.operators.joins import skew_join
from dialmart.session import materialize

_NUM_HASH_FEATURES = 2**14


def fit_scorecard(
    df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> PipelineModel:
    """Fit a model that predicts the probability that `label_col` is 1.

    String features are treated as categorical and numeric features as continuous. Features should
    have low cardinality: identical rows are aggregated first, and the optimiser iterates only over
    the weighted rows. One pseudo-observation per class keeps the fit well defined on empty input.
    """
    pseudo_rows = df.sparkSession.range(2, numPartitions=1).select(
        col("id").cast("int").alias(label_col)
    )
    examples = df.select(*feature_cols, label_col).unionByName(
        pseudo_rows, allowMissingColumns=True
    )
    weighted_examples = materialize(examples.groupBy(*feature_cols, label_col).count())
    # Spark averages the loss, so this is a standard normal prior on each weight at any data size.
    reg_param = 1 / weighted_examples.agg(F.sum("count")).first()[0]
    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
    )
    regression = LogisticRegression(
        labelCol=label_col,
        weightCol="count",
        regParam=reg_param,
        standardization=False,
        tol=1e-4,
    )
    return Pipeline(stages=[hasher, regression]).fit(weighted_examples)


def with_target_encoding(
    df: DataFrame, key: str, label_col: str, has_label: Column, prior_rows: int
) -> DataFrame:
    """Target-encode `key` as `habit`: its smoothed positive rate minus the global rate, in percentage points.

    To prevent target leakage, each key's rate uses only `has_label` rows from other values of `month`.
    `prior_rows` is the row count at which a key's own rate and the global rate carry equal weight.
    """
    global_rate = df.filter(has_label).agg(avg(label_col)).first()[0] or 0.0
    monthly = df.groupBy(key, "month").agg(
        count_if(has_label).alias("seen"), sum_if(has_label, label_col).alias("hits")
    )
    total, positives = (
        F.sum(name).over(Window.partitionBy(key)) - col(name)
        for name in ("seen", "hits")
    )
    encoding = F.round(
        100 * (positives - global_rate * total) / (total + prior_rows)
    ).alias("habit")
    return skew_join(
        df,
        monthly.select(key, "month", encoding),
        [key, "month"],
        "inner",
        nulls_match=True,
    )


def with_probability(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the predicted `probability` to each row. Null or unseen feature values do not contribute to the score."""
    return model.transform(df).select(
        *df.columns, vector_to_array("probability")[1].alias("probability")
    )
