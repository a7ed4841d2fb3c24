"""Document quality classification using co-training (Blum and Mitchell, 1998).

One classifier uses only text features and the other only page metadata. In each round, both score
every unlabelled document, and each adds its most confident predictions to the other's training set
as pseudo-labels. Finally, both are calibrated on held-out labels and their odds are combined.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, exp, posexplode, when, xxhash64

from dialmart.llm.corpus import clean_binary_labels
from dialmart.llm.logistic import LinearModel, calibrate, fit_logistic
from dialmart.llm.quality_views import document_views, unpack_views
from dialmart.llm.workers import make_batch_udf
from dialmart.operators.joins import skew_join
from dialmart.operators.rows import top_n_per_key
from dialmart.session import materialize

_VIEWS = ("text", "metadata")
_RIDGE_PENALTIES = (0.1, 0.05)
_SCORING_BATCH_SIZE = 1024


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training hyperparameters.

    Attributes:
        max_labelled: maximum size of the random labelled sample, which is collected to the driver.
        calibration_share: fraction of that sample held out for calibration.
        rounds: number of pseudo-labelling rounds.
        per_round: number of pseudo-labels per view per round, split according to the class prior.
        confidence: minimum predicted probability for assigning a pseudo-label.
    """

    max_labelled: int = 6000
    calibration_share: float = 0.25
    rounds: int = 3
    per_round: int = 400
    confidence: float = 0.9


class _Examples(NamedTuple):
    rows: np.ndarray
    labels: np.ndarray


def classify_quality(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> DataFrame:
    """Return each row's `doc_id` and probability of high quality as `text_score`, `metadata_score` and `score`.

    `labels` assigns a `quality` of 0 or 1 to some ids; all other documents are unlabelled. Texts are
    read once, and the training rounds reuse the materialized feature views.

    A null text, language or source is treated as empty, and long texts are not truncated. Null labels,
    null ids and ids with conflicting labels count as unlabelled. Duplicate rows get equal scores, and
    confidence ties are broken by hash. With no labels, all scores are 0.5. Other columns are ignored,
    and empty input produces empty output.
    """
    spark = docs.sparkSession
    views_df = docs.select("doc_id", document_views(spark).alias("views"))
    views_df = skew_join(views_df, clean_binary_labels(labels, "quality"), "doc_id")
    views_df = materialize(views_df.withColumn("key", xxhash64("doc_id", "views")))

    sample = (
        views_df.filter(col("label").isNotNull())
        .select("key", "label")
        .orderBy("key")
        .limit(config.max_labelled)
    )
    sample = _collect_with_views(sample, views_df)
    targets = sample["label"].to_numpy()
    views = unpack_views(sample["views"].combine_chunks())
    holdout_size = int(len(targets) * config.calibration_share)
    examples = [
        _Examples(view[holdout_size:], targets[holdout_size:]) for view in views
    ]
    prior = (targets.sum() + 1) / (len(targets) + 2)
    models = _run_cotraining(
        views_df.filter(col("label").isNull()), examples, prior, config
    )
    models = [
        calibrate(model, view[:holdout_size], targets[:holdout_size])
        for model, view in zip(models, views)
    ]

    # Assuming the views are conditionally independent given the label, multiply their odds and count the prior once.
    logits = {
        f"{name}_score": col("logits")[view_index]
        for view_index, name in enumerate(_VIEWS)
    }
    logits["score"] = sum(logits.values()) - float(np.log(prior / (1 - prior)))
    scores = [(1 / (1 + exp(-logit))).alias(name) for name, logit in logits.items()]
    return views_df.withColumn("logits", _logits(spark, models)).select(
        "doc_id", *scores
    )


def _run_cotraining(
    unlabelled_df: DataFrame,
    examples: list[_Examples],
    prior: float,
    config: CoTrainingConfig,
) -> list[LinearModel]:
    """Co-train one model per view. A bounded list of keys excludes pseudo-labelled documents from later rounds."""
    models, used_keys = _fit(examples), []
    for _ in range(config.rounds):
        pool_df = unlabelled_df.filter(
            f"key NOT IN ({', '.join(map(str, used_keys))})" if used_keys else "true"
        )
        selected = _collect_with_views(
            _select_most_confident(pool_df, models, prior, config), unlabelled_df
        )
        if not len(selected):
            break
        used_keys += selected["key"].to_pylist()
        teachers, pseudo_labels = (
            selected["teacher"].to_numpy(),
            selected["label"].to_numpy(),
        )
        views = unpack_views(selected["views"].combine_chunks())
        examples = [
            _Examples(
                np.concatenate([features, view[teachers != student]]),
                np.append(labels, pseudo_labels[teachers != student]),
            )
            for student, ((features, labels), view) in enumerate(zip(examples, views))
        ]
        models = _fit(examples)
    return models


def _fit(examples: list[_Examples]) -> list[LinearModel]:
    return [
        fit_logistic(*view_examples, penalty)
        for view_examples, penalty in zip(examples, _RIDGE_PENALTIES)
    ]


def _select_most_confident(
    pool_df: DataFrame,
    models: list[LinearModel],
    prior: float,
    config: CoTrainingConfig,
) -> DataFrame:
    """Return the `key` and `label` of each `teacher` view's most confident predictions across the entire pool."""
    predictions_df = pool_df.select(
        "key", _logits(pool_df.sparkSession, models).alias("logits")
    )
    predictions_df = predictions_df.select(
        "key", posexplode("logits").alias("teacher", "logit")
    )
    confident_df = predictions_df.filter(
        F.abs("logit") >= float(np.log(config.confidence / (1 - config.confidence)))
    )
    confident_df = confident_df.withColumn("label", (col("logit") > 0).cast("int"))
    order_by = [F.round(F.abs("logit"), 6).desc(), col("key")]
    quota = ceil(
        config.per_round
        * when(col("label") == 1, float(prior)).otherwise(1 - float(prior))
    )
    ranked_df = top_n_per_key(
        confident_df, ["teacher", "label"], order_by, config.per_round, "place"
    )
    return ranked_df.filter(col("place") <= quota).select("key", "teacher", "label")


def _collect_with_views(selected_df: DataFrame, views_df: DataFrame) -> pa.Table:
    """Collect a bounded set of documents with their feature views. Selecting by key first avoids sorting the views."""
    joined_df = (
        views_df.select("key", "views")
        .join(broadcast(materialize(selected_df.distinct())), "key")
        .distinct()
    )
    return joined_df.toArrow().sort_by(
        [(name, "ascending") for name in selected_df.columns]
    )


def _logits(spark: SparkSession, models: list[LinearModel]) -> Column:
    return make_batch_udf(spark, partial(_score_views, models=models), "array<double>")(
        "views"
    )


def _score_views(packed: pa.Array, models: list[LinearModel]) -> Iterator[pa.Array]:
    for start in range(0, len(packed), _SCORING_BATCH_SIZE):
        views = unpack_views(packed.slice(start, _SCORING_BATCH_SIZE))
        logits = np.column_stack(
            [model.logits(view) for model, view in zip(models, views)]
        ).ravel()
        yield pa.ListArray.from_arrays(
            np.arange(0, len(logits) + 1, len(models)), logits
        )
