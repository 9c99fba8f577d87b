"""Document quality classifier trained with positive-unlabeled (PU) learning.

No negative examples are required. Unlabeled data is a mixture of positives (high-quality text) and
negatives, where the positive fraction is the class prior. An unbiased estimate of the negative risk
is therefore the loss on unlabeled data minus the prior times the loss on trusted positives.
Training minimizes that estimate but constrains it to be non-negative, which prevents overfitting
(Kiryo, Niu, du Plessis and Sugiyama, 2017).
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsframe.llm.documents import doc_id, doc_key_exprs
from newsframe.llm.text_features import FEATURE_NAMES, text_features
from newsframe.scale.joins import skew_join
from newsframe.scale.scratch import materialize

# Number of bins in the score histograms used to estimate the class prior.
_NUM_SCORE_BINS = 1000

_TRAINING_STEPS = 400
_LEARNING_RATE = 0.05
_MIN_WEIGHT_DECAY = 1e-3


@dataclass(frozen=True)
class QualityModel:
    """Logistic model over `FEATURE_NAMES`, with the class prior it was trained with."""

    weights: tuple[float, ...]
    bias: float
    prior: float

    def score(self, features: Column | str) -> Column:
        """Return a quality score from 0 to 1 for a `text_features` column. Higher is better.

        Null or blank text has no features and gets a neutral score of 0.5.
        """
        terms = (F.get(features, i) * weight for i, weight in enumerate(self.weights))
        return (1 + F.tanh(F.zeroifnull(sum(terms, F.lit(self.bias))) / 2)) / 2


def featurize_documents(docs: DataFrame) -> DataFrame:
    """Map each (`doc_id`, `text`) row to its `doc_id`, `features` and sampling hash (`draw`).

    The result is materialized so that training and scoring do not rescan the text.
    """
    sampling_hash = F.xxhash64(*doc_key_exprs()).alias("draw")
    return materialize(
        docs.select(doc_id(), sampling_hash, text_features("text").alias("features"))
    )


def train_quality_model(
    features_df: DataFrame, trusted_df: DataFrame, sample_rows: int = 20_000
) -> QualityModel:
    """Train on the output of `featurize_documents`, using the ids in `trusted_df` as positives.

    All non-blank documents form the unlabeled set, and the prior is estimated from the full set.
    The weights are fitted on a hash-based sample of at most `sample_rows` positive and
    `sample_rows` unlabeled documents.

    Null and duplicate ids in `trusted_df` have no effect, a document with a null id is never a
    positive, and duplicate documents are counted once per row. Other columns are ignored. If there
    are no positives, the returned model scores every text 0.5.
    """
    trusted_ids = trusted_df.select(doc_id(), F.lit(True).alias("trusted")).distinct()
    train_df = skew_join(features_df, trusted_ids, ["doc_id"], "draw").fillna(
        {"trusted": False}
    )
    train_df = materialize(train_df.drop("doc_id").dropna())
    total_count, trusted_count = train_df.agg(
        F.count("*"), F.count_if("trusted")
    ).first()
    if not trusted_count:
        return QualityModel((0.0,) * len(FEATURE_NAMES), 0.0, 1.0)

    positive = _sample_features(train_df.filter("trusted"), trusted_count, sample_rows)
    unlabeled = _sample_features(train_df, total_count, sample_rows)
    mean = unlabeled.mean(axis=0)
    std = unlabeled.std(axis=0) + 0.01
    positive, unlabeled = (
        np.column_stack([(features - mean) / std, np.ones(len(features))])
        for features in (positive, unlabeled)
    )

    def build_model(params: np.ndarray, prior: float) -> QualityModel:
        weights = params[:-1] / std
        return QualityModel(
            tuple(weights.tolist()), float(params[-1] - weights @ mean), prior
        )

    weight_decay = _MIN_WEIGHT_DECAY + 1 / len(positive)
    initial_params = np.zeros(len(mean) + 1)
    ranker_params = _minimize_with_adam(
        lambda w: _logistic_loss_gradient(w, positive, unlabeled),
        initial_params,
        weight_decay,
    )
    prior = estimate_prior(
        train_df.withColumn("score", build_model(ranker_params, 1.0).score("features"))
    )
    params = _minimize_with_adam(
        lambda w: risk_gradient(w, positive, unlabeled, prior),
        ranker_params,
        weight_decay,
    )
    return build_model(params, prior)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Keep the rows whose `text` scores at least `threshold`, preserving all columns.

    Null and blank texts score 0.5. No shuffle is required.
    """
    return docs.filter(model.score(text_features("text")) >= threshold)


def estimate_prior(scored_df: DataFrame) -> float:
    """Estimate the class prior (the fraction of positives) from (`score`, `trusted`) rows.

    Above any score threshold, the fraction of all rows is at least the prior times the fraction of
    trusted rows, with equality once no negatives remain. The prior is therefore the minimum ratio
    of the two fractions. A confidence margin penalizes noisy thresholds with few trusted rows above
    them (Garg et al., "Mixture proportion estimation and PU learning", 2021).
    """
    descending_bin = F.floor((1 - F.col("score")) * _NUM_SCORE_BINS).alias("bin")
    histogram = (
        scored_df.groupBy(descending_bin)
        .agg(F.count("*"), F.count_if("trusted"))
        .collect()
    )
    cum_total, cum_trusted = np.cumsum(
        [counts for _, *counts in sorted(histogram)], axis=0
    ).T
    total_frac, trusted_frac = (
        counts[cum_trusted > 0] / counts[-1] for counts in (cum_total, cum_trusted)
    )
    margin = sum(
        math.sqrt(math.log(40) / (2 * counts[-1]))
        for counts in (cum_total, cum_trusted)
    )
    best_bin = np.argmin((total_frac + margin) / trusted_frac)
    return float(total_frac[best_bin] / trusted_frac[best_bin])


def risk_gradient(
    weights: np.ndarray, positive: np.ndarray, unlabeled: np.ndarray, prior: float
) -> np.ndarray:
    """Compute the gradient of the non-negative PU risk under the sigmoid loss.

    When the estimated negative-class risk is below zero, the update only pushes it back toward zero.
    """
    (positive_mean, positive_grad), (unlabeled_mean, unlabeled_grad) = (
        _mean_score_and_gradient(weights, features)
        for features in (positive, unlabeled)
    )
    negative_grad = unlabeled_grad - prior * positive_grad
    return (
        negative_grad - prior * positive_grad
        if unlabeled_mean >= prior * positive_mean
        else -negative_grad
    )


def _logistic_loss_gradient(
    weights: np.ndarray, positive: np.ndarray, unlabeled: np.ndarray
) -> np.ndarray:
    """Compute the logistic loss gradient for classifying positive versus unlabeled examples."""
    positive_errors = _sigmoid(-positive @ weights)
    unlabeled_errors = _sigmoid(unlabeled @ weights)
    return unlabeled_errors @ unlabeled / len(
        unlabeled
    ) - positive_errors @ positive / len(positive)


def _mean_score_and_gradient(
    weights: np.ndarray, features: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the mean score and its gradient with respect to `weights`."""
    scores = _sigmoid(features @ weights)
    return scores.mean(), (scores * (1 - scores)) @ features / len(features)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _minimize_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    weights: np.ndarray,
    weight_decay: float,
) -> np.ndarray:
    """Run Adam with linear learning rate decay. Weight decay skips the bias (the last weight)."""
    moment1 = np.zeros_like(weights)
    moment2 = np.zeros_like(weights)
    for step in range(1, _TRAINING_STEPS + 1):
        gradient = gradient_fn(weights) + weight_decay * np.append(weights[:-1], 0)
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.99 * moment2 + 0.01 * gradient**2
        direction = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-9)
        )
        weights = weights - _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * direction
    return weights


def _sample_features(df: DataFrame, total_count: int, wanted: int) -> np.ndarray:
    """Collect the features of the `wanted` rows with the lowest `draw`, out of `total_count` rows."""
    if total_count > 2 * wanted:
        # Prefilter by hash; otherwise every task would send its own top `wanted` rows.
        df = df.filter(F.col("draw") / 2.0**64 + 0.5 < (2 * wanted + 100) / total_count)
    sample = df.select("draw", "features").orderBy("draw").limit(wanted).toArrow()
    values = sample["features"].combine_chunks().flatten().to_numpy()
    return values.reshape(-1, len(FEATURE_NAMES)).astype(np.float64)
