"""Train an intent classifier and apply it, falling back to rules when confidence is low."""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsframe.functions.text import null_to_empty, tokens
from newsframe.lexicons import INTENTS
from newsframe.questions.intents import classify_intent

log = logging.getLogger(__name__)

# Minimum probability required to use the model's prediction.
CONFIDENCE_THRESHOLD = 0.7

# Feature hashing dimension. Keeps the model size independent of the vocabulary size.
NUM_FEATURES = 2**14


def build_training_examples(questions_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return one row per question and valid `intent` label, with the label count in `examples`.

    Duplicate label rows count once; conflicting labels are counted separately.
    """
    label_counts_df = (
        labels_df.filter(F.col("intent").isin(*INTENTS))
        .groupBy("question_id", "intent")
        .agg(F.count_distinct("labelled_at").alias("examples"))
    )
    return questions_df.join(label_counts_df, "question_id")


def fit_intent_model(examples_df: DataFrame) -> LogisticRegressionModel | None:
    """Fit a bag-of-words logistic regression on the training examples, or return None if empty."""
    if examples_df.isEmpty():
        return None
    label = (F.array_position(F.lit(list(INTENTS)), F.col("intent")) - 1).cast("double")
    # Declare all classes so that each gets a probability, even without training examples.
    label_metadata = {"ml_attr": {"type": "nominal", "vals": list(INTENTS)}}
    training_df = _with_features(examples_df).select(
        "features", label.alias("label", metadata=label_metadata), "examples"
    )
    estimator = LogisticRegression(
        family="multinomial",
        weightCol="examples",
        regParam=0.003,
        standardization=False,
        maxIter=20,
    )
    return estimator.fit(training_df)


def load_intent_model(path: str) -> LogisticRegressionModel | None:
    """Load the model at `path`. Log a warning and return None if unreadable or incompatible."""
    try:
        model = LogisticRegressionModel.load(path)
    except (PySparkException, Py4JJavaError) as error:
        log.warning("no intent model at %s: %s", path, str(error).partition("\n")[0])
        return None
    if (model.numFeatures, model.numClasses) != (NUM_FEATURES, len(INTENTS)):
        log.warning("the model at %s is not an intent model", path)
        return None
    return model


def predict_intent(
    questions_df: DataFrame, model: LogisticRegressionModel | None
) -> DataFrame:
    """Add `model_label` and its probability `model_score`; both are null without a model."""
    if model is None:
        return questions_df.withColumns(
            {
                "model_label": F.lit(None).cast("string"),
                "model_score": F.lit(None).cast("double"),
            }
        )
    return model.transform(_with_features(questions_df)).select(
        *questions_df.columns,
        F.lit(list(INTENTS))[F.col("prediction").cast("int")].alias("model_label"),
        F.array_max(vector_to_array(F.col("probability"))).alias("model_score"),
    )


def model_accuracy(
    examples_df: DataFrame, model: LogisticRegressionModel | None
) -> float | None:
    """Return accuracy weighted by label count, or None if there is no model or no examples."""
    correct_count = (F.col("model_label") == F.col("intent")).cast("int") * F.col(
        "examples"
    )
    return (
        predict_intent(examples_df, model)
        .agg(F.sum(correct_count) / F.sum("examples"))
        .first()[0]
    )


def classify_intent_gated(
    predictions_df: DataFrame, threshold: float = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Use `model_label` when `model_score` meets the threshold, otherwise the keyword rules.

    Accepts predictions from any model. Adds `rule_intent`, the final `intent` and its `method`.
    """
    is_confident = F.col("model_score") >= threshold
    return (
        classify_intent(predictions_df)
        .drop(*INTENTS)
        .withColumnRenamed("intent", "rule_intent")
        .withColumn(
            "intent",
            F.when(is_confident, F.col("model_label")).otherwise(F.col("rule_intent")),
        )
        .withColumn("method", F.when(is_confident, "model").otherwise("rule_based"))
    )


def _with_features(questions_df: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    )
    return hashing_tf.transform(
        questions_df.withColumn("words", tokens(null_to_empty("question")))
    )
