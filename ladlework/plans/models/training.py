"""Shared model utilities: time-based train/test split, classification and metrics reporting."""

import datetime
import json
import logging
from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ladlework.functions.times import start_of_day
from ladlework.sources.files import Folder
from ladlework.sources.scratch import new_scratch_path

# By default, models are trained on data before this date and tested on the rest.
TRAINING_CUTOFF = datetime.date(2024, 3, 18)

Metrics = Mapping[str, float | None]

_log = logging.getLogger(__name__)


def is_before(day: datetime.date, timestamp_col: str = "event_timestamp") -> Column:
    """Return whether the timestamp is before the start of `day`."""
    return F.col(timestamp_col) < start_of_day(F.lit(day))


def with_probability(
    df: DataFrame, training: DataFrame, label: str, into: str
) -> DataFrame:
    """Add the probability of `label` as column `into`, using logistic regression on `features`.

    If either class is missing from the training data, every row gets the smoothed base rate.
    """
    positives, total = _count_outcomes(training, label)
    if positives in (0, total):
        return df.withColumn(into, F.lit((positives + 1) / (total + 2)))
    examples = training.select("features", F.col(label).cast("double").alias("label"))
    model = LogisticRegression(regParam=0.01, tol=1e-5).fit(examples)
    probability = vector_to_array("probability")[1]
    return model.transform(df).select(*df.columns, probability.alias(into))


def area_under_roc(
    predictions: DataFrame, label: str, probability_col: str
) -> float | None:
    """Return the area under the ROC curve, or None if either class is missing."""
    positives, total = _count_outcomes(predictions, label)
    if positives in (0, total):
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=probability_col)
    return evaluator.evaluate(
        predictions.withColumn("label", F.col(label).cast("double"))
    )


def report_metrics(
    spark: SparkSession, job_name: str, metrics: Metrics, metrics_dir: str | None
) -> None:
    """Log a model's evaluation metrics and write them to a JSON file."""
    output = Folder(spark, metrics_dir or new_scratch_path(spark, "metrics"))
    filename = f"{job_name}-{datetime.datetime.now(datetime.timezone.utc):%Y%m%dT%H%M%S%f}.json"
    output.publish_text(filename, json.dumps(metrics))
    _log.info(
        "%s: %s (kept in %s)", job_name, json.dumps(metrics), output.path(filename)
    )


def _count_outcomes(df: DataFrame, label: str) -> tuple[int, int]:
    positives, total = df.agg(F.count_if(label), F.count("*")).first()
    return positives, total
