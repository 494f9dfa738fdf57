"""Per-issue predictions: the risk that a completed issue is returned, and the resolution time of a new issue.

Both are linear models over hashed categorical features. Feature hashing needs no vocabulary, so it handles null and
unseen values and keeps the model size fixed. A ridge penalty shrinks estimates for rare values towards the mean.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sojourn.config import Workflow
from sojourn.functions.changes import project
from sojourn.functions.times import midnight, parse_wall_clock, round_to_second
from sojourn.functions.worktime import WorkCalendar
from sojourn.helpdesk import Helpdesk
from sojourn.operators.changelog import edits_to_status
from sojourn.runtime import materialize_with_metrics, scratch_path

DEFAULT_CUTOFF = date(2023, 4, 1)
HASHED_FEATURES = 2**15
MIN_TRAINING_ROWS_PER_TASK = 10_000

# Ridge penalty strength, expressed as an equivalent number of training rows.
RISK_PRIOR_ROWS = 5
DURATION_PRIOR_ROWS = 20


def _creation_features() -> dict[str, Column]:
    """Return the feature columns available at issue creation."""
    return {
        "project": project(),
        "issue_type": F.col("fields.issuetype.name"),
        "priority": F.col("fields.priority.name"),
        "component": F.get("fields.components.name", 0),
        "channel": F.col("fields.customfield_3"),
        "category": F.col("fields.customfield_4"),
        "support_line": F.col("fields.customfield_6"),
    }


def repartition_deterministically(
    df: DataFrame, n_rows: int, keys: Sequence[str]
) -> DataFrame:
    """Repartition and sort training rows by ``keys`` so the fitted model does not depend on the input layout."""
    max_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = min(math.ceil(n_rows / MIN_TRAINING_ROWS_PER_TASK), max_partitions)
    return df.repartition(n_partitions, *keys).sortWithinPartitions(*keys)


def _hash_features(examples: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    hasher = FeatureHasher(
        numFeatures=HASHED_FEATURES, inputCols=list(feature_names), outputCol="features"
    )
    return hasher.transform(examples.fillna("(none)", subset=list(feature_names)))


def _save_and_reload(
    model: LogisticRegressionModel, spark: SparkSession
) -> LogisticRegressionModel:
    """Save and reload the model to drop its training summary, which cannot be serialized to executors."""
    path = scratch_path(spark)
    model.write().session(spark).save(path)
    return LogisticRegressionModel.read().session(spark).load(path)


def score_return_risks(
    issues: DataFrame, cutoff: date, workflow: Workflow = Workflow()
) -> DataFrame:
    """Train on issues first done before ``cutoff`` and score later ones, using creation features and the resolver."""
    features = _creation_features() | {"resolver": F.col("done.author_login")}
    return_edits = edits_to_status(workflow.returned, coming_from=workflow.done)
    issue_features = issues.withColumn(
        "done", F.array_min(edits_to_status(workflow.done))
    ).select(
        "issue_key",
        F.col("done.changed_at").alias("first_done"),
        (F.zeroifnull(F.array_size(return_edits)) > 0).alias("returned"),
        *(feature.alias(name) for name, feature in features.items()),
    )
    is_training = F.col("first_done") < midnight(cutoff)
    examples, metrics = materialize_with_metrics(
        issue_features,
        known=F.count_if(is_training),
        returned=F.count_if(is_training & F.col("returned")),
    )

    scored = examples.filter(~is_training)
    risk = F.lit((metrics["returned"] + 1) / (metrics["known"] + 2))
    if 0 < metrics["returned"] < metrics["known"]:
        training = _hash_features(
            repartition_deterministically(
                examples.filter(is_training), metrics["known"], ["issue_key"]
            ),
            features,
        )
        regression = LogisticRegression(
            regParam=RISK_PRIOR_ROWS / metrics["known"], standardization=False, tol=1e-5
        )
        model = _save_and_reload(
            regression.fit(
                training.withColumn("label", F.col("returned").cast("double"))
            ),
            issues.sparkSession,
        )
        scored = model.transform(_hash_features(scored, features))
        risk = vector_to_array(F.col("probability"))[1]
    return scored.select("issue_key", "first_done", "returned", risk.alias("risk"))


def predict_return_risk(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Train on earlier issues and predict the probability that each newly completed issue is returned."""
    helpdesk = Helpdesk(spark, data_dir)
    return score_return_risks(helpdesk.issues, cutoff, helpdesk.workflow)


def forecast_resolution_hours(
    issues: DataFrame,
    calendar: WorkCalendar,
    cutoff: date,
    workflow: Workflow = Workflow(),
) -> DataFrame:
    """Fit log working hours on issues first done before ``cutoff``; predict hours for those created on or after it."""
    features = _creation_features() | {
        "opened_on_workday": calendar.is_working(F.to_date("created")).cast("string")
    }
    timestamps = {
        "created": round_to_second(parse_wall_clock("fields.created")),
        "first_done": round_to_second(
            F.array_min(edits_to_status(workflow.done))["changed_at"]
        ),
    }
    issue_features = issues.withColumns(timestamps).select(
        "issue_key",
        *timestamps,
        (calendar.between("created", "first_done") / 3600).alias("actual_hours"),
        *(feature.alias(name) for name, feature in features.items()),
    )
    is_training = (F.col("first_done") < midnight(cutoff)) & F.isnotnull("actual_hours")
    label = F.when(is_training, F.log1p("actual_hours"))
    examples, metrics = materialize_with_metrics(
        issue_features, known=F.count(label), lowest=F.min(label), highest=F.max(label)
    )

    scored = examples.filter(F.col("created") >= midnight(cutoff))
    prediction = F.lit(metrics["lowest"] or 0.0)
    if metrics["lowest"] != metrics["highest"]:
        training = _hash_features(
            repartition_deterministically(
                examples.filter(is_training), metrics["known"], ["issue_key"]
            ),
            features,
        )
        regression = LinearRegression(
            regParam=DURATION_PRIOR_ROWS / metrics["known"],
            standardization=False,
            tol=1e-5,
        )
        model = regression.fit(training.withColumn("label", label))
        scored = model.transform(_hash_features(scored, features))
        prediction = F.greatest("prediction", F.lit(0.0))
    return scored.select(
        "issue_key", "actual_hours", F.expm1(prediction).alias("predicted_hours")
    )


def predict_resolution_time(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the working hours until an issue is first done, using the features available at creation."""
    helpdesk = Helpdesk(spark, data_dir)
    return forecast_resolution_hours(
        helpdesk.issues, helpdesk.calendar, cutoff, helpdesk.workflow
    )
