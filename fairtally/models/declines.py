"""Model of the probability that an application ends in a declined survey."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit

from fairtally.config import WEEKLY, CampaignConfig
from fairtally.functions.labels import SURVEY_DECLINED, SURVEY_STATUSES
from fairtally.models.features import build_application_features, build_feature_hasher
from fairtally.sources.files import scratch_folder
from fairtally.sources.warehouse import Source, open_warehouse
from fairtally.workspace import materialize

_CATEGORIES = ("bank_id", "pro_id", "route", "daypart")
# Precision of the zero-mean prior on each coefficient. It is fixed, so its influence shrinks as the data grows.
_PRIOR_PRECISION = 10.0


def _without_summary(
    spark: SparkSession, model: LogisticRegressionModel
) -> LogisticRegressionModel:
    """Save and reload the model to drop its training summary.

    The summary references the session, which Spark 4.1 cannot serialize for tasks once it has observed metrics.
    """
    with scratch_folder(spark, "model") as scratch:
        model.save(scratch.locate("model"))
        return LogisticRegressionModel.load(scratch.locate("model"))


def survey_decline_model(
    spark: SparkSession, source: Source, config: CampaignConfig = WEEKLY
) -> DataFrame:
    """Return the outcome and predicted decline probability for surveys closed since the period start.

    A logistic regression is trained on surveys closed before the period, using only features available at
    application time. If the training data has a single class, that class is predicted; if it is empty, 0.5 is.
    """
    tasks = build_application_features(open_warehouse(spark, source))
    closed_df = tasks.filter(col("research_status").isin(*SURVEY_STATUSES))
    closed_df = closed_df.withColumn(
        "declined", col("research_status") == SURVEY_DECLINED
    )
    is_training = col("research_over_time") < config.period.start
    outcome = col("declined").cast("double").alias("outcome")
    training_df = materialize(
        closed_df.filter(is_training).select(outcome, "log_amount", *_CATEGORIES)
    )
    scoring_df = closed_df.filter(~is_training)

    n_rows, decline_rate, mean_log_amount = training_df.agg(
        count("*"), avg("outcome"), avg("log_amount")
    ).first()
    if decline_rate in (None, 0.0, 1.0):
        return scoring_df.select(
            "task_id",
            "declined",
            lit(decline_rate if n_rows else 0.5).alias("p_declined"),
        )

    hasher = build_feature_hasher(training_df, _CATEGORIES, ["log_amount"])

    def vectorize(df: DataFrame) -> DataFrame:
        # The hasher ignores nulls, so centering effectively imputes a missing amount with the mean.
        centered_df = df.withColumn(
            "log_amount", col("log_amount") - (mean_log_amount or 0.0)
        )
        return hasher.transform(centered_df)

    estimator = LogisticRegression(
        labelCol="outcome",
        regParam=_PRIOR_PRECISION / n_rows,
        standardization=False,
        maxIter=30,
    )
    predictions = _without_summary(
        spark, estimator.fit(vectorize(training_df))
    ).transform(vectorize(scoring_df))
    return predictions.select(
        "task_id",
        "declined",
        vector_to_array(col("probability"))[1].alias("p_declined"),
    )
