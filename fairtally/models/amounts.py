"""Model of the expected pre-approved amount, used as a baseline for detecting outliers."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, greatest, least, lit

from fairtally.config import WEEKLY, CampaignConfig
from fairtally.models.features import build_application_features, build_feature_hasher
from fairtally.sources.warehouse import Source, open_warehouse
from fairtally.workspace import materialize

_CATEGORIES = ("bank_id", "pro_id", "bank_pro_id", "route")
# Regularization pseudo-count: each bank or product acts as if it had this many extra applications of average amount.
_PRIOR_ROWS = 3.0


def credit_amount_model(
    spark: SparkSession, source: Source, config: CampaignConfig = WEEKLY
) -> DataFrame:
    """Return the actual and expected amounts for admitted applications made since the period start.

    Bank, product and route have multiplicative effects, so a ridge regression is fitted to the log amounts of
    earlier applications. Predictions are clipped to the training range, and are null if there is no training data.
    """
    tasks = build_application_features(open_warehouse(spark, source))
    admitted_df = tasks.filter(
        (col("m_state") == config.admitted_state) & col("log_amount").isNotNull()
    )
    is_training = col("loan_apply_time") < config.period.start
    training_df = materialize(
        admitted_df.filter(is_training).select("log_amount", *_CATEGORIES)
    )
    scoring_df = admitted_df.filter(~is_training)

    n_rows, min_log, max_log = training_df.agg(
        count("*"), F.min("log_amount"), F.max("log_amount")
    ).first()
    if min_log == max_log:
        log_expected = lit(min_log).cast("double")
    else:
        estimator = LinearRegression(
            labelCol="log_amount",
            regParam=_PRIOR_ROWS / n_rows,
            standardization=False,
            maxIter=20,
        )
        hasher = build_feature_hasher(training_df, _CATEGORIES)
        scoring_df = estimator.fit(hasher.transform(training_df)).transform(
            hasher.transform(scoring_df)
        )
        log_expected = least(greatest("prediction", lit(min_log)), lit(max_log))
    return scoring_df.select(
        "task_id", "rec_amount", exp(log_expected).alias("expected_amount")
    )
