"""K-means segmentation of managers by the rule failure rates of their filings."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, lit

from fairtally.config import WEEKLY, CampaignConfig
from fairtally.functions.labels import look_up
from fairtally.plans.filings import filing_rule_flags
from fairtally.sources.warehouse import Source
from fairtally.workspace import run_concurrently, materialize

_NUM_INITIALIZATIONS = 5


def manager_filing_segments(
    spark: SparkSession,
    source: Source,
    config: CampaignConfig = WEEKLY,
    segments: int = 3,
    min_filings: int = 10,
) -> DataFrame:
    """Return each creator's failure rate per filing rule, and the k-means segment of that profile.

    Segments are ranked by the sum of their centroid's failure rates, so segment 0 has the lowest.
    """
    failure_conditions = {
        "repeat_share": ~col("is_first"),
        "burst_share": ~col("spacing_ok"),
        "season_share": col("season_rejected"),
        "address_share": ~col("address_ok"),
    }
    creators = (
        filing_rule_flags(spark, source, config)
        .filter(col("c_user").isNotNull())
        .groupBy("c_user")
        .agg(
            count("*").alias("n_filings"),
            *[
                (count_if(condition) / count("*")).alias(name)
                for name, condition in failure_conditions.items()
            ],
        )
    )
    creators = materialize(
        creators.filter(col("n_filings") >= min_filings).drop("n_filings")
    )

    features = array_to_vector(array(*failure_conditions)).alias("features")
    profiles = materialize(
        creators.groupBy(*failure_conditions).count().select(features, "count")
    )
    segments = min(segments, profiles.count())
    if segments < 2:
        return creators.withColumn("segment", lit(0))
    model = _fit_best_kmeans(profiles, segments)
    ranked_clusters = sorted(
        range(segments), key=lambda cluster: model.clusterCenters()[cluster].sum()
    )
    segment = look_up(
        col("prediction"),
        {cluster: rank for rank, cluster in enumerate(ranked_clusters)},
    )
    return model.transform(creators.select("*", features)).select(
        *creators.columns, segment.alias("segment")
    )


def _fit_best_kmeans(profiles: DataFrame, n_clusters: int) -> KMeansModel:
    """Return the lowest-cost model over several seeds. One run can hit a poor local optimum or an empty cluster."""
    estimators = [
        KMeans(k=n_clusters, weightCol="count", seed=seed, initSteps=3, maxIter=100)
        for seed in range(_NUM_INITIALIZATIONS)
    ]
    models = run_concurrently(
        profiles.sparkSession,
        [partial(estimator.fit, profiles) for estimator in estimators],
    )
    return min(models, key=lambda model: model.summary.trainingCost)
