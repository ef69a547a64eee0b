"""Approximate monitoring metrics computed from bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)

from fairtally.config import WEEKLY, CampaignConfig
from fairtally.functions.times import week_end
from fairtally.operators.heavy_hitters import heavy_hitters
from fairtally.plans.filings import get_scorable_filings
from fairtally.plans.surveys import get_finished_surveys, exceeds_min_duration
from fairtally.sources.warehouse import Source, open_warehouse

# 2 ** 15 HyperLogLog registers give a standard error of about 0.6%.
_REGISTER_BITS = 15
# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000
_PERCENTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def approx_prospect_reach(
    spark: SparkSession, source: Source, config: CampaignConfig = WEEKLY
) -> DataFrame:
    """Estimate the weekly and cumulative number of distinct phones filed by each bank.

    The cumulative count merges the weekly sketches, so the filings are scanned only once.
    """
    filings = get_scorable_filings(open_warehouse(spark, source), config).filter(
        col("bank_id").isNotNull()
    )
    # Hash the phones first: the sketch ignores empty strings, which count as a phone value here.
    phone_sketch = hll_sketch_agg(xxhash64("phone"), _REGISTER_BITS)
    weekly_sketches = filings.groupBy(
        "bank_id", week_end(col("created_at")).alias("period_end")
    ).agg(count("*").alias("n_filings"), phone_sketch.alias("phones"))
    cumulative_window = Window.partitionBy("bank_id").orderBy("period_end")
    return weekly_sketches.select(
        "bank_id",
        "period_end",
        "n_filings",
        hll_sketch_estimate("phones").alias("week_phones"),
        hll_sketch_estimate(hll_union_agg("phones").over(cumulative_window)).alias(
            "total_phones"
        ),
    )


def approx_survey_duration_quantiles(
    spark: SparkSession, source: Source, config: CampaignConfig = WEEKLY
) -> DataFrame:
    """Estimate survey duration percentiles per bank, in seconds, with an exact count of those rejected as too short."""
    percentiles = percentile_approx(
        "duration_seconds", list(_PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    return (
        get_finished_surveys(open_warehouse(spark, source), config)
        .groupBy("bank_id")
        .agg(
            count("*").alias("n_surveys"),
            count_if(~exceeds_min_duration(config)).alias("n_too_short"),
            *[
                percentiles[index].alias(name)
                for index, name in enumerate(_PERCENTILES)
            ],
        )
    )


def approx_placeholder_phones(
    spark: SparkSession, source: Source, min_share: float = 0.005
) -> DataFrame:
    """Find raw phone values that account for at least ``min_share`` of all filings or of all applications.

    These are placeholders, and they distort both the first-filing rule and the cooldown.
    """
    warehouse = open_warehouse(spark, source)
    filing_phones = warehouse["filings"].select(
        lit("filing").alias("source"),
        coalesce("extentive52", "mobile_phone").alias("phone"),
        lit(1).alias("count"),
    )
    task_counts = (
        warehouse["loan_tasks"].groupBy(col("customer_id").alias("id")).count()
    )
    application_phones = task_counts.join(warehouse["applicants"], "id").select(
        lit("application"), "mobile", "count"
    )
    phones = filing_phones.union(application_phones).filter(col("phone").isNotNull())
    frequent_phones = heavy_hitters(phones, "source", "phone", "count", min_share)
    return frequent_phones.select(
        "source", "phone", col("n").alias("n_estimated"), "n_total"
    )
