"""Measure campaign lift by comparing each bank's loans before, during and after the campaign."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, try_divide, when

from fairtally.config import WEEKLY, CampaignConfig
from fairtally.functions.labels import SURVEY_COMPLETED, SURVEY_DECLINED, look_up
from fairtally.plans.tasks import get_tasks_with_customers
from fairtally.sources.warehouse import Source, open_warehouse
from fairtally.workspace import materialize


def campaign_lift(
    spark: SparkSession, source: Source, config: CampaignConfig = WEEKLY
) -> DataFrame:
    """Compute the loan funnel, new customers and daily admissions relative to baseline per bank and ``phase``.

    Counts all applications from real customers, in any state and with no cooldown. The ``before`` baseline begins
    at the lookback start, and ``after`` ends at the latest application across all banks. A customer, identified by
    ID card, is new in the phase of their first admitted application at the bank. ``lift`` is null if the baseline
    has no admissions.
    """

    def get_phase(day: Column) -> Column:
        phase = when(day < config.campaign_start, "before").when(
            day <= config.contest.end, "during"
        )
        return phase.otherwise("after").alias("phase")

    tasks = get_tasks_with_customers(open_warehouse(spark, source), config).filter(
        "is_eligible"
    )
    is_admitted = col("admitted")
    status = col("research_status")
    amount = col("rec_amount")
    derived_columns = {
        "day": col("applied_at").cast("date"),
        "admitted": col("m_state") == config.admitted_state,
    }
    tasks = materialize(
        tasks.withColumns(derived_columns).select(
            "bank_id", "id_card", status, amount, *derived_columns
        )
    )
    (last_day,) = tasks.agg(F.max("day")).first()

    is_completed = is_admitted & (status == SURVEY_COMPLETED)
    funnel = tasks.groupBy("bank_id", get_phase(col("day"))).agg(
        count("*").alias("n_applied"),
        count_if(is_admitted).alias("n_admitted"),
        count_if(is_completed).alias("n_completed"),
        count_if(is_admitted & (status == SURVEY_DECLINED)).alias("n_declined"),
        F.sum(
            when(is_completed & (F.abs(amount) < float("inf")), amount).otherwise(0)
        ).alias("completed_amount"),
    )
    by_customer = (
        tasks.filter(is_admitted).dropna(subset="id_card").groupBy("bank_id", "id_card")
    )
    new_customer_counts = (
        by_customer.agg(get_phase(F.min("day"))).groupBy("bank_id", "phase").count()
    )
    days_per_phase = {
        "before": (config.campaign_start - config.lookback_start).days,
        "during": config.campaign_days,
        "after": ((last_day or config.contest.end) - config.contest.end).days,
    }
    daily_rate = col("n_admitted") / look_up(col("phase"), days_per_phase)
    baseline_rate = F.max(when(col("phase") == "before", daily_rate)).over(
        Window.partitionBy("bank_id")
    )
    return funnel.join(new_customer_counts, ["bank_id", "phase"], "left").select(
        *funnel.columns,
        coalesce("count", lit(0)).alias("n_new_customers"),
        daily_rate.alias("admitted_per_day"),
        try_divide(daily_rate, baseline_rate).alias("lift"),
    )
