"""Survey quality reports: failures by lead manager, miss rates by question and cooldown rejections."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from fairtally.config import WEEKLY, CampaignConfig
from fairtally.functions.bitmaps import holds, word_index
from fairtally.functions.times import month_start
from fairtally.operators.joins import join_summary
from fairtally.plans.completion import (
    SURVEY_WORD_KEY,
    build_answer_bitmasks,
    get_required_questions,
    build_required_bitmasks,
)
from fairtally.plans.surveys import (
    meets_min_finish_rate,
    get_finished_surveys,
    exceeds_min_duration,
    survey_cooldown,
    surveys,
    with_finish_rate,
)
from fairtally.plans.tasks import CUSTOMER_KEYS
from fairtally.sources.warehouse import Source, open_warehouse
from fairtally.workspace import materialize


def survey_quality_by_manager(
    spark: SparkSession, source: Source, config: CampaignConfig = WEEKLY
) -> DataFrame:
    """Count the surveys that fail each quality check per lead manager and month, before applying cooldowns.

    The exact median is computed from cumulative counts per distinct duration, to avoid collecting a manager's surveys.
    """
    warehouse = open_warehouse(spark, source)
    assigned = get_finished_surveys(warehouse, config).filter(
        col("lead_id").isNotNull()
    )
    with_rates = with_finish_rate(assigned, warehouse, config).withColumn(
        "month", month_start(col("finished_at"))
    )
    count_exprs = {
        "n_surveys": count("*"),
        "n_too_short": count_if(~exceeds_min_duration(config)),
        "n_incomplete": count_if(~meets_min_finish_rate(config)),
        "n_unrated": count_if(col("finish_rate").isNull()),
        "n_passed": count_if(
            exceeds_min_duration(config) & meets_min_finish_rate(config)
        ),
    }
    histogram = with_rates.groupBy("lead_id", "month", "duration_seconds").agg(
        *[expr.alias(name) for name, expr in count_exprs.items()],
        F.sum("finish_rate").alias("rate_sum"),
    )

    window = Window.partitionBy("lead_id", "month")
    cumulative_counts = histogram.withColumns(
        {
            "up_to": F.sum("n_surveys").over(window.orderBy("duration_seconds")),
            "size": F.sum("n_surveys").over(window),
        }
    )
    lower_median = F.min(when(2 * col("up_to") >= col("size"), col("duration_seconds")))
    upper_median = F.min(when(2 * col("up_to") > col("size"), col("duration_seconds")))
    return cumulative_counts.groupBy("lead_id", "month").agg(
        *[F.sum(name).alias(name) for name in count_exprs],
        ((lower_median + upper_median) / 2 / 60).alias("median_minutes"),
        try_divide(F.sum("rate_sum"), F.sum("n_surveys") - F.sum("n_unrated")).alias(
            "mean_finish_rate"
        ),
    )


def question_miss_rates(
    spark: SparkSession, source: Source, config: CampaignConfig = WEEKLY
) -> DataFrame:
    """Return each required question's miss rate and its counts of exempt, answered, photo-only and unanswered tasks."""
    warehouse = open_warehouse(spark, source)
    plain_masks = build_answer_bitmasks(warehouse, "survey_answers").withColumnRenamed(
        "answered", "plain"
    )
    photo_masks = build_answer_bitmasks(warehouse, "photo_answers").withColumnRenamed(
        "answered", "photo"
    )
    answers = plain_masks.unionByName(photo_masks, allowMissingColumns=True).groupBy(
        *SURVEY_WORD_KEY
    )
    answers = answers.agg(
        bit_or("plain").alias("plain"), bit_or("photo").alias("photo")
    )
    questions = get_required_questions(warehouse).select(
        "version_id", "xy_id", word_index(col("xy_id")).alias("word")
    )
    task_questions = join_summary(
        build_required_bitmasks(warehouse, config), answers, SURVEY_WORD_KEY
    ).join(questions.distinct(), ["version_id", "word"])

    is_required, has_plain, has_photo = (
        holds(col(name), col("xy_id")) for name in ("required", "plain", "photo")
    )
    outcomes = task_questions.groupBy("version_id", "xy_id").agg(
        count("*").alias("n_tasks"),
        count_if(~is_required).alias("n_exempt"),
        count_if(is_required & has_plain).alias("n_plain"),
        count_if(is_required & ~has_plain & has_photo).alias("n_photo_only"),
        count_if(is_required & ~has_plain & ~has_photo).alias("n_missing"),
    )
    return outcomes.withColumn(
        "miss_rate", try_divide("n_missing", col("n_tasks") - col("n_exempt"))
    )


def blocked_good_surveys(
    spark: SparkSession, source: Source, config: CampaignConfig = WEEKLY
) -> DataFrame:
    """Return surveys that passed the quality checks but were rejected by a cooldown, for use in appeals.

    Each row identifies the blocking survey and whether it also passed the quality checks.
    """
    warehouse = open_warehouse(spark, source)
    passes_quality = (
        exceeds_min_duration(config) & meets_min_finish_rate(config)
    ).eqNullSafe(True)
    with_rates = with_finish_rate(
        surveys(warehouse, config), warehouse, config
    ).withColumn("good", passes_quality)
    history = materialize(
        with_rates.drop("research_apply_id", "duration_seconds", "finish_rate")
    )
    flagged = survey_cooldown(config).flag(
        history, CUSTOMER_KEYS, carry=["lead_id", "good"]
    )

    def build_outcome(key_name: str) -> Column:
        blocker = col(f"{key_name}_previous")
        return struct(
            lit(key_name).alias("walk"),
            col(f"{key_name}_kept").alias("kept"),
            blocker["task_id"].alias("blocking_task_id"),
            blocker["lead_id"].alias("blocking_lead_id"),
            col(f"{key_name}_gap_days").alias("gap_days"),
            blocker["good"].alias("blocker_good"),
        )

    outcomes = flagged.filter("good").select(
        "task_id", "lead_id", inline(array(*map(build_outcome, CUSTOMER_KEYS)))
    )
    return outcomes.filter(~col("kept")).select(
        "task_id",
        "walk",
        "lead_id",
        "blocking_task_id",
        "blocking_lead_id",
        "gap_days",
        "blocker_good",
    )
