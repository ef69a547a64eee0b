"""Credit survey completion: the fraction of each survey's required questions that were answered.

Answers are by far the largest input, so they are never joined or shuffled row by row. Each Spark task
pre-aggregates its answers into a few bitmap words per survey, and required questions use the same encoding.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    lit,
    sort_array,
    struct,
    when,
)

from fairtally.config import WEEKLY, CampaignConfig, Period
from fairtally.functions.bitmaps import bit_mask, word_index
from fairtally.functions.times import during
from fairtally.operators.joins import build_bloom_filter, stacked
from fairtally.sources.warehouse import FINISHED, Source, Warehouse, open_warehouse

# Maps each answer table to its question ID column.
ANSWER_TABLES = {"survey_answers": "r_id", "photo_answers": "question_id"}
SURVEY_WORD_KEY = ("research_apply_id", "word")


def get_required_questions(warehouse: Warehouse) -> DataFrame:
    """Return the enabled, required standard questions (``xy_id``) in each group of each questionnaire version."""
    is_enabled_standard = (col("enable") == 1) & (col("statement_type") == 0)
    is_required = col("is_required") & col("is_entry") & col("group_enable")
    questions = warehouse["survey_questions"].filter(is_enabled_standard & is_required)
    return questions.select(
        "version_id", "xy_id", col("g_id").alias("group_id")
    ).dropna()


def get_started_surveys(warehouse: Warehouse, config: CampaignConfig) -> DataFrame:
    """Return the ``task_id``, survey ID and questionnaire version of tasks whose survey started in the campaign."""
    is_started = col("research_apply_id").isNotNull() & (
        col("research_apply_time") >= config.campaign_start
    )
    return (
        warehouse["loan_tasks"]
        .filter(is_started)
        .select(col("id").alias("task_id"), "research_apply_id", "version_id")
    )


def build_required_bitmasks(warehouse: Warehouse, config: CampaignConfig) -> DataFrame:
    """Build bitmasks of the required, non-exempt questions for each survey from ``get_started_surveys``."""
    tasks = get_started_surveys(warehouse, config).join(
        collect_exemptions_by_task(warehouse), "task_id", "left"
    )
    return build_bitmasks_after_exemptions(tasks, warehouse)


def build_bitmasks_after_exemptions(
    tasks: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Build required-question bitmasks for tasks that are already joined to their exemptions.

    A question listed in two groups stays ``required`` unless it is exempt in both.
    """
    questionnaires = (
        get_required_questions(warehouse)
        .groupBy("version_id", word_index(col("xy_id")).alias("word"))
        .agg(
            bit_or(bit_mask(col("xy_id"))).alias("listed"),
            collect_set(struct("xy_id", "group_id")).alias("listings"),
        )
    )

    def set_bit_unless_exempt(acc: Column, entry: Column) -> Column:
        question_id = entry["xy_id"]
        group_id = entry["group_id"]
        is_exempt = array_contains("exempt_questions", question_id) | array_contains(
            "exempt_groups", group_id
        )
        return when(is_exempt, acc).otherwise(acc.bitwiseOR(bit_mask(question_id)))

    non_exempt_mask = aggregate("listings", lit(0).cast("long"), set_bit_unless_exempt)
    required_mask = when(col("exempt_questions").isNull(), col("listed")).otherwise(
        non_exempt_mask
    )
    return tasks.join(questionnaires, "version_id").select(
        *SURVEY_WORD_KEY, "version_id", required_mask.alias("required")
    )


def collect_exemptions_by_task(warehouse: Warehouse) -> DataFrame:
    """Collect each task's exempt questions and groups.

    Only required questions and their groups are kept, so both sets are bounded by the size of the questionnaires.
    """
    target_cols = ["xy_id", "group_id"]
    required_targets = get_required_questions(warehouse).unpivot(
        [], target_cols, "kind", "target"
    )
    exemptions = warehouse["exemptions"].unpivot(
        "task_id", target_cols, "kind", "target"
    )
    matched = exemptions.join(required_targets, ["kind", "target"], "left_semi")
    return matched.groupBy("task_id").agg(
        collect_set(when(col("kind") == "xy_id", col("target"))).alias(
            "exempt_questions"
        ),
        collect_set(when(col("kind") == "group_id", col("target"))).alias(
            "exempt_groups"
        ),
    )


def build_answer_bitmasks(warehouse: Warehouse, table: str) -> DataFrame:
    """Encode each row of an answer table as an ``answered`` bitmask with only that question's bit set."""
    question_id = col(ANSWER_TABLES[table])
    answers = warehouse[table].filter(
        question_id.isNotNull() & col("research_id").isNotNull()
    )
    survey_id = col("research_id").alias("research_apply_id")
    return answers.select(
        survey_id,
        word_index(question_id).alias("word"),
        bit_mask(question_id).alias("answered"),
    )


def build_all_answer_bitmasks(warehouse: Warehouse) -> DataFrame:
    return stacked(build_answer_bitmasks(warehouse, table) for table in ANSWER_TABLES)


def combine_words(*pieces: DataFrame) -> DataFrame:
    """Merge ``required`` and/or ``answered`` bitmasks with bitwise OR into one row per survey and bitmap word."""
    bitmasks = stacked(pieces)
    aggregates = [
        bit_or(name).alias(name)
        for name in ("required", "answered")
        if name in bitmasks.columns
    ]
    return bitmasks.groupBy(*SURVEY_WORD_KEY).agg(*aggregates)


def collect_survey_bitmaps(bitmasks: DataFrame, mask_col: str) -> DataFrame:
    """Collect each survey's merged ``required`` or ``answered`` bitmasks into a sorted array named ``mask_col``."""
    sorted_words = sort_array(collect_list(struct("word", mask_col)))
    return (
        combine_words(bitmasks)
        .groupBy("research_apply_id")
        .agg(sorted_words.alias(mask_col))
    )


def compute_rates_from_bitmasks(bitmasks: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute each survey's finish rate from its merged bitmasks. Surveys with no required questions are omitted."""
    counts = (
        bitmasks.filter(col("required") != 0)
        .groupBy("research_apply_id")
        .agg(
            F.sum(bit_count("required")).alias("n_required"),
            F.sum(
                bit_count(col("required").bitwiseAND(coalesce("answered", lit(0))))
            ).alias("n_answered"),
            *aggregates,
        )
    )
    return counts.withColumn("finish_rate", col("n_answered") / col("n_required"))


def compute_finish_rates(
    warehouse: Warehouse,
    config: CampaignConfig,
    period: Period | None = None,
    wanted: DataFrame | None = None,
) -> DataFrame:
    """Compute finish rates for all surveys, or for those with a task finished in ``period``.

    Pass ``wanted`` instead of a period to select the surveys of specific tasks. Selection uses a Bloom filter, so
    a few extra surveys may be returned. Required questions are still merged across all tasks that share a selected
    survey's ID.
    """
    answers = [
        build_all_answer_bitmasks(shard) for shard in warehouse.shards(*ANSWER_TABLES)
    ]
    if period is not None:
        wanted = warehouse.around(period, FINISHED)["loan_tasks"].filter(
            during(col(FINISHED), period)
        )
    if wanted is not None:
        tasks = warehouse["loan_tasks"]
        bloom_filter = build_bloom_filter(wanted, "research_apply_id")
        warehouse, answers = warehouse.replacing(loan_tasks=bloom_filter(tasks)), list(
            map(bloom_filter, answers)
        )
    if len(answers) > 1:
        # Answers bucketed by survey can be fully aggregated without a shuffle.
        answers = list(map(combine_words, answers))
    return compute_rates_from_bitmasks(
        combine_words(build_required_bitmasks(warehouse, config), *answers)
    )


def survey_completion(
    spark: SparkSession, source: Source, config: CampaignConfig = WEEKLY
) -> DataFrame:
    """Return each survey's required and answered question counts and its finish rate.

    Regular and photo answers count equally. Required questions are merged across tasks that share a survey ID.
    """
    return compute_finish_rates(open_warehouse(spark, source), config)
