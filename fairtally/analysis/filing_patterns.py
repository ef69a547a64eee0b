"""Audit details for the filing rules, rule evasion checks, and conversion of rewarded filings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    first,
    least,
    lit,
    min_by,
    nullif,
    when,
)

from fairtally.config import WEEKLY, CampaignConfig
from fairtally.functions.text import (
    canonical_address,
    decode_base64,
    readable_phone,
    spelled_id,
)
from fairtally.functions.times import week_end
from fairtally.operators.as_of import with_next_event
from fairtally.operators.bursts import (
    merge_runs,
    with_neighbour_gaps,
    build_partial_runs,
)
from fairtally.operators.per_key import first_per_key, nth_per_key
from fairtally.plans.filings import (
    ADDRESS_KEY,
    FILING_ORDER,
    count_address_uses,
    get_first_filing_per_phone,
    get_rewarded_filings,
    get_scorable_filings,
    is_season_rejected,
)
from fairtally.plans.tasks import with_manager_attribution, get_eligible_tasks
from fairtally.sources.warehouse import Source, open_warehouse


def _first_filings_over_cap(filings: DataFrame, config: CampaignConfig) -> DataFrame:
    """Return the first filing that exceeds the address cap for each creator and address."""
    address_uses = filings.select(*ADDRESS_KEY, *FILING_ORDER).dropna(
        subset=ADDRESS_KEY
    )
    first_over_cap = nth_per_key(
        address_uses, ADDRESS_KEY, FILING_ORDER, config.max_address_uses + 1
    )
    return first_over_cap.withColumnsRenamed(
        {"filing_id": "ninth_filing_id", "created_at": "capped_at"}
    )


def first_filing_per_phone(
    spark: SparkSession, source: Source, config: CampaignConfig = WEEKLY
) -> DataFrame:
    """Return the first filing per raw phone value across all banks, with filing and distinct creator counts."""
    filings = get_scorable_filings(open_warehouse(spark, source), config).select(
        "phone", *FILING_ORDER, "c_user"
    )
    aggregates = {
        "n_filings": count("*"),
        "n_creators": count_distinct("c_user"),
        "last_filed_at": F.max("created_at"),
    }
    first_filings = first_per_key(filings, ["phone"], FILING_ORDER, **aggregates)
    return first_filings.select(
        "phone", "filing_id", "c_user", "created_at", *aggregates
    )


def address_usage(
    spark: SparkSession, source: Source, config: CampaignConfig = WEEKLY
) -> DataFrame:
    """Count uses per creator and address, with the filing, if any, that exceeded the cap and invalidated them all."""
    filings = get_scorable_filings(open_warehouse(spark, source), config).dropna(
        subset=ADDRESS_KEY
    )
    usage = filings.groupBy(*ADDRESS_KEY).agg(
        count("*").alias("n_uses"),
        (count("*") > config.max_address_uses).alias("over_cap"),
        F.min("created_at").alias("first_used_at"),
        F.max("created_at").alias("last_used_at"),
    )
    usage_with_cap = usage.join(
        _first_filings_over_cap(filings, config), list(ADDRESS_KEY), "left"
    )
    return usage_with_cap.select(*usage.columns, "ninth_filing_id", "capped_at")


def burst_episodes(
    spark: SparkSession, source: Source, config: CampaignConfig = WEEKLY
) -> DataFrame:
    """Sessionize the filings rejected by the burst rule into bulk-entry episodes."""
    first_filings = get_first_filing_per_phone(
        get_scorable_filings(open_warehouse(spark, source), config)
    )
    partial_runs = build_partial_runs(
        first_filings, ["c_user"], FILING_ORDER, config.burst_seconds
    )
    runs = merge_runs(
        partial_runs,
        ["c_user"],
        config.burst_seconds,
        first_filing_id=min_by("filing_id", "started_at"),
    )
    return runs.filter(col("n_rows") > 1).select(
        "c_user",
        "first_filing_id",
        "started_at",
        "ended_at",
        col("n_rows").alias("n_filings"),
    )


def filing_restatement(
    spark: SparkSession, source: Source, config: CampaignConfig = WEEKLY
) -> DataFrame:
    """Return filings whose point was revoked after their week was reported, with the filing that revoked it.

    This does not rescore any week. A point can only be revoked by the next filing in a burst or by the filing
    that exceeds the address cap, so it is enough to compare those timestamps with the end of the week.
    """
    filings = get_scorable_filings(open_warehouse(spark, source), config)
    first_filings = get_first_filing_per_phone(
        filings, when(~is_season_rejected(config), col("address")).alias("address")
    )
    no_prior_burst = col("gap_before").isNull() | (
        col("gap_before") > config.burst_seconds
    )
    candidates = with_neighbour_gaps(
        first_filings, ["c_user"], FILING_ORDER, config.burst_seconds
    ).filter(no_prior_burst & col("address").isNotNull())

    next_in_burst = when(col("gap_after") <= config.burst_seconds, col("next_row"))
    period_end = week_end(col("created_at"))
    first_violation_at = least(next_in_burst["created_at"], col("capped_at"))
    candidates_with_cap = candidates.join(
        _first_filings_over_cap(filings, config), list(ADDRESS_KEY), "left"
    )
    return candidates_with_cap.filter(
        first_violation_at.cast("date") > period_end
    ).select(
        "filing_id",
        "c_user",
        "created_at",
        period_end.alias("period_end"),
        when(next_in_burst.isNotNull(), "burst").otherwise("address").alias("reason"),
        coalesce(next_in_burst["filing_id"], col("ninth_filing_id")).alias(
            "revoked_by"
        ),
        coalesce(next_in_burst["created_at"], col("capped_at")).alias("revoked_at"),
    )


def phone_encoding_duplicates(
    spark: SparkSession, source: Source, config: CampaignConfig = WEEKLY
) -> DataFrame:
    """Find rewarded filings whose phone was already rewarded under a different encoding."""
    rewarded = get_rewarded_filings(
        open_warehouse(spark, source), config, config.since_start
    )
    decoded = rewarded.withColumn("phone", readable_phone(col("phone"))).filter(
        col("phone") != ""
    )
    # Each raw value is rewarded at most once, so a window partition holds only one row per encoding.
    phone_window = Window.partitionBy("phone").orderBy(*FILING_ORDER)
    with_first_filing = decoded.select(
        "filing_id",
        "phone",
        "c_user",
        first("filing_id").over(phone_window).alias("first_filing_id"),
        first("c_user").over(phone_window).alias("first_c_user"),
    )
    duplicates = with_first_filing.filter(col("filing_id") != col("first_filing_id"))
    return duplicates.withColumn("same_creator", col("c_user") == col("first_c_user"))


def address_variant_overuse(
    spark: SparkSession, source: Source, config: CampaignConfig = WEEKLY
) -> DataFrame:
    """Find overused addresses that partly evade the cap through extra whitespace or full-width digits."""
    use_count = col("address_count")
    cap = config.max_address_uses
    variant_counts = count_address_uses(
        get_scorable_filings(open_warehouse(spark, source), config)
    )
    addresses = variant_counts.groupBy(
        "c_user", canonical_address(col("address")).alias("address")
    ).agg(
        F.sum(use_count).alias("n_uses"),
        count("*").alias("n_spellings"),
        F.sum(when(use_count <= cap, use_count)).alias("n_escaping"),
    )
    return addresses.filter((col("n_uses") > cap) & (col("n_escaping") > 0))


def filing_conversion(
    spark: SparkSession, source: Source, config: CampaignConfig = WEEKLY
) -> DataFrame:
    """Match each rewarded filing to the prospect's next application at the same bank with an as-of join.

    Includes the days to conversion and whether the application was attributed to the filing's creator.
    """
    warehouse = open_warehouse(spark, source)
    prospects = get_rewarded_filings(
        warehouse, config, config.since_start, "bank_id"
    ).select(
        "filing_id",
        "c_user",
        "created_at",
        spelled_id(col("bank_id")).alias("bank_id"),
        nullif(readable_phone(col("phone")), lit("")).alias("phone"),
    )
    tasks = with_manager_attribution(
        get_eligible_tasks(warehouse, config), warehouse
    ).select(
        "bank_id",
        decode_base64(col("mobile")).alias("phone"),
        "applied_at",
        "task_id",
        "manager_id",
    )
    joined = with_next_event(
        prospects,
        "created_at",
        tasks,
        ["applied_at", "task_id"],
        ["phone", "bank_id"],
        "task",
    )
    task = col("task")
    return joined.select(
        "filing_id",
        "c_user",
        task["task_id"].alias("task_id"),
        datediff(task["applied_at"].cast("date"), col("created_at").cast("date")).alias(
            "days_to_apply"
        ),
        when(
            task.isNotNull(),
            task["manager_id"].cast("string").eqNullSafe(col("c_user")),
        ).alias("same_manager"),
    )
