"""Scoring and audit rules for filings. A filing is a prospect record entered manually by a manager.

A filing earns a point if it is the first for its phone across all managers, is not in a burst with its creator's
other first filings, has an accepted season, and has an address that its creator has not overused. Rule order
matters: address usage is counted over all filings, bursts are detected only after deduplicating by phone, and a
filing with an invalid season or address still takes part in both deduplication and burst detection.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, struct, when

from fairtally.config import WEEKLY, CampaignConfig, Period
from fairtally.functions.text import null_if_blank
from fairtally.functions.times import (
    SECONDS_PER_DAY,
    during,
    parse_time,
    text_during,
    text_on_or_before_end,
)
from fairtally.operators.bursts import drop_bursts
from fairtally.operators.joins import join_summary, build_bloom_filter, bloom_filter_any
from fairtally.operators.per_key import first_per_key
from fairtally.sources.schemas import NO_CREATOR, OPTIONAL_COLUMNS
from fairtally.sources.warehouse import Source, Warehouse, open_warehouse
from fairtally.workspace import materialize

FILING_ORDER = ("created_at", "filing_id")
ADDRESS_KEY = ("c_user", "address")


def _get_campaign_filings(
    warehouse: Warehouse, config: CampaignConfig, needed: str
) -> DataFrame:
    """Return manually entered filings since the campaign start whose source column ``needed`` is not null.

    ``phone`` is the raw preferred phone, falling back to the basic one. Blank ``address`` values become null.
    ``c_date`` is kept alongside ``created_at`` because filters on the raw string are pushed down to the scan.
    """
    created_at = parse_time(col("c_date"))
    in_campaign = (
        text_during(col("c_date"), config.since_start) & created_at.isNotNull()
    )
    is_manual = (col("data_source") == config.filing_source) & ~col(
        "c_user"
    ).eqNullSafe(str(NO_CREATOR))
    filings = warehouse.around(config.since_start)["filings"].filter(
        is_manual & col(needed).isNotNull() & in_campaign
    )
    return filings.select(
        col("id").alias("filing_id"),
        "bank_id",
        "c_user",
        "c_date",
        created_at.alias("created_at"),
        coalesce("extentive52", "mobile_phone").alias("phone"),
        col("extentive45").alias("season"),
        null_if_blank(col("real_address")).alias("address"),
        "real_address",
        col("name").alias("customer_name"),
        "longitude",
        "latitude",
    )


def get_scorable_filings(warehouse: Warehouse, config: CampaignConfig) -> DataFrame:
    """Return the filings in scope for scoring. A basic phone is required; a bank is not."""
    return _get_campaign_filings(warehouse, config, needed="mobile_phone")


def get_auditable_filings(warehouse: Warehouse, config: CampaignConfig) -> DataFrame:
    """Return the filings in scope for the audit. A bank is required; a phone is not."""
    return _get_campaign_filings(warehouse, config, needed="bank_id")


def is_season_rejected(config: CampaignConfig) -> Column:
    return col("season").isNull() | col("season").isin(list(config.rejected_seasons))


def get_first_filing_per_phone(
    filings: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Return the earliest filing per phone, with its creator and ``extra_cols``. Null phones form one group."""
    return first_per_key(
        filings.select("phone", *FILING_ORDER, "c_user", *extra_cols),
        ["phone"],
        FILING_ORDER,
    )


def drop_burst_filings(first_filings: DataFrame, config: CampaignConfig) -> DataFrame:
    """Drop first filings that are part of a burst or have no creator."""
    return drop_bursts(first_filings, ["c_user"], FILING_ORDER, config.burst_seconds)


def burst_window_days(config: CampaignConfig) -> int:
    """Return the maximum number of calendar days between consecutive filings in a burst."""
    return config.burst_seconds // SECONDS_PER_DAY + 1


def count_address_uses(filings: DataFrame) -> DataFrame:
    """Count filings per creator and address as ``address_count``."""
    return (
        filings.dropna(subset=ADDRESS_KEY)
        .groupBy(*ADDRESS_KEY)
        .agg(count("*").alias("address_count"))
    )


def _expand_by_burst_window(period: Period, config: CampaignConfig) -> Period:
    padding = timedelta(days=burst_window_days(config))
    return Period(period.start - padding, period.end and period.end + padding)


def get_relevant_filings(
    warehouse: Warehouse, config: CampaignConfig, period: Period
) -> DataFrame:
    """Materialize a superset of the source filings needed to evaluate the rules for ``period``.

    This includes filings in the period padded by the burst window, all others with the same phones, and all uses of
    the period's addresses by the same creators. For that period, the result can replace the full table.
    """

    def read_filings(scan_period: Period) -> DataFrame:
        filings = warehouse.around(scan_period)["filings"].filter(
            text_during(col("c_date"), scan_period)
        )
        return filings.drop(*OPTIONAL_COLUMNS["filings"]).withColumns(keys)

    keys = {
        "_phone": coalesce("extentive52", "mobile_phone"),
        "_use": struct("c_user", "real_address"),
    }
    padded_period = _expand_by_burst_window(period, config)
    has_address_in_period = (
        text_during(col("c_date"), period)
        & null_if_blank(col("real_address")).isNotNull()
    )
    recent_keys = materialize(
        read_filings(padded_period).select(
            *keys, has_address_in_period.alias("counted")
        )
    )
    history = read_filings(Period(min(padded_period.start, config.campaign_start)))
    return materialize(
        bloom_filter_any(
            history, {"_phone": recent_keys, "_use": recent_keys.filter("counted")}
        ).drop(*keys)
    )


def _get_first_filings_in_window(
    filings: DataFrame,
    config: CampaignConfig,
    period: Period,
    *extra_cols: Column | str
) -> DataFrame:
    """Return each phone's first filing if it falls within the period padded by the burst window."""
    padded_period = _expand_by_burst_window(period, config)
    candidates = filings.filter(text_on_or_before_end(col("c_date"), padded_period))
    if period.end is not None:
        # Prefilter by phone: only phones filed in the padded period can have their first filing in it.
        candidates = build_bloom_filter(
            filings.filter(text_during(col("c_date"), padded_period)), "phone"
        )(candidates)
    return get_first_filing_per_phone(candidates, *extra_cols).filter(
        during(col("created_at"), padded_period)
    )


def get_rewarded_filings(
    warehouse: Warehouse,
    config: CampaignConfig,
    period: Period,
    *extra_cols: str,
    whole: Warehouse | None = None
) -> DataFrame:
    """Return the period's filings that earn a point, evaluated against all earlier and later filings.

    The result has the id, creator, time, phone, address, ``nearest_gap_seconds``, ``address_count`` and
    ``extra_cols``. Throughout this module, ``whole`` replaces ``warehouse`` in the one scan that needs all dates.
    """
    filings = get_scorable_filings(warehouse, config)
    # Address is the widest column, so null it out for filings that cannot earn a point to reduce shuffle size.
    # Those rows still take part in deduplication and burst detection, then drop out in the inner join.
    is_candidate = text_during(col("c_date"), period) & ~is_season_rejected(config)
    first_filings = _get_first_filings_in_window(
        filings,
        config,
        period,
        when(is_candidate, col("address")).alias("address"),
        *extra_cols,
    )
    address_counts = count_address_uses(
        get_scorable_filings(whole, config) if whole else filings
    )
    allowed_addresses = address_counts.filter(
        col("address_count") <= config.max_address_uses
    )
    return drop_burst_filings(first_filings, config).join(
        allowed_addresses, list(ADDRESS_KEY)
    )


def compute_filing_verdicts(
    warehouse: Warehouse,
    config: CampaignConfig,
    period: Period,
    whole: Warehouse | None = None,
) -> DataFrame:
    """Return the period's filings with a flag for each audit rule and an overall ``is_valid`` flag.

    ``spacing_ok`` is null where the rule does not apply: for a duplicate phone or a missing creator.
    """
    filings = get_auditable_filings(warehouse, config)
    first_filings = materialize(
        _get_first_filings_in_window(filings, config, period).drop("phone")
    )
    non_burst_filings = drop_burst_filings(first_filings, config).select(
        "filing_id", lit(True).alias("spaced")
    )
    spacing_groups = non_burst_filings.union(
        first_filings.select("filing_id", lit(False))
    ).groupBy("filing_id")
    address_counts = count_address_uses(
        get_auditable_filings(whole, config) if whole else filings
    )
    period_filings = get_auditable_filings(warehouse.around(period), config).filter(
        text_during(col("c_date"), period)
    )
    flagged = join_summary(
        period_filings,
        address_counts.filter(col("address_count") > config.max_address_uses),
        ADDRESS_KEY,
    )
    has_creator = col("c_user").isNotNull()
    # Compute these flags before the next shuffle so address and season can be pruned unless the caller reads them.
    address_ok = (
        has_creator & col("address").isNotNull() & col("address_count").isNull()
    )
    flagged = flagged.withColumns(
        {"address_ok": address_ok, "season_rejected": is_season_rejected(config)}
    )
    flagged = flagged.join(
        spacing_groups.agg(bool_or("spaced").alias("spaced")), "filing_id", "left"
    )

    is_first = col("spaced").isNotNull()
    spacing_ok = is_first & col("spaced")
    return flagged.select(
        *filings.columns,
        is_first.alias("is_first"),
        when(is_first & has_creator, spacing_ok).alias("spacing_ok"),
        "season_rejected",
        "address_ok",
        (spacing_ok & col("address_ok") & ~col("season_rejected")).alias("is_valid"),
    )


def scored_filings(
    spark: SparkSession, source: Source, config: CampaignConfig = WEEKLY
) -> DataFrame:
    """Return all filings that earn a point."""
    rewarded = get_rewarded_filings(
        open_warehouse(spark, source), config, config.since_start
    )
    return rewarded.select(
        "filing_id", "c_user", "created_at", "phone", "address_count"
    )


def filing_rule_flags(
    spark: SparkSession, source: Source, config: CampaignConfig = WEEKLY
) -> DataFrame:
    """Return the audit flags for every campaign filing: first for its phone, spacing, season and address."""
    return compute_filing_verdicts(
        open_warehouse(spark, source), config, config.since_start
    ).select(
        "filing_id",
        "c_user",
        "created_at",
        "phone",
        "is_first",
        "spacing_ok",
        "season_rejected",
        "address_ok",
        "is_valid",
    )
