"""Check where filings were entered using device-recorded coordinates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fairtally.config import WEEKLY, CampaignConfig
from fairtally.operators.joins import join_summary
from fairtally.operators.nearby import POSITION, count_nearby
from fairtally.plans.filings import get_rewarded_filings, get_scorable_filings
from fairtally.sources.schemas import require_columns
from fairtally.sources.warehouse import Source, open_warehouse
from fairtally.workspace import materialize

SAME_LOCATION_METRES = 20


def filing_location_check(
    spark: SparkSession,
    source: Source,
    config: CampaignConfig = WEEKLY,
    metres: float = SAME_LOCATION_METRES,
) -> DataFrame:
    """For each rewarded filing, count its creator's filings within ``metres`` and their distinct addresses.

    Detects creators who evade the address cap by entering different addresses from one location. Counts include
    the filing itself and filings that fail a rule. ``over_cap`` applies the address cap to the location. Both
    counts and ``over_cap`` are null for filings without valid coordinates.
    """
    warehouse = open_warehouse(spark, source)
    require_columns("filings", warehouse.as_stored("filings"), POSITION)
    longitude, latitude = map(col, POSITION)
    has_valid_position = (
        longitude.between(-180, 180)
        & latitude.between(-90, 90)
        & ((longitude != 0) | (latitude != 0))
    )

    rewarded = get_rewarded_filings(warehouse, config, config.since_start, *POSITION)
    rewarded = materialize(rewarded.select("filing_id", "c_user", *POSITION))
    candidates = get_scorable_filings(warehouse, config).filter(
        has_valid_position & col("c_user").isNotNull()
    )
    nearby_counts = count_nearby(
        rewarded.filter(has_valid_position),
        candidates,
        ["c_user"],
        "real_address",
        metres,
    )
    return join_summary(rewarded, nearby_counts, ["c_user", *POSITION]).select(
        "filing_id",
        "c_user",
        "n_nearby",
        col("n_labels").alias("n_addresses"),
        (col("n_nearby") > config.max_address_uses).alias("over_cap"),
    )
