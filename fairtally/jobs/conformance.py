"""Build a typed copy of the filings table, whose keys and timestamps the warehouse stores as strings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, nullif, struct, when

from fairtally.functions.text import null_if_blank, parse_key, readable_phone
from fairtally.functions.times import parse_time
from fairtally.sources.schemas import NO_BANK, NO_CREATOR
from fairtally.sources.store import open_store
from fairtally.sources.warehouse import Source, open_warehouse


def conform_filings(filings: DataFrame) -> DataFrame:
    """Parse each filing's keys, timestamp, phone and address, adding any ``reject_reason`` and the ``raw`` row."""
    typed = filings.select(
        col("id").alias("filing_id"),
        nullif(parse_key(col("bank_id")), lit(NO_BANK)).alias("bank_key"),
        nullif(parse_key(col("c_user")), lit(NO_CREATOR)).alias("creator_key"),
        parse_time(col("c_date")).alias("created_at"),
        readable_phone(coalesce("extentive52", "mobile_phone")).alias("phone"),
        null_if_blank(col("real_address")).alias("address"),
        struct(*filings.columns).alias("raw"),
    )
    reason = when(col("created_at").isNull(), "bad_time").when(
        col("creator_key").isNull(), "no_creator"
    )
    return typed.select(
        "filing_id",
        "bank_key",
        "creator_key",
        "created_at",
        col("created_at").cast("date").alias("created_date"),
        "phone",
        "address",
        reason.alias("reject_reason"),
        "raw",
    )


def filing_conformance(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Atomically overwrite ``accepted`` and ``quarantine`` in ``<output>/filings`` and return their union.

    Filings with an unparseable timestamp or no creator cannot be credited and are quarantined with their raw values.
    """
    warehouse = open_warehouse(spark, source)
    warehouse.verify(["filings"])
    filings = conform_filings(warehouse["filings"])
    is_accepted = col("reject_reason").isNull()
    store = open_store(spark, output, "filings")
    with store.transaction() as transaction:
        transaction.put_all(
            {
                "accepted": filings.filter(is_accepted).drop("reject_reason", "raw"),
                "quarantine": filings.filter(~is_accepted),
            }
        )
    return store.read("accepted").unionByName(
        store.read("quarantine").drop("raw"), allowMissingColumns=True
    )
