"""Streaming jobs that consume ``filings``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_from_unix_date,
    inline,
    lit,
    struct,
    transform,
)

from fairtally.functions.times import day_number, second_number, from_second_number
from fairtally.operators.bursts import merge_runs
from fairtally.operators.joins import stacked
from fairtally.operators.per_key import first_per_key
from fairtally.plans.filings import ADDRESS_KEY, FILING_ORDER, get_scorable_filings
from fairtally.sources.keyed import KeyedTable
from fairtally.sources.store import StoreView, Transaction
from fairtally.streaming.bursts import daily_runs
from fairtally.streaming.live import LiveJob
from fairtally.streaming.lookups import Lookups
from fairtally.streaming.per_key import FrequencyCap
from fairtally.streaming.state import pre_aggregate


class FirstFilingRegister(LiveJob):
    """Tracks the earliest filing per phone number. A late-arriving earlier filing replaces the stored one."""

    follows = ("filings",)
    table = KeyedTable(
        "register",
        "phone string, filing_id bigint, c_user string, created_at timestamp_ntz, n_repeats bigint",
        keys=("phone",),
    )

    def updates(self, lookups: Lookups) -> DataFrame:
        filings_df = get_scorable_filings(self.warehouse, self.config).select(
            "phone", *FILING_ORDER, "c_user"
        )
        return first_per_key(
            filings_df, ["phone"], FILING_ORDER, n_repeats=count("*") - 1
        )


class BurstAlerts(LiveJob):
    """Detects runs of two or more filings that a creator entered in quick succession, including open runs.

    The table stores runs per creator and day. Runs that span midnight are merged on read.
    """

    follows = ("filings",)
    table = KeyedTable(
        "runs",
        "c_user string, day date, runs array<struct<started_at timestamp_ntz, ended_at timestamp_ntz, n_rows bigint>>",
        keys=("c_user", "day"),
    )

    def updates(self, lookups: Lookups) -> DataFrame:
        filings_df = get_scorable_filings(self.warehouse, self.config).withColumn(
            "second", second_number(col("created_at"))
        )
        timestamped_runs = transform(
            "runs",
            lambda run: struct(
                from_second_number(run["first"]).alias("started_at"),
                from_second_number(run["last"]).alias("ended_at"),
                run["n_rows"].alias("n_rows"),
            ),
        )
        daily_runs_df = daily_runs(filings_df, ["c_user"], self.config.burst_seconds)
        return daily_runs_df.withColumns(
            {
                "day": from_second_number(col("day")).cast("date"),
                "runs": timestamped_runs,
            }
        )

    def apply(self, transaction: Transaction, batch_df: DataFrame) -> None:
        super().apply(transaction, batch_df)
        transaction.progress["burst_seconds"] = self.config.burst_seconds

    @classmethod
    def result(cls, store: StoreView) -> DataFrame:
        daily_runs_df = cls.table.read(store).select("c_user", inline("runs"))
        merged_runs_df = merge_runs(
            daily_runs_df, ["c_user"], store.progress.get("burst_seconds", 0)
        )
        return merged_runs_df.filter(col("n_rows") > 1).withColumnRenamed(
            "n_rows", "n_filings"
        )


class AddressCapCounts(LiveJob):
    """Counts filings per creator and day that are within the address cap, exceed it, or have no address.

    Once an address exceeds the cap, its earlier filings are reclassified as over the cap on their original days.
    """

    follows = ("filings",)
    table = KeyedTable(
        "daily_counts",
        "c_user string, day date, n_passing bigint, n_over_cap bigint, n_no_address bigint",
        keys=("c_user", "day"),
    )

    def updates(self, lookups: Lookups) -> DataFrame:
        filings_df = get_scorable_filings(self.warehouse, self.config).dropna(
            subset="c_user"
        )
        filings_df = filings_df.withColumn(
            "holder", day_number(col("created_at")).cast("long")
        )
        address_uses_df = pre_aggregate(
            filings_df.dropna(subset="address"),
            [*ADDRESS_KEY, "holder"],
            n=("count", "filing_id"),
        )
        cap = FrequencyCap(self.config.max_address_uses)
        deltas_df = cap.over(
            address_uses_df, ADDRESS_KEY, "n", "holder", col("n").alias("amount")
        )
        no_address_df = filings_df.filter(col("address").isNull()).select(
            "c_user", "holder", lit(1).alias("blank")
        )
        delta_columns = {
            "n_passing": "within",
            "n_over_cap": "over",
            "n_no_address": "blank",
        }
        grouped = stacked([deltas_df, no_address_df]).groupBy(
            "c_user", date_from_unix_date("holder").alias("day")
        )
        return grouped.agg(
            *(
                F.sum(coalesce(column, lit(0))).alias(name)
                for name, column in delta_columns.items()
            )
        )
