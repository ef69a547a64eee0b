"""Count the timestamps, keys, phones and ID cards that fail to parse. The rules silently treat these as null."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, inline, lit, struct

from fairtally.functions.text import decode_base64, parse_key, readable_phone
from fairtally.functions.times import parse_time
from fairtally.operators.joins import stacked
from fairtally.sources.warehouse import Source, open_warehouse

# String columns that need parsing or decoding, mapped to their parsers.
COLUMN_PARSERS = {
    "filings": {
        "c_date": parse_time,
        "bank_id": parse_key,
        "c_user": parse_key,
        "mobile_phone": readable_phone,
        "extentive52": readable_phone,
    },
    "applicants": {"id_card": decode_base64, "mobile": decode_base64},
    "roster": {"bank_id": parse_key, "manager_id": parse_key},
}


def parse_loss_counters(table: str) -> list[Column]:
    """Build a table's aggregate expressions: ``n_rows``, plus non-null and parsed counts for each parsed column."""
    counters = [count("*").alias("n_rows")]
    for column, parse in COLUMN_PARSERS[table].items():
        counters += [
            count(column).alias(f"{column}_stored"),
            count(parse(col(column))).alias(f"{column}_read"),
        ]
    return counters


def summarize_parse_losses(counts: Mapping[str, DataFrame]) -> DataFrame:
    """Build the ``parse_loss_report`` output from each table's single row of ``parse_loss_counters`` aggregates."""

    def build_report_row(column: str) -> Column:
        n_rows = col("n_rows")
        n_non_null = col(f"{column}_stored")
        n_parsed = col(f"{column}_read")
        metrics = {
            "n_rows": n_rows,
            "n_null": n_rows - n_non_null,
            "n_lost": n_non_null - n_parsed,
            "n_read": n_parsed,
        }
        metric_columns = (
            metric.cast("long").alias(name) for name, metric in metrics.items()
        )
        return struct(lit(column).alias("column_name"), *metric_columns)

    return stacked(
        df.select(
            lit(table).alias("table_name"),
            inline(array(*map(build_report_row, COLUMN_PARSERS[table]))),
        )
        for table, df in counts.items()
    )


def parse_loss_report(spark: SparkSession, source: Source) -> DataFrame:
    """Count null, unparseable and parsed values across all rows for each column in ``COLUMN_PARSERS``.

    Placeholder keys such as -1 parse successfully. Empty strings fail as timestamps or keys but are accepted as
    phones or ID cards.
    """
    warehouse = open_warehouse(spark, source)
    return summarize_parse_losses(
        {
            table: warehouse[table].agg(*parse_loss_counters(table))
            for table in COLUMN_PARSERS
        }
    )
