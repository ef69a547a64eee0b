"""Spreadsheet-compatible CSV files that round-trip losslessly through Spark.

Nulls are written as blank cells and empty strings as ``""``. Leading and trailing whitespace, quotes, backslashes
and line breaks are preserved.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
# Spreadsheets are limited to 1,048,576 rows.
MAX_SHEET_ROWS = 1_000_000

_CSV_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def write_sheets(df: DataFrame, folder: str, split_by: Sequence[str] = ()) -> None:
    """Write ``df`` to a new folder as CSV files with a header, partitioned by ``split_by``.

    Each file starts with a byte order mark, which spreadsheets need to detect UTF-8. A small partition is
    written as one file; a large one is split across several tasks.
    """
    first_column = next(name for name in df.columns if name not in split_by)
    if split_by:
        df = df.hint("rebalance", *split_by)
    writer = df.withColumnRenamed(
        first_column, BYTE_ORDER_MARK + first_column
    ).write.partitionBy(*split_by)
    writer.options(
        **_CSV_OPTIONS, header=True, lineSep="\n", maxRecordsPerFile=MAX_SHEET_ROWS
    ).csv(folder)


def read_sheets(
    spark: SparkSession, path: str, schema: StructType | str, **options: bool | str
) -> DataFrame:
    """Read a CSV file, or a folder recursively, matching columns by position. Fail on malformed rows."""
    # Spark reads a blank cell as this sentinel and then nulls every cell equal to it, so it must not occur in the data.
    null_sentinel = uuid.uuid4().hex
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, header=True, nullValue=null_sentinel, multiLine=True
    )
    return (
        reader.options(mode="FAILFAST", recursiveFileLookup=True)
        .options(**options)
        .csv(path)
    )


def read_sheets_as_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of CSV files as strings, taking column names from the header. Empty cells become null."""
    df = spark.read.options(
        **_CSV_OPTIONS, header=True, multiLine=True, mode="FAILFAST"
    ).csv(folder)
    return df.toDF(*(name.removeprefix(BYTE_ORDER_MARK) for name in df.columns))
