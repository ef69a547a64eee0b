"""Read and write the roster, a manually maintained CSV sheet of the managers enrolled in the campaign."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count,
    min_by,
    monotonically_increasing_id,
    struct,
    translate,
    when,
)

from fairtally.functions.text import parse_key
from fairtally.sources.schemas import SCHEMAS, SchemaError
from fairtally.sources.sheets import BYTE_ORDER_MARK, read_sheets, write_sheets
from fairtally.sources.store import open_store

# Maps column names to CSV headings.
ROSTER_HEADER = {
    "bank_id": "银行ID",
    "bank_name": "银行名称",
    "manager_id": "客户经理ID",
    "manager_name": "客户经理名称",
    "account": "客户经理账号",
}


def write_roster_sheet(roster: DataFrame, folder: str) -> None:
    """Write a roster as CSV to a new folder, for example to distribute it for corrections."""
    write_sheets(
        roster.select(
            [col(column).alias(heading) for column, heading in ROSTER_HEADER.items()]
        ),
        folder,
    )


def read_roster_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read a roster CSV file or folder as strings. Raise ``SchemaError`` if any file has an unexpected header."""
    expected = list(ROSTER_HEADER.values())
    # Read one extra column to detect headers with too many fields.
    lines = read_sheets(
        spark,
        path,
        f"{SCHEMAS['roster']}, surplus string",
        header=False,
        mode="PERMISSIVE",
    )
    numbered_lines = lines.select(
        col("_metadata.file_path").alias("file"),
        monotonically_increasing_id().alias("line"),
        array_join(array(*lines.columns), ",", "").alias("cells"),
    )
    headers = numbered_lines.groupBy("file").agg(
        translate(min_by("cells", "line"), BYTE_ORDER_MARK + '"', "").alias("cells")
    )
    mismatch = when(col("cells") != ",".join([*expected, ""]), struct("file", "cells"))
    n_files, bad_header = headers.agg(count("*"), F.min(mismatch)).first()
    if n_files == 0:
        raise SchemaError(f"there is no roster sheet with a header at {path}")
    if bad_header is not None:
        raise SchemaError(
            f"{bad_header.file} has the header {bad_header.cells.rstrip(',')}, not {','.join(expected)}"
        )
    return read_sheets(spark, path, SCHEMAS["roster"])


def load_roster(
    spark: SparkSession, sheet_path: str, output: str | None = None
) -> DataFrame:
    """Overwrite the table in ``<output>/roster`` with the sheet's rows and return it.

    Raw values are preserved. ``bank_key`` and ``manager_key`` hold the ids parsed as integers, or null where
    spreadsheet software has corrupted them.
    """
    keys = {
        "bank_key": parse_key(col("bank_id")),
        "manager_key": parse_key(col("manager_id")),
    }
    roster = read_roster_sheet(spark, sheet_path).withColumns(keys)
    store = open_store(spark, output, "roster")
    with store.transaction() as transaction:
        transaction.put("roster", roster)
    return store.read("roster")
