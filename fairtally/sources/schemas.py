"""Schema definitions and schema validation for the input tables."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from fairtally.functions.text import parse_key
from fairtally.functions.times import parse_time

SCHEMAS = {
    "loan_tasks": """
        id bigint, bank_id bigint, dot_id bigint, user_id bigint, a_user_id bigint, qrcode bigint,
        customer_id bigint, customer_name string, pro_id bigint, bank_pro_id bigint, loan_apply_id bigint,
        loan_apply_time timestamp_ntz, m_state int, rec_amount double, research_apply_id bigint,
        research_apply_time timestamp_ntz, research_over_time timestamp_ntz, research_status int, version_id bigint
    """,
    "filings": """
        id bigint, name string, bank_id string, c_date string, c_user string, id_card string,
        customer_owner_id string, mobile_phone string, extentive52 string, extentive45 string,
        data_source string, longitude double, latitude double, real_address string
    """,
    "applicants": "id bigint, bank_id bigint, name string, id_card string, mobile string",
    "survey_answers": "r_id bigint, research_id bigint",
    "photo_answers": "question_id bigint, research_id bigint",
    "exemptions": "id bigint, task_id bigint, xy_id bigint, group_id bigint",
    "survey_questions": """
        xy_id bigint, g_id bigint, version_id bigint, enable int, is_required boolean, is_entry boolean,
        statement_type int, group_enable boolean
    """,
    "managers": "id bigint, user_name string, bank_id bigint, dot_id bigint, account string",
    "roster": "bank_id string, bank_name string, manager_id string, manager_name string, account string",
    "qr_codes": "id bigint, name string, user_id bigint, label int, c_time timestamp_ntz",
    "banks": "id bigint, name string",
    "loan_products": "id bigint, name string",
}
TABLES = tuple(SCHEMAS)

# Columns that neither the audit nor the scoring reads. A source may omit them.
OPTIONAL_COLUMNS = {
    "loan_tasks": {"dot_id", "pro_id"},
    "filings": {"id_card", "customer_owner_id", "longitude", "latitude"},
    "managers": {"dot_id"},
}

# Sentinel keys that the warehouse uses for a missing bank or creator.
NO_BANK = -9999
NO_CREATOR = -1

# Maps each declared type to the source types that can be cast to it directly.
_CASTABLE = {
    "bigint": {"tinyint", "smallint", "int"},
    "int": {"tinyint", "smallint", "bigint"},
    "double": {"float", "decimal", "int", "bigint"},
    "string": {"tinyint", "smallint", "int", "bigint", "timestamp", "timestamp_ntz"},
    "timestamp_ntz": {"timestamp"},
}


class SchemaError(ValueError):
    """A source does not match its declared schema."""


def column_types(table: str) -> dict[str, str]:
    """Return the declared column names and types of ``table``, in schema order."""
    return dict(column.split() for column in SCHEMAS[table].split(","))


def find_schema_errors(
    table: str, df: DataFrame, require_all: bool = False
) -> list[str]:
    """List missing columns and type mismatches. Optional columns may be absent unless ``require_all`` is set."""
    actual_types = {name.lower(): dtype for name, dtype in df.dtypes}
    optional = set() if require_all else OPTIONAL_COLUMNS.get(table, set())
    errors = []
    for name, dtype in column_types(table).items():
        if name not in actual_types and name not in optional:
            errors.append(f"{table}.{name} is missing")
        elif actual_types.get(name, dtype) != dtype:
            errors.append(f"{table}.{name} is {actual_types[name]}, not {dtype}")
    return errors


def require_columns(table: str, df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select ``columns``, or raise a ``SchemaError`` listing the missing ones."""
    actual_columns = {name.lower() for name in df.columns}
    if errors := [
        f"{table}.{name} is missing" for name in columns if name not in actual_columns
    ]:
        raise SchemaError("; ".join(errors))
    return df.select(*columns)


def conform_to_schema(table: str, df: DataFrame) -> DataFrame:
    """Select the declared columns, filling missing optional ones with nulls. Raise ``SchemaError`` on a mismatch."""
    if errors := find_schema_errors(table, df):
        raise SchemaError("; ".join(errors))
    actual_columns = {name.lower() for name in df.columns}
    fields = column_types(table).items()
    return df.select(
        [
            name if name in actual_columns else lit(None).cast(dtype).alias(name)
            for name, dtype in fields
        ]
    )


def convert_types(table: str, df: DataFrame) -> DataFrame:
    """Cast source columns, such as timestamps and IDs stored as strings, to their declared types.

    Invalid values become null. Timezone-aware timestamps become wall-clock time in the session time zone.
    """
    declared_types = column_types(table)
    casts = {
        name: _build_cast_expression(name, dtype, declared_types.get(name.lower()))
        for name, dtype in df.dtypes
    }
    return df.withColumns(
        {name: column for name, column in casts.items() if column is not None}
    )


def _build_cast_expression(
    name: str, source_type: str, target_type: str | None
) -> Column | None:
    if source_type == "string" and target_type == "timestamp_ntz":
        return parse_time(col(name))
    if source_type == "string" and target_type in ("bigint", "int"):
        return parse_key(col(name)).try_cast(target_type)
    if source_type.partition("(")[0] in _CASTABLE.get(target_type, ()):
        return col(name).try_cast(target_type)
    return None
