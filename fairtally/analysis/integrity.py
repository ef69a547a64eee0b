"""Referential integrity checks for null and dangling foreign keys, which silently drop rows or leave names missing."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from fairtally.functions.text import spelled_id
from fairtally.operators.joins import stacked
from fairtally.sources.schemas import column_types
from fairtally.sources.warehouse import Source, Warehouse, open_warehouse


class ColumnRef(NamedTuple):
    table: str
    column: str


# Maps each parent key to the foreign keys that reference it.
FOREIGN_KEYS = {
    ColumnRef("banks", "id"): [
        ColumnRef("loan_tasks", "bank_id"),
        ColumnRef("applicants", "bank_id"),
        ColumnRef("managers", "bank_id"),
        ColumnRef("filings", "bank_id"),
    ],
    ColumnRef("managers", "id"): [
        ColumnRef("loan_tasks", "user_id"),
        ColumnRef("loan_tasks", "a_user_id"),
        ColumnRef("qr_codes", "user_id"),
        ColumnRef("filings", "c_user"),
        ColumnRef("roster", "manager_id"),
    ],
    ColumnRef("qr_codes", "id"): [ColumnRef("loan_tasks", "qrcode")],
    ColumnRef("applicants", "id"): [ColumnRef("loan_tasks", "customer_id")],
    ColumnRef("loan_products", "id"): [ColumnRef("loan_tasks", "bank_pro_id")],
    ColumnRef("survey_questions", "version_id"): [
        ColumnRef("loan_tasks", "version_id")
    ],
    ColumnRef("loan_tasks", "id"): [ColumnRef("exemptions", "task_id")],
    ColumnRef("loan_tasks", "research_apply_id"): [
        ColumnRef("survey_answers", "research_id"),
        ColumnRef("photo_answers", "research_id"),
    ],
}
_FOREIGN_KEY_REFS = [
    (fk, parent_index)
    for parent_index, fks in enumerate(FOREIGN_KEYS.values())
    for fk in fks
]


def _foreign_key_values(
    warehouse: Warehouse, fk_index: int, fk: ColumnRef, parent_index: int
) -> DataFrame:
    """Select a foreign key's values as ``key``. Strings that are not valid ids go to ``junk``, with a null ``key``."""
    df, value = warehouse[fk.table], col(fk.column)
    if column_types(fk.table)[fk.column] == "string":
        key = spelled_id(value)
        invalid_value = when(key.isNull(), value)
    else:
        key = value
        invalid_value = lit(None).cast("string")
    return df.select(lit(fk_index), lit(parent_index), key, invalid_value).toDF(
        "pointer", "target", "key", "junk"
    )


def source_integrity_check(spark: SparkSession, source: Source) -> DataFrame:
    """Count total rows, nulls, dangling rows and distinct dangling values for each foreign key.

    Values are aggregated before the lookup, so a hot or repeated key contributes only one row to the join.
    """
    warehouse = open_warehouse(spark, source)
    child_dfs = [
        _foreign_key_values(warehouse, fk_index, *ref)
        for fk_index, ref in enumerate(_FOREIGN_KEY_REFS)
    ]
    parent_dfs = [
        warehouse[key.table].select(
            lit(parent_index).alias("target"), col(key.column).alias("key")
        )
        for parent_index, key in enumerate(FOREIGN_KEYS)
    ]
    value_counts = (
        stacked(child_dfs).groupBy("pointer", "target", "key", "junk").count()
    )
    parent_keys = stacked(parent_dfs).distinct().withColumn("found", lit(True))

    is_null = col("key").isNull() & col("junk").isNull()
    is_dangling = ~is_null & col("found").isNull()
    fk_metrics = (
        value_counts.join(parent_keys, ["key", "target"], "left")
        .groupBy("pointer")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(when(is_null, col("count"))).alias("n_null"),
            F.sum(when(is_dangling, col("count"))).alias("n_dangling"),
            count_if(is_dangling).alias("n_dangling_values"),
        )
    )
    name_parts = lit([list(fk) for fk, _ in _FOREIGN_KEY_REFS])[col("id")]
    all_fks = spark.range(len(_FOREIGN_KEY_REFS), numPartitions=1).select(
        col("id").alias("pointer"),
        name_parts[0].alias("table_name"),
        name_parts[1].alias("column_name"),
    )
    return all_fks.join(fk_metrics, "pointer", "left").drop("pointer").fillna(0)
