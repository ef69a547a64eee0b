"""Spark helpers shared by the operators, such as applying Arrow kernels to columns and building document keys."""

import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from fairtally.llm.arrays import slice_by_budget

BLOCK_BYTES = 1 << 19
DOCUMENT_KEY = ["doc", "version"]
_MAX_ID = 2**63 - 1


def read_table(spark: SparkSession, base_path: str, table: str) -> DataFrame:
    """Read ``<base_path>/<table>.parquet``, repartitioning by its first column if it has fewer partitions than cores."""
    df = spark.read.parquet(f"{base_path}/{table}.parquet")
    parallelism = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism, df[0]).sortWithinPartitions(df[0])


def sanitize_text(text: Column | str) -> Column:
    """Prepare ``text`` for the kernels by replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(make_valid_utf8(column.cast("string")), lit(""))


def apply_blockwise(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    column: Column | str,
    block_size: int = BLOCK_BYTES,
) -> Column:
    """Apply ``kernel`` to a column of arrays or non-null strings, in blocks of about ``block_size`` elements or bytes.

    A task's working memory therefore scales with the longest value, not the batch size. Values are never split.
    """

    @arrow_udf(return_type)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            if pa.types.is_list(batch.type):
                sizes = pc.list_value_length(batch).fill_null(0)
            else:
                batch = batch.cast(pa.string())
                sizes = pc.binary_length(batch)
            for block_slice in slice_by_budget(sizes.to_numpy(), block_size):
                yield kernel(batch[block_slice])

    # The kernels are deterministic. The flag only stops the optimizer from evaluating the UDF twice for a filter.
    return apply_kernel.asNondeterministic()(column)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Split batches as ``apply_blockwise`` does and yield each block with its ``text`` column, which must be non-null."""
    for batch in batches:
        for block_slice in slice_by_budget(
            pc.binary_length(batch["text"]).to_numpy(), BLOCK_BYTES
        ):
            yield batch[block_slice], batch["text"][block_slice].cast(pa.string())


def struct_array(**fields: pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def spare_name(purpose: str) -> str:
    """Return a unique temporary column name that will not collide with input columns."""
    return f"{purpose}_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, replacing existing columns with the same names."""
    temp_col = spare_name("fields")
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def document_key(id_col: str, text_col: str) -> list[Column]:
    """Return the ``DOCUMENT_KEY`` columns, which identify and order documents even with null or duplicate integer ids.

    Documents with a null id sort last. Rows with the same id and text are the same document; rows with the same
    id but different text are distinct documents.
    """
    return [
        coalesce(col(id_col).cast("long"), lit(_MAX_ID)).alias("doc"),
        xxhash64(text_col).alias("version"),
    ]


def salted_join(
    df: DataFrame,
    summary_df: DataFrame,
    join_key: str,
    salt_by: Column,
    n_salts: int = 1024,
) -> DataFrame:
    """Join ``df`` to ``summary_df``, which has one row per key, salting with a hash of ``salt_by`` to reduce skew.

    Each summary row is replicated only for the salts that occur with its key, so rare keys add no overhead.
    """
    salted_df = df.withColumn("salt", pmod(xxhash64(salt_by), lit(n_salts)))
    replicated_df = (
        salted_df.select(join_key, "salt").distinct().join(summary_df, join_key)
    )
    return salted_df.join(replicated_df, [join_key, "salt"]).drop("salt")
