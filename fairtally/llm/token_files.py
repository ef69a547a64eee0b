"""Flat token files in the format trainers read: little-endian ids, an end id after each document, and no index.

To count each document's tokens, the files are split into blocks that tasks scan independently for the end id. A
block determines the length of every document but its first, which may start in an earlier block. A prefix scan
over one summary row per block finds that start, so a document may span any number of blocks and a file may be of
any size.

Token files contain no document ids, so ``export_tokens`` writes a sidecar id file (a register) for each of them.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    explode,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    raise_error,
    sequence,
    split,
    substring,
    substring_index,
    translate,
    try_element_at,
    when,
)
from pyspark.sql.types import StructType

from fairtally.llm.arrays import RaggedArray, list_values, lengths_to_offsets
from fairtally.llm.frames import apply_blockwise
from fairtally.sources.files import Folder
from fairtally.sources.store import empty_dataframe
from fairtally.workspace import materialize

BLOCK_TOKENS = 1 << 22
_BLOCKS_PER_TASK = 16
_SCAN_SCHEMA = "file string, first long, n_file_tokens long, ends array<long>"
_TOKEN_COUNT_SCHEMA = "id long, file string, doc_index long, start long, n_tokens long"
_ENTRY_SYMBOLS = "0123456789-,"


@dataclass(frozen=True)
class TokenFormat:
    """Token file layout: unsigned ids of ``width`` bytes, with ``end_id`` after each document."""

    end_id: int
    width: int = 2

    def __post_init__(self) -> None:
        if self.width not in (2, 4) or not 0 <= self.end_id < 256**self.width:
            raise ValueError("width must be 2 or 4 bytes, and end_id must fit it")

    @property
    def dtype(self) -> np.dtype:
        return np.dtype(f"<u{self.width}")

    @property
    def text_options(self) -> dict[str, str]:
        """Options for Spark's text source, which copies bytes unchanged, with the end id as the line separator."""
        return {
            "encoding": "ISO-8859-1",
            "lineSep": self.end_id.to_bytes(self.width, "little").decode("latin-1"),
        }

    @property
    def entry_symbols(self) -> str:
        """The characters that encode register entries. Any that is a byte of the end id is replaced by a letter."""
        separator = self.text_options["lineSep"]
        substitutes = (letter for letter in "abcd" if letter not in separator)
        return "".join(
            next(substitutes) if symbol in separator else symbol
            for symbol in _ENTRY_SYMBOLS
        )


def _pack_token_ids(ids: Column | str, format: TokenFormat) -> Column:
    def pack(id_lists: pa.Array) -> pa.Array:
        values, offsets = list_values(id_lists)
        packed = values.astype(format.dtype)
        if (packed != values).any() or (packed == format.end_id).any():
            raise ValueError(f"a document holds an id that {format} cannot store")
        return RaggedArray(packed, offsets).to_binary().cast(pa.binary())

    return apply_blockwise(pack, "binary", ids).cast("string")


def write_token_files(
    docs: DataFrame, folder: str, format: TokenFormat, ids: Column | str = "ids"
) -> None:
    """Write each partition of ``docs`` in row order to ``folder``, which may be on any store but must not exist.

    A null list is written as an empty document and null ids are skipped. An id that does not fit the format, or
    equals its end id, raises an error. If ``ids`` is the encoder expression itself, encoding and packing run in
    the same Python worker.
    """
    docs.select(_pack_token_ids(ids, format)).write.options(**format.text_options).text(
        folder, "none"
    )


def export_tokens(
    docs: DataFrame,
    folder: str,
    format: TokenFormat,
    ids: Column | str = "ids",
    id: str = "doc_id",
) -> None:
    """Write token files to ``<folder>/content=tokens`` and a register for each to ``content=registers``.

    Token files are written as in ``write_token_files``. A register has its token file's name and one ``index,id``
    entry per document. One task writes both from the same rows and commits them together, so they stay consistent
    regardless of row order or task retries. Every row becomes a document, even if its integer ``id`` is null or
    duplicated. Other columns are ignored.
    """
    # The low 33 bits hold the row number within the partition.
    row_index = monotonically_increasing_id() % 2**33
    packed_df = docs.select(
        col(id).cast("long").alias("id"),
        _pack_token_ids(ids, format).alias("tokens"),
        row_index.alias("index"),
    )
    entry = translate(
        concat_ws(",", "index", "id"), _ENTRY_SYMBOLS, format.entry_symbols
    )
    line_by_content = create_map(lit("tokens"), col("tokens"), lit("registers"), entry)
    lines_df = packed_df.select(
        "index", explode(line_by_content).alias("content", "line")
    ).sortWithinPartitions("content", "index")
    writer = lines_df.drop("index").write.partitionBy("content")
    writer.options(maxRecordsPerFile=0, **format.text_options).text(folder, "none")


def count_exported_tokens(
    spark: SparkSession, folder: str, format: TokenFormat, id: str = "doc_id"
) -> DataFrame:
    """Return ``id``, ``file`` name, ``doc_index``, ``start`` and ``n_tokens`` for each row ``export_tokens`` wrote.

    The counts come from scanning the token files alone; the registers only supply the document ids.
    """
    if (export_folder := Folder(spark, folder)).exists("") and not export_folder.exists(
        "content=tokens"
    ):
        return empty_dataframe(
            spark, StructType.fromDDL(_TOKEN_COUNT_SCHEMA)
        ).withColumnRenamed("id", id)
    entry = split(translate("value", format.entry_symbols, _ENTRY_SYMBOLS), ",").cast(
        "array<long>"
    )
    registers_df = spark.read.options(**format.text_options).text(
        f"{folder}/content=registers"
    )
    doc_ids_df = registers_df.select(
        "_metadata.file_name", entry[0], get(entry, 1)
    ).toDF("file", "doc_index", "id")
    counts_df = count_tokens(spark, f"{folder}/content=tokens", format)
    joined_df = counts_df.withColumn("file", substring_index("file", "/", -1)).join(
        doc_ids_df, ["file", "doc_index"], "left"
    )
    return joined_df.select(
        col("id").alias(id), "file", "doc_index", "start", "n_tokens"
    )


def count_tokens(
    spark: SparkSession,
    path: str,
    format: TokenFormat,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return ``file``, ``doc_index``, ``start``, ``n_tokens`` and ``is_ended`` for each document at ``path``.

    ``doc_index`` and the token offset ``start`` are zero-based within each file. ``n_tokens`` excludes the end id,
    so two consecutive end ids delimit an empty document. Tokens after a file's last end id form an unterminated
    document. An empty file has no documents, and a file truncated in the middle of an id raises an error.

    Blocks are read by byte range through Arrow, which supports mounted folders, HDFS, S3, GCS and Azure. For a
    store that only Spark can open, a task loads one file at a time and splits it; Spark rejects files over 2 GB.
    """
    blocks_df = _blocks(spark, path, format, block_tokens)
    scanned_df = materialize(
        blocks_df.mapInArrow(
            partial(_scan_document_ends, format=format, block_tokens=block_tokens),
            _SCAN_SCHEMA,
        )
    )
    n_ends = F.size("ends").alias("n_ends")
    last_end = try_element_at("ends", lit(-1)).alias("last_end")
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_df = scanned_df.select("file", "first", n_ends, last_end).select(
        "file",
        "first",
        coalesce(F.sum("n_ends").over(preceding_window), lit(0)).alias("n_earlier"),
        coalesce(F.max("last_end").over(preceding_window), lit(-1)).alias(
            "earlier_end"
        ),
    )
    previous_ends = F.slice(concat(array("earlier_end"), "ends"), 1, F.size("ends"))
    bounds = arrays_zip(previous_ends.alias("previous"), col("ends").alias("own"))
    documents_df = scanned_df.join(prefix_df, ["file", "first"]).select(
        "file", "n_earlier", "n_file_tokens", posexplode(bounds).alias("turn", "end")
    )
    return documents_df.select(
        "file",
        (col("n_earlier") + col("turn")).alias("doc_index"),
        (col("end.previous") + 1).alias("start"),
        (col("end.own") - col("end.previous") - 1).alias("n_tokens"),
        (col("end.own") < col("n_file_tokens")).alias("is_ended"),
    )


def _blocks(
    spark: SparkSession, path: str, format: TokenFormat, block_tokens: int
) -> DataFrame:
    """List each block's ``file`` and ``first`` token offset, plus its ``content`` if Arrow cannot read the store."""
    truncation_error = raise_error(concat("path", lit(" ends in the middle of an id")))
    n_tokens = when(
        col("length") % format.width == 0, expr(f"length div {format.width}")
    ).otherwise(truncation_error)
    files_df = spark.read.format("binaryFile").load(path).filter(col("length") > 0)
    block_starts = explode(sequence(lit(0), n_tokens - 1, lit(block_tokens)))
    block_cols = (
        col("path").alias("file"),
        block_starts.alias("first"),
        n_tokens.alias("n_file_tokens"),
    )
    if not all(_arrow_can_open(file.path) for file in files_df.select("path").take(1)):
        block_bytes = substring(
            "content",
            (col("first") * format.width + 1).cast("int"),
            block_tokens * format.width,
        )
        return files_df.select(*block_cols, "content").withColumn(
            "content", block_bytes
        )
    blocks_df = files_df.select(*block_cols, lit(None).cast("binary").alias("content"))
    return blocks_df.repartition(
        max(
            spark.sparkContext.defaultParallelism, blocks_df.count() // _BLOCKS_PER_TASK
        )
    )


def _scan_document_ends(
    batches: Iterator[pa.RecordBatch], format: TokenFormat, block_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Yield each block with the file-relative token offsets at which its documents end."""
    for batch in batches:
        block_metadata = batch.drop_columns("content")
        for row_index, block in enumerate(batch.to_pylist()):
            start = block["first"]
            end = min(block["first"] + block_tokens, block["n_file_tokens"])
            data = block["content"] or _read_range(
                block["file"], start * format.width, (end - start) * format.width
            )
            tokens = np.frombuffer(data, format.dtype, end - start)
            doc_ends = start + np.flatnonzero(tokens == format.end_id)
            if end == block["n_file_tokens"] and tokens[-1] != format.end_id:
                doc_ends = np.append(doc_ends, end)
            yield block_metadata[row_index : row_index + 1].append_column(
                "ends",
                RaggedArray(doc_ends, lengths_to_offsets([len(doc_ends)])).to_lists(),
            )


def _arrow_can_open(path: str) -> bool:
    try:
        _read_range(path, 0, 1)
    except (OSError, pa.ArrowException):
        return False
    return True


def _read_range(path: str, offset: int, size: int) -> bytes:
    filesystem, file_path = FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", path), safe="/:@")
    )
    with filesystem.open_input_file(file_path) as file:
        return file.read_at(size, offset)
