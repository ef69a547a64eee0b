"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé lö 水".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "a",
    "Two Words",
    "  leading and trailing  ",
    "nul\x00inside and a\x1fseparator",
    "İstanbul ẞ ǅ ÀÉÎ no\xa0break wide　space",
    "😀 emoji 👩‍👩‍👧 and 𠜎 beyond the basic plane",
    "<s>markup</s> <unk> <0x41> ▁marks▁ �",
]


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(seed: int, count: int) -> str:
    return " ".join(words(seed, count))


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return make_df(spark, list(enumerate(texts)))


def make_df(
    spark: SparkSession,
    rows: Sequence[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    return spark.createDataFrame(rows, schema).coalesce(3)


def read_sample_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def remove_text_spans(text: str, spans: Iterable[tuple[int, int]]) -> str:
    for start, end in sorted(spans, reverse=True):
        text = text[:start] + text[end:]
    return text
