"""Prepare training tokens from raw documents: filter toxicity, deduplicate, decontaminate, redact PII and tokenize.

Each stage takes the session, the previous stage's output, and the directory containing the ``documents``,
``labels`` and ``benchmark`` Parquet tables. Every stage except the last returns its input columns, regardless of
their names. Null text is treated as empty, other nulls pass through, and empty input produces empty output.

    spark-submit corpus_pipeline.py /data/corpus /data/corpus-tokens

Rerun the same command to resume an interrupted run.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit

from fairtally.functions.checksums import checksum, fingerprint
from fairtally.llm.decontamination import drop_contaminated
from fairtally.llm.frames import read_table, spare_name
from fairtally.llm.pii import redact_pii, train_tagger
from fairtally.llm.pii_examples import generate_labelled_examples
from fairtally.llm.queries import toxicity_model
from fairtally.llm.sentence_pieces import load_model, round_trip
from fairtally.llm.simhash import drop_near_duplicates
from fairtally.llm.toxicity import drop_toxic
from fairtally.session import build_session
from fairtally.sources.store import Store
from fairtally.workspace import new_scratch_folder


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or higher, using a model trained on the ``labels`` table."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by SimHash over 3-word shingles, keeping the row with the lowest id in each cluster.

    Documents are linked at a Hamming distance of 2 or less. Exact duplicates share a cluster, as do all texts
    without words.
    """
    return drop_near_duplicates(docs)


def without_contaminated(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which passages matching the ``benchmark`` table cover at least 5% of the words."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def redacted(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if that column exists."""
    docs = redact_pii(docs, train_tagger(generate_labelled_examples(spark)))
    return docs.withColumns(
        {
            name: length("text").cast(dtype)
            for name, dtype in docs.dtypes
            if name == "n_chars"
        }
    )


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Append the SentencePiece ``ids``, ``n_tokens`` and ``round_trips`` (whether the ids decode back to the text).

    Input columns are unchanged. On a name collision, the new column is prefixed with ``piece_`` until it is unique.
    """
    existing_names = {name.lower() for name in docs.columns}
    pieces_col = spare_name("pieces")

    def get_unique_name(name: str) -> str:
        return get_unique_name(f"piece_{name}") if name in existing_names else name

    new_columns = {
        get_unique_name(name): col(pieces_col)[name] for name in ("ids", "n_tokens")
    }
    new_columns[get_unique_name("round_trips")] = col(pieces_col)[
        "decoded"
    ] == coalesce("text", lit(""))
    return (
        docs.withColumn(pieces_col, round_trip("text", load_model()))
        .withColumns(new_columns)
        .drop(pieces_col)
    )


STAGES = [
    ("toxicity", without_toxic),
    ("simhash_near_dedup", without_near_duplicates),
    ("benchmark_decontamination", without_contaminated),
    ("pii", redacted),
    ("sentencepiece", tokenized),
]


def _input_fingerprint(spark: SparkSession, sf_dir: str) -> str:
    """Return a checksum of the input files' paths, sizes and modification times, without reading their contents."""
    table_paths = [
        f"{sf_dir}/{table}.parquet" for table in ("documents", "labels", "benchmark")
    ]
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(table_paths)
    )
    return files.agg(checksum(["path", "length", "modificationTime"])).first()[0]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the final stage's output.

    Each stage's output is committed to the ``Store`` at ``output`` as a Parquet table named after the stage, then
    read back for the next stage. The default is a new store in the cluster's shared directory. Stages already
    completed there for the same input are skipped. Use a new ``output`` after changing stage code or the tokenizer.
    """
    store = Store(spark, output or new_scratch_folder(spark, "corpus"))
    docs = read_table(spark, sf_dir, "documents")
    version = _input_fingerprint(spark, sf_dir)
    for name, stage in STAGES:
        version = fingerprint(version, name)
        if store.progress.get(name) != version:
            with store.transaction() as transaction:
                result = stage(spark, docs, sf_dir)
                result.write.parquet(transaction.new_part(name, result.schema))
                transaction.progress[name] = version
        docs = store.read(name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "input",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output",
        help="the folder that gets one table per stage; give it again to resume",
    )
    args = parser.parse_args()
    docs = run(build_session("corpus-pipeline"), args.input, args.output)
    *_, n_tokens_col, _ = docs.columns
    docs.agg(count("*").alias("documents"), F.sum(n_tokens_col).alias("tokens")).show()


if __name__ == "__main__":
    main()
