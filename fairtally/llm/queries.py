"""Queries that run each operator with production settings on its full input table in a Parquet folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from fairtally.llm.chunk_dedup import remove_repeated_chunks
from fairtally.llm.decontamination import mark_contamination
from fairtally.llm.frames import read_table
from fairtally.llm.html_text import extract_main_text
from fairtally.llm.mixing import (
    MixConfig,
    assign_cyclic_weights,
    plan_copies,
    word_count,
)
from fairtally.llm.pii import detect_pii, train_tagger
from fairtally.llm.pii_examples import generate_labelled_examples
from fairtally.llm.pii_rules import KINDS
from fairtally.llm.sentence_pieces import load_model, tokenize
from fairtally.llm.simhash import near_duplicate_groups
from fairtally.llm.suffix_dedup import remove_repeated_passages
from fairtally.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from fairtally.llm.vector_search import quantize_vector, top_inner_products
from fairtally.workspace import materialize


def _list_digest(values: Column | str) -> Column:
    return sha2(array_join(values, ","), 256)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    return extract_main_text(read_table(spark, folder, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 3 == 1


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train a toxicity model on the folder's labelled documents, holding out a third for evaluation."""
    docs, labels = (
        spark.read.parquet(f"{folder}/{table}.parquet")
        for table in ("documents", "labels")
    )
    return train_toxicity(docs, labels.filter(~_is_held_out()))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score, prediction and held-out flag (null if the id is null)."""
    scored = score_toxicity(
        read_table(spark, folder, "documents"), toxicity_model(spark, folder)
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return the PII spans in each document, formatted as ``kind:start:end``.

    The per-kind counts and the digest cover only rule-based spans. ``spans`` also includes the ``n_added`` extra
    spans predicted by the model.
    """

    def format_spans(spans: Column) -> Column:
        return transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )

    def count_rule_spans(kind: str) -> Column:
        return (
            size(F.filter(rule_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    rule_spans = F.filter("spans", lambda span: span["by_rule"])
    return detect_pii(
        read_table(spark, folder, "documents"),
        train_tagger(generate_labelled_examples(spark)),
    ).select(
        "doc_id",
        *map(count_rule_spans, KINDS),
        _list_digest(format_spans(rule_spans)).alias("base_sha256"),
        array_join(format_spans(col("spans")), ",").alias("spans"),
        (size("spans") - size(rule_spans)).cast("long").alias("n_added"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each id divisible by 20, with vectors quantized to 1/64."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", quantize_vector("embedding", 64).alias("vector")
    )
    return top_inner_products(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate passages of 50 or more words across the corpus, keeping the first occurrence."""
    return remove_repeated_passages(read_table(spark, folder, "documents"))


def repeated_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate runs of content-defined chunks across the corpus, keeping the first occurrence."""
    return remove_repeated_chunks(read_table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return tokenize(read_table(spark, folder, "documents"), load_model()).select(
        "doc_id",
        "n_tokens",
        _list_digest(col("ids").cast("array<string>")).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's benchmark overlap, a count and digest of the matched items, and a contamination flag."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return mark_contamination(read_table(spark, folder, "documents"), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _list_digest("item_ids").alias("items_sha256"),
        "contaminated",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return how many words each document contributes to a mix of 150% of the corpus, with at most two epochs per source.

    Weights cycle through 5, 2, 1 in ascending source order.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    planned = plan_copies(
        doc_sizes,
        assign_cyclic_weights(doc_sizes, (5, 2, 1)),
        MixConfig(scale=1.5, max_epochs=2),
    )
    sampled_size = col("copies") * col("size")
    return planned.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_size.alias("taken"),
        "source",
        "copies",
    )
