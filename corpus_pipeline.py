"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. Its result is written to
Parquet and read back, so losing an executor recomputes at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from impactband.llm.decontamination import flag_contamination
from impactband.llm.packing import chunk_documents, assign_chunks_to_sequences
from impactband.llm.pii import replace_personal_data
from impactband.llm.quality import apply_quality_rules
from impactband.llm.queries import BYTE_TOKENIZER, CONTEXT_TOKENS, SURROGATE_KEY_SETTING
from impactband.llm.simhash import drop_near_duplicates
from impactband.llm.stages import apply_preserving_columns, limit_arrow_batches
from impactband.llm.tables import read_corpus_table
from impactband.llm.tokenizer import Tokenizer
from impactband.sources.storage import resolve_output_dir, publish


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules and strip boilerplate lines from the rest."""
    limit_arrow_batches(spark)
    return apply_preserving_columns(
        docs,
        lambda df: apply_quality_rules(df)
        .filter("kept")
        .withColumn("text", col("clean_text")),
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    limit_arrow_batches(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    limit_arrow_batches(spark)
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    return apply_preserving_columns(
        docs, lambda df: flag_contamination(df, benchmark_df).filter("NOT contaminated")
    )


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with surrogate values."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    return apply_preserving_columns(docs, lambda df: replace_personal_data(df, key))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a training sequence."""
    limit_arrow_batches(spark)
    chunks_df = chunk_documents(
        docs, Tokenizer.load(spark, BYTE_TOKENIZER), CONTEXT_TOKENS, end_id=0
    )
    return assign_chunks_to_sequences(
        chunks_df.withColumn("ids_crc32", crc32("ids")), CONTEXT_TOKENS
    ).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii_surrogates", pseudonymise),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each stage's output under ``out_dir``."""
    output_root = resolve_output_dir(spark, out_dir)
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = publish(stage(spark, docs, sf_dir), f"{output_root}/{name}")
    return docs
