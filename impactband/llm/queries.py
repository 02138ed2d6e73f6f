"""Job entry points for the corpus operators. Each takes a session and a data directory and reports on every input row.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``benchmark`` (item_id, text) and ``pages``
(page_id, url, html). Output files go under ``out_dir``, which defaults to a new subdirectory of the shared directory.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, lower, lpad

from impactband.llm import language_model, packing, sharding, simhash, token_files, warc
from impactband.llm.columns import text_or_empty
from impactband.llm.decontamination import flag_contamination
from impactband.llm.pii import replace_personal_data
from impactband.llm.quality import apply_quality_rules
from impactband.llm.tables import read_corpus_table
from impactband.llm.text_signals import SIGNALS
from impactband.llm.token_counts import with_token_counts
from impactband.llm.tokenizer import Tokenizer
from impactband.sources.storage import resolve_output_dir, publish

CONTEXT_TOKENS = 2048
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"

# Spark config entry for the PII surrogate key. Its name contains "secret", so Spark redacts the value in its logs.
SURROGATE_KEY_SETTING = "spark.impactband.surrogates.secret"


def token_ids(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer: str = WORD_TOKENIZER,
    end_id: int = 2,
) -> DataFrame:
    """Write all documents to token files, then read them back and return each one's offset, length and checksum."""
    path = f"{resolve_output_dir(spark, out_dir)}/tokens"
    token_files.write_token_files(
        read_corpus_table(spark, data_dir),
        path,
        Tokenizer.load(spark, tokenizer),
        end_id,
    )
    stored = token_files.read_token_files(spark, path)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = WORD_TOKENIZER,
    limit: int = CONTEXT_TOKENS,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    counts = with_token_counts(
        read_corpus_table(spark, data_dir), Tokenizer.load(spark, tokenizer), limit
    )
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def balanced_shards(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_shards: int = 16,
    dimensions: Sequence[str] = ("lang", "source", "n_chars"),
) -> DataFrame:
    """Write all documents to size-balanced shards, then read them back and return each one's location and checksum.

    Shards are assigned by bytes rather than by id, so ``grown_shard`` (the shard at a larger shard count) is null.
    """
    path = f"{resolve_output_dir(spark, out_dir)}/shards"
    sharding.write_shards(
        read_corpus_table(spark, data_dir), path, dimensions, n_shards
    )
    return sharding.read_shards(spark, path).select(
        "doc_id",
        sharding.document_size().alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def language_model_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    order: int = language_model.ORDER,
) -> DataFrame:
    """Train an n-gram model on about 6/7 of the documents and score the whole corpus.

    A document is held out if the CRC-32 of its id modulo 7 is 2. Documents with a null id are used for training.
    """
    held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 7).eqNullSafe(2)
    docs = read_corpus_table(spark, data_dir).select(
        "doc_id", "text", held_out.alias("held_out")
    )
    path = f"{resolve_output_dir(spark, out_dir)}/language_model"
    model = language_model.train_language_model(
        docs.filter("NOT held_out"), path, order
    )
    scored = language_model.with_perplexity_scores(docs, model).withColumn(
        "train_tokens", lit(model.words.total).cast("long")
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark item ids and minimum word edit distance."""
    flagged = flag_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return flagged.select("doc_id", "contaminated", "item_ids", "min_distance")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def personal_data_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, plus the count and types of replaced entities."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    pseudonymised = replace_personal_data(read_corpus_table(spark, data_dir), key)
    return pseudonymised.select("doc_id", "text", "n_entities", "entity_types")


def warc_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read them back and return each page's record metadata."""
    path = f"{resolve_output_dir(spark, out_dir)}/warc"
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), path)
    records = warc.read_archives(spark, path)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals, filter results and the amount of per-source boilerplate removed."""
    results = apply_quality_rules(read_corpus_table(spark, data_dir))
    return results.select(
        "doc_id",
        *SIGNALS,
        "base_failed",
        "kept",
        "n_lines_removed",
        "n_words_removed",
        "depleted",
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer: str = BYTE_TOKENIZER,
    capacity: int = CONTEXT_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Pack document chunks into sequences and return each chunk's sequence, offset and token id checksum.

    The packed sequences are written only if ``out_dir`` is set.
    """
    chunks = packing.chunk_documents(
        read_corpus_table(spark, data_dir),
        Tokenizer.load(spark, tokenizer),
        capacity,
        end_id,
    )
    chunks = chunks.withColumn("ids_crc32", crc32("ids"))
    packed_chunks = packing.assign_chunks_to_sequences(
        chunks if out_dir else chunks.drop("ids"), capacity
    )
    if out_dir:
        publish(packing.assemble_sequences(packed_chunks), f"{out_dir}/sequences")
    return packed_chunks.drop("ids")
