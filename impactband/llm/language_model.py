"""Train and apply an interpolated modified Kneser-Ney word n-gram model (Chen and Goodman, 1998) on Spark.

Nothing is pruned or sampled. Words are first counted and assigned IDs. One shuffle then aggregates the highest-order
n-grams, and each order's tasks derive partial counts for the next lower order, which another shuffle aggregates.
Every task writes its own :mod:`impactband.llm.hash_arrays` shard and emits summary statistics. Scoring is a narrow
transformation in which workers memory-map the shard files.

Tokens are the ASCII-lowercased words of a text, followed by one end token. The first contexts are padded with start
symbols. All out-of-vocabulary words share one outcome in the uniform base distribution of the interpolation.
"""

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import from_arrow_schema

from impactband.llm import files
from impactband.llm.arrays import (
    BATCH_BYTES,
    Lists,
    slice_by_bytes,
    chain_hash,
    split_batches,
    split_words,
)
from impactband.llm.columns import (
    nondeterministic_arrow_udf,
    unique_column_name,
    text_or_empty,
)
from impactband.llm.hash_arrays import ShardedHashTable, downcast_unsigned, write_shard
from impactband.llm.tallies import Tally
from impactband.runtime import ship_package
from impactband.sources import storage

ORDER = 3
SHARD_ENTRIES = 2 * 2**20
TALLY_TEXT_BYTES = 12 * 2**20

# Discounts for counts of 1, 2 and 3+, used when a corpus is too small or atypical to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# ID 0 is reserved for out-of-vocabulary words. Vocabulary IDs begin after the start symbol.
_START = 1
_END_HASH = xxhash.xxh3_64_intdigest(b"")
# An n-gram's count, then its context statistics: total successor count, and successors with counts of 1, 2 and 3+.
_N_COLUMNS = 5
_DESCRIPTION = "model.json"
_SCORES = {
    "n_tokens": "long",
    "n_known": "long",
    "base_score": "double",
    "score": "double",
}
_MAIL = pa.schema(
    {
        "shard": pa.int32(),
        "parcel": pa.binary(),
        "table": pa.string(),
        "totals": pa.list_(pa.int64()),
    }
)


class NgramTableStats(NamedTuple):
    """Summary statistics for one table: entries per shard, total count, and counts of counts.

    ``with_count`` holds the number of entries with counts of 1, 2, 3, 4 and 5+.
    """

    sizes: list[int]
    total: int
    with_count: list[int]

    def discounts(self) -> np.ndarray:
        """Return the Kneser-Ney discounts for counts of 0, 1, 2 and 3+."""
        n = self.with_count
        if all(n[:4]):
            estimates = [
                k - (k + 1) * n[0] / (n[0] + 2 * n[1]) * n[k] / n[k - 1]
                for k in (1, 2, 3)
            ]
            if min(estimates) > 0:
                return np.array([0, *estimates])
        return np.array([0, *FALLBACK_DISCOUNTS])


@dataclass(frozen=True)
class LanguageModel:
    """Model metadata: the URI of its arrays, vocabulary statistics, and n-gram statistics from order 1 up."""

    arrays: str
    words: NgramTableStats
    grams: list[NgramTableStats]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load the latest model published at ``path`` by :func:`train_language_model`."""
        folder = storage.get_current_version_dir(spark, path, "language model")
        metadata = storage.read_json(spark, f"{folder}/{_DESCRIPTION}")
        arrays_uri = (
            f"{storage.full_uri(spark, folder)}/{metadata['arrays'].rpartition('/')[2]}"
        )
        return cls(
            arrays_uri,
            NgramTableStats(*metadata["words"]),
            [NgramTableStats(*stats) for stats in metadata["grams"]],
        )

    def word_arrays(self) -> ShardedHashTable:
        """Return the vocabulary table, which holds each word's count and ID."""
        return ShardedHashTable(
            f"{_resolve_local_folder(f'{self.arrays}-words')}/words",
            self.words.sizes,
            2,
        )

    def gram_arrays(self) -> list[ShardedHashTable]:
        """Return one n-gram count table per order. The highest order has no context statistics."""
        folder = _resolve_local_folder(f"{self.arrays}-grams")
        return [
            ShardedHashTable(
                f"{folder}/order{order}",
                stats.sizes,
                _N_COLUMNS if order < len(self.grams) else 1,
            )
            for order, stats in enumerate(self.grams, 1)
        ]


def train_language_model(
    docs_df: DataFrame, path: str, order: int = ORDER
) -> LanguageModel:
    """Train a model on all texts in ``docs_df`` and publish it as a new version at ``path``.

    A null or empty text contributes only the end token, and duplicate rows are all counted. A model trained on no
    texts has an empty vocabulary, so every token is out of vocabulary and has probability 1.
    """
    if order < 1:
        raise ValueError(f"the order must be at least 1, not {order}")
    spark = docs_df.sparkSession
    ship_package(spark)
    texts_df = docs_df.select(text_or_empty().alias("text"))
    schema = from_arrow_schema(_MAIL)
    with storage.new_version(spark, path) as version:
        arrays_uri = f"{storage.full_uri(spark, version.folder)}/{uuid.uuid4().hex}"
        word_bits = int(spark.conf.get("spark.sql.shuffle.partitions")).bit_length() - 1
        counts_df = texts_df.mapInArrow(partial(_count_words, word_bits), schema)
        counts_df = _aggregate_into_shards(
            counts_df, f"{arrays_uri}-words", "words", word_bits, lower_bits=None
        )
        model = LanguageModel(
            arrays_uri, _collect_table_stats(counts_df, {"words": word_bits})[0], []
        )
        _distribute_model_files(spark, f"{arrays_uri}-words")

        vocab_size = sum(model.words.sizes) + 1
        max_entries = {
            f"order{n}": min(model.words.total, vocab_size**n)
            for n in range(order, 0, -1)
        }
        shard_bits = {
            name: max(word_bits, (n_entries // SHARD_ENTRIES).bit_length())
            for name, n_entries in max_entries.items()
        }
        counts_df = texts_df.mapInArrow(
            partial(_count_ngrams, model, order, shard_bits[f"order{order}"]), schema
        )
        for n, name in zip(range(order, 0, -1), shard_bits):
            counts_df = _aggregate_into_shards(
                counts_df,
                f"{arrays_uri}-grams",
                name,
                shard_bits[name],
                shard_bits.get(f"order{n - 1}"),
            )
        model = LanguageModel(
            arrays_uri, model.words, _collect_table_stats(counts_df, shard_bits)[::-1]
        )
        storage.write_json(spark, f"{version.folder}/{_DESCRIPTION}", asdict(model))
    return model


def with_perplexity_scores(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each full text, adding ``n_tokens``, ``n_known`` (in-vocabulary tokens), ``score`` and ``perplexity``.

    ``score`` is the text's log10 probability under the model. ``base_score`` is added as a baseline: the log10
    probability under an add-one unigram model of the same training data. A null text is scored as an empty one.
    """
    spark = docs_df.sparkSession
    ship_package(spark)
    for suffix in ("words", "grams"):
        _distribute_model_files(spark, f"{model.arrays}-{suffix}")

    @nondeterministic_arrow_udf(
        ", ".join(f"{name} {dtype}" for name, dtype in _SCORES.items())
    )
    def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = model.word_arrays()
        ngram_tables = model.gram_arrays()
        for texts in batches:
            slices = slice_by_bytes(Lists.from_bytes(texts).lengths, BATCH_BYTES)
            slice_scores = [
                _score(model, words, ngram_tables, texts[text_slice])
                for text_slice in slices
            ]
            yield pa.StructArray.from_arrays(
                [np.concatenate(column) for column in zip(*slice_scores)], list(_SCORES)
            )

    scores_col = unique_column_name(docs_df, "scores")
    scored_df = docs_df.withColumn(scores_col, score_texts(text_or_empty()))
    scored_df = scored_df.withColumns(
        {name: col(scores_col)[name] for name in _SCORES}
    ).drop(scores_col)
    return scored_df.withColumn(
        "perplexity", F.pow(lit(10.0), -col("score") / col("n_tokens"))
    )


def _distribute_model_files(spark: SparkSession, uri: str) -> None:
    """Have Spark download remote model files once per executor, since only local files can be memory-mapped."""
    if not files.is_mounted(uri) and storage.exists(spark, uri):
        spark.sparkContext.addFile(uri, recursive=True)


def _resolve_local_folder(uri: str) -> str:
    return (
        fs.FileSystem.from_uri(uri)[1]
        if files.is_mounted(uri)
        else SparkFiles.get(uri.rpartition("/")[2])
    )


def _tokenize(texts: pa.Array) -> tuple[Lists, np.ndarray]:
    """Return each text's token indices and the array of token hashes they index into."""
    word_indices, unique_words = split_words(pc.ascii_lower(texts))
    hashes = map(
        xxhash.xxh3_64_intdigest,
        unique_words.cast(pa.binary()).to_numpy(zero_copy_only=False),
    )
    return word_indices.appended(len(unique_words)), np.array(
        [*hashes, _END_HASH], np.uint64
    )


def _numbered(
    texts: pa.Array, words: ShardedHashTable, order: int
) -> tuple[Lists, Lists]:
    """Return each text's token IDs, left-padded with start symbols, and the tokens' training counts."""
    tokens, hashes = _tokenize(texts)
    counts, word_ids = words.find(chain_hash(0, hashes))
    token_ids = Lists(downcast_unsigned(word_ids)[tokens.values], tokens.offsets)
    for _ in range(order - 1):
        token_ids = token_ids.prepended(_START)
    return token_ids, Lists(counts[tokens.values], tokens.offsets)


def _serialize_counts_by_shard(tally: Tally, shard_bits: int) -> pa.RecordBatch:
    records = [
        {"shard": shard, "parcel": payload}
        for shard, payload in tally.parcels(shard_bits)
    ]
    return pa.RecordBatch.from_pylist(records, _MAIL)


def _count_words(
    shard_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", TALLY_TEXT_BYTES):
        tokens, hashes = _tokenize(batch["text"])
        yield _serialize_counts_by_shard(
            Tally([hashes], [downcast_unsigned(np.bincount(tokens.values))]), shard_bits
        )


def _count_ngrams(
    model: LanguageModel, order: int, shard_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    words = model.word_arrays()
    for batch in split_batches(batches, "text", TALLY_TEXT_BYTES):
        token_ids = _numbered(batch["text"], words, order)[0].values
        end_positions = np.flatnonzero(token_ids != _START)
        ngram_columns = [
            token_ids[end_positions - lag] for lag in reversed(range(order))
        ]
        yield _serialize_counts_by_shard(
            Tally(ngram_columns, [np.ones(len(end_positions), np.uint8)]), shard_bits
        )


def _aggregate_into_shards(
    counts_df: DataFrame,
    folder: str,
    table: str,
    shard_bits: int,
    lower_bits: int | None,
) -> DataFrame:
    """Aggregate partial counts into the shards of ``table``. Return shard statistics and lower-order partial counts."""
    partitioned_df = counts_df.repartitionById(2**shard_bits, "shard")
    return partitioned_df.mapInArrow(
        partial(_aggregate_shard, folder, table, shard_bits, lower_bits),
        counts_df.schema,
    )


def _aggregate_shard(
    folder: str,
    table: str,
    shard_bits: int,
    lower_bits: int | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    partial_counts, n_buffered, shard = [], 0, None
    for batch in batches:
        yield batch.filter(batch["totals"].is_valid())
        for row in batch.filter(batch["parcel"].is_valid()).to_pylist():
            shard = row["shard"]
            partial_counts.append(Tally.unpack(row["parcel"]))
            n_buffered += partial_counts[-1].size
            if n_buffered > SHARD_ENTRIES:
                partial_counts = [Tally.concatenate(partial_counts).summed()]
                n_buffered = 0
    if shard is None:
        return
    tally = Tally.concatenate(partial_counts).summed()
    partial_counts.clear()
    counts = tally.counts[0]
    id_columns = (
        [_assign_ids_by_frequency(counts, shard, shard_bits)]
        if table == "words"
        else []
    )
    write_shard(
        f"{folder}/{table}",
        shard,
        shard_bits,
        tally.hashes(),
        tally.counts + id_columns,
    )
    totals = [
        tally.size,
        int(counts.sum()),
        *np.bincount(np.minimum(counts, 5).astype(np.uint8), minlength=6)[1:].tolist(),
    ]
    yield pa.RecordBatch.from_pylist(
        [{"shard": shard, "table": table, "totals": totals}], _MAIL
    )
    if lower_bits is not None:
        yield _serialize_counts_by_shard(_derive_lower_order_counts(tally), lower_bits)


def _assign_ids_by_frequency(
    counts: np.ndarray, shard: int, shard_bits: int
) -> np.ndarray:
    """Assign word IDs that are unique across shards. Frequent words get smaller IDs to reduce shuffle size."""
    ranks = np.argsort(np.argsort(counts, kind="stable")[::-1])
    return _START + 1 + (ranks << shard_bits | shard)


def _derive_lower_order_counts(tally: Tally) -> Tally:
    """Emit a continuation count of 1 for each observed n-gram's suffix, and context statistics for its prefix."""
    is_observed = tally.counts[0] > 0
    ngram_columns = [column[is_observed] for column in tally.words]
    counts = tally.counts[0][is_observed]
    zeros = np.zeros(len(counts), np.uint8)
    continuations = Tally(ngram_columns[1:], [zeros + 1, zeros, zeros, zeros, zeros])
    contexts = Tally(
        ngram_columns[:-1], [zeros, counts, counts == 1, counts == 2, counts >= 3]
    )
    return Tally.concatenate([continuations, contexts])


def _collect_table_stats(
    stats_df: DataFrame, shard_bits: dict[str, int]
) -> list[NgramTableStats]:
    """Trigger the counting job and return each table's statistics. Only one small row per shard is collected."""
    totals = {
        name: np.zeros((2**bits, 7), np.int64) for name, bits in shard_bits.items()
    }
    for row in stats_df.collect():
        totals[row.table][row.shard] = row.totals
    return [
        NgramTableStats(
            stats[:, 0].tolist(), int(stats[:, 1].sum()), stats[:, 2:].sum(0).tolist()
        )
        for stats in totals.values()
    ]


def _score(
    model: LanguageModel,
    words: ShardedHashTable,
    ngram_tables: Sequence[ShardedHashTable],
    texts: pa.Array,
) -> list[np.ndarray]:
    """Score texts by interpolating from the uniform distribution up. Each n-gram is the next token's context."""
    token_ids, word_counts = _numbered(texts, words, len(ngram_tables))
    vocab_size = sum(model.words.sizes) + 1
    probabilities = np.full(len(token_ids.values), 1 / vocab_size)
    n1, n2, *n3_plus = model.grams[0].with_count
    hashes, context_stats = 0, np.array(
        [[model.grams[0].total], [n1], [n2], [sum(n3_plus)]]
    )
    for stats, table in zip(model.grams, ngram_tables):
        hashes = chain_hash(hashes, token_ids.values)
        counts = table.find(hashes)
        discounts = stats.discounts()
        backoff_mass = sum(
            discount * n_successors
            for discount, n_successors in zip(discounts[1:], context_stats[1:])
        )
        mass = (
            counts[0]
            - discounts[np.minimum(counts[0], 3)]
            + backoff_mass * probabilities
        )
        probabilities = np.where(
            context_stats[0] > 0, mass / np.maximum(context_stats[0], 1), probabilities
        )
        hashes, context_stats = np.roll(hashes, 1), np.roll(counts[1:], 1, axis=1)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return Lists(values, word_counts.offsets).sums()

    unigram_probabilities = (word_counts.values + 1) / (model.words.total + vocab_size)
    scores = [
        sum_per_text(np.log10(values))
        for values in (unigram_probabilities, probabilities[token_ids.values != _START])
    ]
    return [word_counts.lengths, sum_per_text(word_counts.values > 0), *scores]
