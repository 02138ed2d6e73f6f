"""Title embeddings, computed once and cached for lookup by paper id.

Encoders never see labels, so one cache can cover all papers without leakage between splits.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    concat,
    count_distinct,
    count_if,
    crc32,
    element_at,
    flatten,
    get,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from impactband import schemas
from impactband.errors import InvalidData
from impactband.features.base import (
    Block,
    Encoder,
    TrainingSets,
    sparse_features_struct,
)
from impactband.functions.binding import bind
from impactband.functions.text import tokens
from impactband.functions.vectors import is_valid_vector, l2_norm
from impactband.runtime import ship_package
from impactband.settings import VECTOR_DIM
from impactband.sources.tables import read_parquet

TextEncoder = Callable[[Sequence[str]], np.ndarray]

UNIT_LENGTH_TOLERANCE = 0.001


def _hash_embedding(
    words: Column,
    dim: int,
    index_fn: Callable[[Column], Column],
    weight_fn: Callable[[Column], Column],
    if_zero: float,
) -> Column:
    """Feature-hash ``words`` into a unit vector, applying ``index_fn`` and ``weight_fn`` to each word's CRC-32.

    Only occupied buckets are computed, and the gaps between them are zero-filled. An all-zero vector cannot be
    normalised, so its first component is set to ``if_zero`` instead.
    """

    def bucket_index(word_hash: Column) -> Column:
        return (index_fn(word_hash) % dim).cast("int")

    def zeros(count: Column) -> Column:
        return array_repeat(lit(0.0), count)

    def to_sparse_entries(hashes: Column) -> Column:
        def sum_bucket(index: Column) -> Column:
            bucket_hashes = F.filter(
                hashes, lambda word_hash: bucket_index(word_hash) == index
            )
            total = aggregate(
                bucket_hashes,
                lit(0.0),
                lambda acc, word_hash: acc + weight_fn(word_hash),
            )
            return struct(index.alias("at"), total.alias("value"))

        entries = transform(
            sort_array(array_distinct(transform(hashes, bucket_index))), sum_bucket
        )
        return F.filter(entries, lambda entry: entry["value"] != 0)

    def to_dense_vector(entries: Column) -> Column:
        def pad_and_scale(entry: Column, position: Column) -> Column:
            gap = entry["at"] - coalesce(get(entries, position - 1)["at"] + 1, lit(0))
            return array_append(zeros(gap), entry["value"] / l2_norm(entries["value"]))

        vec = concat(
            flatten(transform(entries, pad_and_scale)),
            zeros(dim - 1 - element_at(entries, -1)["at"]),
        )
        return when(size(entries) > 0, vec).otherwise(
            array_prepend(zeros(lit(dim - 1)), if_zero)
        )

    hashes = transform(words, lambda word: crc32(word.cast("binary")))
    return bind(bind(hashes, to_sparse_entries), to_dense_vector).cast("array<float>")


def hashed_words(title: Column, dim: int) -> Column:
    """Embed a title as a unit vector using signed feature hashing of its words. Requires no model files."""
    words = regexp_extract_all(lower(title), lit(r"(?U)\w+"), 0)
    return _hash_embedding(
        words,
        dim,
        lambda crc: shiftright(crc, 1),
        lambda crc: 1 - 2 * (crc % 2),
        if_zero=1.0,
    )


def counted_tokens(title: Column, dim: int) -> Column:
    """Return the title's L2-normalised hashed token counts, or a zero vector if it has no tokens."""
    return _hash_embedding(
        tokens(title), dim, lambda crc: crc, lambda _: lit(1), if_zero=0.0
    )


@dataclass
class PretrainedEncoder:
    """Wrapper for a model from the optional ``sentence-transformers`` package, loaded lazily in each task."""

    model_name: str = "sentence-transformers/all-MiniLM-L6-v2"

    @cached_property
    def _model(self):
        try:
            from sentence_transformers import SentenceTransformer
        except ImportError as error:
            raise ImportError(
                "install sentence-transformers on the executors to use a pretrained encoder"
            ) from error
        return SentenceTransformer(self.model_name)

    def __call__(self, texts: Sequence[str]) -> np.ndarray:
        return self._model.encode(list(texts), batch_size=len(texts))


def embed(
    papers: DataFrame,
    encoder: TextEncoder | None,
    batch_size: int,
    dim: int = VECTOR_DIM,
    keep_zeros: bool = False,
) -> DataFrame:
    """Return each paper's ``id`` and ``vec``, its L2-normalised title embedding of size ``dim``.

    A zero vector cannot be normalised, so it becomes the first basis vector unless ``keep_zeros`` is set. Without an
    ``encoder``, fall back to :func:`hashed_words`, or to :func:`counted_tokens` if ``keep_zeros`` is set.
    """
    if batch_size < 1:
        raise ValueError(f"the batch size must be at least 1, not {batch_size}")
    titles = papers.select("id", "title").fillna("", ["title"])
    if encoder is None:
        fallback_encoder = counted_tokens if keep_zeros else hashed_words
        return titles.select("id", fallback_encoder(col("title"), dim).alias("vec"))

    def encode_titles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, batch_size):
                chunk = batch.slice(start, batch_size)
                vectors = np.array(
                    encoder(chunk["title"].to_pylist()), dtype=np.float64
                )
                if (
                    vectors.shape != (chunk.num_rows, dim)
                    or not np.isfinite(vectors).all()
                ):
                    raise ValueError(
                        f"the encoder must return one row of {dim} finite numbers per text"
                    )
                is_zero = ~vectors.any(axis=1)
                vectors[~is_zero] /= np.linalg.norm(
                    vectors[~is_zero], axis=1, keepdims=True
                )
                vectors[is_zero, 0] = 0 if keep_zeros else 1
                offsets = pa.array(
                    np.arange(0, vectors.size + 1, vectors.shape[1]), pa.int32()
                )
                vector_array = pa.ListArray.from_arrays(
                    offsets, vectors.astype(np.float32).ravel()
                )
                yield pa.record_batch({"id": chunk["id"], "vec": vector_array})

    ship_package(papers.sparkSession)
    return titles.mapInArrow(encode_titles, schemas.TITLE_VECTORS)


def load_vector_cache(spark: SparkSession, path: str) -> DataFrame:
    """Read a vector cache and validate that its vector count equals its distinct id count."""
    cache = read_parquet(spark, path, schemas.TITLE_VECTORS)
    n_ids, n_vectors = cache.agg(count_distinct("id"), F.count("vec")).first()
    if n_ids != n_vectors:
        raise InvalidData(
            f"the vector cache at {path} has {n_ids} ids but {n_vectors} vectors"
        )
    return cache


def summarize_vector_cache(
    cache: DataFrame, papers: DataFrame, dim: int = VECTOR_DIM
) -> DataFrame:
    """Return a one-row summary of the cache's vector validity and its coverage of ``papers``."""
    is_not_unit = F.abs(l2_norm(col("vec")) - 1) > UNIT_LENGTH_TOLERANCE
    checks_df = cache.select(
        "id",
        is_valid_vector(col("vec"), dim).alias("well_formed"),
        is_not_unit.alias("off_length"),
    )
    joined_df = checks_df.join(
        papers.select("id", lit(True).alias("has_paper")), "id", "full"
    )
    counts = joined_df.agg(
        F.count("well_formed").alias("n_vectors"),
        count_if(~col("well_formed")).alias("n_malformed"),
        count_if(col("well_formed") & col("off_length")).alias("n_not_unit"),
        count_if(col("has_paper").isNull()).alias("n_orphans"),
        count_if(col("well_formed").isNull()).alias("n_uncovered"),
    )
    return counts.withColumn(
        "usable", (col("n_vectors") > 0) & (col("n_malformed") == 0)
    )


def join_cached_vectors(
    papers: DataFrame, cache: DataFrame, dim: int = VECTOR_DIM
) -> DataFrame:
    """Left join each paper's cached ``vec`` and add a ``found`` flag. Missing or invalid vectors become zeros."""
    valid_df = cache.filter(is_valid_vector(col("vec"), dim))
    zeros = array_repeat(lit(0.0).cast("float"), dim)
    return papers.join(valid_df, "id", "left").select(
        *papers.columns,
        col("vec").isNotNull().alias("found"),
        coalesce("vec", zeros).alias("vec"),
    )


@dataclass(frozen=True)
class VectorBlock(Block, Encoder):
    """Features from cached title embeddings. The block needs no fitting, so it acts as its own encoder."""

    cache: DataFrame
    width: int = VECTOR_DIM

    column: ClassVar[str] = "id"
    group: ClassVar[str] = "title_emb"
    can_be_negative: ClassVar[bool] = True

    @property
    def block(self) -> "VectorBlock":
        return self

    def fit(self, training: TrainingSets) -> dict[int, "VectorBlock"]:
        return dict.fromkeys(training.sizes, self)

    def prepare(self, df: DataFrame, source: str) -> DataFrame:
        return (
            join_cached_vectors(df, self.cache, self.width)
            .drop("found")
            .withColumnRenamed("vec", source)
        )

    def entries(self, source: Column, offset: int) -> Column:
        return sparse_features_struct(
            sequence(lit(offset), lit(offset + self.width - 1)),
            source.cast("array<double>"),
        )

    def keys(self, spark: SparkSession) -> DataFrame:
        return spark.range(self.width).selectExpr(
            "int(id) AS position", "concat('emb_', id) AS name"
        )
