"""Assemble fitted blocks into a single sparse matrix of named features."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    lit,
    struct,
)

from impactband.errors import InvalidRequest
from impactband.features.base import (
    FULL_TRAINING_SET,
    Block,
    Encoder,
    TrainingSets,
    sparse_features_struct,
)
from impactband.features.categories import CategoryBlock
from impactband.features.numbers import NumberBlock
from impactband.features.pieces import CommonWords, Pieces
from impactband.features.terms import TermBlock
from impactband.functions.text import whitespace_tokenize
from impactband.runtime import cached, create_local_df, map_concurrently
from impactband.sources import storage

_BLOCK_TYPES = {
    block_type.__name__: block_type
    for block_type in (TermBlock, CategoryBlock, NumberBlock)
}
_KEYS_SCHEMA = "encoder int, position int, name string, category string, df bigint, cf bigint, idf double"


@dataclass(frozen=True)
class FeatureSpace:
    """An ordered collection of encoders whose features are indexed consecutively from 0."""

    encoders: tuple[Encoder, ...]

    @classmethod
    def fit_sets(
        cls, training: TrainingSets, blocks: Sequence[Block]
    ) -> dict[int, "FeatureSpace"]:
        """Fit the blocks concurrently and return one feature space per training set."""
        if not blocks:
            raise InvalidRequest("no_blocks", "a feature set needs at least one block")
        fitted = map_concurrently(
            training.spark, lambda block: block.fit(training), blocks
        )
        return {
            set_id: cls(tuple(encoders[set_id] for encoders in fitted))
            for set_id in training.sizes
        }

    @classmethod
    def fit(cls, train_df: DataFrame, blocks: Sequence[Block]) -> "FeatureSpace":
        """Fit ``blocks`` on the training papers."""
        with cached(train_df):
            return cls.fit_sets(TrainingSets.whole(train_df), blocks)[FULL_TRAINING_SET]

    @property
    def width(self) -> int:
        return sum(encoder.width for encoder in self.encoders)

    @property
    def spans(self) -> dict[Block, range]:
        """The feature index range of each block."""
        bounds = pairwise(
            accumulate((encoder.width for encoder in self.encoders), initial=0)
        )
        return {
            encoder.block: range(*span) for encoder, span in zip(self.encoders, bounds)
        }

    def units(self) -> np.ndarray:
        """Return the scale factors (:meth:`Encoder.units`) of all features."""
        return np.concatenate([encoder.units() for encoder in self.encoders])

    def pieces(self) -> dict[range, Pieces]:
        """Return :meth:`Encoder.pieces` for each non-empty token-based block, keyed by feature index range."""
        tokens_by_span = {
            span: encoder.pieces()
            for encoder, span in zip(self.encoders, self.spans.values())
        }
        return {
            span: tokens for span, tokens in tokens_by_span.items() if span and tokens
        }

    def common_words(self, df: DataFrame, n_words: int) -> CommonWords | None:
        """Return the ``n_words`` most frequent title words in ``df``, or None if there are no term features."""
        non_term_spans = [
            span
            for block, span in self.spans.items()
            if not isinstance(block, TermBlock)
        ]
        if sum(map(len, non_term_spans)) == self.width:
            return None
        title_col = TermBlock.column
        counts = (
            df.select(explode(whitespace_tokenize(col(title_col))).alias(title_col))
            .groupBy(title_col)
            .count()
        )
        encoded_df = self.transform(
            counts.orderBy(desc("count"), title_col).limit(n_words),
            without=non_term_spans,
        )
        words = (
            encoded_df.select(title_col, "count", "features.indices")
            .toArrow()
            .sort_by(title_col)
        )
        return CommonWords(words["count"].to_numpy(), words["indices"].combine_chunks())

    def restricted(self, blocks: Sequence[Block]) -> "FeatureSpace":
        """Return a feature space limited to ``blocks``, indexed as if no others had been fitted."""
        return FeatureSpace(
            tuple(encoder for encoder in self.encoders if encoder.block in blocks)
        )

    def transform(self, df: DataFrame, without: Sequence[range] = ()) -> DataFrame:
        """Add ``features``, a struct of ``indices`` and ``values``. Rows with no features are retained.

        Blocks whose spans are in ``without`` are skipped; the remaining blocks keep their feature indices.
        """
        selected = [
            (encoder, span)
            for encoder, span in zip(self.encoders, self.spans.values())
            if span not in without
        ]
        if not selected:
            empty_features = sparse_features_struct(
                array().cast("array<int>"), array().cast("array<double>")
            )
            return df.withColumn("features", empty_features)
        input_cols = df.columns
        block_cols = [f"_block_{index}" for index in range(len(selected))]
        encoded = []
        for (encoder, span), block_col in zip(selected, block_cols):
            df = encoder.prepare(df, block_col)
            encoded.append(encoder.entries(col(block_col), span.start).alias(block_col))
        merged = [
            concat(*[f"{block_col}.{field}" for block_col in block_cols])
            for field in ("indices", "values")
        ]
        return df.select(*input_cols, *encoded).select(
            *input_cols, sparse_features_struct(*merged).alias("features")
        )

    def names(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature: ``feature_index``, ``block``, ``name`` within the block and ``feature_name``."""
        name_dfs = [
            encoder.keys(spark).select(
                (col("position") + span.start).alias("feature_index"),
                lit(block.group).alias("block"),
                "name",
            )
            for encoder, (block, span) in zip(self.encoders, self.spans.items())
        ]
        return reduce(DataFrame.union, name_dfs).withColumn(
            "feature_name", concat_ws("__", "block", "name")
        )

    def write(self, spark: SparkSession, directory: str) -> None:
        """Write all fitted state to a new ``directory``."""
        keys = create_local_df(spark, [], _KEYS_SCHEMA)
        block_specs = []
        for index, encoder in enumerate(self.encoders):
            kind = type(encoder.block).__name__
            if kind not in _BLOCK_TYPES:
                raise InvalidRequest(
                    "not_savable",
                    f"a {kind} depends on an outside table and cannot be saved",
                )
            block_specs.append(
                {"kind": kind, "block": asdict(encoder.block), "state": encoder.state()}
            )
            keys = keys.unionByName(
                encoder.keys(spark).withColumn("encoder", lit(index)),
                allowMissingColumns=True,
            )
        storage.write_parquet(keys.hint("rebalance"), f"{directory}/keys")
        storage.write_json(spark, f"{directory}/blocks.json", block_specs)

    @classmethod
    def read(cls, spark: SparkSession, directory: str) -> "FeatureSpace":
        """Read a feature space written by :meth:`write`."""
        keys = spark.read.schema(_KEYS_SCHEMA).parquet(f"{directory}/keys")

        def restore_encoder(entry: tuple[int, dict]) -> Encoder:
            index, spec = entry
            block = _BLOCK_TYPES[spec["kind"]](**spec["block"])
            return block.restore(spec["state"], keys.filter(col("encoder") == index))

        block_specs = storage.read_json(spark, f"{directory}/blocks.json")
        return cls(
            tuple(map_concurrently(spark, restore_encoder, enumerate(block_specs)))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish the feature space to ``path``, replacing any previous version."""
        with storage.new_version(spark, path) as version:
            self.write(spark, version.folder)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureSpace":
        """Load the latest feature space saved at ``path``."""
        return cls.read(
            spark, storage.get_current_version_dir(spark, path, "feature space")
        )


def as_ml_vector(features: Column, width: int) -> Column:
    """Convert ``features`` to a sparse ML vector. Spark cannot cast to that type, so use an identity Arrow UDF."""

    @arrow_udf(VectorUDT())
    def to_vector_udt(vectors: pa.Array) -> pa.Array:
        return vectors

    sparse_type_tag = lit(0).cast("byte").alias("type")
    indices, values = (features[field].alias(field) for field in ("indices", "values"))
    return to_vector_udt(
        struct(sparse_type_tag, lit(width).alias("size"), indices, values)
    )
