"""TF-IDF features from title word unigrams, word bigrams and character n-grams."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from typing import Any, ClassVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    arrow_udf,
    broadcast,
    col,
    concat,
    count_if,
    desc,
    inline,
    posexplode,
    size,
)

from impactband.errors import InvalidData, validate_choice
from impactband.features.base import Block, Encoder, TrainingSets
from impactband.features.pieces import (
    Pieces,
    Tally,
    TokenWeighting,
    dictionary_encode_tokens,
    count_features,
)
from impactband.functions.text import (
    char_terms,
    char_terms_of_word,
    whitespace_tokenize,
    word_terms,
)
from impactband.operators import statistics
from impactband.runtime import cached, map_concurrently, ship_package

_WEIGHTS_TYPE = "struct<indices: array<int>, counts: array<int>, values: array<double>>"

# Approximate number of words a task buffers before counting character n-grams.
_WORDS_AT_ONCE = 400_000


@dataclass(frozen=True)
class TermBlock(Block):
    """TF-IDF block over the ``max_terms`` most frequent terms that occur in at least ``min_df`` training titles."""

    unit: str
    min_df: int
    max_terms: int = 50_000
    strip_accents: bool = False
    allow_empty: bool = False

    column: ClassVar[str] = "title"

    def __post_init__(self) -> None:
        validate_choice("term unit", self.unit, ("word", "char"))

    @property
    def group(self) -> str:
        return f"title_{self.unit}"

    def terms(self) -> Column:
        """Return all terms in the title, including duplicates."""
        title = col(self.column)
        return (
            word_terms(title, self.strip_accents)
            if self.unit == "word"
            else char_terms(title)
        )

    def shared_columns(self) -> dict[str, Column]:
        source = (
            self.terms()
            if self.unit == "word"
            else whitespace_tokenize(col(self.column))
        )
        return {
            f"_{self.group}_{'plain' if self.strip_accents else 'accented'}_source": source
        }

    def source_in(self, rows: DataFrame) -> Column:
        """Return the word terms, or the words to split into character n-grams, reusing the shared column if present."""
        ((name, source),) = self.shared_columns().items()
        return col(name) if name in rows.columns else source

    def fit(self, training: TrainingSets) -> dict[int, "Vocabulary"]:
        with cached(
            self._frequencies(training).filter(col("df") >= self.min_df)
        ) as candidates:
            tables = self._most_frequent(candidates, list(training.sizes))
        vocabularies = {}
        for (set_id, n_titles), table in zip(training.sizes.items(), tables):
            if not table.num_rows and not self.allow_empty:
                raise InvalidData(
                    f"empty vocabulary: no {self.unit} term occurs in {self.min_df} training titles"
                )
            idf = 1 + np.log((1 + n_titles) / (1 + table["df"].to_numpy()))
            terms = table.select(["term", "df", "cf"]).append_column(
                "idf", pa.array(idf)
            )
            vocabularies[set_id] = Vocabulary(self, terms.sort_by("term"))
        return vocabularies

    def restore(self, state: Mapping[str, Any], keys: DataFrame) -> "Vocabulary":
        return Vocabulary(
            self,
            keys.select(col("name").alias("term"), "df", "cf", "idf")
            .toArrow()
            .sort_by("term"),
        )

    def _frequencies(self, training: TrainingSets) -> DataFrame:
        """Compute each term's document frequency (``df``) and collection frequency (``cf``).

        Each title emits its distinct terms followed by all its terms, so a single aggregation by term computes
        both without shuffling a row per (title, term). Character n-grams are too numerous even for that, so
        each task pre-aggregates them from the title words.
        """
        titles = training.rows.select(
            col("fold").cast("int"), self.source_in(training.rows).alias("all")
        )
        if self.unit == "char":
            ship_package(training.spark)
            partial_counts = titles.mapInArrow(
                _count_char_ngrams, "fold int, term string, df bigint, cf bigint"
            )
            return training.totals(
                partial_counts, "term", df=F.sum("df"), cf=F.sum("cf")
            )
        exploded = titles.withColumn("once", array_distinct("all")).select(
            "fold",
            size("once").alias("n_once"),
            posexplode(concat("once", "all")).alias("at", "term"),
        )
        is_distinct = col("at") < col("n_once")
        return training.totals(
            exploded, "term", df=count_if(is_distinct), cf=count_if(~is_distinct)
        )

    def _most_frequent(
        self, candidates: DataFrame, set_ids: list[int]
    ) -> list[pa.Table]:
        """Return the top ``max_terms`` terms by ``cf`` for each training set, breaking ties in code point order."""
        sizes = candidates.agg(
            *[count_if(col("set") == set_id) for set_id in set_ids]
        ).first()
        if max(sizes) <= self.max_terms:
            all_terms = candidates.toArrow()
            return [all_terms.filter(pc.field("set") == set_id) for set_id in set_ids]

        # Compute the cutoff frequency first so that tasks do not each send a full top-k list.
        frequencies = statistics.with_cumulative_counts(
            statistics.value_counts(candidates, "cf", ["set"]), ["set"]
        )
        valid_cutoffs = frequencies.filter(
            col("total") - col("before") >= self.max_terms
        )
        cutoffs = dict(valid_cutoffs.groupBy("set").agg(F.max("value")).collect())

        def collect_top_terms(set_id: int) -> pa.Table:
            frequent_terms = candidates.filter(
                (col("set") == set_id) & (col("cf") >= cutoffs.get(set_id, 0))
            )
            return (
                frequent_terms.orderBy(desc("cf"), "term")
                .limit(self.max_terms)
                .toArrow()
            )

        return map_concurrently(candidates.sparkSession, collect_top_terms, set_ids)


@dataclass(frozen=True)
class Vocabulary(Encoder):
    """Fitted vocabulary of at most ``max_terms`` terms in code point order, with ``df``, ``cf`` and ``idf``."""

    block: TermBlock
    table: pa.Table

    @property
    def width(self) -> int:
        return self.table.num_rows

    def prepare(self, rows: DataFrame, source: str) -> DataFrame:
        ship_package(rows.sparkSession)
        return rows.withColumn(source, self.block.source_in(rows))

    def entries(self, source: Column, offset: int) -> Column:
        """Return L2-normalized ``(1 + ln tf) * idf`` weights along with the raw term ``counts``.

        The vocabulary is bounded, so terms are looked up per batch to avoid a shuffle; a join would have to
        regroup about 200 rows per title. Each distinct word is split into character n-grams once per batch.
        """
        vocabulary = self.table["term"].combine_chunks()
        idf = self.table["idf"].to_numpy()
        lookup_indices = partial(_lookup_term_indices, self.block.unit, vocabulary)

        @arrow_udf(_WEIGHTS_TYPE)
        def compute_term_weights(titles: pa.Array) -> pa.Array:
            word_ids, words = dictionary_encode_tokens(titles)
            count_batches = count_features(word_ids, lookup_indices(words), len(idf))
            return pa.concat_arrays(
                [
                    _compute_tfidf(term_counts, idf, offset)
                    for term_counts in count_batches
                ]
            )

        return compute_term_weights(source)

    def units(self) -> np.ndarray:
        return self.table["idf"].to_numpy()

    def pieces(self) -> Pieces | None:
        if self.block.unit == "word":
            return None
        lookup_indices = partial(
            _lookup_term_indices, self.block.unit, self.table["term"].combine_chunks()
        )
        return Pieces(
            whitespace_tokenize(col(self.block.column)),
            TokenWeighting(lookup_indices, _sublinear_tf),
        )

    def keys(self, spark: SparkSession) -> DataFrame:
        table = self.table.append_column(
            "position", pa.array(np.arange(self.width, dtype=np.int32))
        )
        return spark.createDataFrame(table.rename_columns({"term": "name"}))

    def term_weights(self, papers: DataFrame) -> DataFrame:
        """Return one row per paper ``id`` and in-vocabulary title ``term``, with ``tf`` and ``weight``."""
        encoded = self.prepare(papers, "terms").select(
            "id", self.entries(col("terms"), 0).alias("entries")
        )
        exploded = encoded.select("id", "entries.*").select(
            "id", inline(arrays_zip("indices", "counts", "values"))
        )
        terms = self.keys(papers.sparkSession).select(
            col("position").alias("indices"), col("name").alias("term")
        )
        return exploded.join(broadcast(terms), "indices").selectExpr(
            "id", "term", "counts AS tf", "values AS weight"
        )


def _lookup_term_indices(
    unit: str, vocabulary: pa.Array, words: pa.Array
) -> pa.ListArray:
    """Map each word to the indices of its in-vocabulary terms, keeping duplicates. Word terms are looked up as is."""
    if unit == "word":
        terms = pa.ListArray.from_arrays(np.arange(len(words) + 1), words)
    else:
        terms = pa.array(
            map(char_terms_of_word, words.to_pylist()), pa.list_(vocabulary.type)
        )
    term_ids = pc.index_in(terms.flatten(), vocabulary).fill_null(-1).to_numpy()
    known_positions = np.flatnonzero(term_ids >= 0)
    return pa.ListArray.from_arrays(
        np.searchsorted(known_positions, terms.offsets), term_ids[known_positions]
    )


def _count_char_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate (fold, title words) rows into partial ``df`` and ``cf`` counts per fold and character n-gram."""
    for first_batch in batches:
        buffer = [first_batch]
        while sum(len(b[1].values) + len(b) for b in buffer) < _WORDS_AT_ONCE and (
            next_batch := next(batches, None)
        ):
            buffer.append(next_batch)
        folds, titles = (
            pa.concat_arrays(column) for column in zip(*(b.columns for b in buffer))
        )
        word_ids, words = dictionary_encode_tokens(titles)
        term_ids, terms = dictionary_encode_tokens(
            pa.array(map(char_terms_of_word, words.to_pylist()), pa.list_(words.type))
        )
        for fold in folds.unique():
            df, cf = np.zeros((2, len(terms)), np.int64)
            for term_counts in count_features(
                word_ids.filter(pc.equal(folds, fold)), term_ids, len(terms)
            ):
                np.add.at(df, term_counts.positions, 1)
                np.add.at(cf, term_counts.positions, term_counts.counts)
            yield pa.record_batch(
                {"fold": pa.repeat(fold, len(df)), "term": terms, "df": df, "cf": cf}
            ).filter(df > 0)


def _sublinear_tf(counts: np.ndarray) -> np.ndarray:
    return 1 + np.log(counts)


def _compute_tfidf(term_counts: Tally, idf: np.ndarray, offset: int) -> pa.StructArray:
    """Compute a sparse, L2-normalized TF-IDF vector for each title in ``term_counts``."""
    n_titles, row_ids, term_ids, counts = term_counts
    weights = _sublinear_tf(counts) * idf[term_ids]
    weights /= np.sqrt(np.bincount(row_ids, weights * weights))[row_ids]
    row_offsets = pa.array(
        np.searchsorted(row_ids, np.arange(n_titles + 1)), pa.int32()
    )
    columns = ((term_ids + offset).astype(np.int32), counts.astype(np.int32), weights)
    lists = [pa.ListArray.from_arrays(row_offsets, column) for column in columns]
    return pa.StructArray.from_arrays(lists, ["indices", "counts", "values"])
