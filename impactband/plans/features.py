"""Jobs that fit feature encoders on the training split and apply them to all papers."""

from collections.abc import Mapping
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    inline,
    lit,
    size,
    struct,
    unwrap_udt,
)

from impactband.features import embeddings, sets
from impactband.features.base import FULL_TRAINING_SET, Block, TrainingSets
from impactband.features.space import FeatureSpace, as_ml_vector
from impactband.operators import works
from impactband.operators.keyed import join_lookup
from impactband.plans.refusal import return_empty_if_invalid
from impactband.runtime import cached, run_concurrently, create_local_df, spread
from impactband.settings import VECTOR_DIM
from impactband.sources.dataset import read_dataset
from impactband.sources.storage import resolve_output_dir, publish
from impactband.sources.tables import read_table, table_path


def _fit_on_train(spark: SparkSession, data_dir: str, *blocks: Block) -> FeatureSpace:
    train = read_dataset(spark, data_dir).train.select(
        "id", *{block.column for block in blocks}
    )
    return FeatureSpace.fit(spread(train, "id"), blocks)


def _read_all_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "papers"), "id")


def word_vocabulary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save the vocabulary of title unigrams and bigrams, with their frequencies."""
    space = _fit_on_train(spark, data_dir, sets.WORDS)
    space.save(spark, f"{resolve_output_dir(spark, out_dir)}/features/word_vocabulary")
    return (
        space.encoders[0]
        .keys(spark)
        .selectExpr("name AS term", "position AS term_index", "df", "cf", "idf")
    )


def tfidf_word(
    spark: SparkSession, data_dir: str, strip_accents: bool = True
) -> DataFrame:
    """Compute TF-IDF for each title's in-vocabulary unigrams and bigrams."""
    (vocabulary,) = _fit_on_train(
        spark, data_dir, replace(sets.WORDS, strip_accents=strip_accents)
    ).encoders
    return vocabulary.term_weights(_read_all_papers(spark, data_dir))


def tfidf_char(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF for each title's in-vocabulary character n-grams, which tolerate suffix and spelling variants."""
    (vocabulary,) = _fit_on_train(spark, data_dir, sets.CHARS).encoders
    return vocabulary.term_weights(_read_all_papers(spark, data_dir))


def encode_categories(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_count: int = sets.VENUE.min_count,
) -> DataFrame:
    """Return each paper's one-hot index for subfield, topic and venue, and save the fitted encoders."""
    blocks = [
        replace(block, min_count=min_count)
        for block in (sets.SUBFIELD, sets.TOPIC, sets.VENUE)
    ]
    space = _fit_on_train(spark, data_dir, *blocks)
    space.save(spark, f"{resolve_output_dir(spark, out_dir)}/features/categories")

    papers = read_table(spark, data_dir, "papers")
    category_structs = []
    for encoder in space.encoders:
        slot_column = f"{encoder.block.column}_slot"
        papers = encoder.prepare(papers, slot_column)
        category_structs.append(
            struct(
                lit(encoder.block.column).alias("column_name"),
                encoder.category(col(slot_column)).alias("category"),
                col(slot_column).alias("slot"),
                lit(encoder.width).alias("width"),
            )
        )
    return papers.select("id", inline(array(*category_structs)))


@return_empty_if_invalid("origin string, id string, references_z double, year_z double")
def scale_numerics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Standardise the reference count and year of papers and newly fetched works, and save the fitted statistics."""
    space = _fit_on_train(spark, data_dir, sets.REFERENCES, sets.YEAR)
    space.save(spark, f"{resolve_output_dir(spark, out_dir)}/features/numerics")
    z_scores = [
        scaler.standardised().alias(name)
        for scaler, name in zip(space.encoders, ("references_z", "year_z"))
    ]

    papers = read_table(spark, data_dir, "papers")
    latest_works = works.get_latest_records(
        read_table(spark, data_dir, "raw_works"),
        *works.flat_fields("n_references", "year"),
    )
    return papers.select(lit("papers").alias("origin"), "id", *z_scores).union(
        latest_works.select(lit("raw_works"), "id", *z_scores)
    )


def embed_titles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    encoder: embeddings.TextEncoder | str | None = None,
    batch_size: int = 256,
    dim: int = VECTOR_DIM,
) -> DataFrame:
    """Embed each title once and cache the L2-normalised vectors by paper id.

    ``encoder`` maps a list of texts to a matrix, or names a sentence-transformers model. Its output
    dimension must be ``dim``. Defaults to hashed token counts.
    """
    if isinstance(encoder, str):
        encoder = embeddings.PretrainedEncoder(encoder)
    vectors = embeddings.embed(
        _read_all_papers(spark, data_dir), encoder, batch_size, dim
    )
    cache = publish(
        vectors, table_path(resolve_output_dir(spark, out_dir), "title_vectors")
    )
    return cache.select("id", size("vec").alias("dim"), "vec")


def store_title_vectors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    dim: int = VECTOR_DIM,
) -> DataFrame:
    """Write the title vectors to a cache, reload it, and report its shape and coverage."""
    path = table_path(resolve_output_dir(spark, out_dir), "title_vectors")
    publish(read_table(spark, data_dir, "title_vectors"), path)
    cache = embeddings.load_vector_cache(spark, path)
    return embeddings.summarize_vector_cache(
        cache, read_table(spark, data_dir, "papers"), dim
    )


def lookup_title_vectors(
    spark: SparkSession, data_dir: str, dim: int = VECTOR_DIM
) -> DataFrame:
    """Look up each paper's title vector, using a zero vector on a cache miss so new papers can still be scored."""
    ids = read_table(spark, data_dir, "papers").select("id")
    return embeddings.join_cached_vectors(
        ids, read_table(spark, data_dir, "title_vectors"), dim
    )


def _publish_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    feature_set: str,
    options: Mapping[str, Any] | None,
) -> tuple[DataFrame, DataFrame, int]:
    """Fit a feature set and publish its feature names and paper vectors. Return both tables and the dimension."""
    features_dir = f"{resolve_output_dir(spark, out_dir)}/features/{feature_set}"
    uses_vectors = (options or {}).get("text_mode", "tfidf") != "tfidf"
    cache = read_table(spark, data_dir, "title_vectors") if uses_vectors else None
    space = _fit_on_train(
        spark, data_dir, *sets.get_feature_blocks(feature_set, cache, **options or {})
    )
    vector = as_ml_vector(col("features"), space.width).alias("features")
    feature_names, vectors = run_concurrently(
        spark,
        lambda: publish(space.names(spark).hint("rebalance"), f"{features_dir}/names"),
        lambda: publish(
            space.transform(_read_all_papers(spark, data_dir)).select("id", vector),
            f"{features_dir}/vectors",
        ),
    )
    return (
        feature_names,
        vectors.select("id", unwrap_udt("features").alias("features")),
        space.width,
    )


def assemble_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feature_set: str = "A1_all",
    feature_options: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Return a feature set in long format: one row per sparse vector entry, with its feature index and name.

    The rows are read from the job's published output: one sparse vector per paper, and the list of feature names.
    """
    feature_names, vectors, n_features = _publish_features(
        spark, data_dir, out_dir, feature_set, feature_options
    )
    sparse_arrays = vectors.selectExpr(
        "id", "features.indices AS feature_index", "features.values AS value"
    )
    entries = sparse_arrays.select("id", inline(arrays_zip("feature_index", "value")))
    named_entries = join_lookup(
        entries, feature_names, ["feature_index"], n_features, salt_by=["id"]
    )
    return named_entries.select("id", "feature_index", "feature_name", "value")


def export_feature_vectors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feature_set: str = "A1_all",
    feature_options: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Publish one sparse Spark ML vector per paper, including all-zero vectors, and the list of feature names.

    Returns each stored vector's dimension (``width``) and number of active entries.
    """
    _, vectors, _ = _publish_features(
        spark, data_dir, out_dir, feature_set, feature_options
    )
    return vectors.selectExpr(
        "id", "features.size AS width", "size(features.indices) AS n_entries"
    )


def feature_set_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature count per block for every named feature set, using a single shared fit."""
    words, chars = (
        replace(block, allow_empty=True) for block in (sets.WORDS, sets.CHARS)
    )
    with cached(spread(read_dataset(spark, data_dir).train, "id")) as train:
        training_sets = TrainingSets.whole(train)
        spans = FeatureSpace.fit_sets(
            training_sets, (words, chars, sets.SUBFIELD, sets.TOPIC, sets.VENUE)
        )[FULL_TRAINING_SET].spans

    # A numeric block always produces exactly one feature, so it does not need to be fitted.
    n_meta = sum(len(spans[block]) if block in spans else 1 for block in sets.METADATA)
    shapes = []
    for name, spec in sets.FEATURE_SETS.items():
        title_dims = [len(spans[block]) * spec.title for block in (words, chars)]
        block_dims = [
            *title_dims,
            n_meta * spec.metadata,
            len(spans[sets.VENUE]) * spec.venue,
        ]
        shapes.append(
            (name, training_sets.sizes[FULL_TRAINING_SET], *block_dims, sum(block_dims))
        )
    count_columns = ("n_train", "n_word", "n_char", "n_meta", "n_venue", "n_features")
    return create_local_df(
        spark,
        shapes,
        "feature_set string, " + ", ".join(f"{name} bigint" for name in count_columns),
    )
