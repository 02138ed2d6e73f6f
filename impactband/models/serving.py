"""Score requests with saved model bundles. Scoring needs no shuffle, so it also works on streaming DataFrames."""

from collections.abc import Mapping
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    arrays_zip,
    arrow_udf,
    collect_list,
    desc,
    format_string,
    inline_outer,
    least,
    lit,
    nullif,
    row_number,
    sort_array,
    struct,
    when,
)

from impactband.functions.labels import label_to_band, format_band_ranges, band_to_label
from impactband.functions.text import is_blank
from impactband.models.bundle import Bundle, coefficient_table
from impactband.models.experiment import Model
from impactband.models.linear import LinearClassifier
from impactband.models.matrix import SparseRows
from impactband.operators.keyed import join_lookup
from impactband.runtime import ship_package

# Placeholder that users select when they do not know the venue.
UNKNOWN_VENUE = "Unknown venue"

BLANK_TITLE = "blank_title"
NO_KNOWN_TERMS = "no known terms; this is what the model expects of any title"


def validate_requests(requests: DataFrame) -> DataFrame:
    """Replace the unknown-venue placeholder with null and flag requests with a non-blank title as ``accepted``."""
    return requests.withColumns(
        {
            "venue": nullif(F.col("venue"), lit(UNKNOWN_VENUE)),
            "accepted": ~is_blank(F.col("title")),
        }
    )


def status() -> Column:
    """Return the status of a validated request: ``ok`` or the rejection reason."""
    return when(F.col("accepted"), "ok").otherwise(BLANK_TITLE)


def score_requests(validated_df: DataFrame, bundle: Bundle) -> DataFrame:
    """Add the predicted band's ``label``, ``description`` and ``confidence``, and one probability column per band.

    All added columns are null for rejected requests.
    """
    model = bundle.model
    labels = bundle.banding.labels
    scored_df = model.predict(validated_df).withColumns(
        {name: when(F.col("accepted"), F.col(name)) for name in ("scores", "y_pred")}
    )
    descriptions = [
        f"{band_range} citations in the first two years"
        for band_range in format_band_ranges(bundle.banding.edges)
    ]
    probabilities = model.score_columns("p", absent=when(F.col("accepted"), 0.0))
    return scored_df.select(
        *validated_df.columns,
        F.col("y_pred").alias("label"),
        band_to_label(label_to_band(F.col("y_pred"), labels), descriptions).alias(
            "description"
        ),
        array_max("scores").alias("confidence"),
        *probabilities,
    )


def _with_scores(df: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Add a scores column per model, reusing features when its fitted encoders are a prefix of another model's."""
    space = None
    for output_col, model in sorted(
        models.items(), key=lambda item: -len(item[1].space.encoders)
    ):
        if (
            space is None
            or space.encoders[: len(model.space.encoders)] != model.space.encoders
        ):
            space = model.space
            df = model.space.transform(df.drop("features"))
        df = replace(model.classifier, width=space.width).add_scores(df, output_col)
    return df


def score_side_by_side(
    validated_df: DataFrame, bundles: Mapping[str, Bundle | None]
) -> DataFrame:
    """Add status, label and confidence columns per named bundle. A missing bundle does not block the others."""
    scored_df = _with_scores(
        validated_df,
        {f"_{name}_scores": bundle.model for name, bundle in bundles.items() if bundle},
    )
    output_cols = []
    for name, bundle in bundles.items():
        if bundle is None:
            result = (
                lit("model_missing"),
                lit(None).cast("string"),
                lit(None).cast("double"),
            )
        else:
            scores = F.col(f"_{name}_scores")
            accepted = F.col("accepted")
            label = band_to_label(bundle.model.classifier.best_band(scores))
            result = (
                status(),
                when(accepted, label),
                when(accepted, array_max(scores)),
            )
        output_cols += [
            col.alias(f"{name}_{suffix}")
            for suffix, col in zip(("status", "label", "confidence"), result)
        ]
    return scored_df.select(*validated_df.columns, *output_cols)


def _get_top_features(
    classifier: LinearClassifier, features: Column, n_terms: int
) -> Column:
    """Return each row's predicted ``band``, feature count and top ``n_terms`` features by contribution, with ties."""

    @arrow_udf(
        "struct<band: int, n_known: int, feature_index: array<int>, weight: array<double>>"
    )
    def select_top_features(batch: pa.Array) -> pa.Array:
        rows = SparseRows.from_arrow(batch, classifier.width)
        classes = classifier.scores(rows).argmax(axis=0)
        row_indices = rows.row_numbers()
        contributions = (
            rows.values * classifier.coefficients[classes[row_indices], rows.indices]
        )
        cutoff_indices = (
            np.cumsum(rows.lengths)
            - rows.lengths
            + np.minimum(rows.lengths, max(1, n_terms))
            - 1
        )
        selected = rows.cells(
            contributions
            >= contributions[
                np.lexsort((-contributions, row_indices))[cutoff_indices[row_indices]]
            ]
        )
        offsets = pa.array(np.append(0, np.cumsum(selected.lengths)), pa.int32())
        list_arrays = [
            pa.ListArray.from_arrays(offsets, column)
            for column in (selected.indices, selected.values)
        ]
        columns = [
            np.int32(classifier.bands)[classes],
            rows.lengths.astype(np.int32),
            *list_arrays,
        ]
        return pa.StructArray.from_arrays(
            columns, ["band", "n_known", "feature_index", "weight"]
        )

    return select_top_features(features)


def explain(validated_df: DataFrame, bundle: Bundle, n_terms: int) -> DataFrame:
    """Return the ``n_terms`` features that contribute most to the predicted band's margin for each accepted request.

    A title with no known features gets a single row with ``place`` 0, as its prediction depends only on the intercepts.
    """
    model = bundle.model
    ship_package(validated_df.sparkSession)
    # A title has hundreds of features, so prune to the top candidates before exploding, joining and ranking.
    top_features = _get_top_features(model.classifier, F.col("features"), n_terms)
    candidates_df = (
        model.space.transform(validated_df.filter("accepted"))
        .select("request_id", top_features.alias("strongest"))
        .select("request_id", "strongest.*")
        .select(
            "request_id",
            band_to_label(F.col("band")).alias("label"),
            "n_known",
            inline_outer(arrays_zip("feature_index", "weight")),
        )
    )
    coefficients_df = coefficient_table(
        validated_df.sparkSession, model
    ).withColumnRenamed("name", "term")
    terms_df = (
        join_lookup(
            candidates_df,
            coefficients_df,
            ["feature_index"],
            model.space.width,
            salt_by=["request_id"],
        )
        .withColumn("coefficient", F.col("by_label")[F.col("label")])
        .withColumn("contribution", F.col("weight") * F.col("coefficient"))
    )
    rank_window = Window.partitionBy("request_id").orderBy(
        desc("contribution"), "block", "term"
    )
    return (
        terms_df.withColumn("rank", row_number().over(rank_window))
        .filter(F.col("rank") <= n_terms)
        .withColumn("place", least("rank", "n_known"))
        .select(
            "request_id",
            "place",
            "n_known",
            "label",
            "block",
            "term",
            "weight",
            "coefficient",
            "contribution",
        )
    )


def format_explanations(explanations_df: DataFrame) -> DataFrame:
    """Format the output of :func:`explain` as one line per request, listing ranked terms and signed contributions."""
    formatted_term = format_string("'%s' %+.3f", "term", "contribution")
    phrase = when(F.col("place") == 0, NO_KNOWN_TERMS).otherwise(formatted_term)
    sorted_phrases = sort_array(collect_list(struct("place", phrase.alias("phrase"))))
    return explanations_df.groupBy("request_id", "label").agg(
        array_join(sorted_phrases["phrase"], ", ").alias("explanation")
    )
