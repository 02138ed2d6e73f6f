"""Jobs that train the two user-facing models and use them to score submitted titles.

One model uses only the title, which an author has before submitting; the other also uses the venue.
A third, which uses everything except citations, predicts bands for the whole catalogue.
Scoring jobs load the bundles in ``models_dir``. If it is not given, they first train the models they need.
"""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    lit,
    posexplode,
    sort_array,
    struct,
)

from impactband.features.sets import FEATURE_SETS, get_feature_blocks
from impactband.functions.labels import per_band_column
from impactband.models import serving
from impactband.models.bundle import Bundle
from impactband.models.comparison import Comparison
from impactband.models.experiment import FittedTrials, Trial, fit_trials
from impactband.models.registry import get_learner
from impactband.operators.works import articles_to_forecast
from impactband.plans.predictions import paper_predictions
from impactband.runtime import checkpoint_to_table, map_concurrently, spread
from impactband.settings import BAND_LABELS
from impactband.sources.dataset import read_dataset
from impactband.sources.run_log import RunLog
from impactband.sources.storage import resolve_output_dir, publish
from impactband.sources.tables import read_table

log = logging.getLogger(__name__)

N_LISTED_VENUES = 10

_PROBABILITIES = [per_band_column("p", label) for label in BAND_LABELS]


class ServedModel(NamedTuple):
    """A user-facing model's bundle name, feature set and run log name."""

    name: str
    feature_set: str
    log_name: str

    def load(self, spark: SparkSession, models_dir: str) -> Bundle:
        """Load the saved bundle. Raises ``FileNotFoundError`` if the model has not been trained."""
        return Bundle.load(spark, f"{models_dir}/{self.name}")

    def load_if_present(self, spark: SparkSession, models_dir: str) -> Bundle | None:
        """Load the saved bundle, or log a warning and return None if it is missing."""
        try:
            return self.load(spark, models_dir)
        except FileNotFoundError as exc:
            log.warning("the %s model is not available: %s", self.name, exc)
            return None


TITLE_MODEL = ServedModel("title", "B1_title_only", "main")
VENUE_MODEL = ServedModel("venue", "B4_title_venue", "title_venue")
BOTH_MODELS = (TITLE_MODEL, VENUE_MODEL)
CATALOGUE_MODEL = ServedModel("catalogue", "A1_all", "main")


def top_venues(
    spark: SparkSession, data_dir: str, n_venues: int = N_LISTED_VENUES
) -> DataFrame:
    """List the most frequent venues in the training split, which are offered to users of the venue model."""
    counts = (
        read_dataset(spark, data_dir)
        .train.dropna(subset="venue")
        .groupBy("venue")
        .count()
    )
    top = counts.orderBy(desc("count"), "venue").limit(n_venues)
    sorted_venues = sort_array(
        collect_list(struct((-col("count")).alias("negated"), "venue"))
    )
    return (
        top.agg(sorted_venues.alias("venues"))
        .select(posexplode("venues"))
        .selectExpr("pos + 1 AS place", "col.venue", "-col.negated AS n_papers")
    )


def _train_and_save(
    spark: SparkSession, data_dir: str, models: Sequence[ServedModel], models_dir: str
) -> FittedTrials:
    learner = get_learner("logreg", balanced=False)
    trials = {
        model.name: Trial(get_feature_blocks(model.feature_set), learner)
        for model in models
    }
    fitted = fit_trials(spread(read_dataset(spark, data_dir).dev, "id"), trials)

    def save_bundle(model: ServedModel) -> None:
        venue_rows = (
            top_venues(spark, data_dir).collect()
            if FEATURE_SETS[model.feature_set].venue
            else []
        )
        bundle = Bundle(
            fitted.model(model.name),
            model.feature_set,
            tuple(row["venue"] for row in sorted(venue_rows)),
        )
        bundle.save(spark, f"{models_dir}/{model.name}")

    map_concurrently(spark, save_bundle, models)
    return fitted


def ensure_models(
    spark: SparkSession,
    data_dir: str,
    models: Sequence[ServedModel],
    out_dir: str,
    models_dir: str | None,
) -> str:
    """Return ``models_dir`` if given; otherwise train ``models`` and return their directory under ``out_dir``."""
    if models_dir is None:
        models_dir = f"{out_dir}/models"
        _train_and_save(spark, data_dir, models, models_dir)
    return models_dir


def _train_and_test(
    spark: SparkSession, data_dir: str, out_dir: str | None, model: ServedModel
) -> DataFrame:
    """Train and save a model, then log test metrics for the reloaded bundle, since that is what gets served."""
    out_dir = resolve_output_dir(spark, out_dir)
    fitted = _train_and_save(spark, data_dir, [model], f"{out_dir}/models")
    bundle = model.load(spark, f"{out_dir}/models")
    test_df = spread(read_dataset(spark, data_dir).test, "id")
    flagged_df = test_df.withColumn(
        "venue_listed", coalesce(col("venue").isin(*bundle.venues), lit(False))
    )
    predictions = checkpoint_to_table(
        paper_predictions(bundle.model, flagged_df, "p", "venue_listed")
    )

    comparison = Comparison.of(
        predictions.withColumn("trial", lit(model.feature_set)), fitted.band_sizes
    )
    names = {model.feature_set: f"logreg / {model.feature_set} ({model.name} model)"}
    comparison.append_to(
        RunLog(spark, out_dir, model.log_name),
        names,
        "test",
        "saved model, fitted on train and val",
    )
    return predictions.select("id", "y_true", "y_pred", *_PROBABILITIES, "venue_listed")


def train_title_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save the title-only model on the full dev set, log its test metrics and return test predictions."""
    return _train_and_test(spark, data_dir, out_dir, TITLE_MODEL).drop("venue_listed")


def train_title_venue_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train the title-and-venue model, save it with the top venues, and write test metrics to a separate run log."""
    return _train_and_test(spark, data_dir, out_dir, VENUE_MODEL)


def _read_screened_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.validate_requests(
        spread(read_table(spark, data_dir, "title_requests").distinct(), "request_id")
    )


def screen_title_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate requests for scoring, and quarantine those with a blank title along with the rejection reason."""
    validated_df = serving.validate_requests(
        read_table(spark, data_dir, "title_requests").distinct()
    )
    rejected_df = (
        validated_df.filter(~col("accepted"))
        .withColumn("reason", serving.status())
        .drop("accepted")
    )
    publish(rejected_df, f"{resolve_output_dir(spark, out_dir)}/rejected_requests")
    return validated_df


def score_titles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Score each request with the title-only model and publish its band, description and all four probabilities."""
    out_dir = resolve_output_dir(spark, out_dir)
    bundle = TITLE_MODEL.load(
        spark, ensure_models(spark, data_dir, [TITLE_MODEL], out_dir, models_dir)
    )
    scored_df = serving.score_requests(_read_screened_requests(spark, data_dir), bundle)
    results = scored_df.select(
        "request_id",
        serving.status().alias("status"),
        "label",
        "description",
        *_PROBABILITIES,
    )
    return publish(results, f"{out_dir}/title_scores")


def score_titles_with_venue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Score each request with the title-and-venue model and publish the results. Unseen venues are treated as rare."""
    out_dir = resolve_output_dir(spark, out_dir)
    bundle = VENUE_MODEL.load(
        spark, ensure_models(spark, data_dir, [VENUE_MODEL], out_dir, models_dir)
    )
    results = serving.score_requests(
        _read_screened_requests(spark, data_dir), bundle
    ).select(
        "request_id",
        serving.status().alias("status"),
        col("venue").alias("venue_used"),
        "label",
        *_PROBABILITIES,
    )
    return publish(results, f"{out_dir}/title_venue_scores")


def score_both_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Score each request with both models side by side, then again without the venue model.

    The second pass shows the fallback when one bundle is missing: the other model's prediction, unchanged.
    """
    models_dir = ensure_models(
        spark, data_dir, BOTH_MODELS, resolve_output_dir(spark, out_dir), models_dir
    )
    title, venue = map_concurrently(
        spark, lambda model: model.load_if_present(spark, models_dir), BOTH_MODELS
    )
    requests = _read_screened_requests(spark, data_dir)
    result_columns = [
        f"{model.name}_{suffix}"
        for model in BOTH_MODELS
        for suffix in ("status", "label", "confidence")
    ]

    def score_scenario(scenario: str, venue_bundle: Bundle | None) -> DataFrame:
        scored_df = serving.score_side_by_side(
            requests, {TITLE_MODEL.name: title, VENUE_MODEL.name: venue_bundle}
        )
        return scored_df.select(
            lit(scenario).alias("available"), "request_id", *result_columns
        )

    return score_scenario("both", venue).union(score_scenario("title_only", None))


def score_catalogue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Predict and publish the band of every ingested article in the field, including those too recent to label.

    ``in_fit`` flags the dev set. The model was trained on these papers, so they overstate its performance.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    model = CATALOGUE_MODEL.load(
        spark, ensure_models(spark, data_dir, [CATALOGUE_MODEL], out_dir, models_dir)
    ).model
    articles = articles_to_forecast(
        read_table(spark, data_dir, "raw_works"),
        read_table(spark, data_dir, "subfields"),
    )
    dev_ids = read_dataset(spark, data_dir).dev.select("id", lit(True).alias("in_fit"))
    flagged_df = (
        spread(articles, "id").join(dev_ids, "id", "left").fillna(False, ["in_fit"])
    )
    predictions = model.predict(flagged_df).select(
        "id",
        "year",
        "in_fit",
        col("y_pred").alias("label"),
        *model.score_columns("p", absent=0.0),
    )
    return publish(predictions, f"{out_dir}/catalogue_scores")


def explain_title_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    models_dir: str | None = None,
    n_terms: int = 8,
) -> DataFrame:
    """List the words and character n-grams that contribute most to each title's predicted band."""
    models_dir = ensure_models(
        spark, data_dir, [TITLE_MODEL], resolve_output_dir(spark, out_dir), models_dir
    )
    return serving.explain(
        _read_screened_requests(spark, data_dir),
        TITLE_MODEL.load(spark, models_dir),
        n_terms,
    )


def describe_title_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    models_dir: str | None = None,
    n_terms: int = 8,
) -> DataFrame:
    """Format each title's predicted band and top contributing terms as a one-line explanation for its author."""
    return serving.format_explanations(
        explain_title_scores(spark, data_dir, out_dir, models_dir, n_terms)
    )
