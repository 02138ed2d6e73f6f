"""The end-to-end study pipeline, from raw records to the final test, as a single resumable job."""

import logging
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from impactband.errors import InvalidRequest
from impactband.operators import quality
from impactband.plans import banding, experiments, ingest, profile, splits
from impactband.plans.refusal import return_empty_if_invalid
from impactband.runtime import map_concurrently
from impactband.settings import SEED
from impactband.sources.storage import (
    get_current_version,
    new_version,
    resolve_output_dir,
    publish,
    read_json,
    write_json,
)
from impactband.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

# Maps each modelling step to its evaluation split and its variant, accuracy and macro F1 columns.
_HEADLINES = {
    "baselines": ("val", "model", "accuracy", "macro_f1"),
    "title_models": ("val", "model", "accuracy", "macro_f1"),
    "venue_ablation": ("val", "features", "accuracy", "macro_f1"),
    "title_ablation": ("val", "features", "accuracy", "macro_f1"),
    "cross_validation": ("cv", "features", "double(null)", "macro_f1_mean"),
    "final_test": ("test", "features", "accuracy", "macro_f1"),
}


def _run_steps(
    spark: SparkSession, out_dir: str, **steps: Callable[[], DataFrame]
) -> dict[str, DataFrame]:
    """Run independent steps concurrently and publish each result as a table, skipping completed steps."""

    def run_step(name: str) -> DataFrame:
        path = table_path(out_dir, name)
        if version := get_current_version(spark, path):
            log.info("step %s is already done", name)
            return spark.read.parquet(version.folder)
        return publish(steps[name](), path)

    return dict(zip(steps, map_concurrently(spark, run_step, steps)))


def _require_same_settings(
    spark: SparkSession, out_dir: str, **settings: str | int
) -> None:
    """Save a new study's settings, or raise ``InvalidRequest`` if an existing study's settings differ."""
    path = f"{out_dir}/study_settings"
    if version := get_current_version(spark, path):
        if (stored := read_json(spark, f"{version.folder}/settings.json")) != settings:
            raise InvalidRequest(
                "changed_settings",
                f"{out_dir} holds a study with other settings: {stored}",
            )
    else:
        with new_version(spark, path) as version:
            write_json(spark, f"{version.folder}/settings.json", settings)


@return_empty_if_invalid(
    "step string, eval_split string, variant string, accuracy double, macro_f1 double, problems string"
)
def reproduce_study(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sample_size: int = ingest.PULL_SAMPLE_SIZE,
    seed: int = SEED,
    stop_on_problems: bool = False,
) -> DataFrame:
    """Sample, validate, profile, freeze a split, compare models, cross-validate and test.

    Each step writes its result as a table in ``out_dir``, which other jobs can then use as their
    ``data_dir``. A rerun with the same ``out_dir`` executes only the missing steps, and is
    rejected if its data directory, sample size or seed differs.

    Sampled papers with null, negative or inconsistent counts are quarantined. Returns the summary metrics
    of all modelling steps, with a ``problems`` column listing any remaining validation failures, such as a
    year trend. With ``stop_on_problems``, those failures abort the study instead.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    _require_same_settings(
        spark, out_dir, data_dir=data_dir, sample_size=sample_size, seed=seed
    )
    run_steps = partial(_run_steps, spark, out_dir)

    run_steps(
        sample=partial(
            ingest.pull_stratified_sample,
            spark,
            data_dir,
            f"{out_dir}/pull",
            sample_size,
            seed,
        )
    )
    sample = read_table(spark, f"{out_dir}/pull", "papers")
    is_valid = coalesce(
        ~quality.has_negative_count() & ~quality.has_inconsistent_citations(),
        lit(False),
    )
    papers = run_steps(
        papers=lambda: sample.filter(is_valid),
        set_aside=lambda: sample.filter(~is_valid),
    )["papers"]

    checks = run_steps(
        validation=partial(quality.table_report, papers),
        column_profile=partial(profile.profile_columns, spark, out_dir),
        target_profile=partial(profile.profile_target, spark, out_dir, out_dir),
        target_by_year=partial(profile.target_by_year, spark, out_dir),
        target_histograms=partial(profile.target_histograms, spark, out_dir),
        band_schemes=partial(banding.compare_band_schemes, spark, out_dir),
    )
    if stop_on_problems:
        quality.require_checks_passed(checks["validation"])
    if problems := quality.format_report_errors(checks["validation"]):
        log.warning(
            "the sample has problems, so read its scores with care: %s", problems
        )
    run_steps(
        frozen_split=lambda: splits.freeze_split(spark, out_dir, out_dir, seed).drop(
            "year"
        )
    )

    results = run_steps(
        baselines=partial(experiments.baseline_report, spark, out_dir, out_dir, seed),
        title_models=partial(experiments.compare_title_models, spark, out_dir, out_dir),
        venue_ablation=partial(experiments.ablate_venue, spark, out_dir, out_dir),
        title_ablation=partial(experiments.ablate_title, spark, out_dir, out_dir),
        cross_validation=partial(
            experiments.cross_validate_blocks, spark, out_dir, out_dir, seed=seed
        ),
        final_test=partial(experiments.final_test_blocks, spark, out_dir, out_dir),
    )
    step_metrics = [
        results[step].selectExpr(f"'{step}'", f"'{split}'", *columns)
        for step, (split, *columns) in _HEADLINES.items()
    ]
    summary = reduce(DataFrame.union, step_metrics).toDF(
        "step", "eval_split", "variant", "accuracy", "macro_f1"
    )
    return summary.withColumn("problems", lit(problems))
