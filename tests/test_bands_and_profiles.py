"""Test banding strategies, edge cases of exact statistics, and error bounds of approximate profiles."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql.functions import array, col, when

from impactband.errors import InvalidData
from impactband.operators import profiles
from impactband.operators.bands import FIXED_BANDS, Banding, TargetDistribution
from impactband.plans import (
    banding,
    banding_sql,
    profile,
    profile_sql,
    quality,
    quality_sql,
)
from impactband.runtime import create_local_df
from tests import brute_force, made_up
from tests.helpers import (
    assert_matches_sql,
    collect_by_key,
    read_published_csv,
    collect_rows,
    run_sql,
    read_table_rows,
)


def make_target_distribution(spark, targets) -> TargetDistribution:
    return TargetDistribution.of(
        create_local_df(spark, [[target] for target in targets], "cites_2yr bigint")
    )


def test_boundary_values_belong_to_the_lower_band(spark):
    labels = {
        0: "Uncited",
        1: "Low",
        2: "Low",
        3: "Medium",
        7: "Medium",
        8: "High",
        100: "High",
        None: None,
    }
    values_df = create_local_df(
        spark, [[value] for value in [*labels, made_up.NAN]], "x double"
    )
    assert [
        row[0] for row in values_df.select(FIXED_BANDS.label(col("x"))).collect()
    ] == [*labels.values(), None]


def test_labels_depend_on_band_count_and_banding_round_trips(spark, out_dir):
    distribution = make_target_distribution(spark, range(101))
    assert distribution.fit("fixed", n_bands=9) == FIXED_BANDS
    assert distribution.fit("zero_plus_quantile", 2).labels == ("Uncited", "Band 1")
    fitted = distribution.fit("zero_plus_quantile", 5)
    assert (fitted.edges, fitted.labels[-1]) == ((0, 25.75, 50.5, 75.25), "Very high")
    fitted.save(spark, out_dir)
    assert Banding.load(spark, out_dir) == fitted


def test_rejects_invalid_banding_inputs(spark):
    mostly_uncited = make_target_distribution(spark, [0] * 100 + [1, 2, 3])
    invalid_cases = [
        ("zero_plus_quantile", 4, "not enough"),
        ("fixed", 1, "at least 2"),
        ("x", 4, "choose"),
    ]
    for strategy, n_bands, message in invalid_cases:
        with pytest.raises(ValueError, match=message):
            mostly_uncited.fit(strategy, n_bands)
    with pytest.raises(InvalidData, match="negative"):
        make_target_distribution(spark, [-1, 0, 1])


def test_duplicate_quantile_edges_are_reported(spark, tables, caplog):
    data_dir = tables(
        papers=made_up.make_papers_with_targets([0] * 360 + [1] * 38 + [5, 90])
    )
    assert_matches_sql(
        banding.fit_quantile_bands(spark, data_dir),
        banding_sql.FIT_QUANTILE_BANDS,
        data_dir,
    )
    assert "90.0% of the papers are uncited" in caplog.text
    actual = collect_rows(banding.fit_zero_plus_quantile_bands(spark, data_dir))
    assert [(row["label"], row["collapsed"]) for row in actual] == [
        ("Uncited", True),
        ("Low", True),
        ("High", True),
    ]


def test_band_report_includes_empty_bands_and_baseline_accuracies(
    spark, tables, out_dir
):
    banding.assign_fixed_bands(
        spark, tables(papers=made_up.make_papers_with_targets([0, 0, 0, 9])), out_dir
    )
    report = read_published_csv(f"{out_dir}/reports/band_distribution")
    assert [row["n_papers"] for row in report] == ["3", "0", "0", "1"]
    assert (report[0]["majority_accuracy"], report[0]["random_accuracy"]) == (
        "0.75",
        "0.25",
    )


@pytest.mark.parametrize(
    "name", ["assign_fixed_bands", "fit_quantile_bands", "fit_zero_plus_quantile_bands"]
)
def test_negative_target_returns_no_rows(spark, tables, caplog, name):
    data_dir = tables(papers=made_up.make_papers_with_targets(range(-1, 60)))
    assert_matches_sql(
        getattr(banding, name)(spark, data_dir),
        getattr(banding_sql, name.upper()),
        data_dir,
    )
    assert "1 papers have a negative cites_2yr" in caplog.text


@pytest.mark.parametrize(
    "targets", [[], [7], [-(10**9), -3, 0, 0, 65_535, 65_536, 10**7, 10**12]], ids=len
)
def test_exact_profiles_match_sql_on_edge_case_tables(spark, tables, targets):
    data_dir = tables(
        papers=[
            made_up.paper(f"W{i}", target, year=2019 + i % 3)
            for i, target in enumerate(targets)
        ]
    )
    assert_matches_sql(
        profile.profile_target(spark, data_dir), profile_sql.PROFILE_TARGET, data_dir
    )
    assert_matches_sql(
        profile.profile_columns(spark, data_dir), profile_sql.PROFILE_COLUMNS, data_dir
    )
    assert_matches_sql(
        profile.target_histograms(spark, data_dir),
        profile_sql.TARGET_HISTOGRAMS,
        data_dir,
    )
    assert_matches_sql(
        quality.year_trend_test(spark, data_dir), quality_sql.YEAR_TREND_TEST, data_dir
    )


def test_approx_quantiles_are_within_rank_error_bound(spark, sample_dir):
    papers = read_table_rows(sample_dir, "papers")
    actual = collect_rows(profile.approx_citation_quantiles(spark, sample_dir))
    assert len(actual) == 2 * 6 * 5
    for row in actual:
        values = sorted(
            paper[row["measure"]]
            for paper in papers
            if row["scope"] in ("all", str(paper["year"]))
        )
        min_rank = bisect_left(values, row["estimate"]) + 1
        max_rank = bisect_right(values, row["estimate"])
        tolerance = 0.001 * len(values) + 1
        assert (row["n_papers"], min_rank <= max_rank) == (len(values), True)
        assert (
            min_rank - tolerance
            <= len(values) * row["percent"] / 100
            <= max_rank + tolerance
        )


@pytest.mark.parametrize("folder", ["odd_dir", "sample_dir"])
def test_approx_distinct_counts_are_exact_at_low_cardinality(spark, request, folder):
    query = """
        SELECT scope, count(*) AS n_rows, count(DISTINCT id) AS n_works,
               count(DISTINCT primary_location.source.display_name) AS n_venues,
               count(DISTINCT primary_topic.display_name) AS n_topics
        FROM (SELECT *, unnest(['all', coalesce(publication_year::VARCHAR, 'none')]) AS scope FROM raw_works)
        GROUP BY scope
    """
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(profile.approx_distinct_counts(spark, data_dir), query, data_dir)


@pytest.mark.parametrize("folder", ["odd_dir", "sample_dir"])
def test_approx_frequent_terms_are_within_error_bound(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    _, titles = run_sql(
        "SELECT last(title ORDER BY fetched_at) FROM raw_works GROUP BY id", data_dir
    )
    exact_counts = Counter(
        term for (title,) in titles for term in set(brute_force.word_terms(title))
    )
    actual = collect_by_key(profile.approx_frequent_terms(spark, data_dir), "term")
    assert {
        term for term, count in exact_counts.items() if count >= 0.005 * len(titles)
    } <= actual.keys()
    for term, row in actual.items():
        assert (row["n_works"], exact_counts[term] >= 0.004 * len(titles)) == (
            len(titles),
            True,
        )
        assert 0 <= exact_counts[term] - row["df_estimate"] <= 0.0005 * len(titles)


def test_lossy_counting_finds_term_pruned_from_most_batches(spark):
    has_term = (col("id") < 70) | ((col("id") >= 250) & (col("id") % 25 == 0))
    terms = array(when(has_term, "bursty").otherwise(col("id").cast("string")))
    actual = collect_rows(
        profiles.frequent_terms(
            spark.range(0, 1000, 1, 4), terms, min_share=0.1, error=0.04
        )
    )
    assert actual == [{"term": "bursty", "df_estimate": 70, "n_rows": 1000}]
