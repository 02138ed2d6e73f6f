"""Tests that models scored together compute title term weights only once when their vocabularies are identical."""

import numpy as np
import pytest

from impactband.features.sets import CHARS, VENUE, WORDS
from impactband.features.space import FeatureSpace
from impactband.models import serving
from impactband.models.bundle import Bundle
from impactband.models.experiment import Model
from impactband.models.linear import LinearClassifier
from impactband.runtime import create_local_df


def make_random_bundle(papers_df, blocks) -> Bundle:
    space = FeatureSpace.fit(papers_df, blocks)
    coefficients = np.random.default_rng(space.width).normal(size=(3, space.width))
    classifier = LinearClassifier(
        (0, 1, 3), np.arange(space.width), space.width, coefficients, np.zeros(3), True
    )
    return Bundle(Model(space, classifier), "random")


@pytest.mark.parametrize(("n_venue_papers", "n_weighings"), [(30, 2), (25, 4)])
def test_joint_scoring_shares_only_equal_vocabularies_and_matches_standalone(
    spark, capsys, n_venue_papers, n_weighings
):
    titles = ["deep nets", "shallow nets and trees", "deep trees", " ", None]
    venues = ["A", "B", None]
    rows = [(i, titles[i % 5], venues[i % 3]) for i in range(30)]
    papers_df = create_local_df(spark, rows, "id long, title string, venue string")
    bundles = {
        "title": make_random_bundle(papers_df, [WORDS, CHARS]),
        "venue": make_random_bundle(
            papers_df.filter(f"id < {n_venue_papers}"), [WORDS, CHARS, VENUE]
        ),
    }
    combined_df = serving.score_side_by_side(
        serving.validate_requests(papers_df), bundles
    )
    capsys.readouterr()
    combined_df.explain()
    assert capsys.readouterr().out.count("weigh_terms(") == n_weighings
    for name, bundle in bundles.items():
        standalone_df = serving.score_requests(
            serving.validate_requests(papers_df), bundle
        ).select("id", "label", "confidence")
        assert sorted(
            combined_df.select("id", f"{name}_label", f"{name}_confidence").collect()
        ) == sorted(standalone_df.collect())
