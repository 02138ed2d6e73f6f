"""Large title fits never materialize per-title character n-grams, and the pass count does not scale with row count."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from impactband.features import terms
from impactband.features.base import TrainingSets
from impactband.features.pieces import CommonWords
from impactband.features.sets import CHARS, WORDS
from impactband.models import linear
from impactband.models.base import TrainingData
from impactband.models.experiment import fit_model
from impactband.models.word_curvature import WordCurvature
from impactband.runtime import create_local_df


@pytest.fixture(scope="module")
def papers(spark):
    """Return papers with synthetic titles drawn from a few frequent words and many rare ones."""
    rng = np.random.default_rng(0)
    words = ["".join(rng.choice(list("abcdefghijklmnop"), 9)) for _ in range(60)]
    weights = 1 / np.arange(1, 61) ** 1.5
    sampled_words = rng.choice(words, (1200, 5), p=weights / weights.sum())
    titles = [None, "", "Banana  bandana é", *map(" ".join, sampled_words)]
    rows = [
        (str(i), int(rng.integers(3)), i % 3 + 1, title)
        for i, title in enumerate(titles)
    ]
    return create_local_df(
        spark, rows, "id string, band int, fold int, title string"
    ).coalesce(1)


def test_char_ngrams_are_counted_without_explode(papers, capsys):
    frequencies_df = CHARS._frequencies(
        TrainingSets(papers, dict.fromkeys((1, 2, 3), 802))
    )
    frequencies_df.explain()
    assert "posexplode" not in capsys.readouterr().out
    doc_freq, corpus_freq = Counter(), Counter()
    for fold, ngrams in papers.select("fold", CHARS.terms()).collect():
        keys = [
            (training_set, term)
            for training_set in {1, 2, 3} - {fold}
            for term in ngrams
        ]
        doc_freq.update(set(keys))
        corpus_freq.update(keys)
    assert sorted(frequencies_df.collect()) == sorted(
        (*key, doc_freq[key], corpus_freq[key]) for key in corpus_freq
    )


def test_chunked_ngram_counts_include_every_title(monkeypatch):
    monkeypatch.setattr(terms, "_WORDS_AT_ONCE", 4)
    titles = pa.record_batch(
        {"fold": [1] * 5, "all": [["a", "a"], ["b"], ["a"], [], []]}
    )
    batches = [
        titles.slice(0, 0),
        *(titles.slice(offset, n_rows) for offset in range(5) for n_rows in (1, 0)),
    ]
    partial_counts = pa.Table.from_batches(terms._count_char_ngrams(iter(batches)))
    totals = (
        partial_counts.group_by("term")
        .aggregate([("df", "sum"), ("cf", "sum")])
        .sort_by("term")
    )
    assert totals.to_pydict() == {
        "term": [" a ", " b "],
        "df_sum": [2, 1],
        "cf_sum": [3, 1],
    }


def test_linear_fit_receives_words_instead_of_char_ngrams(papers, monkeypatch):
    captured_batches = []
    original_batches = TrainingData.batches

    def spy_batches(*args, **kwargs):
        batches_rdd = original_batches(*args, **kwargs)
        captured_batches.extend(batches_rdd.collect())
        return batches_rdd

    monkeypatch.setattr(TrainingData, "batches", spy_batches)
    space = fit_model(
        papers, [WORDS, CHARS], linear.LogisticRegression(max_iterations=1)
    ).space
    assert (
        max(batch.features.indices.max() for batch in captured_batches)
        == space.spans[WORDS][-1]
    )


def test_word_preconditioner_reaches_same_minimum_in_fewer_iterations(
    papers, monkeypatch
):
    learner = linear.LogisticRegression(c=300)
    baseline = fit_model(papers, [CHARS], learner).classifier.report
    monkeypatch.setattr(linear, "_WORD_PAPERS", 0)
    preconditioned = fit_model(papers, [CHARS], learner).classifier.report
    assert preconditioned.converged and preconditioned.loss == pytest.approx(
        baseline.loss, rel=1e-6
    )
    assert preconditioned.iterations < 2 / 3 * baseline.iterations


@pytest.mark.parametrize("curvature", [0, 0.01, 10])
def test_word_preconditioner_approximates_inverse_hessian(curvature):
    rng = np.random.default_rng(1)
    has_term = rng.random((30, 80)) < 0.1
    counts = 5000 // np.arange(1, 31)
    values = rng.random(80)
    words = CommonWords(counts, pa.array([np.flatnonzero(row) for row in has_term]))
    columns = np.arange(20, 80)
    preconditioner = WordCurvature(words, columns, values, np.zeros(80), curvature)
    word_term_matrix = (has_term * values)[:, columns[preconditioner.places]]
    hessian = (
        np.eye(len(preconditioner.places))
        + curvature * (word_term_matrix.T * counts) @ word_term_matrix
    )
    assert np.linalg.eigvals(preconditioner.solve(hessian)) == pytest.approx(1, abs=0.3)
