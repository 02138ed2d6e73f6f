"""Character n-grams are extracted and summed once per distinct word, regardless of how many titles contain it."""

import pickle
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from impactband.features.sets import CHARS
from impactband.functions import text
from impactband.models import linear
from impactband.models.experiment import fit_model
from impactband.models.matrix import SparseRows
from impactband.models.products import stack_as_columns, choose_layout
from impactband.runtime import create_local_df


def test_per_word_char_ngrams_match_title_char_ngrams(spark):
    titles = [
        None,
        "",
        " \t",
        "a",
        "Of  Mice and\nMEN ",
        "\U0001d49c\U0001f600x café \u001cb",
        "na" * 99,
    ]
    title_col = col("title")
    titles_df = create_local_df(spark, [(title,) for title in titles], "title string")
    for words, terms in titles_df.select(
        text.whitespace_tokenize(title_col), text.char_terms(title_col)
    ).collect():
        assert Counter(
            term for word in words for term in text.char_terms_of_word(word)
        ) == Counter(terms)


def test_fit_caches_compact_word_factorization_equivalent_to_term_matrix(
    spark, monkeypatch
):
    words = "banana bandana learning earning networks network stochastic statistics of a".split()
    rng = np.random.default_rng(0)
    cached_batches = []
    original_minimise = linear.minimise
    words += ["".join(rng.choice(list("abcdefghijklmnop"), 12)) for _ in range(90)]
    titles = [None, "", "of of", *(" ".join(rng.choice(words, 6)) for _ in range(897))]
    rows = [(str(i), i % 3, title) for i, title in enumerate(titles)]
    papers_df = create_local_df(
        spark, rows, "id string, band int, title string"
    ).coalesce(1)

    def spy_minimise(session, passes, *args):
        cached_batches.extend(passes.batches.collect())
        return original_minimise(session, passes, *args)

    monkeypatch.setattr(linear, "minimise", spy_minimise)
    space = fit_model(
        papers_df, [CHARS], linear.LogisticRegression(max_iterations=1)
    ).space
    (batch,) = cached_batches
    (factored_matrix,) = batch.matrices.values()
    terms = SparseRows.from_arrow(
        space.transform(papers_df).toArrow()["features"].combine_chunks(), space.width
    )
    terms = SparseRows(
        terms.lengths,
        terms.indices,
        terms.values / space.units()[terms.indices],
        space.width,
    )
    assert (
        len(pickle.dumps(factored_matrix)) < len(pickle.dumps(choose_layout(terms))) / 3
    )

    dense = terms.dense()
    row_weights, column_weights = (rng.random((5, size)) for size in dense.shape)
    totals = stack_as_columns([column_weights])
    factored_matrix.add_column_sums(stack_as_columns([row_weights]), totals)
    assert totals[:-1].T == pytest.approx(
        column_weights + row_weights @ dense, abs=1e-11
    )
    assert factored_matrix.row_sums(
        stack_as_columns([column_weights])
    ) == pytest.approx(dense @ column_weights.T, abs=1e-11)
    assert factored_matrix.power_sums() == pytest.approx(
        np.array([dense != 0, dense, dense**2]).sum(axis=1)
    )
    assert np.abs(factored_matrix.dense(np.arange(space.width)) - dense).max() < 1e-14
