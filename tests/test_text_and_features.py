"""Check tokenization, vocabularies and feature matrices against brute-force reference implementations."""

import random
import re
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col

from impactband import schemas
from impactband.errors import InvalidData, InvalidRequest
from impactband.features import sets
from impactband.features.base import TrainingSets
from impactband.features.embeddings import load_vector_cache
from impactband.features.space import FeatureSpace
from impactband.functions import text
from impactband.operators import keyed as keyed_operators
from impactband.plans import features
from impactband.runtime import create_local_df
from impactband.sources.dataset import read_dataset
from impactband.sources.tables import read_table
from tests import brute_force, made_up
from tests.helpers import (
    collect_by_key,
    latest_version_dir,
    collect_rows,
    read_published_parquet,
    read_table_rows,
)


def make_papers_df(spark, papers):
    return create_local_df(
        spark,
        [[row[name] for name in schemas.PAPER_COLUMNS] for row in papers],
        schemas.PAPERS,
    )


def assert_same_features(spark, space, expected: brute_force.Features, papers_df):
    assert {
        row["feature_name"]: row["feature_index"]
        for row in collect_rows(space.names(spark))
    } == expected.index
    for row in collect_rows(space.transform(papers_df)):
        actual = {
            expected.names[i]: value for i, value in zip(*row["features"].values())
        }
        assert actual == pytest.approx(expected.of(row))


def test_tokenizes_edge_case_titles(spark):
    titles = [
        *made_up.EDGE_CASE_TITLES,
        "Ab  cde",
        "x" * 5000,
        "İstanbul ΟΔΟΣ Łódź",
        "한국어 がぎ",
        "a\x85b cd",
    ]
    # Fuzz with random letters, combining marks, Unicode compatibility forms, emoji and whitespace variants.
    alphabet = "aB9_-.éÖßǅİ½²ﬁ㎏™¨가ｶﾞ深\u0301\u0308\u200b\u200d\ufeff\U0001d400\U0001f9ea\0\\$"
    alphabet += "  \t\r\n\x85\xa0\u2028\u3000"
    rng = random.Random(5)
    titles += ["".join(rng.choices(alphabet, k=rng.randrange(25))) for _ in range(2000)]
    title_col = col("title")
    terms_df = create_local_df(
        spark, [[title] for title in titles], "title string"
    ).select(
        title_col,
        text.word_terms(title_col),
        text.word_terms(title_col, False),
        text.char_terms(title_col),
        text.is_blank(title_col),
    )
    for (
        title,
        unaccented_terms,
        accented_terms,
        char_terms,
        is_blank,
    ) in terms_df.collect():
        assert unaccented_terms == brute_force.word_terms(title)
        assert accented_terms == brute_force.word_terms(title, strip_accents=False)
        assert Counter(char_terms) == Counter(brute_force.char_terms(title))
        assert is_blank == (not (title or "").strip())


@pytest.mark.parametrize("folder", ["odd_dir", "sample_dir"])
def test_word_vocabulary_and_tfidf_match_reference(spark, request, out_dir, folder):
    data_dir = request.getfixturevalue(folder)
    train = brute_force.read_labelled_papers(data_dir, "train")
    expected = brute_force.vocabulary(train, brute_force.word_terms, 3)
    result = collect_by_key(features.word_vocabulary(spark, data_dir, out_dir), "term")
    assert sorted(result, key=lambda term: result[term]["term_index"]) == list(expected)
    assert all(
        (row["df"], row["cf"], row["idf"]) == pytest.approx(expected[term])
        for term, row in result.items()
    )
    (saved_encoder,) = FeatureSpace.load(
        spark, f"{out_dir}/features/word_vocabulary"
    ).encoders
    assert saved_encoder.table["term"].to_pylist() == list(expected)

    word_features = brute_force.Features(brute_force.TITLE[:1], train)
    weights = {
        (row["id"], name): x
        for row in read_table_rows(data_dir, "papers")
        for name, x in word_features.of(row).items()
    }
    result = collect_rows(features.tfidf_word(spark, data_dir))
    assert {
        (row["id"], f"title_word__{row['term']}"): row["weight"] for row in result
    } == pytest.approx(weights)


def test_assembled_features_have_expected_indices_names_and_values(
    spark, odd_dir, out_dir
):
    expected = brute_force.Features(
        "A1_all", brute_force.read_labelled_papers(odd_dir, "train")
    )
    expected_values = {
        (row["id"], expected.index[name], name): value
        for row in read_table_rows(odd_dir, "papers")
        for name, value in expected.of(row).items()
    }
    result = collect_by_key(
        features.assemble_features(spark, odd_dir, out_dir),
        "id",
        "feature_index",
        "feature_name",
    )
    assert {key: row["value"] for key, row in result.items()} == pytest.approx(
        expected_values
    )

    names, vectors = (
        read_published_parquet(f"{out_dir}/features/A1_all/{table}")
        for table in ("names", "vectors")
    )
    assert {
        row["feature_name"]: row["feature_index"] for row in names
    } == expected.index
    assert sorted(row["id"] for row in vectors) == sorted(
        row["id"] for row in read_table_rows(odd_dir, "papers")
    )


def test_exported_vectors_keep_papers_without_features(spark, odd_dir, out_dir):
    expected = brute_force.Features(
        brute_force.TITLE[:1], brute_force.read_labelled_papers(odd_dir, "train")
    )
    words_only = {"char_terms": False}
    sizes = collect_by_key(
        features.export_feature_vectors(
            spark, odd_dir, out_dir, "B1_title_only", words_only
        ),
        "id",
    )
    features_dir = f"{out_dir}/features/B1_title_only"
    vectors = dict(
        spark.read.parquet(str(latest_version_dir(f"{features_dir}/vectors"))).collect()
    )
    for row in read_table_rows(odd_dir, "papers"):
        assert vectors[row["id"]].toArray() == pytest.approx(
            expected.matrix([row])[0, :-1]
        )
    assert min(row["n_entries"] for row in sizes.values()) == 0
    assert {
        row["feature_name"]: row["feature_index"]
        for row in read_published_parquet(f"{features_dir}/names")
    } == expected.index


def test_feature_set_shapes(spark, odd_dir):
    train = brute_force.read_labelled_papers(odd_dir, "train")
    result = collect_by_key(features.feature_set_shapes(spark, odd_dir), "feature_set")
    assert len(result) == 7
    for name, row in result.items():
        widths = Counter(
            feature_name.split("__")[0]
            for feature_name in brute_force.Features(name, train).names
        )
        n_meta = widths["categorical"] + widths["numeric"]
        block_widths = [
            widths["title_word"],
            widths["title_char"],
            n_meta,
            widths["venue"],
        ]
        assert list(row.values())[1:] == [len(train), *block_widths, widths.total()]


def test_multi_fold_fit_matches_separate_fits_with_capped_vocabulary(spark, odd_dir):
    papers_df = read_table(spark, odd_dir, "papers").withColumn(
        "fold", col("year") % 3 + 1
    )
    rows = collect_rows(papers_df)
    training_sets = TrainingSets(
        papers_df,
        {fold: sum(row["fold"] != fold for row in rows) for fold in (1, 2, 3)},
    )
    spaces = FeatureSpace.fit_sets(
        training_sets, [replace(sets.CHARS, max_terms=137), *sets.METADATA]
    )
    for fold, space in spaces.items():
        train = [row for row in rows if row["fold"] != fold]
        expected = brute_force.vocabulary(
            train, brute_force.char_terms, 5, max_terms=137
        )
        assert space.encoders[0].table["term"].to_pylist() == list(expected)
        assert space.encoders[0].table["idf"].to_pylist() == pytest.approx(
            [idf for _, _, idf in expected.values()]
        )
        expected_metadata = brute_force.Features("B3_meta_only", train)
        assert_same_features(
            spark, space.restricted(sets.METADATA), expected_metadata, papers_df
        )


def test_categories_above_broadcast_threshold_match_reference(
    spark, odd_dir, out_dir, monkeypatch
):
    monkeypatch.setattr(keyed_operators, "BROADCAST_ROWS", 2)
    FeatureSpace.fit(read_dataset(spark, odd_dir).train, [sets.VENUE]).save(
        spark, out_dir
    )
    expected = brute_force.Features(
        "A3_venue_only", brute_force.read_labelled_papers(odd_dir, "train")
    )
    assert_same_features(
        spark,
        FeatureSpace.load(spark, out_dir),
        expected,
        read_table(spark, odd_dir, "papers"),
    )


def test_handles_nulls_constant_columns_and_unseen_values_without_infrequent_bucket(
    spark, out_dir
):
    train = [
        made_up.paper(f"W{i}", n_references=count)
        for i, count in enumerate([1, 2, 4, 9, None, None])
    ]
    FeatureSpace.fit(make_papers_df(spark, train), sets.METADATA).save(spark, out_dir)
    unseen_paper = made_up.paper(
        "new", subfield="Unseen", topic=None, year=2023, n_references=None
    )
    papers_df = make_papers_df(spark, [unseen_paper, *train])
    assert_same_features(
        spark,
        FeatureSpace.load(spark, out_dir),
        brute_force.Features("B3_meta_only", train),
        papers_df,
    )


def test_rejects_empty_vocabulary(spark):
    with pytest.raises(InvalidData, match="empty vocabulary"):
        FeatureSpace.fit(
            make_papers_df(
                spark, made_up.make_papers_with_targets([0] * 9, title=None)
            ),
            [sets.WORDS],
        )


def test_scaling_without_training_papers_returns_no_rows(spark, tables):
    data_dir = tables(
        papers=[made_up.paper("W1")], frozen_split=[], raw_works=[made_up.work("W2")]
    )
    assert features.scale_numerics(spark, data_dir).count() == 0


@pytest.mark.parametrize(
    "name, overrides, status",
    [
        ("Z9", {}, "unknown_feature_set"),
        ("A1_all", {"text_mode": "letters"}, "unknown_text_mode"),
        ("A1_all", {"text_mode": "both"}, "no_vectors"),
        ("A1_all", {"colour": True}, "unknown_feature_option"),
        ("A3_venue_only", {"venue": False}, "no_blocks"),
    ],
)
def test_rejects_invalid_feature_sets(name, overrides, status):
    with pytest.raises(InvalidRequest) as exc_info:
        sets.get_feature_blocks(name, **overrides)
    assert exc_info.value.status == status


def test_title_embeddings_have_unit_norm_and_depend_only_on_text(spark, tables):
    titles = [
        *made_up.EDGE_CASE_TITLES,
        "deep graph learning",
        "deep graph learning",
        "deep graph models",
        "soil water ph",
    ]
    papers = [
        made_up.paper(str(i - len(titles)), title=title)
        for i, title in enumerate(titles)
    ]
    result = collect_by_key(
        features.embed_titles(spark, tables(papers=papers), batch_size=2), "id"
    )
    vectors = {int(id): np.array(row["vec"]) for id, row in result.items()}
    assert {row["dim"] for row in result.values()} == {384}
    assert [vector @ vector for vector in vectors.values()] == pytest.approx(
        [1] * len(titles), abs=1e-5
    )
    assert (vectors[-4] == vectors[-3]).all()
    assert vectors[-3] @ vectors[-2] > 0.5 > vectors[-3] @ vectors[-1]


def test_custom_encoder_receives_full_titles_within_batch_size(spark, tables):
    def encoder(texts):
        assert len(texts) <= 3
        return np.array([[len(title), 1.0] for title in texts])

    papers = [
        made_up.paper(f"W{i}", title=title)
        for i, title in enumerate(made_up.EDGE_CASE_TITLES * 3)
    ]
    result = collect_by_key(
        features.embed_titles(
            spark, tables(papers=papers), encoder=encoder, batch_size=3, dim=2
        ),
        "id",
    )
    for row in papers:
        scaled_length, scale = result[row["id"]]["vec"]
        assert scaled_length / scale == pytest.approx(len(row["title"] or ""), rel=1e-5)


def test_rejects_cache_with_more_ids_than_vectors(spark, tables):
    data_dir = tables(
        title_vectors=[{"id": "W1", "vec": [1.0]}, {"id": "W2", "vec": None}]
    )
    with pytest.raises(InvalidData, match="2 ids but 1 vectors"):
        load_vector_cache(spark, f"{data_dir}/title_vectors.parquet")


def test_hashed_vectors_match_normalized_signed_word_counts(spark, tables):
    titles = [None, "?!", "Graph graph GRAPH naïve", "Сети и графы"]
    titles += [f"w{n} w{n + 1} w{n * n} x_1" for n in range(40)]
    papers = [made_up.paper(str(i), title=title) for i, title in enumerate(titles)]
    for id, row in collect_by_key(
        features.embed_titles(spark, tables(papers=papers), dim=5), "id"
    ).items():
        expected = np.zeros(5)
        for word_hash in (
            zlib.crc32(word.encode())
            for word in re.findall(r"\w+", (titles[int(id)] or "").lower())
        ):
            expected[word_hash // 2 % 5] += (-1) ** word_hash
        expected[0] += not expected.any()
        assert row["vec"] == pytest.approx(expected / np.linalg.norm(expected))


def test_encoder_output_must_match_configured_dimension(spark, tables):
    def encoder(texts):
        return np.ones((len(texts), 768))

    data_dir = tables(papers=[made_up.paper("W1")])
    with pytest.raises(Exception, match="one row of 384 finite numbers"):
        features.embed_titles(spark, data_dir, encoder=encoder)
    features.embed_titles(spark, data_dir, data_dir, encoder, dim=768)
    assert features.lookup_title_vectors(spark, data_dir, dim=768).first()["found"]


def test_higher_min_count_groups_more_categories_as_infrequent(spark):
    papers_df = make_papers_df(
        spark, [made_up.paper(f"W{n}", venue="AAAAAABBBBBC"[n]) for n in range(12)]
    )
    spaces = (
        FeatureSpace.fit(
            papers_df, sets.get_feature_blocks("A3_venue_only", min_count=n)
        )
        for n in (5, 6, 7)
    )
    assert [space.width for space in spaces] == [3, 2, 1]
