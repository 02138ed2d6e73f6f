"""Test the Kneser-Ney model against a dict-based reference implementation, and its storage with round trips."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from impactband.llm import files, language_model, queries
from impactband.llm.arrays import chain_hash
from impactband.llm.hash_arrays import ShardedHashTable, iter_shard_slices, write_shard
from impactband.llm.language_model import (
    LanguageModel,
    train_language_model,
    with_perplexity_scores,
)
from impactband.llm.tallies import Tally
from tests.llm.corpora import (
    make_document_rows,
    documents,
    in_order,
    make_edge_case_rows,
    generate_text,
)

START, END = "start", "end"


def tokenize(text: str | None) -> list:
    return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), END]


class BruteForceModel:
    def __init__(self, texts, order: int):
        self.order = order
        self.words = Counter(token for text in texts for token in tokenize(text))
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        for length in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            n = Counter(counts.values())
            can_estimate = all(n[k] for k in (1, 2, 3, 4))
            estimates = (
                [
                    k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                    for k in (1, 2, 3)
                ]
                if can_estimate
                else [0]
            )
            self.discounts[length] = [
                0,
                *(estimates if min(estimates) > 0 else (0.5, 1, 1.5)),
            ]
            counts = Counter(ngram[1:] for ngram in counts)
        self.sums = {
            context: (
                sum(next_counts.values()),
                sum(
                    self.discounts[len(context) + 1][min(n, 3)]
                    for n in next_counts.values()
                ),
            )
            for context, next_counts in self.followers.items()
        }

    def grams(self, text) -> list[tuple]:
        padded = [START] * (self.order - 1) + tokenize(text)
        return list(zip(*(padded[offset:] for offset in range(self.order))))

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.words) + 1)
        if ngram[:-1] not in self.sums:
            return self.probability(ngram[1:])
        count, (total, backoff_mass) = (
            self.followers[ngram[:-1]].get(ngram[-1], 0),
            self.sums[ngram[:-1]],
        )
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + backoff_mass * self.probability(ngram[1:])
        ) / total

    def scores(self, text) -> tuple:
        counts = [self.words[token] for token in tokenize(text)]
        smoothed_total = self.words.total() + len(self.words) + 1
        unigram_score = sum(
            math.log10((count + 1) / smoothed_total) for count in counts
        )
        return (
            len(counts),
            sum(map(bool, counts)),
            unigram_score,
            sum(math.log10(self.probability(g)) for g in self.grams(text)),
        )


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(b"%d" % doc_id) % 7 == 2


def assert_close(actual, expected):
    assert len(actual) == len(expected)
    for row, expected_row in zip(in_order(actual), in_order(expected)):
        assert row[:-2] == expected_row[:-2] and row[-2:] == pytest.approx(
            expected_row[-2:], rel=1e-9, abs=1e-9
        )


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_match_brute_force(spark, corpus_dir, order):
    rows = [
        (doc_id, text, is_held_out(doc_id))
        for doc_id, text, *_ in make_edge_case_rows()
    ]
    model = BruteForceModel([text for _, text, held_out in rows if not held_out], order)
    scored_df = queries.language_model_scores(spark, corpus_dir, order=order)
    actual = scored_df.select(
        "doc_id",
        "held_out",
        "train_tokens",
        "n_tokens",
        "n_known",
        "base_score",
        "score",
    ).collect()
    n_tokens = model.words.total()
    assert_close(
        actual,
        [
            (doc_id, held_out, n_tokens, *model.scores(text))
            for doc_id, text, held_out in rows
        ],
    )


def test_brute_force_probabilities_sum_to_one_per_context():
    text = generate_text(random.Random(14), 3000)
    model = BruteForceModel([text, ""], 3)
    for context in [ngram[:2] for ngram in model.grams(text)[:5]] + [
        (b"unseen", b"ka"),
        (b"ka", b"unseen"),
    ]:
        assert sum(
            model.probability((*context, word)) for word in [*model.words, b"unseen"]
        ) == pytest.approx(1)


def test_model_outperforms_unigram_baseline_on_held_out_texts(spark, sample_dir):
    held_out = (
        queries.language_model_scores(spark, sample_dir).filter("held_out").collect()
    )
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)
    assert all(
        row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))
        for row in held_out
    )


def test_reloaded_sharded_model_scores_unseen_texts(spark, out_dir, monkeypatch):
    monkeypatch.setattr(language_model, "SHARD_ENTRIES", 200)
    rng = random.Random(15)
    train_texts, test_texts = (
        [generate_text(rng, 200) for _ in range(10)] for _ in range(2)
    )
    assert (
        len(
            train_language_model(
                documents(spark, make_document_rows(train_texts)), out_dir
            )
            .grams[-1]
            .sizes
        )
        == 16
    )
    scored_df = with_perplexity_scores(
        documents(spark, make_document_rows(test_texts)),
        LanguageModel.load(spark, out_dir),
    )
    expected = list(map(BruteForceModel(train_texts, 3).scores, test_texts))
    assert_close(
        scored_df.select("n_tokens", "n_known", "base_score", "score").collect(),
        expected,
    )


def test_remote_model_is_downloaded_for_memory_mapping(spark, out_dir, monkeypatch):
    model = train_language_model(
        documents(spark, make_document_rows(["a b a"])), out_dir, order=1
    )
    monkeypatch.setattr(files, "is_mounted", lambda uri: False)
    with_perplexity_scores(documents(spark, []), model)
    (counts,) = model.gram_arrays()[0].find(chain_hash(0, np.arange(100)))
    assert sorted(counts[counts > 0]) == [1, 1, 2]


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark, out_dir):
    model = train_language_model(documents(spark, []), out_dir)
    scored_df = with_perplexity_scores(
        documents(spark, make_document_rows(["two words", None])), model
    )
    assert in_order(scored_df.select("n_tokens", "n_known", "score").collect()) == [
        (1, 0, 0.0),
        (3, 0, 0.0),
    ]


def test_sharded_hash_table_finds_only_stored_keys(tmp_path):
    rng = np.random.default_rng(16)
    hashes = np.unique(
        np.append(
            rng.integers(0, 2**64, 50_000, np.uint64),
            np.array([0, 2**64 - 1], np.uint64),
        )
    )
    counts = rng.integers(0, [[300], [2**40]], (2, len(hashes)))
    for shard, span in iter_shard_slices(hashes, 2):
        write_shard(
            (tmp_path / "table").as_uri(), shard, 2, hashes[span], counts[:, span]
        )
    table = ShardedHashTable(
        str(tmp_path / "table"),
        [span.stop - span.start for _, span in iter_shard_slices(hashes, 2)],
        2,
    )

    indices = np.append(rng.permutation(len(hashes)), [5, 5])
    assert (table.find(hashes[indices]) == counts[:, indices]).all()
    assert not table.find(rng.integers(0, 2**64, 50_000, np.uint64)).any()


def test_tally_partitioning_preserves_counts_and_balances_skewed_context():
    rng = np.random.default_rng(17)
    words = [np.full(40_000, 7), rng.integers(0, 2**40, 8000).repeat(5)]
    payloads = dict(Tally(words, [np.full(40_000, 200, np.uint8)]).parcels(3))
    tallies = [Tally.unpack(payload) for payload in payloads.values()]
    assert len(tallies) == 8 and max(tally.size for tally in tallies) < 1200
    combined = Tally.concatenate(tallies)
    assert sorted(zip(*combined.words, *combined.counts)) == [
        (7, word, 1000) for word in np.unique(words[1])
    ]
