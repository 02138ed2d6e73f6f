"""Naive reference implementations of features, models and metrics, using plain Python rows and dense matrices."""

import math
import re
import statistics
import unicodedata
from collections import Counter
from dataclasses import dataclass
from functools import partial

import numpy as np

from tests.helpers import read_table_rows


def read_labelled_papers(data_dir: str, *splits: str) -> list[dict]:
    split_by_id = {
        row["id"]: row
        for row in read_table_rows(data_dir, "frozen_split")
        if row["split"] in splits
    }
    return [
        row | split_by_id[row["id"]]
        for row in read_table_rows(data_dir, "papers")
        if row["id"] in split_by_id
    ]


def word_terms(title: str | None, strip_accents: bool = True) -> list[str]:
    text = (title or "").lower()
    if strip_accents:
        text = "".join(
            char
            for char in unicodedata.normalize("NFKD", text)
            if unicodedata.category(char)[0] != "M"
        )
    words = re.findall(r"\w{2,}", text)
    return words + [f"{first} {second}" for first, second in zip(words, words[1:])]


def char_terms(title: str | None) -> list[str]:
    padded = [f" {word} " for word in (title or "").lower().split()]
    return [
        word[i : i + n]
        for word in padded
        for n in (3, 4, 5)
        for i in range(len(word) - n + 1)
    ]


def vocabulary(
    train: list[dict], terms_of, min_df: int, max_terms: int = 50_000
) -> dict[str, tuple]:
    """Map each selected term to its document frequency, collection frequency and IDF, in code point order."""
    cf = Counter(term for row in train for term in terms_of(row["title"]))
    df = Counter(term for row in train for term in set(terms_of(row["title"])))
    top_terms = sorted(
        (term for term in df if df[term] >= min_df), key=lambda term: (-cf[term], term)
    )[:max_terms]
    return {
        term: (df[term], cf[term], 1 + math.log((1 + len(train)) / (1 + df[term])))
        for term in sorted(top_terms)
    }


def fit_terms(prefix: str, terms_of, min_df: int, train: list[dict]):
    vocab = vocabulary(train, terms_of, min_df)

    def encode(row: dict) -> dict[str, float]:
        counts = Counter(term for term in terms_of(row["title"]) if term in vocab)
        weights = {
            f"{prefix}__{term}": (1 + math.log(tf)) * vocab[term][2]
            for term, tf in counts.items()
        }
        l2_norm = math.hypot(*weights.values())
        return {name: weight / l2_norm for name, weight in weights.items()}

    return [f"{prefix}__{term}" for term in vocab], encode


def fit_categories(
    prefix: str, column: str, min_count: int, missing: str, train: list[dict]
):
    def get_name(row: dict) -> str:
        return f"{prefix}__{column}_{missing if row[column] is None else row[column]}"

    counts = Counter(map(get_name, train))
    common = sorted(value for value, count in counts.items() if count >= min_count)
    rare = [f"{prefix}__{column}___rare__"] * (len(common) < len(counts))
    return common + rare, lambda row: dict.fromkeys(
        [get_name(row)] if counts[get_name(row)] >= min_count else rare, 1.0
    )


def fit_number(column: str, log: bool, train: list[dict]):
    median = statistics.median(row[column] for row in train if row[column] is not None)

    def preprocess(row: dict) -> float:
        imputed = median if row[column] is None else row[column]
        return math.log1p(max(imputed, 0)) if log else imputed

    mean = statistics.mean(map(preprocess, train))
    std = statistics.pstdev(map(preprocess, train)) or 1
    return [f"numeric__{column}"], lambda row: {
        f"numeric__{column}": (preprocess(row) - mean) / std
    }


def fit_vectors(data_dir: str, train: list[dict]):
    names = [f"title_emb__emb_{i}" for i in range(384)]
    valid_embeddings = {
        row["id"]: row["vec"]
        for row in read_table_rows(data_dir, "title_vectors")
        if len(row["vec"]) == 384
        and all(x is not None and math.isfinite(x) for x in row["vec"])
    }
    return names, lambda row: dict(zip(names, valid_embeddings.get(row["id"], [])))


TITLE = [
    partial(fit_terms, "title_word", word_terms, 3),
    partial(fit_terms, "title_char", char_terms, 5),
]
REFS = [partial(fit_number, "n_references", True)]
METADATA = [
    *(
        partial(fit_categories, "categorical", column, 5, "__missing__")
        for column in ("subfield", "topic")
    ),
    *REFS,
    partial(fit_number, "year", False),
]
VENUE = [partial(fit_categories, "venue", "venue", 5, "__missing__")]

BLOCKS = {
    "A1_all": TITLE + METADATA + VENUE,
    "A2_no_venue": TITLE + METADATA,
    "A3_venue_only": VENUE,
    "B1_title_only": TITLE,
    "B2_title_plus_meta": TITLE + METADATA,
    "B3_meta_only": METADATA,
    "B4_title_venue": TITLE + VENUE,
    "title": [
        partial(fit_terms, "title_word", partial(word_terms, strip_accents=False), 3)
    ],
    "meta": [
        partial(fit_categories, "categorical", name, 3, "__missing__")
        for name in ("subfield", "topic", "year")
    ],
    "topic": [partial(fit_categories, "categorical", "topic", 3, "__missing__")],
    "refs": REFS,
    "venue": [partial(fit_categories, "venue", "venue", 3, "Unknown")],
}


class Features:
    """Feature blocks fitted on ``train``, specified as a list or as ``BLOCKS`` keys joined with ``+``."""

    def __init__(self, blocks: str | list, train: list[dict]):
        if isinstance(blocks, str):
            blocks = [block for name in blocks.split("+") for block in BLOCKS[name]]
        names, self._encoders = zip(*(fit(train) for fit in blocks))
        self.names = [name for block in names for name in block]
        self.index = {name: i for i, name in enumerate(self.names)}

    def of(self, row: dict) -> dict[str, float]:
        return {
            name: value
            for encode in self._encoders
            for name, value in encode(row).items()
        }

    def matrix(self, rows: list[dict]) -> np.ndarray:
        """Build the design matrix for ``rows``, with a final column of ones for the intercept."""
        matrix = np.zeros((len(rows), len(self.names) + 1))
        matrix[:, -1] = 1
        for feature_vector, row in zip(matrix, rows):
            for name, value in self.of(row).items():
                feature_vector[self.index[name]] = value
        return matrix


def one_hot_bands(rows: list[dict]) -> np.ndarray:
    return np.eye(4)[[row["band"] for row in rows]]


def paper_weights(rows: list[dict], balanced: bool) -> np.ndarray:
    counts = Counter(row["band"] for row in rows)
    return np.array(
        [
            [len(rows) / (len(counts) * counts[row["band"]]) if balanced else 1.0]
            for row in rows
        ]
    )


def softmax(margins: np.ndarray) -> np.ndarray:
    exp_margins = np.exp(margins - margins.max(axis=1, keepdims=True))
    return exp_margins / exp_margins.sum(axis=1, keepdims=True)


def _conjugate_gradients(matvec, rhs: np.ndarray) -> np.ndarray:
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    while (squared_norm := (residual**2).sum()) > 1e-6 * (rhs**2).sum():
        product = matvec(direction)
        step_size = squared_norm / (direction * product).sum()
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + (residual**2).sum() / squared_norm * direction
    return solution


def _minimise_newton(
    matrix: np.ndarray, weights: np.ndarray, loss_terms_fn
) -> tuple[np.ndarray, float]:
    """Minimise the weighted loss plus an L2 penalty with Newton-CG until the gradient is within tolerance."""
    l2_mask = np.append(np.ones(matrix.shape[1] - 1), 0)[:, None]

    def compute_loss(coef: np.ndarray) -> float:
        return (weights * loss_terms_fn(matrix @ coef)[0]).sum() + (
            l2_mask * coef**2
        ).sum() / 2

    coef = np.zeros((matrix.shape[1], 4))
    while True:
        _, margin_gradients, hessian_product = loss_terms_fn(matrix @ coef)
        gradient = matrix.T @ (weights * margin_gradients) + l2_mask * coef
        if np.abs(gradient).max() < 1e-6:
            return coef, compute_loss(coef)
        step = _conjugate_gradients(
            lambda x: matrix.T @ (weights * hessian_product(matrix @ x)) + l2_mask * x,
            gradient,
        )
        while compute_loss(coef - step) > compute_loss(coef) + 1e-9:
            step /= 2
        coef = coef - step


@dataclass
class LinearFit:
    features: Features
    coefficients: np.ndarray
    loss: float

    def margins(self, rows: list[dict]) -> np.ndarray:
        return self.features.matrix(rows) @ self.coefficients

    def probabilities(self, rows: list[dict]) -> np.ndarray:
        return softmax(self.margins(rows))

    def confusion(self, rows: list[dict]) -> np.ndarray:
        return one_hot_bands(rows).T @ np.eye(4)[self.margins(rows).argmax(axis=1)]


def fit_logistic(
    blocks: str | list, train: list[dict], balanced: bool = False
) -> LinearFit:
    features = Features(blocks, train)
    y_true = one_hot_bands(train)

    def loss_terms(margins: np.ndarray):
        p = softmax(margins)
        return (
            -y_true * np.log(p),
            p - y_true,
            lambda x: p * (x - (p * x).sum(axis=1, keepdims=True)),
        )

    return LinearFit(
        features,
        *_minimise_newton(
            features.matrix(train), paper_weights(train, balanced), loss_terms
        ),
    )


def fit_squared_hinge(
    blocks: str, train: list[dict], c: float, balanced: bool
) -> LinearFit:
    features = Features(blocks, train)
    y_signed = 2 * one_hot_bands(train) - 1

    def loss_terms(margins: np.ndarray):
        slack = np.maximum(1 - y_signed * margins, 0)
        return slack**2, -2 * y_signed * slack, lambda x: 2 * (slack > 0) * x

    return LinearFit(
        features,
        *_minimise_newton(
            features.matrix(train), c * paper_weights(train, balanced), loss_terms
        ),
    )


def accuracy(confusion) -> float:
    matrix = np.reshape(confusion, (4, 4))
    return matrix.trace() / matrix.sum()


def macro_f1(confusion) -> float:
    matrix = np.reshape(confusion, (4, 4))
    class_totals = matrix.sum(axis=0) + matrix.sum(axis=1)
    return statistics.mean(
        2 * tp / total for tp, total in zip(matrix.diagonal(), class_totals) if total
    )
