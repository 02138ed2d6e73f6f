"""Registry of models by name, configured with the study's hyperparameters.

The bands are imbalanced, and an unweighted model is biased towards the majority band. Models that support
class weights therefore weight the bands equally unless ``balanced=False`` is passed.
"""

from dataclasses import fields, replace
from typing import Any

from impactband.errors import validate_choice
from impactband.models.base import Learner
from impactband.models.bayes import ComplementBayes, MultinomialBayes
from impactband.models.boosting import GradientBoosting
from impactband.models.forest import RandomForest
from impactband.models.linear import LinearSvm, LogisticRegression
from impactband.models.network import NeuralNetwork

LEARNERS: dict[str, Learner] = {
    "logreg": LogisticRegression(),
    "multinomial_nb": MultinomialBayes(),
    "complement_nb": ComplementBayes(),
    "linear_svc": LinearSvm(),
    "random_forest": RandomForest(),
    "lightgbm": GradientBoosting(),
    "hist_gbm": GradientBoosting(),
    "mlp": NeuralNetwork(),
}


def get_learner(name: str, **overrides: Any) -> Learner:
    """Return a copy of the named learner from :data:`LEARNERS` with ``overrides`` applied."""
    validate_choice("model", name, LEARNERS)
    for option in overrides:
        validate_choice(
            "model option", option, (field.name for field in fields(LEARNERS[name]))
        )
    settings = {
        option: tuple(value) if isinstance(value, list) else value
        for option, value in overrides.items()
    }
    return replace(LEARNERS[name], **settings)
