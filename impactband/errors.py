"""Custom exceptions raised by jobs. Missing inputs raise the built-in ``FileNotFoundError``."""

from collections.abc import Iterable


class InvalidData(ValueError):
    """The input data violates a constraint that the job requires."""


class MissingColumns(InvalidData):
    """The input is missing required columns, so it does not match the expected table schema."""


class InvalidRequest(ValueError):
    """The caller asked for something that does not exist or cannot work; ``status`` says which."""

    def __init__(self, status: str, message: str):
        super().__init__(message)
        self.status = status


def validate_choice(kind: str, name: str, choices: Iterable[str]) -> None:
    """Raise :class:`InvalidRequest`, listing the valid choices, if ``name`` is not in ``choices``."""
    valid_choices = sorted(choices)
    if name not in valid_choices:
        status = "unknown_" + kind.replace(" ", "_")
        raise InvalidRequest(
            status,
            f"no {kind} is called {name!r}; choose from {', '.join(valid_choices)}",
        )
