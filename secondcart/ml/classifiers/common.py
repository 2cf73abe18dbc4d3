"""Hyperparameter validation and output helpers shared by all classifiers."""

from collections.abc import Collection

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql import functions as F

CLASS_WEIGHTS = ("none", "balanced")
MAX_DEPTH = 30


def validate_setting(
    settings: object, name: str, is_valid: bool, expectation: str
) -> None:
    """Raise a ``ValueError`` naming the setting if it is invalid."""
    if not is_valid:
        value = getattr(settings, name)
        raise ValueError(
            f"{type(settings).__name__}.{name} must be {expectation}, not {value!r}"
        )


def validate_choice(settings: object, name: str, choices: Collection[str]) -> None:
    """Raise a ``ValueError`` unless the setting is one of ``choices``."""
    validate_setting(
        settings,
        name,
        getattr(settings, name) in choices,
        f"one of {', '.join(choices)}",
    )


def validate_positive_ints(settings: object, *names: str) -> None:
    """Raise a ``ValueError`` unless each setting is a positive integer."""
    for name in names:
        value = getattr(settings, name)
        validate_setting(
            settings,
            name,
            isinstance(value, int) and value >= 1,
            "a whole number from 1",
        )


def build_sum_sql(terms: list[str]) -> str:
    """Build a SQL sum as a balanced expression tree, which stays shallow with hundreds of terms."""
    if len(terms) == 1:
        return terms[0]
    middle = len(terms) // 2
    return f"({build_sum_sql(terms[:middle])} + {build_sum_sql(terms[middle:])})"


def probability_vector(positive_prob: Column) -> Column:
    """Build an MLlib probability vector from the positive-class probability."""
    return array_to_vector(F.array(1 - positive_prob, positive_prob))
