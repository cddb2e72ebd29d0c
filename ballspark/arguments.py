"""Argument validation that fails fast, before any Spark job starts."""

from __future__ import annotations

import math
from numbers import Integral, Real


def require_integer(name: str, value: object, minimum: int | None = None) -> None:
    """Raise ValueError unless ``value`` is an integer of at least ``minimum``."""
    if isinstance(value, bool) or not isinstance(value, Integral):
        raise ValueError(f"{name} must be an integer, not {value!r}")
    if minimum is not None and value < minimum:
        raise ValueError(f"{name} must be at least {minimum}, not {value}")


def require_non_negative(name: str, value: object) -> None:
    """Raise ValueError unless ``value`` is a finite, non-negative number."""
    if (
        isinstance(value, bool)
        or not isinstance(value, Real)
        or not 0 <= value < math.inf
    ):
        raise ValueError(f"{name} must be a finite number of at least 0, not {value!r}")


def validate_kcenter_params(k: int, z: int) -> None:
    """Raise ValueError unless ``k`` (centers) is a positive integer and ``z`` (outliers) a non-negative integer."""
    require_integer("k", k, 1)
    require_integer("z", z, 0)
