"""Checks of plain Python arguments, done before any Spark job starts."""

from __future__ import annotations


def check_count(value, name: str) -> int:
    """An integer argument such as min_count or K."""
    if isinstance(value, bool) or not isinstance(value, int):
        raise ValueError(f"{name} must be an integer, got {value!r}")
    return value


def check_nonnegative(value, name: str) -> int:
    """An integer argument that may not be negative, such as a preview size."""
    value = check_count(value, name)
    if value < 0:
        raise ValueError(f"{name} must not be negative, got {value}")
    return value
