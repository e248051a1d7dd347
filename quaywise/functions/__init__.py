"""Column expressions shared by the jobs; all evaluate inside the JVM."""

from quaywise.functions.columns import (
    TIMERS,
    all_usable,
    any_nan,
    any_negative,
    any_null,
    finite,
    unit_hash,
    usable,
)
from quaywise.functions.layers import dense, relu

__all__ = [
    "TIMERS",
    "all_usable",
    "any_nan",
    "any_negative",
    "any_null",
    "dense",
    "finite",
    "relu",
    "unit_hash",
    "usable",
]
