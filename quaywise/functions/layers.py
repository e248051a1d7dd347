"""Dense network layers as array-column expressions with literal weights.

A layer maps the input columns ``x_0..x_{n-1}`` to ``out_j = act(sum_i x_i W[i][j] + b[j])``.
Weights are plain Python numbers baked into the expression, so scoring a
table is one projection inside whole-stage code generation and never leaves
the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def relu(c: Column) -> Column:
    """max(c, 0); a null or NaN input stays null or NaN."""
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(F.greatest(c, F.lit(0.0)))


def dense(
    inputs: Sequence[Column],
    weights: Sequence[Sequence[float]],
    bias: Sequence[float],
    activation: Callable[[Column], Column] | None = None,
) -> list[Column]:
    """One fully connected layer; returns one column per output unit.

    ``weights[i][j]`` joins input ``i`` to unit ``j``. ``activation`` is any
    ``Column -> Column`` function, for instance :func:`relu`; ``None`` keeps
    the layer linear.
    """
    n_in = len(inputs)
    if len(weights) != n_in:
        raise ValueError(f"weights have {len(weights)} rows for {n_in} inputs")
    n_out = len(bias)
    units = []
    for j in range(n_out):
        z = inputs[0] * F.lit(float(weights[0][j]))
        for i in range(1, n_in):
            z = z + inputs[i] * F.lit(float(weights[i][j]))
        z = z + F.lit(float(bias[j]))
        units.append(activation(z) if activation is not None else z)
    return units
