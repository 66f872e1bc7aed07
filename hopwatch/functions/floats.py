"""32-bit float arithmetic on array columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def float32_mean(arr: Column) -> Column:
    """Mean of a float array, computed the way a float32 accumulator does it.

    Start from 0, add the elements oldest first rounding to float after each
    addition, divide by the length and round to float.  ``avg`` works in double
    and disagrees at boundaries: 24.3, 24.3, 26.4 give exactly 25.0 here but
    24.9999994 with ``avg``.  The quotient is formed in double and rounded
    once, which equals float division for float operands.
    """
    total = F.aggregate(arr, F.lit(0.0).cast("float"),
                        lambda acc, x: (acc + x.cast("float")).cast("float"))
    return F.when(F.size(arr) > 0, (total / F.size(arr)).cast("float"))


def flag_unhealthy(avg_strength: Column, avg_noise: Column,
                   strength_below: float = 25.0, noise_above: float = 65.0) -> Column:
    """1 when the mean strength is strictly below and the mean noise strictly above."""
    return F.when((avg_strength < F.lit(strength_below)) & (avg_noise > F.lit(noise_above)),
                  F.lit(1)).otherwise(F.lit(0)).cast("int")
