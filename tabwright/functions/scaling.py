"""Standardised values and the way back to their units, for array columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mean_and_scale(values: str) -> Column:
    """``mean`` and ``scale`` of an array: its population standard deviation, 1 if all values are equal."""
    def average(numbers: Column) -> Column:
        return F.aggregate(numbers, F.lit(0.0), lambda total, v: total + v) / F.size(values)

    mean = average(F.col(values))
    deviation = F.sqrt(average(F.transform(values, lambda v: (v - mean) * (v - mean))))
    equal = F.array_min(values) == F.array_max(values)
    return F.struct(mean.alias("mean"), F.when(equal, 1.0).otherwise(deviation).alias("scale"))


def scaled(values: str, by: str) -> Column:
    """An array in standard deviations from the mean of ``by``."""
    return F.transform(values, lambda v: (v - F.col(f"{by}.mean")) / F.col(f"{by}.scale"))


def in_units(value: Column, by: str) -> Column:
    """A standardised number back in the units of ``by``."""
    return value * F.col(f"{by}.scale") + F.col(f"{by}.mean")
