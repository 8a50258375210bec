"""Ratios of counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_ratio(numerator: Column, denominator: Column, decimals: int = 3) -> Column:
    """Return ``numerator / denominator`` rounded half up.

    Integer arithmetic avoids floating-point error when rounding exact ties such as 1/16.
    """
    scale = 10**decimals
    return (
        F.call_function("div", numerator * (2 * scale) + denominator, denominator * 2)
        / scale
    )
