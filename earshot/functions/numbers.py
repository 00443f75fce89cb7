"""Numeric helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, least, lit, log1p, signum

_SMALLEST, _LARGEST = 1e-9, 1e12


def magnitude_band(value: Column | str, resolution: int = 1) -> Column:
    """Map `value` to a small, monotonically non-decreasing integer band on a log scale.

    This turns comparisons of doubles into join and partition keys. There are about
    100 * `resolution` bands in total.
    """
    log_magnitude = log1p(least(F.abs(value), lit(_LARGEST)) / _SMALLEST)
    return (signum(value) * ceil(log_magnitude * resolution)).cast("int")
