"""Energy and cost arithmetic.

The tariff is a price per kWh and every month counts as ``days_per_month``
days.  The multiplication order is kept fixed so that results are
reproducible to the last bit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_RATE = 0.07
DEFAULT_DAYS_PER_MONTH = 30


def daily_cost_from_mean(watts: Column, rate: float = DEFAULT_RATE) -> Column:
    """Cost of a day at a constant mean power: W / 1000 * rate * 24."""
    return watts / F.lit(1000) * F.lit(rate) * F.lit(24)


def daily_wh_from_mean(watts: Column) -> Column:
    """Energy of a day at a constant mean power, in Wh."""
    return watts * F.lit(24)
