"""Deterministic pseudo-random values derived only from a seed, a row key and a label.

Unlike ``rand()``, the values are stable across runs, repartitioning and task retries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from mostrador.functions.dates import moment
from mostrador.functions.money import MONEY_TYPE

_SECONDS_PER_DAY = 86_400


class DeterministicRandom:
    """Hash-based random generator for the row identified by ``key_cols``. Different labels give independent values."""

    def __init__(self, seed: int, *key_cols: Column | str):
        self._row = F.xxhash64(F.lit(seed), *key_cols)

    def below(self, label: str, bound: Column | int) -> Column:
        """Return a random integer in ``[0, bound)``."""
        return F.pmod(F.xxhash64(self._row, F.lit(label)), F.lit(bound))

    def between(self, label: str, low: int, high: int) -> Column:
        """Return a random int from ``low`` to ``high``, inclusive."""
        return (self.below(label, high - low + 1) + low).cast("int")

    def chance(self, label: str, percent: int) -> Column:
        return self.below(label, 100) < percent

    def price(self, label: str, low: float, high: float) -> Column:
        cents = self.between(label, round(low * 100), round(high * 100))
        return (cents.cast("decimal(12,0)") / 100).cast(MONEY_TYPE)

    def pick(self, label: str, choices: Column | Sequence) -> Column:
        """Return a random element of a list or array column."""
        choices_array = choices if isinstance(choices, Column) else F.lit(list(choices))
        return F.get(
            choices_array, self.below(label, F.size(choices_array)).cast("int")
        )

    def weighted(self, label: str, weights: Mapping[object, int]) -> Column:
        """Sample a key of ``weights`` with probability proportional to its weight."""
        sample = self.below(label, sum(weights.values()))
        cumulative_weights = zip(weights, accumulate(weights.values()))
        return F.coalesce(
            *(
                F.when(sample < threshold, choice)
                for choice, threshold in cumulative_weights
            )
        )

    def time_before(self, label: str, end: datetime, days: int) -> Column:
        """Return a random timestamp at most ``days`` days before ``end``."""
        return F.timestamp_add(
            "SECOND", -self.between(label, 0, days * _SECONDS_PER_DAY), moment(end)
        )
