"""Sketch-based approximate aggregates with fixed memory per group."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers give a standard error of about 0.8 percent.
_LOG2_REGISTERS = 14


def distinct_estimate(col_name: str) -> Column:
    """Estimate the number of distinct non-null values with HyperLogLog, capped at the non-null count."""
    # Hash the values first because the sketch ignores empty strings.
    hashed = F.when(F.col(col_name).isNotNull(), F.xxhash64(col_name))
    return F.least(
        F.hll_sketch_estimate(F.hll_sketch_agg(hashed, _LOG2_REGISTERS)),
        F.count(col_name),
    )
