"""Cluster rows by several columns at once, along a Hilbert curve.

A lexicographic sort enables row group skipping only on the first column. Adjacent rows on the curve are close in all
columns, so each row group has a small bounding box, and a range filter on any of the columns skips most row groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mostrador.operators.layout import clustered

HILBERT_INDEX = "_position"


def sort_by_hilbert_curve(
    df: DataFrame, columns: Sequence[str], row_id: str, bits: int = 10
) -> DataFrame:
    """Sort ``df`` along a Hilbert curve over its numeric or temporal ``columns``.

    Each column is first split into ``2 ** bits`` quantile bins, so neither its scale nor its outliers matter.
    Nulls go into the lowest bin. Rows in a dense cell are distributed by ``row_id``.
    """
    axes = {f"_axis{i}": column for i, column in enumerate(columns)}
    percentiles = F.expr(
        f"array({', '.join(f'{i / 2**bits}D' for i in range(2**bits))})"
    )
    bin_edges = df.agg(
        F.struct(
            *(
                F.percentile_approx(column, percentiles).alias(axis)
                for axis, column in axes.items()
            )
        )
    )
    binned_df = df.withColumns(
        {"_cuts": bin_edges.scalar(), **dict.fromkeys(axes, F.lit(0).cast("bigint"))}
    )
    for step in (1 << bit for bit in reversed(range(bits))):
        offsets = {
            axis: f"if(_cuts.{axis}[int({axis} + {step})] < `{axes[axis]}`, {step}, 0)"
            for axis in axes
        }
        binned_df = binned_df.withColumns(
            {axis: F.expr(f"{axis} + {offset}") for axis, offset in offsets.items()}
        )
    binned_df = with_hilbert_index(binned_df.drop("_cuts"), list(axes), bits).drop(
        *axes
    )
    return clustered(binned_df, HILBERT_INDEX, row_id).drop(HILBERT_INDEX)


def with_hilbert_index(df: DataFrame, axes: Sequence[str], bits: int) -> DataFrame:
    """Add the ``HILBERT_INDEX`` column for the ``bigint`` coordinates in ``axes``, overwriting those columns.

    From the coarsest level down, the lower bits are inverted or swapped to match their sub-cube's orientation. The
    interleaved bits then give the index in Gray code (Skilling, 2004).
    """
    if bits * len(axes) > 63:
        raise ValueError(f"{len(axes)} columns of {bits} bits do not fit one position.")
    first_axis = axes[0]
    for level in (1 << bit for bit in reversed(range(1, bits))):
        for axis in axes:
            is_set = f"{axis} & {level} > 0"
            swap_mask = f"({first_axis} ^ {axis}) & {level - 1}"
            masks = {
                axis: f"if({is_set}, 0, {swap_mask})",
                first_axis: f"if({is_set}, {level - 1}, {swap_mask})",
            }
            df = df.withColumns(
                {name: F.expr(f"{name} ^ {mask}") for name, mask in masks.items()}
            )
    bit_exprs = [
        f"({axis} >> {bit} & 1)" for bit in range(bits) for axis in reversed(axes)
    ]
    df = df.withColumn(
        HILBERT_INDEX,
        F.expr(
            " | ".join(f"{expr} << {shift}" for shift, expr in enumerate(bit_exprs))
        ),
    )
    for exponent in range((len(bit_exprs) - 1).bit_length()):
        df = df.withColumn(
            HILBERT_INDEX,
            F.expr(f"{HILBERT_INDEX} ^ ({HILBERT_INDEX} >> {1 << exponent})"),
        )
    return df
