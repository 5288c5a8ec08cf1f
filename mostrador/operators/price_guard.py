"""Apply price changes in order, rejecting any that would cut the current price by more than half."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mostrador.functions.money import MONEY_TYPE
from mostrador.operators.joins import broadcast_if_small, skew_join
from mostrador.operators.sequences import SLICE, split_hot_keys, walk


def exceeds_max_price_drop(old_price: Column, new_price: Column) -> Column:
    return new_price * 2 < old_price


def track_price_changes(
    requests_df: DataFrame, offer: Column, order: Sequence[str]
) -> DataFrame:
    """Add ``precio_anterior`` and ``precio_nuevo``: the price of ``producto_id`` before and after each row.

    Every row must include the product's stored ``precio``. An ``offer`` becomes the new price if it is positive and
    at least half the current price. Rows with a null offer report the price without changing it.
    """
    cents_df = requests_df.withColumns(
        {
            "_start": _to_cents(F.col("precio")),
            "_offer": F.coalesce(_to_cents(offer), F.lit(0)),
        }
    )
    regular_df, hot_df = split_hot_keys(cents_df, "producto_id", order)
    prices_df = _scan_prices(regular_df, ["producto_id"], order)
    if hot_df is not None:
        slice_key = ["producto_id", SLICE]
        start_prices_df = broadcast_if_small(_compute_slice_start_prices(hot_df, order))
        seeded_df = skew_join(hot_df.drop("_start"), start_prices_df, slice_key)
        prices_df = prices_df.unionByName(
            _scan_prices(seeded_df, slice_key, order).drop(SLICE)
        )
    return prices_df.select(
        *requests_df.columns,
        _from_cents("_before").alias("precio_anterior"),
        _from_cents("_after").alias("precio_nuevo"),
    )


def _to_cents(price: Column) -> Column:
    return (price * 100).cast("bigint")


def _from_cents(cents_col: str) -> Column:
    return (F.col(cents_col).cast("decimal(12,0)") / 100).cast(MONEY_TYPE)


def _apply_price_offers(rows: Iterable[tuple[int, ...]]) -> Iterator[tuple[int, int]]:
    price = None
    for start_price, offer, price_if_accepted in rows:
        previous_price = start_price if price is None else price
        price = (
            price_if_accepted
            if offer > 0 and offer * 2 >= previous_price
            else previous_price
        )
        yield previous_price, price


def _scan_prices(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    result_col: str = "_offer",
) -> DataFrame:
    return walk(
        rows,
        group_cols,
        order,
        ["_start", "_offer", result_col],
        _apply_price_offers,
        ["_before", "_after"],
    )


def _compute_slice_start_prices(hot_df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Compute the exact price at the start of each slice.

    A slice can be reduced to a single request. If its highest offer is rejected, so are all the others. Otherwise
    that offer sets the price, so the slice's final price is independent of its starting price.
    """
    slice_key = ["producto_id", SLICE]
    zero_start_df = _scan_prices(
        hot_df.withColumn("_start", F.lit(0).cast("bigint")), slice_key, order
    )
    slices_df = zero_start_df.groupBy(*slice_key).agg(
        _to_cents(F.min("precio")).alias("_start"),
        F.max("_offer").alias("_offer"),
        F.max_by("_after", F.struct(*order)).alias("_end"),
    )
    return _scan_prices(slices_df, ["producto_id"], [SLICE], "_end").select(
        *slice_key, F.col("_before").alias("_start")
    )
