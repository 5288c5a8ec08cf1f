"""Post atomic ledger entries to integer accounts, with the same result as sequential processing.

A running sum is not enough: a rejected entry leaves balances unchanged, so each decision depends on earlier ones.
A stock withdrawal is an entry with one leg; a transfer has one leg for each of its two products.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import count, groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mostrador.functions.logic import is_true, coalesce_zero
from mostrador.operators.joins import broadcast_if_small, skew_join
from mostrador.operators.sequences import (
    SLICE,
    preceding_rows_window,
    split_hot_keys,
    walk,
)
from mostrador.session import checkpoint, get_rows_per_task, create_scratch_dir

_UNBOUNDED = 2**62
_FEWEST_GUESSES, _MOST_GUESSES = 3, 8
_SLICES_PER_STEP = 32

# Identifies a run: the legs of one account within one slice.
_ACCOUNT_SLICE_KEY = ("_account", SLICE)


def leg(
    account: Column,
    opening: Column | int,
    change: Column | int,
    *,
    book: Column | int = 0,
    at_least: Column | int | None = None,
    at_most: Column | int | None = None,
) -> Column:
    """Build one leg of an entry, which requires the account balance to be within bounds and then adds ``change``.

    ``book`` distinguishes account types that share an id. An account with a null ``opening`` balance is
    untracked: it never rejects an entry and its balance stays null.
    """
    fields = dict(
        book=book,
        account=account,
        opening=opening,
        change=change,
        at_least=at_least,
        at_most=at_most,
    )
    return F.struct(
        *(F.lit(value).cast("bigint").alias(name) for name, value in fields.items())
    )


def post(legs_df: DataFrame, group_col: str, order: Sequence[str]) -> DataFrame:
    """Add ``posted``, whether the leg's entry was accepted, and the account's ``balance`` before that entry.

    ``legs_df`` must have a ``leg`` column built by :func:`leg`. The bigint columns in ``order`` identify the entry.
    Groups are keyed by the integer column ``group_col`` and processed independently, so all legs of an account must
    be in the same group, as must all legs of an entry that can be rejected.
    """
    regular_df, hot_df = split_hot_keys(
        legs_df.withColumn("_start", F.coalesce("leg.opening", F.lit(0))),
        group_col,
        order,
    )
    result_df = _post_sequentially(regular_df, [group_col], order)
    if hot_df is not None:
        result_df = result_df.unionByName(
            _post_slices_in_parallel(hot_df, group_col, order).drop(SLICE)
        )
    is_tracked = F.col("leg.opening").isNotNull()
    return result_df.withColumn("balance", F.when(is_tracked, F.col("balance"))).drop(
        "_start"
    )


def allocate_stock(
    requests_df: DataFrame, is_eligible: Column, order: Sequence[str]
) -> DataFrame:
    """Allocate ``cantidad`` units of ``producto_id`` to each request in order, starting from ``stock``.

    Adds ``served`` and ``stock_left``, the stock after the request. Ineligible rows consume no stock but
    still report it. Null stock never rejects a request and stays null.
    """
    stock = F.col("stock")
    is_eligible = is_true(is_eligible)
    units = F.when(is_eligible, F.col("cantidad")).otherwise(0)
    # Requests for untracked stock are independent of each other, so each gets its own account.
    account = F.when(stock.isNotNull(), F.col("producto_id")).otherwise(
        F.xxhash64(*order)
    )
    debit_leg = leg(account, stock, -units, book=stock.isNull(), at_least=units)
    return post(
        requests_df.withColumns({"leg": debit_leg, "_group": account}), "_group", order
    ).select(
        *requests_df.columns,
        (is_eligible & F.col("posted")).alias("served"),
        (F.col("balance") - F.when(F.col("posted"), units).otherwise(0)).alias(
            "stock_left"
        ),
    )


def _post_entries(rows: Iterable[tuple[int, ...]]) -> Iterator[tuple[int, int]]:
    balances: dict[tuple[int, int], int] = {}
    for _, entry_legs in groupby(rows, itemgetter(slice(6, None))):
        within_bounds, pending_legs = True, []
        for book, account, start, change, at_least, at_most, *_ in entry_legs:
            balance = balances.setdefault((book, account), start)
            within_bounds = within_bounds and at_least <= balance <= at_most
            pending_legs.append(((book, account), balance, change))
        for account, balance, change in pending_legs:
            if within_bounds:
                balances[account] += change
            yield within_bounds, balance


def _post_sequentially(
    legs_df: DataFrame, group_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    def get_bound(name: str, default: int) -> Column:
        return F.coalesce(
            F.when(F.col("leg.opening").isNotNull(), F.col("leg")[name]), F.lit(default)
        )

    bounds = get_bound("at_least", -_UNBOUNDED), get_bound("at_most", _UNBOUNDED)
    entry_key_cols = [
        name
        for name, sql_type in legs_df.dtypes
        if name in order and sql_type == "bigint"
    ]
    input_cols = [
        "leg.book",
        "leg.account",
        "_start",
        "leg.change",
        *bounds,
        *entry_key_cols,
    ]
    result_df = walk(
        legs_df, group_cols, order, input_cols, _post_entries, ["posted", "balance"]
    )
    return result_df.withColumn("posted", F.col("posted") == 1)


def _post_slices_in_parallel(
    legs_df: DataFrame, group_col: str, order: Sequence[str]
) -> DataFrame:
    """Post all slices in parallel from estimated opening balances, correcting the estimates until they converge.

    Once every slice opens with the previous slice's closing balance, the result equals the sequential one. Each
    iteration recomputes only the slices whose estimate changed, so selling out a hot product takes a few iterations
    regardless of its slice count. If the estimates converge too slowly, exact balances are propagated sequentially
    instead. In both cases each leg is processed a bounded number of times.
    """
    legs_df = legs_df.withColumn("_account", F.struct("leg.book", "leg.account"))
    projected_df = legs_df.select(
        group_col, *order, "leg", "_start", *_ACCOUNT_SLICE_KEY
    )
    runs_df = _summarize_slice_balances(
        _post_sequentially(projected_df, [group_col, SLICE], order), group_col
    )
    mismatch_counts = []
    for iteration in count(1):
        openings_df = checkpoint(_corrected_starts(runs_df))
        mismatch_counts.append(
            openings_df.filter("mismatch != 0").select(SLICE).distinct().count()
        )
        if not mismatch_counts[-1]:
            break
        if iteration == _MOST_GUESSES or (
            iteration >= _FEWEST_GUESSES
            and 2 * mismatch_counts[-1] > mismatch_counts[0]
        ):
            openings_df = _propagate_opening_balances(
                projected_df, openings_df, group_col, order
            )
            break
        stale_df = broadcast_if_small(
            openings_df.filter("corrected != start").select(SLICE).distinct()
        )
        recomputed_df = _summarize_slice_balances(
            _post_from_opening_balances(
                openings_df,
                skew_join(projected_df, stale_df, SLICE, "left_semi"),
                group_col,
                order,
            ),
            group_col,
        )
        runs_df = recomputed_df.union(
            skew_join(openings_df, stale_df, SLICE, "left_anti").select(
                *recomputed_df.columns
            )
        )
    return _post_from_opening_balances(openings_df, legs_df, group_col, order).drop(
        "_account"
    )


def _post_from_opening_balances(
    openings_df: DataFrame, legs_df: DataFrame, group_col: str, order: Sequence[str]
) -> DataFrame:
    seeded_df = skew_join(
        legs_df,
        openings_df.select(*_ACCOUNT_SLICE_KEY, "corrected"),
        _ACCOUNT_SLICE_KEY,
    )
    seeded_df = seeded_df.withColumn("_start", F.coalesce("corrected", "_start")).drop(
        "corrected"
    )
    return _post_sequentially(seeded_df, [group_col, SLICE], order)


def _propagate_opening_balances(
    legs_df: DataFrame, estimates_df: DataFrame, group_col: str, order: Sequence[str]
) -> DataFrame:
    """Compute the exact opening balance of each run in one ordered pass over the unconverged slices.

    Each step streams many consecutive slices of every unconverged group, and passes each account's closing balance
    directly to the step that contains its next run.
    """
    spark = legs_df.sparkSession
    scratch_dir = create_scratch_dir(legs_df.sparkSession)
    steps_df = _steps(estimates_df, group_col)
    step = F.col("_step")
    account_window = Window.partitionBy("_account").orderBy(SLICE)
    adjacent_steps = {
        "_before": F.lag(step).over(account_window),
        "_next": F.lead(step).over(account_window),
    }
    runs_df = checkpoint(
        skew_join(estimates_df, steps_df, [group_col, SLICE]).withColumns(
            adjacent_steps
        )
    )
    exact_df = runs_df.filter("_before IS NULL").withColumn(
        "corrected", F.expr("start + mismatch")
    )
    exact_df = exact_df.selectExpr(
        *_ACCOUNT_SLICE_KEY, "corrected", "corrected AS handed", "_step AS _to"
    )
    exact_df.write.parquet(f"{scratch_dir}/starts")
    pending_df = skew_join(legs_df, steps_df, [group_col, SLICE], "inner")
    pending_df.write.partitionBy("_step").parquet(f"{scratch_dir}/legs")
    pending_df = spark.read.schema(pending_df.schema).parquet(f"{scratch_dir}/legs")
    openings_reader = spark.read.schema(exact_df.schema)
    for step_index in range(steps_df.agg(F.max(step)).first()[0] + 1):
        carried_df = (
            openings_reader.parquet(f"{scratch_dir}/starts")
            .filter(F.col("_to") == step_index)
            .select("_account", "handed")
        )
        seeded_df = skew_join(
            pending_df.filter(step == step_index), carried_df, "_account"
        )
        processed_df = _post_sequentially(
            seeded_df.withColumn("_start", F.coalesce("handed", "_start")),
            [group_col],
            order,
        )
        opening = F.min_by("balance", F.struct(*order))
        net_change = F.expr("sum(if(posted, leg.change, 0))")
        balances_df = processed_df.groupBy(*_ACCOUNT_SLICE_KEY).agg(
            opening.alias("corrected"), (opening + net_change).alias("handed")
        )
        next_steps_df = runs_df.filter(step == step_index).selectExpr(
            *_ACCOUNT_SLICE_KEY, "nullif(_next, _step) AS _to"
        )
        balances_df.join(next_steps_df, list(_ACCOUNT_SLICE_KEY)).write.parquet(
            f"{scratch_dir}/starts", mode="append"
        )
    return (
        openings_reader.parquet(f"{scratch_dir}/starts")
        .select(*_ACCOUNT_SLICE_KEY, "corrected")
        .distinct()
    )


def _steps(estimates_df: DataFrame, group_col: str) -> DataFrame:
    """Assign a ``_step`` to each slice, starting from its group's first unconverged slice.

    A sequential pass keeps only balances in memory, so a step covers up to ``_SLICES_PER_STEP`` slices, and fewer
    only if they might contain too many accounts for one task.
    """
    rows_per_task = get_rows_per_task(estimates_df.sparkSession)
    first_mismatch = F.min(F.when(F.col("mismatch") != 0, F.col(SLICE))).alias("_first")
    groups_df = estimates_df.groupBy(group_col).agg(
        first_mismatch, F.count_distinct("_account").alias("_accounts")
    )
    slices_df = skew_join(
        estimates_df.groupBy(group_col, SLICE).count(), groups_df, group_col
    ).filter(F.col(SLICE) >= F.col("_first"))
    slice_weight = F.greatest(
        F.when(F.col("_accounts") > rows_per_task, F.col("count") / rows_per_task),
        F.lit(1 / _SLICES_PER_STEP),
    )
    step = F.floor(
        coalesce_zero(
            F.sum(slice_weight).over(preceding_rows_window([group_col], [SLICE]))
        )
    )
    return broadcast_if_small(slices_df.select(group_col, SLICE, step.alias("_step")))


def _summarize_slice_balances(processed_df: DataFrame, group_col: str) -> DataFrame:
    """Return ``start`` and ``end`` balances per tracked account and slice. ``ran_dry`` flags a debit down to zero."""
    change = F.when(F.col("posted"), F.col("leg.change")).otherwise(0)
    return (
        processed_df.filter(F.col("leg.opening").isNotNull())
        .groupBy(*_ACCOUNT_SLICE_KEY, group_col)
        .agg(
            F.min("_start").alias("start"),
            (F.min("_start") + F.sum(change)).alias("end"),
            F.bool_or((change < 0) & (F.col("balance") + change == 0)).alias("ran_dry"),
        )
    )


def _corrected_starts(runs: DataFrame) -> DataFrame:
    """Add ``mismatch``, the previous run's end minus this run's start, and a ``corrected`` opening estimate.

    A mismatch propagates to later runs, up to one that depleted the account, since that run is likely to close at the
    same balance however it opens. An estimate never drops below zero, or below the carried balance if that is negative.
    """
    preceding_window = preceding_rows_window(["_account"], [SLICE])
    compared_df = runs.withColumns(
        {
            "handed": F.coalesce(F.last("end").over(preceding_window), "start"),
            "stretch": F.count_if("ran_dry").over(preceding_window),
        }
    ).withColumn("mismatch", F.col("handed") - F.col("start"))
    adjusted_start = F.col("start") + F.sum("mismatch").over(
        Window.partitionBy("_account", "stretch").orderBy(SLICE)
    )
    corrected_start = F.greatest(adjusted_start, F.least("handed", F.lit(0)))
    return compared_df.select(
        *runs.columns, "mismatch", corrected_start.alias("corrected")
    )
