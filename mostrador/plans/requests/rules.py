"""Validation rules for each request type, shared by the single-type jobs and the replay.

Rules read the request's columns directly and take the shop's state as arguments. The first matching reason is returned.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mostrador.domain import CANCELLED, DELIVERED, PENDING, PROCESSING
from mostrador.functions.logic import first_matching_name, is_true
from mostrador.operators.price_guard import exceeds_max_price_drop
from mostrador.plans import audit
from mostrador.plans.common import has_invalid_state

APPLIED = "applied"


def is_malformed_line() -> Column:
    """Return whether a line to insert lacks an order or product id, a positive quantity or a non-negative price."""
    has_ids = F.col("pedido_id").isNotNull() & F.col("producto_id").isNotNull()
    return ~is_true(has_ids & (F.col("cantidad") > 0) & (F.col("importe") >= 0))


def state_rejection_reason(order_exists: Column, state: Column) -> Column:
    return first_matching_name(
        not_found=~order_exists,
        order_cancelled=state == CANCELLED,
        bad_state=has_invalid_state(),
    )


def edit_rejection_reason(order_exists: Column, state: Column | None = None) -> Column:
    """Return why an edit is rejected. Without ``state``, only checks independent of earlier requests apply."""
    return first_matching_name(
        not_found=~order_exists,
        bad_total=~is_true(F.col("importe") >= 0),
        bad_state=has_invalid_state(),
        order_cancelled=audit.is_reactivation(F.lit(state), F.col("estado")),
    )


def cancellation_rejection_reason(order_exists: Column, state: Column) -> Column:
    return first_matching_name(
        not_found=~order_exists,
        delivered=state == DELIVERED,
        already_cancelled=state == CANCELLED,
    )


def addition_rejection_reason(
    order_exists: Column,
    state: Column,
    product_active: Column,
    stock: Column | None = None,
) -> Column:
    """Return why adding a line is rejected. An order with a null state still accepts lines.

    Here and in the rules below, a null or omitted ``stock`` skips the stock check.
    """
    return first_matching_name(
        order_not_found=~order_exists,
        order_closed=~state.isin(PENDING, PROCESSING),
        product_unavailable=~is_true(product_active),
        bad_quantity=~is_true(F.col("cantidad") > 0),
        no_stock=F.col("cantidad") > stock,
    )


def insertion_rejection_reason(
    references_exist: Column, stock: Column | None = None
) -> Column:
    return first_matching_name(
        no_stock=F.col("cantidad") > stock,
        bad_value=is_malformed_line(),
        unknown_reference=~references_exist,
    )


def transfer_rejection_reason(
    products_exist: Column, stock: Column | None = None
) -> Column:
    quantity = F.col("cantidad")
    return first_matching_name(
        not_found=~products_exist,
        bad_quantity=~is_true(quantity > 0),
        no_stock=quantity > stock,
    )


def price_rejection_reason(product_exists: Column, current_price: Column) -> Column:
    requested_price = F.col("importe")
    return first_matching_name(
        not_found=~product_exists,
        drop_too_large=exceeds_max_price_drop(current_price, requested_price),
        bad_price=~is_true(requested_price > 0),
    )


def product_deletion_rejection_reason(
    product_exists: Column, line_count: Column
) -> Column:
    return first_matching_name(not_found=~product_exists, restricted=line_count > 0)


def outcome(rejection_reason: Column, success: str = APPLIED) -> Column:
    return F.coalesce(rejection_reason, F.lit(success))
