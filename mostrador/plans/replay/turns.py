"""Filter predicates for requests ordered by ``turn``, their global sequence number."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mostrador.functions.logic import is_true
from mostrador.plans.requests.rules import APPLIED

STATE_REQUEST_TYPES = ("estado", "editar_pedido", "cancelar")
LINE_REQUEST_TYPES = ("agregar_item", "insertar_item")
DELETION_REQUEST_TYPES = ("borrar_cliente", "borrar_pedido", "quitar_item")
PRODUCT_REQUEST_TYPES = ("transferir", "borrar_producto")
SHOP_REQUEST_TYPES = (
    *STATE_REQUEST_TYPES,
    *LINE_REQUEST_TYPES,
    *DELETION_REQUEST_TYPES,
    *PRODUCT_REQUEST_TYPES,
    "precio",
)


def has_request_type(*request_types: str) -> Column:
    return F.col("tipo").isin(*request_types)


def applied(*request_types: str) -> Column:
    return has_request_type(*request_types) & (F.col("outcome") == APPLIED)


def is_at_or_before(cutoff_col: str) -> Column:
    """Check whether the request's ``turn`` is at or before ``cutoff_col``. A null value means there is no cutoff."""
    return ~is_true(F.col(cutoff_col) < F.col("turn"))
