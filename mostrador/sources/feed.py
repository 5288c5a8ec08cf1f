"""Read the feed of write requests and track which requests have been processed.

The processed-request log is published atomically with the tables that the requests changed. A job that reads
that output therefore skips those requests, and a job that fails partway through publishes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mostrador.sources.shop import Revision, Shop

# Requests are applied in this order, regardless of arrival time.
REQUEST_SORT_COLUMNS = ("emitida_en", "solicitud_id")

# Payload columns populated by each kind of request.
REQUEST_FIELDS = {
    "estado": ("pedido_id", "estado"),
    "editar_pedido": ("pedido_id", "estado", "importe"),
    "cancelar": ("pedido_id",),
    "borrar_pedido": ("pedido_id",),
    "agregar_item": ("pedido_id", "producto_id", "cantidad"),
    "insertar_item": ("pedido_id", "producto_id", "cantidad", "importe"),
    "quitar_item": ("item_id",),
    "borrar_cliente": ("cliente_id",),
    "borrar_producto": ("producto_id",),
    "precio": ("producto_id", "importe"),
    "transferir": ("producto_id", "destino_id", "cantidad"),
    "doc_insertar": (
        "producto_id",
        "nombre",
        "categoria",
        "importe",
        "cantidad",
        "specs",
    ),
    "doc_actualizar": ("producto_id", "importe", "cantidad", "specs"),
    "doc_borrar": ("producto_id",),
}


def filter_by_kind(feed_df: DataFrame, *kinds: str) -> DataFrame:
    """Filter the feed to the given request kinds and select their metadata and payload columns."""
    payload_columns = dict.fromkeys(
        field for kind in kinds for field in REQUEST_FIELDS[kind]
    )
    filtered_df = feed_df.filter(F.col("tipo").isin(*kinds))
    return filtered_df.select(
        "solicitud_id", "tipo", "emitida_en", "recibida_en", *payload_columns
    )


def pending(shop: Shop, *kinds: str) -> DataFrame:
    """Return the unprocessed requests of the given kinds, with duplicate deliveries removed.

    If ``kinds`` is empty, include every kind, even those that no job handles.
    """
    requests_df = (
        filter_by_kind(shop["solicitudes"], *kinds) if kinds else shop["solicitudes"]
    ).distinct()
    if "solicitudes_atendidas" not in shop:
        return requests_df
    processed_df = shop["solicitudes_atendidas"].filter(
        F.col("tipo").isin(*kinds) if kinds else "true"
    )
    return requests_df.join(processed_df, "solicitud_id", "left_anti")


def record_outcomes(
    revision: Revision, requests_df: DataFrame, *success_outcomes: str
) -> None:
    """Mark requests as processed, and record those whose ``outcome`` is not in ``success_outcomes`` as rejected."""
    revision.append("solicitudes_atendidas", requests_df)
    revision.append(
        "solicitudes_rechazadas",
        requests_df.filter(~F.col("outcome").isin(*success_outcomes)),
    )
