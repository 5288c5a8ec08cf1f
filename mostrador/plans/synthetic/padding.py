"""Generate a test order with many lines, to stress-test other jobs and benchmark two delete strategies."""

from __future__ import annotations

import time
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.domain import DELIVERED, NOW
from mostrador.functions.dates import moment
from mostrador.functions.draws import DeterministicRandom
from mostrador.functions.money import MONEY_TYPE
from mostrador.operators.edits import cascade, make_delete_edit, edit_table
from mostrador.operators.ids import last_used_id
from mostrador.operators.joins import union_all
from mostrador.operators.ranking import highest_id
from mostrador.operators.validation import (
    IntegrityError,
    count_violations,
    require_empty,
)
from mostrador.plans.synthetic.vocabulary import generate_ids, join_random_row
from mostrador.session import create_scratch_dir
from mostrador.sources.shop import Revision, Shop
from mostrador.sources.tables import references

DELETE_TIMINGS_TABLE = "tiempos_de_borrado"
_ORDER_FOREIGN_KEY = references("pedido_id", "pedidos")


def pad_order(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    lines: int = 500,
    seed: int = 42,
    now: datetime = NOW,
) -> DataFrame:
    """Add a test customer with a single order of ``lines`` lines of random active products, and return those lines.

    Stock is neither checked nor updated, and the order total stays 0. The order is then deleted on scratch versions,
    once by cascade and once lines first. Both strategies must remove every test row, and their timings are written
    to ``tiempos_de_borrado``.
    """
    shop = Shop(spark, data_dir)
    customer_id, order_id = (
        last_used_id(shop, table) + 1 for table in ("clientes", "pedidos")
    )
    header = spark.range(1, numPartitions=1).selectExpr(
        f"{customer_id}L AS cliente_id",
        "'Cliente de prueba' AS nombre",
        f"'prueba{customer_id}@example.com' AS email",
        f"{order_id}L AS pedido_id",
        f"CAST(0 AS {MONEY_TYPE}) AS total",
        f"'{DELIVERED}' AS estado",
    )
    active_products = shop["productos"].filter("activo").select("producto_id")
    new_lines = join_random_row(
        generate_ids(shop, lines, "line_no"),
        active_products,
        DeterministicRandom(seed, "line_no"),
    )
    max_item_id = highest_id(shop["items_pedido"], "item_id")
    price = F.lit(10).cast(MONEY_TYPE)
    line_columns = dict(
        item_id=F.col("line_no") + max_item_id,
        pedido_id=F.lit(order_id),
        cantidad=F.lit(1),
    )
    with shop.revise(out_dir) as revision:
        revision.append("clientes", header.withColumn("fecha_registro", moment(now)))
        revision.append("pedidos", header.withColumn("fecha_pedido", moment(now)))
        revision.append(
            "items_pedido",
            new_lines.withColumns(
                dict(line_columns, precio_unitario=price, subtotal=price)
            ),
        )
        orphan_count = count_violations(shop["items_pedido"], _ORDER_FOREIGN_KEY, shop)
        timings = [
            (
                strategy,
                _time_deletion(revision, strategy, customer_id, order_id, orphan_count),
            )
            for strategy in _DELETE_STRATEGIES
        ]
        revision.replace(
            DELETE_TIMINGS_TABLE,
            spark.createDataFrame(timings, "way string, seconds double"),
        )
    inserted_lines = revision["items_pedido"].filter(F.col("pedido_id") == order_id)
    return inserted_lines.select(
        (F.col("item_id") - max_item_id).cast("int").alias("line_no"), "*"
    )


def _delete_rows(revision: Revision, table: str, column: str, value: int) -> None:
    edit_table(revision, table, make_delete_edit(F.col(column) == value))


def _delete_with_cascade(revision: Revision, order_id: int) -> None:
    for table, edits in cascade(
        revision, {"pedidos": revision.spark.range(order_id, order_id + 1)}
    ).items():
        edit_table(revision, table, *edits)


def _delete_lines_first(revision: Revision, order_id: int) -> None:
    _delete_rows(revision, "items_pedido", "pedido_id", order_id)
    require_empty(
        revision["items_pedido"].filter(F.col("pedido_id") == order_id),
        "The order still has lines",
    )
    _delete_rows(revision, "pedidos", "pedido_id", order_id)


_DELETE_STRATEGIES = {
    "cascade": _delete_with_cascade,
    "lines_first": _delete_lines_first,
}


def _time_deletion(
    shop: Shop,
    strategy: str,
    customer_id: int,
    order_id: int,
    initial_orphan_count: int,
) -> float:
    with shop.revise(create_scratch_dir(shop.spark)) as scratch_revision:
        start_time = time.perf_counter()
        _DELETE_STRATEGIES[strategy](scratch_revision, order_id)
        _delete_rows(scratch_revision, "clientes", "cliente_id", customer_id)
    elapsed_seconds = time.perf_counter() - start_time
    remaining_rows = [
        scratch_revision[table].filter(F.col("pedido_id") == order_id)
        for table in ("pedidos", "items_pedido")
    ]
    remaining_rows.append(
        scratch_revision["clientes"].filter(F.col("cliente_id") == customer_id)
    )
    require_empty(union_all(remaining_rows), f"Deleting by {strategy} leaves test rows")
    if (
        count_violations(
            scratch_revision["items_pedido"], _ORDER_FOREIGN_KEY, scratch_revision
        )
        > initial_orphan_count
    ):
        raise IntegrityError(
            f"Deleting by {strategy} leaves more lines without an order."
        )
    return elapsed_seconds
