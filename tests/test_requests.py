"""Test the request jobs against a sequential reference implementation: reports, output tables and idempotency."""

from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest

from mostrador import Shop
from mostrador.operators.edits import cascade
from mostrador.operators.validation import IntegrityError
from mostrador.plans.catalog.changes import catalog_apply_changes
from mostrador.plans.replay.job import replay_request_log
from mostrador.plans.replay.products import opening_products
from mostrador.plans.reports.orders import order_summaries, simple_orders
from mostrador.plans.requests import deletions, lines, orders, products
from mostrador.session import ROWS_PER_TASK
from mostrador.sources.feed import REQUEST_FIELDS
from tests import odd_shop, one_at_a_time
from tests.helpers import (
    LazyTables,
    assert_same_rows,
    column,
    collect_records,
    settings,
    get_stage_metrics,
    started_jobs,
    stored,
)

GENERATED_ID_COLUMNS = ("item_id", "log_id")
SEQUENTIAL_JOBS = {
    orders.change_order_states: "applied",
    orders.audit_order_updates: None,
    lines.add_order_items: "accepted",
    lines.insert_items_checked: "inserted",
    products.guard_price_changes: "applied",
    products.transfer_stock: "moved",
}
parametrize_sequential_jobs = pytest.mark.parametrize(
    "job", SEQUENTIAL_JOBS, ids=lambda job: job.__name__
)


def assert_published(spark, out_dir, expected_tables):
    for name, expected in expected_tables.items():
        actual = stored(spark, out_dir, name)
        assert_same_rows(actual, expected, ignore=GENERATED_ID_COLUMNS)
        if name in ("items_pedido", "pedidos_log"):
            assert len({next(iter(row.values())) for row in actual}) == len(actual)


@parametrize_sequential_jobs
def test_job_matches_sequential_reference(spark, shop_dir, out_dir, job):
    tables = LazyTables(shop_dir)
    expected = list(getattr(one_at_a_time, job.__name__)(tables))
    assert_same_rows(collect_records(job(spark, shop_dir, out_dir)), expected)
    assert_published(spark, out_dir, tables)
    if success_outcome := SEQUENTIAL_JOBS[job]:
        rejected = {
            row["solicitud_id"]: row["outcome"]
            for row in stored(spark, out_dir, "solicitudes_rechazadas")
        }
        assert rejected == {
            row["solicitud_id"]: row["outcome"]
            for row in expected
            if row["outcome"] != success_outcome
        }

    assert job(spark, out_dir, out_dir).isEmpty()
    assert_published(spark, out_dir, tables)


@parametrize_sequential_jobs
def test_hot_key_splitting_preserves_job_outcomes(spark, odd_dir, small_tasks, job):
    assert_same_rows(
        collect_records(job(spark, odd_dir)),
        getattr(one_at_a_time, job.__name__)(LazyTables(odd_dir)),
    )


def assert_replay_matches_model(spark, data_dir, out_dir):
    model = one_at_a_time.ReplayModel(LazyTables(data_dir))
    expected = list(model.run())
    assert_same_rows(
        collect_records(replay_request_log(spark, data_dir, out_dir)),
        expected,
        ignore=["reason"],
    )
    rejected = {
        row["solicitud_id"]: row["outcome"]
        for row in stored(spark, out_dir, "solicitudes_rechazadas")
    }
    assert rejected == {
        row["solicitud_id"]: row["reason"] for row in expected if row["reason"]
    }
    assert {row["tipo"] for row in expected if row["applied"]} == set(REQUEST_FIELDS)
    assert_published(spark, out_dir, model.final_tables())


def test_replay_matches_sequential_reference_for_all_request_types(
    spark, shop_dir, out_dir, tmp_path
):
    assert_replay_matches_model(spark, shop_dir, out_dir)
    catalog_apply_changes(spark, shop_dir, str(tmp_path / "alone"))
    assert_same_rows(
        stored(spark, out_dir, "catalogo"),
        stored(spark, str(tmp_path / "alone"), "catalogo"),
    )
    assert replay_request_log(spark, out_dir, out_dir).isEmpty()


def test_hot_key_splitting_preserves_replay_outcomes(
    spark, odd_dir, out_dir, small_tasks
):
    with settings(spark, {ROWS_PER_TASK: "200"}):
        assert_replay_matches_model(spark, odd_dir, out_dir)


def test_replay_without_broadcast_does_not_shuffle_unaffected_rows(
    spark, make_shop, out_dir
):
    tables = odd_shop.tables()
    unaffected_ids = range(10**7, 10**7 + 20_000)
    price = Decimal(1)
    order = dict(tables["pedidos"][0], cliente_id=10**7)
    line = dict(cantidad=1, precio_unitario=price, subtotal=price)
    extra_rows = dict(
        pedidos=[dict(order, pedido_id=row_id) for row_id in unaffected_ids],
        items_pedido=[
            dict(line, item_id=row_id, pedido_id=row_id, producto_id=10**7)
            for row_id in unaffected_ids
        ],
        catalogo=[dict(_id=row_id, specs="{}") for row_id in unaffected_ids],
    )
    data_dir = make_shop(
        **tables | {name: [*tables[name], *rows] for name, rows in extra_rows.items()}
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), started_jobs(
        spark
    ) as job_ids:
        assert_replay_matches_model(spark, data_dir, out_dir)
    assert (
        0
        < max(
            stage.shuffleWriteRecords() for stage in get_stage_metrics(spark, job_ids)
        )
        < len(unaffected_ids) / 2
    )
    assert set(unaffected_ids) <= {
        row["_id"] for row in stored(spark, out_dir, "catalogo")
    }


def test_replay_merges_pools_only_for_transfers_that_may_fail(
    spark, make_shop, out_dir
):
    # Each even-numbered product transfers 6 of its 10 units to the next. Only product 0's transfer cannot fail.
    requests = [
        dict(
            tipo="insertar_item",
            pedido_id=1,
            producto_id=2,
            cantidad=5,
            importe=Decimal(1),
        ),
        dict(tipo="borrar_producto", producto_id=4),
        dict(tipo="borrar_producto", producto_id=7),
        dict(tipo="quitar_item", item_id=1),
        *(
            dict(
                tipo="transferir",
                producto_id=source_id,
                destino_id=source_id + 1,
                cantidad=6,
            )
            for source_id in range(0, 10, 2)
        ),
    ]
    data_dir = make_shop(
        productos=[
            dict(producto_id=product_id, precio=Decimal(1), stock=10)
            for product_id in range(10)
        ],
        pedidos=[dict(pedido_id=1, cliente_id=1, total=Decimal(0))],
        items_pedido=[
            dict(
                item_id=1, pedido_id=1, producto_id=8, cantidad=-5, subtotal=Decimal(0)
            )
        ],
        solicitudes=[
            dict(row, solicitud_id=seq, emitida_en=datetime(2026, 1, 1))
            for seq, row in enumerate(requests)
        ],
    )
    shop = Shop(spark, data_dir)
    pools = column(
        opening_products(shop, shop["solicitudes"]).orderBy("producto_id"),
        "product.pool",
    )
    assert [
        pools[source_id] == pools[source_id + 1] for source_id in range(0, 10, 2)
    ] == [False, True, True, True, True]
    replay_request_log(spark, data_dir, out_dir)
    stock_by_product = dict(
        Shop(spark, out_dir)["productos"].select("producto_id", "stock").collect()
    )
    assert stock_by_product == {0: 4, 1: 16, 2: 5, 3: 10, 5: 10, 6: 10, 8: 5, 9: 10}


def test_replay_handles_interactions_between_request_types(spark, make_shop, out_dir):
    line = dict(pedido_id=1, producto_id=1, cantidad=1, importe=Decimal(1))
    requests = [
        dict(line, tipo="insertar_item"),
        dict(line, tipo="agregar_item"),
        dict(line, tipo="insertar_item", pedido_id=9, cantidad=50),
        dict(tipo="cancelar", pedido_id=1),
        dict(tipo="estado", pedido_id=1, estado="perdido"),
        dict(tipo="borrar_cliente", cliente_id=1),
        dict(tipo="regalar"),
    ]
    data_dir = make_shop(
        clientes=[dict(cliente_id=1)],
        productos=[dict(producto_id=1, precio=Decimal(5), stock=10, activo=True)],
        pedidos=[dict(pedido_id=1, cliente_id=1, total=Decimal(7), estado="pendiente")],
        items_pedido=[dict(line, item_id=1, cantidad=3, subtotal=Decimal(30))],
        solicitudes=[
            dict(row, solicitud_id=seq, emitida_en=datetime(2026, 1, 1))
            for seq, row in enumerate(requests)
        ],
    )
    report = [
        row[2:]
        for row in sorted(replay_request_log(spark, data_dir, out_dir).collect())
    ]
    assert report == [
        (True, 9, 7),
        (True, 8, 36),
        *((applied, None, None) for applied in (0, 1, 0, 1, 0)),
    ]
    rejected = {
        row["solicitud_id"]: row["outcome"]
        for row in stored(spark, out_dir, "solicitudes_rechazadas")
    }
    assert rejected == {2: "no_stock", 4: "order_cancelled", 6: "unknown_kind"}
    # The order's five units are restocked when it is cancelled, and again when it is deleted.
    assert column(Shop(spark, out_dir)["productos"], "stock") == [18]


def test_strict_insert_fails_entire_batch(spark, odd_dir, out_dir):
    with pytest.raises(IntegrityError, match="refused lines"):
        lines.insert_items_checked(spark, odd_dir, out_dir, strict=True)
    assert Shop(spark, out_dir).version == 0


def test_edits_through_view_require_updatable_view(spark, odd_dir):
    simple_orders(spark, odd_dir)
    spark.sql(
        "CREATE OR REPLACE TEMP VIEW v_first_order AS SELECT * FROM v_pedidos_simples WHERE pedido_id = 1"
    )
    expected = [
        row
        for row in one_at_a_time.audit_order_updates(LazyTables(odd_dir))
        if row["pedido_id"] == 1
    ]
    assert_same_rows(
        collect_records(
            orders.audit_order_updates(spark, odd_dir, through_view="v_first_order")
        ),
        expected,
    )

    order_summaries(spark, odd_dir)
    spark.table("v_pedidos_simples").distinct().createOrReplaceTempView("v_grouped")
    spark.sql(
        "SELECT pedido_id, estado, total * 2 AS total FROM v_first_order"
    ).createOrReplaceTempView("v_computed")
    Shop(spark, odd_dir).expose("pedidos_completos")
    for view in ("v_resumen_pedidos", "v_grouped", "v_computed", "pedidos_completos"):
        with pytest.raises(ValueError, match="cannot take edits"):
            orders.audit_order_updates(spark, odd_dir, through_view=view)


def test_merge_order_edits_updates_orders_and_audit_log(spark, odd_dir, out_dir):
    report = collect_records(orders.merge_order_edits(spark, odd_dir, out_dir))
    tables, audit_log = LazyTables(odd_dir), []
    orders_by_id = tables.by_id("pedidos")
    latest_valid_edits = {
        edit["pedido_id"]: edit
        for edit in one_at_a_time.get_ordered_requests(tables, "editar_pedido")
        if one_at_a_time.is_non_negative(edit["importe"])
        and edit["estado"] in one_at_a_time.STATES
    }
    for order_id in latest_valid_edits.keys() & orders_by_id:
        one_at_a_time.try_edit_order(
            orders_by_id[order_id], latest_valid_edits[order_id], audit_log
        )
    assert any(row["blocked"] for row in report)
    assert_published(
        spark, out_dir, {"pedidos": tables["pedidos"], "pedidos_log": audit_log}
    )


def test_cancel_orders_restores_stock_once(spark, odd_dir, out_dir):
    cancelled_ids = set(
        column(
            orders.cancel_orders(spark, odd_dir, out_dir).filter(
                "outcome = 'cancelled'"
            ),
            "pedido_id",
        )
    )
    assert orders.cancel_orders(spark, out_dir, out_dir).isEmpty()
    tables = LazyTables(odd_dir)
    for line in tables["items_pedido"]:
        if line["pedido_id"] in cancelled_ids:
            one_at_a_time.adjust_stock(
                tables.by_id("productos").get(line["producto_id"]), line["cantidad"]
            )
    for order_id in cancelled_ids:
        tables.by_id("pedidos")[order_id]["estado"] = "cancelado"
    assert_published(spark, out_dir, tables)


def test_remove_order_items_updates_only_affected_orders_and_products(
    spark, odd_dir, out_dir
):
    removed_lines = collect_records(lines.remove_order_items(spark, odd_dir, out_dir))
    tables, totals = LazyTables(odd_dir), Counter()
    removed_ids = {line["item_id"] for line in removed_lines}
    tables["items_pedido"] = [
        line for line in tables["items_pedido"] if line["item_id"] not in removed_ids
    ]
    for line in tables["items_pedido"]:
        totals[line["pedido_id"]] += line["subtotal"]
    for line in removed_lines:
        one_at_a_time.adjust_stock(
            tables.by_id("productos").get(line["producto_id"]), line["cantidad"]
        )
        tables.by_id("pedidos").get(line["pedido_id"], {})["total"] = totals[
            line["pedido_id"]
        ]
    assert_published(spark, out_dir, tables)


def test_bulk_load_is_idempotent_and_quarantines_rejected_rows(spark, odd_dir, out_dir):
    loaded = collect_records(
        lines.bulk_load_items(spark, odd_dir, out_dir).drop("solicitud_id", "orphan")
    )
    assert lines.bulk_load_items(spark, out_dir, out_dir).isEmpty()
    tables = LazyTables(odd_dir)
    assert_same_rows(
        stored(spark, out_dir, "items_pedido"), tables["items_pedido"] + loaded
    )
    rejected = stored(spark, out_dir, "solicitudes_rechazadas")
    assert len(loaded) + len(rejected) == len(
        one_at_a_time.get_ordered_requests(tables, "insertar_item")
    )


def without(tables, key, excluded_ids, *table_names):
    return {
        name: [row for row in tables[name] if row[key] not in excluded_ids]
        for name in table_names
    }


def test_order_deletion_cascades_to_order_lines(spark, odd_dir, out_dir):
    deleted_ids = column(
        deletions.delete_orders_cascade(spark, odd_dir, out_dir).filter("deleted"),
        "pedido_id",
    )
    assert_published(
        spark,
        out_dir,
        without(
            LazyTables(odd_dir), "pedido_id", deleted_ids, "pedidos", "items_pedido"
        ),
    )


def test_deletion_that_leaves_orphans_is_not_published(
    spark, odd_dir, out_dir, monkeypatch
):
    monkeypatch.setattr(
        deletions,
        "cascade",
        lambda shop, ids: {"pedidos": cascade(shop, ids)["pedidos"]},
    )
    with pytest.raises(IntegrityError, match="without an order"):
        deletions.delete_orders_cascade(spark, odd_dir, out_dir)
    assert Shop(spark, out_dir).version == 0


def test_only_unsold_products_are_deleted_with_their_attributes(
    spark, odd_dir, out_dir
):
    report_df = deletions.delete_products_restricted(spark, odd_dir, out_dir)
    deleted_ids = column(report_df.filter("outcome = 'deleted'"), "producto_id")
    assert deleted_ids
    assert_published(
        spark,
        out_dir,
        without(
            LazyTables(odd_dir),
            "producto_id",
            deleted_ids,
            "productos",
            "producto_atributos",
        ),
    )


def test_customer_erasure_cascades_to_archived_orders_and_reviews(
    spark, odd_dir, out_dir
):
    shop = Shop(spark, odd_dir)
    source_by_target = {
        "pedidos_historico": "pedidos",
        "items_pedido_historico": "items_pedido",
        "resenas": "resenas_recibidas",
    }
    with shop.revise(out_dir) as revision:
        for target, source in source_by_target.items():
            revision.append(target, shop[source])
    erased_ids = column(
        deletions.erase_customers(spark, out_dir, out_dir).filter("erased"),
        "cliente_id",
    )
    assert_published(
        spark,
        out_dir,
        {
            f"{name}_historico": stored(spark, out_dir, name)
            for name in ("pedidos", "items_pedido")
        },
    )
    assert set(erased_ids).isdisjoint(
        column(Shop(spark, out_dir)["resenas"], "cliente_id")
    )


def test_customer_erasure_deletes_all_their_rows_and_preserves_others(
    spark, odd_dir, out_dir
):
    erased_ids = column(
        deletions.erase_customers(spark, odd_dir, out_dir).filter("erased"),
        "cliente_id",
    )
    tables = LazyTables(odd_dir)
    erased_order_ids = [
        order["pedido_id"]
        for order in tables["pedidos"]
        if order["cliente_id"] in erased_ids
    ]
    assert erased_order_ids
    assert_published(
        spark,
        out_dir,
        without(tables, "cliente_id", erased_ids, "clientes", "direcciones", "pedidos"),
    )
    assert_published(
        spark, out_dir, without(tables, "pedido_id", erased_order_ids, "items_pedido")
    )
