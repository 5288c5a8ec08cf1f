"""Tests that synthetic shops have the requested size, satisfy integrity constraints and are reproducible."""

from collections import Counter
from decimal import Decimal

import pytest

from mostrador.plans.legacy.migration import migrate_legacy_store
from mostrador.plans.maintenance.integrity import store_integrity_audit
from mostrador.plans.synthetic import padding, populate
from tests.helpers import LazyTables, assert_same_rows, collect_records, stored
from tests.odd_shop import LARGE_ID
from tests.plain_documents import group_by


def get_row_counts(report_df):
    return {row["table_name"]: row["row_count"] for row in collect_records(report_df)}


def test_normalized_store_is_consistent(spark, odd_dir, out_dir):
    counts = get_row_counts(
        populate.populate_normalized_store(
            spark, odd_dir, out_dir, products=60, customers=40, orders=3000
        )
    )
    assert counts == dict(
        categorias=10,
        productos=60,
        clientes=40,
        direcciones=40,
        pedidos=3000,
        items_pedido=pytest.approx(6750, rel=0.05),
    )
    assert (
        collect_records(store_integrity_audit(spark, out_dir).filter("violations > 0"))
        == []
    )

    prices = {
        row["producto_id"]: row["precio"] for row in stored(spark, out_dir, "productos")
    }
    lines_by_order = group_by(stored(spark, out_dir, "items_pedido"), "pedido_id")
    orders = stored(spark, out_dir, "pedidos")
    for order in orders:
        lines = lines_by_order[order["pedido_id"]]
        assert order["total"] == sum(line["subtotal"] for line in lines)
        assert len(group_by(lines, "producto_id")) == len(lines)
        assert all(
            abs(line["precio_unitario"] / prices[line["producto_id"]] - 1)
            < Decimal("0.101")
            for line in lines
        )
    state_percentages = {
        state: count / 30
        for state, count in Counter(order["estado"] for order in orders).items()
    }
    assert state_percentages == pytest.approx(populate.STATE_WEIGHTS, abs=3)


def test_legacy_store_matches_source_size_is_deterministic_and_migrates_without_loss(
    spark, odd_dir, out_dir
):
    source_tables = LazyTables(odd_dir)
    order_count = len(source_tables["pedidos_completos"])
    product_count = len(source_tables["productos_bad"])
    counts = get_row_counts(populate.populate_legacy_store(spark, odd_dir, out_dir))
    assert counts == dict(
        productos_bad=product_count,
        pedidos_completos=order_count,
        pedidos_bad=order_count,
    )
    wide_orders = stored(spark, out_dir, "pedidos_completos")
    for row in wide_orders:
        assert row["total"] == sum(
            row[f"producto{n}_precio"] * row[f"producto{n}_cantidad"]
            for n in (1, 2, 3)
            if row[f"producto{n}_nombre"]
        )
    assert len(group_by(wide_orders, "cliente_email")) <= order_count / 10

    populate.populate_legacy_store(spark, odd_dir, out_dir)
    assert_same_rows(stored(spark, out_dir, "pedidos_completos"), wide_orders)
    assert (
        collect_records(migrate_legacy_store(spark, out_dir).filter("rejected > 0"))
        == []
    )


@pytest.mark.parametrize(
    "job", [populate.populate_normalized_store, populate.populate_legacy_store]
)
def test_rejects_missing_categories_and_row_counts(spark, make_shop, job):
    data_dir = make_shop(clientes=[dict(cliente_id=1)])
    with pytest.raises(ValueError, match="has no categories"):
        job(spark, data_dir, products=5, orders=5)
    with pytest.raises(ValueError, match="at least one row in productos"):
        job(spark, data_dir, orders=5)


def test_rejects_invalid_row_counts(spark, odd_dir):
    with pytest.raises(ValueError, match="at least one row in clientes"):
        populate.populate_normalized_store(spark, odd_dir, products=1, customers=0)


def test_pad_order_adds_active_product_lines_and_times_both_delete_strategies(
    spark, odd_dir, out_dir
):
    new_lines = collect_records(
        padding.pad_order(spark, odd_dir, out_dir, lines=300).orderBy("line_no")
    )
    tables = LazyTables(odd_dir)
    assert [(line["line_no"], line["item_id"] - LARGE_ID) for line in new_lines] == [
        (n, n) for n in range(1, 301)
    ]
    assert {
        (line["pedido_id"], line["cantidad"], line["subtotal"]) for line in new_lines
    } == {(LARGE_ID + 1, 1, 10)}
    lines_by_product = group_by(new_lines, "producto_id")
    assert len(lines_by_product) > 80 and all(
        tables.by_id("productos")[product_id]["activo"]
        for product_id in lines_by_product
    )
    assert_same_rows(
        stored(spark, out_dir, "items_pedido"),
        tables["items_pedido"] + new_lines,
        ignore=["line_no"],
    )
    (order,) = group_by(stored(spark, out_dir, "pedidos"), "pedido_id")[LARGE_ID + 1]
    assert (order["cliente_id"], order["total"], order["estado"]) == (
        LARGE_ID + 1,
        0,
        "entregado",
    )
    assert group_by(
        stored(spark, out_dir, padding.DELETE_TIMINGS_TABLE), "way"
    ).keys() == {"cascade", "lines_first"}


def test_pad_order_adds_no_lines_without_active_products(spark, make_shop):
    assert padding.pad_order(
        spark, make_shop(productos=[dict(producto_id=1)])
    ).isEmpty()
