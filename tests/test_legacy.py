"""Tests for the output of the legacy migration and merge jobs, and for customer identity resolution."""

import re
from collections import Counter, defaultdict

from mostrador import Shop
from mostrador.domain import NOW
from mostrador.operators.validation import find_orphans
from mostrador.plans.legacy import merging, migration, profiling
from mostrador.plans.maintenance.integrity import store_integrity_audit
from mostrador.sources.schemas import NORMALIZED_TABLES
from tests.helpers import LazyTables, assert_same_rows, collect_records, stored
from tests.plain_documents import group_by


def read_published_tables(spark, data_dir, *table_names):
    tables = LazyTables(data_dir)
    tables.update({name: stored(spark, data_dir, name) for name in table_names})
    return tables


def extract_address(wide_order):
    return tuple(
        wide_order[f"cliente_{field}"]
        for field in ("direccion", "ciudad", "codigo_postal")
    )


def count_filled_slots(wide_order, *fields):
    slots = (
        tuple(wide_order[f"producto{slot}_{field}"] for field in ("nombre", *fields))
        for slot in (1, 2, 3)
    )
    return Counter(slot for slot in slots if slot[0] is not None)


def test_migrated_tables_satisfy_constraints_and_match_wide_orders(
    spark, odd_dir, out_dir
):
    migration.migrate_legacy_store(spark, odd_dir, out_dir)
    assert set(Shop(spark, out_dir)) == {
        *NORMALIZED_TABLES,
        *migration.QUARANTINE_TABLES.values(),
    }
    assert (
        collect_records(store_integrity_audit(spark, out_dir).filter("violations > 0"))
        == []
    )

    migrated = read_published_tables(spark, out_dir, *NORMALIZED_TABLES)
    wide_orders = LazyTables(odd_dir).by_id("pedidos_completos")
    customers, addresses, products = map(
        migrated.by_id, ("clientes", "direcciones", "productos")
    )
    lines_by_order = group_by(migrated["items_pedido"], "pedido_id")
    for order in migrated["pedidos"]:
        wide_order = wide_orders[order["pedido_id"]]
        assert customers[order["cliente_id"]]["email"] == wide_order["cliente_email"]
        if None not in extract_address(wide_order)[:2]:
            address = addresses[order["direccion_entrega_id"]]
            assert (
                address["calle"],
                address["ciudad"],
                address["codigo_postal"],
            ) == extract_address(wide_order)
            assert address["cliente_id"] == order["cliente_id"]
        line_items = (
            (
                products[line["producto_id"]]["nombre"],
                line["cantidad"],
                line["precio_unitario"],
            )
            for line in lines_by_order[order["pedido_id"]]
        )
        assert Counter(line_items) <= count_filled_slots(
            wide_order, "cantidad", "precio"
        )


def test_migration_stages_share_output_dir_and_are_idempotent(spark, odd_dir, out_dir):
    customer_count = migration.migrate_customers(spark, odd_dir, out_dir).count()
    migration.migrate_orders(spark, odd_dir, out_dir)
    migration.migrate_customers(spark, odd_dir, out_dir)
    shop = Shop(spark, out_dir)
    assert set(shop) == {"clientes", "pedidos", "pedidos_rechazados"}
    assert shop["clientes"].count() == customer_count
    assert find_orphans(shop["pedidos"], "cliente_id", shop, "clientes").isEmpty()


def test_customer_merge_is_idempotent(spark, odd_dir, out_dir):
    inserted = collect_records(
        merging.merge_legacy_customers(spark, odd_dir, out_dir)
        .filter("inserted")
        .drop("email_key", "inserted")
    )
    assert (
        merging.merge_legacy_customers(spark, out_dir, out_dir)
        .filter("inserted")
        .isEmpty()
    )
    expected = LazyTables(odd_dir)["clientes"] + [
        dict(row, fecha_registro=NOW) for row in inserted
    ]
    assert_same_rows(stored(spark, out_dir, "clientes"), expected)


def test_product_upsert_preserves_unmatched_rows_and_is_idempotent(
    spark, odd_dir, out_dir
):
    upserted_ids = {
        row["producto_id"]
        for row in collect_records(
            merging.upsert_legacy_products(spark, odd_dir, out_dir)
        )
    }
    first_run_rows = stored(spark, out_dir, "productos")
    assert_same_rows(
        *(
            [row for row in rows if row["producto_id"] not in upserted_ids]
            for rows in (first_run_rows, LazyTables(odd_dir)["productos"])
        )
    )
    merging.upsert_legacy_products(spark, out_dir, out_dir)
    assert_same_rows(stored(spark, out_dir, "productos"), first_run_rows)


def test_order_import_is_atomic_and_idempotent(spark, odd_dir, out_dir):
    report = collect_records(merging.import_orders_atomic(spark, odd_dir, out_dir))
    assert (
        merging.import_orders_atomic(spark, out_dir, out_dir)
        .filter("outcome = 'loaded'")
        .isEmpty()
    )
    loaded_ids = {row["pedido_id"] for row in report if row["outcome"] == "loaded"}
    changed_tables = ("clientes", "direcciones", "pedidos", "items_pedido")
    before = LazyTables(odd_dir)
    after = read_published_tables(
        spark, out_dir, *changed_tables, "pedidos_importados", "pedidos_no_importados"
    )
    assert sorted(
        row["source_pedido_id"] for row in after["pedidos_importados"]
    ) == sorted(loaded_ids)
    assert len(after["pedidos_no_importados"]) == len(report) - len(loaded_ids)

    customers, addresses, orders, _ = map(after.by_id, changed_tables)
    lines_by_order = group_by(after["items_pedido"], "pedido_id")
    products = before.by_id("productos")
    referenced_ids = defaultdict(set)
    for id_mapping in after["pedidos_importados"]:
        wide_order = before.by_id("pedidos_completos")[id_mapping["source_pedido_id"]]
        order = orders[id_mapping["pedido_id"]]
        address, order_lines = (
            addresses[order["direccion_entrega_id"]],
            lines_by_order[order["pedido_id"]],
        )
        assert (
            customers[order["cliente_id"]]["email"].lower()
            == wide_order["cliente_email"].lower()
        )
        assert (
            address["calle"],
            address["ciudad"],
            address["codigo_postal"],
        ) == extract_address(wide_order)
        assert address["cliente_id"] == order["cliente_id"]
        assert (order["estado"], order["total"]) == (
            "pendiente",
            sum(line["subtotal"] for line in order_lines),
        )
        line_items = (
            (products[line["producto_id"]]["nombre"], line["cantidad"])
            for line in order_lines
        )
        assert Counter(line_items) == count_filled_slots(wide_order, "cantidad")
        ids_per_table = (
            [order["cliente_id"]],
            [address["direccion_id"]],
            [order["pedido_id"]],
            [line["item_id"] for line in order_lines],
        )
        for name, ids in zip(changed_tables, ids_per_table):
            referenced_ids[name].update(ids)
    for name in changed_tables:
        assert len(after.by_id(name)) == len(after[name])
        assert (
            after.by_id(name).keys() == before.by_id(name).keys() | referenced_ids[name]
        )


def test_identity_groups_link_shared_phones_transitively(spark, shop_dir):
    order_counts = Counter()
    emails_by_phone = defaultdict(set)
    for row in LazyTables(shop_dir)["pedidos_completos"]:
        if email := (row["cliente_email"] or "").lower().strip(" "):
            order_counts[email] += 1
            if len(phone := re.sub("[^0-9]", "", row["cliente_telefono"] or "")) >= 7:
                emails_by_phone[phone].add(email)
    group_by_email = {email: {email} for email in order_counts}
    for emails in emails_by_phone.values():
        merged_group = set().union(*(group_by_email[email] for email in emails))
        group_by_email.update(dict.fromkeys(merged_group, merged_group))
    expected = [
        dict(
            email_key=email,
            group_email=min(group),
            group_size=len(group),
            group_orders=sum(map(order_counts.get, group)),
        )
        for email, group in group_by_email.items()
    ]
    assert_same_rows(
        collect_records(profiling.customer_identity_groups(spark, shop_dir)), expected
    )


def test_rule_violations_are_counted_per_column_and_rule(spark, odd_dir, out_dir):
    expected_counts = Counter(
        profiling.legacy_rule_violations(spark, odd_dir, out_dir)
        .drop("row_id")
        .collect()
    )
    published_counts = Shop(spark, out_dir)["legacy_violation_counts"].collect()
    assert {
        tuple(row[:3]): row.violations for row in published_counts
    } == expected_counts
