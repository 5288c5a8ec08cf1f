"""Tests that version diffs match a full outer join and that account merges lose no data."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mostrador import Shop
from mostrador.operators import differences as comparing
from mostrador.operators.differences import differences
from mostrador.operators.edits import make_delete_edit, edit_table, make_update_edit
from mostrador.operators.scans import checkpoint_with_scan_metrics
from mostrador.operators.validation import IntegrityError
from mostrador.plans.maintenance import accounts, versions
from mostrador.plans.requests.deletions import erase_customers
from tests.helpers import (
    LazyTables,
    assert_same_rows,
    column,
    collect_records,
    stored,
    write_multi_file_tables,
)


@pytest.mark.parametrize("ids_per_range", [1, 7, 1 << 50])
def test_differences_match_full_outer_join(spark, ids_per_range):
    old = {key: ("a", "b") for key in (*range(-20, 100), 2**62)} | {
        1: (None, "a"),
        2: (None, None),
        3: ("x", ""),
    }
    new = old | {
        1: ("a", None),
        3: old[4],
        4: old[3],
        5: ("a", "B"),
        200: (None, None),
        2**62: ("ab", ""),
    }
    del new[-20], new[2]
    dfs = (
        spark.createDataFrame(
            [(key, *values) for key, values in rows.items()],
            "id long, one string, two string",
        )
        for rows in (old, new)
    )
    expected = [
        (key, old.get(key), new.get(key))
        for key in sorted(old | new)
        if old.get(key) != new.get(key)
    ]
    assert differences(*dfs, "id", ids_per_range).orderBy("id").collect() == expected


def test_joins_only_changed_ranges_despite_type_widening(spark, monkeypatch):
    range_dfs = []
    monkeypatch.setattr(
        comparing, "broadcast_if_small", lambda df: range_dfs.append(df) or df
    )
    old_df = spark.range(100_000).selectExpr(
        "id", "CAST(id AS decimal(10,2)) AS total", "int(id) AS units"
    )
    new_df = old_df.selectExpr(
        "id",
        "CAST(total AS decimal(20,2)) AS total",
        "if(id = 777, 0L, units) AS units",
    )
    assert (
        column(differences(old_df, new_df, "id"), "id") == [777]
        and range_dfs[0].count() == 1
    )
    assert differences(old_df, old_df, "id").isEmpty()


def test_version_diff_in_same_dir_skips_shared_files(spark, tmp_path):
    products = [
        dict(producto_id=product_id, nombre="x", precio=Decimal(10))
        for product_id in range(100)
    ]
    data_dir = write_multi_file_tables(tmp_path, 10, productos=products)
    with Shop(spark, data_dir).revise(data_dir) as revision:
        price_update = make_update_edit(
            F.col("producto_id") == 42, precio=F.lit(Decimal("4.99")), nombre=F.lit("y")
        )
        edit_table(
            revision,
            "productos",
            price_update,
            make_delete_edit(F.col("producto_id") == 43),
        )
    price_drops_df, scan_metrics = checkpoint_with_scan_metrics(
        versions.price_drops_between(spark, data_dir, version=0)
    )
    assert (
        price_drops_df.collect() == [(42, "x", 10, Decimal("4.99"), True)]
        and scan_metrics.rows_read == 19
    )
    assert versions.price_drops_between(
        spark, data_dir, version=1, later_version=0
    ).isEmpty()
    assert versions.price_drops_between(spark, data_dir, later_dir=data_dir).isEmpty()


def test_order_audit_is_idempotent_and_leaves_live_orders_unchanged(
    spark, odd_dir, out_dir
):
    for data_dir in (odd_dir, odd_dir, out_dir):
        changes_df = versions.order_changes_between(spark, data_dir, out_dir)
    audited_df = changes_df.filter("audited").drop(
        "change_kind", "audited", "reactivated"
    )
    assert_same_rows(
        collect_records(
            Shop(spark, out_dir)["pedidos_log"].select(*audited_df.columns)
        ),
        collect_records(audited_df),
    )
    assert_same_rows(stored(spark, out_dir, "pedidos"), LazyTables(odd_dir)["pedidos"])
    versions.order_changes_between(
        spark, f"{out_dir}/{versions.UNCHECKED_ORDERS}", out_dir, later_dir=odd_dir
    )
    log_ids = column(Shop(spark, out_dir)["pedidos_log"], "log_id")
    assert sorted(log_ids) == list(range(1, 2 * audited_df.count() + 1)) != []


@pytest.fixture
def shared_emails(make_shop):
    # These email addresses are fictitious.
    emails_by_id = {
        5: "Ana@example.com",
        3: "ANA@example.com",
        9: "ana@example.com",
        4: "ana@example.com ",
        7: "",
    }
    return make_shop(
        clientes=[
            dict(cliente_id=customer_id, nombre=str(customer_id), email=email)
            for customer_id, email in emails_by_id.items()
        ],
        pedidos=[
            dict(pedido_id=i, cliente_id=customer_id)
            for i, customer_id in enumerate([5, 5, 9, 4, 99])
        ],
        direcciones=[
            dict(direccion_id=i, cliente_id=customer_id)
            for i, customer_id in enumerate([9, 3, 99])
        ],
        solicitudes=[dict(solicitud_id=1, tipo="borrar_cliente", cliente_id=3)],
    )


def test_merge_reassigns_child_rows_and_keeps_original_accounts_until_erased(
    spark, shared_emails, out_dir
):
    for data_dir in (shared_emails, out_dir):
        accounts.enforce_unique_emails(spark, data_dir, out_dir)
        shop = Shop(spark, out_dir)
        assert sorted(column(shop["clientes"], "nombre")) == ["3", "4", "7"]
        assert column(shop["pedidos"].orderBy("pedido_id"), "cliente_id") == [
            3,
            3,
            3,
            4,
            99,
        ]
        assert column(shop["direcciones"].orderBy("direccion_id"), "cliente_id") == [
            3,
            3,
            99,
        ]
        matches_df = accounts.find_original_accounts(
            shop, "aNa@example.com"
        ).selectExpr("cliente_id", "left(email, 3)", "kept_id")
        assert sorted(matches_df.collect()) == [
            (3, "ANA", 3),
            (5, "Ana", 3),
            (9, "ana", 3),
        ]
    assert (
        "EqualTo(email_key,ana@example.com)"
        in matches_df._jdf.queryExecution().toString()
    )
    erase_customers(spark, out_dir, out_dir)
    assert sorted(
        column(Shop(spark, out_dir)[accounts.ORIGINAL_ACCOUNTS], "cliente_id")
    ) == [4, 7]


def test_merge_leaving_orphaned_rows_is_not_published(
    spark, shared_emails, out_dir, monkeypatch
):
    def edit_table_except_orders(revision, table, edit):
        if table != "pedidos":
            edit_table(revision, table, edit)

    monkeypatch.setattr(accounts, "edit_table", edit_table_except_orders)
    with pytest.raises(IntegrityError, match="removed account"):
        accounts.enforce_unique_emails(spark, shared_emails, out_dir)
    assert Shop(spark, out_dir).version == 0
