"""Test that incrementally refreshing a derived copy matches a full rebuild and writes only the changed rows."""

import re
from datetime import date
from decimal import Decimal
from operator import eq, ge

import pytest
from pyspark.sql import functions as F

from mostrador import Shop
from mostrador.functions.dates import moment
from mostrador.operators import schema_changes
from mostrador.operators.edits import (
    make_delete_edit,
    edit_table,
    restocking,
    make_update_edit,
)
from mostrador.operators.scans import checkpoint_with_scan_metrics
from mostrador.operators.shredding import SpecSearch, SpecPredicate
from mostrador.plans.catalog import searches
from mostrador.plans.maintenance.evolution import apply_schema_changes
from mostrador.plans.search import emails, filters, layouts
from mostrador.plans.search.refresh import COPIES, refresh_copies
from tests.helpers import (
    assert_same_rows,
    column,
    list_data_files,
    get_executed_plan,
    collect_records,
    count_rows_written,
)


def sample_by_hash(modulus, key):
    return F.pmod(F.xxhash64(key), F.lit(modulus)) == 0


def test_incremental_refresh_matches_full_rebuild_and_reuses_files(
    spark, sample_dir, out_dir, tmp_path
):
    refresh_copies(spark, sample_dir, out_dir)
    with Shop(spark, out_dir).revise(out_dir) as revision:
        sold_out_df = revision["productos"].filter(sample_by_hash(50, "producto_id"))
        edit_table(
            revision,
            "productos",
            restocking(sold_out_df, -F.col("stock")),
            make_delete_edit(sample_by_hash(61, "producto_id")),
        )
        order_update = make_update_edit(
            sample_by_hash(97, "pedido_id"),
            fecha_pedido=moment(date(2025, 12, 24)),
            estado=F.lit("pendiente"),
        )
        edit_table(
            revision,
            "pedidos",
            order_update,
            make_delete_edit(sample_by_hash(89, "pedido_id")),
        )
        edit_table(
            revision,
            "items_pedido",
            make_update_edit(sample_by_hash(11, "item_id"), cantidad=F.lit(77)),
        )
        edit_table(
            revision,
            "catalogo",
            make_update_edit(sample_by_hash(31, "_id"), precio=F.lit(1.5)),
        )
        # Append a synthetic customer.
        revision.append(
            "clientes",
            spark.sql("SELECT -1L AS cliente_id, 'Nueva@Example.com' AS email"),
        )
    refresh_copies(spark, out_dir, str(tmp_path / "patched"))
    with Shop(spark, out_dir).revise() as rebuilt:
        for copy in COPIES.values():
            copy.store(rebuilt)

    patched = Shop(spark, str(tmp_path / "patched"))
    initial = Shop(spark, out_dir, 1)
    for name in COPIES:
        assert (
            patched[name].dtypes == rebuilt[name].dtypes
            and patched.paths(name)[0] == initial.paths(name)[0]
        )
        # Price ranks are computed per segment; the listings that rely on them are tested separately.
        assert_same_rows(
            collect_records(patched[name]),
            collect_records(rebuilt[name]),
            ignore=[filters.PRICE_PLACE],
        )
        assert (
            count_rows_written(tmp_path / "patched", 1, name)
            < count_rows_written(out_dir, 1, name) / 5
        )
    result_df, scan_metrics = checkpoint_with_scan_metrics(
        emails.find_customers(patched, "nueva@example.com")
    )
    assert column(result_df, "cliente_id") == [-1] and scan_metrics.rows_read < 200


def test_refresh_skips_current_copy_patches_updates_and_rebuilds_on_schema_change(
    spark, odd_dir, out_dir
):
    def refresh_and_verify(data_dir=out_dir):
        report = refresh_copies(
            spark, data_dir, out_dir, copies=[layouts.PRODUCTS_BY_PRICE.name]
        ).first()
        shop = Shop(spark, out_dir)
        assert_same_rows(
            collect_records(shop[report.copy_name]), collect_records(shop["productos"])
        )
        return report.action, report.changed_rows

    assert [refresh_and_verify(odd_dir), refresh_and_verify()] == [
        ("built", None),
        ("current", 0),
    ]
    for category in (2, None, 3):
        with Shop(spark, out_dir).revise(out_dir) as revision:
            edit_table(
                revision,
                "productos",
                make_update_edit(
                    F.col("producto_id") == 1, categoria_id=F.lit(category)
                ),
            )
        assert refresh_and_verify() == ("patched", 1)
    apply_schema_changes(
        Shop(spark, out_dir), [schema_changes.DropColumn("productos", "cpu")], out_dir
    )
    assert refresh_and_verify() == ("built", None)


def test_copy_is_rebuilt_when_source_export_is_overwritten_in_place(
    spark, make_shop, out_dir
):
    def run_refresh(source_dir):
        return refresh_copies(
            spark, source_dir, out_dir, copies=[layouts.PRODUCTS_BY_ID.name]
        ).first()[2:]

    data_dir = make_shop(productos=[dict(producto_id=1)])
    assert [run_refresh(data_dir), run_refresh(data_dir)] == [
        ("built", None, 1),
        ("patched", 0, 1),
    ]
    assert run_refresh(
        make_shop(productos=[dict(producto_id=1), dict(producto_id=2)])
    ) == ("built", None, 2)


@pytest.mark.parametrize("retired", ["file", "manifest"])
def test_copy_is_rebuilt_when_baseline_file_or_manifest_is_missing(
    spark, odd_dir, tmp_path, retired
):
    data_dir = str(tmp_path)
    copy_name = layouts.PRODUCTS_BY_ID.name
    with Shop(spark, odd_dir).revise(data_dir) as revision:
        revision.replace("productos", revision["productos"].repartition(4))
    refresh_copies(spark, data_dir, data_dir, copies=[copy_name])
    with Shop(spark, data_dir).revise(data_dir) as revision:
        edit_table(revision, "productos", make_delete_edit(F.col("producto_id") == 1))
    [superseded_file] = [
        path
        for path in list_data_files(tmp_path / "v1")
        if f"file:{path}" not in revision.paths("productos")
    ]
    (
        superseded_file
        if retired == "file"
        else tmp_path / "_versions" / f"{2:010d}.json"
    ).unlink()
    assert (
        refresh_copies(spark, data_dir, data_dir, copies=[copy_name]).first().action
        == "built"
    )
    assert_same_rows(
        collect_records(Shop(spark, data_dir)[copy_name]),
        collect_records(revision["productos"]),
        ignore=["shard"],
    )


def test_cheapest_products_query_uses_patched_copy_after_top_ranked_rows_are_removed(
    spark, make_shop
):
    rows = [
        dict(producto_id=i, precio=Decimal(i // 3 + 1), categoria_id=i % 2 or None)
        for i in range(9000)
    ]
    data_dir = make_shop(productos=rows)
    product_id = F.col("producto_id")
    price = F.col("precio")
    refresh_copies(spark, data_dir, data_dir, copies=[filters.PRODUCTS_BY_PLACE])
    high_price, low_price = (
        F.lit(amount).cast("decimal(10,2)") for amount in (5000, 0.5)
    )
    edits = (
        make_delete_edit(product_id < 90),
        make_update_edit(price < 40, precio=high_price),
        make_update_edit(product_id == 8001, precio=low_price),
    )
    for edit in (*edits, make_delete_edit(product_id.between(130, 6000))):
        with Shop(spark, data_dir).revise(data_dir) as revision:
            edit_table(revision, "productos", edit)
        assert (
            refresh_copies(
                spark, data_dir, data_dir, copies=[filters.PRODUCTS_BY_PLACE]
            )
            .first()
            .action
            == "patched"
        )
        shop = Shop(spark, data_dir)
        for filter_kwargs in ({}, dict(categoria_id=1)):
            result_df, scan_metrics = checkpoint_with_scan_metrics(
                filters.get_cheapest_products(shop, 20, **filter_kwargs)
            )
            assert_same_rows(
                collect_records(result_df),
                collect_records(
                    filters.get_cheapest_products(
                        shop.without_copies(), 20, **filter_kwargs
                    )
                ),
            )
            assert scan_metrics.rows_read < 700


def test_patched_typed_catalog_supports_new_keys_and_types_and_keeps_predicate_pushdown(
    spark, make_shop
):
    # Synthetic specs; one of the updates is deliberately truncated JSON.
    data_dir = make_shop(
        catalogo=[
            dict(_id=doc_id, specs=f'{{"n":{doc_id},"A.b":true}}')
            for doc_id in range(3000)
        ]
    )
    searches.catalog_typed_layout(spark, data_dir, data_dir)
    updated_specs = {
        1: '{"n":5000,"A.b":false}',
        2: '{"n":[1,4000]}',
        3: '{"new":"x"}',
        2998: '{"n":',
        2997: '{"n":"2997"}',
    }
    with Shop(spark, data_dir).revise(data_dir) as revision:
        edits = (
            make_update_edit(F.col("_id") == doc_id, specs=F.lit(specs_json))
            for doc_id, specs_json in updated_specs.items()
        )
        edit_table(revision, "catalogo", *edits, make_delete_edit(F.col("_id") == 2999))
    assert refresh_copies(
        spark, data_dir, data_dir, copies=[searches.TYPED_CATALOG]
    ).first()[2:] == ("patched", 6, 2999)
    assert count_rows_written(data_dir, 3, searches.TYPED_CATALOG) == 5

    def run_search(*predicate):
        return searches.search_specs(
            Shop(spark, data_dir),
            {"one": SpecSearch(tests=(SpecPredicate(*predicate),))},
        )

    expected = {("n", ge, 2996): [1, 2, 2996], ("n", eq, "2997"): [2997]}
    expected |= {("new", eq, "x"): [3], ("A.b", eq, False): [1]}
    assert {
        predicate: sorted(column(run_search(*predicate), "_id"))
        for predicate in expected
    } == expected
    assert "GreaterThanOrEqual(spec_n,2996.0)" in get_executed_plan(
        run_search("n", ge, 2996)
    )
    assert checkpoint_with_scan_metrics(run_search("n", ge, 2996))[1].rows_read < 300


def test_bucketed_copies_match_full_rebuild_and_are_rebuilt_when_patches_grow(
    spark, odd_dir, out_dir
):
    def edit_and_refresh(modulus):
        with Shop(spark, out_dir).revise(out_dir) as revision:
            order_update = make_update_edit(
                sample_by_hash(modulus, "pedido_id"),
                estado=F.lit("enviado"),
                fecha_pedido=moment(date(2025, 1, 2)),
            )
            edit_table(
                revision,
                "pedidos",
                order_update,
                make_delete_edit(sample_by_hash(17, "pedido_id")),
            )
            join_key_update = make_update_edit(
                sample_by_hash(modulus, "item_id"), pedido_id=F.col("pedido_id") + 1
            )
            edit_table(
                revision,
                "items_pedido",
                join_key_update,
                make_delete_edit(sample_by_hash(19, "item_id")),
            )
        report_df = refresh_copies(
            spark, out_dir, out_dir, copies=[copy.name for copy in layouts.JOIN_COPIES]
        )
        sales_df = layouts.aggregate_monthly_sales(Shop(spark, out_dir))
        physical_plan = sales_df._jdf.queryExecution().executedPlan().toString()
        assert re.search(
            rf"{layouts.BUCKETED_LINES}.*Bucketed: true.*out of 3", physical_plan
        )
        assert_same_rows(
            collect_records(sales_df),
            collect_records(layouts.order_join_layout(spark, out_dir)),
        )
        return set(column(report_df, "action"))

    layouts.order_join_layout(spark, odd_dir, out_dir, buckets=3)
    assert [edit_and_refresh(modulus) for modulus in (11, 1, 13)] == [
        {"patched"},
        {"patched"},
        {"built"},
    ]
