"""Check that optimized copies return the same rows as their base tables and read less data, per the scan metrics."""

from datetime import datetime
from decimal import Decimal
from itertools import pairwise
from operator import eq, ge, gt, ne

import pytest

from mostrador import Shop
from mostrador.domain import TODAY
from mostrador.operators.documents import with_specs
from mostrador.operators.hilbert import HILBERT_INDEX, with_hilbert_index
from mostrador.operators.layout import clustered
from mostrador.operators.scans import checkpoint_with_scan_metrics
from mostrador.operators.shredding import SpecSearch, SpecPredicate
from mostrador.operators.validation import IntegrityError
from mostrador.plans.catalog import searches
from mostrador.plans.reports.sales import refresh_hot_products
from mostrador.plans.search import benchmarks, emails, filters, inventory, layouts
from mostrador.plans.statements import get_equivalent_sql
from tests import plain_documents
from tests.helpers import (
    LazyTables,
    assert_same_rows,
    column,
    get_executed_plan,
    query,
    collect_records,
    stored,
    write_multi_file_tables,
)


def compare_rows_read(shop, search):
    """Return the number of rows ``search`` reads with and without the optimized copies, asserting equal results."""
    (tuned_df, tuned_metrics), (baseline_df, baseline_metrics) = (
        checkpoint_with_scan_metrics(search(tables))
        for tables in (shop, shop.without_copies())
    )
    assert_same_rows(collect_records(tuned_df), collect_records(baseline_df))
    return tuned_metrics.rows_read, baseline_metrics.rows_read


def test_scan_metrics_cover_joins_and_subqueries_and_count_reused_scans_once(
    spark, odd_dir
):
    table_names = "pedidos", "clientes", "productos"
    Shop(spark, odd_dir).expose(*table_names)
    order_counts_sql = "(SELECT cliente_id, count(*) AS n FROM pedidos GROUP BY ALL)"
    df = spark.sql(
        f"SELECT a.n + b.n, (SELECT max(stock) FROM productos) FROM clientes JOIN {order_counts_sql} a USING (cliente_id)"
        f" JOIN {order_counts_sql} b USING (cliente_id)"
    )
    assert checkpoint_with_scan_metrics(df)[1][1:] == (
        3,
        sum(len(LazyTables(odd_dir)[name]) for name in table_names),
    )


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 3), (2, 5), (3, 3)])
def test_hilbert_curve_visits_each_cell_once_in_adjacent_steps(spark, dimensions, bits):
    axes = [f"x{dim}" for dim in range(dimensions)]
    cells_df = spark.range(2 ** (dimensions * bits)).selectExpr(
        *(
            f"id >> {dim * bits} & {2**bits - 1} AS {axis}"
            for dim, axis in enumerate(axes)
        )
    )
    path = (
        with_hilbert_index(cells_df.selectExpr("*", "array(*) AS cell"), axes, bits)
        .orderBy(HILBERT_INDEX)
        .collect()
    )
    assert [row[HILBERT_INDEX] for row in path] == list(range(2 ** (dimensions * bits)))
    assert {
        sum(abs(a - b) for a, b in zip(prev.cell, curr.cell))
        for prev, curr in pairwise(path)
    } == {1}


def test_stock_price_layout_skips_row_groups_on_either_or_both_columns(
    spark, make_shop, out_dir
):
    # A third of the products are out of stock, and prices span six orders of magnitude.
    stocks = [None if i % 50 == 1 else i % 3 and i * 7919 % 500 for i in range(20_000)]
    products = [
        dict(producto_id=i, stock=stock, precio=Decimal(i * i) / 100)
        for i, stock in enumerate(stocks)
    ]
    input_dir = make_shop(productos=products)
    inventory.stock_price_layout(spark, input_dir, out_dir)
    assert_same_rows(
        stored(spark, out_dir, inventory.PRODUCTS_BY_STOCK_AND_PRICE.name),
        LazyTables(input_dir)["productos"],
    )

    def get_read_ratio(**ranges):
        tuned_count, baseline_count = compare_rows_read(
            Shop(spark, out_dir),
            lambda shop: inventory.filter_products_by_ranges(shop, **ranges),
        )
        return tuned_count / baseline_count

    assert (
        get_read_ratio(stock=(200, 210)) < 0.25
        and get_read_ratio(price=(100, 500)) < 0.25
    )
    assert (
        get_read_ratio(stock=(490, None)) < 0.25
        and get_read_ratio(stock=(200, 210), price=(None, 500)) < 0.05
    )
    assert get_read_ratio() == 1


def test_recent_sales_layout_prunes_old_months_and_is_invalidated_by_source_changes(
    spark, sample_dir, out_dir
):
    layouts.recent_sales_layout(spark, sample_dir, out_dir)
    shop = Shop(spark, out_dir)
    assert shop[filters.LINES_BY_DATE].count() == shop["items_pedido"].count()
    tuned_count, baseline_count = compare_rows_read(
        shop, lambda tables: filters.get_recent_lines(tables, 30, TODAY)
    )
    assert (
        tuned_count
        == shop[filters.LINES_BY_DATE].filter("fecha_pedido >= '2025-12-01'").count()
        < baseline_count / 5
    )
    expected = query(sample_dir, get_equivalent_sql(refresh_hot_products))
    assert_same_rows(
        collect_records(refresh_hot_products(spark, out_dir, out_dir)), expected
    )
    for table in ("pedidos", "items_pedido"):
        with shop.revise() as revision:
            revision.append(table, shop[table].limit(1))
        assert filters.LINES_BY_DATE not in revision


def test_recent_sales_skip_old_order_files_without_optimized_copy(spark, tmp_path):
    orders = [
        dict(pedido_id=month, fecha_pedido=datetime(2025, month, 15))
        for month in range(1, 13)
    ]
    lines = [dict(item_id=i, pedido_id=i // 100 + 1) for i in range(1200)]
    shop = Shop(
        spark,
        write_multi_file_tables(tmp_path, 100, pedidos=orders, items_pedido=lines),
    )
    recent_df, metrics = checkpoint_with_scan_metrics(
        filters.get_recent_lines(shop, 30, TODAY)
    )
    assert (
        sorted(column(recent_df, "item_id")) == list(range(1100, 1200))
        and metrics.rows_read < 150
    )


def test_email_lookup_is_case_insensitive_and_reads_one_row_group(
    spark, make_shop, out_dir
):
    # Synthetic email addresses.
    addresses = [f"user{i}@example.com" for i in range(9000)] + [
        "ÑU@example.com",
        "ñu@EXAMPLE.com",
        "",
    ]
    input_dir = make_shop(
        clientes=[dict(cliente_id=i, email=email) for i, email in enumerate(addresses)]
    )
    emails.customer_email_layout(spark, input_dir, out_dir)
    shop = Shop(spark, out_dir)
    assert sorted(
        column(emails.find_customers(shop, "Ñu@Example.com"), "cliente_id")
    ) == [9000, 9001]
    for lookup_value in (
        "Ñu@Example.com",
        "",
        ["USER77@example.com", "user77@example.com"],
    ):
        tuned_count, baseline_count = compare_rows_read(
            shop, lambda tables: emails.find_customers(tables, lookup_value)
        )
        assert 0 < tuned_count < baseline_count / 30
    # This address falls within the stored min/max range, so only the Bloom filter can rule it out.
    assert (
        checkpoint_with_scan_metrics(emails.find_customers(shop, "user4x@example.com"))[
            1
        ].rows_read
        == 0
    )
    tuned_count, baseline_count = compare_rows_read(
        shop,
        lambda tables: emails.find_customers(
            tables, spark.sql("SELECT 'User5@example.com'")
        ),
    )
    assert (
        0
        < tuned_count
        < 1.2 * baseline_count / shop.declared(emails.CUSTOMERS_BY_EMAIL.name).shards
    )


def test_benchmarks_report_scan_metrics_and_storage_size_per_layout(
    spark, sample_dir, out_dir
):
    benchmarks.benchmark_counts(spark, sample_dir, out_dir)
    rankings_df = benchmarks.benchmark_rankings(spark, sample_dir, out_dir)
    assert_same_rows(
        collect_records(rankings_df),
        query(sample_dir, get_equivalent_sql(benchmarks.benchmark_rankings)),
    )
    metrics = stored(spark, out_dir, benchmarks.COUNT_READINGS) + stored(
        spark, out_dir, benchmarks.RANKING_READINGS
    )
    rows_read = {
        (row["query_name"], row["layout"]): row["rows_read"] for row in metrics
    }
    assert len(rows_read) == 20 and all(
        row["seconds"] > 0 < row["files_read"] for row in metrics
    )
    for name in (
        "cheapest_active",
        "category_cheapest",
        "recent_sales",
        "price_range",
        "recent_orders",
    ):
        assert 0 < rows_read[name, "tuned"] < 0.8 * rows_read[name, "plain"]
    sizes = stored(spark, out_dir, benchmarks.RANKING_SIZES)
    assert [row["table_name"] for row in sizes] == [
        "productos",
        "pedidos",
        "items_pedido",
    ]
    assert all(0 < row["table_bytes"] / 3 < row["copy_bytes"] for row in sizes)


def test_layouts_with_mismatched_results_are_not_published(spark, odd_dir, out_dir):
    with pytest.raises(IntegrityError, match="disagree"), Shop(spark, odd_dir).revise(
        out_dir
    ) as revision:
        revision.derive(
            layouts.HISTORY_LAYOUTS["customer"].copy,
            revision["pedidos"].limit(5),
            source="pedidos",
        )
        benchmarks.compare_layouts(
            revision,
            {"busiest": benchmarks.RANKING_QUERIES["busiest_customers"]},
            "readings",
        )
    assert Shop(spark, out_dir).version == 0


def test_typed_spec_filter_is_pushed_down_and_skips_raw_json_of_regular_documents(
    spark, sample_dir, out_dir
):
    report_df = searches.catalog_typed_layout(spark, sample_dir, out_dir)
    assert_same_rows(
        collect_records(report_df),
        plain_documents.catalog_typed_layout(LazyTables(sample_dir)),
    )
    shop = Shop(spark, out_dir)
    high_ram_search = {"big": SpecSearch(tests=(SpecPredicate("ram_gb", ge, 32),))}
    copy_df = shop[searches.TYPED_CATALOG].select(*shop["catalogo"].columns)
    assert_same_rows(collect_records(copy_df), LazyTables(sample_dir)["catalogo"])
    tuned_count, baseline_count = compare_rows_read(
        shop, lambda tables: searches.search_specs(tables, high_ram_search)
    )
    assert tuned_count < baseline_count / 2
    typed_scan, json_scan = (
        line
        for line in get_executed_plan(
            searches.search_specs(shop, high_ram_search)
        ).splitlines()
        if "FileScan" in line
    )
    assert (
        "GreaterThanOrEqual(spec_ram_gb,32.0)" in typed_scan
        and "specs#" not in typed_scan
    )
    assert (
        "specs#" in json_scan
        and "irregular" in json_scan.partition("PartitionFilters")[2]
    )


def test_typed_copy_preserves_arrays_mixed_types_and_rare_keys(
    spark, make_shop, out_dir
):
    # Synthetic specs, some intentionally malformed.
    raw_specs = ['{"n":1,"N":"x","a.b":true,"":2}'] * 4 + [
        '{"n":-0.0}',
        '{"n":"64"}',
        '{"n":[0,64,"x"]}',
        '{"n":null}',
    ]
    raw_specs += [
        '{"n":{"n":1},"N":["x"]}',
        '{"n":1,"n":true}',
        '{"rare":7,"n":5}',
        '{"n":1',
        "[]",
        None,
    ]
    input_dir = make_shop(
        catalogo=[
            dict(_id=doc_id, specs=specs) for doc_id, specs in enumerate(raw_specs)
        ]
    )
    report_df = searches.catalog_typed_layout(
        spark, input_dir, out_dir, least_share=Decimal("0.25")
    )
    assert_same_rows(
        collect_records(report_df),
        plain_documents.catalog_typed_layout(LazyTables(input_dir), Decimal("0.25")),
    )
    expected = {
        (SpecPredicate("n", ge, 5),): [6, 10],
        (SpecPredicate("n", eq, 0),): [4, 6],
        (SpecPredicate("n", eq, "64"),): [5],
        (SpecPredicate("n", eq, True),): [9],
        (SpecPredicate("N", ne, "y"),): [0, 1, 2, 3, 8],
        (SpecPredicate("rare", eq, 7), SpecPredicate("n", gt, 1)): [10],
        (SpecPredicate("a.b", eq, True), SpecPredicate("", eq, 2)): [0, 1, 2, 3],
    }
    searches_by_name = {
        str(predicates): SpecSearch(tests=predicates) for predicates in expected
    }
    for shop in (Shop(spark, input_dir), Shop(spark, out_dir)):
        hits = sorted(
            searches.search_specs(shop, searches_by_name)
            .select("search_name", "_id")
            .collect()
        )
        assert hits == sorted(
            (str(predicates), doc_id)
            for predicates, doc_ids in expected.items()
            for doc_id in doc_ids
        )


def test_documents_are_sorted_before_typed_columns_are_added(
    spark, make_shop, out_dir, monkeypatch
):
    shuffled_columns = []
    monkeypatch.setattr(
        searches,
        "clustered",
        lambda df, *args: shuffled_columns.extend(df.columns) or clustered(df, *args),
    )
    # Synthetic specs, one intentionally malformed.
    documents = [(4, '{"n":1,"s":""}')] * 2 + [
        (None, '{"z":[1],"s":null,"n":"1"}'),
        (3, None),
        (2, '{"n":'),
    ]
    documents += [(1, '{"n":2,"s":"y","rare":true}')]
    input_dir = make_shop(
        catalogo=[dict(_id=doc_id, specs=specs) for doc_id, specs in documents]
    )
    searches.catalog_typed_layout(spark, input_dir, out_dir, least_share=Decimal("0.5"))
    copy_df = Shop(spark, out_dir)[searches.TYPED_CATALOG]
    added_columns = [
        "spec_n",
        "spec_s",
        "other_keys",
        "odd_spec_n",
        "odd_spec_s",
        "irregular",
    ]
    assert copy_df.columns[-6:] == added_columns
    assert sorted(
        copy_df.select("_id", *added_columns).collect(), key=lambda row: row["_id"] or 0
    ) == [
        (None, None, None, ["n", "z"], True, False, True),
        (1, 2.0, "y", ["rare"], False, False, True),
        (2, None, None, [], False, False, False),
        (3, None, None, [], False, False, False),
        *[(4, 1.0, "", [], False, False, False)] * 2,
    ]
    assert [name for name in shuffled_columns if name in added_columns] == [
        "other_keys",
        "irregular",
    ]


def test_typed_layout_parses_specs_once_and_detects_data_loss(
    spark, make_shop, out_dir, monkeypatch
):
    parse_calls = []
    monkeypatch.setattr(
        searches, "with_specs", lambda df: parse_calls.append(df) or with_specs(df)
    )
    monkeypatch.setattr(
        searches, "clustered", lambda df, *args: clustered(df.filter("_id != 1"), *args)
    )
    # Synthetic documents; the patched clustering step drops the first one from the copy.
    input_dir = make_shop(
        catalogo=[
            dict(_id=1, specs='{"ports":["USB-C"]}'),
            dict(_id=2, specs='{"n":1}'),
            dict(_id=3),
        ]
    )
    with pytest.raises(IntegrityError, match="answer a search differently"):
        searches.catalog_typed_layout(spark, input_dir, out_dir)
    assert Shop(spark, out_dir).version == 0
    assert len(parse_calls) == 1


@pytest.mark.parametrize(
    "job",
    [
        inventory.stock_price_layout,
        searches.catalog_typed_layout,
        benchmarks.benchmark_rankings,
        emails.customer_email_layout,
        layouts.product_id_layout,
    ],
)
def test_empty_tables_produce_empty_copies(spark, make_shop, job):
    assert job(spark, make_shop()).collect() == []
