"""Test that indexes support arbitrary searches and that optimized table layouts reduce scans and shuffles."""

import re
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from mostrador import Shop
from mostrador.operators.edits import make_delete_edit, edit_table, make_update_edit
from mostrador.operators.scans import checkpoint_with_scan_metrics
from mostrador.plans.maintenance.housekeeping import deactivate_sold_out
from mostrador.plans.search import (
    benchmarks,
    emails,
    filters,
    fulltext,
    indexes,
    layouts,
    listings,
    substring,
)
from mostrador.plans.search.indexes import with_index
from mostrador.plans.search.substring import SubstringSearch
from mostrador.plans.statements import get_equivalent_sql
from tests.helpers import (
    LazyTables,
    assert_same_rows,
    column,
    list_data_files,
    get_executed_plan,
    query,
    collect_records,
    count_rows_written,
    settings,
    get_stage_metrics,
    started_jobs,
    stored,
    write_multi_file_tables,
)


@pytest.fixture(scope="module")
def indexed(spark, odd_dir, tmp_path_factory):
    index_dir = str(tmp_path_factory.mktemp("indexed"))
    substring.with_trigram_index(
        fulltext.with_word_index(Shop(spark, odd_dir), index_dir), index_dir
    )
    return Shop(spark, index_dir)


def has_partition_filter(df, column_name):
    return re.search(rf"PartitionFilters: \[[^\]]*{column_name}", get_executed_plan(df))


@pytest.mark.parametrize(
    "search",
    [
        SubstringSearch("LAPTOP"),
        SubstringSearch("ratón", ignore_case=True),
        SubstringSearch("ΔΟΣ"),
        SubstringSearch("Σ 1"),
        SubstringSearch("😀 1", ("nombre",)),
        SubstringSearch("cosas laptop", ("descripcion",)),
        SubstringSearch("SD"),
        SubstringSearch("cosas"),
    ],
    ids=str,
)
def test_trigram_search_has_no_false_negatives_or_positives(indexed, odd_dir, search):
    normalize_case = str.lower if search.ignore_case else str
    expected = [
        row["producto_id"]
        for row in LazyTables(odd_dir)["productos"]
        if any(
            normalize_case(search.text) in normalize_case(row[name] or "")
            for name in search.columns
        )
    ]
    assert (
        sorted(column(substring.search_substring(indexed, search), "producto_id"))
        == expected
        != []
    )


def test_word_search_prunes_index_shards_by_term(indexed, odd_dir):
    hits_df = fulltext.search_words(indexed, "la COSA de Clase")
    expected = [
        row["producto_id"]
        for row in LazyTables(odd_dir)["productos"]
        if "clases de cosas" in (row["descripcion"] or "")
    ]
    assert sorted(column(hits_df, "producto_id")) == expected
    assert has_partition_filter(hits_df, "shard")
    assert fulltext.search_words(indexed, "de la").isEmpty()


@pytest.mark.parametrize("job", [fulltext.fulltext_search, substring.substring_search])
def test_index_is_rewritten_only_when_indexed_text_changes(
    spark, make_shop, out_dir, job
):
    def search_product_ids(name, stock):
        data_dir = make_shop(
            productos=[dict(producto_id=1, nombre=name, descripcion="", stock=stock)]
        )
        return column(job(spark, data_dir, out_dir), "producto_id")

    assert search_product_ids("laptop", stock=1) == [1]
    files_before = list_data_files(out_dir)
    assert job(spark, out_dir).count() == 1 and Shop(spark, out_dir).version == 1
    assert (
        search_product_ids("laptop", stock=None) == [1]
        and list_data_files(out_dir) == files_before
    )
    assert (
        search_product_ids("tablet", stock=None) == []
        and list_data_files(out_dir) > files_before
    )


def test_updating_non_indexed_columns_reuses_index(spark, odd_dir, out_dir):
    before = fulltext.with_word_index(Shop(spark, odd_dir), out_dir)
    deactivate_sold_out(spark, out_dir, out_dir)
    files_before = list_data_files(out_dir)
    after = fulltext.with_word_index(Shop(spark, out_dir), out_dir)
    assert list_data_files(out_dir) == files_before and after.paths(
        "productos"
    ) != before.paths("productos")
    assert after.paths(fulltext.WORD_INDEX_TABLE) == before.paths(
        fulltext.WORD_INDEX_TABLE
    )


def make_cable_products(count, renamed=()):
    """Build cable products, naming every hundredth "Cable dorado" and the IDs in ``renamed`` "Nueva laptop"."""
    names = {
        product_id: f"Cable <{product_id}>" if product_id % 100 else "Cable dorado"
        for product_id in range(count)
    }
    names |= dict.fromkeys(renamed, "Nueva laptop")
    return [
        dict(producto_id=product_id, _id=product_id, nombre=name, descripcion="")
        for product_id, name in names.items()
    ]


@pytest.mark.parametrize("renamed", [(), (7, 100)], ids=["built", "updated"])
def test_selective_search_scans_few_rows_and_checks_only_candidates(
    spark, make_shop, out_dir, monkeypatch, renamed
):
    sharded_index = replace(substring.TRIGRAM_TEXT_INDEX, basis_shards=16)
    for products in (make_cable_products(3000), make_cable_products(3000, renamed)):
        indexed = with_index(
            Shop(spark, make_shop(productos=products)), sharded_index, out_dir
        )

    class FailOnNonMatchSearch(SubstringSearch):
        def condition(self):
            return F.when(F.col("nombre") == "Cable dorado", True).otherwise(
                F.raise_error("Checked another text.")
            )

    with monkeypatch.context() as patch:
        patch.delattr(type(spark.range(1)), "collect")
        single_hit_df, single_hit_scan = checkpoint_with_scan_metrics(
            substring.search_substring(indexed, SubstringSearch("<42>"))
        )
        multi_hit_df, multi_hit_scan = checkpoint_with_scan_metrics(
            substring.search_substring(indexed, FailOnNonMatchSearch("dorado"))
        )
    assert (
        column(single_hit_df, "producto_id") == [42] and single_hit_scan.rows_read < 50
    )
    assert sorted(column(multi_hit_df, "producto_id")) == sorted(
        set(range(0, 3000, 100)) - set(renamed)
    )
    assert (
        multi_hit_scan.rows_read < 1000
        and single_hit_scan.files_read == 1 + bool(renamed) < multi_hit_scan.files_read
    )


def test_postings_are_written_sorted_without_buffering_exploded_rows(
    spark, make_shop, out_dir
):
    text = "".join(map(chr, range(0x4E00, 0x4E00 + 1002)))
    shop = Shop(
        spark,
        make_shop(
            productos=[
                dict(producto_id=product_id, nombre=text) for product_id in range(8000)
            ]
        ),
    )
    # Spark allocates memory in large pages, so per-posting usage is measurable only in a task with many postings.
    single_task_conf = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "64m"}
    with settings(spark, single_task_conf), started_jobs(spark) as job_ids:
        substring.with_trigram_index(shop, out_dir)
    write_stage = max(
        get_stage_metrics(spark, job_ids), key=lambda stage: stage.outputRecords()
    )
    assert write_stage.outputRecords() == 8000 * 1000
    assert (
        write_stage.peakExecutionMemory() + write_stage.memoryBytesSpilled()
        < 40 * write_stage.outputRecords()
    )
    index_files = [
        path
        for path in list_data_files(out_dir)
        if substring.TRIGRAM_INDEX in str(path)
    ]
    token_tables = [pq.read_table(path, columns=["token"]) for path in index_files]
    assert token_tables and all(
        table == table.sort_by("token") for table in token_tables
    )
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def test_planning_word_search_triggers_no_spark_jobs(indexed):
    with started_jobs(indexed.spark) as job_ids:
        fulltext.search_words(indexed, "teclados inalámbricos")
    assert not job_ids


def test_updated_index_matches_full_rebuild_from_catalog(
    spark, odd_dir, make_shop, out_dir
):
    report = collect_records(fulltext.update_search_index(spark, odd_dir, out_dir))
    catalog_products = [
        dict(row, producto_id=row["_id"], precio=None)
        for row in LazyTables(odd_dir)["catalogo"]
    ]
    rebuilt = fulltext.with_word_index(
        Shop(spark, make_shop(productos=catalog_products))
    )
    assert_same_rows(
        stored(spark, out_dir, fulltext.CATALOG_WORD_INDEX_TABLE),
        collect_records(rebuilt[fulltext.WORD_INDEX_TABLE]),
    )
    files_before = list_data_files(out_dir)
    assert_same_rows(
        collect_records(fulltext.update_search_index(spark, odd_dir, out_dir)), report
    )
    assert list_data_files(out_dir) == files_before


def test_incremental_update_writes_only_postings_of_changed_documents(spark, make_shop):
    data_dir = make_shop(
        productos=make_cable_products(2000),
        catalogo=make_cable_products(1999, renamed=range(1, 11)),
    )
    report = {
        row.term: row[1:]
        for row in fulltext.update_search_index(spark, data_dir, data_dir).collect()
    }
    assert (report["laptop"], report["cabl"], report["1999"]) == (
        (10, 0, 10),
        (0, 11, 1989),
        (0, 1, 0),
    )
    assert (
        count_rows_written(data_dir, 2, fulltext.CATALOG_WORD_INDEX_TABLE) == 20
        and count_rows_written(data_dir, 2) < 60
    )


@pytest.mark.parametrize(
    "index",
    [fulltext.PRODUCT_WORD_INDEX, substring.TRIGRAM_TEXT_INDEX],
    ids=lambda index: index.name,
)
def test_successive_incremental_updates_match_full_rebuild(
    spark, make_shop, out_dir, index
):
    for count, renamed in (
        (900, ()),
        (890, range(30)),
        (890, range(2, 31)),
        (895, range(2, 31)),
    ):
        shop = Shop(spark, make_shop(productos=make_cable_products(count, renamed)))
        updated = with_index(shop, index, out_dir)
    rebuilt = with_index(shop, index, None)
    assert updated.paths(index.name)[0] == Shop(spark, out_dir, 1).paths(index.name)[0]
    for table in (index.name, index.basis):
        assert_same_rows(stored(spark, out_dir, table), collect_records(rebuilt[table]))


@pytest.mark.parametrize(
    "index",
    [fulltext.PRODUCT_WORD_INDEX, substring.TRIGRAM_TEXT_INDEX],
    ids=lambda index: index.name,
)
@pytest.mark.parametrize(("retired", "texts_read"), [(False, 200), (True, 2000)])
def test_incremental_update_scans_only_changed_files(
    spark, tmp_path, monkeypatch, index, retired, texts_read
):
    data_dir = write_multi_file_tables(
        tmp_path, 100, productos=make_cable_products(2000)
    )
    key = F.col("producto_id")
    with with_index(Shop(spark, data_dir), index, data_dir).revise(
        data_dir
    ) as revision:
        edit_table(
            revision,
            "productos",
            make_update_edit(key == 150, nombre=F.lit("Nueva laptop")),
            make_delete_edit(key == 1777),
        )
        revision.append(
            "productos",
            spark.sql(
                "SELECT -1L AS producto_id, 'Otra laptop' AS nombre, '' AS descripcion"
            ),
        )
    if retired:
        (tmp_path / "productos.parquet" / "0001700.parquet").unlink()

    scanned_row_counts = []
    original_differences = indexes.differences

    def spy_differences(old_df, new_df, key):
        scanned_row_counts.append(checkpoint_with_scan_metrics(new_df)[1].rows_read)
        return original_differences(old_df, new_df, key)

    monkeypatch.setattr(indexes, "differences", spy_differences)
    updated = with_index(Shop(spark, data_dir), index, data_dir)
    assert scanned_row_counts == [texts_read]
    rebuilt = with_index(Shop(spark, data_dir), index, None, rebuild=True)
    for table in (index.name, index.basis):
        assert_same_rows(
            collect_records(updated[table]), collect_records(rebuilt[table])
        )


def test_word_search_fetches_hits_from_product_id_layout(spark, make_shop, out_dir):
    layouts.product_id_layout(
        spark, make_shop(productos=make_cable_products(3000, renamed=[5, 6])), out_dir
    )
    hits_df = fulltext.fulltext_search(spark, out_dir, out_dir, searches=["laptops"])
    assert (
        sorted(column(hits_df, "producto_id")) == [5, 6]
        and checkpoint_with_scan_metrics(hits_df)[1].rows_read < 300
    )


def test_optimized_copies_are_complete_and_support_pruning_and_pushdown(
    spark, odd_dir, out_dir
):
    benchmarks.benchmark_counts(spark, odd_dir, out_dir)
    for table, copy in layouts.FILTER_COPY_BY_SOURCE.items():
        assert_same_rows(
            stored(spark, out_dir, copy),
            LazyTables(odd_dir)[table],
            ignore=[filters.MONTH],
        )
    shop = Shop(spark, out_dir)
    filtered_dfs = {
        name: apply_filter(shop[layouts.FILTER_COPY_BY_SOURCE[table]])
        for name, (table, apply_filter) in filters.STANDARD_FILTERS.items()
    }
    assert has_partition_filter(filtered_dfs["category_stock"], "categoria_id")
    assert has_partition_filter(filtered_dfs["recent_orders"], filters.MONTH)
    assert "GreaterThanOrEqual(precio,100" in get_executed_plan(
        filtered_dfs["price_range"]
    )
    assert len(stored(spark, out_dir, "benchmark_timings")) == 12


def test_bucketed_join_avoids_shuffle_even_with_empty_spark_catalog(
    spark, odd_dir, out_dir
):
    expected = collect_records(
        layouts.order_join_layout(spark, odd_dir, out_dir, buckets=4)
    )
    for table in spark.catalog.listTables(
        pattern=f"{layouts.BUCKETED_ORDERS}*|{layouts.BUCKETED_LINES}*"
    ):
        spark.sql(f"DROP TABLE {table.name}")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        report_df = layouts.aggregate_monthly_sales(Shop(spark, out_dir))
        plan = get_executed_plan(report_df)
    assert_same_rows(collect_records(report_df), expected)
    assert "SortMergeJoin" in plan
    assert "hashpartitioning(pedido_id" not in plan


def test_skewed_order_is_written_to_overflow_without_changing_report(
    spark, odd_dir, out_dir, small_tasks
):
    report_df = layouts.order_join_layout(spark, odd_dir, out_dir, buckets=4)
    assert_same_rows(
        collect_records(report_df),
        query(odd_dir, get_equivalent_sql(layouts.order_join_layout)),
    )
    assert_same_rows(
        stored(spark, out_dir, layouts.BUCKETED_LINES),
        LazyTables(odd_dir)["items_pedido"],
    )
    bucketed_df, overflow_df = Shop(spark, out_dir).buckets_and_overflow(
        layouts.BUCKETED_LINES
    )
    assert (
        set(column(overflow_df, "pedido_id")) == {1}
        and bucketed_df.filter("pedido_id = 1").isEmpty()
    )


def test_history_layouts_are_complete_split_hot_keys_and_prune_partitions(
    spark, odd_dir, out_dir, small_tasks
):
    layouts.customer_product_layout(spark, odd_dir, out_dir)
    for layout in layouts.HISTORY_LAYOUTS.values():
        rows, hot_key_df = LazyTables(odd_dir)[layout.table], layout.of(
            Shop(spark, out_dir), 1
        )
        assert_same_rows(stored(spark, out_dir, layout.copy), rows, ignore=["shard"])
        assert_same_rows(
            collect_records(hot_key_df), [row for row in rows if row[layout.key] == 1]
        )
        assert (
            has_partition_filter(hot_key_df, "shard")
            and hot_key_df.selectExpr("input_file_name()").distinct().count() > 1
        )


def test_listings_are_sorted_by_price(spark, odd_dir):
    job = listings.products_in_price_range
    assert collect_records(job(spark, odd_dir)) == query(
        odd_dir, get_equivalent_sql(job)
    )


def test_customer_email_lookup_is_case_insensitive(spark, odd_dir):
    matches_df = emails.customers_by_email(
        spark, odd_dir, emails=["Buyer1@Example.com"]
    )
    assert sorted(column(matches_df, "email")) == [
        "BUYER1@example.com",
        "buyer1@example.com",
    ]
    assert_same_rows(
        collect_records(
            emails.find_customers(Shop(spark, odd_dir), "Buyer1@Example.com")
        ),
        collect_records(matches_df),
    )


def test_modifying_table_invalidates_only_its_indexes(indexed, out_dir):
    with indexed.revise(out_dir) as revision:
        revision.replace("categorias", indexed["categorias"])
        assert fulltext.WORD_INDEX_TABLE in revision
        revision.append("productos", indexed["productos"].limit(1))
    assert {fulltext.WORD_INDEX_TABLE, substring.TRIGRAM_INDEX}.isdisjoint(
        Shop(indexed.spark, out_dir)
    )
