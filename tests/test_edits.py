"""Test that updates, deletes and upserts write only the affected data and reuse all other files."""

import random
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from mostrador import Shop
from mostrador.operators.edits import (
    make_delete_edit,
    make_delete_keys_edit,
    edit_table,
    restocking,
    make_update_edit,
)
from mostrador.operators.joins import broadcast_if_small
from mostrador.operators.scans import checkpoint_with_scan_metrics
from mostrador.operators.segments import upsert
from mostrador.plans.catalog.changes import (
    catalog_apply_changes,
    catalog_set_backlit,
    catalog_sync,
)
from mostrador.plans.legacy.merging import upsert_legacy_products
from mostrador.plans.maintenance import housekeeping
from mostrador.plans.maintenance.compaction import compact_tables
from mostrador.plans.requests import deletions, lines
from mostrador.sources.tables import Table
from tests import odd_shop
from tests.helpers import (
    LazyTables,
    assert_same_rows,
    column,
    list_data_files,
    collect_records,
    count_rows_written,
    settings,
    stored,
    write_file,
    write_multi_file_tables,
)


@pytest.fixture(scope="module")
def filed_dir(tmp_path_factory):
    """Write a shop with ten files of ten rows per data table, in a directory whose name requires URI escaping."""
    ids = range(100)
    old_date = datetime(2020, 1, 1)
    recent_date = datetime(2025, 12, 31)
    return write_multi_file_tables(
        tmp_path_factory.mktemp("filed") / "la tienda 100% ñ",
        10,
        clientes=[dict(cliente_id=i) for i in ids],
        direcciones=[dict(direccion_id=i, cliente_id=99 - i) for i in ids],
        pedidos=[
            dict(
                pedido_id=i,
                cliente_id=i % 50,
                estado="entregado",
                fecha_pedido=old_date if i < 15 else recent_date,
            )
            for i in ids
        ],
        items_pedido=[
            dict(item_id=i, pedido_id=i // 2 * 2, subtotal=Decimal(1)) for i in ids
        ],
        productos=[dict(producto_id=i, stock=i % 45, activo=i > 0) for i in ids],
        solicitudes=[
            dict(solicitud_id=1, tipo="borrar_cliente", cliente_id=22),
            dict(solicitud_id=2, tipo="borrar_pedido", pedido_id=38),
        ],
    )


def get_replaced_file_first_rows(spark, data_dir, out_dir):
    """Return, per table, the starting row offset of each file that the new version no longer references."""
    before = Shop(spark, data_dir)
    after = Shop(spark, out_dir)
    replaced_files = {
        name: set(before[name].inputFiles()) - set(after[name].inputFiles())
        for name in before
    }
    return {
        name: sorted(int(Path(file).stem) for file in files)
        for name, files in replaced_files.items()
        if files
    }


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_customer_erasure_rewrites_only_affected_files(
    spark, filed_dir, out_dir, threshold
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert deletions.erase_customers(spark, filed_dir, out_dir).collect() == [
            (22, True, 2, 4, 1)
        ]
    deleted_ids_by_table = dict(
        clientes=[22], direcciones=[77], pedidos=[22, 72], items_pedido=[22, 23, 72, 73]
    )
    expected_files = {
        name: sorted({row_id // 10 * 10 for row_id in row_ids})
        for name, row_ids in deleted_ids_by_table.items()
    }
    assert get_replaced_file_first_rows(spark, filed_dir, out_dir) == expected_files
    for name, deleted_ids in deleted_ids_by_table.items():
        expected = [
            row
            for index, row in enumerate(LazyTables(filed_dir)[name])
            if index not in deleted_ids
        ]
        assert_same_rows(stored(spark, out_dir, name), expected)
        assert count_rows_written(out_dir, 1, name) == 10 * len(
            expected_files[name]
        ) - len(deleted_ids)


@pytest.mark.parametrize(
    ("job", "files"),
    [
        (deletions.delete_orders_cascade, dict(pedidos=[30], items_pedido=[30])),
        (
            housekeeping.archive_delivered_orders,
            dict(pedidos=[0, 10], items_pedido=[0, 10]),
        ),
        (housekeeping.deactivate_sold_out, dict(productos=[40, 90])),
    ],
)
def test_job_rewrites_only_affected_files_and_is_idempotent(
    spark, filed_dir, out_dir, job, files
):
    job(spark, filed_dir, out_dir)
    assert get_replaced_file_first_rows(spark, filed_dir, out_dir) == files
    job(spark, out_dir, out_dir)
    assert count_rows_written(out_dir, 2) == 0
    assert all(
        Shop(spark, out_dir, 1).paths(name) == Shop(spark, out_dir, 2).paths(name)
        for name in files
    )


@pytest.mark.parametrize(
    "job",
    [
        deletions.erase_customers,
        deletions.delete_orders_cascade,
        housekeeping.archive_delivered_orders,
        housekeeping.deactivate_sold_out,
        lines.remove_order_items,
        catalog_set_backlit,
        catalog_apply_changes,
        catalog_sync,
        upsert_legacy_products,
    ],
    ids=lambda job: job.__name__,
)
def test_multi_file_and_single_file_inputs_produce_same_tables(
    spark, odd_dir, tmp_path, job
):
    multi_file_dir = write_multi_file_tables(
        tmp_path / "many",
        25,
        **{name: LazyTables(odd_dir)[name] for name in odd_shop.TABLE_NAMES},
    )
    output_dirs = {
        data_dir: str(tmp_path / f"out{index}")
        for index, data_dir in enumerate([odd_dir, multi_file_dir])
    }
    assert_same_rows(
        *(
            collect_records(job(spark, data_dir, output_dir))
            for data_dir, output_dir in output_dirs.items()
        )
    )
    single_file_shop, multi_file_shop = (
        Shop(spark, output_dir) for output_dir in output_dirs.values()
    )
    for name in (
        name
        for name in single_file_shop
        if single_file_shop.paths(name)[-1].startswith(single_file_shop.folder.uri)
    ):
        assert multi_file_shop[name].dtypes == single_file_shop[name].dtypes
        assert_same_rows(
            collect_records(multi_file_shop[name]),
            collect_records(single_file_shop[name]),
        )


def test_edit_prunes_files_outside_key_range(spark, filed_dir):
    keys_df = broadcast_if_small(
        spark.sql("SELECT explode(array(38L, NULL, 42L)) AS pedido_id")
    )
    matched_df, scan_metrics = checkpoint_with_scan_metrics(
        make_delete_keys_edit(keys_df, "pedido_id").reached(
            Shop(spark, filed_dir)["items_pedido"]
        )
    )
    assert (matched_df.count(), scan_metrics.rows_read) == (4, 20)


def test_retained_files_are_readable_and_editable_after_type_widening(
    spark, filed_dir, out_dir
):
    with Shop(spark, filed_dir).revise(out_dir) as revision:
        edit_table(
            revision,
            "productos",
            restocking(spark.sql("SELECT 1L AS producto_id"), F.lit(2**40)),
        )
        edit_table(
            revision,
            "productos",
            make_delete_edit(F.col("stock") == 44),
            make_update_edit(F.col("stock") == 2, stock=F.lit(-1)),
        )
    products_df = Shop(spark, out_dir)["productos"]
    assert products_df.count() == 98 and column(
        products_df.filter("stock > 5000000000"), "stock"
    ) == [2**40 + 1]
    assert sorted(column(products_df.filter("stock = -1"), "producto_id")) == [
        2,
        47,
        92,
    ]
    assert get_replaced_file_first_rows(spark, filed_dir, out_dir) == dict(
        productos=[0, 40, 80, 90]
    )


def test_incompatible_type_change_or_partitioned_source_forces_full_rewrite(
    spark, filed_dir, tmp_path, out_dir
):
    with Shop(spark, filed_dir).revise(out_dir) as revision:
        edit_table(
            revision,
            "productos",
            make_update_edit(F.col("producto_id") == 1, producto_id=F.lit(0.5)),
        )
    assert sorted(column(Shop(spark, out_dir)["productos"], "producto_id"))[:3] == [
        0,
        0.5,
        2,
    ]

    Shop(spark, filed_dir)["productos"].write.partitionBy("activo").parquet(
        f"{tmp_path}/productos.parquet"
    )
    with Shop(spark, str(tmp_path)).revise() as revision:
        edit_table(revision, "productos", make_delete_edit(F.col("producto_id") == 1))
    assert dict(revision["productos"].groupBy("activo").count().collect()) == {
        True: 98,
        False: 1,
    }


def test_edit_matching_no_rows_preserves_derived_copies(spark, filed_dir, out_dir):
    with Shop(spark, filed_dir).revise(out_dir) as revision:
        revision.derive("copy", revision["productos"], source="productos")
    initial_files = list_data_files(out_dir)
    for id_to_delete, expect_copy in ((-1, True), (1, False)):
        with Shop(spark, out_dir).revise(out_dir) as revision:
            edit_table(
                revision,
                "productos",
                make_delete_edit(F.col("producto_id") == id_to_delete),
            )
        assert (
            ("copy" in Shop(spark, out_dir))
            == (list_data_files(out_dir) == initial_files)
            == expect_copy
        )


def test_compaction_rewrites_only_poorly_sized_files_and_reduces_write_amplification(
    spark, tmp_path
):
    rows = [dict(item_id=i, pedido_id=i % 50 if i >= 100 else -1) for i in range(1000)]
    for start, end in ((0, 100), (100, 990), (990, 995), (995, 1000), (1000, 1000)):
        write_file(
            f"{tmp_path}/items_pedido.parquet/{start}.parquet",
            "items_pedido",
            rows[start:end],
        )
    data_dir = str(tmp_path)
    for expected in ((5, 4, 10, 1000), (10, 0, 10, 1000)):
        report_df = compact_tables(
            spark, data_dir, data_dir, tables=["items_pedido"], rows_per_file=100
        )
        assert report_df.first()[1:5] == expected
    assert_same_rows(
        stored(spark, data_dir, "items_pedido"), LazyTables(data_dir)["items_pedido"]
    )
    with Shop(spark, data_dir).revise(data_dir) as revision:
        edit_table(revision, "items_pedido", make_delete_edit(F.col("pedido_id") == 7))
    assert count_rows_written(data_dir, revision.version) < 200


def test_upsert_updates_and_inserts_rows_including_nulls(spark, out_dir):
    for rows in ([(1, "a"), (2, "b")], [], [(2, None), (3, "c")]):
        with Shop(spark, out_dir).revise(out_dir) as revision:
            upsert(
                revision,
                "rows",
                spark.createDataFrame(rows, "id long, name string"),
                Table({}, segment_key="id"),
            )
    assert sorted(Shop(spark, out_dir)["rows"].collect()) == [
        (1, "a"),
        (2, None),
        (3, "c"),
    ]


def test_segment_count_and_writes_stay_bounded_across_updates_deletes_and_reinserts(
    spark, out_dir
):
    rng, expected, num_batches = random.Random(0), {}, 14
    for batch in range(num_batches):
        changes = {
            key: [batch] * rng.randrange(3)
            for key in (rng.sample(range(40), 8) if batch else range(2000))
        }
        rows = [(key, value) for key, values in changes.items() for value in values]
        keys_df = spark.createDataFrame(
            [(key,) for key in changes], "id long"
        ).coalesce(1)
        with Shop(spark, out_dir).revise(out_dir) as revision:
            updates_df = spark.createDataFrame(rows, "id long, value long").coalesce(1)
            upsert(revision, "rows", updates_df, Table({}, segment_key="id"), keys_df)
        expected |= changes
        assert len(revision.paths("rows")) <= 4
        if batch % 4 == 1:
            expected_rows = [
                dict(id=key, value=value)
                for key, values in expected.items()
                for value in values
            ]
            assert_same_rows(stored(spark, out_dir, "rows"), expected_rows)
    assert revision.paths("rows")[0] == Shop(spark, out_dir, 1).paths("rows")[0]
    assert (
        sum(
            count_rows_written(out_dir, version, "rows")
            for version in range(2, num_batches + 1)
        )
        < 4 * 8 * num_batches
    )
