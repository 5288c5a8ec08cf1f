"""Test that key-range pruning reads only the files containing the requested keys, even when the keys are sparse."""

import random
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from mostrador import Shop
from mostrador.operators.edits import make_delete_keys_edit
from mostrador.operators.key_ranges import MAX_GAPS, filter_by_keys
from mostrador.operators.scans import checkpoint_with_scan_metrics
from mostrador.streaming import requests, rollups
from tests.helpers import column, write_file, write_multi_file_tables


def corrupt_data_pages(path):
    """Corrupt a test Parquet file's data pages but keep its footer, so pruning succeeds and reading fails."""
    data = path.read_bytes()
    footer_size = pq.read_metadata(path).serialized_size + 8
    path.write_bytes(
        data[:4] + b"\xff" * (len(data) - footer_size - 4) + data[-footer_size:]
    )


@pytest.mark.parametrize(
    "keys",
    [
        [],
        [None],
        [7, 7],
        [-(2**63), None, 5, 5, 2**63 - 1],
        random.Random(0).sample(range(3000), 20 * MAX_GAPS),
        ["b", "ñ", "", None],
    ],
    ids=lambda keys: str(keys[:5]),
)
def test_filter_by_keys_returns_all_matching_rows(spark, small_tasks, keys):
    has_string_keys = any(isinstance(key, str) for key in keys)
    values = (
        ["", "a", "b", "z", "ñ", "😀", None]
        if has_string_keys
        else [*range(3000), 5, None, -(2**63), 2**63 - 1]
    )
    schema = "key string" if has_string_keys else "key long"
    table_df, keys_df = (
        spark.createDataFrame([(key,) for key in rows], schema)
        for rows in (values, keys)
    )
    expected = [value for value in values if value in keys and value is not None]
    assert sorted(column(filter_by_keys(table_df, keys_df, "key"), "key")) == sorted(
        expected
    )


def test_edit_with_sparse_keys_scans_only_matching_files(spark, tmp_path):
    orders_df = Shop(
        spark,
        write_multi_file_tables(
            tmp_path,
            100,
            pedidos=[dict(pedido_id=order_id) for order_id in range(3000)],
        ),
    )["pedidos"]
    keys = [3, 1500, *range(2900, 3000, 2)]
    edit = make_delete_keys_edit(
        spark.createDataFrame([(key,) for key in keys], "pedido_id long"), "pedido_id"
    )
    matched_df, scan_metrics = checkpoint_with_scan_metrics(edit.reached(orders_df))
    assert (
        sorted(column(matched_df, "pedido_id")) == keys
        and scan_metrics.rows_read == 300
    )


@pytest.mark.parametrize(
    ("job", "kind", "counter"),
    [
        (requests.stream_order_audit, "editar_pedido", "applied"),
        (requests.stream_stock_levels, "insertar_item", "accepted"),
        (rollups.stream_category_sales, None, "ingresos"),
    ],
)
def test_micro_batch_prunes_files_between_recent_orders_and_old_outlier(
    spark, tmp_path, job, kind, counter
):
    event_time = datetime(2026, 1, 2)
    amount = Decimal(1)
    data_dir = write_multi_file_tables(
        tmp_path,
        100,
        pedidos=[
            dict(
                pedido_id=order_id,
                fecha_pedido=event_time,
                estado="pendiente",
                total=amount,
            )
            for order_id in range(1000)
        ],
        productos=[dict(producto_id=1, categoria_id=1, stock=9)],
        categorias=[dict(categoria_id=1, nombre="Cables")],
    )
    for path in sorted(Path(data_dir, "pedidos.parquet").iterdir())[1:-1]:
        corrupt_data_pages(path)
    common_fields = dict(
        tipo=kind,
        emitida_en=event_time,
        recibida_en=event_time,
        estado="enviado",
        producto_id=1,
        cantidad=1,
        importe=amount,
    )
    events = [
        dict(
            common_fields,
            solicitud_id=order_id,
            item_id=order_id,
            pedido_id=order_id,
            subtotal=amount,
        )
        for order_id in (5, 970, 980, 999)
    ]
    source_table = "solicitudes" if kind else "items_pedido"
    write_file(f"{data_dir}/{source_table}.parquet", source_table, events)
    result_df = job(spark, data_dir)
    assert sum(column(result_df, counter)) == 4
