"""Tests for reading and publishing shop versions."""

from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from mostrador import Shop
from mostrador.session import resolve_output_dir, get_shared_dir
from tests.helpers import LazyTables, assert_same_rows, column, settings, stored


def test_published_version_includes_changed_and_unchanged_tables(
    spark, odd_dir, out_dir
):
    shop = Shop(spark, odd_dir)
    with shop.revise(out_dir) as revision:
        revision.replace("categorias", shop["categorias"].filter("categoria_id = 1"))
    published = Shop(spark, out_dir)
    assert column(published["categorias"], "nombre") == ["Laptops"]
    assert set(published) == set(shop)
    assert published.paths("pedidos") == shop.paths("pedidos")
    assert published.declared("categorias") == shop.declared("categorias")


def test_failed_write_publishes_nothing_and_keeps_previous_version(
    spark, odd_dir, out_dir
):
    shop = Shop(spark, odd_dir)
    with shop.revise(out_dir) as revision:
        revision.replace("numbers", spark.range(3))
    with pytest.raises(Exception, match="halfway"), shop.revise(out_dir) as revision:
        revision.replace("numbers", spark.range(5))
        revision.replace(
            "broken", spark.range(1).filter(F.raise_error(F.lit("halfway")).isNull())
        )
    published = Shop(spark, out_dir)
    assert (published.version, published["numbers"].count(), "broken" in published) == (
        1,
        3,
        False,
    )


def test_jobs_sharing_output_dir_preserve_each_others_results(spark, odd_dir, out_dir):
    shop = Shop(spark, odd_dir)
    with shop.revise(out_dir) as revision:
        revision.replace("clientes", shop["clientes"].limit(1))
        revision.drop("catalogo")
        revision.derive("copy", shop["pedidos"], source="pedidos")
        revision.notes["mine"] = 1
    for _ in range(2):
        with shop.revise(out_dir) as revision:
            revision.append("numbers", spark.range(3))
    published = Shop(spark, out_dir)
    assert set(published) == set(shop) - {"catalogo"} | {"copy", "numbers"}
    assert (
        published["clientes"].count(),
        published["numbers"].count(),
        published.notes,
    ) == (1, 3, {"mine": 1})

    with pytest.raises(
        FileExistsError, match="Another job published clientes"
    ), shop.revise(out_dir) as revision:
        revision.replace("clientes", shop["clientes"])
    assert Shop(spark, out_dir).version == 3


def test_earlier_versions_remain_readable(spark, out_dir):
    for row_count in (1, 2):
        with Shop(spark, out_dir).revise(out_dir) as revision:
            revision.replace("numbers", spark.range(row_count))
    with Shop(spark, out_dir).revise(out_dir) as revision:
        revision.drop("numbers")
    assert [Shop(spark, out_dir, version)["numbers"].count() for version in (1, 2)] == [
        1,
        2,
    ]
    with pytest.raises(KeyError, match="no table numbers"):
        Shop(spark, out_dir)["numbers"]


def test_in_place_publish_from_stale_version_fails(spark, out_dir):
    stale_shop = Shop(spark, out_dir)
    with Shop(spark, out_dir).revise(out_dir) as revision:
        revision.notes["winner"] = "first"
    with pytest.raises(FileExistsError), stale_shop.revise(out_dir) as revision:
        revision.notes["winner"] = "second"
    assert Shop(spark, out_dir).notes == {"winner": "first"}


def test_append_fills_defaults_and_widens_decimals(spark, odd_dir, out_dir):
    item = dict(
        item_id=0,
        pedido_id=1,
        producto_id=1,
        cantidad=2_000_000_000,
        precio_unitario=Decimal("99999999.99"),
    )
    schema = "item_id long, pedido_id long, producto_id long, cantidad int, precio_unitario decimal(10,2)"
    with Shop(spark, odd_dir).revise(out_dir) as revision:
        revision.append("items_pedido", spark.createDataFrame([item], schema))
    expected = [
        *LazyTables(odd_dir)["items_pedido"],
        dict(item, subtotal=Decimal("199999999980000000.00")),
    ]
    assert_same_rows(stored(spark, out_dir, "items_pedido"), expected)


def test_output_dir_defaults_to_shared_dir(spark):
    get_shared_dir(spark)
    with settings(
        spark,
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            "spark.checkpoint.dir": "hdfs://shared/",
        },
    ):
        assert resolve_output_dir(spark, None).startswith("hdfs://shared/output-")


def test_cluster_never_falls_back_to_local_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
