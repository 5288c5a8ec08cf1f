"""Test the SQL views and functions, the materialized report, and the accuracy of approximate aggregations."""

from bisect import bisect_left, bisect_right
from datetime import date
from decimal import Decimal

import pytest

from mostrador.plans.legacy.profiling import approx_legacy_cardinality
from mostrador.plans.reports import customers, estimates, orders, products, sales
from mostrador.plans.reports.sql_access import register_sql
from mostrador.plans.statements import get_equivalent_sql
from tests.helpers import (
    LazyTables,
    assert_same_rows,
    query,
    collect_records,
    started_jobs,
    stored,
)
from tests.plain_documents import group_by


@pytest.fixture(scope="module")
def sql(spark, odd_dir):
    session = spark.newSession()
    register_sql(session, odd_dir)
    return lambda statement: collect_records(session.sql(statement))


@pytest.mark.parametrize(
    ("statement", "job"),
    [
        ("SELECT * FROM v_clientes_stats", customers.customer_stats),
        ("SELECT * FROM v_ingresos_por_categoria", sales.category_sales),
        (
            "SELECT * EXCEPT (resumen), resumen_pedido(pedido_id) AS resumen FROM v_resumen_pedidos",
            orders.order_summaries,
        ),
        (
            """SELECT *, 'disponible' AS availability FROM v_productos_disponibles
               UNION ALL SELECT *, 'agotado' FROM v_productos_agotados""",
            products.product_availability,
        ),
        (
            """SELECT cliente_id, nombre, total_pedidos_cliente(cliente_id) AS total_pedidos,
                   gasto_total_cliente(cliente_id) AS total_gastado, clasificar_cliente(cliente_id) AS segmento,
                   dias_desde_registro(cliente_id) AS dias_desde_registro
               FROM clientes""",
            customers.customer_segments,
        ),
        (
            """SELECT producto_id, nombre, nombre_categoria(categoria_id) AS categoria, precio AS precio_original,
                   precio_con_descuento(precio, 15) AS precio_con_descuento
               FROM productos WHERE activo""",
            products.discounted_prices,
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_views_and_functions_match_reports(sql, odd_dir, statement, job):
    assert_same_rows(sql(statement), query(odd_dir, get_equivalent_sql(job)))


@pytest.mark.parametrize(
    ("function", "job", "date_column"),
    [
        ("pedidos_activos_cliente", orders.open_orders_by_customer, "fecha"),
        ("reporte_cliente", orders.order_product_lists, "fecha_pedido"),
    ],
)
def test_table_functions_filter_by_customer_and_sort_newest_first(
    sql, odd_dir, function, job, date_column
):
    order_by_clause = f"ORDER BY {date_column} DESC NULLS LAST, pedido_id DESC"
    expected = query(
        odd_dir,
        f"FROM ({get_equivalent_sql(job)}) WHERE cliente_id = 1 {order_by_clause}",
    )
    assert sql(f"SELECT * FROM {function}(1)") == expected


def test_register_sql_triggers_no_spark_jobs(spark, odd_dir):
    with started_jobs(spark) as registration_job_ids:
        register_sql(session := spark.newSession(), odd_dir)
    with started_jobs(spark) as query_job_ids:
        session.table("v_pedido_detalle").collect()
    assert not registration_job_ids and query_job_ids


def test_stock_check_by_id(sql):
    values_clause = "VALUES (1, 150), (1, 151), (777, 152) AS asked (product, wanted)"
    rows = sql(
        f"SELECT wanted, stock_suficiente(product, wanted) AS enough FROM {values_clause} ORDER BY wanted"
    )
    assert [row["enough"] for row in rows] == [True, False, None]


def test_out_of_range_discount_raises_in_sql(sql):
    with pytest.raises(Exception, match="between 0 and 100"):
        sql("SELECT precio_con_descuento(10, 150)")


def test_refresh_overwrites_materialized_report(spark, odd_dir, out_dir):
    report = collect_records(sales.refresh_hot_products(spark, odd_dir, out_dir))
    assert report and report == stored(spark, out_dir, "productos_populares")
    sales.refresh_hot_products(spark, odd_dir, out_dir, today=date(2030, 1, 1))
    assert stored(spark, out_dir, "productos_populares") == []


def test_no_product_is_above_average_when_prices_are_equal(spark, make_shop):
    data_dir = make_shop(
        productos=[
            dict(producto_id=product_id, precio=Decimal("0.10"))
            for product_id in range(3)
        ]
    )
    assert products.products_above_average(spark, data_dir).isEmpty()


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_category_reach_is_within_tolerance(spark, sample_dir):
    exact = query(
        sample_dir,
        """SELECT categoria_id, date_trunc('month', fecha_pedido)::DATE AS order_month, count(*) AS line_count,
               count(DISTINCT pedido_id) AS orders_estimate, count(DISTINCT cliente_id) AS buyers_estimate
           FROM items_pedido JOIN pedidos USING (pedido_id) JOIN productos USING (producto_id)
           WHERE categoria_id IS NOT NULL AND fecha_pedido IS NOT NULL GROUP BY ALL ORDER BY ALL""",
    )
    estimated = collect_records(
        estimates.approx_category_reach(spark, sample_dir).orderBy(
            "categoria_id", "order_month"
        )
    )
    approx_columns = ["orders_estimate", "buyers_estimate"]
    assert_same_rows(estimated, exact, ignore=approx_columns)
    assert all(
        is_within_tolerance(row[name], exact_row[name])
        for row, exact_row in zip(estimated, exact)
        for name in approx_columns
    )


def test_approx_legacy_cardinality_is_within_tolerance_and_counts_empty_strings(
    spark, sample_dir, make_shop
):
    wide_orders = [
        dict(row, cliente_ciudad="", cliente_nombre=None)
        for row in LazyTables(sample_dir)["pedidos_completos"]
    ]
    report = collect_records(
        approx_legacy_cardinality(spark, make_shop(pedidos_completos=wide_orders))
    )
    assert len(report) == 9
    for row in report:
        values = [
            order[row["column_name"]]
            for order in wide_orders
            if order[row["column_name"]] is not None
        ]
        assert row["filled"] == len(values)
        assert is_within_tolerance(row["distinct_estimate"], len(set(values)))
        assert bool(row["distinct_estimate"]) == bool(values)


def test_approx_price_quantiles_are_observed_prices_within_rank_error(
    spark, sample_dir
):
    products_by_category = group_by(LazyTables(sample_dir)["productos"], "categoria_id")
    report = collect_records(estimates.approx_price_quantiles(spark, sample_dir))
    assert len(report) == 6 * len(products_by_category.keys() - {None})
    for row in report:
        prices = sorted(
            product["precio"] for product in products_by_category[row["categoria_id"]]
        )
        ranks = range(
            bisect_left(prices, row["precio"]) + 1,
            bisect_right(prices, row["precio"]) + 1,
        )
        assert row["product_count"] == len(prices)
        assert any(
            abs(rank - len(prices) * row["pct"] / 100) <= 0.01 * len(prices) + 1
            for rank in ranks
        )
