"""Tests of jobs against hand-computed results on a small dataset with ties and nulls. All people are fictitious."""

from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest

from mostrador.cli import jobs
from mostrador.sources.schemas import TABLES
from tests.helpers import write_tables

OLD = datetime(2025, 3, 9)
EDGE = datetime(2025, 12, 2)
LATE = datetime(2025, 12, 20)


def rows(table, columns, *records):
    """Return the table name and its records as dicts keyed by ``columns``, casting decimal columns to ``Decimal``."""
    column_types = TABLES[table].columns

    def cast_value(name, value):
        return (
            Decimal(str(value))
            if value is not None and column_types[name].startswith("decimal")
            else value
        )

    return table, [
        {name: cast_value(name, value) for name, value in zip(columns.split(), row)}
        for row in records
    ]


SHOP_TABLES = [
    rows(
        "categorias", "categoria_id nombre", (1, "Laptops"), (2, "Audio"), (3, "Vacía")
    ),
    rows(
        "clientes",
        "cliente_id nombre email",
        (1, "Ana", "ana@example.com"),
        (2, "Bea", "ANA@example.com"),
        (3, "Ciro", "ciro@example.com"),
        (4, "Dani", "dani@example.com"),
    ),
    rows(
        "direcciones",
        "direccion_id cliente_id calle ciudad",
        (1, 1, "Olmo", "Altamar"),
        (2, 2, "Olmo", "Altamar"),
    ),
    rows(
        "productos",
        "producto_id nombre descripcion precio stock categoria_id activo ram_gb",
        (1, "Laptops", "la laptop", 150, 2, 1, True, 16),
        (2, "minilaptop", None, 100, 5, 1, True),
        (3, "Teclado GAMING", "inalámbrico", 100, 1, 1, True),
        (4, "Cable", "", 0.4, 0, 2, True),
        (5, "Cable", "", 500.01, None, None, None),
    ),
    rows(
        "pedidos",
        "pedido_id cliente_id direccion_entrega_id fecha_pedido total estado",
        (1, 1, 1, LATE, 10, "enviado"),
        (2, 1, 2, LATE, 10.01, "enviado"),
        (3, 2, None, None, 1234.5, "entregado"),
        (4, 4, None, EDGE, 20.01, "enviado"),
        (5, 9, 1, LATE, 99, None),
    ),
    rows(
        "items_pedido",
        "item_id pedido_id producto_id cantidad precio_unitario subtotal",
        (1, 3, 2, 1, 1000, 1000),
        (2, 3, 1, 2, 5, 10),
        (3, 4, 5, 7, 1, 7),
        (4, 8, 1, 1, 5, 5),
        (5, 8, 2, 1, 3, 3),
        (6, 8, 2, 1, 0, 1),
    ),
    rows(
        "producto_atributos",
        "producto_id atributo valor",
        (1, "ram_gb", " +8 "),
        (1, "dpi", "8.0"),
        (2, "dpi", "2147483648"),
        (2, "cpu", "8 GB"),
    ),
    rows(
        "catalogo",
        "_id nombre descripcion",
        (1, "Laptop nueva", ""),
        (2, None, "x"),
        (4, "CABLES", ""),
    ),
    rows(
        "productos_bad",
        "producto_id nombre precio stock categoria_id categoria_nombre",
        (1, "Cable", 0, 1, 7, "redes"),
        (2, "Cable", 2, None, 7, "Redes"),
        (3, "Cable", 3, 0, 7, None),
    ),
    rows(
        "pedidos_completos",
        "pedido_id cliente_nombre cliente_email cliente_direccion cliente_ciudad fecha_pedido total estado"
        " producto1_nombre producto1_precio producto1_cantidad producto3_nombre producto3_precio producto3_cantidad",
        (
            1,
            "Eva",
            "eva@example.com",
            "Faro",
            "Altamar",
            None,
            6,
            None,
            "Cable",
            3,
            2,
            "Cable",
            3,
            0,
        ),
        (
            2,
            "Eva R.",
            "eva@example.com",
            "Olmo",
            "Altamar",
            OLD,
            1,
            "entregado",
            "de la",
            1,
            1,
        ),
        (
            3,
            "Eva R.",
            "eva@example.com",
            "Olmo",
            "Altamar",
            OLD,
            1,
            "entregado",
            "de la",
            1,
            1,
        ),
        (4, "Ana", "Ana@example.com", None, None, OLD, -1, "entregado", "Cable", 3, 1),
        (5, "Nadie"),
    ),
    rows(
        "solicitudes",
        "solicitud_id tipo producto_id cantidad",
        (1, "agregar_item", 1, 2),
        (1, "agregar_item", 1, 2),
        (2, "insertar_item", 1, 1),
        (3, "agregar_item", 2, 5),
        (4, "agregar_item", 5, 9),
    ),
]

# Job name -> (columns to compare, expected rows).
EXPECTED_ORDERED = {
    "affordable_products": ("producto_id", [2, 3, 1]),
    "category_products_in_stock": ("producto_id", [2, 3, 1]),
    "cheapest_active_products": ("producto_id", [4, 2, 3, 1]),
    "latest_orders": ("pedido_id", [2, 1, 4, 3]),
    "spend_per_customer": (
        "cliente_id total_gastado",
        [(2, 1234.5), (1, 20.01), (4, 20.01), (3, None)],
    ),
}
EXPECTED_UNORDERED = {
    "attribute_type_audit": (
        "valor reason",
        [("8.0", "not_integer"), ("2147483648", "out_of_range")],
    ),
    "attributes_to_spec_columns": (
        "producto_id ram_gb cpu dpi",
        [(1, 8, None, None), (2, None, "8 GB", None)],
    ),
    "category_stockouts": (
        "categoria product_count sold_out all_sold_out",
        [("Audio", 1, 1, True)],
    ),
    "customers_by_email": (
        "search_email cliente_id",
        [("Ana@example.com", 1), ("Ana@example.com", 2)],
    ),
    "customers_without_orders": ("cliente_id", [3]),
    "enforce_unique_emails": (
        "cliente_id kept_id orders_before orders_after addresses_after",
        [(1, 1, 2, 3, 2), (2, 1, 1, 0, 0), (3, 3, 0, 0, 0), (4, 4, 1, 1, 0)],
    ),
    "latest_order_per_customer": (
        "cliente_id pedido_id total",
        [(1, 2, 10.01), (2, 3, 1234.5), (4, 4, 20.01)],
    ),
    "spec_source_conflicts": (
        "producto_id spec_key column_value attribute_value",
        [(1, "ram_gb", "16", " +8 ")],
    ),
    "stock_price_layout": (
        "search_name producto_id",
        [
            ("sold_out", 4),
            *(
                (name, product_id)
                for name in ("low_stock", "low_stock_mid_price")
                for product_id in (1, 2, 3)
            ),
        ],
    ),
    "enforce_store_rules": (
        "table_name row_id reason",
        [
            ("clientes", 2, "duplicate"),
            ("direcciones", 2, "rejected_parent"),
            *(("pedidos", order_id, "rejected_parent") for order_id in (2, 3)),
            ("pedidos", 5, "unknown_parent"),
            *(("items_pedido", item_id, "rejected_parent") for item_id in (1, 2)),
            *(("items_pedido", item_id, "unknown_parent") for item_id in (4, 5)),
            ("items_pedido", 6, "bad_value"),
        ],
    ),
    "fulltext_index": (
        "term product_count occurrences",
        [
            ("laptop", 1, 2),
            ("teclad", 1, 1),
            ("gaming", 1, 1),
            ("inalambric", 1, 1),
            ("cabl", 2, 2),
        ],
    ),
    "fulltext_search": (
        "search_text producto_id",
        [("laptop", 1), ("teclados inalámbricos", 3)],
    ),
    "insert_customers_checked": (
        "pedido_id outcome cliente_id",
        [
            (1, "inserted", 5),
            *((order_id, "duplicate_email", None) for order_id in (2, 3, 4)),
            (5, "missing_value", None),
        ],
    ),
    "legacy_anomaly_impact": (
        "rows_to_update rows_purged lost",
        [(3, 2, False), (1, 1, True)],
    ),
    "legacy_dependency_violations": (
        "dependent_column determinant variants row_count",
        [("cliente_nombre", "eva@example.com", 2, 3), ("categoria_nombre", "7", 2, 3)],
    ),
    "legacy_redundancy": (
        "place cliente_email num_pedidos total_filas clientes_unicos filas_redundantes",
        [(1, "eva@example.com", 3, 5, 2, 3), (2, "Ana@example.com", 1, 5, 2, 3)],
    ),
    "legacy_resent_orders": ("pedido_id first_pedido_id", [(3, 2)]),
    "migrate_addresses": (
        "source_pedido_id calle es_principal times_used",
        [(1, "Faro", False, 1), (2, "Olmo", True, 2)],
    ),
    "migrate_order_items": (
        "pedido_id slot outcome producto_id subtotal",
        [
            (1, 1, "migrated", 2, 6),
            (1, 3, "bad_value", None, None),
            *((order_id, 1, "unknown_product", None, None) for order_id in (2, 3)),
            (4, 1, "order_rejected", None, None),
        ],
    ),
    "migrate_products": (
        "producto_id categoria_id categoria_nombre",
        [(2, 1, "Redes"), (3, None, None)],
    ),
    "order_line_detail": (
        "item_id cliente categoria producto",
        [
            (1, "Bea", "Laptops", "minilaptop"),
            (2, "Bea", "Laptops", "Laptops"),
            (3, "Dani", None, "Cable"),
        ],
    ),
    "order_receipt_texts": (
        "receipt",
        [
            "ORDER #3 — Bea\nStatus: entregado | Date: None\nproducto_id=2: 1 × $1,000.00 = $1,000.00\n"
            "Laptop nueva: 2 × $5.00 = $10.00\nOrder total: $1,234.50"
        ],
    ),
    "price_what_if": (
        "product_count avg_before avg_trial rule_breaks",
        [(4, 87.6, 0.875, 1)],
    ),
    "product_price_layout": (
        "search_name producto_id place",
        [
            (name, *id_and_rank)
            for name in ("price_range", "category_stock")
            for id_and_rank in ((2, 1), (3, 2), (1, 3))
        ],
    ),
    "products_bought_together": (
        "producto_a producto_b orders_both orders_a orders_b",
        [(1, 2, 2, 2, 2)],
    ),
    "products_mentioning": ("producto_id", [1, 2]),
    "products_never_sold": ("producto_id", [3, 4]),
    "recent_orders_layout": ("place pedido_id cliente", [(1, 2, "Ana"), (2, 1, "Ana")]),
    "search_stored_index": (
        "search_text matches producto_id",
        [("Cable", 2, 4), ("de la", 0, None)],
    ),
    "shipped_addresses": ("nombre calle ciudad", [("Ana", "Olmo", "Altamar")]),
    "spec_null_density": (
        "categoria_id product_count null_count",
        [(1, 3, 2), *[(1, 3, 3)] * 13, *[(2, 1, 1)] * 14, *[(None, 1, 1)] * 14],
    ),
    "stock_shortfalls": (
        "producto_id requests units_wanted units_short",
        [(1, 2, 3, 1)],
    ),
    "substring_search": (
        "search_text producto_id",
        [("laptop", 1), ("laptop", 2), ("gaming", 3)],
    ),
    "top_customers": (
        "board place cliente_id total_pedidos ticket_promedio",
        [
            ("orders", 1, 1, 2, 10.01),
            ("orders", 2, 2, 1, 1234.5),
            ("orders", 3, 4, 1, 20.01),
            ("orders", 4, 3, 0, None),
            ("ticket", 1, 2, 1, 1234.5),
        ],
    ),
    "top_products": (
        "place producto_id unidades_vendidas ingresos_totales",
        [(1, 1, 3, 15), (2, 2, 3, 1004)],
    ),
    "unique_rule_conflicts": (
        "rule_name shared_value row_count lowest_id highest_id",
        [("email", "ana@example.com", 2, 1, 2), ("product_name", "Cable", 2, 4, 5)],
    ),
    "update_search_index": (
        "term added removed product_count",
        [
            ("nuev", 1, 0, 1),
            ("cabl", 0, 1, 1),
            *((term, 0, 1, 0) for term in ("teclad", "gaming", "inalambric")),
        ],
    ),
}


@pytest.fixture(scope="module")
def answer(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("tiny"), **dict(SHOP_TABLES))

    def run_job(job, columns):
        result_rows = jobs()[job](spark, data_dir).select(*columns.split()).collect()
        normalized_rows = [
            tuple(
                float(value) if isinstance(value, Decimal) else value for value in row
            )
            for row in result_rows
        ]
        return [row if len(row) > 1 else row[0] for row in normalized_rows]

    return run_job


@pytest.mark.parametrize("job", EXPECTED_ORDERED)
def test_job_returns_expected_rows_in_order(answer, job):
    columns, expected = EXPECTED_ORDERED[job]
    assert answer(job, columns) == expected


@pytest.mark.parametrize("job", EXPECTED_UNORDERED)
def test_job_returns_expected_rows_in_any_order(answer, job):
    columns, expected = EXPECTED_UNORDERED[job]
    assert Counter(answer(job, columns)) == Counter(expected)


def test_latest_order_prefers_non_null_date_over_higher_id(spark, make_shop):
    _, orders = rows(
        "pedidos",
        "pedido_id cliente_id fecha_pedido",
        (1, 1, LATE),
        (2, 1, OLD),
        (3, 1, None),
    )
    latest_df = jobs()["latest_order_per_customer"](
        spark, make_shop(clientes=[dict(cliente_id=1)], pedidos=orders)
    )
    assert [row.pedido_id for row in latest_df.collect()] == [1]


def test_specs_match_only_as_equal_strings_or_equal_plain_decimals(spark, make_shop):
    matching = {
        " +08.50 ": "8.5",
        "-0": "0.000",
        "9" * 50: "9" * 50 + ".0",
        "a, b": '["a","b"]',
        "true": "true",
    }
    conflicting = {
        "10": "1",
        "-1": "1",
        "100": "1e2",
        "8.": "8",
        "9" * 50 + "1": "9" * 50 + "2",
        "": "[]",
        "a ": '"a"',
    }
    value_pairs = list((matching | conflicting).items())
    data_dir = make_shop(
        productos=[dict(producto_id=i) for i in range(len(value_pairs))],
        producto_atributos=[
            dict(producto_id=i, atributo="x", valor=text)
            for i, (text, _) in enumerate(value_pairs)
        ],
        catalogo=[
            dict(_id=i, specs=f'{{"x":{json_value}}}')
            for i, (_, json_value) in enumerate(value_pairs)
        ],
    )
    assert {
        row.attribute_value
        for row in jobs()["spec_source_conflicts"](spark, data_dir).collect()
    } == set(conflicting)
