"""Test the catalogue jobs against plain Python reference implementations and check their published collections."""

import json
from collections import Counter
from decimal import Decimal

import pytest

from mostrador import Shop
from mostrador.cli import jobs
from mostrador.operators.validation import IntegrityError
from mostrador.plans.catalog import attributes, browsing, changes, receipts, shapes
from mostrador.plans.catalog.export import catalog_export
from tests import plain_documents
from tests.helpers import (
    LazyTables,
    assert_same_rows,
    column,
    collect_records,
    stored,
    write_tables,
)

JOBS_WITH_REFERENCE = {
    name: job for name, job in jobs().items() if hasattr(plain_documents, name)
}

# Category ID -> list of (product name, expected form, expected spec keys).
EXPECTED_FORMS = {
    1: [
        ("x", "laptop", "ram_gb cpu storage_gb screen_inch os battery_hours weight_kg")
    ],
    2: [
        ("Teclado y RATÓN", "mouse", "dpi wireless sensor_type buttons rgb"),
        ("KEYBOARD", "teclado", "switch_type actuation_g layout wireless rgb"),
        ("Webcam", "webcam", "resolution fps autofocus mic"),
        ("Raton", "accesorio", "tipo wireless"),
    ],
    3: [("ssd", "monitor", "resolution panel_type refresh_hz size_inch ports hdr")],
    4: [
        ("HDD o SSD", "ssd", "tipo capacity_gb interface read_mbps write_mbps"),
        ("hdd", "hdd", "tipo capacity_gb rpm interface"),
        ("", "flash", "tipo capacity_gb interface"),
    ],
    5: [
        ("Switch\nAccess", "router", "wifi_standard max_mbps ports bands"),
        ("Switch", "switch", "ports speed managed poe"),
        ("x", "cable", "speed length_m"),
    ],
    6: [
        ("Headphones", "auricular", "tipo wireless noise_cancel freq_hz mic"),
        ("Soundbar", "bocina", "tipo watts bluetooth channels"),
        ("x", "microfono", "tipo pattern connection sample_hz"),
    ],
    7: [
        ("Tóner", "toner", "tipo color pages"),
        ("x", "impresora", "tipo pages_per_min color_print duplex wifi scan"),
    ],
    8: [
        ("CPU con GPU", "gpu", "tipo vram_gb tdp_watts connector outputs"),
        ("CPU", "cpu", "tipo cores threads base_ghz boost_ghz socket tdp_watts"),
        ("Placa programable", "ram", "tipo capacity_gb speed_mhz type modules"),
        ("Placa", "placa", "tipo socket chipset form ram_slots"),
        ("x", "componente", "tipo"),
    ],
    9: [("Laptop", None, "")],
    99: [("Laptop", None, "")],
}


def with_sorted_specs(rows):
    """Canonicalize each row's specs JSON, since key order is unspecified after a rewrite."""
    return [
        (
            dict(
                row,
                specs=plain_documents.to_canonical_json(
                    plain_documents.load(row["specs"])
                ),
            )
            if row.get("specs")
            else row
        )
        for row in rows
    ]


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE)
def test_job_matches_python_reference(spark, shop_dir, name):
    expected = list(getattr(plain_documents, name)(LazyTables(shop_dir)))
    assert expected, "the shop gives this job nothing to do"
    assert_same_rows(
        with_sorted_specs(collect_records(JOBS_WITH_REFERENCE[name](spark, shop_dir))),
        expected,
    )


def test_export_assigns_expected_form_and_spec_keys(spark, odd_dir, make_shop, out_dir):
    cases = [
        (category, *case)
        for category, forms in EXPECTED_FORMS.items()
        for case in forms
    ]
    products = [
        dict(
            producto_id=product_id,
            nombre=name,
            categoria_id=category,
            precio=Decimal("19.99"),
        )
        for product_id, (category, name, _, _) in enumerate(cases)
    ]
    data_dir = make_shop(
        productos=products, categorias=LazyTables(odd_dir)["categorias"]
    )
    first_run = collect_records(catalog_export(spark, data_dir, out_dir))
    documents = collect_records(catalog_export(spark, data_dir, out_dir).orderBy("_id"))
    assert_same_rows(documents, first_run)
    for document, (category, name, form, keys) in zip(documents, cases, strict=True):
        specs = json.loads(document["specs"])
        assert (document["nombre"], document["precio"], document["forma"]) == (
            name,
            19.99,
            form,
        )
        assert list(specs) == keys.split()
        assert (document["categoria"] == "Otros") == (category == 99)
        assert None not in specs.values()
        assert specs.get("threads", 0) == 2 * specs.get("cores", 0)
    counts = {
        row["categoria"]: row["document_count"]
        for row in stored(spark, out_dir, "catalogo_resumen")
    }
    assert counts == {
        None: len(cases),
        **Counter(document["categoria"] for document in documents),
    }


def test_load_preserves_values_and_quarantines_invalid_specs(spark, odd_dir, out_dir):
    changes.catalog_load(spark, odd_dir, out_dir)
    source_rows = [
        dict(row, outcome=plain_documents.get_load_outcome(row["specs"]))
        for row in LazyTables(odd_dir)["catalogo"]
    ]
    valid_rows = [
        row for row in source_rows if row["outcome"] in ("loaded", "no_specs")
    ]
    assert_same_rows(
        with_sorted_specs(stored(spark, out_dir, "catalogo")),
        with_sorted_specs(valid_rows),
        ignore=["outcome"],
    )
    assert_same_rows(
        stored(spark, out_dir, "catalogo_rechazado"),
        [row for row in source_rows if row not in valid_rows],
    )
    lines = column(
        spark.read.text(Shop(spark, out_dir).notes["catalogo_json"]), "value"
    )
    assert len(lines) == len(valid_rows)
    assert all(isinstance(json.loads(line).get("specs", {}), dict) for line in lines)


def test_backlit_update_preserves_other_documents_and_is_idempotent(
    spark, odd_dir, out_dir
):
    report = collect_records(changes.catalog_set_backlit(spark, odd_dir, out_dir))
    updated_specs = {row["_id"]: row["specs"] for row in report if row["modified"]}
    expected = [
        dict(row, specs=updated_specs.get(row["_id"], row["specs"]))
        for row in LazyTables(odd_dir)["catalogo"]
    ]
    assert_same_rows(stored(spark, out_dir, "catalogo"), expected)
    assert set(column(changes.catalog_set_backlit(spark, out_dir), "modified")) == {
        False
    }


def test_sync_preserves_specs_and_leaves_no_drift(spark, odd_dir, out_dir):
    changes.catalog_sync(spark, odd_dir, out_dir)
    tables = LazyTables(odd_dir)
    old_specs = {row["_id"]: row["specs"] for row in tables["catalogo"]}
    new_specs = {row["_id"]: row["specs"] for row in stored(spark, out_dir, "catalogo")}
    assert new_specs == {
        key: old_specs.get(key, "{}") for key in tables.by_id("productos")
    }
    assert changes.catalog_sync(spark, out_dir).isEmpty()


def test_document_changes_are_applied_exactly_once(spark, odd_dir, out_dir):
    report = {
        row["_id"]: row
        for row in collect_records(
            changes.catalog_apply_changes(spark, odd_dir, out_dir)
        )
    }
    assert changes.catalog_apply_changes(spark, out_dir, out_dir).isEmpty()
    output_rows = stored(spark, out_dir, "catalogo")
    assert_same_rows(
        *(
            [row for row in rows if row["_id"] not in report]
            for rows in (output_rows, LazyTables(odd_dir)["catalogo"])
        )
    )
    affected_rows = [
        row
        | plain_documents.build_spec_fields(plain_documents.parse_specs(row["specs"]))
        for row in output_rows
        if row["_id"] in report
    ]
    expected = with_sorted_specs(row for row in report.values() if row["present"])
    assert_same_rows(
        affected_rows, expected, ignore=["descripcion", "activo", "applied", "present"]
    )


def test_spec_tables_include_known_products_regardless_of_price(
    spark, odd_dir, out_dir
):
    shapes.category_spec_tables(spark, odd_dir, out_dir)
    tables = LazyTables(odd_dir)
    products_by_id = tables.by_id("productos")
    laptop_ids = [
        row["_id"]
        for row in tables["catalogo"]
        if row["categoria"] == "Laptops" and row["_id"] in products_by_id
    ]
    assert sorted(
        column(Shop(spark, out_dir)["specs_laptops"], "producto_id")
    ) == sorted(laptop_ids)


def test_receipts_support_separate_catalog_dir(spark, odd_dir, tmp_path):
    catalog_dir = write_tables(
        tmp_path,
        catalogo=[
            dict(_id=1, nombre="Otro", categoria="Laptops", specs='{"cpu":true}')
        ],
    )
    lines_df = receipts.order_receipt_lines(spark, odd_dir, catalog_dir=catalog_dir)
    assert set(column(lines_df, "spec_text")) == {None, 'NoneGB RAM · True · None"'}


def test_sampled_receipt_depends_on_seed_not_row_order(spark, odd_dir, make_shop):
    tables = LazyTables(odd_dir)
    eligible = [
        dict(
            pedido_id=order["pedido_id"],
            cliente=customer["nombre"],
            estado=order["estado"],
            total=order["total"],
            line_count=len(lines),
        )
        for order, customer, lines in plain_documents.iter_receipt_orders(tables)
    ]
    samples = [
        collect_records(receipts.sample_receipt_order(spark, odd_dir, seed=seed))
        for seed in range(3)
    ]
    assert all(
        sampled_order
        in [dict(order, eligible_orders=len(eligible)) for order in eligible]
        for (sampled_order,) in samples
    )
    assert len({sampled_order["pedido_id"] for (sampled_order,) in samples}) > 1
    reordered_dir = make_shop(**{name: rows[::-1] for name, rows in tables.items()})
    assert (
        collect_records(receipts.sample_receipt_order(spark, reordered_dir, seed=0))
        == samples[0]
    )


def test_strict_attribute_search_rejects_non_numeric_values(spark, odd_dir):
    with pytest.raises(IntegrityError, match="vram_gb"):
        attributes.attribute_search(spark, odd_dir, strict=True)


def test_backfill_inserts_each_attribute_once(spark, odd_dir, out_dir):
    inserted = collect_records(
        attributes.backfill_component_attributes(spark, odd_dir, out_dir).filter(
            "inserted"
        )
    )
    assert (
        attributes.backfill_component_attributes(spark, out_dir, out_dir)
        .filter("inserted")
        .isEmpty()
    )
    expected = LazyTables(odd_dir)["producto_atributos"] + inserted
    assert_same_rows(
        stored(spark, out_dir, "producto_atributos"), expected, ignore=["inserted"]
    )


def test_find_documents_filters_by_key_presence_and_value(spark, make_shop):
    specs = [
        '{"ram_gb":16.0,"os":null}',
        '{"os":"x","ram_gb":[8,16]}',
        '{"ram_gb":"16","os":"x"}',
        '{"ram_gb":16}',
        "{",
    ]
    data_dir = make_shop(
        catalogo=[
            dict(_id=doc_id, categoria="Laptops", specs=specs_json)
            for doc_id, specs_json in enumerate(specs)
        ]
    )

    def find_specs_by_id(**options):
        return dict(
            browsing.find_documents(spark, data_dir, **options)
            .select("_id", "specs")
            .collect()
        )

    assert find_specs_by_id(having=["os"], equal_to='{"ram_gb": 16}', keys=["os"]) == {
        0: '{"os":null}',
        1: '{"os":"x"}',
    }
    assert find_specs_by_id(where="_id IN (1, 4)", keys=[]) == {1: specs[1], 4: "{}"}
