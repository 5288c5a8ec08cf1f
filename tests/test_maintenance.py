"""Tests for the output of the housekeeping, schema evolution and loading jobs."""

import random
from collections import Counter
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from mostrador import Shop
from mostrador.operators import schema_changes as change
from mostrador.operators.validation import IntegrityError, count_violations, violations
from mostrador.plans.maintenance import (
    customers,
    enforcement,
    housekeeping,
    integrity,
    loading,
    versions,
)
from mostrador.plans.maintenance.evolution import (
    drop_schema_objects,
    evolve_store_schema,
)
from mostrador.plans.maintenance.reviews import load_reviews
from mostrador.sources.schemas import NORMALIZED_TABLES, TABLES
from mostrador.sources.tables import (
    check,
    key,
    max_length,
    references,
    required,
    unique,
)
from tests.helpers import (
    LazyTables,
    assert_same_rows,
    column,
    collect_records,
    settings,
    get_stage_metrics,
    started_jobs,
    stored,
    write_tables,
)


@pytest.mark.parametrize("zero_empty", [True, False])
def test_order_totals_are_recomputed_and_logged(spark, odd_dir, out_dir, zero_empty):
    report = collect_records(
        housekeeping.recompute_order_totals(
            spark, odd_dir, out_dir, zero_empty=zero_empty
        )
    )
    corrected_totals = {
        row["pedido_id"]: row["total_zeroing"]
        for row in report
        if zero_empty or row["line_count"]
    }
    expected = [
        dict(order, total=corrected_totals.get(order["pedido_id"], order["total"]))
        for order in LazyTables(odd_dir)["pedidos"]
    ]
    assert_same_rows(stored(spark, out_dir, "pedidos"), expected)
    assert {
        entry["pedido_id"]: entry["total_nuevo"]
        for entry in stored(spark, out_dir, "pedidos_log")
    } == corrected_totals


def test_only_sold_out_products_are_deactivated(spark, odd_dir, out_dir):
    housekeeping.deactivate_sold_out(spark, odd_dir, out_dir)
    expected = [
        dict(row, activo=False) if row["stock"] == 0 else row
        for row in LazyTables(odd_dir)["productos"]
    ]
    assert_same_rows(stored(spark, out_dir, "productos"), expected)


def test_purge_deletes_exactly_the_reported_orders(spark, odd_dir, out_dir):
    purged_ids = column(
        housekeeping.purge_empty_cancelled_orders(spark, odd_dir, out_dir), "pedido_id"
    )
    assert_same_rows(
        stored(spark, out_dir, "pedidos"),
        [
            row
            for row in LazyTables(odd_dir)["pedidos"]
            if row["pedido_id"] not in purged_ids
        ],
    )


def test_archive_appends_across_runs_without_losing_or_duplicating_rows(
    spark, odd_dir, out_dir
):
    first_run_ids = column(
        housekeeping.archive_delivered_orders(spark, odd_dir, out_dir), "pedido_id"
    )
    second_run_ids = column(
        housekeeping.archive_delivered_orders(spark, out_dir, out_dir, days=10),
        "pedido_id",
    )
    assert first_run_ids and second_run_ids
    for name in ("pedidos", "items_pedido"):
        rows = LazyTables(odd_dir)[name]
        assert_same_rows(
            stored(spark, out_dir, f"{name}_historico"),
            [row for row in rows if row["pedido_id"] in first_run_ids + second_run_ids],
        )
        assert_same_rows(
            stored(spark, out_dir, name),
            [
                row
                for row in rows
                if row["pedido_id"] not in first_run_ids + second_run_ids
            ],
        )


def test_audit_detects_null_and_duplicate_keys_and_stores_violations(
    spark, make_shop, out_dir
):
    input_dir = make_shop(
        categorias=[
            dict(categoria_id=category_id, nombre="x")
            for category_id in (1, 1, 2, None, None)
        ]
    )
    report = collect_records(integrity.store_integrity_audit(spark, input_dir, out_dir))
    assert len(report) == 19
    assert [tuple(row.values()) for row in report if row["violations"]] == [
        ("categorias", "categoria_id", "key", 5, 4)
    ]
    assert Counter(
        row["row_id"] for row in stored(spark, out_dir, "integrity_violations")
    ) == {1: 2, None: 2}


@pytest.mark.parametrize(
    "rule",
    [key("stock"), unique("ram_gb", "cpu"), references("categoria_id", "categorias")],
)
def test_violation_count_matches_violation_rows(spark, odd_dir, rule):
    shop = Shop(spark, odd_dir)
    assert (
        count_violations(shop["productos"], rule, shop)
        == violations(shop["productos"], [rule], shop).count()
        > 0
    )


def test_table_statistics_count_rows_and_bytes(spark, odd_dir):
    report = collect_records(integrity.table_statistics(spark, odd_dir))
    assert len(report) == 8
    for name, row_count, size_bytes in (row.values() for row in report):
        assert (row_count, size_bytes) == (
            len(LazyTables(odd_dir)[name]),
            Path(odd_dir, f"{name}.parquet").stat().st_size,
        )


def test_incremental_load_skips_processed_reviews_and_rejects_duplicates(
    spark, odd_dir, out_dir
):
    report = collect_records(load_reviews(spark, odd_dir, out_dir))
    accepted = stored(spark, out_dir, "resenas")
    assert_same_rows(
        accepted,
        [row for row in report if row["outcome"] == "accepted"],
        ignore=["comentario", "outcome"],
    )
    assert "Muy bien" in {row["comentario"] for row in accepted}
    shop = Shop(spark, out_dir)
    with shop.revise(out_dir) as revision:
        revision.append(
            "resenas_recibidas",
            shop["resenas"].limit(1).withColumn("resena_id", F.lit(-1)),
        )
    assert load_reviews(spark, out_dir, out_dir).select(
        "resena_id", "outcome"
    ).collect() == [(-1, "duplicate")]
    assert_same_rows(stored(spark, out_dir, "resenas"), accepted)


def test_schema_changes_are_published_with_constraints(spark, odd_dir, out_dir):
    positive_check = check("puntos", "puntos > 0")
    steps = [
        (
            change.AddColumn("clientes", "puntos", "int", "0", (positive_check,)),
            "refused",
        ),
        (
            change.AddColumn("clientes", "puntos", "int", "5", (positive_check,)),
            "applied",
        ),
        (change.ChangeType("clientes", "cliente_id", "int"), "refused"),
        (change.ChangeType("clientes", "puntos", "bigint"), "applied"),
        (change.AddRule("clientes", unique("lower(email)")), "skipped"),
        (change.AddRule("clientes", unique("upper(email)")), "refused"),
        (change.AddRule("clientes", unique("email")), "applied"),
        (change.DropColumn("clientes", "email"), "applied"),
        (change.DropRule("clientes", key("cliente_id")), "applied"),
        (change.CreateTable("cupones", TABLES["cupones"]), "applied"),
        (change.CreateTable("pedidos", TABLES["pedidos"]), "skipped"),
        (change.DropTable("catalogo"), "applied"),
        (change.DropTable("direcciones"), "refused"),
        (
            change.AddRule("productos_bad", references("categoria_id", "categorias")),
            "refused",
        ),
    ]
    report_df = evolve_store_schema(
        spark, odd_dir, out_dir, changes=[step for step, _ in steps]
    )
    assert column(report_df.orderBy("step"), "outcome") == [
        outcome for _, outcome in steps
    ]
    shop = Shop(spark, out_dir)
    remaining_rules = (
        required("nombre"),
        max_length("nombre", 100),
        max_length("telefono", 20),
    )
    assert shop.declared("clientes").rules == (*remaining_rules, positive_check)
    assert (
        shop["clientes"].dtypes[-1] == ("puntos", "bigint")
        and "email" not in shop["clientes"].columns
    )
    assert_same_rows(
        collect_records(shop["clientes"]),
        [dict(row, puntos=5) for row in LazyTables(odd_dir)["clientes"]],
        ignore=["email"],
    )
    assert shop["cupones"].isEmpty() and "catalogo" not in shop


def test_each_applied_drop_creates_a_version_with_its_own_constraints(
    spark, odd_dir, out_dir
):
    drop_schema_objects(spark, odd_dir, out_dir)
    after_load, after_rule_drop, after_fk_drop, latest = (
        Shop(spark, out_dir, version) for version in (2, 3, 5, None)
    )
    assert after_rule_drop.paths("resenas") == after_load.paths("resenas")
    dropped_rules = set(after_load.declared("resenas").rules) - set(
        after_fk_drop.declared("resenas").rules
    )
    assert dropped_rules == {
        unique("producto_id", "cliente_id"),
        references("producto_id", "productos", cascades=True),
    }
    assert latest.version == 7 and {"productos", "resenas"}.isdisjoint(latest)
    with pytest.raises(ValueError, match="a folder of its own"):
        drop_schema_objects(spark, odd_dir, odd_dir)


def test_enforcement_splits_input_into_valid_and_quarantined_rows_and_is_idempotent(
    spark, odd_dir, out_dir
):
    rejected_counts = Counter(
        column(enforcement.enforce_store_rules(spark, odd_dir, out_dir), "table_name")
    )
    summary = {
        name: (valid_count, rejected_count)
        for name, valid_count, rejected_count in Shop(spark, out_dir)[
            enforcement.RULE_SUMMARY_TABLE
        ].collect()
    }
    assert enforcement.enforce_store_rules(spark, out_dir, out_dir).isEmpty()
    for name in NORMALIZED_TABLES:
        valid_rows = stored(spark, out_dir, name)
        quarantined_rows = stored(spark, out_dir, f"{name}_apartados")
        assert_same_rows(
            valid_rows + quarantined_rows, LazyTables(odd_dir)[name], ignore=["reason"]
        )
        assert summary[name] == (len(valid_rows), rejected_counts[name])


def test_enforcement_does_not_shuffle_valid_rows(spark, make_shop, out_dir):
    # Synthetic products with random descriptions, which compress poorly.
    rng, price = random.Random(5), Decimal(1)
    products = [
        dict(
            producto_id=i,
            nombre="p",
            descripcion=rng.randbytes(500).hex(),
            precio=price,
            categoria_id=1,
        )
        for i in range(2000)
    ]
    products[7]["categoria_id"] = 2
    input_dir = make_shop(
        categorias=[dict(categoria_id=1, nombre="c")], productos=products
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), started_jobs(
        spark
    ) as jobs:
        assert enforcement.enforce_store_rules(spark, input_dir, out_dir).collect() == [
            ("productos", 7, "unknown_parent")
        ]
    assert (
        sum(stage.shuffleWriteBytes() for stage in get_stage_metrics(spark, jobs))
        < 100_000
    )


def test_enforcement_handles_null_foreign_keys_and_duplicate_ids(
    spark, make_shop, out_dir
):
    # Synthetic customers. IDs 2 and 3 are duplicated, and one row for ID 3 has a null name.
    customer_rows = [
        (1, "n", "a"),
        (2, "n", "b"),
        (2, "n", "b"),
        (3, "n", "c"),
        (3, None, "c"),
        (4, "n", "A"),
        (5, "n", None),
    ]
    address_rows = [(1, 1), (2, 4)]
    order_rows = [
        (1, 1, None),
        (2, 2, 1),
        (3, 3, 1),
        (4, 1, 9),
        (5, 1, 2),
        (6, 4, 9),
        (7, None, 1),
        (None, 1, 1),
    ]
    input_dir = make_shop(
        clientes=[
            dict(cliente_id=customer_id, nombre=name, email=email)
            for customer_id, name, email in customer_rows
        ],
        direcciones=[
            dict(direccion_id=address_id, cliente_id=customer_id, calle="s", ciudad="c")
            for address_id, customer_id in address_rows
        ],
        pedidos=[
            dict(
                pedido_id=order_id,
                cliente_id=customer_id,
                direccion_entrega_id=address_id,
                total=Decimal(1),
            )
            for order_id, customer_id, address_id in order_rows
        ],
    )
    assert Counter(
        map(tuple, enforcement.enforce_store_rules(spark, input_dir, out_dir).collect())
    ) == Counter(
        [
            ("clientes", 3, "missing_value"),
            ("clientes", 4, "duplicate"),
            ("clientes", 5, "missing_value"),
            ("direcciones", 2, "rejected_parent"),
            ("pedidos", 3, "rejected_parent"),
            ("pedidos", 4, "unknown_parent"),
            ("pedidos", 5, "rejected_parent"),
            ("pedidos", 6, "unknown_parent"),
            ("pedidos", 7, "missing_value"),
            ("pedidos", None, "missing_value"),
        ]
    )
    assert sorted(column(Shop(spark, out_dir)["pedidos"], "pedido_id")) == [1, 2, 2, 3]


def test_checked_customer_insert_is_idempotent(spark, odd_dir, out_dir):
    with pytest.raises(IntegrityError, match="refused customers"):
        customers.insert_customers_checked(spark, odd_dir, out_dir, strict=True)
    first_run_outcomes = Counter(
        column(customers.insert_customers_checked(spark, odd_dir, out_dir), "outcome")
    )
    assert "inserted" not in column(
        customers.insert_customers_checked(spark, out_dir, out_dir), "outcome"
    )
    assert len(stored(spark, out_dir, "clientes")) == len(
        LazyTables(odd_dir)["clientes"]
    ) + first_run_outcomes.pop("inserted")
    assert (
        Counter(column(Shop(spark, out_dir)[customers.REFUSED_OFFERS], "outcome"))
        == first_run_outcomes
    )


def test_invalid_customers_accumulate_in_quarantine_across_batches(
    spark, odd_dir, out_dir
):
    # Synthetic customers.
    batches = [
        [("Copia", "Buyer3@example.com"), (None, "a@example.com")],
        [("N" * 101, "b@example.com"), ("Eva", "")],
    ]
    shop = Shop(spark, odd_dir)
    for rows in batches:
        batch_df = spark.createDataFrame(rows, "nombre string, email string")
        shop = loading.insert_rows(
            shop, {"clientes": batch_df}, out_dir, on_violation="quarantine"
        )
    assert sorted(column(shop["clientes_cuarentena"], "rule_name")) == [
        "length",
        "required",
        "unique",
    ]
    assert column(shop["clientes"].filter(F.col("cliente_id") > 2**40), "nombre") == [
        "Eva"
    ]


def test_batch_insert_is_atomic(spark, odd_dir, out_dir):
    # Synthetic customer.
    customer_df = spark.sql(
        "SELECT 5000L AS cliente_id, 'Nueva' AS nombre, 'nueva@example.com' AS email"
    )
    order_df = spark.sql("SELECT 5000L AS cliente_id, -1.00 AS total")
    with pytest.raises(IntegrityError, match="rules of pedidos"):
        loading.insert_rows(
            Shop(spark, odd_dir),
            {"clientes": customer_df, "pedidos": order_df},
            out_dir,
        )
    assert Shop(spark, out_dir).version == 0
    shop = loading.insert_rows(
        Shop(spark, odd_dir),
        {"clientes": customer_df, "pedidos": order_df.withColumn("total", F.lit(0))},
        out_dir,
    )
    (inserted,) = collect_records(shop["pedidos"].filter("cliente_id = 5000"))
    assert (inserted["pedido_id"], inserted["estado"]) == (2**40 + 1, "pendiente")
    assert inserted["fecha_pedido"] is not None


def test_quarantine_mode_inserts_valid_rows_and_keeps_first_duplicate(spark, out_dir):
    def make_coupon_batch(*rows):
        return {
            "cupones": spark.createDataFrame(
                rows, "cupon_id long, codigo string, descuento_pct tinyint"
            )
        }

    shop = loading.insert_rows(
        Shop(spark, out_dir),
        make_coupon_batch((1, "A", 0)),
        out_dir,
        on_violation="ignore",
    )
    batch = make_coupon_batch(
        (2, "A", 5), (3, "B", 101), (4, "B", 5), (5, "B", 6), (6, None, 5)
    )
    shop = loading.insert_rows(shop, batch, out_dir, on_violation="quarantine")
    assert sorted(column(shop["cupones"], "cupon_id")) == [1, 4]
    assert dict(
        shop["cupones_cuarentena"].select("cupon_id", "rule_name").collect()
    ) == {
        2: "unique",
        3: "check",
        5: "unique",
        6: "required",
    }


@pytest.mark.parametrize("file_format", ["csv", "json", "orc"])
def test_export_import_round_trip(spark, odd_dir, tmp_path, out_dir, file_format):
    table_names = ["clientes", "catalogo"]
    export_dir = str(tmp_path / "dumps")
    loading.export_tables(
        spark, odd_dir, export_dir, file_format=file_format, tables=table_names
    )
    loading.import_tables(spark, export_dir, out_dir, file_format=file_format)
    for name in table_names:
        assert_same_rows(stored(spark, out_dir, name), LazyTables(odd_dir)[name])


def test_lossy_type_change_requires_using_expression_and_enforces_constraints(
    spark, make_shop, out_dir
):
    products = [
        dict(producto_id=1, precio=Decimal("809.95"), cpu="1.50", os="1.25"),
        dict(producto_id=2, precio=Decimal("0.40"), cpu=" 2 "),
    ]
    steps = [
        (change.ChangeType("productos", "precio", "int"), "refused", 2),
        (change.ChangeType("productos", "precio", "decimal(9,1)"), "refused", 1),
        (
            change.ChangeType("productos", "precio", "int", using="round(precio)"),
            "refused",
            1,
        ),
        (change.ChangeType("productos", "os", "decimal(3,1)"), "refused", 1),
        (change.ChangeType("productos", "cpu", "decimal(3,1)"), "applied", 0),
        (change.ChangeType("productos", "precio", "double"), "applied", 0),
        (
            change.ChangeType("productos", "precio", "int", using="ceil(precio)"),
            "applied",
            0,
        ),
    ]
    report_df = evolve_store_schema(
        spark,
        make_shop(productos=products),
        out_dir,
        changes=[step[0] for step in steps],
    )
    assert report_df.orderBy("step").select("outcome", "violations").collect() == [
        step[1:] for step in steps
    ]
    assert sorted(column(Shop(spark, out_dir)["productos"], "precio")) == [1, 810]


def test_detects_order_changes_and_price_drops_between_versions(spark, tmp_path):
    def write_version(name, statuses, prices):
        return write_tables(
            tmp_path / name,
            pedidos=[
                dict(pedido_id=i, estado=status, total=Decimal(1))
                for i, status in enumerate(statuses)
            ],
            productos=[
                dict(producto_id=i, precio=Decimal(price))
                for i, price in enumerate(prices)
            ],
        )

    earlier_dir = write_version(
        "earlier", ["cancelado", "pendiente", None, "enviado"], ["10", "10"]
    )
    later_dir = write_version(
        "later", ["enviado", "enviado", "enviado", "enviado"], ["5", "4.99"]
    )
    changes_df = versions.order_changes_between(spark, earlier_dir, later_dir=later_dir)
    flags_df = changes_df.select("pedido_id", "audited", "reactivated")
    assert sorted(flags_df.collect()) == [
        (0, True, True),
        (1, True, False),
        (2, False, False),
    ]
    price_drops_df = versions.price_drops_between(
        spark, earlier_dir, later_dir=later_dir
    )
    assert dict(price_drops_df.select("producto_id", "over_half").collect()) == {
        0: False,
        1: True,
    }
