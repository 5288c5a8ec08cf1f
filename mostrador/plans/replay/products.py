"""Replay the requests that affect products: stock movements, deletions and price changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mostrador.functions.logic import is_true, coalesce_zero
from mostrador.operators import ledger
from mostrador.operators.joins import broadcast_if_small, skew_join, union_all
from mostrador.operators.price_guard import track_price_changes
from mostrador.operators.sieves import prefilter_by_keys
from mostrador.plans.replay.orders import Deletions
from mostrador.plans.replay.turns import (
    LINE_REQUEST_TYPES,
    PRODUCT_REQUEST_TYPES,
    applied,
    has_request_type,
    is_at_or_before,
)
from mostrador.plans.requests import rules
from mostrador.plans.requests.products import with_stock_pool
from mostrador.session import checkpoint
from mostrador.sources.shop import Shop

# Ledger books (balance types). Per product: its stock, the number of lines that reference it, and 1 while it exists.
# Per request for a new line: 1 once it is fulfilled.
_STOCK, _LINES, _LISTED, _SERVED = range(4)

# Processing order within one turn: the request itself, then its effect on new lines and on stored lines.
_REQUEST, _NEW_LINE, _STORED_LINES = range(3)
_LEDGER_ORDER = ("turn", "part", "subject")


def opening_products(shop: Shop, requests: DataFrame) -> DataFrame:
    """Return ``producto_id`` and a ``product`` struct with its price, stock pool and opening balances.

    Line counts and existence are tracked only for products with a deletion request. A transfer merges two pools
    only if its outcome is uncertain: its source may run out of stock, or either product may already be deleted.
    """
    requested_units = F.when(
        has_request_type(*LINE_REQUEST_TYPES, "transferir") & (F.col("cantidad") > 0),
        F.col("cantidad"),
    )
    product_requests = requests.select(
        "producto_id",
        F.when(has_request_type("borrar_producto"), 1).alias("listed"),
        requested_units.alias("drawn"),
    )
    references = union_all(
        [
            product_requests,
            shop["items_pedido"].select("producto_id", F.col("cantidad").alias("sold")),
        ]
    )
    product_stats = references.groupBy("producto_id").agg(
        F.max("listed").alias("listed"),
        (F.count("sold") * F.max("listed")).alias("lines"),
        F.sum("drawn").alias("drawn"),
        F.min("sold").alias("sold"),
    )
    # A stored line with a negative quantity reduces stock each time it is released.
    is_uncertain = F.expr("listed = 1 OR drawn > stock OR sold < 0").alias("doubtful")
    product = F.struct(
        F.col("producto_id").alias("id"), "precio", "activo", "stock", "lines", "listed"
    )
    products = shop["productos"].join(product_stats, "producto_id", "left")
    products = broadcast_if_small(
        products.select("producto_id", product.alias("product"), is_uncertain)
    )

    transfers = requests.filter(
        has_request_type("transferir") & (F.col("cantidad") > 0)
    )
    targets = products.selectExpr(
        "producto_id AS destino_id", "product.listed", "product.stock"
    )
    edges = skew_join(
        skew_join(transfers, products, "producto_id", "inner"),
        targets,
        "destino_id",
        "inner",
    )
    edges = edges.filter("listed = 1 OR doubtful AND stock IS NOT NULL").select(
        "producto_id", "destino_id"
    )
    product_with_pool = (
        F.col("product").withField("pool", F.col("pool")).alias("product")
    )
    return broadcast_if_small(
        with_stock_pool(products, "producto_id", edges).select(
            "producto_id", product_with_pool
        )
    )


def evaluate_stock_requests(
    shop: Shop,
    requests: DataFrame,
    order_steps: DataFrame,
    deletions: Deletions,
    products: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Return the new lines, transfers and product deletions with their ``outcome``, and all stock movements."""
    releases = _find_stock_releases(order_steps, deletions)
    steps = _build_stock_requests(requests, order_steps, products, releases)
    entries = [
        *_build_request_entries(steps),
        _build_new_line_entries(steps, releases),
        _build_stored_line_entries(shop, releases, deletions, products),
    ]
    legs = checkpoint(ledger.post(union_all(entries), "pool", _LEDGER_ORDER))

    def min_balance(book: int, name: str) -> Column:
        return F.min(F.when(F.col("leg.book") == book, F.col("balance"))).alias(name)

    constrained_legs = legs.filter(
        (F.col("part") == _REQUEST)
        & F.coalesce("leg.at_least", "leg.at_most").isNotNull()
    )
    balances = constrained_legs.groupBy("turn").agg(
        min_balance(_STOCK, "stock"),
        min_balance(_LINES, "lines"),
        min_balance(_LISTED, "listed"),
    )
    rejection_reason = _stock_rejection_reason(
        ~is_true(F.col("listed") < 1), F.col("stock"), F.col("lines")
    )
    outcomes = steps.join(balances, "turn", "left").select(
        *(
            "turn",
            "tipo",
            "pedido_id",
            "order_gone_at",
            "producto_id",
            "cantidad",
            "importe",
            "product.precio",
        ),
        rules.outcome(rejection_reason).alias("outcome"),
        (F.col("stock") - F.col("cantidad")).alias("stock_after"),
    )
    movements = legs.filter(F.col("posted") & (F.col("leg.book") == _STOCK)).select(
        "leg.account", "leg.change"
    )
    return checkpoint(outcomes), movements.toDF("producto_id", "units")


def evaluate_price_requests(
    requests: DataFrame,
    stock_steps: DataFrame,
    products: DataFrame,
    deleted_products: DataFrame,
) -> DataFrame:
    """Evaluate the price requests for existing products, and look up the point-in-time price for added lines."""
    price_requests = skew_join(
        requests.filter(has_request_type("precio")), products, "producto_id", "inner"
    ).select("*", "product.precio")
    price_requests = skew_join(price_requests, deleted_products, "producto_id").filter(
        is_at_or_before("retired_at")
    )
    steps = union_all([price_requests, stock_steps.filter(applied("agregar_item"))])
    requested_price = F.when(has_request_type("precio"), F.col("importe"))
    price_history = track_price_changes(
        steps.select("turn", "tipo", "producto_id", "importe", "precio"),
        requested_price,
        ["turn"],
    )
    rejection_reason = rules.price_rejection_reason(
        F.lit(True), F.col("precio_anterior")
    )
    return checkpoint(
        price_history.withColumn("outcome", rules.outcome(rejection_reason))
    )


def _find_stock_releases(order_steps: DataFrame, deletions: Deletions) -> DataFrame:
    """Return when each order's lines release their stock (``released_at``) and whether they are also ``deleted``."""
    cancellations = order_steps.filter(applied("cancelar")).select(
        "pedido_id", "turn", F.lit(False)
    )
    releases = cancellations.union(
        deletions.orders.select("pedido_id", "order_gone_at", F.lit(True))
    )
    return broadcast_if_small(releases.toDF("pedido_id", "released_at", "deleted"))


def _stock_rejection_reason(
    products_exist: Column, stock: Column, line_count: Column
) -> Column:
    """Return a request's rejection reason, given whether its products still exist and their stock and line count."""
    product_found = F.col("product").isNotNull() & products_exist
    order_found = F.col("order_found")
    is_active = product_found & F.col("product.activo")
    return (
        F.when(
            has_request_type("agregar_item"),
            rules.addition_rejection_reason(
                order_found, F.col("estado_anterior"), is_active, stock
            ),
        )
        .when(
            has_request_type("insertar_item"),
            rules.insertion_rejection_reason(
                order_found & product_found, F.when(product_found, stock)
            ),
        )
        .when(
            has_request_type("transferir"),
            rules.transfer_rejection_reason(
                product_found & F.col("target").isNotNull(), stock
            ),
        )
        .otherwise(rules.product_deletion_rejection_reason(product_found, line_count))
    )


def _build_stock_requests(
    requests: DataFrame,
    order_steps: DataFrame,
    products: DataFrame,
    releases: DataFrame,
) -> DataFrame:
    """Collect new lines, transfers and product deletions, marked ``valid`` unless they fail regardless of ledger balances."""
    request_columns = ["turn", "tipo", "producto_id", "cantidad"]
    released_orders = releases.select(
        "pedido_id", F.lit(True).alias("released")
    ).distinct()
    line_requests = skew_join(
        order_steps.filter(has_request_type(*LINE_REQUEST_TYPES)),
        released_orders,
        "pedido_id",
    ).select(
        *request_columns,
        "pedido_id",
        "importe",
        "order_found",
        "estado_anterior",
        "order_gone_at",
        "released",
    )
    product_requests = requests.filter(has_request_type(*PRODUCT_REQUEST_TYPES)).select(
        *request_columns, "destino_id"
    )
    product_requests = skew_join(
        product_requests, products.toDF("destino_id", "target"), "destino_id"
    )
    steps = skew_join(
        union_all([line_requests, product_requests]), products, "producto_id"
    )
    return checkpoint(
        steps.withColumn(
            "valid",
            _stock_rejection_reason(F.lit(True), F.lit(None), F.lit(None)).isNull(),
        )
    )


def _make_leg(
    product_col: str, book: int, change: Column | int, **bounds: Column | int
) -> Column:
    opening_balance = F.col(product_col)[("stock", "lines", "listed")[book]]
    leg = ledger.leg(
        F.col(product_col)["id"], opening_balance, change, book=book, **bounds
    )
    return F.struct(f"{product_col}.pool", leg.alias("leg"))


def _make_served_leg(change: Column | int, **bounds: int) -> Column:
    leg = ledger.leg(
        F.col("turn"), F.when(F.col("released"), 0), change, book=_SERVED, **bounds
    )
    return F.struct("product.pool", leg.alias("leg"))


def _build_ledger_entries(
    df: DataFrame, legs: list[Column], part: int = _REQUEST
) -> DataFrame:
    """Build one ledger entry per input row, dropping untracked legs (those with a null opening balance)."""
    entries = df.select(
        F.col("turn" if part == _REQUEST else "released_at").alias("turn"),
        F.lit(part).cast("bigint").alias("part"),
        F.col("producto_id" if part == _STORED_LINES else "turn").alias("subject"),
        F.inline(F.array(*legs)),
    )
    return entries.filter(F.col("leg.opening").isNotNull())


def _build_request_entries(steps: DataFrame) -> list[DataFrame]:
    """Build the ledger entries for the requests themselves. Invalid requests read balances without changing them."""
    steps = steps.dropna(subset="product")
    valid_flag = F.col("valid").cast("int")
    units = coalesce_zero("cantidad")
    exists_leg = _make_leg("product", _LISTED, 0, at_least=1)
    outbound_leg = _make_leg("product", _STOCK, -valid_flag * units, at_least=units)
    inbound_legs = _make_leg("target", _STOCK, valid_flag * units), _make_leg(
        "target", _LISTED, 0, at_least=1
    )
    deletion_legs = _make_leg("product", _LISTED, -valid_flag, at_least=1), _make_leg(
        "product", _LINES, 0, at_most=0
    )
    return [
        _build_ledger_entries(
            steps.filter(has_request_type(*LINE_REQUEST_TYPES)),
            [
                exists_leg,
                outbound_leg,
                _make_leg("product", _LINES, valid_flag),
                _make_served_leg(valid_flag),
            ],
        ),
        _build_ledger_entries(
            steps.filter(has_request_type("transferir")),
            [exists_leg, outbound_leg, *inbound_legs],
        ),
        _build_ledger_entries(
            steps.filter(has_request_type("borrar_producto")), [*deletion_legs]
        ),
    ]


def _build_new_line_entries(steps: DataFrame, releases: DataFrame) -> DataFrame:
    """Build the entries that reverse a new line at each later release of its order, provided it was fulfilled."""
    lines = skew_join(
        steps.filter(has_request_type(*LINE_REQUEST_TYPES) & F.col("valid")),
        releases,
        "pedido_id",
        "inner",
    )
    reversal_legs = _make_leg("product", _STOCK, F.col("cantidad")), _make_leg(
        "product", _LINES, -F.col("deleted").cast("int")
    )
    return _build_ledger_entries(
        lines.filter("released_at > turn"),
        [_make_served_leg(0, at_least=1), *reversal_legs],
        _NEW_LINE,
    )


def _build_stored_line_entries(
    shop: Shop, releases: DataFrame, deletions: Deletions, products: DataFrame
) -> DataFrame:
    """Build the entries that restock stored lines and decrement the line count on deletion, summed per turn and product."""
    removals = deletions.lines.withColumns(
        {"released_at": F.col("turn"), "deleted": F.lit(True)}
    )
    released_lines = skew_join(
        prefilter_by_keys(shop["items_pedido"], releases, "pedido_id"),
        releases,
        "pedido_id",
        "inner",
    )
    released_lines = released_lines.join(
        deletions.lines.select("item_id", F.col("turn").alias("removed_at")),
        "item_id",
        "left",
    )
    release_totals = (
        union_all(
            [
                released_lines.filter(
                    ~is_true(F.col("removed_at") < F.col("released_at"))
                ),
                removals,
            ]
        )
        .groupBy("released_at", "producto_id")
        .agg(F.sum("cantidad").alias("units"), F.count_if("deleted").alias("lines"))
    )
    legs = [
        _make_leg("product", _STOCK, F.col("units")),
        _make_leg("product", _LINES, -F.col("lines")),
    ]
    return _build_ledger_entries(
        skew_join(release_totals, products, "producto_id", "inner"), legs, _STORED_LINES
    )
