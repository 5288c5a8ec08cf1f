"""Pure Python reference implementations of the request jobs that process requests sequentially.

Each implementation returns the job's report and mutates the input tables to their final state.
"""

from collections import Counter, defaultdict

from mostrador.domain import ORDER_STATES

STATES = (*ORDER_STATES, None)
OPEN_STATES = ("pendiente", "procesando", None)


def get_ordered_requests(tables, *request_types):
    deduplicated = {
        row["solicitud_id"]: row
        for row in tables["solicitudes"]
        if row["tipo"] in request_types
    }
    return sorted(
        deduplicated.values(), key=lambda row: (row["emitida_en"], row["solicitud_id"])
    )


def pick(row, *names):
    return {name: row[name] for name in names}


def has_insufficient_stock(product, units):
    return product["stock"] is not None and product["stock"] < units


def adjust_stock(product, units):
    if product and product["stock"] is not None:
        product["stock"] += units


def is_positive(number):
    return number is not None and number > 0


def is_non_negative(number):
    return number is not None and number >= 0


def update_order(order, request, audit_log, **updates):
    previous = dict(order)
    order.update(updates)
    states = previous["estado"], order["estado"]
    if previous["total"] != order["total"] or (
        None not in states and states[0] != states[1]
    ):
        audit_log.append(
            dict(
                solicitud_id=request["solicitud_id"],
                pedido_id=order["pedido_id"],
                estado_anterior=previous["estado"],
                estado_nuevo=order["estado"],
                total_anterior=previous["total"],
                total_nuevo=order["total"],
                modificado_en=request["emitida_en"],
            )
        )


def change_order_states(tables):
    orders = tables.by_id("pedidos")
    customers = tables.by_id("clientes")
    for request in get_ordered_requests(tables, "estado"):
        order = orders.get(request["pedido_id"])
        if not order or order["cliente_id"] not in customers:
            outcome = "not_found"
            old_state = None
            new_state = None
        else:
            old_state = order["estado"]
            if old_state == "cancelado":
                outcome = "order_cancelled"
            else:
                outcome = "applied" if request["estado"] in STATES else "bad_state"
            new_state = order["estado"] = (
                request["estado"] if outcome == "applied" else old_state
            )
        yield dict(
            pick(request, "solicitud_id", "pedido_id"),
            outcome=outcome,
            estado_anterior=old_state,
            estado_nuevo=new_state,
        )


def try_edit_order(order, request, audit_log):
    """Apply a direct order edit if it is valid, and return whether it was applied."""
    if not is_non_negative(request["importe"]) or request["estado"] not in STATES:
        return False
    if order["estado"] == "cancelado" and request["estado"] not in ("cancelado", None):
        return False
    update_order(
        order, request, audit_log, estado=request["estado"], total=request["importe"]
    )
    return True


def audit_order_updates(tables):
    orders = tables.by_id("pedidos")
    audit_log = tables.setdefault("pedidos_log", [])
    for request in get_ordered_requests(tables, "editar_pedido"):
        if request["pedido_id"] in orders:
            try_edit_order(orders[request["pedido_id"]], request, audit_log)
    return audit_log


def stream_order_audit(tables):
    orders = tables.by_id("pedidos")
    outcome_counts = defaultdict(Counter)
    audit_logs = defaultdict(list)
    for request in get_ordered_requests(tables, "editar_pedido"):
        if (order_id := request["pedido_id"]) in orders:
            outcome_counts[order_id][
                try_edit_order(orders[order_id], request, audit_logs[order_id])
            ] += 1
    for order_id, counts in outcome_counts.items():
        yield dict(
            pick(orders[order_id], "pedido_id", "estado", "total"),
            applied=counts[True],
            refused=counts[False],
            logged=len(audit_logs[order_id]),
        )


def build_order_line(request, price):
    line = pick(request, "pedido_id", "producto_id", "cantidad")
    return dict(
        line, item_id=None, precio_unitario=price, subtotal=price * request["cantidad"]
    )


def add_order_items(tables):
    orders = tables.by_id("pedidos")
    products = tables.by_id("productos")
    audit_log = tables.setdefault("pedidos_log", [])
    order_totals = Counter()
    for line in tables["items_pedido"]:
        order_totals[line["pedido_id"]] += line["subtotal"]
    for request in get_ordered_requests(tables, "agregar_item"):
        order = orders.get(request["pedido_id"])
        product = products.get(request["producto_id"])
        units = request["cantidad"]
        row = dict(pick(request, "solicitud_id", "pedido_id", "producto_id"))
        row |= dict.fromkeys(
            ["precio_unitario", "subtotal", "stock_after", "total_after"]
        )
        if not order:
            yield dict(row, outcome="order_not_found")
        elif order["estado"] not in OPEN_STATES:
            yield dict(row, outcome="order_closed")
        elif not product or not product["activo"]:
            yield dict(row, outcome="product_unavailable")
        elif not is_positive(units):
            yield dict(row, outcome="bad_quantity")
        elif has_insufficient_stock(product, units):
            yield dict(row, outcome="no_stock")
        else:
            line = build_order_line(request, product["precio"])
            tables["items_pedido"].append(line)
            adjust_stock(product, -units)
            order_totals[order["pedido_id"]] += line["subtotal"]
            update_order(
                order, request, audit_log, total=order_totals[order["pedido_id"]]
            )
            row |= pick(line, "precio_unitario", "subtotal")
            yield dict(
                row,
                outcome="accepted",
                stock_after=product["stock"],
                total_after=order["total"],
            )


def insert_items_checked(tables):
    orders = tables.by_id("pedidos")
    products = tables.by_id("productos")
    for request in get_ordered_requests(tables, "insertar_item"):
        product = products.get(request["producto_id"])
        units = request["cantidad"]
        foreign_keys = request["pedido_id"], request["producto_id"]
        if product and units is not None and has_insufficient_stock(product, units):
            outcome = "no_stock"
        elif (
            None in foreign_keys
            or not is_positive(units)
            or not is_non_negative(request["importe"])
        ):
            outcome = "bad_value"
        elif not product or request["pedido_id"] not in orders:
            outcome = "unknown_reference"
        else:
            outcome = "inserted"
            tables["items_pedido"].append(build_order_line(request, request["importe"]))
            adjust_stock(product, -units)
        yield dict(
            pick(request, "solicitud_id", "producto_id"),
            outcome=outcome,
            stock_after=product and product["stock"],
        )


def stream_stock_levels(tables):
    orders = tables.by_id("pedidos")
    products = tables.by_id("productos")
    stock_levels = {}
    for request in get_ordered_requests(tables, "insertar_item"):
        product_id = request["producto_id"]
        units = request["cantidad"]
        if (
            request["pedido_id"] in orders
            and product_id in products
            and is_positive(units)
            and is_non_negative(request["importe"])
        ):
            product = products[product_id]
            stock_level = stock_levels.setdefault(
                product_id,
                dict(
                    producto_id=product_id,
                    stock_before=product["stock"],
                    accepted=0,
                    refused=0,
                    units_taken=0,
                ),
            )
            if has_insufficient_stock(product, units):
                stock_level["refused"] += 1
            else:
                stock_level["accepted"] += 1
                stock_level["units_taken"] += units
                adjust_stock(product, -units)
            stock_level["stock_after"] = product["stock"]
    return stock_levels.values()


def apply_price_change(product, new_price):
    if new_price is not None and new_price < product["precio"] / 2:
        return "drop_too_large"
    if not is_positive(new_price):
        return "bad_price"
    product["precio"] = new_price
    return "applied"


def guard_price_changes(tables):
    products = tables.by_id("productos")
    for request in get_ordered_requests(tables, "precio"):
        product = products.get(request["producto_id"])
        row = dict(
            pick(request, "solicitud_id", "producto_id"),
            precio_anterior=product and product["precio"],
        )
        outcome = (
            apply_price_change(product, request["importe"]) if product else "not_found"
        )
        yield dict(row, outcome=outcome, precio_nuevo=product and product["precio"])


def apply_stock_transfer(source, target, units):
    if not source or not target:
        return "not_found"
    if not is_positive(units):
        return "bad_quantity"
    if has_insufficient_stock(source, units):
        return "no_stock"
    adjust_stock(source, -units)
    adjust_stock(target, units)
    return "moved"


def transfer_stock(tables):
    products = tables.by_id("productos")
    for request in get_ordered_requests(tables, "transferir"):
        source = products.get(request["producto_id"])
        target = products.get(request["destino_id"])
        outcome = apply_stock_transfer(source, target, request["cantidad"])
        stock_after = (
            (source["stock"], target["stock"]) if outcome == "moved" else (None, None)
        )
        row = pick(request, "solicitud_id", "producto_id", "destino_id")
        yield dict(
            row,
            outcome=outcome,
            source_after=stock_after[0],
            target_after=stock_after[1],
        )


class ReplayModel:
    """Replay all request types against shared tables. Each handler returns a rejection reason, or None on success."""

    def __init__(self, tables):
        self.tables, self.log = tables, []
        self.customers, self.orders, self.products = map(
            tables.by_id, ("clientes", "pedidos", "productos")
        )
        self.stored_lines = tables.by_id("items_pedido")
        self.documents = set(tables.by_id("catalogo"))
        self.lines_of = defaultdict(dict)
        self.references = Counter()
        self.erased, self.retired = set(), set()
        for item_id, line in self.stored_lines.items():
            self._attach(item_id, line)

    def run(self):
        for request in get_ordered_requests(
            self.tables, *{row["tipo"] for row in self.tables["solicitudes"]}
        ):
            reason = getattr(self, request["tipo"], lambda _: "unknown_kind")(request)
            item_added = not reason and request["tipo"] in (
                "agregar_item",
                "insertar_item",
            )
            yield dict(
                pick(request, "solicitud_id", "tipo"),
                reason=reason,
                applied=not reason,
                stock_after=(
                    self.products[request["producto_id"]]["stock"]
                    if item_added
                    else None
                ),
                total_after=(
                    self.orders[request["pedido_id"]]["total"] if item_added else None
                ),
            )

    def final_tables(self):
        return dict(
            clientes=self.customers.values(),
            direcciones=[
                row
                for row in self.tables["direcciones"]
                if row["cliente_id"] not in self.erased
            ],
            pedidos=self.orders.values(),
            productos=self.products.values(),
            producto_atributos=[
                row
                for row in self.tables["producto_atributos"]
                if row["producto_id"] not in self.retired
            ],
            items_pedido=[
                line for lines in self.lines_of.values() for line in lines.values()
            ],
            pedidos_log=self.log,
        )

    def _attach(self, key, line):
        self.lines_of[line["pedido_id"]][key] = line
        self.references[line["producto_id"]] += 1

    def _give_back(self, line):
        adjust_stock(self.products.get(line["producto_id"]), line["cantidad"])

    def _detach(self, key, line):
        self._give_back(line)
        del self.lines_of[line["pedido_id"]][key]
        self.references[line["producto_id"]] -= 1

    def _retotal(self, order_id, request):
        if order_id in self.orders:
            total = sum(line["subtotal"] for line in self.lines_of[order_id].values())
            update_order(self.orders[order_id], request, self.log, total=total)

    def _sell(self, request, product, price):
        adjust_stock(product, -request["cantidad"])
        self._attach(("new", request["solicitud_id"]), build_order_line(request, price))

    def estado(self, request):
        order = self.orders.get(request["pedido_id"])
        if not order or order["cliente_id"] not in self.customers:
            return "not_found"
        if order["estado"] == "cancelado":
            return "order_cancelled"
        if request["estado"] not in STATES:
            return "bad_state"
        update_order(order, request, self.log, estado=request["estado"])

    def editar_pedido(self, request):
        if request["pedido_id"] not in self.orders:
            return "not_found"
        if not is_non_negative(request["importe"]):
            return "bad_total"
        if request["estado"] not in STATES:
            return "bad_state"
        if not try_edit_order(self.orders[request["pedido_id"]], request, self.log):
            return "order_cancelled"

    def cancelar(self, request):
        order = self.orders.get(request["pedido_id"])
        if not order:
            return "not_found"
        if order["estado"] in ("entregado", "cancelado"):
            return (
                "delivered" if order["estado"] == "entregado" else "already_cancelled"
            )
        for line in self.lines_of[order["pedido_id"]].values():
            self._give_back(line)
        update_order(order, request, self.log, estado="cancelado")

    def agregar_item(self, request):
        order = self.orders.get(request["pedido_id"])
        product = self.products.get(request["producto_id"])
        if not order:
            return "order_not_found"
        if order["estado"] not in OPEN_STATES:
            return "order_closed"
        if not product or not product["activo"]:
            return "product_unavailable"
        if not is_positive(request["cantidad"]):
            return "bad_quantity"
        if has_insufficient_stock(product, request["cantidad"]):
            return "no_stock"
        self._sell(request, product, product["precio"])
        self._retotal(request["pedido_id"], request)

    def insertar_item(self, request):
        product = self.products.get(request["producto_id"])
        units = request["cantidad"]
        price = request["importe"]
        if product and units is not None and has_insufficient_stock(product, units):
            return "no_stock"
        if (
            None in (request["pedido_id"], request["producto_id"])
            or not is_positive(units)
            or not is_non_negative(price)
        ):
            return "bad_value"
        if not product or request["pedido_id"] not in self.orders:
            return "unknown_reference"
        self._sell(request, product, price)

    def quitar_item(self, request):
        line = self.stored_lines.get(request["item_id"])
        if not line or line["item_id"] not in self.lines_of[line["pedido_id"]]:
            return "not_found"
        self._detach(line["item_id"], line)
        self._retotal(line["pedido_id"], request)

    def borrar_pedido(self, request):
        if not self.orders.pop(request["pedido_id"], None):
            return "not_found"
        for key, line in list(self.lines_of[request["pedido_id"]].items()):
            self._detach(key, line)

    def borrar_cliente(self, request):
        if not self.customers.pop(request["cliente_id"], None):
            return "not_found"
        self.erased.add(request["cliente_id"])
        for order in [
            order
            for order in self.orders.values()
            if order["cliente_id"] == request["cliente_id"]
        ]:
            self.borrar_pedido(order)

    def borrar_producto(self, request):
        if request["producto_id"] not in self.products:
            return "not_found"
        if self.references[request["producto_id"]]:
            return "restricted"
        self.retired.add(self.products.pop(request["producto_id"])["producto_id"])

    def precio(self, request):
        product = self.products.get(request["producto_id"])
        outcome = (
            apply_price_change(product, request["importe"]) if product else "not_found"
        )
        return None if outcome == "applied" else outcome

    def transferir(self, request):
        source = self.products.get(request["producto_id"])
        target = self.products.get(request["destino_id"])
        outcome = apply_stock_transfer(source, target, request["cantidad"])
        return None if outcome == "moved" else outcome

    def doc_insertar(self, request):
        if request["producto_id"] is None:
            return "no_id"
        if request["producto_id"] in self.documents:
            return "already_exists"
        self.documents.add(request["producto_id"])

    def doc_actualizar(self, request):
        if request["producto_id"] not in self.documents:
            return "no_id" if request["producto_id"] is None else "not_found"

    def doc_borrar(self, request):
        return self.doc_actualizar(request) or self.documents.remove(
            request["producto_id"]
        )
