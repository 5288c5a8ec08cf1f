"""Pure Python reference implementations of the catalog jobs, using the standard library's JSON parser."""

import json
import math
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

from mostrador.sources.schemas import SPEC_COLUMNS
from tests.one_at_a_time import get_ordered_requests, pick


class JsonNumber(float):
    """A JSON number that preserves its original text representation."""

    def __init__(self, literal):
        self.written = literal


def _reject_constant(constant):
    raise ValueError(constant)


def load(text):
    return json.loads(
        text,
        parse_int=JsonNumber,
        parse_float=JsonNumber,
        parse_constant=_reject_constant,
    )


def parse_specs(text):
    try:
        value = load(text or "")
    except ValueError:
        return {}
    return value if isinstance(value, dict) else {}


def json_type(value):
    return {
        str: "string",
        JsonNumber: "number",
        bool: "boolean",
        list: "array",
        dict: "object",
    }.get(type(value), "null")


def compact(value):
    if isinstance(value, list):
        return "[" + ",".join(map(compact, value)) + "]"
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{compact(key)}:{compact(item)}" for key, item in value.items())
            + "}"
        )
    return (
        value.written
        if isinstance(value, JsonNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def as_text(value):
    return value if isinstance(value, str) else compact(value)


def to_canonical_json(specs):
    return compact(dict(sorted(specs.items())))


def build_spec_fields(specs):
    return dict(spec_keys=",".join(sorted(specs)), specs=to_canonical_json(specs))


def cast_value(value, sql_type):
    if sql_type in ("string", "boolean"):
        return value if json_type(value) == sql_type else None
    if not isinstance(value, JsonNumber):
        return None
    if sql_type == "int":
        return (
            int(value)
            if -(2**31) <= value < 2**31 and Decimal(value.written) == int(value)
            else None
        )
    if sql_type == "double":
        return float(value)
    rounded = Decimal(value.written).quantize(Decimal("0.1"), ROUND_HALF_UP)
    return rounded if abs(rounded) < 1000 else None


def entries(value):
    return value if isinstance(value, list) else [] if value is None else [value]


def documents(tables):
    return [dict(row, spec=parse_specs(row["specs"])) for row in tables["catalogo"]]


def has_finite_price(document):
    return document["precio"] is not None and math.isfinite(document["precio"])


def round_to_cents(price):
    return float(Decimal(repr(price)).quantize(Decimal("0.01"), ROUND_HALF_EVEN))


def group_by(rows, name):
    groups = defaultdict(list)
    for row in rows:
        groups[row[name]].append(row)
    return groups


def find_documents(tables):
    for doc in documents(tables):
        if doc["categoria"] == "Laptops":
            projected_specs = {
                key: value for key, value in doc["spec"].items() if key == "ram_gb"
            }
            yield dict(
                pick(doc, "_id", "nombre", "categoria", "precio"),
                specs=compact(projected_specs),
            )


def catalog_spec_search(tables):
    for doc in documents(tables):
        values = defaultdict(
            list, {key: entries(value) for key, value in doc["spec"].items()}
        )
        ram_values = [
            value for value in values["ram_gb"] if isinstance(value, JsonNumber)
        ]
        matches = dict(
            under_200=doc["activo"] and has_finite_price(doc) and doc["precio"] < 200,
            big_laptops=doc["categoria"] == "Laptops"
            and doc["activo"]
            and max(ram_values, default=0) >= 32,
            ips_4k=doc["categoria"] == "Monitores"
            and "3840x2160" in values["resolution"]
            and "IPS" in values["panel_type"],
            usb_c="USB-C" in values["ports"],
            wireless=doc["activo"]
            and any(value is True for value in values["wireless"]),
        )
        yield from (
            dict(pick(doc, "_id", "nombre", "categoria", "precio"), search_name=name)
            for name in matches
            if matches[name]
        )


def get_page_type(doc):
    if doc["categoria"] == "Periféricos" and "dpi" in doc["spec"]:
        return "mouse"
    return {"Laptops": "laptop", "Monitores": "monitor"}.get(doc["categoria"])


def catalog_product_pages(tables):
    page_schemas = dict(
        laptop=dict(ram_gb="double", cpu="string", screen_inch="double"),
        monitor=dict(resolution="string", panel_type="string", refresh_hz="double"),
        mouse=dict(dpi="double", wireless="boolean"),
    )
    null_defaults = {key: None for schema in page_schemas.values() for key in schema}

    def price_sort_key(doc):
        price = doc["precio"]
        return (
            (0, 0) if price is None else (1, 0) if math.isnan(price) else (2, price)
        ), doc["_id"]

    for page, schema in page_schemas.items():
        page_docs = sorted(
            (
                doc
                for doc in documents(tables)
                if doc["activo"] and get_page_type(doc) == page
            ),
            key=price_sort_key,
        )
        for rank, doc in enumerate(page_docs, start=1):
            values = {
                key: cast_value(doc["spec"].get(key), sql_type)
                for key, sql_type in schema.items()
            }
            yield dict(
                pick(doc, "_id", "nombre", "precio"), page=page, place=rank
            ) | null_defaults | values


def catalog_price_stats(tables):
    for category, docs in group_by(
        (doc for doc in tables["catalogo"] if doc["activo"]), "categoria"
    ).items():
        prices = [doc["precio"] for doc in docs if has_finite_price(doc)]
        mean = sum(prices) / len(prices) if prices else None
        stats = (
            (
                mean,
                round_to_cents(mean),
                round_to_cents(min(prices)),
                round_to_cents(max(prices)),
            )
            if prices
            else [None] * 4
        )
        stat_fields = zip(
            ("mean_price", "precio_promedio", "precio_min", "precio_max"), stats
        )
        yield dict(stat_fields, categoria=category, total_productos=len(docs))


def catalog_discounted_laptops(tables):
    laptops = [
        doc
        for doc in documents(tables)
        if doc["categoria"] == "Laptops" and doc["activo"] and has_finite_price(doc)
    ]
    for rank, doc in enumerate(
        sorted(laptops, key=lambda doc: (doc["precio"], doc["_id"]))[:3], start=1
    ):
        ram_gb = cast_value(doc["spec"].get("ram_gb"), "double")
        yield dict(
            pick(doc, "_id", "nombre", "precio"),
            place=rank,
            precio_con_10pct=round_to_cents(doc["precio"] * 0.9),
            ram_gb=ram_gb,
        )


def catalog_port_counts(tables):
    monitors = [doc for doc in documents(tables) if doc["categoria"] == "Monitores"]
    counts = Counter(
        (json_type(port), as_text(port))
        for doc in monitors
        for port in entries(doc["spec"].get("ports"))
    )
    return [
        dict(json_type=value_type, port=port, entries=count)
        for (value_type, port), count in counts.items()
    ]


def catalog_category_coverage(tables):
    for category, docs in group_by(documents(tables), "categoria").items():
        active_docs = [doc for doc in docs if doc["activo"]]
        yield dict(
            categoria=category,
            document_count=len(docs),
            active_count=len(active_docs),
            active_under_500=sum(
                has_finite_price(doc) and doc["precio"] < 500 for doc in active_docs
            ),
            covered=sum(get_page_type(doc) is not None for doc in docs),
            is_large=len(docs) >= 12500,
            example_id=min((doc["_id"] for doc in active_docs), default=None),
        )


def catalog_shape_profile(tables):
    for category, docs in group_by(documents(tables), "categoria").items():
        counts = Counter(
            (key, json_type(value))
            for doc in docs
            for key, value in doc["spec"].items()
        )
        distinct_type_counts = Counter(
            key for key, value_type in counts if value_type != "null"
        )
        for (key, value_type), count in counts.items():
            yield dict(
                categoria=category,
                spec_key=key,
                json_type=value_type,
                document_count=count,
                share=count / len(docs),
                mixed=distinct_type_counts[key] > 1,
            )


def sales_by_spec(tables):
    specs_by_id = {doc["_id"]: doc["spec"] for doc in documents(tables)}
    lines_by_spec = defaultdict(list)
    for line in tables["items_pedido"]:
        for key in ("ram_gb", "panel_type", "wireless"):
            value = specs_by_id.get(line["producto_id"], {}).get(key)
            if json_type(value) in ("string", "number", "boolean"):
                lines_by_spec[key, json_type(value), as_text(value)].append(line)
    for value, lines in lines_by_spec.items():
        yield dict(
            zip(("atributo", "json_type", "valor"), value),
            product_count=len(group_by(lines, "producto_id")),
            line_count=len(lines),
            unidades=sum(line["cantidad"] for line in lines),
            ingresos=sum(line["subtotal"] for line in lines),
        )


def format_spec_summary(doc):
    formatted_specs = {
        key: str(value) if value is None or isinstance(value, bool) else as_text(value)
        for key, value in doc["spec"].items()
    }
    template = {
        "Laptops": '{ram_gb}GB RAM · {cpu} · {screen_inch}"',
        "Monitores": "{resolution} · {panel_type} · {refresh_hz}Hz",
        "Componentes": "vram_gb" in formatted_specs
        and "{vram_gb}GB VRAM · {tdp_watts}W · {connector}",
        "Almacenamiento": "{capacity_gb}GB {tipo} · {interface}",
    }.get(doc["categoria"])
    if template:
        return template.format_map(defaultdict(lambda: None, formatted_specs))
    return (
        ", ".join(f"{key}: {value}" for key, value in list(formatted_specs.items())[:3])
        or None
    )


def iter_receipt_orders(tables):
    """Yield (order, customer, lines) for each order that qualifies for a receipt."""
    customers = tables.by_id("clientes")
    lines_by_order = group_by(tables["items_pedido"], "pedido_id")
    for order in tables["pedidos"]:
        is_shipped = order["estado"] in ("enviado", "entregado")
        if (
            is_shipped
            and order["cliente_id"] in customers
            and 2 <= len(lines_by_order[order["pedido_id"]]) <= 4
        ):
            yield order, customers[order["cliente_id"]], lines_by_order[
                order["pedido_id"]
            ]


def order_receipt_lines(tables):
    catalog = {doc["_id"]: doc for doc in documents(tables)}
    for order, customer, lines in iter_receipt_orders(tables):
        for line in lines:
            doc = catalog.get(
                line["producto_id"], dict(nombre=None, categoria=None, spec={})
            )
            yield dict(
                line | pick(order, "estado", "total"),
                cliente=customer["nombre"],
                fecha=order["fecha_pedido"] and order["fecha_pedido"].date(),
                nombre=(
                    f"producto_id={line['producto_id']}"
                    if doc["nombre"] is None
                    else doc["nombre"]
                ),
                categoria="—" if doc["categoria"] is None else doc["categoria"],
                spec_text=format_spec_summary(doc),
            )


def get_load_outcome(text):
    if text is None:
        return "no_specs"
    try:
        return "loaded" if isinstance(load(text), dict) else "not_object"
    except ValueError:
        return "malformed"


def catalog_load(tables):
    for doc in documents(tables):
        outcome = get_load_outcome(doc["specs"])
        count, keys = (
            (len(doc["spec"]), ",".join(sorted(doc["spec"])))
            if outcome == "loaded"
            else (None, None)
        )
        yield dict(_id=doc["_id"], outcome=outcome, key_count=count, spec_keys=keys)


def catalog_set_backlit(tables):
    for doc in documents(tables):
        if doc["categoria"] == "Periféricos" and "switch_type" in doc["spec"]:
            yield dict(
                build_spec_fields(doc["spec"] | {"backlit": True}),
                _id=doc["_id"],
                modified=doc["spec"].get("backlit") is not True,
            )


def catalog_apply_changes(tables):
    catalog = {doc["_id"]: doc for doc in documents(tables)}
    applied_counts = Counter()
    for request in get_ordered_requests(
        tables, "doc_insertar", "doc_actualizar", "doc_borrar"
    ):
        doc_id = request["producto_id"]
        request_type = request["tipo"]
        units = request["cantidad"]
        price = None if request["importe"] is None else float(request["importe"])
        is_applicable = (doc_id in catalog) != (request_type == "doc_insertar")
        applied_counts[doc_id] += is_applicable
        if is_applicable and request_type == "doc_insertar":
            catalog[doc_id] = dict(
                pick(request, "nombre", "categoria"),
                precio=price,
                stock=units,
                spec=parse_specs(request["specs"]),
            )
        elif is_applicable and request_type == "doc_borrar":
            del catalog[doc_id]
        elif is_applicable:
            doc = catalog[doc_id]
            doc["precio"] = doc["precio"] if price is None else price
            doc["stock"] = (
                doc["stock"] if units is None else (doc["stock"] or 0) + units
            )
            doc["spec"] |= parse_specs(request["specs"])
    fields = ("nombre", "categoria", "precio", "stock")
    for doc_id in applied_counts.keys() - {None}:
        doc = catalog.get(doc_id)
        values = (
            pick(doc, *fields) | build_spec_fields(doc["spec"])
            if doc
            else dict.fromkeys([*fields, "spec_keys", "specs"])
        )
        yield dict(
            values,
            _id=doc_id,
            applied=applied_counts[doc_id],
            present=doc_id in catalog,
        )


def catalog_to_attributes(tables):
    for doc in documents(tables):
        for key, value in doc["spec"].items():
            if value is not None:
                yield dict(
                    producto_id=doc["_id"],
                    atributo=key,
                    json_type=json_type(value),
                    valor=as_text(value),
                )


def catalog_to_spec_columns(tables):
    for doc in documents(tables):
        spec = doc["spec"]
        values = {
            name: cast_value(spec.get(name), sql_type)
            for name, sql_type in SPEC_COLUMNS.items()
        }
        if isinstance(spec.get("ports"), list) and set(
            map(json_type, spec["ports"])
        ) == {"string"}:
            values["ports"] = ", ".join(spec["ports"])
        yield dict(
            values,
            _id=doc["_id"],
            left_over=sum(
                spec[key] is not None and values.get(key) is None for key in spec
            ),
        )


def category_spec_tables(tables):
    table_configs = {
        "Laptops": ("laptops", None, dict(ram_gb="int", cpu="string")),
        "Monitores": ("monitores", None, dict(resolution="string", refresh_hz="int")),
        "Periféricos": ("ratones", "dpi", dict(dpi="int", wireless="boolean")),
        "Componentes": ("gpus", "vram_gb", dict(vram_gb="int", tdp_watts="int")),
        "Impresión": (
            "impresoras",
            "pages_per_min",
            dict(pages_per_min="int", color_print="boolean", cartridge_type="string"),
        ),
    }
    null_defaults = dict(
        {key: None for _, _, schema in table_configs.values() for key in schema},
        spec_table=None,
    )
    specs_by_id = {}
    for doc in documents(tables):
        table_name, required_key, schema = table_configs.get(
            doc["categoria"], (None, None, {})
        )
        if required_key is None or required_key in doc["spec"]:
            specs_by_id[doc["_id"]] = dict(
                {key: cast_value(doc["spec"].get(key), schema[key]) for key in schema},
                spec_table=table_name,
            )
    low_price_products = (
        product for product in tables["productos"] if product["precio"] < 300
    )
    return [
        pick(product, "producto_id", "nombre", "precio")
        | null_defaults
        | specs_by_id.get(product["producto_id"], {})
        for product in low_price_products
    ]


def consolidate_product_specs(tables):
    attributes_by_product = group_by(tables["producto_atributos"], "producto_id")
    for product in tables["productos"]:
        attributes = {
            row["atributo"]: row["valor"]
            for row in attributes_by_product[product["producto_id"]]
        }
        non_null_columns = {
            name: product[name] for name in SPEC_COLUMNS if product[name] is not None
        }
        columns = {
            name: value if isinstance(value, str | bool) else JsonNumber(str(value))
            for name, value in non_null_columns.items()
        }
        yield dict(
            build_spec_fields(attributes | columns),
            producto_id=product["producto_id"],
            from_columns=len(columns),
            from_attributes=len(attributes.keys() - columns),
            overridden=len(attributes.keys() & columns),
        )


def catalog_typed_layout(tables, least_share=Decimal("0.001")):
    values_by_key = defaultdict(list)
    for document in tables["catalogo"]:
        for key, value in parse_specs(document["specs"]).items():
            values_by_key[key] += [] if value is None else [value]
    for key, values in values_by_key.items():
        column_type = max(
            ("number", "boolean", "string"), key=list(map(json_type, values)).count
        )
        if typed_values := [
            value for value in values if json_type(value) == column_type
        ]:
            numbers = list(map(float, typed_values)) if column_type == "number" else []
            yield dict(
                spec_key=key,
                column_type=column_type,
                typed_count=len(typed_values),
                other_count=len(values) - len(typed_values),
                lowest=min(numbers, default=None),
                highest=max(numbers, default=None),
                has_column=len(typed_values) >= least_share * len(tables["catalogo"]),
            )


def spec_source_conflicts(tables):
    products = tables.by_id("productos")
    source_values = defaultdict(
        lambda: dict.fromkeys(("column_value", "attribute_value", "document_value"))
    )
    for product_id, product in products.items():
        for key in (key for key in SPEC_COLUMNS if product[key] is not None):
            text = str(product[key])
            source_values[product_id, key]["column_value"] = (
                text.lower() if key == "wireless" else text
            )
    for row in tables["producto_atributos"]:
        source_values[row["producto_id"], row["atributo"]]["attribute_value"] = row[
            "valor"
        ]
    for document in tables["catalogo"]:
        for key, value in parse_specs(document["specs"]).items():
            is_string_array = isinstance(value, list) and set(
                map(json_type, value)
            ) == {"string"}
            if value is not None:
                source_values[document["_id"], key]["document_value"] = (
                    ", ".join(value) if is_string_array else as_text(value)
                )
    for (product_id, key), values in source_values.items():
        non_null_values = [text for text in values.values() if text is not None]
        normalized_values = {
            Decimal(text) if re.fullmatch(r" *[+-]?[0-9]+(\.[0-9]+)? *", text) else text
            for text in non_null_values
        }
        if product_id in products and len(normalized_values) > 1:
            yield dict(values, producto_id=product_id, spec_key=key)
