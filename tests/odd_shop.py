"""A small shop dataset of edge cases: nulls, orphaned rows, ties, duplicates, extreme values and hot keys.

All names, emails, phone numbers and malformed strings are synthetic test data.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from mostrador.domain import ORDER_STATES
from mostrador.sources.feed import REQUEST_FIELDS

TABLE_NAMES = (
    "categorias clientes direcciones productos pedidos items_pedido producto_atributos catalogo "
    "pedidos_completos productos_bad solicitudes resenas_recibidas"
).split()

LARGE_ID = 2**40
INT_MAX = 2**31 - 1
CUSTOMER_IDS = [*range(1, 40), LARGE_ID]
PRODUCT_IDS = [*range(1, 160), LARGE_ID]
ORDER_IDS = [*range(1, 200), LARGE_ID]
LINE_IDS = [*range(1, 500), LARGE_ID]

CATEGORIES = "Laptops Periféricos Monitores Almacenamiento Redes Audio Impresión Componentes Muebles Vacía".split()
STATES = [
    *ORDER_STATES,
    *ORDER_STATES,
    "enviado",
    "pendiente",
    None,
    "Enviado",
    "cancelado ",
]
CUSTOMER_NAMES = [
    "Ana Ruiz",
    "ana ruiz",
    "Éloi",
    "Éloi",
    "",
    'Luz "La Rápida"\nSol',
    "😀",
    "～",
    "N" * 101,
]
EMAILS = [
    *(f"buyer{number}@example.com" for number in range(60)),
    *(
        "BUYER1@example.com",
        " buyer2@example.com ",
        "Ñ@example.com",
        "ñ@example.com",
        "😀@example.com",
    ),
    *("～@example.com", "BUYER59@EXAMPLE.COM", "", "  "),
]
NOUNS = (
    "Laptop LAPTOPS minilaptop laptop Teclado RATÓN raton webcam SSD hdd Router switch Auriculares soundbar Tóner "
    "GPU cpu programa placa Gaming GAMING ΟΔΟΣ 😀 ～"
).split()
DESCRIPTIONS = [
    None,
    "",
    "Teclados inalámbricos para el laptop",
    "INALÁMBRICA: teclado_de-viaje, 2 usos; los dos",
    "lap top gamin ming apto",
    "clases de cosas " * 1500 + "laptop",
]
VALUES = [
    "8",
    "16",
    " 32 ",
    "+8",
    "-8",
    "0064",
    "8.0",
    "8 GB",
    "",
    "n/d",
    "\t8",
    "8\n",
    "٨",
    "2147483648",
    "9" * 30,
]

JSON_VALUES = [
    *(
        "16",
        "32",
        "64.0",
        "1.50",
        "1e3",
        "-0",
        "15.65",
        "999.95",
        "2147483648",
        "true",
        "false",
        "null",
    ),
    *(
        '"64"',
        '"true"',
        '""',
        '"IPS"',
        '"USB-C"',
        '"3840x2160"',
        '"|7|"',
        '"S\\u00f3lido \\"x\\"\\n"',
        '"[1]"',
    ),
    *(
        "[]",
        '["USB-C", "HDMI", "HDMI"]',
        '["USB-C",null,2.0]',
        "[16, 64]",
        "[true]",
        '[["USB-C"],{"a":1}]',
    ),
    *("{}", '{"z": 1.10, "a": ["ó😀", {"k": null}]}'),
]
JSON_KEYS = (
    "ram_gb cpu screen_inch resolution panel_type refresh_hz ports ports dpi wireless vram_gb tdp_watts tipo "
    "switch_type backlit pages_per_min color_print capacity_gb Wireless rev.placa garant\\u00eda"
).split() + ["uso previsto", ""]
NON_OBJECT_SPECS = [
    None,
    "",
    "null",
    "[]",
    "7",
    '"x"',
    '[{"dpi":1}]',
    '{"dpi":',
    '{"dpi":1} x',
    "{}{}",
    "{'dpi':1}",
    '{"dpi":NaN}',
]


class _RandomDataGenerator(random.Random):
    def pick(self, *options):
        return self.choice(options)

    def maybe(self, value):
        return None if self.random() < 0.08 else value

    def reference(self, ids):
        """Return a skewed foreign key: a third of the values are the first id, and a few match no row."""
        return ids[0] if self.random() < 1 / 3 else self.choice([*ids, 777, 778, 779])

    def money(self, *extremes):
        typical_amount = Decimal(self.randrange(1, 60000)) / 100
        return (
            Decimal(self.choice(extremes))
            if extremes and self.random() < 0.2
            else typical_amount
        )

    def moment(self):
        boundary_ts = self.pick(
            datetime(2025, 10, 3),
            datetime(2025, 12, 2),
            datetime(2025, 12, 2, 12),
            datetime(2025, 9, 7),
        )
        random_ts = datetime(2026, 1, 5) - timedelta(
            microseconds=self.randrange(200 * 86400 * 10**6)
        )
        return self.maybe(self.pick(boundary_ts, random_ts, random_ts))

    def product_name(self):
        return self.pick(
            "Gaming Laptop",
            f"{self.choice(NOUNS)} {self.randrange(4)}",
            f"{self.choice(NOUNS)} 1",
        )

    def specs(self):
        if self.random() < 0.15:
            return self.choice(NON_OBJECT_SPECS)
        members = [
            f'"{self.choice(JSON_KEYS)}" : {self.choice(JSON_VALUES)}'
            for _ in range(self.randrange(14))
        ]
        members += self.pick(
            [],
            [],
            ['"resolution":"3840x2160"', '"panel_type":["IPS"]'],
            ['"backlit":true'],
        )
        return " {" + self.pick(",", ",\n ").join(members) + "}\r\n"

    def product(self, product_id):
        return dict(
            producto_id=product_id,
            nombre=self.product_name(),
            descripcion=self.choice(DESCRIPTIONS),
            precio=self.money("100", "200", "300", "500", "0.10", "0.49", "0", "-3.50"),
            stock=self.pick(0, 0, 3, 8, 20, 40, 40, None, -2, INT_MAX),
            categoria_id=self.pick(*range(1, 10), 1, 2, 8, 8, 99, None),
            fecha_creacion=self.moment(),
            activo=self.pick(True, True, True, True, False, None),
            ram_gb=self.pick(None, 16),
            cpu=self.pick(None, "", 'a"b'),
            screen_inch=self.pick(None, Decimal("14.0"), Decimal("15.6")),
            wireless=self.pick(None, False),
        )

    def line(self, item_id):
        quantity = self.pick(1, 1, 2, 3, 5, 9, 0, -1)
        price = self.money("0", "-0.75", "1234.50")
        return dict(
            item_id=item_id,
            pedido_id=self.reference(ORDER_IDS[:150]),
            producto_id=self.reference(PRODUCT_IDS[:90]),
            cantidad=quantity,
            precio_unitario=price,
            subtotal=(
                quantity * price if self.random() < 0.95 else Decimal("99999999.99")
            ),
        )

    def document(self, document_id):
        product = self.product(document_id)
        price = self.pick(
            *[float(product["precio"])] * 6,
            20.0,
            None,
            float("nan"),
            float("inf"),
            float("-inf"),
        )
        category = self.pick(
            *CATEGORIES, *CATEGORIES[:3] * 3, "laptops ", "Otros", None
        )
        return dict(
            product,
            _id=document_id,
            nombre=self.maybe(product["nombre"]),
            precio=price,
            categoria=category,
            specs=self.specs(),
        )

    def wide_order(self, order_id):
        order = dict(
            cliente_nombre=self.choice(CUSTOMER_NAMES),
            cliente_email=self.pick(
                EMAILS[50], self.choice(EMAILS), self.choice(EMAILS)
            ),
            cliente_telefono=self.pick(
                f"555 0{self.randrange(150):03}",
                f"tel. (555)0{self.randrange(150):03}" + " " * 9,
                "555",
                "n/d",
            ),
            cliente_direccion=self.pick("Calle 1", "calle 1", "Calle 2"),
            cliente_ciudad=self.pick("Altamar", "Río Seco"),
            cliente_codigo_postal=self.pick("01000", "", None, "0" * 11),
            total=self.money("0", "-1"),
            estado=self.choice(STATES),
        )
        for slot in self.pick((), (1,), (1,), (1, 2), (1, 3), (1, 2, 3)):
            order[f"producto{slot}_nombre"] = self.product_name()
            order[f"producto{slot}_precio"] = self.money("0", "-1", "99999999.99")
            order[f"producto{slot}_cantidad"] = self.pick(
                1, 1, 2, 2, 3, 4, 5, 0, INT_MAX
            )
        return {name: self.maybe(value) for name, value in order.items()} | dict(
            pedido_id=order_id, fecha_pedido=self.moment()
        )

    def request(self, request_id):
        frequent_types = ["agregar_item"] * 5 + [
            "insertar_item",
            "transferir",
            "precio",
            "editar_pedido",
            "estado",
        ] * 3
        request_type = self.choice(
            [
                *frequent_types * 5,
                *["doc_actualizar"] * 8,
                *["doc_insertar", "doc_borrar", "cancelar"] * 3,
                *REQUEST_FIELDS,
            ]
        )
        # Exclude hot keys from deletes so the data stays skewed through the last request.
        choose_id = (
            (lambda ids: self.choice([*ids[1:], 777]))
            if request_type.startswith("borrar")
            else self.reference
        )
        values = dict(
            pedido_id=choose_id(ORDER_IDS[:60]),
            item_id=self.reference(LINE_IDS),
            cliente_id=choose_id(CUSTOMER_IDS[20:]),
            producto_id=choose_id(PRODUCT_IDS[:12] + PRODUCT_IDS[-25:]),
            destino_id=self.reference(PRODUCT_IDS[:12] + PRODUCT_IDS[-25:]),
            cantidad=self.pick(1, 1, 1, 2, 2, 3, 5, 8, 30, 0, -2, INT_MAX),
            importe=self.money("0", "-1", "50", "100", "200"),
            estado=self.pick("pendiente", "procesando", *STATES),
            nombre=self.product_name(),
            categoria=self.choice(CATEGORIES),
            specs=self.specs(),
        )
        issued_at = datetime(2026, 1, 1) + timedelta(hours=self.randrange(300))
        payload = {
            name: self.maybe(values[name]) for name in REQUEST_FIELDS[request_type]
        }
        return dict(
            payload,
            solicitud_id=request_id,
            tipo=request_type,
            emitida_en=issued_at,
            recibida_en=issued_at + timedelta(days=1),
        )

    def with_repeats(self, rows):
        rows = rows + self.sample(rows, len(rows) // 10)
        self.shuffle(rows)
        return rows


def tables(seed=7):
    generator = _RandomDataGenerator(seed)
    products = [generator.product(product_id) for product_id in PRODUCT_IDS]
    products[0] |= dict(stock=150, activo=True, precio=Decimal(200), categoria_id=1)
    orders = [
        dict(
            pedido_id=order_id,
            cliente_id=generator.reference(CUSTOMER_IDS[:30]),
            direccion_entrega_id=generator.maybe(generator.reference(CUSTOMER_IDS)),
            fecha_pedido=generator.moment(),
            total=generator.money("0", "-0.75", "1000", "99999999.99"),
            estado=generator.choice(STATES),
        )
        for order_id in ORDER_IDS
    ]
    orders[0] |= dict(
        cliente_id=1, estado="pendiente", fecha_pedido=datetime(2025, 12, 24)
    )
    synced_documents = [
        dict(
            product,
            _id=product["producto_id"],
            precio=float(product["precio"]) + 0.004,
            categoria="Otros",
            specs="{}",
        )
        for product in products[120:150]
    ]
    wide_orders = [generator.wide_order(order_id) for order_id in range(1, 300)]
    attribute_names = [
        "ram_gb",
        "cpu",
        "storage_gb",
        "vram_gb",
        "tdp_watts",
        "dpi",
        "RAM_GB",
        "vram_gb ",
    ]
    return dict(
        categorias=[
            dict(categoria_id=category_id, nombre=name)
            for category_id, name in enumerate(CATEGORIES, start=1)
        ],
        clientes=[
            dict(
                cliente_id=customer_id,
                nombre=generator.choice(CUSTOMER_NAMES),
                email=email,
                telefono=generator.pick(None, "555", "5" * 31),
                fecha_registro=generator.moment(),
            )
            for customer_id, email in zip(
                CUSTOMER_IDS, ["BUYER1@example.com", "Ñ@example.com", *EMAILS]
            )
        ],
        direcciones=[
            dict(
                direccion_id=address_id,
                cliente_id=generator.reference(CUSTOMER_IDS),
                calle=generator.pick("Calle 1", "Calle 3"),
                ciudad=generator.pick("Altamar", "altamar"),
                codigo_postal=generator.pick("01000", None),
                es_principal=generator.pick(True, False, None),
            )
            for address_id in CUSTOMER_IDS
        ],
        productos=products,
        pedidos=orders,
        items_pedido=[generator.line(item_id) for item_id in LINE_IDS],
        producto_atributos=[
            dict(producto_id=product_id, atributo=name, valor=generator.choice(VALUES))
            for product_id in [*PRODUCT_IDS[:-5], 777]
            for name in generator.sample(attribute_names, 6)
        ],
        catalogo=[
            *map(
                generator.document,
                [*PRODUCT_IDS[:80], *range(700, 778), *range(900, 1100)],
            ),
            *synced_documents,
        ],
        pedidos_completos=wide_orders
        + [
            dict(order, pedido_id=LARGE_ID + order["pedido_id"])
            for order in wide_orders[::30]
        ],
        productos_bad=[
            {
                name: generator.maybe(value)
                for name, value in generator.product(0).items()
            }
            | dict(
                producto_id=product_id,
                categoria_nombre=generator.pick(
                    *CATEGORIES, "laptops", "", "😀", "～", None
                ),
            )
            for product_id in PRODUCT_IDS
        ],
        solicitudes=generator.with_repeats(
            [
                generator.request(request_id)
                for request_id in [*range(1, 2400), LARGE_ID]
            ]
        ),
        resenas_recibidas=generator.with_repeats(
            [
                dict(
                    resena_id=review_id,
                    producto_id=generator.maybe(generator.reference(PRODUCT_IDS)),
                    cliente_id=generator.maybe(generator.reference(CUSTOMER_IDS)),
                    puntuacion=generator.pick(1, 2, 3, 4, 5, 5, 0, 10, None),
                    comentario=generator.pick(None, "", "Muy bien"),
                    fecha=generator.moment(),
                )
                for review_id in range(300)
            ]
        ),
    )
