"""Schemas, constraints and defaults for the shop's tables. Reads never use schema inference."""

from mostrador.domain import ORDER_STATES, PENDING
from mostrador.functions.money import AMOUNT_TYPE, MONEY_TYPE
from mostrador.sources.tables import (
    Rule,
    Table,
    check,
    key,
    max_length,
    one_of,
    references,
    required,
    unique,
)

ID_TYPE = "bigint"
TIMESTAMP_TYPE = "timestamp_ntz"
INSERT_TIME_DEFAULT = "localtimestamp()"

# Laptop, monitor and mouse specs, stored as nullable columns in productos.
SPEC_COLUMNS = {
    "ram_gb": "int",
    "cpu": "string",
    "storage_gb": "int",
    "screen_inch": "decimal(4,1)",
    "os": "string",
    "battery_hours": "int",
    "resolution": "string",
    "panel_type": "string",
    "refresh_hz": "int",
    "ports": "string",
    "dpi": "int",
    "wireless": "boolean",
    "sensor_type": "string",
    "buttons": "int",
}

# A wide order denormalizes the customer's details and stores up to three products in repeating column groups.
BUYER_COLUMNS = (
    "cliente_nombre",
    "cliente_email",
    "cliente_telefono",
    "cliente_direccion",
    "cliente_ciudad",
    "cliente_codigo_postal",
)
SLOTS = (1, 2, 3)
SLOT_FIELDS = {
    "nombre": "string",
    "descripcion": "string",
    "precio": MONEY_TYPE,
    "cantidad": "int",
}

_ORDER_SCHEMA = dict(
    pedido_id=ID_TYPE,
    cliente_id=ID_TYPE,
    direccion_entrega_id=ID_TYPE,
    fecha_pedido=TIMESTAMP_TYPE,
    total=MONEY_TYPE,
    estado="string",
)
_LINE_SCHEMA = dict(
    item_id=ID_TYPE,
    pedido_id=ID_TYPE,
    producto_id=ID_TYPE,
    cantidad="int",
    precio_unitario=MONEY_TYPE,
    subtotal=MONEY_TYPE,
)
_PRODUCT_SCHEMA = dict(
    producto_id=ID_TYPE,
    nombre="string",
    descripcion="string",
    precio=MONEY_TYPE,
    stock="int",
    categoria_id=ID_TYPE,
)
_REVIEW_SCHEMA = dict(
    resena_id=ID_TYPE,
    producto_id=ID_TYPE,
    cliente_id=ID_TYPE,
    puntuacion="int",
    comentario="string",
    fecha=TIMESTAMP_TYPE,
)
_REQUEST_SCHEMA = dict(
    solicitud_id=ID_TYPE,
    tipo="string",
    emitida_en=TIMESTAMP_TYPE,
    recibida_en=TIMESTAMP_TYPE,
    pedido_id=ID_TYPE,
    item_id=ID_TYPE,
    cliente_id=ID_TYPE,
    producto_id=ID_TYPE,
    destino_id=ID_TYPE,
    cantidad="int",
    importe=MONEY_TYPE,
    estado="string",
    nombre="string",
    categoria="string",
    specs="string",
)


def _build_value_rules(*required_columns: str, **max_lengths: int) -> tuple[Rule, ...]:
    """Build not-null constraints for ``required_columns`` and length constraints from ``max_lengths``."""
    return *map(required, required_columns), *(
        max_length(*limit) for limit in max_lengths.items()
    )


NORMALIZED_TABLES = {
    "categorias": Table(
        dict(categoria_id=ID_TYPE, nombre="string", descripcion="string"),
        rules=(
            key("categoria_id"),
            *_build_value_rules("nombre", nombre=100),
            unique("nombre"),
        ),
    ),
    "clientes": Table(
        dict(
            cliente_id=ID_TYPE,
            nombre="string",
            email="string",
            telefono="string",
            fecha_registro=TIMESTAMP_TYPE,
        ),
        rules=(
            key("cliente_id"),
            *_build_value_rules("nombre", "email", nombre=100, email=100, telefono=20),
            unique("lower(email)"),
        ),
        defaults={"fecha_registro": INSERT_TIME_DEFAULT},
    ),
    "direcciones": Table(
        dict(
            direccion_id=ID_TYPE,
            cliente_id=ID_TYPE,
            calle="string",
            ciudad="string",
            codigo_postal="string",
            es_principal="boolean",
            fecha_creacion=TIMESTAMP_TYPE,
        ),
        rules=(
            key("direccion_id"),
            *_build_value_rules(
                "cliente_id", "calle", "ciudad", ciudad=50, codigo_postal=10
            ),
            references("cliente_id", "clientes", cascades=True),
        ),
        defaults={"es_principal": "false", "fecha_creacion": INSERT_TIME_DEFAULT},
    ),
    "productos": Table(
        dict(
            _PRODUCT_SCHEMA,
            fecha_creacion=TIMESTAMP_TYPE,
            activo="boolean",
            **SPEC_COLUMNS,
        ),
        rules=(
            key("producto_id"),
            *_build_value_rules("nombre", "precio", nombre=200),
            references("categoria_id", "categorias"),
            check("precio", "precio > 0"),
            check("stock", "stock >= 0"),
        ),
        defaults={
            "stock": "0",
            "fecha_creacion": INSERT_TIME_DEFAULT,
            "activo": "true",
        },
    ),
    "pedidos": Table(
        _ORDER_SCHEMA,
        rules=(
            key("pedido_id"),
            *_build_value_rules("cliente_id", "total", estado=20),
            references("cliente_id", "clientes"),
            references("direccion_entrega_id", "direcciones"),
            check("total", "total >= 0"),
            one_of("estado", ORDER_STATES),
        ),
        defaults={"fecha_pedido": INSERT_TIME_DEFAULT, "estado": repr(PENDING)},
    ),
    "items_pedido": Table(
        _LINE_SCHEMA,
        rules=(
            key("item_id"),
            *_build_value_rules(
                "pedido_id", "producto_id", "cantidad", "precio_unitario"
            ),
            references("pedido_id", "pedidos", cascades=True),
            references("producto_id", "productos"),
            check("cantidad", "cantidad > 0"),
            check("precio_unitario", "precio_unitario >= 0"),
            check("subtotal", "subtotal = cantidad * precio_unitario"),
        ),
        defaults={"subtotal": f"CAST(cantidad * precio_unitario AS {AMOUNT_TYPE})"},
    ),
}

LEGACY_TABLES = {
    "pedidos_completos": Table(
        dict(
            pedido_id=ID_TYPE,
            **dict.fromkeys(BUYER_COLUMNS, "string"),
            **{
                f"producto{slot}_{name}": data_type
                for slot in SLOTS
                for name, data_type in SLOT_FIELDS.items()
            },
            fecha_pedido=TIMESTAMP_TYPE,
            total=MONEY_TYPE,
            estado="string",
        )
    ),
    "productos_bad": Table(
        dict(
            _PRODUCT_SCHEMA,
            categoria_nombre="string",
            fecha_creacion=TIMESTAMP_TYPE,
            activo="boolean",
        )
    ),
}

TABLES = {
    **NORMALIZED_TABLES,
    **LEGACY_TABLES,
    "pedidos_bad": Table(
        dict(
            pedido_id=ID_TYPE,
            cliente_id=ID_TYPE,
            fecha_pedido=TIMESTAMP_TYPE,
            total=MONEY_TYPE,
            estado="string",
        )
    ),
    "producto_atributos": Table(
        dict(producto_id=ID_TYPE, atributo="string", valor="string"),
        rules=(
            key("producto_id", "atributo"),
            references("producto_id", "productos", cascades=True),
        ),
    ),
    "catalogo": Table(
        dict(
            _id=ID_TYPE,
            nombre="string",
            descripcion="string",
            precio="double",
            stock="int",
            activo="boolean",
            categoria="string",
            specs="string",
        ),
        rules=(key("_id"),),
    ),
    "solicitudes": Table(_REQUEST_SCHEMA),
    "solicitudes_atendidas": Table(
        dict(solicitud_id=ID_TYPE, tipo="string", outcome="string")
    ),
    "solicitudes_rechazadas": Table(dict(_REQUEST_SCHEMA, outcome="string")),
    "resenas_recibidas": Table(_REVIEW_SCHEMA),
    "resenas": Table(
        _REVIEW_SCHEMA,
        rules=(
            key("resena_id"),
            required("producto_id"),
            required("cliente_id"),
            required("puntuacion"),
            check("puntuacion", "puntuacion BETWEEN 1 AND 5"),
            references("producto_id", "productos", cascades=True),
            references("cliente_id", "clientes", cascades=True),
            unique("producto_id", "cliente_id"),
        ),
        defaults={"fecha": INSERT_TIME_DEFAULT},
    ),
    "resenas_rechazadas": Table(dict(_REVIEW_SCHEMA, outcome="string")),
    "cupones": Table(
        dict(
            cupon_id=ID_TYPE,
            codigo="string",
            descuento_pct="decimal(5,2)",
            activo="boolean",
        ),
        rules=(
            key("cupon_id"),
            required("codigo"),
            unique("codigo"),
            check("descuento_pct", "descuento_pct > 0 AND descuento_pct <= 100"),
        ),
        defaults={"activo": "true"},
    ),
    "pedidos_log": Table(
        dict(
            log_id=ID_TYPE,
            solicitud_id=ID_TYPE,
            pedido_id=ID_TYPE,
            estado_anterior="string",
            estado_nuevo="string",
            total_anterior=MONEY_TYPE,
            total_nuevo=MONEY_TYPE,
            modificado_en=TIMESTAMP_TYPE,
        ),
        rules=(key("log_id"),),
        defaults={"modificado_en": INSERT_TIME_DEFAULT},
    ),
    "pedidos_importados": Table(
        dict(source_pedido_id=ID_TYPE, pedido_id=ID_TYPE),
        rules=(key("source_pedido_id"),),
    ),
    "pedidos_historico": Table(
        _ORDER_SCHEMA,
        rules=(key("pedido_id"), references("cliente_id", "clientes", cascades=True)),
    ),
    "items_pedido_historico": Table(
        _LINE_SCHEMA,
        rules=(
            key("item_id"),
            references("pedido_id", "pedidos_historico", cascades=True),
        ),
    ),
}
