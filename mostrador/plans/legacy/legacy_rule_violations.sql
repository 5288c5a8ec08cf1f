WITH checks AS (
    SELECT 'pedidos_completos' AS table_name, pedido_id AS row_id, unnest([
        ('cliente_nombre', 'required', cliente_nombre IS NULL),
        ('cliente_email', 'required', cliente_email IS NULL),
        ('cliente_direccion', 'required', cliente_direccion IS NULL),
        ('cliente_ciudad', 'required', cliente_ciudad IS NULL),
        ('total', 'required', total IS NULL),
        ('total', 'range', total < 0),
        ('estado', 'allowed', estado NOT IN ('pendiente', 'procesando', 'enviado', 'entregado', 'cancelado')),
        ('cliente_nombre', 'length', length(cliente_nombre) > 100),
        ('cliente_email', 'length', length(cliente_email) > 100),
        ('cliente_telefono', 'length', length(cliente_telefono) > 20),
        ('cliente_ciudad', 'length', length(cliente_ciudad) > 50),
        ('cliente_codigo_postal', 'length', length(cliente_codigo_postal) > 10),
        ('producto1_precio', 'required', producto1_nombre IS NOT NULL AND producto1_precio IS NULL),
        ('producto1_precio', 'range', producto1_nombre IS NOT NULL AND producto1_precio < 0),
        ('producto1_cantidad', 'required', producto1_nombre IS NOT NULL AND producto1_cantidad IS NULL),
        ('producto1_cantidad', 'range', producto1_nombre IS NOT NULL AND producto1_cantidad <= 0),
        ('producto2_precio', 'required', producto2_nombre IS NOT NULL AND producto2_precio IS NULL),
        ('producto2_precio', 'range', producto2_nombre IS NOT NULL AND producto2_precio < 0),
        ('producto2_cantidad', 'required', producto2_nombre IS NOT NULL AND producto2_cantidad IS NULL),
        ('producto2_cantidad', 'range', producto2_nombre IS NOT NULL AND producto2_cantidad <= 0),
        ('producto3_precio', 'required', producto3_nombre IS NOT NULL AND producto3_precio IS NULL),
        ('producto3_precio', 'range', producto3_nombre IS NOT NULL AND producto3_precio < 0),
        ('producto3_cantidad', 'required', producto3_nombre IS NOT NULL AND producto3_cantidad IS NULL),
        ('producto3_cantidad', 'range', producto3_nombre IS NOT NULL AND producto3_cantidad <= 0)
    ]) AS verdict
    FROM pedidos_completos
    UNION ALL
    SELECT 'productos_bad', producto_id, unnest([
        ('nombre', 'required', nombre IS NULL),
        ('precio', 'required', precio IS NULL),
        ('precio', 'range', precio <= 0),
        ('stock', 'range', stock < 0),
        ('nombre', 'length', length(nombre) > 200),
        ('categoria_nombre', 'length', length(categoria_nombre) > 100)
    ])
    FROM productos_bad
)
SELECT table_name, row_id, verdict[1] AS column_name, verdict[2] AS rule_name
FROM checks
WHERE verdict[3]
