WITH products AS (
    SELECT * FROM productos_bad WHERE nombre IS NOT NULL AND precio > 0 AND coalesce(stock, 0) >= 0
), identified AS (
    SELECT * FROM pedidos_completos WHERE cliente_email IS NOT NULL AND cliente_nombre IS NOT NULL
), headers AS (
    SELECT *
    FROM identified
    WHERE total >= 0 AND (estado IS NULL OR estado IN ('pendiente', 'procesando', 'enviado', 'entregado', 'cancelado'))
), slots AS (
    SELECT pedido_id, 1 AS slot, producto1_nombre AS nombre, producto1_cantidad AS cantidad,
        producto1_precio AS precio
    FROM pedidos_completos
    WHERE producto1_nombre IS NOT NULL
    UNION ALL
    SELECT pedido_id, 2 AS slot, producto2_nombre AS nombre, producto2_cantidad AS cantidad,
        producto2_precio AS precio
    FROM pedidos_completos
    WHERE producto2_nombre IS NOT NULL
    UNION ALL
    SELECT pedido_id, 3 AS slot, producto3_nombre AS nombre, producto3_cantidad AS cantidad,
        producto3_precio AS precio
    FROM pedidos_completos
    WHERE producto3_nombre IS NOT NULL
)
SELECT 'categorias' AS table_name, count(DISTINCT categoria_nombre) AS row_count, 0 AS rejected,
    NULL AS revenue, NULL AS source_revenue
FROM productos_bad
UNION ALL
SELECT 'productos', count(*), (SELECT count(*) FROM productos_bad) - count(*), NULL, NULL
FROM products
UNION ALL
SELECT 'clientes', count(DISTINCT cliente_email), 0, NULL, NULL
FROM identified
UNION ALL
SELECT 'direcciones', count(DISTINCT (cliente_email, cliente_direccion, cliente_ciudad, cliente_codigo_postal)),
    0, NULL, NULL
FROM identified
WHERE cliente_direccion IS NOT NULL AND cliente_ciudad IS NOT NULL
UNION ALL
SELECT 'pedidos', count(*), (SELECT count(*) FROM pedidos_completos) - count(*), coalesce(sum(total), 0),
    (SELECT coalesce(sum(total), 0) FROM pedidos_completos)
FROM headers
UNION ALL
SELECT 'items_pedido', count(*), (SELECT count(*) FROM slots) - count(*), NULL, NULL
FROM slots
WHERE cantidad > 0 AND precio >= 0 AND nombre IN (SELECT nombre FROM products)
    AND pedido_id IN (SELECT pedido_id FROM headers)
