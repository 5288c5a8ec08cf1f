WITH slots AS (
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
), products AS (
    SELECT nombre, min(producto_id) AS id
    FROM productos_bad
    WHERE precio > 0 AND coalesce(stock, 0) >= 0
    GROUP BY nombre
)
SELECT pedido_id, slot,
    CASE
        WHEN cliente_email IS NULL OR cliente_nombre IS NULL OR total IS NULL OR total < 0
            OR estado NOT IN ('pendiente', 'procesando', 'enviado', 'entregado', 'cancelado') THEN 'order_rejected'
        WHEN id IS NULL THEN 'unknown_product'
        WHEN cantidad > 0 AND precio >= 0 THEN 'migrated'
        ELSE 'bad_value'
    END AS outcome,
    CASE WHEN outcome = 'migrated' THEN id END AS producto_id, cantidad, precio AS precio_unitario,
    CASE WHEN outcome = 'migrated' THEN cantidad * precio::DECIMAL(20, 2) END AS subtotal
FROM slots
JOIN pedidos_completos USING (pedido_id)
LEFT JOIN products USING (nombre)
