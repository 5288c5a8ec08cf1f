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
), prices AS (
    SELECT nombre, min_by(precio, producto_id)::DECIMAL(20, 2) AS price FROM productos GROUP BY nombre
), baskets AS (
    SELECT pedido_id, count(*) AS lines, count(price) AS priced, count(*) FILTER (cantidad > 0) AS positive,
        sum(cantidad * price) AS amount
    FROM slots
    LEFT JOIN prices USING (nombre)
    GROUP BY pedido_id
), accounts AS (
    SELECT lower(email) AS email_key, min(cliente_id) AS cliente_id FROM clientes GROUP BY ALL
)
SELECT pedido_id,
    CASE
        WHEN cliente_email IS NULL OR cliente_nombre IS NULL THEN 'bad_customer'
        WHEN cliente_direccion IS NULL OR cliente_ciudad IS NULL THEN 'bad_address'
        WHEN priced < lines THEN 'unknown_product'
        WHEN positive < lines THEN 'bad_quantity'
        ELSE 'loaded'
    END AS outcome,
    CASE WHEN outcome = 'loaded' THEN cliente_id END AS existing_cliente_id,
    CASE WHEN outcome = 'loaded' THEN coalesce(lines, 0) END AS line_count,
    CASE WHEN outcome = 'loaded' THEN coalesce(amount, 0) END AS total
FROM pedidos_completos
LEFT JOIN baskets USING (pedido_id)
LEFT JOIN accounts ON email_key = lower(cliente_email)
