WITH lines AS (
    SELECT *, EXISTS (FROM solicitudes s WHERE tipo = 'quitar_item' AND s.item_id = i.item_id) AS removed
    FROM items_pedido i
)
SELECT item_id, pedido_id, producto_id, cantidad,
    (stock + sum(cantidad) FILTER (removed) OVER (PARTITION BY producto_id))::BIGINT AS stock_after,
    CASE WHEN total IS NOT NULL THEN coalesce(sum(subtotal) FILTER (NOT removed) OVER (PARTITION BY pedido_id), 0) END
        AS total_after
FROM lines
LEFT JOIN productos USING (producto_id)
LEFT JOIN pedidos USING (pedido_id)
QUALIFY removed
