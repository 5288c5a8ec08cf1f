SELECT 'customer' AS access_by, cliente_id AS owner_id, nombre, count(pedido_id) AS row_count,
    count(DISTINCT pedido_id) AS order_count, coalesce(sum(total), 0) AS amount, max(pedido_id) AS last_pedido_id
FROM clientes
FULL JOIN pedidos USING (cliente_id)
GROUP BY ALL
UNION ALL
SELECT 'product', producto_id, nombre, count(item_id), count(DISTINCT pedido_id), coalesce(sum(subtotal), 0),
    max(pedido_id)
FROM productos
FULL JOIN items_pedido USING (producto_id)
GROUP BY ALL
