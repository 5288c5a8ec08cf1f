SELECT pedido_id, nombre AS cliente, email, fecha_pedido, total, estado
FROM pedidos
JOIN clientes USING (cliente_id)
ORDER BY fecha_pedido DESC NULLS LAST, pedido_id DESC
LIMIT 10
